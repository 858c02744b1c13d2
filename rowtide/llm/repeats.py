"""Removing passages that repeat earlier text, by sorted suffixes.

Every byte covered by a string of ``length`` bytes that also starts earlier, in any text,
is a repeat.  Finding them does not need every suffix in order.  Equal strings share an
anchor (see ``anchors``), so only suffixes at anchors that occur more than once are
sorted, shard by shard.  Neighbours in that order give the common-prefix values, and from
them follows, one byte further left at a time, which strings before each anchor repeat.
Anchors that stand in very many different surroundings are not sorted; there, strings of
``length`` bytes are compared by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import fields

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.anchors import ANCHOR, Anchors, find_anchors
from rowtide.llm.common import carrying_extra_columns, drop_finished_shuffles, map_in_arrow, materialize, read_table

LENGTH = 100

# Anchors sorted together; a shard is read in parts of about this many.
PART = 100_000

# An anchor with more different surroundings than this is not sorted: its windows are compared
# by hash, which spreads them over all tasks.  One in SHARE surroundings is counted for this.
WIDE = 4096
SHARE = 64

# Such anchors are remembered in a bitmap of this many bits (16 MB), however many there are.
# An anchor that shares the bit of another is compared by hash too, which finds the same repeats.
BITS = 1 << 27
PAGE = 1 << 15

# Runs and windows that are handled at once while texts are read.
ROWS = 1_000_000

RUN = "doc_id long, text_id long, key long, content long, start int, count int, offset int, covered boolean"
SPAN = "doc_id long, text_id long, start int, stop int"


def _as_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text; a null counts as empty."""
    for text in column:
        yield np.frombuffer(text.as_buffer() if text.is_valid else b"", np.uint8)


def _joined(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each text ends in them."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]], ends[1:] - ends[0]


class WideAnchors:
    """A bitmap of anchors; only pages with a bit set are kept."""

    def __init__(self, numbers: np.ndarray, pages: list[bytes]):
        self.page = np.zeros(BITS // PAGE, np.int32)
        self.page[numbers] = np.arange(1, len(pages) + 1)
        self.bytes = np.frombuffer(b"".join([bytes(PAGE // 8), *pages]), np.uint8)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each anchor's bit is set."""
        bit = keys & (len(self.page) * PAGE - 1)
        found = self.bytes[self.page[bit // PAGE].astype(np.int64) * (PAGE // 8) + bit % PAGE // 8]
        return (found >> (bit % 8).astype(np.uint8)) & 1 == 1


def wide_anchors(texts: DataFrame, length: int) -> WideAnchors:
    """Anchors with more than about ``WIDE`` different surroundings, such as a phrase that most texts hold.

    One in ``SHARE`` surroundings is counted.  Spark builds the bitmap page by page.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = find_anchors(*_joined(batch.column(0)), length)
                counted = found.content % SHARE == 0
                yield pa.RecordBatch.from_pydict({"key": found.key[counted], "content": found.content[counted]})

    counted = map_in_arrow(texts.select("text"), run, "key long, content long").distinct()
    wide = counted.groupBy("key").count().where(F.col("count") > WIDE // SHARE)
    bit = wide.select(F.col("key").bitwiseAND(F.lit(BITS - 1)).alias("bit"))
    pages = bit.groupBy(F.floor(F.col("bit") / F.lit(PAGE)).alias("page")).agg(F.bitmap_construct_agg(F.col("bit") % F.lit(PAGE)).alias("bits"))
    found = pages.toArrow()
    return WideAnchors(found.column("page").to_numpy(), found.column("bits").to_pylist())


def _split_runs(found: Anchors, split: np.ndarray, data: np.ndarray, begins: np.ndarray, length: int) -> Anchors:
    """``found`` with the runs marked in ``split`` as single windows, whose key and content hash the whole window."""
    sizes = np.where(split, found.count, 1)
    row = np.repeat(np.arange(len(sizes)), sizes)
    step = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
    out = Anchors(*(getattr(found, f.name)[row] for f in fields(Anchors)))
    out.start, out.offset = out.start + step, out.offset - step
    single = np.flatnonzero(split[row])
    places = (begins[out.text[single]] + out.start[single]).tolist()
    view = memoryview(data)
    hashes = np.frombuffer(b"".join(xxhash.xxh3_128_digest(view[at : at + length]) for at in places), np.int64)
    out.key[single], out.content[single], out.count[single] = hashes[::2], hashes[1::2], 1
    return out


def anchor_runs(texts: DataFrame, length: int, wide: WideAnchors) -> DataFrame:
    """All anchors of ``texts(doc_id, text_id, text)``; ``covered`` marks runs that an earlier text of the batch holds too.

    Marking copies here means that a text with very many copies sends only one for each batch.
    Runs at ``wide`` anchors are split into windows.  Equal windows have equal anchors, so
    either all of them are split or none, and they meet by their own hash instead of the anchor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = batch.take(np.lexsort([np.asarray(batch.column(1)), np.asarray(batch.column(0))]))
            data, ends = _joined(batch.column(2))
            found = find_anchors(data, ends, length)
            split = wide.holds(found.key)
            part = np.cumsum(np.where(split, found.count, 1)) // ROWS
            edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
            begins = np.concatenate([[0], ends[:-1]])
            for low, high in zip(edges, edges[1:]):
                if low < high:
                    runs = Anchors(*(getattr(found, f.name)[low:high] for f in fields(Anchors)))
                    yield from marked(_split_runs(runs, split[low:high], data, begins, length), batch)

    def marked(found: Anchors, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        key, content, start, count, offset = found.key, found.content, found.start, found.count, found.offset
        doc, text_id = (np.asarray(batch.column(i))[found.text] for i in range(2))
        order = np.lexsort([content, key])
        follows = np.concatenate([[False], (key[order][1:] == key[order][:-1]) & (content[order][1:] == content[order][:-1])])
        first = np.maximum.accumulate(np.where(follows, 0, np.arange(len(order))))
        covered = np.zeros(len(order), bool)
        # Rows that repeat an id and its text hold the same in the same place, which is no earlier one.
        differs = [x[order] != x[order[first]] for x in (doc, text_id, start)]
        covered[order] = follows & np.any(differs, axis=0)
        # Covered runs need no partner any more, so they may go to any task, and neighbours as one.
        key = np.where(covered, content ^ (doc * 1_000_003 + start), key)
        goes_on = covered[1:] & covered[:-1] & (found.text[1:] == found.text[:-1]) & (start[1:] == start[:-1] + count[:-1])
        opens = np.flatnonzero(np.concatenate([[True], ~goes_on]))
        count = np.add.reduceat(count, opens)
        columns = [*(x[opens] for x in (doc, text_id, key, content, start)), count, offset[opens], covered[opens]]
        for at in range(0, len(opens), 200_000):
            part = [pa.array(c[at : at + 200_000]) for c in columns]
            part[4:7] = [c.cast(pa.int32()) for c in part[4:7]]
            yield pa.RecordBatch.from_arrays(part, names=[c.split()[0] for c in RUN.split(", ")])

    return map_in_arrow(texts.select("doc_id", "text_id", "text"), run, RUN)


def shared_runs(runs: DataFrame) -> DataFrame:
    """The runs whose anchor occurs with other surroundings, or that repeat an earlier run whole."""
    same = Window.partitionBy("key", "covered", "content")
    anchor = Window.partitionBy("key", "covered")
    place = F.struct("doc_id", "text_id", "start")
    return (
        runs.repartition("key")
        .withColumn("first", F.min(place).over(same))
        .withColumn("varied", F.min("content").over(anchor) != F.max("content").over(anchor))
        .withColumn("covered", F.col("covered") | (place > F.col("first")))
        .where("covered or varied")
        .select("doc_id", "text_id", "key", "start", "count", "offset", "covered")
    )


def _contexts(data: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """For each row the bytes at ``at + steps``, zero where that is outside ``low`` to ``high``."""
    places = at[:, None] + steps[None, :]
    inside = (places >= low[:, None]) & (places < high[:, None])
    return np.where(inside, data[np.where(inside, places, 0)], 0).astype(np.uint8)


def _sorted_prefixes(group: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows by group and context, and each one's common prefix with the row before it."""
    width = -(-context.shape[1] // 8) * 8
    words = np.zeros((len(group), width), np.uint8)
    words[:, : context.shape[1]] = context
    words = words.view(">u8").astype(np.uint64)
    order = np.lexsort([*words.T[::-1], group])
    differs = context[order][1:] != context[order][:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), context.shape[1])
    common[group[order][1:] != group[order][:-1]] = -1
    return order, np.concatenate([[-1], common])


def repeated_windows(group, place, offset, count, texts: np.ndarray, ends: np.ndarray, length: int) -> tuple:
    """``row, window`` of every window that an earlier row of its group also holds.

    Rows are runs of windows, in order of place; ``texts`` holds their bytes one after
    another, up to ``ends``.  A window that starts ``n`` bytes before its anchor equals
    another if the suffixes at both anchors agree in ``length - n`` bytes and the ``n``
    bytes before agree too.
    """
    begins = ends - np.diff(np.append(0, ends))
    anchor = begins + offset
    right, right_common = _sorted_prefixes(group, _contexts(texts, anchor, begins, ends, np.arange(length)))
    reach = length - ANCHOR + 1
    left, left_common = _sorted_prefixes(group, _contexts(texts, anchor, begins, ends, -np.arange(1, reach)))
    name_right, name_left = np.empty(len(group), np.int64), np.empty(len(group), np.int64)
    rows, windows = [], []
    for before in range(reach):
        own = np.flatnonzero((before <= offset) & (before > offset - count))
        if not len(own):
            continue
        name_right[right] = np.cumsum(right_common < length - before)
        name_left[left] = np.cumsum(left_common < before)
        name = name_right[own] * (len(group) + 1) + name_left[own]
        order = np.argsort(name, kind="stable")
        follows = np.concatenate([[False], name[order][1:] == name[order][:-1]])
        first = np.maximum.accumulate(np.where(follows, 0, np.arange(len(order))))
        hit = own[order[follows & (place[own[order]] != place[own[order[first]]])]]
        rows.append(hit)
        windows.append(offset[hit] - before)
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(rows), np.concatenate(windows)


def repeated_spans(segments: DataFrame, length: int) -> DataFrame:
    """Spans of repeats among ``segments``, whose rows hold one run with its bytes each.

    Segments are dealt out and sorted by anchor.  A task reads its shard in parts that end
    between anchors, so it needs memory for one part.
    """
    columns = ["key", "doc_id", "text_id", "start", "count", "offset", "bytes"]

    def compare(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        columns = [table.column(i).to_numpy().astype(np.int64) for i in range(6)]
        order = np.lexsort([columns[3], columns[2], columns[1]])
        table, (key, doc, text_id, start, count, offset) = table.take(order), (c[order] for c in columns)
        moved = np.any([x[1:] != x[:-1] for x in (doc, text_id, start)], axis=0)
        place = np.cumsum(np.concatenate([[True], moved]))
        joined = table.column("bytes").combine_chunks()
        texts = np.frombuffer(b"".join(x.as_buffer() for x in joined), np.uint8)
        group = np.unique(key, return_inverse=True)[1]
        row, window = repeated_windows(group, place, offset, count, texts, np.cumsum(count + length - 1), length)
        order = np.lexsort([window, row])
        row, window = row[order], window[order]
        opens = np.concatenate([[True], (row[1:] != row[:-1]) | (window[1:] != window[:-1] + 1)])[: len(row)]
        closes = np.concatenate([opens[1:], [True]])[: len(row)]
        return pa.RecordBatch.from_pydict(
            {
                "doc_id": doc[row[opens]],
                "text_id": text_id[row[opens]],
                "start": (start[row[opens]] + window[opens]).astype(np.int32),
                "stop": (start[row[closes]] + window[closes] + length).astype(np.int32),
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if rows + batch.num_rows >= PART:
                keys = np.asarray(batch.column(0))
                cut = int(np.searchsorted(keys, keys[-1]))
                ended = cut > 0 or (held and held[-1].column(0)[-1].as_py() != keys[0])
                if ended:
                    yield compare([*held, batch.slice(0, cut)] if cut else held)
                    held, rows, batch = [], 0, batch.slice(cut)
            held.append(batch)
            rows += batch.num_rows
        if held:
            yield compare(held)

    return map_in_arrow(segments.select(columns).repartition("key").sortWithinPartitions("key"), run, SPAN)


def _cut_segments(length: int):
    """Each text's runs with the bytes they cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs")
            sizes = np.diff(np.asarray(runs.offsets))
            flat = runs.flatten()
            key, start, count, offset = (np.asarray(flat.field(i)) for i in range(4))
            texts = [x.as_buffer().to_pybytes() for x in batch.column("text")]
            owner = np.repeat(np.arange(len(sizes)), sizes)
            stop = start + count + length - 1
            cut = [texts[o][a:b] for o, a, b in zip(owner.tolist(), start.tolist(), stop.tolist(), strict=True)]
            doc, text_id = (np.asarray(batch.column(name))[owner] for name in ("doc_id", "text_id"))
            columns = [key, doc, text_id, start, count, offset, pa.array(cut, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                names=["key", "doc_id", "text_id", "start", "count", "offset", "bytes"],
            )

    return run


def with_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``repeats``: the spans of bytes (``start``, ``stop``) to remove from each text, unmerged.

    Earlier means a smaller ``doc_id``, or the same text and an earlier start.  Texts without
    an id are not compared and keep all their bytes.  Rows that repeat an id and its text count
    as one text; different texts under one id are told apart by their hash, which also orders them.  ``repeats`` is null where nothing repeats.
    """
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text"
    )
    # Texts are shuffled next, so what led to them and to the runs should not fill the disks as well.
    drop_finished_shuffles(docs.sparkSession)
    runs = materialize(shared_runs(anchor_runs(texts, length, wide_anchors(texts, length))), "repeats")
    drop_finished_shuffles(docs.sparkSession)
    compared = runs.where("not covered").groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("key", "start", "count", "offset")).alias("runs"))
    segments = texts.join(compared, ["doc_id", "text_id"]).mapInArrow(
        _cut_segments(length), "key long, doc_id long, text_id long, start int, count int, offset int, bytes binary"
    )
    whole = runs.where("covered").select("doc_id", "text_id", "start", (F.col("start") + F.col("count") + length - 1).alias("stop"))
    spans = whole.union(repeated_spans(segments, length))
    repeats = spans.groupBy(F.col("doc_id").alias("repeats_id"), F.col("text_id").alias("repeats_text")).agg(
        F.collect_list(F.struct("start", "stop")).alias("repeats")
    )
    same_text = (F.col("doc_id") == F.col("repeats_id")) & (F.xxhash64("text") == F.col("repeats_text"))
    return docs.drop("repeats").join(repeats, same_text, "left").drop("repeats_id", "repeats_text")


def merged(spans: pa.Scalar, size: int) -> np.ndarray:
    """Overlapping and touching spans as one each, in order, within a text of ``size`` bytes."""
    if not spans.is_valid:
        return np.zeros((0, 2), np.int64)
    start, stop = (np.asarray(spans.values.field(i)).astype(np.int64) for i in range(2))
    order = np.argsort(start, kind="stable")
    start, stop = start[order], np.minimum(np.maximum.accumulate(stop[order]), size)
    opens = np.concatenate([[True], start[1:] > stop[:-1]])
    both = np.stack([start[opens], stop[np.append(np.flatnonzero(opens)[1:] - 1, len(stop) - 1)]], axis=1)
    return both[both[:, 0] < both[:, 1]]


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier text, and a digest of the rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(_as_bytes(batch.column(1)), batch.column(2), strict=True):
                gone, digest, at = merged(spans, len(text)), hashlib.sha256(), 0
                for start, stop in gone.tolist():
                    digest.update(text[at:start])
                    at = stop
                digest.update(text[at:])
                rows.append((len(text), int((gone[:, 1] - gone[:, 0]).sum()), len(gone), digest.hexdigest()))
            columns = [pa.array(c) for c in zip(*rows, strict=True)] if rows else [pa.array([], t) for t in (pa.int64(),) * 3 + (pa.string(),)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = with_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return map_in_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "repeats"), run, schema)


@carrying_extra_columns
def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the passages that repeat earlier text.

    A character goes only if all its bytes do.  ``n_chars`` follows the shortened text.
    """
    marked = with_repeats(docs)
    at, spans_at, chars_at = marked.columns.index("text"), marked.columns.index("repeats"), None
    if "n_chars" in docs.columns:
        chars_at = docs.columns.index("n_chars")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column(at), batch.column(spans_at), strict=True):
                if not spans.is_valid or not text.is_valid:
                    texts.append(text.as_py())
                    continue
                data = np.frombuffer(text.as_buffer(), np.uint8)
                # Bytes 10xxxxxx continue a character: a span starts and ends where one begins.
                begins = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
                raw, kept, last = data.tobytes(), [], 0
                for start, stop in merged(spans, len(data)).tolist():
                    start = begins[np.searchsorted(begins, start)]
                    stop = begins[np.searchsorted(begins, stop, "right") - 1]
                    if start < stop:
                        kept.append(raw[last:start])
                        last = stop
                texts.append(b"".join([*kept, raw[last:]]).decode("utf-8"))
            columns = list(batch.columns)
            columns[at] = pa.array(texts, pa.string())
            if chars_at is not None:
                columns[chars_at] = pa.array([None if t is None else len(t) for t in texts], columns[chars_at].type)
            del columns[spans_at]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return map_in_arrow(marked, run, docs.schema)
