"""Chat formatting: conversations as training texts with a loss mask, assembled column by column.

User turns read ``[INST] text [/INST]``, assistant turns ``text</s>`` and turns of any other role
``[ROLE]role[/ROLE]text</s>``.  A control string inside a role or text gets a backslash after its
first character, and one more if it has some already, so reading back removes exactly one.

A batch of turns is formatted at once: the lengths of all segments (markers, roles, texts) give
their places by a cumulative sum, and an index for every byte copies them into one
preallocated Arrow buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.session import small_side

MARKERS = ["", "[INST] ", " [/INST]", "[ROLE]", "[/ROLE]", "</s>"]
NONE, USER, USER_END, ROLE, ROLE_END, END = range(len(MARKERS))

# What each kind of turn has before its role, before its text and after it.
USER_TURN, ASSISTANT_TURN, OTHER_TURN = (NONE, USER, USER_END), (NONE, NONE, END), (ROLE, ROLE_END, END)

_CONTROL = r"/?s>|/?INST\]|/?ROLE\]"
ESCAPE = (rf"([<\[])(\\*(?:{_CONTROL}))", r"\1\\\2")
UNESCAPE = re.compile(rf"([<\[])\\(\\*(?:{_CONTROL}))")

# Longer conversations are formatted in parts of about this many bytes, by several tasks.
PART_BYTES = 1 << 20

# Segments from this length on are copied as a whole instead of byte by byte.
LONG_SEGMENT = 1 << 14

FORMATTED = "conv_id long, part long, formatted string, n_turns int, loss array<struct<start:int,end:int>>"


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts``, and the offsets where each begins."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets.astype(np.int64)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray, np.ndarray]:
    """Format turns one after another: the bytes, where each turn ends, and where its text lies."""
    kind = np.asarray(pc.if_else(pc.equal(roles, "user"), 0, pc.if_else(pc.equal(roles, "assistant"), 1, 2)))
    named = pc.replace_substring_regex(pc.if_else(pc.greater(pa.array(kind), 1), roles, ""), *ESCAPE)
    sources = [_bytes_of(pa.array(MARKERS)), _bytes_of(named), _bytes_of(pc.replace_substring_regex(texts, *ESCAPE))]
    marks = np.array([USER_TURN, ASSISTANT_TURN, OTHER_TURN])[kind]
    rows = np.arange(len(texts))
    # Segments of a turn in order, each with the source that holds it and its number there.
    segments = [(0, marks[:, 0]), (1, rows), (0, marks[:, 1]), (2, rows), (0, marks[:, 2])]
    base = np.cumsum([0, *(len(data) for data, _ in sources)])
    start = np.stack([base[s] + sources[s][1][n] for s, n in segments], axis=1).ravel()
    length = np.stack([sources[s][1][n + 1] - sources[s][1][n] for s, n in segments], axis=1).ravel()
    end = np.cumsum(length)
    source = np.concatenate([data for data, _ in sources])
    buffer = pa.allocate_buffer(int(end[-1]) if len(end) else 0)
    out = np.frombuffer(buffer, np.uint8)
    short = np.where(length < LONG_SEGMENT, length, 0)
    place = np.arange(short.sum()) - np.repeat(np.cumsum(short) - short, short)
    out[np.repeat(end - length, short) + place] = source[np.repeat(start, short) + place]
    for i in np.flatnonzero(length >= LONG_SEGMENT):
        out[end[i] - length[i] : end[i]] = source[start[i] : start[i] + length[i]]
    spans = np.stack([end[2::5], end[3::5]], axis=1)
    return buffer, end[4::5], spans


def _format(turns: pa.Table, parts: int) -> pa.RecordBatch:
    """One row for each conversation among ``turns``, which are in order; long ones are numbered from ``parts``."""
    ids, long, roles, texts = (turns[c].combine_chunks() for c in ("conv_id", "long", "role", "text"))
    buffer, ends, spans = assemble(roles, texts)
    first = np.flatnonzero(_starts(ids))
    after = np.append(first[1:], len(ids))
    edges = np.concatenate([[0], ends[after - 1]])
    learned = np.flatnonzero(np.asarray(pc.equal(roles, "assistant")))
    home = np.searchsorted(first, learned, "right") - 1
    inside = (spans[learned] - edges[home][:, None]).astype(np.int32)
    loss = pa.StructArray.from_arrays([pa.array(inside[:, 0]), pa.array(inside[:, 1])], ["start", "end"])
    upto = np.searchsorted(learned, np.append(first, len(ids))).astype(np.int32)
    return pa.RecordBatch.from_pydict({
        "conv_id": ids.take(pa.array(first)),
        "part": pa.array(np.where(np.asarray(long)[first], parts + 1 + first, 0)),
        "formatted": pa.StringArray.from_buffers(len(first), pa.py_buffer(edges.astype(np.int32)), buffer),
        "n_turns": pa.array((after - first).astype(np.int32)),
        "loss": pa.ListArray.from_arrays(pa.array(upto), loss),
    })


def _starts(ids: pa.Array) -> np.ndarray:
    """True where another conversation begins; null is an id like others."""
    known, value = np.asarray(pc.is_valid(ids)), np.asarray(pc.fill_null(ids, 0))
    return np.concatenate([[True], (known[1:] != known[:-1]) | (value[1:] != value[:-1])])


def format_conversations(turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows: ``conv_id, part, formatted, n_turns, loss``.

    ``loss`` lists the byte spans of ``formatted`` that hold assistant texts.  Each conversation is
    one row with ``part`` 0.  One with more than ``part_bytes`` of text comes in several rows whose
    ascending ``part`` gives their order.  Turns stand by ``turn`` (null first), equal ones by
    role and text, and repeated rows are kept.  Null texts and roles count as empty.
    Other columns are ignored; no turns give no rows.
    """
    turns = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    size = F.sum(F.octet_length("text") + F.octet_length("role"))
    long_ones = turns.groupBy(F.col("conv_id").alias("_id")).agg(size.alias("size")).where(F.col("size") > part_bytes)
    rows = turns.join(small_side(long_ones.select("_id", F.lit(True).alias("long"))), F.col("conv_id").eqNullSafe(F.col("_id")), "left")
    rows = rows.select("conv_id", F.coalesce("long", F.lit(False)).alias("long"), "turn", "role", "text")
    # Ranges end between conversations, and inside only the long ones.
    inner = [F.when(F.col("long"), c) for c in (F.col("turn"), F.col("role"), F.left("text", F.lit(64)))]
    rows = rows.repartitionByRange("conv_id", *inner).sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        parts = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in _slices(batch, 4 * part_bytes):
                turns = piece if held is None else pa.concat_tables([held, piece]).combine_chunks()
                # The last conversation may go on; a long one is written as far as it has come.
                last = int(np.flatnonzero(_starts(turns["conv_id"].combine_chunks()))[-1])
                grown = turns["long"][last].as_py() and _text_bytes(turns.slice(last)).sum() > part_bytes
                done = turns.num_rows if grown else last
                if done:
                    yield _format(turns.slice(0, done), parts)
                    parts += done
                held = turns.slice(done) if done < turns.num_rows else None
        if held is not None:
            yield _format(held, parts)

    return rows.mapInArrow(run, FORMATTED)


def _text_bytes(turns: pa.Table) -> np.ndarray:
    return np.asarray(pc.binary_length(turns["text"])).astype(np.int64)


def _slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.Table]:
    """The turns of a batch in pieces of about ``size`` bytes of text, to bound the copying index."""
    turns = pa.Table.from_batches([batch])
    if not turns.num_rows:
        return
    step = np.cumsum(_text_bytes(turns)) // size
    edges = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), turns.num_rows]
    yield from (turns.slice(a, b - a) for a, b in zip(edges, edges[1:]))


def _texts_under(formatted: str, loss: list[dict]) -> list[str]:
    """The texts that the loss mask covers, as they were before formatting."""
    data = formatted.encode("utf-8", "surrogatepass")
    return [_unescape(data[span["start"] : span["end"]].decode("utf-8", "surrogatepass")) for span in loss]


def _unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text) if "\\" in text else text


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """``(role, text)`` of every turn of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        role, end = "assistant", MARKERS[END]
        if formatted.startswith(MARKERS[USER], at):
            role, end, at = "user", MARKERS[USER_END], at + len(MARKERS[USER])
        elif formatted.startswith(MARKERS[ROLE], at):
            at += len(MARKERS[ROLE])
            stop = formatted.index(MARKERS[ROLE_END], at)
            role, at = _unescape(formatted[at:stop]), stop + len(MARKERS[ROLE_END])
        stop = formatted.index(end, at)
        turns.append((role, _unescape(formatted[at:stop])))
        at = stop + len(end)
    return turns


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say, read back from them alone: one row for each.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn, ``loss_sha256`` the
    assistant texts under the loss mask; ``loss_chars`` and ``formatted_chars`` count code points.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found = None, []

        def result() -> tuple:
            _, n_turns, turns, loss_chars, loss, chars = current
            return current[0], n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(schema.split(", "), zip(*rows), strict=True)
            return pa.RecordBatch.from_pydict({
                field.split()[0]: pa.array(values, pa.int64() if field.endswith("long") else pa.string()) for field, values in columns
            })

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                for row in batch.slice(start, 500).to_pylist():
                    if current is None or row["part"] == 0 or row["conv_id"] != current[0]:
                        if current is not None:
                            found.append(result())
                        current = [row["conv_id"], 0, sha256(), 0, sha256(), 0]
                    for role, text in read_turns(row["formatted"]):
                        current[1] += 1
                        current[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                    for text in _texts_under(row["formatted"], row["loss"]):
                        current[3] += len(text)
                        current[4].update(text.encode("utf-8", "surrogatepass"))
                    current[5] += len(row["formatted"])
                if found:
                    yield table(found)
                    found = []
        if current is not None:
            yield table([result()])

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    whole = formatted.where("part = 0").mapInArrow(run, schema)
    # Only the parts of long conversations have to meet.  Digests take them in order, one at a time.
    parts = formatted.where("part > 0").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return whole.unionByName(parts.mapInArrow(run, schema))
