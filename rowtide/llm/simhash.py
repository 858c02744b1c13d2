"""SimHash near-duplicate detection with pigeonhole blocks.

Every text gets a 64-bit fingerprint of its word shingles.  Two fingerprints that differ
in at most ``d`` bits agree completely in at least ``m - d`` of ``m`` blocks, so joining on
every choice of ``m - d`` blocks finds all close pairs; each is verified by counting
differing bits.  Groups are the connected components of these links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.llm.common import ASCII_LOWER, ROW_KEY, carrying_extra_columns, map_in_arrow, materialize, read_table, with_row_keys, words_of
from rowtide.llm.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

# With six blocks, any three of them hold about 32 bits: few unrelated fingerprints meet.
BLOCKS = 6


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's SimHash: a bit is set if it is set in over half of the shingles' hashes."""
    words = words_of((text or "").translate(ASCII_LOWER))
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    hashed = (xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_words]), SEED) for i in range(count))
    hashes = np.fromiter(hashed, "<u8", count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 4096):
        part = hashes[start : start + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the signed 64-bit column ``simhash``; a null text counts as an empty one."""
    docs = docs.drop("simhash")
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(at)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(prints.view(np.int64))], names=[*batch.schema.names, "simhash"]
            )

    return map_in_arrow(docs, run, StructType(docs.schema.fields[:]).add("simhash", "long"))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints that differ in 1 to ``max_bits`` bits, ``a < b``.

    ``prints`` has one row for each distinct value of ``simhash``.  A pair may come up
    under several choices of blocks.
    """
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    keep = [sum(chosen) for chosen in combinations(masks, blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in keep]
    keys = F.posexplode(F.array(*(F.col("simhash").bitwiseAND(F.lit(m)) for m in signed)))
    keyed = prints.select("simhash", keys.alias("choice", "block"))
    left = keyed.select("choice", "block", F.col("simhash").alias("a"))
    right = keyed.select("choice", "block", F.col("simhash").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    same_block = (left["choice"] == right["choice"]) & (left["block"] == right["block"])
    return left.join(right, same_block & (F.col("a") < F.col("b")) & near).select("a", "b")


def _components(prints: DataFrame, id_col: str, max_bits: int) -> DataFrame:
    """``(simhash, component_id)`` for every fingerprint; ``component_id`` is the smallest id of its group."""
    nodes = prints.groupBy("simhash").agg(F.min(id_col).alias("first_id"))
    component = connected_components(close_pairs(nodes.select("simhash"), max_bits))
    grouped = nodes.join(component, F.col("simhash") == F.col("node"), "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return grouped.join(smallest, "component").select("simhash", "component_id")


def group_near_duplicates(
    docs: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``(id, simhash, component_id)`` for every document.

    ``component_id`` is the smallest id among all documents reachable over links.  Equal
    fingerprints are one node of the graph, so groups of copies cost one row each in
    the search.  Rows repeated under one id each get that id's component.
    """
    prints = materialize(
        with_fingerprints(docs.select(id_col, text_col), text_col, shingle_words).select(id_col, "simhash"), "simhash"
    )
    return prints.join(_components(prints, id_col, max_bits), "simhash").select(id_col, "simhash", "component_id")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    grouped = group_near_duplicates(read_table(spark, sf_dir, "documents"))
    return grouped.select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


@carrying_extra_columns
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without their near-duplicates: exactly one row of each group stays.

    It is one with the group's smallest id; a row without an id stays only if no other has one.
    """
    keyed = with_row_keys(docs, "near-duplicates")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY).alias("place")
    prints = materialize(with_fingerprints(keyed.select("doc_id", ROW_KEY, "text")).select(place, "simhash"), "simhash")
    kept = _components(prints, "place", MAX_BITS).select(F.col(f"component_id.{ROW_KEY}").alias(ROW_KEY)).distinct()
    return keyed.join(kept, ROW_KEY, "left_semi").select(docs.columns)
