"""Mixing sources to target weights, in packed blocks of words.

Each source's texts form one stream of words, cut into blocks of fixed length.  The mix
is a list of slots; a slot holds one block.  Sources get as many slots as their target
needs, every slot draws its output shard (so a shard's source counts are multinomial,
while the totals meet the targets), and a pseudorandom permutation of each source's
blocks says which block a slot takes.  A join by block index brings the words in.

Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.common import ROW_KEY, WORD, carrying_extra_columns, materialize, read_table, with_row_keys

BLOCK_WORDS = 128
SHARD_SLOTS = 100_000

# Sources in code-point order weigh 5, 2, 1, 5, 2, 1, ...
WEIGHTS = (5, 2, 1)

# Words in the mix, as a share of all words, and the most often any word may be taken.
MIX_SHARE = 1.5
MAX_REPEATS = 2

# Streams are numbered in pieces of about this many documents, so that one large source
# is spread over many tasks.
PIECE_DOCUMENTS = 20_000

# Multipliers for the block permutation: primes above any number of blocks, so that
# multiplying modulo that number visits every block once.
PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587, 2_147_483_579)

# Slots are generated from rows that stand for this many each.
SLOTS_PER_ROW = 10_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words each source contributes: ``source, sid, source_size, target``.

    ``sizes`` has ``source`` and ``size``.  Sources share the mix by weight; one that would
    exceed ``MAX_REPEATS`` times its size stops there and the others share the excess by
    weight, until none is above.  That is the same as one level of words per unit of weight,
    the largest that any choice of stopped sources gives.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("sid") % len(WEIGHTS) + 1).cast("int"))
    everything = Window.partitionBy()
    ranked = (
        total.withColumn("sid", F.row_number().over(ordered) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("most", F.col("source_size") * MAX_REPEATS)
        .withColumn("mix", F.sum("source_size").over(everything) * MIX_SHARE)
    )
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), "sid")
    before = F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, 0)) - F.col("most")
    rest = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    return (
        ranked.withColumn("level", (F.col("mix") - before) / rest)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "sid", "source_size", F.least("most", F.col("level") * F.col("weight")).cast("double").alias("target"))
    )


def word_streams(docs: DataFrame) -> DataFrame:
    """Where each document starts in its source's stream of words.

    ``docs`` has ``sid``, ``doc_id``, ``size`` and ``tie``, which orders rows that share an id.
    Documents are numbered within hashed pieces of their source, then pieces within the
    source, so no task sorts a whole source.  ``(sid, piece, nth)`` identifies a row.
    Documents without an id are spread by ``tie``.
    """
    hashed = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("tie")))
    pieces = -(-docs.count() // PIECE_DOCUMENTS) or 1
    within = Window.partitionBy("sid", "piece").orderBy("doc_id", "size", "tie")
    numbered = (
        docs.withColumn("piece", F.pmod(hashed, F.lit(pieces)))
        .withColumn("nth", F.row_number().over(within))
        .withColumn("start", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    )
    across = Window.partitionBy("sid").orderBy("piece").rowsBetween(Window.unboundedPreceding, 0)
    offsets = (
        docs.groupBy("sid", F.pmod(hashed, F.lit(pieces)).alias("piece")).agg(F.sum("size").alias("words"))
        .select("sid", "piece", (F.sum("words").over(across) - F.col("words")).alias("offset"))
    )
    return numbered.join(offsets, ["sid", "piece"]).withColumn("start", F.col("start") + F.col("offset")).drop("offset")


def mix_slots(targets: DataFrame) -> DataFrame:
    """The mix as slots: ``shard, slot, sid, epoch, block, take``.

    ``take`` is how many of the block's words the slot holds: all of them, except in a
    source's last slot.  Every pass over a source ends with its short last block.
    """
    shaped = (
        targets.where("source_size > 0")
        .withColumn("words", F.round("target").cast("long"))
        .withColumn("full", F.expr(f"source_size div {BLOCK_WORDS}"))
        .withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS))
        .withColumn("slots", F.expr(f"(words div source_size) * blocks + ceil((words % source_size) / {BLOCK_WORDS})"))
    )
    mix_size = Window.partitionBy()
    rows = (
        shaped.withColumn("shards", F.ceil(F.sum("slots").over(mix_size) / SHARD_SLOTS))
        .where("slots > 0")
        .withColumn("row", F.explode(F.expr(f"sequence(0, (slots - 1) div {SLOTS_PER_ROW})")))
        .repartition("sid", "row")
        .withColumn("last", F.least(F.expr(f"(row + 1) * {SLOTS_PER_ROW}"), "slots") - 1)
        .withColumn("slot", F.explode(F.expr(f"sequence(row * {SLOTS_PER_ROW}, last)")))
    )
    multiplier = F.element_at(F.array(*map(F.lit, PRIMES)), (F.pmod(F.hash("sid"), F.lit(len(PRIMES))) + 1).cast("int"))
    in_pass = F.col("slot") % F.col("blocks")
    # In decimals, as the product can leave 64 bits.
    product = in_pass.cast("decimal(19,0)") * multiplier.cast("decimal(10,0)") % F.col("full").cast("decimal(19,0)")
    moved = (product.cast("long") + F.pmod(F.xxhash64("sid", "epoch"), "full")) % F.col("full")
    block_length = F.when(F.col("block") < F.col("full"), BLOCK_WORDS).otherwise(F.col("source_size") % BLOCK_WORDS)
    words_before = F.col("epoch") * F.col("source_size") + in_pass * BLOCK_WORDS
    return (
        rows.withColumn("epoch", F.expr("slot div blocks"))
        .withColumn("block", F.when(in_pass < F.col("full"), moved).otherwise(F.col("full")))
        .withColumn("take", F.least(block_length, F.col("words") - words_before))
        .select(F.pmod(F.xxhash64("sid", "slot"), "shards").alias("shard"), "slot", "sid", "epoch", "block", "take")
    )


def taken_spans(streams: DataFrame, slots: DataFrame) -> DataFrame:
    """The packed mix: for every ``shard, sid, slot`` the words ``first`` to ``last`` of each document in it.

    Slots come out of a few rows that stand for many, so Spark takes them for a small table;
    they grow with the corpus and are sorted and merged instead of broadcast.
    """
    last_block = F.expr(f"(start + size - 1) div {BLOCK_WORDS}")
    blocks = F.explode(F.sequence(F.expr(f"start div {BLOCK_WORDS}"), last_block))
    pieces = streams.where("size > 0").select("*", blocks.alias("block"))
    opens = F.col("block") * BLOCK_WORDS
    first = F.greatest(F.lit(0), opens - F.col("start"))
    end = F.least("size", opens + F.col("take") - F.col("start"))
    return (
        pieces.join(slots.hint("merge"), ["sid", "block"])
        .select("shard", "slot", *streams.columns, "epoch", first.alias("first"), (end - 1).alias("last"))
        .where("last >= first")
    )


def _streams_and_targets(docs: DataFrame, *carried: str) -> tuple[DataFrame, DataFrame]:
    """The streams, with the ``carried`` columns of each document, and the sources' targets."""
    sized = materialize(
        docs.select("doc_id", *carried, "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("tie")), "mix"
    )
    targets = materialize(source_targets(sized), "mix-targets")
    streams = word_streams(sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select("sid", "doc_id", *carried, "size", "tie"))
    return streams, targets


def mixed_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes from every document, next to its source's target.

    Documents without words take part with size 0; a null source is a source of its own.
    """
    streams, targets = _streams_and_targets(read_table(spark, sf_dir, "documents"))
    key = ["sid", "piece", "nth"]
    taken = taken_spans(streams, mix_slots(targets)).groupBy(key).agg(F.sum(F.expr("last - first + 1")).alias("taken"))
    return (
        streams.join(taken, key, "left").join(targets, "sid")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


@carrying_extra_columns
def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix as documents: one row for each pass that takes words of a document.

    A document taken whole keeps its text as it is; otherwise the row holds the words of
    the blocks taken.  Documents that the mix leaves out are gone.  Every row counts by
    itself, also if it shares its id or has none.
    """
    keyed = with_row_keys(docs, "mix-documents")
    streams, targets = _streams_and_targets(keyed, ROW_KEY)
    passes = (
        taken_spans(streams, mix_slots(targets))
        .groupBy(ROW_KEY, "epoch", "size")
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))
        .groupBy(ROW_KEY)
        .agg(F.collect_list(F.struct("size", "spans")).alias("passes"))
    )
    whole = "aggregate(taken.spans, 0L, (n, s) -> n + s.last - s.first + 1) = taken.size"
    words = "regexp_extract_all(text, '[\\\\x20\\\\x09-\\\\x0D]*[^\\\\x20\\\\x09-\\\\x0D]+', 0)"
    # As an argument the list of words is made once for all spans.
    spans = "flatten(transform(taken.spans, s -> slice(w, int(s.first + 1), int(s.last - s.first + 1))))"
    cut = f"concat_ws('', transform(array({words}), w -> concat_ws('', {spans})))"
    mixed = (
        keyed.join(passes, ROW_KEY)
        .withColumn("taken", F.explode("passes"))
        .withColumn("text", F.expr(f"if({whole}, text, {cut})"))
    )
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(docs.columns)
