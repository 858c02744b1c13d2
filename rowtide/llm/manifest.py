"""Merkle manifest of a document set: one root hash, and for every document a proof against it.

Documents are leaves in order of their id, with a tree for each language and one more over the
languages.  Consecutive leaves form blocks, each hashed to its subtree's root by one task.
Above them blocks work in a butterfly exchange: in every round, the blocks of ``fanout``
aligned neighbouring groups swap the roots of their groups, and each block hashes the
parent itself.  After the last round every block knows the root and all hashes beside its own
path, so proofs need no second pass down the tree.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rowtide.llm.common import materialize
from rowtide.operators.ordering import numbered
from rowtide.session import small_side

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

# Most leaves that one block may have.
BLOCK_LEAVES = 4096

# A proof has one step for each level: the hashes left and right of the path, joined.
PROOF = ArrayType(StructType().add("before", "string").add("after", "string"))


def document_hash(**replaced: Column) -> Column:
    """SHA-256 of a document's fields, each with its length, so that no two documents read alike.

    ``replaced`` gives other values for fields, by name.  Null fields differ from empty ones.
    """
    parts = []
    for name in FIELDS:
        text = replaced.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by its proof; another one than the manifest's shows a change."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_text(proof: Column) -> Column:
    """All hashes of a proof, from the leaf up and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _levels(nodes: list[str], fanout: int, height: int) -> list[list[str]]:
    """The nodes of a block's subtree, level by level from its leaves to its root."""
    levels = [nodes]
    for _ in range(height):
        below = levels[-1]
        runs = ("".join(below[i : i + fanout]) for i in range(0, len(below), fanout))
        levels.append([sha256(run.encode()).hexdigest() for run in runs])
    return levels


def _height(leaves: int, fanout: int) -> int:
    """Levels of hashing until one node remains."""
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // fanout), height + 1
    return height


def _swap(state: DataFrame, span: int, fanout: int) -> DataFrame:
    """One round of the exchange: groups of ``span`` places swap roots and hash their parents."""
    size = F.lit(span).cast("long")
    group, within = F.floor(F.col("place") / size), F.col("place") % size

    def members(g: Column) -> Column:
        return F.least(size, F.col("width") - g * size)

    def receivers(g: Column) -> Column:
        places = F.sequence(within, F.greatest(members(g) - 1, within), members(group))
        places = F.when(within < members(g), places).otherwise(F.array().cast("array<bigint>"))
        return F.transform(places, lambda p: g * size + p)

    def joined(run: Column) -> Column:
        return F.array_join(F.transform(run, lambda n: n["node"]), "")

    first = F.floor(group / fanout) * fanout
    last = F.least(first + fanout, F.ceil(F.col("width") / size)) - 1
    sent = state.select(
        "tree", "width", "place", "path", group.alias("group"), "node",
        F.explode(F.flatten(F.transform(F.sequence(first, last), receivers))).alias("to"),
    )
    own = F.col("to") == F.col("place")
    met = sent.groupBy("tree", F.col("to").alias("place"), "width").agg(
        F.array_sort(F.collect_list(F.struct("group", "node"))).alias("run"),
        F.first(F.when(own, F.struct("path", "node")), ignorenulls=True).alias("own"),
    )
    step = F.struct(
        joined(F.filter("run", lambda n: n["group"] < group)).alias("before"),
        joined(F.filter("run", lambda n: n["group"] > group)).alias("after"),
    )
    # Trees that one group covers have reached their root.
    done = F.col("width") <= size
    return met.select(
        "tree", "place", "width",
        F.when(done, F.col("own.node")).otherwise(F.sha2(joined(F.col("run")), 256)).alias("node"),
        F.when(done, F.col("own.path")).otherwise(F.concat("own.path", F.array(step))).alias("path"),
    )


def exchange(nodes: DataFrame, widest: int, fanout: int) -> DataFrame:
    """Butterfly exchange over ``tree, place, width, node``: the root and path of every node.

    ``width`` is the number of nodes of a tree and ``widest`` the largest.  Before each round
    ``span`` neighbouring places hold the hash of their common ancestor.  A place takes from each
    group beside its own the member at the same position; a shorter last group serves several.
    """
    state = nodes.withColumn("path", F.array().cast(PROOF))
    span = 1
    while span < widest:
        state = _swap(state, span, fanout)
        span *= fanout
    return state


def manifest(docs: DataFrame, carry: tuple[str, ...] = (), fanout: int = 2) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof`` of every document, and ``carried``, a struct of ``carry``.

    ``subroot`` is the root of the document's language; a null language is one of its own and
    comes first.  Rows with equal ids are leaves of their own, ordered by hash; null ids come
    first.  Columns other than ``FIELDS`` and ``carry`` are ignored.  No documents, no rows.
    """
    carried = F.struct(*[F.col(c) for c in carry]) if carry else F.struct(F.lit(None).cast("string").alias("nothing"))
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), "doc_id", document_hash().alias("leaf"), carried.alias("carried"))
    placed = numbered(leaves, ["tree"], ["doc_id", "leaf"])
    sizes = placed.groupBy(F.col("tree").alias("_tree")).agg(F.count(F.lit(1)).alias("leaves"))
    widest = sizes.agg(F.max("leaves")).first()[0] or 0
    height = 0
    while fanout ** (height + 1) <= BLOCK_LEAVES:
        height += 1
    held = fanout**height
    block = F.floor(F.col("_place") / F.lit(held)).alias("place")
    placed = placed.join(small_side(sizes), F.col("tree") == F.col("_tree")).select("*", block).drop("_tree")

    def sorted_leaves(rows: pa.Table) -> tuple[pa.Table, list[list[str]]]:
        rows = rows.sort_by("_place")
        return rows, _levels(rows["leaf"].to_pylist(), fanout, min(height, _height(rows["leaves"][0].as_py(), fanout)))

    def subtree(rows: pa.Table) -> pa.Table:
        rows, levels = sorted_leaves(rows)
        width = -(-rows["leaves"][0].as_py() // held)
        return pa.table({"tree": rows["tree"][:1], "place": rows["place"][:1], "width": [width], "node": levels[-1]})

    blocks = placed.select("tree", "place", "leaves", "_place", "leaf").groupBy("tree", "place")
    roots = blocks.applyInArrow(subtree, "tree string, place long, width long, node string")
    above = materialize(exchange(roots, -(-widest // held), fanout), "subtrees")

    trees = numbered(above.where("place = 0").select("tree", F.col("node").alias("subroot")), [], ["tree"], "place")
    n_trees = trees.count()
    tops = trees.select(F.lit("").alias("tree"), "place", F.lit(n_trees).cast("long").alias("width"), F.col("subroot").alias("node"))
    tops = exchange(tops, n_trees, fanout).select("place", F.col("node").alias("root"), F.col("path").alias("top"))
    tops = trees.join(tops, "place").select(F.col("tree").alias("_tree"), "subroot", "root", "top")
    paths = above.join(small_side(tops), F.col("tree") == F.col("_tree")).select(
        "tree", "place", "subroot", "root", F.concat("path", "top").alias("path")
    )

    def prove(rows: pa.Table, upper: pa.Table) -> pa.Table:
        rows, levels = sorted_leaves(rows)
        higher = upper["path"][0].as_py()
        before, after = [], []
        for i in range(rows.num_rows):
            for level in levels[:-1]:
                start = i - i % fanout
                before.append("".join(level[start:i]))
                after.append("".join(level[i + 1 : start + fanout]))
                i //= fanout
            before += [step["before"] for step in higher]
            after += [step["after"] for step in higher]
        steps = len(levels) - 1 + len(higher)
        offsets = pa.array(range(0, steps * rows.num_rows + 1, steps) if steps else [0] * (rows.num_rows + 1), pa.int32())
        pairs = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        same = {name: pa.array([upper[name][0].as_py()] * rows.num_rows, pa.string()) for name in ("subroot", "root")}
        proof = pa.ListArray.from_arrays(offsets, pairs)
        return pa.table({"doc_id": rows["doc_id"], "leaf": rows["leaf"], **same, "proof": proof, "carried": rows["carried"]})

    fields = placed.schema
    schema = StructType([fields["doc_id"], fields["leaf"]]).add("subroot", "string").add("root", "string").add("proof", PROOF)
    return placed.groupBy("tree", "place").cogroup(paths.groupBy("tree", "place")).applyInArrow(prove, schema.add(fields["carried"]))
