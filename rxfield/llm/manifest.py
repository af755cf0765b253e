"""A Merkle manifest of a table: one digest that vouches for every row, and a proof for each.

A row's digest is a leaf. Leaves are grouped into trees, one for each value of a column,
and ordered by id; every 8 neighbours are digested into one node until a single one, the subroot,
is left. The subroots form a tree of their own, and its root stands for the whole table.
A row's proof lists the digests beside its path to the root, so that anyone who knows the
root can check one row without reading the others.

Only every third level is stored, as blocks of up to 512 aligned nodes. What lies between
is recomputed from a block when a parent or a proof needs it, and then forgotten. A block
is one row, so neither a hot tree nor a large table ever gathers in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxfield.llm.common import written

#: Children of a node, levels from one stored level to the next, and nodes in a stored block.
ARITY, STRIDE = 8, 3
BLOCK = ARITY**STRIDE

_PATH = "path array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for NULL, else the UTF-8 length, a colon and the text."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _digest(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def rebuilt(nodes: list[str], total: int) -> list[list[str]]:
    """A block's levels, from its stored ``nodes`` to the node above them that is stored next.

    ``total`` is the number of nodes on the stored level in the whole tree; no level is
    built above the tree's root.
    """
    levels = [nodes]
    while total > 1 and len(levels) <= STRIDE:
        below, total = levels[-1], -(-total // ARITY)
        levels.append([_digest(below[i : i + ARITY]) for i in range(0, len(below), ARITY)])
    return levels


@dataclass
class Forest:
    """Stored blocks of some trees, lowest level first, and the root of each tree."""

    levels: list[DataFrame]
    roots: DataFrame


def _mapped(df: DataFrame, function, schema: str) -> DataFrame:
    """``function`` from a row to its result rows, both dictionaries, over all of ``df``."""
    kind = StructType.fromDDL(schema)
    arrow = to_arrow_schema(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One row at a time: a row is a block, and its proofs are much larger than itself.
            for i in range(batch.num_rows):
                rows = function(batch.slice(i, 1).to_pylist()[0])
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return df.mapInArrow(run, kind)


def _positions(leaves: DataFrame) -> DataFrame:
    """Adds each leaf's ``position`` in its tree, by id and digest, and the tree's ``total``.

    Leaves are dealt into sorted ranges and numbered there; only the count of each range
    is gathered to know how many leaves lie before it.
    """
    ranges = leaves.repartitionByRange("tree", "id", "node").sortWithinPartitions("tree", "id", "node")
    numbered = written(ranges.withColumn("number", F.monotonically_increasing_id()), "manifest-order")
    numbered = numbered.withColumn("range", F.shiftright("number", 33))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    counts = (
        numbered.groupBy("tree", "range")
        .agg(F.count("*").alias("n"), F.min("number").alias("first"))
        .withColumns({"before": F.coalesce(before, F.lit(0)), "total": F.sum("n").over(tree)})
    )
    position = F.col("before") + F.col("number") - F.col("first")
    return numbered.join(counts, ["tree", "range"]).select(*leaves.columns, position.alias("position"), "total")


def plant(leaves: DataFrame) -> Forest:
    """Builds the trees over ``leaves``: tree, id, node (the digest) and claim.

    ``tree`` must not be NULL. Trees may differ in size as they like; a tree of one leaf
    has that leaf as its root.
    """
    nodes, levels = _positions(leaves), []
    kind = leaves.schema["id"].dataType.simpleString()

    def top(block: dict) -> list[dict]:
        node = rebuilt([n["node"] for n in block["nodes"]], block["total"])[-1][0]
        total = -(-block["total"] // BLOCK)
        return [dict(tree=block["tree"], id=None, node=node, claim=None, position=block["block"], total=total)]

    while True:
        member = F.struct("position", "id", "node", "claim")
        blocks = nodes.groupBy("tree", "total", F.floor(F.col("position") / BLOCK).alias("block")).agg(
            F.array_sort(F.collect_list(member)).alias("nodes")
        )
        levels.append(written(blocks, "manifest-level"))
        nodes = _mapped(
            levels[-1], top, f"tree string, id {kind}, node string, claim string, position long, total long"
        )
        if (levels[-1].agg(F.max("total")).first()[0] or 0) <= BLOCK:
            return Forest(levels, written(nodes.select("tree", "node"), "manifest-roots"))


def proofs(forest: Forest, above: DataFrame) -> DataFrame:
    """Each leaf's tree, id, node, claim and ``path``: the digests before and after it, level by level.

    ``above`` holds the path that goes on from each tree's root, as tree and path.
    """
    above = above.select("tree", F.lit(0).cast("long").alias("block"), "path")
    kind = forest.levels[0].schema["nodes"].dataType.elementType["id"].dataType.simpleString()

    def climb(block: dict) -> list[dict]:
        nodes, rest, rows = block["nodes"], block["path"], []
        levels = rebuilt([n["node"] for n in nodes], block["total"])[:-1]
        for i, n in enumerate(nodes):
            path = []
            for level in levels:
                start = i - i % ARITY
                path.append(
                    {"before": "".join(level[start:i]), "after": "".join(level[i + 1 : start + ARITY])}
                )
                i //= ARITY
            rows.append(
                dict(tree=block["tree"], block=n["position"], id=n["id"], node=n["node"], claim=n["claim"],
                     path=path + rest)
            )
        return rows

    for blocks in reversed(forest.levels):
        schema = f"tree string, block long, id {kind}, node string, claim string, {_PATH}"
        above = _mapped(blocks.join(above.select("tree", "block", "path"), ["tree", "block"]), climb, schema)
    return above.drop("block")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside.before, node, beside.after), 256))


def audit(docs: DataFrame, tree: Column, columns: list[str], received: dict[str, Column] | None = None) -> DataFrame:
    """Builds the manifest of ``docs`` and checks a received copy of each row against it.

    ``columns`` are digested, the first being the id that orders a tree's leaves; ``tree``
    chooses the tree, NULL being one of its own that comes first. ``received`` gives the
    values of the copy where they may differ. Returns the id and for each row its leaf, subroot,
    root, the digest of its proof, the root that follows from the copy, and ``verified``:
    whether that is the manifest's. Repeated rows are leaves of their own, NULL ids
    come first, and an empty table gives an empty result.
    """
    own = [F.col(c) for c in columns]
    changed = row_digest(*[(received or {}).get(c, F.col(c)) for c in columns])
    name = F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit(""))
    leaves = docs.select(
        name.alias("tree"), own[0].alias("id"), row_digest(*own).alias("node"),
        (changed if received else F.lit(None).cast("string")).alias("claim"),
    )
    forest = plant(written(leaves, "manifest-leaves"))
    crown = plant(forest.roots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "node",
                                      F.lit(None).cast("string").alias("claim")))
    top = crown.roots.first()
    ends = crown.levels[0].select(F.lit("").alias("tree"), F.array().cast(_PATH.split(" ", 1)[1]).alias("path")).limit(1)
    subroots = proofs(crown, ends).select(F.col("id").alias("tree"), F.col("node").alias("subroot"), "path")
    root = F.lit(top["node"] if top else None).cast("string")
    beside = F.array_join(F.transform("path", lambda b: F.concat(b.before, b.after)), "")
    return (
        proofs(forest, subroots.select("tree", "path"))
        .join(subroots.select("tree", "subroot"), "tree")
        .select(
            F.col("id").alias(columns[0]), F.col("node").alias("leaf"), "subroot", root.alias("root"),
            F.sha2(beside, 256).alias("proof_sha256"),
            folded(F.coalesce("claim", "node"), F.col("path")).alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
