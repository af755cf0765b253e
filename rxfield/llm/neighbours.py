"""Nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is trained on a bounded sample and every vector is filed under one of its
leaves. A query walks the tree best bin first: a priority queue always opens the node
whose centre has the largest inner product with the query. How many leaves it visits is
calibrated: for some queries the true neighbours are found by comparing them with all vectors,
and the visits are widened until the leaves hold the wanted share of those.

Equal vectors are filed once, with their smallest ids. A task compares one slice of the
queries with one tile, a bounded number of vectors from neighbouring leaves, and returns a
single list for each query. So neither a frequent vector nor a dense region ends up in one
task, and what is shuffled does not grow with the number of leaves a query visits.

Vectors that lie evenly in all directions leave little to skip: the wanted share of true
neighbours is then spread over most leaves, and the calibrated visits show it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxfield.llm.common import read_table, written

#: Neighbours returned for a query.
NEIGHBOURS = 20
#: Vectors the tree is trained on at most.
TRAINING_VECTORS = 20_000
#: Vectors that a leaf should hold.
LEAF_VECTORS = 512
#: Most vector components in one tile: 16 MB in double precision.
TILE_VALUES = 1 << 21
#: Queries that a task compares with its tile.
SLICE_QUERIES = 1024
BRANCHES = 8
#: Share of true neighbours that the calibrated visits must find, and the queries it is measured on.
RECALL = 0.97
CALIBRATION_QUERIES = 200


@dataclass(frozen=True)
class Tree:
    """Inner nodes as (centres, children); a child below 0 is leaf ``-child - 1``."""

    nodes: list[tuple[np.ndarray, list[int]]]
    leaves: int

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: down the tree to the nearest centre."""
        out = np.zeros(len(vectors), dtype=np.int64)
        todo = [(0, np.arange(len(vectors)))] if self.nodes else []
        while todo:
            node, rows = todo.pop()
            centres, children = self.nodes[node]
            nearest = _nearest(vectors[rows], centres)
            for i, child in enumerate(children):
                part = rows[nearest == i]
                if child < 0:
                    out[part] = -child - 1
                elif len(part):
                    todo.append((child, part))
        return out

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising first."""
        if not self.nodes:
            yield 0
            return
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -node - 1
                continue
            centres, children = self.nodes[node]
            for value, child in zip((-(centres @ query)).tolist(), children):
                heapq.heappush(queue, (value, child))


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.einsum("ij,ij->i", centres, centres) / 2 - vectors @ centres.T).argmin(axis=1)


def train_tree(sample: np.ndarray, leaf_size: int, seed: int = 1) -> Tree:
    """Splits ``sample`` by k-means, again and again, until parts hold at most ``leaf_size``."""
    rng = np.random.default_rng(seed)
    nodes: list = []
    leaves = 0

    def grow(part: np.ndarray) -> int:
        nonlocal leaves
        if len(part) > leaf_size:
            centres = part[rng.choice(len(part), BRANCHES, replace=False)] if len(part) > BRANCHES else part
            for _ in range(12):
                near = _nearest(part, centres)
                centres = np.array([part[near == i].mean(axis=0) for i in np.unique(near)])
            near = _nearest(part, centres)
            parts = [part[near == i] for i in range(len(centres))]
            if sum(map(bool, map(len, parts))) > 1:
                node = len(nodes)
                nodes.append(None)
                nodes[node] = (centres, [grow(p) for p in parts])
                return node
        leaves += 1
        return -leaves

    grow(sample)
    return Tree(nodes, leaves)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that can be compared.

    Left out are NULL ids and vectors, zero vectors, those with a NULL or non-finite
    component, and those whose length differs from the most frequent one.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    zero = F.forall("embedding", lambda x: x == 0)
    rows = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite & ~zero)
    sizes = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (sizes["n"] if sizes else 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64).reshape(len(column), -1)


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """For each row, the columns of its ``most`` largest scores in any order; the smaller id wins a tie.

    ``ids`` holds the id behind each score. Rows have at least ``most`` columns.
    """
    best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
    taken = np.take_along_axis(scores, best, axis=1)
    last = taken.min(axis=1, keepdims=True)
    tied = (scores == last).sum(axis=1) > (taken == last).sum(axis=1)
    for row in np.flatnonzero(tied & np.isfinite(last[:, 0])):
        best[row] = np.lexsort((ids[row], -scores[row]))[:most]
    return best


def _visits(tree: Tree, filed: DataFrame, queries: DataFrame, k: int, recall: float) -> int:
    """The fewest leaves to visit so that ``recall`` of the true neighbours lie in them."""
    chosen = queries.orderBy(F.xxhash64("first_id"), "first_id").limit(CALIBRATION_QUERIES).toPandas()
    asked = _matrix(chosen["embedding"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                ids, leaf = batch["first_id"].to_numpy(), batch["leaf"].to_numpy()
                scores = asked @ _matrix(batch["embedding"]).T
                near = _best(scores, np.broadcast_to(ids, scores.shape), min(k, len(ids)))
                q = np.repeat(np.arange(len(asked)), near.shape[1])
                at = near.ravel()
                yield pd.DataFrame({"q": q, "leaf": leaf[at], "id": ids[at], "score": scores[q, at]})

    nearest = Window.partitionBy("q").orderBy(F.desc("score"), "id")
    true = (
        filed.select("first_id", "leaf", "embedding").mapInPandas(compare, "q int, leaf long, id long, score double")
        .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).toPandas()
    )
    place = [{leaf: i for i, leaf in enumerate(tree.best_bins(q))} for q in asked]
    needed = sorted(place[q][leaf] + 1 for q, leaf in zip(true["q"], true["leaf"]))
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]


def _tiles(leaf_sizes: dict[int, int], most: int) -> dict[int, tuple[int, int]]:
    """The first tile of each leaf and how many it takes.

    Leaves that follow each other in the tree share a tile while it holds at most ``most``
    vectors; a larger leaf is dealt over tiles of its own.
    """
    tiles, tile, held = {}, 0, 0
    for leaf, size in sorted(leaf_sizes.items()):
        if held and held + size > most:
            tile, held = tile + 1, 0
        parts = -(-size // most)
        tiles[leaf] = (tile, parts)
        if parts > 1:
            tile += parts
        else:
            held += size
    return tiles


def _compare_tile(asked: pd.DataFrame, held: pd.DataFrame, most: int) -> pd.DataFrame:
    """The ``most`` nearest of the ``held`` vectors for each query, among the leaves it visits."""
    if not len(asked) or not len(held):
        return pd.DataFrame({"query": [], "near": []})
    held = held.sort_values("leaf")
    ids, copies, vectors = held["first_id"].to_numpy(), held["ids"].tolist(), _matrix(held["embedding"])
    leaves, starts = np.unique(held["leaf"].to_numpy(), return_index=True)
    queries = _matrix(asked["vector"])
    visitor = np.repeat(np.arange(len(asked)), asked["leaves"].map(len))
    visited = np.concatenate(asked["leaves"].tolist())
    scores = np.full((len(asked), most), -np.inf)
    places = np.zeros((len(asked), most), dtype=np.int64)
    for leaf, start, end in zip(leaves, starts, [*starts[1:], len(held)]):
        who = visitor[visited == leaf]
        both = np.hstack([scores[who], queries[who] @ vectors[start:end].T])
        where = np.hstack([places[who], np.broadcast_to(np.arange(start, end), (len(who), end - start))])
        best = _best(both, ids[where], most)
        scores[who], places[who] = np.take_along_axis(both, best, 1), np.take_along_axis(where, best, 1)
    near = []
    for row_scores, row_places in zip(scores.tolist(), places.tolist()):
        found = [(s, v) for s, at in zip(row_scores, row_places) if s > -np.inf for v in copies[at]]
        found.sort(key=lambda x: (-x[0], x[1]))
        near.append([{"score": s, "vec_id": v} for s, v in found[:most]])
    return pd.DataFrame({"query": asked["query"], "near": near})


def nearest_neighbours(
    vectors: DataFrame, is_query: F.Column, k: int = NEIGHBOURS, recall: float = RECALL
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row that ``is_query`` marks.

    ``is_query`` is a condition on vec_id. Returns query_id, rank (from 1), vec_id and
    score, nearest first; equal scores are ordered by vec_id. A query is not its own
    neighbour. If there are fewer than ``k`` other vectors, all are returned. Repeated
    rows count once. Rows that :func:`usable_vectors` leaves out take no part.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors).distinct()
    # One row for each different vector, with the k + 1 smallest ids that have it.
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = written(
        rows.withColumn("copy", F.row_number().over(by_id)).where(F.col("copy") <= k + 1)
        .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
        .withColumn("first_id", F.col("ids")[0]),
        "neighbour-vectors",
    )
    n = distinct.count()
    result = "query_id long, rank int, vec_id long, score double"
    if not n:
        return spark.createDataFrame([], result)
    sample = distinct.orderBy(F.xxhash64("first_id"), "first_id").limit(TRAINING_VECTORS).select("embedding").toPandas()
    tree = train_tree(_matrix(sample["embedding"]), max(8, LEAF_VECTORS * len(sample) // n))

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["leaf"] = tree.leaf_of(_matrix(batch["embedding"])) if len(batch) else 0
            yield batch

    fields = f"embedding {distinct.schema['embedding'].dataType.simpleString()}, ids array<long>, first_id long"
    filed = written(distinct.mapInPandas(file, f"{fields}, leaf long"), "neighbour-leaves")
    # At most one row per leaf, and leaves are fewer than the training vectors.
    sizes = filed.groupBy("leaf").agg(F.count("*").alias("vectors"), F.sum(F.size("ids")).alias("ids")).toPandas()
    width = len(sample["embedding"][0])
    tiles = _tiles({int(a): int(b) for a, b in zip(sizes["leaf"], sizes["vectors"])}, max(1, TILE_VALUES // width))
    ids_in = dict(zip(sizes["leaf"], sizes["ids"]))

    asking = rows.where(is_query).join(distinct.select("embedding", "first_id"), "embedding").select("vec_id", "first_id")
    asking = written(asking, "neighbour-queries")
    queries = filed.join(asking.select("first_id").distinct(), "first_id", "left_semi").select("first_id", "embedding")
    if queries.isEmpty():
        return spark.createDataFrame([], result)
    visits = _visits(tree, filed, queries, k, recall)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for query, vector in zip(batch["first_id"], batch["embedding"]):
                bins, seen = {}, 0
                for i, leaf in enumerate(tree.best_bins(np.asarray(vector, dtype=np.float64))):
                    if i >= visits and seen > k:
                        break
                    seen += ids_in.get(leaf, 0)
                    first, parts = tiles.get(leaf, (0, 0))
                    for tile in range(first, first + parts):
                        bins.setdefault(tile, []).append(leaf)
                rows += [(query, vector, tile, leaves) for tile, leaves in bins.items()]
            yield pd.DataFrame(rows, columns=["query", "vector", "tile", "leaves"])

    kind = distinct.schema["embedding"].dataType.simpleString()
    routed = written(
        queries.mapInPandas(route, f"query long, vector {kind}, tile int, leaves array<long>"), "neighbour-routes"
    )
    # One row for each tile, as a small lookup table, and one for each leaf.
    slices = routed.groupBy("tile").agg(F.ceil(F.count("*") / SLICE_QUERIES).cast("int").alias("slices"))
    tile_table = spark.createDataFrame([(a, *b) for a, b in tiles.items()], "leaf long, first int, parts int")
    held = (
        filed.join(F.broadcast(tile_table), "leaf")
        .withColumn("tile", F.col("first") + F.pmod(F.xxhash64("first_id"), "parts").cast("int"))
        .join(F.broadcast(slices), "tile")
        .select("tile", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "leaf", "first_id", "ids", "embedding")
    )
    asked = routed.join(F.broadcast(slices), "tile").withColumn("slice", F.pmod(F.xxhash64("query"), "slices").cast("int"))
    found = (
        asked.groupBy("tile", "slice").cogroup(held.groupBy("tile", "slice"))
        .applyInPandas(
            lambda asked, held: _compare_tile(asked, held, k + 1),
            "query long, near array<struct<score: double, vec_id: long>>",
        )
        .select("query", F.inline("near"))
    )
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = (
        found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
        .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    )
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (
        asking.select(F.col("vec_id").alias("query_id"), F.col("first_id").alias("query"))
        .join(best, "query").select("query_id", F.posexplode(others).alias("at", "found"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", "found.score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` for every vector whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
