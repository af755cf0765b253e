"""Near-duplicate documents: BagMinHash signatures, banding, and exact verification.

A document is a multiset of its runs of five words. Each run owns random points in time,
as many on average as it occurs: a Poisson process over its weight, split at 1, 2, 4, 8
and so on, so that two documents share exactly the points under the smaller of their
weights. A point belongs to one place of the signature, and the earliest point there is
its value. Two signatures agree in a place with a probability equal to the weighted Jaccard similarity.

Documents whose signatures agree in a whole band are candidates. Within a band's group
no pairs are formed: every member is compared with the group's hub, the document that shares the most
groups with others. What is similar enough is linked and links are joined to classes.
Groups whose members still belong to different classes get another hub, until a round finds no link.
Then the different classes that still share a group are compared in full, block by block, so no
candidate goes unchecked unless its two documents share a class already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxfield.llm.common import Remembered, read_table, written

#: Words in a run, and the least weighted Jaccard similarity of near duplicates.
RUN_WORDS = 5
SIMILARITY = 0.8
#: Bands and their places: at similarity 0.8 a pair shares a band with probability 0.9995.
BANDS, BAND_PLACES = 25, 6
#: Documents of one group in a block; a task compares two blocks.
BLOCK_DOCUMENTS = 500
_PLACES = BANDS * BAND_PLACES
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_number(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.strip("\"'`.,;:!?()[]{}<>*#$%&|-_/\\").lower())


_BLANK = _word_number("")


class Runs:
    """Turns texts into hashed runs of words; remembers the words it has seen."""

    def __init__(self) -> None:
        self.number = Remembered(_word_number).__getitem__

    def of(self, text: str | None) -> np.ndarray:
        """A hash for every run of five words; one for a shorter text, none without words."""
        words = text.split() if text else []
        ids = np.fromiter(map(self.number, words), np.uint64, len(words))
        ids = ids[ids != np.uint64(_BLANK)]
        if not len(ids):
            return ids
        n = min(RUN_WORDS, len(ids))
        out = np.zeros(len(ids) - n + 1, dtype=np.uint64)
        for i in range(n):
            out = _mix(out + ids[i : len(ids) - n + 1 + i] + _GOLDEN)
        return out


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The BagMinHash signature of each (runs, weights) bag; bags must not be empty."""
    sizes = [len(runs) for runs, _ in bags]
    doc = np.repeat(np.arange(len(bags)), sizes)
    runs, weight = np.concatenate([b[0] for b in bags]), np.concatenate([b[1] for b in bags])
    total = np.bincount(doc, weight, len(bags))
    # Every run has the part of its weight up to 1, then 1 to 2, 2 to 4, 4 to 8, ...
    parts = [(np.arange(len(runs)), 0.0, 1.0)]
    low = 1.0
    while len(more := np.flatnonzero(weight > low)):
        parts.append((more, low, low))
        low *= 2
    row = np.concatenate([p[0] for p in parts])
    floor = np.concatenate([np.full(len(p[0]), p[1]) for p in parts])
    width = np.concatenate([np.full(len(p[0]), p[2]) for p in parts])
    seed = _mix(runs[row] + floor.astype(np.uint64) * _GOLDEN)
    out = np.full(len(bags) * _PLACES, np.inf)
    todo, span = np.ones(len(bags), dtype=bool), 8.0
    while todo.any():
        # All points up to a time by which most places have one; documents with gaps go on.
        until = np.where(todo, span * _PLACES / total, 0.0)
        live = np.flatnonzero(todo[doc[row]])
        time, step = np.zeros(len(live)), np.zeros(1, dtype=np.uint64)
        while len(live):
            step += _GOLDEN
            draw = _mix(seed[live] + step)
            time = time - np.log((draw >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / width[live]
            owner = doc[row[live]]
            on = time < until[owner]
            live, time, draw, owner = live[on], time[on], draw[on], owner[on]
            spread = _mix(draw ^ _GOLDEN)
            height = floor[live] + width[live] * ((spread >> np.uint64(32)).astype(float) * 2.0**-32)
            held = height < weight[row[live]]
            place = (spread & np.uint64(0xFFFFFFFF)) % np.uint64(_PLACES)
            np.minimum.at(out, owner[held] * _PLACES + place[held].astype(np.int64), time[held])
        todo = np.isinf(out.reshape(-1, _PLACES)).any(axis=1)
        span *= 2
    return out.reshape(-1, _PLACES)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One hash per band for each signature, different in every band."""
    bits = signature.view(np.uint64).reshape(len(signature), BANDS, BAND_PLACES)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bits.shape[:2])
    for i in range(BAND_PLACES):
        keys = _mix(keys * _GOLDEN + bits[:, :, i])
    return keys.view(np.int64)


def signed(docs: DataFrame) -> DataFrame:
    """doc_id, a digest of the whole multiset, and the band keys; both NULL without words."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = Runs()
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.iloc[first : first + 200]
                bags = [np.unique(runs.of(t), return_counts=True) for t in part["text"]]
                worded = [i for i, b in enumerate(bags) if len(b[0])]
                digests, keys = [None] * len(bags), [None] * len(bags)
                if worded:
                    found = band_keys(signatures([bags[i] for i in worded]))
                    for i, k in zip(worded, found):
                        digests[i] = xxhash.xxh3_128_digest(bags[i][0].tobytes() + bags[i][1].tobytes())
                        keys[i] = k
                yield pd.DataFrame({"doc_id": part["doc_id"], "digest": digests, "bands": keys})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    return rows.mapInPandas(sign, "doc_id long, digest binary, bands array<long>")


def bag_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """The weighted Jaccard similarity of two sorted multisets."""
    values, counts = np.unique(a, return_counts=True)
    others, more = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    both = np.minimum(counts[i], more[j]).sum()
    return float(both / (len(a) + len(b) - both))


def _stored_runs(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """The hashed runs of the documents in ``ids`` (one column, id), written once: id, runs.

    Repeated rows are still in it.
    """

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = Runs()
        for batch in batches:
            # 32 bits tell the runs of two documents apart well enough and halve the shuffle.
            batch["runs"] = [(runs.of(t) >> np.uint64(32)).astype("<u4").tobytes() for t in batch.pop("text")]
            yield batch

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    texts = _only(texts, ids)
    return written(texts.mapInPandas(bags, "id long, runs binary"), "duplicate-runs")


def _only(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Those of ``rows`` whose ``id`` is in ``ids``; few ids are broadcast, and then nothing else is shuffled.

    Spark knows how few they are before it plans the join, as they are written first.
    """
    return rows.join(written(ids.distinct(), "duplicate-ids"), "id", "left_semi")


def verified(pairs: DataFrame, stored: DataFrame) -> DataFrame:
    """Those of ``pairs`` (id, hub) that are similar enough, by the full multisets in ``stored`` (id, runs)."""

    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(
            [bag_similarity(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")) >= SIMILARITY for x, y in zip(a, b)],
            dtype=bool,
        )

    similar.__annotations__ = {"a": pd.Series, "b": pd.Series, "return": pd.Series}
    stored = stored.dropDuplicates(["id"])
    both = pairs.join(stored, "id").join(stored.select(F.col("id").alias("hub"), F.col("runs").alias("hub_runs")), "hub")
    return both.where(F.pandas_udf(similar, "boolean")("runs", "hub_runs")).select("id", "hub")


def connected(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: id, root.

    Alternates between pointing larger and smaller neighbours at the smallest one, which
    turns any component into a star within few rounds. Only minima are aggregated, so
    an id with very many links needs no task of its own.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("root")).where("id != root").distinct()
    edges, before = written(edges, "links"), None
    while True:
        both = edges.union(edges.select("root", "id"))
        least = both.groupBy("id").agg(F.least(F.min("root"), "id").alias("least"))
        larger = both.join(least, "id").where("root > id").select(F.col("root").alias("id"), F.col("least").alias("root"))
        larger = larger.distinct()
        least = larger.groupBy("id").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "id").where("root != least").select(F.col("root").alias("id"), F.col("least").alias("root"))
        edges = written(smaller.union(least).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of near duplicates of every document: doc_id, class_id.

    ``class_id`` is the smallest id in the class. Documents without near duplicates, and
    those that are NULL or hold no words, are classes of their own. Rows with a NULL id are left out,
    and repeated ids are one document.
    """
    table = written(signed(docs), "duplicate-bands")
    copies = written(
        table.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("id")), "duplicate-copies"
    )
    firsts = table.join(copies.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    keys = firsts.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = keys.join(shared, "band")
    weight = members.groupBy("id").agg(F.sum("size").alias("weight"))
    members = written(members.drop("size").join(weight, "id"), "duplicate-groups")

    stored = _stored_runs(members.select("id"), docs)
    tried = roots = None
    while not members.isEmpty():
        rank = F.struct("weight", (-F.col("id")).alias("order"))
        hubs = members.groupBy("band").agg(F.max_by("id", rank).alias("hub"))
        pairs = members.join(hubs, "band").where("id != hub").groupBy("id", "hub").agg(F.count("*").alias("bands"))
        if tried is None:
            # First only the hub that a document has most in common with.
            best = F.max_by("hub", F.struct("bands", (-F.col("hub")).alias("order"))).alias("hub")
            pairs = pairs.groupBy("id").agg(best)
        else:
            pairs = pairs.select("id", "hub").join(tried, ["id", "hub"], "left_anti")
            pairs = _with_root(_with_root(pairs, roots, "id"), roots, "hub").where("id_root != hub_root").select("id", "hub")
        pairs = written(pairs, "duplicate-pairs")
        # The first pairs need nearly all stored runs, later ones few.
        runs = stored if tried is None else _only(stored, pairs.select("id").union(pairs.select("hub")))
        found = written(verified(pairs, runs), "duplicate-links")
        if found.isEmpty() and tried is not None:
            last = written(_last_links(members, roots, table, stored), "duplicate-links")
            roots = roots if last.isEmpty() else connected(roots.union(last))
            break
        # Classes so far stand for all earlier links.
        roots = connected(found if roots is None else roots.union(found))
        # Groups that lie within one class are done; in the others a hub has had its turn.
        rooted = _with_root(members if tried is None else members.join(hubs.withColumnRenamed("hub", "id"), ["band", "id"], "left_anti"), roots, "id")
        mixed = rooted.groupBy("band").agg(F.min("id_root").alias("a"), F.max("id_root").alias("b")).where("a != b")
        members = written(rooted.drop("id_root").join(mixed.select("band"), "band", "left_semi"), "duplicate-groups")
        tried = pairs if tried is None else tried.union(pairs)

    classes = copies if roots is None else copies.join(roots, "id", "left")
    root = F.col("id") if roots is None else F.coalesce("root", "id")
    classes = classes.select("digest", root.alias("class_id"))
    ids = table.select("doc_id", "digest").distinct()
    return ids.join(classes, "digest", "left").groupBy("doc_id").agg(
        F.coalesce(F.min("class_id"), "doc_id").alias("class_id")
    )


def _last_links(members: DataFrame, roots: DataFrame, table: DataFrame, stored: DataFrame) -> DataFrame:
    """Links between different classes that share a group, found without forming pairs: id, hub.

    Each group is dealt into blocks of bounded size, and a task compares two blocks. Two
    documents are compared in the first band that they share, if their classes differ.
    """
    rooted = _with_root(members.select("band", "id"), roots, "id")
    blocks = members.groupBy("band").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    bands = table.select(F.col("doc_id").alias("id"), "bands").join(members.select("id").distinct(), "id", "left_semi")
    stored = _only(stored, members.select("id")).dropDuplicates(["id"]).join(bands.dropDuplicates(["id"]), "id")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (
        rooted.join(blocks, "band").withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "id_root")
    )

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        band, low, high = key
        bags = [np.unique(np.frombuffer(r, "<u4"), return_counts=True) for r in rows["runs"]]
        total = np.array([c.sum() for _, c in bags])
        shared, root = np.array(rows["bands"].tolist()), rows["id_root"].to_numpy()
        ids, block = rows["id"].to_numpy(), rows["own"].to_numpy()
        place = int(np.flatnonzero(shared[0] == band)[0])
        found = []
        for i in np.flatnonzero(block == low):
            # No pair is more similar than its smaller size is to its larger one.
            near = (root != root[i]) & (np.minimum(total, total[i]) >= SIMILARITY * np.maximum(total, total[i]))
            near &= (block == high) & ((ids > ids[i]) | (low != high))
            near = np.flatnonzero(near)
            near = near[~(shared[near, :place] == shared[i, :place]).any(axis=1)]
            if not len(near):
                continue
            runs, counts = (np.concatenate([bags[j][k] for j in near]) for k in (0, 1))
            at = np.minimum(np.searchsorted(bags[i][0], runs), len(bags[i][0]) - 1)
            both = np.where(bags[i][0][at] == runs, np.minimum(bags[i][1][at], counts), 0)
            both = np.add.reduceat(both, np.cumsum([0, *(len(bags[j][0]) for j in near[:-1])]))
            alike = both >= SIMILARITY * (total[near] + total[i] - both)
            found += [(ids[i], j) for j in ids[near[alike]]]
        return pd.DataFrame(found, columns=["id", "hub"])

    return dealt.join(stored, "id").groupBy("band", "low", "high").applyInPandas(compare, "id long, hub long")


def _with_root(rows: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    """Adds ``<column>_root``, the class that an id belongs to so far."""
    named = roots.select(F.col("id").alias(column), F.col("root").alias("__root"))
    joined = rows.join(named, column, "left")
    return joined.withColumn(f"{column}_root", F.coalesce("__root", column)).drop("__root")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest id, with all its columns.

    Of repeated rows with one id a single row stays. Rows with a NULL id stay.
    """
    classes = written(duplicate_classes(docs), "duplicate-classes")
    gone = classes.where("class_id != doc_id").select(F.col("doc_id").alias("__id"))
    key = docs["doc_id"].cast("long")
    kept = docs.join(gone, key == F.col("__id"), "left_anti")
    again = docs.groupBy(key.alias("__id")).count().where("count > 1 and __id is not null").select("__id")
    again = written(again, "duplicate-ids")
    if again.isEmpty():
        return kept
    once = kept.join(again, kept["doc_id"].cast("long") == F.col("__id"), "left_anti")
    return once.unionByName(kept.join(again, kept["doc_id"].cast("long") == F.col("__id"), "left_semi").dropDuplicates(["doc_id"]))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of near duplicates among all ``documents``."""
    return duplicate_classes(read_table(spark, tables_dir, "documents"))
