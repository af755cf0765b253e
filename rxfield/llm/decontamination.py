"""Benchmark decontamination: documents that hold a benchmark item, also with small edits.

Item and text are compared as sequences of words under edit distance. A random walk
(the CGK embedding) turns a sequence into a longer one by repeating words at random,
in the same way for all sequences; afterwards few edits mean few differing places. Some
places, drawn at random, then make a hash under which similar sequences often agree,
and enough repetitions with other walks and places reach the wanted recall. Windows as
long as an item are looked up that way, and what agrees is verified by its exact edit
distance.

Windows are only formed around a few words in a row that some item has too: as many, up
to four, as the allowed edits must leave together somewhere, so this loses nothing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxfield.llm.common import Remembered, read_table

#: Edits allowed, as a share of the item's words.
EDITS = 0.2
#: Places that make one hash, and how often a place of two similar windows agrees.
SAMPLED_PLACES = 2
PLACE_AGREEMENT = 0.5
RECALL = 0.99
#: Items with fewer words must occur without any edit.
LEAST_WORDS = 8
#: Items with fewer words are ordinary language; they count only where they are a whole text.
LEAST_PHRASE = 4
#: Bytes of item text that are compared with the documents at a time.
BLOCK_BYTES = 16_000_000
_MOST_GRAM = 4
_END = "\"'`.,;:!?()[]{}<>*#$%&|-_/\\"


def words_of(text: str | None) -> list[str]:
    """Words in lower case, without the marks around them."""
    return [w for w in (x.strip(_END).lower() for x in (text or "").split()) if w]


def repetitions(recall: float = RECALL) -> int:
    """How many hashes find a similar window with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - PLACE_AGREEMENT**SAMPLED_PLACES))


def allowed_edits(words: int) -> int:
    """Edits that an item of so many words may have."""
    return int(EDITS * words) if words >= LEAST_WORDS else 0


def gram_words(words: int) -> int:
    """Words in a row, at most four, that every allowed edit of an item leaves somewhere."""
    edits = allowed_edits(words)
    return min(_MOST_GRAM, math.ceil((words - edits) / (edits + 1)))


def walk_hashes(windows: np.ndarray, seed: int) -> np.ndarray:
    """One hash for each row of word numbers: sampled places of its random walk.

    At each step the walk writes the current word, then a coin that depends on the step
    and the word decides whether it moves on to the next one.
    """
    count, length = windows.shape
    rng = np.random.default_rng([seed, length])
    # Later places agree less often, as edits add up; the walk needs two steps a word.
    places = np.sort(rng.choice(2 * length, SAMPLED_PLACES, replace=False))
    salts = rng.integers(1, 1 << 62, places[-1] + 1, dtype=np.uint64) | np.uint64(1)
    padded = np.concatenate([windows, np.full((count, 1), -1)], axis=1).astype(np.int64)
    at, rows = np.zeros(count, dtype=np.int64), np.arange(count)
    out = np.zeros(count, dtype=np.uint64)
    for step, salt in enumerate(salts):
        word = padded[rows, at].view(np.uint64)
        if step in places:
            out = (out ^ word) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
        coin = (((word + np.uint64(7)) * salt) >> np.uint64(61)) & np.uint64(1)
        at = np.minimum(at + coin.astype(np.int64), length)
    return out


def best_place(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The fewest edits that turn some part of ``text`` into ``item``, and where it ends."""
    steps = np.arange(len(item) + 1)
    column, best = steps.copy(), (len(item), 0)
    for end, word in enumerate(text, 1):
        new = np.minimum(column + 1, np.concatenate([[0], column[:-1] + (item != word)]))
        new[0] = 0
        # Deletions within the item: each place is at most one more than the one before.
        column = np.minimum.accumulate(new - steps) + steps
        if column[-1] < best[0]:
            best = int(column[-1]), end
    return best


def _grams(ids: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` words in a row."""
    if len(ids) < size:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(len(ids) - size + 1, dtype=np.uint64)
    for i in range(size):
        out = (out + ids[i : len(ids) - size + 1 + i].astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out


class ItemIndex:
    """Benchmark items by their grams and by the hashes of their random walks."""

    def __init__(self, item_ids: list, texts: list[str]):
        words = [words_of(t) for t in texts]
        kept = [i for i, w in enumerate(words) if w]
        self.item_ids = [item_ids[i] for i in kept]
        numbers: dict[str, int] = {}
        self.items = [np.array([numbers.setdefault(w, len(numbers) + 1) for w in words[i]]) for i in kept]
        self.numbers = numbers
        self.hashes = repetitions()
        self.lengths: dict[int, dict[int, set[int]]] = defaultdict(dict)
        for item in self.items:
            size = gram_words(len(item))
            for g in _grams(item, size).tolist():
                self.lengths[size].setdefault(g, set()).add(len(item))
        self.grams = {size: np.array(sorted(found), dtype=np.uint64) for size, found in self.lengths.items()}
        self.buckets: dict[tuple, list[int]] = defaultdict(list)
        by_length: dict[int, list[int]] = defaultdict(list)
        for i, item in enumerate(self.items):
            by_length[len(item)].append(i)
        for length, group in by_length.items():
            stacked = np.stack([self.items[i] for i in group])
            for seed in range(self.hashes):
                for i, h in zip(group, walk_hashes(stacked, seed).tolist()):
                    self.buckets[length, seed, h].append(i)

    def number_of(self, word: str) -> int:
        """The number of a word as it stands in a text; 0 if no item has it, -1 if it is none."""
        word = word.strip(_END).lower()
        return self.numbers.get(word, 0) if word else -1

    def leaks(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, edits, end) for every item that one of the texts, given as word numbers, holds."""
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        if not self.grams or not bounds[-1]:
            return
        ids = np.concatenate(texts)
        starts: dict[int, set[int]] = defaultdict(set)
        for size, known in self.grams.items():
            grams = _grams(ids, size)
            near = np.searchsorted(known, grams)
            hits = np.flatnonzero(known[np.minimum(near, len(known) - 1)] == grams)
            owners = np.searchsorted(bounds, hits, side="right") - 1
            for at, low, high in zip(hits.tolist(), bounds[owners].tolist(), bounds[owners + 1].tolist()):
                for length in self.lengths[size][int(grams[at])]:
                    if length >= LEAST_PHRASE or length == high - low:
                        starts[length].update(range(max(low, at + size - length), at + 1))
        found: dict[tuple[int, int], set[int]] = defaultdict(set)
        for length, places in starts.items():
            at = np.array(sorted(places))
            owner = (np.searchsorted(bounds, at, side="right") - 1).tolist()
            padded = np.concatenate([ids, np.zeros(length, dtype=ids.dtype)])
            for first in range(0, len(at), 20_000):
                part = at[first : first + 20_000]
                windows = padded[part[:, None] + np.arange(length)]
                for seed in range(self.hashes):
                    for i, h in enumerate(walk_hashes(windows, seed).tolist(), first):
                        for item in self.buckets.get((length, seed, h), ()):
                            found[owner[i], item].add(int(at[i]))
        for (text, item), places in sorted(found.items()):
            words, low, high = self.items[item], bounds[text], bounds[text + 1]
            allowed = allowed_edits(len(words))
            best, reach = None, -1
            for place in sorted(places):
                if place < reach:
                    continue
                # One comparison covers all windows that start within an item's length.
                start, reach = max(low, place - allowed), place + len(words)
                edits, end = best_place(words, ids[start : min(high, reach + len(words) + allowed)])
                if edits <= allowed and (best is None or edits < best[0]):
                    best = edits, int(start - low + end)
            if best:
                yield text, item, *best


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document and benchmark item that it holds: doc_id, item_id, edits, item_words, end_word.

    An item counts as held if at most a fifth of its words need an edit. Items of fewer than
    eight words must occur unchanged, and those of fewer than four be the whole text. ``end_word`` is
    the number of the text's words up to the end of the closest match. Large benchmarks are compared block by
    block, so what tasks hold of them is bounded. Items that are NULL or have no
    words are left out; NULL and empty documents hold nothing; repeated rows
    are reported each time.
    """
    items = benchmark.select("item_id", F.col("text").cast("string")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").toPandas()
        part = _leaks_of(docs, rows["item_id"].tolist(), rows["text"].tolist())
        found = part if found is None else found.unionByName(part)
    return found


def _leaks_of(docs: DataFrame, item_ids: list, texts: list[str]) -> DataFrame:
    stored = docs.sparkSession.sparkContext.broadcast((item_ids, texts))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = ItemIndex(*stored.value)
        number = Remembered(index.number_of).__getitem__
        for batch in batches:
            rows = []
            for first in range(0, len(batch), 4000):
                part, texts = batch.iloc[first : first + 4000], []
                for text in part["text"]:
                    words = text.split() if text else []
                    ids = np.fromiter(map(number, words), np.int64, len(words))
                    texts.append(ids[ids >= 0])
                doc_ids = part["doc_id"].tolist()
                for text, item, edits, end in index.leaks(texts):
                    rows.append((doc_ids[text], index.item_ids[item], edits, len(index.items[item]), end))
            out = pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "item_words", "end_word"])
            yield out.astype({"doc_id": "Int64", "item_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        search, "doc_id long, item_id long, edits int, item_words int, end_word int"
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns.

    Rows with a NULL id stay, since a leak in them cannot be traced to a document.
    """
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id").alias("__leaked")).distinct()
    return docs.join(leaked, docs["doc_id"].cast("long") == F.col("__leaked"), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in all ``documents``, one row per document and item."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
