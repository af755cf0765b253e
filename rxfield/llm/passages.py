"""Removal of passages that repeat across documents, found as runs of sentences.

Texts are cut into sentences and clauses, and long clauses where their words say so, so
that a passage is cut alike wherever it stands. Every run of
several consecutive ones is hashed, and equal hashes are brought together over the
whole corpus. A run that occurs more than once stays where it comes first, by document
id and place; everywhere else the sentences it covers are cut out.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxfield.llm.common import read_table, written

#: A run has at least so many pieces and words; shorter repeats are ordinary language.
RUN_PIECES = 3
RUN_WORDS = 20
#: A clause with more words is cut again, into pieces of at most so many words.
PIECE_WORDS = 12

#: Bits for each repeated hash in the map that tells which runs to locate, and bits it has at most.
BITS_PER_HASH, MOST_BITS = 16, 1 << 29
#: Bytes of the map that Spark's bitmap functions build at a time.
_MAP_PART = 4096

#: Longer than any text.
_REST = 2_000_000_000
_MARKS = ".,;:!?\n。、，；：！？．｡､।॥،؛؟۔።፣"
_ENDS = _MARKS + " \t\r"
_PIECES = re.compile(rf"[^{_MARKS}]*[{_MARKS}]+\s*|[^{_MARKS}]+")
#: Scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese. Two characters count as a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_CHARACTER = re.compile(f"[{_UNSPACED}]")
_BLANKS = r" \t\n\r\f\v"
_WORDS = re.compile(rf"[{_BLANKS}]*[^{_BLANKS}]+[{_BLANKS}]*")
_MIXED_WORDS = re.compile(rf"[{_BLANKS}]*(?:[{_UNSPACED}]|[^{_BLANKS}{_UNSPACED}]+)[{_BLANKS}]*")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def is_unspaced(text: str) -> bool:
    """Whether the text holds characters of a script without spaces."""
    return not text.isascii() and _CHARACTER.search(text) is not None


def half_words(text: str) -> int:
    """Twice the number of words, in a text that may hold scripts without spaces."""
    rest, characters = _CHARACTER.subn(" ", text)
    return characters + 2 * len(rest.split())


def clause_pieces(clause: str, unspaced: bool) -> list[str]:
    """A long clause, cut between the two words with the lowest hash of every window of places.

    So what stands before a passage moves no cuts but those among the passage's first words.
    """
    words = (_MIXED_WORDS if unspaced else _WORDS).findall(clause) or [clause]
    plain = [w.strip().encode("utf-8", "replace") for w in words] if unspaced else clause.lower().encode("utf-8", "replace").split()
    hashes = [zlib.crc32(b, zlib.crc32(a)) for a, b in zip(plain, plain[1:])]
    cuts, lowest = [0], -1
    for first in range(len(hashes) - PIECE_WORDS + 1):
        last = first + PIECE_WORDS - 1
        if lowest < first:
            lowest = min(range(first, last + 1), key=hashes.__getitem__)
        elif hashes[last] < hashes[lowest]:
            lowest = last
        else:
            continue
        cuts.append(lowest + 1)
    return ["".join(words[i:j]) for i, j in zip(cuts, [*cuts[1:], len(words)])]


def text_pieces(text: str) -> list[str]:
    """The text cut into sentences and clauses; joined again they are the text."""
    out = []
    unspaced = is_unspaced(text)
    for piece in _PIECES.findall(text):
        if piece.count(" ") > PIECE_WORDS or (unspaced and half_words(piece) > 2 * PIECE_WORDS):
            out += clause_pieces(piece, unspaced)
        else:
            out.append(piece)
    return out


def sentence_runs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, first character and end of every run of sentences in a text.

    From each piece the shortest run that is long enough goes on, and to each piece the
    shortest one leads up, so runs reach both ends of a repeated passage. Case, white
    space and marks at the ends of a piece do not count.
    """
    pieces = text_pieces(text)
    n = len(pieces)
    if n < RUN_PIECES:
        return np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter((digest(p.strip(_ENDS).lower()) for p in pieces), np.uint64, n)
    counts = [half_words(p) for p in pieces] if is_unspaced(text) else [2 * len(p.split()) for p in pieces]
    words = np.concatenate([[0], np.cumsum(counts)])
    ends = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
    powers = np.full(n + 1, _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:n])])
    at = np.arange(n + 1)
    onward = np.maximum(np.searchsorted(words, words + 2 * RUN_WORDS), at + RUN_PIECES)
    back = np.minimum(np.searchsorted(words, words - 2 * RUN_WORDS, side="right") - 1, at - RUN_PIECES)
    first = np.concatenate([at[onward <= n], back[back >= 0]])
    last = np.concatenate([onward[onward <= n], at[back >= 0]])
    runs = np.unique(first * (n + 1) + last)
    first, last = runs // (n + 1), runs % (n + 1)
    inverse = np.full(n + 1, _INVERSE)
    inverse[0] = 1
    inverse = np.multiply.accumulate(inverse)
    # The sum over a run, moved to the text's start, no longer depends on its place.
    keys = (sums[last] - sums[first]) * inverse[first]
    return keys.view(np.int64), ends[first].astype(np.int32), ends[last].astype(np.int32)


def hash_map(hashes: DataFrame) -> np.ndarray:
    """A bit map in which every hash in ``hashes`` (one column, run, no value twice) has its bit set.

    Its size follows the number of hashes, up to 64 MB. In a fuller map more other hashes
    find a bit set, so it may let too much through, but never too little.
    """
    size = min(MOST_BITS, 1 << max(20, (BITS_PER_HASH * hashes.count()).bit_length()))
    bit = F.col("run").bitwiseAND(F.lit(size - 1))
    place = bit.bitwiseAND(F.lit(8 * _MAP_PART - 1))
    parts = hashes.groupBy(F.floor(bit / (8 * _MAP_PART)).alias("part")).agg(F.bitmap_construct_agg(place).alias("bits"))
    out = np.zeros((size // 8 // _MAP_PART, _MAP_PART), np.uint8)
    for row in parts.toLocalIterator():
        out[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1)


def in_map(held: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each hash, whether its bit in the map is set."""
    bit = hashes & (8 * len(held) - 1)
    return (held[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def repeated_passages(docs: DataFrame) -> DataFrame:
    """What stays of each document that repeats others: doc_id and ``kept``.

    ``kept`` holds (start, length) ranges of characters. Documents that stay whole are
    not returned. First only hashes are counted; then the runs whose hash seems to
    repeat are located, so most runs never leave the task that reads their text.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list]]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.iloc[first : first + 256]
                yield part["doc_id"].to_numpy(), [sentence_runs(t) for t in part["text"]]

    def hashes_only(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, runs in hashed(batches):
            yield pd.DataFrame({"run": np.concatenate([r[0] for r in runs])})

    def located(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, runs in hashed(batches):
            keys, starts, ends = (np.concatenate([r[i] for r in runs]) for i in range(3))
            owners = np.repeat(ids, [len(r[0]) for r in runs])
            rows = pd.DataFrame({"run": keys, "doc_id": owners, "start": starts, "end": ends})
            yield rows[in_map(stored.value, keys)]

    usable = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).dropna()
    counts = usable.mapInPandas(hashes_only, "run long").groupBy("run").count()
    again = written(counts.where("count > 1").select("run"), "passage-hashes")
    stored = docs.sparkSession.sparkContext.broadcast(hash_map(again))
    runs = written(usable.mapInPandas(located, "run long, doc_id long, start int, end int"), "passage-runs")
    # Both uses read the same columns of the runs, so these are shuffled once.
    runs = runs.repartition("run")
    repeated = (
        runs.groupBy("run").agg(F.min(F.struct("doc_id", "start", "end")).alias("first"), F.count("*").alias("times"))
        .where("times > 1").select("run", "first")
    )
    later = runs.join(repeated, "run").where("doc_id != first.doc_id or start != first.start")
    cuts = later.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("cuts"))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["kept"] = [kept_ranges(c) for c in batch.pop("cuts")]
            yield batch

    return cuts.mapInPandas(keep, "doc_id long, kept array<struct<start: int, length: int>>")


def kept_ranges(cuts) -> list[dict[str, int]]:
    """What lies between the given (start, end) cuts, up to the text's end."""
    out, at = [], 0
    for start, end in sorted((c["start"], c["end"]) for c in cuts):
        if start > at:
            out.append({"start": at, "length": start - at})
        at = max(at, end)
    return [*out, {"start": at, "length": _REST}]


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; all rows and columns stay.

    NULL and empty texts stay as they are, as do rows with a NULL id. Repeated rows with
    the same id and text are one document, so neither loses text to the other. A text that
    consists of repeated passages only becomes empty. Only texts that seem to lose something
    are brought together with their ranges; the others never leave their task.
    """
    kept = written(repeated_passages(docs), "passages").select(
        F.col("doc_id").alias("__kept_id"), F.col("kept").alias("__kept")
    )
    stored = docs.sparkSession.sparkContext.broadcast(hash_map(kept.select(F.xxhash64("__kept_id").alias("run"))))

    def is_cut(hashes: pd.Series) -> pd.Series:
        return pd.Series(in_map(stored.value, hashes.to_numpy()))

    is_cut.__annotations__ = {"hashes": pd.Series, "return": pd.Series}
    seems_cut = F.pandas_udf(is_cut, "boolean")(F.xxhash64(docs["doc_id"].cast("long")))

    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        rest = [
            t if r is None or t is None else "".join(t[k["start"] : k["start"] + k["length"]] for k in r)
            for t, r in zip(texts, ranges)
        ]
        return pd.Series(rest, dtype=object)

    # Type hints are given here because annotations are kept as text in this module.
    cut.__annotations__ = {"texts": pd.Series, "ranges": pd.Series, "return": pd.Series}
    changed = (
        docs.where(seems_cut)
        .join(kept, docs["doc_id"].cast("long") == F.col("__kept_id"), "left")
        .withColumn("text", F.pandas_udf(cut, "string")(F.col("text").cast("string"), F.col("__kept")))
        .drop("__kept_id", "__kept")
    )
    return docs.where(~seems_cut).withColumn("text", F.col("text").cast("string")).unionByName(changed)


def deduplicated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` without repeated passages: doc_id, text, and how many characters went."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.length("text").alias("before"))
    return without_repeated_passages(docs).select(
        "doc_id", "text", (F.col("before") - F.length("text")).alias("removed_chars")
    )
