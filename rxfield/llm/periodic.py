"""Periodic runs: stretches of a text in which the same words come round again and again.

A run is a stretch of words with a smallest period q, at least twice as long as q, that
can't be extended without breaking the period. Boilerplate, stuck generators and copied
tables show as runs; keeping only a run's first period removes the repetition.

Comparing every word with every later one would take quadratic time. Instead, a string
synchronising set marks few positions at each scale t = 4, 8, 16, ...: a hash of the t words at
a position decides, so that equal stretches of 2t words are marked alike. Two marked positions
with equal words after them, 3t to 6t words apart, propose their distance as a period. Stretches
that already repeat with a period of t/3 or less carry no marks; they are known from
smaller scales, and where two of them with the same period meet, the longer periods
around that place are proposed from their lengths. Every proposal is then extended both ways
by comparing whole windows, which makes the result exact: no run is missed or invented.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxfield.llm.words import paired, word_numbers

#: Words a run has at least.
LEAST_LENGTH = 12
#: Periods up to here are found by shifting the text against itself.
_SHORT = 11
_NEVER = np.uint64(2**64 - 1)


def window_numbers(words: np.ndarray) -> list[np.ndarray]:
    """Numbers of all windows of 1, 2, 4, ... words, as long as some window occurs twice."""
    levels, size = [], 1
    windows = words
    while len(windows) and int(windows.max()) + 1 < len(windows):
        levels.append(windows.astype(np.int32))
        windows = paired(windows[:-size], windows[size:])
        size *= 2
    return levels


def _agreement(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, back: bool) -> np.ndarray:
    """How many words agree from ``left`` and ``right`` on, or before them with ``back``."""
    n, length = len(levels[0]), np.zeros(len(left), np.int64)
    for k in reversed(range(len(levels))):
        size = 1 << k
        a, b = (left - length - size, right - length - size) if back else (left + length, right + length)
        fits = (a >= 0) & (b + size <= n)
        fits[fits] = levels[k][a[fits]] == levels[k][b[fits]]
        length += fits * size
    return length


def _short_runs(words: np.ndarray) -> np.ndarray:
    """Runs of the shortest periods, as (start, end, period)."""
    found = []
    for q in range(1, min(_SHORT, len(words) // 2) + 1):
        same = np.concatenate([[False], words[q:] == words[:-q], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= q
        found.append(np.stack([starts[long], ends[long] + q, np.full(long.sum(), q)], axis=1))
    return _smallest_periods(np.concatenate(found)) if found else np.empty((0, 3), np.int64)


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period, by start and end."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def synchronising_set(windows: np.ndarray, periodic: np.ndarray, size: int) -> np.ndarray:
    """Positions marked at a scale: where the smallest hash nearby is at one end of its window.

    ``windows`` numbers the windows of ``size`` words, ``periodic`` tells which of them
    repeat with a period of a third of their size or less; those are passed over.
    """
    order = (windows.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    order ^= order >> np.uint64(29)
    order *= np.uint64(0xBF58476D1CE4E5B9)
    order[periodic] = _NEVER
    least, width = order, 1
    while width < size:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], least[1:])
    at_end = (least == order[: len(least)]) | (least == order[size:])
    return np.flatnonzero(at_end & (least != _NEVER))


def _proposed_by_marks(levels: list[np.ndarray], runs: np.ndarray, k: int) -> list[np.ndarray]:
    """Pairs of marked positions, 3 to 6 times the scale apart, before equal words."""
    size = 1 << k
    change = np.zeros(len(levels[k]) + 1, np.int64)
    small = runs[(3 * runs[:, 2] <= size) & (runs[:, 1] - runs[:, 0] >= size)]
    np.add.at(change, small[:, 0], 1)
    np.add.at(change, small[:, 1] - size + 1, -1)
    marked = synchronising_set(levels[k], np.cumsum(change[:-1]) > 0, size)
    context = levels[k + 1][marked]
    order = np.argsort(context, kind="stable")
    marked, context = marked[order], context[order]
    pairs = []
    # Equal contexts lie more than a third of the scale apart, so this ends after 18 steps.
    for step in range(1, len(marked)):
        apart = marked[step:] - marked[:-step]
        near = (context[step:] == context[:-step]) & (apart < 6 * size)
        if not near.any():
            break
        near &= apart >= 3 * size
        pairs.append(np.stack([marked[:-step][near], apart[near]], axis=1))
    return pairs


def _proposed_by_regions(runs: np.ndarray, size: int) -> list[np.ndarray]:
    """Where two highly periodic stretches with the same period meet: all periods they allow."""
    region = runs[(3 * runs[:, 2] <= size) & (runs[:, 1] - runs[:, 0] >= 3 * size)]
    region = region[np.lexsort((region[:, 0], region[:, 2]))]
    pairs = []
    for (a, a_end, p), (b, b_end, q) in zip(region, region[1:]):
        if p == q and b <= a_end:
            periods = np.arange(3 * size, min(6 * size - 1, a_end - a, b_end - b) + 1)
            pairs.append(np.stack([np.full(len(periods), b), periods], axis=1))
    return pairs


def find_runs(words: np.ndarray, least: int = LEAST_LENGTH) -> np.ndarray:
    """All runs of at least ``least`` words (2 or more), as rows (start, length, period) by start and period.

    ``words`` numbers the words from 0 without gaps, as ``word_numbers`` does.
    Takes time and memory in proportion to n log n for n words, at most 4 bytes for each word and
    doubling of window size up to the longest repeat.
    """
    levels = window_numbers(words)
    # A run repeats at least half of its words elsewhere.
    if (1 << len(levels)) <= (least + 1) // 2:
        return np.empty((0, 3), np.int64)
    runs = _short_runs(words)
    for k in range(2, len(levels) - 1):
        pairs = _proposed_by_marks(levels, runs, k) + _proposed_by_regions(runs, 1 << k)
        at, period = np.concatenate([np.empty((0, 2), np.int64), *pairs]).T
        start = at - _agreement(levels, at, at + period, back=True)
        end = at + period + _agreement(levels, at, at + period, back=False)
        long = end - start >= 2 * period
        runs = _smallest_periods(np.concatenate([runs, np.stack([start, end, period], axis=1)[long]]))
    start, end, period = runs[runs[:, 1] - runs[:, 0] >= least].T
    found = np.stack([start, end - start, period], axis=1)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that a run holds after its first period."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([w for w, inside in zip(words, np.cumsum(change)) if not inside])


def periodic_runs(docs: DataFrame, least: int = LEAST_LENGTH) -> DataFrame:
    """doc_id, the ``runs`` of every row's whole text, and its ``collapsed`` text.

    Words are separated by ASCII white space. A run gives its start (a word's number, from 0),
    length and period. NULL and empty texts have no runs and collapse to an empty text; repeated
    rows give repeated results, and an empty table an empty one. Other columns are ignored.
    """

    names = ("start", "length", "period")
    run = pa.list_(pa.struct([(n, pa.int64()) for n in names]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for text in batch["text"]:
                words = (text.as_py() or b"").split()
                found = find_runs(word_numbers(words), least)
                runs.append([dict(zip(names, r)) for r in found.tolist()])
                collapsed.append(collapse(words, found))
            columns = [batch["doc_id"], pa.array(runs, run), pa.array(collapsed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    texts = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    found = texts.mapInArrow(search, schema)
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_report(docs: DataFrame) -> DataFrame:
    """One row for each document: its number of runs, the longest one, and digests to compare by.

    Of equally long runs the first counts, then the one with the smaller period; without
    runs its columns are NULL. ``exponent_milli`` tells how often it repeats, in
    thousandths. ``runs_sha256`` covers a line ``start,length,period`` for every run,
    ``collapsed_sha256`` the collapsed text.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return (
        periodic_runs(docs)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("longest")["col2"]).alias("start"),
            F.col("longest")["length"].alias("length"),
            (-F.col("longest")["col3"]).alias("period"),
            F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
