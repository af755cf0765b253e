"""Periodic runs against a comparison of every word with every later one."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxfield.llm.periodic import collapse, find_runs, periodic_runs, run_report
from rxfield.llm.words import word_numbers


def all_runs(words: list, least: int = 12) -> list[tuple]:
    """(start, length, period) of every run, by trying all periods."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i >= q:
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in found.items() if e - s >= least)


def made_text(rng: random.Random, kind: str, n: int) -> list[bytes]:
    """Words invented to repeat in a given way."""
    if kind == "random":
        return [b"%d" % rng.randrange(2) for _ in range(n)]
    if kind == "fibonacci":
        a, b = [b"a"], [b"a", b"b"]
        while len(b) < n:
            a, b = b, b + a
        return b[:n]
    unit = [b"%d" % rng.randrange(2) for _ in range(rng.randrange(1, 5))]
    if kind == "broken":
        words = (unit * n)[:n]
        for _ in range(3):
            words[rng.randrange(n)] = b"x"
        return words
    # Long periods that are themselves made of short ones.
    outer = (unit * n)[: rng.randrange(5, n // 2)]
    return [b"y"] * rng.randrange(5) + outer * 2 + outer[: rng.randrange(len(outer))]


@pytest.mark.parametrize("kind", ["random", "fibonacci", "broken", "nested"])
def test_runs_are_exactly_those_of_all_periods(kind):
    rng = random.Random(kind)
    for n in [*(rng.randrange(10, 200) for _ in range(60)), 900]:
        words = made_text(rng, kind, n)
        assert [tuple(r) for r in find_runs(word_numbers(words)).tolist()] == all_runs(words)


def test_collapse_keeps_the_first_period():
    words = b"x a b c a b c a b c a b c y".split()
    runs = find_runs(word_numbers(words))
    assert runs.tolist() == [[1, 12, 3]]
    assert collapse(words, runs) == b"x a b c y"


def test_odd_rows(spark):
    many = " ".join(f"w{i % 700}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "é é " * 12), (5, many), (5, many), (None, "a " * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("x"))
    got = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert [got[i]["runs"] for i in (1, 2, 3)] == [[], [], []] and got[1]["collapsed"] == ""
    # A no-break space is part of a word.
    assert [tuple(r) for r in got[4]["runs"]] == [(0, 12, 1)] and got[4]["collapsed"] == "é é"
    assert [tuple(r) for r in got[5]["runs"]] == [(0, 30_000, 700)]
    assert [tuple(r) for r in got[None]["runs"]] == [(0, 20, 1)]
    report = run_report(docs)
    assert report.count() == 7 and report.where("n_runs = 0 and start is null and exponent_milli is null").count() == 3
    assert run_report(docs.limit(0)).count() == 0


def test_longest_run_wins_then_the_first(spark):
    text = "a " * 12 + "x " + "b c " * 6 + "x"
    (row,) = run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert tuple(row)[1:6] == (2, 0, 12, 1, 12000)


def test_words_are_numbered_without_gaps():
    assert np.array_equal(np.unique(word_numbers([b"b", b"a", b"b"])), [0, 1])
