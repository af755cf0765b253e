"""Text statistics against plain counting, and decision lists on made-up labels."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from rxfield.llm import rules


def counted(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_statistics_equal_plain_counting():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice(["a ", "b ", "é", "#", "\n", " ", "\r\n", "c\t", "日 ", "\x1c"]) for _ in range(rng.randrange(90)))
        assert rules.measure_text(text.encode()) == counted(text)
    assert rules.measure_text(None) == (0, 0, 0, 0, 0)


def _rows(seed: int, n: int = 3000):
    rng = np.random.default_rng(seed)
    rows = {m: rng.uniform(0, 10, n) for m in ("words", "symbols_per_word", "repeated_share")}
    bad = (rows["symbols_per_word"] > 8) | ((rows["words"] <= 2) & (rows["repeated_share"] > 5))
    return rows, ~bad


def test_rules_find_planted_thresholds():
    learned, otherwise = rules.cover_sequentially(*_rows(1))
    rows, good = _rows(2)
    verdict, open_ = np.full(len(good), otherwise), np.ones(len(good), bool)
    for rule in learned:
        hit = open_ & rule.covers(rows)
        verdict[hit], open_ = rule.keep, open_ & ~hit
    assert (verdict == good).mean() > 0.97
    assert otherwise and len(learned) <= 6


def test_labels_without_a_pattern_give_no_rules():
    rows, _ = _rows(1)
    good = np.random.default_rng(4).random(3000) < 0.9
    learned, otherwise = rules.cover_sequentially(rows, good)
    assert otherwise and sum((~r.covers(rows)).mean() < 0.98 for r in learned) == 0


def test_the_expression_takes_the_first_rule_that_holds(spark):
    learned = [rules.Rule((("words", ">", 5.0),), True), rules.Rule((("words", ">", 2.0), ("words", "<=", 4.0)), False)]
    rows = spark.createDataFrame([(1.0,), (3.0,), (5.0,), (6.0,)], "words double")
    assert [r[0] for r in rows.select(rules.verdict(learned, True)).collect()] == [True, False, True, True]
    assert str(learned[1]) == "words > 2 and words <= 4: drop"


def test_held_out_documents_are_judged_as_labelled(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    verdicts = rules.judge_documents(docs, labels.where(~held)).join(labels.where(held), "doc_id")
    rows = verdicts.where("not base_failed").collect()
    assert np.mean([r["kept"] == bool(r["quality"]) for r in rows]) > 0.97


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, None), (2, ""), (3, text), (3, text), (None, text), (2**60 + 1, text * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"words": F.lit("x"), "kept": F.lit(1)})
    labels = spark.createDataFrame([(3, 1), (3, None), (None, 0), (2**60 + 1, 7)], "doc_id long, quality int")
    got = rules.judge_documents(docs, labels).collect()
    # The longest text repeats itself.
    assert len(got) == 6 and sum(r["kept"] for r in got) == 3
    assert {r["doc_id"] for r in got} == {1, 2, 3, None, 2**60 + 1}
    assert rules.judge_documents(docs.limit(0), labels.limit(0)).count() == 0
