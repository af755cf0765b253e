"""The manifest against trees built in one piece."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from rxfield.llm.manifest import audit, rebuilt

COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes``, and for each the digests before and after it, level by level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                beside = "".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])
                for leaf in under[i]:
                    paths[leaf].append(beside)
        under = [sum((under[i] for i in run), []) for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def expected(rows: list[tuple]) -> dict:
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = [sorted((r for r in rows if r[1] == lang), key=lambda r: r[0]) for lang in langs]
    trees = [tree([leaf(r) for r in g]) for g in groups]
    root, tops = tree([t[0] for t in trees])
    return {
        r[0]: (leaf(r), t[0], root, digest(*(a + b for a, b in path + top)))
        for g, t, top in zip(groups, trees, tops)
        for r, path in zip(g, t[1])
    }


# One tree needs two stored levels, others a single leaf or an uneven last group.
SIZES = {"en": 1300, "de": 65, None: 9, "é": 1, "": 8, "zz": 2}


@pytest.fixture(scope="module")
def rows():
    langs = [lang for lang, n in SIZES.items() for _ in range(n)]
    return [(i * 7 % 1511, lang, None if i % 50 == 3 else f"Text {i} é") for i, lang in enumerate(langs)]


def test_every_proof_leads_to_the_root(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    got = {r["doc_id"]: r for r in audit(docs, F.col("lang"), COLUMNS).collect()}
    want = expected(rows)
    assert len(got) == len(rows) and all(tuple(got[i])[1:5] == w for i, w in want.items())
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in got.values())


def test_a_changed_copy_fails_and_the_others_pass(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    changed = F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text"))
    for r in audit(docs, F.col("lang"), COLUMNS, {"text": changed}).join(docs, "doc_id").collect():
        assert r["verified"] == (r["doc_id"] % 3 != 0 or r["text"] is None)


def test_odd_rows(spark):
    rows = [(None, None, None), (None, None, None), (1, "en", "a"), (1, "en", "a"), (2, "en", "")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    docs = docs.withColumns({"tree": F.lit(1), "path": F.lit(2)})
    got = audit(docs, F.col("lang"), COLUMNS).collect()
    assert len(got) == 5 and all(r["verified"] for r in got)
    assert audit(docs.limit(0), F.col("lang"), COLUMNS).count() == 0
    (one,) = audit(docs.where("doc_id = 2"), F.col("lang"), COLUMNS).collect()
    assert one["leaf"] == one["subroot"] == one["root"] and one["proof_sha256"] == digest()


def test_a_block_is_rebuilt_up_to_its_tree_root():
    nodes = [digest(str(i)) for i in range(20)]
    assert rebuilt(nodes, 20)[-1] == [tree(nodes)[0]] and len(rebuilt(nodes, 20)) == 3
    assert rebuilt(nodes[:1], 1) == [nodes[:1]]
    assert len(rebuilt(nodes[:1], 513)) == 4
