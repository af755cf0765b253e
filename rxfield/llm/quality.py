"""Text quality: a document classifier, corrected by what its site usually publishes.

A logistic regression on the shape of the text gives every document its own evidence.
That evidence is averaged per host and per path on the host, and hierarchical empirical
Bayes shrinks the averages: a path towards its host, a host towards the whole corpus,
the more the fewer documents it has. How strongly follows from how much hosts, and
paths within hosts, really differ. A document's final log odds are its own, plus those by which
its path's average is above or below the corpus average.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxfield.llm.common import read_table, written

#: Documents with at least this probability of good quality are kept.
THRESHOLD = 0.5

_DIGITS, _UPPER = np.zeros(256), np.zeros(256)
_DIGITS[48:58] = 1
_UPPER[65:91] = 1
_MARKS = np.zeros(256)
_MARKS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1
_STOPS = np.zeros(256)
_STOPS[[ord(c) for c in ".,;:'\"-()"]] = 1


def text_shape(text: str | None) -> list[float]:
    """Measures of a text's form that hold for any language; all 0 for an empty text."""
    words = (text or "").split()
    if not words:
        return [0.0] * 9
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.bincount(raw, minlength=256) / len(words)
    repeats = sum(map(str.__eq__, words, words[1:]))
    distinct = len(set(words))
    letters = len(raw) / len(words)
    return [
        float(counts @ _UPPER),
        float(counts @ _DIGITS),
        float(counts @ (_MARKS - _STOPS)),
        float(counts @ _STOPS),
        float(counts[10]),
        repeats / len(words),
        distinct / len(words),
        float(np.log1p(len(words))),
        float(letters),
    ]


def text_shapes(docs: DataFrame, site: F.Column, path: F.Column) -> DataFrame:
    """doc_id, host, path and the measures of every document's text."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["shape"] = [text_shape(t) for t in batch.pop("text")]
            yield batch

    rows = docs.select(
        F.col("doc_id").cast("long"), site.cast("string").alias("host"),
        path.cast("string").alias("path"), F.col("text").cast("string"),
    )
    return rows.mapInPandas(measure, "doc_id long, host string, path string, shape array<double>")


def _log_odds(p: F.Column) -> F.Column:
    p = F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, mean: F.Column, spread: float) -> float:
    """How many documents the parent's average is worth, by the method of moments.

    ``spread`` is the variance of one document's evidence. Groups that differ no more
    than chance explains give a high value, so they are shrunk almost entirely.
    """
    deviation = F.col("total") / F.col("n") - mean
    # The variance between groups, weighted by documents, less what sampling adds.
    r = groups.where("n > 1").agg(
        F.sum(F.col("n") * deviation**2).alias("square"), F.sum("n").alias("n"), F.count("*").alias("k")
    ).first()
    if not r["n"] or not spread:
        return 1e4
    between = (r["square"] - r["k"] * spread) / r["n"]
    return float(min(max(spread / between, 1.0), 1e4)) if between > 0 else 1e4


def with_site_evidence(scored: DataFrame) -> DataFrame:
    """Combines each document's probability ``p`` with its path's, host's and corpus's average.

    ``scored`` has doc_id, host, path and p, and should be a written table. A document's
    own evidence is left out of its path's average. Rows with a NULL host or path form a group of their
    own, as for any other value. Adds ``site_quality`` and ``score``.
    """
    # The stand-in for NULL is a value that no host or path can have.
    keyed = scored.withColumns({k: F.coalesce(F.col(k), F.lit("\0")) for k in ("host", "path")})
    corpus = scored.agg(F.avg("p").alias("mean"), F.var_pop("p").alias("spread")).first()
    mean, spread = corpus["mean"] or 0.5, corpus["spread"] or 0.0
    sums = (F.count("*").alias("n"), F.sum("p").alias("total"))
    paths = written(keyed.groupBy("host", "path").agg(*sums), "quality-sites")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    k_host = _strength(hosts, F.lit(mean), spread)
    host_mean = (F.col("total") + k_host * mean) / (F.col("n") + k_host)
    hosts = hosts.select("host", host_mean.alias("host_mean"))
    paths = paths.join(hosts, "host")
    k_path = _strength(paths, F.col("host_mean"), spread)
    own = F.when(F.col("n") > 1, F.col("p")).otherwise(F.lit(0.0))
    others = F.when(F.col("n") > 1, F.col("n") - 1).otherwise(F.lit(0))
    rest = F.when(F.col("n") > 1, F.col("total") - own).otherwise(F.lit(0.0))
    site = (rest + k_path * F.col("host_mean")) / (others + k_path)
    odds = _log_odds(F.col("p")) + _log_odds(F.col("site_quality")) - _log_odds(F.lit(mean))
    return (
        keyed.join(paths, ["host", "path"])
        .withColumn("site_quality", site)
        .withColumn("score", 1 / (1 + F.exp(-odds)))
        .withColumns({k: F.nullif(F.col(k), F.lit("\0")) for k in ("host", "path")})
        .select(*scored.columns, "site_quality", "score")
    )


def score_quality(docs: DataFrame, labels: DataFrame, site: F.Column, path: F.Column) -> DataFrame:
    """The probability of good quality for every document of ``docs``.

    Trained on all rows of ``labels`` with quality 0 or 1. Without labels of both kinds
    every document's own evidence is 0.5. NULL text counts as empty; each repeated row
    is scored. Returns doc_id, host, path, p (the text alone), site_quality and score.
    """
    shapes = written(text_shapes(docs, site, path), "quality-shapes")
    vector = array_to_vector("shape").alias("features")
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("label"))
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    training = written(
        shapes.join(known, "doc_id").select("label", "shape"), "quality-training"
    ).select("label", vector)
    if training.select("label").distinct().count() < 2:
        scored = shapes.withColumn("p", F.lit(0.5))
    else:
        model = LogisticRegression(regParam=1e-3, maxIter=50).fit(training)
        scored = model.transform(shapes.withColumn("features", array_to_vector("shape"))).withColumn(
            "p", vector_to_array("probability")[1]
        )
    return with_site_evidence(written(scored.select("doc_id", "host", "path", "p"), "quality-scores"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all ``documents``: a source is a host, and each language a path on it.

    One row per document, with ``keep`` telling whether its score reaches the threshold.
    """
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    scores = score_quality(docs, labels, F.col("source"), F.col("lang"))
    return scores.withColumn("keep", F.col("score") >= THRESHOLD)
