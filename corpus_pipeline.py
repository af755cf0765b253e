"""A corpus made ready for training, in stages.

Toxic documents go, one document of each group of near duplicates stays, repeated
passages are cut, documents that hold benchmark items go, and the rest is packed into
token sequences. Each stage reads what the one before it has written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxfield.llm.common import read_table, written
from rxfield.llm.decontamination import without_leaks
from rxfield.llm.near_duplicates import without_near_duplicates
from rxfield.llm.packing import pack_documents
from rxfield.llm.passages import without_repeated_passages
from rxfield.llm.toxicity import fit_toxicity, without_toxic


def with_every_id(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``stage(docs)``, where documents without an id are judged like all others.

    Stages decide by ``doc_id``. While one runs, rows with a NULL id get ids above all
    given ones, so a copy that has an id of its own stays rather than one without. Should
    the given ids leave no room above them, those rows stay NULL and the stage keeps them.
    """
    given = F.col("doc_id").cast("long")
    ids = docs.agg(F.max(given).alias("highest"), F.count_if(given.isNull()).alias("missing")).first()
    if not ids["missing"]:
        return stage(docs)
    highest = F.lit(ids["highest"] or 0).cast("long")
    fresh = F.try_add(highest, F.monotonically_increasing_id() + 1)
    out = stage(written(docs.withColumn("doc_id", F.coalesce(given, fresh)), "corpus-ids"))
    return out.withColumn("doc_id", F.when(F.col("doc_id") <= highest, F.col("doc_id")).cast(docs.schema["doc_id"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, judged by a model trained on the labelled ones."""
    return without_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return with_every_id(docs, without_near_duplicates)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with repeated passages only where they come first."""
    return with_every_id(docs, without_repeated_passages)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return with_every_id(docs, lambda rows: without_leaks(rows, benchmark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; returns what the last one gives."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
