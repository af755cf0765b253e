"""Toxicity by multiple-instance learning: labels on documents, evidence in sentences.

A document is toxic if at least one of its sentences is. Each sentence gets a
probability from the words in it, and a noisy-or combines them: a document is clean only
if all its sentences are. Training fits the word weights so that these combined scores
match the document labels, which in turn tells which sentences are to blame.

A word counts by itself and by its first letters, so inflected forms share evidence.
Only evidence that occurs more often in toxic documents takes part; a sentence without
any has probability 0, so long clean documents do not gather suspicion.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxfield.llm.common import Remembered, read_table, written

#: A document with at least this score is called toxic.
THRESHOLD = 0.3
#: Labelled documents that training uses at most, chosen by a hash of their id.
TRAINING_DOCUMENTS = 12_000
#: Tasks that count their words.
TRAINING_TASKS = 24
#: Words and beginnings of words in the model at most, the most telling ones.
VOCABULARY = 4_000
#: Labelled documents that must hold a word before it can be evidence.
LEAST_DOCUMENTS = 4
PREFIX_LENGTHS = (3, 4, 5, 6)

_WORDS = re.compile(r"[^\W\d_]+")
_SENTENCES = re.compile(r"[^.!?\n]+")


def evidence_of(word: str) -> list[str]:
    """A lower-case word and its beginnings, the latter marked with ``*``."""
    return [word, *(f"{word[:n]}*" for n in PREFIX_LENGTHS if len(word) >= n)]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of evidence, the sentence bias, and the chance that no sentence explains."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0
    leak: float = 0.0

    def scorer(self):
        """A function from a text to its score and its (start, end, probability) sentences."""

        def weigh(word: str) -> float | None:
            found = [self.weights[e] for e in evidence_of(word) if e in self.weights]
            return sum(found) if found else None

        weight = Remembered(weigh).__getitem__
        # Most texts hold no evidence, which splitting at white space already shows.
        telling = Remembered(
            lambda s: any(weight(w) is not None for w in _WORDS.findall(s.lower()))
        ).__getitem__

        def score(text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
            clean, spans = 1 - self.leak, []
            if not text or not any(map(telling, text.split())):
                return self.leak, spans
            for m in _SENTENCES.finditer(text):
                found = [w for w in map(weight, _WORDS.findall(m[0].lower())) if w is not None]
                if found:
                    p = float(1 / (1 + np.exp(-np.clip(self.bias + sum(found), -30, 30))))
                    clean *= 1 - p
                    spans.append((m.start(), m.end(), p))
            return 1 - clean, spans

        return score


def held_out() -> F.Column:
    """Whether a document's label is kept from training: a quarter of the ids, by hash."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _telling_evidence(texts: DataFrame, size: int) -> list[str]:
    """The evidence that most sets toxic documents apart, by documents of each kind."""

    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = set(_WORDS.findall((text or "").lower()))
                for e in {e for w in words for e in evidence_of(w)}:
                    counts.setdefault(e, [0, 0])[toxic] += 1
            yield pd.DataFrame([(e, *n) for e, n in counts.items()], columns=["evidence", "clean", "toxic"])

    counts = texts.mapInPandas(distinct, "evidence string, clean long, toxic long")
    counts = counts.groupBy("evidence").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals = texts.agg(F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic")).first()
    share = totals["toxic"] / max(1, totals["clean"] + totals["toxic"])
    both = F.col("clean") + F.col("toxic")
    excess = (F.col("toxic") - both * share) / F.sqrt(both * share * (1 - share) + 1)
    telling = counts.where((both >= LEAST_DOCUMENTS) & (excess > 4)).orderBy(excess.desc(), "evidence")
    return [r["evidence"] for r in telling.select("evidence").limit(size).collect()]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, vocabulary: int = VOCABULARY
) -> ToxicityModel:
    """Fits the model on documents whose label may be used for training.

    At most ``most`` labelled documents take part, so what reaches Spark's driver is bounded. Rows
    with a NULL id, text or label, or another label than 0 and 1, are left out. Without
    labels of both kinds the model is constant: the share of toxic labels, or 0.
    """
    usable = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int"))
    chosen = usable.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most)
    labelled = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    sample = labelled.where("text is not null").select("text", "toxic").repartition(TRAINING_TASKS)
    texts = written(sample, "toxicity-training")
    kinds = {r["toxic"] for r in texts.select("toxic").distinct().collect()}
    if kinds != {0, 1}:
        return ToxicityModel(leak=float(kinds == {1}))
    terms = _telling_evidence(texts, vocabulary)
    number = {e: i for i, e in enumerate(terms)}

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                sentences = set()
                for sentence in _SENTENCES.findall(text.lower()):
                    words = _WORDS.findall(sentence)
                    hits = sorted(number[e] for w in words for e in evidence_of(w) if e in number)
                    if hits:
                        sentences.add(tuple(hits))
                rows.append((toxic, [list(s) for s in sorted(sentences)]))
            yield pd.DataFrame(rows, columns=["toxic", "sentences"])

    bags = texts.mapInPandas(found, "toxic int, sentences array<array<int>>").toPandas()
    return _fit_bags(terms, bags["toxic"].to_numpy(float), bags["sentences"].tolist())


def _fit_bags(terms: list[str], toxic: np.ndarray, bags: list, steps: int = 400) -> ToxicityModel:
    """Maximises the noisy-or likelihood with small weights, by Adam over all bags."""
    doc = np.array([d for d, b in enumerate(bags) for _ in b], dtype=int)
    hits = [np.asarray(s, dtype=int) for b in bags for s in b]
    sentence = np.repeat(np.arange(len(hits)), [len(h) for h in hits])
    term = np.concatenate(hits) if hits else np.empty(0, dtype=int)
    # Parameters: one weight per term, the sentence bias, and the leak's log odds.
    x = np.concatenate([np.full(len(terms), 0.5), [-2.0, -4.0]])
    mean, var = np.zeros_like(x), np.zeros_like(x)

    def sigmoid(z):
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    for step in range(1, steps + 1):
        p = sigmoid(x[-2] + np.bincount(sentence, x[term], len(hits)))
        leak = sigmoid(x[-1])
        log_clean = np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-9)), len(bags)) + np.log1p(-leak)
        score = np.clip(-np.expm1(log_clean), 1e-9, 1 - 1e-9)
        # d loss / d log_clean, then through log(1 - p) with derivative -p in the log odds.
        pull = np.where(toxic == 1, (1 - score) / score, -1.0)
        each = -pull[doc] * p
        slope = np.concatenate(
            [np.bincount(term, each[sentence], len(terms)), [each.sum(), -(pull * leak).sum()]]
        ) / len(bags)
        slope[: len(terms)] += 3e-4 * x[: len(terms)]
        mean, var = 0.9 * mean + 0.1 * slope, 0.99 * var + 0.01 * slope**2
        x -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(var / (1 - 0.99**step)) + 1e-8)
    weights = {t: float(w) for t, w in zip(terms, x) if abs(w) > 0.1}
    return ToxicityModel(weights, float(x[-2]), float(sigmoid(x[-1])))


_SCORED = "score double, toxic_sentences array<struct<start: int, end: int, score: double>>"


def toxicity_column(model: ToxicityModel, text: F.Column | str = "text") -> F.Column:
    """The score of a text, and the sentences that alone would make it toxic.

    Every text gets a score, NULL and empty ones too. Sentences are given by their first
    character, the character after their last, and their own probability.
    """

    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = model.scorer()
        for series in texts:
            rows = []
            for text in series:
                total, spans = score(text)
                worst = [{"start": a, "end": b, "score": p} for a, b, p in spans if p >= THRESHOLD]
                rows.append((total, worst))
            yield pd.DataFrame(rows, columns=["score", "toxic_sentences"])

    # Type hints are given here because annotations are kept as text in this module.
    scored.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    column = F.col(text) if isinstance(text, str) else text
    return F.pandas_udf(scored, _SCORED)(column.cast("string"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    return docs.where(toxicity_column(model)["score"] < threshold)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document; trained on the labels that are not held out.

    One row per document: doc_id, held_out, score, predicted, and the toxic sentences.
    """
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_column(model).alias("toxicity"))
    return scored.select(
        "doc_id",
        "held_out",
        "toxicity.score",
        (F.col("toxicity.score") >= THRESHOLD).cast("int").alias("predicted"),
        "toxicity.toxic_sentences",
    )
