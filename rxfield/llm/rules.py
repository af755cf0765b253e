"""Quality rules as a decision list: readable thresholds, learned from labelled documents.

Every text is measured once: its words, symbols, repeated lines and repeated phrases.
Sequential covering then learns an ordered list of rules such as
``symbols_per_word > 0.4 and words <= 900: drop``. A rule grows one threshold at a time until
it covers rows of a single verdict, is pruned on rows it has not seen, and takes what it
covers out of the rows that the next rule is learned from. The list becomes one Spark
``CASE WHEN`` expression, which can be read, stored and run in SQL without any model file.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxfield.llm.common import read_table, written
from rxfield.llm.words import paired, word_numbers

#: Labelled documents that the rules are learned from at most, chosen by a hash of their id.
TRAINING_DOCUMENTS = 50_000
#: Texts with fewer words, or with more than this share of words in repeated phrases, fail at once.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: Share of unseen rows for which a rule must be right.
LEAST_PRECISION = 0.75
MOST_RULES, MOST_CONDITIONS, THRESHOLDS = 16, 4, 64

_SYMBOLS = b"#*$%&|<>"
# White space, and the bytes that continue a character in UTF-8.
_NOT_COUNTED = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """How many words lie in a window of ``size`` words that occurs more than once."""
    if len(words) <= size:
        return 0
    numbers = word_numbers(words)
    windows = numbers
    for i in range(1, size):
        windows = paired(windows[:-1], numbers[i:])
        if int(windows.max()) + 1 == len(windows):
            return 0
    repeated = np.bincount(windows)[windows] > 1
    inside = np.zeros(len(words), bool)
    for i in range(size):
        inside[i : i + len(repeated)] |= repeated
    return int(inside.sum())


def measure_text(text: bytes | None) -> tuple[int, ...]:
    """The ``STATISTICS`` of one UTF-8 text; all 0 for an empty or missing one."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NOT_COUNTED)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the ``STATISTICS`` of every row's whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measure_text(t.as_py()) for t in batch["text"]], np.int64).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, rows.T)], ["doc_id", *STATISTICS])

    texts = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(measure, f"doc_id {kind}, " + ", ".join(f"{s} long" for s in STATISTICS))


def measures() -> dict[str, Column]:
    """What rules may compare, from the columns of ``STATISTICS``."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "letters_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_lines": F.col("n_dup_lines").cast("double"),
        "repeated_share": F.col("n_repeat_words") / words,
    }


@dataclass(frozen=True)
class Rule:
    """Thresholds that must all hold, and whether rows for which they do are kept."""

    conditions: tuple[tuple[str, str, float], ...]
    keep: bool

    def __str__(self) -> str:
        tests = " and ".join(f"{m} {sign} {t:g}" for m, sign, t in self.conditions)
        return f"{tests}: {'keep' if self.keep else 'drop'}"

    def covers(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return reduce(np.logical_and, [_holds(rows[m], sign, t) for m, sign, t in self.conditions])


def _holds(values, sign: str, threshold: float):
    return values > threshold if sign == ">" else values <= threshold


def _grow(rows: dict[str, np.ndarray], wanted: np.ndarray, keep: bool) -> Rule:
    """Adds the threshold with the highest information gain until only ``wanted`` rows are covered."""
    conditions: list[tuple[str, str, float]] = []
    covered = np.ones(len(wanted), bool)
    while len(conditions) < MOST_CONDITIONS and (covered & ~wanted).any():
        right, total = (covered & wanted).sum(), covered.sum()
        best, best_gain = None, 1e-9
        for name, values in rows.items():
            cuts = np.unique(np.quantile(values[covered], np.linspace(0, 1, THRESHOLDS)))
            for low, high in zip(cuts, cuts[1:]):
                for sign in (">", "<="):
                    within = covered & _holds(values, sign, (low + high) / 2)
                    p, t = (within & wanted).sum(), within.sum()
                    gain = p * (np.log2(p / t) - np.log2(right / total)) if p else 0.0
                    if gain > best_gain:
                        best, best_gain = (name, sign, float((low + high) / 2)), gain
        if best is None:
            break
        conditions.append(best)
        covered &= _holds(rows[best[0]], *best[1:])
    return Rule(tuple(conditions), keep)


def _precision(rule: Rule, rows: dict[str, np.ndarray], wanted: np.ndarray) -> tuple[float, int]:
    covered = rule.covers(rows)
    return ((covered & wanted).sum() + 1) / (covered.sum() + 2), int(covered.sum())


def cover_sequentially(rows: dict[str, np.ndarray], good: np.ndarray) -> tuple[list[Rule], bool]:
    """An ordered list of rules and the verdict for rows that none of them covers.

    Each rule is learned for the rarer verdict among the rows still left, on two thirds of
    them, and pruned on the others: last thresholds go as long as that doesn't make it
    less precise. Learning stops when a rule is no longer precise enough.
    """
    rules: list[Rule] = []
    left = np.ones(len(good), bool)
    unseen = np.arange(len(good)) % 3 == 2
    while len(rules) < MOST_RULES and left.any():
        keep = bool(good[left].mean() < 0.5)
        wanted = good == keep
        if not (wanted & left & ~unseen).any():
            break
        grow, check = left & ~unseen, left & unseen
        rule = _grow({m: v[grow] for m, v in rows.items()}, wanted[grow], keep)
        if not rule.conditions:
            break
        held = {m: v[check] for m, v in rows.items()}
        shorter = [Rule(rule.conditions[:n], keep) for n in range(1, len(rule.conditions) + 1)]
        rule = max(shorter, key=lambda r: (_precision(r, held, wanted[check])[0], -len(r.conditions)))
        precision, covered = _precision(rule, held, wanted[check])
        if not covered or precision < LEAST_PRECISION:
            break
        rules.append(rule)
        left &= ~rule.covers(rows)
    return rules, bool(good[left].mean() >= 0.5) if left.any() else True


def learn_rules(measured: DataFrame, label: str, most: int = TRAINING_DOCUMENTS) -> tuple[list[Rule], bool]:
    """Learns a decision list from rows with the ``measures`` as columns and a 0/1 ``label``.

    At most ``most`` rows take part, so what reaches Spark's driver is bounded. Without
    rows of both kinds there are no rules, and the verdict is the only one seen, or keep.
    """
    names = list(measures())
    rows = measured.where(F.col(label).isin(0, 1)).select("doc_id", *names, F.col(label).cast("int").alias("good"))
    chosen = rows.orderBy(F.xxhash64("doc_id"), *rows.columns).limit(most).toPandas()
    good = chosen["good"].to_numpy(bool)
    if not len(good) or good.all() or not good.any():
        return [], bool(good.all())
    return cover_sequentially({m: chosen[m].to_numpy(float) for m in names}, good)


def verdict(rules: list[Rule], otherwise: bool) -> Column:
    """The decision list as one expression over the ``measures``: the first rule that holds decides."""
    out = F.lit(otherwise)
    for rule in reversed(rules):
        tests = [_holds(F.col(m), sign, F.lit(t)) for m, sign, t in rule.conditions]
        out = F.when(reduce(Column.__and__, tests), F.lit(rule.keep)).otherwise(out)
    return out


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The ``STATISTICS`` of every row of ``docs`` and whether it is kept.

    ``base_failed`` marks texts that are too short or repeat themselves too much; the rules are
    learned from the others that ``labels`` gives a ``quality`` of 0 or 1, and decide on
    them. A document labelled more than once counts as good if one label says so. NULL text
    counts as empty, repeated rows are judged alike, rows with a NULL id can be judged but
    not learned from, and an empty table gives an empty result.
    """
    few, repeats = F.col("n_words") < LEAST_WORDS, F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")
    measured = written(text_statistics(docs).withColumn("base_failed", few | repeats), "quality-rules")
    measured = measured.withColumns(measures())
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rules, otherwise = learn_rules(measured.where("not base_failed").join(known, "doc_id"), "quality")
    kept = ~F.col("base_failed") & verdict(rules, otherwise)
    return measured.select("doc_id", *STATISTICS, "base_failed", kept.alias("kept"))


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judges all ``documents`` by rules learned from ``labels``."""
    return judge_documents(*(read_table(spark, tables_dir, t) for t in ("documents", "labels")))
