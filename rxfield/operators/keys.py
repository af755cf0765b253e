"""Dense numbering without a single-task sort.

``monotonically_increasing_id`` leaves gaps and a global ``row_number`` runs in one
task. Both helpers here count rows per ordered bucket, take running totals over that
small bucket table, and add each row's position inside its bucket. The bucket table is
the only thing that crosses to every task, and its size is bounded by construction
(one row per input file, or a bounded number of hash buckets).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

# Hash buckets of the exact hold-out: about this many rows per bucket, and at most
# 2**MAX_BUCKET_BITS buckets, so the bucket table stays small enough to broadcast.
ROWS_PER_BUCKET = 1000
MIN_BUCKET_BITS = 8
MAX_BUCKET_BITS = 20


def bucket_bits_for(n_rows: int) -> int:
    """Bits of hash prefix giving about ROWS_PER_BUCKET rows per bucket, within bounds."""
    want = max(n_rows, 1) / ROWS_PER_BUCKET
    return min(MAX_BUCKET_BITS, max(MIN_BUCKET_BITS, math.ceil(math.log2(max(want, 1.0)))))


def _offsets(counts: DataFrame, bucket: str) -> DataFrame:
    """Rows before each bucket, from one row per bucket (small by construction)."""
    running = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("_before", F.sum("_n").over(running) - F.col("_n"))


def number_in_stored_order(df: DataFrame, start: int | Column = 0, name: str = "row_id") -> DataFrame:
    """Numbers rows start+1, start+2, ... in stored order: files by name, rows in file order.

    ``df`` must carry ``_file`` and ``_row`` (a row's file and its position in it, as
    read by :func:`rxfield.sources.tables.read_with_position`). The result is the same
    for any split of the files into partitions.
    """
    counts = df.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    offsets = _offsets(counts, "_file").select("_file", "_before", "_first")
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = df.join(offsets, "_file", "inner").withColumn(
        name,
        (start_col + F.col("_before") + (F.col("_row") - F.col("_first")) + 1).cast("bigint"),
    )
    return numbered.drop("_before", "_first")


#: Stored rows of a file that are numbered together.
NUMBERED_TOGETHER = 1_000_000


def number_in_order(df: DataFrame, name: str) -> DataFrame:
    """Numbers rows 1, 2, ... in stored order, for some of a table's rows that may have gaps between them.

    ``df`` carries ``_file`` and ``_row`` as for :func:`number_in_stored_order`; both are dropped.
    """
    stretch = F.floor(F.col("_row") / NUMBERED_TOGETHER)
    rows = df.withColumn("_stretch", F.struct("_file", stretch.alias("part")))
    offsets = _offsets(rows.groupBy("_stretch").agg(F.count(F.lit(1)).alias("_n")), "_stretch")
    within = F.row_number().over(Window.partitionBy("_stretch").orderBy("_row"))
    numbered = rows.withColumn("_place", within).join(offsets, "_stretch")
    number = (F.col("_before") + F.col("_place")).cast("bigint").alias(name)
    return numbered.select(number, *[c for c in df.columns if c not in ("_file", "_row")])


def exact_holdout(
    df: DataFrame,
    share: float = 0.2,
    seed: int = 42,
    name: str = "is_test",
    position: tuple[str, str] | None = None,
    bucket_bits: int | None = None,
) -> DataFrame:
    """Flags exactly ceil(share * n) rows, chosen by a seeded hash of each row's values.

    Rows are ordered by ``xxhash64(seed, all value columns)``; the lowest are held out.
    The order depends only on the values, so the choice repeats for the same data and
    seed under any partitioning. Identical rows hash alike and are interchangeable.

    The hash at which the cut falls is found first, from counts per hash bucket and then
    per hash of one bucket; only a few numbers come back. One scan then flags all rows. Only when
    the cut falls between copies of one row are those numbered, by their stored
    ``position`` (file, row) - per file, never all together - so even a group of copies
    holding much of the table is numbered in parallel. Without ``position`` they are
    numbered by one window. ``df`` is read several times, so it should be a written table.
    ``bucket_bits`` defaults to a size found from the row count.
    """
    value_cols = [c for c in df.columns if not position or c not in position]
    n_rows = df.count()
    size = holdout_size(n_rows, share)
    if size == 0:
        return df.withColumn(name, F.lit(False))
    bits = bucket_bits if bucket_bits is not None else bucket_bits_for(n_rows)
    bucket = F.shiftright("_h", 64 - bits)
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in value_cols]))
    at_bucket = _cut(hashed.withColumn("_bucket", bucket), "_bucket", size)
    size -= at_bucket["_before"]
    at_hash = _cut(hashed.where(bucket == at_bucket["_bucket"]), "_h", size)
    take, cut = size - at_hash["_before"], F.lit(at_hash["_h"])
    if take == at_hash["_n"]:
        return hashed.withColumn(name, F.col("_h") <= cut).drop("_h")

    whole = hashed.where(F.col("_h") != cut).withColumn(name, F.col("_h") < cut)
    copies = hashed.where(F.col("_h") == cut)
    if position:
        file_col, row_col = position
        per_file = copies.groupBy(file_col).agg(F.count(F.lit(1)).alias("_n"))
        offsets = _offsets(per_file, file_col).select(file_col, "_before")
        in_file = F.row_number().over(Window.partitionBy(file_col).orderBy(row_col))
        copies = copies.join(offsets, file_col, "inner").withColumn(name, F.col("_before") + in_file <= take)
    else:
        in_group = F.row_number().over(Window.partitionBy("_h").orderBy(*[F.col(c) for c in value_cols]))
        copies = copies.withColumn(name, in_group <= take)
    return whole.drop("_h").unionByName(copies.select(*df.columns, name))


def _cut(rows: DataFrame, key: str, size: int) -> Row:
    """The key at which the running row count reaches ``size``: key, _n (its rows), _before."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    reached = (F.col("_before") < size) & (F.col("_before") + F.col("_n") >= size)
    return _offsets(counts, key).where(reached).first()


def _ratio(share: float) -> tuple[int, int]:
    """The share as an exact fraction, so ceil(share * n) is integer arithmetic."""
    f = Fraction(share).limit_denominator(1_000_000)
    return f.numerator, f.denominator


def holdout_size(n: int, share: float = 0.2) -> int:
    """ceil(share * n), as the split takes it."""
    num, den = _ratio(share)
    return (n * num + den - 1) // den
