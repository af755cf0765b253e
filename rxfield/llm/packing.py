"""Best-fit packing: documents into as few fixed-length training sequences as possible.

Documents are tokenised once. One longer than a sequence is cut into whole sequences,
with the shorter piece first; the other pieces are packed in rounds. In each round the
items are dealt into groups of bounded size, every group packs its items best-fit in
descending length, and the sequences that are nearly full leave. The others travel on
as single items into fewer groups, until one group holds them all or a round no longer
merges enough to be worth another.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxfield.llm.common import END_ID, read_table, text_encoder, written

#: Tokens in a sequence.
SEQUENCE_TOKENS = 1024
#: Items that one task packs at a time; bounds its memory and is large enough for good fits.
ITEMS_PER_GROUP = 20_000
#: A sequence leaves a round with at most this share of its places free.
FREE_SHARE = 0.004
#: A round that leaves more than this share of its items unmerged is the last.
STALLED_SHARE = 0.9

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PACKED = f"{_PIECE}, item long, offset long, fill long"


def tokenised_pieces(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, ranks_path: str | None = None
) -> DataFrame:
    """Every document's tokens, then the end id, cut into pieces of at most ``capacity``.

    One row per piece: its document, number, first token, length and the CRC-32 of its
    ids as little-endian unsigned 32-bit numbers. NULL text counts as empty and gives
    the end id alone. Repeated rows are documents of their own. Other columns are ignored.
    """
    encoder = text_encoder(docs.sparkSession, ranks_path)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encode(text or ""), END_ID], dtype="<u4")
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        cut, _PIECE
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Best-fit packing in the given order: each item's bin and offset, and the bins' fills.

    An item goes to the fullest bin that still takes it. The open bins are kept by free
    space, and a bit mask of the free spaces in use finds the tightest one in one step.
    """
    bins: list[int] = []
    offsets: list[int] = []
    fills: list[int] = []
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    in_use = 0
    for n in lengths:
        fitting = in_use >> n
        if fitting:
            free = n + (fitting & -fitting).bit_length() - 1
            b = by_free[free].pop()
            if not by_free[free]:
                in_use &= ~(1 << free)
        else:
            free, b = capacity, len(fills)
            fills.append(0)
        bins.append(b)
        offsets.append(fills[b])
        fills[b] += n
        free -= n
        if free:
            by_free[free].append(b)
            in_use |= 1 << free
    return bins, offsets, fills


def _pack_round(rows: DataFrame, groups: int, number: int, capacity: int) -> DataFrame:
    """Packs the items of ``rows`` within ``groups`` groups; item becomes the new bin's id."""

    def pack(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["item", "offset"], kind="stable", ignore_index=True)
        items = part.groupby("item", sort=True)["length"].sum()
        items = items.sort_values(ascending=False, kind="stable")
        bins, offsets, fills = best_fit(items.to_list(), capacity)
        slot = pd.Series(range(len(items)), index=items.index).loc[part["item"]].to_numpy()
        bins, offsets = np.array(bins)[slot], np.array(offsets)[slot]
        part["offset"] += offsets
        part["fill"] = np.array(fills)[bins]
        part["item"] = (number << 54) + (int(key[0]) << 24) + bins
        return part[["doc_id", "piece", "start", "length", "ids_crc32", "item", "offset", "fill"]]

    group = F.pmod(F.xxhash64("item", F.lit(number)), F.lit(groups))
    return rows.groupBy(group.alias("pack_group")).applyInPandas(pack, _PACKED)


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, items_per_group: int = ITEMS_PER_GROUP
) -> DataFrame:
    """Places every piece in a sequence: adds ``sequence_id`` and the ``offset`` there.

    ``pieces`` should be a written table, as it is read more than once. Places in a
    sequence are filled from 0 without gaps. An empty table gives an empty result.
    """
    numbered = pieces.withColumn("item", F.monotonically_increasing_id())
    whole = numbered.where(F.col("length") >= capacity).select(
        *pieces.columns, (-F.col("item") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    rest = numbered.where(F.col("length") < capacity)
    rest = rest.withColumn("offset", F.lit(0).cast("long")).withColumn("fill", F.col("length"))
    done = [whole]
    items, number = pieces.where(F.col("length") < capacity).count(), 1
    while items:
        groups = -(-items // items_per_group)
        packed = written(_pack_round(rest, groups, number, capacity), "packing")
        left = F.col("fill") < capacity * (1 - FREE_SHARE)
        rest = packed.where(left)
        bins = rest.where("offset = 0").count()
        last = groups == 1 or bins > items * STALLED_SHARE
        leaving = packed if last else packed.where(~left)
        done.append(leaving.select(*pieces.columns, F.col("item").alias("sequence_id"), "offset"))
        items, number = 0 if last else bins, number + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def pack_documents(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, ranks_path: str | None = None
) -> DataFrame:
    """Tokenises and packs ``docs`` (doc_id, text); one row per piece, as :func:`pack_pieces`."""
    return pack_pieces(written(tokenised_pieces(docs, capacity, ranks_path), "pieces"), capacity)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 1024 tokens, one row per piece."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
