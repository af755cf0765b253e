"""Training order on disk: token sequences in a keyed random order, in fixed-stride shards.

Documents are tokenised once, end to end, and cut into sequences of equal length. A
sequence's number (its place in its input split, interleaved over the splits) goes
through a keyed Feistel permutation of all possible numbers; values outside the range
are permuted again until they fall inside it (cycle-walking). The permuted numbers are
spread evenly, so equal ranges of them make shards of about equal size. Each range is
sorted and written as one binary file of unsigned 16-bit ids, and counting the
sequences of earlier shards closes the gaps: the global slots run from 0 without holes.

A reader finds slot s at a fixed distance from its shard's start, so training can stop
anywhere and go on from the next slot.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxfield.llm.common import END_ID, read_table, text_encoder, written
from rxfield.session import new_run_dir

#: Tokens in a sequence; each takes two bytes.
SEQUENCE_TOKENS = 1024
#: A sequence's number is its place in its input split times this, plus the split's number.
MOST_SPLITS = 1 << 20
#: All numbers that sequences can have.
NUMBERS = MOST_SPLITS << 31
ROUNDS = 6
_MASK = np.uint64(0xFFFFFFFF)


def feistel(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """The keyed permutation of 0..size-1, applied to ``numbers`` (unsigned 64-bit).

    A balanced Feistel network permutes the smallest range of 4**k numbers that covers
    ``size``; results beyond ``size`` go through it again until all lie inside.
    """
    half = np.uint64(max(1, -(-max(size - 1, 1).bit_length() // 2)))
    low = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(key).integers(1, 1 << 32, ROUNDS, dtype=np.uint64)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for k in keys:
            mixed = ((right ^ k) * np.uint64(0x9E3779B1)) & _MASK
            mixed = ((mixed ^ (mixed >> np.uint64(15))) * np.uint64(0x85EBCA77)) & _MASK
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(13))) & low)
        return (left << half) | right

    out = once(numbers.astype(np.uint64))
    while (outside := out >= np.uint64(size)).any():
        out[outside] = once(out[outside])
    return out


def _sequences(docs: DataFrame, tokens: int, key: int, shards: int, ranks_path: str | None) -> DataFrame:
    """Equal-length sequences of each split's tokens, with their permuted numbers and shard."""
    encoder = text_encoder(docs.sparkSession, ranks_path)
    span = -(-NUMBERS // shards)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encode, split = encoder(), TaskContext.get().partitionId()
        made, rest = 0, np.empty(0, dtype="<u2")

        def rows(ids: np.ndarray, last: int) -> pd.DataFrame:
            nonlocal made
            place = np.arange(made, made + len(ids), dtype=np.uint64)
            made += len(ids)
            at = feistel(place * np.uint64(MOST_SPLITS) + np.uint64(split), NUMBERS, key).astype(np.int64)
            used = np.full(len(ids), tokens)
            used[-1:] = last
            return pd.DataFrame(
                {"permuted": at, "shard": at // span, "n_tokens": used, "ids": [x.tobytes() for x in ids]}
            )

        for batch in batches:
            texts = batch["text"]
            for first in range(0, len(texts), 500):
                new = [rest]
                for text in texts[first : first + 500]:
                    new.append(np.array([*encode(text or ""), END_ID], dtype="<u2"))
                ids = np.concatenate(new)
                whole = len(ids) // tokens * tokens
                rest = ids[whole:]
                if whole:
                    yield rows(ids[:whole].reshape(-1, tokens), tokens)
        if len(rest):
            padded = np.full(tokens, END_ID, dtype="<u2")
            padded[: len(rest)] = rest
            yield rows(padded.reshape(1, -1), len(rest))

    return docs.select(F.col("text").cast("string")).mapInPandas(
        cut, "permuted long, shard int, n_tokens int, ids binary"
    )


def _shard_writer(folder: str):
    """Writes sorted sequences to one file per shard; returns a row for each sequence.

    A file gets its name only when it is complete. A repeated task writes the same
    bytes again, so whichever attempt finishes first counts.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, base = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
        store.create_dir(base, recursive=True)
        shard, out, draft, row = None, None, "", 0

        def close() -> None:
            if out is None:
                return
            out.close()
            name = f"{base}/shard-{shard:06d}.bin"
            if store.get_file_info(name).type == fs.FileType.NotFound:
                store.move(draft, name)
            else:
                store.delete_file(draft)

        for batch in batches:
            index = []
            for at, n, ids in zip(batch["shard"], batch["n_tokens"], batch["ids"]):
                if at != shard:
                    close()
                    shard, row, draft = int(at), 0, f"{base}/.draft-{uuid.uuid4().hex}"
                    out = store.open_output_stream(draft)
                out.write(ids)
                index.append((shard, row, n, zlib.crc32(ids)))
                row += 1
            yield pd.DataFrame(index, columns=["shard", "row", "n_tokens", "ids_crc32"])
        close()

    return write


def write_training_order(
    docs: DataFrame,
    key: int = 1,
    tokens: int = SEQUENCE_TOKENS,
    shards: int | None = None,
    folder: str | None = None,
    ranks_path: str | None = None,
) -> DataFrame:
    """Writes ``docs`` as token shards in the order that ``key`` gives; returns their index.

    One row per sequence: ``slot`` (0, 1, 2, ...), ``shard_path``, ``byte_offset``,
    ``n_tokens`` and the CRC-32 of the record. Only the last sequence of an input split
    can hold fewer tokens than its record has room for; end ids fill the rest. NULL text
    counts as empty and gives one end id; repeated rows are written as often as they
    occur; an empty table gives no shards. The order depends on the key and on how the
    input is split. ``shards`` is the number of files, by default the session's number
    of shuffle partitions.
    """
    spark = docs.sparkSession
    folder = folder or new_run_dir(spark, "training-order")
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sequences = _sequences(docs, tokens, key, shards, ranks_path)
    sorted_ranges = sequences.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "permuted")
    index = written(
        sorted_ranges.select("shard", "n_tokens", "ids").mapInPandas(
            _shard_writer(folder), "shard int, row long, n_tokens int, ids_crc32 long"
        ),
        "training-order-index",
    )
    # One row per shard: small enough for one window.
    sizes = index.groupBy("shard").count()
    before = F.sum("count").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("first_slot"))
    return index.join(starts, "shard").select(
        (F.col("first_slot") + F.col("row")).alias("slot"),
        F.format_string(f"{folder.replace('%', '%%')}/shard-%06d.bin", "shard").alias("shard_path"),
        (F.col("row") * tokens * 2).alias("byte_offset"),
        "n_tokens",
        "ids_crc32",
    )


def read_shard(path: str, byte_offset: int = 0, tokens: int = SEQUENCE_TOKENS) -> Iterator[np.ndarray]:
    """The sequences of one shard from ``byte_offset`` on, in training order."""
    from pyarrow import fs

    store, name = fs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
    with store.open_input_file(name) as f:
        f.seek(byte_offset)
        while record := f.read(tokens * 2):
            yield np.frombuffer(record, dtype="<u2")


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` written as shards in training order; one row per sequence."""
    return write_training_order(read_table(spark, tables_dir, "documents"))
