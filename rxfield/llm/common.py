"""Small helpers that the training-data operators share."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rxfield.session import new_run_dir

#: Ids that end a document in the byte-level vocabulary this package tokenises with.
END_ID = 2

#: The text that the vocabulary has an id of its own for, and that id.
SPECIAL = {"<|endoftext|>": 50256}

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage: what follows reads files that every executor can reach, so a
    lost executor never makes Spark repeat the work behind them.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_encoder(spark: SparkSession, ranks_path: str | None = None) -> Callable:
    """A function for tasks that returns the byte-level BPE encoder, from a text to its ids.

    ``ranks_path`` names a file of base64 tokens and ranks; by default the file
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names. Spark's driver reads
    it (under 1 MB) and broadcasts it, so executors need no copy. ``<|endoftext|>`` in a
    text becomes its own id.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    return lambda: _encoder(ranks.value)


_ENCODERS: dict[int, object] = {}


def _encoder(ranks: bytes):
    """One encoder for each worker process and vocabulary."""
    key = hash(ranks)
    if key not in _ENCODERS:
        import base64

        import tiktoken

        merges = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding(
            "byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=SPECIAL
        )
        _ENCODERS[key] = partial(encoding.encode, allowed_special="all")
    return _ENCODERS[key]


class Remembered(dict):
    """The results of a function of one string, for ``most`` strings of up to ``longest`` characters.

    It forgets all of them when it is full, so that a worker's memory stays bounded in bytes.
    """

    def __init__(self, function: Callable, most: int = 200_000, longest: int = 64):
        super().__init__()
        self.function, self.most, self.longest = function, most, longest

    def __missing__(self, key: str):
        if len(key) > self.longest:
            return self.function(key)
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.function(key)
        return value
