"""Sharding: a reproducible shuffle that can be computed for any single row.

A Feistel network permutes the numbers below a power of four. Numbers that it sends
beyond the row count are permuted again until they fall inside (cycle walking), which
leaves a permutation of the row numbers. A row's place in the shuffle thus follows from
its number, the count and the key alone, and so do its shard and slot; the inverse
names the row in any given slot. Nothing is sorted by a random key or held in memory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.numbering import sorted_rows
from salescope.sources.tables import read_table

SHARDS = 40
ROUNDS = 6
# Bytes that a row takes besides its text.
ROW_BYTES = 16


def scramble(values: np.ndarray, key: int) -> np.ndarray:
    """Well-mixed 64-bit values of ``values`` under ``key``."""
    mixed = values.astype(np.uint64) + np.uint64((key * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def permute(numbers: np.ndarray, count: int, key: int = 0, inverse: bool = False) -> np.ndarray:
    """Send each of the numbers 0 to ``count`` - 1 to its place in the shuffle, or back."""
    half = np.uint64(max(1, ((count - 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    rounds = [key * ROUNDS + k for k in range(ROUNDS)]

    def step(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for k in reversed(rounds) if inverse else rounds:
            if inverse:
                left, right = right ^ (scramble(left, k) & low), left
            else:
                left, right = right, left ^ (scramble(right, k) & low)
        return (left << half) | right

    places = step(np.asarray(numbers).astype(np.uint64))
    while (outside := places >= count).any():
        places[outside] = step(places[outside])
    return places.astype(np.int64)


def shuffle_to_shards(rows: DataFrame, *order: str, shards: int = SHARDS, key: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``rows``, numbered in the order of ``order``.

    Shards differ by one row at most and slots have no gaps. The same rows, order and
    key give the same places, however the table is partitioned.
    """
    placed, number, count = sorted_rows(rows, *order)

    @F.pandas_udf("bigint")
    def place(numbers):
        return pd.Series(permute(numbers.to_numpy(), count, key))

    return (
        placed.withColumn("place", place(number))
        .withColumn("shard", (F.col("place") % shards).cast("int"))
        .withColumn("slot", F.expr(f"place div {shards}"))
        .drop("place")
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS, key: int = 0) -> DataFrame:
    """Shard and slot of each row of ``docs`` (doc_id, text), with its size and checksum.

    Rows are numbered by doc_id, checksum and size, NULL ids first; equal rows take
    neighbouring numbers. A NULL text counts as empty. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shuffle_to_shards(sized, "doc_id", "text_crc32", "size", shards=shards, key=key)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document in 40 shards; row counts are even, and no shard is grown."""
    return shard_documents(read_table(spark, tables, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
