"""Keeping a cleaned table current by merging later deliveries.

The table is Parquet partitioned by ``line_block``: a block of consecutive invoice
numbers. The block is a fixed function of the invoice line, so every delivery
of a line lands in the same partition, and invoice numbers grow with time, so
late lines and corrections touch a few recent blocks. A merge

1. writes the incoming rows to a staging folder and lists the blocks they fall in,
   at most one for each partition of the table,
2. writes those of blocks that the table lacks straight into it, since they replace nothing,
3. reads only the partitions of the other blocks, named in a filter on the partition column,
4. keeps the latest delivery per invoice line over old and new rows,
5. writes the result to a staging folder and then replaces exactly those
   partitions with dynamic partition overwrite.

The first merge has nothing to replace at all and needs no staging.
Untouched blocks are never read or rewritten. Re-running a merge with the same
rows rewrites the same partitions with the same content, so a failed merge can
simply be retried.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.keys import line_block
from salescope.operators.cleaning import clean_sales
from salescope.operators.quality import latest_versions
from salescope.session import names_at, path_exists, remove_made, run_dir
from salescope.sources.tables import read_invoices

DEFAULT_CUTOFF = "2024-01-01 00:00:00"
# Invoices per partition block; choose it so one block holds on the order of a
# gigabyte of cleaned lines (about 3 lines per invoice).
INVOICES_PER_BLOCK = 100_000
BLOCK = "line_block"
# Tasks that share the work on one block.
SLICES = 8


class MergeableTable:
    """A cleaned table partitioned by invoice block, merged partition by partition."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str = "invoice_line",
        order: str = "ingested_at",
        per_block: int = INVOICES_PER_BLOCK,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.order = order
        self.per_block = per_block

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.root).drop(BLOCK)

    def _write(self, df: DataFrame, path: str, dynamic: bool) -> None:
        writer = df.write.mode("overwrite").partitionBy(BLOCK)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(path)

    def _latest(self, rows: DataFrame) -> DataFrame:
        """Latest delivery per key, with its block.

        Rows are dealt out by block and by slice of a block. Both follow from the key, so
        one shuffle serves the window per key and the files of each block, and ``rows`` are
        computed once.
        """
        block, part = line_block(self.key, self.per_block), F.pmod(F.xxhash64(self.key), F.lit(SLICES))
        dealt = rows.withColumns({BLOCK: block, "_slice": part}).repartition(BLOCK, "_slice")
        return latest_versions(dealt, [BLOCK, "_slice", self.key], self.order).drop("_slice")

    def create(self, rows: DataFrame) -> None:
        """Write the base table: the latest delivery per key of ``rows``.

        Without rows, a block without rows keeps the table's columns. Whether there are any
        shows in what was written: looking for a first row may read most of a filtered table.
        """
        self._write(self._latest(rows), self.root, dynamic=False)
        if not self._stored_blocks():
            rows.limit(0).write.mode("overwrite").parquet(f"{self.root}/{BLOCK}=0")

    def merge(self, updates: DataFrame, batch: str | None = None) -> list[int]:
        """Merge ``updates``: per key, the row with the greatest ``order`` wins.

        ``batch`` names updates that may be merged again after a stop half way; no other
        updates may ever have that name. If their result was staged by then, it is put in
        place as it is, since the table may lack the partitions that were being replaced. A
        missing table is created. Without updates, nothing changes.

        Returns the blocks that the updates fall in.
        """
        staging = f"{self.root}.staging-{batch or uuid.uuid4().hex}"
        if batch is not None and path_exists(self.spark, f"{staging}/_SUCCESS"):
            self._write(self.spark.read.parquet(staging), self.root, dynamic=True)
            # Blocks that were new to the table were in place before the others were staged.
            return self._blocks(self._with_block(updates))
        if not self._stored_blocks():
            # A stop half way leaves whole blocks of these updates, and merging them again adds the rest.
            self._write(self._latest(updates), self.root, dynamic=True)
            return self._stored_blocks()
        blocks = self._stage(updates, staging)
        if path_exists(self.spark, staging):
            self._write(self.spark.read.parquet(staging), self.root, dynamic=True)
            remove_made(self.spark, staging)
        return blocks

    def _stored_blocks(self) -> list[int]:
        return [int(name.split("=")[1]) for name in names_at(self.spark, f"{self.root}/{BLOCK}=*")]

    def _blocks(self, rows: DataFrame) -> list[int]:
        return [row[0] for row in rows.select(BLOCK).distinct().collect()]

    def _with_block(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BLOCK, line_block(self.key, self.per_block))

    def _stage(self, updates: DataFrame, staging: str) -> list[int]:
        """Write the merged rows of the table's blocks that ``updates`` fall in to ``staging``.

        Rows of blocks that the table lacks go into the table first. Returns all blocks that
        ``updates`` fall in; without any in the table, nothing is staged.
        """
        arrived = f"{self.root}.arrived-{uuid.uuid4().hex}"
        self._with_block(updates).write.parquet(arrived)
        table = self.spark.read.parquet(self.root)
        incoming = self.spark.read.parquet(arrived).select(*table.columns)
        blocks, stored = self._blocks(incoming), set(self._stored_blocks())
        new, old = [b for b in blocks if b not in stored], [b for b in blocks if b in stored]
        if new:
            self._write(self._latest(incoming.where(F.col(BLOCK).isin(new))), self.root, dynamic=True)
        if old:
            merged = self.in_blocks(old).unionByName(incoming.where(F.col(BLOCK).isin(old)))
            self._write(self._latest(merged), staging, dynamic=False)
        remove_made(self.spark, arrived)
        return blocks

    def touched(self, incoming: DataFrame) -> DataFrame:
        """Rows of the table's blocks that ``incoming`` falls in; no other block is read."""
        return self.in_blocks(self._blocks(incoming))

    def in_blocks(self, blocks: list[int]) -> DataFrame:
        """Rows of the table's ``blocks``, with their block."""
        return self.spark.read.parquet(self.root).where(F.col(BLOCK).isin(blocks))


def upsert_cleaned_sales(
    spark: SparkSession,
    tables_dir: str,
    out_root: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Base-load deliveries before ``cutoff``, merge the later ones, return the final table."""
    table = MergeableTable(spark, out_root or run_dir(spark, "upsert_cleaned_sales") + "/cleaned")
    raw = read_invoices(spark, tables_dir)
    at = F.col("ingested_at")
    limit = F.lit(cutoff).cast("timestamp")
    table.create(clean_sales(raw.where(at < limit)))
    table.merge(clean_sales(latest_versions(raw.where(at >= limit))))
    return table.read()
