"""Running totals over the invoice feed where corrections replace earlier lines.

Each invoice line counts once, in its latest delivery. The stream keeps the counted
lines in a table partitioned by blocks of invoice numbers, and beside it the totals of
each block. A micro-batch merges its deliveries into the blocks they fall in and sums
those blocks anew, so a correction takes back all that its line counted before, and the
cost of a batch depends on the blocks it touches. Reading adds up the blocks' totals.

A batch that is run again after a stop gives the same lines and totals, so nothing is
lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salescope.operators.cleaning import clean_sales
from salescope.plans.upsert import BLOCK, MergeableTable
from salescope.sources.tables import RAW_INVOICE_SCHEMA
from salescope.streaming.clean_stream import read_feed

COUNTED = ["invoice_line", "ingested_at", "sale_dollars", "bottles_sold"]
KEYS = ["sale_date", "store_number"]


def count_batch(deliveries: DataFrame, key: str, out_dir: str, batch_id: int) -> None:
    """Merge one batch of cleaned deliveries and renew the totals of the blocks it touches.

    Batches are numbered by checkpoint, so the stream's own id, which its checkpoint keeps,
    tells the first batch of a stream that starts over from that of the stream before.
    """
    if deliveries.isEmpty():
        return
    spark = deliveries.sparkSession
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    lines = MergeableTable(spark, f"{out_dir}/lines")
    touched = lines.in_blocks(lines.merge(deliveries, batch=f"{stream}-{batch_id}"))
    # Lines without a key are summed too, so that a block's old totals are always replaced.
    totals = touched.groupBy(BLOCK, key).agg(
        F.sum("sale_dollars").alias("revenue"),
        F.sum("bottles_sold").alias("bottles"),
        F.count("*").alias("lines"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    (
        totals.repartition(BLOCK)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BLOCK)
        .parquet(f"{out_dir}/totals")
    )


def counted_columns(cleaned: DataFrame, key: str) -> DataFrame:
    """What totals per ``key`` need of cleaned lines.

    The other key is NULL, so that it is neither parsed nor stored and every table of counted
    lines still has the same columns.
    """
    keys = [F.col(k) if k == key else F.lit(None).cast(cleaned.schema[k].dataType).alias(k) for k in KEYS]
    return cleaned.select(*COUNTED, *keys)


def start_totals_stream(
    spark: SparkSession,
    feed_dir: str,
    key: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    schema: StructType = RAW_INVOICE_SCHEMA,
) -> StreamingQuery:
    """Start keeping totals per ``key`` (``sale_date`` or ``store_number``) current from the feed."""
    deliveries = counted_columns(clean_sales(read_feed(spark, feed_dir, schema, files_per_batch)), key)
    writer = deliveries.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: count_batch(batch, key, out_dir, batch_id)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_totals(spark: SparkSession, out_dir: str, key: str) -> DataFrame:
    """Revenue, bottles, lines and latest counted delivery per key, as of the last batch."""
    blocks = spark.read.parquet(f"{out_dir}/totals").where(F.col(key).isNotNull())
    return blocks.groupBy(key).agg(
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum("bottles").alias("bottles"),
        F.sum("lines").alias("lines"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )


def daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_totals(spark, out_dir, "sale_date").drop("last_ingested_at")


def store_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_totals(spark, out_dir, "store_number")
