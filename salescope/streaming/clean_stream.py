"""Continuous cleaning of the invoice feed into the cleaned table.

The feed lands as Parquet files in a folder, in delivery order. The stream
applies the same cleaning projection as the batch load and appends to a Parquet
table through Spark's file sink, whose commit log together with the checkpoint
makes every delivered row appear exactly once, also across stops and restarts.
No watermark is used: nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salescope.operators.cleaning import clean_sales
from salescope.sources.tables import RAW_INVOICE_SCHEMA, conform_invoices


def read_feed(
    spark: SparkSession, feed_dir: str, schema: StructType = RAW_INVOICE_SCHEMA, files_per_batch: int | None = None
) -> DataFrame:
    """The feed folder as a stream of raw invoice rows, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform_invoices(reader.parquet(feed_dir))


def start_clean_stream(
    spark: SparkSession,
    feed_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    schema: StructType = RAW_INVOICE_SCHEMA,
) -> StreamingQuery:
    """Start appending cleaned feed rows to ``table_dir``.

    With ``available_now`` the query processes every file present at start, in
    batches of ``files_per_batch``, and then stops; otherwise it keeps running.
    """
    cleaned = clean_sales(read_feed(spark, feed_dir, schema, files_per_batch))
    writer = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_clean_stream(spark: SparkSession, feed_dir: str, table_dir: str, checkpoint_dir: str, **kwargs) -> DataFrame:
    """Process everything in the feed folder now, then return the cleaned table."""
    query = start_clean_stream(spark, feed_dir, table_dir, checkpoint_dir, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return spark.read.parquet(table_dir)
