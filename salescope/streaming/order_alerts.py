"""Alerts on unusually large orders, while the feed delivers them.

An invoice line is unusual when its volume is a multiple of the most that its store bought
on any earlier day. What a batch needs to know of earlier batches is small: for each store,
the days on which it bought more than ever before. These days are kept as a table beside
the alerts. Both are written in one folder for each batch, so a batch that is run again
after a stop replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salescope.operators.cleaning import clean_sales
from salescope.streaming.clean_stream import read_feed

ALERT_SCHEMA = (
    "invoice_line string, ingested_at timestamp, store_number bigint, "
    "volume_sold_liters decimal(18,3), earlier_max decimal(18,3)"
)
JUDGED = ["invoice_line", "ingested_at", "store_number", "volume_sold_liters"]
RECORD_SCHEMA = "store_number bigint, day date, litres decimal(18,3), batch bigint"


def flag_batch(deliveries: DataFrame, out_dir: str, batch: int, times: int = 2, known_days: int = 90) -> None:
    """Write the alerts of one batch of cleaned deliveries, and the stores' new record days.

    A line is flagged when it is above ``times`` the greatest volume of its store's earlier
    days and the store's first line came at least ``known_days`` before. Only earlier days
    count, so it makes no difference whether they came in this batch or in one before. Lines
    are reduced to one row for each store and day before the days are put in order.
    """
    spark = deliveries.sparkSession
    lines = deliveries.select(
        "invoice_line", "ingested_at", "store_number", "volume_sold_liters", F.to_date("ingested_at").alias("day")
    )
    seen = lines.groupBy("store_number", "day").agg(F.max("volume_sold_liters").alias("litres"))
    known = spark.createDataFrame([], RECORD_SCHEMA)
    if batch > 0:
        known = spark.read.schema(RECORD_SCHEMA).option("basePath", f"{out_dir}/records").parquet(f"{out_dir}/records")
    known = known.where(F.col("batch") < batch).drop("batch")

    earlier = Window.partitionBy("store_number").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        seen.withColumn("new", F.lit(True))
        .unionByName(known.withColumn("new", F.lit(False)))
        .groupBy("store_number", "day")
        .agg(F.max("litres").alias("litres"), F.bool_or("new").alias("new"))
        .select("*", F.max("litres").over(earlier).alias("earlier_max"), F.min("day").over(earlier).alias("first_day"))
        .where("new")
    )
    records = days.where("first_day IS NULL OR litres > earlier_max OR (litres IS NOT NULL AND earlier_max IS NULL)")
    records.select("store_number", "day", "litres").write.mode("overwrite").parquet(f"{out_dir}/records/batch={batch}")

    judged = days.where(F.date_diff("day", "first_day") >= known_days).select("store_number", "day", "earlier_max")
    alerts = (
        lines.join(judged, ["store_number", "day"])
        .where((F.col("volume_sold_liters") > 0) & (F.col("volume_sold_liters") > times * F.col("earlier_max")))
        .select("invoice_line", "ingested_at", "store_number", "volume_sold_liters", "earlier_max")
    )
    alerts.distinct().write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch}")


def start_alert_stream(
    spark: SparkSession, feed_dir: str, out_dir: str, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start flagging the lines of the feed folder, whose files arrive in the order of days.

    The checkpoint lies in ``out_dir`` too, since batches are numbered by it.
    """
    deliveries = clean_sales(read_feed(spark, feed_dir, files_per_batch=files_per_batch)).select(*JUDGED)
    writer = deliveries.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(
        lambda batch, number: flag_batch(batch, out_dir, number)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def order_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts so far; copies of a delivery count once, even if they came in different batches."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out_dir}/alerts/batch=*").distinct()


# DuckDB statement of the alerts after the whole feed.
ORDER_ALERTS_SQL = """
WITH lines AS (
  SELECT invoice_line, ingested_at, store_number, ingested_at::DATE AS day,
         TRY_CAST(coalesce(volume_sold_liters, '0') AS DECIMAL(18,3)) AS litres
  FROM liquor_invoices),
days AS (
  SELECT store_number, day, max(max(litres)) OVER w AS earlier_max, min(day) OVER w AS first_day
  FROM lines GROUP BY 1, 2
  WINDOW w AS (PARTITION BY store_number ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT DISTINCT invoice_line, ingested_at, store_number, litres AS volume_sold_liters, earlier_max
FROM lines JOIN days USING (store_number, day)
WHERE litres > 0 AND litres > 2 * earlier_max AND day - first_day >= 90
"""
