"""Monthly closing of the sales books.

The books at the end of a month hold each invoice line in its latest delivery up to then.
A line that arrives late or corrects an earlier delivery is posted to the month in which it
is delivered, as a change of the month in which it was sold. So a closed month never
changes, and the entries of a sale month add up to its sums over the latest deliveries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.operators.cleaning import CLEANED_LINES_SQL, clean_sales
from salescope.session import run_dir
from salescope.sources.tables import read_invoices

LEDGER_SCHEMA = "posted_month date, sale_month date, revenue decimal(18,2), bottles bigint"


def posted_month() -> Column:
    return F.trunc("ingested_at", "month")


def ledger_entries(deliveries: DataFrame) -> DataFrame:
    """Changes of each sale month's revenue and bottles, by the month that posts them.

    A line's last delivery in a month adds its sums and takes back those of its last
    delivery in an earlier month. Both are neighbours once a line's deliveries are in order,
    so one shuffle serves both steps. Undated lines form the sale month NULL.
    """
    in_order = Window.partitionBy("invoice_line").orderBy("ingested_at")
    counted = deliveries.withColumn("posted_month", posted_month()).withColumn(
        "next_month", F.lead("posted_month").over(in_order)
    )
    closing = clean_sales(counted.where("next_month IS NULL OR next_month <> posted_month")).select(
        "invoice_line", "ingested_at", posted_month().alias("posted_month"),
        F.struct(
            F.trunc("sale_date", "month").alias("sale_month"),
            F.col("sale_dollars").alias("revenue"),
            F.col("bottles_sold").cast("bigint").alias("bottles"),
        ).alias("now"),
    )
    before = F.lag("now").over(in_order)
    taken_back = F.struct(
        F.col("before.sale_month"),
        (-F.col("before.revenue")).cast("decimal(18,2)").alias("revenue"),
        (-F.col("before.bottles")).alias("bottles"),
    )
    changes = F.when(F.col("before").isNull(), F.array("now")).otherwise(F.array("now", taken_back))
    return (
        closing.withColumn("before", before)
        .select("posted_month", F.inline(changes))
        .groupBy("posted_month", "sale_month")
        .agg(
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
            F.coalesce(F.sum("bottles"), F.lit(0)).alias("bottles"),
        )
        .where("revenue <> 0 OR bottles <> 0")
    )


def post_months(deliveries: DataFrame, path: str, months: Sequence[dt.date] | None = None) -> None:
    """Post ``months`` (first days; default all) of the feed to the ledger table at ``path``.

    Only lines delivered in these months are read back through their earlier deliveries.
    Each month is a partition of its own: posting a further month leaves the others alone,
    and posting a month again writes the same entries.
    """
    if months is not None:
        wanted = posted_month().isin(list(months))
        lines = deliveries.where(wanted).select("invoice_line").distinct()
        deliveries = deliveries.join(lines, "invoice_line", "left_semi")
    entries = ledger_entries(deliveries)
    if months is not None:
        entries = entries.where(F.col("posted_month").isin(list(months)))
    writer = entries.repartition("posted_month").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("posted_month").parquet(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).select("posted_month", "sale_month", "revenue", "bottles")


def monthly_close_ledger(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Post every month of the feed and return the ledger."""
    out_path = out_path or run_dir(spark, "monthly_close_ledger") + "/ledger"
    post_months(read_invoices(spark, tables_dir), out_path)
    return read_ledger(spark, out_path)


# DuckDB statement of the ledger: the books at the end of each month, and their changes.
MONTHLY_CLOSE_LEDGER_SQL = f"""
WITH cleaned AS ({CLEANED_LINES_SQL}),
months AS (SELECT DISTINCT date_trunc('month', ingested_at)::DATE AS posted_month FROM cleaned),
books AS (
  SELECT posted_month, invoice_line, date_trunc('month', sale_date)::DATE AS sale_month, sale_dollars, bottles_sold
  FROM months JOIN cleaned ON ingested_at < posted_month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY posted_month, invoice_line ORDER BY ingested_at DESC) = 1),
balances AS (
  SELECT posted_month, sale_month, coalesce(sum(sale_dollars), 0) AS revenue, coalesce(sum(bottles_sold), 0) AS bottles
  FROM books GROUP BY 1, 2),
grid AS (
  SELECT m.posted_month, s.sale_month, coalesce(revenue, 0) AS revenue, coalesce(bottles, 0) AS bottles
  FROM months m CROSS JOIN (SELECT DISTINCT sale_month FROM balances) s
  LEFT JOIN balances b ON b.posted_month = m.posted_month AND b.sale_month IS NOT DISTINCT FROM s.sale_month),
changes AS (
  SELECT posted_month, sale_month, revenue - coalesce(lag(revenue) OVER w, 0) AS revenue,
         bottles - coalesce(lag(bottles) OVER w, 0) AS bottles
  FROM grid WINDOW w AS (PARTITION BY sale_month ORDER BY posted_month))
SELECT posted_month, sale_month, revenue::DECIMAL(18,2) AS revenue, bottles::BIGINT AS bottles
FROM changes WHERE revenue <> 0 OR bottles <> 0
"""
