"""Star schema for dashboards: a table of sales with store, item and vendor dimensions.

A renamed or moved store has several rows in its dimension, one for each period of
``store_history``. Each sale names the period that it falls in, so joining a dimension
neither repeats nor loses a sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.stores import store_days, store_history
from salescope.plans.jobs import latest_lines
from salescope.session import remove_made, run_dir
from salescope.sources.sinks import write_parquet
from salescope.sources.tables import read_table

FACT_COLUMNS = [
    "invoice_line", "sale_date", "store_number", "store_valid_from", "item_number", "vendor_number",
    "bottles_sold", "sale_dollars", "volume_sold_liters",
]


def with_missing_keys(register: DataFrame, sales: DataFrame, key: str) -> DataFrame:
    """``register`` and a row of NULLs for each ``key`` of the sales that it lacks.

    Fails if the register holds a key twice, since sales joined with it would be repeated.
    """
    repeated = register.groupBy(key).count().where(F.col(key).isNotNull() & (F.col("count") > 1)).first()
    if repeated:
        raise ValueError(f"{key} {repeated[key]} occurs {repeated['count']} times in its register")
    sold = sales.where(F.col(key).isNotNull()).select(key).distinct()
    return register.unionByName(sold.join(register, key, "left_anti"), allowMissingColumns=True)


def star_schema_export(spark: SparkSession, tables_dir: str, out_base: str | None = None) -> DataFrame:
    """Write ``fact_sales``, ``dim_store``, ``dim_item`` and ``dim_vendor``; return the fact table.

    The latest deliveries are cleaned once, and all four tables are made from them. Sales
    meet their store's period by store and day, which spreads even the largest store.
    """
    out_base = out_base or run_dir(spark, "star_schema_export")
    staged = run_dir(spark, "star_schema_export")
    measures = [c for c in FACT_COLUMNS if c != "store_valid_from"]
    write_parquet(latest_lines(spark, tables_dir).select(*measures, "store_name", "store_location"), f"{staged}/lines")
    lines = spark.read.parquet(f"{staged}/lines")
    write_parquet(store_days(lines), f"{staged}/days")
    days = spark.read.parquet(f"{staged}/days")

    items = with_missing_keys(read_table(spark, tables_dir, "product_catalog"), lines, "item_number")
    vendors = with_missing_keys(read_table(spark, tables_dir, "vendor_registry"), lines, "vendor_number")
    period = days.select("store_number", "sale_date", F.col("valid_from").alias("store_valid_from"))
    write_parquet(lines.join(period, ["store_number", "sale_date"], "left").select(*FACT_COLUMNS), f"{out_base}/fact_sales")
    write_parquet(store_history(days), f"{out_base}/dim_store")
    write_parquet(items, f"{out_base}/dim_item")
    write_parquet(vendors, f"{out_base}/dim_vendor")
    remove_made(spark, staged)
    return spark.read.parquet(f"{out_base}/fact_sales")
