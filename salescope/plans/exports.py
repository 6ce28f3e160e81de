"""Jobs that write tables: the cleaned load, report folders, CSV exports and dashboards.

Each writer replaces earlier output at its path. Row counts reported back are
taken with ``DataFrame.observe`` while the data is written, so no job reads its
output twice to count it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.operators import cleaning, clustering, quality, reports, tiers
from salescope.plans.jobs import cleaned_lines
from salescope.plans.segmentation import stored_points
from salescope.session import remove_made, run_dir
from salescope.sources.sinks import read_csv_text, write_csv, write_csv_report, write_parquet
from salescope.sources.tables import PUBLIC_HEADERS, read_invoices, read_raw_csv

# The eight market reports written by the report export, in report order.
REPORTS = (
    ("top_counties", reports.top_counties),
    ("top_vendors", reports.top_vendors),
    ("top_categories", reports.top_categories),
    ("top_stores", reports.top_stores),
    ("quarterly_trend", reports.quarterly_trend),
    ("top_skus", reports.top_skus),
    ("market_summary", reports.market_summary),
    ("top_cities", reports.top_cities),
)

_COUNTS_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("row_count", T.LongType())])


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _counts_frame(spark: SparkSession, counts: list[tuple[str, int]], label: str) -> DataFrame:
    return spark.createDataFrame(counts, _COUNTS_SCHEMA).withColumnRenamed("name", label)


def write_cleaned(raw: DataFrame, out_path: str, files: int | None = None) -> int:
    """Clean ``raw`` into Parquet at ``out_path``; returns the rows written."""
    cleaned, obs = _counted(cleaning.clean_sales(raw), "cleaned")
    write_parquet(cleaned, out_path, files=files)
    return obs.get["rows"]


def clean_sales_load(
    spark: SparkSession, tables_dir: str, out_path: str | None = None, files: int | None = None
) -> DataFrame:
    """Read the raw feed, clean every line and write the cleaned table.

    The raw row count comes from a scan that reads no column values; the written
    count is observed on the write. A mismatch fails the job.
    """
    out_path = out_path or run_dir(spark, "clean_sales_load") + "/cleaned"
    written = write_cleaned(read_invoices(spark, tables_dir), out_path, files)
    expected = read_invoices(spark, tables_dir).count()
    if written != expected:
        raise RuntimeError(f"cleaned load wrote {written} rows for {expected} raw rows")
    return spark.read.parquet(out_path)


def load_public_export(spark: SparkSession, export_path: str, out_path: str) -> DataFrame:
    """Clean the state's public sales export (a folder of CSV files) and write the cleaned table.

    Every file is read by its own header. The export has no delivery times, so the cleaned
    table has none either. If a file lacks a header, nothing is written.
    """
    raw = read_raw_csv(spark, export_path, headers=PUBLIC_HEADERS)
    write_parquet(cleaning.clean_sales(raw).drop("ingested_at"), out_path)
    return spark.read.parquet(out_path)


# Cleaned columns the market reports read.
REPORT_COLUMNS = (
    "sale_date",
    "store_number",
    "store_name",
    "city",
    "county",
    "category_name",
    "vendor_name",
    "item_description",
    "bottles_sold",
    "sale_dollars",
    "volume_sold_liters",
    "unit_profit",
    "markup_pct",
)


def staged_cleaned(spark: SparkSession, tables_dir: str, path: str, columns=REPORT_COLUMNS) -> DataFrame:
    """Clean the feed once into Parquet at ``path`` (only ``columns``) and read it back.

    Jobs that run several reports parse the raw text once instead of once per
    report, and each report then scans typed columns from a short lineage.
    """
    write_parquet(cleaned_lines(spark, tables_dir).select(*columns), path)
    return spark.read.parquet(path)


def export_reports(sales: DataFrame, out_base: str) -> list[tuple[str, int]]:
    """Write each market report to ``out_base/<report>`` as a one-file CSV folder with a header."""
    counts = []
    for name, build in REPORTS:
        df, obs = _counted(build(sales), name)
        write_csv_report(df, f"{out_base}/{name}")
        counts.append((name, obs.get["rows"]))
    return counts


def sales_report_export(spark: SparkSession, tables_dir: str, out_base: str | None = None) -> DataFrame:
    """Run the eight reports, write each as CSV and return (report, row_count)."""
    out_base = out_base or run_dir(spark, "sales_report_export")
    staged = run_dir(spark, "sales_report_export") + "/cleaned"
    counts = export_reports(staged_cleaned(spark, tables_dir, staged), out_base)
    remove_made(spark, staged)
    return _counts_frame(spark, counts, "report")


def store_tier_export(
    spark: SparkSession,
    tables_dir: str,
    out_base: str | None = None,
    premium: tuple[float, int] = tiers.DEFAULT_PREMIUM,
    average: tuple[float, int] = tiers.DEFAULT_AVERAGE,
) -> DataFrame:
    """Write located store tiers and the tier summary as CSV folders; return the summary.

    The located rows are store-level, so they are kept in executor storage while
    both outputs are written (lost blocks are recomputed from the scan).
    """
    out_base = out_base or run_dir(spark, "store_tier_export")
    sales = cleaned_lines(spark, tables_dir)
    located = tiers.located_store_tiers(sales, premium, average).persist()
    try:
        write_csv(located, f"{out_base}/located_store_tiers")
        summary_path = f"{out_base}/tier_summary"
        write_csv_report(tiers.tier_summary(located), summary_path)
    finally:
        located.unpersist()
    return (
        read_csv_text(spark, summary_path)
        .select(
            "store_category",
            F.col("store_count").cast("bigint"),
            F.col("cluster_avg_sale").cast("double"),
            F.col("total_cluster_volume").cast("bigint"),
        )
    )


def cleaned_csv_export(
    spark: SparkSession, tables_dir: str, out_path: str | None = None, files: int | None = None
) -> DataFrame:
    """Write the whole cleaned table as a CSV folder (one file per task) and read it back as text."""
    out_path = out_path or run_dir(spark, "cleaned_csv_export") + "/cleaned_csv"
    write_csv(cleaned_lines(spark, tables_dir), out_path, files=files)
    return read_csv_text(spark, out_path).select(*cleaning.CLEANED_COLUMNS)


def dashboard_tables(sales: DataFrame, points: DataFrame) -> dict[str, DataFrame]:
    """The tables behind the five dashboard pages, with unlimited top-n reports."""
    return {
        "overview_quarterly": reports.quarterly_trend(sales),
        "overview_summary": reports.market_summary(sales),
        "geo_counties": reports.top_counties(sales, n=None),
        "geo_cities": reports.top_cities(sales, n=None),
        "product_categories": reports.top_categories(sales, n=None),
        "product_skus": reports.top_skus(sales, n=None),
        "vendor_performance": reports.top_vendors(sales, n=None),
        "store_performance": reports.top_stores(sales, n=None),
        "segment_profiles": clustering.segment_profiles(points, "cluster", clustering.SALE_FEATURES).select(
            F.col("cluster").cast("int").alias("cluster"),
            "points",
            "share",
            "mean_latitude",
            "mean_longitude",
            "mean_sale_dollars",
        ),
    }


def dashboard_tables_export(spark: SparkSession, tables_dir: str, out_base: str | None = None) -> DataFrame:
    """Write the nine dashboard tables as Parquet and return (table_name, row_count)."""
    out_base = out_base or run_dir(spark, "dashboard_tables_export")
    staged = run_dir(spark, "dashboard_tables_export") + "/cleaned"
    tables = dashboard_tables(staged_cleaned(spark, tables_dir, staged), stored_points(spark, tables_dir))
    counts = []
    for name, df in tables.items():
        counted, obs = _counted(df, name)
        write_parquet(counted, f"{out_base}/{name}")
        counts.append((name, obs.get["rows"]))
    remove_made(spark, staged)
    return _counts_frame(spark, counts, "table_name")


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, out_base: str | None = None) -> DataFrame:
    """Write good rows (cleaned) and bad rows (with a reason) to two tables; return the bad rows."""
    out_base = out_base or run_dir(spark, "quarantine_bad_lines")
    raw = read_invoices(spark, tables_dir)
    good, bad = quality.split_bad_lines(raw)
    good, good_obs = _counted(good, "good")
    bad, bad_obs = _counted(bad, "bad")
    write_parquet(good, f"{out_base}/cleaned")
    write_parquet(bad, f"{out_base}/quarantine")
    total = read_invoices(spark, tables_dir).count()
    if good_obs.get["rows"] + bad_obs.get["rows"] != total:
        raise RuntimeError("good and quarantined rows do not add up to the input rows")
    return spark.read.parquet(f"{out_base}/quarantine")


__all__ = [
    "REPORTS",
    "clean_sales_load",
    "cleaned_csv_export",
    "dashboard_tables",
    "dashboard_tables_export",
    "export_reports",
    "load_public_export",
    "quarantine_bad_lines",
    "sales_report_export",
    "store_tier_export",
    "write_cleaned",
]
