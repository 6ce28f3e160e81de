"""Checks of invoice text against the registers and the product catalog.

Invoices print codes and names side by side; the product catalog, vendor
registry and county code list hold the registered values. Every check first
reduces the lines to the distinct (code, text) pairs it needs with a partial
aggregate, so the join with a register moves a few rows per code instead
of every line, and a best-selling item or the busiest store causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.cleaning import with_cleaned


def category_backfill(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Category code and name per delivery, filled from the catalog where the line has NULL.

    Only deliveries missing a value go through the catalog join; the rest pass
    through unchanged with ``filled = false``.
    """
    deliveries = raw.select("invoice_line", "ingested_at", "item_number", "category", "category_name").distinct()
    missing = F.col("category").isNull() | F.col("category_name").isNull()
    complete = deliveries.where(~missing).withColumn("filled", F.lit(False))
    ref = catalog.select(
        "item_number",
        F.col("category").alias("_cat"),
        F.col("category_name").alias("_cat_name"),
    )
    patched = (
        deliveries.where(missing)
        .join(ref, "item_number", "left")
        .select(
            "invoice_line",
            "ingested_at",
            "item_number",
            F.coalesce("category", "_cat").alias("category"),
            F.coalesce("category_name", "_cat_name").alias("category_name"),
            (
                (F.col("category").isNull() & F.col("_cat").isNotNull())
                | (F.col("category_name").isNull() & F.col("_cat_name").isNotNull())
            ).alias("filled"),
        )
    )
    return complete.unionByName(patched)


def catalog_price_deviation(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Items whose invoiced retail price differs from the current catalog retail price."""
    price_points = (
        sales.where(F.col("state_bottle_retail").isNotNull())
        .groupBy("item_number", "state_bottle_retail")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    ref = catalog.select(
        "item_number", F.col("state_bottle_retail").cast("decimal(18,2)").alias("catalog_retail")
    )
    joined = price_points.join(ref, "item_number", "inner")
    deviating = F.when(F.col("state_bottle_retail") != F.col("catalog_retail"), F.col("_lines")).otherwise(0)
    return (
        joined.groupBy("item_number", "catalog_retail")
        .agg(
            F.sum("_lines").cast("bigint").alias("lines"),
            F.sum(deviating).cast("bigint").alias("deviating_lines"),
            F.min("state_bottle_retail").alias("min_retail"),
            F.max("state_bottle_retail").alias("max_retail"),
        )
        .where(F.col("deviating_lines") > 0)
        .select("item_number", "lines", "deviating_lines", "min_retail", "max_retail", "catalog_retail")
    )


def vendor_name_variants(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered vendors whose invoices print a name other than the registered spelling."""
    names = (
        raw.where(F.col("vendor_number").isNotNull() & F.col("vendor_name").isNotNull())
        .groupBy("vendor_number", "vendor_name")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    ref = registry.select("vendor_number", F.col("vendor_name").alias("registry_name"))
    return (
        names.join(ref, "vendor_number", "inner")
        .where(F.col("vendor_name") != F.col("registry_name"))
        .groupBy("vendor_number", "registry_name")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("_lines").cast("bigint").alias("variant_lines"),
        )
    )


def county_code_check(raw: DataFrame, counties: DataFrame) -> DataFrame:
    """Per invoice county code: lines with the registered name, a case variant, another name or none."""
    pairs = (
        raw.where(F.col("county_number").isNotNull())
        .groupBy("county_number", "county")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    ref = counties.select("county_number", F.col("county").alias("_registered"))
    joined = pairs.join(ref, "county_number", "left")
    missing = F.col("county").isNull()
    exact = ~missing & (F.col("county") == F.col("_registered"))
    case_only = ~missing & ~exact & (F.lower("county") == F.lower("_registered"))
    exact = F.coalesce(exact, F.lit(False))
    case_only = F.coalesce(case_only, F.lit(False))

    def lines_where(cond):
        return F.sum(F.when(cond, F.col("_lines")).otherwise(0)).cast("bigint")

    return joined.groupBy("county_number").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        lines_where(exact).alias("exact"),
        lines_where(case_only).alias("case_only"),
        lines_where(~missing & ~exact & ~case_only).alias("mismatched"),
        lines_where(missing).alias("missing"),
    )



def store_licence_checks(sales: DataFrame, directory: DataFrame) -> DataFrame:
    """Per registered store: lines dated before its licence start, and lines of inactive stores.

    Lines are reduced to one row per (store, sale day) before the join, so the hot
    store contributes at most one row per day. Undated lines count for inactive stores
    but never as early. One row per store with any finding.
    """
    per_day = sales.groupBy("store_number", "sale_date").agg(F.count(F.lit(1)).alias("_lines"))
    register = directory.select("store_number", "store_status", "opened_on")
    early = F.col("sale_date") < F.col("opened_on")
    inactive = F.col("store_status") == F.lit("I")
    return (
        per_day.join(register, "store_number", "inner")
        .groupBy("store_number", "store_status", "opened_on")
        .agg(
            F.sum(F.when(early, F.col("_lines")).otherwise(0)).cast("bigint").alias("lines_before_opening"),
            F.min(F.when(early, F.col("sale_date"))).alias("first_sale_before_opening"),
            F.sum(F.when(inactive, F.col("_lines")).otherwise(0)).cast("bigint").alias("inactive_store_lines"),
        )
        .where((F.col("lines_before_opening") > 0) | (F.col("inactive_store_lines") > 0))
    )


def unlisted_item_sales(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines, bottles and revenue per year of item numbers missing from the product catalog."""
    per_item = sales.groupBy("item_number", F.year("sale_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("bottles_sold").cast("bigint").alias("bottles"),
        F.sum("sale_dollars").cast("double").alias("revenue"),
    )
    return per_item.join(catalog.select("item_number"), "item_number", "left_anti")


# DuckDB statements of what the register and catalog checks return, over the table views.
CATEGORY_BACKFILL_SQL = """
SELECT d.invoice_line, d.ingested_at, d.item_number,
       coalesce(d.category, c.category) AS category, coalesce(d.category_name, c.category_name) AS category_name,
       coalesce((d.category IS NULL AND c.category IS NOT NULL)
                OR (d.category_name IS NULL AND c.category_name IS NOT NULL), false) AS filled
FROM (SELECT DISTINCT invoice_line, ingested_at, item_number, category, category_name FROM liquor_invoices) d
LEFT JOIN product_catalog c ON c.item_number = d.item_number
"""

CATALOG_PRICE_DEVIATION_SQL = with_cleaned("""
SELECT s.item_number, count(*) AS lines,
       CAST(sum(CASE WHEN s.state_bottle_retail <> CAST(c.state_bottle_retail AS DECIMAL(18,2)) THEN 1 ELSE 0 END)
            AS BIGINT) AS deviating_lines,
       min(s.state_bottle_retail) AS min_retail, max(s.state_bottle_retail) AS max_retail,
       CAST(any_value(c.state_bottle_retail) AS DECIMAL(18,2)) AS catalog_retail
FROM cleaned s JOIN product_catalog c ON c.item_number = s.item_number
WHERE s.state_bottle_retail IS NOT NULL
GROUP BY s.item_number HAVING deviating_lines > 0
""")

VENDOR_NAME_VARIANTS_SQL = """
SELECT i.vendor_number, any_value(r.vendor_name) AS registry_name, count(DISTINCT i.vendor_name) AS variants,
       count(*) AS variant_lines
FROM liquor_invoices i JOIN vendor_registry r ON r.vendor_number = i.vendor_number
WHERE i.vendor_name IS NOT NULL AND i.vendor_name <> r.vendor_name
GROUP BY i.vendor_number
"""

COUNTY_CODE_CHECK_SQL = """
SELECT i.county_number, count(*) AS lines,
       CAST(sum(CASE WHEN i.county = c.county THEN 1 ELSE 0 END) AS BIGINT) AS exact,
       CAST(sum(CASE WHEN i.county <> c.county AND lower(i.county) = lower(c.county) THEN 1 ELSE 0 END) AS BIGINT)
         AS case_only,
       CAST(sum(CASE WHEN i.county IS NOT NULL AND (c.county IS NULL OR lower(i.county) <> lower(c.county))
                THEN 1 ELSE 0 END) AS BIGINT) AS mismatched,
       CAST(sum(CASE WHEN i.county IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing
FROM liquor_invoices i LEFT JOIN county_codes c ON c.county_number = i.county_number
WHERE i.county_number IS NOT NULL
GROUP BY i.county_number
"""

STORE_LICENCE_CHECKS_SQL = with_cleaned("""
SELECT s.store_number, d.store_status, d.opened_on,
       CAST(sum(CASE WHEN s.sale_date < d.opened_on THEN 1 ELSE 0 END) AS BIGINT) AS lines_before_opening,
       min(CASE WHEN s.sale_date < d.opened_on THEN s.sale_date END) AS first_sale_before_opening,
       CAST(sum(CASE WHEN d.store_status = 'I' THEN 1 ELSE 0 END) AS BIGINT) AS inactive_store_lines
FROM cleaned s JOIN store_directory d ON d.store_number = s.store_number
GROUP BY s.store_number, d.store_status, d.opened_on
HAVING lines_before_opening > 0 OR inactive_store_lines > 0
""")

UNLISTED_ITEM_SALES_SQL = with_cleaned("""
SELECT item_number, CAST(year(sale_date) AS INTEGER) AS year, count(*) AS lines,
       CAST(sum(bottles_sold) AS BIGINT) AS bottles, CAST(sum(sale_dollars) AS DOUBLE) AS revenue
FROM cleaned WHERE item_number NOT IN (SELECT item_number FROM product_catalog)
GROUP BY 1, 2
""")
