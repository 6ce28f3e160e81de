"""Report and check jobs over a folder of market tables.

Each job takes a session and the folder holding ``<table>.parquet`` files, reads
the raw invoice feed (and the registers and catalog where needed), applies the cleaning
as a projection and returns the result lazily. Nothing is collected; the caller
decides the action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import approx, cleaning, conformance, items, quality, reports, stores, tiers
from salescope.sources.tables import read_invoices, read_table


def cleaned_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw invoice line, cleaned (repeats kept)."""
    return cleaning.clean_sales(read_invoices(spark, tables_dir))


def latest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invoice line once, in its latest delivery, cleaned."""
    return cleaning.clean_sales(quality.latest_versions(read_invoices(spark, tables_dir)))


# Reports -------------------------------------------------------------------

def top_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_counties(cleaned_lines(spark, tables_dir))


def top_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_vendors(cleaned_lines(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_categories(cleaned_lines(spark, tables_dir))


def top_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_stores(cleaned_lines(spark, tables_dir))


def quarterly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quarterly_trend(cleaned_lines(spark, tables_dir))


def top_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_skus(cleaned_lines(spark, tables_dir))


def market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.market_summary(cleaned_lines(spark, tables_dir))


def top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_cities(cleaned_lines(spark, tables_dir))


def county_revenue_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.county_revenue_all(cleaned_lines(spark, tables_dir))


def top_categories_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_categories_by_revenue(cleaned_lines(spark, tables_dir))


def top_skus_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_skus_by_revenue(cleaned_lines(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_trend(cleaned_lines(spark, tables_dir))


def seasonal_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.seasonal_trend(cleaned_lines(spark, tables_dir))


def store_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.store_monthly_revenue(cleaned_lines(spark, tables_dir))


def store_rank_in_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.store_rank_in_county(cleaned_lines(spark, tables_dir))


def county_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.county_yoy_growth(cleaned_lines(spark, tables_dir))


def vendor_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vendor_market_share(cleaned_lines(spark, tables_dir))


def county_city_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.county_city_rollup(cleaned_lines(spark, tables_dir))


def item_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.item_margins(cleaned_lines(spark, tables_dir))


def item_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.item_price_changes(cleaned_lines(spark, tables_dir))


def sales_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_preview(cleaned_lines(spark, tables_dir))


def parse_store_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.store_points(read_invoices(spark, tables_dir))


def county_revenue_per_capita(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.county_revenue_per_capita(
        cleaned_lines(spark, tables_dir), read_table(spark, tables_dir, "county_codes")
    )


def store_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.store_churn(cleaned_lines(spark, tables_dir))


def vendor_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vendor_category_mix(cleaned_lines(spark, tables_dir))


# Store tiers -----------------------------------------------------------------

def store_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tiers.store_features(cleaned_lines(spark, tables_dir))


def store_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tiers.store_locations(cleaned_lines(spark, tables_dir))


def store_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tiers.store_tiers(cleaned_lines(spark, tables_dir))


def located_store_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tiers.located_store_tiers(cleaned_lines(spark, tables_dir))


def tier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tiers.tier_summary(located_store_tiers(spark, tables_dir))


def tier_summary_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tiers.tier_summary(store_tiers(spark, tables_dir))


def directory_store_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tiers.directory_store_tiers(
        cleaned_lines(spark, tables_dir), read_table(spark, tables_dir, "store_directory")
    )


def store_identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tiers.store_identity_conflicts(cleaned_lines(spark, tables_dir))


def unlisted_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tiers.unlisted_store_sales(
        cleaned_lines(spark, tables_dir), read_table(spark, tables_dir, "store_directory")
    )


# Feed quality ------------------------------------------------------------------

def raw_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.raw_quality_profile(read_invoices(spark, tables_dir))


def dedupe_sale_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedupe_lines(read_invoices(spark, tables_dir))


def latest_line_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.latest_deliveries(read_invoices(spark, tables_dir))


def late_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_line_audit(read_invoices(spark, tables_dir))


def keyed_sales_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.keyed_sample(cleaned_lines(spark, tables_dir), fraction=0.1, seed=42)


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invoice_totals(read_invoices(spark, tables_dir))


def line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.line_counts(read_invoices(spark, tables_dir))


# Checks against the registers and the catalog -----------------------------------

def category_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conformance.category_backfill(
        read_invoices(spark, tables_dir), read_table(spark, tables_dir, "product_catalog")
    )


def catalog_price_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conformance.catalog_price_deviation(
        cleaned_lines(spark, tables_dir), read_table(spark, tables_dir, "product_catalog")
    )


def vendor_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conformance.vendor_name_variants(
        read_invoices(spark, tables_dir), read_table(spark, tables_dir, "vendor_registry")
    )


def county_code_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conformance.county_code_check(
        read_invoices(spark, tables_dir), read_table(spark, tables_dir, "county_codes")
    )


# Approximate overviews -----------------------------------------------------------

def approx_market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_market_summary(cleaned_lines(spark, tables_dir))


def approx_sale_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_sale_quantiles(cleaned_lines(spark, tables_dir))


def approx_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_items(cleaned_lines(spark, tables_dir))


def store_licence_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conformance.store_licence_checks(
        cleaned_lines(spark, tables_dir), read_table(spark, tables_dir, "store_directory")
    )


def unlisted_item_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conformance.unlisted_item_sales(
        cleaned_lines(spark, tables_dir), read_table(spark, tables_dir, "product_catalog")
    )


# Items and stores over time ------------------------------------------------------

def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.items_bought_together(latest_lines(spark, tables_dir))


def price_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.price_change_effect(cleaned_lines(spark, tables_dir))


def item_demand_forecast(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    return items.item_demand_forecast(latest_lines(spark, tables_dir), year)


def revenue_growth_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items.revenue_growth_drivers(
        latest_lines(spark, tables_dir), read_table(spark, tables_dir, "product_catalog")
    )


def store_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.store_history(stores.store_days(latest_lines(spark, tables_dir)))


def store_trade_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.store_trade_areas(
        cleaned_lines(spark, tables_dir), read_table(spark, tables_dir, "store_directory")
    )


def assortment_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.assortment_gaps(
        latest_lines(spark, tables_dir), read_table(spark, tables_dir, "store_directory")
    )
