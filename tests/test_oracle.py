"""Each job against its DuckDB statement over the same tables (sf0.01 and the odd tables)."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_rows
from conftest import data_dir
from salescope.operators import cleaning, conformance, items, quality, reports, stores, tiers
from salescope.plans import exports, jobs, ledger, segmentation

# (job, statement, rows in a defined order)
CASES = {
    "clean_sales_load": (jobs.cleaned_lines, cleaning.CLEAN_SALES_LOAD_SQL, False),
    "parse_store_points": (jobs.parse_store_points, cleaning.STORE_POINTS_SQL, False),
    "top_counties": (jobs.top_counties, reports.TOP_COUNTIES_SQL, True),
    "top_vendors": (jobs.top_vendors, reports.TOP_VENDORS_SQL, True),
    "top_categories": (jobs.top_categories, reports.TOP_CATEGORIES_SQL, True),
    "top_stores": (jobs.top_stores, reports.TOP_STORES_SQL, True),
    "quarterly_trend": (jobs.quarterly_trend, reports.QUARTERLY_TREND_SQL, True),
    "top_skus": (jobs.top_skus, reports.TOP_SKUS_SQL, True),
    "market_summary": (jobs.market_summary, reports.MARKET_SUMMARY_SQL, True),
    "top_cities": (jobs.top_cities, reports.TOP_CITIES_SQL, True),
    "county_revenue_all": (jobs.county_revenue_all, reports.COUNTY_REVENUE_ALL_SQL, False),
    "top_categories_by_revenue": (jobs.top_categories_by_revenue, reports.TOP_CATEGORIES_BY_REVENUE_SQL, True),
    "top_skus_by_revenue": (jobs.top_skus_by_revenue, reports.TOP_SKUS_BY_REVENUE_SQL, True),
    "monthly_trend": (jobs.monthly_trend, reports.MONTHLY_TREND_SQL, True),
    "seasonal_trend": (jobs.seasonal_trend, reports.SEASONAL_TREND_SQL, False),
    "store_monthly_revenue": (jobs.store_monthly_revenue, reports.STORE_MONTHLY_REVENUE_SQL, False),
    "store_rank_in_county": (jobs.store_rank_in_county, reports.STORE_RANK_IN_COUNTY_SQL, False),
    "county_yoy_growth": (jobs.county_yoy_growth, reports.COUNTY_YOY_GROWTH_SQL, False),
    "vendor_market_share": (jobs.vendor_market_share, reports.VENDOR_MARKET_SHARE_SQL, False),
    "county_city_rollup": (jobs.county_city_rollup, reports.COUNTY_CITY_ROLLUP_SQL, False),
    "item_margins": (jobs.item_margins, reports.ITEM_MARGINS_SQL, False),
    "item_price_changes": (jobs.item_price_changes, reports.ITEM_PRICE_CHANGES_SQL, False),
    "store_features": (jobs.store_features, tiers.STORE_FEATURES_SQL, False),
    "store_locations": (jobs.store_locations, tiers.STORE_LOCATIONS_SQL, False),
    "store_tiers": (jobs.store_tiers, tiers.STORE_TIERS_SQL, False),
    "located_store_tiers": (jobs.located_store_tiers, tiers.LOCATED_STORE_TIERS_SQL, False),
    "tier_summary": (jobs.tier_summary, tiers.TIER_SUMMARY_SQL, False),
    "tier_summary_distinct": (jobs.tier_summary_distinct, tiers.TIER_SUMMARY_DISTINCT_SQL, False),
    "directory_store_tiers": (jobs.directory_store_tiers, tiers.DIRECTORY_STORE_TIERS_SQL, False),
    "store_identity_conflicts": (jobs.store_identity_conflicts, tiers.STORE_IDENTITY_CONFLICTS_SQL, False),
    "unlisted_store_sales": (jobs.unlisted_store_sales, tiers.UNLISTED_STORE_SALES_SQL, False),
    "dedupe_sale_lines": (jobs.dedupe_sale_lines, quality.DEDUPE_SALE_LINES_SQL, False),
    "latest_line_versions": (jobs.latest_line_versions, quality.LATEST_LINE_VERSIONS_SQL, False),
    "late_line_audit": (jobs.late_line_audit, quality.LATE_LINE_AUDIT_SQL, False),
    "keyed_sales_sample": (jobs.keyed_sales_sample, quality.KEYED_SALES_SAMPLE_SQL, False),
    "invoice_totals": (jobs.invoice_totals, quality.INVOICE_TOTALS_SQL, False),
    "line_counts": (jobs.line_counts, quality.LINE_COUNTS_SQL, False),
    "quarantine_bad_lines": (exports.quarantine_bad_lines, quality.QUARANTINE_BAD_LINES_SQL, False),
    "category_backfill": (jobs.category_backfill, conformance.CATEGORY_BACKFILL_SQL, False),
    "catalog_price_deviation": (jobs.catalog_price_deviation, conformance.CATALOG_PRICE_DEVIATION_SQL, False),
    "vendor_name_variants": (jobs.vendor_name_variants, conformance.VENDOR_NAME_VARIANTS_SQL, False),
    "county_code_check": (jobs.county_code_check, conformance.COUNTY_CODE_CHECK_SQL, False),
    "county_revenue_per_capita": (jobs.county_revenue_per_capita, reports.COUNTY_REVENUE_PER_CAPITA_SQL, False),
    "store_licence_checks": (jobs.store_licence_checks, conformance.STORE_LICENCE_CHECKS_SQL, False),
    "unlisted_item_sales": (jobs.unlisted_item_sales, conformance.UNLISTED_ITEM_SALES_SQL, False),
    "store_churn": (jobs.store_churn, reports.STORE_CHURN_SQL, False),
    "vendor_category_mix": (jobs.vendor_category_mix, reports.VENDOR_CATEGORY_MIX_SQL, False),
    "items_bought_together": (jobs.items_bought_together, items.ITEMS_BOUGHT_TOGETHER_SQL, False),
    "price_change_effect": (jobs.price_change_effect, items.PRICE_CHANGE_EFFECT_SQL, False),
    "revenue_growth_drivers": (jobs.revenue_growth_drivers, items.REVENUE_GROWTH_DRIVERS_SQL, False),
    "store_history": (jobs.store_history, stores.STORE_HISTORY_SQL, False),
    "store_trade_areas": (jobs.store_trade_areas, stores.STORE_TRADE_AREAS_SQL, False),
    "assortment_gaps": (jobs.assortment_gaps, stores.ASSORTMENT_GAPS_SQL, False),
    "monthly_close_ledger": (ledger.monthly_close_ledger, ledger.MONTHLY_CLOSE_LEDGER_SQL, False),
    "feature_scaler_stats": (segmentation.feature_scaler_stats, segmentation.FEATURE_SCALER_STATS_SQL, False),
    "standardized_features": (segmentation.standardized_features, segmentation.STANDARDIZED_FEATURES_SQL, False),
    "assign_given_centres": (segmentation.assign_given_centres, segmentation.ASSIGN_GIVEN_CENTRES_SQL, False),
    "cluster_wcss": (segmentation.cluster_wcss, segmentation.CLUSTER_WCSS_SQL, False),
    "segment_profiles": (segmentation.segment_profiles, segmentation.SEGMENT_PROFILES_SQL, False),
    "cluster_rescore": (segmentation.cluster_rescore, segmentation.CLUSTER_RESCORE_SQL, False),
    "sales_silhouette_scaled": (segmentation.sales_silhouette_scaled, segmentation.SALES_SILHOUETTE_SCALED_SQL, False),
    "store_segment_features": (segmentation.store_segment_features, segmentation.STORE_SEGMENT_FEATURES_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(spark, name, folder):
    job, sql, ordered = CASES[name]
    tables = data_dir(folder)
    df = job(spark, tables)
    cols, expected = duck_rows(tables, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    assert_same_rows(df.collect(), expected, ordered=ordered)
