"""Store tiers, join fan-out, tie breaking and report invariants."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.operators import reports, tiers
from salescope.plans import jobs


@pytest.mark.parametrize(
    "avg_spend, count, tier",
    [
        (200.01, 5001, tiers.PREMIUM),
        (200.00, 5001, tiers.AVERAGE),
        (200.01, 5000, tiers.AVERAGE),
        (100.01, 1, tiers.AVERAGE),
        (100.00, 1000, tiers.SMALL),
        (None, 1001, tiers.AVERAGE),
        (None, 1000, tiers.SMALL),
    ],
)
def test_tier_boundaries(spark, avg_spend, count, tier):
    df = spark.createDataFrame([(avg_spend, count)], "avg_spend double, transaction_count bigint")
    assert tiers.assign_tiers(df).first().store_category == tier


def sales_rows(spark, rows):
    schema = "store_number bigint, store_name string, city string, county string, sale_dollars decimal(18,2)"
    return spark.createDataFrame(rows, schema)


def test_located_tiers_fan_out_and_distinct_summary(spark):
    ten = Decimal("10.00")
    sales = sales_rows(
        spark,
        [(1, "Shop", "Town", "A", ten), (1, "Shop", "Town", "A", ten), (1, "Shop", "Town", "UNKNOWN", ten)],
    )
    located = tiers.located_store_tiers(sales)
    assert located.count() == 2
    summary = tiers.tier_summary(located).first()
    assert (summary.store_count, summary.total_cluster_volume) == (2, 6)
    distinct = tiers.tier_summary(tiers.store_tiers(sales)).first()
    assert (distinct.store_count, distinct.total_cluster_volume) == (1, 3)


def test_top_k_breaks_ties_by_key(spark):
    rows = [(i, f"S{i}", "T", f"C{chr(ord('k') - i)}", Decimal("5.00")) for i in range(11)]
    sales = sales_rows(spark, rows).withColumn("bottles_sold", F.lit(1))
    top = reports.top_counties(sales).collect()
    assert [r.county for r in top] == sorted(r[3] for r in rows)[:10]
    assert reports.top_counties(sales, n=None).count() == 11


def test_known_county_revenue_adds_up_to_market_total(spark, sf001):
    sales = jobs.cleaned_lines(spark, sf001)
    counties = reports.top_counties(sales, n=None).agg(F.sum("total_revenue")).first()[0]
    unknown = sales.where(F.col("county") == "UNKNOWN").agg(F.sum("sale_dollars")).first()[0] or 0
    total = reports.market_summary(sales).first().total_revenue
    assert counties + float(unknown) == pytest.approx(total, abs=1e-6)


def test_cleaning_keeps_every_row(spark, odd):
    row = jobs.line_counts(spark, odd).first()
    assert row.raw_rows == row.cleaned_rows
    assert row.distinct_lines <= row.distinct_deliveries <= row.raw_rows


def test_top_k_plans_without_a_global_sort(spark, sf001):
    plan = jobs.top_counties(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = jobs.top_stores(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(store_name)]" in plan
    assert "ReadSchema: struct<store_name:string,city:string,county:string,bottles_sold:string,sale_dollars:string>" in plan


def test_line_counts_of_an_empty_feed(spark, odd):
    from salescope.operators.quality import line_counts
    from salescope.sources.tables import read_invoices

    row = line_counts(read_invoices(spark, odd).limit(0)).first()
    assert tuple(row) == (0, 0, 0, 0)


def test_located_tiers_read_the_lines_once(spark, sf001, capsys):
    jobs.located_store_tiers(spark, sf001).explain("formatted")
    assert capsys.readouterr().out.count("Location: ") == 1
