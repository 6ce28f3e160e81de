"""Pairs of items, price windows, forecasts, store periods and trade areas on small and whole tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from salescope.operators import items, stores
from salescope.plans import jobs, ledger, star_schema
from salescope.sources.tables import read_invoices, read_table

DAY = dt.date(2023, 6, 1)


def test_long_invoices_are_paired_in_parts(spark):
    lines = [(f"INV-{n:010d}{i:03d}", i, 1) for n in range(12) for i in range(30)] + [("INV-0000000000999", 99, 5)]
    sales = spark.createDataFrame(lines, "invoice_line string, item_number bigint, bottles_sold int")
    whole, parted = (items.items_bought_together(sales, 10, size).collect() for size in (200, 4))
    assert len(whole) == 30 * 29 // 2 and all(r.invoices_both == 12 and r.lift == 1.0 for r in whole)
    assert_same_rows(parted, whole)


def test_price_windows_without_lines_and_across_changes(spark):
    rows = [(1, 0, "5.00", 10), (1, 5, "6.00", 4), (1, 7, "7.00", None), (1, 300, "8.00", 3), (2, 299, None, 9), (1, 6, None, 1)]
    schema = "item_number bigint, sale_date date, state_bottle_retail decimal(18,2), bottles_sold int"
    sales = spark.createDataFrame(
        [(i, DAY + dt.timedelta(d), p and Decimal(p), b) for i, d, p, b in rows] + [(1, None, Decimal(9), 9)], schema
    )
    found = {(r.sale_date - DAY).days: r for r in items.price_change_effect(sales).collect()}
    assert {d: (r.bottles_before, r.bottles_after) for d, r in found.items()} == {5: (10, 5), 7: (15, 0), 300: (0, 3)}
    assert (found[7].share_before, found[7].share_after, found[300].share_before) == (1.0, None, 0.0)


def test_forecast_beats_last_year_and_ignores_later_lines(spark, sf001):
    sales = jobs.latest_lines(spark, sf001).cache()
    found = items.item_demand_forecast(sales, 2024)
    last_year = (
        sales.where("year(sale_date) = 2023").groupBy("item_number", F.month("sale_date").alias("month"))
        .agg(F.sum("bottles_sold").alias("repeated"))
    )
    error = found.join(last_year, ["item_number", "month"], "left").agg(
        F.sum(F.abs(F.col("forecast_bottles") - F.col("actual_bottles"))),
        F.sum(F.abs(F.coalesce("repeated", F.lit(0)) - F.col("actual_bottles"))),
    ).first()
    assert error[0] <= 0.9 * error[1]
    assert found.count() == 12 * sales.where("year(sale_date) = 2023").select("item_number").distinct().count()
    earlier = items.item_demand_forecast(sales.where("sale_date < '2024-01-01'"), 2024).drop("actual_bottles")
    assert_same_rows(earlier.collect(), found.drop("actual_bottles").collect())


def test_store_periods(spark):
    # Made-up invoice lines: (day, name, location).
    lines = [(1, "Old ", "A"), (1, "Old", "A"), (1, "New", "A"), (2, None, None), (3, "b", "A"), (3, "B", "A"), (5, "B", None),
             (7, "Old", "A"), (8, "Old", "C"), (None, "undated", "A")]
    sales = spark.createDataFrame(
        [(7, d and dt.date(2024, 1, d), n, p) for d, n, p in lines] + [(8, DAY, None, None), (9, DAY, None, "X")],
        "store_number bigint, sale_date date, store_name string, store_location string",
    )
    days = stores.store_days(sales)
    found = [tuple(r) for r in stores.store_history(days).orderBy("store_number", "valid_from").collect()]
    on = {d: dt.date(2024, 1, d) for d in range(1, 9)}
    assert found == [(7, on[1], on[2], "Old", "A"), (7, on[3], on[6], "B", "A"), (7, on[7], on[7], "Old", "A"),
                     (7, on[8], None, "Old", "C"), (8, DAY, None, None, None), (9, DAY, None, None, "X")]


def test_trade_areas_across_cells_and_at_the_very_limit(spark):
    degree = math.degrees(1 / stores.EARTH_RADIUS_KM)
    # Made-up stores: on one meridian 20 km and a little more apart, and on both sides of the date line.
    points = {1: (0.0, 50.0), 2: (0.0, 50 + 20 * degree), 3: (0.0, 50 + 40.001 * degree), 4: (179.99, 0.0), 5: (-179.99, 0.0)}
    register = spark.createDataFrame(
        [(k, f"POINT ({lon:.12f} {lat:.12f})") for k, (lon, lat) in points.items()] + [(6, None), (7, "POINT (-93 41)")],
        "store_number bigint, store_location string",
    )
    sales = spark.createDataFrame([(1, Decimal(1)), (1, Decimal(1)), (2, Decimal(4)), (9, Decimal(7))], "store_number bigint, sale_dollars decimal(18,2)")
    found = {r.store_number: r for r in stores.store_trade_areas(sales, register, km=20.000001).collect()}
    assert {k: (r.competitors, r.nearest_store) for k, r in found.items()} == {1: (1, 2), 2: (1, 1), 3: (0, None), 4: (1, 5), 5: (1, 4)}
    assert found[1].nearest_km == pytest.approx(20) and found[4].nearest_km == pytest.approx(0.02 / degree)
    assert [(found[k].area_revenue, found[k].share_pct) for k in (1, 3)] == [(6.0, 33.33), (0.0, None)]


def test_gaps_lie_between_the_items_that_a_store_has(spark):
    has = {1: [3, 5], 2: range(1, 16), 3: range(1, 15), 4: [1]}
    lines = [(store, item, 1) for store, bought in has.items() for item in bought] + [(4, 2, 0), (4, 3, None), (5, 8, 1)]
    sales = spark.createDataFrame(lines, "store_number bigint, item_number bigint, bottles_sold int")
    register = spark.createDataFrame([(k, 1) for k in (1, 2, 3, 4, 6)], "store_number bigint, county_number bigint")
    found = {}
    for r in stores.assortment_gaps(sales, register).orderBy("store_number", "position").collect():
        found.setdefault(r.store_number, []).append(r.item_number)
        assert r.position == len(found[r.store_number])
    assert found == {1: [1, 2, 4, 6, 7, 8, 9, 10, 11, 12], 3: [15], 4: [3, 5, 2, 4, 6, 7, 8, 9, 10, 11]}


def test_posting_a_month_leaves_others_alone(spark, odd, scratch_dir):
    raw = read_invoices(spark, odd)
    expected = ledger.monthly_close_ledger(spark, odd, os.path.join(scratch_dir, "all")).collect()
    months = sorted({r.posted_month for r in expected})
    path = os.path.join(scratch_dir, "ledger")
    for k, month in enumerate(months[:4]):
        end = F.lit(months[k + 1]).cast("timestamp")
        for _ in range(2):
            ledger.post_months(raw.where(F.col("ingested_at") < end), path, [month])
        assert_same_rows(ledger.read_ledger(spark, path).collect(), [r for r in expected if r.posted_month <= month])


def test_star_schema_keys_occur_once(spark, odd, scratch_dir):
    for _ in range(2):
        sales = star_schema.star_schema_export(spark, odd, scratch_dir)
    latest = jobs.latest_lines(spark, odd)
    assert_same_rows(sales.drop("store_valid_from").collect(), latest.select(sales.drop("store_valid_from").columns).collect())
    assert sales.where("sale_date IS NOT NULL AND store_valid_from IS NULL").isEmpty()
    periods = spark.read.parquet(os.path.join(scratch_dir, "dim_store"))
    assert_same_rows(periods.collect(), jobs.store_history(spark, odd).collect())
    keys = {"dim_store": ["store_number", "store_valid_from"], "dim_item": ["item_number"], "dim_vendor": ["vendor_number"]}
    for name, key in keys.items():
        table = spark.read.parquet(os.path.join(scratch_dir, name)).withColumnRenamed("valid_from", "store_valid_from")
        keyed = sales.dropna(subset=key)
        assert keyed.join(table, key).count() == keyed.count()
    catalog = read_table(spark, odd, "product_catalog")
    with pytest.raises(ValueError, match="item_number"):
        star_schema.with_missing_keys(catalog.unionAll(catalog), sales, "item_number")
