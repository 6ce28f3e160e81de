"""Cleaning rules on small hand-made rows, with ANSI mode on and off."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salescope.functions import parsing
from salescope.functions.rounding import rounded_mean
from salescope.operators.cleaning import clean_sales, markup_pct, unit_profit
from salescope.sources.tables import RAW_INVOICE_SCHEMA


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_point_parsing(session):
    rows = one_column(
        session,
        ["POINT (-93.61 41.58)", "POINT (-93.61 41)", "POINT (-93 41.58)", "POINT(-93.61 41.58)", None],
    ).select(parsing.point_longitude("v"), parsing.point_latitude("v")).collect()
    assert [tuple(r) for r in rows] == [
        (-93.61, 41.58),
        (-93.61, None),
        (None, None),
        (None, None),
        (None, None),
    ]


def test_sale_dates(session):
    rows = one_column(
        session, ["01/05/2021", "1/5/2021", " 2021-01-05", "2021-1-5", "13/45/2021", "02/30/2021", "2021", None]
    ).select(parsing.parse_sale_date("v")).collect()
    got = [r[0].isoformat() if r[0] else None for r in rows]
    assert got == ["2021-01-05", "2021-01-05", "2021-01-05", None, None, None, None, None]


def test_money_and_counts(session):
    money = one_column(session, ["$12.50", "12.50", "-$3.00", "$1,234.50", "n/a", None]).select(
        parsing.parse_money("v")
    )
    assert [r[0] for r in money.collect()] == [
        Decimal("12.50"),
        Decimal("12.50"),
        Decimal("-3.00"),
        None,
        None,
        None,
    ]
    counts = one_column(session, ["12", "12.0", "12.7", "-12.7", "-3", "abc", "NaN", None]).select(
        parsing.parse_count("v")
    )
    assert [r[0] for r in counts.collect()] == [12, 12, 12, -12, -3, None, None, None]


@pytest.mark.parametrize(
    "cost, retail, profit, markup",
    [
        ("10.00", "15.00", "5.00", "50.00"),
        ("3.00", "4.00", "1.00", "33.33"),
        ("10.00", "8.00", "-2.00", "-20.00"),
        ("0.00", "5.00", "5.00", "0.00"),
        (None, "5.00", None, "0.00"),
        ("10.00", None, None, None),
        ("8.00", "8.01", "0.01", "0.13"),
        ("8.00", "7.99", "-0.01", "-0.13"),
        ("16000000000.00", "24000000000.00", "8000000000.00", "50.00"),
        ("80000000000.00", "80004000000.00", "4000000.00", "0.01"),
        ("80000000000.00", "79996000000.00", "-4000000.00", "-0.01"),
    ],
)
def test_margins(session, cost, retail, profit, markup):
    df = session.createDataFrame([(cost, retail)], "c string, r string").select(
        parsing.parse_money("c").alias("c"), parsing.parse_money("r").alias("r")
    )
    row = df.select(unit_profit(F.col("r"), F.col("c")), markup_pct(F.col("r"), F.col("c"))).first()
    expect = tuple(Decimal(x) if x is not None else None for x in (profit, markup))
    assert tuple(row) == expect


def test_rounded_mean_half_away_from_zero(session):
    df = session.createDataFrame(
        [("a", "0.01"), ("a", "0.02"), ("b", "-0.01"), ("b", "-0.02"), ("c", None)], "g string, v string"
    ).select("g", parsing.parse_money("v").alias("v"))
    got = {r.g: r.m for r in df.groupBy("g").agg(rounded_mean("v").alias("m")).collect()}
    assert got == {"a": 0.02, "b": -0.02, "c": None}


def raw_row(**values):
    row = {f.name: None for f in RAW_INVOICE_SCHEMA.fields}
    row.update(values)
    return tuple(row[f.name] for f in RAW_INVOICE_SCHEMA.fields)


def test_clean_sales_fills_defaults_and_keeps_rows(session):
    import datetime as dt

    at = dt.datetime(2024, 1, 2, 3, 4, 5)
    rows = [
        raw_row(invoice_line="INV-1", store_number=1, item_number=1, pack=6, bottle_volume_ml=750, ingested_at=at),
        raw_row(
            invoice_line="INV-1",
            store_number=1,
            item_number=1,
            pack=6,
            bottle_volume_ml=750,
            ingested_at=at,
            sale_dollars="$1,234.50",
            bottles_sold="12.7",
            county="Polk",
        ),
    ]
    raw = session.createDataFrame(rows, RAW_INVOICE_SCHEMA)
    out = clean_sales(raw).collect()
    assert len(out) == 2
    first, second = out
    assert (first.county, first.category_name, first.vendor_name) == ("UNKNOWN", "UNKNOWN", "UNKNOWN")
    assert (first.bottles_sold, first.sale_dollars, first.volume_sold_liters) == (0, Decimal("0.00"), Decimal("0.000"))
    assert first.city is None and first.markup_pct == Decimal("0.00") and first.unit_profit is None
    assert (second.sale_dollars, second.bottles_sold, second.county) == (None, 12, "Polk")


def test_counts_are_cut_not_rounded(session):
    texts = ["12.9999999", "-0.9999999", "12.0", "n/a", None]
    rows = session.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.n for r in rows.select("i", parsing.parse_count("t").alias("n")).orderBy("i").collect()] == [12, 0, 12, None, None]


def test_prices_are_parsed_once(spark):
    """Profit and markup use the parsed prices; the text of each is read in one place of the plan."""
    cleaned = clean_sales(spark.createDataFrame([], RAW_INVOICE_SCHEMA).repartition(2))
    plan = cleaned._jdf.queryExecution().analyzed().toString()
    assert plan.count("replace(state_bottle_cost") == plan.count("replace(state_bottle_retail") == 1
