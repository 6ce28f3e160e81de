"""Round trips through the writers and the export jobs."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_rows
from salescope.operators import cleaning, reports
from salescope.plans import exports, jobs, segmentation
from salescope.sources.sinks import parquet_to_csv, read_csv_text, write_csv, write_parquet
from salescope.sources.tables import (
    PUBLIC_HEADERS,
    RAW_INVOICE_COLUMNS,
    RAW_INVOICE_SCHEMA,
    read_invoices,
    read_raw_csv,
)

# Text made up for the test: quoting, separators, padding, line breaks, empty and NULL.
TRICKY_TEXT = ['plain', 'a, b', 'say "hi"', '  padded  ', 'two\nlines', '', None, '"', ',', '$1,234.50']


def test_csv_text_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TRICKY_TEXT)], "id int, t string")
    path = os.path.join(scratch_dir, "csv")
    write_csv(df, path)
    back = read_csv_text(spark, path).select(F.col("id").cast("int"), "t")
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_raw_csv_ingest_keeps_every_value(spark, scratch_dir):
    at = dt.datetime(2023, 5, 6, 7, 8, 9)
    rows = []
    for i, text in enumerate(TRICKY_TEXT):
        values = {name: None for name in RAW_INVOICE_COLUMNS}
        values.update(
            invoice_line=f"INV-{i}", store_name=text, city=text, sale_dollars=text, store_number=i,
            item_number=i, pack=6, bottle_volume_ml=750, ingested_at=at,
        )
        rows.append(tuple(values[c] for c in RAW_INVOICE_COLUMNS))
    raw = spark.createDataFrame(rows, RAW_INVOICE_SCHEMA)
    path = os.path.join(scratch_dir, "raw")
    write_csv(raw, path)
    back = read_raw_csv(spark, path)
    assert back.schema == RAW_INVOICE_SCHEMA
    assert_same_rows(back.collect(), raw.collect())


def test_raw_csv_ingest_of_odd_feed(spark, odd, scratch_dir):
    raw = read_invoices(spark, odd)
    path = os.path.join(scratch_dir, "raw")
    write_csv(raw, path)
    assert_same_rows(read_raw_csv(spark, path).collect(), raw.collect())


def test_parquet_sink_replaces_output(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    write_parquet(spark.range(10), path, files=3)
    write_parquet(spark.range(4), path)
    assert spark.read.parquet(path).count() == 4


def test_clean_load_writes_every_row(spark, odd, scratch_dir):
    out = exports.clean_sales_load(spark, odd, os.path.join(scratch_dir, "clean"), files=4)
    assert out.columns == cleaning.CLEANED_COLUMNS
    first = out.collect()
    assert len(first) == read_invoices(spark, odd).count()
    again = exports.clean_sales_load(spark, odd, os.path.join(scratch_dir, "clean"))
    assert_same_rows(again.collect(), first)


def test_cleaned_csv_export_reads_back_as_text(spark, odd, scratch_dir):
    back = exports.cleaned_csv_export(spark, odd, os.path.join(scratch_dir, "csv"))
    cleaned = jobs.cleaned_lines(spark, odd)
    assert back.columns == cleaning.CLEANED_COLUMNS
    texts = ["invoice_line", "store_name", "address", "city", "zip_code", "store_location", "item_description"]
    as_text = cleaned.select(
        *texts,
        F.col("sale_dollars").cast("string"),
        F.date_format("sale_date", "yyyy-MM-dd").alias("sale_date"),
        F.col("store_number").cast("string"),
    )
    assert_same_rows(back.select(*texts, "sale_dollars", "sale_date", "store_number").collect(), as_text.collect())


def test_report_export_writes_one_file_per_report(spark, sf001, scratch_dir):
    base = os.path.join(scratch_dir, "reports")
    counts = {r.report: r.row_count for r in exports.sales_report_export(spark, sf001, base).collect()}
    assert set(counts) == {name for name, _ in exports.REPORTS}
    sales = jobs.cleaned_lines(spark, sf001)
    for name, build in exports.REPORTS:
        files = glob.glob(os.path.join(base, name, "part-*"))
        assert len(files) == 1
        back = read_csv_text(spark, os.path.join(base, name))
        expected = build(sales)
        assert back.columns == expected.columns and back.count() == counts[name] == expected.count()
    top = read_csv_text(spark, os.path.join(base, "top_counties")).collect()
    assert [r.county for r in top] == [r.county for r in reports.top_counties(sales).collect()]


def test_store_tier_export(spark, sf001, scratch_dir):
    base = os.path.join(scratch_dir, "tiers")
    summary = exports.store_tier_export(spark, sf001, base)
    assert_same_rows(summary.collect(), jobs.tier_summary(spark, sf001).collect())
    located = read_csv_text(spark, os.path.join(base, "located_store_tiers"))
    assert located.count() == jobs.located_store_tiers(spark, sf001).count()


def test_dashboard_tables(spark, sf001, scratch_dir):
    base = os.path.join(scratch_dir, "dash")
    counts = {r.table_name: r.row_count for r in exports.dashboard_tables_export(spark, sf001, base).collect()}
    assert len(counts) == 9
    for name, n in counts.items():
        assert spark.read.parquet(os.path.join(base, name)).count() == n
    assert counts["geo_counties"] == jobs.county_revenue_all(spark, sf001).count()
    defined = {
        "overview_quarterly": reports.QUARTERLY_TREND_SQL,
        "overview_summary": reports.MARKET_SUMMARY_SQL,
        "geo_counties": reports.TOP_COUNTIES_SQL,
        "geo_cities": reports.TOP_CITIES_SQL,
        "product_categories": reports.TOP_CATEGORIES_SQL,
        "product_skus": reports.TOP_SKUS_SQL,
        "vendor_performance": reports.TOP_VENDORS_SQL,
        "store_performance": reports.TOP_STORES_SQL,
        "segment_profiles": segmentation.SEGMENT_PROFILES_SQL,
    }
    assert set(defined) == set(counts)
    for name, sql in defined.items():
        columns, rows = duck_rows(sf001, sql.strip().removesuffix("LIMIT 10"))
        assert_same_rows(spark.read.parquet(os.path.join(base, name)).select(*columns).collect(), rows)


def test_quarantine_partitions_the_input(spark, odd, scratch_dir):
    base = os.path.join(scratch_dir, "q")
    bad = exports.quarantine_bad_lines(spark, odd, base)
    good = spark.read.parquet(os.path.join(base, "cleaned"))
    assert good.count() + bad.count() == read_invoices(spark, odd).count()
    assert good.where("sale_date IS NULL OR bottles_sold IS NULL OR sale_dollars IS NULL").count() == 0
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {"bad_date", "bad_bottles", "bad_amount"}


def test_parquet_to_csv(spark, scratch_dir):
    src, dst = os.path.join(scratch_dir, "p"), os.path.join(scratch_dir, "c")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TRICKY_TEXT)], "id int, t string")
    write_parquet(df, src)
    parquet_to_csv(spark, src, dst, files=1)
    assert len(glob.glob(os.path.join(dst, "part-*"))) == 1
    back = read_csv_text(spark, dst)
    assert sorted(back.collect(), key=lambda r: int(r.id)) == [(str(i), t) for i, t in enumerate(TRICKY_TEXT)]


def test_csv_columns_are_found_by_header(spark, scratch_dir):
    path = os.path.join(scratch_dir, "public")
    row = {header: f"{len(header)}" for header in PUBLIC_HEADERS}
    row |= {"City": "Ames", "Address": "1 Main St"}
    spark.createDataFrame([tuple(row.values())[::-1]], list(row)[::-1]).write.option("header", True).csv(path)
    read = read_raw_csv(spark, path, headers=PUBLIC_HEADERS).first()
    assert (read.city, read.address, read.pack, read.ingested_at) == ("Ames", "1 Main St", 4, None)
    with pytest.raises(ValueError, match="invoice_line"):
        read_raw_csv(spark, path)


def write_public_export(raw, path, *, reverse=False, without=None):
    """``raw`` as one CSV file with the public export's headers."""
    named = [F.col(name).alias(header) for header, name in PUBLIC_HEADERS.items() if header != without]
    write_csv(raw.select(*(named[::-1] if reverse else named)), path, files=1)


def test_cleaning_a_public_export_is_compiled(spark, odd, scratch_dir):
    """Java interprets generated methods of more than 8,000 bytes, which takes twice the time."""
    path = os.path.join(scratch_dir, "export")
    write_public_export(read_invoices(spark, odd).limit(3), path)
    cleaned = cleaning.clean_sales(read_raw_csv(spark, path, headers=PUBLIC_HEADERS)).drop("ingested_at")
    generated = cleaned._jdf.queryExecution().debug().codegenToSeq()
    sizes = [generated.apply(i)._3().maxMethodCodeSize() for i in range(generated.size())]
    assert sizes and max(sizes) <= 8000


def test_public_export_loads_whatever_its_column_order(spark, odd, scratch_dir):
    raw, out = read_invoices(spark, odd), os.path.join(scratch_dir, "cleaned")
    early = F.col("ingested_at") < F.lit("2023-01-01").cast("timestamp")
    write_public_export(raw.where(early), os.path.join(scratch_dir, "export", "1"))
    write_public_export(raw.where(~early), os.path.join(scratch_dir, "export", "2"), reverse=True)
    loaded = exports.load_public_export(spark, os.path.join(scratch_dir, "export", "*"), out)
    expected = jobs.cleaned_lines(spark, odd).drop("ingested_at")
    assert loaded.columns == expected.columns
    assert_same_rows(loaded.collect(), expected.collect())

    write_public_export(raw.limit(3), os.path.join(scratch_dir, "export", "3"), without="Sale (Dollars)")
    with pytest.raises(ValueError, match=r"Sale \(Dollars\)"):
        exports.load_public_export(spark, os.path.join(scratch_dir, "export", "*"), out)
    assert spark.read.parquet(out).count() == raw.count()


def test_large_csv_exports_come_in_files_of_bounded_size(spark, scratch_dir, monkeypatch):
    from salescope.sources import sinks

    monkeypatch.setattr(sinks, "CSV_FILE_ROWS", 100)
    path = os.path.join(scratch_dir, "csv")
    write_csv(spark.range(0, 1000, 1, 2), path)
    assert len([name for name in os.listdir(path) if name.endswith(".csv")]) == 10
    assert read_csv_text(spark, path).distinct().count() == 1000
