"""Versions, corrections, sampling, approximations and the streaming jobs."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_rows
from salescope.operators import approx, cleaning, conformance, quality
from salescope.plans import jobs, upsert
from salescope.sources.tables import read_invoices
from salescope.streaming import clean_stream, feed_totals, order_alerts


def test_upsert_equals_latest_versions_and_is_idempotent(spark, odd, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    final = upsert.upsert_cleaned_sales(spark, odd, root)
    expected = cleaning.clean_sales(quality.latest_versions(read_invoices(spark, odd)))
    assert_same_rows(final.collect(), expected.collect())
    assert final.select("invoice_line").distinct().count() == final.count()

    table = upsert.MergeableTable(spark, os.path.join(scratch_dir, "again"))
    raw = read_invoices(spark, odd)
    late = F.col("ingested_at") >= F.lit(upsert.DEFAULT_CUTOFF).cast("timestamp")
    table.create(cleaning.clean_sales(raw.where(~late)))
    batch = cleaning.clean_sales(quality.latest_versions(raw.where(late)))
    table.merge(batch)
    once = table.read().collect()
    table.merge(batch)
    assert_same_rows(table.read().collect(), once)
    assert_same_rows(once, expected.collect())
    assert not [p for p in os.listdir(scratch_dir) if ".staging-" in p]


def test_merge_rewrites_only_touched_blocks(spark, scratch_dir):
    import glob

    root = os.path.join(scratch_dir, "blocks")
    table = upsert.MergeableTable(spark, root)
    rows = [(f"INV-{n:010d}001", n, "2024-01-01 00:00:00") for n in (5, 250_000, 420_000)]
    schema = "invoice_line string, v int, ingested_at string"
    table.create(spark.createDataFrame(rows, schema).withColumn("ingested_at", F.col("ingested_at").cast("timestamp")))
    untouched = sorted(glob.glob(os.path.join(root, "line_block=4", "*.parquet")))
    update = spark.createDataFrame([("INV-0000000005001", 99, "2024-02-01 00:00:00")], schema)
    table.merge(update.withColumn("ingested_at", F.col("ingested_at").cast("timestamp")))
    assert sorted(glob.glob(os.path.join(root, "line_block=4", "*.parquet"))) == untouched
    got = {r.invoice_line: r.v for r in table.read().collect()}
    assert got == {"INV-0000000005001": 99, "INV-0000250000001": 250_000, "INV-0000420000001": 420_000}


def test_keyed_sample_is_layout_free_and_keeps_copies(spark, sf001):
    sales = jobs.cleaned_lines(spark, sf001)
    a = quality.keyed_sample(sales.repartition(3))
    b = quality.keyed_sample(sales.repartition(7, "store_number"))
    assert_same_rows(a.collect(), b.collect())
    kept = {r[0] for r in a.select("invoice_line").distinct().collect()}
    copies = sales.where(F.col("invoice_line").isin(list(kept)))
    assert copies.count() == a.count()
    share = a.count() / sales.count()
    assert 0.07 < share < 0.13


def test_approx_summary_within_five_percent(spark, sf001):
    sales = jobs.cleaned_lines(spark, sf001)
    est = approx.approx_market_summary(sales).first()
    exact = sales.agg(
        *[F.count_distinct(c).alias(c) for c in ["store_number", "item_number", "vendor_name", "category_name", "county"]]
    ).first()
    pairs = zip(est[1:], exact)
    assert all(abs(e - x) <= 0.05 * x for e, x in pairs)
    assert est.total_transactions == sales.count()


def test_quantiles_are_data_values_within_rank_error(spark, sf001):
    sales = jobs.cleaned_lines(spark, sf001)
    got = approx.approx_sale_quantiles(sales).toPandas().set_index("county")
    data = sales.where("county <> 'UNKNOWN' AND sale_dollars IS NOT NULL").select(
        "county", F.col("sale_dollars").cast("double").alias("v")
    ).toPandas()
    for county, values in data.groupby("county")["v"]:
        v = values.to_numpy()
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            x = got.loc[county, col]
            assert x in set(v)
            assert (v <= x).mean() >= q - 0.01 and (v < x).mean() <= q + 0.01
        assert got.loc[county, "lines"] == len(v)


def test_heavy_items(spark, sf001):
    sales = jobs.cleaned_lines(spark, sf001)
    total = sales.count()
    shares = {r.item_number: r.n / total for r in sales.groupBy("item_number").agg(F.count("*").alias("n")).collect()}
    got = {r.item_number: r.est_share for r in approx.heavy_items(sales).collect()}
    assert all(item in got for item, s in shares.items() if s >= 0.011)
    assert all(shares[item] >= 0.009 and abs(got[item] - shares[item]) <= 0.001 for item in got)


def write_feed(spark, raw, feed_dir: str, parts: int) -> list:
    """Split ``raw`` by ingested_at into ``parts`` deliveries; returns them oldest first."""
    ordered = raw.withColumn("_t", F.unix_micros("ingested_at"))
    cuts = ordered.approxQuantile("_t", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    chunks = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_t") > lo)
        if hi is not None:
            cond = cond & (F.col("_t") <= hi)
        chunks.append(ordered.where(cond).drop("_t"))
    return chunks


@pytest.fixture()
def feed(spark, odd):
    return read_invoices(spark, odd)


def test_clean_stream_survives_restart(spark, feed, scratch_dir):
    feed_dir, table, ckpt = (os.path.join(scratch_dir, x) for x in ("feed", "table", "ckpt"))
    chunks = write_feed(spark, feed, feed_dir, 4)
    for chunk in chunks[:2]:
        chunk.write.mode("append").parquet(feed_dir)
    clean_stream.run_clean_stream(spark, feed_dir, table, ckpt, files_per_batch=2)
    clean_stream.run_clean_stream(spark, feed_dir, table, ckpt, files_per_batch=2)
    for chunk in chunks[2:]:
        chunk.write.mode("append").parquet(feed_dir)
    out = clean_stream.run_clean_stream(spark, feed_dir, table, ckpt, files_per_batch=2)
    assert_same_rows(out.collect(), cleaning.clean_sales(feed).collect())


def test_totals_stream_applies_corrections_once(spark, feed, scratch_dir):
    feed_dir, out_dir, ckpt = (os.path.join(scratch_dir, x) for x in ("feed", "totals", "ckpt"))
    chunks = write_feed(spark, feed, feed_dir, 3)

    def run():
        q = feed_totals.start_totals_stream(spark, feed_dir, "store_number", out_dir, ckpt, files_per_batch=1)
        q.awaitTermination()
        assert q.exception() is None

    chunks[0].write.mode("append").parquet(feed_dir)
    run()
    for chunk in chunks[1:]:
        chunk.write.mode("append").parquet(feed_dir)
    run()
    run()
    latest = cleaning.clean_sales(quality.latest_versions(feed))
    expected = latest.groupBy("store_number").agg(
        F.sum("sale_dollars").cast("double").alias("revenue"),
        F.sum("bottles_sold").cast("bigint").alias("bottles"),
        F.count("*").alias("lines"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    assert_same_rows(feed_totals.store_totals(spark, out_dir).collect(), expected.collect())


def test_bernoulli_sample_is_a_subset(spark, sf001):
    sales = jobs.cleaned_lines(spark, sf001).select("invoice_line", "ingested_at")
    sample = quality.sample_rows(sales, 0.1, 42)
    n, total = sample.count(), sales.count()
    assert 0.05 * total < n < 0.15 * total
    assert sample.join(sales.distinct(), ["invoice_line", "ingested_at"], "left_anti").count() == 0


def test_correction_takes_back_all_that_a_line_counted(spark, scratch_dir):
    def deliver(batch_id, *rows):
        schema = (
            "invoice_line string, ingested_at timestamp, sale_date date, store_number bigint, "
            "sale_dollars decimal(12,2), bottles_sold int"
        )
        day = dt.date(2024, 3, 1)
        typed = [(f"INV-{n:010d}001", dt.datetime(2024, 3, at), day, store, Decimal(usd), 1) for n, at, store, usd in rows]
        feed_totals.count_batch(spark.createDataFrame(typed, schema), "store_number", scratch_dir, batch_id)

    def totals():
        found = feed_totals.store_totals(spark, scratch_dir).collect()
        return {r.store_number: (r.revenue, r.lines, r.last_ingested_at.day) for r in found}

    deliver(0, (1, 2, 7, "10.00"), (2, 5, 7, "4.50"), (300_000, 3, 8, "1.00"))
    assert totals() == {7: (14.5, 2, 5), 8: (1.0, 1, 3)}
    deliver(1, (2, 9, 8, "5.00"))
    expected = {7: (10.0, 1, 2), 8: (6.0, 2, 9)}
    assert totals() == expected
    files = sum(len(names) for _, _, names in os.walk(scratch_dir))
    deliver(1, (2, 9, 8, "5.00"))
    deliver(2, (2, 5, 7, "4.50"))
    assert totals() == expected
    assert sum(len(names) for _, _, names in os.walk(scratch_dir)) == files
    deliver(3, (300_000, 10, None, "1.00"))
    assert totals() == {7: (10.0, 1, 2), 8: (5.0, 1, 9)}


def test_merge_resumes_from_staged_rows(spark, scratch_dir):
    table = upsert.MergeableTable(spark, os.path.join(scratch_dir, "table"))
    schema = "invoice_line string, v int, ingested_at timestamp"
    table.merge(spark.createDataFrame([("INV-0000000001001", 1, dt.datetime(2024, 1, 1))], schema), batch="0")
    later = spark.createDataFrame([("INV-0000000002001", 2, dt.datetime(2024, 1, 2))], schema)
    # A stop while partitions were being replaced: the staged rows are there, the table's are gone.
    table._stage(later, f"{table.root}.staging-1")
    os.rename(os.path.join(table.root, "line_block=0"), os.path.join(scratch_dir, "lost"))
    table.merge(later, batch="1")
    assert sorted(r.v for r in table.read().collect()) == [1, 2]


def test_merge_reads_only_touched_blocks(spark, scratch_dir):
    table = upsert.MergeableTable(spark, os.path.join(scratch_dir, "pruned"))
    rows = [(f"INV-{n:010d}001", n, dt.datetime(2024, 1, 1)) for n in (5, 250_000, 420_000)]
    table.create(spark.createDataFrame(rows, "invoice_line string, v int, ingested_at timestamp"))
    read = table.touched(spark.createDataFrame([(4,)], "line_block bigint"))
    assert [r.v for r in read.collect()] == [420_000]
    assert len(read.inputFiles()) >= 1 and "line_block" in read._jdf.queryExecution().toString().split("PartitionFilters")[1]


def test_undated_lines_of_inactive_stores_count(spark):
    sales = spark.createDataFrame([(1, None), (1, dt.date(2024, 1, 1))], "store_number bigint, sale_date date")
    register = spark.createDataFrame([(1, "I", dt.date(2020, 1, 1))], "store_number bigint, store_status string, opened_on date")
    row = conformance.store_licence_checks(sales, register).first()
    assert (row.inactive_store_lines, row.lines_before_opening) == (2, 0)


def test_merges_without_rows(spark, scratch_dir):
    schema = "invoice_line string, v int, ingested_at timestamp"
    rows = spark.createDataFrame([("INV-0000300000001", 1, dt.datetime(2024, 1, 1))], schema)
    empty = rows.limit(0)
    table = upsert.MergeableTable(spark, os.path.join(scratch_dir, "empty"))
    table.create(empty)
    table.merge(empty)
    assert table.read().columns == rows.columns and table.read().count() == 0
    table.merge(rows)
    table.merge(empty, batch="1")
    assert_same_rows(table.read().collect(), rows.collect())


def test_a_stream_that_starts_over_counts_its_first_batch(spark, feed, scratch_dir):
    """Staged rows of a stopped stream's first batch are not taken for those of a new stream."""
    feed_dir, out_dir = (os.path.join(scratch_dir, x) for x in ("feed", "totals"))
    cut = F.col("ingested_at") < F.lit("2023-01-01").cast("timestamp")
    for name, part in (("old", feed.where(cut)), ("new", feed.where(~cut))):
        part.write.parquet(os.path.join(feed_dir, name))
        query = feed_totals.start_totals_stream(
            spark, os.path.join(feed_dir, name), "store_number", out_dir, os.path.join(scratch_dir, name)
        )
        query.awaitTermination()
        staging = os.path.join(out_dir, f"lines.staging-{query.id}-0")
        assert not os.path.exists(staging)
        if name == "old":
            # As left behind by a stop between staging and replacing the table's partitions.
            lines = upsert.MergeableTable(spark, os.path.join(out_dir, "lines"))
            lines._write(lines.read().withColumn(upsert.BLOCK, F.lit(0)), staging, dynamic=False)
    totals = feed_totals.store_totals(spark, out_dir)
    assert totals.agg(F.sum("lines")).first()[0] == feed.select("invoice_line").distinct().count()


@pytest.mark.parametrize("files_per_batch", [1, 5])
def test_order_alerts_do_not_depend_on_batches(spark, odd, feed, scratch_dir, files_per_batch):
    feed_dir, out_dir = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    chunks = write_feed(spark, feed, feed_dir, 6)
    for part in (chunks[:4], chunks[4:], []):
        for chunk in part:
            chunk.coalesce(1).write.mode("append").parquet(feed_dir)
        order_alerts.start_alert_stream(spark, feed_dir, out_dir, files_per_batch).awaitTermination()
    _, expected = duck_rows(odd, order_alerts.ORDER_ALERTS_SQL)
    assert_same_rows(order_alerts.order_alerts(spark, out_dir).collect(), expected)


def test_copies_and_days_split_over_batches_alert_once(spark, scratch_dir):
    schema = "invoice_line string, ingested_at timestamp, store_number bigint, volume_sold_liters decimal(18,3)"

    def flag(number, *rows):
        typed = [(line, dt.datetime(2024, 1, 1) + dt.timedelta(day, 60), 1, litres and Decimal(litres)) for line, day, litres in rows]
        order_alerts.flag_batch(spark.createDataFrame(typed, schema), scratch_dir, number)

    flag(0, ("a", 0, None), ("b", 10, "5"), ("c", 89, "50"), ("d", 50, "4"))
    flag(1, ("e", 90, "101"), ("f", 90, "100"), ("g", 91, "203"))
    flag(2, ("e", 90, "101"), ("h", 91, "202"))
    flag(2, ("g", 91, "203"), ("h", 91, "202"))
    found = {(r.invoice_line, int(r.earlier_max)) for r in order_alerts.order_alerts(spark, scratch_dir).collect()}
    assert found == {("e", 50), ("g", 101)} and order_alerts.order_alerts(spark, scratch_dir).count() == 2


def test_only_rows_with_copies_are_shuffled(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(f"line {k}", day, k) for k in range(50)] + [(None, day, None)] * 2
    rows += [("line 1", day, 1), ("line 2", day + dt.timedelta(3), 20), (None, day, 3)]
    raw = spark.createDataFrame(rows, "invoice_line string, ingested_at timestamp, pack int")
    once, again = quality.split_repeated(raw, raw.columns)
    assert (once.count(), again.count()) == (51, 4)
    assert_same_rows(quality.dedupe_lines(raw).collect(), list(set(rows)))
    latest = quality.latest_deliveries(raw)
    assert latest.count() == 51 and latest.where("invoice_line = 'line 2'").first().pack == 20


def test_updates_are_computed_once_for_a_table(spark, scratch_dir):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(0, 1000, 1, 4).selectExpr(
        "concat('INV-', lpad(id * 500, 10, '0'), '001') AS invoice_line", "timestamp_seconds(id) AS ingested_at"
    )
    table = upsert.MergeableTable(spark, os.path.join(scratch_dir, "table"))
    table.merge(rows.mapInArrow(count, rows.schema))
    assert computed.value == 1000 and table.read().count() == 1000


def test_creating_a_table_computes_its_rows_once(spark, scratch_dir):
    """Rows that a filter keeps only at the end of the input are not looked for in advance."""
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(0, 1000, 1, 4).selectExpr(
        "concat('INV-', lpad(id * 500, 10, '0'), '001') AS invoice_line", "timestamp_seconds(id) AS ingested_at"
    )
    table = upsert.MergeableTable(spark, os.path.join(scratch_dir, "table"))
    table.create(rows.mapInArrow(count, rows.schema).where("ingested_at >= timestamp_seconds(900)"))
    assert computed.value == 1000 and table.read().count() == 100


def test_a_table_created_without_rows_replaces_earlier_ones(spark, scratch_dir):
    """Rows without a line or time are kept as one, and go with the others."""
    schema = "invoice_line string, v int, ingested_at timestamp"
    rows = spark.createDataFrame([("INV-0000300000001", 1, dt.datetime(2024, 1, 1)), (None, 2, None), (None, 2, None)], schema)
    table = upsert.MergeableTable(spark, os.path.join(scratch_dir, "table"))
    table.create(rows)
    assert sorted(r.v for r in table.read().collect()) == [1, 2]
    table.create(rows.where("v > 2"))
    assert table.read().columns == rows.columns and table.read().count() == 0
    table.merge(rows)
    assert sorted(r.v for r in table.read().collect()) == [1, 2]


def test_totals_compute_a_batch_once(spark, scratch_dir):
    """Deliveries are read for the merge alone; which blocks it touched is known from there."""
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(0, 1000, 1, 4).selectExpr(
        "concat('INV-', lpad(id * 500, 10, '0'), '001') AS invoice_line",
        "timestamp_seconds(id) AS ingested_at",
        "id % 3 AS store_number",
        "CAST(1 AS decimal(18,2)) AS sale_dollars",
        "1 AS bottles_sold",
    )
    for number in range(2):
        before = computed.value
        feed_totals.count_batch(rows.mapInArrow(count, rows.schema), "store_number", scratch_dir, number)
        # Looking whether there are any rows reads one partition at most.
        assert computed.value - before <= 1250
    found = {r.store_number: r.lines for r in feed_totals.store_totals(spark, scratch_dir).collect()}
    assert found == {0: 334, 1: 333, 2: 333}


def test_a_first_merge_stopped_half_way_is_merged_again(spark, scratch_dir):
    table = upsert.MergeableTable(spark, os.path.join(scratch_dir, "table"))
    lines = [(f"INV-{n:010d}001", n, dt.datetime(2024, 1, 1)) for n in (5, 250_000)]
    rows = spark.createDataFrame(lines, "invoice_line string, v int, ingested_at timestamp")
    # A stop before any block was in place leaves a folder without blocks; a later one leaves some.
    os.mkdir(table.root)
    assert table.merge(rows.limit(0), batch="0") == []
    assert sorted(table.merge(rows, batch="0")) == [0, 2]
    os.rename(os.path.join(table.root, "line_block=2"), os.path.join(scratch_dir, "lost"))
    assert sorted(table.merge(rows, batch="0")) == [0, 2]
    assert sorted(r.v for r in table.read().collect()) == [5, 250_000]


def test_blocks_new_to_a_table_are_not_staged(spark, scratch_dir):
    table = upsert.MergeableTable(spark, os.path.join(scratch_dir, "table"))

    def rows(day, *numbers):
        lines = [(f"INV-{n:010d}001", n + day, dt.datetime(2024, 1, day)) for n in numbers]
        return spark.createDataFrame(lines, "invoice_line string, v int, ingested_at timestamp")

    table.merge(rows(1, 5, 6), batch="0")
    later = rows(2, 6, 250_000)
    staging = f"{table.root}.staging-1"
    table._stage(later, staging)
    assert [p for p in os.listdir(staging) if p.startswith("line_block")] == ["line_block=0"]
    assert sorted(r.v for r in table.read().collect()) == [6, 7, 250_002]
    # A stop here: the next try puts the staged block in place, and tells of both.
    assert sorted(table.merge(later, batch="1")) == [0, 2]
    assert sorted(r.v for r in table.read().collect()) == [6, 8, 250_002]


@pytest.mark.parametrize(("key", "unused"), [("store_number", "sale_date"), ("sale_date", "store_number")])
def test_totals_keep_only_the_key_they_need(spark, feed, scratch_dir, key, unused):
    feed.write.parquet(os.path.join(scratch_dir, "feed"))
    out_dir = os.path.join(scratch_dir, "totals")
    query = feed_totals.start_totals_stream(spark, os.path.join(scratch_dir, "feed"), key, out_dir, os.path.join(scratch_dir, "ckpt"))
    query.awaitTermination()
    lines = spark.read.parquet(os.path.join(out_dir, "lines"))
    assert lines.where(F.col(key).isNotNull()).count() > 0 and lines.where(F.col(unused).isNotNull()).count() == 0
