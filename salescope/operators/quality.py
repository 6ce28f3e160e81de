"""Data quality of the raw feed: profiles, quarantine, repeats, versions and lateness.

The feed delivers some lines twice identically and re-sends some later with
corrected values. ``dedupe_lines`` removes identical copies; ``latest_versions``
keeps one delivery per invoice line, the one with the greatest ``ingested_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.parsing import (
    parse_count,
    parse_litres,
    parse_money,
    parse_sale_date,
    point_longitude,
)
from salescope.functions.keys import invoice_of
from salescope.functions.rounding import money
from salescope.functions.sampling import keyed_keep
from salescope.operators.cleaning import CLEANED_LINES_SQL, clean_sales, with_cleaned
from salescope.sources.tables import RAW_INVOICE_COLUMNS

# Raw text columns that the cleaning parses, with the rule that reads each.
PARSE_RULES = {
    "sale_date": parse_sale_date,
    "store_location": point_longitude,
    "state_bottle_cost": parse_money,
    "state_bottle_retail": parse_money,
    "bottles_sold": parse_count,
    "sale_dollars": parse_money,
    "volume_sold_liters": parse_litres,
}

# Quarantine checks, in the order the first failing one is reported.
QUARANTINE_CHECKS = (
    ("bad_date", "sale_date", parse_sale_date),
    ("bad_bottles", "bottles_sold", parse_count),
    ("bad_amount", "sale_dollars", parse_money),
)


# Bits of the map that marks repeated keys.
REPEAT_BITS = 1 << 26


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def raw_quality_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: NULL values, and present values the cleaning rules cannot read.

    One pass computes every count; the single result row is then unpacked to one
    row per column.
    """
    aggs = []
    for name in RAW_INVOICE_COLUMNS:
        col = F.col(name)
        rule = PARSE_RULES.get(name)
        bad = _count_if(col.isNotNull() & rule(col).isNull()) if rule else F.lit(0).cast("bigint")
        aggs += [_count_if(col.isNull()).alias(f"n_{name}"), bad.alias(f"b_{name}")]
    wide = raw.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"n_{name}").alias("null_count"),
                F.col(f"b_{name}").alias("bad_count"),
            )
            for name in RAW_INVOICE_COLUMNS
        ]
    )
    return wide.select(F.inline(entries))


def quarantine_reason(raw: DataFrame) -> Column:
    """First failing check of a raw row, or NULL for a good row."""
    expr = None
    for reason, name, rule in QUARANTINE_CHECKS:
        cond = rule(F.col(name)).isNull()
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def split_bad_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned good rows, bad rows with ``invoice_line``, ``ingested_at``, ``reason``).

    A row is bad when its raw sale day, bottle count or sale amount is NULL or
    unreadable, judged before any default is filled. The two frames partition the
    input.
    """
    tagged = raw.withColumn("reason", quarantine_reason(raw))
    good = clean_sales(tagged.where(F.col("reason").isNull()).drop("reason"))
    bad = tagged.where(F.col("reason").isNotNull()).select("invoice_line", "ingested_at", "reason")
    return good, bad


def split_repeated(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``keys`` occur once, the others) of a table that reads the same each time.

    Only hashes of the keys are shuffled. Those that repeat set bits of a map of fixed size;
    with very many of them, some rows that occur once are among the others too.
    """
    bit = F.pmod(F.xxhash64(*keys), F.lit(REPEAT_BITS))
    repeated = df.groupBy(F.xxhash64(*keys).alias("_key")).count().where("count > 1")
    bits = repeated.select(F.pmod("_key", F.lit(REPEAT_BITS)).alias("_bit"))
    marks = bits.groupBy(F.expr("_bit div 64").alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_bit % 64 AS int))")).alias("_marks")
    )
    tagged = df.withColumn("_bit", bit).join(F.broadcast(marks), F.expr("_bit div 64 = _word"), "left")
    again = F.expr("coalesce(shiftright(_marks, cast(_bit % 64 AS int)) & 1, 0) = 1")
    return tagged.where(~again).select(*df.columns), tagged.where(again).select(*df.columns)


def dedupe_lines(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row; corrected re-deliveries differ and all stay.

    Only rows that may have copies are shuffled.
    """
    single, repeated = split_repeated(raw, raw.columns)
    return single.unionByName(repeated.distinct())


def latest_deliveries(raw: DataFrame, key: str = "invoice_line", order: str = "ingested_at") -> DataFrame:
    """:func:`latest_versions` of a stored table, where only keys with several rows are shuffled."""
    single, repeated = split_repeated(raw, [key])
    return single.unionByName(latest_versions(repeated, key, order))


def latest_versions(df: DataFrame, key: str | list[str] = "invoice_line", order: str = "ingested_at") -> DataFrame:
    """The delivery with the greatest ``order`` per ``key`` (any one of identical copies).

    Planned as a window with ``row_number() = 1``: Spark keeps a per-task top-1 per
    key before the shuffle, so repeated deliveries collapse early.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def late_line_audit(raw: DataFrame, days: int = 7) -> DataFrame:
    """Deliveries that arrived more than ``days`` whole days after their sale day's midnight."""
    sale_day = parse_sale_date("sale_date")
    days_late = F.timestamp_diff(
        "DAY", sale_day.cast("timestamp_ntz"), F.col("ingested_at").cast("timestamp_ntz")
    ).cast("int")
    return (
        raw.select("invoice_line", sale_day.alias("sale_date"), "ingested_at", days_late.alias("days_late"))
        .where(F.col("days_late") > days)
        .distinct()
    )


def keyed_sample(df: DataFrame, fraction: float = 0.1, seed: int = 42, key: str = "invoice_line") -> DataFrame:
    """Rows whose key hashes below ``fraction``; copies of a key are kept or dropped together."""
    return df.where(keyed_keep(key, fraction, seed))


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42, key: str | None = None) -> DataFrame:
    """A sample of about ``fraction`` of the rows.

    With ``key`` the sample is keyed (the same rows on any layout); without, it is
    Spark's Bernoulli sample, which depends on how rows fall into partitions.
    """
    if key is not None:
        return keyed_sample(df, fraction, seed, key)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def invoice_totals(raw: DataFrame) -> DataFrame:
    """Per invoice: store, day, lines, bottles and revenue over the latest line versions.

    One hash exchange on the invoice number serves both the latest-version window
    (keyed by invoice and line) and the per-invoice aggregate.
    """
    by_invoice = raw.repartition(invoice_of())
    w = Window.partitionBy(invoice_of(), "invoice_line").orderBy(F.col("ingested_at").desc())
    latest = by_invoice.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    cleaned = clean_sales(latest)
    return (
        cleaned.groupBy(invoice_of().alias("invoice"))
        .agg(
            F.min("store_number").alias("store_number"),
            F.min("sale_date").alias("sale_date"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("bottles_sold").cast("bigint").alias("bottles"),
            money(F.sum("sale_dollars")).alias("revenue"),
        )
    )


def line_counts(raw: DataFrame) -> DataFrame:
    """Raw rows, cleaned rows, distinct invoice lines and distinct deliveries.

    One aggregation per invoice line (rows and distinct delivery times) feeds all
    three raw counts, so the lines are shuffled once, by line.
    """
    cleaned_rows = clean_sales(raw).select(F.count(F.lit(1))).scalar()
    per_line = raw.groupBy("invoice_line").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("ingested_at").alias("_deliveries")
    )
    return per_line.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        cleaned_rows.alias("cleaned_rows"),
        F.count("invoice_line").alias("distinct_lines"),
        F.coalesce(F.sum(F.when(F.col("invoice_line").isNotNull(), F.col("_deliveries"))), F.lit(0))
        .cast("bigint")
        .alias("distinct_deliveries"),
    )



# DuckDB statements of what the feed-quality jobs return, over the raw ``liquor_invoices`` view.
_RAW_COLUMNS = ", ".join(RAW_INVOICE_COLUMNS)
_LATEST = f"""
SELECT {_RAW_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice_line ORDER BY ingested_at DESC) AS rn FROM liquor_invoices)
WHERE rn = 1
"""



def with_latest(sql: str) -> str:
    """Prefix a DuckDB statement over ``cleaned`` with the latest delivery of each line, cleaned."""
    lines = CLEANED_LINES_SQL.replace("FROM liquor_invoices", "FROM liquor_latest")
    return f"WITH liquor_latest AS ({_LATEST}),\ncleaned AS ({lines})\n{sql}"


DEDUPE_SALE_LINES_SQL = "SELECT DISTINCT * FROM liquor_invoices"

LATEST_LINE_VERSIONS_SQL = _LATEST

LATE_LINE_AUDIT_SQL = r"""
SELECT DISTINCT invoice_line, sale_date, ingested_at,
       CAST(date_diff('day', CAST(sale_date AS TIMESTAMP), ingested_at) AS INTEGER) AS days_late
FROM (SELECT invoice_line, ingested_at,
             CAST(coalesce(try_strptime(trim(sale_date), '%m/%d/%Y'),
                           try_strptime(trim(sale_date), '%Y-%m-%d')) AS DATE) AS sale_date
      FROM liquor_invoices)
WHERE sale_date IS NOT NULL
  AND floor(epoch(ingested_at - CAST(sale_date AS TIMESTAMP)) / 86400) > 7
"""

KEYED_SALES_SAMPLE_SQL = with_cleaned("""
SELECT * FROM cleaned
WHERE CAST('0x' || substr(md5('42' || invoice_line), 1, 8) AS BIGINT) < 0.1 * 4294967296
""")

INVOICE_TOTALS_SQL = with_latest("""
SELECT substr(invoice_line, 1, 14) AS invoice, min(store_number) AS store_number, min(sale_date) AS sale_date,
       count(*) AS lines, CAST(sum(bottles_sold) AS BIGINT) AS bottles, CAST(sum(sale_dollars) AS DOUBLE) AS revenue
FROM cleaned GROUP BY 1
""")

LINE_COUNTS_SQL = with_cleaned("""
SELECT (SELECT count(*) FROM liquor_invoices) AS raw_rows, (SELECT count(*) FROM cleaned) AS cleaned_rows,
       (SELECT count(DISTINCT invoice_line) FROM liquor_invoices) AS distinct_lines,
       (SELECT count(*) FROM (SELECT DISTINCT invoice_line, ingested_at FROM liquor_invoices)) AS distinct_deliveries
""")

QUARANTINE_BAD_LINES_SQL = r"""
SELECT invoice_line, ingested_at,
       CASE WHEN coalesce(try_strptime(trim(sale_date), '%m/%d/%Y'), try_strptime(trim(sale_date), '%Y-%m-%d')) IS NULL
              THEN 'bad_date'
            WHEN TRY_CAST(trunc(TRY_CAST(bottles_sold AS DECIMAL(38,6))) AS INTEGER) IS NULL THEN 'bad_bottles'
            ELSE 'bad_amount' END AS reason
FROM liquor_invoices
WHERE coalesce(try_strptime(trim(sale_date), '%m/%d/%Y'), try_strptime(trim(sale_date), '%Y-%m-%d')) IS NULL
   OR TRY_CAST(trunc(TRY_CAST(bottles_sold AS DECIMAL(38,6))) AS INTEGER) IS NULL
   OR TRY_CAST(replace(sale_dollars, '$', '') AS DECIMAL(18,2)) IS NULL
"""
