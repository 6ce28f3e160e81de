"""How items sell: together, after price changes, from year to year and in the months ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.keys import invoice_of
from salescope.operators.cleaning import UNKNOWN, with_cleaned
from salescope.operators.quality import with_latest

# Items of one invoice that are paired in one place; a longer invoice is dealt out in parts.
ITEMS_PER_PART = 200


def items_bought_together(
    sales: DataFrame, min_invoices: int = 10, items_per_part: int = ITEMS_PER_PART
) -> DataFrame:
    """Pairs of items on at least ``min_invoices`` invoices, and their lift over chance.

    ``sales`` holds each invoice line once; an item counts once for each invoice that buys
    some of it. Items on too few invoices are dropped before any pairing. The items of a
    long invoice are dealt into parts, and each two parts meet under a key of their own,
    so no task has to pair a whole long invoice.
    """
    bought = sales.where("bottles_sold > 0").select(invoice_of().alias("invoice"), "item_number").distinct()
    total = bought.select(F.count_distinct("invoice")).scalar()
    invoices = bought.groupBy("item_number").agg(F.count("*").alias("invoices")).where(F.col("invoices") >= min_invoices)
    frequent = bought.join(invoices.select("item_number"), "item_number")

    parts = frequent.groupBy("invoice").agg(F.ceil(F.count("*") / items_per_part).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("item_number"), F.col("parts")).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(F.least("part", other).alias("one"), F.greatest("part", other).alias("two")),
    )
    dealt = (
        frequent.join(parts.where("parts > 0"), "invoice")
        .withColumn("part", part)
        .select("invoice", "item_number", "part", F.inline(meetings))
    )
    a = dealt.withColumnsRenamed({"item_number": "item_a", "part": "part_a"})
    b = dealt.withColumnsRenamed({"item_number": "item_b", "part": "part_b"})
    pairs = (
        a.join(b, ["invoice", "one", "two"])
        .where("item_a < item_b AND (one = two OR part_a <> part_b)")
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("invoices_both"))
        .where(F.col("invoices_both") >= min_invoices)
    )
    lift = F.col("invoices_both") * total.cast("double") / (F.col("invoices_a").cast("double") * F.col("invoices_b"))
    return (
        pairs.join(invoices.withColumnsRenamed({"item_number": "item_a", "invoices": "invoices_a"}), "item_a")
        .join(invoices.withColumnsRenamed({"item_number": "item_b", "invoices": "invoices_b"}), "item_b")
        .select("item_a", "item_b", "invoices_a", "invoices_b", "invoices_both", lift.alias("lift"))
    )


def price_change_effect(sales: DataFrame, days: int = 90) -> DataFrame:
    """Bottles and market share of an item in the ``days`` before and after each price change.

    Lines are reduced to one row for each item and day, which gives both the price changes
    (as in ``item_price_changes``) and the sums around them. The market's sums come from one
    row for each day. Windows without lines count 0 bottles; they may overlap.
    """
    daily = (
        sales.where(F.col("sale_date").isNotNull())
        .groupBy("item_number", "sale_date")
        .agg(F.max("state_bottle_retail").alias("new_retail"), F.sum("bottles_sold").alias("bottles"))
        .withColumn("day", F.unix_date("sale_date"))
    )

    def around(order: Window, measure: Column) -> list[Column]:
        ranges = {"before": (-days, -1), "after": (0, days - 1)}
        return [F.coalesce(F.sum(measure).over(order.rangeBetween(*r)), F.lit(0)).alias(k) for k, r in ranges.items()]

    of_item = Window.partitionBy("item_number").orderBy("day")
    earlier = F.last("new_retail", ignorenulls=True).over(of_item.rowsBetween(Window.unboundedPreceding, -1))
    changes = daily.select("*", earlier.alias("old_retail"), *around(of_item, F.col("bottles"))).where(
        "old_retail <> new_retail"
    )
    market = daily.groupBy("day").agg(F.sum("bottles").alias("bottles"))
    market = market.select("day", F.struct(*around(Window.orderBy("day"), F.col("bottles"))).alias("market"))

    def share(when: str) -> Column:
        whole = F.col(f"market.{when}")
        return F.when(whole > 0, F.col(when) / whole).cast("double").alias(f"share_{when}")

    return changes.join(market, "day").select(
        "item_number", "sale_date", "old_retail", "new_retail",
        F.col("before").alias("bottles_before"), F.col("after").alias("bottles_after"),
        share("before"), share("after"),
    )


def item_demand_forecast(sales: DataFrame, year: int, history_years: int = 3) -> DataFrame:
    """Forecast of the bottles that each item sells in each month of ``year``, and what it sold.

    ``sales`` holds each invoice line once. An item's level is the median of its monthly
    bottles, from its first sale on, each divided by the season of its month; the median
    keeps single bulk orders from moving it. The season is the whole market's average for
    that calendar month against all months. Only lines dated before ``year`` are used, and
    only items with a line in the year before get a forecast.
    """
    first, start, end = (dt.date(y, 1, 1) for y in (year - history_years, year, year + 1))
    month = F.trunc("sale_date", "month").alias("month")
    monthly = (
        sales.where((F.col("sale_date") >= first) & (F.col("sale_date") < end))
        .groupBy("item_number", month)
        .agg(F.coalesce(F.sum("bottles_sold"), F.lit(0)).alias("bottles"))
    )
    past = monthly.where(F.col("month") < start)

    of_market = past.groupBy("month").agg(F.sum("bottles").alias("bottles"))
    mean = of_market.select(F.avg("bottles")).scalar()
    seasons = of_market.groupBy(F.month("month").alias("calendar_month")).agg((F.avg("bottles") / mean).alias("season"))
    # A month in which the market sold nothing says nothing about the season.
    season = F.when(F.col("season") > 0, F.col("season")).otherwise(1.0)

    since = past.groupBy("item_number").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    listed = since.where(F.col("last") >= dt.date(year - 1, 1, 1)).select("item_number", "first")
    months = F.sequence("first", F.lit(dt.date(year - 1, 12, 1)), F.expr("INTERVAL 1 MONTH"))
    levels = (
        listed.select("item_number", F.explode(months).alias("month"))
        .join(past, ["item_number", "month"], "left")
        .withColumn("calendar_month", F.month("month"))
        .join(seasons, "calendar_month", "left")
        .groupBy("item_number")
        .agg(F.median(F.coalesce("bottles", F.lit(0)) / season).alias("level"))
    )
    ahead = levels.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("calendar_month"))
    sold = monthly.where(F.col("month") >= start).select("item_number", F.month("month").alias("calendar_month"), "bottles")
    return (
        ahead.join(seasons, "calendar_month", "left")
        .join(sold, ["item_number", "calendar_month"], "left")
        .select(
            "item_number", F.col("calendar_month").alias("month"),
            (F.col("level") * season).alias("forecast_bottles"),
            F.coalesce("bottles", F.lit(0)).alias("actual_bottles"),
        )
    )


def revenue_growth_drivers(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each category's yearly revenue against the year before, split into its causes.

    ``sales`` holds each invoice line once; lines that are undated or without bottles or
    revenue drop out. Revenue of items that sold in one of the two years only is gained or
    lost. For the others, ``price_index`` compares what they cost at this year's and at last
    year's mean bottle price, and ``volume_index`` their bottles at last year's prices, so
    that the indexes multiply to their growth. An item's year counts towards itself and as
    the prior year of the next one, so no join of years is needed.
    """
    years = (
        sales.where("sale_date IS NOT NULL AND sale_dollars <> 0 AND bottles_sold <> 0")
        .groupBy("item_number", F.year("sale_date").alias("year"))
        .agg(F.sum("sale_dollars").alias("revenue"), F.sum("bottles_sold").alias("bottles"))
    )
    then = years.select(
        "item_number", (F.col("year") + 1).alias("year"),
        F.col("revenue").alias("prior_revenue"), F.col("bottles").alias("prior_bottles"),
    )
    measures = ["revenue", "bottles", "prior_revenue", "prior_bottles"]
    both = (
        years.unionByName(then, allowMissingColumns=True)
        .groupBy("item_number", "year")
        .agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
        .where((F.col("year") > years.select(F.min("year")).scalar()) & (F.col("year") <= years.select(F.max("year")).scalar()))
    )
    continues = F.least(*measures) > 0
    base = F.col("bottles") * F.col("prior_revenue").cast("double") / F.col("prior_bottles")
    category = F.coalesce("category_name", F.lit(UNKNOWN)).alias("category_name")
    return (
        both.join(catalog.select("item_number", "category_name"), "item_number", "left")
        .groupBy(category, "year")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("prior_revenue").alias("prior_revenue"),
            F.sum(F.when(continues, F.col("revenue"))).alias("kept"),
            F.sum(F.when(continues, F.col("prior_revenue"))).alias("prior_kept"),
            F.sum(F.when(continues, base)).alias("base"),
        )
        .select(
            "category_name", "year",
            F.col("revenue").cast("double"),
            F.col("prior_revenue").cast("double"),
            (F.col("revenue") - F.coalesce("kept", F.lit(0))).cast("double").alias("gained_revenue"),
            (F.col("prior_revenue") - F.coalesce("prior_kept", F.lit(0))).cast("double").alias("lost_revenue"),
            (F.col("kept").cast("double") / F.col("base")).alias("price_index"),
            (F.col("base") / F.col("prior_kept").cast("double")).alias("volume_index"),
        )
    )


# DuckDB statements of what the jobs return.
ITEMS_BOUGHT_TOGETHER_SQL = with_latest("""
, bought AS (SELECT DISTINCT substr(invoice_line, 1, 14) AS invoice, item_number FROM cleaned WHERE bottles_sold > 0),
alone AS (SELECT item_number, count(*) AS n FROM bought GROUP BY 1)
SELECT a.item_number AS item_a, b.item_number AS item_b, any_value(x.n) AS invoices_a, any_value(y.n) AS invoices_b,
       count(*) AS invoices_both,
       count(*) * (SELECT count(DISTINCT invoice) FROM bought)::DOUBLE / (any_value(x.n) * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.invoice = b.invoice AND a.item_number < b.item_number
JOIN alone x ON x.item_number = a.item_number JOIN alone y ON y.item_number = b.item_number
GROUP BY 1, 2 HAVING count(*) >= 10
""")

PRICE_CHANGE_EFFECT_SQL = with_cleaned("""
, changes AS (
  SELECT * FROM (
    SELECT item_number, sale_date, lag(price) OVER (PARTITION BY item_number ORDER BY sale_date) AS old_retail,
           price AS new_retail
    FROM (SELECT item_number, sale_date, max(state_bottle_retail) AS price FROM cleaned
          WHERE sale_date IS NOT NULL AND state_bottle_retail IS NOT NULL GROUP BY 1, 2))
  WHERE old_retail <> new_retail),
daily AS (SELECT item_number, sale_date, sum(bottles_sold) AS n FROM cleaned WHERE sale_date IS NOT NULL GROUP BY 1, 2),
sums AS (
  SELECT c.item_number, c.sale_date, c.old_retail, c.new_retail,
         coalesce(sum(n) FILTER (d.item_number = c.item_number AND d.sale_date < c.sale_date), 0) AS before,
         coalesce(sum(n) FILTER (d.item_number = c.item_number AND d.sale_date >= c.sale_date), 0) AS after,
         sum(n) FILTER (d.sale_date < c.sale_date) AS all_before, sum(n) FILTER (d.sale_date >= c.sale_date) AS all_after
  FROM changes c JOIN daily d ON d.sale_date BETWEEN c.sale_date - 90 AND c.sale_date + 89
  GROUP BY 1, 2, 3, 4)
SELECT item_number, sale_date, old_retail, new_retail, before::BIGINT AS bottles_before, after::BIGINT AS bottles_after,
       CASE WHEN all_before > 0 THEN before::DOUBLE / all_before END AS share_before,
       CASE WHEN all_after > 0 THEN after::DOUBLE / all_after END AS share_after
FROM sums
""")

REVENUE_GROWTH_DRIVERS_SQL = with_latest("""
, years AS (
  SELECT item_number, year(sale_date) AS year, sum(sale_dollars)::DOUBLE AS r, sum(bottles_sold)::DOUBLE AS n
  FROM cleaned WHERE sale_date IS NOT NULL AND sale_dollars <> 0 AND bottles_sold <> 0 GROUP BY 1, 2),
grid AS (
  SELECT item_number, y.year, coalesce(now.r, 0) AS r, coalesce(now.n, 0) AS n,
         coalesce(past.r, 0) AS pr, coalesce(past.n, 0) AS pn, now.r IS NOT NULL OR past.r IS NOT NULL AS sold
  FROM (SELECT DISTINCT item_number FROM years) i
  CROSS JOIN (SELECT unnest(range((SELECT min(year) + 1 FROM years), (SELECT max(year) + 1 FROM years))) AS year) y
  LEFT JOIN years now USING (item_number, year)
  LEFT JOIN (SELECT item_number, year + 1 AS year, r, n FROM years) past USING (item_number, year))
SELECT coalesce(category_name, 'UNKNOWN') AS category_name, year::INTEGER AS year, sum(r) AS revenue, sum(pr) AS prior_revenue,
       coalesce(sum(r) FILTER (NOT stays), 0) AS gained_revenue, coalesce(sum(pr) FILTER (NOT stays), 0) AS lost_revenue,
       sum(r) FILTER (stays) / sum(n * pr / pn) FILTER (stays) AS price_index,
       sum(n * pr / pn) FILTER (stays) / sum(pr) FILTER (stays) AS volume_index
FROM (SELECT *, r > 0 AND n > 0 AND pr > 0 AND pn > 0 AS stays FROM grid WHERE sold)
LEFT JOIN product_catalog USING (item_number) GROUP BY 1, 2
""")
