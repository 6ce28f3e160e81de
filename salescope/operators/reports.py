"""Market reports over cleaned invoice lines.

Revenue is the exact decimal sum of ``sale_dollars`` (returned as a double),
bottles the sum of ``bottles_sold``, lines the row count. Means are rounded half
away from zero to 2 places from exact sums. Every report is a single
aggregation, so Spark runs a partial aggregate before the shuffle and only one
row per group and task crosses the network; a hot county, store or item costs
no more than a cold one. Top-n reports sort with ``orderBy(...).limit(n)``,
which plans as ``TakeOrderedAndProject`` (a per-task top-n, then a merge), never
a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.rounding import half_away_ratio, mean_of_sums, money, rounded_mean
from salescope.operators.cleaning import UNKNOWN, with_cleaned

# Seasons by calendar month, pooled over years; December stays in its own year.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}


def revenue() -> Column:
    return money(F.sum("sale_dollars"))


def bottles() -> Column:
    return F.sum("bottles_sold").cast("bigint")


def lines() -> Column:
    return F.count(F.lit(1))


def stores() -> Column:
    return F.count_distinct("store_number")


def top_k(df: DataFrame, by: str, keys: Sequence[str], n: int | None = 10) -> DataFrame:
    """The ``n`` rows with the largest ``by`` (NULLs last), ties by ``keys`` ascending, NULLs last.

    ``n=None`` keeps every row in that order.
    """
    ordered = df.orderBy(F.col(by).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys])
    return ordered if n is None else ordered.limit(n)


def known(col: str) -> Column:
    """Rows whose value is neither NULL nor the exact sentinel ``UNKNOWN``."""
    return F.col(col) != F.lit(UNKNOWN)


def county_measures(sales: DataFrame) -> DataFrame:
    return (
        sales.where(known("county"))
        .groupBy("county")
        .agg(
            revenue().alias("total_revenue"),
            bottles().alias("total_bottles"),
            lines().alias("transaction_count"),
            rounded_mean("sale_dollars").alias("avg_sale"),
        )
    )


def top_counties(sales: DataFrame, n: int | None = 10) -> DataFrame:
    """Known counties by revenue, with bottles, line count and mean sale."""
    return top_k(county_measures(sales), "total_revenue", ["county"], n)


def county_revenue_all(sales: DataFrame) -> DataFrame:
    """Every known county with the county measures and a gap-free revenue rank.

    The ranking window has no partition key, so it runs in one task; its input is
    one row per county name, a set bounded by the register, not by the sales.
    """
    w = Window.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("county").asc_nulls_last())
    return (
        county_measures(sales)
        .withColumn("revenue_rank", F.row_number().over(w).cast("int"))
        .orderBy("revenue_rank")
    )


def top_vendors(sales: DataFrame, n: int | None = 10) -> DataFrame:
    """Known vendor names by revenue, with bottles, stores supplied and mean sale per line."""
    measures = (
        sales.where(known("vendor_name"))
        .groupBy("vendor_name")
        .agg(
            revenue().alias("vendor_revenue"),
            bottles().alias("total_bottles"),
            stores().alias("stores_supplied"),
            rounded_mean("sale_dollars").alias("avg_sale_per_txn"),
        )
    )
    return top_k(measures, "vendor_revenue", ["vendor_name"], n)


def category_measures(sales: DataFrame) -> DataFrame:
    return (
        sales.where(known("category_name"))
        .groupBy("category_name")
        .agg(
            bottles().alias("total_bottles"),
            revenue().alias("total_revenue"),
            rounded_mean("unit_profit").alias("avg_profit_per_bottle"),
            rounded_mean("markup_pct").alias("avg_markup_pct"),
        )
    )


def top_categories(sales: DataFrame, n: int | None = 10) -> DataFrame:
    """Known categories by bottles sold, with revenue, mean unit profit and mean markup."""
    return top_k(category_measures(sales), "total_bottles", ["category_name"], n)


def top_categories_by_revenue(sales: DataFrame, n: int | None = 10) -> DataFrame:
    """The category report ranked by revenue instead of bottles."""
    return top_k(category_measures(sales), "total_revenue", ["category_name"], n)


def top_stores(sales: DataFrame, n: int | None = 10) -> DataFrame:
    """Stores as printed on invoices (name, city, county) by revenue."""
    measures = (
        sales.where(F.col("store_name").isNotNull())
        .groupBy("store_name", "city", "county")
        .agg(
            revenue().alias("total_revenue"),
            bottles().alias("total_bottles"),
            lines().alias("transaction_count"),
        )
    )
    return top_k(measures, "total_revenue", ["store_name", "city", "county"], n)


def quarterly_trend(sales: DataFrame) -> DataFrame:
    """Revenue, bottles and lines per calendar quarter that has lines, in time order."""
    return (
        sales.where(F.col("sale_date").isNotNull())
        .groupBy(
            F.year("sale_date").cast("int").alias("year"),
            F.quarter("sale_date").cast("int").alias("quarter"),
        )
        .agg(
            revenue().alias("quarterly_revenue"),
            bottles().alias("quarterly_bottles"),
            lines().alias("transaction_count"),
        )
        .orderBy("year", "quarter")
    )


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Revenue, bottles and lines per calendar month that has lines, in time order."""
    return (
        sales.where(F.col("sale_date").isNotNull())
        .groupBy(
            F.year("sale_date").cast("int").alias("year"),
            F.month("sale_date").cast("int").alias("month"),
        )
        .agg(
            revenue().alias("monthly_revenue"),
            bottles().alias("monthly_bottles"),
            lines().alias("transaction_count"),
        )
        .orderBy("year", "month")
    )


def season_of(date_col: str | Column) -> Column:
    month = F.month(date_col)
    expr = None
    for name, months in SEASONS.items():
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def seasonal_trend(sales: DataFrame) -> DataFrame:
    """Revenue, bottles and lines per season, pooled over all years."""
    order = F.array_position(F.array(*[F.lit(s) for s in SEASONS]), F.col("season"))
    return (
        sales.where(F.col("sale_date").isNotNull())
        .groupBy(season_of("sale_date").alias("season"))
        .agg(
            revenue().alias("revenue"),
            bottles().alias("bottles"),
            lines().alias("transaction_count"),
        )
        .orderBy(order)
    )


def top_skus(sales: DataFrame, n: int | None = 10) -> DataFrame:
    """Items (description and category) by bottles sold, with revenue and mean unit profit."""
    return top_k(sku_measures(sales), "total_bottles", ["item_description", "category_name"], n)


def top_skus_by_revenue(sales: DataFrame, n: int | None = 10) -> DataFrame:
    """The item report ranked by revenue instead of bottles."""
    return top_k(sku_measures(sales), "total_revenue", ["item_description", "category_name"], n)


def sku_measures(sales: DataFrame) -> DataFrame:
    return (
        sales.where(F.col("item_description").isNotNull())
        .groupBy("item_description", "category_name")
        .agg(
            bottles().alias("total_bottles"),
            revenue().alias("total_revenue"),
            rounded_mean("unit_profit").alias("avg_profit"),
        )
    )


def market_summary(sales: DataFrame) -> DataFrame:
    """One-row overview: lines, money totals, mean margins and distinct counts.

    Lines are first reduced to one row per (store, vendor, category, county) with
    exact partial sums and non-NULL counts; that set is bounded by the market's
    stores, vendors and categories, not by the lines. The four exact distinct counts
    then expand only those rows, and the sums and means are finished from the
    partials.
    """
    combos = sales.groupBy("store_number", "vendor_name", "category_name", "county").agg(
        lines().alias("_n"),
        F.sum("sale_dollars").alias("_rev"),
        F.sum("bottles_sold").alias("_bot"),
        F.sum("volume_sold_liters").alias("_lit"),
        F.sum("unit_profit").alias("_profit"),
        F.count("unit_profit").alias("_profit_n"),
        F.sum("markup_pct").alias("_markup"),
        F.count("markup_pct").alias("_markup_n"),
    )
    return combos.agg(
        F.sum("_n").cast("bigint").alias("total_transactions"),
        money(F.sum("_rev")).alias("total_revenue"),
        F.sum("_bot").cast("bigint").alias("total_bottles_sold"),
        F.round(F.sum("_lit"), 2).cast("double").alias("total_volume_liters"),
        mean_of_sums(F.sum("_profit"), F.sum("_profit_n")).alias("avg_profit_per_bottle"),
        mean_of_sums(F.sum("_markup"), F.sum("_markup_n")).alias("avg_markup_pct"),
        stores().alias("unique_stores"),
        F.count_distinct("vendor_name").alias("unique_vendors"),
        F.count_distinct("category_name").alias("unique_categories"),
        F.count_distinct("county").alias("unique_counties"),
    )


def top_cities(sales: DataFrame, n: int | None = 10) -> DataFrame:
    """Known cities (with their county) by revenue, with bottles and distinct stores."""
    measures = (
        sales.where(known("city"))
        .groupBy("city", "county")
        .agg(
            revenue().alias("city_revenue"),
            bottles().alias("city_bottles"),
            stores().alias("store_count"),
        )
    )
    return top_k(measures, "city_revenue", ["city", "county"], n)


def store_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, bottles and lines per store and calendar month."""
    return (
        sales.where(F.col("sale_date").isNotNull())
        .groupBy(
            "store_number",
            F.year("sale_date").cast("int").alias("year"),
            F.month("sale_date").cast("int").alias("month"),
        )
        .agg(revenue().alias("revenue"), bottles().alias("bottles"), lines().alias("lines"))
    )


def store_rank_in_county(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue store numbers within each known county.

    Lines are first reduced to one row per (county, store); the ranking window then
    holds at most the stores of one county, and Spark inserts a partial per-task
    top-n (``WindowGroupLimit``) before the shuffle.
    """
    per_store = (
        sales.where(known("county"))
        .groupBy("county", "store_number")
        .agg(
            F.sum("sale_dollars").alias("_revenue"),
            bottles().alias("total_bottles"),
            lines().alias("transaction_count"),
        )
    )
    w = Window.partitionBy("county").orderBy(F.col("_revenue").desc(), F.col("store_number").asc())
    return (
        per_store.withColumn("county_rank", F.row_number().over(w).cast("int"))
        .where(F.col("county_rank") <= n)
        .select(
            "county",
            "store_number",
            money(F.col("_revenue")).alias("total_revenue"),
            "total_bottles",
            "transaction_count",
            "county_rank",
        )
    )


def county_yoy_growth(sales: DataFrame) -> DataFrame:
    """Yearly revenue per known county and its change against the previous year.

    ``prior_revenue`` is the revenue of year - 1 when that year has lines; the
    growth is taken from the unrounded sums and is NULL unless the prior is above 0.
    """
    yearly = (
        sales.where(F.col("sale_date").isNotNull() & known("county"))
        .groupBy("county", F.year("sale_date").cast("int").alias("year"))
        .agg(F.sum("sale_dollars").alias("_revenue"))
    )
    w = Window.partitionBy("county").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_rev = F.lag("_revenue").over(w)
    prior = F.when(prev_year == F.col("year") - 1, prev_rev)
    return (
        yearly.withColumn("_prior", prior)
        .select(
            "county",
            "year",
            money(F.col("_revenue")).alias("revenue"),
            money(F.col("_prior")).alias("prior_revenue"),
            F.when(
                F.col("_prior") > 0,
                half_away_ratio(F.col("_revenue") - F.col("_prior"), F.col("_prior")),
            )
            .cast("double")
            .alias("growth_pct"),
        )
    )


def vendor_market_share(sales: DataFrame) -> DataFrame:
    """Each known vendor name's share of its year's total revenue, in percent.

    The year total includes ``UNKNOWN`` vendors. Lines collapse to one row per
    (year, vendor) before the per-year window, which then sees only vendors.
    """
    per_vendor = (
        sales.where(F.col("sale_date").isNotNull())
        .groupBy(F.year("sale_date").cast("int").alias("year"), "vendor_name")
        .agg(F.sum("sale_dollars").alias("_revenue"))
    )
    total = F.sum("_revenue").over(Window.partitionBy("year"))
    return (
        per_vendor.withColumn("_total", total)
        .where(known("vendor_name"))
        .select(
            "year",
            "vendor_name",
            money(F.col("_revenue")).alias("revenue"),
            half_away_ratio(F.col("_revenue"), F.col("_total")).cast("double").alias("share_pct"),
        )
    )


def county_city_rollup(sales: DataFrame) -> DataFrame:
    """Revenue, bottles and lines by (county, city), per county and in total.

    ``rollup`` computes all three levels in one aggregation; ``grouping_id``
    separates a subtotal's NULL city from a real NULL city.
    """
    level = (
        F.when(F.grouping_id() == 0, F.lit("city"))
        .when(F.grouping_id() == 1, F.lit("county"))
        .otherwise(F.lit("all"))
    )
    return sales.rollup("county", "city").agg(
        level.alias("level"),
        revenue().alias("revenue"),
        bottles().alias("bottles"),
        lines().alias("lines"),
    ).select("level", "county", "city", "revenue", "bottles", "lines")


def item_margins(sales: DataFrame) -> DataFrame:
    """Unit profit and markup at each (item, cost, retail) price point, with its line count.

    Profit and markup are functions of the price point, so they ride along as
    grouping keys and add no cardinality.
    """
    return sales.groupBy(
        "item_number", "state_bottle_cost", "state_bottle_retail", "unit_profit", "markup_pct"
    ).agg(lines().alias("lines"))


def item_price_changes(sales: DataFrame) -> DataFrame:
    """Every change of an item's daily state retail price against its previous priced day.

    The day's price is the largest retail of the item's lines that day. Lines are
    reduced to one row per (item, day) first, so the window per item holds at most
    one row per day.
    """
    daily = (
        sales.where(F.col("sale_date").isNotNull() & F.col("state_bottle_retail").isNotNull())
        .groupBy("item_number", "sale_date")
        .agg(F.max("state_bottle_retail").alias("new_retail"))
    )
    w = Window.partitionBy("item_number").orderBy("sale_date")
    return (
        daily.withColumn("old_retail", F.lag("new_retail").over(w))
        .where(F.col("old_retail").isNotNull() & (F.col("old_retail") != F.col("new_retail")))
        .select("item_number", "sale_date", "old_retail", "new_retail")
    )


def sales_preview(sales: DataFrame, n: int = 5) -> DataFrame:
    """A glimpse of ``n`` cleaned lines: store name, county, sale and unit profit."""
    return sales.select("store_name", "county", "sale_dollars", "unit_profit").limit(n)



def county_revenue_per_capita(sales: DataFrame, counties: DataFrame) -> DataFrame:
    """Revenue, bottles and litres per resident for each registered county code.

    Invoices carry a county code next to the printed name; the code joins the
    county register, whose population scales the totals. Lines are reduced to one
    row per code before the join.
    """
    per_code = (
        sales.where(F.col("county_number").isNotNull())
        .groupBy("county_number")
        .agg(
            F.sum("sale_dollars").alias("_revenue"),
            bottles().alias("bottles"),
            F.sum("volume_sold_liters").alias("_litres"),
        )
    )
    register = counties.select("county_number", F.col("county").alias("county_name"), "population")
    per_resident = F.when(F.col("population") > 0, F.col("_revenue").cast("double") / F.col("population"))
    return per_code.join(register, "county_number", "inner").select(
        "county_number",
        "county_name",
        "population",
        money(F.col("_revenue")).alias("revenue"),
        "bottles",
        F.round(per_resident, 2).alias("revenue_per_resident"),
        F.round(F.when(F.col("population") > 0, F.col("_litres").cast("double") / F.col("population")), 3).alias(
            "litres_per_resident"
        ),
    )


def store_churn(sales: DataFrame, drop_pct: float = 50.0) -> DataFrame:
    """Stores that stopped buying, or whose yearly revenue fell by at least ``drop_pct``.

    Per (store, year) with lines: revenue, and the previous year's revenue when that
    year has lines. ``status`` is 'stopped' for the year after a store's last year
    with lines (when that year is within the data) and 'dropped' for a year whose
    revenue fell by at least ``drop_pct`` percent against a positive prior year.
    Lines are reduced to one row per store and year before the per-store window.
    """
    dated = sales.where(F.col("sale_date").isNotNull())
    yearly = dated.groupBy("store_number", F.year("sale_date").cast("int").alias("year")).agg(
        F.sum("sale_dollars").alias("_revenue")
    )
    # Reading the revenue as well lets Spark reuse the shuffled yearly rows here.
    last_year = yearly.select(F.max(F.struct("year", "_revenue"))["year"]).scalar()
    w = Window.partitionBy("store_number").orderBy("year")
    prior = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("_revenue").over(w))
    nxt = F.lead("year").over(w)
    with_prior = yearly.withColumn("_prior", prior).withColumn("_next", nxt)
    change = F.when(
        F.col("_prior") > 0, half_away_ratio(F.col("_revenue") - F.col("_prior"), F.col("_prior"))
    ).cast("double")
    dropped = with_prior.where(change <= -drop_pct).select(
        "store_number",
        "year",
        money(F.col("_revenue")).alias("revenue"),
        money(F.col("_prior")).alias("prior_revenue"),
        change.alias("change_pct"),
        F.lit("dropped").alias("status"),
    )
    stopped = with_prior.where(
        (F.col("_next").isNull() | (F.col("_next") > F.col("year") + 1)) & (F.col("year") < last_year)
    ).select(
        "store_number",
        (F.col("year") + 1).alias("year"),
        F.lit(0.0).alias("revenue"),
        money(F.col("_revenue")).alias("prior_revenue"),
        F.lit(-100.0).alias("change_pct"),
        F.lit("stopped").alias("status"),
    )
    return dropped.unionByName(stopped)


def vendor_category_mix(sales: DataFrame, top: int = 3) -> DataFrame:
    """Each known vendor's bottles per category, its share of the vendor's bottles and rank.

    Keeps the vendor's ``top`` categories by bottles (ties by category name). Lines
    are reduced to one row per (vendor, category) first; the window per vendor then
    holds only that vendor's categories.
    """
    per_pair = (
        sales.where(known("vendor_name"))
        .groupBy("vendor_name", "category_name")
        .agg(bottles().alias("bottles"), revenue().alias("revenue"))
    )
    vendor_total = F.sum("bottles").over(Window.partitionBy("vendor_name"))
    rank = F.row_number().over(
        Window.partitionBy("vendor_name").orderBy(
            F.col("bottles").desc_nulls_last(), F.col("category_name").asc_nulls_last()
        )
    )
    return (
        per_pair.withColumn("share", F.when(vendor_total > 0, F.col("bottles") / vendor_total).cast("double"))
        .withColumn("category_rank", rank.cast("int"))
        .where(F.col("category_rank") <= top)
    )


# DuckDB statements of what the reports return, over the raw ``liquor_invoices`` view.
def _mean2(col: str) -> str:
    """Mean of a 2-place decimal rounded half away from zero, in DuckDB."""
    return (
        f"CASE WHEN count({col}) > 0 THEN CAST(sign(sum({col})) * ((2 * abs(CAST(sum({col}) * 100 AS HUGEINT))"
        f" + count({col})) // (2 * count({col}))) / 100.0 AS DOUBLE) END"
    )


def _pct2(num: str, den: str) -> str:
    """100 * num / den rounded half away from zero to 2 places, for 2-place decimals, in DuckDB."""
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    return (
        f"CASE WHEN ({den}) <> 0 THEN CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * 10000 + abs({d}))"
        f" // (2 * abs({d}))) / 100.0 AS DOUBLE) END"
    )


_REV = "CAST(sum(sale_dollars) AS DOUBLE)"
_BOT = "CAST(sum(bottles_sold) AS BIGINT)"

TOP_COUNTIES_SQL = with_cleaned(f"""
SELECT county, {_REV} AS total_revenue, {_BOT} AS total_bottles, count(*) AS transaction_count,
       {_mean2('sale_dollars')} AS avg_sale
FROM cleaned WHERE county <> 'UNKNOWN' GROUP BY county
ORDER BY total_revenue DESC NULLS LAST, county ASC NULLS LAST LIMIT 10
""")

COUNTY_REVENUE_ALL_SQL = with_cleaned(f"""
SELECT *, CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, county ASC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (SELECT county, {_REV} AS total_revenue, {_BOT} AS total_bottles, count(*) AS transaction_count,
             {_mean2('sale_dollars')} AS avg_sale
      FROM cleaned WHERE county <> 'UNKNOWN' GROUP BY county)
""")

TOP_VENDORS_SQL = with_cleaned(f"""
SELECT vendor_name, {_REV} AS vendor_revenue, {_BOT} AS total_bottles,
       count(DISTINCT store_number) AS stores_supplied, {_mean2('sale_dollars')} AS avg_sale_per_txn
FROM cleaned WHERE vendor_name <> 'UNKNOWN' GROUP BY vendor_name
ORDER BY vendor_revenue DESC NULLS LAST, vendor_name ASC NULLS LAST LIMIT 10
""")

_CATEGORY_MEASURES = f"""
SELECT category_name, {_BOT} AS total_bottles, {_REV} AS total_revenue,
       {_mean2('unit_profit')} AS avg_profit_per_bottle, {_mean2('markup_pct')} AS avg_markup_pct
FROM cleaned WHERE category_name <> 'UNKNOWN' GROUP BY category_name
"""

TOP_CATEGORIES_SQL = with_cleaned(
    _CATEGORY_MEASURES + "ORDER BY total_bottles DESC NULLS LAST, category_name ASC NULLS LAST LIMIT 10"
)

TOP_CATEGORIES_BY_REVENUE_SQL = with_cleaned(
    _CATEGORY_MEASURES + "ORDER BY total_revenue DESC NULLS LAST, category_name ASC NULLS LAST LIMIT 10"
)

TOP_STORES_SQL = with_cleaned(f"""
SELECT store_name, city, county, {_REV} AS total_revenue, {_BOT} AS total_bottles, count(*) AS transaction_count
FROM cleaned WHERE store_name IS NOT NULL GROUP BY store_name, city, county
ORDER BY total_revenue DESC NULLS LAST, store_name ASC NULLS LAST, city ASC NULLS LAST, county ASC NULLS LAST
LIMIT 10
""")

QUARTERLY_TREND_SQL = with_cleaned(f"""
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(quarter(sale_date) AS INTEGER) AS quarter,
       {_REV} AS quarterly_revenue, {_BOT} AS quarterly_bottles, count(*) AS transaction_count
FROM cleaned WHERE sale_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
""")

MONTHLY_TREND_SQL = with_cleaned(f"""
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       {_REV} AS monthly_revenue, {_BOT} AS monthly_bottles, count(*) AS transaction_count
FROM cleaned WHERE sale_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
""")

SEASONAL_TREND_SQL = with_cleaned(f"""
SELECT CASE WHEN month(sale_date) IN (12, 1, 2) THEN 'Winter' WHEN month(sale_date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(sale_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
       {_REV} AS revenue, {_BOT} AS bottles, count(*) AS transaction_count
FROM cleaned WHERE sale_date IS NOT NULL GROUP BY 1
""")

_SKU_MEASURES = f"""
SELECT item_description, category_name, {_BOT} AS total_bottles, {_REV} AS total_revenue,
       {_mean2('unit_profit')} AS avg_profit
FROM cleaned WHERE item_description IS NOT NULL GROUP BY item_description, category_name
"""

TOP_SKUS_SQL = with_cleaned(
    _SKU_MEASURES
    + "ORDER BY total_bottles DESC NULLS LAST, item_description ASC NULLS LAST, category_name ASC NULLS LAST LIMIT 10"
)

TOP_SKUS_BY_REVENUE_SQL = with_cleaned(
    _SKU_MEASURES
    + "ORDER BY total_revenue DESC NULLS LAST, item_description ASC NULLS LAST, category_name ASC NULLS LAST LIMIT 10"
)

MARKET_SUMMARY_SQL = with_cleaned(f"""
SELECT count(*) AS total_transactions, {_REV} AS total_revenue, {_BOT} AS total_bottles_sold,
       CAST(round(sum(volume_sold_liters), 2) AS DOUBLE) AS total_volume_liters,
       {_mean2('unit_profit')} AS avg_profit_per_bottle, {_mean2('markup_pct')} AS avg_markup_pct,
       count(DISTINCT store_number) AS unique_stores, count(DISTINCT vendor_name) AS unique_vendors,
       count(DISTINCT category_name) AS unique_categories, count(DISTINCT county) AS unique_counties
FROM cleaned
""")

TOP_CITIES_SQL = with_cleaned(f"""
SELECT city, county, {_REV} AS city_revenue, {_BOT} AS city_bottles, count(DISTINCT store_number) AS store_count
FROM cleaned WHERE city <> 'UNKNOWN' GROUP BY city, county
ORDER BY city_revenue DESC NULLS LAST, city ASC NULLS LAST, county ASC NULLS LAST LIMIT 10
""")

STORE_MONTHLY_REVENUE_SQL = with_cleaned(f"""
SELECT store_number, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       {_REV} AS revenue, {_BOT} AS bottles, count(*) AS lines
FROM cleaned WHERE sale_date IS NOT NULL GROUP BY 1, 2, 3
""")

STORE_RANK_IN_COUNTY_SQL = with_cleaned(f"""
SELECT county, store_number, total_revenue, total_bottles, transaction_count, county_rank FROM (
  SELECT county, store_number, {_REV} AS total_revenue, {_BOT} AS total_bottles, count(*) AS transaction_count,
         CAST(row_number() OVER (PARTITION BY county ORDER BY sum(sale_dollars) DESC NULLS LAST, store_number)
              AS INTEGER) AS county_rank
  FROM cleaned WHERE county <> 'UNKNOWN' GROUP BY county, store_number)
WHERE county_rank <= 10
""")

COUNTY_YOY_GROWTH_SQL = with_cleaned(f"""
SELECT c.county, c.year, CAST(c.rev AS DOUBLE) AS revenue, CAST(p.rev AS DOUBLE) AS prior_revenue,
       CASE WHEN p.rev > 0 THEN {_pct2('c.rev - p.rev', 'p.rev')} END AS growth_pct
FROM (SELECT county, CAST(year(sale_date) AS INTEGER) AS year, sum(sale_dollars) AS rev
      FROM cleaned WHERE sale_date IS NOT NULL AND county <> 'UNKNOWN' GROUP BY 1, 2) c
LEFT JOIN (SELECT county, CAST(year(sale_date) AS INTEGER) AS year, sum(sale_dollars) AS rev
           FROM cleaned WHERE sale_date IS NOT NULL AND county <> 'UNKNOWN' GROUP BY 1, 2) p
  ON p.county = c.county AND p.year = c.year - 1
""")

VENDOR_MARKET_SHARE_SQL = with_cleaned(f"""
SELECT v.year, v.vendor_name, CAST(v.rev AS DOUBLE) AS revenue, {_pct2('v.rev', 't.total')} AS share_pct
FROM (SELECT CAST(year(sale_date) AS INTEGER) AS year, vendor_name, sum(sale_dollars) AS rev
      FROM cleaned WHERE sale_date IS NOT NULL GROUP BY 1, 2) v
JOIN (SELECT CAST(year(sale_date) AS INTEGER) AS year, sum(sale_dollars) AS total
      FROM cleaned WHERE sale_date IS NOT NULL GROUP BY 1) t ON t.year = v.year
WHERE v.vendor_name <> 'UNKNOWN'
""")

COUNTY_CITY_ROLLUP_SQL = with_cleaned(f"""
SELECT CASE grouping(county, city) WHEN 0 THEN 'city' WHEN 1 THEN 'county' ELSE 'all' END AS level,
       county, city, {_REV} AS revenue, {_BOT} AS bottles, count(*) AS lines
FROM cleaned GROUP BY ROLLUP (county, city)
""")

ITEM_MARGINS_SQL = with_cleaned("""
SELECT item_number, state_bottle_cost, state_bottle_retail, unit_profit, markup_pct, count(*) AS lines
FROM cleaned GROUP BY ALL
""")

ITEM_PRICE_CHANGES_SQL = with_cleaned("""
SELECT item_number, sale_date, old_retail, new_retail FROM (
  SELECT item_number, sale_date, price AS new_retail,
         lag(price) OVER (PARTITION BY item_number ORDER BY sale_date) AS old_retail
  FROM (SELECT item_number, sale_date, max(state_bottle_retail) AS price FROM cleaned
        WHERE sale_date IS NOT NULL AND state_bottle_retail IS NOT NULL GROUP BY 1, 2))
WHERE old_retail IS NOT NULL AND old_retail <> new_retail
""")

COUNTY_REVENUE_PER_CAPITA_SQL = with_cleaned("""
SELECT s.county_number, c.county AS county_name, c.population, CAST(s.rev AS DOUBLE) AS revenue, s.bottles,
       round(CASE WHEN c.population > 0 THEN CAST(s.rev AS DOUBLE) / c.population END, 2) AS revenue_per_resident,
       round(CASE WHEN c.population > 0 THEN CAST(s.litres AS DOUBLE) / c.population END, 3) AS litres_per_resident
FROM (SELECT county_number, sum(sale_dollars) AS rev, CAST(sum(bottles_sold) AS BIGINT) AS bottles,
             sum(volume_sold_liters) AS litres
      FROM cleaned WHERE county_number IS NOT NULL GROUP BY 1) s
JOIN county_codes c ON c.county_number = s.county_number
""")

STORE_CHURN_SQL = with_cleaned(f"""
, y AS (SELECT store_number, CAST(year(sale_date) AS INTEGER) AS year, sum(sale_dollars) AS rev
           FROM cleaned WHERE sale_date IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, CASE WHEN lag(year) OVER (PARTITION BY store_number ORDER BY year) = year - 1
                     THEN lag(rev) OVER (PARTITION BY store_number ORDER BY year) END AS prior,
             lead(year) OVER (PARTITION BY store_number ORDER BY year) AS nxt FROM y),
last AS (SELECT max(CAST(year(sale_date) AS INTEGER)) AS ly FROM cleaned WHERE sale_date IS NOT NULL)
SELECT store_number, year, CAST(rev AS DOUBLE) AS revenue, CAST(prior AS DOUBLE) AS prior_revenue,
       {_pct2('rev - prior', 'prior')} AS change_pct, 'dropped' AS status
FROM w WHERE prior > 0 AND {_pct2('rev - prior', 'prior')} <= -50
UNION ALL
SELECT store_number, year + 1, 0.0, CAST(rev AS DOUBLE), -100.0, 'stopped'
FROM w, last WHERE (nxt IS NULL OR nxt > year + 1) AND year < ly
""")

VENDOR_CATEGORY_MIX_SQL = with_cleaned(f"""
SELECT vendor_name, category_name, bottles, revenue, share, category_rank FROM (
  SELECT *, CASE WHEN sum(bottles) OVER (PARTITION BY vendor_name) > 0
                 THEN bottles / sum(bottles) OVER (PARTITION BY vendor_name) END AS share,
         CAST(row_number() OVER (PARTITION BY vendor_name ORDER BY bottles DESC NULLS LAST,
                                 category_name ASC NULLS LAST) AS INTEGER) AS category_rank
  FROM (SELECT vendor_name, category_name, {_BOT} AS bottles, {_REV} AS revenue
        FROM cleaned WHERE vendor_name <> 'UNKNOWN' GROUP BY 1, 2))
WHERE category_rank <= 3
""")
