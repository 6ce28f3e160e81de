"""Store features, rule-based store tiers and store identity checks.

A store is tiered by its mean sale and line count: premium when both are high,
average when either is moderately high, small otherwise. Stores are keyed by the
number *and* the name printed on invoices, and located by every (city, county)
the invoices show, so a renamed or moved store appears several times; the
``*_distinct`` and ``directory_*`` variants avoid that fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.rounding import exact_mean, money
from salescope.operators.cleaning import with_cleaned

PREMIUM = "Premium Cluster"
AVERAGE = "Average Cluster"
SMALL = "Suburb/Small Cluster"

DEFAULT_PREMIUM = (200, 5000)
DEFAULT_AVERAGE = (100, 1000)


def store_features(sales: DataFrame, keys: tuple[str, ...] = ("store_number", "store_name")) -> DataFrame:
    """Per store key: unrounded mean sale ``avg_spend`` and line count ``transaction_count``."""
    return sales.groupBy(*keys).agg(
        exact_mean("sale_dollars").alias("avg_spend"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def store_locations(sales: DataFrame) -> DataFrame:
    """Distinct (store_number, city, county) seen on the lines."""
    return sales.select("store_number", "city", "county").distinct()


def tier_of(
    avg_spend: Column,
    count: Column,
    premium: tuple[float, int] = DEFAULT_PREMIUM,
    average: tuple[float, int] = DEFAULT_AVERAGE,
) -> Column:
    """First matching tier; comparisons are strict and a NULL mean fails them."""
    return (
        F.when((avg_spend > premium[0]) & (count > premium[1]), F.lit(PREMIUM))
        .when((avg_spend > average[0]) | (count > average[1]), F.lit(AVERAGE))
        .otherwise(F.lit(SMALL))
    )


def assign_tiers(
    features: DataFrame,
    premium: tuple[float, int] = DEFAULT_PREMIUM,
    average: tuple[float, int] = DEFAULT_AVERAGE,
) -> DataFrame:
    """Add ``store_category`` to store feature rows."""
    return features.withColumn(
        "store_category",
        tier_of(F.col("avg_spend"), F.col("transaction_count"), premium, average),
    )


def store_tiers(
    sales: DataFrame,
    premium: tuple[float, int] = DEFAULT_PREMIUM,
    average: tuple[float, int] = DEFAULT_AVERAGE,
) -> DataFrame:
    """One tier row per (store_number, store_name)."""
    return assign_tiers(store_features(sales), premium, average)


def located_store_tiers(
    sales: DataFrame,
    premium: tuple[float, int] = DEFAULT_PREMIUM,
    average: tuple[float, int] = DEFAULT_AVERAGE,
) -> DataFrame:
    """Pair each store's tier row with each of its locations (m x n rows a store number).

    The lines are read once and reduced to one row for each name and location; a store's
    locations and the totals of its names both come from these few rows.
    """
    per_place = (
        sales.filter(F.col("store_number").isNotNull())
        .groupBy("store_number", "store_name", "city", "county")
        .agg(F.sum("sale_dollars").alias("revenue"), F.count("sale_dollars").alias("priced"), F.count("*").alias("lines"))
    )
    places = F.collect_set(F.struct("city", "county")).over(Window.partitionBy("store_number"))
    features = (
        per_place.withColumn("places", places)
        .groupBy("store_number", "store_name")
        .agg(
            F.try_divide(F.sum("revenue").cast("double"), F.sum("priced")).alias("avg_spend"),
            F.sum("lines").alias("transaction_count"),
            F.first("places").alias("places"),
        )
    )
    return assign_tiers(features, premium, average).select(
        "store_number", "store_name", "avg_spend", "transaction_count", "store_category", F.inline("places")
    )


def tier_summary(rows: DataFrame) -> DataFrame:
    """Per tier: rows, mean of the store means (NULLs skipped) and summed line counts."""
    return rows.groupBy("store_category").agg(
        F.count(F.lit(1)).alias("store_count"),
        F.avg("avg_spend").alias("cluster_avg_sale"),
        F.sum("transaction_count").cast("bigint").alias("total_cluster_volume"),
    )


def directory_store_tiers(
    sales: DataFrame,
    directory: DataFrame,
    premium: tuple[float, int] = DEFAULT_PREMIUM,
    average: tuple[float, int] = DEFAULT_AVERAGE,
) -> DataFrame:
    """Tier each registered store by its number alone, named and located by the register.

    Lines are reduced to one row per store number before the join, so the hot store
    costs one row in the join and unregistered numbers drop out there.
    """
    per_store = assign_tiers(store_features(sales, ("store_number",)), premium, average)
    register = directory.select("store_number", "store_name", "city", "county")
    return per_store.join(register, "store_number", "inner").select(
        "store_number",
        "store_name",
        "city",
        "county",
        "avg_spend",
        "transaction_count",
        "store_category",
    )


def store_identity_conflicts(sales: DataFrame) -> DataFrame:
    """Store numbers printed with more than one name, county or map point.

    Lines are first reduced to their distinct (store, name, county, point) tuples, a
    few per store, so the three distinct counts expand those tuples, not the lines.
    """
    point = F.when(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull(),
        F.struct("longitude", "latitude"),
    )
    identities = sales.select("store_number", "store_name", "county", point.alias("_point")).distinct()
    point = F.col("_point")
    counts = identities.groupBy("store_number").agg(
        F.count_distinct("store_name").alias("names"),
        F.count_distinct("county").alias("counties"),
        F.count_distinct(point).alias("points"),
    )
    return counts.where((F.col("names") > 1) | (F.col("counties") > 1) | (F.col("points") > 1))


def unlisted_store_sales(sales: DataFrame, directory: DataFrame) -> DataFrame:
    """Lines, revenue and first/last sale day of store numbers missing from the register.

    Aggregating per store first shrinks the lines to one row per store before the
    anti-join against the register.
    """
    per_store = sales.groupBy("store_number").agg(
        F.count(F.lit(1)).alias("lines"),
        money(F.sum("sale_dollars")).alias("revenue"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    return per_store.join(directory.select("store_number"), "store_number", "left_anti")



# DuckDB statements of what the tier jobs return, over the raw table views.
_AVG_SPEND = "CASE WHEN count(sale_dollars) > 0 THEN CAST(sum(sale_dollars) AS DOUBLE) / count(sale_dollars) END"
_TIER = (
    "CASE WHEN avg_spend > 200 AND transaction_count > 5000 THEN 'Premium Cluster' "
    "WHEN avg_spend > 100 OR transaction_count > 1000 THEN 'Average Cluster' ELSE 'Suburb/Small Cluster' END"
)

STORE_FEATURES_SQL = with_cleaned(f"""
SELECT store_number, store_name, {_AVG_SPEND} AS avg_spend, count(*) AS transaction_count
FROM cleaned GROUP BY store_number, store_name
""")

STORE_LOCATIONS_SQL = with_cleaned("SELECT DISTINCT store_number, city, county FROM cleaned")

STORE_TIERS_SQL = with_cleaned(f"""
SELECT *, {_TIER} AS store_category FROM (
  SELECT store_number, store_name, {_AVG_SPEND} AS avg_spend, count(*) AS transaction_count
  FROM cleaned GROUP BY store_number, store_name)
""")

LOCATED_STORE_TIERS_SQL = with_cleaned(f"""
SELECT t.store_number, t.store_name, t.avg_spend, t.transaction_count, t.store_category, l.city, l.county
FROM (SELECT *, {_TIER} AS store_category FROM (
        SELECT store_number, store_name, {_AVG_SPEND} AS avg_spend, count(*) AS transaction_count
        FROM cleaned GROUP BY store_number, store_name)) t
JOIN (SELECT DISTINCT store_number, city, county FROM cleaned) l ON l.store_number = t.store_number
""")

TIER_SUMMARY_SQL = with_cleaned(f"""
SELECT store_category, count(*) AS store_count, avg(avg_spend) AS cluster_avg_sale,
       CAST(sum(transaction_count) AS BIGINT) AS total_cluster_volume
FROM (SELECT t.*, l.city FROM (SELECT *, {_TIER} AS store_category FROM (
        SELECT store_number, store_name, {_AVG_SPEND} AS avg_spend, count(*) AS transaction_count
        FROM cleaned GROUP BY store_number, store_name)) t
      JOIN (SELECT DISTINCT store_number, city, county FROM cleaned) l ON l.store_number = t.store_number)
GROUP BY store_category
""")

TIER_SUMMARY_DISTINCT_SQL = with_cleaned(f"""
SELECT store_category, count(*) AS store_count, avg(avg_spend) AS cluster_avg_sale,
       CAST(sum(transaction_count) AS BIGINT) AS total_cluster_volume
FROM (SELECT *, {_TIER} AS store_category FROM (
        SELECT store_number, store_name, {_AVG_SPEND} AS avg_spend, count(*) AS transaction_count
        FROM cleaned GROUP BY store_number, store_name))
GROUP BY store_category
""")

DIRECTORY_STORE_TIERS_SQL = with_cleaned(f"""
SELECT s.store_number, d.store_name, d.city, d.county, s.avg_spend, s.transaction_count, s.store_category
FROM (SELECT *, {_TIER} AS store_category FROM (
        SELECT store_number, {_AVG_SPEND} AS avg_spend, count(*) AS transaction_count
        FROM cleaned GROUP BY store_number)) s
JOIN store_directory d ON d.store_number = s.store_number
""")

STORE_IDENTITY_CONFLICTS_SQL = with_cleaned("""
SELECT * FROM (
  SELECT store_number, count(DISTINCT store_name) AS names, count(DISTINCT county) AS counties,
         count(DISTINCT CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
                             THEN struct_pack(longitude, latitude) END) AS points
  FROM cleaned GROUP BY store_number)
WHERE names > 1 OR counties > 1 OR points > 1
""")

UNLISTED_STORE_SALES_SQL = with_cleaned("""
SELECT store_number, count(*) AS lines, CAST(sum(sale_dollars) AS DOUBLE) AS revenue,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM cleaned WHERE store_number NOT IN (SELECT store_number FROM store_directory)
GROUP BY store_number
""")
