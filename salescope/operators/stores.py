"""Stores over time and against their neighbours: history, trade areas, gaps in the assortment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.parsing import point_latitude, point_longitude
from salescope.functions.rounding import half_away_ratio
from salescope.operators.cleaning import with_cleaned
from salescope.operators.quality import with_latest

EARTH_RADIUS_KM = 6371.0


def store_days(sales: DataFrame) -> DataFrame:
    """Name and location of each store on each of its sale days, and the period it falls in.

    ``sales`` holds each invoice line once. A day takes the text on most of its lines, of
    equally frequent ones the smallest. A day without any takes the latest earlier one, or
    else the earliest later one. ``valid_from`` is the first of the consecutive sale days
    with the same name and location.
    """
    texts = ["store_name", "store_location"]
    days = (
        sales.where(F.col("sale_date").isNotNull())
        .groupBy("store_number", "sale_date")
        .agg(F.mode(F.trim("store_name"), True).alias("store_name"), F.mode("store_location", True).alias("store_location"))
    )
    in_time = Window.partitionBy("store_number").orderBy("sale_date")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    to_come = in_time.rowsBetween(0, Window.unboundedFollowing)
    filled = days.select(
        "store_number", "sale_date",
        *[F.coalesce(F.last(t, True).over(so_far), F.first(t, True).over(to_come)).alias(t) for t in texts],
    )
    same = F.lit(True)
    for text in texts:
        same = same & F.col(text).eqNullSafe(F.lag(text).over(in_time))
    starts = F.when(~same | F.lag("sale_date").over(in_time).isNull(), F.col("sale_date"))
    return filled.withColumn("start", starts).select(
        "store_number", "sale_date", *texts, F.last("start", True).over(so_far).alias("valid_from")
    )


def store_history(days: DataFrame) -> DataFrame:
    """One row for each period of a store in ``store_days``.

    ``valid_to`` is the day before the store's next period, NULL for the last one.
    """
    periods = days.where("sale_date = valid_from")
    following = F.lead("valid_from").over(Window.partitionBy("store_number").orderBy("valid_from"))
    return periods.select(
        "store_number", "valid_from", F.date_sub(following, 1).alias("valid_to"), "store_name", "store_location"
    )


def great_circle_km(a: str, b: str) -> Column:
    """Distance between two points on a sphere, given as structs (latitude, longitude)."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    half_lon = F.radians(F.col(f"{b}.longitude") - F.col(f"{a}.longitude")) / 2
    chord = F.sin((lat_b - lat_a) / 2) ** 2 + F.cos(lat_a) * F.cos(lat_b) * F.sin(half_lon) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(chord), F.lit(1.0)))


def space_cell(axis: str, km: float) -> Column:
    """Number of the slice, ``km`` thick, that a point's x, y or z lies in.

    Two points on the sphere are never farther apart in space than along its surface, so
    points within ``km`` of each other lie in the same or in neighbouring slices of every
    axis, at any latitude and across the date line.
    """
    lat, lon = F.radians("point.latitude"), F.radians("point.longitude")
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}[axis]
    # Slices slightly thicker than needed keep rounding from parting points at exactly ``km``.
    return F.floor(place * EARTH_RADIUS_KM / (km * 1.000001))


def store_trade_areas(sales: DataFrame, directory: DataFrame, km: float = 20.0) -> DataFrame:
    """Competitors of each located store within ``km``, and its share of the revenue there.

    Stores meet only where their grid cells touch. Revenue is summed over all lines of
    ``sales``; stores without lines count 0. The area includes the store itself.
    """
    revenue = sales.groupBy("store_number").agg(F.sum("sale_dollars").alias("revenue"))
    point = F.struct(point_latitude("store_location").alias("latitude"), point_longitude("store_location").alias("longitude"))
    axes = ["x", "y", "z"]
    located = (
        directory.select("store_number", point.alias("point"))
        .where("point.latitude IS NOT NULL AND point.longitude IS NOT NULL")
        .join(revenue, "store_number", "left")
        .select(
            "store_number", "point", F.coalesce("revenue", F.lit(0)).alias("revenue"),
            *[space_cell(axis, km).alias(axis) for axis in axes],
        )
    )
    around = located
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    others = located.select(
        *axes, F.col("store_number").alias("other"), F.col("point").alias("other_point"), F.col("revenue").alias("other_revenue")
    )
    km_apart = great_circle_km("point", "other_point")
    nearest = F.min(F.when(F.col("other") != F.col("store_number"), F.struct("km", "other")))
    areas = (
        around.join(others, axes)
        .withColumn("km", km_apart)
        .where((F.col("km") <= km) | (F.col("other") == F.col("store_number")))
        .groupBy("store_number")
        .agg(
            F.count_if(F.col("other") != F.col("store_number")).alias("competitors"),
            nearest.alias("nearest"),
            F.max(F.when(F.col("other") == F.col("store_number"), F.col("revenue"))).alias("revenue"),
            F.sum("other_revenue").alias("area_revenue"),
        )
    )
    share = F.when(F.col("area_revenue") > 0, half_away_ratio(F.col("revenue"), F.col("area_revenue")))
    return areas.select(
        "store_number", "competitors",
        F.col("nearest.other").alias("nearest_store"), F.col("nearest.km").alias("nearest_km"),
        F.col("revenue").cast("double"), F.col("area_revenue").cast("double"), share.cast("double").alias("share_pct"),
    )


def assortment_gaps(sales: DataFrame, directory: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` items of each store's county that the store never bought.

    ``sales`` holds each invoice line once. Items are ranked once for each county, by the
    stores that buy them, then by bottles. A store's gaps are the first ranks it lacks,
    which lie between the ranks it has, so stores are never paired with all items.
    """
    bought = (
        sales.where("bottles_sold > 0")
        .groupBy("store_number", "item_number")
        .agg(F.sum("bottles_sold").alias("bottles"))
        .join(directory.select("store_number", "county_number"), "store_number")
    )
    order = Window.partitionBy("county_number").orderBy(F.desc("peer_stores"), F.desc("peer_bottles"), "item_number")
    ranked = (
        bought.groupBy("county_number", "item_number")
        .agg(F.count("*").alias("peer_stores"), F.sum("bottles").alias("peer_bottles"))
        .withColumn("rank", F.row_number().over(order))
    )
    has = bought.join(ranked.select("county_number", "item_number", "rank"), ["county_number", "item_number"])
    in_order = Window.partitionBy("store_number").orderBy("rank")
    # Before the n-th item that a store has, rank - n are missing; the last gap has no end.
    number = F.row_number().over(in_order)
    after = F.lead("rank").over(in_order)
    gaps = has.select(
        "store_number", "county_number", F.struct("rank", number.alias("number"), after.alias("after")).alias("item")
    )
    start = F.when(F.col("item.number") == 1, F.array(F.struct(F.lit(0).alias("rank"), F.lit(0).alias("number"), F.col("item.rank").alias("after"))))
    between = F.concat(F.coalesce(start, F.array().cast("array<struct<rank:int,number:int,after:int>>")), F.array("item"))
    missing_before = F.col("rank") - F.col("number")
    last = F.least(F.coalesce(F.col("after") - 1, F.lit(2**31 - 1)), F.col("rank") + top - missing_before)
    positions = (
        gaps.select("store_number", "county_number", F.inline(between))
        .where((missing_before < top) & (last > F.col("rank")))
        .select("store_number", "county_number", "rank", "number", F.explode(F.sequence(F.col("rank") + 1, last)).alias("gap"))
        .select("store_number", "county_number", F.col("gap").alias("rank"), (F.col("gap") - F.col("number")).alias("position"))
    )
    return positions.join(ranked, ["county_number", "rank"]).select(
        "store_number", "position", "item_number", "peer_stores", "peer_bottles"
    )


# DuckDB statements of what the jobs return.
STORE_HISTORY_SQL = with_latest("""
, dated AS (SELECT store_number, sale_date, trim(store_name, ' ') AS name, store_location AS place FROM cleaned
            WHERE sale_date IS NOT NULL),
days AS (SELECT DISTINCT store_number, sale_date FROM dated),
names AS (SELECT store_number, sale_date, name FROM dated WHERE name IS NOT NULL GROUP BY 1, 2, 3
          QUALIFY row_number() OVER (PARTITION BY store_number, sale_date ORDER BY count(*) DESC, name) = 1),
places AS (SELECT store_number, sale_date, place FROM dated WHERE place IS NOT NULL GROUP BY 1, 2, 3
           QUALIFY row_number() OVER (PARTITION BY store_number, sale_date ORDER BY count(*) DESC, place) = 1),
filled AS (
  SELECT d.store_number, d.sale_date,
    coalesce((SELECT max_by(name, sale_date) FROM names n WHERE n.store_number = d.store_number AND n.sale_date <= d.sale_date),
             (SELECT min_by(name, sale_date) FROM names n WHERE n.store_number = d.store_number)) AS name,
    coalesce((SELECT max_by(place, sale_date) FROM places p WHERE p.store_number = d.store_number AND p.sale_date <= d.sale_date),
             (SELECT min_by(place, sale_date) FROM places p WHERE p.store_number = d.store_number)) AS place
  FROM days d),
starts AS (
  SELECT * FROM filled
  WINDOW w AS (PARTITION BY store_number ORDER BY sale_date)
  QUALIFY lag(sale_date) OVER w IS NULL OR name IS DISTINCT FROM lag(name) OVER w OR place IS DISTINCT FROM lag(place) OVER w)
SELECT store_number, sale_date AS valid_from,
       (lead(sale_date) OVER (PARTITION BY store_number ORDER BY sale_date) - 1)::DATE AS valid_to,
       name AS store_name, place AS store_location
FROM starts
""")

STORE_TRADE_AREAS_SQL = with_cleaned(r"""
, stores AS (
  SELECT store_number, radians(lat) AS lat, radians(lon) AS lon, coalesce(revenue, 0) AS revenue
  FROM (SELECT store_number,
               TRY_CAST(nullif(regexp_extract(store_location, 'POINT \((-?\d+\.\d+)', 1), '') AS DOUBLE) AS lon,
               TRY_CAST(nullif(regexp_extract(store_location, 'POINT \(-?\d+\.\d+ (-?\d+\.\d+)', 1), '') AS DOUBLE) AS lat
        FROM store_directory)
  LEFT JOIN (SELECT store_number, sum(sale_dollars) AS revenue FROM cleaned GROUP BY 1) USING (store_number)
  WHERE lat IS NOT NULL AND lon IS NOT NULL),
pairs AS (
  SELECT a.store_number, a.revenue, b.store_number AS other, b.revenue AS other_revenue,
         2 * 6371 * asin(sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)) AS km
  FROM stores a CROSS JOIN stores b),
areas AS (
  SELECT store_number, count(*) FILTER (other <> store_number) AS competitors,
         min({'km': km, 'other': other}) FILTER (other <> store_number) AS nearest,
         any_value(revenue) AS revenue, sum(other_revenue) AS area_revenue
  FROM pairs WHERE km <= 20 OR other = store_number GROUP BY 1)
SELECT store_number, competitors, nearest.other AS nearest_store, nearest.km AS nearest_km, revenue::DOUBLE AS revenue,
       area_revenue::DOUBLE AS area_revenue,
       CASE WHEN area_revenue > 0 THEN round(100 * revenue::DOUBLE / area_revenue::DOUBLE, 2) END AS share_pct
FROM areas
""")

ASSORTMENT_GAPS_SQL = with_latest("""
, bought AS (
  SELECT store_number, county_number, item_number, sum(bottles_sold) AS n
  FROM (SELECT store_number, item_number, bottles_sold FROM cleaned WHERE bottles_sold > 0)
  JOIN (SELECT store_number, county_number FROM store_directory) USING (store_number) GROUP BY 1, 2, 3)
SELECT store_number, position::INTEGER AS position, item_number, peer_stores, peer_bottles::BIGINT AS peer_bottles
FROM (
  SELECT s.store_number, b.item_number, count(*) AS peer_stores, sum(n) AS peer_bottles,
         row_number() OVER (PARTITION BY s.store_number ORDER BY count(*) DESC, sum(n) DESC, b.item_number) AS position
  FROM (SELECT DISTINCT store_number, county_number FROM bought) s
  JOIN bought b ON b.county_number = s.county_number AND b.store_number <> s.store_number
  WHERE NOT EXISTS (SELECT 1 FROM bought own WHERE own.store_number = s.store_number AND own.item_number = b.item_number)
  GROUP BY 1, 2)
WHERE position <= 10
""")
