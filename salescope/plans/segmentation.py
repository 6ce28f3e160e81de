"""Clustering jobs: sale-line segments, store segments, personas and scoring.

Sale lines are clustered on (latitude, longitude, sale amount), standardised over
the lines being clustered. Stores are clustered on buying features. Jobs that
store assignments also store a one-row metrics table (silhouette and
within-cluster sum of squares in the scaled space) beside them.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.operators import clustering as cl
from salescope.operators.cleaning import with_cleaned
from salescope.operators.quality import keyed_sample
from salescope.plans.jobs import cleaned_lines
from salescope.session import remove_made, run_dir
from salescope.sources.sinks import write_parquet
from salescope.sources.tables import read_table

log = logging.getLogger(__name__)

SCALED_SALE_FEATURES = ("z_latitude", "z_longitude", "z_sale")

# Fixed centres (latitude, longitude, sale_dollars) used to score stored points.
GIVEN_CENTRES = (
    (41.6, -93.6, 150.0),
    (42.5, -92.3, 90.0),
    (41.0, -95.8, 110.0),
    (42.9, -91.2, 2400.0),
    (41.6, -93.6, 6000.0),
)

# Buyer personas named for store segments, matched to segments in this order.
PERSONAS = (
    "High-volume bulk buyers",
    "Diverse category explorers",
    "Seasonal/occasional buyers",
    "Premium spirit purchasers",
    "Budget-conscious buyers",
)


def complete_sale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete cleaned lines (location and sale present) with features as doubles."""
    return cl.complete_lines(
        cleaned_lines(spark, tables_dir).select(
            "invoice_line", "ingested_at", "latitude", "longitude", "sale_dollars"
        )
    )


def scaled_sale_features(points: DataFrame) -> DataFrame:
    return cl.standardize(points, cl.SALE_FEATURES, SCALED_SALE_FEATURES)


def _metrics_frame(spark: SparkSession, silhouette: float, wcss: float, points: int) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("silhouette", T.DoubleType()),
            T.StructField("wcss", T.DoubleType()),
            T.StructField("points", T.LongType()),
        ]
    )
    return spark.createDataFrame([(float(silhouette), float(wcss), int(points))], schema)


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` in shared storage and read it back (a lineage cut)."""
    write_parquet(df, path)
    return spark.read.parquet(path)


def cluster_and_store(
    spark: SparkSession,
    points: DataFrame,
    out_dir: str,
    keep: Sequence[str],
    k: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Standardise, fit k-means, write assignments and metrics under ``out_dir``.

    The unscaled points are written once and read back: the feed is read and
    cleaned in that single pass, and the moments, fitting, assignment and scoring
    passes all read a few columns from a short lineage.
    """
    staged = scaled_sale_features(stage(spark, points, f"{out_dir}/_points"))
    centres = cl.fit_lines(staged, SCALED_SALE_FEATURES, [k], seed)[0][0].tolist()
    assigned = cl.assign_to_centres(staged, SCALED_SALE_FEATURES, centres, distance=None)
    assignments_path = f"{out_dir}/assignments"
    write_parquet(assigned.select(*keep, "prediction"), assignments_path)
    sil = cl.silhouette(assigned, SCALED_SALE_FEATURES, "prediction").first()
    cost = cl.wcss(staged, SCALED_SALE_FEATURES, centres).first()
    log.info("k-means k=%d: silhouette %.6f, wcss %.6f", k, sil["silhouette"], cost["wcss"])
    write_parquet(_metrics_frame(spark, sil["silhouette"], cost["wcss"], cost["points"]), f"{out_dir}/metrics")
    remove_made(spark, f"{out_dir}/_points")
    return spark.read.parquet(assignments_path)


def sales_segmentation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cluster a keyed 10% sample of complete lines into five segments and store them."""
    out_dir = out_dir or run_dir(spark, "sales_segmentation")
    sample = keyed_sample(complete_sale_features(spark, tables_dir), fraction=0.1, seed=42)
    return cluster_and_store(
        spark, sample, out_dir, keep=("invoice_line", "latitude", "longitude", "sale_dollars")
    )


def full_sales_segmentation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cluster every complete line into five segments and store the labels."""
    out_dir = out_dir or run_dir(spark, "full_sales_segmentation")
    return cluster_and_store(
        spark, complete_sale_features(spark, tables_dir), out_dir, keep=("invoice_line", "ingested_at")
    )


def label_all_sales(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit scaling and clusters on the ten percent sample, store them, and label every complete line.

    ``out_dir`` then holds the fitted ``model``, which ``PipelineModel.load`` reads for later
    deliveries, and the ``labels``. The labels come from the stored model, read back.
    """
    out_dir = out_dir or run_dir(spark, "label_all_sales")
    columns = ["invoice_line", "ingested_at", "store_number", *cl.SALE_FEATURES]
    lines = cl.complete_lines(cleaned_lines(spark, tables_dir).select(*columns))
    sample = stage(spark, keyed_sample(lines, fraction=0.1, seed=42).select(*cl.SALE_FEATURES), f"{out_dir}/_sample")
    cl.fit_segments(sample, cl.SALE_FEATURES, k=5, seed=42).write().overwrite().save(f"{out_dir}/model")
    remove_made(spark, f"{out_dir}/_sample")
    labelled = PipelineModel.load(f"{out_dir}/model").transform(lines)
    write_parquet(labelled.select("invoice_line", "ingested_at", "store_number", "prediction"), f"{out_dir}/labels")
    return spark.read.parquet(f"{out_dir}/labels")


def feature_scaler_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.scaler_stats(complete_sale_features(spark, tables_dir), cl.SALE_FEATURES)


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaled_sale_features(complete_sale_features(spark, tables_dir)).select(
        "invoice_line", "ingested_at", *SCALED_SALE_FEATURES
    )


def staged_scaled_points(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Complete sale features written once to shared storage, read back and scaled.

    The feed is cleaned in one pass; moments, fitting and assignment then read three
    doubles per line from a short lineage.
    """
    path = run_dir(spark, job) + "/points"
    points = stage(spark, complete_sale_features(spark, tables_dir).select(*cl.SALE_FEATURES), path)
    return scaled_sale_features(points).select(*SCALED_SALE_FEATURES)


def kmeans_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five k-means centres in the scaled space with the number of points nearest each."""
    points = staged_scaled_points(spark, tables_dir, "kmeans_centres")
    centres = cl.fit_lines(points, SCALED_SALE_FEATURES, [5], seed=42)[0][0].tolist()
    sizes = (
        cl.assign_to_centres(points, SCALED_SALE_FEATURES, centres, label="cluster", distance=None)
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("size"))
    )
    schema = T.StructType(
        [
            T.StructField("cluster", T.IntegerType()),
            T.StructField("c_latitude", T.DoubleType()),
            T.StructField("c_longitude", T.DoubleType()),
            T.StructField("c_sale", T.DoubleType()),
        ]
    )
    table = spark.createDataFrame([(i, *c) for i, c in enumerate(centres)], schema)
    return table.join(sizes, "cluster", "left").select(
        "cluster", "c_latitude", "c_longitude", "c_sale", F.coalesce("size", F.lit(0)).alias("size")
    )


def kmeans_elbow(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = staged_scaled_points(spark, tables_dir, "kmeans_elbow")
    return cl.elbow(spark, points, SCALED_SALE_FEATURES, range(2, 11), seed=42)


# Stored cluster results ---------------------------------------------------------------

def stored_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cluster_results")


def cluster_rescore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the stored labels on the unscaled features."""
    return cl.silhouette(stored_points(spark, tables_dir), cl.SALE_FEATURES, "cluster")


def sales_silhouette_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the stored labels on standardised features."""
    points = scaled_sale_features(stored_points(spark, tables_dir))
    return cl.silhouette(points, SCALED_SALE_FEATURES, "cluster")


def assign_given_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = stored_points(spark, tables_dir)
    return cl.assign_to_centres(points, cl.SALE_FEATURES, GIVEN_CENTRES).select(
        "point_id", "prediction", "distance"
    )


def cluster_wcss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.wcss(stored_points(spark, tables_dir), cl.SALE_FEATURES, GIVEN_CENTRES)


def segment_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.segment_profiles(stored_points(spark, tables_dir), "cluster", cl.SALE_FEATURES).select(
        F.col("cluster").cast("int").alias("cluster"),
        "points",
        "share",
        "mean_latitude",
        "mean_longitude",
        "mean_sale_dollars",
    )


# Store segments ------------------------------------------------------------------

def store_segment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.store_segment_features(cleaned_lines(spark, tables_dir))


def staged_store_features(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Store features (with revenue) computed once and staged in shared storage.

    Standardising, fitting and assigning then read one small row per store instead
    of aggregating the feed again for each pass.
    """
    features = cl.store_segment_features(cleaned_lines(spark, tables_dir), with_revenue=True)
    return stage(spark, features, run_dir(spark, job) + "/stores")


def segment_stores(points: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Standardise store features, fit k-means and label each store with ``segment``."""
    z_cols = [f"z_{c}" for c in cl.STORE_FEATURES]
    scaled_points = cl.standardize(points, cl.STORE_FEATURES, z_cols)
    model = cl.fit_kmeans(scaled_points, z_cols, k=k, seed=seed, restarts=cl.STORE_RESTARTS)
    return cl.assign_to_centres(scaled_points, z_cols, cl.model_centres(model), label="segment", distance=None)


def store_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = cl.complete_lines(staged_store_features(spark, tables_dir, "store_segments"), cl.STORE_FEATURES)
    return segment_stores(points).select("store_number", "segment")


def match_personas(profiles: list[dict]) -> dict[int, str]:
    """Give each segment a distinct persona, choosing the best-fitting segment per persona in turn.

    Profiles hold segment means of standardised features and of the bottle price.
    Bulk buyers have the most bottles; explorers the widest category mix; occasional
    buyers the fewest active days; premium buyers the highest bottle price; budget
    buyers take the remaining segment.
    """
    scores = {
        PERSONAS[0]: lambda p: p["z_total_bottles"],
        PERSONAS[1]: lambda p: p["z_distinct_categories"] - p["z_top_category_share"],
        PERSONAS[2]: lambda p: -p["z_active_days"],
        PERSONAS[3]: lambda p: p["bottle_price"] if p["bottle_price"] is not None else float("-inf"),
        PERSONAS[4]: lambda p: -(p["bottle_price"] if p["bottle_price"] is not None else float("inf")),
    }
    left = {p["segment"]: p for p in profiles}
    names: dict[int, str] = {}
    for persona in PERSONAS:
        if not left:
            break
        best = max(sorted(left), key=lambda s: scores[persona](left[s]))
        names[best] = persona
        del left[best]
    return names


def segment_persona_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store segment: its persona, store count and mean buying features.

    Stores are segmented as in :func:`store_segments`; each segment's mean features
    (one row per segment) pick its persona.
    """
    points = cl.complete_lines(
        staged_store_features(spark, tables_dir, "segment_persona_labels"), cl.STORE_FEATURES
    )
    price = F.when(F.col("total_bottles") != 0, F.col("revenue") / F.col("total_bottles")).cast("double")
    labelled = segment_stores(points).withColumn("bottle_price", price)
    z_cols = [f"z_{c}" for c in cl.STORE_FEATURES]
    profile = labelled.groupBy("segment").agg(
        F.count(F.lit(1)).alias("stores"),
        *[F.avg(c).alias(c) for c in (*cl.STORE_FEATURES, *z_cols, "bottle_price")],
    )
    rows = [r.asDict() for r in profile.collect()]
    names = match_personas(rows)
    mapping = F.create_map(*[x for s, n in sorted(names.items()) for x in (F.lit(s), F.lit(n))])
    return profile.select(
        "segment",
        mapping[F.col("segment")].alias("persona"),
        "stores",
        *[F.col(c).alias(f"mean_{c}") for c in (*cl.STORE_FEATURES, "bottle_price")],
    ).orderBy("segment")



# DuckDB statements of what the scaling, scoring and store-feature jobs return.
_COMPLETE = """
SELECT invoice_line, ingested_at, latitude, longitude, CAST(sale_dollars AS DOUBLE) AS sale_dollars FROM cleaned
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND sale_dollars IS NOT NULL
"""

FEATURE_SCALER_STATS_SQL = with_cleaned(f"""
SELECT feature, mean, std, rows FROM (
  SELECT avg(latitude) AS m1, stddev_samp(latitude) AS s1, avg(longitude) AS m2, stddev_samp(longitude) AS s2,
         avg(sale_dollars) AS m3, stddev_samp(sale_dollars) AS s3, count(*) AS rows FROM ({_COMPLETE}))
CROSS JOIN LATERAL (VALUES ('latitude', m1, s1), ('longitude', m2, s2), ('sale_dollars', m3, s3)) v(feature, mean, std)
""")

STANDARDIZED_FEATURES_SQL = with_cleaned(f"""
SELECT invoice_line, ingested_at,
       CASE WHEN coalesce(stddev_samp(latitude) OVER (), 0) = 0 THEN 0.0
            ELSE (latitude - avg(latitude) OVER ()) / stddev_samp(latitude) OVER () END AS z_latitude,
       CASE WHEN coalesce(stddev_samp(longitude) OVER (), 0) = 0 THEN 0.0
            ELSE (longitude - avg(longitude) OVER ()) / stddev_samp(longitude) OVER () END AS z_longitude,
       CASE WHEN coalesce(stddev_samp(sale_dollars) OVER (), 0) = 0 THEN 0.0
            ELSE (sale_dollars - avg(sale_dollars) OVER ()) / stddev_samp(sale_dollars) OVER () END AS z_sale
FROM ({_COMPLETE}) p
""")

_DIST = " , ".join(
    f"struct_pack(d := (latitude - {c[0]}) ** 2 + (longitude - ({c[1]})) ** 2 + (sale_dollars - {c[2]}) ** 2, i := {i})"
    for i, c in enumerate(GIVEN_CENTRES)
)

ASSIGN_GIVEN_CENTRES_SQL = f"""
SELECT point_id, CAST(best.i AS INTEGER) AS prediction, best.d AS distance
FROM (SELECT point_id, list_min([{_DIST}]) AS best FROM cluster_results)
"""

CLUSTER_WCSS_SQL = f"""
SELECT sum(best.d) AS wcss, count(*) AS points FROM (SELECT list_min([{_DIST}]) AS best FROM cluster_results)
"""

SEGMENT_PROFILES_SQL = """
SELECT CAST(cluster AS INTEGER) AS cluster, count(*) AS points, count(*) / (SELECT count(*) FROM cluster_results) AS share,
       avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude, avg(sale_dollars) AS mean_sale_dollars
FROM cluster_results GROUP BY cluster
"""


def _silhouette_sql(points: str) -> str:
    """Squared-Euclidean silhouette of ``points`` (x1, x2, x3, label) from per-cluster sums, in DuckDB."""
    return f"""
WITH pts AS ({points}),
cs AS (SELECT label, count(*) AS n, sum(x1) AS s1, sum(x2) AS s2, sum(x3) AS s3,
              sum(x1 * x1 + x2 * x2 + x3 * x3) AS q FROM pts GROUP BY label),
d AS (SELECT p.rowid_ AS id, p.label AS own, c.label, c.n,
             (p.x1 * p.x1 + p.x2 * p.x2 + p.x3 * p.x3) - 2 * (p.x1 * c.s1 + p.x2 * c.s2 + p.x3 * c.s3) / c.n + c.q / c.n AS m
      FROM pts p CROSS JOIN cs c),
ab AS (SELECT id, max(CASE WHEN label = own THEN n END) AS n,
              max(CASE WHEN label = own THEN m * n / nullif(n - 1, 0) END) AS a,
              min(CASE WHEN label <> own THEN m END) AS b FROM d GROUP BY id)
SELECT avg(CASE WHEN n <= 1 OR greatest(a, b) <= 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS silhouette,
       count(*) AS points FROM ab
"""


CLUSTER_RESCORE_SQL = _silhouette_sql(
    "SELECT row_number() OVER () AS rowid_, latitude AS x1, longitude AS x2, sale_dollars AS x3, cluster AS label "
    "FROM cluster_results"
)

SALES_SILHOUETTE_SCALED_SQL = _silhouette_sql(
    "SELECT row_number() OVER () AS rowid_, "
    "(latitude - avg(latitude) OVER ()) / stddev_samp(latitude) OVER () AS x1, "
    "(longitude - avg(longitude) OVER ()) / stddev_samp(longitude) OVER () AS x2, "
    "(sale_dollars - avg(sale_dollars) OVER ()) / stddev_samp(sale_dollars) OVER () AS x3, "
    "cluster AS label FROM cluster_results"
)

STORE_SEGMENT_FEATURES_SQL = with_cleaned("""
SELECT d.store_number, d.active_days, b.total_bottles, b.distinct_categories,
       CASE WHEN b.total_bottles > 0 THEN CAST(b.top AS DOUBLE) / b.total_bottles END AS top_category_share
FROM (SELECT store_number, count(DISTINCT sale_date) AS active_days FROM cleaned GROUP BY 1) d
JOIN (SELECT store_number, CAST(sum(cb) AS BIGINT) AS total_bottles, count(*) AS distinct_categories, max(cb) AS top
      FROM (SELECT store_number, category_name, sum(bottles_sold) AS cb FROM cleaned GROUP BY 1, 2) GROUP BY 1) b
  ON b.store_number = d.store_number
""")
