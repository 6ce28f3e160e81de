"""Segmentation of sales and stores with k-means, and scoring of clusterings.

Features are standardised with the mean and sample standard deviation of the
rows being clustered (a constant feature becomes 0). Stores are fitted with MLlib's
distributed k-means (k-means|| start, Lloyd iterations over cached vectors). Sale lines
are first fitted on small cells that sum them up, and then on the lines themselves.
Assignment to given centres and the within-cluster sum of squares are plain column
expressions; the squared-Euclidean silhouette comes from MLlib, which sums up each
cluster instead of pairing points.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


SALE_FEATURES = ("latitude", "longitude", "sale_dollars")
STORE_FEATURES = ("active_days", "total_bottles", "distinct_categories", "top_category_share")

# Lloyd iterations and convergence tolerance for fitting.
MAX_ITER = 100
TOLERANCE = 1e-6
# Starts per fit for sale lines (large) and for stores (one row each, cheap).
LINE_RESTARTS = 3
STORE_RESTARTS = 10
# Width of the cells that sum up sale lines for a start, in standard deviations.
CELL = 1 / 32
# Tasks that work on the cells: each of many short iterations waits for all of them.
CELL_TASKS = 4
# Starts per fit on the cells.
CELL_RESTARTS = 10


def complete_lines(sales: DataFrame, cols: Sequence[str] = SALE_FEATURES) -> DataFrame:
    """Lines whose features are all present and finite, with features as doubles."""
    out = sales.select(*[c for c in sales.columns if c not in cols], *[F.col(c).cast("double").alias(c) for c in cols])
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        cond = ok if cond is None else cond & ok
    return out.where(cond)


# Scaling ------------------------------------------------------------------------

def feature_moments(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float, int]]:
    """{feature: (mean, sample std, rows)} from one aggregation; a single row reaches the driver."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    row = df.agg(F.count(F.lit(1)).alias("n"), *aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"], row["n"]) for c in cols}


def scaler_stats(df: DataFrame, cols: Sequence[str] = SALE_FEATURES) -> DataFrame:
    """One row per feature: mean, sample standard deviation and row count, as a DataFrame."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    wide = df.agg(F.count(F.lit(1)).alias("n"), *aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"m_{c}").alias("mean"),
                F.col(f"s_{c}").alias("std"),
                F.col("n").alias("rows"),
            )
            for c in cols
        ]
    )
    return wide.select(F.inline(entries))


def scaled(col: str, mean: float | None, std: float | None) -> Column:
    """(x - mean) / std, or 0 when the feature is constant (std 0 or undefined)."""
    if std is None or std != std or std == 0.0:
        return F.lit(0.0)
    return (F.col(col) - F.lit(mean)) / F.lit(std)


def standardize(
    df: DataFrame,
    cols: Sequence[str],
    out_cols: Sequence[str] | None = None,
    moments: Mapping[str, tuple[float, float, int]] | None = None,
) -> DataFrame:
    """Add standardised copies of ``cols`` (named ``out_cols``, default ``z_<col>``)."""
    moments = moments or feature_moments(df, cols)
    out_cols = out_cols or [f"z_{c}" for c in cols]
    return df.withColumns(
        {o: scaled(c, moments[c][0], moments[c][1]) for c, o in zip(cols, out_cols, strict=True)}
    )


# Fitting and assignment ----------------------------------------------------------------

def fit_kmeans(
    df: DataFrame,
    cols: Sequence[str],
    k: int = 5,
    seed: int = 42,
    max_iter: int = MAX_ITER,
    tol: float = TOLERANCE,
    restarts: int = 1,
) -> KMeansModel:
    """Fit Euclidean k-means on ``cols`` with MLlib; the vectors are cached while fitting.

    ``restarts`` fits with seeds ``seed, seed + 1, ...`` and keeps the model with the
    lowest within-cluster sum of squares, since one k-means|| start can settle in a
    poor local optimum.
    """
    vectors = VectorAssembler(inputCols=list(cols), outputCol="_features").transform(df).select("_features")
    return best_kmeans(vectors, k, seed, max_iter, tol, restarts)


def best_kmeans(
    vectors: DataFrame, k: int, seed: int, max_iter: int = MAX_ITER, tol: float = TOLERANCE, restarts: int = 1
) -> KMeansModel:
    """The best of ``restarts`` fits on the vectors in ``_features``."""
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = [
            KMeans(featuresCol="_features", k=k, seed=seed + attempt, maxIter=max_iter, tol=tol).fit(vectors)
            for attempt in range(max(1, restarts))
        ]
        return min(models, key=lambda model: model.summary.trainingCost)
    finally:
        vectors.unpersist()


def fit_segments(points: DataFrame, cols: Sequence[str], k: int = 5, seed: int = 42) -> PipelineModel:
    """A model that scales ``cols`` as fitted on ``points`` and labels rows with their cluster.

    It can be stored and applied to rows that it was not fitted on. A constant feature
    counts as 0.
    """
    assembler = VectorAssembler(inputCols=list(cols), outputCol="_unscaled")
    scaler = StandardScaler(inputCol="_unscaled", outputCol="_features", withMean=True, withStd=True)
    scaling = Pipeline(stages=[assembler, scaler]).fit(points)
    clusters = best_kmeans(scaling.transform(points).select("_features"), k, seed, restarts=LINE_RESTARTS)
    return PipelineModel([*scaling.stages, clusters])


def cells(df: DataFrame, cols: Sequence[str], width: float = CELL) -> DataFrame:
    """All rows of ``df`` summed up in small cells: the mean of ``cols`` and the number of rows.

    How many cells there are depends on the spread of the features, hardly on the rows.
    """
    cell = [F.floor(F.col(c) / width).alias(f"_{i}") for i, c in enumerate(cols)]
    return df.groupBy(*cell).agg(F.count("*").alias("n"), *[F.avg(c).alias(c) for c in cols]).select(*cols, "n")


def nearest_sums(batches: Iterator[pa.RecordBatch], centres: Mapping[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """For each set of ``centres`` and each of its centres: rows nearest to it, their squared distance and sums."""
    totals = {number: np.zeros((len(c), 2 + c.shape[1])) for number, c in centres.items()}
    for batch in batches:
        *columns, weight = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        rows = np.column_stack(columns)
        for number, c in centres.items():
            nearest = ((c * c).sum(axis=1) - 2 * rows @ c.T).argmin(axis=1)
            costs = ((rows - c[nearest]) ** 2).sum(axis=1)
            for place, weights in enumerate([1.0, costs, *rows.T]):
                totals[number][:, place] += np.bincount(nearest, weights * weight, len(c))
    for number, total in totals.items():
        columns = [pa.array(np.full(len(total), number)), pa.array(np.arange(len(total))), *map(pa.array, total.T.copy())]
        yield pa.RecordBatch.from_arrays(columns, ["fit", "centre", "n", "cost", *(f"s{i}" for i in range(total.shape[1] - 2))])


def settle(
    df: DataFrame,
    cols: Sequence[str],
    starts: Sequence[np.ndarray],
    weight: Column | None = None,
    max_iter: int = MAX_ITER,
    tol: float = TOLERANCE,
) -> list[tuple[np.ndarray, float]]:
    """Lloyd iterations over every row of ``df``, from several sets of centres at once.

    Gives each set's centres and their within-cluster sum of squares. One pass serves all sets
    that still move, and only sums for each centre leave a task. A row counts ``weight`` times.
    """
    sums = ["n", "cost", *(f"s{i}" for i in range(len(cols)))]
    schema = "fit bigint, centre bigint, " + ", ".join(f"{name} double" for name in sums)
    moving, found = dict(enumerate(starts)), {}
    for _ in range(max_iter):
        centres = moving
        rows = df.select(*cols, (F.lit(1) if weight is None else weight).cast("double").alias("_weight"))
        parts = rows.mapInArrow(lambda batches, c=centres: nearest_sums(batches, c), schema)
        moving = {number: c.copy() for number, c in centres.items()}
        costs = dict.fromkeys(centres, 0.0)
        for number, centre, n, cost, *total in parts.groupBy("fit", "centre").agg(*map(F.sum, sums)).collect():
            costs[number] += cost
            if n:
                moving[number][centre] = np.array(total) / n
        found |= {number: (c, costs[number]) for number, c in centres.items()}
        moving = {i: c for i, c in moving.items() if ((c - centres[i]) ** 2).sum(axis=1).max() > tol**2}
        if not moving:
            break
    return [found[number] for number in range(len(starts))]


def spread_starts(summed: DataFrame, cols: Sequence[str], k: int, seed: int, restarts: int) -> list[np.ndarray]:
    """Up to ``k`` centres for each of ``restarts`` starts, drawn from ``cells`` as k-means++ does.

    A cell's chance is its number of rows times the squared distance to the centres drawn
    before, so the first of these centres are a start for a smaller k. All starts draw at once.
    """
    starts: list[list[list[float]]] = [[] for _ in range(restarts)]
    for drawn in range(k):
        draws = []
        for number, centres in enumerate(starts):
            key = F.xxhash64(*[F.floor(F.col(c) / CELL) for c in cols], F.lit(seed + number), F.lit(drawn))
            chance = (F.pmod(key, F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
            cost = nearest_centre(cols, centres)["distance"] if centres else F.lit(1.0)
            race = F.when(cost > 0, -F.ln(chance) / (cost * F.col("n")))
            draws.append(F.min_by(F.array(*cols), race).alias(f"_{number}"))
        for centres, centre in zip(starts, summed.agg(*draws).first(), strict=True):
            if centre is not None:
                centres.append(centre)
    return [np.array(centres) for centres in starts]


def fit_lines(
    df: DataFrame, cols: Sequence[str], ks: Sequence[int], seed: int = 42, restarts: int = CELL_RESTARTS
) -> list[tuple[np.ndarray, float]]:
    """k-means on all rows of ``df`` for each of ``ks``: the centres and their within-cluster sum of squares.

    Several starts for each k settle on cells that sum up the rows, which takes about as long
    for many rows as for few. The best of each k then settles on the rows themselves.
    """
    summed = cells(df, cols).coalesce(CELL_TASKS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        starts = spread_starts(summed, cols, max(ks), seed, restarts)
        tried = settle(summed, cols, [start[:k] for k in ks for start in starts], F.col("n"))
    finally:
        summed.unpersist()
    best = [min(tried[i : i + restarts], key=lambda fit: fit[1])[0] for i in range(0, len(tried), restarts)]
    return settle(df, cols, best)


def model_centres(model: KMeansModel) -> list[list[float]]:
    return [[float(v) for v in c] for c in model.clusterCenters()]


def squared_distance(cols: Sequence[str], centre: Sequence[float]) -> Column:
    terms = [(F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, centre, strict=True)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_centre(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Struct (distance, id) of the nearest centre; ties go to the smaller id."""
    if not centres:
        raise ValueError("need at least one centre")
    return F.array_min(
        F.array(
            *[
                F.struct(squared_distance(cols, c).alias("distance"), F.lit(i).alias("id"))
                for i, c in enumerate(centres)
            ]
        )
    )


def assign_to_centres(
    df: DataFrame,
    cols: Sequence[str],
    centres: Sequence[Sequence[float]],
    label: str = "prediction",
    distance: str | None = "distance",
) -> DataFrame:
    """Add the nearest centre's id (and optionally the squared distance to it)."""
    best = nearest_centre(cols, centres)
    out = df.withColumn("_best", best).withColumn(label, F.col("_best.id").cast("int"))
    if distance:
        out = out.withColumn(distance, F.col("_best.distance"))
    return out.drop("_best")


def wcss(df: DataFrame, cols: Sequence[str], centres: Sequence[Sequence[float]]) -> DataFrame:
    """Within-cluster sum of squares against the nearest of ``centres``, and the point count."""
    best = nearest_centre(cols, centres)
    return df.agg(F.sum(best["distance"]).alias("wcss"), F.count(F.lit(1)).alias("points"))


# Scoring ------------------------------------------------------------------------

def silhouette(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Mean squared-Euclidean silhouette of the labelling; one row (silhouette, points).

    A point alone in its cluster scores 0. Fails with fewer than two clusters, and if a
    feature is NULL or NaN or a label is NULL.
    """
    bad = F.col(label).isNull()
    for c in cols:
        bad = bad | F.col(c).isNull() | F.isnan(F.col(c))
    found = df.agg(
        F.count(F.lit(1)).alias("points"), F.count_if(bad).alias("bad"),
        F.min(label).alias("first"), F.max(label).alias("last"),
    ).first()
    if found.bad:
        raise ValueError("features and labels must be non-NULL and not NaN")
    if found.first == found.last:
        raise ValueError("the silhouette needs at least two clusters")
    vectors = VectorAssembler(inputCols=list(cols), outputCol="_features").transform(df)
    evaluator = ClusteringEvaluator(featuresCol="_features", predictionCol=label, distanceMeasure="squaredEuclidean")
    row = (float(evaluator.evaluate(vectors)), found.points)
    return df.sparkSession.createDataFrame([row], "silhouette double, points bigint")


def segment_profiles(df: DataFrame, label: str, cols: Sequence[str]) -> DataFrame:
    """Per cluster: points, share of all rows and the unrounded mean of each feature.

    The row total is the sum of the per-cluster counts, read by a scalar subquery
    over the same aggregate.
    """
    per_cluster = df.groupBy(label).agg(
        F.count(F.lit(1)).alias("points"), *[F.avg(c).alias(f"mean_{c}") for c in cols]
    )
    total = per_cluster.select(F.sum("points")).scalar()
    return per_cluster.select(
        label, "points", (F.col("points") / total).alias("share"), *[f"mean_{c}" for c in cols]
    )


def elbow(
    spark: SparkSession,
    df: DataFrame,
    cols: Sequence[str],
    ks: Sequence[int] = range(2, 11),
    seed: int = 42,
    restarts: int = CELL_RESTARTS,
) -> DataFrame:
    """Within-cluster sum of squares of the best of ``restarts`` k-means fits per k."""
    fits = fit_lines(df, cols, ks, seed, restarts)
    rows = [(int(k), float(cost)) for k, (_, cost) in zip(ks, fits, strict=True)]
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("wcss", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


# Store segmentation ---------------------------------------------------------------

def store_segment_features(sales: DataFrame, with_revenue: bool = False) -> DataFrame:
    """Per store: active days, bottles, category breadth and the top category's bottle share.

    Two store-level aggregates meet in one join: distinct sale days, and bottles per
    (store, category) folded to the total, the top category and the category count.
    ``with_revenue`` adds the store's revenue (``revenue``) from the first aggregate.
    """
    extra = [F.sum("sale_dollars").alias("revenue")] if with_revenue else []
    days = sales.groupBy("store_number").agg(F.count_distinct("sale_date").alias("active_days"), *extra)
    per_category = sales.groupBy("store_number", "category_name").agg(F.sum("bottles_sold").alias("_b"))
    breadth = per_category.groupBy("store_number").agg(
        F.sum("_b").cast("bigint").alias("total_bottles"),
        F.count_distinct("category_name").alias("distinct_categories"),
        F.max("_b").alias("_top"),
    )
    share = F.when(F.col("total_bottles") > 0, F.col("_top") / F.col("total_bottles"))
    return days.join(breadth, "store_number", "inner").select(
        "store_number",
        "active_days",
        "total_bottles",
        "distinct_categories",
        share.cast("double").alias("top_category_share"),
        *(["revenue"] if with_revenue else []),
    )
