"""Scaling, assignment, WCSS, silhouette and k-means quality."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler

from salescope.operators import clustering as cl
from salescope.plans import segmentation as seg

COLS = ("x", "y", "z")


@pytest.fixture()
def five_points(spark):
    rows = [(0.0, 5.0, 0.0, 0), (2.0, 5.0, 0.0, 0), (10.0, 5.0, 0.0, 1), (12.0, 5.0, 0.0, 1), (30.0, 5.0, 0.0, 2)]
    return spark.createDataFrame(rows, "x double, y double, z double, label int")


def test_moments_and_constant_feature(five_points):
    moments = cl.feature_moments(five_points, COLS)
    assert moments["x"][1] == pytest.approx(11.882760622, abs=1e-9)
    scaled = cl.standardize(five_points, COLS).select("z_y", "z_x").collect()
    assert all(r.z_y == 0.0 for r in scaled)
    assert scaled[0].z_x == pytest.approx((0 - 10.8) / 11.882760622, abs=1e-9)


def test_wcss_and_assignment(five_points, spark):
    centres = [(1.0, 5.0, 0.0), (11.0, 5.0, 0.0), (30.0, 5.0, 0.0)]
    assert cl.wcss(five_points, COLS, centres).first().wcss == pytest.approx(4.0)
    got = [r.prediction for r in cl.assign_to_centres(five_points, COLS, centres).collect()]
    assert got == [0, 0, 1, 1, 2]
    tie = spark.createDataFrame([(1.0, 0.0, 0.0)], "x double, y double, z double")
    assert cl.assign_to_centres(tie, COLS, [(2.0, 0.0, 0.0), (0.0, 0.0, 0.0)]).first().prediction == 0


def test_silhouette_worked_value(five_points):
    row = cl.silhouette(five_points, COLS, "label").first()
    assert row.silhouette == pytest.approx(0.7673730508, abs=1e-9)
    assert row.points == 5


def test_silhouette_needs_two_clusters(five_points):
    with pytest.raises(ValueError):
        cl.silhouette(five_points.where("label = 0"), COLS, "label")


def test_silhouette_rejects_missing_features(spark):
    df = spark.createDataFrame([(1.0, 0.0, 0.0, 0), (None, 0.0, 0.0, 1)], "x double, y double, z double, label int")
    with pytest.raises(ValueError):
        cl.silhouette(df, COLS, "label")


def test_silhouette_agrees_with_mllib(spark, sf001):
    points = seg.stored_points(spark, sf001)
    ours = seg.cluster_rescore(spark, sf001).first().silhouette
    vectors = VectorAssembler(inputCols=list(cl.SALE_FEATURES), outputCol="features").transform(points)
    theirs = ClusteringEvaluator(
        predictionCol="cluster", featuresCol="features", distanceMeasure="squaredEuclidean"
    ).evaluate(vectors.withColumn("cluster", vectors["cluster"].cast("double")))
    assert ours == pytest.approx(theirs, abs=1e-9)


def kmeans_pp_best(points: np.ndarray, k: int, runs: int = 10, iters: int = 100) -> float:
    """Best WCSS of ``runs`` seeded k-means++ starts with Lloyd iterations (brute force)."""
    best = np.inf
    for seed in range(runs):
        rng = np.random.default_rng(seed)
        centres = [points[rng.integers(len(points))]]
        for _ in range(1, k):
            d2 = np.min(((points[:, None, :] - np.array(centres)[None]) ** 2).sum(-1), axis=1)
            centres.append(points[rng.choice(len(points), p=d2 / d2.sum())])
        c = np.array(centres)
        for _ in range(iters):
            labels = ((points[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
            new = np.array([points[labels == j].mean(0) if np.any(labels == j) else c[j] for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        best = min(best, ((points - c[labels]) ** 2).sum())
    return best


def check_clustering(points: np.ndarray, labels: np.ndarray, k: int) -> None:
    ids = np.unique(labels)
    assert len(ids) <= k
    means = np.array([points[labels == i].mean(0) for i in ids])
    nearest = ids[((points[:, None, :] - means[None]) ** 2).sum(-1).argmin(1)]
    assert np.mean(nearest == labels) >= 0.99
    wcss = sum(((points[labels == i] - means[j]) ** 2).sum() for j, i in enumerate(ids))
    assert wcss <= 1.1 * kmeans_pp_best(points, k)


def test_full_segmentation_quality(spark, sf001, tmp_path):
    assigned = seg.full_sales_segmentation(spark, sf001, str(tmp_path / "seg"))
    scaled = seg.standardized_features(spark, sf001)
    joined = scaled.join(assigned, ["invoice_line", "ingested_at"]).dropDuplicates(["invoice_line", "ingested_at"])
    pdf = joined.toPandas()
    check_clustering(pdf[["z_latitude", "z_longitude", "z_sale"]].to_numpy(), pdf["prediction"].to_numpy(), 5)
    assert assigned.count() == scaled.count()
    metrics = spark.read.parquet(str(tmp_path / "seg" / "metrics")).first()
    assert -1.0 <= metrics.silhouette <= 1.0 and metrics.wcss > 0


def test_store_segments_quality(spark, sf001):
    segments = seg.store_segments(spark, sf001).toPandas()
    features = seg.store_segment_features(spark, sf001).toPandas().dropna()
    merged = features.merge(segments, on="store_number")
    x = merged[list(cl.STORE_FEATURES)].to_numpy(dtype=float)
    std = x.std(0, ddof=1)
    z = np.where(std > 0, (x - x.mean(0)) / np.where(std > 0, std, 1), 0.0)
    assert len(merged) == len(features)
    check_clustering(z, merged["segment"].to_numpy(), 5)


def test_persona_labels_are_distinct(spark, sf001):
    rows = seg.segment_persona_labels(spark, sf001).collect()
    assert len({r.persona for r in rows}) == len(rows) <= 5
    assert set(r.persona for r in rows) <= set(seg.PERSONAS)


def test_sample_segmentation_uses_exactly_the_keyed_sample(spark, sf001, tmp_path):
    from salescope.operators.quality import keyed_sample

    out = seg.sales_segmentation(spark, sf001, str(tmp_path / "sample"))
    expected = keyed_sample(seg.complete_sale_features(spark, sf001)).select("invoice_line")
    assert sorted(r[0] for r in out.select("invoice_line").collect()) == sorted(r[0] for r in expected.collect())
    assert out.select("prediction").distinct().count() <= 5


def test_kmeans_centres_quality(spark, sf001):
    centres = seg.kmeans_centres(spark, sf001).toPandas()
    points = seg.standardized_features(spark, sf001).toPandas()[["z_latitude", "z_longitude", "z_sale"]].to_numpy()
    c = centres[["c_latitude", "c_longitude", "c_sale"]].to_numpy()
    nearest = ((points[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
    assert len(centres) <= 5 and centres["size"].sum() == len(points)
    assert sorted(np.bincount(nearest, minlength=len(c))) == sorted(centres["size"])
    check_clustering(points, nearest, 5)


def test_elbow_within_bound(spark, sf001):
    rows = {r.k: r.wcss for r in seg.kmeans_elbow(spark, sf001).collect()}
    assert sorted(rows) == list(range(2, 11))
    points = seg.standardized_features(spark, sf001).toPandas()[["z_latitude", "z_longitude", "z_sale"]].to_numpy()
    for k in (2, 5, 10):
        assert rows[k] <= 1.1 * kmeans_pp_best(points, k)


def test_stored_model_labels_all_lines(spark, sf001, tmp_path):
    from pyspark.ml import PipelineModel

    from salescope.operators.quality import keyed_sample

    labels = seg.label_all_sales(spark, sf001, str(tmp_path))
    lines = seg.complete_sale_features(spark, sf001)
    assert labels.count() == lines.count()
    labelled = PipelineModel.load(str(tmp_path / "model")).transform(lines)
    pdf = labelled.select("invoice_line", "ingested_at", *cl.SALE_FEATURES, "prediction").toPandas()
    stored = labels.toPandas()
    keys = ["invoice_line", "ingested_at", "prediction"]
    assert stored[keys].sort_values(keys).to_numpy().tolist() == pdf[keys].sort_values(keys).to_numpy().tolist()

    sampled = pdf["invoice_line"].isin({r[0] for r in keyed_sample(lines).select("invoice_line").collect()}).to_numpy()
    x, labels = pdf[list(cl.SALE_FEATURES)].to_numpy(), pdf["prediction"].to_numpy()
    z = (x - x[sampled].mean(0)) / x[sampled].std(0, ddof=1)
    check_clustering(z[sampled], labels[sampled], 5)
    ids = np.unique(labels[sampled])
    means = np.array([z[sampled & (labels == i)].mean(0) for i in ids])
    assert np.mean(ids[((z[:, None] - means) ** 2).sum(-1).argmin(1)] == labels) >= 0.99


def test_fits_run_on_cells_and_settle_on_all_rows(spark):
    rng = np.random.default_rng(3)
    rows = np.concatenate([rng.normal(centre, 0.1, (4000, 2)) for centre in ((0, 0), (2, 0), (0, 2))])
    few, many = (spark.createDataFrame(part.tolist(), "x double, y double") for part in (rows[::4], rows))
    summed = cl.cells(many, ["x", "y"])
    assert summed.agg({"n": "sum"}).first()[0] == len(rows) and summed.count() < 2 * cl.cells(few, ["x", "y"]).count()
    ((centres, wcss),) = cl.fit_lines(many, ["x", "y"], [3])
    nearest = ((rows[:, None] - centres[None]) ** 2).sum(-1)
    means = np.array([rows[nearest.argmin(1) == i].mean(0) for i in range(3)])
    assert np.allclose(centres, means, atol=1e-6) and np.isclose(wcss, nearest.min(1).sum())
