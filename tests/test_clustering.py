import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemill.ml import clustering
from tablemill.ml.clustering import find_elbow, fit_kmeans
from tablemill.ml.persistence import load_model, save_model
from tablemill.ml.projection import StandardSpace
from tablemill.ml.silhouette import planar_silhouette, silhouette
from tests.support import pairwise_squared_distances, assert_rows, rows, silhouettes


def test_kmeans_isolates_outliers_when_most_points_are_duplicates(spark, out):
    position = F.when(F.col("id") == 7, 1e6).when(F.col("id") == 8, 1.0).otherwise(0.0)
    points = spark.range(50_000).withColumn("v", F.array(position, F.lit(5.0)))
    models_by_k = fit_kmeans(points, "id", "v", [3, 4])
    assert sorted(models_by_k[3].sizes) == [1, 1, 49_998] and models_by_k[
        3
    ].inertia == pytest.approx(0, abs=1e-9)
    assert models_by_k[4].sizes.sum() == 50_000
    save_model(spark, models_by_k[3], out)
    cluster_sizes = points.groupBy(load_model(spark, out).nearest("v")).count()
    assert_rows(cluster_sizes, list(enumerate(models_by_k[3].sizes.tolist())))


def test_kmeans_is_independent_of_partitioning(frame):
    points = frame(
        "id int, v array<double>",
        list(enumerate(np.random.default_rng(0).random((3000, 6)).tolist())),
    )
    baseline_model, repartitioned_model = (
        fit_kmeans(df, "id", "v", [5])[5] for df in (points, points.repartition(3))
    )
    np.testing.assert_allclose(baseline_model.centres, repartitioned_model.centres)


def test_kmeans_selects_restart_with_lowest_inertia_on_full_dataset(frame, monkeypatch):
    points = np.random.default_rng(0).random((5000, 2))
    runs = []
    original_converge = clustering._converge
    monkeypatch.setattr(
        clustering,
        "_converge",
        lambda *args: runs.extend(original_converge(*args)) or runs,
    )
    best = fit_kmeans(
        frame("id int, v array<double>", list(enumerate(points.tolist()))),
        "id",
        "v",
        [7],
    )[7]
    inertias = [
        pairwise_squared_distances(points, run.centres).min(axis=1).sum()
        for run in runs
    ]
    assert len(set(inertias)) == 10 and best.inertia == pytest.approx(min(inertias))


def test_elbow():
    assert find_elbow({1: 100, 2: 60, 3: 20, 4: 15, 5: 10}) == 3
    assert find_elbow({1: 30, 2: 20, 3: 10}) == 1


def test_constant_dimensions_are_standardized_to_zero(frame):
    df = frame("v array<double>", [([1.0, 0.1],), ([3.0, 0.1],)])
    projection = StandardSpace.fit(df, "v", components=1)
    standardized = projection.standardize("v")
    assert rows(df.select(standardized, projection.project(standardized))) == [
        ([-1, 0], [-1]),
        ([1, 0], [1]),
    ]


def test_silhouette_matches_brute_force_on_edge_cases(frame):
    rng = np.random.default_rng(0)
    clusters = {
        "with outlier": np.vstack([rng.normal(0, 1, (400, 2)), [[1e3, -1e3]]]),
        "two blobs": np.vstack(
            [rng.normal(3, 0.01, (150, 2)), rng.normal(-3, 0.01, (150, 2))]
        ),
        "mostly copies": np.vstack([np.ones((200, 2)), rng.normal(1, 2, (20, 2))]),
        "line": np.column_stack([rng.normal(0, 4, 100), np.full(100, 0.1)]),
        "twins": np.full((3, 2), 9.1),
        "same twins": np.full((2, 2), 9.1),
        "alone": np.zeros((1, 2)),
    }
    df = frame(
        "c string, x double, y double",
        [(name, *point) for name, points in clusters.items() for point in points],
    )
    points = np.vstack(list(clusters.values()))
    labels = np.repeat(list(clusters), [len(p) for p in clusters.values()])
    result = planar_silhouette(df, "c", "x", "y").toPandas().sort_values("c")
    np.testing.assert_allclose(
        result.silhouette_squared, silhouettes(points, labels, power=2), atol=1e-9
    )
    np.testing.assert_allclose(
        result.silhouette, silhouettes(points, labels, power=1), atol=0.01
    )


def test_silhouette_is_null_for_single_cluster(frame):
    df = frame(
        "c int, v array<double>", [(1, [0.0]), (1, [1.0]), (None, [2.0]), (2, None)]
    )
    assert rows(silhouette(df, "c", "v")) == [(1, 2, None)]
