import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemill.ml.scoring import save_predictor
from tablemill.plans import listings
from tablemill.plans.listings import sql
from tablemill.plans.listings.columns import NUMERIC_COLS, CATEGORICAL_COLS
from tablemill.plans.listings.preparation import load_model_dataset, read_raw_listings
from tablemill.plans.listings.scoring import SIZE_FEATURES, train_size_model
from tablemill.sources.files import write_csv
from tests.support import (
    pairwise_squared_distances,
    assert_rows,
    best_inertia,
    least_squares,
    rows,
    silhouettes,
)

RAW_SCHEMA = ", ".join(
    [
        "listing_id bigint",
        *(f"{c} string" for c in [*CATEGORICAL_COLS, "price"]),
        *(f"{c} double" for c in NUMERIC_COLS),
    ]
)
CENTRE_COLUMNS = ["centre_latitude", "centre_longitude"]


@pytest.fixture(scope="module")
def located(duck):
    return duck(
        "FROM listings WHERE latitude + longitude IS NOT NULL ORDER BY listing_id"
    ).to_pandas()


def test_export_with_multi_line_summaries_is_cleansed(
    spark, data_dir, duck, tmp_path, out
):
    write_csv(read_raw_listings(spark, data_dir).repartition(3), str(tmp_path / "csv"))
    spark.range(1).write.parquet(f"{out}/clean_listings")
    assert_rows(
        listings.cleanse_listing_export(spark, str(tmp_path / "csv"), out),
        duck(sql.CLEAN_LISTINGS),
    )


def test_statistics_are_null_without_valid_prices(spark, tables):
    data_dir = tables(listings=(RAW_SCHEMA, [{"listing_id": 1, "price": "on request"}]))
    assert listings.log_price_histogram(spark, data_dir).isEmpty()
    baselines = [(name, None, 0, *[None] * 5) for name in ("mean", "median")]
    assert_rows(listings.price_baselines(spark, data_dir), baselines)
    assert {row[1:] for row in rows(listings.listings_summary(spark, data_dir))} == {
        (0, *[None] * 7)
    }
    assert [
        row[2:] for row in rows(listings.listing_correlations(spark, data_dir))
    ] == [(0, None)] * 136
    assert [
        row[1:] for row in rows(listings.price_predictive_power(spark, data_dir))
    ] == [(None,) * 3] * 13


def test_location_clusters(spark, data_dir, located):
    result = (
        listings.listing_location_clusters(spark, data_dir)
        .toPandas()
        .sort_values("listing_id")
    )
    points = located[["latitude", "longitude"]].to_numpy()
    centroids = (
        result[["cluster", *CENTRE_COLUMNS]].drop_duplicates().sort_values("cluster")
    )
    distances = pairwise_squared_distances(points, centroids[CENTRE_COLUMNS].to_numpy())
    assert (
        centroids.cluster.tolist() == [0, 1, 2]
        and (distances.argmin(axis=1) == result.cluster).all()
    )
    assert distances.min(axis=1).sum() <= 1.05 * best_inertia(
        points - points.mean(axis=0), 3
    )


def test_centroid_trace_follows_lloyds_algorithm(spark, data_dir, located):
    trace = (
        listings.location_centre_trace(spark, data_dir)
        .toPandas()
        .sort_values("cluster")
    )
    points = located[["latitude", "longitude"]].to_numpy()
    centroids = trace[trace["rounds"] == 0][CENTRE_COLUMNS].to_numpy()
    assert len(trace) == 18 and len(np.unique(centroids, axis=0)) == 3
    for iteration in range(21):
        distances = pairwise_squared_distances(points, centroids)
        assignments = distances.argmin(axis=1)
        if len(snapshot := trace[trace["rounds"] == iteration]):
            np.testing.assert_allclose(snapshot[CENTRE_COLUMNS], centroids, rtol=1e-12)
            np.testing.assert_array_equal(snapshot.listings, np.bincount(assignments))
            np.testing.assert_allclose(
                snapshot.squared_distance,
                np.bincount(assignments, distances.min(axis=1)),
            )
        centroids = np.array(
            [points[assignments == cluster].mean(axis=0) for cluster in range(3)]
        )


def test_neighbourhood_silhouettes(spark, data_dir, located):
    valid_listings = located.dropna(subset="neighbourhood_cleansed")
    points = valid_listings[["latitude", "longitude"]].to_numpy()
    clusters = valid_listings.neighbourhood_cleansed.to_numpy()
    result = (
        listings.cluster_silhouette(spark, data_dir)
        .toPandas()
        .sort_values("neighbourhood")
    )
    assert result.points.sum() == len(valid_listings)
    np.testing.assert_allclose(
        result.silhouette_squared, silhouettes(points, clusters, power=2), atol=1e-9
    )
    np.testing.assert_allclose(
        result.silhouette, silhouettes(points, clusters, power=1), atol=0.005
    )


def test_streamed_scores_equal_batch_scores_across_restarts(
    spark, data_dir, duck, tmp_path, out
):
    clean_df = load_model_dataset(spark, data_dir)
    input_dir = str(tmp_path / "arrivals")
    model_dir = str(tmp_path / "model")
    train_size_model(clean_df, model_dir)
    for split in ("train", "test", "nothing new"):
        clean_df.where(F.col("split") == split).repartition(2).write.parquet(
            input_dir, "append"
        )
        result = listings.score_arriving_listings(spark, input_dir, model_dir, out)
    scored = result.toPandas().sort_values("listing_id")
    expected = duck(f"{sql.MODEL_ROWS} ORDER BY 1").to_pandas()
    assert scored.listing_id.tolist() == expected.listing_id.tolist()
    np.testing.assert_allclose(
        scored.prediction,
        least_squares(expected, SIZE_FEATURES, expected.price, expected),
    )


def test_scoring_job_accepts_custom_predictor(spark, data_dir, duck, out):
    class PerBedPredictor:
        def predict(self, features):
            return features.beds * 40 + (features.instant_bookable == "t")

    save_predictor(spark, PerBedPredictor(), ["beds", "instant_bookable"], out)
    expected_sql = "SELECT listing_id, beds::DOUBLE AS beds, instant_bookable,"
    expected_sql += (
        " beds * 40 + (instant_bookable = 't')::DOUBLE AS prediction FROM listings"
    )
    assert_rows(
        listings.price_external_model_scoring(spark, data_dir, predictor_dir=out),
        duck(expected_sql),
    )
