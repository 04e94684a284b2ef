"""Geographic clustering of listings, treating latitude and longitude as planar coordinates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import all_not_null, constant
from tablemill.ml.clustering import fit_kmeans, trace_kmeans
from tablemill.ml.silhouette import planar_silhouette
from tablemill.plans.listings.columns import KEY, NEIGHBOURHOOD_COL
from tablemill.plans.listings.preparation import read_raw_listings
from tablemill.sources.files import create_local_dataframe

COORDINATES = ("latitude", "longitude")


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    geocoded_listings = read_raw_listings(spark, data_dir).filter(
        all_not_null(COORDINATES)
    )
    return geocoded_listings.select(KEY, F.array(*COORDINATES).alias("point"))


def listing_location_clusters(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Cluster listings by location with k-means and return each listing's cluster and centroid."""
    points = _points(spark, data_dir)
    clustering = fit_kmeans(points, KEY, "point", [k])[k]
    centroid = F.get(
        constant(clustering.centres.tolist(), "array<array<double>>"), "cluster"
    )
    return points.withColumn("cluster", clustering.nearest("point")).select(
        KEY,
        "cluster",
        centroid[0].alias("centre_latitude"),
        centroid[1].alias("centre_longitude"),
    )


def location_centre_trace(
    spark: SparkSession,
    data_dir: str,
    k: int = 3,
    iterations: Sequence[int] = (0, 2, 4, 7, 10, 20),
) -> DataFrame:
    """Trace centroid convergence over a single k-means run to help choose the number of iterations."""
    rows = [
        (
            iteration,
            cluster,
            *state.centres[cluster],
            state.sizes[cluster],
            state.costs[cluster],
        )
        for iteration, state in trace_kmeans(
            _points(spark, data_dir), KEY, "point", k, iterations
        ).items()
        for cluster in range(k)
    ]
    schema = (
        "rounds int, cluster int, centre_latitude double, centre_longitude double, "
        "listings bigint, squared_distance double"
    )
    return create_local_dataframe(spark, rows, schema)


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each neighbourhood's silhouette score as a measure of geographic separation."""
    listings = read_raw_listings(spark, data_dir).withColumnRenamed(
        NEIGHBOURHOOD_COL, "neighbourhood"
    )
    return planar_silhouette(listings, "neighbourhood", *COORDINATES)
