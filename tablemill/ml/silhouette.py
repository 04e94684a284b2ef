"""Silhouette scores without computing pairwise distances between points.

For squared Euclidean distance, a point's mean distance to a cluster follows exactly from the cluster's centroid and
variance. For Euclidean distance it does not, so each cluster is aggregated into microclusters and the same identity
is applied to each as an approximation. Both methods use every point and run in time linear in the number of points.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import all_not_null
from tablemill.ml.blocks import as_matrix
from tablemill.ml.clustering import squared_distances
from tablemill.workspace import collect_at_most, limit_partitions

# All microclusters are broadcast to every task, so their number is limited.
MAX_CLUSTERS = 20_000
MAX_MICROCLUSTERS = 1_000_000
_CELLS_PER_SPREAD = 5
_MEANS_PER_BATCH = 2**20
# Small enough to fit in the CPU cache.
_DISTANCES_PER_BATCH = 2**14


def silhouette(df: DataFrame, cluster_col: str, vector_col: str) -> DataFrame:
    """Return each cluster's size (``points``) and exact mean ``silhouette_squared``, using squared Euclidean distance.

    Points in singleton clusters score 0. If there is only one cluster, the mean is null.
    """
    points = df.filter(all_not_null([cluster_col, vector_col])).select(
        cluster_col, F.col(vector_col).alias("_vector")
    )
    microclusters = collect_at_most(
        _build_microclusters(points, cluster_col, []), MAX_CLUSTERS, "clusters"
    )
    return _mean_silhouettes(points, cluster_col, microclusters, plain=False)


def planar_silhouette(df: DataFrame, cluster_col: str, x: str, y: str) -> DataFrame:
    """Like ``silhouette`` for 2D points, but also return the mean Euclidean ``silhouette``, accurate to about 0.005."""
    points = df.filter(all_not_null([cluster_col, x, y])).select(
        cluster_col, x, y, F.array(x, y).alias("_vector")
    )
    stats, grid = [], []
    for axis in (x, y):
        quartiles = F.percentile_approx(axis, [0.25, 0.5, 0.75], 100)
        spread = F.greatest(quartiles[2] - quartiles[0], F.stddev_pop(axis) / 1000)
        stats += [
            quartiles[1].alias(f"_{axis}_middle"),
            spread.alias(f"_{axis}_spread"),
        ]
        # Grid cells widen with distance from the cluster median, so extreme outliers add few microclusters.
        offset = F.try_divide(F.col(axis) - F.col(f"_{axis}_middle"), f"_{axis}_spread")
        grid.append(F.floor(F.asinh(offset) * _CELLS_PER_SPREAD))
    stats = collect_at_most(
        limit_partitions(points).groupBy(cluster_col).agg(*stats),
        MAX_CLUSTERS,
        "clusters",
    )
    with_stats = points.join(
        F.broadcast(df.sparkSession.createDataFrame(stats)), cluster_col
    )
    microclusters = collect_at_most(
        _build_microclusters(with_stats, cluster_col, grid),
        MAX_MICROCLUSTERS,
        "patches",
    )
    return _mean_silhouettes(points.drop(x, y), cluster_col, microclusters, plain=True)


def _build_microclusters(
    points: DataFrame, cluster_col: str, grid: Sequence[Column]
) -> DataFrame:
    """Compute the ``size``, centroid (``centre``) and total population ``variance`` per cluster and grid cell."""
    summary = Summarizer.metrics("count", "mean", "variance").summary(
        array_to_vector("_vector")
    )
    size = F.col("_summary.count")
    sample_variance = F.aggregate(
        vector_to_array("_summary.variance"), F.lit(0.0), lambda acc, x: acc + x
    )
    return (
        points.groupBy(cluster_col, *grid)
        .agg(summary.alias("_summary"))
        .select(
            F.col(cluster_col).alias("cluster"),
            size.alias("size"),
            vector_to_array("_summary.mean").alias("centre"),
            (sample_variance * (size - 1) / size).alias("variance"),
        )
    )


def _mean_silhouettes(
    points: DataFrame, cluster_col: str, microclusters: pa.Table, plain: bool
) -> DataFrame:
    metrics = ["silhouette_squared", "silhouette"] if plain else ["silhouette_squared"]
    scored = points.select(
        cluster_col, *(F.lit(None).cast("double").alias(name) for name in metrics)
    )
    cluster_ids = microclusters["cluster"].unique()
    if len(cluster_ids) > 1:
        broadcast_microclusters = points.sparkSession.sparkContext.broadcast(
            microclusters
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            clusters = _ClusterSummaries(broadcast_microclusters.value, cluster_ids)
            for batch in batches:
                for chunk in pa.table(batch).to_batches(
                    max_chunksize=_MEANS_PER_BATCH // len(cluster_ids)
                ):
                    assignments = pc.index_in(
                        chunk[cluster_col], cluster_ids
                    ).to_numpy()
                    scores = clusters.silhouettes(
                        as_matrix(chunk["_vector"]), assignments, plain
                    )
                    yield pa.record_batch(
                        [chunk[cluster_col], *scores], [cluster_col, *metrics]
                    )

        scored = points.mapInArrow(score_batches, scored.schema)
    return scored.groupBy(cluster_col).agg(
        F.count("*").alias("points"), *(F.avg(name).alias(name) for name in metrics)
    )


class _ClusterSummaries:
    """Microcluster statistics as arrays, plus each cluster's overall size, centroid and variance."""

    def __init__(self, microclusters: pa.Table, cluster_ids: pa.Array):
        cluster_indices = pc.index_in(microclusters["cluster"], cluster_ids).to_numpy()
        columns = (
            microclusters["size"].to_numpy(),
            as_matrix(microclusters["centre"]),
            microclusters["variance"].to_numpy(),
        )
        self.patches = [
            [column[cluster_indices == index] for column in columns]
            for index in range(len(cluster_ids))
        ]
        cluster_stats = []
        for sizes, centroids, variances in self.patches:
            centroid = centroids[0] + np.average(
                centroids - centroids[0], axis=0, weights=sizes
            )
            variance = np.average(
                variances + ((centroids - centroid) ** 2).sum(axis=1), weights=sizes
            )
            cluster_stats.append((sizes.sum(), centroid, variance))
        self.sizes, self.centres, self.variances = map(np.array, zip(*cluster_stats))

    def silhouettes(
        self, points: np.ndarray, assignments: np.ndarray, plain: bool
    ) -> list[np.ndarray]:
        is_member = assignments[:, None] == np.arange(len(self.sizes))
        centroid_sq_dists = squared_distances(points, self.centres)
        mean_dists = [centroid_sq_dists + self.variances]
        if plain:
            # The mean distance is bounded by the centroid distance and the root mean square distance, which
            # prunes most nearest-cluster candidates before their microclusters are scanned.
            is_candidate = is_member | (
                centroid_sq_dists
                <= np.where(is_member, np.inf, mean_dists[0]).min(axis=1, keepdims=True)
            )
            mean_dists.append(np.full(is_member.shape, np.inf))
            for index, (sizes, centroids, variances) in enumerate(self.patches):
                candidate_rows = np.flatnonzero(is_candidate[:, index])
                for rows in np.array_split(
                    candidate_rows,
                    1 + len(candidate_rows) * len(sizes) // _DISTANCES_PER_BATCH,
                ):
                    # Only the half of the variance perpendicular to the point-to-centroid direction adds distance.
                    distances = np.sqrt(
                        squared_distances(points[rows], centroids) + variances / 2
                    )
                    mean_dists[1][rows, index] = distances @ sizes / self.sizes[index]
        return [
            self._silhouette(dists, is_member, self.sizes[assignments])
            for dists in mean_dists
        ]

    @staticmethod
    def _silhouette(
        mean_dists: np.ndarray, is_member: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        intra_dist = mean_dists[is_member] * sizes / np.maximum(sizes - 1, 1)
        inter_dist = np.where(is_member, np.inf, mean_dists).min(axis=1)
        max_dist = np.maximum(intra_dist, inter_dist)
        return np.divide(
            inter_dist - intra_dist,
            max_dist,
            out=np.zeros(len(mean_dists)),
            where=(sizes > 1) & (max_dist > 0),
        )
