"""Discover news topics by clustering article embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.ml.clustering import Clustering, find_elbow, fit_kmeans
from tablemill.ml.projection import StandardSpace
from tablemill.ml.silhouette import silhouette
from tablemill.plans.news.similarity import KEY
from tablemill.sources.files import create_local_dataframe, read_table
from tablemill.workspace import Workspace, materialize

MAX_TOPICS = 9


def _cluster_articles(
    spark: SparkSession, data_dir: str, max_topics: int
) -> tuple[StandardSpace, DataFrame, dict[int, Clustering]]:
    articles = read_table(spark, data_dir, "news_articles").filter(
        F.col("embedding").isNotNull()
    )
    projection = StandardSpace.fit(articles, "embedding")
    points = articles.select(KEY, projection.standardize("embedding").alias("vector"))
    return (
        projection,
        points,
        fit_kmeans(points, KEY, "vector", range(1, max_topics + 1)),
    )


def news_elbow_curve(
    spark: SparkSession, data_dir: str, max_topics: int = MAX_TOPICS
) -> DataFrame:
    """Compute the k-means inertia of the standardised embeddings for each k and flag the elbow."""
    projection, _, clusterings = _cluster_articles(spark, data_dir, max_topics)
    inertias = {k: clustering.inertia for k, clustering in clusterings.items()}
    rows = [
        (k, projection.count, inertia, k == find_elbow(inertias))
        for k, inertia in inertias.items()
    ]
    return create_local_dataframe(
        spark, rows, "k int, articles bigint, inertia double, is_elbow boolean"
    )


def news_topic_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_topics: int = MAX_TOPICS,
) -> DataFrame:
    """Return each article's topic cluster, along with its first two principal components for plotting.

    Clustering uses all dimensions, with k selected by the elbow method. Reports the inertia for each k and the
    silhouette score for the selected k.
    """
    projection, points, clusterings = _cluster_articles(spark, data_dir, max_topics)
    inertias = {k: clustering.inertia for k, clustering in clusterings.items()}
    k = find_elbow(inertias)
    topics = materialize(
        points.withColumns(
            {
                "cluster": clusterings[k].nearest("vector"),
                "plane": projection.project("vector"),
            }
        )
    )

    mean_silhouette = F.sum(F.col("silhouette_squared") * F.col("points")) / F.sum(
        "points"
    )
    silhouette_score = (
        silhouette(topics, "cluster", "vector").agg(mean_silhouette).first()[0]
    )
    metrics = {"inertia": inertias, "k": k, "silhouette_squared": silhouette_score}
    Workspace(spark, "news_topics", output_dir).report("clustering", metrics)
    components = F.col("plane")
    return topics.select(
        KEY,
        components[0].alias("pc1"),
        components[1].alias("pc2"),
        F.lit(k).alias("k"),
        "cluster",
    )
