"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.workspace import materialize, materialize_columns


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component`` (smallest reachable id), omitting root nodes.

    Each iteration connects a node's smaller neighbours to the smallest of them, then applies one step of pointer
    jumping. Path lengths shrink by a constant factor until every component is a star graph. High-degree nodes only
    go through aggregations and joins, which Spark can split up.
    """
    pairs = pairs.toDF("one", "other").filter("one <> other")
    edges = pairs.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("component"),
    )
    edges = materialize_columns(edges.distinct())
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("component").alias("parent"))
        )
        joined = edges.join(parents, "node").join(
            parents.toDF("parent", "grandparent"), "parent", "left"
        )
        if joined.filter("component <> parent OR grandparent IS NOT NULL").isEmpty():
            return edges
        node = F.when(F.col("component") == F.col("parent"), F.col("node")).otherwise(
            F.col("component")
        )
        next_edges = joined.select(
            node.alias("node"), F.coalesce("grandparent", "parent").alias("component")
        )
        edges = materialize_columns(next_edges.distinct())
