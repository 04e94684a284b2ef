"""Exact cosine search for a small query set against an index of any size, in one scan with no index shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.ml.blocks import as_matrix
from tablemill.operators.ordering import top_k_per_group
from tablemill.workspace import collect_at_most

MAX_QUERIES = 2_000
# Similarities are rounded to this many decimals for ranking. Ties are broken by the lower key.
_DECIMALS = 9

MATCH_SCHEMA = (
    "query_id bigint, neighbor_id bigint, similarity double, closeness double"
)


def is_nonzero_vector(vector: str) -> Column:
    """Check that a vector is neither null nor all zeros, so that its cosine similarity is defined."""
    return (F.array_max(vector) > 0) | (F.array_min(vector) < 0)


def select_searchable_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Select the rows with a nonzero vector, as ``id`` (bigint) and ``vector``."""
    return df.filter(is_nonzero_vector(vector)).select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector")
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_normalized_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``vector`` column to a matrix with L2-normalized rows."""
    return normalize_rows(as_matrix(table["vector"]))


def find_top_k_matches(
    queries: pa.Table, candidates: pa.Table, k: int, include_self: bool = False
) -> pa.Table:
    """Return the ``k`` most similar candidates for each query, in ``MATCH_SCHEMA``."""
    candidate_ids = candidates["id"].combine_chunks()
    similarity = to_normalized_matrix(queries) @ to_normalized_matrix(candidates).T
    if not include_self:
        self_idx = pc.index_in(queries["id"], candidate_ids)
        similarity[self_idx.is_valid().to_numpy(), self_idx.drop_null().to_numpy()] = (
            -np.inf
        )

    # Sort only the candidates that could tie with or exceed a query's k-th highest similarity.
    kth = -min(k, len(candidate_ids))
    thresholds = (
        np.maximum(np.partition(similarity, kth, axis=1)[:, [kth]], -1.0)
        - 2 * 10.0**-_DECIMALS
    )
    query_idx, candidate_idx = np.nonzero(similarity >= thresholds)
    neighbor_ids = candidate_ids.to_numpy()[candidate_idx]
    cosine = similarity[query_idx, candidate_idx].clip(-1.0, 1.0)
    rounded_cosine = cosine.round(_DECIMALS)
    order = np.lexsort((neighbor_ids, -rounded_cosine, query_idx))
    top_idx = order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    ]
    columns = [
        queries["id"].take(query_idx[top_idx]),
        neighbor_ids[top_idx],
        cosine[top_idx],
        rounded_cosine[top_idx],
    ]
    return pa.table(columns, ["query_id", "neighbor_id", "similarity", "closeness"])


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Merge per-task candidates into the global top ``k`` for each query."""
    top_matches = top_k_per_group(
        matches, ["query_id"], [F.desc("closeness"), "neighbor_id"], k
    )
    return top_matches.select("query_id", "place", "neighbor_id", "similarity")


def find_nearest_neighbors(
    index: DataFrame,
    queries: DataFrame,
    key: str,
    vector: str,
    k: int = 10,
    from_outside: bool = False,
) -> DataFrame:
    """Return the ``k`` nearest index rows per query, as ``query_id``, ``place``, ``neighbor_id`` and ``similarity``.

    Keys must be integers. A query never matches the row with its own key, unless ``from_outside`` marks the queries
    as external to the index. Queries are broadcast, so use ``find_approximate_neighbors`` above ``MAX_QUERIES``.
    """
    query_table = collect_at_most(
        select_searchable_vectors(queries, key, vector), MAX_QUERIES, "search requests"
    )
    broadcast_queries = index.sparkSession.sparkContext.broadcast(query_table)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and broadcast_queries.value.num_rows:
                yield from find_top_k_matches(
                    broadcast_queries.value, pa.table(batch), k, from_outside
                ).to_batches()

    return rank_matches(
        select_searchable_vectors(index, key, vector).mapInArrow(
            search_partition, MATCH_SCHEMA
        ),
        k,
    )
