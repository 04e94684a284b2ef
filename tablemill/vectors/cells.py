"""Nearest neighbors for every vector of a large table, using an inverted file (IVF) index.

Each vector is assigned to the cell of its nearest k-means centroid and compared with all vectors in the closest
cells. Nearby cells form a *group*, and groups form a *shard*, which one task processes. A vector is shuffled once to
each shard it probes, regardless of how many cells it probes there, and all comparisons are matrix products.

Sampling is used only to fit the centroids and choose the number of probes. Every vector is indexed and queried.
"""

from __future__ import annotations

import logging
import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.ml.blocks import as_arrays, repartition_and_group, reduce_blocks
from tablemill.vectors.search import to_normalized_matrix, find_nearest_neighbors
from tablemill.workspace import limit_partitions, materialize

log = logging.getLogger(__name__)

EDGE_SCHEMA = "query_id bigint, neighbor_id bigint, similarity double"
MAX_CENTROIDS = 16_384
SAMPLES_PER_CENTROID = 30
MAX_VISITS = 512
_KMEANS_ITERATIONS = 6
_CALIBRATION_QUERIES = 500
_ROWS_PER_CELL = 4_000
_GROUP_ROWS = 6_000
_ROWS_PER_SHARD = 200_000
_ROWS_PER_CHUNK = 512
# Upper bound on the float32 error during candidate selection. Final similarities are recomputed in float64.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CellIndex:
    """IVF layout: the centroids (``centres``), cells per centroid (``parts``), and each cell's ``group`` and ``shard``.

    A centroid with too many vectors for one cell gets several, and its vectors are hash-partitioned across them.
    """

    centres: np.ndarray
    parts: np.ndarray
    group: np.ndarray
    shard: np.ndarray

    def closeness(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the similarity of each vector to each cell's centroid."""
        return (
            unit_vectors.astype(np.float32)
            @ np.repeat(self.centres, self.parts, axis=0).T
        )

    def home(self, unit_vectors: np.ndarray, hashes: np.ndarray | int) -> np.ndarray:
        centroid_idx = _assign_to_centroids(unit_vectors, self.centres)
        return (np.cumsum(self.parts) - self.parts)[centroid_idx] + hashes % self.parts[
            centroid_idx
        ]


def find_neighbors_in_cells(
    vectors: DataFrame, num_vectors: int, k: int, recall: float, seed: int
) -> tuple[DataFrame, int]:
    """Return up to ``k`` edges per materialized ``id`` and ``vector`` row, and the number of comparisons per row.

    The number of probed cells is calibrated on sample queries to reach ``recall`` and capped at ``MAX_VISITS``. The
    caller must measure the actual recall and fall back to another method if it is too low.
    """
    index, cell_sizes = _fit_cells(vectors, num_vectors, seed)
    num_probes, comparisons = _estimate_probe_count(
        vectors, index, cell_sizes, k, recall, seed
    )
    log.info("every vector visits %d of %d cells", num_probes, len(cell_sizes))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            unit_vectors = to_normalized_matrix(batch)
            cell_ids = index.home(unit_vectors, batch["hash"].to_numpy())
            columns = {
                "id": batch["id"],
                "vector": as_arrays(unit_vectors),
                "cell": cell_ids,
                "group": index.group[cell_ids],
            }
            yield pa.record_batch(columns).filter(np.isfinite(unit_vectors).all(axis=1))

    hashed = vectors.dropna(subset="id").withColumn("hash", F.xxhash64("id"))
    assigned = hashed.mapInArrow(
        assign_cells, "id bigint, vector array<double>, cell bigint, group bigint"
    )
    messages = repartition_and_group(assigned, "group").applyInArrow(
        lambda group: _build_shard_messages(group, index, num_probes, k),
        "shard bigint, is_request boolean, group bigint, parcel binary",
    )
    shards = messages.repartitionById(
        int(index.shard[-1]) + 1, F.col("shard").cast("int")
    )
    shard_results = shards.sortWithinPartitions("is_request").mapInArrow(
        lambda batches: _search_shard(batches, k), "group bigint, parcel binary"
    )
    return (
        repartition_and_group(shard_results, "group").applyInArrow(
            lambda group: _merge(group, k), EDGE_SCHEMA
        ),
        comparisons,
    )


def _split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _ROWS_PER_CHUNK]
        for start in range(0, max(len(rows), 1), _ROWS_PER_CHUNK)
    ]


def _assign_to_centroids(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            (chunk @ centroids.T).argmax(axis=1)
            for chunk in _split_into_chunks(unit_vectors.astype(np.float32))
        ]
    )


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(keys[order])) + 1)
    return ((int(keys[indices[0]]), indices) for indices in groups)


def _fit_cells(
    vectors: DataFrame, num_vectors: int, seed: int
) -> tuple[CellIndex, np.ndarray]:
    """Fit spherical k-means on a hash-based sample and return the index and each cell's estimated size."""
    num_centroids = min(math.ceil(3 * math.sqrt(num_vectors)), MAX_CENTROIDS)
    sample_hash = F.xxhash64(F.lit(seed + 1), "id", "vector")
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    sample = materialize(
        vectors.filter(
            F.pmod(sample_hash, num_vectors) < num_centroids * SAMPLES_PER_CENTROID
        ).repartition(num_cores, "id")
    )
    sums = np.nan_to_num(
        to_normalized_matrix(
            sample.orderBy(sample_hash).limit(num_centroids).toArrow()
        ),
        nan=1.0,
    )

    def compute_cluster_stats(batch: pa.RecordBatch) -> np.ndarray:
        unit_vectors = np.nan_to_num(to_normalized_matrix(batch))
        assignments = _assign_to_centroids(unit_vectors, centroids)
        return np.column_stack(
            [
                np.bincount(assignments, values, len(centroids))
                for values in [*unit_vectors.T, None]
            ]
        )

    for _ in range(_KMEANS_ITERATIONS):
        centroids = (
            sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(_TOLERANCE)
        ).astype(np.float32)
        stats = reduce_blocks(
            sample.select("vector"),
            compute_cluster_stats,
            (len(centroids), centroids.shape[1] + 1),
        )
        non_empty = stats[:, -1] > 0
        centroids, sums, sizes = (
            centroids[non_empty],
            stats[non_empty, :-1],
            stats[non_empty, -1] * num_vectors / stats[:, -1].sum(),
        )

    order = _order_by_proximity(centroids, np.arange(len(centroids)))
    cells_per_centroid = np.ceil(
        sizes[order] / min(3 * num_vectors / num_centroids, _ROWS_PER_CELL)
    ).astype(int)
    sizes = np.repeat(sizes[order] / cells_per_centroid, cells_per_centroid)
    group_ids = ((np.cumsum(sizes) - sizes) // _GROUP_ROWS).astype(int)
    num_shards = min(
        num_cores * math.ceil(num_vectors / _ROWS_PER_SHARD / num_cores),
        group_ids[-1] + 1,
    )
    return (
        CellIndex(
            centroids[order],
            cells_per_centroid,
            group_ids,
            group_ids * num_shards // (group_ids[-1] + 1),
        ),
        sizes,
    )


def _order_by_proximity(centroids: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order centroid indices by recursive bisection along the first principal component."""
    if len(indices) <= 2:
        return indices
    centered = centroids[indices] - centroids[indices].mean(axis=0)
    projections = centered @ np.linalg.svd(centered, full_matrices=False)[2][0]
    split_idx = np.clip(
        np.count_nonzero(projections < 0), 1 + len(indices) // 8, 7 * len(indices) // 8
    )
    return np.concatenate(
        [
            _order_by_proximity(centroids, half)
            for half in np.split(indices[projections.argsort()], [split_idx])
        ]
    )


def _estimate_probe_count(
    vectors: DataFrame,
    index: CellIndex,
    cell_sizes: np.ndarray,
    k: int,
    recall: float,
    seed: int,
) -> tuple[int, int]:
    """Estimate the number of cells to probe to reach ``recall``, and the resulting comparisons per vector."""
    queries = (
        limit_partitions(vectors)
        .orderBy(F.xxhash64(F.lit(seed + 2), "id"))
        .limit(_CALIBRATION_QUERIES)
    )
    queries = materialize(queries)
    ground_truth = find_nearest_neighbors(
        vectors, queries, "id", "vector", k
    ).selectExpr("query_id", "neighbor_id AS id")
    ground_truth = materialize(
        ground_truth.join(
            F.broadcast(queries.selectExpr("id AS query_id", "vector AS request")),
            "query_id",
        )
    )
    pairs = (
        vectors.join(F.broadcast(ground_truth), "id")
        .select("request", "vector")
        .toArrow()
    )
    if not pairs.num_rows:
        return 1, len(cell_sizes)
    query_vectors = to_normalized_matrix(pa.table({"vector": pairs["request"]}))
    neighbor_cells = index.home(to_normalized_matrix(pairs), 0)
    ranks = []
    mean_size_by_rank = np.zeros(len(cell_sizes))
    for chunk in _split_into_chunks(np.arange(len(neighbor_cells))):
        similarity = index.closeness(query_vectors[chunk])
        ranks.extend(
            (
                similarity
                >= np.take_along_axis(similarity, neighbor_cells[chunk, None], axis=1)
            ).sum(axis=1)
        )
        mean_size_by_rank += cell_sizes[np.argsort(-similarity, axis=1)].sum(
            axis=0
        ) / len(neighbor_cells)
    num_probes = int(
        np.clip(np.quantile(ranks, min(recall, 1), method="higher"), 1, MAX_VISITS)
    )
    return num_probes, round(
        2 * len(cell_sizes)
        + mean_size_by_rank[0]
        + mean_size_by_rank[:num_probes].sum()
    )


def _build_shard_messages(
    table: pa.Table, index: CellIndex, num_probes: int, k: int
) -> pa.Table:
    """Build one group's messages: cell data for its own shard, and queries for every shard they probe."""
    table = table.sort_by("id")
    ids = table["id"].to_numpy()
    cell_ids = table["cell"].to_numpy()
    unit_vectors = to_normalized_matrix(table)
    group = table["group"][0].as_py()
    messages = []
    thresholds = np.full(len(ids), -2, np.float32)
    for cell, member_idx in _group_indices_by_key(cell_ids):
        messages.append(
            (
                int(index.shard[cell]),
                False,
                (cell, ids[member_idx], unit_vectors[member_idx]),
            )
        )
        if len(member_idx) > k:
            # A vector's k-th neighbor in its own cell, skipping the self-match, gives a lower bound for pruning.
            vectors_f32 = unit_vectors[member_idx].astype(np.float32)
            thresholds[member_idx] = (
                np.partition(vectors_f32 @ vectors_f32.T, -k - 1, axis=1)[:, -k - 1]
                - _TOLERANCE
            )

    probed_cells = np.empty(
        (len(ids), num_probes), np.min_scalar_type(len(index.shard))
    )
    for chunk in _split_into_chunks(np.arange(len(ids))):
        similarity = index.closeness(unit_vectors[chunk])
        similarity[np.arange(len(chunk)), cell_ids[chunk]] = np.inf
        probed_cells[chunk] = np.argpartition(similarity, -num_probes, axis=1)[
            :, -num_probes:
        ]
    for shard, probe_idx in _group_indices_by_key(
        index.shard.astype(probed_cells.dtype)[probed_cells.ravel()]
    ):
        probe_counts = np.bincount(probe_idx // num_probes)
        query_idx = np.flatnonzero(probe_counts)
        messages.append(
            (
                shard,
                True,
                (
                    ids[query_idx],
                    unit_vectors[query_idx],
                    thresholds[query_idx],
                    probe_counts[query_idx],
                    probed_cells.ravel()[probe_idx],
                ),
            )
        )
    columns = zip(
        *(
            (shard, is_query, group, pickle.dumps(payload))
            for shard, is_query, payload in messages
        )
    )
    return pa.table(
        list(map(list, columns)), ["shard", "is_request", "group", "parcel"]
    )


def _search_shard(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Load a shard's cells into memory, then process each query message. Cell messages must arrive first."""
    cells = {}
    for batch in batches:
        for is_query, group, message in zip(
            batch["is_request"], batch["group"], batch["parcel"]
        ):
            payload = pickle.loads(message.as_buffer())
            if is_query.as_py():
                yield pa.record_batch(
                    {
                        "group": [group.as_py()],
                        "parcel": [pickle.dumps(_search_cells(cells, payload, k))],
                    }
                )
            else:
                cell, ids, unit_vectors = payload
                cells[cell] = (
                    ids,
                    unit_vectors,
                    np.ascontiguousarray(unit_vectors.T, np.float32),
                )


def _search_cells(
    cells: dict[int, tuple], queries: tuple, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` edges from the cells it probes in this shard."""
    query_ids, query_vectors, thresholds, probe_counts, probed_cells = queries
    vectors_f32 = query_vectors.astype(np.float32)
    probe_to_query = np.repeat(np.arange(len(query_ids)), probe_counts)
    candidates = []
    for cell, probe_idx in _group_indices_by_key(probed_cells):
        member_ids, _, cell_matrix = cells[cell]
        for chunk in _split_into_chunks(probe_to_query[probe_idx]):
            similarity = vectors_f32[chunk] @ cell_matrix
            candidate_idx = np.flatnonzero(similarity > thresholds[chunk, None])
            if len(candidate_idx) > (k + 1) * len(chunk):
                top_idx = np.argpartition(similarity, -k - 1, axis=1)[:, -k - 1 :]
                candidate_idx = (
                    np.sort(top_idx, axis=1)
                    + len(member_ids) * np.arange(len(chunk))[:, None]
                ).ravel()
            row_idx, member_idx = np.divmod(candidate_idx, len(member_ids))
            cell_ids = np.full(len(row_idx), cell)
            candidates.append(
                (
                    chunk[row_idx],
                    member_ids[member_idx],
                    similarity.take(candidate_idx),
                    cell_ids,
                    member_idx,
                )
            )

    query_idx, neighbor_ids, similarity, cell_ids, member_idx = map(
        np.concatenate, zip(*candidates)
    )
    non_self_idx = np.flatnonzero(query_ids[query_idx] != neighbor_ids)
    # Similarity lies in [-1, 1], so a single sort key can order by query and then by descending similarity.
    order = non_self_idx[
        np.argsort(
            4.0 * query_idx[non_self_idx] - similarity[non_self_idx], kind="stable"
        )
    ]
    top_idx = order[_first_k_per_key_mask(query_idx[order], k)]
    exact_similarity = np.zeros(len(top_idx))
    for cell, indices in (
        _group_indices_by_key(cell_ids[top_idx]) if len(top_idx) else ()
    ):
        exact_similarity[indices] = np.einsum(
            "ij,ij->i",
            query_vectors[query_idx[top_idx[indices]]],
            cells[cell][1][member_idx[top_idx[indices]]],
        )
    return (
        query_ids[query_idx[top_idx]],
        neighbor_ids[top_idx],
        exact_similarity.clip(-1, 1).round(9),
    )


def _first_k_per_key_mask(keys: np.ndarray, k: int) -> np.ndarray:
    """Return a mask selecting the first ``k`` occurrences of each key. ``keys`` must be sorted."""
    return np.concatenate([np.ones(min(k, len(keys)), bool), keys[k:] != keys[:-k]])


def _merge(shard_results: pa.Table, k: int) -> pa.Table:
    edges = (pickle.loads(message.as_buffer()) for message in shard_results["parcel"])
    query_ids, neighbor_ids, similarity = map(np.concatenate, zip(*edges))
    order = np.lexsort((neighbor_ids, -similarity, query_ids))
    top_idx = order[_first_k_per_key_mask(query_ids[order], k)]
    return pa.table(
        [query_ids[top_idx], neighbor_ids[top_idx], similarity[top_idx]],
        ["query_id", "neighbor_id", "similarity"],
    )
