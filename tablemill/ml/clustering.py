"""Run k-means for multiple values of k and multiple restarts at once.

MLlib fits one k from one initialisation and does not accept initial centres, so an elbow curve with restarts would
take thousands of passes over the data. Here one pass advances every run: each task assigns its points to the
nearest centre in each run and returns the per-cluster sums.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import ColumnOrName
from tablemill.functions.hashing import SEED, hash_fraction
from tablemill.ml.blocks import (
    map_vectors,
    pack_vectors,
    reduce_blocks,
    unpack_matrices,
)
from tablemill.ml.persistence import saveable
from tablemill.workspace import cached

# Each initial centre is the best of this many sampled candidates.
_CANDIDATES = 3
# Up to this many dimensions, compute distances by direct subtraction, which preserves exact ties.
_FEW_DIMENSIONS = 4


@saveable
@dataclass(frozen=True)
class Clustering:
    """Cluster centres, with each cluster's point count (``sizes``) and sum of squared distances (``costs``)."""

    centres: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray

    @property
    def inertia(self) -> float:
        return float(self.costs.sum())

    def nearest(self, vector: ColumnOrName) -> Column:
        """Return the index of the nearest centre, breaking ties by lowest index."""
        centres = self.centres
        return map_vectors(
            vector,
            lambda points: np.int32(squared_distances(points, centres).argmin(axis=1)),
            "int",
        )


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per centre."""
    if points.shape[1] <= _FEW_DIMENSIONS:
        return sum(np.subtract.outer(p, c) ** 2 for p, c in zip(points.T, centres.T))
    squared_norms = np.add.outer(
        np.einsum("ij,ij->i", points, points), np.einsum("ij,ij->i", centres, centres)
    )
    return np.maximum(squared_norms - 2 * (points @ centres.T), 0.0)


def _compute_cluster_totals(points: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Return the point count, cost and coordinate sums for each cluster."""
    membership = np.zeros(distances.shape)
    membership[np.arange(len(points)), distances.argmin(axis=1)] = 1
    return np.column_stack(
        [
            membership.sum(axis=0),
            (membership * distances).sum(axis=0),
            membership.T @ points,
        ]
    )


def _update_centres(centres: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster as its new centre. Empty clusters keep their current centre."""
    return np.divide(
        totals[:, 2:], totals[:, :1], out=centres.copy(), where=totals[:, :1] > 0
    )


def _pack_points(df: DataFrame, key: str, vector: str, seed: int) -> DataFrame:
    """Pack the points into matrices, prefixing each point with a hash of its key scaled to [0, 1)."""
    # Use a different seed from the train/test split, which may have selected these rows.
    return pack_vectors(
        df.select(F.concat(F.array(hash_fraction(key, seed + 1)), vector))
    )


def _run_lloyd_iteration(
    packed: DataFrame, runs: Sequence[np.ndarray]
) -> list[tuple[Clustering, np.ndarray]]:
    """Run one iteration of Lloyd's algorithm, returning the current clustering and updated centres for each run."""
    centres = np.vstack(runs)
    offsets = np.cumsum([len(run) for run in runs])[:-1]

    def compute_totals(points: np.ndarray) -> np.ndarray:
        distances_by_run = np.split(squared_distances(points, centres), offsets, axis=1)
        return np.vstack(
            [
                _compute_cluster_totals(points, distances)
                for distances in distances_by_run
            ]
        )

    def summarize(batch: pa.RecordBatch) -> np.ndarray:
        return sum(compute_totals(matrix[:, 1:]) for matrix in unpack_matrices(batch))

    totals_by_run = np.split(
        reduce_blocks(packed, summarize, (len(centres), centres.shape[1] + 2)), offsets
    )
    return [
        (
            Clustering(run, totals[:, 0].astype(np.int64), totals[:, 1]),
            _update_centres(run, totals),
        )
        for run, totals in zip(runs, totals_by_run)
    ]


def _sample_next_candidates(
    packed: DataFrame, chosen_centres: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each restart and candidate, return the inertia with that centre added and the next set of candidates.

    Points are sampled in proportion to their squared distance by dividing it by an exponential variate and taking the
    maximum, so samples from different tasks can be merged. Sampling is uniform when there are no centres yet.
    """
    restarts, num_centres, num_dims = chosen_centres.shape
    num_candidates = max(candidates.shape[1], 1)
    is_first_pass = not candidates.size
    salts = np.random.default_rng([num_centres, is_first_pass]).integers(
        2**62, size=(restarts, 1, _CANDIDATES)
    )

    def sample_block(matrix: np.ndarray) -> np.ndarray:
        points = matrix[:, 1:]

        def distances_to(centres: np.ndarray) -> np.ndarray:
            return squared_distances(points, centres.reshape(-1, num_dims)).reshape(
                len(points), *centres.shape[:2]
            )

        min_distances = np.ones((len(points), restarts, 1))
        if not is_first_pass:
            min_distances = np.minimum(
                distances_to(chosen_centres).min(axis=2, initial=np.inf, keepdims=True),
                distances_to(candidates),
            )
        salted_keys = np.add.outer((matrix[:, 0] * 2**32).astype(np.int64), salts)
        uniform = (
            pd.util.hash_array(salted_keys.ravel()).reshape(salted_keys.shape) >> 12
        ) / 2.0**52 + 2.0**-53
        scores = (min_distances[..., None] + np.finfo(float).tiny) / -np.log(uniform)
        inertias = np.broadcast_to(
            min_distances.sum(axis=0)[..., None], scores.shape[1:]
        )
        return np.concatenate(
            [
                np.stack([inertias, scores.max(axis=0)], -1),
                points[scores.argmax(axis=0)],
            ],
            axis=-1,
        )

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        merged = np.where(left[..., 1:2] >= right[..., 1:2], left, right)
        merged[..., 0] = left[..., 0] + right[..., 0]
        return merged

    shape = (restarts, num_candidates, _CANDIDATES, num_dims + 2)
    samples = reduce_blocks(
        packed,
        lambda batch: reduce(merge, map(sample_block, unpack_matrices(batch))),
        shape,
        merge,
    )
    return samples[:, :, 0, 0], samples[..., 2:]


def _init_centres(packed: DataFrame, k: int, restarts: int) -> np.ndarray:
    """Choose initial centres from all points with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    All restarts share one pass per centre. Any prefix of a restart's centres is a valid initialisation for a smaller k.
    """
    width = packed.agg(F.max("width")).first()[0]
    if width is None:
        raise ValueError("there are no points to cluster")
    centres = np.empty((restarts, 0, width - 1))
    restart_ids = np.arange(restarts)
    candidates = _sample_next_candidates(packed, centres, centres)[1][:, 0, :1]
    for _ in range(k):
        inertias, next_candidates = _sample_next_candidates(packed, centres, candidates)
        best = inertias.astype(np.float32).argmin(axis=1)
        centres = np.hstack([centres, candidates[restart_ids, best, None]])
        candidates = next_candidates[restart_ids, best]
    return centres


def _converge(
    packed: DataFrame, runs: list[np.ndarray], max_iterations: int, tolerance: float
) -> list[Clustering]:
    finished = []
    for iteration in range(max_iterations + 1):
        results = _run_lloyd_iteration(packed, runs)
        runs = []
        for clustering, new_centres in results:
            improvement = clustering.sizes @ (
                (new_centres - clustering.centres) ** 2
            ).sum(axis=1)
            if (
                iteration and improvement <= tolerance * clustering.inertia
            ) or iteration == max_iterations:
                finished.append(clustering)
            else:
                runs.append(new_centres)
        if not runs:
            break
    return sorted(
        finished,
        key=lambda clustering: (
            (clustering.sizes == 0).sum(),
            np.float32(clustering.inertia),
        ),
    )


def fit_kmeans(
    df: DataFrame,
    key: str,
    vector: str,
    k_values: Sequence[int],
    *,
    restarts: int = 10,
    max_iterations: int = 20,
    tolerance: float = 1e-4,
    seed: int = SEED,
) -> dict[int, Clustering]:
    """Return the best clustering found for each k. The same unique keys, vectors and seed give the same clusters.

    Every restart is initialised, fitted and ranked on the full dataset. After its first update, a run stops once
    the relative decrease in inertia from another update would be at most ``tolerance``.
    """
    with cached(_pack_points(df, key, vector, seed)) as packed:
        initial_centres = _init_centres(packed, max(k_values), restarts)
        finished = _converge(
            packed,
            [centres[:k] for k in k_values for centres in initial_centres],
            max_iterations,
            tolerance,
        )
        best_by_k = {
            k: next(
                clustering for clustering in finished if len(clustering.centres) == k
            )
            for k in k_values
        }
        for prev_k, k in pairwise(sorted(best_by_k)):
            # Warm-start from the smaller solution plus extra centres so that inertia never increases with k.
            if best_by_k[k].inertia > best_by_k[prev_k].inertia:
                extended_centres = np.vstack(
                    [best_by_k[prev_k].centres, initial_centres[0, prev_k:k]]
                )
                [best_by_k[k]] = _converge(
                    packed, [extended_centres], max_iterations, tolerance
                )
    return best_by_k


def trace_kmeans(
    df: DataFrame,
    key: str,
    vector: str,
    k: int,
    iterations: Sequence[int],
    seed: int = SEED,
) -> dict[int, Clustering]:
    """Run k-means from one k-means++ initialisation and return its state after each requested iteration count."""
    with cached(_pack_points(df, key, vector, seed)) as packed:
        [centres] = _init_centres(packed, k, restarts=1)
        states: list[Clustering] = []
        while len(states) <= max(iterations) and not (
            states and np.array_equal(centres, states[-1].centres)
        ):
            [(state, centres)] = _run_lloyd_iteration(packed, [centres])
            states.append(state)
    return {
        iteration: states[min(iteration, len(states) - 1)] for iteration in iterations
    }


def find_elbow(inertias: Mapping[int, float]) -> int:
    """Return the k whose inertia is farthest below the line joining the curve's endpoints (the smallest k on ties)."""
    k_values = sorted(inertias)
    line = np.interp(
        k_values,
        [k_values[0], k_values[-1]],
        [inertias[k_values[0]], inertias[k_values[-1]]],
    )
    return k_values[int(np.argmax(line - [inertias[k] for k in k_values]))]
