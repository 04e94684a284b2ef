"""Shared test assertions and brute-force reference implementations."""

from __future__ import annotations

import math
from contextlib import contextmanager
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        non_float_reprs,
        [value is None for value in row],
        [f"{value:.5e}" for value in row if isinstance(value, float)],
    )


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a table's rows as tuples, preserving their order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(actual: DataFrame | pa.Table, expected: pa.Table | list[tuple]) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance of 1e-9.

    If ``expected`` is an Arrow table, the column names must also match.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
        expected = rows(expected)
    assert actual.num_rows == len(expected)
    for actual_row, expected_row in zip(
        sorted(rows(actual), key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_includes_columns(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that rows match on the columns present in ``expected``."""
    assert_rows(actual.select(*expected.column_names), expected)


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def roc_area(is_positive, scores) -> float:
    is_positive = np.asarray(is_positive, dtype=bool)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    num_positives = is_positive.sum()
    return (ranks[is_positive].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~is_positive).sum()
    )


def least_squares(
    train: pd.DataFrame, features: list[str], target, rows_to_score: pd.DataFrame
) -> np.ndarray:
    """Fit NumPy least squares with an intercept and return predictions for ``rows_to_score``.

    String features are one-hot encoded using the categories in ``train``.
    """
    train_matrix = pd.get_dummies(train[features]).astype(float)
    scoring_matrix = (
        pd.get_dummies(rows_to_score[features])
        .reindex(columns=train_matrix.columns, fill_value=0)
        .astype(float)
    )
    weights = np.linalg.lstsq(
        train_matrix - train_matrix.mean(), target - target.mean(), rcond=1e-10
    )[0]
    return (scoring_matrix - train_matrix.mean()).to_numpy() @ weights + target.mean()


def exact_least_squares(
    features: pd.DataFrame, target, ridge: float = 0.0
) -> list[float]:
    """Solve the normal equations in exact rational arithmetic and return the intercept followed by the weights."""
    design = np.vectorize(Fraction)(
        np.column_stack([np.ones(len(features)), features, target])
    )
    augmented_matrix = design[:, :-1].T @ design
    for i in range(1, len(augmented_matrix)):
        augmented_matrix[i, i] += Fraction(ridge)
    for i in range(len(augmented_matrix)):
        pivot_row = augmented_matrix[i] / augmented_matrix[i, i]
        augmented_matrix -= np.outer(augmented_matrix[:, i], pivot_row)
        augmented_matrix[i] = pivot_row
    return [float(value) for value in augmented_matrix[:, -1]]


def pairwise_squared_distances(
    points: np.ndarray, other_points: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [((points - other) ** 2).sum(axis=1) for other in other_points]
    )


def best_inertia(points: np.ndarray, k: int, num_restarts: int = 10) -> float:
    """Run k-means++ to convergence ``num_restarts`` times and return the lowest inertia."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(num_restarts):
        centres = points[rng.choice(len(points), 1)]
        while len(centres) < k:
            weights = pairwise_squared_distances(points, centres).min(axis=1)
            centres = np.vstack(
                [centres, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        labels = None
        while not np.array_equal(
            labels,
            labels := ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(
                axis=1
            ),
        ):
            centres = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(pairwise_squared_distances(points, centres).min(axis=1).sum())
    return min(inertias)


def silhouettes(points: np.ndarray, labels: np.ndarray, power: int) -> pd.Series:
    """Return the mean silhouette score per cluster, using all pairwise distances raised to ``power``."""
    unique_labels, cluster_indices, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    scores = []
    for point, cluster in zip(points, cluster_indices):
        dist_sums = np.bincount(
            cluster_indices, np.linalg.norm(points - point, axis=1) ** power
        )
        intra_dist = dist_sums[cluster] / max(sizes[cluster] - 1, 1)
        nearest_dist = np.delete(dist_sums / sizes, cluster).min()
        scores.append(
            (nearest_dist - intra_dist) / max(intra_dist, nearest_dist)
            if sizes[cluster] > 1 and intra_dist + nearest_dist
            else 0.0
        )
    return pd.Series(scores).groupby(unique_labels[cluster_indices]).mean()


def pairwise_cosine_similarities(vectors) -> np.ndarray:
    """Return the cosine similarity matrix, with the diagonal set to -inf to exclude self-matches."""
    unit_vectors = np.vstack(vectors).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    similarity = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarity, -np.inf)
    return similarity
