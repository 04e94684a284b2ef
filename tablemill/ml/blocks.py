"""Dense linear algebra on Arrow batches inside Spark tasks.

Matrix products are far cheaper in NumPy than as column expressions. Each task reduces its partition to one
fixed-size summary, and the summaries are merged with a tree reduction.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tablemill.functions.columns import ColumnOrName
from tablemill.workspace import get_target_parallelism, get_partition_count

# Maximum number of summaries merged by a single task or by the final collect.
_FAN_IN = 16
_ROWS_PER_BLOCK = 2_000
# Features are treated as exactly collinear if a linear combination of them is zero within this relative tolerance.
_COLLINEARITY_TOLERANCE = 1e-12


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-null, equal-length arrays to the rows of a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), -1)


def as_arrays(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def map_vectors(
    vector_col: ColumnOrName, func: Callable[[np.ndarray], np.ndarray], data_type: str
) -> Column:
    """Apply ``func`` to batches of non-null vectors. It must return one value, or one row, per vector."""

    def apply(batch: pa.Array) -> pa.Array:
        result = func(as_matrix(batch))
        return pa.array(result) if result.ndim == 1 else as_arrays(result)

    return F.arrow_udf(apply, data_type)(vector_col)


def pack_vectors(vectors_df: DataFrame) -> DataFrame:
    """Pack a single-column DataFrame of vectors into rows of serialised matrices, for multi-pass algorithms.

    Packed rows reach Python as raw bytes, whereas arrays are converted element by element on every pass.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_BLOCK):
                yield pack_matrix(as_matrix(batch[0].slice(start, _ROWS_PER_BLOCK)))

    packed = vectors_df.toDF("vector").mapInArrow(pack, "width bigint, matrix binary")
    # A file read as only a few partitions is often skewed, because a row group is never split between them.
    num_partitions = get_partition_count(vectors_df)
    return (
        packed.repartition(num_partitions)
        if 1 < num_partitions <= packed.sparkSession.sparkContext.defaultParallelism
        else packed
    )


def pack_matrix(matrix: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"width": [matrix.shape[1]], "matrix": [matrix.tobytes()]})


def unpack_matrices(packed: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    rows = zip(packed["width"].to_pylist(), packed["matrix"])
    return [
        np.frombuffer(matrix.as_buffer()).reshape(-1, width) for width, matrix in rows
    ]


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition before grouping so that AQE does not coalesce compute-heavy work into a few tasks."""
    return df.repartition(get_target_parallelism(df.sparkSession), *keys).groupBy(*keys)


def reduce_blocks(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> np.ndarray:
    """Tree-reduce the summaries of all batches in ``df``. An all-zero array must be the identity for ``merge``."""

    def make_reducer(get_summary: Callable[[pa.RecordBatch], np.ndarray]):
        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summary = reduce(
                merge,
                (get_summary(batch) for batch in batches if batch.num_rows),
                np.zeros(shape),
            )
            yield pa.record_batch({"summary": [summary.tobytes()]})

        return reduce_partition

    def merge_encoded(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        decoded = (
            np.frombuffer(summary).reshape(shape)
            for summary in batch["summary"].to_pylist()
        )
        return reduce(merge, decoded, np.zeros(shape))

    num_partitions = get_partition_count(df)
    summaries_df = df.mapInArrow(make_reducer(summarize), "summary binary")
    while num_partitions > _FAN_IN:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        shuffled_df = summaries_df.withColumn(
            "task", F.spark_partition_id()
        ).repartitionById(num_partitions, "task")
        summaries_df = shuffled_df.mapInArrow(
            make_reducer(merge_encoded), "summary binary"
        )
    return merge_encoded(summaries_df.toArrow())


@dataclass(frozen=True)
class Moments:
    """The count, mean and scatter matrix of a set of vectors: sufficient statistics for correlations and PCA.

    Merging follows Chan, Golub and LeVeque (1979). It is numerically stable for large means, and the scatter of
    a constant dimension stays exactly 0.
    """

    count: float
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        if not len(matrix):
            return cls(0, np.zeros(matrix.shape[1]), np.zeros((matrix.shape[1],) * 2))
        shifted = matrix - matrix[0]
        offset = shifted.mean(axis=0)
        shifted -= offset
        return cls(len(matrix), matrix[0] + offset, cls._scatter_of(shifted))

    @staticmethod
    def _scatter_of(centred: np.ndarray, *scatters: np.ndarray) -> np.ndarray:
        return sum(scatters, centred.T @ centred)

    def __add__(self, other: Moments) -> Moments:
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        weighted_delta = delta[None] * math.sqrt(self.count * other.count / count)
        scatter = self._scatter_of(weighted_delta, self.scatter, other.scatter)
        return type(self)(count, self.mean + delta * (other.count / count), scatter)

    def pack(self) -> np.ndarray:
        return np.vstack([np.full_like(self.mean, self.count), self.mean, self.scatter])

    @classmethod
    def unpack(cls, packed: np.ndarray) -> Moments:
        return cls(packed[0, 0], packed[1], packed[2:])


class FactoredMoments(Moments):
    """Moments that store ``scatter`` as the triangular factor R of a QR decomposition, for least squares.

    Forming cross products squares the condition number, so a single outlier can make two features appear
    collinear. The R factor preserves the original condition number.
    """

    @staticmethod
    def _scatter_of(centred: np.ndarray, *scatters: np.ndarray) -> np.ndarray:
        factor = np.linalg.qr(np.vstack([*scatters, centred]), "r")
        return np.pad(factor, [(0, factor.shape[1] - len(factor)), (0, 0)])

    def least_squares(self, ridge: float = 0.0) -> LinearFit:
        """Regress the last dimension on the others. Collinear features share their weight; constant ones get 0."""
        factor = self.scatter[:, :-1]
        target = self.scatter[:, -1]
        mean = self.mean[:-1]
        sum_sq = np.square(factor).sum(axis=0)
        # Rounding error grows with a feature's magnitude, so scale to unit norm to use one tolerance for all features.
        scale = np.divide(
            1,
            np.sqrt(sum_sq + self.count * mean**2 + ridge),
            out=np.zeros(len(mean)),
            where=sum_sq > 0,
        )
        u, singular_values, vt = np.linalg.svd(
            np.vstack([factor * scale, np.diag(scale * ridge**0.5)]), False
        )
        nonzero = singular_values > _COLLINEARITY_TOLERANCE
        weights = scale * (
            target @ u[: len(target), nonzero] / singular_values[nonzero] @ vt[nonzero]
        )
        mse = np.square(factor @ weights - target).sum() / self.count
        return LinearFit(
            float(self.mean[-1] - mean @ weights),
            weights,
            float(mse),
            bool(nonzero.all()),
        )


class LinearFit(NamedTuple):
    intercept: float
    weights: np.ndarray
    mse: float
    is_unique: bool


def aggregate_moments(
    df: DataFrame,
    num_dims: int,
    to_groups: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    num_groups: int = 1,
    moments_cls: type[Moments] = Moments,
) -> list[Moments]:
    """Compute moments for a few groups of vectors in one pass. ``to_groups`` maps a batch to one matrix per group."""

    def summarize(batch: pa.RecordBatch) -> np.ndarray:
        return np.array([moments_cls.of(matrix).pack() for matrix in to_groups(batch)])

    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.array(
            [
                (moments_cls.unpack(a) + moments_cls.unpack(b)).pack()
                for a, b in zip(left, right)
            ]
        )

    return [
        moments_cls.unpack(packed)
        for packed in reduce_blocks(
            df, summarize, (num_groups, num_dims + 2, num_dims), merge
        )
    ]


def vector_moments(df: DataFrame, vector_col: str) -> Moments:
    """Compute the moments of a column of non-null, equal-length arrays."""
    vectors_df = df.select(vector_col)
    first_row = vectors_df.first()
    if first_row is None:
        raise ValueError(f"there are no vectors in {vector_col!r}")
    return aggregate_moments(
        vectors_df, len(first_row[0]), lambda batch: [as_matrix(batch[0])]
    )[0]
