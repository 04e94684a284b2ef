"""Discretise feature values into bin indices for tree training."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.hashing import SEED
from tablemill.ml.blocks import as_matrix
from tablemill.ml.persistence import saveable
from tablemill.workspace import materialize

# Approximate sample size for choosing cut points (MLlib uses 10,000). The trees themselves are fitted on all rows.
BINNING_SAMPLE_ROWS = 50_000


def feature_values() -> Column:
    return vector_to_array("features").alias("values")


def require_finite(values: np.ndarray) -> np.ndarray:
    if not np.isfinite(values).all():
        raise ValueError("features and labels must be finite numbers")
    return values


@saveable
@dataclass(frozen=True)
class Binning:
    """Cut points (``cuts``) for numeric features, then cardinalities (``categories``) for categorical features."""

    cuts: list[np.ndarray]
    categories: list[int]

    @classmethod
    def fit(
        cls, df: DataFrame, num_rows: int, cardinalities: Sequence[int], max_bins: int
    ) -> Binning:
        """Compute up to ``max_bins`` equal-frequency bins per numeric feature. ``num_rows`` is the size of ``df``."""
        fraction = min(1.0, max(BINNING_SAMPLE_ROWS, max_bins**2) / num_rows)
        values = as_matrix(
            df.sample(fraction, SEED).select(feature_values()).toArrow()["values"]
        )
        numeric_values = values.T[: values.shape[1] - len(cardinalities)]
        return cls(
            [_equal_frequency_cuts(column, max_bins) for column in numeric_values],
            list(cardinalities),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of bins for each feature."""
        return np.array([*(len(cuts) + 1 for cuts in self.cuts), *self.categories])

    def codes(self, values: np.ndarray) -> np.ndarray:
        """Map feature vectors to bin indices, one row per feature. A value on a cut point goes in the lower bin."""
        bin_indices = np.empty(values.shape[::-1], np.min_scalar_type(self.sizes.max()))
        for i, column in enumerate(values.T):
            bin_indices[i] = (
                np.searchsorted(self.cuts[i], column) if i < len(self.cuts) else column
            )
        return bin_indices


@dataclass(frozen=True)
class BinCounts:
    """A frequency ``table`` with the ``count`` of each combination of binned ``features`` and ``label``.

    ``distinct`` is the number of combinations and ``rows`` is the number of input rows. With few features, the
    table stays small regardless of the input size.
    """

    binning: Binning
    table: DataFrame
    distinct: int
    rows: int

    @classmethod
    def of(cls, df: DataFrame, binning: Binning) -> BinCounts:
        bin_cols = [f"bin_{i}" for i in range(len(binning.sizes))]

        def to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                bin_indices = binning.codes(require_finite(as_matrix(batch["values"])))
                yield pa.record_batch(
                    [*bin_indices.astype(np.int32), batch["label"]],
                    [*bin_cols, "label"],
                )

        schema = ", ".join([*(f"{name} int" for name in bin_cols), "label double"])
        counts_df = (
            df.select(feature_values(), "label")
            .mapInArrow(to_bins, schema)
            .groupBy(*bin_cols, "label")
            .count()
        )
        features = array_to_vector(F.array(*bin_cols).cast("array<double>")).alias(
            "features"
        )
        table = materialize(counts_df.select(features, "label", "count"))
        return cls(binning, table, *table.agg(F.count("*"), F.sum("count")).first())


def _equal_frequency_cuts(column: np.ndarray, max_bins: int) -> np.ndarray:
    values, counts = np.unique(column, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    cum_counts = np.cumsum(counts)
    steps = np.arange(1, max_bins)
    nearest_indices = np.searchsorted(
        (cum_counts[:-1] + cum_counts[1:]) / 2, steps * len(column) / max_bins, "right"
    )
    # A frequent value can produce duplicate cut points, so shift the duplicates to the following midpoints.
    cut_indices = np.maximum.accumulate(nearest_indices - steps) + steps
    return midpoints[cut_indices[cut_indices < len(midpoints)]]
