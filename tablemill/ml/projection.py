"""Vector standardization and PCA projection, both fitted in a single pass."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from tablemill.functions.columns import ColumnOrName
from tablemill.ml.blocks import map_vectors, vector_moments
from tablemill.ml.persistence import saveable


@saveable
@dataclass(frozen=True)
class StandardSpace:
    """Scales each dimension to zero mean and unit population standard deviation; constant dimensions become 0.

    ``axes`` holds the top principal components of the standardized data as unit vectors, each signed so that its
    largest absolute loading is positive.
    """

    count: int
    mean: np.ndarray
    factor: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, vector_col: str, components: int = 2) -> StandardSpace:
        moments = vector_moments(df, vector_col)
        stddev = np.sqrt(np.diag(moments.scatter) / moments.count)
        scale = np.divide(1.0, stddev, out=np.zeros_like(stddev), where=stddev > 0)
        _, eigenvectors = np.linalg.eigh(moments.scatter * np.outer(scale, scale))
        axes = eigenvectors.T[::-1][:components]
        signs = np.sign(
            np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
        )
        return cls(int(moments.count), moments.mean, scale, axes * signs)

    def standardize(self, vector_col: ColumnOrName) -> Column:
        mean, scale = self.mean, self.factor
        return map_vectors(
            vector_col, lambda block: (block - mean) * scale, "array<double>"
        )

    def project(self, standardized_col: ColumnOrName) -> Column:
        """Project a standardized vector onto the principal components."""
        axes = self.axes
        return map_vectors(
            standardized_col, lambda block: block @ axes.T, "array<double>"
        )
