"""A text encoder trained on the input corpus, for semantic search without an external model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemill.ml.blocks import as_matrix, map_vectors, reduce_blocks
from tablemill.ml.persistence import saveable
from tablemill.workspace import materialize, ensure_min_partitions

# Iterating with a few extra dimensions makes the top components converge faster.
_OVERSAMPLING_DIMS = 8
_POWER_ITERATIONS = 3


def _compute_word_weights(df: DataFrame, key: str, text: str) -> DataFrame:
    """Return ``id``, lowercased ``word`` and log-scaled term frequency (``weight``) for the words of each text."""
    words = F.explode(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    grouped = df.select(F.col(key).alias("id"), words.alias("word")).groupBy(
        "id", "word"
    )
    return grouped.agg((1 + F.log(F.count("*"))).alias("weight"))


def _multiply_sparse_dense(
    weights: DataFrame, vectors: DataFrame, group_key: str, size: int
) -> DataFrame:
    """Multiply a sparse matrix by a dense one, as the weighted sum of the joined vectors per ``group_key``."""
    weighted_sums = F.expr(
        f"array({', '.join(f'sum(weight * vector[{i}])' for i in range(size))})"
    )
    return (
        weights.join(vectors, vectors.columns[0])
        .groupBy(group_key)
        .agg(weighted_sums.alias("vector"))
    )


def _project_onto_top_components(
    vectors: DataFrame, num_dims: int, size: int
) -> DataFrame:
    """Project vectors onto their top ``size`` components and orthonormalize. Components beyond the rank are zero."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        return (matrix := as_matrix(batch[0])).T @ matrix

    eigenvalues, eigenvectors = np.linalg.eigh(
        reduce_blocks(
            vectors.select("vector"), compute_gram_matrix, (num_dims, num_dims)
        )
    )
    is_nonzero = eigenvalues > 1e-12 * eigenvalues[-1]
    projection = (
        eigenvectors * is_nonzero / np.sqrt(np.where(is_nonzero, eigenvalues, 1))
    )[:, -size:]
    return vectors.withColumn(
        "vector",
        map_vectors("vector", lambda block: block @ projection, "array<double>"),
    )


@saveable
@dataclass(frozen=True)
class LatentEncoder:
    """Latent semantic analysis (Deerwester et al., 1990), stored as a table with one ``vector`` per ``word``.

    Co-occurring words load on the same components, so two texts can be similar without sharing a word.
    """

    words: DataFrame
    size: int

    @classmethod
    def fit(cls, df: DataFrame, text: str, size: int = 48) -> LatentEncoder:
        """Fit on all distinct texts by subspace iteration on their TF-IDF matrix. Vocabulary size is not limited."""
        texts = ensure_min_partitions(
            materialize(
                df.select(
                    F.xxhash64(text).alias("id"), F.col(text).alias("text")
                ).distinct()
            )
        )
        tf = materialize(_compute_word_weights(texts, "id", "text"))
        num_dims = size + _OVERSAMPLING_DIMS
        idf = materialize(
            tf.groupBy("word").agg(F.log1p(texts.count() / F.count("*")).alias("idf"))
        )
        weight = F.col("weight") * F.col("idf")
        weight /= F.sqrt(F.sum(weight**2).over(Window.partitionBy("id")))
        tfidf = ensure_min_partitions(
            materialize(
                tf.join(idf, "word").select("id", "word", weight.alias("weight"))
            )
        )

        random_vector = F.transform(
            F.sequence(F.lit(1), F.lit(num_dims)),
            lambda dim: F.xxhash64("word", dim) / 2.0**63,
        )
        word_vectors = idf.select("word", random_vector.alias("vector"))
        for num_components in [*[num_dims] * (_POWER_ITERATIONS - 1), size]:
            word_vectors = materialize(
                _multiply_sparse_dense(
                    tfidf,
                    _multiply_sparse_dense(tfidf, word_vectors, "id", num_dims),
                    "word",
                    num_dims,
                )
            )
            word_vectors = _project_onto_top_components(
                word_vectors, num_dims, num_components
            )
        weighted_vector = F.transform(
            "vector", lambda value: value * F.col("idf")
        ).alias("vector")
        return cls(
            materialize(word_vectors.join(idf, "word").select("word", weighted_vector)),
            size,
        )

    def encode(self, df: DataFrame, key: str, text: str) -> DataFrame:
        """Return ``key`` and ``embedding`` for each text with a known word. Out-of-vocabulary words are ignored."""
        return _multiply_sparse_dense(
            _compute_word_weights(df, key, text), self.words, "id", self.size
        ).toDF(key, "embedding")
