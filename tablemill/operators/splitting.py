"""Reproducible sampling and train/validation/test splits."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.hashing import (
    SEED,
    TRAIN_TEST,
    hash_fraction,
    key_hash,
    label_by_proportion,
    assign_split,
)
from tablemill.functions.shares import percentage
from tablemill.operators.ordering import add_group_row_number
from tablemill.operators.reshaping import union_all
from tablemill.workspace import run_in_parallel

SPLIT_COL = "split"


def sample_rows(
    df: DataFrame, fraction: float, key: str | None = None, seed: int = SEED
) -> DataFrame:
    """Sample each row with probability ``fraction``, without a shuffle.

    With a ``key``, selection depends only on its hash. Otherwise rows, including duplicates, are sampled
    independently, and the sample is reproducible as long as the input files and their partitioning are unchanged.
    """
    return (
        df.filter(hash_fraction(key, seed) < fraction)
        if key
        else df.sample(fraction=fraction, seed=seed)
    )


def with_split(
    df: DataFrame,
    key: str,
    proportions: Mapping[str, float] = TRAIN_TEST,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column. Each key's assignment is stable when the table grows or is rewritten."""
    return df.withColumn(SPLIT_COL, assign_split(key, proportions, seed))


def filter_splits(df: DataFrame, *names: str) -> DataFrame:
    """Return the rows that belong to the named splits."""
    return df.filter(F.col(SPLIT_COL).isin(*names))


def write_splits(
    df: DataFrame, names: Iterable[str], writer: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    """Write each split to its own table with ``writer(name, df)`` and return the union of the tables as read back."""

    def write_split(name: str) -> DataFrame:
        return writer(name, filter_splits(df, name).drop(SPLIT_COL)).withColumn(
            SPLIT_COL, F.lit(name)
        )

    return union_all(run_in_parallel(df.sparkSession, write_split, list(names)))


def with_stratified_split(
    df: DataFrame,
    key: str,
    strata: Sequence[str],
    proportions: Mapping[str, float],
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column that divides each stratum, including null, by ``proportions`` to within one row."""
    ranked = add_group_row_number(
        df.withColumn("_draw", key_hash(key, seed)),
        strata,
        ["_draw", key],
        "_place",
        "_rows",
    )
    fraction = (F.col("_place") - 0.5) / F.col("_rows")
    return ranked.select(
        *df.columns, label_by_proportion(fraction, proportions).alias(SPLIT_COL)
    )


def class_distribution_by_split(
    df: DataFrame, column: str, overall_label: str = "original"
) -> DataFrame:
    """Return the ``count`` and ``percentage`` of each class in ``column``, per split and overall (``overall_label``)."""
    split_counts = df.groupBy(SPLIT_COL, column).count()
    counts = (
        split_counts.withColumn(
            "dataset", F.explode(F.array(F.col(SPLIT_COL), F.lit(overall_label)))
        )
        .groupBy("dataset", column)
        .agg(F.sum("count").alias("count"))
    )
    dataset_sizes = counts.groupBy("dataset").agg(F.sum("count").alias("_rows"))
    return (
        counts.join(dataset_sizes, "dataset")
        .withColumn("percentage", percentage("count", "_rows"))
        .drop("_rows")
    )
