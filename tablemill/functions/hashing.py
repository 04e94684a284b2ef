"""Deterministic hash-based sampling and splitting that depend only on a row's key and a seed.

Unlike ``rand`` and ``randomSplit``, results are stable across repartitioning, task retries and query engines.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablemill.functions.columns import ColumnOrName, to_column

SEED = 42
TRAIN_TEST = {"train": 0.8, "test": 0.2}


def key_hash(key: ColumnOrName, seed: int = SEED) -> Column:
    """Return the first 32 bits of the MD5 of ``seed:key`` as an unsigned integer."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), to_column(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_fraction(key: ColumnOrName, seed: int = SEED) -> Column:
    """Hash a key to a uniformly distributed value in [0, 1)."""
    return key_hash(key, seed) / float(2**32)


def assign_fold(key: ColumnOrName, num_folds: int, seed: int = SEED) -> Column:
    """Assign a key to a cross-validation fold from 0 to ``num_folds - 1``."""
    return (key_hash(key, seed) % num_folds).cast("int")


def label_by_proportion(fraction: Column, proportions: Mapping[str, float]) -> Column:
    """Split [0, 1) into intervals sized by ``proportions`` and return the label of the one containing ``fraction``."""
    weights = [Fraction(str(proportion)) for proportion in proportions.values()]
    if not weights or min(weights) < 0 or not sum(weights):
        raise ValueError(
            f"shares must not be negative and must not all be zero: {dict(proportions)}"
        )
    *leading_names, last_name = proportions
    label = F.lit(last_name)
    for name, cumulative_weight in reversed(
        list(zip(leading_names, accumulate(weights)))
    ):
        label = F.when(
            fraction < float(cumulative_weight / sum(weights)), name
        ).otherwise(label)
    return label


def assign_split(
    key: ColumnOrName, proportions: Mapping[str, float] = TRAIN_TEST, seed: int = SEED
) -> Column:
    """Return the name of the split that a key belongs to."""
    return label_by_proportion(hash_fraction(key, seed), proportions)
