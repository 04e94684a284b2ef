"""Ratios of counts in integer arithmetic, so that values exactly on a threshold compare correctly."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablemill.functions.columns import ColumnOrName, to_column

# Up to this denominator, products with any realistic row count fit in 64 bits.
_MAX_SMALL_DENOMINATOR = 10_000


def to_exact_fraction(ratio: float) -> Fraction:
    """Convert a ratio to an exact fraction as written: 0.1 becomes 1/10, not the nearest double."""
    if not 0 <= ratio <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {ratio}")
    return Fraction(str(ratio))


def min_count_for_ratio(ratio: float, total: int) -> int:
    """Return the smallest count that is at least ``ratio * total``."""
    return math.ceil(to_exact_fraction(ratio) * total)


def _cross_multiply(
    count: ColumnOrName, total: ColumnOrName, threshold: float
) -> tuple[Column, Column]:
    ratio = to_exact_fraction(threshold).limit_denominator(10**17)
    data_type = (
        "bigint" if ratio.denominator <= _MAX_SMALL_DENOMINATOR else "decimal(19, 0)"
    )
    return (
        to_column(count).cast(data_type) * ratio.denominator,
        to_column(total).cast(data_type) * ratio.numerator,
    )


def ratio_at_least(
    count: ColumnOrName, total: ColumnOrName, threshold: float
) -> Column:
    """Check whether ``count / total`` is at least ``threshold``."""
    left, right = _cross_multiply(count, total, threshold)
    return left >= right


def ratio_exceeds(count: ColumnOrName, total: ColumnOrName, threshold: float) -> Column:
    """Check whether ``count / total`` is strictly greater than ``threshold``."""
    left, right = _cross_multiply(count, total, threshold)
    return left > right


def percentage(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to two decimal places."""
    count = to_column(count).cast("bigint")
    total = to_column(total).cast("bigint")
    return F.call_function("div", count * 20_000 + total, total * 2) / 100


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
