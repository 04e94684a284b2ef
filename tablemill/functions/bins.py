"""Column expressions for binning and encoding values with fixed edges and mappings."""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablemill.functions.columns import ColumnOrName, constant, to_column

_MAX_LINEAR_SCAN_ENTRIES = 16


def bin_index(
    value: ColumnOrName, edges: Sequence[float], closed: str = "left"
) -> Column:
    """Return the zero-based bin index given the bin ``edges``, or null if the value is null or out of range.

    ``closed`` sets which side of each bin is inclusive. The two outermost edges are always inclusive.
    """
    if closed not in ("left", "right"):
        raise ValueError(f"closed must be 'left' or 'right', not {closed!r}")
    if len(edges) < 2 or any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"edges must be at least two ascending numbers: {list(edges)}")
    bins = [
        F.when(to_column(value).between(*bounds), index)
        for index, bounds in enumerate(pairwise(edges))
    ]
    return F.coalesce(*(reversed(bins) if closed == "left" else bins))


def bin_label(
    index: ColumnOrName, labels: Sequence[str], default: str | None = None
) -> Column:
    """Return the label for a bin index, or ``default`` if the index is null or out of range."""
    return F.coalesce(
        F.get(constant(list(labels), "array<string>"), to_column(index)), F.lit(default)
    )


def lookup_value(
    text: ColumnOrName, mapping: Mapping[str, Any], value_type: str
) -> Column:
    """Look up a string in a static mapping, returning null if it is not found.

    Spark map lookups are linear scans, so a large mapping is bucketed into many small maps by the CRC32 of the key.
    """
    text = to_column(text)
    map_type = f"map<string,{value_type}>"
    if len(mapping) <= _MAX_LINEAR_SCAN_ENTRIES:
        return F.try_element_at(constant(dict(mapping), map_type), text)
    maps = [{} for _ in range(len(mapping) // 2)]
    for key, value in mapping.items():
        maps[zlib.crc32(key.encode()) % len(maps)][key] = value
    return F.try_element_at(
        F.get(
            constant(maps, f"array<{map_type}>"),
            (F.crc32(text) % len(maps)).cast("int"),
        ),
        text,
    )


def ordinal_code(
    text: ColumnOrName, categories: Sequence[str], start: int = 1
) -> Column:
    """Encode a string as its position in ``categories``, or null if it is not listed."""
    return lookup_value(
        text, {value: code for code, value in enumerate(categories, start)}, "int"
    )


def one_hot(index: ColumnOrName, size: int) -> Column:
    """Return a one-hot array of length ``size`` with the 1 at position ``index``."""
    index = to_column(index).cast("int")
    return F.concat(
        F.array_repeat(F.lit(0), index),
        F.array(F.lit(1)),
        F.array_repeat(F.lit(0), size - 1 - index),
    )
