"""Numpy building blocks for the work inside one task: ragged arrays, runs and 64-bit hashes."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several pieces starts when they are laid end to end, followed by their total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of a ragged array, the number of its piece."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for each start and size, laid end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def group_minimum(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each element, the smallest value among the elements of its group."""
    order = np.argsort(groups)
    starts = run_starts(groups[order])
    smallest = np.empty_like(values)
    smallest[order] = np.repeat(
        np.minimum.reduceat(values[order], starts), np.diff(starts, append=len(order))
    )
    return smallest


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A mask of the positions that lie in any of the ordered, disjoint spans."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit of the result depends on every bit of the input."""
    mixed = values + _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


class KeyIndex:
    """A hash table of distinct 64-bit keys that answers a whole array of questions at once."""

    def __init__(self, keys: np.ndarray):
        mixed = mix64(keys.view(np.uint64))
        bits = max(len(keys).bit_length(), 16)
        order = np.argsort(mixed)
        self._mixed = np.append(mixed[order], _LOW_BYTE_MASKS[8])
        self._positions = np.append(order, -1).astype(np.int32)
        self._shift = 64 - bits
        self._slots = np.searchsorted(
            self._mixed, np.arange(2**bits, dtype=np.uint64) << self._shift
        ).astype(np.int32)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Where each value stands among the keys, or -1."""
        wanted = mix64(values.view(np.uint64))
        at = self._slots[(wanted >> self._shift).view(np.int64)].astype(np.int64)
        behind = np.flatnonzero(self._mixed[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self._mixed[at[behind]] < wanted[behind]]
        return np.where(self._mixed[at] == wanted, self._positions[at], -1)


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """For each position, and for the end, the next eight bytes as one integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte string ``data[start:end]``, however long."""
    eight = _uint64_windows(data)
    sizes = ends - starts
    hashes = (
        mix64(eight[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * _GOLDEN_GAMMA
    )
    long = np.flatnonzero(sizes > 8)
    further = (sizes[long] - 1) // 8
    depth = 8 * concat_ranges(np.ones_like(further), further)
    span = np.repeat(long, further)
    parts = (
        eight[starts[span] + depth]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span] - depth, 8)]
    )
    hashes[long] += np.add.reduceat(
        mix64(mix64(parts) + depth.astype(np.uint64)), sizes_to_offsets(further)[:-1]
    )
    return hashes


def window_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """A hash of every ``width`` consecutive symbols, by doubling from hashes that cover ``covered`` symbols each."""
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered += step
    return mix64(hashes)


def byte_window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive bytes."""
    covered = min(width, 8)
    return window_hashes(
        _uint64_windows(data)[:-covered] & _LOW_BYTE_MASKS[covered], width, covered
    )
