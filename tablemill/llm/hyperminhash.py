"""Shingle sets and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The leading bits of a shingle's hash select a register. Each register stores the minimum hash suffix in its bucket
as a compact floating-point value: a leading-zero count followed by a short mantissa.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablemill.llm.arrays import (
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts,
)
from tablemill.llm.texts import split_on_whitespace

BUCKET_BITS = 8
ZERO_COUNT_BITS = 5
MANTISSA_BITS = 10
NUM_REGISTERS = 2**BUCKET_BITS
# Maximum probability that two sets exactly at the similarity threshold share no LSH band.
MAX_FALSE_NEGATIVE_RATE = 1e-6

_DENSIFIED_FLAG = np.uint16(1 << ZERO_COUNT_BITS + MANTISSA_BITS)


class ShingleSets(NamedTuple):
    """The distinct shingles of a batch of texts, as sorted 64-bit hashes. Set i starts at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, shingle_words: int) -> ShingleSets:
        """Build ASCII-lowercased word shingles. Texts under ``shingle_words`` words yield one, or none if blank."""
        words = split_on_whitespace(pc.ascii_lower(texts))
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        shingle_starts = concat_ranges(words.offsets[:-1], shingle_counts)
        offsets = sizes_to_offsets(shingle_counts)
        word_hashes = np.pad(words.hashes(), (0, shingle_words))
        text_lengths = np.repeat(word_counts, shingle_counts)
        hashes = np.zeros(len(shingle_starts), np.uint64)
        for i in range(shingle_words):
            hashes = mix64(
                hashes + word_hashes[shingle_starts + i] * (i < text_lengths)
            )
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        distinct_idx = np.flatnonzero(is_first[:-1])
        return cls(hashes[distinct_idx], np.searchsorted(distinct_idx, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return a fingerprint of each set as two 64-bit integers."""
        prefix_sums = [
            np.cumsum(np.pad(hashes, (1, 0)))
            for hashes in (self.hashes, mix64(self.hashes))
        ]
        return np.column_stack(
            [np.diff(prefix_sum[self.offsets]) for prefix_sum in prefix_sums]
        )


def compute_sketches(sets: ShingleSets) -> np.ndarray:
    """Compute each set's sketch as a row of 16-bit registers.

    Sketches are densified so that LSH banding also works for small sets: each empty register copies the first
    non-empty one in its own fixed random probe order and is flagged as densified. The registers of an empty set
    contain only the flag.
    """
    buckets = offsets_to_segment_ids(sets.offsets) * NUM_REGISTERS + (
        sets.hashes >> 64 - BUCKET_BITS
    ).astype(np.int64)
    min_idx = run_starts(buckets)
    fraction, exponent = np.frexp(
        (sets.hashes[min_idx] << BUCKET_BITS >> 11 | 1) / 2.0**53
    )
    leading_zeros = np.minimum(-exponent, 2**ZERO_COUNT_BITS - 1)
    sparse = np.full(len(sets.sizes) * NUM_REGISTERS, _DENSIFIED_FLAG)
    sparse[buckets[min_idx]] = leading_zeros << MANTISSA_BITS | (
        (2 * fraction - 1) * 2**MANTISSA_BITS
    ).astype(np.int32)
    sparse = sparse.reshape(-1, NUM_REGISTERS)

    sketches = sparse.copy()
    rows, cols = np.nonzero((sparse == _DENSIFIED_FLAG) & (sets.sizes > 0)[:, None])
    for probe_idx in np.argsort(
        mix64(np.arange(NUM_REGISTERS**2, dtype=np.uint64)).reshape(NUM_REGISTERS, -1)
    ).T:
        candidates = sparse[rows, probe_idx[cols]]
        sketches[rows, cols] = candidates | _DENSIFIED_FLAG
        rows = rows[candidates == _DENSIFIED_FLAG]
        cols = cols[candidates == _DENSIFIED_FLAG]
        if not len(rows):
            break
    return sketches


def choose_lsh_bands(threshold: float) -> tuple[int, int]:
    """Return the band count and width that meet ``MAX_FALSE_NEGATIVE_RATE``, preferring wider, then fewer, bands."""
    for band_width in range(NUM_REGISTERS, 0, -1):
        for num_bands in range(1, NUM_REGISTERS // band_width + 1):
            if (1 - threshold**band_width) ** num_bands <= MAX_FALSE_NEGATIVE_RATE:
                return num_bands, band_width
    raise ValueError(
        f"a similarity of {threshold} is too low for {NUM_REGISTERS} registers"
    )


def leading_zero_probabilities(set_sizes: np.ndarray) -> np.ndarray:
    """Return the probability of each leading-zero count in a register, for each set size."""
    bounds = 0.5 ** (BUCKET_BITS + np.arange(2**ZERO_COUNT_BITS + 1))
    return np.diff(np.exp(set_sizes[:, None] * np.log1p(-bounds)), axis=1)


def estimate_jaccard(
    sketches: np.ndarray,
    zero_probs: np.ndarray,
    query_idx: int,
    candidate_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one set's estimated Jaccard similarity to each candidate, and the number of registers used per estimate.

    Different shingles can produce the same register value, so expected collisions are subtracted from the matches.
    """
    query = sketches[query_idx]
    candidates = sketches[candidate_idx]
    num_filled = np.count_nonzero(query & candidates < _DENSIFIED_FLAG, axis=1)
    num_matches = np.count_nonzero(
        (query == candidates) & (query < _DENSIFIED_FLAG), axis=1
    )
    expected_collisions = (
        zero_probs[candidate_idx]
        @ zero_probs[query_idx]
        * (NUM_REGISTERS / 2**MANTISSA_BITS)
    )
    return (num_matches - expected_collisions) / np.maximum(num_filled, 1), num_filled
