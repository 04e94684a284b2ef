"""Count BPE tokens without materializing them, vectorizing merges over a batch's pre-tokens in ragged arrays."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablemill.llm.arrays import sizes_to_offsets, run_starts
from tablemill.llm.pretokens import PreTokenizer
from tablemill.llm.texts import BATCH_BYTES, to_byte_buffer, map_text_batches
from tablemill.llm.vocabularies import MergeList


class TokenCounter:
    """Counts the tokens produced by a BPE merge list. Each special token in a text counts as one token."""

    def __init__(self, vocabulary: MergeList):
        left, right, self._joined = (
            np.array(vocabulary.merges, np.int64).reshape(-1, 3).T
        )
        self._byte_ids = np.array(vocabulary.byte_ids, np.int64)
        self._never = len(self._joined)
        pair_keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(pair_keys).astype(np.int32)
        self._pairs = pair_keys[self._ranks]
        self._bridged = _mergeable_byte_pairs(vocabulary)
        self._splitter = PreTokenizer()
        self._special = "|".join(
            map(re.escape, sorted(vocabulary.special_strings, key=len, reverse=True))
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text. BPE runs only once per distinct pre-token."""
        segments = texts
        offsets = np.arange(len(texts) + 1)
        if self._special:
            split_texts = pc.split_pattern_regex(texts, self._special)
            segments = split_texts.flatten()
            offsets = split_texts.offsets.to_numpy()
        pretokens = self._splitter.split(segments)
        counts = self._count_pieces(*to_byte_buffer(pretokens.distinct))
        return (
            np.diff(
                sizes_to_offsets(counts[pretokens.numbers])[pretokens.offsets[offsets]]
            )
            + np.diff(offsets)
            - 1
        )

    def _count_pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the number of tokens in each pre-token.

        A sequence needs one iteration per merge rank it uses, so pre-tokens are split wherever no merge can cross.
        """
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._bridged[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_counts = self._merge(self._byte_ids[data], np.diff(boundaries))
        return np.diff(
            sizes_to_offsets(token_counts)[np.searchsorted(boundaries, offsets)]
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys,
            self._ranks[indices],
            np.int32(self._never),
        )

    def _merge(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each sequence's token count after BPE. Each iteration merges every sequence's lowest-ranked pair."""
        token_counts = np.zeros(len(sizes), np.int64)
        seq_ids = np.arange(len(sizes))
        ranks = np.full(len(symbols), self._never, np.int32)
        stale_idx = np.arange(len(symbols) - 1)
        while len(seq_ids):
            offsets = sizes_to_offsets(sizes)
            ranks[stale_idx] = self._rank(symbols[stale_idx], symbols[stale_idx + 1])
            ranks[offsets[1:] - 1] = self._never
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_active = min_ranks < self._never
            token_counts[seq_ids[~is_active]] = sizes[~is_active]

            keep_mask = np.repeat(is_active, sizes)
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, sizes)))
            )
            symbols[merge_idx], keep_mask[merge_idx + 1] = (
                self._joined[ranks[merge_idx]],
                False,
            )
            sizes = (sizes - np.diff(np.searchsorted(merge_idx, offsets)))[is_active]
            seq_ids = seq_ids[is_active]
            is_merged = np.zeros(len(symbols), bool)
            is_merged[merge_idx] = True
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            is_merged = is_merged[keep_mask]
            stale_idx = np.flatnonzero(is_merged[:-1] | is_merged[1:])
        return token_counts


def _mergeable_byte_pairs(vocabulary: MergeList) -> np.ndarray:
    """Build a lookup table where ``[a, b]`` is true if a merge joins a token ending in byte a to one starting in b."""
    first_byte = {token: byte for byte, token in enumerate(vocabulary.byte_ids)}
    last_byte = dict(first_byte)
    is_mergeable = np.zeros((256, 256), bool)
    for left, right, merged in vocabulary.merges:
        if left not in first_byte or right not in first_byte:
            raise ValueError(f"token {merged} is ranked before one of its parts")
        first_byte[merged], last_byte[merged] = first_byte[left], last_byte[right]
        is_mergeable[last_byte[left], first_byte[right]] = True
    return is_mergeable


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions (as in "aaaa"), starting from the left."""
    indices = np.arange(len(positions))
    starts = run_starts(positions - indices)
    return positions[
        (indices - np.repeat(starts, np.diff(starts, append=len(positions)))) % 2 == 0
    ]


def count_tokens(
    docs: DataFrame, vocabulary: MergeList, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full text with no BOS or EOS tokens added.

    Null and empty texts have a count of 0. Each row is counted independently, regardless of its length or other
    columns. Duplicate rows are preserved, and empty input produces empty output.
    """
    counter = TokenCounter(vocabulary)

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[list]:
        return ([counter.count(texts)] for texts in batches)

    return map_text_batches(
        docs, text_col, count_batch_tokens, "n_tokens long", 8 * BATCH_BYTES
    )
