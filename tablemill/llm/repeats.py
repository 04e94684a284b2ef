"""Helpers for the two exact substring deduplicators, which find symbol windows that occur in an earlier document.

Each window is represented by an *anchor* (a minimizer): a shorter substring selected by content alone, so identical
windows have the same anchor at the same offset. A global count of anchor fingerprints filters out text that cannot
be duplicated. The remaining anchors are grouped and compared on their surrounding symbols, so a fingerprint
collision costs time but never changes the result.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tablemill.llm.arrays import KeyIndex, group_minimum, concat_ranges, run_starts
from tablemill.llm.exchange import MessageSchema, assign_buckets
from tablemill.llm.texts import to_list_array

# Anchors that occur more often than this are distributed across buckets per window to avoid skew.
HOT_ANCHOR_THRESHOLD = 10_000

FINGERPRINTS = MessageSchema(
    fingerprint=np.uint32, occurrences=np.uint16, indexed=np.bool_
)
SHARED_ANCHORS = MessageSchema(fingerprint=np.uint32, hot=np.bool_)
SPANS = MessageSchema(span_start=np.uint32, span_size=np.uint16)
SPANS_TYPE = "array<struct<start: long, end: long>>"

_WINDOW_BATCH_SIZE = 2**15
_LOW_32_MASK = np.uint64(2**32 - 1)


class Window(NamedTuple):
    """A sliding window of ``length`` symbols whose anchor starts at most ``reach`` symbols into it."""

    length: int
    reach: int

    @classmethod
    def of(cls, length: int) -> Window:
        if not 1 <= length <= 2**15:
            raise ValueError(
                f"a repeat must be from 1 to {2**15} symbols long, not {length}"
            )
        return cls(length, min(length // 2, 255))

    @property
    def anchor(self) -> int:
        return self.length - self.reach

    @property
    def context(self) -> int:
        return self.length + 2 + self.reach


class Anchors(NamedTuple):
    """Anchors at ``position``, each representing the windows that start from ``first`` to ``last`` inclusive."""

    position: np.ndarray
    first: np.ndarray
    last: np.ndarray
    doc_id: np.ndarray

    def take(self, selection: np.ndarray) -> Anchors:
        return Anchors(*(column[selection] for column in self))

    def one_per_window(self) -> Anchors:
        window_counts = self.last - self.first + 1
        starts = concat_ranges(self.first, window_counts)
        return Anchors(starts, starts, starts, np.repeat(self.doc_id, window_counts))

    def followed_by(self, other: Anchors) -> Anchors:
        return Anchors(*map(np.concatenate, zip(self, other)))


def choose_anchors(
    rank_fn: Callable[[int, int], np.ndarray],
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    window: Window,
) -> Anchors:
    """Select the leftmost lowest-ranked substring of each window in each document as its anchor.

    ``rank_fn(start, end)`` returns 64-bit ranks for the substrings starting in that range. Only the upper 32 bits
    are used.
    """
    num_windows = int(offsets[-1]) - window.length + 1
    firsts = [np.empty(0, np.int64)]
    positions = [np.empty(0, np.int64)]
    for start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        end = min(start + _WINDOW_BATCH_SIZE, num_windows) + window.reach
        min_ranks = rank_fn(start, end) & ~_LOW_32_MASK | np.arange(
            start, end, dtype=np.uint64
        )
        covered = 1
        while covered <= window.reach:
            step = min(covered, window.reach + 1 - covered)
            min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
            covered = covered + step
        change_idx = run_starts(min_ranks)
        firsts.append(start + change_idx)
        positions.append((min_ranks[change_idx] & _LOW_32_MASK).astype(np.int64))
    position = np.concatenate(positions)
    change_idx = run_starts(position)
    position = position[change_idx]
    first = np.concatenate(firsts)[change_idx]
    doc = np.searchsorted(offsets, position, "right") - 1
    last = np.minimum(
        np.append(first, num_windows)[1:] - 1, offsets[doc + 1] - window.length
    )
    first = np.maximum(first, offsets[doc])
    return Anchors(position, first, last, doc_ids[doc]).take(first <= last)


def _census_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Build keys with the bucket in the upper 32 bits and the anchor fingerprint in the lower 32 bits."""
    return assign_buckets(hashes, buckets) << 32 | hashes & _LOW_32_MASK


def emit_anchor_counts(
    shard: int,
    hashes: np.ndarray,
    doc_ids: np.ndarray,
    indexed: np.ndarray,
    buckets: int,
) -> pa.Table:
    """Emit a shard's partial count for each fingerprint. A fingerprint found in only one document counts once."""
    keys = _census_keys(hashes, buckets)
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    doc_ids = doc_ids[order]
    in_multiple_docs = np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(
        doc_ids, starts
    )
    occurrences = np.where(
        in_multiple_docs, np.diff(starts, append=len(keys)).clip(max=2**16 - 1), 1
    )
    keys = keys[order[starts]]
    indexed = np.logical_or.reduceat(indexed[order], starts)
    return FINGERPRINTS.pack(
        shard, keys >> 32, fingerprint=keys, occurrences=occurrences, indexed=indexed
    )


def count_anchors(bucket: int, reports: pa.Table, most: int) -> pa.Table:
    """Sum partial counts and send each shard its fingerprints that are indexed anywhere and in multiple documents.

    Fingerprints that occur more than ``most`` times are flagged as hot.
    """
    fingerprints = FINGERPRINTS.read(reports, "fingerprint")
    group_ids = np.unique(fingerprints, return_inverse=True)[1]
    occurrences = np.bincount(group_ids, FINGERPRINTS.read(reports, "occurrences"))[
        group_ids
    ]
    is_shared = (occurrences > 1) & (
        np.bincount(group_ids, FINGERPRINTS.read(reports, "indexed")) > 0
    )[group_ids]
    shards = FINGERPRINTS.senders(reports, "fingerprint")[is_shared]
    is_hot = occurrences[is_shared] > most
    return SHARED_ANCHORS.pack(
        bucket, shards, fingerprint=fingerprints[is_shared], hot=is_hot
    )


def lookup_anchors(
    hashes: np.ndarray, messages: pa.Table, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Look up anchors in the output of ``count_anchors`` and return masks of the shared and hot ones."""
    senders = SHARED_ANCHORS.senders(messages, "fingerprint").astype(np.uint64)
    indices = KeyIndex(
        senders << 32 | SHARED_ANCHORS.read(messages, "fingerprint")
    ).find(_census_keys(hashes, buckets))
    return indices >= 0, np.append(SHARED_ANCHORS.read(messages, "hot"), False)[indices]


def build_anchor_contexts(
    symbols: np.ndarray, anchors: Anchors, window: Window
) -> np.ndarray:
    """Build one context row per anchor that encodes all its windows, with symbols outside them set to zero.

    Row layout: the suffix starting at the anchor, truncated to the window length; the anchor's offsets within its
    last and first windows; then the symbols before the anchor in reverse order.
    """
    length, reach = window
    min_offset = (anchors.position - anchors.last)[:, None]
    max_offset = (anchors.position - anchors.first)[:, None]
    context = sliding_window_view(np.pad(symbols, (reach, length)), reach + length)[
        anchors.position
    ]
    suffix = context[:, reach:] * (np.arange(length) < length - min_offset)
    left_context = context[:, :reach][:, ::-1] * (np.arange(reach) < max_offset)
    return np.hstack(
        [
            suffix,
            min_offset.astype(symbols.dtype),
            max_offset.astype(symbols.dtype),
            left_context,
        ]
    )


def rows_to_byte_strings(rows: np.ndarray) -> np.ndarray:
    """Convert matrix rows to byte strings, so that sorting groups rows with a common prefix."""
    if not rows.shape[1]:
        return np.zeros(len(rows), "S1")
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1] * rows.itemsize}").ravel()


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common prefix (LCP) with the previous row."""
    is_mismatch = np.ones((len(rows), rows.shape[1] + 1), bool)
    is_mismatch[1:, :-1] = rows[1:] != rows[:-1]
    return is_mismatch.argmax(axis=1)


def resolve_anchors_locally(
    symbols: np.ndarray, anchors: Anchors, is_hot: np.ndarray, window: Window
) -> tuple[Anchors, Anchors, Anchors]:
    """Resolve duplicates within a shard, so that no bucket receives every occurrence of a frequent key.

    Returns the resolved anchors, whose full context occurs in an earlier document of the shard; the unresolved
    non-hot anchors; and the individual unresolved windows of hot anchors, which the caller buckets by full content.
    """

    def flag_duplicates(subset: Anchors) -> np.ndarray:
        return (
            group_minimum(
                rows_to_byte_strings(build_anchor_contexts(symbols, subset, window)),
                subset.doc_id,
            )
            < subset.doc_id
        )

    is_duplicate = flag_duplicates(anchors)
    hot_windows = anchors.take(is_hot & ~is_duplicate).one_per_window()
    is_duplicate_window = flag_duplicates(hot_windows)
    resolved = anchors.take(is_duplicate).followed_by(
        hot_windows.take(is_duplicate_window)
    )
    return (
        resolved,
        anchors.take(~is_hot & ~is_duplicate),
        hot_windows.take(~is_duplicate_window),
    )


def pack_resolved_spans(
    schema: MessageSchema, shard: int, resolved: Anchors, window: Window
) -> pa.Table:
    """Pack the spans of resolved anchors for the bucket with the shard's id, which sends them back unchanged."""
    sizes = resolved.last - resolved.first + window.length
    return schema.pack(
        shard, np.full(len(sizes), shard), span_start=resolved.first, span_size=sizes
    )


def extend_matches(
    contexts: np.ndarray, lcps: np.ndarray, doc_ids: np.ndarray, window: Window
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far matches with earlier documents extend left and right of each anchor's start, or zeros if none.

    ``contexts`` must be sorted, with ``lcps`` as their LCP array. Two anchors share the window at a given offset if
    they match that far to the left and for the rest of the window to the right. Both conditions define contiguous
    ranges in a sort order, so all anchors are extended against each other without enumerating pairs.
    """
    length, reach = window
    min_offset = contexts[:, length]
    max_offset = contexts[:, length + 1]
    left_context = contexts[:, length + 2 :]
    left_order = np.argsort(rows_to_byte_strings(left_context))
    left_lcps = common_prefix_lengths(left_context[left_order])
    left_rank = np.argsort(left_order)
    left_len = np.zeros(len(contexts), np.int64)
    right_len = np.zeros(len(contexts), np.int64)
    for offset in range(reach + 1):
        active = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
        right_id = np.cumsum(lcps < length - offset)[active]
        left_id = np.cumsum(left_lcps < offset)[left_rank[active]]
        duplicates = active[
            group_minimum(right_id << 32 | left_id, doc_ids[active]) < doc_ids[active]
        ]
        left_len[duplicates] = offset
        right_len[duplicates] = np.maximum(right_len[duplicates], length - offset)
    return left_len, right_len


def pack_spans(
    schema: MessageSchema,
    bucket: int,
    messages: pa.Table,
    order: np.ndarray,
    left_len: np.ndarray,
    right_len: np.ndarray,
) -> pa.Table:
    """Pack newly matched and locally resolved spans for their source shards. Match lengths are given in ``order``."""
    inverse_order = np.argsort(order)
    is_duplicate = right_len[inverse_order] > 0
    starts = schema.read(messages, "position") - left_len[inverse_order]
    sizes = (left_len + right_len)[inverse_order]
    shards = schema.senders(messages, "position")[is_duplicate]
    matched = SPANS.pack(
        bucket, shards, span_start=starts[is_duplicate], span_size=sizes[is_duplicate]
    )
    resolved = {name: schema.read(messages, name) for name in SPANS.types}
    return pa.concat_tables(
        [
            matched,
            SPANS.pack(bucket, schema.senders(messages, "span_start"), **resolved),
        ]
    )


def read_spans(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    starts = SPANS.read(messages, "span_start").astype(np.int64)
    return starts, starts + SPANS.read(messages, "span_size")


class RemovedSpans(NamedTuple):
    """Merged removed spans as shard offsets, plus each document's spans and their total size."""

    starts: np.ndarray
    ends: np.ndarray
    spans: pa.Array
    sizes: np.ndarray


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> RemovedSpans:
    """Merge overlapping or adjacent spans within each document."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    doc = np.searchsorted(offsets, starts, "right") - 1
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (doc[1:] != doc[:-1])
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    doc = doc[is_new_span]
    doc_spans = pa.StructArray.from_arrays(
        [starts - offsets[doc], ends - offsets[doc]], ["start", "end"]
    )
    sizes = np.bincount(doc, ends - starts, len(offsets) - 1).astype(np.int64)
    return RemovedSpans(
        starts,
        ends,
        to_list_array(doc_spans, np.searchsorted(doc, np.arange(len(offsets)))),
        sizes,
    )
