"""Exact deduplication of byte substrings using a distributed sparse suffix array.

1. Sample suffixes at minimizers, so that identical substrings of the minimum length contain a sampled suffix at the
   same offset. Suffixes whose prefix occurs in no other document cannot match and are dropped before sorting.
2. Each shard sorts its suffixes and sends one front-coded run to each bucket. Suffixes are partitioned by prefix,
   and each includes a few preceding bytes to cover the suffixes that were not sampled.
3. Each bucket merges its runs with a loser tree to build its partition of the suffix array and of the longest
   common prefix (LCP) array. The LCP intervals identify the duplicates.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablemill.llm import repeats
from tablemill.llm.arrays import (
    byte_window_hashes,
    span_mask,
    sizes_to_offsets,
    run_starts,
    span_hashes,
)
from tablemill.llm.exchange import (
    SHARD_BYTES,
    MessageSchema,
    ShardedCorpus,
    assign_buckets,
)
from tablemill.llm.repeats import Anchors, Window
from tablemill.llm.sorted_runs import front_code, merge_runs
from tablemill.llm.texts import to_binary_array, to_byte_buffer

_RUNS = MessageSchema(
    tails=np.uint8,
    shared=np.uint16,
    doc_id=np.int64,
    position=np.uint32,
    **repeats.SPANS.types,
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_characters: bool = False,
    shard_bytes: int = SHARD_BYTES,
    hot_occurrences: int = repeats.HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller id.

    The output drops the text column and adds ``n_bytes``, ``removed_spans`` (maximal byte ranges, zero-based and
    end-exclusive) and the binary column ``kept``, replacing any existing columns with those names. With
    ``whole_characters``, spans are expanded to character boundaries so that ``kept`` is valid UTF-8.

    Matches are computed on the original input and never cross document boundaries. Duplicates within a single
    document are kept. Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and null ids sort last. Text length is limited only by task memory. Empty input produces empty output.
    """
    window = Window.of(min_bytes)
    corpus = ShardedCorpus(docs, id_col, text_col, shard_bytes)
    prefix_counts = corpus.send(
        partial(_emit_prefix_counts, window=window, buckets=corpus.count),
        repeats.FINGERPRINTS,
    )
    anchors = corpus.answer(
        prefix_counts,
        partial(repeats.count_anchors, most=hot_occurrences),
        repeats.SHARED_ANCHORS,
    )
    runs = corpus.reply(
        anchors, partial(_emit_sorted_runs, window=window, buckets=corpus.count), _RUNS
    )
    spans = corpus.answer(runs, partial(_merge_and_scan, window=window), repeats.SPANS)
    schema = f"n_bytes long, removed_spans {repeats.SPANS_TYPE}, kept binary"
    return corpus.finish(
        spans, partial(_remove_spans, whole_characters=whole_characters), schema
    )


def _sample_suffixes(documents: pa.Table, window: Window) -> tuple[np.ndarray, Anchors]:
    data, offsets = to_byte_buffer(documents["text"])

    def compute_ranks(start: int, end: int) -> np.ndarray:
        return byte_window_hashes(data[start : end + window.anchor - 1], window.anchor)

    return data, repeats.choose_anchors(
        compute_ranks, offsets, documents["id"].to_numpy(), window
    )


def _prefix_hashes(
    data: np.ndarray, suffixes: Anchors, prefix_length: int
) -> np.ndarray:
    return span_hashes(data, suffixes.position, suffixes.position + prefix_length)


def _emit_prefix_counts(
    shard: int, documents: pa.Table, window: Window, buckets: int
) -> pa.Table:
    data, suffixes = _sample_suffixes(documents, window)
    hashes = _prefix_hashes(data, suffixes, window.anchor)
    return repeats.emit_anchor_counts(
        shard, hashes, suffixes.doc_id, np.ones(len(hashes), bool), buckets
    )


def _emit_sorted_runs(
    shard: int, documents: pa.Table, census: pa.Table, window: Window, buckets: int
) -> pa.Table:
    data, sampled = _sample_suffixes(documents, window)
    is_hit, is_hot = repeats.lookup_anchors(
        _prefix_hashes(data, sampled, window.anchor), census, buckets
    )
    resolved, sparse, dense = repeats.resolve_anchors_locally(
        data, sampled.take(is_hit), is_hot[is_hit], window
    )
    hashes = np.concatenate(
        [
            _prefix_hashes(data, sparse, window.anchor),
            _prefix_hashes(data, dense, window.length),
        ]
    )
    suffixes = sparse.followed_by(dense)
    bucket_ids = assign_buckets(hashes, buckets)

    contexts = repeats.build_anchor_contexts(data, suffixes, window)
    order = np.lexsort([repeats.rows_to_byte_strings(contexts), bucket_ids])
    contexts = contexts[order]
    suffixes = suffixes.take(order)
    bucket_ids = bucket_ids[order]
    lcp = repeats.common_prefix_lengths(contexts)
    lcp[run_starts(bucket_ids)] = 0
    tails = front_code(contexts, lcp)
    runs = _RUNS.pack(
        shard,
        bucket_ids,
        tails=tails,
        shared=lcp,
        doc_id=suffixes.doc_id,
        position=suffixes.position,
    )
    return pa.concat_tables(
        [runs, repeats.pack_resolved_spans(_RUNS, shard, resolved, window)]
    )


def _merge_and_scan(bucket: int, mail: pa.Table, window: Window) -> pa.Table:
    run_offsets = np.unique(_RUNS.offsets(mail, "shared"))
    contexts, lcp, order = merge_runs(
        _RUNS.read(mail, "tails"),
        _RUNS.read(mail, "shared"),
        run_offsets,
        window.context,
    )
    before, after = repeats.extend_matches(
        contexts, lcp, _RUNS.read(mail, "doc_id")[order], window
    )
    return repeats.pack_spans(_RUNS, bucket, mail, order, before, after)


def _remove_spans(documents: pa.Table, mail: pa.Table, whole_characters: bool) -> tuple:
    data, offsets = to_byte_buffer(documents["text"])
    starts, ends = repeats.read_spans(mail)
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
    removed = repeats.merge_spans(starts, ends, offsets)
    remaining_bytes = data[~span_mask(len(data), removed.starts, removed.ends)]
    byte_counts = np.diff(offsets)
    return (
        byte_counts,
        removed.spans,
        to_binary_array(remaining_bytes, sizes_to_offsets(byte_counts - removed.sizes)),
    )
