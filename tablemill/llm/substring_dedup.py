"""Exact deduplication of word sequences using fixed-size blocks as anchors.

1. Split each document into non-overlapping blocks of half the minimum match length, so that every qualifying
   sequence contains a full block. The blocks form an index that is hash-partitioned into buckets.
2. Probe the index with every block-sized sliding window.
3. Shuffle the hits on each block to its bucket, along with their surrounding words, and extend them word by word
   in both directions. Overlapping extensions of adjacent hits are merged into maximal duplicate spans.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablemill.llm import repeats
from tablemill.llm.arrays import (
    span_mask,
    sizes_to_offsets,
    offsets_to_segment_ids,
    window_hashes,
)
from tablemill.llm.exchange import (
    SHARD_BYTES,
    MessageSchema,
    ShardedCorpus,
    assign_buckets,
)
from tablemill.llm.repeats import Anchors, Window
from tablemill.llm.texts import to_binary_array, to_list_array, split_on_whitespace

_HITS = MessageSchema(
    passage=np.uint8,
    passage_size=np.uint32,
    words_before=np.uint16,
    doc_id=np.int64,
    position=np.uint32,
    **repeats.SPANS.types,
)
_NO_HIT = np.uint64(2**64 - 1)


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
    hot_occurrences: int = repeats.HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. The output drops the text column and
    adds ``n_words``, ``removed_spans`` (maximal word ranges, zero-based and end-exclusive) and ``kept`` (the
    remaining words joined by single spaces), replacing any existing columns with those names.

    Matches are computed on the original input and never cross document boundaries. Duplicates within a single
    document are kept. Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and null ids sort last. Text length is limited only by task memory. Empty input produces empty output.
    """
    window = Window.of(min_words)._replace(reach=min_words // 2)
    corpus = ShardedCorpus(docs, id_col, text_col, shard_bytes)
    probes = corpus.send(
        partial(_index_and_probe, block=window.anchor, buckets=corpus.count),
        repeats.FINGERPRINTS,
    )
    anchors = corpus.answer(
        probes,
        partial(repeats.count_anchors, most=hot_occurrences),
        repeats.SHARED_ANCHORS,
    )
    hits = corpus.reply(
        anchors, partial(_emit_hits, window=window, buckets=corpus.count), _HITS
    )
    spans = corpus.answer(hits, partial(_extend_hits, window=window), repeats.SPANS)
    return corpus.finish(
        spans,
        _remove_spans,
        f"n_words long, removed_spans {repeats.SPANS_TYPE}, kept string",
    )


def _index_and_probe(
    shard: int, documents: pa.Table, block: int, buckets: int
) -> pa.Table:
    words = split_on_whitespace(documents["text"])
    doc_idx = offsets_to_segment_ids(words.offsets)
    positions = np.arange(len(words.starts))
    probes = np.flatnonzero(positions + block <= words.offsets[doc_idx + 1])
    doc_idx = doc_idx[probes]
    is_block = (probes - words.offsets[doc_idx]) % block == 0
    hashes = window_hashes(words.hashes(), block)[probes]
    return repeats.emit_anchor_counts(
        shard, hashes, documents["id"].to_numpy()[doc_idx], is_block, buckets
    )


def _emit_hits(
    shard: int, documents: pa.Table, census: pa.Table, window: Window, buckets: int
) -> pa.Table:
    words = split_on_whitespace(documents["text"])
    word_hashes = words.hashes()
    hashes = window_hashes(word_hashes, window.anchor)
    is_hit, is_hot = repeats.lookup_anchors(hashes, census, buckets)
    # Frequent passages are indexed at every alignment. One hit per sequence suffices if all copies select the same one.
    ranks = np.where(is_hit, hashes >> 1, _NO_HIT)
    doc_ids = documents["id"].to_numpy()
    anchors = repeats.choose_anchors(
        lambda start, end: ranks[start:end], words.offsets, doc_ids, window
    )
    anchors = anchors.take(is_hit[anchors.position])
    resolved, blocks, sequences = repeats.resolve_anchors_locally(
        words.codes(), anchors, is_hot[anchors.position], window
    )

    # The high bits of a selected hash are biased towards zero, so partition on the low 32 bits.
    partition_keys = [hashes[blocks.position] << 32]
    if len(sequences.position):
        partition_keys.append(
            window_hashes(word_hashes, window.length)[sequences.position]
        )
    bucket_ids = assign_buckets(np.concatenate(partition_keys), buckets)
    order = np.argsort(bucket_ids, kind="stable")
    hits = blocks.followed_by(sequences).take(order)
    starts = words.starts[hits.first]
    ends = words.ends[hits.last + window.length - 1]
    passages = b"".join(
        words.data.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    )
    messages = _HITS.pack(
        shard,
        bucket_ids[order],
        passage=(np.frombuffer(passages, np.uint8), ends - starts),
        passage_size=ends - starts,
        words_before=hits.position - hits.first,
        doc_id=hits.doc_id,
        position=hits.position,
    )
    return pa.concat_tables(
        [messages, repeats.pack_resolved_spans(_HITS, shard, resolved, window)]
    )


def _extend_hits(bucket: int, mail: pa.Table, window: Window) -> pa.Table:
    words = split_on_whitespace(
        to_binary_array(
            _HITS.read(mail, "passage"),
            sizes_to_offsets(_HITS.read(mail, "passage_size")),
        )
    )
    first = words.offsets[:-1]
    last = words.offsets[1:] - window.length
    hits = Anchors(
        first + _HITS.read(mail, "words_before"),
        first,
        last,
        _HITS.read(mail, "doc_id"),
    )
    contexts = repeats.build_anchor_contexts(words.codes(), hits, window)
    order = np.argsort(repeats.rows_to_byte_strings(contexts))
    contexts = contexts[order]
    before, after = repeats.extend_matches(
        contexts, repeats.common_prefix_lengths(contexts), hits.doc_id[order], window
    )
    return repeats.pack_spans(_HITS, bucket, mail, order, before, after)


def _remove_spans(documents: pa.Table, mail: pa.Table) -> tuple:
    words = split_on_whitespace(documents["text"])
    removed = repeats.merge_spans(*repeats.read_spans(mail), words.offsets)
    word_counts = np.diff(words.offsets)
    remaining_words = words.spellings().filter(
        ~span_mask(len(words.starts), removed.starts, removed.ends)
    )
    texts = pc.binary_join(
        to_list_array(remaining_words, sizes_to_offsets(word_counts - removed.sizes)),
        pa.scalar(b" "),
    )
    return word_counts, removed.spans, texts.view(pa.string())
