"""Detect exact and edited benchmark items in training documents using rare n-gram seeds and local alignment.

The benchmark is sent to tasks in blocks of a target size, so the corpus is only scanned and never shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tablemill.functions.columns import to_column, total
from tablemill.llm.arrays import (
    KeyIndex,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts,
    window_hashes,
)
from tablemill.llm.texts import (
    Words,
    split_normalized_words,
    iter_text_batches,
    text_or_empty,
)
from tablemill.operators.joins import broadcast_if_small
from tablemill.workspace import materialize

BLOCK_BYTES = 16 * 2**20

MATCH, MISMATCH, GAP = 2, -1, -1

_MATCH_FIELD_TYPES = {
    "score": LongType(),
    "similarity": DoubleType(),
    "start_word": LongType(),
    "end_word": LongType(),
}


@dataclass(frozen=True)
class MatchRule:
    """Seed selection settings and match thresholds.

    An item's seeds are its n-grams of length ``seed_words`` expected by chance less than once per 2 ** ``seed_bits``
    words, and always include its ``min_seeds`` rarest n-grams. A passage matches if its alignment score reaches
    ``min_similarity`` times the item's maximum score, or the score of ``long_match`` consecutive matching words.
    """

    seed_words: int = 3
    seed_bits: float = 24.0
    min_seeds: int = 3
    min_similarity: float = 0.5
    long_match: int = 13

    def least_score(self, item_length: int) -> float:
        return MATCH * min(self.min_similarity * item_length, self.long_match)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the Smith-Waterman score of two word sequences and the best alignment's start and end in the passage.

    The matrix is filled row by row. Each cell packs the score in the high 32 bits and the start column in the low 32.
    """
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * (GAP << 32)
    row = initial_row
    best = (0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH << 32, MISMATCH << 32)
        row = np.maximum(initial_row, row + (GAP << 32))
        row[1:] = np.maximum(row[1:], diagonal)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int(row.argmax())
        score, start = divmod(int(row[end]), 2**32)
        if score > best[0]:
            best = score, start, end
    return best


def _hash_ngrams(
    words: Words, hashes: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and start position of each n-gram that does not cross a text boundary."""
    text_idx = offsets_to_segment_ids(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(hashes)) + ngram_size <= words.offsets[text_idx + 1]
    )
    return window_hashes(hashes, ngram_size)[starts], text_idx[starts], starts


def _compute_word_surprisal(corpus: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """Return each word's surprisal: -log2 of its relative frequency in the corpus."""
    vocabulary, inverse = np.unique(hashes, return_inverse=True)
    index = KeyIndex(vocabulary)
    num_bins = len(vocabulary) + 1

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_bins, np.int64)
        for batch in iter_text_batches(batches):
            np.add.at(
                counts, index.find(split_normalized_words(batch["text"]).hashes()), 1
            )
        yield pa.record_batch(
            {"word": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    sums = (
        corpus.select("text")
        .mapInArrow(count_words, "word long, count long")
        .groupBy("word")
        .sum("count")
        .toArrow()
    )
    counts = np.full(num_bins, 0.5)
    counts[sums[0].to_numpy()] += sums[1].to_numpy()
    return -np.log2(counts / counts.sum())[inverse]


class _SeedIndex:
    """Inverted index of seed n-grams for one block of benchmark items.

    Seed rarity is estimated from unigram frequencies and the number of items sharing the n-gram. Using the n-gram's
    own corpus frequency would miss the most frequently leaked items.
    """

    def __init__(self, items: pa.Table, corpus: DataFrame, rule: MatchRule):
        words = split_normalized_words(items["text"].combine_chunks())
        self.rule = rule
        self.ids = items["item_id"]
        self.words = words.hashes()
        self.offsets = words.offsets
        ngrams, item_idx, starts = _hash_ngrams(words, self.words, rule.seed_words)
        cumulative_bits = np.concatenate(
            [[0], np.cumsum(_compute_word_surprisal(corpus, self.words))]
        )
        _, inverse, ngram_counts = np.unique(
            ngrams, return_inverse=True, return_counts=True
        )
        bits = (
            cumulative_bits[starts + rule.seed_words]
            - cumulative_bits[starts]
            - np.log2(ngram_counts[inverse])
        )

        rarity_order = np.lexsort([-bits, item_idx])
        rank_in_item = np.arange(len(item_idx)) - np.searchsorted(item_idx, item_idx)
        seeds = rarity_order[
            (rank_in_item < rule.min_seeds) | (bits[rarity_order] >= rule.seed_bits)
        ]
        seeds = seeds[np.argsort(ngrams[seeds])]
        seed_hashes, self.firsts, self.counts = np.unique(
            ngrams[seeds], return_index=True, return_counts=True
        )
        self.seeds = KeyIndex(seed_hashes)
        self.seed_items, self.seed_offsets = (
            item_idx[seeds],
            (starts - self.offsets[item_idx])[seeds],
        )

    def _passages(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Group seed hits that imply a similar item position into (doc, item, start word, end word) candidates."""
        ngrams, doc, positions = _hash_ngrams(words, hashes, self.rule.seed_words)
        slots = self.seeds.find(ngrams)
        hits = np.flatnonzero(slots >= 0)
        seed = concat_ranges(self.firsts[slots[hits]], self.counts[slots[hits]])
        hits = hits.repeat(self.counts[slots[hits]])
        candidates = np.column_stack(
            [
                doc[hits],
                self.seed_items[seed],
                positions[hits] - self.seed_offsets[seed],
            ]
        )
        doc, item, start = np.unique(candidates, axis=0).T
        size = np.diff(self.offsets)[item]
        is_new = np.diff(start, prepend=0) > size
        is_new[run_starts(doc << 32 | item)] = True
        doc = doc[is_new]
        item = item[is_new]
        size = size[is_new]
        first = start[is_new]
        last = start[np.roll(is_new, -1)]
        first = np.maximum(first - size, words.offsets[doc])
        end = np.minimum(last + 2 * size, words.offsets[doc + 1])
        return zip(doc.tolist(), item.tolist(), first.tolist(), end.tolist())

    def match(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            words = split_normalized_words(batch["text"])
            best = {}
            hashes = words.hashes()
            for doc, item, first, end in self._passages(words, hashes):
                item_words = self.words[self.offsets[item] : self.offsets[item + 1]]
                passage = hashes[first:end]
                min_score = max(
                    self.rule.least_score(len(item_words)),
                    best.get((doc, item), [0])[0] + 1,
                )
                # Bag-of-words overlap gives an upper bound on the score, which prunes most spurious seed hits.
                if (
                    MATCH
                    * (Counter(item_words.tolist()) & Counter(passage.tolist())).total()
                    < min_score
                ):
                    continue
                (score, start, stop), offset = align(item_words, passage), first - int(
                    words.offsets[doc]
                )
                if score >= min_score:
                    best[doc, item] = (
                        score,
                        score / (MATCH * len(item_words)),
                        start + offset,
                        stop + offset,
                    )
            if best:
                doc_indices, item_indices = map(list, zip(*best))
                ids = [
                    batch["doc_id"].take(doc_indices),
                    self.ids.take(item_indices).combine_chunks(),
                ]
                yield pa.record_batch(
                    [*ids, *map(list, zip(*best.values()))],
                    ["doc_id", "item_id", *_MATCH_FIELD_TYPES],
                )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: MatchRule = MatchRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    The output columns are ``doc_id``, ``item_id``, the alignment ``score``, ``similarity`` (0 to 1), and
    ``start_word`` and ``end_word`` in the document (zero-based, end exclusive). Case and punctuation are ignored.
    Only the best match per pair is returned; ties between widely separated matches go to the first.

    Null or empty texts and items shorter than a seed never match. Null and duplicate ids are passed through, so
    duplicate rows produce duplicate matches. Other columns are ignored, and the result is empty if either input is.
    Documents can be any length; alignment time is quadratic in the item length.
    """
    corpus = docs.select(
        to_column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    items = items.select("item_id", text_or_empty("text").alias("text"))
    schema = StructType(
        [
            corpus.schema["doc_id"],
            items.schema["item_id"],
            *starmap(StructField, _MATCH_FIELD_TYPES.items()),
        ]
    )
    num_blocks = max(
        1,
        math.ceil(
            items.agg(total(F.octet_length("text").cast("long") + 16)).first()[0]
            / block_bytes
        ),
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    block_matches = (
        corpus.mapInArrow(
            _SeedIndex(items.filter(block_id == block).toArrow(), corpus, rule).match,
            schema,
        )
        for block in range(num_blocks)
    )
    return reduce(DataFrame.union, block_matches)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    rule: MatchRule = MatchRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop documents whose id is reported by ``find_contamination``. Ids are compared with null-safe equality."""
    matches = find_contamination(docs, items, rule, id_col, text_col)
    leaked_ids = materialize(
        matches.select(F.col("doc_id").alias("leaked_id")).distinct()
    )
    return docs.join(
        broadcast_if_small(leaked_ids),
        docs[id_col].eqNullSafe(leaked_ids["leaked_id"]),
        "left_anti",
    )
