"""Detect each file's licence from a notice in its text, falling back to the nearest ancestor licence file.

Notices are matched by cosine similarity of sparse TF-IDF vectors. The whole text is searched, since a notice may be
in a header or a footer. Different licences share most of their wording, so a passage must also contain the terms
that identify the licence and version in its template.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import to_column
from tablemill.llm.arrays import mix64, offsets_to_segment_ids, run_starts
from tablemill.llm.license_notices import NOTICES
from tablemill.llm.texts import (
    Words,
    split_normalized_words,
    iter_text_batches,
    text_or_empty,
    map_text_batches,
)
from tablemill.operators.joins import broadcast_if_small
from tablemill.workspace import materialize

TERM_BITS = 20
LICENSE_FILE_NAME = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[^/]*|\.(txt|md|rst|lesser))?$"
)
# SPDX value for a licence that is present but could not be identified.
UNRECOGNISED = "NOASSERTION"

_NUM_TERMS = 2**TERM_BITS
# A single line may have a higher share of out-of-vocabulary words, such as a name, than the notice as a whole.
_LINE_TOLERANCE = 0.9
# Score multiplier for a template when the passage names a different licence.
_UNNAMED_EVIDENCE = 0.5


def _terms(words: Words) -> np.ndarray:
    """Hash words to a fixed range of term ids, so the IDF table does not grow with the corpus."""
    return (mix64(words.hashes()) >> 64 - TERM_BITS).astype(np.int64)


def _term_counts(
    segment_ids: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment id, term id and count of each distinct (segment, term) pair."""
    keys = np.sort(segment_ids << TERM_BITS | terms)
    starts = run_starts(keys)
    return (
        keys[starts] >> TERM_BITS,
        keys[starts] & _NUM_TERMS - 1,
        np.diff(starts, append=len(keys)),
    )


def inverse_document_frequencies(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Compute the smoothed IDF of every term across all documents."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot at the end stores the document count.
        doc_freqs = np.zeros(_NUM_TERMS + 1, np.int64)
        for batch in iter_text_batches(batches):
            words = split_normalized_words(batch["text"])
            np.add.at(
                doc_freqs,
                _term_counts(offsets_to_segment_ids(words.offsets), _terms(words))[1],
                1,
            )
            doc_freqs[-1] += len(batch)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "count": doc_freqs[doc_freqs > 0]}
        )

    counts_df = docs.select(text_or_empty(text_col).alias("text")).mapInArrow(
        count_doc_freqs, "term long, count long"
    )
    totals = counts_df.groupBy("term").sum("count").toArrow()
    doc_freqs = np.zeros(_NUM_TERMS + 1)
    doc_freqs[totals[0].to_numpy()] = totals[1].to_numpy()
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


class NoticeMatcher:
    """Matches templates against passages: runs of consecutive lines or sentences that use licence vocabulary."""

    def __init__(
        self,
        notices: Mapping[str, Sequence[str]],
        idf: np.ndarray,
        min_similarity: float,
    ):
        templates = [(name, text) for name in sorted(notices) for text in notices[name]]
        templates += [
            (name, f"SPDX-License-Identifier: {name}") for name in sorted(notices)
        ]
        words = split_normalized_words(
            pa.array([text for _, text in templates], pa.string())
        )
        template_ids, term_ids, counts = _term_counts(
            offsets_to_segment_ids(words.offsets), _terms(words)
        )
        vocab, vocab_idx = np.unique(term_ids, return_inverse=True)
        self._names = [name for name, _ in templates]
        self._idf = idf
        self._min_similarity = min_similarity
        self._longest = 2 * int(np.diff(words.offsets).max(initial=0))
        self._columns = np.full(_NUM_TERMS, -1, np.int32)
        self._columns[vocab] = np.arange(len(vocab))
        self._templates = np.zeros((len(vocab) + 1, len(templates)))
        self._templates[vocab_idx, template_ids] = self._weights(term_ids, counts)
        self._templates /= np.linalg.norm(self._templates, axis=0)

        identifiers = split_normalized_words(pa.array(self._names, pa.string()))
        self._naming = np.zeros(self._templates.shape, bool)
        self._naming[
            self._columns[_terms(identifiers)],
            offsets_to_segment_ids(identifiers.offsets),
        ] = True
        self._naming &= self._templates > 0

    def _weights(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.sqrt(counts) * self._idf[terms]

    def _best_from(
        self, terms: np.ndarray, line_ids: np.ndarray
    ) -> tuple[float, float, str]:
        """Return the similarity, score and licence of the best prefix of ``terms`` that ends on a line boundary."""
        unique_terms, term_idx = np.unique(terms, return_inverse=True)
        counts = np.zeros((line_ids[-1] - line_ids[0] + 1, len(unique_terms)))
        np.add.at(counts, (line_ids - line_ids[0], term_idx), 1)
        passages = self._weights(unique_terms, counts.cumsum(axis=0))
        columns = self._columns[unique_terms]
        has_identifier = np.sign(passages) @ self._naming[columns] == self._naming.sum(
            axis=0
        )
        dot_products = passages @ self._templates[columns]
        cosines = dot_products / np.linalg.norm(passages, axis=1)[:, None]
        # Prefer a longer match unless its similarity is much lower.
        scores = np.where(cosines >= self._min_similarity, dot_products * cosines**2, 0)
        scores[~has_identifier] *= _UNNAMED_EVIDENCE
        best = np.unravel_index(scores.argmax(), scores.shape)
        return (
            min(cosines[best], 1.0),
            scores[best],
            self._names[best[1]] if has_identifier[best] else UNRECOGNISED,
        )

    def _may_match(
        self, run_ids: np.ndarray, terms: np.ndarray, num_runs: int
    ) -> np.ndarray:
        """Check whether each run of lines covers enough of any template to possibly reach the similarity threshold."""
        term_run_ids, term_ids, _ = _term_counts(run_ids, terms)
        columns = self._columns[term_ids]
        coverage = np.zeros(num_runs)
        for sq_weights in self._templates.T**2:
            coverage = np.maximum(
                coverage, np.bincount(term_run_ids, sq_weights[columns], num_runs)
            )
        return coverage >= self._min_similarity**2 - 1e-9

    def match(self, texts: pa.Array) -> list[list]:
        """Return the highest-scoring licence and its similarity for each text, or nulls if nothing matches."""
        words = split_normalized_words(texts)
        terms, data = _terms(words), words.data
        breaks = np.flatnonzero(
            (data[1:] == ord("\n")) | (data[1:] == ord(" ")) & (data[:-1] == ord("."))
        )
        starts = np.union1d(
            np.searchsorted(words.starts, breaks, "right"), words.offsets
        )
        line_ids = offsets_to_segment_ids(starts)
        text_ids = np.searchsorted(words.offsets, starts[:-1], "right") - 1

        term_lines, term_ids, counts = _term_counts(line_ids, terms)
        sq_weights = self._weights(term_ids, counts) ** 2
        # The share of a line's norm within the template vocabulary bounds its cosine similarity to any template.
        vocab_sq_norm = np.bincount(
            term_lines, sq_weights * (self._columns[term_ids] >= 0)
        )
        is_viable = vocab_sq_norm >= (
            self._min_similarity * _LINE_TOLERANCE
        ) ** 2 * np.bincount(term_lines, sq_weights)
        run_ids = np.cumsum(~is_viable) + text_ids
        term_mask = is_viable[term_lines]
        may_match = self._may_match(
            run_ids[term_lines[term_mask]],
            term_ids[term_mask],
            run_ids.max(initial=0) + 1,
        )
        viable = np.flatnonzero(is_viable & may_match[run_ids])
        run_ids = run_ids[viable]
        run_ends = starts[viable[np.searchsorted(run_ids, run_ids, "right") - 1] + 1]
        max_ends = starts[
            np.maximum(
                np.searchsorted(starts, starts[viable] + self._longest, "right") - 1,
                viable + 1,
            )
        ]

        names = [None] * len(texts)
        similarities = [None] * len(texts)
        best_scores = [0.0] * len(texts)
        for text_id, start, end in zip(
            text_ids[viable], starts[viable], np.minimum(run_ends, max_ends)
        ):
            similarity, score, name = self._best_from(
                terms[start:end], line_ids[start:end]
            )
            if score > best_scores[text_id]:
                names[text_id], similarities[text_id], best_scores[text_id] = (
                    name,
                    similarity,
                    score,
                )
        return [names, similarities]


def find_notices(
    files: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_similarity: float = 0.75,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the ``license`` and ``similarity`` columns based on the notice in each text.

    ``notices`` maps each licence to its templates. Both columns are null if the text is null, empty or has no
    notice. A notice that matches a template but names a different licence or version yields ``UNRECOGNISED``. If a
    text has several notices, the highest-scoring one is used, with ties going to the first.
    """
    matcher = NoticeMatcher(
        notices, inverse_document_frequencies(files, text_col), min_similarity
    )
    schema = "license string, similarity double"
    return map_text_batches(
        files, text_col, lambda batches: map(matcher.match, batches), schema
    )


def _ancestor_dirs(path: Column) -> Column:
    """Return a path's ancestor directories, starting from the root (an empty string)."""
    segments = F.array_remove(F.split(path, "/"), "")
    return F.transform(
        segments, lambda _, depth: F.array_join(F.slice(segments, 1, depth), "/")
    )


def inherit_licenses(matches_df: DataFrame, path_col: str = "path") -> DataFrame:
    """Fill in each missing ``license`` from the nearest ancestor directory that has a licence file.

    Adds ``license_path``, the file in which the licence was found. An unrecognised licence file yields
    ``UNRECOGNISED`` and blocks inheritance from parent directories. If a directory has several licence files, the
    one with the highest similarity is used, with ties broken by path. A file without a path inherits nothing.
    """
    other_cols = [
        name
        for name in matches_df.columns
        if name.lower() not in ("license", "similarity", "license_path")
    ]
    path = to_column(path_col).cast("string")
    is_license_file = F.coalesce(path.rlike(LICENSE_FILE_NAME), F.lit(False))
    name = F.coalesce("license", F.when(is_license_file, UNRECOGNISED))
    own_license = F.when(
        name.isNotNull(),
        F.struct(name.alias("license"), "similarity", path.alias("license_path")),
    )
    parent_dir = F.try_element_at(_ancestor_dirs(path), F.lit(-1))
    columns = [
        F.struct(*map(to_column, other_cols)),
        parent_dir,
        own_license,
        is_license_file,
    ]
    files_df = materialize(
        matches_df.select(*columns).toDF("row", "folder", "own", "is_license_file")
    )

    sort_key = F.struct(-F.coalesce("own.similarity", F.lit(0.0)), "own.license_path")
    dir_licenses_df = files_df.filter("is_license_file").groupBy(
        F.col("folder").alias("ancestor")
    )
    dir_licenses_df = dir_licenses_df.agg(F.min_by("own", sort_key).alias("declared"))
    ancestors = F.posexplode(_ancestor_dirs(F.concat("folder", F.lit("/_")))).alias(
        "depth", "ancestor"
    )
    nearest_df = (
        files_df.select("folder")
        .distinct()
        .select("folder", ancestors)
        .join(dir_licenses_df, "ancestor")
    )
    nearest_df = materialize(
        nearest_df.groupBy("folder").agg(
            F.max_by("declared", "depth").alias("inherited")
        )
    )
    joined_df = files_df.join(broadcast_if_small(nearest_df), "folder", "left")
    return joined_df.select(
        "row", F.coalesce("own", "inherited").alias("finding")
    ).select("row.*", "finding.*")


def scan_licenses(
    files: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_similarity: float = 0.75,
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Replace each file's text with ``license``, ``similarity`` and ``license_path`` (null if no licence is found).

    See ``find_notices`` and ``inherit_licenses`` for null handling and tie-breaking. Other columns and duplicate
    rows are preserved, texts may have any length, and empty input yields empty output. Only the match results are
    shuffled, never the texts.
    """
    return inherit_licenses(
        find_notices(files, notices, min_similarity, text_col).drop(text_col), path_col
    )
