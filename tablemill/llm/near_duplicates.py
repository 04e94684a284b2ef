"""Cluster near-duplicate documents with HyperMinHash LSH, verifying candidates against the full shingle sets.

Candidate pairs are never materialized. Documents with identical shingle sets are deduplicated first. The most
central member of each LSH bucket is its leader, buckets with the same leader form a *candidate group*, and each
group's documents are linked within one task.

An oversized group is split into blocks, with the leader replicated to each, which connects most of the group.
A member outside the leader's component may still match one in another block. It becomes a *probe* (the ``visitor``
column) and is compared, in tiles of bounded size, with the members that its exclusive shingles do not rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.functions.columns import to_column, total
from tablemill.llm import hyperminhash
from tablemill.llm.arrays import (
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts,
)
from tablemill.llm.components import find_connected_components
from tablemill.llm.exchange import SHARD_BYTES, MessageSchema, assign_buckets
from tablemill.llm.hyperminhash import ShingleSets
from tablemill.llm.texts import (
    to_binary_array,
    iter_text_batches,
    text_or_empty,
    map_text_batches,
)
from tablemill.operators.joins import broadcast_if_small
from tablemill.workspace import materialize

# A pair is verified unless its estimated similarity is more than this many standard errors below the threshold.
ESTIMATE_MARGIN = 6.0

# Per-document overhead added to the text size. This bounds the number of documents in a block.
_DOCUMENT_BYTES = 4096
_SHINGLES = MessageSchema(shingle=np.uint64, holder=np.int64, alone=np.bool_)
_LINKS = "leader long, id long, root long, n_shingles long, with_leader boolean"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents are linked if the Jaccard similarity of their word shingles is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold lies above 0 and up to 1"
            )

    def is_met(
        self, overlap: np.ndarray | Column, size_sum: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check the threshold using integer arithmetic, so that a similarity exactly equal to it passes."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return overlap * ratio.denominator >= (size_sum - overlap) * ratio.numerator


def _rows_as_binaries(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def sketch_documents(
    docs: DataFrame, shingle_words: int = 5, text_col: str = "text"
) -> DataFrame:
    """Add ``n_shingles``, a ``digest`` of the shingle set, and its sketch ``registers`` (two bytes each)."""

    def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            sets = ShingleSets.of(texts, shingle_words)
            yield [
                sets.sizes,
                _rows_as_binaries(sets.digests()),
                _rows_as_binaries(hyperminhash.compute_sketches(sets)),
            ]

    return map_text_batches(
        docs,
        text_col,
        sketch_batches,
        "n_shingles long, digest binary, registers binary",
    )


class _LocalLinker:
    """Tracks connected components among the documents in a single task."""

    def __init__(self, texts: pa.ChunkedArray, likeness: SimilarityConfig):
        self.likeness = likeness
        self.sets = ShingleSets.of(texts, likeness.shingle_words)
        self.sizes, self.registers = self.sets.sizes, hyperminhash.compute_sketches(
            self.sets
        )
        self.chances = hyperminhash.leading_zero_probabilities(self.sizes)
        bands, width = hyperminhash.choose_lsh_bands(likeness.threshold)
        self.bands = np.zeros((len(texts), bands), np.uint64)
        for offset in range(width):
            self.bands = mix64(
                self.bands + self.registers[:, offset : bands * width : width]
            )
        unique_hashes, self.codes = np.unique(self.sets.hashes, return_inverse=True)
        self.held = np.zeros(len(unique_hashes), bool)
        self.component = np.arange(len(texts))

    def _verify(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        doc_codes = self.codes[self.sets.offsets[doc] : self.sets.offsets[doc + 1]]
        sizes = self.sizes[candidates]
        self.held[doc_codes] = True
        is_shared = self.held[
            self.codes[concat_ranges(self.sets.offsets[candidates], sizes)]
        ]
        self.held[doc_codes] = False
        overlap = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return candidates[self.likeness.is_met(overlap, sizes + len(doc_codes))]

    def link(self, doc: int, targets: slice, group: slice) -> None:
        """Merge the component of ``doc`` with those of its matches in ``targets``. All must be within ``group``."""
        shares_band = (self.bands[targets] == self.bands[doc]).any(axis=1) & (
            self.sizes[targets] > 0
        )
        candidates = targets.start + np.flatnonzero(shares_band)
        threshold = self.likeness.threshold
        estimate, sample_size = hyperminhash.estimate_jaccard(
            self.registers, self.chances, doc, candidates
        )
        margin = (
            ESTIMATE_MARGIN * np.sqrt(threshold * (1 - threshold) / sample_size)
            + 1 / sample_size
        )
        within_margin = np.flatnonzero(estimate >= threshold - margin)
        candidates = candidates[within_margin[np.argsort(-estimate[within_margin])]]
        # Verify the best candidate first: it usually merges a whole component, whose other members can be skipped.
        for batch in (candidates[:1], candidates[1:]):
            if len(batch := batch[self.component[batch] != self.component[doc]]):
                merge_mask = np.isin(
                    self.component[group], self.component[self._verify(doc, batch)]
                )
                self.component[group][merge_mask] = self.component[doc]


def _link_groups(
    members_df: DataFrame, parts: int, likeness: SimilarityConfig, visits_only: bool
) -> DataFrame:
    """Link documents within each (``leader``, ``block``). If ``visits_only``, only compare probes with non-probes."""

    def link(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [
                (name, "ascending")
                for name in ("leader", "block", "visitor", "id", "text")
            ]
        )
        leader, block, is_probe, ids = (
            rows[name].to_numpy() for name in ("leader", "block", "visitor", "id")
        )
        linker = _LocalLinker(rows["text"], likeness)
        boundaries = [
            *np.union1d(run_starts(leader), run_starts(block)).tolist(),
            len(ids),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            probe_start = end - int(is_probe[start:end].sum())
            for doc in range(probe_start if visits_only else start + 1, end):
                linker.link(doc, slice(start, min(doc, probe_start)), slice(start, end))
        _, first_idx, component = np.unique(
            linker.component, return_index=True, return_inverse=True
        )
        in_leader_component = np.isin(component, component[ids == leader])
        return pa.table(
            {
                "leader": leader,
                "id": ids,
                "root": ids[first_idx][component],
                "n_shingles": linker.sizes,
            }
            | {"with_leader": in_leader_component}
        )

    key = F.pmod(F.xxhash64("leader", "block"), F.lit(parts)).alias("part")
    return (
        members_df.select(key, "leader", "block", "visitor", "id", "text")
        .groupBy("part")
        .applyInArrow(link, _LINKS)
    )


def _build_candidate_groups(distinct_df: DataFrame, threshold: float) -> DataFrame:
    """Return ``leader``, ``id`` and ``weight`` for each group member, given one sketch per distinct shingle set.

    Aggregates are materialized before being joined back, since Spark only splits skewed join keys in that case.
    """
    bands, width = hyperminhash.choose_lsh_bands(threshold)
    keys = [
        F.xxhash64(
            F.lit(band), F.substring("registers", 1 + 2 * width * band, 2 * width)
        )
        for band in range(bands)
    ]
    lsh_df = distinct_df.select(
        "id", "weight", F.explode(F.array(*keys)).alias("bucket")
    )
    shared_buckets_df = materialize(
        lsh_df.groupBy("bucket").count().filter("count > 1")
    )
    lsh_df = lsh_df.join(shared_buckets_df.hint("merge"), "bucket")
    lsh_df = materialize(
        lsh_df.withColumn("centrality", F.sum("count").over(Window.partitionBy("id")))
    )
    leaders_df = lsh_df.groupBy("bucket").agg(
        F.min_by("id", F.struct(-F.col("centrality"), "id")).alias("leader")
    )
    members_df = lsh_df.join(materialize(leaders_df).hint("merge"), "bucket").groupBy(
        "leader", "id"
    )
    return materialize(members_df.agg(F.max("weight").alias("weight")))


def _blocks(block_bytes: int) -> Column:
    """Return an aggregate expression for the number of blocks that a group of documents needs."""
    return F.least(F.ceil(F.sum("weight") / block_bytes), F.count("*"))


def _place(num_blocks_col: str, replicate: Column) -> Column:
    """Assign each document to one block by hash, or explode it to every block where ``replicate`` is true."""
    hashed_block = F.array(
        F.pmod(F.xxhash64("id", F.lit(num_blocks_col)), F.col(num_blocks_col))
    )
    return F.explode(
        F.when(replicate, F.sequence(F.lit(0), F.col(num_blocks_col) - 1)).otherwise(
            hashed_block
        )
    )


def _parts(rows: DataFrame, block_bytes: int) -> int:
    """Choose a partition count targeting ``block_bytes`` per partition, so that small groups share a UDF call."""
    total_bytes = rows.agg(total(F.col("weight"))).first()[0]
    return max(
        math.ceil(total_bytes / block_bytes),
        2 * rows.sparkSession.sparkContext.defaultParallelism,
    )


def _count_exclusive_shingles(texts: DataFrame, width: int, buckets: int) -> DataFrame:
    """Count, as ``private``, the shingles unique to each ``id`` in ``texts``. Documents with none are omitted."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            sets = ShingleSets.of(batch["text"], width)
            shingles, first, counts = np.unique(
                sets.hashes, return_index=True, return_counts=True
            )
            doc_ids = batch["id"].to_numpy()[
                offsets_to_segment_ids(sets.offsets)[first]
            ]
            bucket = assign_buckets(shingles, buckets)
            yield from _SHINGLES.pack(
                0, bucket, shingle=shingles, holder=doc_ids, alone=counts == 1
            ).to_batches()

    def count(messages: pa.Table) -> pa.Table:
        _, first, counts = np.unique(
            _SHINGLES.read(messages, "shingle"), return_index=True, return_counts=True
        )
        exclusive = first[(counts == 1) & _SHINGLES.read(messages, "alone")[first]]
        return pa.table(
            list(
                np.unique(
                    _SHINGLES.read(messages, "holder")[exclusive], return_counts=True
                )
            ),
            ["id", "private"],
        )

    counts_df = (
        texts.mapInArrow(emit, _SHINGLES.schema)
        .groupBy("receiver")
        .applyInArrow(count, "id long, private long")
    )
    return counts_df.groupBy("id").agg(F.sum("private").alias("private"))


def _visits(
    crowds: DataFrame, texts: DataFrame, likeness: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Build the tiles that pair probes from oversized groups (``crowds``) with the members they could match.

    Members are binned by shingle count. A probe can share at most its non-exclusive shingles, so it skips any bin
    where that upper bound misses the threshold. This prunes independently edited copies without comparing them.
    """
    exclusive_df = _count_exclusive_shingles(
        texts, likeness.shingle_words, _parts(crowds, block_bytes)
    )
    targets_df = crowds.withColumn("size_class", F.floor(F.log(1.02, "n_shingles")))
    bins_df = targets_df.groupBy("leader", "size_class").agg(
        F.min("n_shingles").alias("least"),
        F.max("n_shingles").alias("most"),
        _blocks(block_bytes).alias("rows"),
    )
    # Exclusive shingles are counted per id, so the count is unusable when several texts share an id.
    is_unique_id = F.count("*").over(Window.partitionBy("leader", "id")) == 1
    max_overlap = F.col("n_shingles") - F.coalesce(
        F.when(is_unique_id, F.col("private")), F.lit(0)
    )
    unlinked_df = (
        crowds.join(exclusive_df, "id", "left")
        .withColumn("sharable", max_overlap)
        .filter("NOT with_leader")
    )
    best_size = F.least("most", F.greatest("least", "sharable"))
    may_link = likeness.is_met(
        F.least("sharable", best_size), F.col("n_shingles") + best_size
    )
    columns = ["leader", "size_class", "rows", "id", "weight"]
    bins_df = broadcast_if_small(materialize(bins_df))
    probes_df = materialize(
        unlinked_df.join(bins_df, "leader").filter(may_link).select(*columns)
    )

    probed_bins_df = probes_df.groupBy(*columns[:3]).agg(
        _blocks(block_bytes).alias("columns")
    )
    flagged_probes_df = probes_df.select(
        "leader", "size_class", "id", "weight", F.lit(True).alias("visitor")
    )
    combined_df = flagged_probes_df.union(
        targets_df.select("leader", "size_class", "id", "weight", F.lit(False))
    )
    tiles_df = combined_df.join(
        broadcast_if_small(materialize(probed_bins_df)), ["leader", "size_class"]
    )
    tiles_df = tiles_df.withColumn("row", _place("rows", F.col("visitor")))
    tiles_df = tiles_df.withColumn("column", _place("columns", ~F.col("visitor")))
    return tiles_df.select(
        "leader",
        F.xxhash64("size_class", "row", "column").alias("block"),
        "visitor",
        "id",
        "weight",
    )


def _find_duplicate_edges(
    distinct_df: DataFrame,
    corpus_df: DataFrame,
    likeness: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return edges spanning the components of the distinct shingle sets, about one per document per group."""
    members_df = _build_candidate_groups(distinct_df, likeness.threshold)
    large_df = materialize(
        members_df.groupBy("leader")
        .agg(_blocks(block_bytes).alias("blocks"))
        .filter("blocks > 1")
    )
    members_df = members_df.join(broadcast_if_small(large_df), "leader", "left").fillna(
        1, "blocks"
    )
    members_df = members_df.withColumn(
        "block", _place("blocks", F.col("id") == F.col("leader"))
    )
    texts_df = materialize(
        corpus_df.join(broadcast_if_small(members_df.select("id")), "id", "left_semi")
    )
    blocks_df = members_df.withColumn("visitor", F.lit(False)).join(texts_df, "id")
    edges_df = materialize(
        _link_groups(
            blocks_df, _parts(members_df, block_bytes), likeness, visits_only=False
        )
    )

    if not large_df.isEmpty():
        split_members_df = members_df.filter("blocks > 1 AND id <> leader").select(
            "leader", "id", "weight"
        )
        split_groups_df = materialize(
            edges_df.filter("n_shingles > 0").join(split_members_df, ["leader", "id"])
        )
        texts_df = materialize(
            texts_df.join(
                broadcast_if_small(split_groups_df.select("id")), "id", "left_semi"
            )
        )
        tiles_df = materialize(
            _visits(split_groups_df, texts_df, likeness, block_bytes)
        )
        num_parts = _parts(tiles_df, block_bytes)
        edges_df = edges_df.union(
            _link_groups(
                tiles_df.join(texts_df, "id"), num_parts, likeness, visits_only=True
            )
        )
    return edges_df.select("id", "root")


def find_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Every edge is verified
    against the full shingle sets; the false negative rate at the threshold is about one in a million.

    A text that is null or has no words matches nothing. Rows with the same id are treated as one document with the
    union of their edges. A row with a null id is kept and has no component. Other columns are ignored, texts may
    have any length, and empty input yields empty output.
    """
    corpus_df = docs.select(
        to_column(id_col).cast("long").alias("id"),
        text_or_empty(text_col).alias("text"),
    )
    weighted_df = corpus_df.withColumn(
        "weight", F.octet_length("text").cast("long") + _DOCUMENT_BYTES
    )
    sketches_df = materialize(
        sketch_documents(weighted_df, likeness.shingle_words).drop("text")
    )
    is_valid = F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    agg_exprs = [
        F.min("id").alias("id"),
        F.max("weight").alias("weight"),
        F.first("registers").alias("registers"),
    ]
    distinct_df = materialize(
        sketches_df.filter(is_valid).groupBy("digest").agg(*agg_exprs)
    )

    components_df = find_connected_components(
        _find_duplicate_edges(distinct_df, corpus_df, likeness, block_bytes)
    )
    digest_components_df = distinct_df.join(
        components_df, F.col("id") == F.col("node"), "left"
    )
    digest_components_df = digest_components_df.select(
        "digest", F.coalesce("component", "id").alias("component")
    )
    component = F.when(is_valid, F.col("component")).otherwise(F.col("id"))
    return sketches_df.join(digest_components_df, "digest", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the original rows that ``find_near_duplicates`` keeps, deduplicated by id and text."""
    matches_df = find_near_duplicates(docs, likeness, id_col, text_col).filter(
        "doc_id IS NOT NULL"
    )
    status_df = materialize(
        matches_df.groupBy("doc_id").agg(
            F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
        )
    )

    def filter_docs(condition: str, how: str) -> DataFrame:
        ids_df = status_df.filter(condition).select(F.col("doc_id").alias("listed_id"))
        return docs.join(
            broadcast_if_small(ids_df), docs[id_col] == ids_df["listed_id"], how
        )

    unique_df = filter_docs("NOT kept OR rows > 1", "left_anti")
    if status_df.filter("kept AND rows > 1").isEmpty():
        return unique_df
    duplicates_df = filter_docs("kept AND rows > 1", "left_semi").select(
        F.struct("*").alias("row")
    )
    grouped = duplicates_df.groupBy(
        F.col("row")[id_col].alias("id"), F.col("row")[text_col].alias("text")
    )
    return unique_df.union(
        grouped.agg(F.min_by("row", F.to_json("row")).alias("row")).select("row.*")
    )
