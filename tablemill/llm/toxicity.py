"""Score toxicity by comparing two Kneser-Ney language models, one for toxic and one for non-toxic text.

Both models use shared counts and back off from bigrams to unigrams to word stems. An n-gram gets its own class
proportions only when enough documents show that its usage differs between the classes; a rare n-gram inherits the
proportions of the lower-order level. This suppresses sampling noise from the two small samples, and an unseen form
of a known insult is still recognised by its stem.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import to_column
from tablemill.llm.arrays import (
    KeyIndex,
    mix64,
    offsets_to_segment_ids,
    run_starts,
    span_hashes,
)
from tablemill.llm.texts import (
    split_normalized_words,
    iter_text_batches,
    text_or_empty,
    map_text_batches,
)
from tablemill.workspace import collect_at_most, materialize, ensure_min_partitions

ROWS_PER_CLASS = 2_500
MAX_NGRAMS = 20_000_000

DISCOUNT = 0.75
STEM_BYTES = 5
# Minimum G-test statistic for an n-gram's usage to be considered different between the classes.
SIGNIFICANCE = 16.0

# Assumed size of the open vocabulary, over which the remaining probability mass is spread uniformly.
_POSSIBLE_STEMS, _WORDS_PER_STEM = 2**20, 16
_LEVELS = _STEM, _WORD, _PAIR = range(3)
_COUNTS_SCHEMA = "level byte, key long, toxic int, count int, docs int"
_LOW_32_MASK = 2**32 - 1


def _extract_ngram_keys(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the word offsets of the texts and, for each n-gram level, one key per word.

    A stem key is the 31-bit stem id. A word key packs the word id into the high 32 bits and the stem id into the
    low 32 bits. A bigram key likewise packs the previous word id (0 at the start of a text) and the current word id.
    """
    words = split_normalized_words(texts)
    prefix_hashes = span_hashes(
        words.data, words.starts, np.minimum(words.ends, words.starts + STEM_BYTES)
    )
    stem_ids, word_ids = (
        (mix64(hashes) >> 33).astype(np.int64)
        for hashes in (prefix_hashes, words.hashes())
    )
    prev_word_ids = np.append(0, word_ids)
    prev_word_ids[words.offsets] = 0
    return words.offsets, [
        stem_ids,
        word_ids << 32 | stem_ids,
        prev_word_ids[:-1] << 32 | word_ids,
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches):
        offsets, keys_by_level = _extract_ngram_keys(batch["text"])
        for level, keys in enumerate(keys_by_level):
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            doc_idx = offsets_to_segment_ids(offsets)[order]
            starts, is_new_doc = run_starts(keys), np.diff(doc_idx, prepend=-1) != 0
            is_new_doc[starts] = True
            flags = {
                "toxic": batch["label"].to_numpy()[doc_idx],
                "count": np.ones(len(doc_idx), bool),
                "docs": is_new_doc,
            }
            sums = {
                name: np.add.reduceat(values, starts, dtype=np.int32)
                for name, values in flags.items()
            }
            yield pa.record_batch(
                {
                    "level": np.full(len(starts), level, np.int8),
                    "key": keys[starts],
                    **sums,
                }
            )


class _NgramLevel(NamedTuple):
    """One n-gram order of both models. Arrays have one column per class and a final row for unseen keys."""

    keys: KeyIndex
    direct: np.ndarray
    contexts: KeyIndex
    backoff: np.ndarray

    @classmethod
    def smooth(
        cls,
        keys: np.ndarray,
        contexts: np.ndarray,
        counts: np.ndarray,
        weights: np.ndarray,
        pruned: ArrayLike = 0,
    ) -> _NgramLevel:
        """Discount the shared counts, apply class weights, and reserve the subtracted mass for backoff.

        The backoff mass also includes the count that was ``pruned`` from each key's context.
        """
        contexts, context_idx, n_continuations = np.unique(
            contexts, return_inverse=True, return_counts=True
        )
        discounted = np.maximum(counts - DISCOUNT, 0)[:, None] * weights
        backoff_mass = np.zeros((len(contexts), 1))
        backoff_mass[context_idx, 0] = DISCOUNT * n_continuations[context_idx] + pruned
        totals = (
            np.column_stack(
                [np.bincount(context_idx, column) for column in discounted.T]
            )
            + backoff_mass
        )
        direct = np.vstack([discounted / totals[context_idx], [0, 0]])
        backoff = np.vstack([backoff_mass / totals, [1, 1]])
        return cls(
            KeyIndex(keys), direct.astype(np.float32), KeyIndex(contexts), backoff
        )

    def probabilities(
        self,
        keys: np.ndarray,
        contexts: np.ndarray,
        lower_order_probs: np.ndarray | float,
    ) -> np.ndarray:
        backoff = self.backoff.take(self.contexts.find(contexts), axis=0)
        return (
            self.direct.take(self.keys.find(keys), axis=0) + backoff * lower_order_probs
        )


def _estimate_toxic_fractions(
    counts: pa.Table, prior: np.ndarray | float, global_rate: float
) -> np.ndarray:
    """Estimate the fraction of each n-gram's count to assign to the toxic model."""
    toxic_rate = counts["toxic"].to_numpy() / counts["count"].to_numpy()
    n_docs = counts["docs"].to_numpy()
    observed = np.stack([toxic_rate, 1 - toxic_rate]).clip(1e-12)
    expected = np.array([[global_rate], [1 - global_rate]])
    is_significant = (
        2 * n_docs * (observed * np.log(observed / expected)).sum(axis=0)
        >= SIGNIFICANCE
    )
    return np.where(
        is_significant | (prior != global_rate),
        (n_docs * toxic_rate + prior) / (n_docs + 1),
        global_rate,
    )


def _fit_kneser_ney(
    stems: pa.Table, words: pa.Table, bigrams: pa.Table
) -> list[_NgramLevel]:
    """Fit the Kneser-Ney levels from counts sorted by key. Levels below bigrams use continuation counts."""
    stem_keys, word_keys, bigram_keys = (
        counts["key"].to_numpy() for counts in (stems, words, bigrams)
    )
    word_to_stem = np.searchsorted(stem_keys, word_keys & _LOW_32_MASK)
    bigram_to_word = np.searchsorted(word_keys >> 32, bigram_keys & _LOW_32_MASK)
    global_rate = (stems["toxic"].to_numpy().sum() + 1) / (
        stems["count"].to_numpy().sum() + 2
    )
    stem_rates = _estimate_toxic_fractions(stems, global_rate, global_rate)
    word_rates = _estimate_toxic_fractions(words, stem_rates[word_to_stem], global_rate)
    bigram_rates = _estimate_toxic_fractions(
        bigrams, word_rates[bigram_to_word], global_rate
    )

    def get_weights(toxic_rates: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [(1 - toxic_rates) / (1 - global_rate), toxic_rates / global_rate]
        )

    stem_counts = np.bincount(word_to_stem, minlength=len(stem_keys))
    word_counts = (
        np.bincount(bigram_to_word, minlength=len(word_keys))
        + words["lone_before"].to_numpy()
    )
    pruned = np.append(words["lone_after"], 0)[
        KeyIndex(word_keys >> 32).find(bigram_keys >> 32)
    ]
    return [
        _NgramLevel.smooth(
            stem_keys, np.zeros_like(stem_keys), stem_counts, get_weights(stem_rates)
        ),
        _NgramLevel.smooth(
            word_keys, np.zeros_like(word_keys), word_counts, get_weights(word_rates)
        ),
        _NgramLevel.smooth(
            bigram_keys,
            bigram_keys >> 32,
            bigrams["count"].to_numpy(),
            get_weights(bigram_rates),
            pruned,
        ),
    ]


def _collapse_singleton_bigrams(counts: DataFrame) -> DataFrame:
    """Replace singleton and start-of-text bigrams with per-word counts of how many end and start with that word.

    Most bigrams occur only once and carry little information.
    """
    is_bigram = F.col("level") == _PAIR
    high_id = F.shiftright("key", 32)
    is_pruned = is_bigram & ((F.col("count") == 1) | (high_id == 0))
    exploded = counts.filter(is_pruned).select(
        F.posexplode(F.array(F.col("key") % 2**32, high_id)).alias("side", "word")
    )
    pruned_counts = exploded.groupBy("word").agg(
        *(F.count_if(F.col("side") == side).cast("int") for side in range(2))
    )
    pruned_counts = pruned_counts.toDF("word", "lone_before", "lone_after")
    words = (
        counts.filter(F.col("level") == _WORD)
        .join(pruned_counts, high_id == F.col("word"), "left")
        .drop("word")
    )
    return (
        counts.filter((F.col("level") != _WORD) & ~is_pruned)
        .unionByName(words, allowMissingColumns=True)
        .fillna(0)
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class ToxicityModel:
    """Two language models and a linear calibration that maps their per-word log-likelihood ratio to log odds."""

    levels: list[_NgramLevel]
    base_rate: float
    slope: float = 0.0
    intercept: float = 0.0

    def evaluate(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's word count, mean non-toxic and toxic log-likelihoods per word, and toxicity score."""
        offsets, (stem_keys, word_keys, bigram_keys) = _extract_ngram_keys(texts)
        stem_level, word_level, bigram_level = self.levels
        empty_context = np.zeros(1, np.int64)
        probs = stem_level.probabilities(stem_keys, empty_context, 1 / _POSSIBLE_STEMS)
        probs = word_level.probabilities(
            word_keys, empty_context, probs / _WORDS_PER_STEM
        )
        probs = bigram_level.probabilities(bigram_keys, bigram_keys >> 32, probs)
        doc_idx = offsets_to_segment_ids(offsets)
        n_words = np.diff(offsets)
        nontoxic, toxic = (
            np.bincount(doc_idx, col, len(n_words)) / np.maximum(n_words, 1)
            for col in np.log(probs).T
        )
        scores = np.where(
            n_words > 0,
            _logistic(self.slope * (toxic - nontoxic) + self.intercept),
            self.base_rate,
        )
        return [n_words, nontoxic, toxic, scores]

    def calibrated(self, log_ratios: np.ndarray, labels: np.ndarray) -> ToxicityModel:
        """Return a copy calibrated to minimize the Brier score, with the classes weighted to match the base rate.

        Unlike log loss, the Brier score is bounded, so a few incorrect labels cannot skew the threshold.
        """
        toxic = log_ratios[labels == 1]
        nontoxic = log_ratios[labels == 0]
        if (
            not len(toxic)
            or not len(nontoxic)
            or (gap := np.median(toxic) - np.median(nontoxic)) <= 0
        ):
            return replace(
                self,
                slope=0.0,
                intercept=float(np.log(self.base_rate / (1 - self.base_rate))),
            )

        def compute_brier_score(params: tuple[float, float]) -> float:
            slope, threshold = params
            pos_errors = _logistic(slope * (threshold - toxic))
            neg_errors = _logistic(slope * (nontoxic - threshold))
            return self.base_rate * np.mean(pos_errors**2) + (
                1 - self.base_rate
            ) * np.mean(neg_errors**2)

        slopes = np.geomspace(0.25, 32, 15) / gap
        thresholds = np.median(nontoxic) + gap * np.linspace(0, 3, 151)
        slope, threshold = min(
            itertools.product(slopes, thresholds), key=compute_brier_score
        )
        return replace(self, slope=float(slope), intercept=float(-slope * threshold))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    rows_per_class: int = ROWS_PER_CLASS,
) -> ToxicityModel:
    """Fit a model on the full text of at most ``rows_per_class`` documents per class, sampled by id hash.

    The limit keeps the model small enough to send to every task, so scoring needs no shuffle. Labels other than 0
    and 1, null ids and labels with no matching document are ignored, and texts are deduplicated within each class.
    If either class is missing, the model predicts the base rate for every text (0.25 when there are no labels).
    """
    texts = docs.select(
        to_column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    labeled = labels.select(
        to_column(id_col).alias("id"),
        to_column(label_col).try_cast("int").alias("label"),
    )
    labeled = materialize(
        labeled.filter(F.col("label").isin(0, 1)).join(
            texts.select("id"), "id", "left_semi"
        )
    )
    n_toxic, n_labeled = labeled.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    strata = [
        labeled.filter(F.col("label") == label)
        .orderBy(F.xxhash64("id"))
        .limit(rows_per_class)
        for label in (0, 1)
    ]
    sample = (
        texts.join(F.broadcast(reduce(DataFrame.union, strata)), "id")
        .select("text", "label")
        .distinct()
    )
    sample = ensure_min_partitions(materialize(sample))

    agg_exprs = [
        F.sum(name).cast("int").alias(name) for name in ("toxic", "count", "docs")
    ]
    counts = materialize(
        sample.mapInArrow(_count_ngrams, _COUNTS_SCHEMA)
        .groupBy("level", "key")
        .agg(*agg_exprs)
    )
    counts = collect_at_most(
        _collapse_singleton_bigrams(counts), MAX_NGRAMS, "expressions in the sample"
    ).sort_by("key")
    levels = _fit_kneser_ney(
        *(counts.filter(counts["level"].to_numpy() == level) for level in _LEVELS)
    )
    model = ToxicityModel(levels, base_rate=(n_toxic + 0.5) / (n_labeled + 2))

    # Filtering on the scores would make Spark compute them twice, so texts with no words are dropped after collecting.
    log_ratio = F.expr(
        "if(n_words > 0, toxic_log_likelihood - ordinary_log_likelihood, NULL)"
    ).alias("difference")
    scored = (
        score_toxicity(sample, model)
        .select(log_ratio, "label")
        .toArrow()
        .drop_null()
        .sort_by("difference")
    )
    return model.calibrated(scored["difference"].to_numpy(), scored["label"].to_numpy())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, the per-word means ``ordinary_log_likelihood`` and ``toxic_log_likelihood``, and ``score``.

    The score is the estimated probability that the text is toxic, based only on the full text. Null texts and texts
    with no words get the base rate. Existing columns with these names are replaced; other columns and duplicate
    rows are preserved.
    """
    schema = "n_words long, ordinary_log_likelihood double, toxic_log_likelihood double, score double"
    return map_text_batches(
        docs, text_col, lambda batches: map(model.evaluate, batches), schema
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep only the rows that score below ``threshold`` or have no words, leaving their columns unchanged."""
    wrapped = docs.select(F.struct("*").alias("row"), to_column(text_col).alias("text"))
    scored = score_toxicity(wrapped, model)
    return scored.filter((F.col("score") < threshold) | (F.col("n_words") == 0)).select(
        "row.*"
    )
