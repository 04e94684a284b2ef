"""Text embedding with a pluggable encoder."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablemill.functions.columns import ColumnOrName
from tablemill.ml.blocks import as_arrays

# An encoder takes a list of texts and returns one fixed-size vector per text.
Encoder = Callable[[list[str]], Sequence[Sequence[float]] | np.ndarray]

BATCH_SIZE = 100
# Matches from the first to the last word character of a token.
_WORD_PATTERN = re.compile(r"\w(?:.*\w)?")


def _normalize_token(token: str) -> str:
    """Lowercase a token and strip surrounding punctuation. Symbol-only tokens are returned unchanged."""
    match = _WORD_PATTERN.search(token)
    return match[0].lower() if match else token


@dataclass(frozen=True)
class HashingEncoder:
    """The default, model-free encoder, based on signed feature hashing of words (Weinberger et al., 2009).

    It captures lexical overlap rather than semantics. Case and surrounding punctuation are ignored, and term
    frequencies are log-scaled. Each word is hashed to two buckets, so different words almost never fully collide.
    """

    size: int = 256

    def __call__(self, texts: list[str]) -> np.ndarray:
        token_lists = pc.utf8_split_whitespace(pa.array(texts, pa.large_string()))
        tokens = pc.dictionary_encode(token_lists.flatten())
        words = [
            _normalize_token(token)
            for token in tokens.dictionary.to_numpy(zero_copy_only=False)
        ]
        word_codes, vocabulary = pd.factorize(np.array(words, dtype=object))

        token_word_codes = word_codes[tokens.indices.to_numpy()]
        text_word_keys = (
            pc.list_parent_indices(token_lists).to_numpy() * len(vocabulary)
            + token_word_codes
        )
        unique_keys, counts = np.unique(text_word_keys, return_counts=True)
        text_idx, word_idx = np.divmod(unique_keys, len(vocabulary))
        weights = (1 + np.log(counts)) * (vocabulary != "")[word_idx]

        hashes = (
            pd.util.hash_array(vocabulary, categorize=False)
            .view(np.uint32)
            .reshape(-1, 2)[word_idx]
        )
        half_size = self.size // 2
        bucket_idx = (
            text_idx[:, None] * self.size + (hashes >> 1) % half_size + [0, half_size]
        )
        signed_weights = np.where(hashes & 1, 1.0, -1.0) * weights[:, None]
        return np.bincount(
            bucket_idx.ravel(), signed_weights.ravel(), len(texts) * self.size
        ).reshape(-1, self.size)


DEFAULT_ENCODER = HashingEncoder()


def encode_texts(
    texts: list[str], encoder: Encoder, batch_size: int = BATCH_SIZE
) -> np.ndarray:
    """Encode texts as L2-normalized vectors, passing at most ``batch_size`` texts per encoder call."""
    batches = [
        encoder(texts[start : start + batch_size])
        for start in range(0, len(texts), batch_size)
    ]
    vectors = np.vstack(batches).astype(np.float64)
    if len(vectors) != len(texts) or not np.isfinite(vectors).all():
        raise ValueError("an encoder must return one finite vector per text")
    # Zero vectors cannot be normalized, so replace them all with the same constant vector.
    vectors[~vectors.any(axis=1)] = 1.0
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def embed(
    text: ColumnOrName, encoder: Encoder = DEFAULT_ENCODER, batch_size: int = BATCH_SIZE
) -> Column:
    """Embed each full text as an L2-normalized ``array<float>``, preserving nulls.

    Duplicate texts within a batch are encoded only once.
    """

    def encode(texts: pa.Array) -> pa.Array:
        dict_encoded = pc.dictionary_encode(texts)
        if not len(dict_encoded.dictionary):
            return pa.nulls(len(texts), pa.list_(pa.float32()))
        return as_arrays(
            encode_texts(dict_encoded.dictionary.to_pylist(), encoder, batch_size)
        ).take(dict_encoded.indices)

    return F.arrow_udf(encode, "array<float>")(text)
