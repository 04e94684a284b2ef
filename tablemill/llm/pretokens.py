"""Pre-tokenization for byte-level BPE: split texts into the units within which merges are applied."""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tablemill.llm.arrays import sizes_to_offsets, concat_ranges
from tablemill.llm.texts import to_binary_array, to_byte_buffer

# The GPT-2 pattern: contractions; runs of letters, digits or symbols with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _DIGIT, _SPACE = range(4)
_SURROGATES = range(0xD800, 0xE000)


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens: ``numbers`` index the ``distinct`` byte strings; ``offsets`` delimit each text."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray


def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Letters and digits are classified by Arrow, which uses the same Unicode version as the tokenizer libraries. The
    ``regex`` module also recognises newer characters, which those libraries treat as symbols.
    """
    code_points = np.setdiff1d(
        np.arange(sys.maxunicode + 1), _SURROGATES, assume_unique=True
    )
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    data = np.frombuffer(all_chars.encode(), np.uint8)
    characters = to_binary_array(
        data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    ).cast(pa.string())
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = _LETTER
    classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = _DIGIT
    classes[[ord(space) for space in regex.findall(r"\s", all_chars)]] = _SPACE
    return classes


class PreTokenizer:
    """Splits texts into regex matches, using a vectorized character-class fast path for the default pattern."""

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._pattern = pattern
        self._classes = _character_classes()

    def split(self, texts: pa.Array) -> PreTokens:
        if self._pattern == SPLIT_PATTERN:
            data, offsets = to_byte_buffer(texts)
            split_points = self._usual_cuts(data, offsets)
            tokens = to_binary_array(data, split_points)
            offsets = np.searchsorted(split_points, offsets)
        else:
            matches = [
                [match[0] for match in regex.finditer(self._pattern, text)]
                for text in texts.to_pylist()
            ]
            tokens = pa.array(matches, pa.list_(pa.binary())).flatten()
            offsets = sizes_to_offsets(list(map(len, matches)))
        encoded = tokens.dictionary_encode()
        return PreTokens(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def _byte_classes(self, padded: np.ndarray) -> np.ndarray:
        """Return the character class of each byte. The input must be valid UTF-8 followed by three padding bytes."""
        classes = self._classes[padded[:-3]]
        lead_idx = np.flatnonzero(padded >= 0xC0)
        lead_byte, *continuation_bytes = padded[
            lead_idx + np.arange(4)[:, None]
        ].astype(np.int64)
        sizes = 2 + (lead_byte >= 0xE0) + (lead_byte >= 0xF0)
        code = lead_byte & (0x7F >> sizes)
        for byte in continuation_bytes:
            code = code << 6 | byte & 0x3F
        classes[concat_ranges(lead_idx, sizes)] = np.repeat(
            self._classes[code >> 6 * (4 - sizes)], sizes
        )
        return classes

    def _usual_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        padded, size = np.pad(data, (0, 3)), len(data)
        classes = self._byte_classes(padded)
        is_text_boundary = np.zeros(size + 3, bool)
        is_text_boundary[offsets] = True
        is_split = is_text_boundary.copy()
        is_split[1:size] |= classes[1:] != classes[:-1]

        # Split off the last character of each non-trailing whitespace run. A plain space prefixes the next pre-token.
        after_space = 1 + np.flatnonzero(
            (classes[:-1] == _SPACE) & is_split[1:size] & ~is_text_boundary[1:size]
        )
        last_space = after_space - 1
        for _ in range(2):
            last_space -= data[last_space] & 0xC0 == 0x80
        is_split[last_space] = True
        is_split[after_space] = data[last_space] != ord(" ")

        apostrophes = np.flatnonzero((padded == ord("'")) & is_split)
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (padded[matches + offset] == letter)
                    & ~is_text_boundary[matches + offset]
                ]
            is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True
        return np.flatnonzero(is_split)
