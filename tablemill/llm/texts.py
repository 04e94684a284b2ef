"""Executor-side text utilities: size-limited Arrow batches, byte buffers and word splitting with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tablemill.functions.columns import to_column
from tablemill.llm.arrays import span_mask, sizes_to_offsets, run_starts, span_hashes
from tablemill.sources.files import to_struct_type

# Approximate amount of text a task processes at a time. NumPy needs many times the text size in working memory.
BATCH_BYTES = 2**20

# Whitespace means the space character and the control characters from tab through carriage return.
_IS_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_IS_LETTER_OR_DIGIT = np.array(
    [byte >= 128 or bytes([byte]).isalnum() for byte in range(256)]
)
# End-exclusive code point ranges: general, CJK and full-width punctuation, then kana and CJK ideographs.
_PUNCTUATION_BOUNDS = [0x2000, 0x2070, 0x3000, 0x3040, 0xFF00, 0xFF10, 0xFF1A, 0xFF21]
_UNSPACED_SCRIPT_BOUNDS = [0x3040, 0xA000]


def text_or_empty(col_name: str) -> Column:
    """Return the column as a string, replacing nulls with empty strings and malformed UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(to_column(col_name).cast("string"), F.lit("")))


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of the texts in that buffer."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per segment. Inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def batch_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> list[slice]:
    """Return slices that divide the array into batches of about ``batch_bytes`` bytes without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = [*run_starts(end_offsets // batch_bytes).tolist(), len(texts)]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def iter_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches to limit the size of the ``text`` column in each batch."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in batch_slices(batch["text"])
    )


def map_text_batches(
    df: DataFrame,
    text_col: str,
    func: Callable[[Iterator[pa.Array]], Iterator[Sequence]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` without a shuffle, replacing any existing columns with the same names.

    ``func`` receives a task's texts in size-limited batches, with nulls as empty strings, and yields the new
    columns for each batch.
    """
    struct_type = to_struct_type(schema)
    fields = list(to_arrow_schema(struct_type))

    def process_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in func(
            texts[row_slice]
            for texts in arrays
            for row_slice in batch_slices(texts, batch_bytes)
        ):
            typed_columns = [
                pa.array(column, field.type)
                for column, field in zip(columns, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(typed_columns, fields=fields)

    result = F.arrow_udf(process_batches, struct_type)(text_or_empty(text_col))
    return df.withColumns({name: result[name] for name in struct_type.names})


class Words(NamedTuple):
    """Word spans for a batch of texts: word i is ``data[starts[i]:ends[i]]``; text t starts at word ``offsets[t]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def spellings(self) -> pa.Array:
        word_bytes = self.data[span_mask(len(self.data), self.starts, self.ends)]
        return to_binary_array(word_bytes, sizes_to_offsets(self.ends - self.starts))

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Two words share a code if and only if their bytes are equal."""
        return self.spellings().dictionary_encode().indices.to_numpy()


def _split_words(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, boundaries: np.ndarray
) -> Words:
    """Return the maximal runs of ``in_word`` bytes as words, also splitting at each position in ``boundaries``."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[boundaries] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return Words(
        data,
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def split_on_whitespace(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts into words on ASCII whitespace, without normalization."""
    data, offsets = to_byte_buffer(texts)
    return _split_words(data, offsets, _IS_NOT_SPACE[data], offsets)


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words without punctuation. Each kana or CJK ideograph is a separate word."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    in_word = _IS_LETTER_OR_DIGIT[data]
    latin1_symbol_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data & 0xF0 == 0xE0)
    code_points = (
        data[three_byte_starts[:, None] + np.arange(3)] & [0x0F, 0x3F, 0x3F]
    ) @ [2**12, 2**6, 1]

    def find_chars_in_ranges(bounds: list[int]) -> np.ndarray:
        return three_byte_starts[np.searchsorted(bounds, code_points, "right") % 2 == 1]

    in_word[latin1_symbol_starts[:, None] + np.arange(2)] = False
    in_word[find_chars_in_ranges(_PUNCTUATION_BOUNDS)[:, None] + np.arange(3)] = False
    cjk_starts = find_chars_in_ranges(_UNSPACED_SCRIPT_BOUNDS)
    return _split_words(
        data, offsets, in_word, np.concatenate([offsets, cjk_starts, cjk_starts + 3])
    )
