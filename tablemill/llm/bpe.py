"""Linear-time byte-level BPE using longest-match search and backtracking instead of iterative merging.

A token sequence equals the standard BPE output if and only if every adjacent pair is compatible, meaning that it
re-encodes to the same two tokens. The encoder greedily picks the longest token compatible with the previous one
and backtracks when there is none. Each prefix has a unique encoding, so failed positions are never retried.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import to_column
from tablemill.llm.arrays import sizes_to_offsets
from tablemill.llm.pretokens import SPLIT_PATTERN, PreTokenizer
from tablemill.llm.texts import (
    BATCH_BYTES,
    to_byte_buffer,
    to_list_array,
    map_text_batches,
)

_MAX_CACHE_ENTRIES = 400_000


class _BoundedCache(dict):
    """Memoization cache that is cleared when it reaches its size limit."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class BytePairCodec:
    """BPE encoder and decoder for a rank table. Tokens are stored as Latin-1 strings for Aho-Corasick matching."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._splitter = PreTokenizer(pattern)
        self._ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._spellings = {rank: token for token, rank in self._ids.items()}
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._bytes = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        self._parts = {
            rank: parts
            for token, rank in self._ids.items()
            if (parts := self._last_merge(token))
        }

        reachable = {
            token: rank
            for token, rank in self._ids.items()
            if len(token) == 1 or rank in self._parts
        }
        self._shorter = {
            rank: next(
                (
                    reachable[token[:end]]
                    for end in range(len(token))[::-1]
                    if token[:end] in reachable
                ),
                None,
            )
            for token, rank in reachable.items()
        }
        # Aho-Corasick reports end positions, so match on reversed strings to get token start positions.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in reachable.items():
            self._automaton.add_word(token[::-1], rank)
        self._automaton.make_automaton()

    def _last_merge(self, token: str) -> tuple[int, int] | None:
        """Return the two ids in the final merge that produces ``token``, or None if no merge produces it."""
        parts, prev_rank, pair = list(token), -1, None
        while len(parts) > 1:
            rank, idx = min(
                (self._ids.get(parts[i] + parts[i + 1], math.inf), i)
                for i in range(len(parts) - 1)
            )
            if rank == math.inf:
                return None
            if rank < prev_rank:
                raise ValueError(f"token {rank} is ranked before one of its parts")
            prev_rank = rank
            pair = (self._ids[parts[idx]], self._ids[parts[idx + 1]])
            parts[idx : idx + 2] = [self._spellings[rank]]
        return pair

    def _compatible(self, packed_pair: int) -> bool:
        """Check that no merge across two tokens' boundary takes priority, by undoing their merges in reverse order.

        The ids are packed into one integer (left id in the high 32 bits), a much smaller cache key than a tuple.
        """
        (left, right), rank_limit = divmod(packed_pair, 2**32), math.inf
        while (
            self._ids.get(self._spellings[left] + self._spellings[right], math.inf)
            >= rank_limit
        ):
            if left in self._parts and (left > right or right not in self._parts):
                rank_limit, left = left, self._parts[left][1]
            elif right in self._parts:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit = right + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def _encode_piece(self, piece: bytes, compatible: Mapping[int, bool]) -> bytes:
        text = piece.decode("latin-1")
        token_strings = self._spellings
        prefix_ids = self._shorter
        if text in self._ids:
            return array("i", [self._ids[text]]).tobytes()
        # Positions count down to -1 at the end of the piece. At each position, the longest match is reported first.
        longest_matches = dict(reversed(list(self._automaton.iter(text[::-1]))))
        position = len(text) - 1
        tokens = []
        failed_positions = set()
        token = longest_matches[position]
        while position >= 0:
            if token is None:
                failed_positions.add(position)
                token = tokens.pop()
                position = position + len(token_strings[token])
                token = prefix_ids[token]
                continue
            next_position = position - len(token_strings[token])
            if next_position not in failed_positions and (
                not tokens or compatible[tokens[-1] << 32 | token]
            ):
                tokens.append(token)
                position = next_position
                token = longest_matches.get(next_position)
            else:
                token = prefix_ids[token]
        return array("i", tokens).tobytes()

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that encodes texts to token id lists, caching encoded pieces and pair compatibility."""
        pair_cache = _BoundedCache(self._compatible)
        piece_cache = _BoundedCache(lambda piece: self._encode_piece(piece, pair_cache))

        def encode(texts: pa.Array) -> pa.Array:
            pieces = self._splitter.split(texts)
            packed = pa.array(
                [
                    piece_cache[p]
                    for p in pieces.distinct.to_numpy(zero_copy_only=False)
                ],
                pa.binary(),
            )
            ids, offsets = to_byte_buffer(packed.take(pieces.numbers))
            return to_list_array(ids.view(np.int32), offsets[pieces.offsets] // 4)

        return encode

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list to bytes. The result is null if the list is null or contains a null or unknown id."""
        flat = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self._bytes))),
            flat,
            None,
        )
        tokens = to_list_array(
            self._bytes.take(valid_ids),
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(tokens, pa.scalar(b"")), None)


def encode_texts(
    docs: DataFrame,
    codec: BytePairCodec,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add or replace ``token_ids`` and, if ``round_trip`` is set, a ``decoded`` column with the decoded bytes.

    Special tokens are treated as ordinary text. Null and empty texts produce no ids. Rows are encoded independently,
    regardless of length or other columns, so duplicates are preserved and empty input produces empty output.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        encode = codec.encoder()
        for texts in batches:
            ids = encode(texts)
            yield [ids, codec.decode(ids)] if round_trip else [ids]

    schema = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return map_text_batches(docs, text_col, encode_batches, schema, 2 * BATCH_BYTES)


def decode_ids(
    encoded: DataFrame, codec: BytePairCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace a ``decoded`` column with the decoded bytes, or null if any id is null or unknown."""

    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return encoded.withColumn(
        "decoded", F.arrow_udf(decode, "binary")(to_column(ids_col))
    )
