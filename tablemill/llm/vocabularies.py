"""Load published byte-level BPE vocabularies from local files on the machine that submits the job."""

from __future__ import annotations

import base64
import json
import os
from pathlib import Path
from typing import NamedTuple


class MergeList(NamedTuple):
    """A BPE vocabulary: each byte's token id, the (left, right, merged) ids in rank order, and the special tokens."""

    byte_ids: list[int]
    merges: list[tuple[int, int, int]]
    special_strings: list[str]


def vocabulary_path(filename: str, folder: str | None = None) -> Path:
    """Return the path to ``filename`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(folder, filename)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file. Each line has a base64-encoded token and its rank, which is also the token id."""
    lines = (line.rpartition(b" ") for line in Path(path).read_bytes().splitlines())
    return {
        token: int(rank)
        for encoded_token, _, rank in lines
        if (token := base64.b64decode(encoded_token))
    }


def read_merge_list(path: str | Path) -> MergeList:
    """Read a tokenizer JSON file, rejecting settings that would change tokenization, such as a normalizer."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    pretokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported_options = [
        config.get("normalizer"),
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pretokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    vocab = model["vocab"]
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    return MergeList(
        [vocab[char] for char in _byte_to_unicode_table()],
        merges,
        [token["content"] for token in added_tokens],
    )


def _byte_to_unicode_table() -> list[str]:
    """Return the character that represents each byte in tokenizer files.

    Visible Latin-1 characters map to themselves; other bytes map to consecutive code points starting at U+0100.
    """
    placeholders = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in map(chr, range(256))
    ]
