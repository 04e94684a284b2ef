import hashlib
import random
import string
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tablemill.llm import jobs
from tablemill.llm.bpe import BytePairCodec, decode_ids, encode_texts
from tablemill.llm.pretokens import SPLIT_PATTERN, PreTokenizer
from tablemill.llm.token_counts import TokenCounter, count_tokens
from tablemill.llm.vocabularies import (
    MergeList,
    read_merge_list,
    read_ranks,
    vocabulary_path,
)
from tests.support import assert_rows, plan, rows

FRAGMENTS = [
    *"aeinst01 \n\t\0\x1c\x85\xa0'!-=éß場🙂",
    "the",
    " the",
    "'ll",
    "'S",
    "aaaa",
    "    ",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.text(st.characters(max_codepoint=0x52F))
    ).map("".join)
)
ASSIGNED_CHARACTERS = st.characters(exclude_categories=["Cn", "Cs"])
LONG_TEXTS = [
    "a" * 30_001,
    "".join(random.Random(0).choices("etaoinshr", k=20_000)),
    "some words, " * 100_000,
]


@pytest.fixture(scope="module")
def merges():
    return read_merge_list(vocabulary_path(jobs.MERGES_FILE))


@pytest.fixture(scope="module")
def counter(merges):
    return TokenCounter(merges)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(str(vocabulary_path(jobs.MERGES_FILE)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(read_ranks(vocabulary_path(jobs.RANKS_FILE)))


@pytest.fixture(scope="module")
def library_ids():
    ranks = read_ranks(vocabulary_path(jobs.RANKS_FILE))
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def splitters():
    return PreTokenizer(), PreTokenizer(f"(?:{SPLIT_PATTERN})")


@given(
    texts=st.lists(
        st.text("'slreé1٣!🙂 \n\u2003") | st.text(ASSIGNED_CHARACTERS), max_size=4
    )
)
@settings(deadline=None, max_examples=1000)
def test_character_class_split_matches_regex_split(splitters, texts):
    class_split, regex_split = (
        splitter.split(pa.array(texts, pa.string())) for splitter in splitters
    )
    assert [part.tolist() for part in class_split] == [
        part.tolist() for part in regex_split
    ]


@given(texts=TEXTS)
@settings(deadline=None)
def test_token_counts_match_huggingface(counter, library_count, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == list(
        map(library_count, texts)
    )


@given(texts=TEXTS)
@settings(deadline=None)
def test_token_ids_match_tiktoken_and_round_trip(codec, library_ids, texts):
    ids = codec.encoder()(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(library_ids, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_code_point_classes_match_reference_tokenizers(splitters, codec, library_ids):
    # After a letter or digit, a contraction is a separate pre-token; after a symbol, the apostrophe joins the symbol.
    code_points = [*range(0xD800), *range(0xE000, 0x110000)]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in code_points[i : i + 4096])
        for i in range(0, len(code_points), 4096)
    ]
    pretokens = splitters[0].split(pa.array(texts))
    reference = ByteLevel(add_prefix_space=False)
    assert np.diff(pretokens.offsets).tolist() == [
        len(reference.pre_tokenize_str(text)) for text in texts
    ]
    assert codec.encoder()(pa.array(texts[:64])).to_pylist() == list(
        map(library_ids, texts[:64])
    )


def test_token_unreachable_by_merges_only_matches_whole_pretoken():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"ab": 256, b"xyz": 257}
    reference = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["xyz", "abxyz"]
    assert BytePairCodec(ranks).encoder()(pa.array(texts)).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="plain byte-level"):
        read_merge_list(vocabulary_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec({b"a": 0})
    with pytest.raises(ValueError, match="before one of its parts"):
        BytePairCodec(
            {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"ab": 257}
        )
    with pytest.raises(ValueError, match="before one of its parts"):
        TokenCounter(MergeList(list(range(256)), [(257, 99, 256), (97, 98, 257)], []))


def test_long_pretoken_is_merged_in_small_chunks(merges, library_count, monkeypatch):
    text = "".join(random.Random(1).choices(string.ascii_lowercase, k=300_000))
    counter = TokenCounter(merges)
    merge_spy = Mock(wraps=counter._merge)
    monkeypatch.setattr(counter, "_merge", merge_spy)
    assert counter.count(pa.array([text])).tolist() == [library_count(text)]
    _, sizes = merge_spy.call_args.args
    assert sizes.max() < 1_000


def test_handles_edge_case_texts_and_empty_input(
    frame, merges, codec, library_count, library_ids
):
    texts = [None, "", "twice", "twice", *LONG_TEXTS]
    schema = "text string, N_Tokens string, token_ids int"
    docs = frame(schema, [(text, "x", None) for text in texts])
    assert_rows(
        count_tokens(docs, merges),
        [(text, library_count(text), None) for text in texts],
    )
    expected = [(text, "x", library_ids(text), (text or "").encode()) for text in texts]
    assert_rows(decode_ids(encode_texts(docs, codec), codec), expected)
    assert not rows(count_tokens(frame(schema, []), merges)) and not rows(
        encode_texts(frame(schema, []), codec)
    )


def test_invalid_token_ids_decode_to_null(codec):
    ids = pa.array([None, [], [None], [-1], [0, 10**6], [0]], pa.list_(pa.int64()))
    assert codec.decode(ids).to_pylist() == [None, b"", None, None, None, b"!"]


def test_reports_match_reference_tokenizers(
    spark, data_dir, duck, library_count, library_ids
):
    docs = [
        (doc_id, text or "")
        for doc_id, text in rows(duck("SELECT doc_id, text FROM documents"))
    ]
    counts = [
        (doc_id, len(text.encode()), library_count(text)) for doc_id, text in docs
    ]
    assert_rows(
        jobs.token_count_report(spark, data_dir),
        [(*row, row[2] > 1024) for row in counts],
    )

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [(doc_id, library_ids(text), text) for doc_id, text in docs]
    report = jobs.encoding_report(spark, data_dir)
    assert_rows(
        report,
        [
            (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
            for doc_id, ids, text in encoded
        ],
    )
    assert "Exchange" not in plan(report) and plan(report).count("run(") == 1
