import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablemill.llm import repeats
from tablemill.llm.arrays import sizes_to_offsets
from tablemill.llm.exchange import ShardedCorpus
from tablemill.llm.sorted_runs import front_code, merge_runs
from tablemill.llm.substring_dedup import remove_repeated_words
from tablemill.llm.suffix_dedup import remove_repeated_bytes
from tests.support import assert_rows, plan

DOC_SCHEMA = "doc_id long, text string"


def brute_force_remove_repeats(docs, length, tokenize, detokenize):
    """Yield each document's ID, size, removed spans and remaining text, using an index of all sliding windows."""
    texts = [
        (float("inf") if doc_id is None else doc_id, tokenize((text or "").encode()))
        for doc_id, text in docs
    ]
    min_rank_by_window = {}
    for rank, symbols in sorted(texts, key=lambda pair: pair[0]):
        for i in range(len(symbols) - length + 1):
            min_rank_by_window.setdefault(symbols[i : i + length], rank)
    for (doc_id, _), (rank, symbols) in zip(docs, texts):
        removed_mask = [False] * len(symbols)
        for i in range(len(symbols) - length + 1):
            if min_rank_by_window[symbols[i : i + length]] < rank:
                removed_mask[i : i + length] = [True] * length
        spans = (
            np.flatnonzero(np.diff([False, *removed_mask, False]))
            .reshape(-1, 2)
            .tolist()
        )
        remaining_text = detokenize(
            itertools.compress(symbols, np.logical_not(removed_mask))
        )
        yield doc_id, len(symbols), [
            {"start": start, "end": end} for start, end in spans
        ], remaining_text


def expected_bytes(docs, length):
    return list(brute_force_remove_repeats(docs, length, bytes, bytes))


def expected_words(docs, length):
    return list(
        brute_force_remove_repeats(
            docs,
            length,
            lambda text: tuple(text.split()),
            lambda words: b" ".join(words).decode(),
        )
    )


def make_overlapping_docs(symbols, length):
    """Generate documents from random symbols and fragments of earlier documents, plus edge-case rows."""
    rng, texts = random.Random(length), []
    for _ in range(150):
        text = []
        for _ in range(rng.randrange(5)):
            source = (
                rng.choice(texts)
                if texts and rng.random() < 0.6
                else rng.choices(symbols, k=3 * length)
            )
            start = rng.randrange(len(source) // 2 + 1)
            text += source[
                start : start
                + rng.choice(
                    [length // 2 + 1, length - 1, length, length + 1, 3 * length]
                )
            ]
        texts.append(text)
    texts += [
        texts[7],
        texts[7],
        symbols[:1] * 4 * length,
        symbols[:1] * (length + 1),
        symbols[:2] * 3 * length,
    ] * 2
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), map("".join, texts)))
    unshared_text = "".join(rng.choices(symbols, k=2 * length))
    return [
        *docs,
        docs[3],
        (docs[5][0], docs[9][1]),
        (None, docs[11][1]),
        (600, None),
        (601, ""),
        (2**62, unshared_text * 3),
    ]


@pytest.mark.parametrize(("length", "hot"), [(50, 10_000), (50, 3), (7, 20), (1, 5)])
def test_byte_deduplication_matches_brute_force(frame, length, hot):
    docs = make_overlapping_docs(["a", "\0", "b", "é", " "], length)
    result = remove_repeated_bytes(frame(DOC_SCHEMA, docs), length, hot_occurrences=hot)
    assert_rows(result, expected_bytes(docs, length))


@pytest.mark.parametrize(("length", "hot"), [(50, 10_000), (50, 3), (5, 20), (1, 5)])
def test_word_deduplication_matches_brute_force(frame, length, hot):
    docs = make_overlapping_docs(
        ["a ", "A ", "a\n", "b\t\r", "é\xa0é ", "incomprehensibilities  "], length
    )
    result = remove_repeated_words(frame(DOC_SCHEMA, docs), length, hot_occurrences=hot)
    assert_rows(result, expected_words(docs, length))


@pytest.mark.parametrize(
    ("remove", "expected"),
    [(remove_repeated_bytes, expected_bytes), (remove_repeated_words, expected_words)],
)
def test_handles_long_texts_extra_columns_and_empty_input(frame, remove, expected):
    long_text = " ".join(map(str, range(60_000)))
    docs = [(2, long_text), (1, long_text[100_000:150_000]), (3, "short")]
    schema = f"{DOC_SCHEMA}, kept int, shard string, id int, `a.b` array<int>"
    result = remove(frame(schema, [(*doc, 1, "x", None, [1]) for doc in docs]))
    assert_rows(
        result,
        [(doc_id, "x", None, [1], *rest) for doc_id, *rest in expected(docs, 50)],
    )
    assert remove(frame(DOC_SCHEMA, [])).count() == 0


def test_relayed_exchange_preserves_results(frame, monkeypatch):
    monkeypatch.setattr("tablemill.llm.exchange.MAX_DIRECT_RECEIVERS", 10)
    docs = make_overlapping_docs(["a", "b", "c"], 20)
    result = remove_repeated_bytes(frame(DOC_SCHEMA, docs), 20, shard_bytes=200)
    assert_rows(result, expected_bytes(docs, 20))
    assert "relay(" in plan(result)


def test_whole_characters_option_removes_partial_utf8_sequences(frame):
    docs = frame(DOC_SCHEMA, [(1, "Ġabcdefé"), (2, "x\xa0abcdefèy")])
    assert_rows(
        remove_repeated_bytes(docs, 6).filter("doc_id = 2").select("kept"),
        [(b"x\xc2\xa8y",)],
    )
    assert_rows(
        remove_repeated_bytes(docs, 6, whole_characters=True)
        .filter("doc_id = 2")
        .select("kept"),
        [(b"xy",)],
    )


def test_corpus_is_shuffled_once(spark, tables):
    input_dir = tables(documents=(DOC_SCHEMA, [(1, "a" * 60), (2, "a" * 70)]))
    result = remove_repeated_bytes(spark.read.parquet(f"{input_dir}/documents.parquet"))
    result.collect()
    assert plan(result).split("== Initial Plan ==")[0].count("FileScan") == 1


def test_shared_boilerplate_does_not_skew_buckets(spark, monkeypatch):
    boilerplate = F.lit(" the very same notice, everywhere ")
    text = F.concat(
        F.md5(F.col("id").cast("string")),
        boilerplate,
        F.sha1(F.col("id").cast("string")),
    )
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), text.alias("text"))
    captured_messages = []
    original_answer = ShardedCorpus.answer
    monkeypatch.setattr(
        ShardedCorpus,
        "answer",
        lambda self, messages, *args: captured_messages.append(messages)
        or original_answer(self, messages, *args),
    )
    remove_repeated_bytes(docs, hot_occurrences=50)
    message_type, batches_df = captured_messages[1]
    runs = message_type.unseal(batches_df.toArrow())
    bucket_sizes = np.bincount(
        runs["receiver"], np.diff(message_type.offsets(runs, "position"))
    )
    assert max(bucket_sizes) < 1.2 * np.mean(bucket_sizes)


@given(
    st.lists(
        st.lists(
            st.lists(st.sampled_from([0, 1, 255]), min_size=5, max_size=5), min_size=1
        ),
        max_size=9,
    )
)
def test_merging_runs_sorts_and_finds_common_prefixes(runs):
    strings = np.array(
        [string for run in runs for string in sorted(run)], np.uint8
    ).reshape(-1, 5)
    offsets = sizes_to_offsets([len(run) for run in runs])
    prefix_lengths = repeats.common_prefix_lengths(strings)
    prefix_lengths[offsets[:-1]] = 0
    merged, merged_prefix_lengths, order = merge_runs(
        front_code(strings, prefix_lengths)[0], prefix_lengths, offsets, 5
    )
    assert merged.tolist() == sorted(strings.tolist()) == strings[order].tolist()
    assert sorted(order) == list(range(len(strings)))
    assert (
        merged_prefix_lengths.tolist() == repeats.common_prefix_lengths(merged).tolist()
    )
