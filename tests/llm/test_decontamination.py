import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablemill.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    align,
    decontaminate,
    find_contamination,
)
from tablemill.llm.jobs import contamination_report
from tests.support import assert_rows, plan, rows

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def random_words(seed, count):
    return [
        f"w{word_id}" for word_id in random.Random(seed).choices(range(3000), k=count)
    ]


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal_score = scores[i, j] + (
                MATCH if item_token == passage_token else MISMATCH
            )
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


@given(
    st.lists(st.integers(0, 3), max_size=15), st.lists(st.integers(0, 3), max_size=25)
)
def test_alignment_matches_smith_waterman_reference(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


@pytest.mark.parametrize("block_bytes", [10**6, 500])
def test_near_duplicate_detection_matches_brute_force_alignment(frame, block_bytes):
    rng = random.Random(1)
    items = [random_words(-seed, 20 + 8 * seed) for seed in range(1, 5)]
    docs = []
    for i in range(60):
        edit_rate, item = i % 6 / 20, items[i % 4]
        edits = [
            rng.choice([[], ["x"], [word, "y"]]) if rng.random() < edit_rate else [word]
            for word in item
        ]
        edited_item = sum(edits, [])[: 6 if i % 7 == 0 else None]
        docs.append(
            random_words(10 + i, i % 5 * 9)
            + edited_item
            + random_words(100 + i, i % 3 * 9)
        )
    scores = [
        (doc_id, item_id, reference_alignment_score(item, doc))
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
    ]
    expected = [
        (doc_id, item_id, int(score))
        for doc_id, item_id, score in scores
        if score >= min(len(items[item_id]), 26)
    ]
    input_dfs = [
        frame(schema, list(enumerate(map(" ".join, texts))))
        for schema, texts in [(DOCS, docs), (ITEMS, items)]
    ]
    assert len(expected) > 40
    assert_rows(
        find_contamination(*input_dfs, block_bytes=block_bytes).select(
            "doc_id", "item_id", "score"
        ),
        expected,
    )


def test_handles_edge_case_inputs(frame):
    item = "Quelle est la capitale de l'Éthiopie ?"
    long_text = " ".join(random_words(0, 200_000))
    reformatted_item = "«QUELLE est, la capitale de l’éthiopie»"
    texts = [
        (1, reformatted_item),
        (1, reformatted_item),
        (None, item),
        (2, None),
        (3, ""),
        (4, f"{long_text} {item} {long_text} {item}"),
        (5, long_text),
    ]
    docs = frame(
        f"{DOCS}, item_id int, leaked_id int",
        [(*doc, 0, 0) for doc in [*texts, (6, "我问你：北京在哪里？好")]],
    )
    items = frame(
        ITEMS,
        [(7, item), (8, None), (9, ""), (10, "la capitale"), (None, "北京在哪里")],
    )
    expected = [(1, 7, 14, 1.0, 0, 7)] * 2 + [
        (None, 7, 14, 1.0, 0, 7),
        (4, 7, 14, 1.0, 200_000, 200_007),
    ]
    assert_rows(find_contamination(docs, items), [*expected, (6, None, 10, 1.0, 3, 8)])
    assert_rows(
        decontaminate(docs, items),
        [(2, None, 0, 0), (3, "", 0, 0), (5, long_text, 0, 0)],
    )
    assert not rows(find_contamination(docs, frame(ITEMS, []))) and not rows(
        decontaminate(frame(DOCS, []), items)
    )


def test_detects_item_present_in_every_document(frame):
    text = " ".join(random_words(3, 30))
    assert (
        find_contamination(
            frame(DOCS, [(doc_id, text) for doc_id in range(500)]),
            frame(ITEMS, [(1, text)]),
        ).count()
        == 500
    )


def test_report_includes_all_exact_matches_with_few_extras(spark, data_dir, duck):
    exact_matches = set(
        rows(
            duck(
                "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
            )
        )
    )
    report = contamination_report(spark, data_dir)
    reported_matches = set(rows(report.select("doc_id", "item_id")))
    assert (
        exact_matches
        and exact_matches <= reported_matches
        and len(reported_matches) <= 1.3 * len(exact_matches)
    )
    assert "Exchange" not in plan(report)
