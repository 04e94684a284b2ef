import random

import numpy as np
import pyarrow as pa
import pytest

from tablemill.llm import hyperminhash, near_duplicates
from tablemill.llm.components import find_connected_components
from tablemill.llm.hyperminhash import ShingleSets
from tablemill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.support import assert_rows, rows

DOC_SCHEMA = "doc_id long, text string"


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_near_duplicates(docs, width, threshold_pct):
    sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a]]
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    labels = components(sets, edges)
    return [
        (doc_id, len(sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in sets
    ]


def make_numbered_text(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"e{rng.random()}"
    return words


@pytest.mark.parametrize(
    ("likeness", "block_bytes"),
    [(SimilarityConfig(3, 0.85), 60_000), (SimilarityConfig(), 2**22)],
)
def test_near_duplicate_clusters_match_brute_force(frame, likeness, block_bytes):
    rng = random.Random(5)
    texts = [make_numbered_text(0, 120).split(), make_numbered_text(200, 230).split()]
    for _ in range(300):
        parent = rng.choice([texts[0], rng.choice(texts)])
        texts.append(
            apply_random_edits(rng, parent, rng.randrange(5))[
                : len(parent) - rng.choice([0, 0, 0, 2])
            ]
        )
    docs = list(zip(rng.sample(range(-999, 999), len(texts)), map(" ".join, texts)))
    expected = brute_force_near_duplicates(
        docs, likeness.shingle_words, round(100 * likeness.threshold)
    )
    assert_rows(
        find_near_duplicates(
            frame(DOC_SCHEMA, docs), likeness, block_bytes=block_bytes
        ),
        expected,
    )


def test_independently_edited_copies_skip_tiled_comparison(frame, monkeypatch):
    rng = random.Random(0)
    base_words = make_numbered_text(0, 150).split()
    tile_dfs = []
    original_visits = near_duplicates._visits
    docs = [
        (doc_id, " ".join(apply_random_edits(rng, base_words, (doc_id + 3) % 12)))
        for doc_id in range(400)
    ]
    monkeypatch.setattr(
        near_duplicates,
        "_visits",
        lambda *args: tile_dfs.append(original_visits(*args)) or tile_dfs[0],
    )
    result = find_near_duplicates(
        frame(DOC_SCHEMA, docs), SimilarityConfig(3, 0.85), block_bytes=700_000
    )
    assert_rows(result, brute_force_near_duplicates(docs, 3, 85))
    assert tile_dfs[0].count() == 0


def test_handles_edge_case_documents_and_empty_input(frame):
    long_text = make_numbered_text(1000, 150_000)
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two Words"),
        (5, "two\twords"),
        (6, "É"),
        (7, "é"),
        (8, "two"),
    ]
    docs += [
        (9, make_numbered_text(0, 19)),
        (10, make_numbered_text(0, 22)),
        (11, make_numbered_text(50, 68)),
        (12, make_numbered_text(50, 72)),
    ]
    docs += [(14, long_text), (13, f"{long_text} and more")]
    extra_docs = [(None, "two words"), (5, "two words"), (8, "two")]
    df = frame(
        f"{DOC_SCHEMA}, id int, kept string, listed_id int",
        [(*doc, 0, "x", 5) for doc in docs + extra_docs],
    )
    expected = [
        *brute_force_near_duplicates(docs, 3, 85),
        (None, 1, None, True),
        (5, 1, 4, False),
        (8, 1, 8, True),
    ]
    assert (10, 20, 9, False) in expected and (12, 20, 12, True) in expected
    assert_rows(find_near_duplicates(df, SimilarityConfig(3, 0.85)), expected)
    deduplicated_rows = [
        (*doc, 0, "x", 5) for doc in docs + extra_docs[:1] if doc[0] not in (5, 10, 14)
    ]
    assert_rows(drop_near_duplicates(df, SimilarityConfig(3, 0.85)), deduplicated_rows)
    assert not rows(find_near_duplicates(frame(DOC_SCHEMA, [])))


@pytest.mark.parametrize("size", [30, 300, 20_000])
def test_jaccard_estimates_are_unbiased(size):
    starts = [
        (trial * 3 * size, shift)
        for trial in range(12)
        for shift in (0, size // 10, size // 2, size)
    ]
    sets = ShingleSets.of(
        pa.array(
            [
                make_numbered_text(start + shift, start + shift + size)
                for start, shift in starts
            ]
        ),
        1,
    )
    registers = hyperminhash.compute_sketches(sets)
    probabilities = hyperminhash.leading_zero_probabilities(sets.sizes)
    estimates = [
        hyperminhash.estimate_jaccard(registers, probabilities, i, i + np.arange(4))[0]
        for i in range(0, 48, 4)
    ]
    np.testing.assert_allclose(
        np.mean(estimates, axis=0), [1, 9 / 11, 1 / 3, 0], atol=0.025
    )


def test_jaccard_estimates_correct_for_random_collisions():
    hashes = np.sort(
        np.random.default_rng(0).integers(2**64, size=(300, 3000), dtype=np.uint64)
    )
    sets = ShingleSets(hashes.ravel(), np.arange(301) * 3000)
    registers = hyperminhash.compute_sketches(sets)
    probabilities = hyperminhash.leading_zero_probabilities(sets.sizes)
    raw = np.concatenate(
        [(registers[:i] == registers[i]).mean(axis=1) for i in range(300)]
    )
    corrected = [
        hyperminhash.estimate_jaccard(registers, probabilities, i, np.arange(i))[0]
        for i in range(300)
    ]
    assert abs(np.concatenate(corrected).mean()) < raw.mean() / 10


def test_connected_components_of_path_and_star_graphs(frame):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    result = find_connected_components(frame("a long, b long", edges))
    assert_rows(result, [pair for pair in expected.items() if pair[0] != pair[1]])
