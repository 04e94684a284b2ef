from itertools import combinations

import numpy as np
import pytest

from tablemill.ml.persistence import load_model, save_model
from tablemill.vectors.approximate import (
    find_approximate_neighbors,
    build_neighbor_graph,
)
from tablemill.vectors.embedding import DEFAULT_ENCODER, embed, encode_texts
from tablemill.vectors.latent import LatentEncoder
from tablemill.vectors.search import find_nearest_neighbors
from tests.support import assert_rows, pairwise_cosine_similarities, rows

VECTOR_SCHEMA = "id bigint, v array<double>"


def test_default_encoder_uses_full_text_and_is_independent_of_batching():
    texts = [
        "word " * 20_000,
        "word " * 20_000 + "end",
        "  Word! ",
        "-",
        "👍",
        "\n",
        "ñandú",
    ]
    vectors = encode_texts(texts, DEFAULT_ENCODER)
    np.testing.assert_array_equal(
        vectors, encode_texts(texts, DEFAULT_ENCODER, batch_size=1)
    )
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-6)
    np.testing.assert_allclose(vectors[0], vectors[2])
    assert len(np.unique(vectors[1:], axis=0)) == len(texts) - 1


def test_custom_encoder_receives_at_most_100_texts_per_batch(frame):
    def encoder(texts):
        assert len(texts) <= 100 and None not in texts
        return [[3, 4]] * len(texts)

    df = frame("text string", [(None,), *((str(i),) for i in range(250))]).coalesce(1)
    assert (
        rows(df.select(embed("text", encoder)))
        == [(None,)] + [(pytest.approx([0.6, 0.8]),)] * 250
    )
    with pytest.raises(ValueError, match="finite"):
        encode_texts(["a"], lambda texts: [[float("nan")]])


def test_latent_encoder_gives_same_topic_words_similar_embeddings(spark, frame, out):
    topics = [["late", "delayed", "slow", "waiting"], ["price", "cheap", "cost", "fee"]]
    texts = [(" ".join(pair),) for words in topics for pair in combinations(words, 2)]
    save_model(
        spark,
        LatentEncoder.fit(
            frame("text string", [*texts, (None,), (" ",)]), "text", size=2
        ),
        out,
    )
    query_df = frame(
        "id int, text string",
        list(enumerate(["late", "Slow, unheard", "fee", "unheard", None])),
    )
    similarity = pairwise_cosine_similarities(
        [
            vector
            for _, vector in sorted(
                rows(load_model(spark, out).encode(query_df, "id", "text"))
            )
        ]
    )
    assert len(similarity) == 3
    assert similarity[0, 1] > 0.9 and abs(similarity[0, 2]) < 0.3


def test_exact_search_breaks_ties_by_key_and_skips_null_and_zero_vectors(frame):
    index_df = frame(
        VECTOR_SCHEMA,
        [
            (0, [1e-200, 0]),
            (5, [7, 0]),
            (3, [2, 0]),
            (4, [0, 0]),
            (6, None),
            (1, [-1, 0]),
        ],
    )
    neighbors_df = find_nearest_neighbors(
        index_df, index_df.where("id IN (4, 5)"), "id", "v"
    )
    assert_rows(neighbors_df, [(5, 1, 0, 1.0), (5, 2, 3, 1.0), (5, 3, 1, -1.0)])
    external_query_df = frame(VECTOR_SCHEMA, [(None, [1, 0])])
    assert rows(
        find_nearest_neighbors(index_df.coalesce(1), external_query_df, "id", "v", k=1)
    ) == [(None, 1, 0, 1.0)]


def test_recall_holds_for_unclustered_vectors_with_many_duplicates(frame):
    vectors = np.random.default_rng(0).normal(size=(900, 16))
    vectors[600:] = vectors[0]
    df = frame(VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    similarity = pairwise_cosine_similarities(vectors)
    neighbors_df = find_approximate_neighbors(df, "id", "v", k=5, recall=0.9)
    neighbors_pdf = neighbors_df.toPandas()
    np.testing.assert_allclose(
        neighbors_pdf.similarity,
        similarity[neighbors_pdf.query_id, neighbors_pdf.neighbor_id],
        atol=1e-8,
    )
    is_hit = (
        neighbors_pdf.similarity
        >= np.sort(similarity, axis=1)[neighbors_pdf.query_id, -5] - 1e-8
    )
    assert (
        is_hit[neighbors_pdf.query_id >= 600].sum() == 5 * 300
        and is_hit[neighbors_pdf.query_id < 600].sum() >= 0.85 * 5 * 600
    )
    assert_rows(
        find_approximate_neighbors(df.repartition(3), "id", "v", k=5, recall=0.9),
        rows(neighbors_df),
    )


def test_neighbor_graph_compares_each_vector_to_small_fraction_of_large_table(frame):
    vectors = np.random.default_rng(0).normal(size=(30_000, 8))
    graph = build_neighbor_graph(
        frame("id bigint, vector array<double>", list(enumerate(vectors.tolist()))),
        3,
        0.93,
    )
    neighbors_pdf = graph.edges.where("place <= 3").toPandas()
    assert graph.comparisons < len(vectors) / 10
    assert len(neighbors_pdf) == 3 * len(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    sample_pdf = neighbors_pdf[neighbors_pdf.query_id < 500]
    third_neighbor_similarity = np.sort(unit_vectors[:500] @ unit_vectors.T, axis=1)[
        :, -4
    ]
    assert (
        sample_pdf.similarity >= third_neighbor_similarity[sample_pdf.query_id] - 1e-8
    ).mean() >= 0.85


def test_large_table_reaches_target_recall_without_nn_descent(
    frame, monkeypatch, as_if_large
):
    monkeypatch.setattr("tablemill.vectors.approximate.MIN_FILED_ROWS", 1_000)
    monkeypatch.setattr("tablemill.vectors.cells._GROUP_ROWS", 300)
    monkeypatch.delattr("tablemill.vectors.approximate._among_neighbours")
    vectors = np.random.default_rng(0).normal(size=(3_000, 12))
    vectors[2_500:2_900] = vectors[1] + vectors[2_500:2_900] * 1e-7
    vectors[2_900:] = vectors[0]
    invalid_rows = [(3_000, None), (3_001, [0.0] * 12), (3_002, [float("nan")] * 12)]
    neighbors_pdf = find_approximate_neighbors(
        frame(VECTOR_SCHEMA, [*enumerate(vectors.tolist()), *invalid_rows]),
        "id",
        "v",
        k=5,
    ).toPandas()
    similarity = pairwise_cosine_similarities(vectors)
    assert (
        len(neighbors_pdf.drop_duplicates(["query_id", "neighbor_id"]))
        == len(neighbors_pdf)
        == 5 * len(vectors)
    )
    np.testing.assert_allclose(
        neighbors_pdf.similarity,
        similarity[neighbors_pdf.query_id, neighbors_pdf.neighbor_id],
        atol=1e-8,
    )
    is_hit = (
        neighbors_pdf.similarity
        >= np.sort(similarity, axis=1)[neighbors_pdf.query_id, -5] - 1e-8
    )
    assert (
        is_hit[neighbors_pdf.query_id >= 2_500].all()
        and is_hit[neighbors_pdf.query_id < 2_500].mean() >= 0.93
    )


def test_nn_descent_recovers_recall_when_too_few_cells_are_probed(frame, monkeypatch):
    monkeypatch.setattr("tablemill.vectors.approximate.MIN_FILED_ROWS", 100)
    monkeypatch.setattr("tablemill.vectors.cells.MAX_VISITS", 2)
    vectors = np.random.default_rng(0).normal(size=(600, 16))
    neighbors_pdf = find_approximate_neighbors(
        frame(VECTOR_SCHEMA, list(enumerate(vectors.tolist()))), "id", "v", k=5
    ).toPandas()
    assert (
        neighbors_pdf.similarity
        >= np.sort(pairwise_cosine_similarities(vectors), axis=1)[
            neighbors_pdf.query_id, -5
        ]
        - 1e-8
    ).sum() >= 0.9 * 5 * 600


@pytest.mark.parametrize("count", [0, 1, 3])
def test_approximate_search_returns_all_pairs_for_small_input(frame, count):
    df = frame(VECTOR_SCHEMA, [(i, [1, i]) for i in range(count)])
    assert find_approximate_neighbors(df, "id", "v").count() == count * (count - 1)
