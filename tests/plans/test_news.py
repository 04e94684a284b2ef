import json
from pathlib import Path

import numpy as np
import pytest

from tablemill.plans import news
from tests.support import (
    pairwise_squared_distances,
    assert_rows,
    best_inertia,
    pairwise_cosine_similarities,
)


@pytest.fixture(scope="module")
def articles(duck):
    return duck("FROM news_articles ORDER BY article_id").to_pandas()


@pytest.fixture(scope="module")
def searchable(articles):
    return articles[
        [vector is not None and vector.any() for vector in articles.embedding]
    ].reset_index(drop=True)


@pytest.fixture(scope="module")
def standardized(articles):
    vectors = np.vstack(articles.embedding.dropna())
    return (vectors - vectors.mean(axis=0)) / vectors.std(axis=0)


def test_near_duplicate_texts_have_similar_embeddings(spark, tables, articles):
    bodies = [
        body for body in articles.body.dropna().unique() if len(body.split()) > 20
    ]
    texts = [
        *bodies,
        *(f"{body} three more words" for body in bodies),
        bodies[0],
        None,
        "",
        "?!",
    ]
    data_dir = tables(
        news_articles=("article_id bigint, body string", list(enumerate(texts)))
    )
    result = (
        news.news_text_embeddings(spark, data_dir).toPandas().sort_values("article_id")
    )
    assert (
        result.has_text.tolist()
        == result.vector.notna().tolist()
        == [True] * (len(texts) - 3) + [False] * 3
    )
    vectors = np.vstack(result.vector.dropna())
    originals, near_duplicates = np.split(vectors[:-1], 2)
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-5)
    np.testing.assert_array_equal(vectors[0], vectors[-1])
    mean_similarity = (originals * near_duplicates).sum(axis=1).mean()
    assert (
        mean_similarity >= 0.8
        and mean_similarity
        - (originals * np.roll(originals, 17, axis=0)).sum(axis=1).mean()
        >= 0.2
    )


def test_exact_neighbors(spark, data_dir, searchable):
    ids = searchable.article_id.tolist()
    similarity = pairwise_cosine_similarities(searchable.embedding)
    latest_indices = searchable.sort_values(
        ["published_at", "article_id"], ascending=[False, True]
    ).index[:100]
    expected = [
        (ids[query_idx], rank, ids[neighbor_idx], similarity[query_idx, neighbor_idx])
        for query_idx in latest_indices
        for rank, neighbor_idx in enumerate(
            np.argsort(-similarity[query_idx].round(9), kind="stable")[:10], 1
        )
    ]
    assert_rows(news.news_nearest_neighbors(spark, data_dir), expected)


def test_approximate_neighbors(spark, data_dir, searchable):
    neighbors = (
        news.news_approx_neighbors(spark, data_dir)
        .toPandas()
        .sort_values(["query_id", "place"])
    )
    similarity = pairwise_cosine_similarities(searchable.embedding)
    query_idx, neighbor_idx = (
        searchable.article_id.searchsorted(neighbors[id_col])
        for id_col in ("query_id", "neighbor_id")
    )
    np.testing.assert_allclose(
        neighbors.similarity, similarity[query_idx, neighbor_idx], atol=1e-8
    )
    assert not neighbors.duplicated(["query_id", "neighbor_id"]).any()
    assert (
        neighbors.place == neighbors.groupby("query_id").cumcount() + 1
    ).all() and neighbors.place.max() == 10
    assert not (neighbors.groupby("query_id").similarity.diff() > 0).any()
    top_k_threshold = np.partition(similarity, -10, axis=1)[:, -10]
    assert (
        neighbors.similarity >= top_k_threshold[query_idx] - 1e-8
    ).sum() >= 0.85 * 10 * len(searchable)


def test_elbow_curve(spark, data_dir, standardized):
    curve = (
        news.news_elbow_curve(spark, data_dir).toPandas().set_index("k").sort_index()
    )
    assert curve.index.tolist() == list(range(1, 10)) and set(curve.articles) == {
        len(standardized)
    }
    assert (
        curve.inertia[1] == pytest.approx(standardized.size)
        and curve.inertia.is_monotonic_decreasing
    )
    for k in range(2, 10):
        assert curve.inertia[k] <= 1.05 * best_inertia(standardized, k)
    distance_below_chord = (
        np.linspace(curve.inertia[1], curve.inertia[9], 9) - curve.inertia
    )
    assert curve.index[curve.is_elbow].tolist() == [distance_below_chord.idxmax()]


def test_topic_clusters(spark, data_dir, standardized, out):
    topics = (
        news.news_topic_clusters(spark, data_dir, out)
        .toPandas()
        .sort_values("article_id")
    )
    components = np.linalg.svd(standardized, full_matrices=False)[2][:2]
    components = np.array(
        [
            component * np.sign(component[np.abs(component).argmax()])
            for component in components
        ]
    )
    np.testing.assert_allclose(
        topics[["pc1", "pc2"]], standardized @ components.T, atol=1e-8
    )

    [k], report = topics.k.unique(), json.loads(
        Path(out, "clustering.json").read_text()
    )
    distances = pairwise_squared_distances(
        standardized, [standardized[topics.cluster == c].mean(axis=0) for c in range(k)]
    )
    assert (distances.argmin(axis=1) == topics.cluster).mean() >= 0.99
    assert distances.min(axis=1).sum() <= 1.05 * best_inertia(standardized, k)
    assert (
        report["k"] == k
        and len(report["inertia"]) == 9
        and 0 < report["silhouette_squared"] <= 1
    )
