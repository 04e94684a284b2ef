import numpy as np
import pytest

from tablemill.llm.kd_search import KDTree, TreeSearch, quantize, top_k
from tests.support import assert_rows, rows

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_neighbors(vectors, queries, k, metric="inner_product"):
    def score(left, right):
        return sum(
            -((a - b) ** 2) if metric == "euclidean" else a * b
            for a, b in zip(left, right)
        )

    ranked = [
        (
            query_id,
            sorted(
                (-score(query, v), vec_id)
                for vec_id, v in vectors
                if vec_id != query_id
            ),
        )
        for query_id, query in queries
    ]
    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id, neighbors in ranked
        for rank, (neg_score, vec_id) in enumerate(neighbors[:k], 1)
    ]


@pytest.mark.parametrize(
    ("metric", "size", "shard_rows", "block_rows"),
    [
        ("inner_product", 3, 400, 10),
        ("euclidean", 50, 300, 40),
        ("inner_product", 10**9, 2000, 100),
    ],
)
def test_search_matches_brute_force(frame, metric, size, shard_rows, block_rows):
    rng = np.random.default_rng(0)
    points = rng.integers(-size, size, (1500, 4))
    points[::3] = points[1]
    vectors = list(zip(rng.permutation(1500).tolist(), points.tolist()))
    input_dfs = frame(VECTOR_SCHEMA, vectors), frame(VECTOR_SCHEMA, vectors[:60])
    result = top_k(*input_dfs, 5, metric, shard_rows=shard_rows, block_rows=block_rows)
    assert_rows(result, brute_force_neighbors(vectors, vectors[:60], 5, metric))


def test_handles_edge_case_vectors_and_empty_input(frame):
    valid_rows = [
        (1, [0.5, -0.001]),
        (2, [1.0]),
        (3, []),
        (4, [1.0, 1.0, 1.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    invalid_rows = [(5, None), (6, [None]), (7, [float("nan")]), (8, [-float("inf")])]
    invalid_rows += [(9, [1e30]), (10, [1e9]), (None, [1.0])]
    schema = "vec_id long, embedding array<float>, score int, part int"
    df = frame(schema, [(*row, 0, 0) for row in valid_rows + invalid_rows])
    df = df.withColumn("embedding", quantize("embedding"))
    quantized = [
        (vec_id, [int(np.floor(256 * value)) for value in vector])
        for vec_id, vector in valid_rows
    ]
    assert_rows(
        top_k(df, df, 9, shard_rows=1, block_rows=2),
        brute_force_neighbors(quantized, quantized, 9),
    )
    assert not rows(top_k(frame(VECTOR_SCHEMA, []), df, 3)) and not rows(
        top_k(df, frame(VECTOR_SCHEMA, []), 3)
    )


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_bounding_boxes_and_initial_score_bound_prune_search(metric):
    points = np.random.default_rng(1).integers(-(10**4), 10**4, (50_000, 3))
    tree = KDTree.build(np.arange(len(points)), points, leaf_rows=32)
    baseline_search, bounded_search = (
        TreeSearch(tree, np.arange(100), points[:100], metric) for _ in range(2)
    )
    neighbors = baseline_search.run(5)
    assert baseline_search.comparisons < 0.02 * 100 * len(points)
    assert not bounded_search.run(
        5, (neighbors.scores[:, 0] + 1, neighbors.ids[:, 0])
    ).found.any()
    assert bounded_search.comparisons < baseline_search.comparisons
