"""Tests nearest-neighbour search against brute force for recall, exact distances and ordering."""

import numpy as np
import pytest

from codeledger.frames import local_frame
from codeledger.llm import neighbours
from codeledger.llm.kmeans_tree import fit_tree
from codeledger.llm.neighbours import build_index, search
from tests.support.compare import assert_rows


def embeddings(spark, rows):
    df = local_frame(spark, rows, {"vec_id": "bigint", "embedding": "array<double>"})
    return df.selectExpr(
        "*", "'x' AS vector", "'x' AS leaf", "'x' AS cell", "'x' AS score"
    )


def generate_vectors(distribution: str, n: int = 4_000) -> np.ndarray:
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(n, 24))
    if distribution == "clustered":
        return 1e4 + noise + 6 * rng.normal(size=(40, 24))[rng.integers(0, 40, n)]
    if distribution == "hot":
        noise[::3] = noise[0]
    return noise


@pytest.mark.parametrize("shape", ["even", "clustered", "hot"])
def test_recall_order_and_distances(spark, monkeypatch, shape):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 300)
    vectors = generate_vectors(shape)
    index = build_index(
        embeddings(spark, enumerate(vectors.tolist())), sample_rows=1_500
    )
    result = search(index, index.rows.filter("vec_id % 5 = 0"))
    actual = np.array(sorted(result.neighbours.collect())).reshape(800, 10, 4)
    hits = 0
    for query_ids, ranks, ids, scores in actual.transpose(0, 2, 1):
        query_id, ids = int(query_ids[0]), ids.astype(int)
        distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
        distances[query_id] = np.inf
        assert ranks.tolist() == list(range(1, 11)) and np.array_equal(
            scores, distances[ids]
        )
        assert list(zip(scores, ids)) == sorted(set(zip(scores, ids)))
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    assert hits / 8_000 >= 0.9 and result.recall >= 0.95
    assert result.leaf_visits < index.tree.n_leaves * (
        0.2 if shape == "clustered" else 0.8
    )
    cells = index.rows.groupBy("cell").count().collect()
    assert max(cell["count"] for cell in cells) <= neighbours.MIN_CELL_ROWS


def test_best_bin_first_visits_every_leaf_once():
    vectors = generate_vectors("clustered")
    tree = fit_tree(vectors, leaf_rows=20, branching=4)
    assert sorted(tree.best_bins(vectors[0])) == list(range(tree.n_leaves))
    assert tree.leaves_of(vectors[:1])[0] in list(tree.best_bins(vectors[0]))[:5]


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (1, [4.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_rows,
        (1, [9.0, 9.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 100),
    ]
    index = build_index(embeddings(spark, rows), leaf_rows=1)
    result_df = search(
        index, index.rows.filter("vec_id = 0 OR vec_id >= 100")
    ).neighbours
    assert_rows(result_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, 5.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_no_neighbours_without_candidates(spark, rows):
    index = build_index(embeddings(spark, rows))
    assert search(index, index.rows).neighbours.collect() == []
