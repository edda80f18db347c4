"""Test LSH Forest nearest-neighbour search against brute-force results."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_rows
from unspent.llm.neighbours import (
    HASH_BITS,
    LSHForest,
    ForestSearchConfig,
    ExactRanker,
    compute_top_k_probabilities,
    nearest_neighbours,
)


def embeddings(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    return table(
        spark,
        vec_id=(ids, pa.int64()),
        embedding=(list(vectors), pa.list_(pa.float32())),
    )


def generate_vectors(kind, count=4000):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(count, 32))
    if kind == "clustered":
        vectors = (
            0.2 * vectors + rng.normal(size=(80, 32))[rng.integers(80, size=count)]
        )
    if kind == "uneven lengths":
        vectors *= rng.lognormal(size=(count, 1))
    if kind == "a third alike":
        vectors[::3] = vectors[0]
    return vectors.astype(np.float32)


@pytest.mark.parametrize(
    "kind", ["unstructured", "clustered", "uneven lengths", "a third alike"]
)
def test_recall_and_exact_scores(spark, kind):
    vectors = generate_vectors(kind)
    input_df = embeddings(spark, vectors)
    config = ForestSearchConfig(shard_rows=1500, block_queries=120)
    rows = collect_rows(
        nearest_neighbours(input_df, input_df.filter("vec_id % 20 = 0"), 20, config)
    )
    hits = 0
    for query_id in range(0, len(vectors), 20):
        scores = (vectors.astype(float) * vectors[query_id]).cumsum(axis=1)[:, -1]
        exact_ranking = [i for i in np.argsort(-scores, kind="stable") if i != query_id]
        neighbours = [row[1:] for row in rows if row[0] == query_id]
        ids = {vec_id for _, vec_id, _ in neighbours}
        assert neighbours == [
            (rank, i, scores[i])
            for rank, i in enumerate((i for i in exact_ranking if i in ids), 1)
        ]
        hits += len(ids & set(exact_ranking[:20]))
    assert len(rows) == len(vectors) and hits / len(rows) >= 0.92


def test_maintains_recall_with_many_shards_and_reduced_per_shard_search(spark):
    vectors = generate_vectors("unstructured", 8000)
    input_df = embeddings(spark, vectors)
    result_df = nearest_neighbours(
        input_df,
        input_df.filter("vec_id % 20 = 0"),
        20,
        ForestSearchConfig(shard_rows=1000),
    )
    scores = vectors[::20].astype(float) @ vectors.T
    np.fill_diagonal(scores[:, ::20], -np.inf)
    expected = {
        (20 * i, vec_id)
        for i, query_scores in enumerate(scores)
        for vec_id in np.argsort(-query_scores)[:20]
    }
    assert (
        len(expected & set(collect_rows(result_df.select("query_id", "vec_id"))))
        / len(expected)
        >= 0.92
    )


def test_top_k_probabilities_sum_to_k_across_shards():
    assert compute_top_k_probabilities(3, 1).tolist() == [
        1,
        1,
        1,
    ] and compute_top_k_probabilities(3, 2).tolist() == [7 / 8, 4 / 8, 1 / 8]
    assert 5000 * compute_top_k_probabilities(20, 5000).sum() == pytest.approx(20)


@pytest.mark.parametrize("scale", [1e-60, 1, 1e60])
def test_ranking_is_exact_for_vectors_indistinguishable_in_float32(scale):
    rng = np.random.default_rng(1)
    query = rng.normal(size=32)
    candidates = np.arange(3000)
    vectors = scale * (
        rng.normal(size=32) + 1e-8 * rng.normal(size=(len(candidates), 32))
    )
    assert (
        ExactRanker(vectors).best(query, candidates, 20).tolist()
        == np.argsort(-(vectors @ query))[:20].tolist()
    )


def test_candidates_have_longest_common_prefix_in_any_tree():
    vectors = generate_vectors("clustered", 1000).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = LSHForest(vectors, trees=8)
    keys = forest.query_keys(vectors)
    for query_id in range(10):
        prefix_lengths = np.array(
            [
                HASH_BITS - int(min_xor).bit_length()
                for min_xor in (keys ^ keys[query_id]).min(axis=1)
            ]
        )
        expected = np.flatnonzero(prefix_lengths >= np.sort(prefix_lengths)[-30])
        assert (forest.candidates(keys[query_id], 30) == expected).all() and len(
            expected
        ) < 100


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    vectors = [
        [1, 0],
        [2, 5],
        [2, 7],
        [2, 7],
        [-1, 0],
        [9, 9],
        [1, 2, 3],
        *invalid_vectors,
    ]
    input_df = with_conflicting_columns(
        embeddings(spark, vectors, [0, 2, 1, 1, 3, None, *range(4, 11)])
    )
    result_df = nearest_neighbours(
        input_df, input_df.filter("vec_id = 0 OR vec_id > 3")
    )
    assert collect_rows(result_df) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]


@pytest.mark.parametrize("vectors", [[], [[1, 2]]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, vectors):
    result_df = nearest_neighbours(
        embeddings(spark, vectors), embeddings(spark, vectors)
    )
    assert result_df.isEmpty() and [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
