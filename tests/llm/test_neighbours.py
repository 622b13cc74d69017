import numpy as np
import pytest

from seqrec.llm import queries
from seqrec.llm.corpus import read_corpus_table
from seqrec.llm.neighbours import CollisionIndex, nearest_neighbours
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(results, vectors, k):
    """Return recall@k against a brute-force search. Also assert that scores and ranks are exact."""
    hits = 0
    for query_id in (query_ids := range(0, len(vectors), 20)):
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        np.testing.assert_allclose(
            [row.score for row in neighbours],
            scores[[row.vec_id for row in neighbours]],
            rtol=1e-12,
        )
        hits += len({row.vec_id for row in neighbours} & set(np.argsort(-scores)[:k]))
    return hits / (k * len(query_ids))


def test_index_achieves_high_recall_with_few_candidates():
    vectors = np.random.default_rng(0).standard_normal((10_050, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    item_vectors = vectors[:10_000]
    query_vectors = vectors[10_000:]
    index = CollisionIndex(
        np.arange(10_000), item_vectors, projections=128, miss_chance=0.1, seed=1
    )
    results = index.search(query_vectors, [None] * 50, 20)
    assert (
        np.mean(
            [
                np.isin(np.argsort(-item_vectors @ query)[:20], ids)
                for query, (ids, _) in zip(query_vectors, results)
            ]
        )
        > 0.95
    )
    assert index.verified < 0.15 * 50 * 10_000


def test_recall_with_clusters_and_varying_norms_across_shards(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((8, 24))[
        rng.integers(8, size=3000)
    ] + rng.standard_normal((3000, 24))
    vectors = (
        (vectors * rng.lognormal(size=(3000, 1))).astype(np.float32).astype(np.float64)
    )
    df = documents(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(
        df.filter("vec_id % 20 = 0"), df, 10, shard_rows=700
    )
    assert compute_recall(neighbours_df.collect(), vectors, 10) > 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    either_spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [0.0, 3.0]),
        (2, [0.0, 3.0]),
        (3, [1.0, 1.0]),
        (3, [4.0, 1.0]),
    ]
    df = documents(
        either_spark,
        [*rows, (None, [9.0, 9.0]), (4, [1.0]), *enumerate(invalid_vectors, 10)],
        VECTOR_SCHEMA,
    )
    neighbours_df = nearest_neighbours(
        df.filter("vec_id = 0 OR vec_id >= 4"), df, 20, shard_rows=2
    )
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 3, 4.0),
        (0, 2, 2, 0.0),
        (0, 3, 1, -2.0),
    ]


def test_ties_are_broken_by_smallest_id(spark):
    df = documents(spark, [(i, [0.1, 0.7, -0.3]) for i in range(500)], VECTOR_SCHEMA)
    query_df = df.filter("vec_id = 1")
    assert collect_sorted_rows(
        nearest_neighbours(query_df, df, 3, shard_rows=200), "rank", "vec_id"
    ) == [(1, 0), (2, 2), (3, 3)]
    assert collect_sorted_rows(
        nearest_neighbours(query_df, df, 2, exclude_own_id=False), "rank", "vec_id"
    ) == [(1, 0), (2, 1)]


def test_empty_input_and_invalid_settings(spark):
    empty_df = documents(spark, [], VECTOR_SCHEMA)
    assert nearest_neighbours(empty_df, empty_df, 5).count() == 0
    with pytest.raises(ValueError):
        nearest_neighbours(empty_df, empty_df, 5, projections=256)


def test_query_recall_against_brute_force(spark, large_dir):
    rows = read_corpus_table(spark, large_dir, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    assert (
        compute_recall(
            queries.neighbour_search(spark, large_dir).collect(), vectors, 20
        )
        > 0.95
    )
