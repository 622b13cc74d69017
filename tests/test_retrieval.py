"""Test retrieval, mixture scoring and sampled losses against brute-force reference implementations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from seqrec.jobs.evaluation import evaluate_vectors
from seqrec.operators import clustered_search, scorers
from seqrec.operators.clustered_search import (
    ClusterIndex,
    clustered_top_k,
    pruned_top_k,
)
from seqrec.operators.retrieval import top_k
from seqrec.operators.vector_table import VectorTable
from seqrec.plans import quality, retrieval
from seqrec.plans.common_sql import RATING_SEQUENCES
from seqrec.plans.retrieval_sql import EVALUATE_RETRIEVAL
from seqrec.runtime import create_local_df
from seqrec.sources.tables import (
    read_non_null_rows,
    read_movie_vectors,
    read_user_vectors,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows, run_sql


def vectors(data_dir: str, table: str) -> dict[int, np.ndarray]:
    rows = run_sql(
        f"SELECT * FROM {table} WHERE embedding IS NOT NULL ORDER BY 1", data_dir
    )
    return {key: np.array(vector) for key, vector in zip(*rows.to_pydict().values())}


def histories(data_dir: str) -> dict[int, list[int]]:
    return dict(
        zip(
            *run_sql(
                f"WITH {RATING_SEQUENCES} SELECT user_id, ids FROM sequences", data_dir
            )
            .to_pydict()
            .values()
        )
    )


def unit(vector: np.ndarray) -> np.ndarray:
    return vector / max(np.linalg.norm(vector), 1e-6)


class ReferenceMixture:
    """Reference implementation of mixture scoring that evaluates one user-movie pair at a time."""

    def __init__(self, data_dir: str, gate: str = "silu"):
        self.gate = gate
        self.users = vectors(data_dir, "user_vectors")
        self.movies = vectors(data_dir, "movie_vectors")
        weights_sql = (
            "SELECT weights FROM model_weights WHERE tensor = 'gate_{}' ORDER BY row_no"
        )
        self.weights = [
            np.array(run_sql(weights_sql.format(name), data_dir)[0].to_pylist())
            for name in ("query", "item", "logit")
        ]

    def pair(self, user: int, movie: int) -> tuple[np.ndarray, np.ndarray]:
        query, item = self.users[user], self.movies[movie]
        query_groups, item_groups = (
            [unit(group) for group in np.split(vector, 4)] for vector in (query, item)
        )
        logits = np.array([a @ b / 0.05 for a in query_groups for b in item_groups])
        query_proj, item_proj, logit_proj = (
            matrix @ x for matrix, x in zip(self.weights, (query, item, logits))
        )
        mixed = query_proj * item_proj + logit_proj
        z = (
            (mixed - mixed.mean()) / np.sqrt(mixed.var() + 1e-5)
            if self.gate == "layer_norm"
            else mixed
        )
        weights = np.exp(
            query_proj + item_proj + logit_proj
            if self.gate == "additive"
            else mixed / (1 + np.exp(-z))
        )
        return logits, weights / weights.sum()

    def ranking(self, user: int) -> list[tuple[float, int]]:
        return sorted(
            (-np.dot(*self.pair(user, movie)), movie) for movie in self.movies
        )


@pytest.mark.parametrize(
    ("session", "gate"),
    [("spark", gate) for gate in scorers.GATES] + [("large_spark", "silu")],
)
def test_mixture_retrieval_is_exact(request, odd_dir, session, gate):
    ref = ReferenceMixture(odd_dir, gate)
    actual = collect_sorted_rows(
        retrieval.top_k_mixture(request.getfixturevalue(session), odd_dir, gate)
    )
    assert [row[:2] for row in actual] == [
        (user, rank) for user in ref.users for rank in range(1, 11)
    ]
    expected = [match for user in ref.users for match in ref.ranking(user)[:10]]
    assert [row[2] for row in actual] == [movie for _, movie in expected]
    np.testing.assert_allclose(
        [row[3] for row in actual], [-score for score, _ in expected], atol=1e-10
    )
    np.testing.assert_allclose(
        [row[4] for row in actual],
        [ref.pair(row[0], row[2])[0] for row in actual],
        atol=1e-10,
    )


def test_gate_balance_averages_over_rated_pairs(either_spark, odd_dir):
    ref = ReferenceMixture(odd_dir)
    pairs = zip(
        *run_sql("SELECT DISTINCT user_id, movie_id FROM ratings", odd_dir)
        .to_pydict()
        .values()
    )
    gates = np.array(
        [
            ref.pair(user, movie)[1]
            for user, movie in pairs
            if user in ref.users and movie in ref.movies
        ]
    )
    usage_entropy, pair_entropy = (
        -(p * np.log(p + 1e-6)).sum(axis=-1).mean() for p in (gates.mean(axis=0), gates)
    )
    expected = [
        (i, mean, len(gates), usage_entropy, pair_entropy, pair_entropy - usage_entropy)
        for i, mean in enumerate(gates.mean(axis=0))
    ]
    np.testing.assert_allclose(
        collect_sorted_rows(retrieval.mixture_gate_balance(either_spark, odd_dir)),
        expected,
        rtol=1e-9,
    )


def test_mixture_evaluation_ranks_targets_among_unseen_movies(spark, odd_dir):
    ref, ranks = ReferenceMixture(odd_dir), []
    for user, ids in histories(odd_dir).items():
        if user in ref.users:
            unseen = [
                movie for _, movie in ref.ranking(user) if movie not in ids[-201:-1]
            ]
            ranks.append(unseen.index(ids[-1]) + 1 if ids[-1] in unseen else 2501)
    actual = (
        retrieval.evaluate_mixture_retrieval(spark, odd_dir)
        .filter("subset = 'all' AND metric = 'mrr'")
        .first()
    )
    assert (actual["users"], actual["value"]) == (
        len(ranks),
        pytest.approx(np.mean(1 / np.array(ranks))),
    )


@pytest.mark.parametrize("method", ["top_k", "clustered"])
def test_top_k_evaluation_matches_count_based_ranking(spark, odd_dir, output, method):
    tables = (
        read_non_null_rows(spark, odd_dir, "ratings"),
        read_user_vectors(spark, odd_dir),
        read_movie_vectors(spark, odd_dir),
    )
    metrics_df, run = evaluate_vectors(*tables, output, method=method)
    assert_matches_sql(metrics_df, EVALUATE_RETRIEVAL, odd_dir)
    users = vectors(odd_dir, "user_vectors")
    movies = vectors(odd_dir, "movie_vectors")
    assert run.report["missing_targets"] == sum(
        user in users and ids[-1] not in movies
        for user, ids in histories(odd_dir).items()
    )


def test_rejects_unknown_scorer_method_and_gate(spark, odd_dir, output):
    tables = (
        read_non_null_rows(spark, odd_dir, "ratings"),
        read_user_vectors(spark, odd_dir),
        read_movie_vectors(spark, odd_dir),
    )
    with pytest.raises(ValueError, match="Unknown scorer"):
        evaluate_vectors(*tables, output, scorer="psychic")
    with pytest.raises(ValueError, match="Unknown top-k method"):
        evaluate_vectors(*tables, output, method="guessing")
    with pytest.raises(ValueError, match="Unknown gate"):
        retrieval.top_k_mixture(spark, odd_dir, "garden")


def test_registered_scorer_is_resolved_by_name(spark, monkeypatch):
    monkeypatch.setattr(scorers, "SCORERS", dict(scorers.SCORERS))
    scorers.register_scorer(
        "nearest", lambda items: lambda queries, k: -np.abs(queries - items.T)
    )
    items_df = create_local_df(
        spark,
        [(1, [1.0]), (2, [5.0]), (3, [9.0])],
        "item_id bigint, vector array<double>",
    )
    queries_df = create_local_df(
        spark, [(1, [4.0]), (2, None)], "query int, vector array<double>"
    )
    assert collect_sorted_rows(
        top_k(queries_df, VectorTable(items_df), 2, "nearest")
    ) == [(1, [2, 1], [-1.0, -3.0]), (2, [], [])]


@pytest.mark.parametrize(
    ("session", "data"), [("spark", "medium_dir"), ("large_spark", "odd_dir")]
)
def test_approximate_retrieval_recall_is_at_least_90_percent(request, session, data):
    data_dir = request.getfixturevalue(data)
    users = vectors(data_dir, "user_vectors")
    movies = vectors(data_dir, "movie_vectors")
    rows = collect_sorted_rows(
        retrieval.approximate_top_k(request.getfixturevalue(session), data_dir)
    )
    assert [row[:2] for row in rows] == [
        (user, rank) for user in users for rank in range(1, 11)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2])) and len(
        {row[::2] for row in rows}
    ) == len(rows)
    np.testing.assert_allclose(
        [row[3] for row in rows],
        [users[row[0]] @ movies[row[2]] for row in rows],
        atol=1e-12,
    )
    corpus = np.array(list(movies.values()))
    top_10_cutoffs = {
        user: np.sort(corpus @ vector)[-10] for user, vector in users.items()
    }
    assert (
        np.mean([score >= top_10_cutoffs[user] - 1e-9 for user, _, _, score in rows])
        >= 0.9
    )


def clustered_vectors(spark):
    rng = np.random.default_rng(2)
    points = (
        10 * np.eye(8)[rng.integers(8, size=900)] + rng.standard_normal((900, 8)) / 4
    )
    return points, create_local_df(
        spark, enumerate(points.tolist()), "item_id bigint, vector array<double>"
    )


def test_exact_search_prunes_tiles_and_matches_brute_force(large_spark, monkeypatch):
    probe_counts = []
    best_in_tiles = clustered_search.best_in_tiles

    def spy_best_in_tiles(queries_df, *args):
        probe_counts.append(queries_df.select("query", "_cluster").distinct().count())
        return best_in_tiles(queries_df, *args)

    monkeypatch.setattr(clustered_search, "best_in_tiles", spy_best_in_tiles)
    points, items_df = clustered_vectors(large_spark)
    actual = collect_sorted_rows(
        pruned_top_k(items_df.toDF("query", "vector"), VectorTable(items_df), 5),
        "query",
        "item_ids",
    )
    assert [ids for _, ids in actual] == np.argsort(-points @ points.T, axis=1)[
        :, :5
    ].tolist()
    assert sum(probe_counts) < 0.5 * 8 * len(points)


def test_broadcast_index_matches_tiled_index(spark):
    _, items_df = clustered_vectors(spark)
    index = ClusterIndex(VectorTable(items_df))
    queries_df = items_df.toDF("query", "vector")
    assert (len(index.centres), index.sizes.sum()) == (30, 900)
    broadcast_rows = collect_sorted_rows(
        index.search(queries_df, 5, probes=2), "query", "item_ids"
    )
    index.corpus.is_broadcast = False
    assert (
        collect_sorted_rows(index.search(queries_df, 5, probes=2), "query", "item_ids")
        == broadcast_rows
    )


@pytest.mark.parametrize("size", [0, 1, 3, 6])
def test_returns_all_items_when_corpus_is_smaller_than_k(spark, size):
    items_df = spark.range(size).select(
        col("id").alias("item_id"), array(col("id") + 1.0).alias("vector")
    )
    queries_df = create_local_df(
        spark, [(1, [-1.0])], "query int, vector array<double>"
    )
    assert collect_sorted_rows(
        clustered_top_k(queries_df, VectorTable(items_df), 10), "item_ids"
    ) == [(list(range(size)),)]


def test_sampled_losses_are_consistent_with_returned_negatives(spark, odd_dir):
    users = vectors(odd_dir, "user_vectors")
    movies = vectors(odd_dir, "movie_vectors")
    targets = sorted(
        (user, ids[-1])
        for user, ids in histories(odd_dir).items()
        if user in users and ids[-1] in movies
    )

    rows = collect_sorted_rows(quality.sampled_softmax_loss(spark, odd_dir))
    assert [row[:2] for row in rows] == targets and any(
        row[1] in row[3] for row in rows
    )
    for user, target, pos_logit, neg_ids, loss, mean_loss in rows:
        target_logit, *neg_logits = (
            unit(users[user]) @ unit(movies[movie]) / 0.05
            for movie in [target, *neg_ids]
        )
        sum_exp = (
            np.exp(target_logit) + np.exp(neg_logits)[np.array(neg_ids) != target].sum()
        )
        assert (len(neg_ids), pos_logit, loss) == pytest.approx(
            (128, target_logit, np.log(sum_exp) - target_logit)
        )
        assert mean_loss == pytest.approx(np.mean([row[4] for row in rows]))

    rows = collect_sorted_rows(quality.sampled_binary_loss(spark, odd_dir))
    assert [row[:2] for row in rows] == targets
    for user, target, pos_logit, neg_id, neg_logit, loss, weight, mean_loss in rows:
        assert (pos_logit, neg_logit) == pytest.approx(
            (users[user] @ movies[target], users[user] @ movies[neg_id])
        )
        assert loss == pytest.approx(
            (np.logaddexp(0, -pos_logit) + np.logaddexp(0, neg_logit)) / 2
        )
        assert weight == (neg_id != target)
        assert mean_loss == pytest.approx(np.mean([row[5] for row in rows if row[6]]))
