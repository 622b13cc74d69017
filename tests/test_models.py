"""Tests that models beat their baselines on held-out data, avoid target leakage and resume after interruption."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, lit, size, when

from seqrec.models import logistic
from seqrec.models.inference_ranker import score_inference_periods
from seqrec.models.logistic import LogisticModel
from seqrec.models.multitask_ranker import train_multitask_ranker
from seqrec.models.next_item import (
    NextItemSettings,
    train_next_item_model,
    training_entries,
    transition_counts,
)
from seqrec.plans import training
from seqrec.plans.common_sql import RATING_SEQUENCES
from seqrec.plans.features_sql import WATCH_TASK_LABELS
from seqrec.runtime import create_local_df
from seqrec.sources.tables import SCHEMAS, read_non_null_rows, read_table
from tests.comparison import (
    assert_matches_sql,
    assert_same_frames,
    collect_sorted_rows,
    run_sql,
)

CYCLE_LENGTH = 60


def relative_log_loss(predictions) -> float:
    labels, probabilities = np.array(
        predictions.select("label", "prediction").collect()
    ).T
    assert (probabilities > 0).all() and (probabilities < 1).all()
    losses = [
        -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))
        for p in (probabilities, labels.mean())
    ]
    return losses[0] / losses[1]


def make_cyclic_ratings(spark, num_users: int = 240, length: int = 8):
    """Return ratings and a catalog where all users follow one movie cycle, so each movie determines the next."""
    movie_id_expr = (
        f"(id div {length} * 7 + id % {length}) % {CYCLE_LENGTH} + 1 AS movie_id"
    )
    ratings = spark.range(num_users * length).selectExpr(
        f"id div {length} AS user_id",
        movie_id_expr,
        "4D AS rating",
        f"id % {length} AS unix_timestamp",
    )
    return ratings, spark.range(1, CYCLE_LENGTH + 1).toDF("movie_id")


def test_logistic_regression_recovers_known_weights_from_poor_initialization(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    true_weights = np.array([[-3.0, 2.0, 0.0], [1.0, -1.0, 0.5]])
    features = np.column_stack([np.ones(8000), rng.normal(size=(8000, 2))])
    labels = rng.random((8000, 2)) < 1 / (1 + np.exp(-features @ true_weights.T))
    examples = create_local_df(
        spark,
        zip(features, labels.astype(np.int32)),
        "features array<double>, labels array<int>",
    )
    untrained = LogisticModel.untrained([0.0, -4.0], features=3, ridge=1.0)
    np.testing.assert_allclose(untrained.fit(examples).weights, true_weights, atol=0.2)
    monkeypatch.setattr(logistic, "_HOPELESS_PASSES", 2)
    with pytest.raises(ArithmeticError, match="did not settle"):
        untrained.fit(examples)


def test_next_item_hit_rate_is_at_least_twice_popularity_baseline(spark, large_dir):
    sequences = run_sql(
        f"WITH {RATING_SEQUENCES} SELECT user_id, ids FROM sequences WHERE n > 1 ORDER BY 1",
        large_dir,
    ).to_pylist()
    catalog = set(run_sql("SELECT movie_id FROM movies", large_dir)[0].to_pylist())
    popular_movies = [
        movie
        for movie, _ in Counter(
            movie for row in sequences for movie in row["ids"][:-1] if movie in catalog
        ).most_common(210)
    ]
    rows = collect_sorted_rows(training.train_next_item_model(spark, large_dir))
    baseline_hits = 0
    for (user_id, target, items, hit), expected in zip(rows, sequences, strict=True):
        seen = set(expected["ids"][-201:-1])
        assert (user_id, target, hit) == (
            expected["user_id"],
            expected["ids"][-1],
            target in items,
        )
        assert len(items) == len(set(items) & catalog - seen) == 10
        baseline_hits += (
            target in [movie for movie in popular_movies if movie not in seen][:10]
        )
    assert sum(row[3] for row in rows) >= 2 * baseline_hits


def test_next_item_model_has_no_target_leakage(spark, tmp_path):
    ratings, movies = make_cyclic_ratings(spark)
    ratings = ratings.union(
        create_local_df(spark, [(-1, 999, 1.0, 0), (-1, 5, 1.0, 7)], SCHEMAS["ratings"])
    )
    altered = ratings.withColumn(
        "movie_id", when(col("unix_timestamp") == 7, 1).otherwise(col("movie_id"))
    )
    (recs, run), (altered_recs, _) = (
        train_next_item_model(input_df, movies, str(tmp_path / name), k=2)
        for name, input_df in [("true", ratings), ("altered", altered)]
    )
    assert run.report["hr@2"] > 0.99 and recs.filter(size("item_ids") != 2).isEmpty()
    assert_same_frames(
        *(
            df.filter("user_id >= 0").select("user_id", "item_ids")
            for df in (recs, altered_recs)
        )
    )


def test_transitions_are_counted_across_segment_boundaries(large_spark, odd_dir):
    expected = Counter()
    for ids in run_sql(
        f"WITH {RATING_SEQUENCES} SELECT ids[:n - 1] FROM sequences", odd_dir
    )[0].to_pylist():
        for step in (1, 2, 3):
            for pair in zip(ids, ids[step:]):
                expected[pair] += 4 - step
    counts = transition_counts(
        training_entries(read_non_null_rows(large_spark, odd_dir, "ratings")),
        3,
        segment_length=7,
    )
    assert {
        (from_id, to_id): weight for from_id, to_id, weight in counts.collect()
    } == expected


def test_learns_transitions_outside_recent_history_window(spark, output):
    movies = [1, 2, *[3, 4, 5] * 100]
    rows = [(1, movie, 4.0, time) for time, movie in enumerate(movies)] + [
        (2, 1, 4.0, 0),
        (2, 2, 4.0, 1),
    ]
    ratings = create_local_df(spark, rows, SCHEMAS["ratings"])
    catalog = spark.range(-3, 9).toDF("movie_id")
    recs, _ = train_next_item_model(ratings, catalog, output, k=1)
    assert collect_sorted_rows(recs.filter("user_id = 2"), "item_ids") == [([2],)]


def test_next_item_model_is_unchanged_with_broadcast_disabled(
    spark, large_spark, odd_dir, tmp_path
):
    def train_and_recommend(session, name):
        tables = read_non_null_rows(session, odd_dir, "ratings"), read_table(
            session, odd_dir, "movies"
        )
        return train_next_item_model(
            *tables, str(tmp_path / name), NextItemSettings(width=4)
        ).rows

    assert_same_frames(
        train_and_recommend(spark, "broadcast"),
        train_and_recommend(large_spark, "joined"),
    )


def test_ranker_beats_base_rate_for_held_out_users(spark, large_dir):
    predictions = training.train_multitask_ranker(spark, large_dir)
    expected_sql = f"""
        SELECT line_no, task, user_id, label::INT AS label FROM ({WATCH_TASK_LABELS}) WHERE task_type = 'binary'
        QUALIFY dense_rank() OVER (ORDER BY user_id) > round_even(0.75 * count(DISTINCT user_id) OVER (), 0)"""
    assert_matches_sql(predictions.drop("prediction"), expected_sql, large_dir)
    assert all(
        relative_log_loss(predictions.filter(col("task") == task)) < 0.97
        for task in ("is_click", "long_view")
    )


def test_ranker_has_no_label_leakage_from_test_candidates(spark, odd_dir, tmp_path):
    events = read_table(spark, odd_dir, "watch_log")
    profiles = read_table(spark, odd_dir, "user_profiles")
    predictions, run = train_multitask_ranker(events, profiles, str(tmp_path / "true"))
    is_test_row = col("line_no").isin(
        [line_no for (line_no,) in predictions.select("line_no").distinct().collect()]
    )
    altered = events.withColumns(
        {
            name: when(is_test_row, 1).otherwise(col(name))
            for name in ("is_click", "is_hate", "play_time_ms")
        }
    )
    assert_same_frames(
        train_multitask_ranker(altered, profiles, str(tmp_path / "altered")).rows.drop(
            "label"
        ),
        predictions.drop("label"),
    )
    assert len(run.report["tasks"]) == 8 and all(
        task["ne"] > 0 and 0 <= task["gauc"] <= 1 for task in run.report["tasks"]
    )


def corrupt_ratings_from_block(blocks, first_block: int):
    def corrupt_column(name: str):
        return when(
            col("block") >= first_block, array_repeat(lit(1.0), size(name))
        ).otherwise(col(name))

    return blocks.withColumns(
        {
            name: corrupt_column(name)
            for name in ("candidate_ratings", "history_ratings")
        }
    )
