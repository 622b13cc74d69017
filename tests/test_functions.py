"""Tests for scalar feature functions and helpers that run inside Spark tasks."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from seqrec.functions import actions, items, times
from seqrec.functions.decoding import is_whole, parse_list_lenient, format_list
from seqrec.functions.randomness import permute
from seqrec.operators.embeddings import segment_add
from seqrec.operators.recency import gap_buckets
from seqrec.operators.samples import last_as_target
from seqrec.plans.features import TOKEN_BUCKETS, movie_token_buckets
from seqrec.runtime import create_local_df
from seqrec.sources.tables import read_table
from tests.comparison import (
    assert_within_binomial_tolerance,
    collect_sorted_rows,
    evaluate_expressions,
)


def test_watch_time_sets_action_bit_for_each_threshold_reached(spark):
    events = zip([1, 3, 26, 30, 6, 4, 0, 1], [40, 20, 110, 31, 26, 55, 60, None])
    action_mask = actions.watchtime_to_actions(
        "action", "seconds", {30: 32, 60: 64, 100: 128}
    )
    actual = evaluate_expressions(
        create_local_df(spark, events, "action bigint, seconds int"), action_mask
    )
    assert [mask for (mask,) in actual] == [33, 3, 250, 62, 6, 36, 96, 1]


def test_titles_are_sliced_by_code_point(spark):
    titles = [
        "Name (1999)",
        "",
        "x",
        "1999",
        "(1999)",
        "\U0001f600\U0001f600 (２０００)",
        " no year ",
    ]
    df = create_local_df(spark, [(title,) for title in [*titles, None]], "title string")
    expected = [(title[:-7], title[-5:-1]) for title in titles]
    assert evaluate_expressions(
        df, items.clean_title("title"), items.title_year("title")
    ) == [*expected, (None, None)]


def test_position_index_counts_back_from_targets(spark):
    positions = spark.range(8).coalesce(1)
    non_interleaved = times.position_index("id", 8, targets=2, context=2)
    interleaved = times.position_index("id", 8, targets=2, interleaved=True, largest=3)
    assert list(
        zip(*evaluate_expressions(positions, non_interleaved, interleaved))
    ) == [(0, 1, 6, 5, 4, 3, 2, 2), (3, 3, 2, 1, 0, 0, 0, 0)]


def test_time_buckets_are_clamped_and_accept_custom_scale(spark):
    df = create_local_df(
        spark, [(age,) for age in (-500, 0, 59, 60, 240, 10**12)], "age bigint"
    )
    buckets = [
        times.time_bucket(0, "age", scale, largest=20)
        for scale in ("sqrt", "log", lambda minutes: minutes)
    ]
    assert evaluate_expressions(df, *buckets) == [
        (0, 0, 0),
        (0, 0, 0),
        (0, 0, 0),
        (1, 0, 1),
        (2, 1, 4),
        (20, 20, 20),
    ]
    with pytest.raises(ValueError, match="Unknown time scale"):
        times.time_bucket(0, "age", "cubic")


def test_gap_buckets_accept_custom_bucket_function(spark):
    sequences = create_local_df(
        spark, [(1, [0, 10, 40]), (2, [5])], "user_id bigint, timestamps array<bigint>"
    )
    assert collect_sorted_rows(gap_buckets(sequences, lambda gaps: gaps // 10)) == [
        (1, 0, [1, 0]),
        (1, 1, [4, 3]),
    ]


def test_list_serialization_round_trip(spark):
    df = create_local_df(
        spark, [([],), ([0.5],), ([1e7, -2.25, 1e-9],)], "values array<double>"
    )
    decoded = [
        parse_list_lenient(format_list("values", brackets), "double")
        for brackets in (False, True)
    ]
    assert all(
        row[0] == row[1] == row[2]
        for row in evaluate_expressions(df, "values", *decoded)
    )
    overflow_list = parse_list_lenient(lit(f"[1, {2**63}]"), "bigint")
    assert evaluate_expressions(
        spark.range(1), overflow_list, is_whole(overflow_list)
    ) == [([1, None], False)]


def test_movie_tokens_match_source_text_and_are_bucketed_consistently(spark, odd_dir):
    movies = {
        movie_id: (title, genres)
        for movie_id, title, genres in read_table(spark, odd_dir, "movies").collect()
    }
    rows = movie_token_buckets(spark, odd_dir).collect()
    bucket_maps = defaultdict(dict)
    assert len(rows) == 3 * len(movies)
    for movie_id, feature, tokens, length, buckets in rows:
        title, genres = movies[movie_id]
        if feature == "genres":
            expected = [] if genres is None else genres.split("|")
        else:
            expected = (
                []
                if title is None
                else title[:-7].split(" ") if feature == "title" else [title[-5:-1]]
            )
        assert (tokens, length, buckets[length:]) == (
            expected[:16],
            len(tokens),
            [0] * (16 - length),
        )
        assert all(
            bucket_maps[feature].setdefault(token, bucket) == bucket
            for token, bucket in zip(tokens, buckets)
        )
    for feature, num_buckets in TOKEN_BUCKETS.items():
        used = set(bucket_maps[feature].values())
        assert (
            used <= set(range(num_buckets))
            and len(used) >= min(len(bucket_maps[feature]), num_buckets) / 2
        )


def test_last_as_target_moves_latest_history_entry_to_target(spark):
    df = create_local_df(
        spark,
        [(1, [4, 5, 0], 2), (2, [0, 0, 0], 0)],
        "user_id int, history_ids array<int>, history_length int",
    )
    assert collect_sorted_rows(last_as_target(df)) == [(1, [4, 0, 0], 1, 5)]


def test_segment_add_applies_group_offset_to_each_row(spark):
    df = create_local_df(
        spark,
        [(1, [1.0, 2.0]), (1, [0.0, 0.0]), (2, [1.0, 1.0])],
        "group int, vector array<double>",
    )
    offsets = create_local_df(
        spark, [(1, [0.5, -1.0])], "group int, vector array<double>"
    )
    assert collect_sorted_rows(segment_add(df, offsets, "group")) == [
        (1, [0.5, -1.0]),
        (1, [1.5, 1.0]),
        (2, None),
    ]


@settings(max_examples=40, deadline=None, database=None)
@given(st.integers(1, 40_000), st.integers(-(2**63), 2**63 - 1))
def test_permute_is_bijective_and_consistent_on_index_subsets(size, key):
    permutation = permute(np.arange(size), size, key)
    assert np.array_equal(np.sort(permutation), np.arange(size))
    assert np.array_equal(permute(np.arange(0, size, 7), size, key), permutation[::7])


def test_permute_distributes_adjacent_indices_uniformly():
    size = 100_003
    permutation = permute(np.arange(size), size, 5)
    for first, second in [
        (np.arange(size), permutation),
        (permutation[:-1], permutation[1:]),
        (permutation, permute(np.arange(size), size, 6)),
    ]:
        for count in np.bincount(first * 10 // size * 10 + second * 10 // size):
            assert_within_binomial_tolerance(count, size, 0.01)
