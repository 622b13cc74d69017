"""Small test cases with expected results computed by hand, independently of the code and its reference SQL."""

from __future__ import annotations

import pytest

from seqrec.jobs import serving
from seqrec.operators.batching import transpose_grid
from seqrec.operators.embeddings import embedding_lookup, segment_add
from seqrec.operators.filters import kcore_fixpoint
from seqrec.operators.latency import latency_summary
from seqrec.operators.negatives import batch_pools
from seqrec.operators.profiling import rating_histogram
from seqrec.operators.ranking_metrics import popularity_ranks
from seqrec.operators.recommendations import encoder_inputs
from seqrec.runtime import create_local_df
from seqrec.sources.serving_lines import parse_results
from seqrec.sources.tables import SCHEMAS
from tests.comparison import collect_sorted_rows

LINE_SCHEMA = "path string, line_no bigint, line string"
VECTOR_SCHEMA = "item_id bigint, vector array<float>"


def make_lines_df(spark, *lines: str):
    return create_local_df(
        spark,
        [("file", line_no, line) for line_no, line in enumerate(lines, 1)],
        LINE_SCHEMA,
    )


def test_latency_percentiles_interpolate_between_observations(either_spark):
    rows = [
        ("a", 10.0, 0),
        ("a", 10.0, 500),
        ("a", 20.0, 1000),
        ("a", 60.0, 2000),
        ("b", 7.0, 5),
    ]
    summary_df = latency_summary(
        create_local_df(either_spark, rows, "key string, value double, time_ms bigint"),
        ["key"],
    )
    first, second = collect_sorted_rows(
        summary_df, "key", "n", "mean", "p50", "p80", "p99", "per_second"
    )
    assert first == pytest.approx(("a", 4, 25, 15, 36, 58.8, 2)) and second == (
        "b",
        1,
        7,
        7,
        7,
        7,
        None,
    )


def test_popularity_ranks_exclude_targets_and_seen_movies(either_spark):
    # Excluding targets, movie 10 has three interactions, 20 has two, and 30 and 40 tie at zero.
    histories = {1: [10, 20, 40], 2: [10, 20], 3: [10, 10], 4: [20, 99], 5: [40]}
    rows = [
        (user, movie, 3.0, time)
        for user, movies in histories.items()
        for time, movie in enumerate(movies)
    ]
    catalog_df = create_local_df(
        either_spark, [(10,), (20,), (30,), (40,)], "movie_id bigint"
    )
    ranks_df = popularity_ranks(
        create_local_df(either_spark, rows, SCHEMAS["ratings"]), catalog_df
    )
    assert collect_sorted_rows(ranks_df) == [
        (1, 2),
        (2, 1),
        (3, 2501),
        (4, 2501),
        (5, 4),
    ]


def test_kcore_iteratively_prunes_low_degree_users_and_items(either_spark):
    # Item w is pruned first, then user d, item z and user c. User e remains because both reviews of item x count.
    pairs = ["ax", "ay", "bx", "by", "cy", "cz", "dz", "dw", "ex", "ex"]
    kcore_df = kcore_fixpoint(
        create_local_df(either_spark, pairs, "user_id string, item_id string"), least=2
    )
    expected = [
        ("a", "x", 1, 2, 4),
        ("a", "y", 1, 2, 2),
        ("b", "x", 1, 2, 4),
        ("b", "y", 1, 2, 2),
        ("e", "x", 2, 2, 4),
    ]
    assert collect_sorted_rows(kcore_df) == expected


def test_histogram_bins_span_per_user_rating_range(spark):
    rows = [(1, 1.0), (1, 2.0), (1, 2.5), (1, 4.0), (1, 4.0), (1, None), (2, 3.0)]
    bins = collect_sorted_rows(
        rating_histogram(
            create_local_df(spark, rows, "user_id bigint, rating double"), bins=3
        )
    )
    assert bins[:3] == [(1, 0, 1.0, 1), (1, 1, 2.0, 2), (1, 2, 3.0, 2)]
    assert [(round(edge, 3), n) for _, _, edge, n in bins[3:]] == [
        (2.5, 0),
        (2.833, 1),
        (3.167, 0),
    ]


def test_transposes_grid_of_lists(either_spark):
    rows = [(9, [[4], [5, 6], []]), (2, [[1, 2], [], [3]])]
    grid_df = create_local_df(either_spark, rows, "id bigint, lists array<array<int>>")
    assert collect_sorted_rows(transpose_grid(grid_df, "id", "lists", 3)) == [
        (0, 2, [1, 2], 2, 0, 0),
        (0, 9, [4], 1, 3, 2),
        (1, 2, [], 0, 2, 3),
        (1, 9, [5, 6], 2, 4, 3),
        (2, 2, [3], 1, 2, 5),
        (2, 9, [], 0, 6, 6),
    ]


def test_user_vector_is_added_to_each_entry(spark):
    entries_df = create_local_df(
        spark, [(1, 0), (1, 5), (1, 6), (2, 5)], "user_id bigint, item_id bigint"
    )
    embedded_df = embedding_lookup(
        entries_df,
        create_local_df(spark, [(0, [9.0]), (5, [1.5])], VECTOR_SCHEMA),
        "item_id",
        "vector",
        1,
    )
    users_df = create_local_df(
        spark, [(1, [10.0])], "user_id bigint, vector array<float>"
    )
    result_df = segment_add(embedded_df, users_df, "user_id", missing_as_zero=True)
    expected = [(1, 0, [10]), (1, 5, [11.5]), (1, 6, [10]), (2, 5, [1.5])]
    assert collect_sorted_rows(result_df, "user_id", "item_id", "vector") == expected


def test_batch_pools_deduplicate_items_and_normalize_vectors(spark):
    windows_df = create_local_df(
        spark,
        [(3, [5]), (1, [5, 0, 5]), (2, [6, 5])],
        "user_id bigint, item_ids array<bigint>",
    )
    pools_df = batch_pools(
        windows_df,
        create_local_df(spark, [(5, [3.0, 4.0])], VECTOR_SCHEMA),
        width=2,
        batch_size=2,
    )
    assert collect_sorted_rows(pools_df) == [
        (0, 5, [0.6, 0.8]),
        (0, 6, [0, 0]),
        (1, 5, [0.6, 0.8]),
    ]


def test_truncated_requests_preserve_timestamps(spark):
    lines_df = make_lines_df(
        spark,
        '{"user_id": 5}',
        '{"user_id": 5, "sequence": [1, 2, 3]}',
        '{"user_id": 6}',
    )
    records_df = create_local_df(
        spark, [(1, 5, "8", "1", "70", 1.0)], SCHEMAS["sequence_records"]
    )
    assert collect_sorted_rows(
        encoder_inputs(
            serving.resolve_requests(lines_df, records_df), ["line_no"], length=2
        )
    ) == [
        (1, 5, "ok", "stored", 1, [8] + [0] * 12, [70] + [0] * 12),
        (2, 5, "ok", "request", 2, [2, 3] + [0] * 11, [1, 2] + [0] * 11),
        (3, 6, "unknown_user", None, None, None, None),
    ]


def test_malformed_lines_cannot_escape_parser_json_wrapper(spark):
    # Synthetic lines, deliberately malformed for this test.
    suffixes = [
        ",null]} junk",
        ',null],"x":[0',
        "]}} junk",
        '],"x":[',
        '],"":[{}',
        ']},"fields":{"":[{}',
        "",
    ]
    parsed_df = parse_results(
        make_lines_df(spark, *['{"user_id":1}' + suffix for suffix in suffixes])
    )
    assert collect_sorted_rows(parsed_df.filter("well_formed"), "line") == [
        ('{"user_id":1}',)
    ]


def test_recommendations_are_upserted_to_store_selected_by_uri_scheme(
    spark, output, monkeypatch
):
    class InMemoryStore:
        def upsert(self, df):
            self.rows = df

        def read(self):
            return self.rows

    monkeypatch.setitem(
        serving.RESULT_STORES, "memory", lambda session, uri: InMemoryStore()
    )
    lines_df = make_lines_df(
        spark, '{"user_id": 1, "item_ids": [1]}', '{"user_id": 1, "item_ids": [2]}'
    )
    assert collect_sorted_rows(
        serving.sink_recommendations_upsert(lines_df, output, "memory:lists")
    ) == [(1, [2], "file", 2)]
    with pytest.raises(ValueError, match="Unknown store scheme"):
        serving.sink_recommendations_upsert(lines_df, output, "pigeon:loft")
