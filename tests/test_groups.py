"""Tests that skew-aware ordering, windows and joins match native Spark while splitting heavy keys across tasks."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    row_number,
    sort_array,
    spark_partition_id,
)

from seqrec.jobs.preparation import prepare_ratings
from seqrec.operators import groups
from seqrec.operators.embeddings import compose_position_time_vectors
from seqrec.operators.groups import SkewAwareGroups, top_n_per_group, lookup_join
from seqrec.operators.ordering import number_rows, repeat_rows, running_totals
from seqrec.operators.samples import rating_ranking_samples
from seqrec.operators.sequences import (
    RATINGS,
    SequenceLayout,
    join_segments,
    recent_entries,
    recent_sequences,
    sequence_segments,
)
from seqrec.plans.features import add_user_context_vectors
from seqrec.plans.features_sql import ADD_USER_CONTEXT_VECTORS
from seqrec.runtime import HEAVY_KEY_ROWS, materialize, get_shared_dir
from seqrec.sources.tables import (
    read_non_null_rows,
    read_movie_vectors,
    read_table,
    read_tensor,
)
from tests.comparison import (
    assert_matches_sql,
    assert_same_frames,
    get_physical_plan,
    collect_sorted_rows,
)

NUM_ROWS = 3000


def skewed(spark):
    """Build a skewed DataFrame: half the rows have key 1 (mostly duplicates), a sixth null, and the rest rare keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 3 = 0 THEN NULL ELSE id % 401 + 2 END AS key"
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        key_expr, "IF(id % 2 = 0 AND id % 5 > 0, 50, id * 37 % 101) AS value"
    )


def max_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("p"))
        .groupBy("p")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_group_operations_match_native_windows(either_spark):
    df = skewed(either_spark)
    window = Window.partitionBy("key").orderBy("value")
    grouped = (
        SkewAwareGroups.of(df, "key")
        .numbered(["value"], "place")
        .running(["place"], so_far="value")
    )
    expected = df.select(
        "*",
        (row_number().over(window) - 1).alias("place"),
        F.sum("value")
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("so_far"),
        count("*").over(Window.partitionBy("key")).alias("size"),
    )
    assert_same_frames(grouped.with_totals(size=count("*")).rows(), expected)


def test_heavy_keys_are_detected_and_balanced_despite_duplicate_rows(large_spark):
    grouped = SkewAwareGroups.of(skewed(large_spark), "key")
    assert collect_sorted_rows(grouped.heavy.select("key").distinct()) == [
        (None,),
        (1,),
    ]
    assert max_partition_fraction(grouped.numbered(["value"], "place").heavy) < 0.4
    assert (
        max_partition_fraction(grouped.running(["value"], so_far="value").heavy) < 0.4
    )


def test_all_heavy_keys_are_split_when_max_listed_keys_is_exceeded(
    large_spark, monkeypatch
):
    monkeypatch.setattr(groups, "MAX_LISTED_KEYS", 5)
    df = large_spark.range(NUM_ROWS).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 20 ELSE -id END AS key", "id"
    )
    grouped = SkewAwareGroups.of(df, "key").numbered(["id"], "place")
    assert collect_sorted_rows(grouped.heavy.select("key").distinct()) == [
        (key,) for key in range(20)
    ]
    expected = df.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy("id")) - 1
    )
    assert_same_frames(grouped.rows(), expected)
    lookup_df = large_spark.range(-50, 10).selectExpr("id AS key", "-id AS extra")
    assert_same_frames(
        joined := lookup_join(df, lookup_df, "key"), df.join(lookup_df, "key", "left")
    )
    assert "NestedLoop" not in get_physical_plan(joined) + get_physical_plan(
        grouped.rows()
    )


def count_rating_scans(spark, data_dir: str, job) -> float:
    """Return how many times a job scans the ratings table, measured as rows read divided by total rows."""
    ratings = read_non_null_rows(spark, data_dir, "ratings")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    job(ratings.mapInArrow(count_rows, ratings.schema)).write.format("noop").mode(
        "append"
    ).save()
    return rows_read.value / ratings.count()


def test_jobs_avoid_redundant_scans_of_skewed_input(large_spark, odd_dir, output):
    dim_tables = [
        read_table(large_spark, odd_dir, name) for name in ("user_profiles", "movies")
    ]
    assert (
        count_rating_scans(
            large_spark,
            odd_dir,
            lambda df: prepare_ratings(df, *dim_tables, output).rows,
        )
        == 1
    )
    tensors = [read_tensor(large_spark, odd_dir, name) for name in ("position", "time")]
    embeddings = [read_movie_vectors(large_spark, odd_dir), *tensors]

    def build_input_vectors(df):
        return compose_position_time_vectors(
            recent_entries(df, RATINGS, 200), *embeddings, width=32, probe=df
        )

    # Two lightweight scans detect heavy user and movie keys, then light and heavy users take one scan each.
    assert count_rating_scans(large_spark, odd_dir, build_input_vectors) == 4


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_native_join(large_spark, how):
    df = skewed(large_spark)
    lookup_df = large_spark.range(1, 200).selectExpr("int(id) AS key", "-id AS extra")
    assert_same_frames(
        lookup_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


def test_salted_lookup_join_balances_partitions(large_spark):
    df = skewed(large_spark)
    lookup_df = large_spark.range(1, 200).selectExpr("id AS key", "-id AS extra")
    assert (
        max_partition_fraction(lookup_join(df, lookup_df, "key"))
        < 0.45
        < max_partition_fraction(df.join(lookup_df, "key", "left"))
    )


@pytest.mark.parametrize("listed_keys", [1, groups.MAX_LISTED_KEYS])
def test_group_join_matches_native_join(large_spark, monkeypatch, listed_keys):
    monkeypatch.setattr(groups, "MAX_LISTED_KEYS", listed_keys)
    df = skewed(large_spark)
    lookup_df = large_spark.range(1, 200).selectExpr(
        "int(id % 150) AS key", "-id AS extra"
    )
    assert_same_frames(
        SkewAwareGroups.of(df, "key").joined(lookup_df).rows(),
        df.join(lookup_df, "key", "left"),
    )


@pytest.mark.parametrize("heavy_rows", [25, HEAVY_KEY_ROWS.default])
def test_entry_shuffles_and_sorts_exclude_vector_columns(
    spark, odd_dir, capsys, heavy_rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HEAVY_KEY_ROWS.key, str(heavy_rows))
    vectors = add_user_context_vectors(session, odd_dir)
    vectors.explain("formatted")
    shuffle_and_sort_inputs = re.findall(
        r"\) (?:Exchange|Sort)\nInput.*", capsys.readouterr().out
    )
    entry_inputs = [
        columns
        for columns in shuffle_and_sort_inputs
        if "user_id" in columns and "movie_id" in columns
    ]
    assert entry_inputs and not any(
        "vector" in columns or "_offset" in columns for columns in entry_inputs
    )
    assert_matches_sql(vectors, ADD_USER_CONTEXT_VECTORS, odd_dir)


@pytest.mark.parametrize("n", [3, 1200])
def test_top_n_per_group_matches_native_window(large_spark, n):
    df = skewed(large_spark)
    order_by = [desc("value")]
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_same_frames(
        top_n_per_group(df, ["key"], order_by, n), ranked.filter(col("rank") <= n)
    )


def test_recent_sequences_are_truncated_before_single_shuffle(spark, small_dir):
    plan = get_physical_plan(
        recent_sequences(read_non_null_rows(spark, small_dir, "ratings"), RATINGS, 200)
    )
    assert plan.count("Exchange") == 1
    assert "200, Partial" in plan and "PushedFilters: [IsNotNull(user_id)" in plan


def test_global_row_numbers_and_running_totals_span_partitions(large_spark):
    numbered, row_count = number_rows(
        large_spark.range(NUM_ROWS), [desc("id")], "place"
    )
    assert row_count == NUM_ROWS and collect_sorted_rows(numbered) == [
        (i, NUM_ROWS - 1 - i) for i in range(NUM_ROWS)
    ]
    totals = running_totals(large_spark.range(NUM_ROWS), ["id"], {"total": "id"})
    assert collect_sorted_rows(totals) == [
        (i, i * (i + 1) // 2) for i in range(NUM_ROWS)
    ]
    assert "SinglePartition" not in get_physical_plan(numbered) + get_physical_plan(
        totals
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(large_spark):
    numbered = (
        SkewAwareGroups.of(skewed(large_spark), "key")
        .numbered(["value"], "place")
        .rows()
    )
    expected = numbered.collect()
    spark_env = large_spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter(numbered.collect()) == Counter(expected)


def test_repeat_rows_handles_large_repeat_counts(spark):
    copies = repeat_rows(
        spark.range(3).withColumn("times", col("id") * 25_000), "times", "copy"
    )
    summary = copies.groupBy("id").agg(
        count("*"), count_distinct("copy"), F.max("copy")
    )
    assert sorted(summary.collect()) == [
        (1, 25_000, 25_000, 24_999),
        (2, 50_000, 50_000, 49_999),
    ]


def test_segments_respect_max_length_and_reassemble_into_full_sequences(large_spark):
    events = skewed(large_spark).toDF("user_id", "value")
    segments = materialize(
        sequence_segments(
            events, SequenceLayout(["value"], {"values": "value"}), segment_length=100
        )
    )
    assert segments.agg(F.max(F.size("values"))).first()[0] == 100
    expected = events.groupBy("user_id").agg(
        sort_array(collect_list("value")).alias("values")
    )
    assert_same_frames(join_segments(segments, ["values"]), expected)


@pytest.mark.parametrize(("candidates", "room"), [(10, 16_373), (5, 16_378)])
def test_history_truncation_keeps_oldest_entries(spark, candidates, room):
    ratings = spark.range(60_000).selectExpr(
        "7L AS user_id", "id AS movie_id", "4D AS rating", "id AS unix_timestamp"
    )
    sample = rating_ranking_samples(ratings, candidates).first()
    assert (
        sample["history_ids"] == list(range(room)) and sample["query_time"] == room - 1
    )
    assert sample["candidate_ids"] == list(range(60_000 - candidates, 60_000))


def test_materialize_writes_to_session_shared_dir(spark):
    materialized = materialize(spark.range(3))
    assert materialized.count() == 3
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized.inputFiles()
    )
