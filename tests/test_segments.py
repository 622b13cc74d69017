"""Segments have bounded length and reproduce the full sequence rows when concatenated in order."""

from __future__ import annotations

from collections import defaultdict

import pytest

from seqrec.plans import layouts, layouts_sql, preparation, preparation_sql
from tests.comparison import run_sql

# Shorter than the targets and the spliced prefix, so both span segment boundaries.
SEGMENT_LENGTH = 4


def assert_merged_segments_match_sql(segments_df, sql: str, data_dir: str) -> None:
    merged = {}
    for row in (
        segments_df.orderBy("first_position")
        .drop("first_position")
        .toArrow()
        .to_pylist()
    ):
        acc = merged.get(row["user_id"], {})
        merged[row["user_id"]] = {
            k: acc.get(k, []) + v if isinstance(v, list) else v for k, v in row.items()
        }
    assert merged == {row["user_id"]: row for row in run_sql(sql, data_dir).to_pylist()}


@pytest.mark.parametrize(
    ("query", "sql", "widest"),
    [
        (
            layouts.merged_model_segments,
            layouts_sql.MERGED_MODEL_SEQUENCES,
            SEGMENT_LENGTH + 1,
        ),
        (
            layouts.interleaved_watch_segments,
            layouts_sql.INTERLEAVED_WATCH_SEQUENCES,
            2 * SEGMENT_LENGTH,
        ),
        (
            layouts.recent_window_segments,
            layouts_sql.RECENT_WINDOW_SPLIT,
            SEGMENT_LENGTH + 1,
        ),
        (
            layouts.jagged_splice_segments,
            layouts_sql.JAGGED_SPLICES,
            SEGMENT_LENGTH + layouts.SPLICED_PREFIX,
        ),
        (
            layouts.jagged_dense_segments,
            layouts_sql.JAGGED_DENSE_FORMS,
            layouts.DENSE_WIDTH,
        ),
    ],
    ids=["merged", "interleaved", "recent", "splices", "dense"],
)
def test_layout_segments_concatenate_to_full_sequences(
    large_spark, odd_dir, query, sql, widest
):
    segments_df = query(large_spark, odd_dir, SEGMENT_LENGTH)
    assert_merged_segments_match_sql(segments_df, sql, odd_dir)
    assert (
        max(
            len(values)
            for row in segments_df.collect()
            for values in row
            if isinstance(values, list)
        )
        <= widest
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (preparation.prepare_review_segments, preparation_sql.PREPARE_REVIEW_SEQUENCES),
        (preparation.prepare_watch_segments, preparation_sql.PREPARE_WATCH_SEQUENCES),
    ],
    ids=["reviews", "watches"],
)
def test_prepared_segments_concatenate_to_full_sequences(spark, odd_dir, query, sql):
    assert_merged_segments_match_sql(query(spark, odd_dir), sql, odd_dir)


def test_batch_segment_offsets_match_flattened_values(large_spark, odd_dir):
    flat_values = defaultdict(list)
    for row in (
        layouts.keyed_feature_segments(large_spark, odd_dir, SEGMENT_LENGTH)
        .orderBy("offset")
        .collect()
    ):
        assert (
            row.offset == len(flat_values[row.batch_no, row.feature])
            and len(row.values) <= SEGMENT_LENGTH
        )
        flat_values[row.batch_no, row.feature] += row.values
    batches = run_sql(layouts_sql.KEYED_FEATURE_BATCHES, odd_dir).to_pylist()
    assert flat_values == {
        (batch["batch_no"], batch["feature"]): batch["flat_values"] for batch in batches
    }
