"""Queries that pad, merge, interleave, split and batch sequences into model inputs.

Queries with one row per user have a ``*_segments`` variant that bounds row size to support arbitrarily long sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_remove, col, size

from seqrec.functions import arrays
from seqrec.operators import batching, layouts, samples
from seqrec.operators.filters import filter_min_length
from seqrec.operators.samples import (
    HISTORY_LENGTH,
    INFERENCE_CANDIDATES,
    TRAIN_CANDIDATES,
    WATCHES,
)
from seqrec.operators.segments import count_in_last_n, first_segment_values
from seqrec.operators.sequences import (
    RATINGS,
    SEGMENT_LENGTH,
    WATCH_ORDER,
    SequenceLayout,
    group_sequences,
    recent_sequences,
    sequence_segments,
)
from seqrec.runtime import materialize, repartition_if_small
from seqrec.sources.tables import read_non_null_rows, read_table

# Minimum event count for using the user ID as a context feature. With fewer events, the model would overfit to it.
MIN_EVENTS_FOR_USER_ID = 20
RECENT_WINDOW = 100
SPLICED_PREFIX = 10
DENSE_WIDTH = 50
FEATURE_BATCH_SIZE = 16
ROW_COPIES = 3

_TOKEN_LAYOUT = WATCHES.only("ids", "times", "actions")
_BATCH_LAYOUT = WATCHES.only("ids", "times", "watch_times")
_CLICK_LAYOUT = SequenceLayout(WATCH_ORDER, {"ids": "video_id", "clicks": "click"})
_LOG_SPLIT_LAYOUT = SequenceLayout(
    ("later", *WATCH_ORDER), {"ids": "video_id", "later": "later"}
)


def _evaluation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_non_null_rows(spark, data_dir, "ratings")
    return samples.sequence_training_rows(
        repartition_if_small(
            recent_sequences(ratings, RATINGS, HISTORY_LENGTH + 1), "user_id"
        )
    )


def _load_watch_sequences(
    spark: SparkSession,
    data_dir: str,
    layout: SequenceLayout,
    longer_than: int = 0,
    segment_length: int | None = None,
) -> DataFrame:
    """Load each user's watch sequence, split into segments if ``segment_length`` is set."""
    events = samples.watch_entries(read_table(spark, data_dir, "watch_log"))
    events = events.withColumns(
        {"click": col("is_click") != 0, "later": col("log_index") != 0}
    )
    if segment_length is None:
        return filter_min_length(
            group_sequences(events, layout), "ids", longer_than + 1
        )
    segments = sequence_segments(events, layout, segment_length)
    return materialize(segments.filter(col("length") > longer_than), "segments")


def _splice_sequences(sequences: DataFrame) -> DataFrame:
    first_log_ids, later_log_ids = arrays.jagged_split(
        "ids", size(array_remove("later", True))
    )
    return layouts.splices(
        sequences.withColumns({"a": first_log_ids, "b": later_log_ids}), SPLICED_PREFIX
    )


def _batch_features(sequences: DataFrame) -> dict[str, Column]:
    num_candidates = count_in_last_n(sequences, "ids", TRAIN_CANDIDATES)
    return {
        "user_id": first_segment_values(sequences, array("user_id")),
        "candidate_ids": arrays.tail("ids", num_candidates),
        **{
            f"history_{name}": arrays.drop_tail(name, num_candidates)
            for name in _BATCH_LAYOUT.lists
        },
    }


def model_input_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fixed-width evaluation inputs with output slots, the target timestamp and a validity mask."""
    return samples.append_output_slots(_evaluation_rows(spark, data_dir))


def interleaved_rating_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave the movie IDs and ratings in each user's history into a fixed-width sequence with a validity mask."""
    return _evaluation_rows(spark, data_dir).select(
        "user_id",
        (col("history_length") * 2).alias("length"),
        arrays.interleave("history_ids", "history_ratings").alias("tokens"),
        arrays.valid_mask(arrays.interleave("history_ids", "history_ids")).alias(
            "valid"
        ),
    )


def merged_model_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate context, history and candidates per feature for inference, masking the candidate labels."""
    sequences = _load_watch_sequences(spark, data_dir, WATCHES, INFERENCE_CANDIDATES)
    return layouts.merged_for_inference(
        sequences, INFERENCE_CANDIDATES, MIN_EVENTS_FOR_USER_ID
    )


def merged_model_segments(
    spark: SparkSession, data_dir: str, length: int = SEGMENT_LENGTH
) -> DataFrame:
    """Return the merged inference sequences in segments."""
    segments = _load_watch_sequences(
        spark, data_dir, WATCHES, INFERENCE_CANDIDATES, length
    )
    return layouts.merged_for_inference(
        segments, INFERENCE_CANDIDATES, MIN_EVENTS_FOR_USER_ID
    )


def interleaved_watch_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interleaved video and action tokens for training and inference, with the target positions."""
    return layouts.interleaved_tokens(
        _load_watch_sequences(spark, data_dir, _TOKEN_LAYOUT, TRAIN_CANDIDATES),
        TRAIN_CANDIDATES,
    )


def interleaved_watch_segments(
    spark: SparkSession, data_dir: str, length: int = SEGMENT_LENGTH
) -> DataFrame:
    """Return the interleaved tokens in segments. Target slots are relative to the start of the full sequence."""
    return layouts.interleaved_tokens(
        _load_watch_sequences(spark, data_dir, _TOKEN_LAYOUT, TRAIN_CANDIDATES, length),
        TRAIN_CANDIDATES,
    )


def recent_window_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sequence into older history and a recent window with context and targets, then recombine them."""
    return layouts.recent_windows(
        _load_watch_sequences(spark, data_dir, WATCHES.only("ids")),
        RECENT_WINDOW,
        TRAIN_CANDIDATES,
    )


def recent_window_segments(
    spark: SparkSession, data_dir: str, length: int = SEGMENT_LENGTH
) -> DataFrame:
    """Return the older history and recent window in segments."""
    segments = _load_watch_sequences(
        spark, data_dir, WATCHES.only("ids"), segment_length=length
    )
    return layouts.recent_windows(segments, RECENT_WINDOW, TRAIN_CANDIDATES)


def jagged_splices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate, split, splice and trim each user's video ID arrays from the first log and the later logs."""
    return _splice_sequences(_load_watch_sequences(spark, data_dir, _LOG_SPLIT_LAYOUT))


def jagged_splice_segments(
    spark: SparkSession, data_dir: str, length: int = SEGMENT_LENGTH
) -> DataFrame:
    """Return the spliced video ID arrays in segments."""
    return _splice_sequences(
        _load_watch_sequences(spark, data_dir, _LOG_SPLIT_LAYOUT, segment_length=length)
    )


def jagged_dense_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gather each user's clicked videos by position into zero-padded, last-value-padded and trimmed arrays."""
    return layouts.dense_forms(
        _load_watch_sequences(spark, data_dir, _CLICK_LAYOUT), DENSE_WIDTH
    )


def jagged_dense_segments(
    spark: SparkSession, data_dir: str, length: int = SEGMENT_LENGTH
) -> DataFrame:
    """Return the clicked videos in segments, with the fixed-width arrays in each user's first segment."""
    return layouts.dense_forms(
        _load_watch_sequences(spark, data_dir, _CLICK_LAYOUT, segment_length=length),
        DENSE_WIDTH,
    )


def sequence_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's start and end offsets in the flattened array of all ratings."""
    return batching.sequence_offsets(read_non_null_rows(spark, data_dir, "ratings"))


def keyed_feature_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group watch samples into feature-major batches of lengths, offsets and flattened values."""
    sequences = _load_watch_sequences(spark, data_dir, _BATCH_LAYOUT, TRAIN_CANDIDATES)
    return batching.keyed_batch(
        sequences, _batch_features(sequences), FEATURE_BATCH_SIZE
    )


def keyed_feature_segments(
    spark: SparkSession, data_dir: str, length: int = SEGMENT_LENGTH
) -> DataFrame:
    """Return the feature-major batches in segments, each with its offset into the batch's flattened values."""
    segments = _load_watch_sequences(
        spark, data_dir, _BATCH_LAYOUT, TRAIN_CANDIDATES, length
    )
    return batching.keyed_batch_segments(
        segments, _batch_features(segments), FEATURE_BATCH_SIZE
    )


def repeat_selected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select user vectors in record write order and repeat each one to align with its candidates."""
    records, vectors = (
        read_table(spark, data_dir, name)
        for name in ("sequence_records", "user_vectors")
    )
    return batching.select_and_repeat(
        records, "record_id", vectors, "user_id", ROW_COPIES
    )


def sort_events_by_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's position in ascending and descending stable sorts by video ID."""
    events = read_table(spark, data_dir, "watch_log").select(
        "line_no", "video_id", "user_id"
    )
    return batching.sort_pairs(events, "video_id", "line_no")
