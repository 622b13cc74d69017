"""Build training and evaluation samples from user sequences, using array operations within each user's row."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    get,
    inline,
    lit,
    posexplode,
    struct,
    transform,
)

from seqrec.functions import arrays
from seqrec.functions.actions import (
    ACTION_FLAGS,
    binarize_rating,
    has_action,
    pack_actions,
    rating_to_action_weight,
    truncate_ratings,
)
from seqrec.functions.columns import alias_columns
from seqrec.functions.items import hash_feature
from seqrec.operators.dictionaries import WATCH_USER_FEATURES, encode_watch_profiles
from seqrec.operators.filters import filter_min_length, users_in_every_log
from seqrec.operators.segments import count_in_last_n, is_segmented, with_length
from seqrec.operators.sequences import (
    RATINGS,
    WATCH_ORDER,
    SequenceLayout,
    concat_segments,
    recent_sequences,
    sequence_head_and_tail,
)
from seqrec.runtime import repartition_if_small

HISTORY_LENGTH = 200
OUTPUT_SLOTS = 11
TRAIN_CANDIDATES = 10
INFERENCE_CANDIDATES = 5
# Total length of the ranker's input: context slots, history and candidates.
MODEL_SEQUENCE_LENGTH = 16_384
# Embedding table sizes, in rows, for user and video ids and for the five user profile features.
ID_TABLE_SIZE = 10_000_000
WATCHER_TABLE_SIZES = (8, 9, 9, 8, 8)

WATCHES = SequenceLayout(
    order=WATCH_ORDER,
    lists={
        "ids": "video_id",
        "times": "time_ms",
        "actions": "action",
        "watch_times": "watch_time",
        "durations": "duration",
    },
)


def watch_entries(events: DataFrame) -> DataFrame:
    """Add the ``action`` bitmask, plus ``watch_time`` and ``duration`` with nulls filled with 0."""
    return events.withColumns(
        {
            "action": pack_actions(),
            "watch_time": coalesce("play_time_ms", lit(0)),
            "duration": coalesce("duration_ms", lit(0)),
        }
    )


def _rating_layout(ratings: DataFrame) -> SequenceLayout:
    """Return a layout ordered by ``position`` for prepared sequences, or by timestamp for a raw log."""
    return RATINGS.by_position() if "position" in ratings.columns else RATINGS


def _rating_lists(sequences: DataFrame) -> list[str]:
    return [name for name in RATINGS.lists if name in sequences.columns]


def leave_last_out(sequences: DataFrame, n: int | Column = 1) -> DataFrame:
    """Drop the last n entries of each rating sequence, segmented or not, and filter out rows left empty."""
    with_lengths = with_length(sequences, "item_ids")
    drop_count = count_in_last_n(with_lengths, "item_ids", n)
    truncated_cols = {
        name: arrays.drop_tail(name, drop_count) for name in _rating_lists(sequences)
    }
    if is_segmented(sequences):
        truncated_cols["length"] = col("length") - n
    return (
        with_lengths.filter(F.size("item_ids") > drop_count)
        .withColumns(truncated_cols)
        .select(*sequences.columns)
    )


def _latest_entries(sequences: DataFrame, n: int) -> DataFrame:
    """Return one row per user with the last n entries of their rating sequence, which may span segments."""
    array_cols = _rating_lists(sequences)
    with_lengths = with_length(sequences, "item_ids")
    tail_size = count_in_last_n(with_lengths, "item_ids", n)
    recent = with_lengths.filter(tail_size > 0).withColumns(
        {name: arrays.tail(name, tail_size) for name in array_cols}
    )
    return (
        concat_segments(recent.drop("length"), array_cols)
        if is_segmented(sequences)
        else recent
    )


def training_windows(
    ratings: DataFrame, *array_cols: str, length: int = HISTORY_LENGTH
) -> DataFrame:
    """Return each user's training window (history and target), excluding the entry held out for evaluation."""
    return leave_last_out(
        recent_sequences(ratings, RATINGS.only("item_ids", *array_cols), length + 2)
    )


def sequence_training_rows(
    sequences: DataFrame,
    length: int = HISTORY_LENGTH,
    newest_first: bool = False,
    id_shift: int = 0,
) -> DataFrame:
    """Split each sequence into a target (the last entry) and a zero-padded history of the preceding entries.

    Segmented sequences produce one row per user. ``id_shift`` offsets zero-based item ids so they don't
    collide with the padding id.
    """
    array_cols, recent = _rating_lists(sequences), _latest_entries(
        sequences, length + 1
    )
    if id_shift:
        recent = recent.withColumn(
            "item_ids", transform("item_ids", lambda item: item + id_shift)
        )

    def build_history(name: str) -> Column:
        values = truncate_ratings(name) if name == "ratings" else name
        return arrays.truncate_pad(arrays.drop_tail(values, 1), length, newest_first)

    suffixes = {"item_ids": "id", "ratings": "rating", "timestamps": "timestamp"}
    return recent.select(
        *[name for name in recent.columns if name not in array_cols],
        *[
            build_history(name).alias(f"history_{suffixes[name]}s")
            for name in array_cols
        ],
        (F.size("item_ids") - 1).alias("history_length"),
        *[
            arrays.gather_last(name).alias(f"target_{suffixes[name]}")
            for name in array_cols
        ],
    )


def train_and_eval_rows(
    ratings: DataFrame,
    length: int = HISTORY_LENGTH,
    newest_first: bool = False,
    id_shift: int = 0,
) -> DataFrame:
    """Build a leave-last-out split: ``eval`` targets each user's last entry and ``train`` the second to last."""
    sequences = repartition_if_small(
        recent_sequences(ratings, _rating_layout(ratings), length + 2), "user_id"
    )
    splits = sequences.select(
        "user_id", explode(lit(["train", "eval"])).alias("split"), *RATINGS.lists
    )
    holdout_count = (col("split") == "train").cast("int")
    return sequence_training_rows(
        leave_last_out(splits, holdout_count), length, newest_first, id_shift
    )


def evaluation_histories(ratings: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Return each user's target with the unpadded ``item_ids`` and ``timestamps`` that immediately precede it."""
    return recent_sequences(ratings, RATINGS, length + 1).select(
        "user_id",
        arrays.gather_last("item_ids").alias("target_id"),
        arrays.gather_last("ratings").alias("target_rating"),
        *[arrays.drop_tail(name, 1).alias(name) for name in ("item_ids", "timestamps")],
    )


def last_as_target(samples: DataFrame) -> DataFrame:
    """Move each padded sample's latest history id to ``target_id`` and replace it with padding."""
    last_index = col("history_length") - 1
    updated_cols = {
        "history_ids": arrays.scatter_position(
            "history_ids", last_index, arrays.PADDING_ID
        ),
        "history_length": last_index,
        "target_id": get("history_ids", last_index),
    }
    return samples.filter(last_index >= 0).withColumns(updated_cols)


def append_output_slots(samples: DataFrame, num_slots: int = OUTPUT_SLOTS) -> DataFrame:
    """Convert padded samples to model inputs with output slots, the target timestamp, supervision ids and a mask."""

    def pad(name: str) -> Column:
        return concat(name, array_repeat(lit(arrays.PADDING_ID), num_slots))

    columns = {
        "user_id": "user_id",
        "length": "history_length",
        "past_ids": pad("history_ids"),
        "past_ratings": pad("history_ratings"),
        "past_timestamps": arrays.scatter_position(
            pad("history_timestamps"), "history_length", "target_timestamp"
        ),
        "supervision_ids": arrays.scatter_position(
            pad("history_ids"), "history_length", "target_id"
        ),
        "valid": arrays.valid_mask(pad("history_ids")),
        "last_id": arrays.gather_last("history_ids", "history_length"),
        "target_id": "target_id",
    }
    return samples.select(*alias_columns(columns))


def next_item_pairs(windows: DataFrame) -> DataFrame:
    """Explode windows into (item, next item) pairs for autoregressive training. Padding labels get weight 0."""
    label_ids, input_ids = arrays.jagged_drop_ends("item_ids")
    steps = posexplode(
        arrays_zip(input_ids.alias("input_id"), label_ids.alias("label_id"))
    )
    pairs = windows.select("user_id", steps.alias("position", "step")).select(
        "user_id", "position", "step.*"
    )
    return pairs.withColumn(
        "weight", (col("label_id") != arrays.PADDING_ID).cast("double")
    )


def _max_history_length(num_candidates: int, context_slots: int) -> int:
    return MODEL_SEQUENCE_LENGTH - context_slots - num_candidates


def _history_and_candidates(
    sequences: DataFrame,
    array_cols: Sequence[str],
    num_candidates: int,
    max_history: int,
) -> DataFrame:
    """Split each array into ``history_*`` and ``candidate_*``, keeping the oldest ``max_history`` history entries."""
    columns = {}
    for name in array_cols:
        history, columns[f"candidate_{name}"] = arrays.split_history_candidates(
            name, num_candidates
        )
        columns[f"history_{name}"] = arrays.truncate_sequence(history, max_history)
    return (
        filter_min_length(sequences, array_cols[0], num_candidates + 1)
        .withColumns(columns)
        .drop(*array_cols)
    )


def rating_ranking_samples(
    ratings: DataFrame, num_candidates: int = TRAIN_CANDIDATES
) -> DataFrame:
    """Apply :func:`sequence_ranking_samples` to a rating log, collecting only the entries each sample needs."""
    sequences = sequence_head_and_tail(
        ratings,
        _rating_layout(ratings),
        _max_history_length(num_candidates, 1),
        num_candidates,
    )
    return sequence_ranking_samples(sequences, num_candidates)


def sequence_ranking_samples(
    sequences: DataFrame, num_candidates: int = TRAIN_CANDIDATES
) -> DataFrame:
    """Build one ranking sample per unsegmented rating sequence.

    Each sample has a weighted history, labelled candidates and the latest history timestamp as ``query_time``.
    """
    columns = {
        "history_ids": "history_item_ids",
        "history_ratings": truncate_ratings("history_ratings"),
        "history_timestamps": "history_timestamps",
        "history_weights": transform(
            "history_ratings", lambda rating: rating_to_action_weight(rating)
        ),
        "candidate_ids": "candidate_item_ids",
        "candidate_ratings": truncate_ratings("candidate_ratings"),
        "candidate_labels": transform(
            "candidate_ratings", lambda rating: binarize_rating(rating)
        ),
        "query_time": array_max("history_timestamps"),
    }
    samples = _history_and_candidates(
        sequences,
        list(RATINGS.lists),
        num_candidates,
        _max_history_length(num_candidates, 1),
    )
    return samples.select(
        *[name for name in sequences.columns if name not in RATINGS.lists],
        *alias_columns(columns),
    )


def watch_ranking_samples(
    events: DataFrame, profiles: DataFrame, num_candidates: int = TRAIN_CANDIDATES
) -> DataFrame:
    """Build multi-task samples for users who have a profile and appear in every log.

    Ids are hashed to embedding table indices.
    """
    context_sizes = {
        "user_id": ID_TABLE_SIZE,
        **dict(zip(WATCH_USER_FEATURES, WATCHER_TABLE_SIZES)),
    }
    layout = WATCHES.only("ids", "times", "actions", "watch_times")
    max_history = _max_history_length(num_candidates, len(context_sizes))
    sequences = sequence_head_and_tail(
        watch_entries(events), layout, max_history, num_candidates
    )
    samples = _history_and_candidates(
        sequences, list(layout.lists), num_candidates, max_history
    )
    samples = samples.join(users_in_every_log(events), "user_id", "semi").join(
        encode_watch_profiles(profiles), "user_id"
    )

    def hash_ids(name: str) -> Column:
        return transform(name, lambda item: hash_feature(item, ID_TABLE_SIZE)).alias(
            name
        )

    return samples.select(
        "user_id",
        array(
            *[hash_feature(name, size) for name, size in context_sizes.items()]
        ).alias("context"),
        hash_ids("history_ids"),
        "history_times",
        "history_actions",
        "history_watch_times",
        hash_ids("candidate_ids"),
        "candidate_actions",
        "candidate_watch_times",
        array_max("history_times").alias("query_time"),
    )


class Task(NamedTuple):
    """A prediction task.

    Binary tasks test for ``action_weight`` in the action bitmask. Without one, the task is watch time regression.
    """

    name: str
    action_weight: int | None = None

    @property
    def kind(self) -> str:
        return "regression" if self.action_weight is None else "binary"


ACTION_TASKS = tuple(Task(flag, 1 << bit) for bit, flag in enumerate(ACTION_FLAGS))
WATCH_TASKS = (*ACTION_TASKS, Task("watch_time"))


def task_labels(entries: DataFrame, tasks: Sequence[Task] = WATCH_TASKS) -> DataFrame:
    """Return one row per watch entry and task, with its ``label`` and ``weight``. Binary tasks are numbered first."""

    def build_label(task_no: int, task: Task) -> Column:
        label = (
            col("watch_time")
            if task.action_weight is None
            else has_action("action", task.action_weight)
        )
        fields = {
            "task": lit(task.name),
            "task_no": task_no,
            "task_type": lit(task.kind),
        }
        return struct(
            *alias_columns({**fields, "label": label.cast("double"), "weight": 1.0})
        )

    sorted_tasks = sorted(tasks, key=lambda task: task.kind)
    return entries.select(
        "*",
        inline(array(*[build_label(i, task) for i, task in enumerate(sorted_tasks)])),
    )
