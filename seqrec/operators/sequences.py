"""Convert between interaction logs and ordered per-user sequences.

A sequence DataFrame has a ``user_id`` and aligned array columns, ordered oldest entry first. It can hold
only the most recent entries, all entries in segments of bounded length, or all entries in one row per user.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    count,
    desc,
    flatten,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from seqrec.functions.columns import alias_columns, all_not_null
from seqrec.operators.groups import SkewAwareGroups, top_n_per_group, lookup_join
from seqrec.operators.ordering import number_rows
from seqrec.runtime import is_auto_broadcastable, materialize

SEGMENT_LENGTH = 20_000


@dataclass(frozen=True)
class SequenceLayout:
    """The sort columns for a user's entries, and a mapping from each array column to its source column."""

    order: Sequence[str]
    lists: Mapping[str, str]

    def only(self, *array_cols: str) -> SequenceLayout:
        return SequenceLayout(
            self.order, {name: self.lists[name] for name in array_cols}
        )

    def by_position(self) -> SequenceLayout:
        return SequenceLayout(("position",), self.lists)

    @property
    def columns(self) -> list[str]:
        return list(dict.fromkeys([*self.order, *self.lists.values()]))


RATINGS = SequenceLayout(
    order=("unix_timestamp", "movie_id", "rating"),
    lists={"item_ids": "movie_id", "ratings": "rating", "timestamps": "unix_timestamp"},
)
WATCH_ORDER = ("log_index", "line_no")


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column. Duplicate rows are preserved."""
    return df.filter(all_not_null(df.columns))


def collect_lists(
    df: DataFrame, keys: Sequence[str], layout: SequenceLayout, **aggregates: Column
) -> DataFrame:
    """Collect each group into sorted, aligned arrays. Use only for groups known to be small."""
    entries = sort_array(collect_list(struct(*layout.columns))).alias("_entries")
    arrays = {name: f"_entries.{column}" for name, column in layout.lists.items()}
    return (
        df.groupBy(*keys)
        .agg(entries, *alias_columns(aggregates))
        .select(*keys, *alias_columns(arrays), *aggregates)
    )


def recent_entries(events: DataFrame, layout: SequenceLayout, n: int) -> DataFrame:
    """Return each user's last n entries as rows; ``recency`` is 1 for the most recent."""
    descending_order = [desc(column) for column in layout.order]
    return top_n_per_group(
        events.select("user_id", *layout.columns),
        ["user_id"],
        descending_order,
        n,
        "recency",
    )


def recent_sequences(events: DataFrame, layout: SequenceLayout, n: int) -> DataFrame:
    """Return each user's last n entries as arrays."""
    return collect_lists(recent_entries(events, layout, n), ["user_id"], layout)


def sequence_head_and_tail(
    events: DataFrame, layout: SequenceLayout, head_size: int, tail_size: int
) -> DataFrame:
    """Return each user's first ``head_size`` and last ``tail_size`` entries as arrays."""
    in_head_or_tail = (F.col("position") < head_size) | (
        F.col("position") >= F.col("length") - tail_size
    )
    return (
        SkewAwareGroups.of(events.select("user_id", *layout.columns), "user_id")
        .numbered(layout.order, "position", length=count("*"))
        .transform(
            lambda df: collect_lists(
                df.filter(in_head_or_tail), ["user_id"], layout.by_position()
            )
        )
        .rows()
    )


def sequence_segments(
    events: DataFrame, layout: SequenceLayout, segment_length: int = SEGMENT_LENGTH
) -> DataFrame:
    """Collect each user's entries into segments of at most ``segment_length``. Supports sequences of any length.

    ``first_position`` is the segment's offset within its sequence, and ``length`` is the full sequence length.
    """
    user_groups = SkewAwareGroups.of(
        events.select("user_id", *layout.columns), "user_id"
    )
    numbered = user_groups.numbered(layout.order, "position", length=count("*"))
    return numbered.transform(
        lambda df: _split_into_segments(
            df, ["user_id", "length"], layout, segment_length
        )
    ).rows()


def _split_into_segments(
    entries: DataFrame, keys: Sequence[str], layout: SequenceLayout, segment_length: int
) -> DataFrame:
    with_offsets = entries.withColumn(
        "first_position", F.col("position") - F.col("position") % segment_length
    )
    return collect_lists(with_offsets, [*keys, "first_position"], layout.by_position())


def join_user_features(
    segments: DataFrame, users: DataFrame, how: str = "left"
) -> DataFrame:
    """Add a user table's columns to segments using a ``left`` or ``inner`` join.

    Segment rows are few but large. To avoid skew, a table too large to broadcast is first joined to the
    segment keys alone. The result is joined back on the full segment key, which distributes a user's
    segments across tasks.
    """
    if is_auto_broadcastable(users):
        return segments.join(users, "user_id", how)
    segments = materialize(segments, "segments")
    join_keys = ["user_id", "first_position"]
    return segments.join(
        lookup_join(segments.select(*join_keys), users, "user_id", "inner"),
        join_keys,
        how,
    )


def join_segments(segments: DataFrame, array_cols: Sequence[str]) -> DataFrame:
    """Merge stored segments into one row per user. Only users with multiple segments are shuffled."""
    is_complete = size(array_cols[0]) == F.col("length")
    complete_sequences = segments.filter(is_complete).drop("length", "first_position")
    return complete_sequences.unionByName(
        concat_segments(segments.filter(~is_complete).drop("length"), array_cols)
    )


def concat_segments(segments: DataFrame, array_cols: Sequence[str]) -> DataFrame:
    """Concatenate the arrays of each user's segments in order. All other columns must be constant per user."""
    group_keys = [
        name for name in segments.columns if name not in (*array_cols, "first_position")
    ]
    nested = collect_lists(
        segments,
        group_keys,
        SequenceLayout(("first_position",), {col: col for col in array_cols}),
    )
    return nested.withColumns({name: flatten(name) for name in array_cols})


def group_sequences(events: DataFrame, layout: SequenceLayout) -> DataFrame:
    """Collect all of a user's entries into one row, for consumers that require unsegmented sequences.

    Entries of skewed users are sorted and segmented across many tasks; only the finished segments are
    shuffled together for concatenation. Spark rows are limited to 2 GB, so use :func:`sequence_segments`
    for larger sequences.
    """

    def collect_skewed_users(skewed_df: DataFrame) -> DataFrame:
        numbered = number_rows(skewed_df, ["user_id", *layout.order], "position").rows
        return concat_segments(
            _split_into_segments(numbered, ["user_id"], layout, SEGMENT_LENGTH),
            list(layout.lists),
        )

    user_groups = SkewAwareGroups.of(
        events.select("user_id", *layout.columns), "user_id"
    )
    return user_groups.transform(
        lambda df: collect_lists(df, ["user_id"], layout), collect_skewed_users
    ).rows()


def sequence_entries(sequences: DataFrame, layout: SequenceLayout) -> DataFrame:
    """Explode full sequences or segments into one row per entry, with its ``position``."""
    other_cols = [name for name in sequences.columns if name not in layout.lists]
    offset = (
        F.col("first_position")
        if "first_position" in other_cols
        else lit(0).cast("bigint")
    )
    entries = sequences.select(
        *other_cols, posexplode(arrays_zip(*layout.lists)).alias("_place", "_entry")
    )
    values = {column: f"_entry.{name}" for name, column in layout.lists.items()}
    return entries.select(
        *other_cols,
        (offset + F.col("_place")).alias("position"),
        *alias_columns(values),
    ).drop("first_position")


def rating_targets(ratings: DataFrame) -> DataFrame:
    """Return each user's latest rating as the prediction target for evaluation."""
    latest_ratings = ratings.groupBy("user_id").agg(
        F.max(struct(*RATINGS.order)).alias("last")
    )
    return latest_ratings.select(
        "user_id",
        F.col("last.movie_id").alias("target_id"),
        F.col("last.rating").alias("target_rating"),
        F.col("last.unix_timestamp").alias("target_timestamp"),
    )
