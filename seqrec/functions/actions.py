"""Numeric encodings of user feedback: action bitmasks, rating weights and labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, get, lit, when

from seqrec.functions.columns import ColumnLike, as_column

# Flag columns of a behaviour log, in bitmask order starting at the least significant bit.
ACTION_FLAGS = (
    "is_click",
    "is_like",
    "is_follow",
    "is_comment",
    "is_forward",
    "is_hate",
    "long_view",
    "is_profile_enter",
)
# Action weights for the integer ratings 1 to 5.
RATING_WEIGHTS = (1, 2, 4, 8, 16)
# Minimum rating that counts as a positive ranking label.
POSITIVE_RATING = 3.5


def pack_actions(flag_cols: Sequence[str] = ACTION_FLAGS) -> Column:
    """Build a bitmask with bit i set where the i-th flag column is nonzero."""
    bits = [
        when(col(flag_col) != 0, 1 << bit).otherwise(0)
        for bit, flag_col in enumerate(flag_cols)
    ]
    return sum(bits, lit(0).cast("bigint"))


def watchtime_to_actions(
    action: ColumnLike, watch_time: ColumnLike, thresholds: Mapping[int, int]
) -> Column:
    """OR the weight of every watch-time threshold reached into the bitmask. A null watch time sets no bits."""
    action = as_column(action)
    watch_time = as_column(watch_time)
    for threshold, weight in thresholds.items():
        action = action.bitwiseOR(when(watch_time >= threshold, weight).otherwise(0))
    return action


def has_action(action: ColumnLike, weight: int) -> Column:
    return as_column(action).bitwiseAND(weight) != 0


def explode_actions(action: ColumnLike, weights: Sequence[int]) -> Column:
    """Unpack a bitmask into one boolean per action weight."""
    return array(*[has_action(action, weight) for weight in weights])


def rating_to_action_weight(
    rating: ColumnLike, weights: Sequence[int] = RATING_WEIGHTS
) -> Column:
    """Return the weight for a rating's integer part, or 0 if the rating is out of range."""
    rating = as_column(rating)
    weight = get(lit(list(weights)), rating.cast("int") - 1)
    return (
        when((rating >= 1) & (rating < len(weights) + 1), weight)
        .otherwise(0)
        .cast("bigint")
    )


def binarize_rating(rating: ColumnLike, threshold: float = POSITIVE_RATING) -> Column:
    return (as_column(rating) >= threshold).cast("bigint")


def truncate_ratings(ratings: ColumnLike) -> Column:
    """Truncate an array of ratings to integers for use as embedding table indices."""
    return as_column(ratings).try_cast("array<bigint>")
