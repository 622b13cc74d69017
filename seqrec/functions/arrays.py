"""Slice, pad, concatenate and interleave variable-length sequences stored in array columns.

Positions are 0-based. Requesting more values than an array contains returns all of its values.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_repeat,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    reverse,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

from seqrec.functions.columns import ColumnLike, as_column, let

PADDING_ID = 0


def _non_negative_count(n: ColumnLike) -> Column:
    return (
        lit(max(n, 0))
        if isinstance(n, int)
        else greatest(as_column(n), lit(0)).cast("int")
    )


def head(values: ColumnLike, n: ColumnLike) -> Column:
    """Return the first n values."""
    return F.slice(values, 1, _non_negative_count(n))


def drop_head(values: ColumnLike, n: ColumnLike) -> Column:
    """Drop the first n values."""
    return F.slice(values, _non_negative_count(n) + 1, size(values))


def tail(values: ColumnLike, n: ColumnLike) -> Column:
    """Return the last n values."""
    return drop_head(values, size(values) - as_column(n))


def drop_tail(values: ColumnLike, n: ColumnLike) -> Column:
    """Drop the last n values."""
    return head(values, size(values) - as_column(n))


def positions(length: ColumnLike) -> Column:
    """Return the indices 0 to length - 1, or an empty array if length is 0."""
    return head(sequence(lit(0), _non_negative_count(length)), length)


def full_like(values: ColumnLike, fill_value: ColumnLike = PADDING_ID) -> Column:
    """Return an array of the same length as ``values``, filled with ``fill_value``."""
    return array_repeat(as_column(fill_value), size(values))


def truncate_sequence(
    values: ColumnLike, n: ColumnLike, keep: str = "oldest"
) -> Column:
    """Keep the ``oldest`` or the ``newest`` n values of a sequence that is stored oldest first."""
    if keep not in ("oldest", "newest"):
        raise ValueError(f"keep must be 'oldest' or 'newest', not {keep!r}")
    return head(values, n) if keep == "oldest" else tail(values, n)


def split_history_candidates(
    values: ColumnLike, num_candidates: ColumnLike
) -> tuple[Column, Column]:
    """Split a sequence into its history and its last ``num_candidates`` values."""
    return drop_tail(values, num_candidates), tail(values, num_candidates)


def gather_last(values: ColumnLike, length: ColumnLike | None = None) -> Column:
    """Return the last value, or null if there is none. For padded arrays, pass the unpadded ``length``."""
    return get(values, (size(values) if length is None else as_column(length)) - 1)


def gather_positions(values: ColumnLike, indices: ColumnLike) -> Column:
    """Gather the values at each row's ``indices``. An out-of-bounds index yields null."""
    return let(
        values, lambda source: transform(indices, lambda index: get(source, index))
    )


def true_positions(mask: ColumnLike) -> Column:
    """Return the indices at which a boolean array is true, in ascending order."""
    return array_compact(transform(mask, lambda flag, index: when(flag, index)))


def scatter_position(
    values: ColumnLike, index: ColumnLike, value: ColumnLike
) -> Column:
    """Replace the value at ``index``. An out-of-bounds index leaves the sequence unchanged."""
    index = as_column(index)
    updated = concat(
        head(values, index), array(as_column(value)), drop_head(values, index + 1)
    )
    return when((index >= 0) & (index < size(values)), updated).otherwise(
        as_column(values)
    )


def valid_mask(ids: ColumnLike) -> Column:
    """Return a boolean mask that is true at every non-padding position."""
    return transform(ids, lambda item_id: item_id != PADDING_ID)


def offsets(lengths: ColumnLike) -> Column:
    """Convert a batch's lengths to offsets: 0 followed by their cumulative sums."""
    initial = array(lit(0).cast("bigint"))
    return aggregate(
        lengths,
        initial,
        lambda acc, length: array_append(acc, element_at(acc, -1) + length),
    )


def jagged_concat(*parts: ColumnLike) -> Column:
    """Concatenate the parts in order. Each may be jagged or fixed-width."""
    return concat(*parts)


def jagged_split(values: ColumnLike, left_length: ColumnLike) -> tuple[Column, Column]:
    """Split a sequence at ``left_length``. Inverse of a two-part :func:`jagged_concat`."""
    return head(values, left_length), drop_head(values, left_length)


def jagged_concat_prefix(left: ColumnLike, right: ColumnLike, n: ColumnLike) -> Column:
    """Concatenate the first n values of ``right``, then ``left``, then the rest of ``right``."""
    return concat(head(right, n), left, drop_head(right, n))


def jagged_replace_tail(values: ColumnLike, new_tail: ColumnLike) -> Column:
    """Replace the last values with ``new_tail``. Return null if it is longer than the sequence."""
    tail_fits = size(new_tail) <= size(values)
    return when(tail_fits, concat(drop_tail(values, size(new_tail)), new_tail))


def jagged_drop_ends(values: ColumnLike) -> tuple[Column, Column]:
    """Return two arrays: the sequence without its first value, and the sequence without its last."""
    return drop_head(values, 1), drop_tail(values, 1)


def jagged_to_dense(
    values: ColumnLike, width: int, fill_value: ColumnLike = PADDING_ID
) -> Column:
    """Truncate or pad on the right to exactly ``width`` values."""
    return head(
        concat(head(values, width), array_repeat(as_column(fill_value), width)), width
    )


def dense_to_jagged(values: ColumnLike, length: ColumnLike) -> Column:
    """Remove padding by length, which preserves real values that equal the padding value."""
    return head(values, length)


def jagged_expand(values: ColumnLike, width: int) -> Column:
    """Truncate to ``width`` values or pad by repeating the last value. An empty sequence yields zeros."""
    return jagged_to_dense(
        values, width, coalesce(gather_last(values), lit(PADDING_ID))
    )


def truncate_pad(values: ColumnLike, width: int, newest_first: bool = False) -> Column:
    """Keep the most recent ``width`` values, optionally reverse them, and pad on the right."""
    recent_values = tail(values, width)
    return jagged_to_dense(
        reverse(recent_values) if newest_first else recent_values, width
    )


def jagged_transpose(arrays: ColumnLike, outer: int, inner: int) -> Column:
    """Reorder ``outer * inner`` nested arrays from outer-major to inner-major without changing their contents."""
    source_indices = transform(
        positions(outer * inner), lambda i: (i % outer * inner + i / outer).cast("int")
    )
    return gather_positions(arrays, source_indices)


def split_recent_window(
    values: ColumnLike,
    window_size: int,
    context_length: ColumnLike,
    num_targets: ColumnLike,
) -> tuple[Column, Column]:
    """Split into the older history and the recent part: context, the last ``window_size`` events and the targets."""
    older, recent = split_history_candidates(
        drop_head(values, context_length), as_column(num_targets) + window_size
    )
    return older, concat(head(values, context_length), recent)


def join_recent_window(
    older: ColumnLike, recent: ColumnLike, context_length: ColumnLike
) -> Column:
    """Reassemble a sequence that was split by :func:`split_recent_window`."""
    return jagged_concat_prefix(older, recent, context_length)


def interleave(first: ColumnLike, second: ColumnLike) -> Column:
    """Interleave two arrays as first[0], second[0], first[1], second[1], ..."""
    return flatten(zip_with(first, second, lambda a, b: array(a, b)))


def interleave_keep_targets(
    content: ColumnLike, actions: ColumnLike, num_targets: ColumnLike
) -> Column:
    """Interleave only the history and append the targets, whose actions are unknown at inference time."""
    return concat(
        interleave(drop_tail(content, num_targets), drop_tail(actions, num_targets)),
        tail(content, num_targets),
    )


def target_slots(
    length: ColumnLike, num_targets: ColumnLike, interleaved: bool = False
) -> Column:
    """Return the positions of the targets' content in a model sequence of the given length."""
    stride = 2 if interleaved else 1
    start = as_column(length) - as_column(num_targets) * stride
    return transform(positions(num_targets), lambda i: (start + i * stride).cast("int"))


def take_target_slots(
    values: ColumnLike, num_targets: ColumnLike, interleaved: bool = False
) -> Column:
    """Gather the values at the targets' content positions."""
    return gather_positions(
        values, target_slots(size(values), num_targets, interleaved)
    )


def merge_history_candidates(
    history: ColumnLike, candidates: ColumnLike, hide_candidates: bool = False
) -> Column:
    """Concatenate a feature's history and candidates. Use ``hide_candidates`` to mask labels at inference time."""
    return concat(history, full_like(candidates) if hide_candidates else candidates)


def enrich_targets(
    history: ColumnLike, candidate_values: ColumnLike, default: ColumnLike = 0
) -> Column:
    """Extend a candidate-only feature to the full sequence, filling the history positions with ``default``."""
    return concat(full_like(history, default), candidate_values)


class ContextFeature(NamedTuple):
    """An array-valued user feature of ``width`` slots, zeroed for sequences with fewer than ``min_length`` events."""

    values: ColumnLike
    width: int = 1
    min_length: int = 0


def prepend_context(
    values: ColumnLike,
    features: Sequence[ContextFeature],
    length: ColumnLike | None = None,
) -> Column:
    """Prepend fixed-width context features, zeroed if the sequence is too short. For a segment, pass ``length``."""
    num_events = size(values) if length is None else as_column(length)

    def build_slots(feature: ContextFeature) -> Column:
        unmasked_width = when(
            num_events >= feature.min_length, feature.width
        ).otherwise(0)
        return jagged_to_dense(head(feature.values, unmasked_width), feature.width)

    return concat(*map(build_slots, features), values)


def prepend_blank_context(values: ColumnLike, context_length: int) -> Column:
    """Prepend zeros for the context slots to keep timestamps and actions aligned with the content."""
    return concat(array_repeat(lit(PADDING_ID), context_length), values)
