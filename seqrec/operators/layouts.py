"""Convert sequences to model input layouts. Every operator accepts whole or segmented sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    greatest,
    least,
    lit,
    size,
    transform,
    when,
)

from seqrec.functions import arrays
from seqrec.operators.segments import (
    count_in_last_n,
    first_segment_values,
    segment_offset,
    is_segmented,
    select_with_keys,
    with_first_values,
    with_sequence_max,
)


def merged_for_inference(
    sequences: DataFrame, num_candidates: int, min_events_for_user_id: int
) -> DataFrame:
    """Merge a context slot, the history and the candidates into one array per feature, masking candidate labels."""
    history, candidates = {}, {}
    for name in ("times", "actions", "watch_times", "durations"):
        history[name], candidates[name] = arrays.split_history_candidates(
            name, count_in_last_n(sequences, name, num_candidates)
        )
    merged = {
        "times": arrays.merge_history_candidates(
            history["times"], arrays.full_like(candidates["times"], "query_time")
        ),
        **{
            name: arrays.merge_history_candidates(
                history[name], candidates[name], hide_candidates=True
            )
            for name in ("actions", "watch_times")
        },
        "durations": arrays.enrich_targets(
            history["durations"], candidates["durations"]
        ),
    }
    user_context = arrays.ContextFeature(
        array("user_id"), min_length=min_events_for_user_id
    )
    with_context = {
        "ids": arrays.prepend_context(
            "ids", [user_context], "length" if is_segmented(sequences) else None
        ),
        **{
            name: arrays.prepend_blank_context(values, user_context.width)
            for name, values in merged.items()
        },
    }
    is_first_segment = segment_offset(sequences) == 0
    without_context = {"ids": col("ids"), **merged}
    columns = {
        name: when(is_first_segment, values).otherwise(without_context[name])
        for name, values in with_context.items()
    }
    return select_with_keys(
        with_sequence_max(sequences, "query_time", history["times"]), columns
    )


def interleaved_tokens(sequences: DataFrame, num_targets: int) -> DataFrame:
    """Interleave ``ids`` and ``actions`` for training and inference, and extract target positions, IDs and times."""
    targets_in_segment = count_in_last_n(sequences, "ids", num_targets)
    tokens = arrays.interleave("ids", "actions")
    times = arrays.interleave("times", "times")
    slots = arrays.target_slots(
        size("train_tokens"), targets_in_segment, interleaved=True
    )
    columns = {
        "train_tokens": "train_tokens",
        "train_times": "train_times",
        "inference_tokens": arrays.interleave_keep_targets(
            "ids", "actions", targets_in_segment
        ),
        "inference_times": arrays.interleave_keep_targets(
            "times", "times", targets_in_segment
        ),
        "target_slots": transform(
            slots, lambda slot: slot + 2 * segment_offset(sequences)
        ),
        "target_ids": arrays.take_target_slots(
            "train_tokens", targets_in_segment, interleaved=True
        ),
        "target_times": arrays.take_target_slots(
            "train_times", targets_in_segment, interleaved=True
        ),
    }
    return select_with_keys(
        sequences.withColumns({"train_tokens": tokens, "train_times": times}), columns
    )


def recent_windows(
    sequences: DataFrame, window_size: int, num_targets: int
) -> DataFrame:
    """Split ``ids`` into an older ``prefix`` and a ``recent`` window with the user ID prepended as context.

    The ``rejoined`` column recombines the two parts.
    """
    context = first_segment_values(sequences, array("user_id"))
    num_recent = count_in_last_n(sequences, "ids", window_size + num_targets)
    prefix, recent = arrays.split_recent_window(
        arrays.jagged_concat(context, "ids"), 0, size(context), num_recent
    )
    split_df = select_with_keys(sequences, {"prefix": prefix, "recent": recent})
    return split_df.withColumn(
        "rejoined", arrays.join_recent_window("prefix", "recent", size(context))
    )


def splices(pairs: DataFrame, prefix_length: int) -> DataFrame:
    """Concatenate, split, splice and trim sequences that consist of array ``a`` followed by array ``b``."""
    offset = segment_offset(pairs)
    length = col("length") if is_segmented(pairs) else size("joined")
    pairs = with_sequence_max(
        pairs, "a_length", array(when(size("a") > 0, offset + size("a")).otherwise(0))
    )
    pairs = with_first_values(pairs, "b_start", "b", prefix_length).withColumn(
        "joined", arrays.jagged_concat("a", "b")
    )
    a_length = col("a_length")
    b_offset = greatest(offset - a_length, lit(0))
    b_length = length - a_length

    split_left, split_right = arrays.jagged_split("joined", size("a"))
    b_prefix = first_segment_values(pairs, "b_start")
    b_suffix = arrays.drop_head(
        "b", prefix_length - least(b_offset, lit(prefix_length))
    )
    a_prefix = arrays.head("a", least(a_length - b_length - offset, size("a")))
    columns = {
        "joined": "joined",
        "split_left": split_left,
        "split_right": split_right,
        "prefixed": arrays.jagged_concat_prefix(
            "a", concat(b_prefix, b_suffix), size(b_prefix)
        ),
        "with_context": arrays.jagged_concat(
            first_segment_values(pairs, arrays.jagged_to_dense(array("user_id"), 2)),
            "a",
        ),
        "tail_replaced": (
            when(b_length <= a_length, concat(a_prefix, "b"))
            if is_segmented(pairs)
            else arrays.jagged_replace_tail("a", "b")
        ),
        "without_first": arrays.drop_head("joined", (offset == 0).cast("int")),
        "without_last": arrays.drop_tail("joined", count_in_last_n(pairs, "joined", 1)),
    }
    return select_with_keys(pairs, columns)


def dense_forms(sequences: DataFrame, width: int) -> DataFrame:
    """Extract the clicked ``ids`` and their positions, and build fixed-width arrays from the first ``width`` clicks."""
    clicks_df = sequences.withColumn("places", arrays.true_positions("clicks"))
    clicks_df = clicks_df.withColumn(
        "clicked", arrays.gather_positions("ids", "places")
    )
    zero_padded = arrays.jagged_to_dense("leading", width)
    columns = {
        "click_positions": transform(
            "places", lambda position: position + segment_offset(sequences)
        ),
        "clicked": "clicked",
        "zero_padded": first_segment_values(sequences, zero_padded),
        "last_padded": first_segment_values(
            sequences, arrays.jagged_expand("leading", width)
        ),
        "trimmed": first_segment_values(
            sequences, arrays.dense_to_jagged(zero_padded, size("leading"))
        ),
    }
    return select_with_keys(
        with_first_values(clicks_df, "leading", "clicked", width), columns
    )
