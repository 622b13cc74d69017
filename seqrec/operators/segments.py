"""Helpers that work on both segmented and unsegmented sequences.

A DataFrame with a ``first_position`` column holds segments, and its ``length`` column is the length of the
user's full sequence. Any other DataFrame holds one full sequence per row. Operators built on these helpers
support both formats: concatenating their segmented output in order gives their unsegmented output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    greatest,
    least,
    lit,
    posexplode,
    size,
    when,
)

from seqrec.functions.arrays import head
from seqrec.functions.columns import ColumnLike, as_column, alias_columns
from seqrec.operators.groups import top_n_per_group
from seqrec.operators.sequences import SequenceLayout, collect_lists, join_user_features


def is_segmented(sequences: DataFrame) -> bool:
    return "first_position" in sequences.columns


def segment_keys(sequences: DataFrame) -> list[str]:
    return ["user_id", "first_position"] if is_segmented(sequences) else ["user_id"]


def select_with_keys(sequences: DataFrame, columns: dict[str, ColumnLike]) -> DataFrame:
    """Select the key columns and the given columns."""
    return sequences.select(*segment_keys(sequences), *alias_columns(columns))


def with_length(sequences: DataFrame, values: str) -> DataFrame:
    """Add the ``length`` column to segments that lack it, such as those read from a file."""
    if not is_segmented(sequences) or "length" in sequences.columns:
        return sequences
    lengths = sequences.groupBy("user_id").agg(
        F.max(col("first_position") + size(values)).alias("length")
    )
    return join_user_features(sequences, lengths)


def segment_offset(sequences: DataFrame) -> Column:
    return col("first_position") if is_segmented(sequences) else lit(0)


def count_in_last_n(sequences: DataFrame, values: str, n: ColumnLike) -> Column:
    """Count the values in each row that are among the last n of the full sequence."""
    num_following = (
        col("length") - col("first_position") - size(values)
        if is_segmented(sequences)
        else 0
    )
    return least(greatest(as_column(n) - num_following, lit(0)), size(values)).cast(
        "int"
    )


def first_segment_values(sequences: DataFrame, values: ColumnLike) -> Column:
    """Return ``values`` for the first segment of a sequence, and an empty array for later segments."""
    return head(values, when(segment_offset(sequences) == 0, size(values)).otherwise(0))


def with_sequence_max(sequences: DataFrame, name: str, values: Column) -> DataFrame:
    """Add a column with the maximum of ``values`` over the user's full sequence."""
    if not is_segmented(sequences):
        return sequences.withColumn(name, array_max(values))
    return join_user_features(
        sequences,
        sequences.groupBy("user_id").agg(F.max(array_max(values)).alias(name)),
    )


def with_first_values(
    sequences: DataFrame, name: str, values: ColumnLike, n: int
) -> DataFrame:
    """Add a column with the first n elements of ``values`` from the user's full sequence."""
    if not is_segmented(sequences):
        return sequences.withColumn(name, head(values, n))
    exploded = sequences.select(
        *segment_keys(sequences), posexplode(head(values, n)).alias("place", "value")
    )
    layout = SequenceLayout(("first_position", "place"), {name: "value"})
    first_values = collect_lists(
        top_n_per_group(exploded, ["user_id"], layout.order, n), ["user_id"], layout
    )
    return join_user_features(sequences, first_values).withColumn(
        name, coalesce(name, array())
    )
