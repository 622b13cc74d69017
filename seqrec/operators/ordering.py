"""Distributed row numbering and cumulative sums for data too large to sort in a single task.

Rows are range-partitioned and materialized once so that partition assignments stay stable. Each partition
then needs only the totals of the preceding partitions, which amount to a few values per shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    from_json,
    get,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
)

from seqrec.functions.columns import ColumnLike, all_of, as_column, trunc_div
from seqrec.runtime import create_local_df, materialize, get_shuffle_partitions

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33
_REPEAT_CHUNK_SIZE = 20_000


class NumberedRows(NamedTuple):
    rows: DataFrame
    size: int


def number_rows(df: DataFrame, order: Order, index_col: str) -> NumberedRows:
    """Add a global zero-based row index in the given order, and return the result with its row count.

    Ties are split by source partition, so duplicate rows are distributed across many tasks.
    """
    partitioned_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .select(*df.columns, monotonically_increasing_id().alias(index_col)),
        "numbered",
    )
    partition_id = shiftright(index_col, _ROW_BITS).cast("int")
    row_counts = dict(partitioned_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)),
            initial=0,
        )
    )
    id_deltas = from_json(
        lit(str([offset - (i << _ROW_BITS) for i, offset in enumerate(offsets)])),
        "array<bigint>",
    )
    return NumberedRows(
        partitioned_df.withColumn(
            index_col, col(index_col) + get(id_deltas, partition_id)
        ),
        offsets[-1],
    )


def running_totals(
    df: DataFrame,
    order: Order,
    value_cols: dict[str, ColumnLike],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum of each value column, including the current row.

    Sums are computed separately for each value of ``keys``, which must have bounded cardinality.
    Use :meth:`seqrec.operators.groups.SkewAwareGroups.running` for an arbitrary number of groups.
    """
    partitioned_df = materialize(
        df.withColumn("_piece", spark_partition_id())
        .repartitionByRange(*keys, *order, "_piece")
        .withColumn("_piece", spark_partition_id()),
        "ranged",
    )
    sums = {name: F.sum(as_column(column)) for name, column in value_cols.items()}
    subtotals_df = partitioned_df.groupBy("_piece", *keys).agg(
        *[total.alias(f"_before_{name}") for name, total in sums.items()]
    )

    offset_rows, group_totals = [], {}
    for partition_id, *fields in sorted(subtotals_df.collect(), key=lambda row: row[0]):
        group_key, subtotals = tuple(fields[: len(keys)]), [
            value or 0 for value in fields[len(keys) :]
        ]
        offsets = group_totals.get(group_key, [0] * len(subtotals))
        offset_rows.append((partition_id, *group_key, *offsets))
        group_totals[group_key] = [a + b for a, b in zip(offsets, subtotals)]

    num_partitions = offset_rows[-1][0] + 1 if offset_rows else 1
    partitioned_df = join_small_summary(
        partitioned_df.repartitionById(num_partitions, "_piece"),
        create_local_df(df.sparkSession, offset_rows, subtotals_df.schema),
        ["_piece", *keys],
    )
    running_window = (
        Window.partitionBy("_piece", *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (col(f"_before_{name}") + total.over(running_window)).alias(name)
        for name, total in sums.items()
    ]
    return partitioned_df.select(*df.columns, *totals)


def join_small_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast-join a summary with one row per heavy key or shuffle partition, using null-safe equality."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = all_of(col(key).eqNullSafe(col(key_aliases[key])) for key in keys)
    return df.join(
        broadcast(summary_df.withColumnsRenamed(key_aliases)), join_condition
    ).drop(*key_aliases.values())


def repeat_rows(df: DataFrame, num_repeats: ColumnLike, index_col: str) -> DataFrame:
    """Repeat each row ``num_repeats`` times, adding a zero-based copy index in ``index_col``.

    Large or data-dependent repeat counts are chunked and repartitioned first to avoid skew in the explode.
    """
    if isinstance(num_repeats, int) and 0 < num_repeats <= _REPEAT_CHUNK_SIZE:
        return df.withColumn(index_col, explode(sequence(lit(0), lit(num_repeats - 1))))
    last_index = as_column(num_repeats).cast("bigint") - 1
    chunk_start = col("_chunk") * _REPEAT_CHUNK_SIZE
    return (
        df.filter(last_index >= 0)
        .withColumn(
            "_chunk",
            explode(sequence(lit(0), trunc_div(last_index, _REPEAT_CHUNK_SIZE))),
        )
        .repartition(get_shuffle_partitions(df.sparkSession))
        .withColumn(
            index_col,
            explode(
                sequence(
                    chunk_start,
                    least(chunk_start + (_REPEAT_CHUNK_SIZE - 1), last_index),
                )
            ),
        )
        .drop("_chunk")
    )
