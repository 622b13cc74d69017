"""Skew-aware window, top-N and join operators.

Non-skewed keys use the standard Spark plan with a single shuffle. Each of the few heavy keys, which
hold a large fraction of the rows, is distributed across many tasks. Both paths return the same rows,
so misclassifying a key affects performance but never correctness.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    first,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from seqrec.functions.columns import (
    ColumnLike,
    as_column,
    column_named,
    alias_columns,
    unique_column_name,
)
from seqrec.operators.ordering import (
    Order,
    join_small_summary,
    number_rows,
    running_totals,
)
from seqrec.runtime import (
    HEAVY_KEY_ROWS,
    LARGE_INPUT_BYTES,
    is_auto_broadcastable,
    materialize,
    get_shuffle_partitions,
    estimate_source_bytes,
)

Transform = Callable[[DataFrame], DataFrame]

# Up to this many heavy keys are inlined in the plan; up to ``MAX_HEAVY_KEYS`` go in a broadcast table.
MAX_LISTED_KEYS = 10_000
MAX_HEAVY_KEYS = 2_000_000
_PROBES_PER_HEAVY_KEY = 500
_MAX_JOIN_SALTS = 4096


def skewed_key_condition(
    rows: DataFrame, keys: Sequence[str], row_weight: int = 1
) -> Column | None:
    """Return a predicate matching rows with heavy keys, or None if there are no heavy keys.

    Row counts per key are estimated from a sample of the key columns. Use ``row_weight`` to scale the counts
    for wide or expensive rows. A detected key is omitted only if it holds at most ``1 / MAX_HEAVY_KEYS`` of
    all rows, which is less than a task would receive under an even distribution.
    """
    key_hash = xxhash64(*keys)
    key_count = col("count")
    threshold = HEAVY_KEY_ROWS.of(rows.sparkSession)
    fraction = min(1.0, _PROBES_PER_HEAVY_KEY / threshold)
    counts_df = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("_heavy"))
        .count()
    )
    heavy_df = counts_df.filter(key_count >= max(threshold * fraction / row_weight, 2))
    heavy_keys = heavy_df.take(MAX_LISTED_KEYS + 1)
    if len(heavy_keys) <= MAX_LISTED_KEYS:
        return key_hash.isin([key for key, _ in heavy_keys]) if heavy_keys else None
    materialized_df = materialize(
        heavy_df.filter(
            key_count * MAX_HEAVY_KEYS > counts_df.agg(F.sum(key_count)).scalar()
        ),
        "heavy_keys",
    )
    return key_hash.isin(broadcast(materialized_df.select(coalesce("_heavy", lit(0)))))


def _salt(rows: DataFrame, num_salts: int) -> Column:
    """Compute a salt from the integer and string columns, plus the partition ID to spread duplicate rows.

    Fractional columns are excluded: computed values may differ on task retry, and the salt must be stable.
    """
    id_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, IntegralType | StringType)
    ]
    return pmod(
        F.hash(spark_partition_id(), *map(column_named, id_cols)), lit(num_salts)
    )


def _align_key_types(
    lookup_df: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the lookup table's join keys to their types in ``rows``, since a key's hash depends on its type."""
    return lookup_df.withColumns(
        {
            key: col(key).try_cast(rows.schema[key].dataType.simpleString())
            for key in keys
        }
    )


@dataclass(frozen=True)
class SkewAwareGroups:
    """Rows grouped by key, with window operations that distribute each heavy group across multiple tasks."""

    keys: tuple[str, ...]
    light: DataFrame
    heavy: DataFrame | None
    is_heavy: Column | None = None

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> SkewAwareGroups:
        is_heavy = skewed_key_condition(rows, keys)
        if is_heavy is None:
            return cls(keys, rows, None)
        return cls(keys, rows.filter(~is_heavy), rows.filter(is_heavy), is_heavy)

    def transform(
        self, func: Transform, heavy_func: Transform | None = None
    ) -> SkewAwareGroups:
        """Apply a key-preserving transformation to all groups, using ``heavy_func`` for heavy groups if given."""
        heavy_df = None if self.heavy is None else (heavy_func or func)(self.heavy)
        return replace(self, light=func(self.light), heavy=heavy_df)

    def rows(self) -> DataFrame:
        return self.light if self.heavy is None else self.light.unionByName(self.heavy)

    def summed_by(self, column: str, **aggregates: Column) -> SkewAwareGroups:
        """Aggregate by the keys and ``column``. Non-skewed groups stay partitioned by key for later windows."""

        def aggregate(rows: DataFrame) -> DataFrame:
            return rows.groupBy(*self.keys, column).agg(*alias_columns(aggregates))

        return self.transform(
            lambda rows: aggregate(rows.repartition(*self.keys)), aggregate
        )

    def with_totals(self, **aggregates: Column) -> SkewAwareGroups:
        """Add group-level aggregates to each row."""
        group_window = Window.partitionBy(*self.keys)
        return self.transform(
            lambda rows: rows.withColumns(
                {name: agg.over(group_window) for name, agg in aggregates.items()}
            ),
            lambda rows: self._with_heavy_totals(rows, aggregates),
        )

    def numbered(
        self, order: Order, name: str, **aggregates: Column
    ) -> SkewAwareGroups:
        """Add a zero-based row index within each group in the given order, plus any group-level ``aggregates``."""
        group_window = Window.partitionBy(*self.keys)
        row_index = row_number().over(group_window.orderBy(*order)).cast("bigint") - 1

        def number_by_window(rows: DataFrame) -> DataFrame:
            return rows.withColumn(name, row_index).withColumns(
                {key: agg.over(group_window) for key, agg in aggregates.items()}
            )

        def number_by_range_partition(rows: DataFrame) -> DataFrame:
            numbered_df = number_rows(rows, [*self.keys, *order], name).rows
            numbered_df = self._with_heavy_totals(
                numbered_df, {"_first": F.min(name), **aggregates}
            )
            return numbered_df.withColumn(name, col(name) - col("_first")).drop(
                "_first"
            )

        return self.transform(number_by_window, number_by_range_partition)

    def running(self, order: Order, **value_cols: ColumnLike) -> SkewAwareGroups:
        """Add a cumulative sum of each value column within its group, including the current row."""
        running_window = (
            Window.partitionBy(*self.keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        totals = {
            name: F.sum(as_column(column)).over(running_window)
            for name, column in value_cols.items()
        }
        return self.transform(
            lambda rows: rows.withColumns(totals),
            lambda rows: running_totals(rows, order, value_cols, self.keys),
        )

    def joined(self, lookup_df: DataFrame) -> SkewAwareGroups:
        """Left-join a lookup table with unique keys, without reshuffling rows already partitioned by a window.

        Only the lookup table is shuffled, and its rows for the few heavy keys are broadcast.
        """
        keys = list(self.keys)

        def broadcast_join(rows: DataFrame) -> DataFrame:
            return rows.join(
                broadcast(
                    _align_key_types(lookup_df, rows, keys).filter(self.is_heavy)
                ),
                keys,
                "left",
            )

        return self.transform(
            lambda rows: rows.join(lookup_df, keys, "left"), broadcast_join
        )

    def _with_heavy_totals(
        self, rows: DataFrame, aggregates: dict[str, Column]
    ) -> DataFrame:
        return join_small_summary(
            rows, rows.groupBy(*self.keys).agg(*alias_columns(aggregates)), self.keys
        )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, n: int, name: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows per group, with a one-based rank in column ``name``.

    Spark limits each group to ``n`` rows per input split before the shuffle. For inputs with many splits,
    heavy groups go through an additional salted top-N pass before the final ranking in a single task.
    """
    spark = rows.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        numbered_df = SkewAwareGroups.of(rows, *keys).numbered(order, name).rows()
        return numbered_df.filter(col(name) < n).withColumn(
            name, (col(name) + 1).cast("int")
        )

    def take_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return df.withColumn(name, rank).filter(col(name) <= n)

    def take_top_n_per_salt(heavy_df: DataFrame) -> DataFrame:
        salted_df = heavy_df.withColumn(
            "_salt", pmod(spark_partition_id(), lit(get_shuffle_partitions(spark)))
        )
        return take_top_n(salted_df, *keys, "_salt").drop("_salt", name)

    if estimate_source_bytes(rows) > LARGE_INPUT_BYTES.of(spark):
        rows = (
            SkewAwareGroups.of(rows, *keys)
            .transform(lambda df: df, take_top_n_per_salt)
            .rows()
        )
    return take_top_n(rows, *keys)


def latest_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per group, with optional group aggregates. Uses partial aggregation before the shuffle."""
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    latest_row = max_by(struct(*value_cols), struct(*order)).alias("_newest")
    return (
        rows.groupBy(*keys)
        .agg(latest_row, *alias_columns(aggregates))
        .select(*keys, "_newest.*", *aggregates)
    )


def combine_summaries(summaries: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine the columns of DataFrames that have one row per key, or a single row each, without a join."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    columns = [
        first(name, ignorenulls=True).alias(name)
        for name in union_df.columns
        if name not in keys
    ]
    return union_df.groupBy(*keys).agg(*columns)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
    row_weight: int = 1,
) -> DataFrame:
    """Join to a lookup table with unique keys. Supports ``left``, ``inner``, ``semi`` and ``anti`` joins.

    Spark broadcasts a small lookup table. For a large one, heavy keys are salted and only their lookup
    rows are replicated. If ``rows`` is expensive to compute, pass its materialized source as ``probe``
    to use for skew detection instead.
    """
    keys = [on] if isinstance(on, str) else list(on)
    is_heavy = (
        None
        if is_auto_broadcastable(lookup_df)
        else skewed_key_condition(rows if probe is None else probe, keys, row_weight)
    )
    if is_heavy is None:
        return rows.join(lookup_df, keys, how)
    num_salts = min(get_shuffle_partitions(rows.sparkSession) * 4, _MAX_JOIN_SALTS)
    salt_col = unique_column_name(rows, "_salt")
    salted_df = rows.withColumn(
        salt_col, when(is_heavy, _salt(rows, num_salts)).otherwise(0)
    )
    max_salt_df = _align_key_types(lookup_df, rows, keys).withColumn(
        salt_col, when(is_heavy, num_salts - 1).otherwise(0)
    )
    replicated_df = max_salt_df.withColumn(
        salt_col, explode(sequence(lit(0), salt_col))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)
