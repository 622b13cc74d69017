"""Assign samples to batches and worker shards, and compute row indices and offsets for flat tensors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    posexplode,
    transform,
    when,
)

from seqrec.functions.arrays import offsets
from seqrec.functions.columns import ColumnLike, trunc_div, struct_of
from seqrec.functions.randomness import DEFAULT_SEED, random_bits
from seqrec.operators.groups import SkewAwareGroups, lookup_join
from seqrec.operators.ordering import number_rows, repeat_rows, running_totals
from seqrec.operators.sequences import SequenceLayout, collect_lists
from seqrec.runtime import with_columns_no_inline, materialize, materialize_measured


def assign_batches(
    df: DataFrame, order_by: Sequence[str], batch_size: int
) -> DataFrame:
    """Add ``batch_no``, grouping consecutive rows in the given order into batches."""
    return number_rows(df, order_by, "batch_no").rows.withColumn(
        "batch_no", trunc_div("batch_no", batch_size)
    )


def dense_batches(
    users: DataFrame,
    epochs: Sequence[int],
    num_workers: int,
    batch_size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Reshuffle users for each epoch and assign them to workers round-robin, dropping the remainder."""
    copies = users.select(
        "user_id", posexplode(lit(list(epochs))).alias("epoch_no", "epoch")
    )
    shuffled, size = number_rows(
        copies,
        ["epoch_no", random_bits(seed, "epoch", "epoch", "user_id"), "user_id"],
        "row_no",
    )
    epoch_size = size // len(epochs)
    index_in_epoch = col("row_no") - col("epoch_no").cast("bigint") * epoch_size
    index_in_worker = trunc_div(index_in_epoch, num_workers)
    return shuffled.filter(index_in_worker < epoch_size // num_workers).select(
        "epoch",
        (index_in_epoch % num_workers).cast("int").alias("worker"),
        trunc_div(index_in_worker, batch_size).alias("batch_no"),
        (index_in_worker % batch_size).cast("int").alias("slot"),
        "user_id",
    )


def block_split(users: DataFrame, num_blocks: int, train_fraction: float) -> DataFrame:
    """Split users, in id order, into equal blocks and each block into ``train`` and ``test``; the remainder is ``unused``.

    Adds ``row_index``, ``split``, ``split_index`` (the index within the split) and ``split_size`` (its row count).
    """
    numbered, num_users = number_rows(users, ["user_id"], "row_index")
    block_size = num_users // num_blocks
    train_size = round(train_fraction * block_size)
    block = trunc_div("row_index", max(block_size, 1))
    offset = col("row_index") % max(block_size, 1)

    def choose_by_split(train: Column | str, test: Column | str) -> Column:
        return when(
            col("row_index") < num_blocks * block_size,
            when(offset < train_size, train).otherwise(test),
        )

    split_rows_per_block = choose_by_split(
        lit(train_size), lit(block_size - train_size)
    ).cast("bigint")
    return numbered.withColumns(
        {
            "split": coalesce(choose_by_split("train", "test"), lit("unused")),
            "split_index": block * split_rows_per_block
            + choose_by_split(offset, offset - train_size),
            "split_size": split_rows_per_block * num_blocks,
        }
    )


def chunk_shards(
    split_df: DataFrame, num_workers: int, epoch: int = 0, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each ``worker`` an equal contiguous chunk of every split, with ``read_order`` reshuffled each epoch."""
    chunk_size = trunc_div("split_size", num_workers)
    worker = when(
        col("split_index") < chunk_size * num_workers,
        trunc_div("split_index", greatest(chunk_size, lit(1))),
    )
    assigned = split_df.withColumn("worker", worker.cast("int")).drop(
        "split_index", "split_size"
    )
    order_by = [random_bits(seed, "read_order", epoch, "worker", "user_id"), "user_id"]
    shuffled = (
        SkewAwareGroups.of(assigned, "split", "worker")
        .numbered(order_by, "read_order")
        .rows()
    )
    return shuffled.withColumn(
        "read_order", when(isnotnull("worker"), col("read_order"))
    )


def keyed_batch(
    samples: DataFrame, features: Mapping[str, ColumnLike], batch_size: int
) -> DataFrame:
    """Transpose per-user arrays into one row per batch and feature, with ``lengths``, ``offsets`` and ``flat_values``."""
    structs = [
        struct_of(feature=lit(name), values=values) for name, values in features.items()
    ]
    per_user = assign_batches(samples, ["user_id"], batch_size).select(
        "batch_no", "user_id", inline(array(*structs))
    )
    batches = collect_lists(
        per_user,
        ["batch_no", "feature"],
        SequenceLayout(["user_id"], {"lists": "values"}),
    )
    lengths = transform("lists", lambda values: F.size(values))
    return batches.select(
        "batch_no",
        "feature",
        lengths.alias("lengths"),
        offsets(lengths).alias("offsets"),
        flatten("lists").alias("flat_values"),
    )


def keyed_batch_segments(
    segments: DataFrame, features: Mapping[str, ColumnLike], batch_size: int
) -> DataFrame:
    """Return each segment's ``values`` and their ``offset`` in the flat array.

    This variant of :func:`keyed_batch` supports user sequences of any length.
    """
    keys = ["user_id", "first_position"]
    users = segments.filter(col("first_position") == 0).select("user_id")
    structs = [
        struct_of(feature=lit(name), values=values) for name, values in features.items()
    ]
    segment_features = segments.select(*keys, inline(array(*structs)))
    sizes = segment_features.select(
        *keys, "feature", F.size("values").alias("size")
    ).filter(col("size") > 0)
    sizes = materialize(
        lookup_join(
            sizes,
            assign_batches(users, ["user_id"], batch_size),
            "user_id",
            probe=segments,
        ),
        "sizes",
    )
    end_offsets = (
        SkewAwareGroups.of(sizes, "batch_no", "feature")
        .running(keys, end="size")
        .rows()
    )
    offset = (col("end") - col("size")).alias("offset")
    return segment_features.join(end_offsets, [*keys, "feature"]).select(
        "batch_no", "feature", *keys, offset, "values"
    )


def transpose_grid(
    df: DataFrame, order_col: str, arrays_col: str, num_columns: int
) -> DataFrame:
    """Transpose rows of ``num_columns`` arrays each, as a distributed version of :func:`jagged_transpose`.

    Returns one row per cell with its ``column``, ``values`` and ``length``. ``source_offset`` is the number of
    preceding values in row-major order, and ``transposed_offset`` is the number in column-major order.
    """
    sizes = {f"_through_{i}": F.size(col(arrays_col)[i]) for i in range(num_columns)}
    df, totals = materialize_measured(
        df, "grid", *[F.sum(size) for size in sizes.values()]
    )
    column_starts = lit(list(accumulate((total or 0 for total in totals), initial=0)))
    prefix_sums = [col(name) - size for name, size in sizes.items()]
    starts = {
        "_above": array(*prefix_sums),
        "_start": sum(prefix_sums),
        "_in_row": offsets(array(*sizes.values())),
    }
    with_offsets = with_columns_no_inline(
        running_totals(df, [order_col], sizes), **starts
    )
    cells = with_offsets.select(
        order_col, *starts, posexplode(arrays_col).alias("column", "values")
    )
    return cells.select(
        "column",
        order_col,
        "values",
        F.size("values").alias("length"),
        (col("_start") + get("_in_row", "column")).alias("source_offset"),
        (get(column_starts, "column") + get("_above", "column")).alias(
            "transposed_offset"
        ),
    )


def sequence_offsets(events: DataFrame) -> DataFrame:
    """Compute each user's start and end offsets in the concatenation of all sequences, ordered by user id."""
    lengths = events.groupBy("user_id").agg(count("*").alias("length"))
    return running_totals(
        lengths, ["user_id"], {"users": 1, "end_offset": "length"}
    ).select(
        "user_id",
        (col("users") - 1).alias("row_index"),
        "length",
        (col("end_offset") - col("length")).alias("start_offset"),
        "end_offset",
    )


def sort_pairs(df: DataFrame, key: str, tiebreaker: str) -> DataFrame:
    """Add each row's stable sort position by ascending and by descending key, using a single sort."""
    ascending, num_rows = number_rows(df, [key, tiebreaker], "ascending_position")
    shift = num_rows - 1 - F.max("ascending_position") - F.min("ascending_position")
    with_shift = lookup_join(
        ascending, ascending.groupBy(key).agg(shift.alias("shift")), key, "inner"
    )
    descending_position = (col("ascending_position") + col("shift")).alias(
        "descending_position"
    )
    return with_shift.select(*ascending.columns, descending_position)


def select_and_repeat(
    index: DataFrame, order_col: str, table: DataFrame, key: str, repeats: int
) -> DataFrame:
    """Select table rows by an ordered index, repeat each one, and number the result as ``row_no``.

    Only the narrow index is sorted; the table's columns are joined afterwards.
    """
    matched = number_rows(
        lookup_join(index.select(order_col, key), table.select(key), key, "semi"),
        [order_col],
        "row_no",
    ).rows
    copies = repeat_rows(lookup_join(matched, table, key, "inner"), repeats, "copy_no")
    return copies.select(
        (col("row_no") * repeats + col("copy_no")).alias("row_no"),
        order_col,
        "copy_no",
        *table.columns,
    )
