"""Look up embeddings and combine them with model parameters supplied as DataFrames."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    least,
    lit,
    transform,
)

from seqrec.functions.arrays import drop_tail, gather_last
from seqrec.functions.batches import (
    from_matrix,
    from_ragged,
    segment_sums,
    to_matrix,
    to_ragged,
    with_columns,
)
from seqrec.functions.columns import trunc_div
from seqrec.functions.times import MAX_POSITION_INDEX, BucketRule, time_bucket
from seqrec.functions.vectors import add, dot
from seqrec.operators.groups import SkewAwareGroups, lookup_join
from seqrec.operators.sequences import SequenceLayout, collect_lists
from seqrec.operators.vector_table import VectorBlock, VectorTable, extended_schema
from seqrec.runtime import repartition_if_small

# An encoder adds a ``vector`` column to a DataFrame with ``history`` and ``timestamps`` arrays. Its second argument
# lists the key columns that identify a row.
Encoder = Callable[[DataFrame, Sequence[str]], DataFrame]

MAX_PARAMETER_ROWS = 16_384


def parameter_matrix(tensor: DataFrame) -> np.ndarray:
    """Collect a small parameter table of ``row_no`` and ``weights`` into a matrix for use inside tasks."""
    rows = (
        tensor.select("row_no", "weights")
        .limit(MAX_PARAMETER_ROWS + 1)
        .toArrow()
        .sort_by("row_no")
    )
    if not len(rows) or rows["row_no"].to_pylist() != list(
        range(min(len(rows), MAX_PARAMETER_ROWS))
    ):
        raise ValueError(
            f"A parameter matrix needs the rows 0, 1, ... and at most {MAX_PARAMETER_ROWS} of them"
        )
    return to_matrix(rows["weights"], len(rows["weights"][0]))


def embedding_lookup(
    df: DataFrame,
    table: DataFrame,
    id_col: str,
    output_col: str,
    width: int,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add the embedding of each row's ``id_col`` as ``output_col``. Padding and unknown ids get a zero vector.

    The table is broadcast if its measured size fits the limit, which preserves the input's partitioning and order.
    """
    vectors = table.filter(col("item_id") != 0).select(
        col("item_id").alias(id_col), col("vector").alias(output_col)
    )
    zeros = array_repeat(lit(0).cast("float"), width)
    if VectorTable(table).is_broadcast:
        embedded = df.join(broadcast(vectors), id_col, "left")
    else:
        embedded = lookup_join(df, vectors, id_col, probe=probe)
    return embedded.withColumn(output_col, coalesce(output_col, zeros))


def compose_position_time_vectors(
    events: DataFrame,
    item_embeddings: DataFrame,
    position_embeddings: DataFrame,
    time_embeddings: DataFrame,
    width: int,
    time_scale: str | BucketRule = "sqrt",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Build encoder inputs for users' recent events: the scaled item embedding plus position and time embeddings."""
    user_window = Window.partitionBy("user_id")
    indexed = events.select(
        "user_id",
        (F.max("recency").over(user_window) - col("recency")).alias("position"),
        "movie_id",
        least("recency", lit(MAX_POSITION_INDEX)).alias("position_index"),
        time_bucket(
            "unix_timestamp", F.max("unix_timestamp").over(user_window), time_scale
        ).alias("time_bucket"),
    )
    embedded = embedding_lookup(
        repartition_if_small(indexed, "user_id"),
        item_embeddings,
        "movie_id",
        "_item",
        width,
        probe,
    )
    for table, key, name in (
        (position_embeddings, "position_index", "_position"),
        (time_embeddings, "time_bucket", "_time"),
    ):
        bounded_table = table.toDF(key, name).filter(
            col(key).between(0, MAX_PARAMETER_ROWS)
        )
        embedded = embedded.join(broadcast(bounded_table), key, "left")
    return embedded.select(
        *indexed.columns,
        add(add("_item", "_position", math.sqrt(width)), "_time").alias("vector"),
    )


def linear_layers(tensor: DataFrame, num_outputs: int, group_col: str) -> DataFrame:
    """Build a ``matrix`` and ``bias`` per group of ``num_outputs`` consecutive rows. Each row's last value is its bias."""
    layer_rows = tensor.select(
        trunc_div("row_no", num_outputs).cast("int").alias(group_col),
        "row_no",
        drop_tail("weights", 1).alias("row"),
        gather_last("weights").alias("offset"),
    )
    return collect_lists(
        layer_rows,
        [group_col],
        SequenceLayout(["row_no"], {"matrix": "row", "bias": "offset"}),
    )


def segment_linear_score(df: DataFrame, layers: DataFrame, group_col: str) -> DataFrame:
    """Apply each group's linear layer to ``vector``, adding ``products`` (without bias) and ``scores`` (with bias)."""
    scored = lookup_join(df, layers, group_col).withColumn(
        "products", transform("matrix", lambda row: dot(row, "vector"))
    )
    return scored.withColumn("scores", add("products", "bias")).drop("matrix", "bias")


def segment_add(
    data: DataFrame | SkewAwareGroups,
    offsets: DataFrame,
    group_col: str,
    missing_as_zero: bool = False,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add each group's ``vector`` in ``offsets`` to the vector of every row in that group.

    Rows with no matching offset get null, or keep their original vector if ``missing_as_zero`` is set.
    A :class:`SkewAwareGroups` input keyed by ``group_col`` is joined on its existing partitions to avoid
    shuffling its vectors.
    """
    offsets = offsets.withColumnRenamed("vector", "_offset")
    if isinstance(data, SkewAwareGroups):
        if data.keys != (group_col,):
            raise ValueError(
                f"The rows are grouped by {data.keys}, not by {group_col!r}"
            )
        joined = data.joined(offsets).rows()
        columns = data.light.columns
    else:
        joined = lookup_join(data, offsets, group_col, probe=probe)
        columns = data.columns
    total = add("vector", "_offset")
    return joined.withColumn(
        "vector", coalesce(total, "vector") if missing_as_zero else total
    ).select(*columns)


def mean_encoder(table: VectorTable, decay: float = 1.0) -> Encoder:
    """Build an encoder that mean-pools a history's item vectors, returning null if none are in the table.

    A ``decay`` below 1 applies exponential decay: each step back from the latest entry multiplies the weight by it.
    """

    def kernel(batch: pa.RecordBatch, block: VectorBlock) -> pa.RecordBatch:
        history = to_ragged(batch["history"])
        matched, vector_indices = block.locate(history.values)
        row_indices = history.owners[matched]
        lengths = np.bincount(row_indices, minlength=batch.num_rows)
        weights = decay ** (
            history.lengths[row_indices] - 1.0 - history.places[matched]
        )
        weights /= segment_sums(weights, lengths)[row_indices]
        means = segment_sums(block.vectors[vector_indices] * weights[:, None], lengths)
        return with_columns(batch, {"vector": from_matrix(means, missing=lengths == 0)})

    def encode(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        schema = extended_schema(df, df.columns, "vector array<double>")
        return table.map_with_named(df, keys, "history", kernel, schema)

    return encode


def item_logits(
    df: DataFrame,
    keys: Sequence[str],
    table: VectorTable,
    ids_col: str,
    output_col: str,
) -> DataFrame:
    """Add an array of dot products between each row's ``vector`` and the vectors of the items in ``ids_col``."""
    width = table.width

    def kernel(batch: pa.RecordBatch, block: VectorBlock) -> pa.RecordBatch:
        ids = to_ragged(batch[ids_col])
        products = np.einsum(
            "pd,pd->p",
            to_matrix(batch["vector"], width)[ids.owners],
            block.gather(ids.values),
        )
        return with_columns(batch, {output_col: from_ragged(products, ids.lengths)})

    return table.map_with_named(
        df,
        keys,
        ids_col,
        kernel,
        extended_schema(df, df.columns, f"{output_col} array<double>"),
    )
