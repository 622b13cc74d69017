"""Uniform and in-batch negative sampling for contrastive training."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    get,
    inline_outer,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
)

from seqrec.functions.arrays import PADDING_ID, drop_head
from seqrec.functions.batches import from_matrix, slice_batches, with_columns
from seqrec.functions.columns import ColumnLike, as_column, struct_of
from seqrec.functions.randomness import DEFAULT_SEED, bit_streams, random_bits
from seqrec.functions.vectors import l2_normalize
from seqrec.operators.batching import assign_batches
from seqrec.operators.embeddings import embedding_lookup
from seqrec.operators.ordering import number_rows
from seqrec.operators.sequences import SequenceLayout, collect_lists
from seqrec.operators.vector_table import extended_schema
from seqrec.runtime import BROADCAST_BYTES, with_columns_no_inline, repartition_if_small

_DRAWS_PER_STEP = 1 << 16


def mask_collisions(negative_ids: ColumnLike, positive_id: ColumnLike) -> Column:
    """Return a boolean mask of the negative IDs that equal the positive ID."""
    return transform(
        negative_ids, lambda negative_id: negative_id == as_column(positive_id)
    )


def _sample_catalog_indices(seeds: pa.Array, num_samples: int, size: int) -> np.ndarray:
    if not size:
        raise ValueError("Negatives can't be drawn from an empty catalog")
    return (bit_streams(seeds.to_numpy(), num_samples) % np.uint64(size)).view(np.int64)


def sample_negatives_uniform(
    df: DataFrame,
    keys: Sequence[str],
    positive_col: str | None,
    catalog: DataFrame,
    num_negatives: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``negative_ids``, an array of ``num_negatives`` catalog item IDs sampled uniformly with replacement.

    If ``positive_col`` is given, a ``collisions`` array flags the negatives that equal the positive.
    Each sample is an index into the sorted catalog. The IDs are broadcast if they fit the broadcast limit.
    Otherwise they are joined on the index, which is not skewed because sampling is uniform.
    """
    ids_df = catalog.select("item_id")
    catalog_size = ids_df.count()
    row_seed = random_bits(seed, "negatives", *keys)
    if catalog_size * 8 > BROADCAST_BYTES.of(df.sparkSession):

        def sample_indices(seeds: pa.Array) -> pa.Array:
            return from_matrix(
                _sample_catalog_indices(seeds, num_negatives, catalog_size)
            )

        samples_df = df.select(
            *keys,
            posexplode(arrow_udf(sample_indices, "array<bigint>")(row_seed)).alias(
                "draw_no", "place"
            ),
        )
        matched_df = samples_df.join(
            number_rows(ids_df, ["item_id"], "place").rows, "place"
        )
        negatives_df = collect_lists(
            matched_df, keys, SequenceLayout(["draw_no"], {"negative_ids": "item_id"})
        )
        joined_df = df.join(negatives_df, list(keys)).select(
            *df.columns, "negative_ids"
        )
        return (
            joined_df.withColumn(
                "collisions", mask_collisions("negative_ids", positive_col)
            )
            if positive_col
            else joined_df
        )

    broadcast_ids = df.sparkSession.sparkContext.broadcast(
        np.sort(ids_df.toArrow()["item_id"].to_numpy())
    )

    def add_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _DRAWS_PER_STEP // num_negatives):
            negatives = broadcast_ids.value[
                _sample_catalog_indices(batch["_bits"], num_negatives, catalog_size)
            ]
            columns = {"negative_ids": from_matrix(negatives)}
            if positive_col:
                columns["collisions"] = from_matrix(
                    negatives == batch[positive_col].to_numpy()[:, None]
                )
            yield with_columns(batch.drop_columns("_bits"), columns)

    extra_fields = "negative_ids array<bigint>" + (
        ", collisions array<boolean>" if positive_col else ""
    )
    schema = extended_schema(df, df.columns, extra_fields)
    return (
        repartition_if_small(df, *keys)
        .withColumn("_bits", row_seed)
        .mapInArrow(add_negatives, schema)
    )


def dedup_ids(id_lists: ColumnLike) -> Column:
    """Flatten and deduplicate a batch's ID arrays, drop the padding ID and sort in ascending order."""
    return sort_array(array_remove(array_distinct(flatten(id_lists)), PADDING_ID))


def batch_pools(
    windows: DataFrame, items: DataFrame, width: int, batch_size: int = 128
) -> DataFrame:
    """Return each training batch's distinct items with their L2-normalized ``embedding``, or zeros if missing."""
    batches = assign_batches(windows, ["user_id"], batch_size).groupBy("batch_no")
    pools = batches.agg(collect_list("item_ids").alias("lists"))
    batch_items = pools.select("batch_no", explode(dedup_ids("lists")).alias("item_id"))
    normalized_items = items.withColumn("vector", l2_normalize("vector"))
    return embedding_lookup(
        batch_items, normalized_items, "item_id", "embedding", width
    ).select(*batch_items.columns, "embedding")


def sample_negatives_in_batch(
    windows: DataFrame, batch_size: int = 128, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one negative for each positive in ``item_ids`` from the distinct items in the user's batch."""
    members = collect_list(struct("user_id", "item_ids")).alias("members")
    batches = (
        assign_batches(windows, ["user_id"], batch_size)
        .groupBy("batch_no")
        .agg(members)
    )
    batches = with_columns_no_inline(
        batches, pool=dedup_ids("members.item_ids")
    ).filter(F.size("pool") > 0)

    def sample_for_user(user: Column) -> Column:
        def sample_negative(positive_id: Column, position: Column) -> Column:
            index = pmod(
                random_bits(seed, "in_batch", user["user_id"], position), F.size("pool")
            ).cast("int")
            negative_id = get("pool", index)
            return struct_of(
                user_id=user["user_id"],
                position=position,
                positive_id=positive_id,
                negative_id=negative_id,
            )

        return transform(drop_head(user["item_ids"], 1), sample_negative)

    samples_df = batches.select(
        "batch_no",
        F.size("pool").alias("pool_size"),
        flatten(transform("members", sample_for_user)).alias("draws"),
    )
    return (
        samples_df.select("batch_no", "pool_size", inline_outer("draws"))
        .filter(col("positive_id") != PADDING_ID)
        .select(
            "user_id", "position", "batch_no", "pool_size", "positive_id", "negative_id"
        )
        .withColumn("collision", col("negative_id") == col("positive_id"))
    )
