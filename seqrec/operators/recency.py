"""Position indices and time buckets for each slot in a user's rating sequence."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, size, when

from seqrec.functions.batches import Ragged, from_ragged, slice_batches
from seqrec.functions.times import (
    TIME_SCALES,
    log_gap_bucket,
    position_index,
    time_bucket,
)
from seqrec.operators.groups import SkewAwareGroups
from seqrec.runtime import repartition_if_small

_USERS_PER_BATCH = 64


def slot_buckets(ratings: DataFrame, num_targets: int) -> DataFrame:
    """Compute the ranker's position indices and time buckets for users with more than ``num_targets`` entries.

    Slot 0 is a context slot with timestamp 0, followed by the user's entries. Entries with the same
    timestamp get the same buckets in any order, so the sort needs no tiebreaker.
    """
    entries = (
        SkewAwareGroups.of(ratings.select("user_id", "unix_timestamp"), "user_id")
        .numbered(
            ["unix_timestamp"],
            "position",
            length=count("*"),
            query_time=F.max("unix_timestamp"),
        )
        .rows()
        .filter(col("length") > num_targets)
    )
    entry_slot = col("position") + 1
    slots = entries.withColumn(
        "slot",
        explode(
            when(entry_slot == 1, array(lit(0), entry_slot)).otherwise(
                array(entry_slot)
            )
        ),
    )
    timestamp = when(col("slot") == 0, 0).otherwise(col("unix_timestamp"))
    return slots.select(
        "user_id",
        "slot",
        position_index("slot", col("length") + 1, num_targets, context=1).alias(
            "position_index"
        ),
        *[
            time_bucket(timestamp, "query_time", scale).alias(f"{scale}_bucket")
            for scale in TIME_SCALES
        ],
    )


def _gaps(timestamps: np.ndarray) -> np.ndarray:
    if int(timestamps.max()) - int(timestamps.min()) > np.iinfo(np.int64).max:
        timestamps = timestamps.astype(object)
    return (timestamps[1:, None] - timestamps[:-1]).astype(np.float64)


def gap_buckets(
    sequences: DataFrame, bucket_fn: Callable[[np.ndarray], np.ndarray] = log_gap_bucket
) -> DataFrame:
    """For each history position, apply ``bucket_fn`` to the time deltas between the next entry and every history entry.

    The result is an attention bias and must match the model's history length, so truncate sequences first.
    Each user's deltas form a small matrix, which NumPy buckets much faster than a Spark higher-order function.
    """

    def bucketize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _USERS_PER_BATCH):
            matrices = [
                bucket_fn(_gaps(times)).ravel()
                for times in batch["timestamps"].to_numpy(zero_copy_only=False)
            ]
            lengths = batch["timestamps"].value_lengths().to_numpy() - 1
            user_ids = Ragged(np.repeat(batch["user_id"].to_numpy(), lengths), lengths)
            buckets = from_ragged(
                np.concatenate(matrices).astype(np.int32), lengths[user_ids.owners]
            )
            yield pa.record_batch(
                {
                    "user_id": user_ids.values,
                    "position": user_ids.places.astype(np.int32),
                    "buckets": buckets,
                }
            )

    with_history = sequences.select("user_id", "timestamps").filter(
        size("timestamps") > 1
    )
    return repartition_if_small(with_history, "user_id").mapInArrow(
        bucketize_batches, "user_id bigint, position int, buckets array<int>"
    )
