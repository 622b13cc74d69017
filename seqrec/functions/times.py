"""Position and time features that a model uses to look up recency embeddings."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    ln,
    pmod,
    sqrt,
    timestamp_millis,
    timestamp_seconds,
    try_subtract,
    when,
)

from seqrec.functions.columns import ColumnLike, as_column, clamp, trunc_div

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# Sizes and constants of the recency features. Trained embedding tables depend on these exact values.
MAX_POSITION_INDEX = 8191
MAX_TIME_BUCKET = 2048
TIME_BUCKET_SECONDS = 60
MAX_GAP_BUCKET = 128
GAP_BUCKET_STEP = 0.301
FULL_TURN = 2 * 3.14

BucketRule = Callable[[Column], Column]
TIME_SCALES: dict[str, BucketRule] = {"sqrt": sqrt, "log": ln}


def epoch_to_timestamp(value: ColumnLike, unit: str = "s") -> Column:
    """Convert epoch seconds (``s``) or milliseconds (``ms``) to a timestamp."""
    if unit not in ("s", "ms"):
        raise ValueError(f"unit must be 's' or 'ms', not {unit!r}")
    return timestamp_seconds(value) if unit == "s" else timestamp_millis(value)


def elapsed(start: ColumnLike, end: ColumnLike) -> Column:
    """Return ``end - start`` as a double, even for invalid timestamps whose difference overflows a bigint."""
    start, end = as_column(start), as_column(end)
    return coalesce(try_subtract(end, start).cast("double"), end.cast("double") - start)


def time_bucket(
    event_time: ColumnLike,
    query_time: ColumnLike,
    scale: str | BucketRule = "sqrt",
    largest: int = MAX_TIME_BUCKET,
) -> Column:
    """Bucket an event's age in minutes on a ``sqrt`` or ``log`` scale, or with a custom scaling function."""
    if isinstance(scale, str):
        if scale not in TIME_SCALES:
            raise ValueError(
                f"Unknown time scale {scale!r}; choose from {sorted(TIME_SCALES)}"
            )
        scale = TIME_SCALES[scale]
    age_minutes = (
        greatest(elapsed(event_time, query_time), lit(1e-6)) / TIME_BUCKET_SECONDS
    )
    return clamp(scale(age_minutes), 0, largest).cast("int")


def log_gap_bucket(gaps: np.ndarray, largest: int = MAX_GAP_BUCKET) -> np.ndarray:
    """Bucket a matrix of time gaps by absolute value on a log scale."""
    return np.minimum(
        np.log(np.maximum(np.abs(gaps), 1)) / GAP_BUCKET_STEP, largest
    ).astype(np.int32)


def position_index(
    position: ColumnLike,
    sequence_length: ColumnLike,
    targets: ColumnLike = 0,
    context: int = 0,
    interleaved: bool = False,
    largest: int = MAX_POSITION_INDEX,
) -> Column:
    """Index a position by its distance from the targets, which share one index. Context positions are unchanged.

    ``sequence_length`` covers the entire model sequence: context, history and targets.
    """
    position = as_column(position)
    first_target = as_column(sequence_length) - as_column(targets) * (
        2 if interleaved else 1
    )
    distance = least(greatest(first_target - position, lit(0)) + context, lit(largest))
    return when(position < context, position).otherwise(distance).cast("int")


class CyclicalEncoding(NamedTuple):
    step: Column
    cos: Column
    sin: Column


def encode_cyclical_time(
    time: ColumnLike, unit: int, units_per_cycle: int
) -> CyclicalEncoding:
    """Encode a time's position within a cycle, such as the hour of day, as a step with its cosine and sine."""
    step = trunc_div(pmod(as_column(time), lit(unit * units_per_cycle)), unit).cast(
        "int"
    )
    angle = step / units_per_cycle * FULL_TURN
    return CyclicalEncoding(step, F.cos(angle), F.sin(angle))
