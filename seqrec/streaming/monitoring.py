"""Streaming jobs that monitor user activity, model quality and endpoint health.

These stateful aggregations use partial aggregation before the shuffle, and each micro-batch writes only
the rows it changed. No watermark is set, because arbitrarily late events must still be counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    get,
    lit,
    pmod,
    to_date,
    try_divide,
    try_subtract,
    when,
)

from seqrec.functions.columns import floor_div, alias_columns
from seqrec.functions.times import DAY_MS, HOUR_MS
from seqrec.operators.metrics import (
    binary_accuracy,
    binary_sums,
    normalized_entropy,
    scored_rows,
    squared_error,
)
from seqrec.sources.serving_lines import parse_endpoint_calls
from seqrec.streaming.upserts import (
    AVAILABLE_NOW,
    StreamingTable,
    Trigger,
    upsert_stream,
)


def period_activity_stream(
    events: DataFrame,
    root: str,
    period_ms: int = DAY_MS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingTable:
    """Maintain exact ``active_users`` and ``events`` counts per period.

    The state holds a running event count per period and user, which is emitted alongside each micro-batch's events.
    A user is new to a period if their event count in the batch equals their running total.
    """
    period_events = events.select(
        floor_div("time_ms", period_ms).alias("period"),
        "user_id",
        lit(1).alias("events"),
    )
    totals = period_events.groupBy("period", "user_id").agg(count("*").alias("total"))
    state = totals.unionByName(period_events, allowMissingColumns=True)

    def merge_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("period").agg(
            F.sum("active_users").alias("active_users"), F.sum("events").alias("events")
        )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        is_new_user = (
            (F.sum("events") == F.max("total")).cast("int").alias("active_users")
        )
        return merge_counts(
            batch_df.groupBy("period", "user_id").agg(
                is_new_user, F.sum("events").alias("events")
            )
        )

    return upsert_stream(
        state, root, ["period"], aggregate_batch, merge_counts, trigger
    )


def streaming_metrics(
    predictions: DataFrame, root: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingTable:
    """Maintain model quality metrics per task and ``span``, which is either a date or ``lifetime`` for all dates."""
    keys = ["phase", "task", "task_type", "span"]
    spans = array(to_date("logged_at").cast("string"), lit("lifetime"))
    sums = {
        **binary_sums(),
        "weight": F.sum("weight"),
        "squared_error": F.sum(col("weight") * squared_error()),
    }
    is_binary = col("task_type") == "binary"
    metrics = {
        "ne": when(is_binary, normalized_entropy()),
        "accuracy": when(is_binary, binary_accuracy()),
        "mse": when(
            col("task_type") == "regression", try_divide("squared_error", "weight")
        ),
    }
    state = (
        scored_rows(predictions)
        .withColumn("span", explode(spans))
        .groupBy(*keys)
        .agg(*alias_columns(sums))
    )
    return upsert_stream(
        state.select(*keys, "n", *alias_columns(metrics)), root, keys, trigger=trigger
    )


def endpoint_health_stream(
    lines: DataFrame, root: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingTable:
    """Maintain each endpoint's hourly call count, latency and cache hit rate. Malformed lines are skipped."""

    def get_metric_value(name: str) -> Column:
        return get(F.filter("metrics", lambda metric: metric["metric"] == name), 0)[
            "value"
        ]

    keys = ["endpoint", "hour_start_ms"]
    calls = parse_endpoint_calls(lines).select(
        "endpoint",
        try_subtract("time_ms", pmod("time_ms", lit(HOUR_MS))).alias("hour_start_ms"),
        get_metric_value("TotalLatencyMs").alias("latency"),
        get_metric_value("CacheHit").alias("cache_hit"),
    )
    aggregations = {
        "calls": count("*"),
        "mean_latency_ms": avg("latency"),
        "max_latency_ms": F.max("latency"),
        "cache_hit_rate": avg("cache_hit"),
    }
    return upsert_stream(
        calls.groupBy(*keys).agg(*alias_columns(aggregations)),
        root,
        keys,
        trigger=trigger,
    )
