"""Replay stored tables through the streaming jobs and return their output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seqrec.functions.columns import trunc_div
from seqrec.operators.periods import DEFAULT_LAYOUT, block_rows
from seqrec.runtime import materialize, new_scratch_path
from seqrec.sources.period_lines import scan_period_blocks
from seqrec.sources.tables import SCHEMAS, read_table, table_path
from seqrec.streaming import histories, monitoring
from seqrec.streaming.replay import REPLAY_BATCHES, read_file_stream, replay_table


def _read_table_as_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return replay_table(spark, table_path(data_dir, table_name), SCHEMAS[table_name])


def stream_period_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay period blocks in ordered batches and emit point-in-time samples incrementally."""
    root = new_scratch_path(spark, "period_samples")
    users = scan_period_blocks(read_table(spark, data_dir, "period_lines")).accepted
    blocks = materialize(block_rows(users).drop("shard"), "blocks")
    for batch_index in range(REPLAY_BATCHES):
        batch_df = blocks.filter(
            trunc_div(col("block") * REPLAY_BATCHES, DEFAULT_LAYOUT.blocks)
            == batch_index
        )
        batch_df.write.mode("append").parquet(f"{root}/inbox")
        sample_stream = histories.start_period_sample_stream(
            read_file_stream(spark, f"{root}/inbox", histories.BLOCK_SCHEMA), root
        )
        sample_stream.query.awaitTermination()
    return sample_stream.table.read()


def stream_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's latest 200 ratings and total rating count from a stream of ratings."""
    ratings = _read_table_as_stream(spark, data_dir, "ratings")
    return histories.recent_ratings_stream(
        ratings, new_scratch_path(spark, "user_histories")
    ).finish()


def stream_feature_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's latest valid sequence record from a stream of records."""
    records = _read_table_as_stream(spark, data_dir, "sequence_records")
    latest_df = histories.feature_upsert_stream(
        records, new_scratch_path(spark, "feature_upserts")
    ).finish()
    return latest_df.select(
        "user_id", *[name for name in latest_df.columns if name != "user_id"]
    )


def stream_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active user and event counts per UTC day from a stream of watch events."""
    events = replay_table(
        spark, table_path(data_dir, "watch_log"), "user_id bigint, time_ms bigint"
    )
    return monitoring.period_activity_stream(
        events, new_scratch_path(spark, "daily_activity")
    ).finish()


def stream_prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily and lifetime quality metrics per task from a stream of predictions."""
    predictions = _read_table_as_stream(spark, data_dir, "prediction_log")
    return monitoring.streaming_metrics(
        predictions, new_scratch_path(spark, "prediction_metrics")
    ).finish()


def stream_endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly call count, latency and cache hit rate per endpoint from a stream of log lines."""
    lines = _read_table_as_stream(spark, data_dir, "serving_lines").filter(
        col("folder") == "metrics"
    )
    return monitoring.endpoint_health_stream(
        lines, new_scratch_path(spark, "endpoint_health")
    ).finish()
