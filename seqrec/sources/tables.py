"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from seqrec.functions.actions import ACTION_FLAGS
from seqrec.operators.dictionaries import WATCH_USER_FEATURES
from seqrec.operators.sequences import drop_null_rows

# Dimensions of the user and movie vectors and of the general-purpose embeddings, respectively.
VECTOR_WIDTH = 32
EMBEDDING_WIDTH = 64

WATCH_EVENT_SCHEMA = (
    "user_id bigint, video_id bigint, time_ms bigint, "
    + "".join(f"{flag} int, " for flag in ACTION_FLAGS)
    + "play_time_ms bigint, duration_ms bigint"
)
VIEWER_PROFILE_SCHEMA = ", ".join(
    f"{feature} string" for feature in WATCH_USER_FEATURES
)
USER_PROFILE_SCHEMA = "sex string, age_group int, occupation int, zip_code string"

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, unix_timestamp bigint",
    "user_profiles": f"user_id bigint, line_no bigint, {USER_PROFILE_SCHEMA}, {VIEWER_PROFILE_SCHEMA}",
    "movies": "movie_id bigint, title string, genres string",
    "book_reviews": "user_id string, item_id string, rating double, unix_timestamp bigint",
    "watch_log": f"line_no bigint, log_index int, {WATCH_EVENT_SCHEMA}",
    "period_lines": "user_id bigint, shard int, line string",
    "sequence_records": (
        "record_id bigint, user_id bigint, sequence_item_ids string, sequence_ratings string, "
        "sequence_timestamps string, event_time double"
    ),
    "movie_vectors": "movie_id bigint, embedding array<float>",
    "user_vectors": "user_id bigint, embedding array<float>",
    "embeddings": "vec_id bigint, embedding array<float>",
    "model_weights": "tensor string, row_no int, weights array<float>",
    "prediction_log": (
        "request_id bigint, candidate_no int, task string, task_type string, phase string, worker int, "
        "logged_at timestamp_ntz, prediction float, label float, weight float"
    ),
    "serving_lines": "path string, line_no bigint, folder string, line string",
    "run_checkpoints": (
        "checkpoint_id bigint, run_id string, place array<float>, projection array<float>, output array<float>, "
        "output_bias array<float>, distance_bias array<float>, gap_bias array<float>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_non_null_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, dropping rows that contain any null."""
    return drop_null_rows(read_table(spark, data_dir, name))


def read_serving_lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read ``path``, ``line_no`` and ``line`` for the serving file type identified by ``folder``."""
    return (
        read_table(spark, data_dir, "serving_lines")
        .filter(col("folder") == folder)
        .drop("folder")
    )


def read_tensor(spark: SparkSession, data_dir: str, tensor_name: str) -> DataFrame:
    """Read ``row_no`` and ``weights`` for one parameter matrix."""
    return (
        read_table(spark, data_dir, "model_weights")
        .filter(col("tensor") == tensor_name)
        .drop("tensor")
    )


def read_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``user_id`` and ``vector`` for users with a non-null embedding."""
    users = read_table(spark, data_dir, "user_vectors")
    return users.filter(isnotnull("embedding")).withColumnRenamed("embedding", "vector")


def read_movie_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``item_id`` and ``vector`` for the movies available for retrieval."""
    return read_table(spark, data_dir, "movie_vectors").toDF("item_id", "vector")


def read_rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``user_id`` and ``item_id`` for every rating, including rows with nulls. Pairs are not deduplicated."""
    return read_table(spark, data_dir, "ratings").select(
        "user_id", col("movie_id").alias("item_id")
    )
