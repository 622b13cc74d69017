"""Ingest user sequences and movies into feature groups."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seqrec.jobs.preparation import with_title_parts
from seqrec.runtime import run_concurrently
from seqrec.sources.feature_group import FeatureDefinition, FeatureGroup
from seqrec.sources.keyed_table import KeyedTable
from seqrec.sources.records import RECORD_ORDER, RECORD_SCHEMA, validate_records

USER_FEATURES = FeatureDefinition(
    schema=(
        "user_id bigint, record_id bigint, event_time double, "
        "item_ids array<bigint>, ratings array<double>, timestamps array<bigint>"
    ),
    key="user_id",
    order=list(RECORD_ORDER),
    identity=["record_id"],
)
MOVIE_FEATURES = FeatureDefinition(
    schema="movie_id bigint, title string, genres string, year string, cleaned_title string, event_time double",
    key="movie_id",
    order=["event_time"],
    identity=["movie_id", "event_time"],
)


def get_rejected_records_table(spark: SparkSession, base_path: str) -> KeyedTable:
    """Return the table of rejected sequence records and their rejection ``reason``, keyed by ``record_id``."""
    return KeyedTable(
        spark, f"{base_path}/rejected", f"{RECORD_SCHEMA}, reason string", ["record_id"]
    )


def ingest_user_records(records: DataFrame, base_path: str) -> FeatureGroup:
    """Validate and ingest sequence records. Ingestion is idempotent, and batches may arrive in any order."""
    spark = records.sparkSession
    validation = validate_records(records)
    group = FeatureGroup(spark, base_path, USER_FEATURES)
    rejected = validation.rejected.dropDuplicates(["record_id"])
    run_concurrently(
        spark,
        lambda: group.ingest(validation.accepted),
        lambda: get_rejected_records_table(spark, base_path).upsert(rejected),
    )
    return group


def ingest_movies(
    movies: DataFrame, base_path: str, event_time: float | None = None
) -> FeatureGroup:
    """Ingest the movie catalog with parsed year and cleaned title. ``event_time`` defaults to the current time."""
    group = FeatureGroup(movies.sparkSession, base_path, MOVIE_FEATURES)
    loaded_at = time.time() if event_time is None else event_time
    group.ingest(with_title_parts(movies).withColumn("event_time", lit(loaded_at)))
    return group
