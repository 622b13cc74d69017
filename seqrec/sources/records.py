"""Read and validate the versioned user sequence records that are sent to a feature store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.types import StructType

from seqrec.functions.arrays import tail
from seqrec.functions.columns import is_finite, all_not_null
from seqrec.operators.groups import latest_per_group
from seqrec.operators.samples import HISTORY_LENGTH
from seqrec.runtime import get_default_parallelism, repartition_if_small
from seqrec.sources.sequence_files import (
    RATING_LIST_COLUMNS,
    ValidationResult,
    decode_lists,
)
from seqrec.sources.tables import SCHEMAS

RECORD_SCHEMA = SCHEMAS["sequence_records"]
RECORD_ORDER = ("event_time", "record_id")
_MAX_DATABASE_CONNECTIONS = 32


def validate_records(records: DataFrame) -> ValidationResult:
    """Split records into accepted and rejected rows.

    A valid record has no nulls, a finite ``event_time`` and parseable lists of equal length.
    Accepted records also include the decoded ``item_ids``, ``ratings`` and ``timestamps``.
    """
    reason = (
        when(~all_not_null(records.columns), "missing_value")
        .when(~is_finite("event_time"), "bad_event_time")
        .otherwise(col("reason"))
    )
    validated = decode_lists(repartition_if_small(records)).withColumn("reason", reason)
    return ValidationResult(
        validated.filter(isnull("reason")).drop("reason"),
        validated.filter(isnotnull("reason")).drop(*RATING_LIST_COLUMNS),
    )


def current_records(records: DataFrame, *list_columns: str) -> DataFrame:
    """Return ``user_id`` and the given list columns from each user's latest valid record."""
    accepted = validate_records(records).accepted.select(
        "user_id", *RECORD_ORDER, *list_columns
    )
    return latest_per_group(accepted, ["user_id"], RECORD_ORDER).drop(*RECORD_ORDER)


def get_latest_histories(
    records: DataFrame, max_length: int = HISTORY_LENGTH
) -> DataFrame:
    """Return each user's current ``history`` and ``timestamps`` as encoder input, keeping the last ``max_length`` entries."""
    return current_records(records, "item_ids", "timestamps").select(
        "user_id",
        tail("item_ids", max_length).alias("history"),
        tail("timestamps", max_length).alias("timestamps"),
    )


def _read_parquet_records(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).parquet(uri.partition("://")[2])


def _read_json_records(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).json(uri.partition("://")[2])


def _read_jdbc_records(spark: SparkSession, uri: str) -> DataFrame:
    url, _, table = uri.partition("#")
    table = table or "sequence_records"
    min_id, max_id = spark.read.jdbc(
        url, f"(SELECT MIN(record_id) AS low, MAX(record_id) AS high FROM {table}) ids"
    ).first()
    num_partitions = min(get_default_parallelism(spark), _MAX_DATABASE_CONNECTIONS)
    records = spark.read.jdbc(
        url, table, "record_id", min_id or 0, (max_id or 0) + 1, num_partitions
    )
    return records.to(StructType.fromDDL(RECORD_SCHEMA))


RECORD_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "parquet": _read_parquet_records,
    "json": _read_json_records,
    "jdbc": _read_jdbc_records,
}


def fetch_records(spark: SparkSession, uri: str) -> DataFrame:
    """Read records from ``parquet://PATH``, ``json://PATH`` or ``jdbc:URL#TABLE``."""
    scheme = uri.partition(":")[0].lower()
    if scheme not in RECORD_READERS:
        raise ValueError(
            f"Unknown source scheme {scheme!r}; choose from {sorted(RECORD_READERS)}"
        )
    return RECORD_READERS[scheme](spark, uri)
