"""Read raw rating, profile, catalog and behaviour files with explicit schemas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from seqrec.sources.files import with_line_numbers
from seqrec.sources.tables import SCHEMAS, WATCH_EVENT_SCHEMA, VIEWER_PROFILE_SCHEMA

# CSV writer options that let every value round-trip unchanged.
LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def scan_delimited(
    spark: SparkSession,
    path: str | list[str],
    schema: str,
    separator: str = ",",
    header: bool = False,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read columns by position, ignoring header names. Values of the wrong type become null.

    Quoting applies only to comma-separated files; in ``::`` files a quote is a literal character.
    """
    quote_options = {"quote": '"', "escape": '"'} if separator == "," else {"quote": ""}
    return spark.read.csv(
        path, schema, sep=separator, header=header, encoding=encoding, **quote_options
    )


def scan_headerless(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a headerless four-column review log, keeping ids as strings to preserve leading zeros."""
    return scan_delimited(spark, path, SCHEMAS["book_reviews"])


def scan_csv_by_header(
    spark: SparkSession, path: str, schema: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Read the schema's columns from a CSV by header name, ignoring column order and extra columns."""
    raw_df = spark.read.csv(path, header=True, escape='"')
    column_types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    missing = [
        name
        for name in column_types
        if name not in raw_df.columns and name not in optional
    ]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}")
    raw_df = raw_df.withColumns(
        {name: lit(None) for name in optional if name not in raw_df.columns}
    )
    return raw_df.select(
        *[
            col(name).try_cast(data_type).alias(name)
            for name, data_type in column_types.items()
        ]
    )


def union_logs(logs: Sequence[DataFrame]) -> DataFrame:
    """Union logs by column name, adding each log's position in the list as ``log_index``."""
    return reduce(
        DataFrame.unionByName,
        [log.withColumn("log_index", lit(i)) for i, log in enumerate(logs)],
    )


def scan_ordered_logs(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read consecutive behaviour logs, recording log order in ``log_index`` and line order in ``line_no``.

    Each log is a single file or a directory of files ordered by name.
    """
    logs = [scan_csv_by_header(spark, path, WATCH_EVENT_SCHEMA) for path in paths]
    return union_logs(
        [with_line_numbers(log, across_files=True).drop("path") for log in logs]
    )


def scan_viewer_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read a behaviour log's user profiles with line numbers, since categorical codes depend on line order."""
    return with_line_numbers(
        scan_csv_by_header(spark, path, f"user_id bigint, {VIEWER_PROFILE_SCHEMA}")
    ).drop("path")
