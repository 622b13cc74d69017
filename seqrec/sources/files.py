"""Utilities for small files and text lines on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from seqrec.operators.ordering import running_totals
from seqrec.runtime import materialize


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, resolved the same way as in Spark's readers and writers."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def write_parquet_if_absent(df: DataFrame, path: str) -> None:
    """Write a Parquet table atomically. Do nothing if the path already exists."""
    file_system, target_path = _resolve_hadoop_path(df.sparkSession, path)
    if file_system.exists(target_path):
        return
    staging_path = f"{target_path.getParent().toString()}/draft-{uuid.uuid4().hex}"
    df.write.parquet(staging_path)
    if not file_system.rename(
        _resolve_hadoop_path(df.sparkSession, staging_path)[1], target_path
    ):
        raise OSError(f"Could not move {staging_path} to {path}")


def get_dir_size(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_file_sizes(spark: SparkSession, pattern: str) -> list[int]:
    """Return the size in bytes of each file that matches a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getLen() for status in file_system.globStatus(hadoop_path) or []]


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file atomically. Raise ``FileExistsError`` rather than overwrite an existing file."""
    file_system, target_path = _resolve_hadoop_path(spark, path)
    _, staging_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = file_system.create(staging_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        staging_path, target_path
    ):
        raise FileExistsError(path)


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def with_line_numbers(records: DataFrame, across_files: bool = False) -> DataFrame:
    """Add ``path`` and a 1-based, per-file ``line_no`` to records read directly from a file source.

    Large files are read in multiple splits. Records are numbered within each split, then offset by the row counts
    of the preceding splits. With ``across_files``, numbering continues across files in path order.
    """
    metadata_columns = {
        "path": col("_metadata.file_path"),
        "_split": col("_metadata.file_block_start"),
        "line_no": monotonically_increasing_id(),
    }
    indexed_df = materialize(records.withColumns(metadata_columns), "lines")
    splits = indexed_df.groupBy("path", "_split").agg(
        count("*").alias("lines"), F.max("line_no").alias("last")
    )
    if across_files:
        splits = running_totals(splits, ["path", "_split"], {"so_far": "lines"})
    else:
        splits = splits.withColumn(
            "so_far", F.sum("lines").over(Window.partitionBy("path").orderBy("_split"))
        )
    offsets = splits.select(
        "path", "_split", (col("so_far") - col("last")).alias("_shift")
    )
    line_no = (col("line_no") + col("_shift")).alias("line_no")
    return indexed_df.join(offsets, ["path", "_split"], "left").select(
        "path", line_no, *records.columns
    )


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the text files in a directory as ``path``, ``line_no`` and ``line``."""
    text_df = spark.read.option("recursiveFileLookup", True).text(input_dir)
    return with_line_numbers(text_df).withColumnRenamed("value", "line")
