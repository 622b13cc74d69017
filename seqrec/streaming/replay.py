"""Read Parquet files as a stream, either as they arrive or by replaying an existing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqrec.runtime import (
    get_default_parallelism,
    new_scratch_path,
    estimate_source_bytes,
)

REPLAY_BATCHES = 3
_MIN_FILE_BYTES = 128 << 10


def read_file_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files arriving in a directory."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


def replay_table(
    spark: SparkSession, path: str, schema: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a Parquet table as a stream of micro-batches.

    Micro-batches consist of whole files, so a table with fewer than ``num_batches`` files is first
    repartitioned and written to a scratch path. Other tables are read in place.
    """
    source_df = spark.read.schema(schema).parquet(path)
    files_per_batch = len(source_df.inputFiles()) // num_batches
    if not files_per_batch:
        files_per_batch = min(
            estimate_source_bytes(source_df) // (num_batches * _MIN_FILE_BYTES) + 1,
            get_default_parallelism(spark),
        )
        path = new_scratch_path(spark, "replay")
        source_df.repartition(num_batches * files_per_batch).write.parquet(path)
    return read_file_stream(spark, path, schema, files_per_batch)
