"""Spark runtime utilities: plan thresholds, size estimates and shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, inline, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class PlanThreshold(NamedTuple):
    """A session setting that selects an execution plan. It never affects results beyond floating-point rounding."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Approximate row count at which a key is treated as skewed and split across tasks.
HEAVY_KEY_ROWS = PlanThreshold("spark.seqrec.heavyKeyRows", 50_000)
# Vector tables and id lists up to this size are broadcast; larger ones are joined or tiled.
BROADCAST_BYTES = PlanThreshold("spark.seqrec.broadcastBytes", 128 << 20)
# Number of vectors per task from each side when a table is too large to broadcast.
TILE_ROWS = PlanThreshold("spark.seqrec.tileRows", 100_000)
# Input of this size has so many splits that even a few rows from each can overload one task.
LARGE_INPUT_BYTES = PlanThreshold("spark.seqrec.largeInputBytes", 8 << 30)
# Approximate number of ratings shuffled and written per expansion pass. Each pass covers at least one shard.
PASS_RATINGS = PlanThreshold("spark.seqrec.passRatings", 64_000_000)

_SPREAD_BYTES_PER_CORE = 32 << 20


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="seqrec-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/seqrec-{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings for jobs and streams started inside the block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup as soon as each write inside the block completes."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def store(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back."""
    rows.write.parquet(path, partitionBy=partition_by)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def materialize(rows: DataFrame, name: str = "rows") -> DataFrame:
    """Truncate lineage by writing a table to the shared directory, where it survives executor loss."""
    return store(rows, new_scratch_path(rows.sparkSession, name))


def materialize_measured(
    rows: DataFrame, name: str, *aggregates: Column
) -> tuple[DataFrame, list[Any]]:
    """Run :func:`materialize` and also return the aggregates observed during the write."""
    observation = Observation()
    stored_df = materialize(
        rows.observe(
            observation, *[agg.alias(f"_{i}") for i, agg in enumerate(aggregates)]
        ),
        name,
    )
    return stored_df, [observation.get[f"_{i}"] for i in range(len(aggregates))]


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size in bytes of a DataFrame's sources without triggering a Spark job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_auto_broadcastable(rows: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within Spark's auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are unchanged.

    For computed rows, pass their identifying ``keys`` to keep partitioning deterministic: a retried task
    may produce slightly different floating-point values, but must send each row to the same partition.
    """
    num_partitions = get_default_parallelism(rows.sparkSession)
    if (
        rows.isStreaming
        or estimate_source_bytes(rows) >= num_partitions * _SPREAD_BYTES_PER_CORE
    ):
        return rows
    # Hash the keys: Spark would eliminate a shuffle on the raw keys after one it has coalesced into few partitions.
    return (
        rows.repartition(num_partitions, xxhash64(*keys))
        if keys
        else rows.repartition(num_partitions)
    )


def with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and projections do not recompute them.

    Catalyst inlines a plain projection into every filter that it pushes down, but stops at a generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline(array(struct(*fields))))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
