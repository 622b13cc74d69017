"""Shared utilities for corpus operators: table schemas, word tokenization, and joining results back to documents."""

from __future__ import annotations

import string
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)
from pyspark.sql.types import StructType

from seqrec.functions.columns import ColumnLike, as_column, unique_column_name
from seqrec.llm.key_filter import BloomFilter
from seqrec.operators import groups
from seqrec.runtime import (
    BROADCAST_BYTES,
    get_default_parallelism,
    materialize_measured,
    session_settings,
    get_shuffle_partitions,
)
from seqrec.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Approximate cost of a text row relative to a row with a few numeric columns.
ROW_WEIGHT = 50

_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
# Per-row overhead in a broadcast hash table, excluding variable-length values.
_BROADCAST_ROW_BYTES = 96
_TASKS_PER_CORE = 8


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` (empty if null) to avoid name collisions with intermediate columns."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def split_words(text: ColumnLike) -> Column:
    return regexp_extract_all(as_column(text), lit(WORD_PATTERN), 0)


def lower_ascii(text: ColumnLike) -> Column:
    return translate(as_column(text), string.ascii_uppercase, string.ascii_lowercase)


def row_key() -> Column:
    """Build a document key that tolerates null or duplicate IDs. Rows with the same ID and text share a key."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join to ``table``, salting the skewed keys of ``rows``. Corpus rows are large, so the skew threshold is much lower."""
    return groups.lookup_join(rows, table, on, how, probe, ROW_WEIGHT)


def select_key_ids(rows: DataFrame, key_col: str) -> DataFrame:
    """Select the key's first leaf field as ``id``. Unlike the full key, it doesn't require reading the text column."""
    field = col(key_col)
    data_type = rows.schema[key_col].dataType
    while isinstance(data_type, StructType):
        field = field[data_type[0].name]
        data_type = data_type[0].dataType
    return rows.select(field.alias("id"))


def join_by_key(
    docs: DataFrame,
    join_key: Column,
    results: DataFrame,
    how: str,
    value_bytes: ColumnLike = 0,
) -> DataFrame:
    """Join documents to ``results``, which must be unique on its ``key`` column.

    If the measured size of ``results`` fits the broadcast limit, it is broadcast and no documents are shuffled.
    Otherwise, a Bloom filter of its keys is broadcast, and only documents that pass the filter are shuffled.
    All documents are shuffled only if the filter would also exceed the limit. Every strategy returns the same rows.
    ``value_bytes`` is the size of the strings and arrays in a result row.
    """
    key_col = unique_column_name(docs, "key")
    broadcast_limit = BROADCAST_BYTES.of(docs.sparkSession)
    keyed_docs = docs.select("*", join_key.alias(key_col))
    results = results.withColumn(
        "key", col("key").cast(keyed_docs.schema[key_col].dataType.simpleString())
    )
    size_expr = F.sum(as_column(value_bytes) + _BROADCAST_ROW_BYTES)
    results, [total_bytes, num_rows] = materialize_measured(
        results, "findings", size_expr, count("*")
    )
    results = results.withColumnRenamed("key", key_col)
    if (total_bytes or 0) <= broadcast_limit:
        return keyed_docs.join(broadcast(results), key_col, how).drop(key_col)
    # A key can only be skewed if its ID is, so skew detection rarely needs to read the text column.
    join_fn = (
        DataFrame.join
        if groups.skewed_key_condition(
            select_key_ids(keyed_docs, key_col), ["id"], ROW_WEIGHT
        )
        is None
        else lookup
    )
    if (
        bloom_filter := BloomFilter.of(results, key_col, num_rows, broadcast_limit)
    ) is None:
        return join_fn(keyed_docs, results, key_col, how).drop(key_col)
    candidate_docs, unmatched_docs = bloom_filter.split(keyed_docs, key_col)
    joined_docs = join_fn(candidate_docs, results, key_col, how)
    return (
        joined_docs.unionByName(unmatched_docs, allowMissingColumns=True)
        if how in ("left", "anti")
        else joined_docs
    ).drop(key_col)


def low_disk_usage_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable zstd compression and eager shuffle file cleanup, for steps that materialize their output."""
    return session_settings(spark, _LOW_DISK_USAGE_CONF)


def get_num_partitions(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(1, -(-(total_size or 0) // partition_size))


def get_num_tasks(spark: SparkSession, parts: int) -> int:
    """Return the task count: one per partition, capped according to the session's parallelism settings.

    Above the cap, a task processes several partitions sequentially.
    """
    return min(
        parts,
        max(
            get_shuffle_partitions(spark),
            _TASKS_PER_CORE * get_default_parallelism(spark),
        ),
    )
