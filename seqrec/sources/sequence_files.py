"""Read and write user sequences as CSV records of comma-separated lists, the input format for training."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)
from pyspark.sql.types import ArrayType

from seqrec.functions.columns import all_of
from seqrec.functions.decoding import is_whole, parse_list_lenient, format_list
from seqrec.functions.randomness import DEFAULT_SEED, random_bits
from seqrec.operators.groups import lookup_join
from seqrec.operators.segments import segment_keys
from seqrec.runtime import with_columns_no_inline, create_local_df, materialize
from seqrec.sources.delimited import LOSSLESS_CSV_OPTIONS, scan_csv_by_header
from seqrec.sources.files import with_line_numbers

# Maps each list column of a rating sequence to its CSV column name and element type.
RATING_LIST_COLUMNS = {
    "item_ids": ("sequence_item_ids", "bigint"),
    "ratings": ("sequence_ratings", "double"),
    "timestamps": ("sequence_timestamps", "bigint"),
}
_SHARD_LIST_COLUMNS = {
    name: RATING_LIST_COLUMNS[name] for name in ("item_ids", "ratings")
}
_SHARD_RECORD_SCHEMA = (
    "user_id bigint, sequence_item_ids string, sequence_ratings string"
)
_SHARD_COUNTS_SCHEMA = "shard int, records bigint"
# Ascending IDs contain little repetition, so higher compression levels are slower and save almost no space.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class ValidationResult(NamedTuple):
    """Rows that passed validation, and rejected rows with a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def decode_lists(
    records: DataFrame,
    list_columns: Mapping[str, tuple[str, str]] = RATING_LIST_COLUMNS,
) -> DataFrame:
    """Add the decoded list columns and a rejection ``reason``: ``unreadable_list``, ``uneven_lists`` or null if valid."""
    decoded = with_columns_no_inline(
        records,
        **{
            name: parse_list_lenient(column, dtype)
            for name, (column, dtype) in list_columns.items()
        },
    )
    first_column, *other_columns = list_columns
    lengths_match = all_of(size(name) == size(first_column) for name in other_columns)
    reason = when(~all_of(map(is_whole, list_columns)), "unreadable_list").when(
        ~lengths_match, "uneven_lists"
    )
    return decoded.withColumn("reason", reason)


def _serialize_lists(sequences: DataFrame, brackets: bool) -> DataFrame:
    list_columns = [
        field.name
        for field in sequences.schema
        if isinstance(field.dataType, ArrayType)
    ]
    serialized_df = sequences.withColumns(
        {name: format_list(name, brackets) for name in list_columns}
    )
    return serialized_df.withColumnsRenamed(
        {name: column for name, (column, _) in RATING_LIST_COLUMNS.items()}
    )


def shuffle_users(sequences: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sort users in a seeded random order across all partitions, preserving each user's segment order."""
    sort_keys = [random_bits(seed, "shuffle", "user_id"), *segment_keys(sequences)]
    return sequences.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def sink_sequence_csv(
    sequences: DataFrame, path: str, seed: int = DEFAULT_SEED, brackets: bool = False
) -> None:
    """Write full sequences or segments as CSV with a header. File name order gives the shuffled user order."""
    _serialize_lists(shuffle_users(sequences, seed), brackets).write.csv(
        path, header=True, **LOSSLESS_CSV_OPTIONS
    )


def sink_split_csv(sequences: DataFrame, path: str, seed: int = DEFAULT_SEED) -> None:
    """Write sequences as CSV to a ``subset=all`` partition and one partition per ``split`` value, using a single shuffle."""
    serialized_df = _serialize_lists(shuffle_users(sequences, seed), brackets=False)
    exploded_df = serialized_df.withColumn(
        "subset", explode(array(lit("all"), "split"))
    )
    sorted_df = exploded_df.sortWithinPartitions(
        "subset", random_bits(seed, "shuffle", "user_id"), *segment_keys(sequences)
    )
    sorted_df.write.partitionBy("subset").csv(path, header=True, **LOSSLESS_CSV_OPTIONS)


def scan_sequence_csv(
    spark: SparkSession, path: str, extra_schema: str = ""
) -> ValidationResult:
    """Read and validate rating sequences. Records in files without ``first_position`` are treated as full sequences."""
    text_columns = [column for column, _ in RATING_LIST_COLUMNS.values()]
    schema = [
        "user_id bigint",
        "first_position bigint",
        *(f"{column} string" for column in text_columns),
        extra_schema,
    ]
    records = scan_csv_by_header(
        spark, path, ", ".join(filter(None, schema)), optional=["first_position"]
    )
    decoded = decode_lists(
        records.fillna({"first_position": 0, **dict.fromkeys(text_columns, "")})
    )
    decoded = decoded.withColumn(
        "reason", when(isnull("user_id"), "missing_value").otherwise(col("reason"))
    )
    return ValidationResult(
        decoded.filter(isnull("reason")).drop("reason", *text_columns),
        decoded.filter(isnotnull("reason")).drop(*RATING_LIST_COLUMNS),
    )


def sink_shards(
    parts: Iterable[DataFrame], output_dir: str, shards: int, compressed: bool = False
) -> list[int]:
    """Write ``shard``, ``user_id`` and the two serialized lists as headerless CSV, along with a counts file.

    Parts are written sequentially, using gzip if ``compressed``. Each part must contain complete shards and be
    range-partitioned by ascending shard and user. This lets multiple tasks write each shard directory while
    file name order still matches user order. Returns the record count of each shard.
    """
    total, counts = 0, [0] * shards
    shard_count_exprs = [
        count_if(col("shard") == shard).alias(str(shard)) for shard in range(shards)
    ]
    for part_index, records in enumerate(parts):
        observation = Observation()
        observed_df = records.observe(
            observation, F.count("*").alias("all"), *shard_count_exprs
        )
        writer = observed_df.sortWithinPartitions("shard", "user_id").write.options(
            **(_GZIP_OPTIONS if compressed else {})
        )
        writer.partitionBy("shard").csv(
            f"{output_dir}/shards", mode="append" if part_index else "error"
        )
        total += observation.get["all"]
        counts = [
            count + observation.get[str(shard)] for shard, count in enumerate(counts)
        ]
    if total != sum(counts):
        raise ValueError(f"Shard numbers must lie from 0 to {shards - 1}")
    create_local_df(
        records.sparkSession, enumerate(counts), _SHARD_COUNTS_SCHEMA
    ).coalesce(1).write.csv(f"{output_dir}/counts")
    return counts


def sink_sharded_sequences(
    sequences: DataFrame, output_dir: str, shards: int
) -> list[int]:
    """Write unsorted rows of ``shard``, ``user_id``, ``item_ids`` and ``ratings`` using :func:`sink_shards`."""
    records = _serialize_lists(
        sequences.select("shard", "user_id", *_SHARD_LIST_COLUMNS), brackets=False
    )
    return sink_shards(
        [records.repartitionByRange("shard", "user_id")], output_dir, shards
    )


def read_shard_counts(spark: SparkSession, input_dir: str) -> dict[int, int]:
    """Read each shard's record count from the counts file, sorted by shard."""
    return dict(
        sorted(
            spark.read.csv(
                f"{input_dir}/counts", _SHARD_COUNTS_SCHEMA, mode="FAILFAST"
            ).collect()
        )
    )


def scan_sharded_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a sharded dataset, adding each record's per-shard ``local_row`` and global ``row_index``.

    Raises ``ValueError`` if a shard's valid record count differs from the counts file, because
    all subsequent indices would be wrong.
    """
    expected_counts = read_shard_counts(spark, input_dir)
    raw_df = spark.read.csv(f"{input_dir}/shards", f"{_SHARD_RECORD_SCHEMA}, shard int")
    records = decode_lists(with_line_numbers(raw_df), _SHARD_LIST_COLUMNS).filter(
        isnull("reason") & isnotnull("user_id")
    )
    file_stats = materialize(records.groupBy("shard", "path").count(), "shard_files")
    actual_counts = dict(
        file_stats.groupBy("shard").sum("count").take(len(expected_counts) + 1)
    )
    count_pairs = {
        shard: (expected_counts.get(shard, 0), actual_counts.get(shard, 0))
        for shard in expected_counts | actual_counts
    }
    mismatches = {
        shard: (expected, actual)
        for shard, (expected, actual) in count_pairs.items()
        if expected != actual
    }
    if mismatches:
        raise ValueError(
            f"Shards differ from the counts file, as shard: (listed, readable): {mismatches}"
        )

    shard_offsets = create_local_df(
        spark,
        zip(expected_counts, accumulate(expected_counts.values(), initial=0)),
        "shard int, shard_start bigint",
    )
    file_start = F.sum("count").over(Window.partitionBy("shard").orderBy("path")) - col(
        "count"
    )
    file_stats = file_stats.join(shard_offsets, "shard").select(
        "path", "shard_start", file_start.alias("file_start")
    )
    local_row = col("file_start") + col("line_no") - 1
    return lookup_join(records, file_stats, "path", "inner").select(
        "user_id",
        "shard",
        local_row.alias("local_row"),
        (local_row + col("shard_start")).alias("row_index"),
        *_SHARD_LIST_COLUMNS,
    )
