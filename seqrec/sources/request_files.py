"""JSON file I/O for batch scoring requests, results and accuracy logs."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, size

from seqrec.functions.columns import trunc_div
from seqrec.operators.ordering import number_rows
from seqrec.operators.sequences import SequenceLayout, collect_lists
from seqrec.sources.files import get_file_sizes, with_line_numbers

_REQUEST_SCHEMA = "user_id bigint, sequence array<bigint>, top_k int"


def sink_request_jsonl(
    sequences: DataFrame,
    output_dir: str,
    top_k: int,
    splits: int,
    user_limit: int | None = None,
    file_lines: int | None = None,
) -> dict[str, int]:
    """Write one request per user, sorted by user, as ``splits`` equal chunks in ``file_no=N`` partitions.

    Each chunk is written as one file by a single task, so increase ``splits`` for large runs. If ``file_lines`` is set,
    longer chunks roll over into additional files. ``user_limit`` restricts the output to the first N users.
    Returns the number of records, files and bytes written.
    """
    if splits < 1:
        raise ValueError("splits must be at least 1")
    indexed_df, num_records = number_rows(
        sequences.select("user_id", "item_ids"), ["user_id"], "row_no"
    )
    if user_limit is not None:
        indexed_df = indexed_df.filter(col("row_no") < user_limit)
        num_records = min(num_records, user_limit)
    chunk_size = max(-(-num_records // splits), 1)
    row_in_chunk = col("row_no") % chunk_size
    requests = indexed_df.select(
        trunc_div("row_no", chunk_size).cast("int").alias("file_no"),
        (row_in_chunk - row_in_chunk % (file_lines or chunk_size)).alias(
            "lines_before"
        ),
        "user_id",
        col("item_ids").alias("sequence"),
        lit(top_k).alias("top_k"),
    )
    partition_keys = ["file_no", "lines_before"]
    requests.repartition(*partition_keys).sortWithinPartitions(
        *partition_keys, "user_id"
    ).write.partitionBy(*partition_keys).json(output_dir)
    file_sizes = get_file_sizes(sequences.sparkSession, f"{output_dir}/*/*/*.json")
    return {"records": num_records, "files": len(file_sizes), "bytes": sum(file_sizes)}


def scan_request_jsonl(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read exported requests with their ``file_no`` and their ``line_no`` within the chunk."""
    requests = with_line_numbers(
        spark.read.json(
            input_dir, f"{_REQUEST_SCHEMA}, file_no int, lines_before bigint"
        )
    )
    line_no = (col("lines_before") + col("line_no")).alias("line_no")
    return requests.select("user_id", "sequence", "top_k", "file_no", line_no)


def sink_result_jsonl(results: DataFrame, output_dir: str) -> None:
    results.select("user_id", "item_ids").write.json(output_dir, ignoreNullFields=False)


def _format_accuracy_lines(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the lines of one JSON array per task, buffering the last entry to avoid a trailing comma."""
    yield pa.record_batch({"line": ["["]})
    entries: list[str] = []
    for batch in batches:
        entries += [
            json.dumps({"data": floats.values.to_numpy().astype("<f4").tobytes().hex()})
            for floats in batch[0]
        ]
        yield pa.record_batch(
            {"line": pa.array([f"{entry}," for entry in entries[:-1]], pa.string())}
        )
        entries = entries[-1:]
    yield pa.record_batch({"line": [*entries, "]"]})


def sink_accuracy_log(
    candidates: DataFrame, request_keys: Sequence[str], output_dir: str
) -> None:
    """Write one hex-encoded entry per request: predictions, labels and weights by ``position``, then the candidate count."""
    layout = SequenceLayout(
        ["position"], {name: name for name in ("prediction", "label", "weight")}
    )
    arrays = [*map(col, layout.lists), F.array(size("label"))]
    floats = concat(*[array.cast("array<float>") for array in arrays])
    entries = collect_lists(candidates, request_keys, layout).select(
        floats.alias("floats")
    )
    entries.mapInArrow(_format_accuracy_lines, "line string").write.text(output_dir)
