"""Read binary ``.npz`` blocks of user-item pairs, the distribution format for billion-row datasets."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from seqrec.functions.batches import slice_batches

_PAIRS_PER_BATCH = 1 << 18


def _decode_blocks(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in slice_batches(files, 1):
        with np.load(
            io.BytesIO(file["content"][0].as_py()), allow_pickle=False
        ) as archive:
            pairs = archive["arr_0"]
        if pairs.size == 0:
            continue
        if pairs.ndim != 2 or pairs.shape[1] != 2 or pairs.dtype.kind not in "iu":
            raise ValueError(
                f"{file['path'][0]} holds {pairs.dtype} of shape {pairs.shape}, not integer pairs"
            )
        for start in range(0, len(pairs), _PAIRS_PER_BATCH):
            user_ids, item_ids = (
                pairs[start : start + _PAIRS_PER_BATCH].astype(np.int64).T
            )
            yield pa.record_batch({"user_id": user_ids, "item_id": item_ids})


def scan_pair_blocks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``user_id`` and ``item_id`` from every ``.npz`` file in a directory, decoding the files in parallel."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.npz")
        .load(input_dir)
    )
    return files.select("path", "content").mapInArrow(
        _decode_blocks, "user_id bigint, item_id bigint"
    )
