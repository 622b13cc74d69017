"""Store a tokenized corpus as flat binary files that a trainer can memory-map.

The corpus is range-partitioned by ``doc_id``, and every task writes one part:

* ``NAME.tokens``: the concatenated token ids of its documents, as little-endian unsigned 16-bit integers,
  or 32-bit if the vocabulary requires it;
* ``NAME.offsets``: unsigned 64-bit token offsets into that file, one per document plus the end offset;
* ``NAME.docs``: the document ids, as an Arrow file.

``manifest.json`` lists the parts in order, each with its ``base``: the prefix sum of the preceding token counts.
Every task attempt writes to a unique file name, and only attempts that Spark accepts are listed, so a lost
executor can't corrupt the output. The manifest is written last and acts as the dataset's commit marker.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, xxhash64

from seqrec.llm.corpus import get_num_partitions, get_num_tasks
from seqrec.llm.tokenization import Vocabulary, sanitize_text
from seqrec.llm.words import binary_rows, slice_text_batches
from seqrec.runtime import (
    get_default_parallelism,
    create_local_df,
    estimate_source_bytes,
)
from seqrec.sources.files import exists, qualify_path, read_json, write_json

_DOC_ID_SCHEMA = pa.schema({"doc_id": pa.int64()})
_OFFSET_TYPE = "<u8"
_TOKENS_PER_BATCH = 1 << 21


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def _open_input_file(uri: str) -> pa.NativeFile:
    """Memory-map a local file, or open a remote one for random-access reads."""
    filesystem, path = _resolve_file_system(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


class TokenPart:
    """Random-access reader for one part. It needs no Spark session, so a trainer can use it directly."""

    def __init__(self, folder: str, name: str, dtype: str):
        self.doc_ids = (
            pa.ipc.open_file(_open_input_file(f"{folder}/{name}.docs"))
            .read_all()["doc_id"]
            .combine_chunks()
        )
        self.offsets = np.frombuffer(
            _open_input_file(f"{folder}/{name}.offsets").read_buffer(), _OFFSET_TYPE
        ).view("<i8")
        self._tokens = _open_input_file(f"{folder}/{name}.tokens")
        self._dtype = np.dtype(dtype)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids of the part's documents in [``start``, ``end``). Memory-mapped reads are zero-copy."""
        start_byte, end_byte = (
            int(self.offsets[i]) * self._dtype.itemsize for i in (start, end)
        )
        self._tokens.seek(start_byte)
        return np.frombuffer(
            self._tokens.read_buffer(end_byte - start_byte), self._dtype
        )


def _write_part(
    batches: Iterable[pa.RecordBatch], uri: str, vocabulary: Vocabulary, dtype: str
) -> tuple[int, int]:
    """Tokenize texts and stream them into a part's three files; return the document and token counts."""
    filesystem, path = _resolve_file_system(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    encoder = vocabulary.encoder()
    num_docs = 0
    num_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}.tokens") as tokens_file,
        filesystem.open_output_stream(f"{path}.offsets") as offsets_file,
        filesystem.open_output_stream(f"{path}.docs") as docs_file,
        pa.ipc.new_file(docs_file, _DOC_ID_SCHEMA) as docs_writer,
    ):
        offsets_file.write(np.zeros(1, _OFFSET_TYPE))
        for batch in batches:
            token_ids, lengths = encoder.encode(batch["text"])
            tokens_file.write(token_ids.astype(dtype))
            offsets_file.write((num_tokens + np.cumsum(lengths)).astype(_OFFSET_TYPE))
            docs_writer.write_batch(pa.record_batch([batch["doc_id"]], _DOC_ID_SCHEMA))
            num_docs, num_tokens = num_docs + len(lengths), num_tokens + len(token_ids)
    return num_docs, num_tokens


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, part_bytes: int = 32 << 20
) -> dict:
    """Write all rows in ascending ``doc_id`` order to a new dataset, and return its manifest.

    ``folder`` must be accessible to PyArrow on every executor: a shared mount, HDFS or an object store. One part
    is written for roughly every ``part_bytes`` of stored input, capped at the session's configured task count.
    Each task streams its part in slices of a few megabytes.

    A null or empty text yields only the end-of-document token. Null ids sort first. Rows that share an id are all
    written, ordered by a hash of their text. Other columns are ignored, and empty input gives a dataset with no parts.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest.json"):
        raise FileExistsError(f"{folder} already holds token files")
    uri = qualify_path(spark, folder)
    dtype = "<u2" if vocabulary.largest_id < 1 << 16 else "<u4"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches)
        if (first_slice := next(slices, None)) is not None:
            name = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}"
            num_docs, num_tokens = _write_part(
                chain([first_slice], slices), f"{uri}/{name}", vocabulary, dtype
            )
            yield pa.record_batch(
                {"name": [name], "documents": [num_docs], "tokens": [num_tokens]}
            )

    sort_keys = ["doc_id", xxhash64("text")]
    target_partitions = max(
        get_num_partitions(estimate_source_bytes(docs), part_bytes),
        get_default_parallelism(spark),
    )
    written_parts = sorted(
        sanitize_text(docs)
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(
            get_num_tasks(spark, target_partitions), *sort_keys, "origin"
        )
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, "name string, documents bigint, tokens bigint")
        .collect()
    )
    base_offsets = list(accumulate((part.tokens for part in written_parts), initial=0))
    parts = [
        part.asDict() | {"base": base_offset}
        for part, base_offset in zip(written_parts, base_offsets)
    ]
    manifest = {
        "dtype": dtype,
        "end_id": vocabulary.end_id,
        "tokens": base_offsets[-1],
        "parts": parts,
    }
    write_json(spark, f"{folder}/manifest.json", manifest)
    return manifest


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` (32-bit little-endian)."""
    manifest = read_json(spark, f"{folder}/manifest.json")
    uri = qualify_path(spark, folder)
    dtype = manifest["dtype"]
    parts = [(part["name"], part["base"]) for part in manifest["parts"]]

    def read_part(name: str, base_offset: int) -> Iterator[pa.RecordBatch]:
        part = TokenPart(uri, name, dtype)
        batch_starts = np.unique(
            part.offsets[:-1] // _TOKENS_PER_BATCH, return_index=True
        )[1]
        for start, end in pairwise([*batch_starts, len(part.doc_ids)]):
            lengths = np.diff(part.offsets[start : end + 1])
            yield pa.record_batch(
                {
                    "doc_id": part.doc_ids[start:end],
                    "start": base_offset + part.offsets[start:end],
                    "n_tokens": lengths,
                    "ids": binary_rows(part.tokens(start, end).astype("<u4"), lengths),
                }
            )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from read_part(row["name"], row["base"])

    parts_df = create_local_df(
        spark,
        [(i, *part) for i, part in enumerate(parts)],
        "part int, name string, base bigint",
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return parts_df.repartitionById(max(len(parts), 1), "part").mapInArrow(
        read_partition, schema
    )
