"""Convert documents to sets of hashed word shingles, and count how many each shares with other documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from seqrec.functions.batches import Ragged, from_ragged, segment_sums
from seqrec.functions.randomness import mix_bits
from seqrec.llm.corpus import get_num_partitions, row_key, get_num_tasks
from seqrec.llm.words import (
    binary_rows,
    run_positions,
    sequence_hashes,
    slice_text_batches,
    word_hashes,
)
from seqrec.runtime import get_default_parallelism, repartition_if_small

_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
_MIN_BUCKETS = 256
_FINGERPRINTS_PER_BUCKET = 2_000_000
# Sentinel fingerprint for a shingle that is already known to be shared.
_SHARED = 0


def shingle_sets(texts: pa.Array, n: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams, after ASCII lowercasing.

    A text with fewer than n words has a single shingle of all its words, and a text without words has none.
    """
    words = word_hashes(pc.ascii_lower(texts))
    # Zero padding keeps a short text's shingle from extending into the next text.
    starts = np.cumsum(words.lengths + n) - words.lengths - n
    padded = np.zeros(len(words.values) + n * len(starts), np.uint64)
    padded[run_positions(starts, words.lengths)] = words.values
    counts = np.maximum(words.lengths - n + 1, words.lengths > 0)
    hashes = sequence_hashes(padded, n)[run_positions(starts, counts)]
    offsets = np.concatenate([[0], np.cumsum(counts)])
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return Ragged(hashes[is_first], segment_sums(is_first.astype(np.int64), counts))


def compute_set_digests(texts: DataFrame, n: int) -> DataFrame:
    """Return each row's ``key`` with the ``size`` and 128-bit ``digest`` of its shingle set."""

    def compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            hashes, sizes = shingle_sets(batch["text"], n)
            bounds = pairwise([0, *np.cumsum(sizes).tolist()])
            digests = [
                xxhash.xxh3_128_digest(hashes[start:end]) for start, end in bounds
            ]
            yield pa.record_batch(
                {"key": batch["key"], "size": sizes, "digest": digests}
            )

    keyed = repartition_if_small(texts).select(row_key().alias("key"), "text")
    return keyed.mapInArrow(
        compute_digests, f"key {_KEY_TYPE}, size bigint, digest binary"
    )


def build_shingle_sets_df(texts: DataFrame, n: int) -> DataFrame:
    """Return the set ``size`` and ``shingles`` for each ``set_id`` in the given texts."""

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            hashes, sizes = shingle_sets(batch["text"], n)
            shingles = from_ragged(hashes.view(np.int64), sizes)
            yield pa.record_batch(
                {"set_id": batch["set_id"], "size": sizes, "shingles": shingles}
            )

    distinct_texts = texts.select("set_id", "text").distinct()
    return distinct_texts.mapInArrow(
        compute_shingles, "set_id bigint, size bigint, shingles array<bigint>"
    )


def _bucket_shingles(
    doc_ids: np.ndarray, shingles: Ragged, num_buckets: int
) -> pa.RecordBatch:
    """Build one row per bucket, with 32-bit shingle fingerprints (``marks``) and delta-encoded doc ids (``owners``)."""
    hashes = shingles.values
    shingle_doc_ids = np.repeat(doc_ids, shingles.lengths)
    hash_order = np.argsort(hashes)
    sorted_hashes = hashes[hash_order]
    # Two occurrences prove a shingle is shared. Bucket any further ones by doc id to avoid skew.
    excess_idx = hash_order[2:][sorted_hashes[2:] == sorted_hashes[:-2]]
    hashes[excess_idx] = (
        mix_bits(shingle_doc_ids[excess_idx].view(np.uint64)) << 32 | _SHARED
    )
    bucket_ids = ((hashes >> 32) * num_buckets >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    bucket_order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[bucket_order]
    shingle_doc_ids = shingle_doc_ids[bucket_order]
    offsets = np.concatenate(
        [[0], np.flatnonzero(bucket_ids[1:] != bucket_ids[:-1]) + 1, [len(bucket_ids)]]
    )
    deltas = np.diff(shingle_doc_ids, prepend=0)
    deltas[offsets[:-1]] = shingle_doc_ids[offsets[:-1]]
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.record_batch(
        {
            "bucket": bucket_ids[offsets[:-1]].astype(np.int32),
            "marks": binary_rows(
                hashes.astype(np.uint32)[bucket_order], np.diff(offsets)
            ),
            "owners": [
                compress(deltas[start:end].tobytes())
                for start, end in pairwise(offsets.tolist())
            ],
        }
    )


def _count_shared_in_bucket(blocks: pa.Table) -> pa.Table:
    decompressed = map(
        zstandard.ZstdDecompressor().decompress, blocks["owners"].to_pylist()
    )
    shingle_doc_ids = np.concatenate(
        [np.frombuffer(deltas, np.int64).cumsum() for deltas in decompressed]
    )
    fingerprints = np.frombuffer(b"".join(blocks["marks"].to_pylist()), np.uint32)
    packed_keys = np.sort(
        fingerprints.astype(np.uint64) << 32
        | np.arange(len(fingerprints), dtype=np.uint64)
    )
    fingerprints = packed_keys >> 32
    same_as_next = np.pad(fingerprints[1:] == fingerprints[:-1], 1)
    is_shared = same_as_next[1:] | same_as_next[:-1] | (fingerprints == _SHARED)
    doc_ids, counts = np.unique(
        shingle_doc_ids[packed_keys[is_shared].astype(np.uint32)], return_counts=True
    )
    return pa.table({"doc_id": doc_ids, "shared": counts})


def count_shared_shingles(texts: DataFrame, n: int, total_shingles: int) -> DataFrame:
    """Count each ``doc_id``'s shingles that also occur in another row (``shared``), omitting null ids and zero counts.

    ``total_shingles`` is the sum of all set sizes and determines the number of buckets. Shingles are shuffled in
    packed blocks at about five bytes each. Fingerprint collisions can cause overcounting but never undercounting.
    """
    spark = texts.sparkSession
    required_buckets = get_num_partitions(total_shingles, _FINGERPRINTS_PER_BUCKET)
    num_buckets = max(required_buckets, _MIN_BUCKETS)
    num_tasks = get_num_tasks(
        spark, max(required_buckets, get_default_parallelism(spark))
    )

    def to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            if len((shingles := shingle_sets(batch["text"], n)).values):
                yield _bucket_shingles(
                    batch["doc_id"].to_numpy(), shingles, num_buckets
                )

    return (
        repartition_if_small(texts.filter(isnotnull("doc_id")))
        .mapInArrow(to_blocks, "bucket int, marks binary, owners binary")
        .repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_count_shared_in_bucket, "doc_id bigint, shared bigint")
        .groupBy("doc_id")
        .agg(F.sum("shared").alias("shared"))
    )
