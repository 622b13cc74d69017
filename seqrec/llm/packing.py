"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Documents are hash-partitioned into shards of bounded size, so the only shuffle also randomizes their order. One
task tokenizes a shard, splits overlong documents into full sequences and packs the remainders. A document that
fits in a sequence is never split (Ding et al. 2024, "Fewer Truncations Improve Language Modeling").
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    inline,
    lit,
    octet_length,
    pmod,
    substring,
    when,
)

from seqrec.functions.batches import Ragged, from_ragged, segment_sums
from seqrec.functions.randomness import DEFAULT_SEED, random_bits
from seqrec.llm.corpus import ROW_WEIGHT, get_num_partitions, get_num_tasks
from seqrec.llm.tokenization import Vocabulary, sanitize_text
from seqrec.llm.words import binary_rows, run_positions, slice_text_batches
from seqrec.operators.groups import skewed_key_condition
from seqrec.operators.ordering import repeat_rows

SEQUENCE_SCHEMA = (
    "sequence_id bigint, length bigint, ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
_ID_BYTES = 4
# Per-document overhead on top of the text size, so that shards of tiny documents stay bounded too.
_ROW_BYTES = 64
_TOKENS_PER_BATCH = 1 << 20


class OpenBins:
    """Partially filled bins, indexed by their free space.

    Leaf c of a segment tree holds c if some bin has exactly that much free space, and each internal node holds
    the maximum of its subtree. Finding the best fit therefore takes O(log capacity), regardless of the bin count.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(self._leaves)]

    def add(self, bin_id: int, free_space: int) -> None:
        self._with_room[free_space].append(bin_id)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its id and free space, or None if no bin fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        bin_id = self._with_room[free_space].pop()
        self._refresh(free_space)
        return bin_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        max_free = free_space if self._with_room[free_space] else 0
        while node and self._most_room[node] != max_free:
            self._most_room[node] = max_free
            node, max_free = node // 2, max(max_free, self._most_room[node ^ 1])


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's 0-based bin id and its offset in that bin. Lengths must be from 1 to ``capacity``."""
    bin_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    open_bins, num_bins = OpenBins(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins += bin_id == num_bins
        bin_ids[piece], offsets[piece] = bin_id, capacity - free_space
        if free_space > length:
            open_bins.add(bin_id, free_space - length)
    return bin_ids, offsets


def _pack_shard(
    shard: int, doc_ids: pa.Array, tokens: Ragged, capacity: int
) -> Iterator[pa.RecordBatch]:
    pieces_per_doc = -(-tokens.lengths // capacity)
    doc_index = np.repeat(np.arange(len(pieces_per_doc)), pieces_per_doc)
    start = capacity * run_positions(np.zeros_like(pieces_per_doc), pieces_per_doc)
    length = np.minimum(tokens.lengths[doc_index] - start, capacity)
    bin_ids, offset = best_fit_decreasing(length, capacity)

    order = np.lexsort((offset, bin_ids))
    doc_index = doc_index[order]
    start = start[order]
    length = length[order]
    offset = offset[order]
    pieces = pa.StructArray.from_arrays(
        [doc_ids.take(doc_index), start, length, tokens.lengths[doc_index], offset],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    token_starts = (np.cumsum(tokens.lengths) - tokens.lengths)[doc_index] + start
    counts = np.bincount(bin_ids)
    first_piece = np.concatenate([[0], np.cumsum(counts)])
    for low, high in pairwise(
        [*range(0, len(counts), max(_TOKENS_PER_BATCH // capacity, 1)), len(counts)]
    ):
        batch_slice = slice(first_piece[low], first_piece[high])
        seq_lengths = segment_sums(length[batch_slice], counts[low:high])
        yield pa.record_batch(
            {
                "sequence_id": (shard << 32) + np.arange(low, high),
                "length": seq_lengths,
                "ids": binary_rows(
                    tokens.values[
                        run_positions(token_starts[batch_slice], length[batch_slice])
                    ].astype("<u4"),
                    seq_lengths,
                ),
                "pieces": from_ragged(pieces[batch_slice], counts[low:high]),
            }
        )


def _assign_shards(texts: DataFrame, shard_bytes: int, seed: int) -> DataFrame:
    """Partition rows by ``shard`` and sort them by a seeded hash. Heavily duplicated rows are salted to avoid skew."""
    num_shards = get_num_partitions(
        texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0], shard_bytes
    )
    salted = texts.withColumn("copy", lit(0).cast("bigint"))
    if (is_skewed := skewed_key_condition(texts, ["doc_id"], ROW_WEIGHT)) is not None:
        numbered_copies = repeat_rows(
            texts.filter(is_skewed).groupBy("doc_id", "text").count(), "count", "copy"
        )
        salted = salted.filter(~is_skewed).union(numbered_copies.drop("count"))
    row_hash = random_bits(seed, "packing", "doc_id", "text", "copy")
    sharded = salted.withColumn("shard", pmod(row_hash, lit(num_shards)).cast("int"))
    return sharded.repartitionById(
        get_num_tasks(texts.sparkSession, num_shards), "shard"
    ).sortWithinPartitions("shard", row_hash)


def _split_batches_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.unique(batch["shard"].to_numpy(), return_index=True)[1]
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    shard_bytes: int = 32 << 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per packed sequence of at most ``capacity`` tokens; every input token appears exactly once.

    ``ids`` holds the ``length`` tokens as little-endian unsigned 32-bit integers, without padding; see
    :func:`padded_ids`. ``pieces`` records each piece's document, token range and offset in the sequence. Sequence
    ids are unique but not consecutive. The result doesn't depend on the order or partitioning of the input.

    A null or empty text encodes to just the EOS token. Rows with null or duplicate ids are packed as separate
    documents. Pieces of equal length are placed in a seeded order. Columns other than ``doc_id`` and ``text``
    are ignored, and empty input gives empty output.
    """
    token_dtype = np.min_scalar_type(vocabulary.largest_id)

    def tokenize_and_pack(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        doc_ids = []
        token_ids = []
        lengths = []
        for batch in slice_text_batches(batches):
            tokens = encoder.encode(batch["text"])
            shard = batch["shard"][0].as_py()
            doc_ids += batch["doc_id"].to_pylist()
            token_ids.append(tokens.values.astype(token_dtype))
            lengths.append(tokens.lengths)
        tokens = Ragged(np.concatenate(token_ids), np.concatenate(lengths))
        return _pack_shard(shard, pa.array(doc_ids, pa.int64()), tokens, capacity)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in groupby(
            _split_batches_by_shard(batches), key=lambda batch: batch["shard"][0]
        ):
            yield from tokenize_and_pack(shard_batches)

    return _assign_shards(sanitize_text(docs), shard_bytes, seed).mapInArrow(
        pack_partition, SEQUENCE_SCHEMA
    )


def padding_length(capacity: int) -> Column:
    """Return the number of pad tokens needed to reach ``capacity``, or 0 if the length is a power of two."""
    return when(bit_count("length") == 1, 0).otherwise(capacity - col("length"))


def padded_ids(capacity: int, pad_id: int) -> Column:
    """Right-pad a sequence's ``ids`` with :func:`padding_length` pad tokens."""
    pad_bytes = pad_id.to_bytes(_ID_BYTES, "little")
    return call_function(
        "rpad",
        "ids",
        ((col("length") + padding_length(capacity)) * _ID_BYTES).cast("int"),
        lit(pad_bytes),
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of the sequence's ``ids``."""
    start_byte = (col("offset") * _ID_BYTES + 1).cast("int")
    num_bytes = (col("length") * _ID_BYTES).cast("int")
    return sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids", substring("ids", start_byte, num_bytes)
    )
