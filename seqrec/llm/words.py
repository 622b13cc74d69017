"""Split and hash the words of many texts at once, inside a task and without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seqrec.functions.batches import Ragged, segment_sums
from seqrec.functions.randomness import mix_bits

SLICE_BYTES = 4 << 20

# Entry n keeps the first n bytes of a little-endian 64-bit value.
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# An odd multiplier that makes the hash of a word sequence depend on its order.
_ORDER_FACTOR = np.uint64(0xD1342543DE82EF95)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices whose ``text`` column holds about so many bytes. No text is cut."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        starts = np.unique((np.cumsum(lengths) - lengths) // size, return_index=True)[1]
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts without nulls, end to end, and the offsets that bound each text."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_rows(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary column whose rows hold the raw bytes of consecutive runs of values."""
    offsets = pa.array(
        np.concatenate([[0], np.cumsum(lengths)]) * values.itemsize, pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def run_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the runs with these starts and lengths, one run after the other."""
    positions = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def word_hashes(texts: pa.Array) -> Ragged:
    """A 64-bit hash for every word of every text."""
    data, bounds = utf8_bytes(texts)
    in_word = np.pad((data != 0x20) & ((data < 0x09) | (data > 0x0D)), 1)
    goes_on = in_word[:-1] & in_word[1:]
    goes_on[bounds] = False
    starts = np.flatnonzero(in_word[1:] & ~goes_on)
    sizes = np.flatnonzero(in_word[:-1] & ~goes_on) - starts

    eight_bytes_from = np.ndarray(
        len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
    )
    hashes = mix_bits(
        eight_bytes_from[starts] & _BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.view(np.uint64)
    long = np.flatnonzero(sizes > 8)
    counts = (sizes[long] - 1) // 8
    word = np.repeat(long, counts)
    skipped = 8 * run_positions(np.ones_like(counts), counts)
    tails = (
        eight_bytes_from[starts[word] + skipped]
        & _BYTE_MASKS[np.minimum(sizes[word] - skipped, 8)]
    )
    hashes[long] += segment_sums(
        mix_bits(mix_bits(tails) + skipped.view(np.uint64)), counts
    )
    return Ragged(mix_bits(hashes), np.diff(np.searchsorted(starts, bounds)))


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """For every position, a hash of the n words from there on. Words past the end count as zero."""
    padded = np.pad(hashes, (0, n))
    result = hashes.copy()
    for step in range(1, n):
        result *= _ORDER_FACTOR
        result += padded[step : step + len(hashes)]
    return result
