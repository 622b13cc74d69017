"""Move list columns between Arrow batches and NumPy inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seqrec.functions.vectors import EPSILON


class Ragged(NamedTuple):
    """A list column as flat values and one length per row. A null list has length 0."""

    values: np.ndarray
    lengths: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(
            np.cumsum(self.lengths) - self.lengths, self.lengths
        )


def to_ragged(lists: pa.Array | pa.ChunkedArray) -> Ragged:
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return Ragged(
        lists.flatten().to_numpy(zero_copy_only=False),
        lists.value_lengths().fill_null(0).to_numpy(),
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as the rows of a double-precision matrix; null vectors become zeros."""
    values, lengths = to_ragged(vectors)
    if not np.isin(lengths, (0, width)).all():
        raise ValueError(
            f"Expected vectors of {width} values, found lengths {np.unique(lengths).tolist()}"
        )
    matrix = np.zeros((len(lengths), width))
    matrix[lengths > 0] = values.reshape(np.count_nonzero(lengths), width)
    return matrix


def from_ragged(
    values: np.ndarray | pa.Array,
    lengths: np.ndarray,
    missing: np.ndarray | None = None,
) -> pa.Array:
    """A list column. Rows marked ``missing`` are null and must have length 0."""
    ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(
        ends, values, mask=None if missing is None else pa.array(missing)
    )


def from_matrix(matrix: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    """A list column with one list per matrix row, or null for rows marked ``missing``."""
    if missing is None:
        return from_ragged(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
    return from_ragged(matrix[~missing].ravel(), ~missing * matrix.shape[1], missing)


def to_comma_separated(lists: pa.Array) -> pa.Array:
    """Each list of numbers as text. Decimals such as ratings take few values, so each is spelled only once."""
    values = lists.flatten()
    if pa.types.is_floating(values.type):
        coded = values.dictionary_encode()
        tokens = coded.dictionary.cast(pa.string()).take(coded.indices)
    else:
        tokens = values.cast(pa.string())
    return pc.binary_join(from_ragged(tokens, lists.value_lengths()), ",")


def with_columns(
    batch: pa.RecordBatch, columns: dict[str, np.ndarray | pa.Array]
) -> pa.RecordBatch:
    return pa.record_batch(
        [*batch.columns, *columns.values()], names=[*batch.schema.names, *columns]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the matrices made from one slice stay small."""
    rows = max(rows, 1)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def slice_batches_by_value_count(
    batches: Iterable[pa.RecordBatch], lists: str, values: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices whose list column holds about so many values."""
    for batch in batches:
        lengths = batch[lists].value_lengths().fill_null(0).to_numpy()
        starts = np.unique((np.cumsum(lengths) - lengths) // values, return_index=True)[
            1
        ]
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each run of consecutive rows; an empty run sums to zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(values, (np.cumsum(lengths) - lengths)[filled])
    return sums


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale the last axis to unit length; zero vectors stay zero."""
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=-1, keepdims=True), EPSILON
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = -values
    with np.errstate(over="ignore"):
        np.exp(result, out=result)
    result += 1
    return np.reciprocal(result, out=result)


def softmax(values: np.ndarray, axis: int = -1) -> np.ndarray:
    weights = values - values.max(axis, keepdims=True)
    np.exp(weights, out=weights)
    weights *= 1 / weights.sum(axis, keepdims=True)
    return weights
