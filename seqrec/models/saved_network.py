"""Batch inference with a pretrained sequence model whose checkpoint is stored as a row of tensors.

Spark selects the checkpoint, collects the histories and provides each task with the item vectors it references.
The tensors have a fixed size of a few hundred kilobytes and are serialized with the task closure.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seqrec.functions.batches import (
    from_matrix,
    sigmoid,
    to_ragged,
    l2_normalize_rows,
    with_columns,
)
from seqrec.functions.vectors import EPSILON
from seqrec.operators.embeddings import Encoder
from seqrec.operators.samples import HISTORY_LENGTH, OUTPUT_SLOTS
from seqrec.operators.vector_table import VectorBlock, VectorTable, extended_schema

# Shapes of the checkpoint tensors. A leading dimension of 2 indexes the layer.
TENSOR_SHAPES = {
    "place": (HISTORY_LENGTH, 32),
    "projection": (2, 128, 32),
    "output": (2, 32, 32),
    "output_bias": (2, 32),
    "distance_bias": (2, HISTORY_LENGTH),
    "gap_bias": (2, 129),
}
_LOG_GAP_STEP = 0.301
_PAIRS_PER_STEP = 1 << 18


def _silu(values: np.ndarray) -> np.ndarray:
    return values * sigmoid(values)


def _layer_norm(values: np.ndarray) -> np.ndarray:
    return (values - values.mean(-1, keepdims=True)) / np.sqrt(
        values.var(-1, keepdims=True) + EPSILON
    )


def _query_vectors(
    tensors: Mapping[str, np.ndarray],
    items: VectorBlock,
    ids: np.ndarray,
    timestamps: np.ndarray,
) -> np.ndarray:
    """Compute one query vector per row for a batch of equal-length histories."""
    length = ids.shape[1]
    width = items.vectors.shape[1]
    states = (math.sqrt(width) * items.gather(ids) + tensors["place"][:length]) * (
        ids != 0
    )[..., None]
    next_timestamps = np.pad(timestamps[:, 1:], ((0, 0), (0, 1)))
    gaps = (
        np.log(
            np.maximum(np.abs(next_timestamps[:, :, None] - timestamps[:, None, :]), 1)
        )
        / _LOG_GAP_STEP
    )
    gaps = np.minimum(gaps.astype(np.int64), tensors["gap_bias"].shape[1] - 1)
    distances = np.arange(length)[:, None] - np.arange(length)
    for layer in range(len(tensors["projection"])):
        gate, value, query, key = np.split(
            _silu(_layer_norm(states) @ tensors["projection"][layer].T), 4, axis=-1
        )
        attn_scores = (
            query @ key.mT
            + tensors["distance_bias"][layer][distances]
            + tensors["gap_bias"][layer][gaps]
        )
        attn_output = (
            (_silu(attn_scores) * (distances >= 0))
            @ value
            / (HISTORY_LENGTH + OUTPUT_SLOTS)
        )
        states = (
            states
            + (gate * _layer_norm(attn_output)) @ tensors["output"][layer].T
            + tensors["output_bias"][layer]
        )
    return l2_normalize_rows(states[:, -1])


def network_encoder(
    checkpoint: Mapping[str, Sequence[float]], items: VectorTable
) -> Encoder:
    """Build an encoder for the ``history`` and ``timestamps`` arrays, which may have at most 200 entries.

    The output vector is null for a null or empty history.
    """
    tensors = {
        name: np.reshape(checkpoint[name], shape)
        for name, shape in TENSOR_SHAPES.items()
    }

    def kernel(batch: pa.RecordBatch, block: VectorBlock) -> pa.RecordBatch:
        (ids, lengths), timestamps = to_ragged(batch["history"]), to_ragged(
            batch["timestamps"]
        ).values.astype(np.float64)
        vectors = np.zeros((batch.num_rows, block.vectors.shape[1]))
        starts = np.cumsum(lengths) - lengths
        for length in np.unique(lengths[lengths > 0]).tolist():
            same_length_rows = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                same_length_rows,
                math.ceil(len(same_length_rows) * length**2 / _PAIRS_PER_STEP),
            ):
                flat_indices = starts[rows, None] + np.arange(length)
                vectors[rows] = _query_vectors(
                    tensors, block, ids[flat_indices], timestamps[flat_indices]
                )
        return with_columns(
            batch, {"vector": from_matrix(vectors, missing=lengths == 0)}
        )

    def encode(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        schema = extended_schema(df, df.columns, "vector array<double>")
        return items.map_with_named(df, keys, "history", kernel, schema)

    return encode
