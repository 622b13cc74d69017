"""Distribute item vectors to the tasks that need them, for tables of any size.

The table's size is measured first. A table within the broadcast limit is broadcast to every executor, so
the lookup needs no shuffle. A larger table stays distributed: each task receives a bounded number of
rows, plus either just the vectors they reference or one bounded tile of the table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    count,
    explode,
    greatest,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from seqrec.functions.batches import slice_batches, to_matrix
from seqrec.operators.groups import lookup_join
from seqrec.runtime import (
    BROADCAST_BYTES,
    TILE_ROWS,
    get_default_parallelism,
    materialize_measured,
    get_shuffle_partitions,
    repartition_if_small,
)

_ROWS_PER_CALL = 2048


@dataclass(eq=False)
class VectorBlock:
    """Vectors held in memory by one task, sorted by ascending id."""

    ids: np.ndarray
    vectors: np.ndarray
    _copies: tuple[np.ndarray, np.ndarray] | None = None

    @classmethod
    def from_arrow(cls, rows: pa.Table, width: int) -> VectorBlock:
        rows = rows.sort_by("item_id")
        return cls(rows["item_id"].to_numpy(), to_matrix(rows["vector"], width))

    @property
    def copies(self) -> tuple[np.ndarray, np.ndarray]:
        """Row indices of duplicate vectors and of their first occurrences. Computed once per block."""
        if self._copies is None:
            as_bytes = self.vectors.view(f"V{self.vectors.shape[1] * 8}").ravel()
            _, first_indices, inverse = np.unique(
                as_bytes, return_index=True, return_inverse=True
            )
            duplicate_indices = np.flatnonzero(
                first_indices[inverse] != np.arange(len(inverse))
            )
            self._copies = duplicate_indices, first_indices[inverse[duplicate_indices]]
        return self._copies

    def locate(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a boolean mask of the ids found in this block, and the row indices of those ids."""
        indices = np.searchsorted(self.ids, ids)
        found = indices < len(self.ids)
        found[found] = self.ids[indices[found]] == ids[found]
        return found, indices[found]

    def gather(self, ids: np.ndarray) -> np.ndarray:
        """Return the vector for each id, or a zero vector for unknown ids."""
        found, indices = self.locate(ids)
        vectors = np.zeros((*ids.shape, self.vectors.shape[1]))
        vectors[found] = self.vectors[indices]
        return vectors


Kernel = Callable[[pa.RecordBatch, VectorBlock], pa.RecordBatch]


def extended_schema(
    rows: DataFrame, passthrough_cols: Sequence[str], added_ddl: str
) -> StructType:
    """Build a kernel's output schema from its passthrough columns and a DDL string of added columns."""
    return StructType(
        [
            *(rows.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(added_ddl),
        ]
    )


class VectorTable:
    """A vector lookup table backed by a DataFrame of ``item_id`` (unique) and ``vector``."""

    def __init__(self, rows: DataFrame, broadcast: bool = True):
        self.rows = rows.select("item_id", "vector")
        self.spark = rows.sparkSession
        self.size, width = self.rows.agg(
            count("*"), F.max(array_size("vector"))
        ).first()
        self.width = width or 0
        self.is_broadcast = broadcast and self.size * (
            self.width + 1
        ) * 8 <= BROADCAST_BYTES.of(self.spark)

    @cached_property
    def _shared_block(self):
        block = VectorBlock.from_arrow(self.rows.toArrow(), self.width)
        return self.spark.sparkContext.broadcast((block.ids, block.vectors))

    def map_with_all(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        kernel: Kernel,
        schema: StructType | str,
    ) -> DataFrame:
        """Apply a kernel to ``rows`` with access to all vectors. Requires a broadcast table."""
        if not self.is_broadcast:
            raise ValueError(
                f"A table of {self.size} vectors exceeds {BROADCAST_BYTES.key}"
            )
        broadcast_block = self._shared_block

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block = VectorBlock(*broadcast_block.value)
            return (
                kernel(batch, block) for batch in slice_batches(batches, _ROWS_PER_CALL)
            )

        return repartition_if_small(rows, *keys).mapInArrow(process_partition, schema)

    def map_with_named(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        ids: Column | str,
        kernel: Kernel,
        schema: StructType | str,
    ) -> DataFrame:
        """Apply a kernel to ``rows`` with the vectors referenced by the ``ids`` array. ``keys`` identify a row."""
        if self.is_broadcast:
            return self.map_with_all(rows, keys, kernel, schema)
        rows, (num_ids,) = materialize_measured(
            rows, "vector_users", F.sum(greatest(array_size(ids), lit(1)))
        )
        num_tiles = max(
            get_default_parallelism(self.spark),
            math.ceil((num_ids or 0) / TILE_ROWS.of(self.spark)),
        )
        rows = rows.withColumn(
            "_tile", pmod(xxhash64(*keys), lit(num_tiles)).cast("int")
        )
        return map_tiles(rows, self.named_by(rows, ids), self.width, kernel, schema)

    def named_by(self, rows: DataFrame, ids: Column | str) -> DataFrame:
        """Return the vectors referenced by each ``_tile`` of ``rows``, deduplicated by id within the tile."""
        referenced_ids = rows.select("_tile", explode(ids).alias("item_id")).distinct()
        return lookup_join(referenced_ids, self.rows, "item_id", "inner")


def map_tiles(
    rows: DataFrame,
    vectors: DataFrame,
    width: int,
    kernel: Kernel,
    schema: StructType | str,
) -> DataFrame:
    """Apply a kernel to the rows of each ``_tile`` with that tile's vectors. Callers must limit the tile size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def process_tile(tile_rows: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        block = VectorBlock.from_arrow(tile_vectors, width)
        batches = slice_batches(
            tile_rows.drop_columns("_tile").to_batches(), _ROWS_PER_CALL
        )
        results = [kernel(batch, block) for batch in batches]
        return pa.Table.from_batches(results) if results else pa.table({})

    return cogroup_tiles(rows, vectors).applyInArrow(process_tile, schema)


def cogroup_tiles(rows: DataFrame, vectors: DataFrame):
    """Cogroup two DataFrames by ``_tile``.

    Tiles are small in bytes but expensive to process, so Spark must not coalesce their partitions.
    """
    num_partitions = max(
        get_default_parallelism(rows.sparkSession),
        get_shuffle_partitions(rows.sparkSession),
    )
    left, right = (
        df.toDF(*df.columns).repartitionById(num_partitions, "_tile").groupBy("_tile")
        for df in (rows, vectors)
    )
    return left.cogroup(right)
