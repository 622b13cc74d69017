"""A table with one row per key that supports upserts on plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from seqrec.operators.groups import Transform, latest_per_group
from seqrec.runtime import create_local_df
from seqrec.sources.files import get_dir_size
from seqrec.sources.versions import VersionedFolder

MAX_PARTS = 8


class KeyedTable:
    """A merge-on-read table: each upsert writes its rows as a new part, and reads merge the parts by key.

    The default merge is last-write-wins. A custom ``merge`` can be any associative reduction to one row
    per key. Small parts are compacted as they accumulate, so the cost of an upsert scales with the
    size of the change rather than the size of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        keys: Sequence[str],
        merge: Transform | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = VersionedFolder(spark, root)
        self._merge = merge or (lambda rows: latest_per_group(rows, keys, ["_part"]))

    def read(self) -> DataFrame:
        return self._merged(self._state()["parts"])

    def last_batch(self) -> int:
        """Return the highest committed ``batch_id``, or -1 if there is none."""
        return self._state()["batch_id"]

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``rows``, which must be unique by key. An already committed ``batch_id`` is skipped."""
        state = self._state()
        if batch_id is None:
            batch_id = state["batch_id"]
        elif batch_id <= state["batch_id"]:
            return
        parts = self._commit(rows, state["parts"], batch_id)
        if len(parts) > MAX_PARTS:
            sizes = [part["bytes"] for part in parts]
            compact_from = next(
                (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
                len(sizes) - 2,
            )
            self._commit(
                self._merged(parts[compact_from:]), parts[:compact_from], batch_id
            )

    def compact(self) -> None:
        """Compact the table into a single Parquet directory with one row per key, readable by external tools."""
        state = self._state()
        if len(state["parts"]) > 1:
            self._commit(self._merged(state["parts"]), [], state["batch_id"])

    def _state(self) -> dict:
        latest = self._folder.latest()
        return latest.report if latest else {"parts": [], "batch_id": -1}

    def _commit(
        self, rows: DataFrame, retained_parts: list[dict], batch_id: int
    ) -> list[dict]:
        with self._folder.new_version() as version:
            rows.select(*self.schema.names).to(self.schema.toNullable()).write.parquet(
                version.path
            )
            parts = [
                *retained_parts,
                {
                    "folder": version.name,
                    "bytes": get_dir_size(self.spark, version.path),
                },
            ]
            version.report.update(parts=parts, batch_id=batch_id)
        return parts

    def _merged(self, parts: list[dict]) -> DataFrame:
        part_dfs = [
            self.spark.read.schema(self.schema).parquet(
                f"{self._folder.root}/{p['folder']}"
            )
            for p in parts
        ]
        if len(part_dfs) <= 1:
            return (
                part_dfs[0]
                if part_dfs
                else create_local_df(self.spark, [], self.schema)
            )
        union_df = reduce(
            DataFrame.union,
            [df.withColumn("_part", lit(i)) for i, df in enumerate(part_dfs)],
        )
        return self._merge(union_df).select(*self.schema.names)
