"""Feature group storage: an append-only record history and a table of the latest record per key."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from seqrec.operators.groups import latest_per_group
from seqrec.runtime import create_local_df
from seqrec.sources.files import exists, read_json, write_json
from seqrec.sources.keyed_table import KeyedTable
from seqrec.sources.versions import VersionedFolder


@dataclass(frozen=True)
class FeatureDefinition:
    """A feature group's schema, entity key (``key``), sort columns (``order``) and deduplication key (``identity``)."""

    schema: str
    key: str
    order: list[str]
    identity: list[str]


class FeatureGroup:
    """A feature group, created if it does not exist. An existing group must have the same definition."""

    def __init__(self, spark: SparkSession, root: str, definition: FeatureDefinition):
        definition_path = f"{root}/definition.json"
        if not exists(spark, definition_path):
            write_json(spark, definition_path, asdict(definition))
        elif read_json(spark, definition_path) != asdict(definition):
            raise ValueError(
                f"The feature group at {root} was created with another definition"
            )
        self._spark = spark
        self._definition = definition
        self._schema = StructType.fromDDL(definition.schema)
        self._loads = VersionedFolder(spark, f"{root}/history")
        self._current = KeyedTable(
            spark,
            f"{root}/current",
            f"{definition.schema}, versions bigint",
            [definition.key],
            self._newest,
        )

    def ingest(self, records: DataFrame) -> None:
        """Append new, deduplicated records to the history, then upsert them into the current table.

        The current table tracks the last load applied, so if a run fails between the two steps,
        the next run applies the pending loads.
        """
        dedup_keys = self._definition.identity
        deduplicated_df = (
            records.select(*self._schema.names)
            .to(self._schema)
            .dropDuplicates(dedup_keys)
        )
        with self._loads.new_version() as load:
            deduplicated_df.join(self.history(), dedup_keys, "anti").select(
                *self._schema.names
            ).write.parquet(load.path)
        pending_df = self._read_loads(
            max(self._current.last_batch(), 0) + 1, load.number
        )
        self._current.upsert(
            self._newest(pending_df.withColumn("versions", lit(1))), load.number
        )

    def history(self) -> DataFrame:
        return self._read_loads(1, self._loads.latest_number())

    def current(self) -> DataFrame:
        """Return the latest record per key, with that key's history record count as ``versions``."""
        return self._current.read()

    def _newest(self, records: DataFrame) -> DataFrame:
        return latest_per_group(
            records,
            [self._definition.key],
            self._definition.order,
            versions=F.sum("versions"),
        )

    def _read_loads(self, first: int, last: int) -> DataFrame:
        paths = [
            self._loads.version(version_number).path
            for version_number in range(first, last + 1)
        ]
        return (
            self._spark.read.schema(self._schema).parquet(*paths)
            if paths
            else create_local_df(self._spark, [], self._schema)
        )
