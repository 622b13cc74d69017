"""Upsert a stream into a keyed table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seqrec.operators.groups import Transform
from seqrec.runtime import create_local_df
from seqrec.sources.keyed_table import KeyedTable

Trigger = Mapping[str, Any]
# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep a job running.
AVAILABLE_NOW: Trigger = {"availableNow": True}


@dataclass(frozen=True)
class StreamingTable:
    query: StreamingQuery
    table: KeyedTable

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then compact the table and return its contents."""
        self.query.awaitTermination()
        self.table.compact()
        return self.table.read()


def start_foreach_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    root_dir: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``batch_fn`` on each micro-batch's new or updated rows, resuming from the checkpoint under ``root_dir``."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(batch_fn)
    return (
        writer.option("checkpointLocation", f"{root_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def upsert_stream(
    stream_df: DataFrame,
    root_dir: str,
    keys: Sequence[str],
    reduce: Transform = lambda df: df,
    merge: Transform | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingTable:
    """Upsert each micro-batch's new or updated rows, applying ``reduce`` first to get one row per key.

    The table records its last committed batch ID, so a batch replayed after a restart is skipped. The
    checkpoint is stored next to the table under ``root_dir``; restart with the same directory to resume.
    """
    spark = stream_df.sparkSession
    table = KeyedTable(
        spark,
        f"{root_dir}/table",
        reduce(create_local_df(spark, [], stream_df.schema)).schema,
        keys,
        merge,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_batch():
            table.upsert(reduce(batch_df), batch_id)
        else:
            # Stateful operators commit their state only once the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    return StreamingTable(
        start_foreach_batch(stream_df, upsert_batch, root_dir, trigger), table
    )
