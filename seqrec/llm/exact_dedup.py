"""Incremental exact deduplication of documents in a source directory, using Structured Streaming.

The first stream reads each new file once and logs every row's digest, id, batch id and locator (file path
and row index). The second keeps RocksDB state with no TTL, mapping each digest to the id and locator of
its first row (the keeper). Rows with a known digest are candidate duplicates. The candidate and keeper texts
are fetched by locator and compared in full, so a hash collision never drops a document.

The state store holds no text, rows are pre-aggregated by digest before the shuffle, and batch retries
are idempotent. Source files must not be moved or modified; the stream fails if verifying a candidate
requires a missing file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    raise_error,
    regexp_replace,
    sha2,
    unhex,
)

from seqrec.functions.columns import struct_of
from seqrec.llm.corpus import join_by_key, low_disk_usage_conf, lookup, text_or_empty
from seqrec.runtime import (
    create_local_df,
    materialize,
    materialize_measured,
    new_scratch_path,
    session_settings,
)
from seqrec.sources.files import exists, get_file_sizes, write_parquet_if_absent

MAX_LISTED_FILES = 10_000

_SOURCE_SCHEMA = "doc_id bigint, text string"
_LOCATOR = "struct<file: string, row: bigint>"
# Field order defines deduplication priority: the smallest entry is kept.
_ENTRY = f"struct<batch: bigint, no_id: boolean, doc_id: bigint, locator: {_LOCATOR}>"
_LOG_SCHEMAS = {
    "arrivals": f"digest binary, entry {_ENTRY}",
    "collisions": f"text string, entry {_ENTRY}",
    "decisions": f"digest binary, entry {_ENTRY}, keeper {_ENTRY}",
}
_LOST_FILE = (
    "A source file is gone, so a duplicate of one of its texts can't be confirmed"
)
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Avoid holding executor memory or preallocated disk space between batches.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def collapse_spaces(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The regex skips single spaces, the common case."""
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _row_locator() -> Column:
    return struct_of(file="_metadata.file_path", row="_metadata.row_index")


def _join_by_locator(files: DataFrame, locators: DataFrame, how: str) -> DataFrame:
    return join_by_key(
        files, col("locator"), locators.toDF("key"), how, 2 * length("key.file")
    )


class ExactDeduplicator:
    """Deduplicates the Parquet files (``doc_id``, ``text``) in ``source``, storing state and logs in ``folder``.

    Among rows with equal text after ``normalise``, the row from the earliest batch is kept, with ties broken
    by the smallest id. Decisions are final.

    Null text is treated as empty, and long text is never truncated. Null ids sort last, and ties on id are
    broken by file order. Other columns are ignored. Empty input produces no decisions.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        normalise: Callable[[Column], Column] = collapse_spaces,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.source = source.rstrip("/")
        self.folder = folder.rstrip("/")
        self._text = normalise(text_or_empty())
        self._digest = digest

    def catch_up(self, max_files_per_batch: int | None = None) -> ExactDeduplicator:
        """Process all files added since the last call, in a single batch by default."""
        options = (
            {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
        )
        # Use a glob so that the source can be either a single file or a directory.
        source_glob = f"{self.source[:-1]}[{self.source[-1]}]"
        source_df = (
            self.spark.readStream.schema(_SOURCE_SCHEMA)
            .options(**options)
            .parquet(source_glob)
        )
        digests = source_df.select(
            self._digest(self._text).alias("digest"),
            "doc_id",
            _row_locator().alias("locator"),
        )
        self._drain(digests, "arrivals", self._log_arrivals)

        arrivals = self.spark.readStream.schema(_LOG_SCHEMAS["arrivals"]).parquet(
            self._log("arrivals")
        )
        keepers = arrivals.groupBy("digest").agg(F.min("entry").alias("keeper"))
        with session_settings(self.spark, _STATE_ON_DISK):
            self._drain(
                keepers.unionByName(arrivals, allowMissingColumns=True),
                "decisions",
                self._log_decisions,
            )
        return self

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator`` per processed row."""
        decisions_df = self._read_log("decisions").withColumn(
            "group", col("keeper.locator")
        )
        is_kept = col("entry") == col("keeper")
        group_sizes = (
            decisions_df.filter(~is_kept)
            .groupBy("group")
            .agg((count("*") + 1).alias("group_size"))
        )
        return lookup(decisions_df, group_sizes, "group").select(
            "entry.doc_id",
            col("keeper.doc_id").alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            is_kept.alias("kept"),
            "digest",
            "entry.locator",
        )

    def _log(self, name: str, batch: int | str = "*") -> str:
        return f"{self.folder}/{name}/batch-{batch}"

    def _read_log(self, name: str) -> DataFrame:
        if not get_file_sizes(self.spark, self._log(name)):
            return create_local_df(self.spark, [], _LOG_SCHEMAS[name])
        return self.spark.read.schema(_LOG_SCHEMAS[name]).parquet(self._log(name))

    def _drain(
        self,
        stream: DataFrame,
        name: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/state/{name}"
        )
        writer.foreachBatch(process_batch).trigger(
            availableNow=True
        ).start().awaitTermination()

    def _log_arrivals(self, rows: DataFrame, batch: int) -> None:
        batch_id = lit(batch).cast("bigint")
        entry = struct_of(
            batch=batch_id, no_id=isnull("doc_id"), doc_id="doc_id", locator="locator"
        )
        write_parquet_if_absent(
            rows.select("digest", entry.alias("entry")), self._log("arrivals", batch)
        )

    def _log_decisions(self, batch_df: DataFrame, batch: int) -> None:
        """Log decisions for ``batch_df``, which holds new entries and, as separate rows, each digest's keeper."""
        batch_df.write.parquet(path := new_scratch_path(self.spark, "update"))
        if exists(self.spark, self._log("decisions", batch)):
            return
        batch_df = self.spark.read.schema(batch_df.schema).parquet(path)
        entries, keepers = (
            batch_df.select("digest", name).filter(isnotnull(name))
            for name in ("entry", "keeper")
        )
        decisions_df = materialize(
            lookup(entries, keepers, "digest", "inner"), "judged"
        )
        collisions, [num_collisions] = materialize_measured(
            self._unequal_hits(decisions_df), "unequal", count("*")
        )
        if num_collisions:
            write_parquet_if_absent(collisions, self._log("collisions", batch))
            decisions_df = self._with_collisions_resolved(decisions_df)
        write_parquet_if_absent(
            decisions_df.select("digest", "entry", "keeper"),
            self._log("decisions", batch),
        )

    def _files_with(self, locators: DataFrame) -> DataFrame:
        """Read the source files referenced by ``locators``, or all files if there are too many for an IN filter."""
        paths = [
            path
            for [path] in locators.select("locator.file")
            .distinct()
            .take(MAX_LISTED_FILES + 1)
        ]
        df = self.spark.read.schema(_SOURCE_SCHEMA).parquet(self.source)
        return (
            df
            if len(paths) > MAX_LISTED_FILES
            else df.filter(col("_metadata.file_path").isin(paths))
        )

    def _unequal_hits(self, decisions_df: DataFrame) -> DataFrame:
        """Return ``text`` and ``entry`` for hash collisions: candidates whose text differs from their keeper's."""
        candidates = decisions_df.filter(col("entry") != col("keeper"))
        locators = candidates.select(
            explode(array("entry.locator", "keeper.locator")).alias("locator")
        )
        docs = self._files_with(locators).select(
            _row_locator().alias("locator"), "text"
        )
        texts = materialize(
            _join_by_locator(docs, locators.distinct(), "semi").withColumn(
                "text", self._text
            ),
            "texts",
        )
        pairs = candidates.select(
            "entry", col("keeper.locator").alias("other"), "entry.locator"
        )
        text_pairs = lookup(
            pairs.join(texts, "locator", "left"),
            texts.toDF("other", "other_text"),
            "other",
        )
        is_collision = coalesce(
            col("text") != col("other_text"), raise_error(lit(_LOST_FILE))
        )
        return text_pairs.filter(is_collision).select("text", "entry")

    def _with_collisions_resolved(self, decisions_df: DataFrame) -> DataFrame:
        """Reassign keepers for hash collisions by grouping the colliding rows by full text across all batches."""
        collisions = self._read_log("collisions")
        true_keepers = lookup(
            collisions,
            collisions.groupBy("text").agg(F.min("entry").alias("true_keeper")),
            "text",
        )
        joined_df = decisions_df.join(true_keepers.drop("text"), "entry", "left")
        return joined_df.withColumn("keeper", coalesce("true_keeper", "keeper"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Remove exact duplicates using :class:`ExactDeduplicator`, preserving all columns.

    The DataFrame is first staged in the shared directory because locators require immutable files.
    """
    spark = docs.sparkSession
    folder = new_scratch_path(docs.sparkSession, "exact-dedup")
    aliases = [
        f"column_{i}" if name != "text" else name for i, name in enumerate(docs.columns)
    ]
    staged_df = docs.select("*", col("doc_id").cast("bigint")).toDF(*aliases, "doc_id")
    with low_disk_usage_conf(spark):
        staged_df.write.parquet(f"{folder}/source")
    decisions_df = (
        ExactDeduplicator(spark, f"{folder}/source", folder).catch_up().decisions()
    )
    source_df = (
        spark.read.schema(staged_df.schema)
        .parquet(f"{folder}/source")
        .withColumn("locator", _row_locator())
    )
    duplicate_locators = decisions_df.filter(~col("kept")).select("locator")
    return (
        _join_by_locator(source_df, duplicate_locators, "anti")
        .select(*aliases)
        .toDF(*docs.columns)
    )
