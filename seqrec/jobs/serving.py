"""Batch serving: export requests, score them, upsert the recommendations, and report on the logs."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, inline, lit, split_part, when

from seqrec.functions.columns import all_not_null
from seqrec.operators.auc import quality_report
from seqrec.operators.embeddings import Encoder
from seqrec.operators.groups import latest_per_group
from seqrec.operators.latency import latency_summary
from seqrec.operators.metrics import scored_rows
from seqrec.operators.recommendations import (
    LINE_ORDER,
    recommend_batch,
    recommendation_summary,
    resolve_request_history,
)
from seqrec.operators.vector_table import VectorTable
from seqrec.runtime import run_concurrently, materialize, materialize_measured, store
from seqrec.sources.files import read_lines, write_json
from seqrec.sources.keyed_table import KeyedTable
from seqrec.sources.records import get_latest_histories, current_records, fetch_records
from seqrec.sources.request_files import (
    scan_request_jsonl,
    sink_request_jsonl,
    sink_result_jsonl,
)
from seqrec.sources.serving_lines import (
    parse_requests,
    parse_results,
    scan_metric_events,
    scan_prediction_log,
)
from seqrec.sources.versions import JobResult, VersionedFolder

BATCH_TOP_K = 20
REQUEST_SPLITS = 4
RESULT_SCHEMA = "user_id bigint, item_ids array<bigint>, path string, line_no bigint"


class ResultStore(Protocol):
    """Storage backend for recommendations, with one ``RESULT_SCHEMA`` row per user."""

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by user, leaving other users unchanged."""

    def read(self) -> DataFrame:
        """Return all rows."""


def _open_parquet_store(spark: SparkSession, uri: str) -> KeyedTable:
    return KeyedTable(spark, uri.partition("://")[2], RESULT_SCHEMA, ["user_id"])


# Register a URI scheme here to write recommendations to a serving database.
RESULT_STORES: dict[str, Callable[[SparkSession, str], ResultStore]] = {
    "parquet": _open_parquet_store
}


def get_recommendation_table(
    spark: SparkSession, target: str, store_uri: str | None = None
) -> ResultStore:
    """Open the store of each user's current recommendations, with their source path and line number.

    Defaults to a Parquet table under ``target``.
    """
    uri = store_uri or f"parquet://{target}/recommendations"
    scheme = uri.partition(":")[0].lower()
    if scheme not in RESULT_STORES:
        raise ValueError(
            f"Unknown store scheme {scheme!r}; choose from {sorted(RESULT_STORES)}"
        )
    return RESULT_STORES[scheme](spark, uri)


def get_rejected_results_table(spark: SparkSession, target: str) -> KeyedTable:
    """Return the table of rejected result lines, keyed by path and line number."""
    return KeyedTable(
        spark,
        f"{target}/rejected",
        "path string, line_no bigint, line string",
        LINE_ORDER,
    )


def export_requests(
    spark: SparkSession,
    source: str,
    output: str,
    top_k: int = BATCH_TOP_K,
    splits: int = REQUEST_SPLITS,
    user_limit: int | None = None,
) -> JobResult:
    """Write a request for each user's latest sequence at the ``source`` URI, and read the files back."""
    sequences = current_records(fetch_records(spark, source), "item_ids")
    with VersionedFolder(spark, output).new_version() as run:
        run.report.update(
            sink_request_jsonl(sequences, run.path, top_k, splits, user_limit)
        )
    return JobResult(scan_request_jsonl(spark, run.path), run)


def resolve_requests(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Parse request lines and resolve each history, either provided inline or looked up in ``records``."""
    return resolve_request_history(
        parse_requests(lines).drop("line"), get_latest_histories(records)
    )


def serve_requests(
    lines: DataFrame,
    records: DataFrame,
    item_vectors: DataFrame,
    output: str,
    encoder: Encoder | None = None,
    scorer: str = "unit_item",
) -> JobResult:
    """Score requests and write ``results`` as JSON Lines. Invalid requests get an error status without failing the job."""
    requests = resolve_requests(lines, records)
    with VersionedFolder(lines.sparkSession, output).new_version() as run:
        responses = recommend_batch(
            requests, LINE_ORDER, VectorTable(item_vectors), encoder, scorer=scorer
        )
        responses = store(responses, f"{run.path}/answers")
        sink_result_jsonl(
            responses.filter(col("status") == "ok"), f"{run.path}/results"
        )
    return JobResult(responses, run)


def _apply_results(
    results: DataFrame, target: str, result_store: ResultStore
) -> DataFrame:
    spark = results.sparkSession
    is_valid = all_not_null(["user_id", "item_ids"])
    latest_results = latest_per_group(
        results.filter(is_valid).select("user_id", "item_ids", *LINE_ORDER),
        ["user_id"],
        LINE_ORDER,
    )
    run_concurrently(
        spark,
        lambda: result_store.upsert(latest_results),
        lambda: get_rejected_results_table(spark, target).upsert(
            results.filter(~is_valid)
        ),
    )
    return result_store.read()


def sink_recommendations_upsert(
    lines: DataFrame, target: str, store_uri: str | None = None
) -> DataFrame:
    """Upsert each user's last valid result, ordered by path and line number, and return the full table.

    Use :func:`seqrec.sources.files.read_lines` to read ``lines`` from nested folders.
    """
    return _apply_results(
        parse_results(lines),
        target,
        get_recommendation_table(lines.sparkSession, target, store_uri),
    )


def refresh_recommendations(
    spark: SparkSession,
    source: str,
    item_vectors: DataFrame,
    target: str,
    top_k: int = BATCH_TOP_K,
    user_limit: int | None = None,
    splits: int = REQUEST_SPLITS,
    encoder: Encoder | None = None,
    store_uri: str | None = None,
) -> JobResult:
    """Fetch sequences, write requests, score them, write results, upsert them and write a summary.

    Each execution writes to its own folder. Returns the full recommendation table, with ``refreshed``
    set to true for users updated by this execution.
    """
    result_store = get_recommendation_table(spark, target, store_uri)
    with VersionedFolder(spark, f"{target}/executions").new_version() as run:
        sequences = materialize(
            current_records(fetch_records(spark, source), "item_ids", "timestamps"),
            "sequences",
        )
        run.report["requests"], corpus = run_concurrently(
            spark,
            lambda: sink_request_jsonl(
                sequences, f"{run.path}/requests", top_k, splits, user_limit
            ),
            lambda: VectorTable(item_vectors),
        )
        lines = (
            spark.read.option("recursiveFileLookup", True)
            .text(f"{run.path}/requests")
            .toDF("line")
        )
        requests = resolve_request_history(parse_requests(lines), stored=None)
        # Request lines have no timestamps, so join them from the source records for the encoder.
        requests = requests.drop("timestamps").join(
            sequences.drop("item_ids"), "user_id"
        )
        sink_result_jsonl(
            recommend_batch(requests, ["user_id"], corpus, encoder),
            f"{run.path}/results",
        )

        results = parse_results(read_lines(spark, f"{run.path}/results"))
        summary = recommendation_summary(
            results.withColumn("execution", lit(run.name)), "execution"
        )
        recommendations, summary = run_concurrently(
            spark, lambda: _apply_results(results, target, result_store), summary.first
        )
        run.report["summary"] = (
            summary.asDict() if summary else {"execution": run.name, "total_users": 0}
        )
        write_json(spark, f"{run.path}/summary.json", run.report["summary"])
    is_refreshed = col("path").contains(f"/{run.name}/").alias("refreshed")
    return JobResult(recommendations.select("user_id", "item_ids", is_refreshed), run)


def summarize_runs(lines: DataFrame, output: str) -> JobResult:
    """Write a JSON summary for each batch run. Result line paths must have the form ``results/<run>/...``."""
    results = (
        parse_results(lines)
        .filter("well_formed")
        .withColumn("run", split_part("path", lit("/"), lit(2)))
    )
    with VersionedFolder(lines.sparkSession, output).new_version() as version:
        summaries = store(
            recommendation_summary(results, "run"), f"{version.path}/table"
        )
        summaries.write.json(f"{version.path}/summaries")
    return JobResult(summaries, version)


def score_accuracy_lines(lines: DataFrame, output: str) -> JobResult:
    """Return one row of counts and quality metrics for an accuracy log. Malformed lines are written to ``rejected``."""
    entries = scan_prediction_log(lines)
    entries = entries.withColumn("line", when(~col("well_formed"), col("line")))
    entries, (num_requests, num_rejected) = materialize_measured(
        entries, "entries", count_if("well_formed"), count("line")
    )
    with VersionedFolder(lines.sparkSession, output).new_version() as run:
        entries.filter("NOT well_formed").select(*LINE_ORDER, "line").write.parquet(
            f"{run.path}/rejected"
        )
        run.report.update(requests=num_requests, rejected=num_rejected)
    candidates = scored_rows(
        entries.filter("well_formed").select(*LINE_ORDER, inline("candidates"))
    )
    metrics = quality_report(candidates, [], LINE_ORDER).select(
        lit(num_requests).cast("bigint").alias("requests"),
        col("n").alias("candidates"),
        lit(num_rejected).cast("bigint").alias("rejected"),
        "ne",
        "accuracy",
        "gauc",
    )
    return JobResult(metrics, run)


def report_endpoint_latency(lines: DataFrame, output: str) -> JobResult:
    """Write endpoint log lines as long-format ``observations``, and summarize each endpoint's metrics."""
    with VersionedFolder(lines.sparkSession, output).new_version() as run:
        observations = store(scan_metric_events(lines), f"{run.path}/observations")
    return JobResult(latency_summary(observations, ["endpoint", "metric", "unit"]), run)
