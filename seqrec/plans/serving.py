"""Batch recommendation, and reports on serving results and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seqrec.functions.decoding import format_list
from seqrec.jobs import encoding, serving
from seqrec.operators.groups import lookup_join
from seqrec.operators.latency import sketched_percentiles
from seqrec.operators.ranking_metrics import ndcg, target_rank
from seqrec.operators.recommendations import (
    DEFAULT_TOP_K,
    LINE_ORDER,
    encoder_inputs,
    latest_finished_run,
)
from seqrec.operators.retrieval import exclude_seen
from seqrec.operators.sequences import rating_targets
from seqrec.runtime import new_scratch_path
from seqrec.sources.serving_lines import (
    parse_delivered_recommendations,
    parse_runs,
    scan_metric_events,
)
from seqrec.sources.tables import (
    read_non_null_rows,
    read_movie_vectors,
    read_rated_pairs,
    read_serving_lines,
    read_table,
    table_path,
)


def _get_record_source_uri(data_dir: str) -> str:
    return f"parquet://{table_path(data_dir, 'sequence_records')}"


def _load_latest_model(spark: SparkSession, data_dir: str) -> encoding.RunModel:
    runs = read_serving_lines(spark, data_dir, "runs")
    checkpoints = read_table(spark, data_dir, "run_checkpoints")
    return encoding.load_latest_checkpoint(
        parse_runs(runs), checkpoints, read_movie_vectors(spark, data_dir)
    )


def export_request_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's current sequence as a request to evenly split JSON Lines files, and read them back."""
    return serving.export_requests(
        spark, _get_record_source_uri(data_dir), new_scratch_path(spark, "requests")
    ).rows


def recommend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top unseen movies for each request line, or an error status if it cannot be served."""
    lines = read_serving_lines(spark, data_dir, "requests")
    records = read_table(spark, data_dir, "sequence_records")
    movies = read_movie_vectors(spark, data_dir)
    return serving.serve_requests(
        lines, records, movies, new_scratch_path(spark, "answers")
    ).rows


def request_encoder_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request into fixed-length id and timestamp arrays for a time-aware encoder."""
    lines = read_serving_lines(spark, data_dir, "requests")
    records = read_table(spark, data_dir, "sequence_records")
    return encoder_inputs(serving.resolve_requests(lines, records), LINE_ORDER)


def encode_with_trained_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store user query vectors using the last checkpoint of the latest finished run that has one."""
    records = read_table(spark, data_dir, "sequence_records")
    model = _load_latest_model(spark, data_dir)
    return encoding.encode_users(
        records, model, new_scratch_path(spark, "user_vectors")
    ).rows


def recommend_with_trained_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve requests with the latest checkpoint's encoder, which uses the stored timestamps."""
    lines = read_serving_lines(spark, data_dir, "requests")
    records = read_table(spark, data_dir, "sequence_records")
    model = _load_latest_model(spark, data_dir)
    return serving.serve_requests(
        lines, records, model.items, new_scratch_path(spark, "answers"), model.encoder
    ).rows


def write_back_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all result lines into a new table keyed by user, and return it with the item lists as strings."""
    lines = read_serving_lines(spark, data_dir, "results")
    recommendations = serving.sink_recommendations_upsert(
        lines, new_scratch_path(spark, "serving")
    )
    return recommendations.withColumn("item_ids", format_list("item_ids"))


def batch_recommend_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load previously delivered recommendations, then refresh them for all users with a current record."""
    target_path = new_scratch_path(spark, "serving")
    serving.sink_recommendations_upsert(
        read_serving_lines(spark, data_dir, "results"), target_path
    )
    movies = read_movie_vectors(spark, data_dir)
    return serving.refresh_recommendations(
        spark, _get_record_source_uri(data_dir), movies, target_path
    ).rows


def latest_finished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's latest finished training run, whose model would be used for batch scoring."""
    return latest_finished_run(parse_runs(read_serving_lines(spark, data_dir, "runs")))


def recommendation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary of each batch run: result count, mean list length and the first three lines."""
    return serving.summarize_runs(
        read_serving_lines(spark, data_dir, "results"),
        new_scratch_path(spark, "summaries"),
    ).rows


def filter_seen_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove movies the user has already rated from each delivered list, and keep the top 10."""
    recommendations = parse_delivered_recommendations(
        read_serving_lines(spark, data_dir, "results")
    )
    return exclude_seen(
        recommendations, read_rated_pairs(spark, data_dir), DEFAULT_TOP_K
    )


def delivered_target_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank of the user's last movie in each delivered list, with per-list ranking metrics."""
    recommendations = parse_delivered_recommendations(
        read_serving_lines(spark, data_dir, "results")
    )
    joined_df = lookup_join(
        recommendations,
        rating_targets(read_non_null_rows(spark, data_dir, "ratings")),
        "user_id",
        "inner",
    )
    ranks = joined_df.select(
        "path",
        "line_no",
        "user_id",
        "target_id",
        "target_rating",
        target_rank("item_ids", "target_id").alias("rank"),
    )
    rank = col("rank")
    return ranks.withColumns(
        {"hit_10": rank <= 10, "ndcg_10": ndcg(rank, 10), "reciprocal_rank": 1 / rank}
    )


def score_accuracy_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the inference accuracy log and report its normalized entropy, accuracy and per-request AUC."""
    lines = read_serving_lines(spark, data_dir, "accuracy")
    return serving.score_accuracy_lines(lines, new_scratch_path(spark, "accuracy")).rows


def endpoint_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles, mean and throughput per endpoint and logged metric."""
    lines = read_serving_lines(spark, data_dir, "metrics")
    return serving.report_endpoint_latency(
        lines, new_scratch_path(spark, "latency")
    ).rows


def approximate_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per serving stage across all endpoints, using bounded-size sketches."""
    observations = scan_metric_events(read_serving_lines(spark, data_dir, "metrics"))
    return sketched_percentiles(
        observations.filter(col("unit") == "Milliseconds"), ["metric"]
    )
