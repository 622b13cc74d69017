"""Queries that compute evaluation metrics from logged predictions and training losses from stored embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, to_date

from seqrec.operators import auc, losses, metrics
from seqrec.operators.sequences import rating_targets
from seqrec.runtime import run_concurrently
from seqrec.sources.tables import (
    VECTOR_WIDTH,
    read_non_null_rows,
    read_movie_vectors,
    read_table,
    read_user_vectors,
)

TASK_KEYS = ("phase", "task")
LOG_ORDER = ("logged_at", "request_id", "candidate_no")
# Sliding window sizes (training and all other phases) and reporting interval, in number of predictions.
TRAIN_WINDOW_SIZE = 2500
EVAL_WINDOW_SIZE = 1000
REPORT_INTERVAL = 40


def _read_scored_predictions(
    spark: SparkSession, data_dir: str, *task_types: str
) -> DataFrame:
    return metrics.scored_rows(
        read_table(spark, data_dir, "prediction_log"), *task_types
    )


def _read_users_with_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    targets = rating_targets(read_non_null_rows(spark, data_dir, "ratings")).select(
        "user_id", "target_id"
    )
    return targets.join(read_user_vectors(spark, data_dir), "user_id")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normalized entropy and accuracy for each binary task, separately for training and evaluation."""
    return metrics.binary_metrics(
        _read_scored_predictions(spark, data_dir, "binary"), TASK_KEYS
    )


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted MSE and MAE for each regression task."""
    return metrics.regression_errors(
        _read_scored_predictions(spark, data_dir, "regression"), TASK_KEYS
    )


def grouped_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's grouped AUC (GAUC) as the mean of its per-request AUCs."""
    return auc.grouped_auc(
        _read_scored_predictions(spark, data_dir, "binary"), TASK_KEYS, ["request_id"]
    )


def global_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact weighted area under the ROC curve over all of a task's predictions."""
    return auc.auc(_read_scored_predictions(spark, data_dir, "binary"), TASK_KEYS)


def approximate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each task's daily weighted AUC from a histogram, accurate to within 0.005."""
    predictions = _read_scored_predictions(spark, data_dir, "binary").withColumn(
        "day", to_date("logged_at")
    )
    return auc.binned_auc(predictions, [*TASK_KEYS, "day"])


def windowed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normalized entropy and accuracy over a sliding window of each task's most recent predictions."""
    predictions = _read_scored_predictions(spark, data_dir, "binary")
    is_training = col("phase") == "train"
    train_metrics, eval_metrics = run_concurrently(
        spark,
        lambda: metrics.windowed_metrics(
            predictions.filter(is_training),
            TASK_KEYS,
            LOG_ORDER,
            TRAIN_WINDOW_SIZE,
            REPORT_INTERVAL,
        ),
        lambda: metrics.windowed_metrics(
            predictions.filter(~is_training),
            TASK_KEYS,
            LOG_ORDER,
            EVAL_WINDOW_SIZE,
            REPORT_INTERVAL,
        ),
    )
    return train_metrics.union(eval_metrics)


def merge_worker_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-worker accuracy and merge the partial aggregates into overall accuracy."""
    by_worker = _read_scored_predictions(spark, data_dir, "binary").groupBy(
        *TASK_KEYS, "worker"
    )
    partials = by_worker.agg(
        count("*").alias("n"), count_if(metrics.is_correct()).alias("correct")
    )
    return metrics.merge_metric_partials(partials, TASK_KEYS, "correct", "n")


def multitask_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's weighted loss and the total multi-task ranking loss per phase."""
    return metrics.multitask_loss(
        _read_scored_predictions(spark, data_dir, "binary", "regression"), ["phase"]
    )


def sampled_softmax_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the softmax loss for each user's last movie against 128 sampled negatives."""
    return losses.sampled_softmax_loss(
        _read_users_with_targets(spark, data_dir), read_movie_vectors(spark, data_dir)
    )


def sampled_binary_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary cross-entropy for each user's last movie against one sampled negative."""
    return losses.bce_sampled_loss(
        _read_users_with_targets(spark, data_dir), read_movie_vectors(spark, data_dir)
    )


def rating_binary_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary cross-entropy of user-movie embedding similarity, using scaled ratings as soft labels."""
    vectors = read_user_vectors(spark, data_dir), read_movie_vectors(spark, data_dir)
    return losses.bce_rating_loss(
        read_table(spark, data_dir, "ratings"), *vectors, VECTOR_WIDTH
    )
