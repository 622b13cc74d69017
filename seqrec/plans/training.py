"""Train, store and evaluate the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqrec.jobs.training import train_model
from seqrec.runtime import new_scratch_path
from seqrec.sources.versions import JobResult


def _run_training_job(spark: SparkSession, data_dir: str, model_name: str) -> JobResult:
    return train_model(spark, model_name, data_dir, new_scratch_path(spark, model_name))


def train_next_item_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train movie embeddings on rating sequences, and recommend 10 movies for each user's held-out last entry."""
    return _run_training_job(spark, data_dir, "next-item").rows


def train_multitask_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ranker to predict eight video action types, and score candidates for held-out users."""
    return _run_training_job(spark, data_dir, "multitask-ranker").rows


def progressive_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ranker incrementally on each period, and return its predictions for the next period."""
    return _run_training_job(spark, data_dir, "progressive-ranker").rows


def score_inference_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freeze a ranker after the training periods, score every inference request, and write the accuracy log."""
    return _run_training_job(spark, data_dir, "inference-ranker").rows
