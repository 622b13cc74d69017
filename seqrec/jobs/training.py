"""Train a registered model on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seqrec.models.inference_ranker import score_inference_periods
from seqrec.models.multitask_ranker import train_multitask_ranker
from seqrec.models.next_item import train_next_item_model
from seqrec.models.progressive import train_progressively
from seqrec.operators.periods import block_rows
from seqrec.sources.period_lines import scan_period_blocks
from seqrec.sources.tables import read_non_null_rows, read_table
from seqrec.sources.versions import JobResult


def _read_ratings_and_movies(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_non_null_rows(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "movies"),
    ]


def _read_watches_and_profiles(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, "watch_log"),
        read_table(spark, data_dir, "user_profiles"),
    ]


def _read_period_blocks(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        block_rows(
            scan_period_blocks(read_table(spark, data_dir, "period_lines")).accepted
        )
    ]


# (training function, input reader) for each model.
MODELS: dict[
    str, tuple[Callable[..., JobResult], Callable[[SparkSession, str], list[DataFrame]]]
] = {
    "next-item": (train_next_item_model, _read_ratings_and_movies),
    "multitask-ranker": (train_multitask_ranker, _read_watches_and_profiles),
    "progressive-ranker": (train_progressively, _read_period_blocks),
    "inference-ranker": (score_inference_periods, _read_period_blocks),
}


def train_model(
    spark: SparkSession, model_name: str, data_dir: str, output: str, **options
) -> JobResult:
    """Train and save a model, and return its predictions with a report on held-out data."""
    if model_name not in MODELS:
        raise ValueError(f"Unknown model {model_name!r}; choose from {sorted(MODELS)}")
    train_fn, read_inputs = MODELS[model_name]
    return train_fn(*read_inputs(spark, data_dir), output, **options)
