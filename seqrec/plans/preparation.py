"""Queries that transform raw logs into sequences and training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqrec.jobs import preparation
from seqrec.jobs.datasets import prepare_dataset
from seqrec.operators import samples
from seqrec.operators.filters import kcore_fixpoint
from seqrec.runtime import new_scratch_path
from seqrec.sources.tables import read_non_null_rows, read_table


def prepare_rating_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write time-ordered sequences with encoded user features and a train/test split. Return one row per rating."""
    return prepare_dataset(
        spark, "parquet", data_dir, new_scratch_path(spark, "rating_sequences")
    ).rows


def prepare_review_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write review sequences with dense IDs, dropping infrequent users and items. Return one row per user."""
    reviews = read_table(spark, data_dir, "book_reviews")
    return preparation.prepare_reviews(
        reviews, new_scratch_path(spark, "review_sequences")
    ).rows


def prepare_review_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the review sequences and return them in segments of bounded length."""
    reviews = read_table(spark, data_dir, "book_reviews")
    return preparation.prepare_reviews(
        reviews, new_scratch_path(spark, "review_sequences"), whole=False
    ).rows


def prepare_watch_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sequence per user across consecutive watch logs, with action bitmasks and encoded features."""
    tables = [
        read_table(spark, data_dir, name) for name in ("watch_log", "user_profiles")
    ]
    return preparation.prepare_watches(
        *tables, new_scratch_path(spark, "watch_sequences")
    ).rows


def prepare_watch_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the watch sequences and return them in segments of bounded length."""
    tables = [
        read_table(spark, data_dir, name) for name in ("watch_log", "user_profiles")
    ]
    return preparation.prepare_watches(
        *tables, new_scratch_path(spark, "watch_sequences"), whole=False
    ).rows


def review_core_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core user-item pairs by iteratively removing users and items with fewer than five reviews."""
    return kcore_fixpoint(read_non_null_rows(spark, data_dir, "book_reviews"))


def retrieval_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write leave-last-out train and eval rows, each containing a target and a fixed-width history."""
    ratings = read_non_null_rows(spark, data_dir, "ratings")
    return preparation.write_training_rows(
        ratings, new_scratch_path(spark, "training_rows")
    ).rows


def next_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (current movie, next movie) pairs for autoregressive training."""
    return samples.next_item_pairs(
        samples.training_windows(read_non_null_rows(spark, data_dir, "ratings"))
    )


def rating_ranking_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one ranking sample per user with a weighted history, ten labelled candidates and a query time."""
    return samples.rating_ranking_samples(
        read_non_null_rows(spark, data_dir, "ratings")
    )


def watch_ranking_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one multi-task ranking sample per user with context features and IDs hashed to embedding indices."""
    events = read_table(spark, data_dir, "watch_log")
    profiles = read_table(spark, data_dir, "user_profiles")
    return samples.watch_ranking_samples(events, profiles)
