"""Profiling and data quality queries for the interaction logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seqrec.operators import filters, profiling
from seqrec.operators.embeddings import parameter_matrix
from seqrec.operators.groups import lookup_join
from seqrec.operators.rating_matrix import rescale
from seqrec.runtime import repartition_if_small
from seqrec.sources.sequence_files import decode_lists
from seqrec.sources.tables import read_non_null_rows, read_table, read_tensor

# Maps each interaction log to its item ID column.
LOGS = {"ratings": "movie_id", "book_reviews": "item_id", "watch_log": "video_id"}


def validate_rating_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate IDs, item counts and sequence lists for training. Return one row per rule with its violation count."""
    ratings, movies, records = (
        read_table(spark, data_dir, name)
        for name in ("ratings", "movies", "sequence_records")
    )
    return profiling.validate_dataset(
        ratings, movies, decode_lists(repartition_if_small(records))
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each log's size, density and sequence length statistics before and after its preparation filter."""
    ratings, reviews = (
        read_non_null_rows(spark, data_dir, name)
        for name in ("ratings", "book_reviews")
    )
    events = read_table(spark, data_dir, "watch_log")
    stages_by_dataset = {
        "ratings": (ratings, filters.filter_distinct_times(ratings)),
        "book_reviews": (reviews, filters.kcore_filter(reviews)),
        "watch_log": (
            events,
            lookup_join(events, filters.users_in_every_log(events), "user_id", "semi"),
        ),
    }
    reports = [
        profiling.dataset_stats(df, LOGS[name]).select(
            lit(name).alias("dataset"), lit(stage).alias("stage"), "*"
        )
        for name, stage_dfs in stages_by_dataset.items()
        for stage, df in zip(("before", "after"), stage_dfs)
    ]
    return reduce(DataFrame.union, reports).filter(col("interactions") > 0)


def approximate_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, item and user-item pair counts in one scan per log, for sizing embedding tables."""
    reports = [
        profiling.sketched_stats(read_table(spark, data_dir, name), item_col).select(
            lit(name).alias("dataset"), "*"
        )
        for name, item_col in LOGS.items()
    ]
    return reduce(DataFrame.union, reports)


def user_rating_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user rating histograms with nine equal-width bins to compare original and expanded datasets."""
    return profiling.rating_histogram(read_table(spark, data_dir, "ratings"))


def long_tail_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users and movies by observed rating count and by expected count in the expanded dataset."""
    rates = rescale(parameter_matrix(read_tensor(spark, data_dir, "expansion")))
    factors = {
        "original": ([1.0], [1.0]),
        "expanded": (rates.sum(axis=1).tolist(), rates.sum(axis=0).tolist()),
    }
    ratings = filters.filter_distinct_times(
        read_non_null_rows(spark, data_dir, "ratings")
    )
    return profiling.marginal_distribution(ratings, factors)
