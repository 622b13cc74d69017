"""Reproducible sampling for training: shuffling, subsampling, negative sampling and synthetic requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from seqrec.functions.arrays import tail
from seqrec.operators import batching, negatives, sampling
from seqrec.operators.samples import (
    HISTORY_LENGTH,
    WATCHES,
    next_item_pairs,
    training_windows,
)
from seqrec.operators.sequences import RATINGS, recent_sequences
from seqrec.sources.tables import (
    VECTOR_WIDTH,
    read_non_null_rows,
    read_movie_vectors,
    read_table,
)

EPOCHS = (0, 1)
NUM_WORKERS = 4
BATCH_SIZE = 128
NUM_SPLIT_BLOCKS = 20
TRAIN_FRACTION = 0.8
KEEP_RATE = 0.5
LENGTH_ALPHA = 1.6
NUM_NEGATIVES = 128


def _get_users_with_min_ratings(
    spark: SparkSession, data_dir: str, least: int
) -> DataFrame:
    counts = read_non_null_rows(spark, data_dir, "ratings").groupBy("user_id").count()
    return counts.filter(col("count") >= least).select("user_id")


def shuffled_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle training users each epoch and shard them evenly across workers in fixed-size batches."""
    return batching.dense_batches(
        _get_users_with_min_ratings(spark, data_dir, least=2),
        EPOCHS,
        NUM_WORKERS,
        BATCH_SIZE,
    )


def block_split_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split users into train and test sets by block, then assign worker shards and a shuffled read order."""
    split_df = batching.block_split(
        _get_users_with_min_ratings(spark, data_dir, least=1),
        NUM_SPLIT_BLOCKS,
        TRAIN_FRACTION,
    )
    return batching.chunk_shards(split_df, NUM_WORKERS)


def sample_history_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly subsample training sequences, returning each sampled entry's original and new position."""
    sampled_df = sampling.sample_positions(
        read_non_null_rows(spark, data_dir, "ratings"), RATINGS.order, KEEP_RATE
    )
    return sampled_df.select(
        "user_id",
        "position",
        "new_position",
        "movie_id",
        "rating",
        "unix_timestamp",
        "is_target",
    )


def stochastic_length_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly truncate watch histories to reduce attention cost. Longer ones are more likely to be truncated."""
    histories = recent_sequences(
        read_table(spark, data_dir, "watch_log"), WATCHES.only("ids"), HISTORY_LENGTH
    )
    kept_length = sampling.stochastic_length(
        size("ids"), "user_id", HISTORY_LENGTH, LENGTH_ALPHA
    )
    return histories.select(
        "user_id",
        size("ids").alias("length"),
        kept_length.alias("kept_length"),
        tail("ids", kept_length).alias("video_ids"),
    )


def uniform_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample negatives uniformly from the catalog for each training position, and flag collisions."""
    pairs = next_item_pairs(
        training_windows(read_non_null_rows(spark, data_dir, "ratings"))
    )
    positives = pairs.select(
        "user_id", "position", col("label_id").alias("positive_id")
    )
    catalog = read_table(spark, data_dir, "movies").select(
        col("movie_id").alias("item_id")
    )
    return negatives.sample_negatives_uniform(
        positives, ["user_id", "position"], "positive_id", catalog, NUM_NEGATIVES
    )


def in_batch_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one negative per training position from the distinct movies in the same batch."""
    return negatives.sample_negatives_in_batch(
        training_windows(read_non_null_rows(spark, data_dir, "ratings")), BATCH_SIZE
    )


def batch_item_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training batch's distinct movies with L2-normalized embeddings, for scoring in-batch negatives."""
    windows = training_windows(read_non_null_rows(spark, data_dir, "ratings"))
    movies = read_movie_vectors(spark, data_dir)
    return negatives.batch_pools(
        windows, movies, VECTOR_WIDTH, BATCH_SIZE
    ).withColumnRenamed("item_id", "movie_id")


def random_request_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate random samples and requests of controlled length for each profile, for testing jobs at scale."""
    return sampling.random_samples(read_table(spark, data_dir, "user_profiles"))
