"""Filters that select users and items with enough activity for training."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    octet_length,
    pmod,
    size,
    when,
    xxhash64,
)

from seqrec.operators.groups import lookup_join
from seqrec.runtime import (
    BROADCAST_BYTES,
    run_concurrently,
    materialize,
    materialize_measured,
)

MIN_REVIEWS = 5
MIN_DISTINCT_TIMES = 3
TRAIN_USER_SHARE = 0.9
# Per-entry overhead of a broadcast hash table, excluding the key.
_ENTRY_BYTES = 64
_PAIR_BUCKETS = 4096


def filter_min_length(sequences: DataFrame, array_col: str, least: int) -> DataFrame:
    return sequences.filter(size(array_col) >= least)


def users_with_distinct_times(
    ratings: DataFrame, least: int = MIN_DISTINCT_TIMES
) -> DataFrame:
    """Return users with ``least`` or more distinct rating timestamps; a single bulk import has no meaningful order."""
    timestamp_counts = ratings.groupBy("user_id").agg(
        count_distinct("unix_timestamp").alias("times")
    )
    return timestamp_counts.filter(col("times") >= least).select("user_id")


def filter_distinct_times(
    ratings: DataFrame, least: int = MIN_DISTINCT_TIMES
) -> DataFrame:
    return lookup_join(
        ratings, users_with_distinct_times(ratings, least), "user_id", "semi"
    )


def users_in_every_log(events: DataFrame) -> DataFrame:
    """Return users with events in every ``log_index`` present in the input."""
    log_count = count_distinct("log_index").alias("logs")
    return (
        events.groupBy("user_id")
        .agg(log_count)
        .filter(col("logs") == events.agg(log_count).scalar())
        .select("user_id")
    )


def kcore_filter(reviews: DataFrame, least: int = MIN_REVIEWS) -> DataFrame:
    """Keep reviews whose user and item each have ``least`` or more reviews, counted once before filtering."""
    filtered = reviews
    for key in ("item_id", "user_id"):
        frequent_ids = (
            reviews.groupBy(key).count().filter(col("count") >= least).select(key)
        )
        filtered = lookup_join(filtered, frequent_ids, key, "semi")
    return filtered.select(*reviews.columns)


class _KCoreSide(NamedTuple):
    """Review counts of the remaining users or items, plus the estimated size and buckets of ids below the threshold."""

    key: str
    totals: DataFrame
    weak_bytes: int
    weak_parts: list[int]


def _part(key: str) -> Column:
    return pmod(xxhash64(key), lit(_PAIR_BUCKETS)).cast("int")


def _cluster_pairs(pairs: DataFrame, key: str) -> DataFrame:
    """Materialize the pairs sorted by the key's hash bucket, ``part``, so that bucket filters can skip pages."""
    return materialize(
        pairs.withColumn("part", _part(key)).orderBy("part", "user_id", "item_id"),
        f"pairs_by_{key}",
    )


def _aggregate_side(amounts: DataFrame, key: str, least: int) -> _KCoreSide:
    """Materialize the review count per id. Previously pruned ids have only negative deltas, so they stay excluded."""
    totals = (
        amounts.groupBy(key)
        .agg(F.sum("reviews").alias("reviews"))
        .filter(col("reviews") > 0)
    )
    below_threshold = col("reviews") < least
    entry_bytes = octet_length(col(key).cast("string")) + _ENTRY_BYTES
    metrics = F.sum(when(below_threshold, entry_bytes)), collect_set(
        when(below_threshold, _part(key))
    )
    materialized, (prunable_bytes, prunable_buckets) = materialize_measured(
        totals, "totals", *metrics
    )
    return _KCoreSide(key, materialized, prunable_bytes or 0, prunable_buckets)


def _prune_below_threshold(
    clustered: DataFrame, side: _KCoreSide, other: _KCoreSide, least: int
) -> tuple[_KCoreSide, _KCoreSide]:
    """Drop one side's ids that are below the threshold and subtract their reviews from the other side's counts."""
    if not side.weak_bytes:
        return side, other
    below_threshold = col("reviews") < least
    pruned_ids = side.totals.filter(below_threshold).select(side.key)
    pairs = clustered.filter(f"part IN ({', '.join(map(str, side.weak_parts))})")
    if side.weak_bytes <= BROADCAST_BYTES.of(pairs.sparkSession):
        pruned_pairs = pairs.join(broadcast(pruned_ids), side.key, "semi")
    else:
        pruned_pairs = lookup_join(pairs, pruned_ids, side.key, "semi")
    with_deltas = other.totals.union(pruned_pairs.select(other.key, -col("reviews")))
    return _KCoreSide(
        side.key, side.totals.filter(~below_threshold), 0, []
    ), _aggregate_side(with_deltas, other.key, least)


def kcore_fixpoint(reviews: DataFrame, least: int = MIN_REVIEWS) -> DataFrame:
    """Compute the k-core: the largest subset in which every user and item has ``least`` or more reviews.

    Returns one row per user-item pair with its ``reviews`` count and the user and item totals within the core.
    Users and items below the threshold are pruned alternately, and only the totals are rewritten. The pairs are
    materialized once per side, and each step reads only the buckets of the ids to prune, a set that shrinks quickly.
    """
    pairs = materialize(
        reviews.groupBy("user_id", "item_id").agg(count("*").alias("reviews")), "pairs"
    )
    keys = ("user_id", "item_id")
    users, items, pairs_by_user, pairs_by_item = run_concurrently(
        reviews.sparkSession,
        *[partial(_aggregate_side, pairs, key, least) for key in keys],
        *[partial(_cluster_pairs, pairs, key) for key in keys],
    )
    while users.weak_bytes or items.weak_bytes:
        users, items = _prune_below_threshold(pairs_by_user, users, items, least)
        items, users = _prune_below_threshold(pairs_by_item, items, users, least)
    core = lookup_join(
        pairs, users.totals.toDF("user_id", "user_reviews"), "user_id", "inner"
    )
    core = lookup_join(
        core,
        items.totals.toDF("item_id", "item_reviews"),
        "item_id",
        "inner",
        probe=pairs,
    )
    return core.select("user_id", "item_id", "reviews", "user_reviews", "item_reviews")


def split_users_by_id(
    num_users: int, train_fraction: float = TRAIN_USER_SHARE
) -> Column:
    """Label user ids up to ``train_fraction * num_users`` as ``train`` and the rest as ``test``."""
    return when(col("user_id") <= int(train_fraction * num_users), "train").otherwise(
        "test"
    )
