"""Ranking metrics for held-out targets: hit rate, NDCG and mean reciprocal rank."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    log2,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from seqrec.functions.columns import ColumnLike, as_column, alias_columns
from seqrec.functions.vectors import l2_normalize
from seqrec.operators.clustered_search import clustered_top_k
from seqrec.operators.retrieval import count_target_ranks, top_k
from seqrec.operators.samples import HISTORY_LENGTH
from seqrec.operators.scorers import Scorer, resolve_scorer
from seqrec.operators.sequences import RATINGS, rating_targets, recent_entries
from seqrec.operators.vector_table import VectorTable

# Evaluation protocol: ranked lists are cut off at MAX_RANK, and a miss gets the next rank instead of null.
MAX_RANK = 2500
MISS_RANK = MAX_RANK + 1
HIT_CUTOFFS = (1, 10, 50, 100, 200, 500, 1000)
NDCG_CUTOFFS = (1, 10, 50, 100, 200)
LIKED_RATING = 4
LIKED_METRICS = ("hr@10", "hr@50", "ndcg@10", "mrr")


def capped_rank(rank: ColumnLike) -> Column:
    """Replace null ranks and ranks outside ``[1, MAX_RANK]`` with ``MISS_RANK``."""
    rank = as_column(rank)
    return when(rank.between(1, MAX_RANK), rank).otherwise(MISS_RANK).cast("int")


def target_rank(item_ids: ColumnLike, target: ColumnLike) -> Column:
    return capped_rank(array_position(item_ids, as_column(target)))


def ndcg(rank: Column, cutoff: ColumnLike) -> Column:
    return when(rank <= as_column(cutoff), 1 / log2(rank + 1)).otherwise(0.0)


def ranking_metrics(ranks: DataFrame, *keys: str) -> DataFrame:
    """Return one row per group and ``metric``, with its mean ``value`` and the number of ``users``."""
    rank = col("rank")
    metrics = {
        **{f"hr@{k}": (rank <= k).cast("double") for k in HIT_CUTOFFS},
        **{f"ndcg@{k}": ndcg(rank, k) for k in NDCG_CUTOFFS},
        "mrr": 1 / rank,
    }
    avg_exprs = {name: avg(value) for name, value in metrics.items()}
    means = (
        ranks.groupBy(*keys)
        .agg(count("*").alias("users"), *alias_columns(avg_exprs))
        .filter(col("users") > 0)
    )
    unpivoted = means.unpivot([*keys, "users"], list(metrics), "metric", "value")
    return unpivoted.select(*keys, "metric", "users", "value")


def metrics_by_subset(
    ranks: DataFrame, liked_rating: float = LIKED_RATING
) -> DataFrame:
    """Compute every metric for ``all`` users, and ``LIKED_METRICS`` for users who ``liked`` their target."""
    subsets = when(
        col("target_rating") >= liked_rating, lit(["all", "liked"])
    ).otherwise(lit(["all"]))
    metrics = ranking_metrics(
        ranks.select("rank", explode(subsets).alias("subset")), "subset"
    )
    return metrics.filter((col("subset") == "all") | col("metric").isin(*LIKED_METRICS))


def _ranks_from_matches(matches: DataFrame) -> DataFrame:
    return matches.withColumn(
        "rank", array_position("item_ids", col("target_id"))
    ).drop("item_ids", "scores")


def _ranks_by_clusters(
    queries: DataFrame, corpus: VectorTable, scorer: str | Scorer
) -> DataFrame:
    if scorer == "unit_item":
        corpus = VectorTable(corpus.rows.withColumn("vector", l2_normalize("vector")))
    elif scorer != "dot":
        raise ValueError("The clustered method needs the scorer 'dot' or 'unit_item'")
    return _ranks_from_matches(clustered_top_k(queries, corpus, MAX_RANK))


RANK_METHODS: dict[str, Callable[[DataFrame, VectorTable, str | Scorer], DataFrame]] = {
    "counting": count_target_ranks,
    "top_k": lambda queries, corpus, scorer: _ranks_from_matches(
        top_k(queries, corpus, MAX_RANK, scorer)
    ),
    "clustered": _ranks_by_clusters,
}


def retrieval_ranks(
    queries: DataFrame,
    corpus: VectorTable,
    scorer: str | Scorer = "unit_item",
    method: str = "counting",
) -> DataFrame:
    """Compute the capped ``rank`` of each query's ``target_id``. The ``counting`` and ``top_k`` methods are exact."""
    resolve_scorer(scorer)
    if method not in RANK_METHODS:
        raise ValueError(
            f"Unknown top-k method {method!r}; choose from {sorted(RANK_METHODS)}"
        )
    return RANK_METHODS[method](queries, corpus, scorer).withColumn(
        "rank", capped_rank("rank")
    )


def popularity_ranks(
    ratings: DataFrame, movies: DataFrame, history_length: int = HISTORY_LENGTH
) -> DataFrame:
    """Compute the popularity ``rank`` of each user's last rated movie among their unseen catalog movies.

    At most ``history_length`` movies are excluded per user, so only the ``MAX_RANK + history_length``
    most popular movies can be a hit.
    """
    held_out = rating_targets(ratings).select("target_id", lit(-1))
    count_deltas = ratings.select("movie_id", lit(1).alias("vote")).union(held_out)
    popularity = count_deltas.groupBy("movie_id").agg(
        (-F.sum("vote")).alias("unpopularity")
    )
    catalog = (
        movies.select("movie_id")
        .join(popularity, "movie_id", "left")
        .fillna({"unpopularity": 0})
    )
    sort_cols = ["unpopularity", "movie_id"]
    top_movies = (
        catalog.orderBy(*sort_cols)
        .limit(MAX_RANK + history_length)
        .agg(sort_array(collect_list(struct(*sort_cols))).alias("all"))
    )
    movie_positions = top_movies.select(
        posexplode("all.movie_id").alias("place", "movie_id")
    )

    is_target = col("recency") == 1
    users = (
        recent_entries(ratings, RATINGS, history_length + 1)
        .join(broadcast(movie_positions), "movie_id", "left")
        .groupBy("user_id")
        .agg(
            F.max(when(is_target, col("place"))).alias("own"),
            collect_set(when(~is_target, col("place"))).alias("seen"),
        )
    )
    rank = (
        col("own") + 1 - size(F.filter("seen", lambda position: position < col("own")))
    )
    return users.select(
        "user_id",
        capped_rank(when(~array_contains("seen", col("own")), rank)).alias("rank"),
    )
