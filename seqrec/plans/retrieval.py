"""Top-k retrieval over vector tables, and its leave-last-out evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from seqrec.functions.vectors import is_valid_vector
from seqrec.jobs.evaluation import backtest_sequences, evaluate_vectors
from seqrec.operators import mixture
from seqrec.operators.clustered_search import clustered_top_k, pruned_top_k
from seqrec.operators.embeddings import parameter_matrix
from seqrec.operators.ranking_metrics import popularity_ranks, ranking_metrics
from seqrec.operators.retrieval import (
    ranked_matches,
    targets_missing_from_corpus,
    top_k,
)
from seqrec.operators.scorers import MixtureScorer
from seqrec.operators.sequences import rating_targets
from seqrec.operators.vector_table import VectorTable
from seqrec.runtime import new_scratch_path
from seqrec.sources.tables import (
    EMBEDDING_WIDTH,
    read_non_null_rows,
    read_movie_vectors,
    read_rated_pairs,
    read_table,
    read_tensor,
    read_user_vectors,
)

TOP_K = 10
UNSEEN_TOP_K = 20


def _load_movie_corpus(spark: SparkSession, data_dir: str) -> VectorTable:
    return VectorTable(read_movie_vectors(spark, data_dir))


def _load_mixture_scorer(
    spark: SparkSession, data_dir: str, gate: str = "silu"
) -> MixtureScorer:
    weights = [
        parameter_matrix(read_tensor(spark, data_dir, f"gate_{name}"))
        for name in ("query", "item", "logit")
    ]
    return MixtureScorer(*weights, gate)


def top_k_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's top 10 neighbors by inner product, excluding itself.

    Tiles that cannot contain a top-k match are pruned.
    """
    valid_df = read_table(spark, data_dir, "embeddings").filter(
        is_valid_vector("embedding", EMBEDDING_WIDTH)
    )
    queries = valid_df.toDF("query_id", "vector").withColumn(
        "exclude", array("query_id")
    )
    return ranked_matches(
        pruned_top_k(queries, VectorTable(valid_df.toDF("item_id", "vector")), TOP_K)
    )


def top_k_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 20 movies by inner product, excluding movies they have rated."""
    users = read_user_vectors(spark, data_dir)
    seen = read_rated_pairs(spark, data_dir)
    return ranked_matches(
        top_k(users, _load_movie_corpus(spark, data_dir), UNSEEN_TOP_K, seen=seen),
        "movie_id",
    )


def approximate_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top 10 movies by inner product, probing only the top-ranked clusters."""
    matches = clustered_top_k(
        read_user_vectors(spark, data_dir), _load_movie_corpus(spark, data_dir), TOP_K
    )
    return ranked_matches(matches, "movie_id")


def top_k_mixture(spark: SparkSession, data_dir: str, gate: str = "silu") -> DataFrame:
    """Return each user's top 10 movies, scored by a gated mixture of group-wise dot products.

    The gate is ``silu``, ``additive`` or ``layer_norm``.
    """
    scorer = _load_mixture_scorer(spark, data_dir, gate)
    matches = mixture.topk_mixture(
        read_user_vectors(spark, data_dir),
        _load_movie_corpus(spark, data_dir),
        TOP_K,
        scorer,
    )
    return matches.withColumnRenamed("item_id", "movie_id")


def mixture_gate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the mixture scorer's load balance across components over all rated pairs."""
    pairs = read_rated_pairs(spark, data_dir).distinct()
    users = read_user_vectors(spark, data_dir)
    return mixture.expert_utilization(
        pairs,
        users,
        _load_movie_corpus(spark, data_dir),
        _load_mixture_scorer(spark, data_dir),
    )


def evaluate_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate, NDCG and MRR for the stored vectors, using each user's last movie as the target."""
    vectors = read_user_vectors(spark, data_dir), read_movie_vectors(spark, data_dir)
    return evaluate_vectors(
        read_non_null_rows(spark, data_dir, "ratings"),
        *vectors,
        new_scratch_path(spark, "evaluation"),
    ).rows


def evaluate_mixture_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the retrieval evaluation with the mixture scorer, to check whether gating justifies its cost."""
    vectors = read_user_vectors(spark, data_dir), read_movie_vectors(spark, data_dir)
    ratings = read_non_null_rows(spark, data_dir, "ratings")
    output_path = new_scratch_path(spark, "mixture_evaluation")
    return evaluate_vectors(
        ratings, *vectors, output_path, _load_mixture_scorer(spark, data_dir)
    ).rows


def backtest_stored_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank of the last item in each user's stored sequence when predicted from the preceding items."""
    records = read_table(spark, data_dir, "sequence_records")
    movies = read_movie_vectors(spark, data_dir)
    return backtest_sequences(records, movies, new_scratch_path(spark, "backtest")).rows


def popularity_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for a baseline that recommends the most popular unseen movies."""
    ranks = popularity_ranks(
        read_non_null_rows(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "movies"),
    )
    return ranking_metrics(ranks)


def missing_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose last movie has no vector and therefore cannot be retrieved."""
    targets = rating_targets(read_non_null_rows(spark, data_dir, "ratings")).drop(
        "target_rating"
    )
    return targets_missing_from_corpus(targets, read_movie_vectors(spark, data_dir))
