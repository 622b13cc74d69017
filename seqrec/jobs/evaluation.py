"""Evaluate stored user and item vectors by leave-last-out retrieval over the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from seqrec.functions.arrays import drop_tail
from seqrec.operators.embeddings import Encoder, mean_encoder
from seqrec.operators.ranking_metrics import (
    metrics_by_subset,
    ranking_metrics,
    retrieval_ranks,
)
from seqrec.operators.retrieval import targets_missing_from_corpus
from seqrec.operators.samples import evaluation_histories, last_as_target
from seqrec.operators.scorers import Scorer
from seqrec.operators.vector_table import VectorTable
from seqrec.runtime import store
from seqrec.sources.records import get_latest_histories
from seqrec.sources.versions import JobResult, VersionedFolder


def evaluate_vectors(
    ratings: DataFrame,
    user_vectors: DataFrame,
    item_vectors: DataFrame,
    output: str,
    scorer: str | Scorer = "unit_item",
    method: str = "counting",
) -> JobResult:
    """Rank each user's held-out last item against the corpus, excluding their recent history, and return the metrics.

    Writes per-user ``ranks`` and ``missing_targets`` (targets not in the corpus), and reports the missing target count.
    """
    histories = (
        evaluation_histories(ratings)
        .drop("timestamps")
        .withColumnRenamed("item_ids", "exclude")
    )
    ranks = retrieval_ranks(
        histories.join(user_vectors, "user_id"),
        VectorTable(item_vectors),
        scorer,
        method,
    )
    with VersionedFolder(ratings.sparkSession, output).new_version() as run:
        ranks = store(ranks, f"{run.path}/ranks")
        missing_targets = targets_missing_from_corpus(
            ranks.select("user_id", "target_id"), item_vectors
        )
        run.report["missing_targets"] = store(
            missing_targets, f"{run.path}/missing_targets"
        ).count()
    return JobResult(metrics_by_subset(ranks), run)


def backtest_sequences(
    records: DataFrame,
    item_vectors: DataFrame,
    output: str,
    encoder: Encoder | None = None,
) -> JobResult:
    """Hold out the last item of each user's latest record, rank it given the preceding items, and report the metrics.

    Without an ``encoder``, the query vector is the mean of the preceding items' vectors.
    """
    corpus = VectorTable(item_vectors)
    histories = get_latest_histories(records).withColumnRenamed(
        "history", "history_ids"
    )
    samples = last_as_target(
        histories.withColumn("history_length", size("history_ids"))
    )
    prefix_cols = {
        "history": drop_tail("history_ids", 1),
        "timestamps": drop_tail("timestamps", 1),
    }
    queries = (encoder or mean_encoder(corpus))(
        samples.withColumns(prefix_cols), ["user_id"]
    )
    ranks = retrieval_ranks(
        queries.drop("timestamps").withColumnRenamed("history", "exclude"), corpus
    )
    ranks = ranks.withColumnsRenamed(
        {"history_ids": "past_ids", "history_length": "length"}
    )
    with VersionedFolder(records.sparkSession, output).new_version() as run:
        ranks = store(
            ranks.select("user_id", "target_id", "past_ids", "length", "rank"), run.path
        )
        run.report.update(ranking_metrics(ranks).select("metric", "value").collect())
    return JobResult(ranks, run)
