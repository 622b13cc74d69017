"""Predict eight action types on candidate videos from historical user and video engagement.

Each user's latest events are the candidates and all other events are history. The features are smoothed
historical action rates per user and per video, the video's duration and the user's profile.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    inline,
    lit,
    ln,
    log1p,
    pmod,
    when,
    zip_with,
)

from seqrec.functions.actions import ACTION_FLAGS
from seqrec.functions.vectors import aggregate_elementwise
from seqrec.models.logistic import LogisticModel
from seqrec.operators.auc import quality_report
from seqrec.operators.dictionaries import WATCH_USER_FEATURES
from seqrec.operators.groups import lookup_join
from seqrec.operators.ordering import number_rows
from seqrec.operators.samples import TRAIN_CANDIDATES, WATCHER_TABLE_SIZES
from seqrec.operators.sequences import WATCH_ORDER, SequenceLayout, recent_entries
from seqrec.runtime import run_concurrently, with_columns_no_inline, materialize, store
from seqrec.sources.files import read_json, write_json
from seqrec.sources.versions import JobResult, VersionedFolder

TRAIN_FRACTION = 0.75
# Pseudocount of positive events used to smooth each rate toward the global base rate.
_PRIOR_POSITIVES = 3.0
_TYPICAL_DURATION_MS = 30_000
_L2_PENALTY = 10.0
_NUM_FEATURES = 3 + 2 * len(ACTION_FLAGS) + sum(WATCHER_TABLE_SIZES)


def _history_counts(events: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Count events and actions per key, excluding candidates by subtracting their counts to avoid an anti join."""
    signed = events.select(key, *ACTION_FLAGS, lit(1).alias("sign"))
    signed = signed.union(candidates.select(key, *ACTION_FLAGS, lit(-1)))
    action_counts = array(
        *[
            F.sum(when(col(flag) != 0, col("sign")).otherwise(0))
            for flag in ACTION_FLAGS
        ]
    )
    return signed.groupBy(key).agg(
        F.sum("sign").alias(f"{key}_events"), action_counts.alias(f"{key}_actions")
    )


def _feature_vector(base_rates: Sequence[float]) -> Column:
    def lifts(key: str) -> Column:
        def log_odds_ratio(positives: Column, base_rate: Column) -> Column:
            negatives = col(f"{key}_events") - positives
            return log1p(positives / _PRIOR_POSITIVES) - log1p(
                negatives * base_rate / (1 - base_rate) / _PRIOR_POSITIVES
            )

        ratios = zip_with(f"{key}_actions", lit(list(base_rates)), log_odds_ratio)
        return coalesce(ratios, array_repeat(lit(0.0), len(base_rates)))

    def one_hot(feature: str, size: int) -> Column:
        return array_insert(
            array_repeat(lit(0.0), size - 1), pmod(F.hash(feature), lit(size)) + 1, 1.0
        )

    log_duration = ln(col("duration_ms") / _TYPICAL_DURATION_MS)
    base_features = array(
        lit(1.0), coalesce(log_duration, lit(0.0)), log_duration.isNull().cast("double")
    )
    return concat(
        base_features,
        lifts("user_id"),
        lifts("video_id"),
        *map(one_hot, WATCH_USER_FEATURES, WATCHER_TABLE_SIZES),
    )


def _select_candidates(
    events: DataFrame, per_user: int, train_share: float
) -> DataFrame:
    """Select the latest ``per_user`` events of each user who has more than that many.

    ``is_training`` is true for the ``train_share`` fraction of those users with the lowest ids.
    """
    layout = SequenceLayout(
        WATCH_ORDER, {name: name for name in ("video_id", "duration_ms", *ACTION_FLAGS)}
    )
    recent = materialize(recent_entries(events, layout, per_user + 1), "recent_events")
    is_candidate = col("recency") <= per_user
    users = number_rows(
        recent.filter(~is_candidate).select("user_id"), ["user_id"], "user_no"
    )
    is_training = col("user_no") < round(train_share * users.size)
    return recent.filter(is_candidate).join(
        users.rows.select("user_id", is_training.alias("is_training")), "user_id"
    )


def _fit(candidates: DataFrame, videos: DataFrame, model_path: str) -> None:
    agg_exprs = F.sum("video_id_events"), aggregate_elementwise(
        "sum(video_id_actions[{}])", len(ACTION_FLAGS)
    )
    event_count, action_counts = videos.agg(*agg_exprs).first()
    base_rates = [
        ((count or 0) + 1) / ((event_count or 0) + 2) for count in action_counts
    ]
    examples = lookup_join(candidates, videos, "video_id").select(
        _feature_vector(base_rates).alias("features"), "labels"
    )
    prior = LogisticModel.untrained(
        [math.log(rate / (1 - rate)) for rate in base_rates], _NUM_FEATURES, _L2_PENALTY
    )
    model = prior.fit(materialize(examples, "examples"))
    state = {"tasks": ACTION_FLAGS, "base_rates": base_rates, **model.to_json()}
    write_json(candidates.sparkSession, f"{model_path}/weights.json", state)


def score_candidates(candidates: DataFrame, model_path: str) -> DataFrame:
    """Score candidates per task with a saved model. They must include labels, user counts and profile features."""
    spark = candidates.sparkSession
    state = read_json(spark, f"{model_path}/weights.json")
    enriched = lookup_join(
        candidates, spark.read.parquet(f"{model_path}/videos"), "video_id"
    )
    enriched = with_columns_no_inline(
        enriched, features=_feature_vector(state["base_rates"])
    )
    per_task = arrays_zip(
        lit(state["tasks"]), "labels", LogisticModel.from_json(state).predictions()
    )
    scored = enriched.select(
        "line_no", "user_id", inline(per_task).alias("task", "label", "prediction")
    )
    return scored.select("line_no", "task", "user_id", "label", "prediction")


def train_multitask_ranker(
    events: DataFrame,
    profiles: DataFrame,
    output: str,
    candidates_per_user: int = TRAIN_CANDIDATES,
    train_share: float = TRAIN_FRACTION,
) -> JobResult:
    """Train on the users with the lowest ids, save the model, and score the held-out users with the saved model.

    Returns one row per test candidate and task, and reports metrics for each task.
    """
    spark = events.sparkSession
    candidates = _select_candidates(events, candidates_per_user, train_share)
    labelled = (
        candidates.join(
            _history_counts(events, candidates, "user_id"), "user_id", "left"
        )
        .join(profiles.select("user_id", *WATCH_USER_FEATURES), "user_id", "left")
        .withColumn(
            "labels", array(*[(col(flag) != 0).cast("int") for flag in ACTION_FLAGS])
        )
        .drop(*ACTION_FLAGS)
    )
    with VersionedFolder(spark, output).new_version() as run:
        model_path = f"{run.path}/model"
        video_counts, examples = run_concurrently(
            spark,
            lambda: store(
                _history_counts(events, candidates, "video_id"), f"{model_path}/videos"
            ),
            lambda: materialize(labelled, "candidates"),
        )
        _fit(examples.filter("is_training"), video_counts, model_path)
        scored = store(
            score_candidates(examples.filter("NOT is_training"), model_path),
            f"{run.path}/predictions",
        )
        metrics = quality_report(
            scored.withColumn("weight", lit(1.0)), ["task"], ["user_id"]
        )
        run.report["tasks"] = [
            row.asDict() for row in sorted(metrics.take(len(ACTION_FLAGS)))
        ]
    return JobResult(scored, run)
