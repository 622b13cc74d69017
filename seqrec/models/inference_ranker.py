"""Freeze a ranker at the end of the training periods, and score the inference periods with the saved model.

The model is a logistic layer over three stored feature tables: mean ratings per item, per user and
category, and per user. It is fitted only on the base and training blocks, so later ratings cannot
leak into predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, count, lit

from seqrec.functions.actions import binarize_rating
from seqrec.jobs.serving import score_accuracy_lines
from seqrec.models.logistic import LogisticModel
from seqrec.models.progressive import (
    BIAS_FEATURE_KEYS,
    block_entries,
    bias_features,
    point_in_time_examples,
    rating_margin,
    untrained_ranker,
)
from seqrec.operators.groups import lookup_join
from seqrec.operators.periods import DEFAULT_LAYOUT, PeriodLayout
from seqrec.runtime import run_concurrently, materialize, store
from seqrec.sources.files import read_json, read_lines, write_json
from seqrec.sources.request_files import sink_accuracy_log
from seqrec.sources.versions import JobResult, VersionedFolder


def fit_frozen_ranker(
    blocks: DataFrame, path: str, layout: PeriodLayout = DEFAULT_LAYOUT
) -> None:
    """Train on the blocks before the evaluation block, and save the logistic layer and its feature tables."""
    spark = blocks.sparkSession
    train_blocks = blocks.filter(col("block") < layout.eval_block)
    ratings = block_entries(train_blocks, "history", layout)

    def fit_and_save_layer() -> None:
        examples = point_in_time_examples(train_blocks, layout).select(
            "features", array("label").alias("labels")
        )
        write_json(
            spark,
            f"{path}/layer.json",
            untrained_ranker().fit(materialize(examples, "examples")).to_json(),
        )

    def save_table(name: str) -> None:
        features = bias_features(F.sum(rating_margin()), count("*")).alias(name)
        ratings.groupBy(*BIAS_FEATURE_KEYS[name]).agg(features).write.parquet(
            f"{path}/{name}"
        )

    run_concurrently(
        spark,
        fit_and_save_layer,
        *[lambda name=name: save_table(name) for name in BIAS_FEATURE_KEYS],
    )


def score_requests(
    blocks: DataFrame, path: str, layout: PeriodLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the saved ranker's ``prediction`` for every inference candidate, including cold-start items and users."""
    spark = blocks.sparkSession
    requests = blocks.filter(col("block") > layout.eval_block)
    candidates = block_entries(requests, "candidate", layout).filter(
        col("position") < layout.inference_candidates
    )
    enriched = candidates
    for name, keys in BIAS_FEATURE_KEYS.items():
        enriched = lookup_join(
            enriched, spark.read.parquet(f"{path}/{name}"), keys, probe=candidates
        )
    features = concat(
        lit([1.0]), *[coalesce(name, lit([0.0, 0.0])) for name in BIAS_FEATURE_KEYS]
    )
    model = LogisticModel.from_json(read_json(spark, f"{path}/layer.json"))
    return enriched.withColumn("features", features).select(
        "user_id",
        layout.period("block").alias("period"),
        "position",
        "item_id",
        binarize_rating("rating").cast("int").alias("label"),
        model.predictions()[0].alias("prediction"),
    )


def score_inference_periods(
    blocks: DataFrame, output: str, layout: PeriodLayout = DEFAULT_LAYOUT
) -> JobResult:
    """Write the ``model``, its ``predictions`` and an ``accuracy`` log, and report metrics computed from the log."""
    spark = blocks.sparkSession
    blocks = materialize(blocks, "blocks")
    with VersionedFolder(spark, output).new_version() as run:
        fit_frozen_ranker(blocks, f"{run.path}/model", layout)
        predictions = store(
            score_requests(blocks, f"{run.path}/model", layout),
            f"{run.path}/predictions",
        )
        sink_accuracy_log(
            predictions.withColumn("weight", lit(1.0)),
            ["user_id", "period"],
            f"{run.path}/accuracy",
        )
        metrics = score_accuracy_lines(
            read_lines(spark, f"{run.path}/accuracy"), f"{run.path}/quality"
        ).rows
        run.report.update(metrics.first().asDict())
    return JobResult(predictions, run)
