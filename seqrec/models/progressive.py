"""Train a ranker incrementally with progressive validation: fit on each period, then evaluate on the next.

A candidate's features are mean ratings per item, per user and category, and per user, computed from
earlier blocks only. Each step commits its model, predictions and metrics together, so an interrupted
run resumes from the last checkpoint without repeating completed steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
)

from seqrec.functions.actions import POSITIVE_RATING, binarize_rating
from seqrec.functions.columns import clamp
from seqrec.functions.items import item_category
from seqrec.models.logistic import LogisticModel
from seqrec.operators.auc import quality_report
from seqrec.operators.groups import lookup_join
from seqrec.operators.periods import DEFAULT_LAYOUT, PeriodLayout
from seqrec.runtime import run_concurrently, materialize
from seqrec.sources.versions import JobResult, VersionedFolder

_EXAMPLE_SCHEMA = "user_id bigint, position int, item_id bigint, label int, features array<double>, period int"
_PREDICTION_SCHEMA = "user_id bigint, period int, position int, item_id bigint, label int, prediction double"
BIAS_FEATURE_KEYS = {
    "by_item": ["item_id"],
    "by_category": ["user_id", "category"],
    "by_user": ["user_id"],
}
# Fraction of the posterior precision retained between periods, so the model can adapt to preference drift.
_FORGETTING_FACTOR = 0.5
_RIDGE_PENALTY = 1.0
_RATING_RANGE = 4.0


def block_entries(
    blocks: DataFrame, entry_type: str, layout: PeriodLayout
) -> DataFrame:
    """Explode blocks into one row per ``history`` or ``candidate`` entry, adding the item's ``category``."""
    pairs = arrays_zip(
        col(f"{entry_type}_ids").alias("item_id"),
        col(f"{entry_type}_ratings").alias("rating"),
    )
    exploded = blocks.select(
        "user_id", "block", posexplode(pairs).alias("position", "entry")
    )
    category = item_category("entry.item_id", layout.items_per_category).alias(
        "category"
    )
    return exploded.select("user_id", "block", "position", "entry.*", category)


def rating_margin() -> Column:
    return clamp(col("rating") - POSITIVE_RATING, -_RATING_RANGE, _RATING_RANGE)


def bias_features(margin_sum: Column, count: Column) -> Column:
    """Build two features from the sum and count of rating margins: a smoothed mean and a count-based confidence."""
    return array(margin_sum / (count + 1), count / (count + 1))


def untrained_ranker() -> LogisticModel:
    return LogisticModel.untrained(
        [0.0], 1 + 2 * len(BIAS_FEATURE_KEYS), _RIDGE_PENALTY
    )


def _historical_bias_features(
    entries: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Compute :func:`bias_features` per key and block from earlier blocks' rating margins over the label threshold."""
    per_block = entries.groupBy(*keys, "block").agg(
        F.sum("margin").alias("margin"), F.count("margin").alias("ratings")
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    margin_sum, count = (
        coalesce(F.sum(column).over(window), lit(0)) for column in ("margin", "ratings")
    )
    return per_block.select(
        *keys, "block", bias_features(margin_sum, count).alias(name)
    )


def point_in_time_examples(
    blocks: DataFrame, layout: PeriodLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Build a labelled row with point-in-time ``features`` for each candidate in the training and evaluation blocks."""
    blocks = materialize(blocks.filter(col("block") <= layout.eval_block), "blocks")
    history = block_entries(blocks, "history", layout).withColumn(
        "margin", rating_margin()
    )
    is_example = (col("block") > 0) & (col("position") < layout.train_candidates)
    candidates = examples = block_entries(blocks, "candidate", layout).filter(
        is_example
    )
    # Include candidates with a null margin so that each has a feature row to join to for its own block.
    entries = history.unionByName(candidates, allowMissingColumns=True)
    for name, keys in BIAS_FEATURE_KEYS.items():
        examples = lookup_join(
            examples,
            _historical_bias_features(entries, keys, name),
            [*keys, "block"],
            probe=candidates,
        )
    return examples.select(
        "user_id",
        "position",
        "item_id",
        binarize_rating("rating").cast("int").alias("label"),
        concat(array(lit(1.0)), *BIAS_FEATURE_KEYS).alias("features"),
        layout.period("block").alias("period"),
    )


def _materialize_examples(
    blocks: DataFrame, root: str, layout: PeriodLayout
) -> DataFrame:
    folder = VersionedFolder(blocks.sparkSession, root)
    if folder.latest() is None:
        with folder.new_version() as version:
            examples = point_in_time_examples(blocks, layout).hint(
                "rebalance", "period"
            )
            examples.write.partitionBy("period").parquet(version.path)
    return blocks.sparkSession.read.schema(_EXAMPLE_SCHEMA).parquet(
        folder.current().path
    )


def _predict_and_report(model: LogisticModel, examples: DataFrame, path: str) -> dict:
    predictions = examples.withColumn("prediction", model.predictions()[0]).drop(
        "features"
    )
    metrics, _ = run_concurrently(
        examples.sparkSession,
        lambda: quality_report(
            predictions.withColumn("weight", lit(1.0)), [], ["user_id"]
        ).first(),
        lambda: predictions.write.parquet(path),
    )
    return metrics.asDict()


def train_progressively(
    blocks: DataFrame,
    output: str,
    layout: PeriodLayout = DEFAULT_LAYOUT,
    last_period: int | None = None,
) -> JobResult:
    """Train on period t and predict period t + 1, up to ``last_period`` (default: the evaluation period).

    Don't reuse an ``output`` path with different blocks. Returns all predictions so far and reports per-period metrics.
    """
    spark = blocks.sparkSession
    checkpoints = VersionedFolder(blocks.sparkSession, f"{output}/steps")
    examples = _materialize_examples(blocks, f"{output}/examples", layout)
    model, reports = untrained_ranker(), []
    if checkpoint := checkpoints.latest():
        model = LogisticModel.from_json(checkpoint.report["model"])
        reports = checkpoint.report["periods"]

    for period in range(len(reports) + 1, (last_period or layout.train_periods) + 1):
        train_examples = examples.filter(col("period") == period - 1).withColumn(
            "labels", array("label")
        )
        model = model.loosened(_FORGETTING_FACTOR, _RIDGE_PENALTY).fit(train_examples)
        with checkpoints.new_version() as checkpoint:
            metrics = _predict_and_report(
                model, examples.filter(col("period") == period), checkpoint.path
            )
            reports = [*reports, {"period": period, **metrics}]
            checkpoint.report.update(model=model.to_json(), periods=reports)
    paths = [
        checkpoints.version(number).path for number in range(1, checkpoint.number + 1)
    ]
    return JobResult(spark.read.schema(_PREDICTION_SCHEMA).parquet(*paths), checkpoint)
