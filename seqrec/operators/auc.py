"""Area under the ROC curve: the weighted fraction of correctly ordered positive-negative pairs.

Instead of enumerating pairs, weights are summed per prediction and multiplied by the cumulative negative
weight of lower predictions. Ties count half. The AUC is null if either class has zero weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    ln,
    signum,
    try_divide,
    when,
)

from seqrec.functions.columns import clamp, alias_columns
from seqrec.operators.groups import SkewAwareGroups, lookup_join, combine_summaries
from seqrec.operators.metrics import binary_metrics, class_weights
from seqrec.runtime import materialize

# Bins per unit of log-odds and the clamping limit. Together they cap each group at 40,961 bins.
_BINS_PER_LOGIT = 1024
_LOGIT_LIMIT = 20.0


def _pair_weight() -> Column:
    return F.sum("positive_weight") * F.sum("negative_weight")


def _auc_column() -> Column:
    negative_weight_below = col("negative_so_far") - col("negative_weight") / 2
    area = try_divide(
        F.sum(col("positive_weight") * negative_weight_below), _pair_weight()
    )
    return when(area > 1, 1.0).otherwise(area).alias("auc")


def auc(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the class weights and exact ``auc`` per group, for any number and size of groups."""
    weights = class_weights()
    totals = [F.sum(name).alias(name) for name in weights]
    return (
        SkewAwareGroups.of(df.select(*keys, "prediction", "label", "weight"), *keys)
        .summed_by("prediction", **weights)
        .running(["prediction"], negative_so_far="negative_weight")
        .transform(
            lambda per_prediction: per_prediction.groupBy(*keys).agg(
                *totals, _auc_column()
            )
        )
        .rows()
    )


def grouped_auc(
    df: DataFrame, keys: Sequence[str], request_keys: Sequence[str]
) -> DataFrame:
    """Compute ``gauc``, the simple mean of the unweighted per-request AUC over requests with both labels."""
    request_aucs = auc(df.withColumn("weight", lit(1.0)), [*keys, *request_keys])
    return request_aucs.groupBy(*keys).agg(
        count("*").alias("requests"),
        count("auc").alias("scored_requests"),
        avg("auc").alias("gauc"),
    )


def quality_report(
    df: DataFrame, keys: Sequence[str], request_keys: Sequence[str]
) -> DataFrame:
    """Return ``n``, ``ne``, ``accuracy`` and ``gauc`` per group, or as a single row if there are no keys."""
    report = combine_summaries(
        [binary_metrics(df, keys), grouped_auc(df, keys, request_keys)], keys
    )
    return report.select(*keys, "n", "ne", "accuracy", "gauc")


def binned_auc(
    df: DataFrame, keys: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Compute each group's row count ``n`` and its ``auc`` to within ``tolerance``, usually in one pass.

    Only pairs in the same bin have an unknown order, so the histogram itself bounds the error. Groups whose
    predictions are too concentrated to meet the tolerance fall back to the exact computation.
    """
    prediction = col("prediction")
    log_odds = coalesce(
        ln(prediction) - ln(1 - prediction), signum(prediction - 0.5) * _LOGIT_LIMIT
    )
    bin_no = floor(clamp(log_odds, -_LOGIT_LIMIT, _LOGIT_LIMIT) * _BINS_PER_LOGIT)
    bins = df.groupBy(*keys, bin_no.alias("bin")).agg(
        count("*").alias("n"),
        (F.min(prediction) < F.max(prediction)).alias("mixed"),
        *alias_columns(class_weights()),
    )
    ambiguous_weight = F.sum(
        when(col("mixed"), col("positive_weight") * col("negative_weight")).otherwise(
            0.0
        )
    )
    # Leave a small margin so that rounding cannot push a borderline error over the tolerance.
    max_error = 0.99 * tolerance * _pair_weight()
    estimates = materialize(
        bins.withColumn(
            "negative_so_far",
            F.sum("negative_weight").over(Window.partitionBy(*keys).orderBy("bin")),
        )
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            _auc_column(),
            (ambiguous_weight / 2 > max_error).alias("loose"),
        ),
        "auc_estimates",
    )
    accepted = estimates.filter(~col("loose")).drop("loose")
    to_recompute = estimates.filter("loose").select(*keys, "n")
    if to_recompute.isEmpty():
        return accepted
    exact = auc(lookup_join(df, to_recompute, keys, "inner"), [*keys, "n"])
    return accepted.unionByName(exact.select(*accepted.columns))
