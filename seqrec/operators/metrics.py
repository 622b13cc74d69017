"""Evaluation metrics for ranking models: normalized entropy, accuracy, regression errors and task losses.

Every metric is a ratio of sums. The sums are additive across partitions, windows and micro-batches,
and the ratio is computed last. Division by zero yields null.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnan,
    isnotnull,
    least,
    lit,
    ln,
    sequence,
    try_divide,
    when,
)

from seqrec.functions.columns import clamp, alias_columns, trunc_div
from seqrec.operators.groups import SkewAwareGroups

# Predictions are clipped to [CLIP, 1 - CLIP] to avoid log(0).
CLIP = 1e-12
DECISION_THRESHOLD = 0.5
# The weight of each task's loss in a multi-task ranker's objective.
TASK_LOSS_WEIGHT = 0.2
_WINDOWS_PER_PARTITION = 64


def scored_rows(predictions: DataFrame, *task_types: str) -> DataFrame:
    """Filter to rows with a label and a valid prediction, optionally restricted to ``task_types``.

    Predictions, labels and weights are cast to double, and null weights default to 1.
    """
    is_valid = isnotnull("label") & isnotnull("prediction") & ~isnan("prediction")
    valid_df = predictions.filter(
        is_valid & col("task_type").isin(*task_types) if task_types else is_valid
    )
    return valid_df.withColumns(
        {
            "prediction": col("prediction").cast("double"),
            "label": col("label").cast("double"),
            "weight": coalesce(col("weight").cast("double"), lit(1.0)),
        }
    )


def log_loss() -> Column:
    clipped = clamp("prediction", CLIP, 1 - CLIP)
    return -ln(when(col("label") == 1, clipped).otherwise(1 - clipped))


def is_correct() -> Column:
    return (col("prediction") >= DECISION_THRESHOLD) == (col("label") == 1)


def squared_error() -> Column:
    error = col("prediction") - col("label")
    return error * error


def class_weights() -> dict[str, Column]:
    weight, label = col("weight"), col("label")
    return {
        "positive_weight": F.sum(weight * label),
        "negative_weight": F.sum(weight * (1 - label)),
    }


def binary_sums() -> dict[str, Column]:
    """Return the aggregates required by :func:`normalized_entropy` and :func:`binary_accuracy`."""
    weight = col("weight")
    return {
        "n": count("*"),
        **class_weights(),
        "loss_sum": F.sum(weight * log_loss()),
        "correct_weight": F.sum(when(is_correct(), weight).otherwise(0.0)),
    }


def weight_sum() -> Column:
    return col("positive_weight") + col("negative_weight")


def normalized_entropy() -> Column:
    """Return log loss relative to always predicting the positive rate, or null if only one class is present."""
    baseline = sum(
        -col(name) * ln(try_divide(name, weight_sum()))
        for name in ("positive_weight", "negative_weight")
    )
    return try_divide("loss_sum", baseline)


def binary_accuracy() -> Column:
    return try_divide("correct_weight", weight_sum())


def binary_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    columns = {
        "weight_sum": weight_sum(),
        "positive_rate": try_divide("positive_weight", weight_sum()),
        "ne": normalized_entropy(),
        "accuracy": binary_accuracy(),
    }
    return (
        df.groupBy(*keys)
        .agg(*alias_columns(binary_sums()))
        .select(*keys, "n", *alias_columns(columns))
    )


def regression_errors(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    weight = col("weight")
    errors = {"mse": squared_error(), "mae": F.abs(col("prediction") - col("label"))}
    means = {
        name: try_divide(F.sum(weight * error), F.sum(weight))
        for name, error in errors.items()
    }
    return df.groupBy(*keys).agg(
        count("*").alias("n"), F.sum(weight).alias("weight_sum"), *alias_columns(means)
    )


def multitask_loss(
    df: DataFrame, keys: Sequence[str], task_weight: float = TASK_LOSS_WEIGHT
) -> DataFrame:
    """Compute the weighted ``loss`` per task and the ``total_loss`` across tasks for each group."""
    row_loss = when(col("task_type") == "binary", log_loss()).otherwise(squared_error())
    loss = (
        task_weight
        * F.sum(col("weight") * row_loss)
        / greatest(F.sum("weight"), lit(1.0))
    )
    task_losses = df.groupBy(*keys, "task", "task_type").agg(loss.alias("loss"))
    return task_losses.withColumn(
        "total_loss", F.sum("loss").over(Window.partitionBy(*keys))
    )


def merge_metric_partials(
    partials: DataFrame, keys: Sequence[str], sum_col: str, count_col: str
) -> DataFrame:
    """Add each worker's mean and the pooled mean over all workers' rows (not the mean of the worker means)."""
    group_window = Window.partitionBy(*keys)
    merged_mean = try_divide(
        F.sum(sum_col).over(group_window), F.sum(count_col).over(group_window)
    )
    return partials.withColumns(
        {"worker_mean": try_divide(sum_col, count_col), "merged_mean": merged_mean}
    )


def windowed_metrics(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    window_size: int,
    stride: int,
) -> DataFrame:
    """Compute metrics over a sliding window of ``window_size`` rows, every ``stride`` rows and at the last row.

    Rows are pre-aggregated into panes aligned with the window boundaries. Panes are partitioned into
    chunks, each with a copy of the preceding window, so no task has to hold an entire group. Summing
    within each window instead of subtracting cumulative sums keeps an absent class at exactly zero.
    """
    pane_size = math.gcd(window_size, stride)
    chunk_size = window_size * _WINDOWS_PER_PARTITION
    index = col("place")
    size = col("size")
    row_no = col("row_no")
    pane_end = least(
        index - index % pane_size + pane_size,
        size,
        when(index < size - window_size, size - window_size),
    )
    sums = binary_sums()

    def aggregate_panes(numbered_df: DataFrame) -> DataFrame:
        return numbered_df.groupBy(*keys, "size", pane_end.alias("row_no")).agg(
            *alias_columns(sums)
        )

    projected_df = df.select(*keys, *order, "prediction", "label", "weight")
    panes_df = (
        SkewAwareGroups.of(projected_df, *keys)
        .numbered(order, "place", size=count("*"))
        .transform(aggregate_panes)
        .rows()
    )
    chunk_id = trunc_div(row_no, chunk_size)
    replicated_df = panes_df.withColumn(
        "stretch",
        explode(sequence(chunk_id, trunc_div(row_no + window_size - 1, chunk_size))),
    )
    sliding_window = (
        Window.partitionBy(*keys, "stretch")
        .orderBy("row_no")
        .rangeBetween(1 - window_size, 0)
    )
    is_output_row = (col("stretch") == chunk_id) & (
        (row_no % stride == 0) | (row_no == size)
    )
    columns = {
        "window_rows": col("n").cast("int"),
        "ne": normalized_entropy(),
        "accuracy": binary_accuracy(),
    }
    windowed_df = replicated_df.withColumns(
        {name: F.sum(name).over(sliding_window) for name in sums}
    )
    return windowed_df.filter(is_output_row).select(
        *keys, "row_no", *alias_columns(columns)
    )
