"""Tests for exact metrics against hand-computed values and for the error bounds of approximate metrics."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import desc

from seqrec.jobs.serving import score_accuracy_lines
from seqrec.operators.auc import auc, binned_auc, quality_report
from seqrec.operators.latency import QUANTILES
from seqrec.operators.metrics import windowed_metrics
from seqrec.operators.profiling import sketched_stats
from seqrec.plans.common_sql import ENDPOINT_CALLS
from seqrec.plans.profiling import LOGS, approximate_dataset_profile
from seqrec.plans.quality import approximate_auc
from seqrec.plans.quality_sql import SCORED_ROWS
from seqrec.plans.serving import approximate_latency_percentiles
from seqrec.runtime import create_local_df
from seqrec.sources.tables import read_serving_lines
from tests.comparison import collect_sorted_rows, run_sql


def entropy(rate: float) -> float:
    return -rate * math.log(rate) - (1 - rate) * math.log(1 - rate)


def all_pairs_auc(predictions, labels, weights) -> float | None:
    predictions, labels, weights = map(np.array, (predictions, labels, weights))
    pair_weights = np.outer(weights * labels, weights * (1 - labels))
    concordance = (np.sign(predictions[:, None] - predictions) + 1) / 2
    return (
        (pair_weights * concordance).sum() / pair_weights.sum()
        if pair_weights.any()
        else None
    )


def test_metrics_handle_tied_predictions_and_single_class_request(spark):
    rows = [
        (1, 0.8, 1.0, 2.0),
        (1, 0.4, 1.0, 1.0),
        (1, 0.4, 0.0, 1.0),
        (2, 0.9, 0.0, 1.0),
        (2, 0.1, 0.0, 0.0),
    ]
    df = create_local_df(
        spark, rows, "request int, prediction double, label double, weight double"
    )
    loss = -(2 * math.log(0.8) + math.log(0.4) + math.log(0.6) + math.log(0.1)) / 5
    assert tuple(quality_report(df, [], ["request"]).first()) == pytest.approx(
        (5, loss / entropy(0.6), 0.6, 0.75)
    )
    assert collect_sorted_rows(auc(df, ["request"])) == [
        (1, 3.0, 1.0, pytest.approx(2.5 / 3)),
        (2, 0.0, 1.0, None),
    ]


def test_metric_windows_are_complete_across_partition_boundaries(large_spark):
    num_rows, window, step = 1003, 6, 4
    correct = [row_no * row_no % 7 < 3 for row_no in range(num_rows)]
    df = large_spark.range(num_rows).selectExpr(
        "1 AS task",
        "id",
        "0.9D AS prediction",
        "double(id * id % 7 < 3) AS label",
        "1D AS weight",
    )
    ends = [*range(step, num_rows, step), num_rows]
    expected = [
        (
            end,
            min(end, window),
            pytest.approx(np.mean(correct[max(end - window, 0) : end])),
        )
        for end in ends
    ]
    assert (
        collect_sorted_rows(
            windowed_metrics(df, ["task"], ["id"], window, step),
            "row_no",
            "window_rows",
            "accuracy",
        )
        == expected
    )


def test_accuracy_scoring_quarantines_malformed_lines(spark, odd_dir, output):
    lines = read_serving_lines(spark, odd_dir, "accuracy")
    scores, run = score_accuracy_lines(lines, output)
    num_rejected = lines.count() - 3 - 2 - 4
    loss = (
        -(
            math.log(0.9)
            + 2 * math.log(0.8)
            + math.log(1e-12)
            + math.log(0.5)
            + math.log(0.25)
        )
        / 6
    )
    assert tuple(scores.first()) == pytest.approx(
        (4, 6, num_rejected, loss / entropy(2 / 6), 3 / 6, (0.75 + 0) / 2), rel=1e-5
    )
    rejected_df = spark.read.parquet(f"{run.path}/rejected")
    assert (
        rejected_df.count() == num_rejected and rejected_df.exceptAll(lines).isEmpty()
    )


def test_empty_accuracy_log_returns_null_ratios(spark, empty_dir, output):
    scores, _ = score_accuracy_lines(
        read_serving_lines(spark, empty_dir, "accuracy"), output
    )
    assert collect_sorted_rows(scores) == [(0, 0, 0, None, None, None)]


def test_approximate_daily_auc_is_within_tolerance(spark, odd_dir):
    sql = (
        f"WITH {SCORED_ROWS} SELECT phase, task, logged_at::DATE, list(p), list(y), list(w) "
        "FROM binary_rows GROUP BY ALL"
    )
    groups = sorted(zip(*run_sql(sql, odd_dir).to_pydict().values()))
    expected = [
        (*group[:3], len(group[3]), pytest.approx(all_pairs_auc(*group[3:]), abs=0.005))
        for group in groups
    ]
    assert collect_sorted_rows(approximate_auc(spark, odd_dir)) == expected


def test_binned_auc_is_exact_for_predictions_below_bin_resolution(spark):
    df = spark.range(200).selectExpr(
        "id % 2 AS task",
        "0.3D + id / 1e9 AS prediction",
        "double(id >= 100) AS label",
        "1D AS weight",
    )
    assert collect_sorted_rows(binned_auc(df, ["task"])) == [
        (0, 100, 1.0),
        (1, 100, 1.0),
    ]


def test_approximate_percentiles_are_within_rank_error_bounds(spark, medium_dir):
    sql = (
        f"WITH {ENDPOINT_CALLS} SELECT metric, list(value ORDER BY value) "
        "FROM observations WHERE unit = 'Milliseconds' GROUP BY 1"
    )
    latencies = dict(zip(*run_sql(sql, medium_dir).to_pydict().values()))
    rows = collect_sorted_rows(approximate_latency_percentiles(spark, medium_dir))
    assert [row[:2] for row in rows] == sorted(
        (metric, len(values)) for metric, values in latencies.items()
    )
    for metric, n, *estimates in rows:
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            low = max(math.floor((quantile - 0.0005) * n), 1)
            high = min(math.ceil((quantile + 0.0005) * n) + 1, n)
            assert latencies[metric][low - 1] <= estimate <= latencies[metric][high - 1]


def test_approximate_distinct_counts_are_within_five_percent(spark, large_dir):
    for dataset, interactions, *estimates in collect_sorted_rows(
        approximate_dataset_profile(spark, large_dir)
    ):
        distinct_exprs = ", ".join(
            f"count(DISTINCT {key})"
            for key in ("user_id", LOGS[dataset], f"(user_id, {LOGS[dataset]})")
        )
        row_count, *exact_counts = (
            run_sql(
                f"SELECT count(*), {distinct_exprs} FROM {dataset} WHERE user_id NOT NULL",
                large_dir,
            )
            .to_pylist()[0]
            .values()
        )
        assert interactions == row_count and estimates == pytest.approx(
            exact_counts, rel=0.05
        )


@pytest.mark.parametrize("size", [20_000, 90_000])
def test_sketches_are_invariant_to_duplicates_and_row_order(spark, size):
    events = spark.range(size, numPartitions=1).selectExpr(
        "id AS user_id", "id % 30000 AS item"
    )
    duplicated = events.union(events.orderBy(desc("user_id"))).repartition(5)
    assert (
        sketched_stats(events, "item").first()[1:]
        == sketched_stats(duplicated, "item").first()[1:]
    )
