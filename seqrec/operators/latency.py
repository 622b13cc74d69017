"""Latency percentiles and throughput computed from serving observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    percentile_approx,
    try_divide,
    when,
)

from seqrec.functions.columns import alias_columns
from seqrec.functions.times import elapsed
from seqrec.operators.groups import SkewAwareGroups

QUANTILES = {
    "p50": 0.5,
    "p80": 0.8,
    "p90": 0.9,
    "p95": 0.95,
    "p99": 0.99,
    "p999": 0.999,
}


def latency_summary(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, mean, exact interpolated percentiles and throughput (``per_second``) of each group.

    Spark's built-in exact percentile collects all of a group's values in one task. To avoid that, this uses
    cumulative counts: the value at a given rank is the smallest one whose cumulative count exceeds the rank.
    """

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(when(col("reached") > rank, col("value")))

    def interpolate_percentile(quantile: float) -> Column:
        rank = (col("n") - 1) * quantile
        lower = get_value_at_rank(floor(rank))
        return lower + (rank - floor(rank)) * (get_value_at_rank(ceil(rank)) - lower)

    aggregates = {
        "mean": F.sum(col("value") * col("times")) / col("n"),
        **{
            name: interpolate_percentile(quantile)
            for name, quantile in QUANTILES.items()
        },
        "per_second": try_divide(
            "n", elapsed(F.min("first_ms"), F.max("last_ms")) / 1000
        ),
    }
    return (
        SkewAwareGroups.of(observations, *keys)
        .summed_by(
            "value",
            times=count("*"),
            first_ms=F.min("time_ms"),
            last_ms=F.max("time_ms"),
        )
        .running(["value"], reached="times")
        .with_totals(n=F.sum("times"))
        .transform(lambda df: df.groupBy(*keys, "n").agg(*alias_columns(aggregates)))
        .rows()
    )


def sketched_percentiles(
    observations: DataFrame, keys: Sequence[str], rank_error: float = 1e-4
) -> DataFrame:
    """Compute counts and approximate percentiles with a mergeable sketch, within a relative ``rank_error``."""
    percentiles = percentile_approx(
        "value", list(QUANTILES.values()), int(1 / rank_error)
    )
    summary_df = observations.groupBy(*keys).agg(
        count("*").alias("n"), percentiles.alias("percentiles")
    )
    return summary_df.select(
        *keys,
        "n",
        *[col("percentiles")[i].alias(name) for i, name in enumerate(QUANTILES)],
    )
