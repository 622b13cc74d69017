"""Randomly subsample and truncate training sequences, and generate synthetic requests for testing jobs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    transform,
    when,
)

from seqrec.functions.arrays import positions
from seqrec.functions.columns import ColumnLike, as_column
from seqrec.functions.randomness import DEFAULT_SEED, random_bits, uniform, uniform_int
from seqrec.operators.groups import SkewAwareGroups
from seqrec.runtime import repartition_if_small


def sample_positions(
    events: DataFrame,
    order_by: Sequence[str],
    rate: float,
    held_out: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Drop each user's last ``held_out`` entries and sample the rest with probability ``rate``.

    Adds the original ``position``, the ``new_position`` after sampling, and ``is_target``, which flags
    each user's last sampled entry.
    """
    is_sampled = uniform(random_bits(seed, "thin", "user_id", "position")) < rate
    should_keep = is_sampled & (col("position") < col("length") - held_out)
    sampled = (
        SkewAwareGroups.of(events, "user_id")
        .numbered(order_by, "position", length=count("*"))
        .transform(lambda df: df.filter(should_keep).drop("length"))
        .numbered(["position"], "new_position", kept=count("*"))
        .rows()
    )
    return sampled.withColumn("is_target", col("new_position") == col("kept") - 1).drop(
        "kept"
    )


def stochastic_length(
    length: ColumnLike,
    key: ColumnLike,
    max_length: int,
    alpha: float,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return the training length, randomly truncated so that attention costs about ``max_length ** alpha``."""
    length = as_column(length)
    truncated_length = int(max_length ** (alpha / 2))
    keep_full_length = (
        uniform(random_bits(seed, "length", key)) * length * length < max_length**alpha
    )
    return when(keep_full_length, length).otherwise(
        least(length, lit(truncated_length))
    )


def sparse_lengths(max_length: int, sparsity: float) -> tuple[int, int]:
    """Return the (min, max) bounds of a uniform length distribution with a mean of about ``sparsity * max_length``."""
    if not 0 <= sparsity <= 1:
        raise ValueError("sparsity must lie from 0 to 1")
    twice_mean = round(2 * sparsity * max_length)
    min_length = max(twice_mean - max_length, 0)
    return min_length, max(min(twice_mean, max_length) - 1, min_length)


class RequestKind(NamedTuple):
    """Inclusive length bounds for a request type's random id lists. Ids range from 1 to ``largest_id``."""

    name: str
    history_lengths: tuple[int, int]
    candidate_counts: tuple[int, int]
    largest_id: int


REQUEST_KINDS = (
    RequestKind("ranking", (160, 200), (1, 10), 999),
    RequestKind("sparse", sparse_lengths(200, 0.8), (0, 0), 999),
    RequestKind("request", (5, 50), (0, 0), 1000),
)


def random_samples(
    users: DataFrame,
    kinds: Sequence[RequestKind] = REQUEST_KINDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate uniformly random ``history_ids`` and ``candidate_ids`` for each user and request kind."""

    def generate_ids(
        kind: RequestKind, name: str, length_bounds: tuple[int, int]
    ) -> Column:
        def draw_bits(index: ColumnLike) -> Column:
            return random_bits(seed, f"{kind.name} {name}", "user_id", index)

        indices = positions(uniform_int(draw_bits(-1), *length_bounds))
        return transform(
            indices, lambda index: uniform_int(draw_bits(index), 1, kind.largest_id)
        ).alias(name)

    samples = [
        struct(
            lit(kind.name).alias("kind"),
            generate_ids(kind, "history_ids", kind.history_lengths),
            generate_ids(kind, "candidate_ids", kind.candidate_counts),
        )
        for kind in kinds
    ]
    return repartition_if_small(users.select("user_id")).select(
        "user_id", inline(array(*samples))
    )
