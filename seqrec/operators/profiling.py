"""Profiling and data quality checks for interaction data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from seqrec.functions.columns import ColumnLike, as_column, alias_columns, struct_of
from seqrec.operators.groups import SkewAwareGroups
from seqrec.operators.ordering import repeat_rows
from seqrec.runtime import materialize

# The Theta sketch retains 2 ** 14 hashes. Counts are exact up to that size, with about 0.8% error above it.
_SKETCH_BITS = 14


def sequence_stats(length: ColumnLike) -> list[Column]:
    """Return aggregate expressions for the minimum, mean and maximum sequence length."""
    length = as_column(length)
    return alias_columns(
        {
            "min_length": F.min(length),
            "mean_length": avg(length),
            "max_length": F.max(length),
        }
    )


def dataset_stats(df: DataFrame, item_col: str) -> DataFrame:
    """Compute one row of interaction, user and item counts, density and sequence length stats in a single pass."""
    ids = df.select(posexplode(array("user_id", item_col)).alias("axis", "id"))
    length = when(col("axis") == 0, col("count"))
    interactions = coalesce(F.sum(length), lit(0))
    users = count(length)
    items = count_if(col("axis") == 1)
    size_stats = {
        "interactions": interactions,
        "users": users,
        "items": items,
        "density": try_divide(interactions, users.cast("double") * items),
    }
    return (
        ids.groupBy("axis", "id")
        .count()
        .agg(*alias_columns(size_stats), *sequence_stats(length))
    )


def sketched_stats(df: DataFrame, item_col: str) -> DataFrame:
    """Return one row with the exact interaction count and approximate distinct user, item and pair counts.

    Only sketches are shuffled.
    """

    def approx_distinct(*columns: str) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(xxhash64(*columns), _SKETCH_BITS))

    estimates = {
        "users": approx_distinct("user_id"),
        "items": approx_distinct(item_col),
        "pairs": approx_distinct("user_id", item_col),
    }
    return df.filter(isnotnull("user_id")).agg(
        count("*").alias("interactions"), *alias_columns(estimates)
    )


def rating_histogram(ratings: DataFrame, bins: int = 9) -> DataFrame:
    """Compute an equal-width histogram over each user's rating range. The last bin includes its upper edge.

    Ratings are pre-aggregated by value, so each user contributes at most one row per value on the rating scale.
    """
    value_counts = (
        ratings.filter(isnotnull("rating")).groupBy("user_id", "rating").count()
    )
    user_window = Window.partitionBy("user_id")
    min_rating = F.min("rating").over(user_window)
    max_rating = F.max("rating").over(user_window)
    margin = when(min_rating == max_rating, 0.5).otherwise(0.0)
    with_range = value_counts.withColumns(
        {"low": min_rating - margin, "span": max_rating - min_rating + 2 * margin}
    )
    bin_index = least(
        floor(bins * (col("rating") - col("low")) / col("span")), lit(bins - 1)
    )
    counts = array(
        *[F.sum(when(col("bin") == i, col("count")).otherwise(0)) for i in range(bins)]
    )
    histograms = (
        with_range.withColumn("bin", bin_index)
        .groupBy("user_id", "low", "span")
        .agg(counts.alias("counts"))
    )
    lower_edge = (col("low") + col("bin") * col("span") / bins).alias("lower_edge")
    return histograms.select("*", posexplode("counts").alias("bin", "n")).select(
        "user_id", "bin", lower_edge, "n"
    )


def marginal_distribution(
    ratings: DataFrame, factors: dict[str, tuple[list[float], list[float]]]
) -> DataFrame:
    """Compute long-tail curves: rating counts per user and per item, with a ``rank`` by descending count.

    ``factors`` maps each matrix name to the multipliers applied to every user total and every item total.
    Only distinct totals are sorted; each is then expanded into a range of consecutive ranks.
    """
    ids = ratings.select(
        explode(create_map(lit("user"), "user_id", lit("item"), "movie_id")).alias(
            "axis", "id"
        )
    )
    totals = (
        ids.groupBy("axis", "id")
        .agg(count("*").alias("total"))
        .groupBy("axis", "total")
        .agg(count("*").alias("ids"))
    )
    factor_structs = [
        struct(
            lit(name).alias("matrix"),
            when(col("axis") == "user", lit(user_factors))
            .otherwise(lit(item_factors))
            .alias("factors"),
        )
        for name, (user_factors, item_factors) in factors.items()
    ]
    scaled = (
        materialize(totals, "totals")
        .select("*", inline(array(*factor_structs)))
        .withColumn("factor", explode("factors"))
        .select("matrix", "axis", "ids", (col("total") * col("factor")).alias("total"))
    )
    rank_ranges = (
        SkewAwareGroups.of(scaled, "matrix", "axis")
        .running([desc("total"), "ids"], last_rank="ids")
        .rows()
    )
    rank = (col("last_rank") - col("step")).alias("rank")
    return repeat_rows(rank_ranges, "ids", "step").select(
        "matrix", "axis", rank, "total"
    )


def _evaluate_rules(df: DataFrame, **rules: tuple[Column, Column]) -> DataFrame:
    """Evaluate each rule's ``(checked, violations)`` aggregates and return one row per rule."""
    results = [
        struct_of(
            rule=lit(rule),
            checked=zeroifnull(checked),
            violations=zeroifnull(violations),
        )
        for rule, (checked, violations) in rules.items()
    ]
    return df.agg(array(*results).alias("rules")).select(inline("rules"))


def validate_dataset(
    ratings: DataFrame,
    movies: DataFrame,
    decoded: DataFrame,
    expected_items: int | None = None,
) -> DataFrame:
    """Validate ids, the item count and decoded sequence arrays for training, returning one row per rule.

    If ``expected_items`` is omitted, every movie in the catalog is expected to have a rating.
    """
    catalog_ids = movies.select("movie_id", lit(True).alias("known"))
    rating_counts = (
        ratings.groupBy("movie_id").count().join(catalog_ids, "movie_id", "left")
    )
    expected_count = movies.count() if expected_items is None else expected_items
    row_count = F.sum("count")
    is_readable = ~col("reason").eqNullSafe("unreadable_list")
    reports = [
        _evaluate_rules(
            rating_counts,
            rating_id_positive=(
                row_count,
                F.sum(when(col("movie_id") < 1, col("count"))),
            ),
            rating_id_known=(row_count, F.sum(when(isnull("known"), col("count")))),
            item_count=(row_count, F.abs(count("*") - expected_count)),
        ),
        _evaluate_rules(
            movies, catalog_id_positive=(count("*"), count_if(col("movie_id") < 1))
        ),
        _evaluate_rules(
            decoded,
            lists_readable=(count("*"), count_if(~is_readable)),
            lists_aligned=(
                count_if(is_readable),
                count_if(col("reason") == "uneven_lists"),
            ),
        ),
    ]
    return reduce(DataFrame.union, reports).withColumn("passed", col("violations") == 0)
