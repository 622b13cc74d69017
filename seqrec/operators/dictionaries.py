"""Dictionary encoding of feature values into the dense codes used to index embedding tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import IntegralType

from seqrec.operators.groups import SkewAwareGroups, lookup_join
from seqrec.operators.ordering import NumberedRows, number_rows
from seqrec.runtime import materialize

RATING_USER_FEATURES = ("sex", "age_group", "occupation", "zip_code")
WATCH_USER_FEATURES = (
    "user_active_degree",
    "follow_user_num_range",
    "fans_user_num_range",
    "friend_user_num_range",
    "register_days_range",
)
PROFILE_ORDER = ("line_no", "user_id")


def dense_codes(df: DataFrame, value_col: str, code_col: str) -> NumberedRows:
    """Assign 0-based codes to a column's distinct non-null values in ascending order. Strings sort by code point."""
    return number_rows(
        df.select(value_col).filter(isnotnull(value_col)).distinct(),
        [value_col],
        code_col,
    )


def code_dictionary(
    df: DataFrame, features: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct value of each string or integer feature, with its count (``rows``) and codes.

    ``sorted_code`` is 0-based in ascending value order and is -1 for null. If ``order_by`` is given,
    ``first_seen_code`` is 1-based in order of first appearance and treats null like any other value.
    """

    def to_feature_struct(feature: str) -> Column:
        is_integer = isinstance(df.schema[feature].dataType, IntegralType)
        return struct(
            lit(feature).alias("feature"),
            col(feature).cast("string").alias("value"),
            (col(feature) if is_integer else lit(None)).cast("bigint").alias("number"),
        )

    first_seen = [F.min(struct(*order_by)).alias("first_seen")] if order_by else []
    value_counts = (
        df.select(*order_by, inline(array(*map(to_feature_struct, features))))
        .groupBy("feature", "value", "number")
        .agg(count("*").alias("rows"), *first_seen)
    )
    groups = SkewAwareGroups.of(value_counts, "feature").numbered(
        [isnull("value"), "number", "value"], "sorted_code"
    )
    codes = {"sorted_code": when(isnull("value"), -1).otherwise(col("sorted_code"))}
    if order_by:
        groups = groups.numbered(["first_seen"], "first_seen_code")
        codes["first_seen_code"] = col("first_seen_code") + 1
    return groups.rows().withColumns(codes).drop("number", "first_seen")


def _replace_with_codes(
    df: DataFrame, features: Sequence[str], dictionary: DataFrame, code_col: str
) -> DataFrame:
    # Wrap the join key in an array to make the join null-safe.
    dictionary = materialize(
        dictionary.select("feature", array("value").alias("_value"), code_col),
        "dictionary",
    )
    encoded = df
    for feature in features:
        codes = dictionary.filter(col("feature") == feature).select(
            "_value", col(code_col).cast("int").alias(feature)
        )
        encoded = encoded.withColumn("_value", array(col(feature).cast("string"))).drop(
            feature
        )
        encoded = lookup_join(encoded, codes, "_value").drop("_value")
    return encoded.select(*df.columns)


def encode_categorical(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace each feature value with its 0-based index among the sorted distinct values; null becomes -1."""
    return _replace_with_codes(
        df, features, code_dictionary(df, features), "sorted_code"
    )


def encode_first_seen(
    df: DataFrame, features: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Replace each feature value with a 1-based code assigned in order of first appearance."""
    return _replace_with_codes(
        df, features, code_dictionary(df, features, order_by), "first_seen_code"
    )


def encode_watch_profiles(profiles: DataFrame) -> DataFrame:
    """Return each profile's ``user_id`` and its encoded ``WATCH_USER_FEATURES``."""
    user_features = profiles.select(*PROFILE_ORDER, *WATCH_USER_FEATURES)
    return encode_first_seen(user_features, WATCH_USER_FEATURES, PROFILE_ORDER).drop(
        "line_no"
    )


def movie_categories(movies: DataFrame) -> DataFrame:
    """Encode each movie's first genre as a 1-based ``category_id``. Movies without genres are dropped."""
    first_genres = movies.select(
        "movie_id", substring_index("genres", "|", 1).alias("category")
    )
    codes = dense_codes(first_genres, "category", "code").rows
    encoded = lookup_join(first_genres, codes, "category", "inner")
    return materialize(
        encoded.select("movie_id", (col("code") + 1).alias("category_id")), "categories"
    )


def category_lookup(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add each row's ``category_id``, defaulting to 0. Padding ids are looked up as item 1."""
    with_join_key = df.withColumn("_item", greatest("movie_id", lit(1)))
    joined = lookup_join(
        with_join_key, categories.withColumnRenamed("movie_id", "_item"), "_item"
    )
    return joined.fillna({"category_id": 0}).drop("_item")
