"""Column conversions and predicates shared by the other expression modules."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    transform,
)

ColumnLike = Column | str | int | float


def as_column(value: ColumnLike) -> Column:
    """Convert a string to a column reference and a number to a literal. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else lit(value)


def column_named(name: str) -> Column:
    """Reference a column by its exact name, quoting it in case it contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to a lowercase temporary name until it matches no column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def all_not_null(names: Iterable[str]) -> Column:
    """Check that all named columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(isnotnull(name) for name in names)


def alias_columns(columns: dict[str, ColumnLike]) -> list[Column]:
    return [as_column(value).alias(name) for name, value in columns.items()]


def let(value: ColumnLike, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for a ``body`` that uses it inside a lambda.

    Catalyst may otherwise inline the column's entire expression and re-evaluate it for every element.
    """
    return transform(array(as_column(value)), lambda bound: body(bound))[0]


def struct_of(**fields: ColumnLike) -> Column:
    return struct(*alias_columns(fields))


def clamp(value: ColumnLike, low: float, high: float) -> Column:
    """Clamp a value to the range [low, high]. Null maps to ``low``."""
    return least(greatest(as_column(value), lit(low)), lit(high))


def trunc_div(dividend: ColumnLike, divisor: ColumnLike) -> Column:
    """Divide integers, truncating toward zero. The result is exact over the full bigint range."""
    return call_function("div", as_column(dividend), as_column(divisor))


def floor_div(dividend: ColumnLike, divisor: int) -> Column:
    """Divide by a positive integer, rounding toward negative infinity."""
    dividend = as_column(dividend)
    return trunc_div(dividend, divisor) - (dividend % divisor < 0).cast("bigint")


def is_finite(value: ColumnLike) -> Column:
    """Check that a value is neither infinite nor NaN. This relies on Spark ordering NaN above every number."""
    return F.abs(as_column(value)) < float("inf")
