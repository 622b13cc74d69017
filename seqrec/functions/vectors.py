"""Vector arithmetic on array columns, always in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    expr,
    forall,
    greatest,
    lit,
    log1p,
    size,
    sqrt,
    transform,
    zip_with,
)

from seqrec.functions.columns import ColumnLike, as_column, is_finite

# Avoids division by zero when normalizing a zero vector.
EPSILON = 1e-6
# Beyond this many terms the generated method grows too large for the JVM to compile.
_MAX_UNROLLED_TERMS = 32


def _to_double_array(vector: ColumnLike) -> Column:
    return as_column(vector).cast("array<double>")


def dot(left: ColumnLike, right: ColumnLike) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def fixed_width_dot(left: str, right: str, width: int) -> Column:
    """Compute an unrolled :func:`dot` of two named columns of double arrays.

    Spark generates code for unrolled terms, whereas lambdas are interpreted.
    """
    if not 0 < width <= _MAX_UNROLLED_TERMS:
        return dot(left, right)
    return expr(
        " + ".join(f"get(`{left}`, {i}) * get(`{right}`, {i})" for i in range(width))
    )


def aggregate_elementwise(agg_template: str, width: int) -> Column:
    """Build a vector with one SQL aggregate per element, substituting the element index for ``{}``.

    Like a regular sum, this supports partial aggregation.
    """
    return expr(
        f"array({', '.join(agg_template.format(i) for i in range(width))})"
    ).cast("array<double>")


def add(left: ColumnLike, right: ColumnLike, left_factor: float = 1.0) -> Column:
    """Compute ``left_factor * left + right`` element-wise."""
    return zip_with(left, right, lambda a, b: a.cast("double") * left_factor + b)


def l2_normalize(vector: ColumnLike, epsilon: float = EPSILON) -> Column:
    """Scale a vector to unit length. A zero vector remains zero."""
    values = _to_double_array(vector)
    return aggregate(
        values,
        lit(0.0),
        lambda acc, x: acc + x * x,
        lambda sum_squares: transform(
            values, lambda x: x / greatest(sqrt(sum_squares), lit(epsilon))
        ),
    )


def layer_normalize(vector: ColumnLike, epsilon: float = EPSILON) -> Column:
    """Normalize a vector's elements to zero mean and unit variance, without a learned scale or shift."""
    values = _to_double_array(vector)
    width = size(vector)

    def standardize(total: Column) -> Column:
        mean = total / width
        return aggregate(
            values,
            lit(0.0),
            lambda acc, x: acc + (x - mean) * (x - mean),
            lambda sum_squares: transform(
                values, lambda x: (x - mean) / sqrt(sum_squares / width + epsilon)
            ),
        )

    return aggregate(values, lit(0.0), lambda acc, x: acc + x, standardize)


def is_valid_vector(vector: ColumnLike, width: int) -> Column:
    """Check that a vector has exactly ``width`` values, all non-null and finite."""
    return (size(vector) == width) & forall(
        vector, lambda x: x.isNotNull() & is_finite(x)
    )


def softplus(value: ColumnLike) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    value = as_column(value)
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))
