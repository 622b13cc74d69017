"""Compare a DataFrame with expected rows or DuckDB query results, ignoring row order."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seqrec.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        lengths = [array.value_lengths().fill_null(0) for array in (actual, expected)]
        np.testing.assert_array_equal(*lengths, f"lengths of {name}")
        _assert_same_values(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(),
            expected.drop_null(),
            rtol=1e-9,
            atol=1e-11,
            err_msg=name,
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null(), expected.drop_null().cast(actual.type), name
        )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables are equal, with a tolerance for floats.

    Rows are aligned by sorting on the scalar columns (floats last), which must uniquely identify them.
    Tables with only float or nested columns are compared in their existing order.
    """
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name
        for field in actual.schema
        if not (pa.types.is_nested(field.type) or pa.types.is_floating(field.type))
    ]
    if exact_columns:
        sort_columns = exact_columns + [
            field.name for field in actual.schema if pa.types.is_floating(field.type)
        ]
        actual, expected = (
            table.sort_by([(name, "ascending") for name in sort_columns])
            for table in (actual, expected)
        )
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def assert_same_frames(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def evaluate_expressions(df: DataFrame, *expressions) -> list[tuple]:
    """Evaluate expressions on a local DataFrame and return the results in input row order."""
    return [tuple(row) for row in df.select(*expressions).collect()]


def assert_within_binomial_tolerance(
    count: float, trials: float, probability: float, deviations: float = 5
) -> None:
    assert (
        abs(count - trials * probability)
        <= deviations * (trials * probability * (1 - probability)) ** 0.5 + 1
    )
