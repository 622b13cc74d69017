"""Each query with reference SQL returns the same results as that SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import importlib
import importlib.util
from functools import partial

import pytest

from seqrec.cli import get_named_queries
from tests.comparison import assert_matches_sql, get_physical_plan

QUERIES = get_named_queries()
SETUPS = {
    "sample": ("spark", "small_dir"),
    "odd": ("spark", "odd_dir"),
    "odd_with_large_data_plans": ("large_spark", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


def get_expected_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), name.upper(), None
    )


def compare(spark, data_dir: str, name: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, get_expected_sql(name), data_dir)
    assert "NestedLoop" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def comparison(fixture, name: str, setup: str):
    return partial(compare, *map(fixture, SETUPS[setup]), name)


@pytest.mark.run_ahead(make=comparison)
@pytest.mark.parametrize("setup", SETUPS)
@pytest.mark.parametrize("name", [name for name in QUERIES if get_expected_sql(name)])
def test_query_matches_reference_sql(request, started_ahead, name, setup):
    started_ahead[request.node].result()
