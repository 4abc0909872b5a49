"""Tests that named queries match their SQL definitions executed in DuckDB."""

import pytest

from rollwatch.plans.catalog import (
    get_named_queries,
    load_sql_definition,
    list_sql_names,
)
from tests.support import assert_same_table, run_sql, write_tables

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in list_sql_names() if name in QUERIES]


def assert_matches_sql(spark, name: str, tables: str) -> int:
    expected = run_sql(load_sql_definition(name), tables)
    assert_same_table(QUERIES[name](spark, tables).toArrow(), expected)
    return len(expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, tables, name):
    assert assert_matches_sql(spark, name, tables) > 0


@pytest.mark.parametrize(
    "name",
    [
        "expiry_ladder",
        "roll_premium_curves",
        "buildup_scores",
        "pick_next_day_returns",
        "basis_convergence",
        "sector_premium_rollup",
        "premium_grid_sorted",
        "history_export_wide",
    ],
)
def test_splitting_oversized_groups_preserves_results(spark, awkward, oversized, name):
    assert_matches_sql(spark, name, awkward)


@pytest.fixture(scope="module")
def nothing(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("nothing"))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, nothing, name):
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(spark, name, nothing)
    elif name == "dashboard_publish":
        assert QUERIES[name](spark, nothing).collect() == [
            (0, None, None, "TckrSymb", [], [])
        ]
    else:
        assert QUERIES[name](spark, nothing).collect() == []
