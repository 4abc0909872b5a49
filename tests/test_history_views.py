"""Tests for the premium grid's search, date range, measure selection and sorting."""

import pytest

from rollwatch.operators.history_views import (
    GridSort,
    pivot_grid,
    history_summary,
    premium_grid,
    search_symbols,
)
from tests.support import day, make_df, collect_sorted_tuples

OLD, NEW = day("2026-04-08"), day("2026-04-09")


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        (NEW, "M&M", 100.05, 1.0, None),
        (NEW, "M_M", 100.25, -1.47, 0.125),
        (NEW, "mum", None, 0.98, 0.0),
        (OLD, "mum", 7.0, -2.0, 0.0),
        (OLD, "GONE", 9.0, 5.0, 5.0),
    ]
    return make_df(spark, "premium_store", rows)


def test_grid_includes_symbols_without_recent_data(history):
    assert collect_sorted_tuples(premium_grid(history, days=1).drop("trade_date")) == [
        ("GONE", 1, 1, "09-Apr-26", "-", "-", "-", None, None),
        ("M&M", 2, 1, "09-Apr-26", "100.0", "1.00", "-", "pos-strong", None),
        ("M_M", 3, 1, "09-Apr-26", "100.3", "-1.47", "0.13", "neg-strong", "pos"),
        ("mum", 4, 1, "09-Apr-26", "-", "0.98", "0.00", "pos", None),
    ]


def test_search_preserves_all_history_dates(history):
    grid = premium_grid(
        history, search=" gon", days=0, measures=["far_next", "current_px"]
    )
    assert grid.columns[5:] == ["px_label", "far_label", "far_band"]
    assert collect_sorted_tuples(grid, "row_pos", "date_pos", "px_label") == [
        (1, 1, "-"),
        (1, 2, "9.0"),
    ]


@pytest.mark.parametrize(
    ("sort", "expected"),
    [
        (GridSort(descending=True), ["mum", "M_M", "M&M", "GONE"]),
        (GridSort("next_current"), ["M&M", "mum", "GONE", "M_M"]),
        (
            GridSort("next_current", OLD, descending=False),
            ["mum", "M&M", "M_M", "GONE"],
        ),
    ],
)
def test_sort_treats_missing_values_as_zero(history, sort, expected):
    grid = premium_grid(history, days=1, measures=[], sort=sort)
    assert collect_sorted_tuples(grid, "row_pos", "symbol") == list(
        enumerate(expected, 1)
    )


def test_pivot_has_one_column_per_date_and_measure(history):
    pivoted_df = pivot_grid(
        premium_grid(history, search="mum", measures=["current_px", "far_next"])
    )
    assert pivoted_df.columns[2:] == [
        "20260409_current_px",
        "20260409_far_next",
        "20260408_current_px",
        "20260408_far_next",
    ]
    assert collect_sorted_tuples(pivoted_df) == [(1, "mum", "-", "0.00", "7.0", "0.00")]
    assert collect_sorted_tuples(
        pivot_grid(premium_grid(history, search="mum", measures=[]))
    ) == [(1, "mum")]


def test_search_treats_wildcards_as_literals(history):
    matches = search_symbols(history, ["_", "%", ".", "U", "_"], days=1, measures=[])
    assert collect_sorted_tuples(matches) == [("U", NEW, "mum"), ("_", NEW, "M_M")]


def test_summary_with_all_dates_and_single_measure(history):
    assert collect_sorted_tuples(history_summary(history, "m", 0, ["far_next"])) == [
        ("all", 4, 2, 6, NEW, "09-Apr-26"),
        ("view", 3, 2, 2, NEW, "09-Apr-26"),
    ]


@pytest.mark.parametrize(
    "options", [{"measures": ["volume"]}, {"days": -1}, {"sort": GridSort("volume")}]
)
def test_rejects_invalid_options(history, options):
    with pytest.raises(ValueError):
        premium_grid(history, **options)
