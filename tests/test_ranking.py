"""Tests comparing ranks, percentiles and medians with pandas, for both regular and oversized groups."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, desc_nulls_last

from rollwatch.operators import ranking
from rollwatch.settings import MAX_BROADCAST_ROWS
from tests.support import make_df, overriding, collect_sorted_tuples

SCHEMA = {"id": "bigint", "team": "string", "value": "double"}


@pytest.fixture(scope="module")
def numbers() -> pd.DataFrame:
    """Return sample data with skewed keys and values, nulls, a single-row group and an all-null group."""
    rng = np.random.default_rng(2)
    groups = [
        *rng.choice(["hot", "a", "b"], 400, p=[0.8, 0.15, 0.05]),
        "single",
        "blank",
        "blank",
    ]
    values = np.where(rng.random(400) < 0.35, 0.0, rng.integers(-40, 40, 400) / 4)
    values[rng.random(400) < 0.1] = np.nan
    return pd.DataFrame(
        {"id": range(403), "team": groups, "value": [*values, 3.0, np.nan, np.nan]}
    )


@pytest.fixture
def table(spark, numbers, any_size):
    rows = [
        (row.id, row.team, None if np.isnan(row.value) else row.value)
        for row in numbers.itertuples()
    ]
    return make_df(spark, SCHEMA, rows).repartition(3)


def column(df, name: str) -> list:
    return [value for _, value in collect_sorted_tuples(df, "id", name)]


def test_percentiles_average_ties_and_skip_nulls(table, numbers):
    expected = numbers.groupby("team")["value"].rank(pct=True) * 100
    percentiles = ranking.with_percentiles(
        table, ["team"], {"pct": "value", "id_pct": "id"}
    )
    assert column(percentiles, "pct") == [
        None if np.isnan(value) else value for value in expected
    ]
    assert (
        column(percentiles, "id_pct")
        == (numbers.groupby("team")["id"].rank(pct=True) * 100).tolist()
    )


def test_descending_rank_gives_ties_equal_rank_and_puts_nulls_last(table, numbers):
    expected = numbers.groupby("team")["value"].rank(
        method="min", ascending=False, na_option="bottom"
    )
    assert (
        column(ranking.with_descending_rank(table, ["team"], "value", "rank"), "rank")
        == expected.tolist()
    )


def test_oversized_low_cardinality_group_is_ranked_without_shuffle(
    spark, oversized, capsys
):
    df = make_df(spark, SCHEMA, [(n, "a", n % 3 or None) for n in range(9)])
    with overriding(spark, {MAX_BROADCAST_ROWS: 3}):
        ranked_df = ranking.with_descending_rank(df, ["team"], "value", "rank")
    assert column(ranked_df, "rank") == [7, 4, 1] * 3
    ranked_df.explain()
    assert "partitioning" not in capsys.readouterr().out


def test_row_numbers_have_no_gaps(table, numbers):
    expected = numbers.groupby("team")["value"].rank(
        method="first", ascending=False, na_option="bottom"
    )
    numbered_df = ranking.with_row_number(
        table, ["team"], [desc_nulls_last("value"), "id"], "number"
    )
    assert column(numbered_df, "number") == expected.tolist()


def test_global_row_numbers_are_consecutive_across_partitions(table, numbers):
    expected = numbers["value"].rank(method="first", na_option="top")
    assert (
        column(
            ranking.with_global_row_number(table, ["value", "id"], "position"),
            "position",
        )
        == expected.tolist()
    )


@pytest.mark.parametrize("threshold", [1000, 4])
def test_top_n_is_independent_of_window_group_limit_threshold(
    spark, table, numbers, threshold
):
    with overriding(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        top_rows = collect_sorted_tuples(
            ranking.top_n(table, ["team"], [desc("id")], 5, "place"), "id"
        )
    assert top_rows == [(row_id,) for row_id in numbers.groupby("team").tail(5)["id"]]


def test_value_counts_give_exact_medians_and_means(table, numbers):
    counts = ranking.value_counts(table.dropna(), ["team"], "value").groupBy("team")
    value = col("value")
    summary = counts.agg(
        ranking.median_of("value"), ranking.mean_of(value), ranking.count_of(value < 0)
    )
    assert collect_sorted_tuples(summary) == [
        (team, values.median(), pytest.approx(values.mean()), (values < 0).sum())
        for team, values in numbers.dropna().groupby("team")["value"]
    ]
