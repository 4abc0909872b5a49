"""Tests comparing sketch-based approximations with exact results."""

import bisect
import random
from collections import defaultdict

import pytest

from rollwatch.operators.estimates import (
    PREMIUM_QUANTILES,
    approximate_scores,
    estimate_distinct_contracts,
)
from rollwatch.operators.screen import score_candidates
from rollwatch.plans.curves.queries import approx_distinct_contracts
from rollwatch.plans.history.queries import approx_premium_quantiles
from rollwatch.plans.screen.queries import approx_buildup_scores
from tests.support import (
    day,
    make_df,
    records,
    run_sql_definition,
    read_table_rows,
    collect_sorted_tuples,
)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    values_by_period = defaultdict(list)
    for row in read_table_rows(tables, "premium_store"):
        if row["next_current"] is not None:
            for period in (f"{row['trade_date']}", f"{row['trade_date']:%Y-%m}", "all"):
                bisect.insort(values_by_period[period], row["next_current"])

    estimates = records(approx_premium_quantiles(spark, tables))

    expected_counts = {
        period: len(values) for period, values in values_by_period.items()
    }
    assert {row["period"]: row["observations"] for row in estimates} == expected_counts
    for row in estimates:
        values = values_by_period[row["period"]]
        for name, quantile in PREMIUM_QUANTILES.items():
            ranks = range(
                bisect.bisect_left(values, row[name]) + 1,
                bisect.bisect_right(values, row[name]) + 1,
            )
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.002 * len(values) + 1
            )


def assert_counts_are_close(estimates, quotes: list[dict]) -> None:
    quotes_by_group = defaultdict(list)
    for quote in quotes:
        for period in (
            (f"{quote['trade_date']:%Y-%m}", "all") if quote["trade_date"] else ()
        ):
            quotes_by_group[quote.get("instrument_type") or "", period].append(quote)
    assert collect_sorted_tuples(estimates, "instrument_type", "period") == sorted(
        quotes_by_group
    )
    for row in records(estimates):
        group_quotes = quotes_by_group[row["instrument_type"], row["period"]]
        assert row["line_count"] == len(group_quotes)
        for column in ("contract", "symbol"):
            exact_count = len({quote[column] for quote in group_quotes} - {None})
            assert abs(row[f"{column}s"] - exact_count) <= 0.03 * exact_count


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    assert_counts_are_close(
        approx_distinct_contracts(spark, tables),
        read_table_rows(tables, "daily_quotes"),
    )


def test_high_cardinality_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    dates = [day("2026-03-31"), day("2026-04-01"), day("2026-04-02")]
    rows = [
        {
            "trade_date": dates[n % 3],
            "contract": f"C{n % 50_000}",
            "symbol": f"S{n % 2500}",
        }
        for n in range(70_000)
    ]
    quotes = make_df(spark, "daily_quotes", rows)

    estimates = estimate_distinct_contracts(quotes.coalesce(1))
    assert_counts_are_close(estimates, rows)
    estimates_with_duplicates = estimate_distinct_contracts(
        make_df(spark, "daily_quotes", rows + rows[:9000]).repartition(7)
    )
    assert_counts_are_close(estimates_with_duplicates, rows + rows[:9000])
    assert collect_sorted_tuples(
        estimates_with_duplicates.drop("line_count")
    ) == collect_sorted_tuples(estimates.drop("line_count"))


def test_distinct_count_is_zero_when_all_contracts_are_null(spark):
    quotes = make_df(
        spark,
        "daily_quotes",
        [{"trade_date": day("2026-04-09"), "instrument_type": "IDF", "symbol": ""}],
    )
    assert collect_sorted_tuples(estimate_distinct_contracts(quotes)) == [
        ("IDF", "2026-04", 1, 0, 1),
        ("IDF", "all", 1, 0, 1),
    ]


def assert_scores_are_close(estimates: list[dict], exact_rows: list[dict]) -> None:
    exact_scores = {
        (row["trade_date"], row["side"], row["symbol"]): row["score"]
        for row in exact_rows
    }
    scores_by_inputs = defaultdict(set)
    assert len(estimates) == len(exact_scores)
    for row in estimates:
        score = row.pop("score")
        exact_score = exact_scores[row["trade_date"], row["side"], row.pop("symbol")]
        assert (
            score is None
            if exact_score is None
            else 0 <= score <= 100 and abs(score - exact_score) <= 0.5
        )
        scores_by_inputs[tuple(row.values())].add(score)
    assert {len(scores) for scores in scores_by_inputs.values()} == {1}


def test_approx_scores_are_within_half_a_point(spark, tables):
    assert_scores_are_close(
        records(approx_buildup_scores(spark, tables)),
        run_sql_definition("buildup_scores", tables),
    )


@pytest.mark.parametrize("usual_change", [1000, 2**60])
def test_approx_scores_are_within_tolerance_across_group_sizes_and_ties(
    spark, usual_change
):
    rng = random.Random(8)
    schema = {
        "trade_date": "date",
        "symbol": "string",
        "price_chg_pct": "double",
        "turnover": "double",
    }
    rows = [
        (
            day(f"2026-04-0{day_of_month}"),
            f"S{stock_index}",
            rng.choice([0.0, round(rng.gauss(0, 2), 2)]),
            (
                None
                if num_stocks == 2
                else rng.choice([None, 0.0, rng.lognormvariate(15, 3)])
            ),
            rng.choice([0, usual_change, usual_change + rng.randint(-50, 50)]),
        )
        for day_of_month, num_stocks in enumerate([1, 2, 3, 7, 254, 300, 30_000], 1)
        for stock_index in range(num_stocks)
    ]
    metrics = make_df(
        spark, {**schema, "combined_oi_change": "bigint"}, rows
    ).repartition(5)
    assert_scores_are_close(
        records(approximate_scores(metrics)), records(score_candidates(metrics))
    )
