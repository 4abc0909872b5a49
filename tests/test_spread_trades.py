"""Tests for the calendar spread backtest against hand-calculated trades and a day-by-day simulation."""

import datetime as dt
import random

import pytest

from rollwatch.operators.spread_trades import backtest_spread_trades
from tests.support import day, make_df, collect_sorted_tuples

APRIL = day("2026-04-28")
MAY = day("2026-05-26")
JUNE = day("2026-06-30")


def april(number: int) -> dt.date:
    return dt.date(2026, 4, number)


def make_quotes_df(spark, quotes: list[tuple]):
    """Build a quotes DataFrame from (symbol, trade_date, expiry, close_px) tuples in file order."""
    columns = ("symbol", "trade_date", "expiry", "close_px")
    rows = [
        {"line_id": n, "instrument_type": "STF", **dict(zip(columns, quote))}
        for n, quote in enumerate(quotes)
    ]
    return make_df(spark, "daily_quotes", rows)


def simulate_trades(symbol: str, quotes: list[tuple]) -> list[tuple]:
    curves = {}
    for quote_symbol, trade_date, expiry, close in quotes:
        if quote_symbol == symbol and trade_date and expiry:
            curves.setdefault(trade_date, {}).setdefault(expiry, close or 0)

    def get_signal(trade_date: dt.date, legs: list[dt.date]) -> str | None:
        near, far = (curves[trade_date].get(expiry, 0) for expiry in legs)
        if min(near, far) <= 0:
            return None
        premium = round((far - near) / near * 100 * 100) / 100
        return "short" if premium >= 1 else "long" if premium <= -1 else "weak"

    trades, exit_date = [], dt.date.min
    for trade_date in sorted(curves):
        legs = sorted(curves[trade_date])[:2]
        if (
            trade_date > exit_date
            and len(legs) == 2
            and (side := get_signal(trade_date, legs)) in ("short", "long")
        ):
            priced_dates = [
                date
                for date in sorted(curves)
                if date >= trade_date and get_signal(date, legs)
            ]
            exit_date = next(
                (date for date in priced_dates if get_signal(date, legs) != side),
                priced_dates[-1],
            )
            trades.append(
                (
                    symbol,
                    trade_date,
                    side,
                    *legs,
                    exit_date,
                    get_signal(exit_date, legs) != side,
                )
            )
    return trades


def test_backtest_matches_hand_calculated_trades(spark):
    curves = {
        1: {APRIL: 100.0, MAY: 100.5},
        2: {APRIL: 100.0, MAY: 102.0},
        3: {APRIL: 0.0, MAY: 100.0, JUNE: 110.0},
        6: {APRIL: 100.0, MAY: 98.0},
        7: {APRIL: 200.0, MAY: 198.0},
        8: {april(9): 150.0, APRIL: 200.0, MAY: 195.0},
        9: {MAY: 100.0, JUNE: 101.0},
    }
    quotes = [
        ("AAA", april(n), expiry, close)
        for n, curve in curves.items()
        for expiry, close in curve.items()
    ]
    quotes_df = make_quotes_df(
        spark, [*quotes, ("AAA", april(1), MAY, 120.0), ("AAA", april(1), None, 50.0)]
    )
    assert collect_sorted_tuples(backtest_spread_trades(quotes_df)) == [
        ("AAA", april(2), "short", APRIL, MAY, april(6), True, 2.0, -2.0, 4.0),
        ("AAA", april(7), "long", APRIL, MAY, april(8), False, -2.0, -5.0, -1.5),
        ("AAA", april(9), "short", MAY, JUNE, april(9), False, 1.0, 1.0, 0.0),
    ]
    assert collect_sorted_tuples(
        backtest_spread_trades(quotes_df, limit=2.5), "entry_date"
    ) == [(april(8),)]


def test_backtest_matches_simulation_on_random_quotes_with_gaps(spark, any_size):
    rng = random.Random(1)
    symbols = ["", "a", "A", "A ", *(f"S{n}" for n in range(20))]
    days = [None, *map(april, range(1, 26))]
    expiries = [None, april(9), *[APRIL, MAY, JUNE] * 4]
    closes = [None, 0.0, -1.0, *[98.0, 99.0, 100.0, 100.994, 100.996, 103.0] * 3]
    quotes = [
        tuple(map(rng.choice, (symbols, days, expiries, closes))) for _ in range(4_000)
    ]
    expected = sorted(
        trade for symbol in symbols for trade in simulate_trades(symbol, quotes)
    )
    assert len(expected) > 100
    assert [
        trade[:7]
        for trade in collect_sorted_tuples(
            backtest_spread_trades(make_quotes_df(spark, quotes))
        )
    ] == expected


def test_limit_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        backtest_spread_trades(make_quotes_df(spark, []), limit=0)
