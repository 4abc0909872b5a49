"""Futures curves and the roll premiums between their legs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, ceil, col, count, when

from rollwatch.functions.numbers import percent_change, zero_to_null
from rollwatch.operators.futures import (
    BY_STOCK_DAY,
    select_nearest_expiries,
    filter_stock_futures,
)
from rollwatch.operators.ranking import with_descending_rank
from rollwatch.schemas import CURVE_HEADERS, HISTORY_SCHEMA, STOCK_DAY_KEY

LEGS = (1, 2, 3)
_CLOSES = [f"m{leg}_close" for leg in LEGS]
# Allows a margin of five standard errors for ``approx_count_distinct``.
_ESTIMATE_SAFETY_FACTOR = 1.25


def curve_legs(quotes: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the three nearest-expiry futures per stock and day, with their close and any ``extra_columns``."""
    futures = filter_stock_futures(quotes).select(
        *STOCK_DAY_KEY, "expiry", "line_id", "close_px", *extra_columns
    )
    return select_nearest_expiries(futures, len(LEGS))


def pivot_closes(legs: DataFrame) -> DataFrame:
    """Pivot closes to one column per leg, for stocks with at least one non-null close."""
    return (
        legs.filter(col("close_px").isNotNull())
        .groupBy(*BY_STOCK_DAY)
        .agg(*_pivot_by_leg("close_px", "close"))
    )


def pivot_contracts(legs: DataFrame) -> DataFrame:
    """Pivot closes and contract names to per-leg columns for every stock."""
    return legs.groupBy(*BY_STOCK_DAY).agg(
        *_pivot_by_leg("close_px", "close"), *_pivot_by_leg("contract", "contract")
    )


def add_roll_premiums(pivoted: DataFrame) -> DataFrame:
    """Add ``next_current`` (second leg over first) and ``far_next`` (third over second), in percent.

    A zero close is treated as null and is not replaced by a later leg.
    """
    near_close, next_close, far_close = map(col, _CLOSES)
    cleaned = pivoted.withColumns(
        {close: zero_to_null(col(close)) for close in _CLOSES}
    )
    premiums = {
        "next_current": percent_change(next_close, near_close),
        "far_next": percent_change(far_close, next_close),
    }
    return cleaned.withColumns(premiums)


def most_daily_curves(quotes: DataFrame) -> int:
    """Estimate an upper bound on curves per day. The estimate affects only the query plan, never the result."""
    daily_counts = (
        filter_stock_futures(quotes)
        .groupBy("trade_date")
        .agg(approx_count_distinct("symbol").alias("stocks"))
    )
    return (
        daily_counts.agg(ceil(F.max("stocks") * _ESTIMATE_SAFETY_FACTOR)).first()[0]
        or 0
    )


def roll_premium_curves(
    quotes: DataFrame, max_daily_curves: int | None = None
) -> DataFrame:
    """Build a curve per stock and day. ``premium_rank`` 1 is the day's highest roll premium; ties share a rank.

    Pass ``max_daily_curves`` from ``most_daily_curves`` to avoid staging the curves just to count rows per day.
    """
    curves = add_roll_premiums(pivot_contracts(curve_legs(quotes, "contract"))).select(
        "trade_date", *CURVE_HEADERS
    )
    return with_descending_rank(
        curves, ["trade_date"], "next_current", "premium_rank", max_daily_curves
    )


def build_history_from_legs(legs: DataFrame) -> DataFrame:
    """Build history rows from the output of ``curve_legs``."""
    return (
        add_roll_premiums(pivot_closes(legs))
        .withColumnRenamed("m1_close", "current_px")
        .select(*HISTORY_SCHEMA)
    )


def build_history_revisions(legs: DataFrame) -> DataFrame:
    """Build rows like ``build_history_from_legs``, but keep stocks with no close and set ``is_listed`` false."""
    is_listed = (count("close_px") > 0).alias("is_listed")
    closes = legs.groupBy(*BY_STOCK_DAY).agg(
        *_pivot_by_leg("close_px", "close"), is_listed
    )
    return (
        add_roll_premiums(closes)
        .withColumnRenamed("m1_close", "current_px")
        .select(*HISTORY_SCHEMA, "is_listed")
    )


def build_premium_history(quotes: DataFrame) -> DataFrame:
    """Compute the front-month price and both roll premiums per stock and day, excluding stocks with no close."""
    return build_history_from_legs(curve_legs(quotes))


def _pivot_by_leg(column: str, suffix: str) -> list[Column]:
    return [
        F.max(when(col("expiry_rank") == leg, col(column))).alias(f"m{leg}_{suffix}")
        for leg in LEGS
    ]
