"""Backtest calendar spread trades that stay open while a stock's roll premium is strong.

Whether a signal opens a trade depends on the previous trade's exit, but each exit is independent of
other trades. Exits are therefore computed for all signals first, using joins and a window, and only
trade selection is sequential. A stock has at most one signal per day, so window partitions, rows per
join key and arrays are bounded by the number of dates, regardless of the stock's contract count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    first,
    inline_outer,
    isnotnull,
    last,
    struct,
    when,
)

from rollwatch.functions.labels import STRONG_PREMIUM
from rollwatch.functions.numbers import percent_change, percent_of
from rollwatch.operators.futures import (
    BY_STOCK_DAY,
    get_expiry_closes,
    filter_stock_futures,
)
from rollwatch.operators.history import collect_by_symbol
from rollwatch.operators.ranking import top_n
from rollwatch.staging import stage_as_table

_PAIR_KEY = ["symbol", "near_expiry", "far_expiry"]


def backtest_spread_trades(
    quotes: DataFrame, limit: float = STRONG_PREMIUM
) -> DataFrame:
    """Return one row per trade, with its return before costs as a percentage of the near contract's entry close.

    A stock with no open trade sells the spread of its two earliest expiries (``short``) at a premium of
    ``limit`` percent or more, and buys it (``long``) at ``-limit`` or less. The trade holds those two
    contracts and skips days on which either has no positive close. It exits as ``reverted`` on the first
    day its side's threshold is no longer met, or otherwise on the pair's last priced day. The next trade
    can open the following day.
    """
    if limit <= 0:
        raise ValueError(f"the premium that opens a trade must be positive: {limit}")
    closes = stage_as_table(get_expiry_closes(filter_stock_futures(quotes)))
    signals = stage_as_table(_find_entry_signals(closes, limit))
    candidates = _with_exits(_daily_pair_prices(closes, signals), limit).join(
        signals, signals.columns, "left_semi"
    )

    long_return = percent_of(col("exit.spread") - col("spread"), col("near_close"))
    trade = struct(
        col("trade_date").alias("entry_date"),
        "side",
        "near_expiry",
        "far_expiry",
        col("exit.trade_date").alias("exit_date"),
        "reverted",
        col("spread").alias("entry_spread"),
        col("exit.spread").alias("exit_spread"),
        when(col("side") == "short", 0 - long_return)
        .otherwise(long_return)
        .alias("return_pct"),
    )
    return collect_by_symbol(candidates, trade, "trades").select(
        "symbol", inline_outer(_non_overlapping_trades(col("trades")))
    )


def _find_entry_signals(closes: DataFrame, limit: float) -> DataFrame:
    """Find the days on which the absolute premium between a stock's two earliest expiries reaches ``limit``."""
    legs = top_n(closes, BY_STOCK_DAY, ["expiry"], 2, "leg").filter(col("close_px") > 0)
    expiry_aggs = F.min("expiry").alias("near_expiry"), F.max("expiry").alias(
        "far_expiry"
    )
    pairs = legs.groupBy(*BY_STOCK_DAY).agg(
        *expiry_aggs, *_pivot_pair_closes(col("leg") == 1)
    )
    return pairs.filter(_side(limit).isNotNull()).select(*_PAIR_KEY, "trade_date")


def _daily_pair_prices(closes: DataFrame, signals: DataFrame) -> DataFrame:
    """Return the daily closes and spread of each signalled pair, starting at its first signal."""
    pairs = signals.groupBy(*_PAIR_KEY).agg(F.min("trade_date").alias("first_signal"))
    legs = pairs.withColumn("expiry", explode(array("near_expiry", "far_expiry")))
    leg_prices = legs.join(closes.filter(col("close_px") > 0), ["symbol", "expiry"])
    return (
        leg_prices.filter(col("trade_date") >= col("first_signal"))
        .repartition(*_PAIR_KEY)
        .groupBy(*_PAIR_KEY, "trade_date")
        .agg(*_pivot_pair_closes(col("expiry") == col("near_expiry")))
        .withColumn("spread", col("far_close") - col("near_close"))
        .filter(isnotnull("spread"))
    )


def _with_exits(pair_prices: DataFrame, limit: float) -> DataFrame:
    """Add the ``side``, ``exit`` and ``reverted`` columns for a trade entered on each day."""
    daily_spread = struct("trade_date", "spread")
    # Sorting descending turns the look-ahead into an expanding frame, which Spark evaluates in one pass.
    lookahead_window = (
        Window.partitionBy(*_PAIR_KEY)
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def find_reversion(side: str) -> Column:
        return last(
            when(~col("side").eqNullSafe(side), daily_spread), ignorenulls=True
        ).over(lookahead_window)

    reversion = when(col("side") == "short", find_reversion("short")).otherwise(
        find_reversion("long")
    )
    exit_columns = {
        "reverted": reversion.isNotNull(),
        "exit": coalesce(reversion, first(daily_spread).over(lookahead_window)),
    }
    return pair_prices.withColumn("side", _side(limit)).withColumns(exit_columns)


def _non_overlapping_trades(trades: Column) -> Column:
    """Select trades that enter after the previously selected trade exits. ``trades`` must be sorted by entry date."""

    def append_if_no_overlap(acc: Column, trade: Column) -> Column:
        is_after_last_exit = trade["entry_date"] > element_at(acc, -1)["exit_date"]
        return when(is_after_last_exit, array_append(acc, trade)).otherwise(acc)

    return aggregate(trades, F.slice(trades, 1, 1), append_if_no_overlap)


def _pivot_pair_closes(is_near: Column) -> list[Column]:
    close = col("close_px")
    return [
        F.max(when(is_near, close)).alias("near_close"),
        F.max(when(~is_near, close)).alias("far_close"),
    ]


def _side(limit: float) -> Column:
    premium = percent_change(col("far_close"), col("near_close"))
    return when(premium >= limit, "short").when(premium <= -limit, "long")
