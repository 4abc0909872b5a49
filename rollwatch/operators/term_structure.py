"""Term structure and rollover metrics for stock futures.

Rows are first reduced to one per day or per expiry date, so every window partition is bounded by the
number of dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    lag,
    last,
    lead,
    min_by,
    product,
    row_number,
    try_divide,
    when,
)

from rollwatch.functions.numbers import percent_of, total
from rollwatch.operators.calendar import broadcast_per_day
from rollwatch.operators.futures import (
    BY_STOCK_DAY,
    days_to_expiry,
    get_expiry_closes,
    filter_stock_futures,
)
from rollwatch.operators.ranking import count_of, mean_of, median_of, value_counts
from rollwatch.schemas import STOCK_DAY_KEY
from rollwatch.staging import stage

DAYS_PER_YEAR = 365


def calendar_spreads(quotes: DataFrame) -> DataFrame:
    """Compute the spread between adjacent expiries in points, percent and annualized percent.

    An expiry without a positive close is not skipped; both spreads that involve it are null.
    """
    expiry_window = Window.partitionBy(*BY_STOCK_DAY).orderBy("expiry")
    pairs = get_expiry_closes(filter_stock_futures(quotes)).withColumns(
        {
            "far_expiry": lead("expiry").over(expiry_window),
            "far_close": lead("close_px").over(expiry_window),
        }
    )
    near_close = col("close_px")
    far_close = col("far_close")
    gap_days = datediff("far_expiry", "expiry")
    spread_px = when((near_close > 0) & (far_close > 0), far_close - near_close)
    spread_pct = percent_of(spread_px, near_close)
    return pairs.filter(col("far_expiry").isNotNull()).select(
        *STOCK_DAY_KEY,
        col("expiry").alias("near_expiry"),
        "far_expiry",
        gap_days.alias("gap_days"),
        spread_px.alias("spread_px"),
        spread_pct.alias("spread_pct"),
        (spread_pct * DAYS_PER_YEAR / gap_days).alias("annual_pct"),
    )


def expiry_rollover(quotes: DataFrame) -> DataFrame:
    """Compute the percentage of open interest beyond the front expiry, per stock and market-wide."""
    futures = filter_stock_futures(quotes).filter(col("expiry").isNotNull())
    oi_by_expiry = futures.groupBy(*STOCK_DAY_KEY, "expiry").agg(
        total("oi").alias("oi")
    )
    oi_by_stock = stage(
        oi_by_expiry.groupBy(*STOCK_DAY_KEY).agg(
            F.min("expiry").alias("front_expiry"),
            F.sum("oi").alias("total_oi"),
            (F.sum("oi") - min_by("oi", "expiry")).alias("later_oi"),
        )
    )
    market_rollover_pct = percent_of(F.sum("later_oi"), F.sum("total_oi"))
    market_rollover = oi_by_stock.groupBy("trade_date").agg(
        market_rollover_pct.alias("market_rollover_pct")
    )
    return oi_by_stock.join(broadcast_per_day(market_rollover), "trade_date").select(
        *STOCK_DAY_KEY,
        "front_expiry",
        days_to_expiry("front_expiry"),
        "total_oi",
        "later_oi",
        percent_of(col("later_oi"), col("total_oi")).alias("rollover_pct"),
        "market_rollover_pct",
    )


def basis_convergence(metrics: DataFrame) -> DataFrame:
    """Aggregate the front-month premium over spot by days to expiry."""
    observations = metrics.select(
        days_to_expiry(), col("futures_premium_pct").alias("premium")
    ).dropna()
    premium = col("premium")
    return (
        value_counts(observations, ["days_to_expiry"], "premium")
        .groupBy("days_to_expiry")
        .agg(
            F.sum("ties").alias("observations"),
            mean_of(premium).alias("mean_premium"),
            median_of("premium").alias("median_premium"),
            mean_of(F.abs(premium)).alias("mean_abs_premium"),
            (count_of(premium < 0) / F.sum("ties")).alias("discount_share"),
        )
    )


def continuous_front_series(metrics: DataFrame) -> DataFrame:
    """Compound each stock's daily front-month returns into a continuous, roll-adjusted series.

    ``index_level`` starts at 100; ``adjusted_close`` is the same series scaled to end at the last close.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    cumulative_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    is_first = row_number().over(symbol_window) == 1
    daily_factors = metrics.select(
        *STOCK_DAY_KEY,
        "expiry",
        "close_px",
        (
            ~is_first & ~col("expiry").eqNullSafe(lag("expiry").over(symbol_window))
        ).alias("rolled"),
        when(is_first, 100.0)
        .otherwise(col("close_px") / col("prev_close_px"))
        .alias("factor"),
    )
    levels = daily_factors.withColumn(
        "index_level", product("factor").over(cumulative_window)
    ).drop("factor")
    ratio_to_last = try_divide("index_level", last("index_level").over(full_window))
    return levels.withColumn(
        "adjusted_close", ratio_to_last * last("close_px").over(full_window)
    )
