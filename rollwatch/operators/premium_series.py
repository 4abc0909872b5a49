"""Time series analysis of each symbol's roll premium.

The history has one row per symbol and date, so each symbol's window partition is bounded by the trading calendar.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    inline,
    lag,
    lead,
    lit,
    ln,
    max_by,
    regr_intercept,
    regr_slope,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
)

from rollwatch.functions.labels import premium_state
from rollwatch.operators.calendar import trading_calendar, with_calendar
from rollwatch.operators.history import collect_by_symbol
from rollwatch.schemas import STOCK_DAY_KEY

# Only slopes within this open interval are treated as mean-reverting.
REVERSION_SLOPE_BOUNDS = (0.001, 0.999)


def select_non_null_premiums(history: DataFrame) -> DataFrame:
    """Select the trade date, symbol and ``next_current`` from rows with a non-null premium."""
    return history.select(*STOCK_DAY_KEY, "next_current").filter(
        col("next_current").isNotNull()
    )


def rolling_zscore(
    history: DataFrame, window_size: int = 20, min_periods: int = 5
) -> DataFrame:
    """Compute each premium's z-score against the symbol's previous ``window_size`` non-null premiums."""
    premium = col("next_current")
    baseline_window = _symbol_date_window().rowsBetween(-window_size, -1)
    with_stats = select_non_null_premiums(history).withColumns(
        {
            "baseline_count": count(premium).over(baseline_window).cast("int"),
            "baseline_mean": avg(premium).over(baseline_window),
            "deviation": stddev_samp(premium).over(baseline_window),
        }
    )
    zscore = try_divide(premium - col("baseline_mean"), col("deviation"))
    return with_stats.withColumn(
        "zscore", when(col("baseline_count") >= min_periods, zscore)
    ).drop("deviation")


def smooth_premiums(history: DataFrame, span: int = 10) -> DataFrame:
    """Compute the exponential moving average of each symbol's premium, carried across gaps without decay."""
    alpha = 2 / (span + 1)

    def append_ema(acc: Column, premium: Column) -> Column:
        prev_ema = try_element_at(acc, lit(-1))
        return concat(
            acc,
            array(
                coalesce(alpha * premium + (1 - alpha) * prev_ema, premium, prev_ema)
            ),
        )

    series = collect_by_symbol(history, struct("trade_date", "next_current"), "path")
    series = series.withColumn(
        "smoothed",
        aggregate("path.next_current", array().cast("array<double>"), append_ema),
    )
    exploded = series.select("symbol", inline(arrays_zip("path", "smoothed")))
    return exploded.select("path.trade_date", "symbol", "path.next_current", "smoothed")


def band_transitions(history: DataFrame) -> DataFrame:
    """Compute the frequency of each premium band transition between consecutive stored dates."""
    numbered = with_calendar(history, trading_calendar(history), "day_no")
    bands = numbered.withColumn("to_band", premium_state(col("next_current")))
    transitions = bands.withColumn("from_band", _previous_day_value("to_band")).filter(
        col("from_band").isNotNull()
    )
    counts = transitions.groupBy("from_band", "to_band").agg(
        count("*").alias("transitions"), count_distinct("symbol").alias("symbols")
    )
    return counts.withColumn(
        "share",
        col("transitions") / F.sum("transitions").over(Window.partitionBy("from_band")),
    )


def listing_spans(history: DataFrame) -> DataFrame:
    """Find each symbol's spans of consecutive stored dates and classify how each span starts and ends."""
    numbered = with_calendar(
        history.select(*STOCK_DAY_KEY), trading_calendar(history), "day_no", "date_pos"
    )
    # Gaps and islands: day_no minus the row number is constant within a span.
    with_span_id = numbered.withColumn(
        "stretch", col("day_no") - row_number().over(_symbol_date_window())
    )
    spans = with_span_id.groupBy("symbol", "stretch").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        count("*").alias("stored_days"),
        (F.min("day_no") == 1).alias("has_oldest_day"),
        (F.min("date_pos") == 1).alias("has_newest_day"),
    )
    span_window = Window.partitionBy("symbol").orderBy("stretch")
    is_first = lag("stretch").over(span_window).isNull()
    is_last = lead("stretch").over(span_window).isNull()
    start_kind = (
        when(col("has_oldest_day"), "from_start")
        .when(is_first, "listed")
        .otherwise("resumed")
    )
    end_kind = (
        when(col("has_newest_day"), "active")
        .when(is_last, "delisted")
        .otherwise("suspended")
    )
    kind_cols = [start_kind.alias("start_kind"), end_kind.alias("end_kind")]
    return spans.select("symbol", "first_date", "last_date", "stored_days", *kind_cols)


def fit_mean_reversion(history: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Fit an AR(1) model to each symbol's premiums on consecutive stored dates and forecast the next value."""
    premiums = with_calendar(
        select_non_null_premiums(history), trading_calendar(history), "day_no"
    )
    fits = (
        premiums.withColumn("earlier", _previous_day_value("next_current"))
        .groupBy("symbol")
        .agg(
            count("earlier").alias("pairs"),
            (F.min("earlier") < F.max("earlier")).alias("varies"),
            regr_intercept("next_current", "earlier").alias("intercept"),
            regr_slope("next_current", "earlier").alias("slope"),
            max_by("next_current", "trade_date").alias("latest"),
        )
    )
    intercept = col("intercept")
    slope = col("slope")
    is_mean_reverting = (slope > REVERSION_SLOPE_BOUNDS[0]) & (
        slope < REVERSION_SLOPE_BOUNDS[1]
    )
    return fits.filter((col("pairs") >= min_pairs) & col("varies")).select(
        "symbol",
        "pairs",
        "intercept",
        "slope",
        when(is_mean_reverting, intercept / (1 - slope)).alias("long_run_premium"),
        when(is_mean_reverting, math.log(0.5) / ln(slope)).alias("half_life_days"),
        (intercept + slope * col("latest")).alias("forecast"),
    )


def _symbol_date_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("trade_date")


def _previous_day_value(column: str) -> Column:
    """Return the symbol's value on the previous stored date, or null if it has no row for that date."""
    return when(
        lag("day_no").over(_symbol_date_window()) == col("day_no") - 1,
        lag(column).over(_symbol_date_window()),
    )
