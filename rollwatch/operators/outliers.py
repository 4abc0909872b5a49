"""Detect outliers in each trade date's roll premiums using iterative sigma clipping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    avg,
    coalesce,
    col,
    element_at,
    exists,
    lit,
    nullifzero,
    stddev_pop,
    struct,
    transform,
)

from rollwatch.operators.calendar import broadcast_per_day
from rollwatch.operators.premium_series import select_non_null_premiums
from rollwatch.staging import stage_as_table

DEFAULT_DEVIATIONS = 3.0

# Prevents floating-point error from clipping a value when all remaining values are equal.
_TOLERANCE = 1e-9

# Mean and standard deviation of a date's remaining values at the start of each clipping pass.
_PASS_STATS_TYPE = "array<struct<mean: double, stddev: double>>"


def clip_outliers(
    history: DataFrame, num_stddevs: float = DEFAULT_DEVIATIONS
) -> DataFrame:
    """Return each premium with the pass that clipped it, if any, and its date's final mean and standard deviation.

    Each pass clips values more than ``num_stddevs`` standard deviations from the mean of the remaining values.
    Passes repeat until nothing is clipped, each running one aggregation over the dates that have not converged.
    """
    premiums = select_non_null_premiums(history)
    daily_stats = _run_clipping_passes(premiums, num_stddevs)

    final_stats = element_at("passes", -1)
    return premiums.join(broadcast_per_day(daily_stats), "trade_date").select(
        *premiums.columns,
        _first_outlier_pass(num_stddevs).alias("dropped_round"),
        final_stats["mean"].alias("kept_mean"),
        final_stats["stddev"].alias("kept_stddev"),
    )


def _is_outlier(value: Column, stats: Column, num_stddevs: float) -> Column:
    return F.abs(value - stats["mean"]) > num_stddevs * stats["stddev"] + _TOLERANCE


def _first_outlier_pass(num_stddevs: float) -> Column:
    outlier_flags = transform(
        "passes", lambda stats: _is_outlier(col("next_current"), stats, num_stddevs)
    )
    return nullifzero(array_position(outlier_flags, True)).cast("int")


def _run_clipping_passes(premiums: DataFrame, num_stddevs: float) -> DataFrame:
    premium = col("next_current")
    stats = col("market")
    dates = premiums.select("trade_date").distinct()
    state = stage_as_table(
        dates.withColumns(
            {"passes": array().cast(_PASS_STATS_TYPE), "settled": lit(False)}
        )
    )
    while not (unconverged := state.filter(~col("settled"))).isEmpty():
        inliers = premiums.join(broadcast_per_day(unconverged), "trade_date").filter(
            _first_outlier_pass(num_stddevs).isNull()
        )
        pass_stats = inliers.groupBy("trade_date").agg(
            struct(
                avg(premium).alias("mean"), stddev_pop(premium).alias("stddev")
            ).alias("market"),
            array(F.min(premium), F.max(premium)).alias("extremes"),
        )
        has_outliers = exists(
            "extremes", lambda extreme: _is_outlier(extreme, stats, num_stddevs)
        )
        next_state = state.join(pass_stats, "trade_date", "left").select(
            "trade_date",
            array_compact(array_append("passes", stats)).alias("passes"),
            coalesce(~has_outliers, lit(True)).alias("settled"),
        )
        state = stage_as_table(next_state)
    return state.drop("settled")
