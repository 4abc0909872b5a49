"""Approximate statistics from fixed-size sketches, which are built map-side and merged to avoid sorting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    date_format,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    percentile_approx,
    reverse,
    transform,
    trunc,
    try_divide,
    when,
)

from rollwatch.functions.dates import ISO_FORMAT
from rollwatch.operators.calendar import broadcast_per_day
from rollwatch.operators.premium_series import select_non_null_premiums
from rollwatch.operators.screen import (
    PERCENTILE_INPUTS,
    composite_score,
    build_side_candidates,
)
from rollwatch.schemas import DAY_SIDE_KEY, STOCK_DAY_KEY
from rollwatch.staging import stage

PREMIUM_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Approximate quantiles have a rank error of at most 1/1000 of the row count.
QUANTILE_ACCURACY = 1000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
DISTINCT_PRECISION = 14

# An eight-step binary search locates a value among the 2^8 - 1 quantiles of its group.
_SEARCH_STEPS = 8
_NUM_CUT_POINTS = 2**_SEARCH_STEPS - 1

# ``percentile_approx`` stores doubles, which lose precision for large integers. Integer columns use a KLL
# sketch instead, which is equally accurate at this size.
_KLL_SIZE = 4096

_MONTH_FORMAT = "yyyy-MM"


def estimate_premium_quantiles(history: DataFrame) -> DataFrame:
    """Estimate roll premium quantiles per day, per month and overall (``all``)."""
    premiums = select_non_null_premiums(history).withColumn(
        "month", trunc("trade_date", "month")
    )
    period_stats = premiums.rollup("month", "trade_date").agg(
        count("*").alias("observations"),
        percentile_approx(
            "next_current", list(PREMIUM_QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    period = coalesce(
        date_format("trade_date", ISO_FORMAT),
        date_format("month", _MONTH_FORMAT),
        lit("all"),
    )
    quantile_columns = [
        get("quantiles", index).alias(name)
        for index, name in enumerate(PREMIUM_QUANTILES)
    ]
    return period_stats.select(
        period.alias("period"), "observations", *quantile_columns
    )


def estimate_distinct_contracts(quotes: DataFrame) -> DataFrame:
    """Count rows and estimate distinct contracts and symbols per instrument type, monthly and overall (``all``)."""
    distinct_columns = {"contracts": "contract", "symbols": "symbol"}

    def build_sketch(column: str) -> Column:
        # Add a prefix so that empty strings are counted; the sketch would otherwise skip them.
        return hll_sketch_agg(concat(lit("="), column), DISTINCT_PRECISION)

    def estimate_cardinality(column: str) -> Column:
        # Union the sketch with itself, because an unmerged sketch's estimate depends on insertion order.
        return hll_sketch_estimate(hll_union(column, column))

    monthly_sketches = (
        quotes.filter(isnotnull("trade_date"))
        .fillna({"instrument_type": ""})
        .groupBy("instrument_type", trunc("trade_date", "month").alias("month"))
        .agg(
            count("*").alias("line_count"),
            *[
                build_sketch(column).alias(name)
                for name, column in distinct_columns.items()
            ],
        )
    )
    period_sketches = (
        monthly_sketches.withColumn(
            "period", explode(array(date_format("month", _MONTH_FORMAT), lit("all")))
        )
        .groupBy("instrument_type", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            *[hll_union_agg(name).alias(name) for name in distinct_columns],
        )
    )
    return period_sketches.withColumns(
        {name: estimate_cardinality(name) for name in distinct_columns}
    )


def approximate_scores(metrics: DataFrame) -> DataFrame:
    """Estimate each candidate's build-up score to within 0.5 points, without sorting or shuffling candidates.

    Each day and side is summarised by evenly spaced quantiles of the three inputs. The fractions of quantiles
    strictly below a value and at or below it bound its rank, so heavily tied values get an average rank as
    in the exact score. The error is at most 0.2 points from the grid, 0.1 from the sketch and 0.1 from rounding.
    """
    metric_columns = ["price_chg_pct", "turnover", "combined_oi_change"]
    metrics = stage(metrics.select(*STOCK_DAY_KEY, *metric_columns))
    candidates = build_side_candidates(metrics)
    with_grids = candidates.join(
        broadcast_per_day(_build_quantile_grids(candidates)), DAY_SIDE_KEY
    )

    # Binary search for the number of cut points below each value, with one projection per step to allow codegen.
    columns = PERCENTILE_INPUTS.values()
    with_grids = with_grids.withColumns(
        {f"{column}_below": lit(0) for column in columns}
    )
    for step in reversed(range(_SEARCH_STEPS)):
        with_grids = with_grids.withColumns(
            {
                f"{column}_below": _binary_search_step(column, stride=2**step)
                for column in columns
            }
        )

    ranked = with_grids.withColumns(
        {
            name: _estimated_percentile(column)
            for name, column in PERCENTILE_INPUTS.items()
        }
    )
    return ranked.select(
        *DAY_SIDE_KEY, "symbol", *metric_columns, composite_score().alias("score")
    )


def _build_quantile_grids(candidates: DataFrame) -> DataFrame:
    """Compute each input's ``count``, sorted ``cuts`` and the ``ends`` of runs of equal cuts, per day and side."""

    def find_run_ends(cuts_column: str) -> Column:
        return transform(
            cuts_column,
            lambda cut: _NUM_CUT_POINTS + 1 - array_position(reverse(cuts_column), cut),
        )

    def estimate_cut_points(column: str) -> Column:
        if dict(candidates.dtypes)[column] == "bigint":
            return kll_sketch_get_quantile_bigint(
                kll_sketch_agg_bigint(column, _KLL_SIZE), midpoints
            )
        return percentile_approx(column, midpoints, QUANTILE_ACCURACY)

    midpoints = expr(
        f"array({', '.join(f'{(i + 0.5) / _NUM_CUT_POINTS}D' for i in range(_NUM_CUT_POINTS))})"
    )
    columns = PERCENTILE_INPUTS.values()
    grids = candidates.groupBy(*DAY_SIDE_KEY).agg(
        *[estimate_cut_points(column).alias(f"{column}_cuts") for column in columns],
        *[count(column).alias(f"{column}_count") for column in columns],
    )
    return grids.withColumns(
        {f"{column}_ends": find_run_ends(f"{column}_cuts") for column in columns}
    )


def _binary_search_step(column: str, stride: int) -> Column:
    return expr(
        f"{column}_below + if(get({column}_cuts, {column}_below + {stride - 1}) < {column}, {stride}, 0)"
    )


def _estimated_percentile(column: str) -> Column:
    lower_rank = col(f"{column}_below")
    upper_rank = when(
        get(f"{column}_cuts", lower_rank) == col(column),
        get(f"{column}_ends", lower_rank),
    ).otherwise(lower_rank)
    rank_fraction = (lower_rank + upper_rank) / (2 * _NUM_CUT_POINTS) + try_divide(
        lit(0.5), f"{column}_count"
    )
    return when(isnotnull(column), least(rank_fraction, lit(1.0)) * 100)
