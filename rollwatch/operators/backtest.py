"""Backtest screen candidates by entering at one close and exiting at the same contract's next close."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    struct,
    when,
)

from rollwatch.functions.labels import premium_band
from rollwatch.functions.numbers import percent_of
from rollwatch.operators.calendar import (
    broadcast_per_day,
    trading_calendar,
    with_calendar,
)
from rollwatch.operators.futures import (
    get_expiry_closes,
    is_stock_future,
    filter_stock_futures,
)
from rollwatch.operators.premium_series import select_non_null_premiums
from rollwatch.operators.ranking import median_of, top_n, value_counts
from rollwatch.operators.screen import (
    DEFAULT_TOP,
    composite_score,
    front_month_metrics,
    pick_order,
    score_candidates,
)
from rollwatch.schemas import DAY_SIDE_KEY, STOCK_DAY_KEY
from rollwatch.staging import broadcast_if_within_limit, stage, stage_and_count

# Weightings to compare, in percent for price, turnover and open interest. The first is the screen's default.
WEIGHTINGS = (
    (40, 40, 20),
    (40, 20, 40),
    (20, 40, 40),
    (60, 20, 20),
    (20, 60, 20),
    (20, 20, 60),
)

_WEIGHT_COLUMNS = ["price_weight", "turnover_weight", "oi_weight"]
_EXIT_JOIN_KEYS = ["symbol", "exit_date", "expiry"]


def with_overnight_returns(
    positions: DataFrame, quotes: DataFrame, selective: bool = False
) -> DataFrame:
    """Add ``exit_date``, ``exit_px`` and ``return_pct``. Returns are before costs and negated for shorts.

    Positions exit on the next day with stock futures quotes. If the contract has no positive close that
    day, the return is null, with no fallback to another day or contract. Set ``selective`` when the
    positions cover a small part of the market, to filter out unrelated quotes before the shuffle.
    """
    calendar = trading_calendar(quotes.filter(is_stock_future())).withColumnRenamed(
        "next_date", "exit_date"
    )
    positions = with_calendar(positions, calendar, "exit_date")
    futures = filter_stock_futures(quotes)
    if selective:
        positions, position_count = stage_and_count(positions)
        exit_keys = positions.select(
            "symbol", col("exit_date").alias("trade_date"), "expiry"
        )
        futures = futures.join(
            broadcast_if_within_limit(exit_keys, position_count),
            exit_keys.columns,
            "left_semi",
        )

    exits = get_expiry_closes(futures).withColumnsRenamed(
        {"trade_date": "exit_date", "close_px": "exit_px"}
    )
    long_return = percent_of(col("exit_px") - col("close_px"), col("close_px"))
    trades = positions.join(exits.filter(col("exit_px") > 0), _EXIT_JOIN_KEYS, "left")
    return trades.withColumn(
        "return_pct",
        when(col("side") == "short", 0 - long_return).otherwise(long_return),
    )


def pick_returns(picks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the overnight return for each pick."""
    columns = [*DAY_SIDE_KEY, "rank", "symbol", "score", "expiry", "close_px"]
    trades = with_overnight_returns(picks.select(*columns), quotes, selective=True)
    return trades.select(*columns, "exit_date", "exit_px", "return_pct")


def candidate_returns(quotes: DataFrame) -> DataFrame:
    """Return every scored candidate with its percentiles and hypothetical overnight return."""
    scored = score_candidates(front_month_metrics(quotes), "expiry", "close_px")
    return with_overnight_returns(scored.filter(col("score").isNotNull()), quotes)


def score_band_returns(candidates: DataFrame) -> DataFrame:
    """Compute the mean return and win rate of ``candidate_returns`` per side and ten-point score band."""
    band = least(floor(col("score") / 10) * 10, lit(90)).cast("int")
    return candidates.groupBy("side", band.alias("score_band")).agg(
        count("*").alias("candidates"),
        count("return_pct").alias("outcomes"),
        avg("return_pct").alias("mean_return_pct"),
        avg((col("return_pct") > 0).cast("double")).alias("win_rate"),
    )


def weight_sweep(
    quotes: DataFrame,
    weightings: Sequence[tuple[int, int, int]] = WEIGHTINGS,
    top: int = DEFAULT_TOP,
) -> DataFrame:
    """Compare each weighting's picks by mean return and overlap with the first weighting's picks.

    The percentiles do not depend on the weights, so they are computed once for all weightings.
    """
    trials = [
        struct(
            *[
                lit(value).alias(name)
                for name, value in zip(
                    ["trial", *_WEIGHT_COLUMNS], [trial_id, *weights]
                )
            ]
        )
        for trial_id, weights in enumerate(weightings)
    ]
    scored = score_candidates(front_month_metrics(quotes), "expiry", "close_px")
    candidates = scored.select("*", inline(array(*trials)))
    rescored = candidates.withColumn(
        "score", composite_score([col(name) / 100 for name in _WEIGHT_COLUMNS])
    )
    picks = top_n(rescored, [*DAY_SIDE_KEY, "trial"], pick_order(), top, "rank")

    in_baseline = F.min("trial").over(Window.partitionBy(*DAY_SIDE_KEY, "symbol")) == 0
    picks = picks.select(
        *_WEIGHT_COLUMNS,
        *DAY_SIDE_KEY,
        "symbol",
        "expiry",
        "close_px",
        in_baseline.alias("shared")
    )
    return (
        with_overnight_returns(picks, quotes, selective=True)
        .groupBy(*_WEIGHT_COLUMNS, "side")
        .agg(
            count("*").alias("picks"),
            count_if("shared").alias("shared_picks"),
            count("return_pct").alias("outcomes"),
            avg("return_pct").alias("mean_return_pct"),
        )
    )


def picks_with_roll_premiums(picks: DataFrame, history: DataFrame) -> DataFrame:
    """Join each pick to its roll premiums and that day's market-wide median premium."""
    history = stage(history.drop("current_px"))
    picks, pick_count = stage_and_count(
        picks.select(*DAY_SIDE_KEY, "rank", "symbol", "score")
    )
    pick_premiums = history.join(
        broadcast_if_within_limit(picks.select(*STOCK_DAY_KEY), pick_count),
        STOCK_DAY_KEY,
        "left_semi",
    )
    market_medians = (
        value_counts(select_non_null_premiums(history), ["trade_date"], "next_current")
        .groupBy("trade_date")
        .agg(median_of("next_current").alias("market_median"))
    )
    band = premium_band(col("next_current")).alias("next_band")
    return (
        picks.join(
            broadcast_if_within_limit(pick_premiums, pick_count), STOCK_DAY_KEY, "left"
        )
        .join(broadcast_per_day(market_medians), "trade_date", "left")
        .select(*picks.columns, "next_current", "far_next", band, "market_median")
    )
