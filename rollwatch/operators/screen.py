"""The build-up screen: rank each day's stocks by price move, turnover and change in open interest.

Every stock is a long candidate, regardless of price direction. Stocks that fell are also short candidates
and are ranked separately for that side, so a stock can appear in both lists.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    count,
    desc_nulls_last,
    explode,
    lit,
    size,
    when,
)

from rollwatch.functions.dates import LONG_LABEL_FORMAT, date_label
from rollwatch.functions.numbers import (
    CRORE,
    percent_change,
    percent_of,
    round_scaled,
    total,
    turnover_crores,
)
from rollwatch.operators.futures import BY_STOCK_DAY, front_month, filter_stock_futures
from rollwatch.operators.ranking import top_n, with_percentiles, with_row_number
from rollwatch.schemas import (
    DAY_SIDE_KEY,
    PICK_RECORD_SCHEMA,
    PICKS_SCHEMA,
    STOCK_DAY_KEY,
)
from rollwatch.staging import broadcast_if_within_limit, stage, stage_as_table

DEFAULT_TOP = 5

# The score's three percentile columns, mapped to their input columns, and their weights.
PERCENTILE_INPUTS = {
    "price_rank": "move",
    "turnover_rank": "turnover",
    "oi_rank": "combined_oi_change",
}
SCORE_WEIGHTS = (0.4, 0.4, 0.2)


def aggregate_stock_totals(quotes: DataFrame) -> DataFrame:
    """Aggregate quotes by stock and day into the front-month quote (``front``) and open interest across all expiries.

    This is a single aggregation with a map-side combine, so it scales to any number of rows per stock.
    """
    return (
        filter_stock_futures(quotes)
        .groupBy(*BY_STOCK_DAY)
        .agg(
            front_month(
                "close_px", "prev_close_px", "spot_px", "turnover", "reported_date"
            ).alias("front"),
            total("oi_chg").alias("combined_oi_change"),
            total(col("oi") - col("oi_chg")).alias("combined_prev_oi"),
        )
    )


def merge_stock_totals(totals: DataFrame) -> DataFrame:
    """Merge partial ``aggregate_stock_totals`` results, as if all their input rows were aggregated together."""
    return totals.groupBy(*BY_STOCK_DAY).agg(
        F.min("front").alias("front"),
        F.sum("combined_oi_change").alias("combined_oi_change"),
        F.sum("combined_prev_oi").alias("combined_prev_oi"),
    )


def filter_valid_prices(totals: DataFrame) -> DataFrame:
    """Keep stocks with a positive front-month close and previous close. There is no fallback to the next expiry."""
    return totals.filter((col("front.close_px") > 0) & (col("front.prev_close_px") > 0))


def metrics_from_totals(totals: DataFrame) -> DataFrame:
    """Compute price change, premium over spot and open-interest change from ``aggregate_stock_totals`` output."""
    close = col("front.close_px")
    oi_change_pct = round_scaled(
        percent_of(col("combined_oi_change"), col("combined_prev_oi")), 2
    )
    return filter_valid_prices(totals).select(
        *STOCK_DAY_KEY,
        "front.expiry",
        "front.close_px",
        "front.prev_close_px",
        "front.spot_px",
        "front.turnover",
        percent_change(close, col("front.prev_close_px")).alias("price_chg_pct"),
        percent_change(close, col("front.spot_px")).alias("futures_premium_pct"),
        "combined_oi_change",
        "combined_prev_oi",
        oi_change_pct.alias("oi_change_pct"),
        "front.reported_date",
    )


def front_month_metrics(quotes: DataFrame) -> DataFrame:
    """Return one row of metrics per stock and day with valid front-month prices."""
    return metrics_from_totals(aggregate_stock_totals(quotes))


def build_side_candidates(metrics: DataFrame) -> DataFrame:
    """Explode metrics into one row per stock, day and side. ``move`` is the price change, negated for shorts."""
    price_change = col("price_chg_pct")
    sides = when(price_change < 0, lit(["long", "short"])).otherwise(lit(["long"]))
    candidates = metrics.withColumn("side", explode(sides))
    return candidates.withColumn(
        "move", when(col("side") == "short", -price_change).otherwise(price_change)
    )


def composite_score(weights: Sequence[float | Column] = SCORE_WEIGHTS) -> Column:
    """Return the weighted sum of the three percentiles, rounded to one decimal place, or null if turnover is null."""
    price, turnover, open_interest = (
        col(name) * weight for name, weight in zip(PERCENTILE_INPUTS, weights)
    )
    return round_scaled(price + turnover + open_interest, 1)


def score_candidates(metrics: DataFrame, *extra_cols: str) -> DataFrame:
    """Return every candidate with its three percentiles, its ``score`` and the metrics in ``extra_cols``."""
    columns = dict.fromkeys(
        [*DAY_SIDE_KEY, "symbol", *PERCENTILE_INPUTS.values(), *extra_cols]
    )
    candidates = build_side_candidates(metrics).select(*columns)
    return with_percentiles(candidates, DAY_SIDE_KEY, PERCENTILE_INPUTS).withColumn(
        "score", composite_score()
    )


def pick_order() -> list[Column]:
    """Return the sort order for picks: score descending with nulls last, then symbol."""
    return [desc_nulls_last("score"), asc("symbol")]


def rank_candidates(metrics: DataFrame) -> DataFrame:
    """Return every candidate with its percentiles, score and ``rank`` within the day and side."""
    scored_df = score_candidates(metrics, "expiry", "close_px")
    scored_df = scored_df.select(
        *DAY_SIDE_KEY, "symbol", "expiry", "close_px", *PERCENTILE_INPUTS, "score"
    )
    return with_row_number(stage(scored_df), DAY_SIDE_KEY, pick_order(), "rank")


def select_top_picks(metrics: DataFrame, limit: int = DEFAULT_TOP) -> DataFrame:
    """Return the top ``limit`` candidates per day and side. The limit is strict, even when scores tie.

    Only the three score inputs are carried through the sorts; the other metrics are joined back to the top candidates.
    """
    if limit < 1:
        raise ValueError(f"a pick list needs at least one place, not {limit}")
    observation = Observation()
    count_exprs = count("*").alias("stocks"), size(collect_set("trade_date")).alias(
        "days"
    )
    metrics = stage_as_table(metrics.observe(observation, *count_exprs))
    candidates = build_side_candidates(metrics).select(
        *DAY_SIDE_KEY, "symbol", *PERCENTILE_INPUTS.values()
    )
    scored_df = with_percentiles(
        candidates, DAY_SIDE_KEY, PERCENTILE_INPUTS, max_rows=observation.get["stocks"]
    )
    scored_df = scored_df.select(
        *DAY_SIDE_KEY, "symbol", composite_score().alias("score")
    )
    top_candidates = top_n(scored_df, DAY_SIDE_KEY, pick_order(), limit, "rank")
    picks = metrics.join(
        broadcast_if_within_limit(top_candidates, 2 * limit * observation.get["days"]),
        STOCK_DAY_KEY,
    )
    return picks.withColumn("turnover_cr", turnover_crores(col("turnover"))).select(
        *PICKS_SCHEMA
    )


def buildup_screen(quotes: DataFrame, limit: int = DEFAULT_TOP) -> DataFrame:
    """Return long and short picks for every day in ``quotes``."""
    return select_top_picks(front_month_metrics(quotes), limit)


def format_picks_for_export(picks: DataFrame) -> DataFrame:
    """Select the export columns, with the expiry formatted like ``28-Apr-2026``."""
    return picks.withColumn(
        "expiry_label", date_label("expiry", LONG_LABEL_FORMAT)
    ).select(*DAY_SIDE_KEY, *PICK_RECORD_SCHEMA)


def buildup_breadth(metrics: DataFrame) -> DataFrame:
    """Aggregate stocks by day and regime, based on the direction of their price and open-interest changes."""
    price_change = col("price_chg_pct")
    oi_change = col("combined_oi_change")
    regime = (
        when((price_change == 0) | (oi_change == 0), "flat")
        .when((price_change > 0) & (oi_change > 0), "long_buildup")
        .when(oi_change > 0, "short_buildup")
        .when(price_change > 0, "short_covering")
        .otherwise("long_unwinding")
    )
    regimes = metrics.groupBy("trade_date", regime.alias("regime")).agg(
        count("*").alias("stocks"),
        F.sum(oi_change).alias("net_oi_change"),
        (total("turnover") / CRORE).alias("turnover_cr"),
    )
    share = col("stocks") / F.sum("stocks").over(Window.partitionBy("trade_date"))
    return regimes.select(
        "trade_date",
        "regime",
        "stocks",
        share.alias("stock_share"),
        "net_oi_change",
        "turnover_cr",
    )
