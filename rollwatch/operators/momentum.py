"""Scan for stocks consolidating after a rally and publish the results in the scanner feed format."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    create_map,
    desc_nulls_last,
    format_string,
    isnotnull,
    lag,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)

from rollwatch.functions.dates import COMPACT_FORMAT, date_label
from rollwatch.functions.numbers import percent_change
from rollwatch.operators.as_of import as_of_join
from rollwatch.operators.calendar import day_list, last_n_days
from rollwatch.operators.ranking import with_row_number
from rollwatch.operators.scanner import latest_non_null, sector_or_null
from rollwatch.operators.term_structure import continuous_front_series
from rollwatch.schemas import SCANNER_HIT_SCHEMA, STOCK_DAY_KEY
from rollwatch.staging import stage

HITS_PER_PAGE = 10_000


@dataclass(frozen=True)
class ScanRule:
    """A rise of at least ``min_rise_pct`` over ``rise_sessions``, then ``pause_sessions`` closes within ``max_range_pct``."""

    rise_sessions: int = 15
    min_rise_pct: float = 5.0
    pause_sessions: int = 5
    max_range_pct: float = 3.0


def scan_momentum(
    metrics: DataFrame, known_hits: DataFrame, rule: ScanRule = ScanRule()
) -> DataFrame:
    """Return the stocks that match ``rule`` on each date, ranked by descending market cap.

    Prices come from the roll-adjusted front-month series, so rolls are not mistaken for price moves. Market
    cap and sector are the latest values in ``known_hits`` as of each date, which avoids look-ahead bias.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    level = col("index_level")
    pause_offset = rule.pause_sessions - 1
    pause_window = symbol_window.rowsBetween(-pause_offset, Window.currentRow)
    rise_end, rise_start = (
        lag(level, pause_offset + lookback).over(symbol_window)
        for lookback in (0, rule.rise_sessions)
    )
    matches = (
        continuous_front_series(metrics)
        .select(
            *STOCK_DAY_KEY,
            "close_px",
            percent_change(rise_end, rise_start).alias("momentum_pct"),
            percent_change(
                F.max(level).over(pause_window), F.min(level).over(pause_window)
            ).alias("range_pct"),
        )
        .filter(
            (col("momentum_pct") >= rule.min_rise_pct)
            & (col("range_pct") <= rule.max_range_pct)
        )
    )
    profiles = (
        known_hits.filter(isnotnull("symbol"))
        .groupBy(*STOCK_DAY_KEY)
        .agg(
            latest_non_null(col("mcap"))["value"].alias("mcap"),
            latest_non_null(sector_or_null())["value"].alias("sector"),
        )
    )
    hits = stage(as_of_join(matches, profiles))
    ranked = with_row_number(
        hits, ["trade_date"], [desc_nulls_last("mcap"), "symbol"], "pos"
    )
    return ranked.select(
        "trade_date",
        "pos",
        *SCANNER_HIT_SCHEMA,
        "close_px",
        "momentum_pct",
        "range_pct",
    )


def build_feed_pages(
    hits: DataFrame, feed_name: str, hits_per_page: int = HITS_PER_PAGE
) -> DataFrame:
    """Paginate a feed into JSON documents (``name``, ``text``) so that page size does not grow with the market.

    Each page is named ``<feed>.<day>.from-<position>.json`` after its first hit. It is a valid standalone
    feed and lists all dates in the full feed, newest first.
    """
    dates = transform(
        day_list(last_n_days(hits, 0)), lambda date: date_label(date, COMPACT_FORMAT)
    )
    hit = struct("pos", struct(*SCANNER_HIT_SCHEMA).alias("hit"))
    page_start = col("pos") - (col("pos") - 1) % hits_per_page
    pages = hits.groupBy(
        date_label("trade_date", COMPACT_FORMAT).alias("stamp"),
        page_start.alias("first"),
    )
    document = struct(dates.alias("dates"), create_map("stamp", "hits").alias("picks"))
    return pages.agg(sort_array(collect_list(hit))["hit"].alias("hits")).select(
        format_string("%s.%s.from-%d.json", lit(feed_name), "stamp", "first").alias(
            "name"
        ),
        to_json(document, {"ignoreNullFields": "false"}).alias("text"),
    )
