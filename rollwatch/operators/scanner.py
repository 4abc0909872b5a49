"""Parse external stock scanner feeds, build dashboard views of their hits, and join them to futures data.

A feed's hits for a day come from a single document, which bounds the size of the window partitions that
sort them. Those windows also reuse the shuffle from feed deduplication.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count_distinct,
    datediff,
    get,
    inline,
    isnotnull,
    lit,
    map_filter,
    nullif,
    posexplode_outer,
    row_number,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from rollwatch.functions.dates import COMPACT_FORMAT, parse_date
from rollwatch.functions.labels import EM_DASH, indian_label
from rollwatch.operators.as_of import as_of_join
from rollwatch.operators.documents import (
    explode_records,
    parse_documents,
    record_values,
)
from rollwatch.operators.premium_series import select_non_null_premiums
from rollwatch.operators.ranking import (
    count_of,
    mean_of,
    median_of,
    value_counts,
    with_row_number,
)
from rollwatch.schemas import SCANNER_HIT_SCHEMA, STOCK_DAY_KEY
from rollwatch.staging import stage

HIT_KEY = ["feed_id", "trade_date", "pos"]


def parse_feeds(feeds: DataFrame) -> DataFrame:
    """Deduplicate and parse the feeds."""
    return parse_documents(feeds, "feed_id", ["picks"], SCANNER_HIT_SCHEMA)


def extract_scanner_hits(parsed_feeds: DataFrame) -> DataFrame:
    """Explode parsed feeds into one typed row per hit."""
    return _explode_hits(parsed_feeds, col("document.picks"))


def get_hits_for_day(parsed_feeds: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Return each feed's hits for ``day``, defaulting to the first date listed in the feed."""
    target_date = lit(f"{day:%Y%m%d}") if day else get("document.dates", 0)
    return _explode_hits(
        parsed_feeds,
        map_filter("document.picks", lambda date_key, _: date_key == target_date),
    )


def scanner_order(
    sort_by: str = "mcap", descending: bool | None = None
) -> list[Column]:
    """Return sort expressions that order hits by one column, breaking ties by feed position.

    By default, market cap sorts descending and text columns ascending. Nulls sort as
    zero or as an empty string.
    """
    if sort_by not in SCANNER_HIT_SCHEMA:
        raise ValueError(
            f"hits sort by one of {list(SCANNER_HIT_SCHEMA)}, not {sort_by!r}"
        )
    sort_key = (
        zeroifnull(sort_by) + 0.0 if sort_by == "mcap" else coalesce(sort_by, lit(""))
    )
    descending = sort_by == "mcap" if descending is None else descending
    return [sort_key.desc() if descending else sort_key, col("pos")]


def scanner_position(sort_by: str = "mcap", descending: bool | None = None) -> Column:
    """Return a hit's row number within its feed and day, ordered by ``scanner_order``."""
    return row_number().over(
        Window.partitionBy("feed_id", "trade_date").orderBy(
            *scanner_order(sort_by, descending)
        )
    )


def compute_sort_positions(hits: DataFrame) -> DataFrame:
    """Compute each hit's position for every sort order that the scanner table supports."""
    orders = (
        "mcap_desc",
        "mcap_asc",
        "symbol_asc",
        "symbol_desc",
        "sector_asc",
        "sector_desc",
    )
    positions = [
        scanner_position(order.split("_")[0], order.endswith("desc")).alias(order)
        for order in orders
    ]
    return hits.select(*HIT_KEY, "symbol", *positions)


def build_scanner_board(
    parsed_feeds: DataFrame,
    day: dt.date | None = None,
    sort_by: str = "mcap",
    descending: bool | None = None,
) -> DataFrame:
    """Return one day of hits per feed, with sort positions and display labels."""
    return _format_board(
        get_hits_for_day(parsed_feeds, day).withColumn(
            "row_pos", scanner_position(sort_by, descending)
        )
    )


def build_paged_scanner_board(
    pages: DataFrame,
    day: dt.date | None = None,
    sort_by: str = "mcap",
    descending: bool | None = None,
) -> DataFrame:
    """Like ``build_scanner_board``, for paginated feeds of any size. Each ``page`` holds its ``feed_id`` and ``hits_before`` offset."""
    page_hits = get_hits_for_day(
        parse_feeds(pages.withColumnRenamed("page", "feed_id")), day
    )
    feed_hits = page_hits.withColumns(
        {
            "feed_id": col("feed_id.feed_id"),
            "pos": col("pos") + col("feed_id.hits_before"),
        }
    )
    order = scanner_order(sort_by, descending)
    return _format_board(
        with_row_number(stage(feed_hits), ["feed_id", "trade_date"], order, "row_pos")
    )


def daily_hit_counts(parsed_feeds: DataFrame) -> DataFrame:
    """Count the hits for each date listed in a feed: 0 if the hit list is empty, null if it is missing."""
    counts = transform(
        "document.dates",
        lambda date_key: struct(
            parse_date(date_key, COMPACT_FORMAT).alias("trade_date"),
            array_size(try_element_at("document.picks", date_key)).alias("hits"),
        ),
    )
    exploded_df = parsed_feeds.select(
        "feed_id", posexplode_outer(counts).alias("index", "day")
    )
    return exploded_df.select(
        "feed_id", (col("index") + 1).alias("date_pos"), "day.*"
    ).filter(isnotnull("trade_date"))


def sector_or_null() -> Column:
    """Return a hit's sector, or null if it is an empty string."""
    return nullif("sector", lit(""))


def latest_non_null(value: Column) -> Column:
    """Aggregate hits into the latest non-null ``value``, ordered by date, feed and position.

    The result is a struct with the same sort order, so partial aggregates can be merged by taking their maximum.
    """
    return F.max(
        when(
            value.isNotNull(),
            struct("trade_date", "feed_id", "pos", value.alias("value")),
        )
    )


def join_hits_to_futures(hits: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join each scanned stock and day to the latest front-month metrics as of that day."""
    feed_counts = (
        hits.filter(isnotnull("symbol"))
        .groupBy(*STOCK_DAY_KEY)
        .agg(count_distinct("feed_id").alias("feeds"))
    )
    metric_cols = ["close_px", "price_chg_pct", "futures_premium_pct", "oi_change_pct"]
    quotes = metrics.select(
        *STOCK_DAY_KEY,
        struct(col("trade_date").alias("quote_date"), *metric_cols).alias("quote"),
    )
    return as_of_join(feed_counts, quotes).select(
        *STOCK_DAY_KEY,
        "feeds",
        "quote.quote_date",
        datediff("trade_date", "quote.quote_date").alias("age_days"),
        *[f"quote.{metric_col}" for metric_col in metric_cols],
    )


def sector_premiums(history: DataFrame, hits: DataFrame) -> DataFrame:
    """Aggregate roll premiums by day and sector, plus a daily market total, using each stock's latest scanned sector."""
    sectors = hits.groupBy("symbol").agg(
        latest_non_null(sector_or_null())["value"].alias("sector")
    )
    sector_key = struct(
        lit(False).alias("is_total"), coalesce("sector", lit("")).alias("sector")
    )
    market_key = struct(lit(True).alias("is_total"), lit("").alias("sector"))
    exploded_df = (
        select_non_null_premiums(history)
        .join(sectors, "symbol", "left")
        .select("trade_date", "next_current", inline(array(sector_key, market_key)))
    )
    group = ["trade_date", "is_total", "sector"]
    premium = col("next_current")
    return (
        value_counts(exploded_df, group, "next_current")
        .groupBy(*group)
        .agg(
            F.sum("ties").alias("stocks"),
            count_of(premium < 0).alias("backwardated"),
            mean_of(premium).alias("mean_premium"),
            median_of("next_current").alias("median_premium"),
        )
    )


def _format_board(ranked_hits: DataFrame) -> DataFrame:
    return ranked_hits.select(
        "feed_id",
        "row_pos",
        *STOCK_DAY_KEY,
        "mcap",
        indian_label(col("mcap")).alias("mcap_label"),
        coalesce(sector_or_null(), lit(EM_DASH)).alias("sector_label"),
    )


def _explode_hits(parsed_feeds: DataFrame, section: Column) -> DataFrame:
    return explode_records(parsed_feeds, ["feed_id"], section).select(
        *HIT_KEY, *record_values(SCANNER_HIT_SCHEMA)
    )
