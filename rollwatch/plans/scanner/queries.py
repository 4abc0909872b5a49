"""Named queries on scanner feeds."""

from pyspark.sql import DataFrame, SparkSession

from rollwatch.functions.dates import Day, as_date
from rollwatch.jobs.feeds import load_feeds, publish_momentum_scan
from rollwatch.operators import scanner
from rollwatch.operators.curves import build_premium_history
from rollwatch.operators.screen import front_month_metrics
from rollwatch.sources.tables import read_for_parsing, read_table
from rollwatch.staging import new_staging_path


def scanner_feed_load(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Flatten the feeds into a typed table of hits and record any unreadable feeds."""
    return load_feeds(
        read_for_parsing(spark, tables, "scanner_feeds"),
        output or new_staging_path(spark, "feed-load"),
    )


def scanner_board(spark: SparkSession, tables: str) -> DataFrame:
    """Format the hits on each feed's first listed date for display, largest companies first."""
    return scanner.build_scanner_board(_read_feeds(spark, tables))


def scanner_lookup(
    spark: SparkSession, tables: str, day: Day = "20260209", by: str = "sector"
) -> DataFrame:
    """Return the scanner board for ``day`` from each feed that contains it, sorted by the given column."""
    return scanner.build_scanner_board(_read_feeds(spark, tables), as_date(day), by)


def scanner_sort_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each hit's position in every sort order that the scanner table supports."""
    return scanner.compute_sort_positions(_read_hits(spark, tables))


def scanner_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count hits per feed and listed date, distinguishing zero hits from missing data."""
    return scanner.daily_hit_counts(_read_feeds(spark, tables))


def scanner_hits_with_futures(spark: SparkSession, tables: str) -> DataFrame:
    """Join each scanner hit to the stock's latest front-month metrics as of the hit date."""
    metrics = front_month_metrics(read_table(spark, tables, "daily_quotes"))
    return scanner.join_hits_to_futures(_read_hits(spark, tables), metrics)


def sector_premium_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate roll premiums by day and sector, with a market total. Sectors come from the feeds."""
    return scanner.sector_premiums(
        build_premium_history(read_table(spark, tables, "daily_quotes")),
        _read_hits(spark, tables),
    )


def momentum_consolidation_scan(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Scan each day for stocks consolidating after a rally and publish them as scanner feeds."""
    quotes = read_table(spark, tables, "daily_quotes")
    feeds = read_for_parsing(spark, tables, "scanner_feeds")
    return publish_momentum_scan(
        quotes, feeds, output or new_staging_path(spark, "scan")
    )


def _read_feeds(spark: SparkSession, tables: str) -> DataFrame:
    return scanner.parse_feeds(read_for_parsing(spark, tables, "scanner_feeds"))


def _read_hits(spark: SparkSession, tables: str) -> DataFrame:
    return scanner.extract_scanner_hits(_read_feeds(spark, tables))
