"""Named streaming queries that process all available input and return the stored result.

Rerunning a query with the same ``output`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from rollwatch.plans.refresh.warehouse import get_seeded_warehouse
from rollwatch.sources.tables import read_table, stream_table
from rollwatch.staging import new_staging_path
from rollwatch.streaming.landing import watch_report_lines
from rollwatch.streaming.quotes import (
    maintain_history,
    maintain_latest_quotes,
    maintain_picks,
    monitor_arrivals,
)
from rollwatch.streaming.scanner import update_symbol_registry


def stream_landing_refresh(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge landed reports, including late arrivals, into history and picks, and return the warehouse overview."""
    warehouse = get_seeded_warehouse(spark, tables, output)
    files = read_table(spark, tables, "landed_files")
    watch_report_lines(stream_table(spark, tables, "report_lines"), files, warehouse)
    return warehouse.overview()


def stream_premium_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the premium history, revising a day whenever late data arrives."""
    return maintain_history(
        _stream_quotes(spark, tables),
        output or new_staging_path(spark, "history-stream"),
    )


def stream_buildup_picks(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each day's long and short picks as quotes arrive."""
    return maintain_picks(
        _stream_quotes(spark, tables), output or new_staging_path(spark, "picks-stream")
    )


def stream_arrival_monitor(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Track received, duplicate and late line counts and turnover per day and instrument type."""
    return monitor_arrivals(
        _stream_quotes(spark, tables),
        output or new_staging_path(spark, "arrival-stream"),
    )


def stream_latest_contract_quotes(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest quote per contract. Late data for earlier days never overwrites a newer quote."""
    return maintain_latest_quotes(
        _stream_quotes(spark, tables),
        output or new_staging_path(spark, "contract-stream"),
    )


def stream_scanner_symbols(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain a registry of scanned symbols with their occurrences, market cap and sector."""
    feeds = stream_table(spark, tables, "scanner_feeds")
    return update_symbol_registry(
        feeds, output or new_staging_path(spark, "scanner-stream")
    )


def _stream_quotes(spark: SparkSession, tables: str) -> DataFrame:
    return stream_table(spark, tables, "daily_quotes")
