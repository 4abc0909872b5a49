"""Named queries that run the nightly refresh on a warehouse whose history is seeded from ``premium_store``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from rollwatch.functions.dates import Day, as_date
from rollwatch.jobs.dashboard import Dashboard
from rollwatch.jobs.refresh import refresh, refresh_from_delivery, refresh_from_quotes
from rollwatch.operators.calendar import distinct_days, on_days
from rollwatch.plans.refresh.warehouse import get_seeded_warehouse
from rollwatch.sources.landing import read_landing_tables
from rollwatch.sources.tables import read_for_parsing, read_table

log = logging.getLogger(__name__)


def daily_refresh(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Refresh the history, picks and bundle from landed reports and return the warehouse overview."""
    warehouse = get_seeded_warehouse(spark, tables, output)
    refresh(read_landing_tables(spark, tables), warehouse)
    return warehouse.overview()


def unpack_and_refresh(
    spark: SparkSession, tables: str, deliveries: int = 2, output: str | None = None
) -> DataFrame:
    """Extract all zipped reports in batches, refresh after each batch and return the warehouse overview.

    A day's slices are spread across ``deliveries`` batches, so later batches complete partially loaded days.
    """
    if deliveries < 1:
        raise ValueError(f"there must be at least one delivery, not {deliveries}")
    archives = read_for_parsing(spark, tables, "report_zips")
    warehouse = get_seeded_warehouse(spark, tables, output)
    delivery_bucket = pmod(xxhash64("archive_id"), lit(deliveries))
    for delivery_index in range(deliveries):
        refresh_from_delivery(
            archives.filter(delivery_bucket == delivery_index),
            f"{warehouse.path}/landing",
            warehouse,
        )
    return warehouse.overview()


def dashboard_publish(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the refresh, publish the wide sheet and bundle, and read them back as the dashboard would.

    Returns the sheet's rows with each stock's long and short pick days. The header is row 0.
    """
    warehouse = get_seeded_warehouse(spark, tables, output)
    dashboard = Dashboard(warehouse)
    if not dashboard.has_edition():
        dashboard.publish()
    refresh(read_landing_tables(spark, tables), warehouse)
    dashboard.publish()
    snapshot = dashboard.read()
    log.info("published %s", snapshot.summary().first().asDict())
    return snapshot.rows()


def daily_refresh_resume(
    spark: SparkSession,
    tables: str,
    stopped_on: Day = "2026-02-15",
    output: str | None = None,
) -> DataFrame:
    """Resume a refresh interrupted after its history stage and report which run wrote each date.

    The first run processes dates with any quotes loaded before ``stopped_on``. The second run receives
    all dates and recovers the first run's progress solely from the warehouse state.
    """
    quotes = read_table(spark, tables, "daily_quotes")
    warehouse = get_seeded_warehouse(spark, tables, output)
    days_before_first_run = warehouse.history.days()

    arrived_days = distinct_days(
        quotes.filter(col("loaded_at") < lit(as_date(stopped_on)).cast("timestamp_ntz"))
    )
    refresh_from_quotes(
        quotes.filter(on_days(arrived_days)), warehouse, until="history"
    )
    days_before_second_run = warehouse.history.days()
    refresh_from_quotes(quotes, warehouse)

    run_number = (
        when(on_days(days_before_first_run), 0)
        .when(on_days(days_before_second_run), 1)
        .otherwise(2)
    )
    return warehouse.daily_counts().select(
        "trade_date",
        run_number.alias("stored_by_run"),
        "history_rows",
        "long_picks",
        "short_picks",
    )
