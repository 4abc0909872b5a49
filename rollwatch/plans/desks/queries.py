"""Named queries on desk pick lists and published bundles."""

from pyspark.sql import DataFrame, SparkSession

from rollwatch.functions.dates import Day, as_date
from rollwatch.jobs.feeds import load_bundles
from rollwatch.jobs.picks import build_desk_bundles
from rollwatch.operators import crowding, pick_lists
from rollwatch.sources.tables import read_for_parsing, read_table
from rollwatch.staging import new_staging_path


def pick_files_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load all desks' daily pick lists into a typed table, parsing the date and side from file names."""
    return pick_lists.parse_pick_files(_read_pick_files(spark, tables))


def picks_lookup(
    spark: SparkSession, tables: str, day: Day = "20251126", side: str = "long"
) -> DataFrame:
    """Look up each desk's pick list for one date and side. An unknown date returns no rows."""
    return pick_lists.lookup_picks(
        read_table(spark, tables, "pick_files"), as_date(day), side
    )


def available_pick_dates(
    spark: SparkSession, tables: str, side: str = "long"
) -> DataFrame:
    """List the dates available for lookup per desk, most recent first."""
    return pick_lists.get_available_dates(read_table(spark, tables, "pick_files"), side)


def recent_pick_dates(
    spark: SparkSession, tables: str, days: int = pick_lists.RECENT_DAYS
) -> DataFrame:
    """Return each desk's most recent dates with picks on either side, along with the pick counts."""
    return pick_lists.get_recent_pick_dates(pick_files_load(spark, tables), days)


def picks_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count each desk's days with picks, overall and per side."""
    return pick_lists.summarize_picks(pick_files_load(spark, tables))


def pick_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find stocks that a desk picks on the same side for several consecutive days."""
    return pick_lists.pick_streaks(pick_files_load(spark, tables))


def co_picked_groups(
    spark: SparkSession, tables: str, min_shared: int = crowding.MIN_SHARED_LISTS
) -> DataFrame:
    """Identify crowded trades as connected components of stocks that are repeatedly picked together."""
    return crowding.co_picked_groups(pick_files_load(spark, tables), min_shared)


def picks_bundle_build(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish each desk's daily pick lists as a single JSON bundle for the dashboard."""
    return build_desk_bundles(
        _read_pick_files(spark, tables), output or new_staging_path(spark, "bundles")
    )


def picks_bundle_load(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Flatten the published bundles into a typed table and record any unreadable bundles."""
    return load_bundles(
        read_for_parsing(spark, tables, "pick_bundles"),
        output or new_staging_path(spark, "bundle-load"),
    )


def _read_pick_files(spark: SparkSession, tables: str) -> DataFrame:
    return read_for_parsing(spark, tables, "pick_files")
