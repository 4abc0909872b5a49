"""Run the build-up screen and publish its picks."""

import datetime as dt
import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string

from rollwatch.functions.dates import Day, as_date
from rollwatch.operators.audits import latest_reissues
from rollwatch.operators.bundles import nest_picks
from rollwatch.operators.calendar import distinct_days, latest_day
from rollwatch.operators.futures import filter_quotes_by_date
from rollwatch.operators.pick_lists import parse_pick_files
from rollwatch.operators.screen import DEFAULT_TOP, buildup_screen
from rollwatch.schemas import PICKS_SCHEMA, empty_table
from rollwatch.sinks.files import write_text_files
from rollwatch.sinks.findings import record_findings
from rollwatch.sinks.picks import PickStore
from rollwatch.staging import stage

log = logging.getLogger(__name__)


def screen_all_days(
    quotes: DataFrame,
    store: PickStore,
    top: int = DEFAULT_TOP,
    reported_days: Collection[dt.date] = (),
) -> DataFrame:
    """Screen every day in ``quotes``, overwrite those days and ``reported_days`` in the store, and return the picks."""
    return store.replace_days(
        buildup_screen(quotes, top), store.table.revisited_days(quotes, reported_days)
    )


def screen_day(
    quotes: DataFrame, store: PickStore, day: Day | None = None, top: int = DEFAULT_TOP
) -> DataFrame:
    """Screen one day, by default the latest with quotes of any kind. Never falls back to another day."""
    day = as_date(day) if day else latest_day(quotes)
    day_quotes = filter_quotes_by_date(quotes, day)
    if day_quotes.isEmpty():
        log.warning("no quotes for %s; nothing was screened", day or "any day")
        return empty_table(quotes.sparkSession, PICKS_SCHEMA)
    return store.replace_days(buildup_screen(day_quotes, top), [day])


def apply_reissues(
    reissued_quotes: DataFrame, store: PickStore, top: int = DEFAULT_TOP
) -> DataFrame:
    """Rerun the screen on each day's latest reissue and return the full stored table."""
    store.replace_days(
        buildup_screen(latest_reissues(reissued_quotes), top),
        distinct_days(reissued_quotes),
        reissued=True,
    )
    return store.table.read()


def build_desk_bundles(files: DataFrame, output_path: str) -> DataFrame:
    """Merge each desk's pick lists into ``desk_<id>.json`` under ``output_path`` and return the bundles."""
    bundles = stage(nest_picks(parse_pick_files(files), owner=["desk_id"], order="pos"))
    file_name = format_string("desk_%d.json", "desk_id").alias("name")
    written_count = write_text_files(
        bundles.select(file_name, col("bundle_json").alias("text")), output_path
    )
    log.info("wrote %d bundles to %s", written_count, output_path)

    desks_without_picks = (
        files.select("desk_id").distinct().join(bundles, "desk_id", "left_anti")
    )
    record_findings(desks_without_picks, output_path, "desks_without_picks")
    return bundles
