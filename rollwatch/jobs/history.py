"""Build and incrementally update the premium history, and convert it to and from the wide sheet."""

import datetime as dt
import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct

from rollwatch.jobs.ingest import ingest_archives
from rollwatch.operators.calendar import distinct_days, last_n_days, on_days
from rollwatch.operators.curves import (
    LEGS,
    curve_legs,
    build_history_from_legs,
    build_premium_history,
)
from rollwatch.operators.futures import select_nearest_expiries
from rollwatch.operators.history import (
    history_to_long,
    history_to_wide,
    get_sheet_days,
    parse_sheet_layouts,
    wide_to_panel,
)
from rollwatch.schemas import ARCHIVE_LINE_FIELDS, HISTORY_SCHEMA, STOCK_DAY_KEY
from rollwatch.sinks.sheet import VersionedSheetStore
from rollwatch.sinks.tables import DayTable
from rollwatch.staging import stage

log = logging.getLogger(__name__)


def history_table(spark: SparkSession, path: str) -> DayTable:
    """Return the long-format premium history table at ``path``."""
    return DayTable(spark, path, HISTORY_SCHEMA, key="symbol")


def rebuild_history(
    quotes: DataFrame, table: DayTable, reported: Collection[dt.date] = ()
) -> DataFrame:
    """Recompute every day in ``quotes``, overwriting stored days, and return the full history.

    A day that appears in ``quotes`` or ``reported`` but produces no rows is removed from the history.
    """
    table.replace_days(
        build_premium_history(quotes), table.revisited_days(quotes, reported)
    )
    history = table.read()
    log.info(
        "history holds %d stocks on %d dates",
        history.select("symbol").distinct().count(),
        len(table.days()),
    )
    return history


def extend_history(quotes: DataFrame, table: DayTable) -> dict[dt.date, int]:
    """Add missing days to the table, regardless of age, and return the number of stocks added per day.

    Stored days are never recomputed, and their quotes are not read. A day that produces no rows is not
    recorded, so the next run retries it.
    """
    new_days = table.add_days(build_premium_history(quotes))
    counts_by_day = dict(
        sorted(table.read(new_days).groupBy("trade_date").count().collect())
    )
    for day, stock_count in counts_by_day.items():
        log.info("%s: added %d stocks to the history", day, stock_count)
    return counts_by_day


def backfill_from_archives(archives: DataFrame, table: DayTable) -> DataFrame:
    """Backfill the history directly from a batch of archives and return the full history.

    The curve legs for these days are stored in ``_legs`` so that late-arriving report slices can be merged in.
    Days loaded from other sources are left unchanged.
    """
    quotes = ingest_archives(archives, table.path).withColumn(
        "line_id", struct(*ARCHIVE_LINE_FIELDS)
    )
    legs = curve_legs(quotes).drop("expiry_rank")
    legs_table = DayTable(
        table.spark, f"{table.path}/_legs", dict(legs.dtypes), key="symbol"
    )
    legs = stage(legs.filter(~on_days(set(table.days()).difference(legs_table.days()))))
    if days_to_replace := legs_table.revisited_days(legs):
        existing_legs = legs_table.read(days_to_replace).join(
            legs, [*STOCK_DAY_KEY, "line_id"], "left_anti"
        )
        legs = stage(
            select_nearest_expiries(existing_legs.unionByName(legs), len(LEGS))
        )
    legs_table.replace_days(legs)
    table.replace_days(
        build_history_from_legs(select_nearest_expiries(legs, len(LEGS))),
        days_to_replace,
    )
    return table.read()


def import_sheet(sheet: DataFrame, table: DayTable) -> DataFrame:
    """Unpivot a wide sheet into the history table, overwriting matching days, and return the full history."""
    table.replace_days(
        history_to_long(sheet, parse_sheet_layouts(sheet)).filter(
            isnotnull("trade_date")
        )
    )
    return table.read()


def export_sheet(
    history: DataFrame, sheet_store: VersionedSheetStore
) -> tuple[DataFrame, list[dt.date]]:
    """Publish the history as a wide sheet. Returns the sheet's rows and its days, newest first."""
    days = last_n_days(history, 0)
    wide_df = history_to_wide(history, days)
    sheet_store.write(wide_df, days)
    return wide_df, days


def extend_sheet(
    sheet: DataFrame,
    load_new_quotes: Callable[[list[dt.date]], DataFrame],
    sheet_store: VersionedSheetStore,
) -> DataFrame:
    """Add landed days that are missing from ``sheet``, and publish the result only if there are any.

    ``load_new_quotes`` takes the days already in the sheet and loads quotes for all other days. Returns the
    updated sheet with one row per symbol and day.
    """
    layouts = parse_sheet_layouts(sheet)
    stored_days = get_sheet_days(layouts)
    new_history = stage(build_premium_history(load_new_quotes(stored_days)))
    new_days = distinct_days(new_history)

    days = sorted([*stored_days, *new_days], reverse=True)
    wide_df = history_to_wide(
        history_to_long(sheet, layouts).unionByName(new_history), days
    )
    if new_days:
        sheet_store.write(wide_df, days)
    log.info("sheet has %d dates, %d of them new", len(days), len(new_days))
    return wide_to_panel(wide_df, days)
