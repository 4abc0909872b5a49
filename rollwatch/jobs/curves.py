"""Publishing roll-premium reports."""

import datetime as dt
import logging
from collections.abc import Collection

from pyspark.sql import DataFrame

from rollwatch.functions.dates import Day, as_date
from rollwatch.operators.calendar import distinct_days, on_days
from rollwatch.operators.curves import most_daily_curves, roll_premium_curves
from rollwatch.operators.futures import filter_quotes_by_date
from rollwatch.settings import max_group_rows
from rollwatch.sinks.curves import list_published_days, write_curves
from rollwatch.staging import stage_and_count

log = logging.getLogger(__name__)


def publish_curves(
    quotes: DataFrame,
    output: str,
    day: Day | None = None,
    reported: Collection[dt.date] = (),
) -> DataFrame:
    """Write the report for one day, or for all days, under ``output`` and return the curves.

    An existing report is removed if its day appears in ``quotes`` or ``reported`` but has no futures.
    The write reuses the per-day ranking shuffle unless a day is too large for a single task.
    """
    if day:
        quotes = filter_quotes_by_date(quotes, as_date(day))
        reported = {as_date(day)}.intersection(reported)
    published_days = list_published_days(quotes.sparkSession, output)
    days_to_replace = published_days and published_days.intersection(
        [*reported, *distinct_days(quotes.filter(on_days(published_days)))]
    )
    max_daily_curves = most_daily_curves(quotes)
    curves, row_count = stage_and_count(roll_premium_curves(quotes, max_daily_curves))
    write_curves(
        curves, output, days_to_replace, whole_days=max_daily_curves <= max_group_rows()
    )
    log.info(
        "%s: %d stocks in the roll-premium report",
        as_date(day) if day else "all days together",
        row_count,
    )
    return curves
