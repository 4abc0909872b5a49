"""Ingestion coverage: which dates have landed, which are stored, and which still need to be fetched."""

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from rollwatch.functions.file_names import archive_paths, file_date, report_format
from rollwatch.functions.numbers import total
from rollwatch.operators.calendar import broadcast_per_day, weekday_calendar

DEFAULT_LOOKBACK_DAYS = 7
STATUSES = ("new", "existing", "no_data", "unreadable")


def landing_inventory(files: DataFrame) -> DataFrame:
    """List each landed file with its format, trade date and arrival delay in days."""
    file_name = col("file_name")
    return files.withColumn("trade_date", file_date(file_name)).select(
        "file_name",
        report_format(file_name).alias("file_format"),
        "trade_date",
        "size_bytes",
        datediff(col("landed_at").cast("date"), "trade_date").alias("days_late"),
    )


def dated_reports(files: DataFrame) -> DataFrame:
    """Return the landed reports whose file name contains a valid date."""
    return landing_inventory(files).filter(col("trade_date").isNotNull())


def one_file_per_day(files: DataFrame) -> DataFrame:
    """Select one source file per date, preferring the current format over legacy, then the greatest file name."""
    priority = struct(
        (col("file_format") == "current").alias("is_current"),
        "file_name",
        "file_format",
    )
    by_date = dated_reports(files).groupBy("trade_date")
    by_date = by_date.agg(F.max(priority).alias("best"), count("*").alias("file_count"))
    return by_date.select(
        "trade_date", "best.file_name", "best.file_format", "file_count"
    )


def unprocessed_files(files: DataFrame, history: DataFrame) -> DataFrame:
    """Return the source file for each landed date missing from the history, regardless of age."""
    return _anti_join_days(one_file_per_day(files), history)


def missing_days(
    files: DataFrame, start: dt.date, end: dt.date, include_weekends: bool = False
) -> DataFrame:
    """Return the weekdays from ``start`` to ``end`` for which no report has landed."""
    return _anti_join_days(
        weekday_calendar(files.sparkSession, start, end, include_weekends),
        dated_reports(files),
    )


def backfill_manifest(
    files: DataFrame, start: dt.date, end: dt.date, include_weekends: bool = False
) -> DataFrame:
    """List the missing dates with the candidate archive paths to fetch."""
    return missing_days(files, start, end, include_weekends).withColumns(
        archive_paths(col("trade_date"))
    )


def lookback_start(
    as_of: dt.date, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> dt.date:
    """Return the lookback start date, allowing two calendar days per trading day to cover market closures."""
    return as_of - dt.timedelta(days=2 * lookback_days)


def coverage_audit(
    files: DataFrame,
    quotes: DataFrame,
    pending_lines: DataFrame,
    history: DataFrame,
    as_of: dt.date,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Report each weekday's status, from the earlier of the first report date and lookback start to ``as_of``.

    A date is ``existing`` if it is in the history, else ``new`` if it has lines (loaded in ``quotes`` or
    pending in ``pending_lines``), else ``unreadable`` if it has a file, else ``no_data``.
    """
    reports = dated_reports(files).select("file_name", "trade_date")
    window_start = lookback_start(as_of, lookback_days)
    first_report_date = reports.agg(F.min("trade_date")).first()[0] or window_start
    weekdays = weekday_calendar(
        files.sparkSession, min(first_report_date, window_start), as_of
    )

    def count_by(df: DataFrame, key: str, alias: str) -> DataFrame:
        return df.groupBy(key).agg(count("*").alias(alias))

    pending_counts = count_by(
        pending_lines.filter(col("line_text") != ""), "file_name", "line_count"
    )
    sources = [
        reports.join(pending_counts, "file_name", "left")
        .withColumn("file_count", lit(1))
        .drop("file_name"),
        count_by(quotes, "trade_date", "line_count"),
        count_by(history, "trade_date", "stored_rows"),
        weekdays.withColumn("audited", lit(True)),
    ]
    count_columns = ["file_count", "line_count", "stored_rows"]
    daily_counts = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            sources,
        )
        .groupBy("trade_date")
        .agg(
            bool_or("audited").alias("audited"),
            *[total(column).alias(column) for column in count_columns],
        )
    )
    status = (
        when(col("stored_rows") > 0, "existing")
        .when(col("line_count") > 0, "new")
        .when(col("file_count") > 0, "unreadable")
        .otherwise("no_data")
    )
    in_lookback = (col("trade_date") >= lit(window_start)).alias("in_lookback")
    return daily_counts.filter("audited").select(
        "trade_date", in_lookback, status.alias("status"), *count_columns
    )


def coverage_summary(audit: DataFrame) -> DataFrame:
    """Count audit statuses for two scopes: ``all`` audited weekdays and the ``lookback`` window."""

    def summarise_scope(scope: str, in_scope: Column) -> Column:
        day = when(in_scope, col("trade_date"))
        return struct(
            lit(scope).alias("scope"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            count(day).alias("weekdays"),
            *[
                count_if(in_scope & (col("status") == status)).alias(f"{status}_days")
                for status in STATUSES
            ],
        )

    scopes = array(
        summarise_scope("all", lit(True)),
        summarise_scope("lookback", col("in_lookback")),
    )
    return audit.agg(scopes.alias("scopes")).select(inline("scopes"))


def _anti_join_days(df: DataFrame, other: DataFrame) -> DataFrame:
    return df.join(
        broadcast_per_day(other.select("trade_date").distinct()),
        "trade_date",
        "left_anti",
    )
