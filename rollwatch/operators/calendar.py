"""Trading calendars.

Regardless of row count, a table has at most a few hundred distinct dates per year. Per-day tables
can therefore be broadcast, and date lists collected to the driver, without a size check.
"""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    weekday,
)


def broadcast_per_day(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table bounded at one row per day, or per day and side."""
    return broadcast(df)


def distinct_days(df: DataFrame) -> list[dt.date]:
    """Return the distinct trade dates in ascending order."""
    return _day_array(df).first()["days"]


def latest_day(df: DataFrame) -> dt.date | None:
    """Return the latest trade date, or ``None`` if no row has one."""
    return df.agg(F.max("trade_date")).first()[0]


def last_n_days(df: DataFrame, n: int) -> list[dt.date]:
    """Return the ``n`` latest trade dates in the whole table, newest first, or all dates if ``n`` is 0."""
    if n < 0:
        raise ValueError(f"the number of days cannot be negative: {n}")
    return distinct_days(df)[::-1][: n or None]


def day_list(days: Iterable[dt.date]) -> Column:
    """Convert dates to a single array literal, preserving their order."""
    return array_remove(split(lit(",".join(map(str, days))), ","), "").cast(
        "array<date>"
    )


def on_days(days: Iterable[dt.date]) -> Column:
    """Build a trade date predicate that is pushed down to the scan to prune partitions and row groups."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return expr(f"trade_date IN ({literals})") if literals else lit(False)


def explode_days(df: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """Repeat each row for every date, with the date's 1-based position in ``days`` as ``date_pos``."""
    exploded = df.select(
        "*", posexplode(day_list(days)).alias("date_pos", "trade_date")
    )
    return exploded.withColumn("date_pos", col("date_pos") + 1)


def day_table(spark: SparkSession, days: Iterable[dt.date]) -> DataFrame:
    """Return one row per given date, with its ``date_pos``."""
    return explode_days(spark.range(0, 1, numPartitions=1), days).drop("id")


def trading_calendar(df: DataFrame) -> DataFrame:
    """Build a calendar with one row per distinct trade date in ``df``.

    ``day_no`` counts from the oldest date and ``date_pos`` from the newest, both 1-based. ``day_count``
    is the total number of dates, and ``prev_date`` and ``next_date`` are the adjacent trade dates.
    """
    index = col("index")
    return (
        _day_array(df)
        .select("days", posexplode("days").alias("index", "trade_date"))
        .select(
            "trade_date",
            (index + 1).alias("day_no"),
            (size("days") - index).alias("date_pos"),
            size("days").alias("day_count"),
            get("days", index - 1).alias("prev_date"),
            get("days", index + 1).alias("next_date"),
        )
    )


def with_calendar(df: DataFrame, calendar: DataFrame, *columns: str) -> DataFrame:
    """Join the given ``trading_calendar`` columns, dropping rows whose date is not in the calendar."""
    return df.join(
        broadcast_per_day(calendar.select("trade_date", *columns)), "trade_date"
    )


def weekday_calendar(
    spark: SparkSession, start: dt.date, end: dt.date, include_weekends: bool = False
) -> DataFrame:
    """Return one row per weekday from ``start`` to ``end`` inclusive. Holidays are not excluded."""
    date_range = sequence(lit(start), lit(end)) if start <= end else day_list([])
    days = spark.range(0, 1, numPartitions=1).select(
        explode(date_range).alias("trade_date")
    )
    return days if include_weekends else days.filter(weekday("trade_date") < 5)


def _day_array(df: DataFrame) -> DataFrame:
    return df.agg(sort_array(collect_set("trade_date")).alias("days"))
