"""Parse and query each desk's daily pick lists."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    count_if,
    desc,
    get,
    isnotnull,
    posexplode_outer,
    row_number,
    split,
    transform,
)

from rollwatch.functions.dates import LONG_LABEL_FORMAT, date_label
from rollwatch.functions.file_names import (
    pick_list_date,
    pick_list_name,
    pick_list_side,
)
from rollwatch.functions.text import csv_fields, field_indices, cast_or_null
from rollwatch.operators.ranking import top_n
from rollwatch.schemas import DAY_SIDE_KEY, PICK_HEADERS, PICK_RECORD_SCHEMA

PICK_LIST_KEY = ["desk_id", *DAY_SIDE_KEY]
RECENT_DAYS = 7


def parse_pick_files(files: DataFrame) -> DataFrame:
    """Parse pick lists with valid file names into typed rows. ``pos`` is the 1-based record number in the file."""
    file_name = col("file_name")
    pick_lists = files.select(
        "desk_id",
        pick_list_date(file_name).alias("trade_date"),
        pick_list_side(file_name).alias("side"),
        array_remove(split("csv_text", r"\r?\n"), "").alias("lines"),
    ).filter(isnotnull("trade_date"))
    with_header = pick_lists.withColumn("header", csv_fields(get("lines", 0)))
    with_layout = with_header.withColumn(
        "layout", field_indices(col("header"), PICK_HEADERS.values())
    )

    lines = with_layout.select(
        *PICK_LIST_KEY, "layout", posexplode_outer("lines").alias("pos", "line")
    )
    records = lines.filter(col("pos") > 0).withColumn("cells", csv_fields(col("line")))
    # Cast all doubles in one transform. Per-column casts generate code that is too large to JIT-compile.
    records = records.withColumn(
        "doubles", transform("cells", lambda cell: cast_or_null(cell, "double"))
    )

    def parse_field(index: int, data_type: str) -> Column:
        cell_index = get("layout", index)
        return (
            get("doubles", cell_index)
            if data_type == "double"
            else cast_or_null(get("cells", cell_index), data_type)
        )

    fields = [
        parse_field(index, data_type).alias(column)
        for index, (column, data_type) in enumerate(PICK_RECORD_SCHEMA.items())
    ]
    return records.select(*PICK_LIST_KEY, "pos", *fields)


def lookup_picks(files: DataFrame, trade_date: dt.date, side: str) -> DataFrame:
    """Return every desk's picks for the given date and side, parsing only the matching files."""
    return parse_pick_files(
        files.filter(col("file_name") == pick_list_name(trade_date, side))
    ).drop(*DAY_SIDE_KEY)


def side_counts() -> list[Column]:
    """Return aggregate expressions for the ``long_picks`` and ``short_picks`` counts."""
    return [
        count_if(col("side") == side).alias(f"{side}_picks")
        for side in ("long", "short")
    ]


def get_pick_dates(records: DataFrame) -> DataFrame:
    """Return the dates on which each desk has picks, with long and short pick counts."""
    return records.groupBy("desk_id", "trade_date").agg(*side_counts())


def get_recent_pick_dates(records: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Return each desk's latest dates from ``get_pick_dates``, numbered from 1 and labelled for a date picker."""
    recent = top_n(
        get_pick_dates(records), ["desk_id"], [desc("trade_date")], days, "date_pos"
    )
    label = date_label("trade_date", LONG_LABEL_FORMAT).alias("date_label")
    return recent.select(
        "desk_id", "trade_date", "date_pos", label, "long_picks", "short_picks"
    )


def get_available_dates(files: DataFrame, side: str = "long") -> DataFrame:
    """Return the dates for which ``lookup_picks`` finds a file, numbered newest first. Only file names are read."""
    file_name = col("file_name")
    dates = files.filter(pick_list_side(file_name) == side).select(
        "desk_id", pick_list_date(file_name).alias("trade_date")
    )
    desk_window = Window.partitionBy("desk_id").orderBy(desc("trade_date"))
    return dates.filter(isnotnull("trade_date")).withColumn(
        "date_pos", row_number().over(desk_window)
    )


def summarize_picks(records: DataFrame) -> DataFrame:
    """Return each desk's number of pick dates (total, long and short) and its latest pick date."""
    return (
        get_pick_dates(records)
        .groupBy("desk_id")
        .agg(
            count("*").alias("dates"),
            count_if(col("long_picks") > 0).alias("long_dates"),
            count_if(col("short_picks") > 0).alias("short_dates"),
            F.max("trade_date").alias("latest_date"),
        )
    )


def pick_streaks(records: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of consecutive pick dates on which a desk lists a symbol on the same side.

    Records with a null symbol count towards the desk's pick dates but are excluded from streaks.
    """
    daily_picks = records.groupBy(*PICK_LIST_KEY, "symbol").agg(
        F.min("rank").alias("rank"), F.max("score").alias("score")
    )
    day_no = row_number().over(Window.partitionBy("desk_id").orderBy("trade_date"))
    calendars = (
        records.select("desk_id", "trade_date").distinct().withColumn("day_no", day_no)
    )
    numbered_picks = daily_picks.join(calendars, ["desk_id", "trade_date"])

    partition_cols = ["desk_id", "side", "symbol"]
    # Gaps and islands: day_no minus the row number is constant within a streak.
    streak_id = col("day_no") - row_number().over(
        Window.partitionBy(*partition_cols).orderBy("trade_date")
    )
    return (
        numbered_picks.withColumn("streak", streak_id)
        .groupBy(*partition_cols, "streak")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            count("symbol").alias("streak_days"),
            F.min("rank").alias("best_rank"),
            F.max("score").alias("best_score"),
        )
        .filter(col("streak_days") >= min_days)
        .drop("streak")
    )
