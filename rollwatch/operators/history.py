"""Convert the premium history between long and wide formats.

Use the long format, with one row per symbol and date, for storage and queries. The wide sheet has one
row per symbol and three columns per date, newest first. Arrays collected per symbol have one entry
per date, so their size is bounded by the trading calendar.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    inline_outer,
    isnotnull,
    lit,
    min_by,
    regexp_extract,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from rollwatch.functions.dates import COMPACT_FORMAT, parse_date
from rollwatch.functions.text import csv_fields, field_index, cast_or_null
from rollwatch.operators.calendar import (
    broadcast_per_day,
    day_table,
    distinct_days,
    on_days,
    explode_days,
)
from rollwatch.operators.ranking import number_range_partitioned_rows
from rollwatch.schemas import (
    HISTORY_SCHEMA,
    MEASURES,
    SHEET_SYMBOL_HEADER,
    STOCK_DAY_KEY,
)
from rollwatch.staging import broadcast_if_small, stage

# Layout size grows with the header (three columns per date), so keep the broadcast threshold low.
_MAX_BROADCAST_LAYOUTS = 64


def sheet_columns(
    dates: Sequence[dt.date], measures: Sequence[str] = MEASURES
) -> list[str]:
    """Return the names of the wide sheet's measure columns."""
    return [f"{date:%Y%m%d}_{measure}" for date in dates for measure in measures]


def cell_columns(
    dates: Sequence[dt.date], measures: Sequence[str] = MEASURES
) -> list[str]:
    """Return SQL expressions that expand the ``cells`` array into the columns named by ``sheet_columns``."""
    return [
        f"cells[{index}] AS `{name}`"
        for index, name in enumerate(sheet_columns(dates, measures))
    ]


def collect_by_symbol(history: DataFrame, entry: Column, output_col: str) -> DataFrame:
    """Collect each symbol's daily ``entry`` values into a sorted array.

    Collecting does not reduce the data size, so repartition first to skip map-side aggregation.
    """
    return (
        history.repartition("symbol")
        .groupBy("symbol")
        .agg(sort_array(collect_list(entry)).alias(output_col))
    )


def align_days(
    symbols: DataFrame, history: DataFrame, dates: Sequence[dt.date]
) -> DataFrame:
    """Return a row for every symbol and date, with null measures where the history has no match.

    ``date_pos`` is the 1-based position in ``dates``.
    """
    return explode_days(symbols, dates).join(
        history.filter(on_days(dates)), STOCK_DAY_KEY, "left"
    )


def history_to_wide(history: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Pivot to one row per symbol, numbered by ``row_no``, with each date's three measures in order in ``cells``.

    A row with a null date adds its symbol to the sheet but populates no cells. A single range shuffle on
    symbol covers aggregation, sorting and row numbering. The result is staged and sorted.
    """
    num_measures = len(MEASURES)
    entries = col("entries")
    date_positions = day_table(history.sparkSession, dates)
    entry = when(
        isnotnull("date_pos"), struct("date_pos", array(*MEASURES).alias("cells"))
    )
    partitioned = history.repartitionByRange("symbol").join(
        broadcast_per_day(date_positions), "trade_date", "left"
    )
    symbol_entries = partitioned.groupBy("symbol").agg(
        sort_array(collect_list(entry)).alias("entries")
    )

    def pad_gap(prev_entry: Column, next_pos: Column | int) -> Column:
        return array_repeat(
            lit(None).cast("double"),
            (next_pos - zeroifnull(prev_entry["date_pos"]) - 1) * num_measures,
        )

    padded = transform(
        entries,
        lambda x, i: concat(pad_gap(get(entries, i - 1), x["date_pos"]), x["cells"]),
    )
    cells = concat(
        flatten(padded), pad_gap(try_element_at(entries, lit(-1)), len(dates) + 1)
    )
    return number_range_partitioned_rows(
        symbol_entries.select("symbol", cells.alias("cells")), ["symbol"], "row_no"
    )


def wide_to_panel(wide_history: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Unpivot ``history_to_wide`` output to one row per symbol and date, with dates numbered by ``date_no``."""
    start_index = (col("date_pos") - 1) * len(MEASURES)
    measures = [
        get("cells", start_index + offset).alias(measure)
        for offset, measure in enumerate(MEASURES)
    ]
    date_no = col("date_pos").alias("date_no")
    return explode_days(wide_history, dates).select(
        "symbol", "trade_date", "row_no", date_no, *measures
    )


def parse_sheet_layouts(sheet: DataFrame) -> DataFrame:
    """Parse each distinct ``header_line`` into the column indices of the symbol and each date's measures."""
    column_names = col("names")
    pattern = rf"\A(\d{{8}})_(?:{'|'.join(MEASURES)})\z"

    def build_date_layout(date_str: Column) -> Column:
        indices = [
            field_index(column_names, concat(date_str, lit(f"_{measure}"))).alias(
                measure
            )
            for measure in MEASURES
        ]
        return struct(
            parse_date(date_str, COMPACT_FORMAT).alias("trade_date"), *indices
        )

    date_strings = array_distinct(
        transform(column_names, lambda name: regexp_extract(name, pattern, 1))
    )
    date_layouts = F.filter(
        transform(date_strings, build_date_layout),
        lambda layout: layout["trade_date"].isNotNull(),
    )
    headers = (
        sheet.select("header_line")
        .distinct()
        .withColumn("names", csv_fields(col("header_line")))
    )
    symbol_index = field_index(column_names, SHEET_SYMBOL_HEADER)
    layouts = headers.select(
        _layout_id(), symbol_index.alias("symbol_at"), date_layouts.alias("days")
    )
    return stage(layouts)


def get_sheet_days(layouts: DataFrame) -> list[dt.date]:
    """Return the distinct dates in a sheet's headers, oldest first."""
    return distinct_days(layouts.select(explode("days.trade_date").alias("trade_date")))


def history_to_long(sheet: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse and unpivot a sheet to one row per symbol and header date, including empty cells.

    Duplicate symbols keep their first line. If the header has no dates, each of its symbols gets one
    row with a null date.
    """

    def parse_cell(index: Column, data_type: str) -> Column:
        return cast_or_null(get("cells", index), data_type)

    def parse_measures(date_layout: Column) -> Column:
        values = [
            parse_cell(date_layout[measure], "double").alias(measure)
            for measure in MEASURES
        ]
        return struct(date_layout["trade_date"].alias("trade_date"), *values)

    layouts = broadcast_if_small(layouts, _MAX_BROADCAST_LAYOUTS)
    lines = sheet.select("line_id", "line_text", _layout_id()).join(
        layouts, "layout_id"
    )
    lines = lines.withColumn("cells", csv_fields(col("line_text")))
    parsed = lines.select(
        "line_id",
        parse_cell(col("symbol_at"), "string").alias("symbol"),
        transform("days", parse_measures).alias("days"),
    )
    # Filter out null symbols last: Spark would re-parse each line to evaluate an earlier filter.
    deduplicated = parsed.groupBy("symbol").agg(
        min_by("days", "line_id").alias("days"), count("symbol").alias("lines")
    )
    return (
        deduplicated.filter(col("lines") > 0)
        .select("symbol", inline_outer("days"))
        .select(*HISTORY_SCHEMA)
    )


def _layout_id() -> Column:
    return xxhash64("header_line").alias("layout_id")
