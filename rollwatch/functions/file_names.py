"""Parse and build file names. The trading day always comes from the file name, never from the contents."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    regexp_extract,
    upper,
    when,
)

from rollwatch.functions.dates import (
    LEGACY_FORMAT,
    COMPACT_FORMAT,
    date_label,
    parse_date,
)
from rollwatch.settings import legacy_suffix, report_prefix

# File name prefix per side: BTST is "buy today, sell tomorrow" and STBT is "sell today, buy tomorrow".
PICK_LIST_PREFIXES = {"long": "BTST_PICKS_", "short": "STBT_PICKS_"}


def _is_current_format(name: Column) -> Column:
    return name.startswith(report_prefix()) & name.endswith(".csv")


def _extract_legacy_date(name: Column) -> Column:
    return regexp_extract(
        name, rf"\Afo(\d\d[A-Z]{{3}}\d{{4}})\Q{legacy_suffix()}\E\z", 1
    )


def report_format(name: Column) -> Column:
    """Classify a file name's report format as ``current``, ``legacy`` or ``other``."""
    return (
        when(_is_current_format(name), "current")
        .when(_extract_legacy_date(name) != "", "legacy")
        .otherwise("other")
    )


def current_report_date(name: Column) -> Column:
    """Parse the first eight consecutive digits of a current-format report name as a date; null if invalid."""
    return when(
        _is_current_format(name),
        parse_date(regexp_extract(name, r"\d{8}", 0), COMPACT_FORMAT),
    )


def legacy_report_date(name: Column) -> Column:
    """Parse the date in a legacy report name, such as ``04MAR2026``."""
    return parse_date(_extract_legacy_date(name), LEGACY_FORMAT)


def file_date(name: Column) -> Column:
    """Parse the date in a current or legacy report name; null for other files."""
    return coalesce(current_report_date(name), legacy_report_date(name))


def archive_paths(day: Column) -> dict[str, Column]:
    """Build the three candidate paths for a day's report in the exchange archive."""
    legacy_name = format_string(
        "fo%s%s.zip", date_label(day, LEGACY_FORMAT), lit(legacy_suffix())
    )
    current_name = format_string(
        "%s0_0_0_%s_F_0000.csv.zip",
        lit(report_prefix()),
        date_label(day, COMPACT_FORMAT),
    )
    month_dir = upper(date_label(day, "yyyy/MMM"))
    return {
        "legacy_path": format_string("content/fo/%s", legacy_name),
        "current_path": format_string("content/fo/%s", current_name),
        "historical_path": format_string(
            "content/historical/DERIVATIVES/%s/%s", month_dir, legacy_name
        ),
    }


def pick_list_name(day: dt.date, side: str) -> str:
    """Build the pick list file name for a day and side."""
    if side not in PICK_LIST_PREFIXES:
        raise ValueError(
            f"side must be one of {list(PICK_LIST_PREFIXES)}, not {side!r}"
        )
    return f"{PICK_LIST_PREFIXES[side]}{day:%Y%m%d}.csv"


def pick_list_names(day: Column, side: Column) -> Column:
    """Build the column expression equivalent of ``pick_list_name``."""
    prefix = coalesce(
        *[
            when(side == side_name, prefix)
            for side_name, prefix in PICK_LIST_PREFIXES.items()
        ]
    )
    return concat(prefix, date_label(day, COMPACT_FORMAT), lit(".csv"))


def pick_list_date(name: Column) -> Column:
    """Parse the date in a pick list file name; null for renamed copies, undated lists and unrelated files."""
    prefixes = "|".join(PICK_LIST_PREFIXES.values())
    return parse_date(
        regexp_extract(name, rf"\A(?:{prefixes})(\d{{8}})\.csv\z", 1), COMPACT_FORMAT
    )


def pick_list_side(name: Column) -> Column:
    """Return ``long`` or ``short`` based on the pick list's file name prefix."""
    return coalesce(
        *[
            when(name.startswith(prefix), side)
            for side, prefix in PICK_LIST_PREFIXES.items()
        ]
    )
