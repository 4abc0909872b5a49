"""Date parsing and formatting for exchange reports and published files."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import date_format, try_to_date, upper, when

ISO_FORMAT = "yyyy-MM-dd"
COMPACT_FORMAT = "yyyyMMdd"
LEGACY_FORMAT = "ddMMMyyyy"
LONG_LABEL_FORMAT = "dd-MMM-yyyy"
SHORT_LABEL_FORMAT = "dd-MMM-yy"

_YEAR_PATTERN = r"(?!0000)\d{4}"
_FORMAT_PATTERNS = {
    ISO_FORMAT: rf"{_YEAR_PATTERN}-\d\d-\d\d",
    COMPACT_FORMAT: rf"{_YEAR_PATTERN}\d\d\d\d",
    LEGACY_FORMAT: rf"\d\d[A-Z]{{3}}{_YEAR_PATTERN}",
    LONG_LABEL_FORMAT: rf"\d\d-[A-Za-z]{{3}}-{_YEAR_PATTERN}",
}

Day = dt.date | str


def as_date(day: Day) -> dt.date:
    """Convert a string such as ``20260324`` or ``2026-03-24`` to a date. Dates are returned unchanged."""
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def parse_date(text: Column, fmt: str) -> Column:
    """Parse ``text`` as a date, returning null unless it matches ``fmt`` exactly and is a valid date."""
    parsed = text.try_cast("date") if fmt == ISO_FORMAT else try_to_date(text, fmt)
    return when(text.rlike(rf"\A{_FORMAT_PATTERNS[fmt]}\z"), parsed)


def date_label(day: Column | str, fmt: str) -> Column:
    """Format a date with English month names, uppercased for the legacy format."""
    label = date_format(day, fmt)
    return upper(label) if fmt == LEGACY_FORMAT else label
