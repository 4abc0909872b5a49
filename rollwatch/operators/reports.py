"""Parse daily reports into typed quotes and validate them.

A report is accepted or rejected as a whole. The analysis uses stock futures, so one malformed value
on a stock futures line rejects the report. On any other line, the value is set to null.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    concat_ws,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    split,
    substring_index,
    when,
)

from rollwatch.functions.dates import ISO_FORMAT, LONG_LABEL_FORMAT, parse_date
from rollwatch.functions.file_names import current_report_date, legacy_report_date
from rollwatch.functions.text import (
    csv_fields,
    field_indices,
    plain_decimal,
    plain_integer,
)
from rollwatch.operators.futures import STOCK_FUTURE
from rollwatch.operators.lines import with_line_ids, with_block_sequence
from rollwatch.operators.ranking import with_running_counts
from rollwatch.schemas import (
    ARCHIVE_LINE_FIELDS,
    LEGACY_HEADERS,
    QUOTE_FIELDS,
    QUOTES_SCHEMA,
    REPORT_HEADERS,
    SLICE_KEY,
)
from rollwatch.staging import broadcast_if_within_limit, stage_as_table, stage_and_count

# Placeholders that reports use for missing values.
MISSING_VALUES = ("", "NaN")


@dataclass(frozen=True)
class ReportFormat:
    """An exchange report format. Quote columns with no header mapping are set to null."""

    headers: Mapping[str, str]
    expiry_form: str
    date_of_name: Callable[[Column], Column]
    type_codes: Mapping[str, str] = field(default_factory=dict)


# The legacy codes for stock futures, stock options, index futures and index options.
_LEGACY_TYPES = {"F": STOCK_FUTURE, "O": "STO", "IF": "IDF", "IO": "IDO"}

CURRENT_FORMAT = ReportFormat(REPORT_HEADERS, ISO_FORMAT, current_report_date)
LEGACY_FORMAT = ReportFormat(
    LEGACY_HEADERS, LONG_LABEL_FORMAT, legacy_report_date, _LEGACY_TYPES
)


@dataclass(frozen=True)
class ReportValidationResult:
    """The result of validating a batch of reports. All three DataFrames share a single parsing pass."""

    verdicts: DataFrame
    """One row per report, with its ``status`` and its total and malformed line counts."""
    quotes: DataFrame
    """Parsed lines from reports with status ``ok``, with their source locations."""
    quarantine: DataFrame
    """One row per malformed value, with its source location, ``field`` and full ``line_text``."""

    @property
    def rejected(self) -> DataFrame:
        """The rows of ``verdicts`` whose status is not ``ok``."""
        return self.verdicts.filter(col("status") != "ok")


def validate_files(
    files: DataFrame,
    lines: DataFrame,
    latest_only: bool = True,
    report_format: ReportFormat = CURRENT_FORMAT,
) -> ReportValidationResult:
    """Validate landed files, given the file listing and their lines.

    Lines read directly from a text scan have no ``line_id`` and still include the headers. They are
    numbered after parsing, so that only the typed rows are staged.

    A file's status is the first that applies: ``ignored`` (not listed, or not named as a dated
    report), ``superseded`` (another file name for the same date sorts later; only with ``latest_only``),
    ``missing_column``, ``malformed``, ``ok``. A file without lines has a null ``line_count``.
    """
    file_name = col("file_name")
    # This window runs over the file listing (one row per file), never over the lines.
    superseded = (
        file_name < F.max(file_name).over(Window.partitionBy("trade_date"))
        if latest_only
        else lit(False)
    )
    header_results, file_count = stage_and_count(
        _validate_headers(files, file_name, report_format, superseded)
    )
    layouts = broadcast_if_within_limit(
        header_results.select("file_name", "trade_date", "layout"), file_count
    )

    def parse_and_stage(raw_lines: DataFrame) -> DataFrame:
        return stage_as_table(
            _parse_lines(raw_lines.join(layouts, "file_name", "left"), report_format)
        )

    if "line_id" in lines.columns:
        parsed_lines = parse_and_stage(lines)
    else:
        parsed_lines = with_line_ids(
            parse_and_stage(with_block_sequence(lines))
        ).filter(col("line_id") > 1)

    line_stats = parsed_lines.groupBy("file_name").agg(
        *_validation_aggregates("line_id")
    )
    report_stats = (
        header_results.drop("layout")
        .join(line_stats, "file_name", "full")
        .fillna({"status": "ignored"})
    )
    verdicts, report_count = stage_and_count(_finalize_statuses(report_stats))

    valid_files = broadcast_if_within_limit(
        verdicts.filter(col("status") == "ok").select("file_name"), report_count
    )
    quotes = (
        parsed_lines.filter("filled")
        .join(valid_files, "file_name", "left_semi")
        .select(*QUOTES_SCHEMA, "file_name")
    )
    return ReportValidationResult(
        verdicts, quotes, _build_quarantine_rows(parsed_lines, ["file_name", "line_id"])
    )


def validate_members(
    chunks: DataFrame, report_format: ReportFormat = CURRENT_FORMAT
) -> ReportValidationResult:
    """Validate zip archive members, given the chunks from ``sources.archives.read_member_chunks``.

    Members are slices of a report, so none supersedes another, and ``line_id`` continues across a day's
    slices in archive and member order. A ``corrupt`` or ``empty`` archive gets one verdict with that status.
    """
    base_name = substring_index("member_name", "/", -1)
    header_results = _validate_headers(
        chunks, base_name, report_format, superseded=lit(False)
    )
    archive_status = col("archive_status")
    header_results = header_results.withColumn(
        "status", when(archive_status == "ok", col("status")).otherwise(archive_status)
    )

    member_cols = [
        "archive_id",
        "archive_name",
        "member_no",
        "member_name",
        "trade_date",
        "status",
    ]
    lines = header_results.select(
        *member_cols,
        "layout",
        "lines_before",
        posexplode_outer("lines").alias("index", "line_text"),
    )
    lines = lines.withColumn("line_no", col("lines_before") + col("index") + 1).drop(
        "lines_before", "index"
    )
    parsed_lines = stage_as_table(_parse_lines(lines, report_format))
    verdicts, member_count = stage_and_count(
        _finalize_statuses(
            parsed_lines.groupBy(*member_cols).agg(*_validation_aggregates("line_no"))
        )
    )

    valid_slices = verdicts.filter(col("status") == "ok").select(
        *SLICE_KEY, "trade_date", "line_count"
    )
    quotes = assign_slice_line_ids(
        parsed_lines.filter("filled"), valid_slices, member_count
    ).select(*QUOTES_SCHEMA, *ARCHIVE_LINE_FIELDS)
    return ReportValidationResult(
        verdicts,
        quotes,
        _build_quarantine_rows(parsed_lines, list(ARCHIVE_LINE_FIELDS)),
    )


def assign_slice_line_ids(
    lines: DataFrame, slices: DataFrame, max_slices: int
) -> DataFrame:
    """Return the lines in ``slices`` (at most ``max_slices`` slices), with a ``line_id`` that continues across each day's slices."""
    offsets = with_running_counts(
        slices, ["trade_date"], SLICE_KEY, "line_count"
    ).select(*SLICE_KEY, "trade_date", "before")
    joined_df = lines.join(
        broadcast_if_within_limit(offsets, max_slices), [*SLICE_KEY, "trade_date"]
    )
    return joined_df.withColumn("line_id", col("before") + col("line_no")).drop(
        "before"
    )


def _validate_headers(
    reports: DataFrame,
    file_name: Column,
    report_format: ReportFormat,
    superseded: Column,
) -> DataFrame:
    """Validate file names and headers. Reports that pass get their column indices as ``layout``."""
    header = csv_fields(col("header_line"))
    dated_df = reports.withColumns(
        {"trade_date": report_format.date_of_name(file_name), "header": header}
    )
    layout_df = dated_df.withColumn(
        "layout", field_indices(col("header"), report_format.headers.values())
    )
    status = (
        when(col("trade_date").isNull(), "ignored")
        .when(superseded, "superseded")
        .when(array_min("layout") >= 0, "ok")
        .otherwise("missing_column")
    )
    validated_df = layout_df.drop("header", "header_line").withColumn("status", status)
    return validated_df.withColumn("layout", when(col("status") == "ok", col("layout")))


def _parse_lines(lines: DataFrame, report_format: ReportFormat) -> DataFrame:
    """Parse ``line_text`` into typed columns using ``layout``. Only lines with ``bad_fields`` keep their raw text."""
    parsers = {
        "date": lambda raw_value: parse_date(raw_value, report_format.expiry_form),
        "double": plain_decimal,
        "bigint": plain_integer,
    }
    raw_cols, parse_errors = {}, []
    typed_cols = {
        name: lit(None).cast(data_type)
        for name, data_type in QUOTE_FIELDS.items()
        if name not in report_format.headers
    }
    for index, (name, header) in enumerate(report_format.headers.items()):
        cell = get("cells", get("layout", index))
        raw_cols[header] = when(~cell.isin(*MISSING_VALUES), cell)
        raw_value = col(header)
        if parser := parsers.get(QUOTE_FIELDS[name]):
            typed_cols[name] = parser(raw_value)
            parse_errors.append(when(raw_value.isNotNull() & isnull(name), header))
        else:
            typed_cols[name] = raw_value

    line = col("line_text")
    parsed_lines = (
        lines.withColumns(
            {"cells": when(isnotnull("layout"), csv_fields(line)), "filled": line != ""}
        )
        .withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn("bad_fields", nullif(concat_ws(",", *parse_errors), lit("")))
        .withColumn("line_text", when(isnotnull("bad_fields"), line))
        .drop("cells", "layout", *raw_cols)
    )
    type_codes = dict(report_format.type_codes)
    return (
        parsed_lines.replace(type_codes, subset="instrument_type")
        if type_codes
        else parsed_lines
    )


def _validation_aggregates(line_number_col: str) -> list[Column]:
    is_malformed = isnotnull("bad_fields")
    is_stock_future = col("instrument_type").eqNullSafe(STOCK_FUTURE)
    return [
        count_if("filled").alias("line_count"),
        count_if(is_malformed & is_stock_future).alias("bad_stf_lines"),
        count_if(is_malformed & ~is_stock_future).alias("bad_other_lines"),
        F.min(when(is_malformed & is_stock_future, col(line_number_col))).alias(
            "first_bad_line_id"
        ),
    ]


def _finalize_statuses(report_stats: DataFrame) -> DataFrame:
    """Reject reports with malformed stock futures lines, and null the error metrics of unparsed reports."""
    is_parsed = col("status") == "ok"
    error_metrics = {
        name: when(is_parsed, col(name))
        for name in ("bad_stf_lines", "bad_other_lines", "first_bad_line_id")
    }
    status = when(is_parsed & (col("bad_stf_lines") > 0), "malformed").otherwise(
        col("status")
    )
    return report_stats.withColumns({**error_metrics, "status": status})


def _build_quarantine_rows(
    parsed_lines: DataFrame, location_cols: Sequence[str]
) -> DataFrame:
    return parsed_lines.select(
        *location_cols, explode(split("bad_fields", ",")).alias("field"), "line_text"
    )
