"""Readers for the landing folder, where the exchange's daily reports arrive as CSV files with headers.

Full reports are stored at the top level. Report slices extracted from archives are stored under
``<archive_id>/<member_no>/``.
"""

import datetime as dt
from collections.abc import Collection
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_xor,
    col,
    lit,
    regexp_replace,
    split,
    struct,
    substring_index,
    xxhash64,
)

from rollwatch.functions.file_names import current_report_date, file_date, report_format
from rollwatch.operators.calendar import day_list
from rollwatch.paths import (
    glob_exists,
    arrow_can_open,
    existing,
    read_first_line,
    literal,
)
from rollwatch.schemas import INPUT_TABLE_SCHEMAS, SLICE_KEY, empty_table
from rollwatch.settings import report_prefix
from rollwatch.sources.files import (
    list_files,
    with_file_metadata,
    decoded_metadata_path,
    split_headers,
)
from rollwatch.sources.slices import list_slice_files, read_slice_chunks
from rollwatch.sources.tables import read_for_parsing, read_table, stream_options

_HEADERS_SCHEMA = pa.schema({"file_name": pa.string(), "header_line": pa.string()})


class LandedDay(NamedTuple):
    """A day's source: slices are used only if there is no full report. ``version`` changes when its files change."""

    from_slices: bool
    version: int


class Landing(NamedTuple):
    """Landed reports: a file listing with each file's ``header_line``, and the data lines."""

    files: DataFrame
    lines: DataFrame

    def without_days(self, days: Collection[dt.date]) -> "Landing":
        """Return a copy that excludes the reports for the given days."""
        return Landing(*(df.filter(~_matches_days(days)) for df in self))


def read_landing(
    spark: SparkSession,
    folder: str,
    only_day: dt.date | None = None,
    skip_days: Collection[dt.date] = (),
) -> Landing:
    """Read the full current-format reports in a folder, opening only the files for the requested days."""
    listing = list_reports(spark, folder, only_day, skip_days)
    paths = [
        literal(f"{folder}/{name}") for (name,) in listing.select("file_name").collect()
    ]
    if not paths:
        return Landing(
            *(
                empty_table(spark, INPUT_TABLE_SCHEMAS[name])
                for name in ("landed_files", "report_lines")
            )
        )
    headers, lines = split_headers(with_file_metadata(spark.read.text(paths)))
    return Landing(
        listing.join(headers.select("file_name", "header_line"), "file_name", "left"),
        lines,
    )


def open_latest_reports(
    spark: SparkSession, folder: str, listing: DataFrame
) -> Landing:
    """Return all files in ``listing``, reading only the one whose name sorts last for each day.

    The lines come straight from the text scan; ``validate_files`` parses and numbers them.
    """
    latest_per_day = listing.groupBy(
        file_date(col("file_name")).alias("trade_date")
    ).agg(F.max("file_name"))
    names = [name for day, name in latest_per_day.collect() if day]
    columns = [names, [read_first_line(spark, f"{folder}/{name}") for name in names]]
    headers = spark.createDataFrame(pa.table(columns, schema=_HEADERS_SCHEMA))
    lines = empty_table(spark, INPUT_TABLE_SCHEMAS["report_lines"])
    if names:
        lines = with_file_metadata(
            spark.read.text([literal(f"{folder}/{name}") for name in names])
        )
    return Landing(
        listing.join(headers, "file_name", "left"),
        lines.drop("size_bytes", "landed_at"),
    )


def list_reports(
    spark: SparkSession,
    folder: str,
    only_day: dt.date | None = None,
    skip_days: Collection[dt.date] = (),
    file_format: str = "current",
) -> DataFrame:
    """List the full reports in the given format for the requested days."""
    day_filter = _matches_days([only_day]) if only_day else ~_matches_days(skip_days)
    pattern = {"current": f"{literal(report_prefix())}*.csv", "legacy": "fo*"}.get(
        file_format, "*"
    )
    return list_files(spark, folder, pattern).filter(
        (report_format(col("file_name")) == file_format) & day_filter
    )


def read_slices(
    spark: SparkSession, folder: str, days: Collection[dt.date]
) -> DataFrame:
    """Read the extracted slices for the given days, in the output format of ``archives.read_member_chunks``.

    Falls back to a Spark text scan if PyArrow cannot open the folder, which is much slower for many small files.
    """
    if arrow_can_open(spark, folder):
        members = (
            list_slice_files(spark, folder)
            .select("file_name", *_member_columns())
            .dropna(subset=SLICE_KEY)
        )
        return read_slice_chunks(
            members.filter(_matches_days(days, col("member_name"))), folder
        )
    text = spark.read.text(_slice_pattern(folder), lineSep="\n").filter(
        _matches_days(days, decoded_metadata_path("file_name"))
    )
    raw_lines = with_file_metadata(text, _slice_path()).withColumn(
        "line_text", regexp_replace("line_text", r"\r\z", "")
    )
    files, lines = split_headers(raw_lines.filter(col("line_text") != ""))
    lines_with_header = lines.join(
        files.select("file_name", "header_line"), "file_name"
    )
    return lines_with_header.select(
        *_member_columns(),
        "header_line",
        (col("line_id") - 2).cast("int").alias("lines_before"),
        array("line_text").alias("lines"),
    ).dropna(subset=SLICE_KEY)


def list_landed_days(spark: SparkSession, folder: str) -> dict[dt.date, LandedDay]:
    """Return the source and version of each day with a current-format report or slices, using only file metadata."""
    files = list_reports(spark, folder)
    report_versions = files.groupBy(current_report_date(col("file_name"))).agg(
        xxhash64(F.max(struct(*files.columns)))
    )
    days = {
        day: LandedDay(False, version) for day, version in report_versions.collect()
    }
    slices = _list_slices(spark, folder).groupBy(
        current_report_date(substring_index("file_name", "/", -1))
    )
    slice_versions = slices.agg(
        bit_xor(xxhash64("file_name", "size_bytes", "modified"))
    )
    days = {
        day: LandedDay(True, version) for day, version in slice_versions.collect()
    } | days
    return {day: landed for day, landed in days.items() if day}


def stream_landing(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a folder's reports as ``with_file_metadata`` rows. A file is never split across micro-batches."""
    report_glob = f"{literal(existing(spark, folder))}/{literal(report_prefix())}*.csv"
    return with_file_metadata(
        spark.readStream.options(**stream_options(files_per_batch)).text(report_glob)
    )


def read_landing_tables(spark: SparkSession, folder: str) -> Landing:
    """Read landed reports from the ``landed_files`` and ``report_lines`` tables."""
    return Landing(
        read_table(spark, folder, "landed_files"),
        read_for_parsing(spark, folder, "report_lines"),
    )


def _matches_days(days: Collection[dt.date], file_name: Column | None = None) -> Column:
    day = current_report_date(col("file_name") if file_name is None else file_name)
    return array_contains(day_list(days), day).eqNullSafe(True)


def _list_slices(spark: SparkSession, folder: str) -> DataFrame:
    if arrow_can_open(spark, folder):
        return list_slice_files(spark, folder)
    schema = {"file_name": "string", "size_bytes": "bigint", "modified": "timestamp"}
    if not glob_exists(spark, _slice_pattern(folder)):
        return empty_table(spark, schema)
    files = spark.read.format("binaryFile").load(_slice_pattern(folder))
    return files.select(_slice_path(), "length", "modificationTime").toDF(*schema)


def _member_columns() -> list[Column]:
    path_parts = split("file_name", "/")
    return [
        path_parts[0].try_cast("bigint").alias("archive_id"),
        lit(None).cast("string").alias("archive_name"),
        lit("ok").alias("archive_status"),
        path_parts[1].try_cast("int").alias("member_no"),
        path_parts[2].alias("member_name"),
    ]


def _slice_pattern(folder: str) -> str:
    return f"{literal(folder)}/{{-,}}[0-9]*/[0-9]*/{literal(report_prefix())}*.csv"


def _slice_path() -> Column:
    return substring_index(decoded_metadata_path("file_path"), "/", -3)
