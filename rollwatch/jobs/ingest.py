"""Ingest daily reports from a landing folder or zip archives into a typed quotes table."""

import datetime as dt
from collections.abc import Collection, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, substring_index

from rollwatch.functions.file_names import current_report_date, legacy_report_date
from rollwatch.operators.calendar import distinct_days, on_days
from rollwatch.operators.reports import (
    LEGACY_FORMAT,
    ReportValidationResult,
    validate_files,
    validate_members,
    assign_slice_line_ids,
)
from rollwatch.schemas import (
    ARCHIVE_LINE_FIELDS,
    ARCHIVED_QUOTES_SCHEMA,
    QUOTES_SCHEMA,
    SLICE_KEY,
    empty_table,
)
from rollwatch.sinks.files import unpack_archives
from rollwatch.sinks.findings import record_findings
from rollwatch.sinks.tables import DayTable
from rollwatch.sources.archives import read_member_chunks
from rollwatch.sources.landing import (
    Landing,
    list_landed_days,
    list_reports,
    open_latest_reports,
    read_slices,
)
from rollwatch.staging import stage_as_table, stage_and_count

_STORED_QUOTES = {**QUOTES_SCHEMA, **ARCHIVE_LINE_FIELDS, "legacy": "boolean"}


class ReportedQuotes(NamedTuple):
    """Parsed ``quotes`` and the ``days`` their reports cover, including days that produced no rows."""

    quotes: DataFrame
    days: Collection[dt.date] = ()


def quotes_table(spark: SparkSession, path: str) -> DayTable:
    """Return the quotes table, which includes slice lineage (archive, member, line) and a ``legacy`` flag."""
    return DayTable(spark, path, _STORED_QUOTES, key="line_id")


def validate_reports(landing: Landing, output_path: str) -> DataFrame:
    """Validate every non-empty file and quarantine malformed values under ``output_path``."""
    validation = validate_files(*landing)
    record_findings(validation.quarantine, output_path, "malformed_values")
    return validation.verdicts.filter(isnotnull("line_count")).select(
        "file_name",
        "status",
        "line_count",
        "bad_stf_lines",
        "bad_other_lines",
        "first_bad_line_id",
    )


def ingest_reports(landing: Landing, output_path: str) -> DataFrame:
    """Return the quotes from each day's latest report, recording rejected files and reasons under ``output_path``."""
    validation = validate_files(*landing)
    record_findings(validation.rejected, output_path, "rejected_files")
    return validation.quotes.select(*QUOTES_SCHEMA)


def ingest_folder(
    spark: SparkSession,
    folder: str,
    output_path: str,
    only_day: dt.date | None = None,
    skip_days: Collection[dt.date] = (),
) -> ReportedQuotes:
    """Read each day's quotes from its latest full report in a landing folder, falling back to its unpacked slices.

    Only those files are opened, and only for the requested days.
    """
    landed_days = list_landed_days(spark, folder)
    requested_days = (
        {only_day}.intersection(landed_days)
        if only_day
        else set(landed_days).difference(skip_days)
    )
    listing = list_reports(spark, folder, only_day, skip_days)
    quotes = ingest_reports(open_latest_reports(spark, folder, listing), output_path)
    if sliced_days := [day for day in requested_days if landed_days[day].from_slices]:
        validation = validate_members(read_slices(spark, folder, sliced_days))
        record_findings(validation.rejected, output_path, "rejected_members")
        quotes = quotes.unionByName(validation.quotes, allowMissingColumns=True)
    return ReportedQuotes(quotes, requested_days)


def load_reports(landing: Landing, table: DayTable) -> DataFrame:
    """Overwrite each reported day in the quotes table with its latest report and return the loaded rows."""
    report_dates = landing.files.select(
        current_report_date(col("file_name")).alias("trade_date")
    )
    return store_quotes(
        ReportedQuotes(
            ingest_reports(landing, table.path), table.revisited_days(report_dates)
        ),
        table,
    )


def store_quotes(reported: ReportedQuotes, table: DayTable) -> DataFrame:
    """Overwrite the reported days and return their rows. A day with no new rows keeps only its legacy rows."""
    existing_days = set(reported.days).intersection(table.days())
    table.replace_days(
        _to_storage_schema(reported.quotes),
        existing_days and _non_legacy_days(table, existing_days),
    )
    return reported.quotes


def unpack_delivery(archives: DataFrame, folder: str) -> DataFrame:
    """Unpack archives into ``folder``, record corrupt archives and renamed members, and return the manifest."""
    manifest = unpack_archives(archives, folder)
    corrupt_archives = manifest.filter(col("status") == "corrupt").select(
        "archive_id", "archive_name"
    )
    record_findings(corrupt_archives, folder, "corrupt_archives")
    record_findings(
        manifest.filter("renamed").select(*SLICE_KEY, "member_name", "path"),
        folder,
        "renamed_members",
    )
    return manifest


def ingest_archives(archives: DataFrame, output_path: str) -> DataFrame:
    """Parse quotes from archives, recording unreadable archives and rejected members under ``output_path``."""
    validation = validate_members(read_member_chunks(archives))
    record_findings(validation.rejected, output_path, "rejected_members")
    return validation.quotes


def load_archives(archives: DataFrame, table: DayTable) -> DataFrame:
    """Upsert a bulk delivery's slices into the quotes table and return the loaded rows."""
    quotes = ingest_archives(archives, table.path)
    _store_slices(quotes, table)
    return quotes.select(*ARCHIVED_QUOTES_SCHEMA)


def check_legacy_members(chunks: DataFrame) -> ReportValidationResult:
    """Validate the legacy reports in the output of ``read_member_chunks``."""
    return validate_members(
        chunks.filter(
            isnull(current_report_date(substring_index("member_name", "/", -1)))
        ),
        LEGACY_FORMAT,
    )


def check_landed_legacy(
    spark: SparkSession, folder: str, skip_days: Collection[dt.date]
) -> ReportValidationResult:
    """Validate the legacy reports in a landing folder without opening those for ``skip_days``."""
    landing = open_latest_reports(spark, folder, legacy_files(spark, folder, skip_days))
    return validate_files(*landing, report_format=LEGACY_FORMAT)


def legacy_files(
    spark: SparkSession, folder: str, skip_days: Collection[dt.date]
) -> DataFrame:
    """List the legacy reports in a landing folder, excluding ``skip_days``."""
    listing = list_reports(spark, folder, file_format="legacy")
    dated_files = listing.withColumn("trade_date", legacy_report_date(col("file_name")))
    return dated_files.filter(~on_days(skip_days)).drop("trade_date")


def load_legacy(
    sources: Mapping[str, ReportValidationResult],
    table: DayTable,
    covered_days: Collection[dt.date] = (),
) -> DataFrame:
    """Backfill the quotes table from legacy reports and return all legacy rows, tagged with their ``source``.

    Legacy rows have a close and open interest but no previous close, so they feed curves and history but
    not the screen, and are used only as a fallback. A day is ``legacy_only`` if no accepted current-format
    report covers it, in this table or in ``covered_days``. It is ``loaded`` from the first source that has it.
    """
    source_dfs, backfilled_days = [], set()
    for source, validation in sources.items():
        is_sliced = "archive_id" in validation.quotes.columns
        record_findings(
            validation.rejected,
            table.path,
            "rejected_members" if is_sliced else "rejected_files",
        )
        candidate_days = set(distinct_days(validation.quotes)).difference(covered_days)
        legacy_only_days = candidate_days.difference(
            _non_legacy_days(table, candidate_days)
        )

        backfill_quotes = validation.quotes.filter(
            on_days(legacy_only_days - backfilled_days)
        )
        if is_sliced:
            _store_slices(backfill_quotes, table, legacy=True)
        else:
            table.replace_days(_to_storage_schema(backfill_quotes, legacy=True))
        audit_columns = {
            "source": lit(source),
            "legacy_only": on_days(legacy_only_days),
            "loaded": on_days(legacy_only_days - backfilled_days),
        }
        source_dfs.append(
            _to_storage_schema(validation.quotes)
            .drop("legacy")
            .withColumns(audit_columns)
        )
        backfilled_days |= legacy_only_days
    return reduce(DataFrame.unionByName, source_dfs)


def _store_slices(quotes: DataFrame, table: DayTable, legacy: bool = False) -> None:
    """Upsert slices, merging them with the existing slices of the same day and format.

    A redelivered slice replaces its previous version. Days loaded from a full report are left unchanged,
    and their slices are recorded as skipped.
    """
    rows = _to_storage_schema(quotes, legacy)
    if days := table.revisited_days(quotes):
        existing_rows = table.read(days).filter(_is_legacy() == legacy)
        has_full_report = on_days(
            distinct_days(existing_rows.filter(isnull("archive_id")))
        )
        incoming_slices = quotes.select(*SLICE_KEY, "trade_date").distinct()
        record_findings(
            incoming_slices.filter(has_full_report), table.path, "skipped_members"
        )
        rows = stage_as_table(
            existing_rows.join(incoming_slices, SLICE_KEY, "left_anti")
            .unionByName(rows)
            .filter(~has_full_report)
        )
        slice_counts = rows.groupBy(*SLICE_KEY, "trade_date").agg(
            count("*").alias("line_count")
        )
        rows = assign_slice_line_ids(rows, *stage_and_count(slice_counts))
    table.replace_days(rows)


def _to_storage_schema(quotes: DataFrame, legacy: bool = False) -> DataFrame:
    aligned_quotes = empty_table(quotes.sparkSession, _STORED_QUOTES).unionByName(
        quotes, allowMissingColumns=True
    )
    return aligned_quotes.withColumn("legacy", lit(legacy)).select(*_STORED_QUOTES)


def _non_legacy_days(table: DayTable, days: Collection[dt.date]) -> list[dt.date]:
    return distinct_days(table.read(days).filter(~_is_legacy()))


def _is_legacy() -> Column:
    return col("legacy").eqNullSafe(True)
