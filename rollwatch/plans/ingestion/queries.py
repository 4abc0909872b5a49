"""Named queries that ingest reports and audit landed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollwatch.functions.dates import Day, as_date
from rollwatch.functions.file_names import report_format
from rollwatch.jobs import ingest
from rollwatch.operators import coverage
from rollwatch.operators.calendar import distinct_days
from rollwatch.operators.reports import LEGACY_FORMAT, validate_files, validate_members
from rollwatch.sources.archives import read_member_chunks
from rollwatch.sources.landing import read_landing_tables
from rollwatch.sources.tables import read_for_parsing, read_table
from rollwatch.staging import new_staging_path, stage_as_table


def load_daily_reports(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load each day's latest landed report into a typed quotes table, resolving columns by name."""
    table = ingest.quotes_table(spark, output or new_staging_path(spark, "quotes"))
    return ingest.load_reports(read_landing_tables(spark, tables), table)


def validate_daily_reports(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return each pending report's validation status and any failure reason, and quarantine malformed values."""
    return ingest.validate_reports(
        read_landing_tables(spark, tables),
        output or new_staging_path(spark, "validation"),
    )


def unpack_report_archives(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Extract a bulk delivery and return a manifest covering each member's bytes and any empty or corrupt archives."""
    archives = read_for_parsing(spark, tables, "report_zips")
    return ingest.unpack_delivery(
        archives, output or new_staging_path(spark, "unpacked")
    ).drop("path", "renamed")


def load_zipped_reports(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load a bulk delivery of zipped report slices into a typed quotes table without extracting it first."""
    table = ingest.quotes_table(spark, output or new_staging_path(spark, "quotes"))
    return ingest.load_archives(read_for_parsing(spark, tables, "report_zips"), table)


def load_legacy_reports(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Parse landed and zipped legacy-format reports into quotes and load the dates no other report covers."""
    landing = read_landing_tables(spark, tables)
    legacy_files = landing.files.filter(report_format(col("file_name")) == "legacy")
    lines = read_for_parsing(spark, tables, "legacy_lines")
    sources = {
        "landed_files": validate_files(legacy_files, lines, report_format=LEGACY_FORMAT)
    }
    covered_days = {
        *distinct_days(read_table(spark, tables, "daily_quotes")),
        *distinct_days(validate_files(*landing).quotes),
    }
    for archive_table in "legacy_zips", "report_zips":
        chunks = stage_as_table(
            read_member_chunks(read_for_parsing(spark, tables, archive_table))
        )
        sources[archive_table] = ingest.check_legacy_members(chunks)
        covered_days.update(distinct_days(validate_members(chunks).quotes))
    return ingest.load_legacy(
        sources,
        ingest.quotes_table(spark, output or new_staging_path(spark, "quotes")),
        covered_days,
    )


def landing_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """List the landed files with their format, trading day and arrival delay."""
    return coverage.landing_inventory(read_table(spark, tables, "landed_files"))


def unprocessed_files(spark: SparkSession, tables: str) -> DataFrame:
    """Select one source file for each landed date that is missing from the history."""
    history = read_table(spark, tables, "premium_store")
    return coverage.unprocessed_files(
        read_table(spark, tables, "landed_files"), history
    )


def backfill_manifest(
    spark: SparkSession,
    tables: str,
    start: Day = "2025-10-01",
    end: Day = "2026-04-17",
    weekends: bool = False,
) -> DataFrame:
    """List the weekdays with no landed report and each report's expected location in the exchange's archive."""
    files = read_table(spark, tables, "landed_files")
    return coverage.backfill_manifest(files, as_date(start), as_date(end), weekends)


def coverage_audit(
    spark: SparkSession,
    tables: str,
    as_of: Day = "2026-04-17",
    days: int = coverage.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Return the ingestion status of each weekday up to ``as_of``, flagging those in the refresh lookback window."""
    table_names = ("landed_files", "daily_quotes", "report_lines", "premium_store")
    return coverage.coverage_audit(
        *(read_table(spark, tables, name) for name in table_names), as_date(as_of), days
    )


def coverage_summary(
    spark: SparkSession,
    tables: str,
    as_of: Day = "2026-04-17",
    days: int = coverage.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Count the audited weekdays by status, overall and within the lookback window."""
    return coverage.coverage_summary(coverage_audit(spark, tables, as_of, days))
