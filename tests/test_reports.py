"""Tests for loading and validating landed reports."""

import pytest

from rollwatch import commands
from rollwatch.jobs.ingest import quotes_table
from rollwatch.operators.reports import validate_files
from rollwatch.plans.ingestion import queries
from rollwatch.schemas import QUOTE_FIELDS, QUOTES_SCHEMA
from rollwatch.settings import LEGACY_SUFFIX, REPORT_PREFIX
from rollwatch.sinks.findings import read_findings
from rollwatch.sources.landing import read_landing
from tests import by_hand
from tests.awkward import report_name
from tests.support import (
    assert_same_rows,
    day,
    write_landing_files,
    overriding,
    records,
    collect_sorted_tuples,
)
from tests.worked_day import HEADER, REPORT


def test_load_matches_reference_parser(spark, tables, tmp_path):
    loaded_df = queries.load_daily_reports(spark, tables, str(tmp_path))
    expected = by_hand.parse_landed_quotes(tables)

    assert expected and dict(loaded_df.dtypes) == QUOTES_SCHEMA
    assert_same_rows(loaded_df, expected)
    assert_same_rows(
        quotes_table(spark, str(tmp_path)).read().select(*QUOTES_SCHEMA), expected
    )
    file_statuses = {
        (report["file_name"], report["status"])
        for report in by_hand.parse_landed_reports(tables)
    }
    rejected = collect_sorted_tuples(
        read_findings(spark, str(tmp_path), "rejected_files"), "file_name", "status"
    )
    assert {
        file_status for file_status in file_statuses if file_status[1] != "ok"
    } <= set(rejected)


def test_validation_reports_file_status_and_quarantines_malformed_values(
    spark, tables, any_size, tmp_path
):
    expected_results, expected_quarantine = [], []
    for report in by_hand.parse_landed_reports(tables):
        malformed = [
            (quote, invalid_fields)
            for quote, invalid_fields in zip(report["quotes"], report["faults"])
            if invalid_fields
        ]
        futures_line_ids = [
            quote["line_id"]
            for quote, _ in malformed
            if quote["instrument_type"] == "STF"
        ]
        findings = (
            len(futures_line_ids),
            len(malformed) - len(futures_line_ids),
            min(futures_line_ids, default=None),
        )
        was_parsed = report["status"] in ("ok", "malformed")
        result = (report["file_name"], report["status"], report["line_count"])
        expected_results.append(
            result + (findings if was_parsed else (None, None, None))
        )
        expected_quarantine += [
            (report["file_name"], quote["line_id"], field)
            for quote, invalid_fields in malformed
            for field in invalid_fields
        ]

    assert collect_sorted_tuples(
        queries.validate_daily_reports(spark, tables, str(tmp_path))
    ) == sorted(expected_results)
    assert {result[1] for result in expected_results} == {
        "ok",
        "malformed",
        "missing_column",
        "superseded",
        "ignored",
    }
    quarantine_df = read_findings(spark, str(tmp_path), "malformed_values")
    assert collect_sorted_tuples(
        quarantine_df, "file_name", "line_id", "field"
    ) == sorted(expected_quarantine)


def test_folder_load_matches_table_load_and_is_idempotent(spark, awkward, tmp_path):
    landing = write_landing_files(awkward, tmp_path / "landing")
    table_path = str(tmp_path / "quotes")
    commands.load(spark, landing, table_path)
    commands.load(spark, landing, table_path)

    columns = ["trade_date", *QUOTE_FIELDS]
    expected = [
        {name: quote[name] for name in columns}
        for quote in by_hand.parse_landed_quotes(awkward)
    ]
    stored_df = spark.read.parquet(table_path)
    assert_same_rows(stored_df.filter("NOT legacy").select(*columns), expected)
    assert collect_sorted_tuples(
        stored_df.filter("legacy"), "trade_date", "close_px"
    ) == [(day("2026-03-04"), 1.5)]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [f"line {number}" if number % 7 else "" for number in range(2, 400)]
    names = [
        report_name("20260409"),
        "DayReport_FO_20260410 (copy) [1]{a,b}* 100%+.csv",
    ]
    for name in names:
        (tmp_path / name).write_bytes(
            "\r\n".join(["\N{BYTE ORDER MARK}header", *lines, ""]).encode()
        )

    with overriding(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        landing = read_landing(spark, str(tmp_path))

    assert collect_sorted_tuples(landing.files, "file_name", "header_line") == [
        (name, "header") for name in names
    ]
    expected = [
        (name, number, text) for name in names for number, text in enumerate(lines, 2)
    ]
    assert (
        collect_sorted_tuples(landing.lines, "file_name", "line_id", "line_text")
        == expected
    )


def test_reads_only_requested_dates(spark, tmp_path):
    for date_str in ("20260408", "20260409", "20260410"):
        (tmp_path / report_name(date_str)).write_text(REPORT)

    def read_dates(**filters):
        landing = read_landing(spark, str(tmp_path), **filters)
        assert collect_sorted_tuples(
            landing.files, "file_name"
        ) == collect_sorted_tuples(landing.lines.select("file_name").distinct())
        return [
            name[19:27] for (name,) in collect_sorted_tuples(landing.files, "file_name")
        ]

    assert read_dates(only_day=day("2026-04-09")) == ["20260409"]
    assert read_dates(skip_days=[day("2026-04-09")]) == ["20260408", "20260410"]


def test_line_truncated_in_quoted_field_keeps_partial_value(spark, tmp_path):
    (tmp_path / report_name("20260409")).write_text(
        f'{HEADER}\n2026-04-09,STF,AAA,2026-04-28,"AAA, ""adj\n'
    )
    (quote,) = records(validate_files(*read_landing(spark, str(tmp_path))).quotes)
    assert (quote["contract"], quote["close_px"]) == ('AAA, "adj', None)


def test_report_file_names_are_configurable(spark, tmp_path):
    for name in ("Close_20260409.csv", "fo08APR2026.txt", report_name("20260407")):
        (tmp_path / name).write_text(REPORT)

    with overriding(spark, {REPORT_PREFIX: "Close_", LEGACY_SUFFIX: ".txt"}):
        inventory = collect_sorted_tuples(
            commands.inventory(spark, str(tmp_path)), "file_format", "trade_date"
        )
        statuses = collect_sorted_tuples(
            commands.validate(spark, str(tmp_path), str(tmp_path / "out")),
            "file_name",
            "status",
        )

    assert inventory == [
        ("current", day("2026-04-09")),
        ("legacy", day("2026-04-08")),
        ("other", None),
    ]
    assert statuses == [("Close_20260409.csv", "ok")]


def test_landing_folder_without_top_level_reports_loads_no_data(spark, tmp_path):
    (tmp_path / "older").mkdir()
    (tmp_path / "older" / report_name("20260409")).write_text(REPORT)
    commands.load(spark, str(tmp_path), str(tmp_path / "quotes"))
    assert quotes_table(spark, str(tmp_path / "quotes")).days() == []


def test_missing_landing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_landing(spark, str(tmp_path / "nowhere"))
