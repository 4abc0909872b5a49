"""Tests that rerunning a job after a correction or an incremental delivery matches a single fresh run."""

import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from rollwatch import commands
from rollwatch.jobs.history import backfill_from_archives, history_table
from rollwatch.jobs.ingest import load_archives, quotes_table
from rollwatch.jobs.refresh import Warehouse
from rollwatch.plans.ingestion.queries import load_daily_reports
from rollwatch.schemas import CURVE_HEADERS
from tests.awkward import report_name, build_zip_archive
from tests.support import (
    assert_same_rows,
    day,
    read_data_files,
    make_df,
    read_table_rows,
    collect_sorted_tuples,
    write_tables,
)
from tests.worked_day import HEADER, REPORT, RISERS_ONLY


@pytest.mark.parametrize(
    "correction", [HEADER, REPORT.replace("STF", "IDF")], ids=["no lines", "no futures"]
)
def test_empty_correction_removes_stale_rows_and_date_is_reprocessed(
    spark, tmp_path, correction
):
    landing = str(tmp_path)
    history = history_table(spark, f"{tmp_path}/history")
    curves = tmp_path / "curves"
    (tmp_path / report_name("20260408")).write_text(RISERS_ONLY)
    for revision, text in enumerate([REPORT, correction]):
        (tmp_path / report_name("20260409", revision)).write_text(text)
        commands.history(spark, landing, history.path, rebuild=True)
        commands.curves(spark, landing, str(curves))

    assert history.days() == [day("2026-04-08")] and history.read().count() == 2
    (report,) = read_data_files(curves / "trade_date=2026-04-09").values()
    assert report.decode().splitlines() == [",".join(CURVE_HEADERS.values())]

    (tmp_path / report_name("20260409", 2)).write_text(RISERS_ONLY)
    commands.history(spark, landing, history.path)
    assert (
        history.days() == [day("2026-04-08"), day("2026-04-09")]
        and history.read().count() == 4
    )


def test_empty_latest_report_clears_quotes_partition(spark, tmp_path):
    files = [
        {"file_name": report_name("20260409", revision), "header_line": HEADER}
        for revision in (0, 1)
    ]
    lines = [(1, files[0]["file_name"], REPORT.splitlines()[1])]
    table = quotes_table(spark, str(tmp_path / "quotes"))
    for file_count, expected_count in (1, 1), (2, 0):
        tables = write_tables(
            tmp_path / str(file_count),
            landed_files=files[:file_count],
            report_lines=lines,
        )
        load_daily_reports(spark, tables, table.path)
        assert table.read().count() == expected_count


@pytest.mark.parametrize(
    ("load", "table_at"),
    [(load_archives, quotes_table), (backfill_from_archives, history_table)],
)
def test_incremental_loads_merge_and_deduplicate_report_slices(
    spark, tmp_path, load, table_at
):
    lines = REPORT.splitlines()[1:]
    slices = [
        (
            n,
            "day.zip",
            build_zip_archive(
                (report_name("20260409"), "\n".join([HEADER, *lines[n::3]]))
            ),
        )
        for n in range(3)
    ]
    full_table, incremental_table = (
        table_at(spark, str(tmp_path / name)) for name in ("at_once", "in_turn")
    )
    load(make_df(spark, "report_zips", slices), full_table)
    for batch in slices[1:], slices[:2]:
        load(make_df(spark, "report_zips", batch), incremental_table)
    assert collect_sorted_tuples(incremental_table.read()) == collect_sorted_tuples(
        full_table.read()
    )


def test_late_slice_does_not_overwrite_full_report(spark, tmp_path):
    table = quotes_table(spark, str(tmp_path / "quotes"))
    (tmp_path / report_name("20260409")).write_text(REPORT)
    commands.load(spark, str(tmp_path), table.path)
    before = collect_sorted_tuples(table.read())
    load_archives(
        make_df(
            spark,
            "report_zips",
            [
                (
                    1,
                    "late.zip",
                    build_zip_archive((report_name("20260409"), RISERS_ONLY)),
                )
            ],
        ),
        table,
    )
    assert collect_sorted_tuples(table.read()) == before
    assert collect_sorted_tuples(
        commands.findings(spark, table.path, "skipped_members"), "archive_id"
    ) == [(1,)]


def test_refresh_from_unpacked_files_matches_refresh_from_archives(
    spark, awkward, tmp_path
):
    zips = tmp_path / "zips"
    landing = str(tmp_path / "landing")
    zips.mkdir()
    for archive in read_table_rows(awkward, "report_zips"):
        (zips / f"{archive['archive_id']}.zip").write_bytes(archive["zip_bytes"] or b"")
    direct, unpacked = (
        Warehouse(spark, str(tmp_path / name)) for name in ("direct", "unpacked")
    )

    commands.refresh(spark, str(zips), direct.path, kind="archives")
    commands.unpack(spark, str(zips), landing)
    commands.refresh(spark, landing, unpacked.path)

    assert len(direct.history.days()) == 2
    assert_same_rows(unpacked.overview(), direct.overview())
    assert read_data_files(unpacked.picks.lists_path) == read_data_files(
        direct.picks.lists_path
    )


def test_refresh_skips_unchanged_and_superseded_files_and_can_publish_sheet(
    spark, tmp_path, monkeypatch
):
    opened_paths, read_text = [], DataFrameReader.text
    monkeypatch.setattr(
        DataFrameReader,
        "text",
        lambda reader, paths: opened_paths.extend(paths) or read_text(reader, paths),
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def refresh_and_list_reads(reports: dict[str, str], **options) -> list[str]:
        for name, text in reports.items():
            (tmp_path / name).write_text(text)
        opened_paths.clear()
        commands.refresh(spark, str(tmp_path), warehouse.path, **options)
        return sorted(Path(path).name for path in opened_paths)

    superseded = report_name("20260408")
    first = report_name("20260408", 1)
    second = report_name("20260409")
    assert refresh_and_list_reads(
        dict.fromkeys([superseded, first, second], REPORT)
    ) == [first, second]
    assert refresh_and_list_reads({second: RISERS_ONLY}) == [second]
    assert refresh_and_list_reads({}, top=1, sheet=True) == []
    assert collect_sorted_tuples(warehouse.daily_counts()) == [
        (day("2026-04-08"), 7, 1, 1),
        (day("2026-04-09"), 7, 1, 0),
    ]

    sheet = tmp_path / "warehouse/sheet"
    parts = [
        (sheet / name).read_text()
        for name in json.loads((sheet / "current.json").read_text())["files"]
    ]
    assert parts[0].splitlines()[1] == "AAA,102.0,0.98,1.46,102.0,0.98,1.46"
    assert collect_sorted_tuples(
        commands.pick_dates(spark, warehouse.picks.lists_path), "date_pos", "trade_date"
    ) == [
        (1, day("2026-04-09")),
        (2, day("2026-04-08")),
    ]
    assert [
        row[:3]
        for row in collect_sorted_tuples(
            commands.summary(spark, warehouse.history.path, "a", 1)
        )
    ] == [
        ("all", 7, 2),
        ("view", 1, 1),
    ]
