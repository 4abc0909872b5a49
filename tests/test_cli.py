"""Tests for the command-line interface."""

import pytest

from rollwatch.cli import build_parser, main
from tests.awkward import report_name, build_zip_archive
from tests.support import day, read_data_files, collect_sorted_tuples
from tests.worked_day import REPORT


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a CLI command and collects the selected columns of its saved output."""

    def run_and_collect(*args, columns=()):
        output_dir = str(tmp_path_factory.mktemp("result") / "rows")
        main([*map(str, args), "--save", output_dir])
        return collect_sorted_tuples(spark.read.parquet(output_dir), *columns)

    return run_and_collect


def test_end_to_end_from_landed_reports_to_dashboard_tables(run, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    history_dir = tmp_path / "warehouse/history"
    landing_dir.mkdir()
    (landing_dir / report_name("20260407")).write_text(REPORT)
    main(["refresh", str(landing_dir), str(tmp_path / "warehouse"), "--top", "1"])
    (landing_dir / report_name("20260408")).write_text("")
    (landing_dir / report_name("20260409")).write_text(REPORT)

    main(["show-picks", str(tmp_path / "warehouse/picks/bundle.json")])
    assert "|AAA   |93.3 " in capsys.readouterr().out
    grid = run(
        "grid",
        history_dir,
        "--sort-by",
        "next_current",
        "--no-descending",
        columns=["row_pos", "symbol"],
    )
    assert grid[0] == (1, "BBB")
    coverage = run(
        "coverage",
        landing_dir,
        history_dir,
        "--as-of",
        "20260409",
        "--days",
        "2",
        columns=["trade_date", "status"],
    )
    assert coverage == [
        (day("2026-04-06"), "no_data"),
        (day("2026-04-07"), "existing"),
        (day("2026-04-08"), "unreadable"),
        (day("2026-04-09"), "new"),
    ]
    main(["export-sheet", str(history_dir), str(tmp_path / "sheet")])
    assert b"\nAAA,102.0,0.98,1.46\n" in b"".join(
        read_data_files(tmp_path / "sheet").values()
    )


def test_findings_command_lists_rejected_files(run, tmp_path):
    (tmp_path / report_name("20260409")).write_text(REPORT)
    main(["load", str(tmp_path), str(tmp_path / "quotes")])
    assert run("findings", tmp_path / "quotes") == []

    (tmp_path / report_name("20260410")).write_text("")
    main(["load", str(tmp_path), str(tmp_path / "quotes")])
    findings = run("findings", tmp_path / "quotes", columns=["file_name", "status"])
    assert findings == [(report_name("20260410"), "missing_column")]


def test_manifest_accepts_date_range_and_weekends_flag(run, tmp_path):
    def get_missing_days(*args) -> list[int]:
        return [
            trade_date.day
            for (trade_date,) in run(
                "manifest", tmp_path, *args, columns=["trade_date"]
            )
        ]

    assert get_missing_days("20260410", "20260413") == [10, 13]
    assert get_missing_days("20260410", "20260413", "--weekends") == [10, 11, 12, 13]
    assert get_missing_days("20260413", "20260410") == []


def test_zip_archives_can_be_unpacked_or_screened_directly(run, tmp_path):
    zip_dir = tmp_path / "zips"
    zip_dir.mkdir()
    (zip_dir / "day.zip").write_bytes(
        build_zip_archive((report_name("20260409"), REPORT))
    )
    assert run(
        "unpack", zip_dir, tmp_path / "unpacked", columns=["archive_name", "status"]
    ) == [("day.zip", "ok")]
    picks = run(
        "screen",
        zip_dir,
        tmp_path / "picks",
        "--kind",
        "archives",
        "--top",
        "1",
        columns=["side", "symbol"],
    )
    assert picks == [("long", "AAA"), ("short", "CCC")]


def test_named_query_accepts_parameters_as_options(run, awkward):
    rows = run(
        "query",
        "history_search",
        awkward,
        "--texts",
        "b&",
        "--days",
        "0",
        "--measures",
        columns=["symbol"],
    )
    assert set(rows) == {("B&B",)}


@pytest.mark.parametrize(
    "arguments",
    ["query tomorrows_prices tables", "screen landing picks --day 2026-13-01"],
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        build_parser().parse_args(arguments.split())


def test_missing_table_path_exits_without_writing_output(spark, tmp_path):
    with pytest.raises(SystemExit, match="typo does not exist"):
        main(["export-sheet", str(tmp_path / "typo"), str(tmp_path / "sheet")])
    assert read_data_files(tmp_path) == {}
