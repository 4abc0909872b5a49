"""The roll-premium report."""

import csv
import logging

import pytest

from rollwatch import commands
from rollwatch.jobs import curves as jobs
from rollwatch.plans.curves import queries
from tests.awkward import report_name
from tests.support import day, read_data_files, make_df, collect_sorted_tuples
from tests.worked_day import REPORT


def test_report_matches_worked_example(spark, tmp_path, caplog):
    (tmp_path / report_name("20260409")).write_text(REPORT)
    with caplog.at_level(logging.INFO, "rollwatch"):
        commands.curves(spark, str(tmp_path), str(tmp_path / "out"), day="20260409")

    ((path, report),) = read_data_files(tmp_path / "out").items()
    assert path.startswith("trade_date=2026-04-09/")
    assert report.decode().splitlines() == [
        "TckrSymb,M1_Contract,M1_Close,M2_Contract,M2_Close,M2_vs_M1_pct,M3_Contract,M3_Close,M3_vs_M2_pct",
        "FFF,FFF26APRFUT,10.0,FFF26MAYFUT,10.1,1.0,,,",
        "AAA,AAA26APRFUT,102.0,AAA26MAYFUT,103.0,0.98,AAA26JUNFUT,104.5,1.46",
        "BBB,BBB26APRFUT,204.0,BBB26MAYFUT,201.0,-1.47,,,",
        "CCC,CCC26APRFUT,48.0,CCC26MAYFUT,,,CCC26JUNFUT,49.0,",
        "DDD,DDD26APRFUT,799.0,,,,,,",
        "EEE,EEE26APRFUT,99999.0,,,,,,",
        "GGG,GGG26APRFUT,19.0,,,,,,",
        "HHH,HHH26APRFUT,,,,,,,",
    ]
    assert "2026-04-09: 8 stocks in the roll-premium report" in caplog.messages


def test_rerun_overwrites_multi_file_partition_in_rank_order(
    spark, awkward, oversized, tmp_path
):
    queries.roll_premium_curves(spark, awkward, str(tmp_path))
    other_partition_files = {
        path for path in read_data_files(tmp_path) if "2026-01-23" not in path
    }
    curves = queries.roll_premium_snapshot(spark, awkward, "2026-01-23", str(tmp_path))

    parts = read_data_files(tmp_path / "trade_date=2026-01-23").values()
    symbols = [
        row["TckrSymb"]
        for part in parts
        for row in csv.DictReader(part.decode().splitlines())
    ]
    assert len(parts) > 1
    assert symbols == [
        symbol for _, symbol in collect_sorted_tuples(curves, "premium_rank", "symbol")
    ]
    assert other_partition_files and other_partition_files < set(
        read_data_files(tmp_path)
    )


@pytest.mark.parametrize(
    "estimate", [None, 0, 10**9], ids=["measured", "too low", "too high"]
)
def test_edge_case_ranks_and_output_are_independent_of_size_estimate(
    spark, any_size, tmp_path, monkeypatch, estimate
):
    # Synthetic futures: a tie, an empty and a null symbol, a duplicate row, and stocks without a premium.
    rows = [
        (1, "TIE_B", 100.0),
        (2, "TIE_B", 101.0),
        (3, "TIE_A", 200.0),
        (4, "TIE_A", 202.0),
        (5, "", 10.0),
    ]
    rows += [
        (6, "", 9.0),
        (7, None, 1.0),
        (8, "TWICE", 5.0),
        (8, "TWICE", 5.0),
        (9, "ZERO", 0.0),
        (10, "BLANK", None),
    ]
    dates = [day(f"2026-04-0{day_of_month}") for day_of_month in range(1, 7)]
    futures = [
        {
            "line_id": line_id,
            "trade_date": date,
            "instrument_type": "STF",
            "symbol": symbol,
            "close_px": close,
        }
        for line_id, symbol, close in rows
        for date in [*dates, None]
    ]
    if estimate is not None:
        monkeypatch.setattr(jobs, "most_daily_curves", lambda quotes: estimate)
    curves = jobs.publish_curves(
        make_df(spark, "daily_quotes", futures).repartition(3), str(tmp_path)
    )

    expected = [
        (1, "TIE_A"),
        (1, "TIE_B"),
        (3, "TWICE"),
        (4, ""),
        (5, "BLANK"),
        (5, "ZERO"),
    ]
    assert collect_sorted_tuples(curves, "trade_date", "premium_rank", "symbol") == [
        (date, *row) for date in dates for row in expected
    ]
    for date in dates:
        parts = read_data_files(tmp_path / f"trade_date={date}").values()
        symbols = [
            row["TckrSymb"]
            for part in parts
            for row in csv.DictReader(part.decode().splitlines())
        ]
        assert symbols == [symbol for _, symbol in expected]


def test_unknown_date_returns_no_rows(spark, awkward):
    assert queries.roll_premium_snapshot(spark, awkward, "2030-01-01").isEmpty()
