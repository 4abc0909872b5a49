"""Tests for publishing the sheet and bundle through a single version pointer."""

import pytest

from rollwatch import commands
from rollwatch.jobs.dashboard import Dashboard
from rollwatch.jobs.refresh import Warehouse
from rollwatch.plans.refresh.queries import dashboard_publish
from rollwatch.schemas import MEASURES
from rollwatch.sinks.sheet import VersionedSheetStore
from tests.awkward import report_name
from tests.support import day, make_df, collect_sorted_tuples
from tests.test_refresh import expected_batch_overview, refuse
from tests.worked_day import REPORT, RISERS_ONLY


def expected_published_rows(overview: list[dict]) -> list[tuple]:
    history = {
        (row["symbol"], row["trade_date"]): row for row in overview if row["in_history"]
    }
    dates = sorted({trade_date for _, trade_date in history}, reverse=True)

    def get_pick_dates(rows: list[dict]) -> list[list[str]]:
        dates_by_side = [
            {f"{row['trade_date']:%Y%m%d}" for row in rows if row[rank_col]}
            for rank_col in ("long_rank", "short_rank")
        ]
        return [sorted(side_dates, reverse=True) for side_dates in dates_by_side]

    header = ",".join(
        [
            "TckrSymb",
            *(
                f"{trade_date:%Y%m%d}_{measure}"
                for trade_date in dates
                for measure in MEASURES
            ),
        ]
    )
    expected = [(0, None, None, header, *get_pick_dates(overview))]
    for symbol in sorted({symbol for symbol, _ in history}):
        cells = [
            history.get((symbol, trade_date), {}).get(measure)
            for trade_date in dates
            for measure in MEASURES
        ]
        expected.append(
            (
                len(expected),
                symbol,
                cells,
                None,
                *get_pick_dates([r for r in overview if r["symbol"] == symbol]),
            )
        )
    return expected


def test_dashboard_contains_refreshed_history_and_picks(spark, tables):
    assert collect_sorted_tuples(
        dashboard_publish(spark, tables)
    ) == expected_published_rows(expected_batch_overview(tables))


def test_symbols_and_values_round_trip_across_multiple_files(
    spark, tmp_path, oversized
):
    symbols = sorted(
        [
            "",
            " ",
            " a ",
            "#1",
            '"',
            '""',
            "a,b",
            "a\nb",
            "a\r\nb",
            "a\rb",
            "a\\",
            "null",
            "𝔘",
            "Ｗ",
        ]
    )
    rows = [
        (day("2026-04-09"), symbol, 0.1 + n / 3, None, -1e-300)
        for n, symbol in enumerate(symbols)
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.history.add_days(make_df(spark, "premium_store", rows))
    Dashboard(warehouse).publish()

    assert len(VersionedSheetStore(spark, f"{tmp_path}/sheet").current_files()) > 1
    expected = [
        (n, row[1], list(row[2:]), None, [], []) for n, row in enumerate(rows, 1)
    ]
    assert collect_sorted_tuples(Dashboard(warehouse).read().rows())[1:] == expected


def test_failed_publish_preserves_previous_version_and_retry_succeeds(
    spark, tmp_path, monkeypatch
):
    landing_path = str(tmp_path)
    warehouse_path = str(tmp_path / "warehouse")
    with pytest.raises(FileNotFoundError):
        commands.published(spark, warehouse_path)
    (tmp_path / report_name("20260409")).write_text(RISERS_ONLY)
    initial_summary = collect_sorted_tuples(
        commands.publish(spark, landing_path, warehouse_path)
    )
    assert initial_summary == [(2, 1, 3, ["20260409"], [])]

    (tmp_path / report_name("20260401")).write_text(REPORT)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(VersionedSheetStore, "publish_pointer", lambda *_, **__: refuse())
        commands.publish(spark, landing_path, warehouse_path)
    assert (
        collect_sorted_tuples(commands.published(spark, warehouse_path))
        == initial_summary
    )
    assert collect_sorted_tuples(
        commands.publish(spark, landing_path, warehouse_path)
    ) == [(7, 2, 6, ["20260409", "20260401"], ["20260401"])]
