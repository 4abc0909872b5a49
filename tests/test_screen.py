"""Tests for the build-up screen against hand-calculated results, and for pick storage."""

import json
import logging

import pytest

from rollwatch import commands
from rollwatch.operators.pick_lists import parse_pick_files
from rollwatch.operators.screen import format_picks_for_export
from rollwatch.plans.screen import queries
from rollwatch.schemas import PICKS_SCHEMA
from rollwatch.sinks.picks import PickStore
from rollwatch.sources.files import read_pick_files
from tests.awkward import report_name
from tests.support import (
    assert_same_rows,
    day,
    read_data_files,
    run_sql_definition,
    collect_sorted_tuples,
)
from tests.worked_day import OPTIONS_ONLY, REPORT, RISERS_ONLY

LIST_HEADER = (
    "rank,TckrSymb,score,price_chg_pct,ClsPric,UndrlygPric,futures_premium_pct,turnover_cr,"
    "combined_oi_change,oi_change_pct,XpryDt,TradDt\n"
)


@pytest.fixture
def land(tmp_path):
    """Provide a function that writes a report to the landing folder and returns the folder path."""

    def write_report(date_str: str, text: str, revision: int = 0) -> str:
        (tmp_path / "landing").mkdir(exist_ok=True)
        (tmp_path / "landing" / report_name(date_str, revision)).write_text(text)
        return str(tmp_path / "landing")

    return write_report


def test_screen_matches_hand_calculated_picks(spark, land, tmp_path, any_size):
    picks_df = commands.screen(
        spark, land("20260409", REPORT), str(tmp_path / "picks"), top=9
    )

    columns = [
        "score",
        "price_chg_pct",
        "futures_premium_pct",
        "turnover_cr",
        "combined_oi_change",
        "oi_change_pct",
    ]
    assert collect_sorted_tuples(picks_df, "side", "rank", "symbol", *columns) == [
        ("long", 1, "AAA", 93.3, 2.0, 0.99, 50.0, 200, 11.11),
        ("long", 2, "BBB", 71.3, 2.0, -0.49, 30.0, -100, -7.69),
        ("long", 3, "CCC", 61.3, -4.0, -1.03, 30.0, 500, None),
        ("long", 4, "EEE", 56.0, 0.0, 0.0, 20.0, 20, 20.0),
        ("long", 5, "DDD", 31.3, -0.12, None, 10.0, -250, -20.0),
        ("long", 6, "GGG", None, -5.0, 0.0, None, 0, None),
        ("short", 1, "CCC", 86.7, -4.0, -1.03, 30.0, 500, None),
        ("short", 2, "DDD", 40.0, -0.12, None, 10.0, -250, -20.0),
        ("short", 3, "GGG", None, -5.0, 0.0, None, 0, None),
    ]
    assert (
        tmp_path / "picks/lists/STBT_PICKS_20260409.csv"
    ).read_text() == LIST_HEADER + (
        "1,CCC,86.7,-4.0,48.0,48.5,-1.03,30.0,500,,28-Apr-2026,2026-04-09\n"
        "2,DDD,40.0,-0.12,799.0,0.0,,10.0,-250,-20.0,28-Apr-2026,2026-04-09\n"
        "3,GGG,,-5.0,19.0,19.0,0.0,,0,,28-Apr-2026,2026-04-09\n"
    )


def test_side_without_picks_writes_no_file_and_is_logged(spark, land, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "rollwatch"):
        commands.screen(spark, land("20260409", RISERS_ONLY), str(tmp_path / "picks"))
    assert list(read_data_files(tmp_path / "picks/lists")) == [
        "BTST_PICKS_20260409.csv"
    ]
    assert "2026-04-09: 2 long and 0 short picks" in caplog.messages


def test_correction_overwrites_only_its_date_even_when_empty(spark, land, tmp_path):
    land("20260408", REPORT)
    store = PickStore(spark, str(tmp_path / "picks"))
    commands.screen(spark, land("20260409", REPORT), store.path, all_days=True)
    prior_day_files = {
        path: data
        for path, data in read_data_files(store.path).items()
        if "04-08" in path or "0408" in path
    }

    def get_stored_sides() -> list[tuple]:
        exported_df = parse_pick_files(read_pick_files(spark, store.lists_path)).drop(
            "desk_id", "pos"
        )
        assert_same_rows(exported_df, format_picks_for_export(store.read()))
        return collect_sorted_tuples(
            store.read([day("2026-04-09")]).select("side").distinct()
        )

    assert get_stored_sides() == [("long",), ("short",)]
    commands.screen(spark, land("20260409", RISERS_ONLY, 1), store.path, day="20260409")
    assert get_stored_sides() == [("long",)]
    commands.screen(spark, land("20260409", OPTIONS_ONLY, 2), store.path)
    assert get_stored_sides() == []
    assert (
        len(prior_day_files) == 3
        and prior_day_files.items() <= read_data_files(store.path).items()
    )

    commands.bundle(spark, store.path)
    assert json.loads((tmp_path / "picks/bundle.json").read_text())["dates"] == [
        "20260408"
    ]


def test_backfill_clears_date_when_correction_has_no_futures(spark, land, tmp_path):
    store = PickStore(spark, str(tmp_path / "picks"))
    commands.screen(spark, land("20260409", REPORT), store.path, all_days=True)
    commands.screen(spark, land("20260409", OPTIONS_ONLY, 1), store.path, all_days=True)
    assert store.read().isEmpty()
    assert set(read_data_files(store.lists_path).values()) == {LIST_HEADER.encode()}


def test_date_without_quotes_is_logged_and_writes_no_files(
    spark, awkward, tmp_path, caplog
):
    picks_df = queries.buildup_screen_for_date(
        spark, awkward, "20300101", output=str(tmp_path)
    )
    assert picks_df.isEmpty() and dict(picks_df.dtypes) == PICKS_SCHEMA
    assert "no quotes for 2030-01-01; nothing was screened" in caplog.messages
    assert read_data_files(tmp_path) == {}


def test_applying_reissues_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        picks_df = queries.picks_rerun_after_reissue(spark, awkward, str(tmp_path))
    assert_same_rows(picks_df, run_sql_definition("picks_rerun_after_reissue", awkward))

    columns = [
        "trade_date",
        "side",
        "rank",
        "score",
        "close_px",
        "expiry_label",
        "reported_date",
    ]
    exported_df = parse_pick_files(read_pick_files(spark, str(tmp_path / "lists")))
    assert collect_sorted_tuples(exported_df, *columns) == collect_sorted_tuples(
        format_picks_for_export(picks_df), *columns
    )


def test_top_must_be_positive(spark, awkward):
    with pytest.raises(ValueError, match="at least one place"):
        queries.buildup_backfill(spark, awkward, top=0)
