"""Tests for the nightly refresh in batch and streaming modes."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from rollwatch import commands
from rollwatch.jobs.refresh import Warehouse
from rollwatch.operators.screen import format_picks_for_export
from rollwatch.plans.refresh.queries import daily_refresh
from rollwatch.plans.refresh.warehouse import get_seeded_warehouse
from rollwatch.plans.streams.queries import stream_landing_refresh
from rollwatch.sinks.findings import read_findings
from rollwatch.sinks.picks import PickStore
from rollwatch.sources.files import read_documents
from rollwatch.streaming.landing import watch_landing
from tests import by_hand
from tests.awkward import report_name
from tests.support import (
    assert_same_rows,
    day,
    read_data_files,
    write_landing_files,
    read_table_rows,
    collect_sorted_tuples,
)
from tests.worked_day import REPORT, RISERS_ONLY


def expected_batch_overview(tables: str) -> list[dict]:
    quotes = by_hand.parse_landed_quotes(tables)
    return by_hand.overview(
        read_table_rows(tables, "premium_store"),
        by_hand.compute_premium_history(quotes),
        by_hand.compute_buildup_picks(quotes),
    )


def refuse(*_):
    raise OSError("disk full")


def test_refresh_from_landing_folder_is_idempotent(spark, awkward, tmp_path):
    landing = write_landing_files(awkward, tmp_path / "landing")
    warehouse = get_seeded_warehouse(spark, awkward, str(tmp_path / "warehouse"))
    for _ in range(2):
        commands.refresh(spark, landing, warehouse.path)
        assert_same_rows(warehouse.overview(), expected_batch_overview(awkward))


def test_failed_stage_aborts_refresh_and_next_run_recovers(
    spark, tmp_path, monkeypatch
):
    warehouse = tmp_path / "warehouse"
    (tmp_path / report_name("20260409")).write_text(REPORT)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(PickStore, "replace_days", refuse)
        commands.refresh(spark, str(tmp_path), str(warehouse))
    after_failure = read_data_files(warehouse)
    assert {path.split("/")[0] for path in after_failure} == {"history"}

    (tmp_path / report_name("20260401")).write_text(RISERS_ONLY)
    commands.refresh(spark, str(tmp_path), str(warehouse))

    assert after_failure.items() < read_data_files(warehouse).items()
    counts = collect_sorted_tuples(Warehouse(spark, str(warehouse)).daily_counts())
    assert counts == [(day("2026-04-01"), 2, 2, 0), (day("2026-04-09"), 7, 5, 3)]
    bundle = json.loads((warehouse / "picks/bundle.json").read_text())
    assert (bundle["dates"], list(bundle["short_picks"])) == (
        ["20260409", "20260401"],
        ["20260409"],
    )


def test_streaming_refresh_keeps_first_history_and_latest_picks(spark, tables):
    expected = by_hand.compute_streaming_overview(tables)
    assert_same_rows(stream_landing_refresh(spark, tables), expected)
    with pytest.raises(AssertionError):
        assert_same_rows(expected_batch_overview(tables), expected)


def test_streaming_result_is_unaffected_by_batching_restarts_and_replay(
    spark, awkward, tmp_path, monkeypatch
):
    """The latest files are processed first, and the first micro-batch fails before writing its picks."""
    warehouse = get_seeded_warehouse(spark, awkward, str(tmp_path / "warehouse"))
    landing = write_landing_files(
        awkward,
        tmp_path / "landing",
        [report_name("20260410", 0), report_name("20260413", 1)],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(PickStore, "replace_days", refuse)
        commands.watch(spark, landing, warehouse.path)

    watch_landing(
        write_landing_files(awkward, tmp_path / "landing"), warehouse, files_per_batch=6
    )
    assert_same_rows(warehouse.overview(), by_hand.compute_streaming_overview(awkward))

    files = read_data_files(warehouse.path)
    commands.watch(spark, landing, warehouse.path)
    assert read_data_files(warehouse.path) == files
    statuses = [
        status
        for (status,) in collect_sorted_tuples(
            read_findings(spark, warehouse.path, "rejected_files"), "status"
        )
    ]
    assert statuses == [
        "ignored",
        "ignored",
        "malformed",
        "malformed",
        "missing_column",
    ]
