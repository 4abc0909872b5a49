"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from rollwatch.jobs.ingest import ingest_folder, quotes_table
from rollwatch.operators.audits import find_continuity_breaks
from rollwatch.operators.calendar import on_days
from rollwatch.operators.curves import build_premium_history
from rollwatch.operators.ranking import with_global_row_number
from rollwatch.operators.screen import buildup_screen, front_month_metrics
from rollwatch.plans.catalog import get_named_queries
from rollwatch.plans.ingestion.queries import load_daily_reports
from rollwatch.sources.tables import read_table
from tests.awkward import report_name
from tests.support import day, make_df, overriding
from tests.worked_day import REPORT


@pytest.fixture
def plan(spark, capsys, monkeypatch):
    """Provide a function that returns a DataFrame's plan, preceded by the plans of earlier checkpoints and writes."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: df.explain() or DataFrameWriter(df))
    )

    def explain(df) -> str:
        with overriding(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def quotes(spark, awkward):
    return read_table(spark, awkward, "daily_quotes")


def test_history_prunes_scan_and_limits_to_three_legs_before_single_shuffle(
    plan, quotes
):
    after_shuffle, before_shuffle = plan(build_premium_history(quotes)).split(
        "Exchange"
    )
    assert "3, Partial" in before_shuffle and "HashAggregate" in after_shuffle
    assert "EqualTo(instrument_type,STF)" in before_shuffle
    assert "contract" not in before_shuffle and "turnover" not in before_shuffle


def test_front_month_metrics_use_single_aggregation_with_map_side_combine(plan, quotes):
    plan_text = plan(front_month_metrics(quotes))
    assert plan_text.count("Exchange") == 1 and "partial_min" in plan_text
    assert "Window" not in plan_text and "Join" not in plan_text


def test_incremental_run_prunes_processed_date_partitions(
    spark, plan, awkward, tmp_path
):
    load_daily_reports(spark, awkward, str(tmp_path))
    incremental_df = build_premium_history(
        quotes_table(spark, str(tmp_path)).read()
    ).filter(~on_days([day("2026-04-10")]))
    assert re.search(
        r"PartitionFilters: \[[^\]]*NOT \(trade_date#\d+ = 2026-04-10\)",
        plan(incremental_df),
    )


def test_oversized_day_avoids_single_task_sort(plan, quotes, oversized):
    """Check that every window except the top-N filter is partitioned by range or excludes oversized groups."""
    windows = plan(buildup_screen(quotes)).split("Window [")[1:]
    windows = [window for window in windows if not window.startswith("row_number")]
    plan_text = "Window [".join(windows)
    is_range_partitioned = ["_range" in window.splitlines()[0] for window in windows]
    excludes_oversized = [
        "LeftAnti" in plan_text[plan_text.index(window) :].split("Scan")[0]
        for window in windows
    ]
    assert (
        any(is_range_partitioned)
        and any(excludes_oversized)
        and all(map(any, zip(is_range_partitioned, excludes_oversized)))
    )


def test_screen_sorts_only_score_input_columns(plan, quotes):
    before_top_n = plan(buildup_screen(quotes)).split("Window [row_number")[1]
    assert "turnover" in before_top_n and not re.search(
        "spot_px|close_px|reported_date", before_top_n
    )


def test_wide_export_shuffles_and_sorts_once(spark, plan, awkward):
    plan_text = plan(get_named_queries()["history_export_wide"](spark, awkward))
    assert (
        re.findall(r"\bExchange (\w+)", plan_text) == ["rangepartitioning"]
        and plan_text.count("Sort [") == 1
    )


def test_curve_report_sorts_once(spark, plan, awkward):
    write_plan = plan(get_named_queries()["roll_premium_curves"](spark, awkward)).split(
        "== Physical"
    )[-2]
    assert (
        "M1_Contract" in write_plan
        and write_plan.count("Sort [") == 1
        and "Window" not in write_plan
    )


def test_curve_ranking_and_report_share_one_shuffle(spark, plan, awkward):
    staging_plan, write_plan, result_plan = plan(
        get_named_queries()["roll_premium_curves"](spark, awkward)
    ).split("== Physical")[1:]
    assert re.findall(r"Exchange hashpartitioning\(([a-z_]+)", staging_plan) == [
        "trade_date",
        "symbol",
    ]
    assert "3, Partial" in staging_plan and "Exchange" not in write_plan + result_plan


def make_contract_quotes_df(spark, contracts: list[str]):
    rows = (
        {"line_id": n, "trade_date": day("2026-04-09"), "contract": contract}
        for n, contract in enumerate(contracts)
    )
    return make_df(spark, "daily_quotes", rows)


def test_continuity_check_shuffles_once_then_sorts_once(spark, plan):
    plan_text = plan(
        find_continuity_breaks(
            make_contract_quotes_df(spark, [f"C{n}" for n in range(4000)])
        )
    ).split("== Physical")[-1]
    after_shuffle, _ = plan_text.split("Exchange hashpartitioning(contract")
    assert after_shuffle.count("Sort [") == 1 and "HashAggregate" not in after_shuffle


@pytest.mark.parametrize("others", [0, 4000])
def test_skewed_contract_is_aggregated_map_side_before_shuffle(spark, plan, others):
    plan_text = plan(
        find_continuity_breaks(
            make_contract_quotes_df(
                spark, ["HOT"] * 1000 + [f"C{n}" for n in range(others)]
            )
        )
    )
    _, _, before_any_shuffle = plan_text.split("Exchange hashpartitioning(contract")
    assert "partial_min_by" in before_any_shuffle


def test_arrival_monitor_shuffles_fingerprints_instead_of_full_rows(
    spark, plan, awkward
):
    plan_text = plan(get_named_queries()["stream_arrival_monitor"](spark, awkward))
    assert not re.search(
        r"Exchange .*(reported_date|symbol|contract|close_px)", plan_text
    )
    assert re.search(r"Exchange .*high#.*low#.*\n.*partial_count", plan_text)


def test_ingest_scans_folder_once_and_stages_only_typed_rows(spark, plan, tmp_path):
    (tmp_path / report_name("20260409")).write_text(REPORT)
    plans = plan(
        ingest_folder(spark, str(tmp_path), str(tmp_path / "out")).quotes
    ).split("== Physical")
    (scan_plan,) = [plan_text for plan_text in plans if "FileScan text" in plan_text]
    assert "close_px" in scan_plan


def test_global_row_number_uses_constant_lookup_after_staging(plan, quotes):
    staging_plan, numbering_plan = plan(
        with_global_row_number(quotes.select("line_id"), ["line_id"], "position")
    ).split("== Physical")[1:]
    assert "rangepartitioning" in staging_plan and "SinglePartition" not in staging_plan
    assert not re.search("Exchange|Window|from_json", numbering_plan)
