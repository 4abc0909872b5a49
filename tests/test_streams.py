"""Tests that streaming results match a single batch run across micro-batches, restarts and replays."""

import datetime as dt
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from rollwatch.plans.streams import queries
from rollwatch.schemas import QUOTE_FIELDS
from rollwatch.sinks.tables import PartitionedTable
from rollwatch.streaming import state
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    day,
    make_df,
    run_sql_definition,
    read_table_rows,
    collect_sorted_tuples,
)

STREAMS = {
    "stream_premium_history": "daily_quotes",
    "stream_buildup_picks": "daily_quotes",
    "stream_arrival_monitor": "daily_quotes",
    "stream_latest_contract_quotes": "daily_quotes",
    "stream_scanner_symbols": "scanner_feeds",
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends any rows to a stream's source table and resumes the stream from its checkpoint."""

    def append_and_run(name: str, rows: list[dict]):
        source_dir = tmp_path / f"{STREAMS[name]}.parquet"
        source_dir.mkdir(exist_ok=True)
        if rows:
            pq.write_table(
                make_arrow_table(STREAMS[name], rows),
                source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
            )
        return getattr(queries, name)(spark, str(tmp_path), str(tmp_path / "output"))

    return append_and_run


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_definition_after_crash_and_replay(
    deliver, awkward, monkeypatch, name
):
    rows = read_table_rows(awkward, STREAMS[name])
    monkeypatch.setattr(state, "FAN_IN", 2)
    random.Random(4).shuffle(rows)
    for_each_batch = DataStreamWriter.foreachBatch

    def crash_before_commit(writer, process_batch):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("power cut")

        return for_each_batch(writer, process_and_crash)

    deliver(name, rows[0::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", crash_before_commit)
        deliver(name, rows[1::3])
    assert_same_rows(deliver(name, rows[2::3]), run_sql_definition(name, awkward))


@pytest.mark.parametrize("name", STREAMS)
def test_interrupted_partition_overwrite_loses_no_data(
    deliver, awkward, monkeypatch, name
):
    """Spark overwrites a partition with a delete and a rename; simulate a crash between the two for each table."""
    rows = read_table_rows(awkward, STREAMS[name])
    monkeypatch.setattr(state, "FAN_IN", 2)
    replace_partitions = PartitionedTable.replace_partitions
    failed_paths = set()

    def fail_once_per_table(table, df):
        before = set(Path(table.path).rglob("*.parquet"))
        replace_partitions(table, df)
        if table.path not in failed_paths:
            failed_paths.add(table.path)
            shutil.rmtree(min(set(Path(table.path).rglob("*.parquet")) - before).parent)
            raise OSError("power cut")

    deliver(name, rows[0::2])
    monkeypatch.setattr(PartitionedTable, "replace_partitions", fail_once_per_table)
    result_df, pending_rows = None, rows[1::2]
    while result_df is None:
        try:
            result_df = deliver(name, pending_rows)
        except StreamingQueryException as error:
            assert "power cut" in str(error)
            pending_rows = []
    assert len(failed_paths) >= (1 if name == "stream_latest_contract_quotes" else 2)
    assert_same_rows(result_df, run_sql_definition(name, awkward))


def make_futures_quote(line_id: int, expiry: str, close_px: float | None) -> dict:
    defaults = {
        "trade_date": day("2026-04-09"),
        "instrument_type": "STF",
        "symbol": "AAA",
        "prev_close_px": 100.0,
    }
    return {**defaults, "line_id": line_id, "expiry": day(expiry), "close_px": close_px}


def test_late_front_month_quotes_clear_one_side_then_all_picks(deliver):
    def deliver_and_get_sides(quote: dict) -> list[tuple]:
        return collect_sorted_tuples(deliver("stream_buildup_picks", [quote]), "side")

    assert deliver_and_get_sides(make_futures_quote(1, "2026-06-30", 99.0)) == [
        ("long",),
        ("short",),
    ]
    assert deliver_and_get_sides(make_futures_quote(2, "2026-05-26", 101.0)) == [
        ("long",)
    ]
    assert deliver_and_get_sides(make_futures_quote(3, "2026-04-28", 0.0)) == []


def test_late_legs_with_null_closes_remove_symbol_from_history(deliver):
    assert collect_sorted_tuples(
        deliver("stream_premium_history", [make_futures_quote(9, "2026-06-30", 99.0)]),
        "current_px",
    ) == [(99.0,)]
    assert deliver(
        "stream_premium_history",
        [make_futures_quote(n, "2026-04-28", None) for n in range(3)],
    ).isEmpty()


@pytest.mark.parametrize("batches", [1, 2])
def test_rows_are_duplicates_only_if_all_fields_match(deliver, batches):
    # Synthetic rows: one blank, one per field with only that field set, and a few near-duplicates.
    trade_date = day("2026-04-09")
    value_by_type = {"string": "", "date": trade_date, "double": 0.0, "bigint": 0}
    distinct = [
        {},
        *({name: value_by_type[dtype]} for name, dtype in QUOTE_FIELDS.items()),
    ]
    distinct += [
        {"symbol": "AB", "contract": "C", "turnover": 2e7},
        {"symbol": "A", "contract": "BC", "turnover": 2e7},
    ]
    duplicates = [*distinct, {"close_px": -0.0}, {"turnover": -0.0}]

    on_time = [
        {"loaded_at": dt.datetime(2026, 4, 9, 18), **row}
        for row in [*distinct, {"trade_date": None}]
    ]
    late = [{"loaded_at": dt.datetime(2026, 4, 12), **row} for row in duplicates]
    rows = [
        {"line_id": n, "trade_date": trade_date, **row}
        for n, row in enumerate([*on_time, *late])
    ]
    rows.append(rows[0])
    for batch in range(batches):
        totals_df = deliver("stream_arrival_monitor", rows[batch::batches])
    assert collect_sorted_tuples(totals_df) == [(trade_date, "", 31, 14, 4.0, 16, 3)]


def test_redelivered_feed_is_deduplicated(deliver):
    feed = {
        "feed_id": 1,
        "json_text": '{"picks": {"20260409": [{"symbol": "AAA"}, {"symbol": "AAA"}]}}',
    }
    deliver("stream_scanner_symbols", [feed])
    assert collect_sorted_tuples(
        deliver("stream_scanner_symbols", [feed, {**feed, "feed_id": 2}]),
        "hit_days",
        "feeds",
    ) == [(1, 2)]


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        queries.stream_premium_history(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("name", "tables"),
    [("stream_latest_contract_quotes", 1), ("stream_premium_history", 2)],
)
def test_small_batch_writes_only_affected_keys(deliver, tmp_path, name, tables):
    def make_quotes(count: int, first_id: int) -> list[dict]:
        keys = ({"symbol": f"S{n}", "contract": f"C{n}"} for n in range(count))
        return [
            make_futures_quote(line_id, "2026-04-28", 1.0) | key
            for line_id, key in enumerate(keys, first_id)
        ]

    deliver(name, make_quotes(20_000, 0))
    before = set((tmp_path / "output").rglob("*.parquet"))
    assert deliver(name, make_quotes(100, 20_000)).count() == 20_000
    new_files = set((tmp_path / "output").rglob("*.parquet")) - before
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 100 * tables


def test_batch_log_compaction_limits_files_read_per_date(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "FAN_IN", 3)
    schema = {"trade_date": "date", "lines": "bigint"}
    hot_date = day("2026-04-08")
    cold_date = day("2026-04-09")
    log = state.BatchLog(
        spark,
        str(tmp_path),
        schema,
        lambda df: df.groupBy("trade_date").sum().toDF(*schema),
    )
    for batch_id in range(19):
        log.append(
            make_df(
                spark,
                schema,
                [(hot_date, 1), (cold_date, 1)][: 1 + (batch_id % 4 == 0)],
            ),
            batch_id,
        )
    assert collect_sorted_tuples(log.read()) == [(hot_date, 19), (cold_date, 5)]
    assert len(log.read([hot_date]).inputFiles()) == 3
