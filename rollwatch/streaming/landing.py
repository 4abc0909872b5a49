"""Merge each report into the history and picks as it lands.

A day's history comes from the first valid report that yields history rows, ordered by landing time and then
name, unless the warehouse already had that day. Its picks come from the valid report whose name sorts
last. Both are selected from a ledger of valid reports, ``<warehouse>/reports``, so the result does not
depend on how files are grouped into batches.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from rollwatch.jobs.refresh import Warehouse
from rollwatch.operators.calendar import distinct_days, on_days
from rollwatch.operators.curves import LEGS, build_history_from_legs
from rollwatch.operators.futures import select_nearest_expiries, filter_stock_futures
from rollwatch.operators.reports import validate_files
from rollwatch.operators.screen import DEFAULT_TOP, buildup_screen
from rollwatch.schemas import STOCK_DAY_KEY
from rollwatch.sinks.findings import record_findings
from rollwatch.sources.files import split_headers
from rollwatch.sources.landing import Landing, stream_landing
from rollwatch.staging import stage
from rollwatch.streaming.batches import run_stream
from rollwatch.streaming.state import BatchLog

_LEDGER_SCHEMA = {
    "trade_date": "date",
    "file_name": "string",
    "landed_at": "timestamp_ntz",
    "offers_history": "boolean",
}


def watch_landing(
    folder: str,
    warehouse: Warehouse,
    top: int = DEFAULT_TOP,
    files_per_batch: int | None = None,
    poll: str | None = None,
) -> None:
    """Ingest unprocessed reports from a landing folder and republish the bundle.

    Files are tracked by name, so a correction must use a name that sorts later or go through the batch refresh.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        merge_reports(Landing(*split_headers(batch)), warehouse, batch_id, top)
        warehouse.picks.publish_bundle()

    run_stream(
        stream_landing(warehouse.spark, folder, files_per_batch),
        process_batch,
        warehouse.path,
        poll,
    )


def watch_report_lines(
    lines: DataFrame, files: DataFrame, warehouse: Warehouse, top: int = DEFAULT_TOP
) -> None:
    """Ingest a stream of lines batched as complete files, taking headers and landing times from ``files``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_files = files.join(batch.select("file_name").distinct(), "file_name")
        merge_reports(Landing(batch_files, batch), warehouse, batch_id, top)

    run_stream(lines, process_batch, warehouse.path)


def merge_reports(
    landing: Landing, warehouse: Warehouse, batch_id: int, top: int = DEFAULT_TOP
) -> None:
    """Merge one batch of complete files into the warehouse. The operation is idempotent."""
    validation = validate_files(*landing, latest_only=False)
    record_findings(validation.rejected, warehouse.path, "rejected_files", batch_id)

    futures = filter_stock_futures(validation.quotes).select(
        "file_name", *STOCK_DAY_KEY, "expiry", "line_id", "close_px"
    )
    legs = stage(select_nearest_expiries(futures, len(LEGS), within=["file_name"]))
    selected_files = _update_ledger(validation.verdicts, legs, warehouse, batch_id)

    file_name = col("file_name")
    if history_files := [
        row["history_file"] for row in selected_files if row["history_file"]
    ]:
        warehouse.history.replace_days(
            build_history_from_legs(legs.filter(file_name.isin(history_files)))
        )
    if picks_files := {
        row["trade_date"]: row["picks_file"]
        for row in selected_files
        if row["picks_file"]
    }:
        quotes = validation.quotes.filter(file_name.isin(*picks_files.values()))
        warehouse.picks.replace_days(buildup_screen(quotes, top), list(picks_files))


def _update_ledger(
    file_statuses: DataFrame, legs: DataFrame, warehouse: Warehouse, batch_id: int
) -> list[Row]:
    """Record the batch's valid files and return, per day, which of them now supply its history and picks.

    Each ledger entry is written once, before the history. A stored day with no ``offers_history`` entry
    must therefore have come from another source, even on a replay, and is left unchanged.
    """
    ledger = BatchLog(warehouse.spark, f"{warehouse.path}/reports", _LEDGER_SCHEMA)
    valid_files = file_statuses.filter(
        (col("status") == "ok") & (col("line_count") > 0)
    )
    existing_entries = ledger.read(distinct_days(valid_files))
    preloaded_days = set(warehouse.history.days()).difference(
        distinct_days(existing_entries.filter("offers_history"))
    )

    price_flags = legs.groupBy("file_name").agg((count("close_px") > 0).alias("priced"))
    offers_history = col("priced").eqNullSafe(True) & ~on_days(preloaded_days)
    batch_entries = valid_files.join(price_flags, "file_name", "left").withColumn(
        "offers_history", offers_history
    )
    batch_entries = stage(
        batch_entries.select(*_LEDGER_SCHEMA, lit(True).alias("in_batch"))
    )
    ledger.append(
        batch_entries.join(existing_entries, "file_name", "left_anti"), batch_id
    )
    previous_entries = existing_entries.join(batch_entries, "file_name", "left_anti")

    def file_name_if_in_batch(entry: Column) -> Column:
        return when(entry["in_batch"], entry["file_name"])

    history_entry = F.min(
        when(col("offers_history"), struct("landed_at", "file_name", "in_batch"))
    )
    picks_entry = F.max(struct("file_name", "in_batch"))
    return (
        batch_entries.unionByName(previous_entries, allowMissingColumns=True)
        .groupBy("trade_date")
        .agg(
            file_name_if_in_batch(history_entry).alias("history_file"),
            file_name_if_in_batch(picks_entry).alias("picks_file"),
        )
        .collect()
    )
