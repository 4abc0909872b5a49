"""Nightly refresh of the history, picks and bundle.

Stages run in that order and the job fails on the first error. Progress is tracked only in the stored
tables and every stage is idempotent, so an interrupted job can be recovered by rerunning it.
"""

import datetime as dt
from collections.abc import Collection, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from rollwatch.jobs.history import extend_history, history_table
from rollwatch.jobs.ingest import (
    ingest_folder,
    ingest_reports,
    quotes_table,
    store_quotes,
    unpack_delivery,
)
from rollwatch.jobs.picks import screen_all_days
from rollwatch.operators.calendar import on_days
from rollwatch.operators.curves import build_premium_history
from rollwatch.operators.pick_lists import side_counts
from rollwatch.operators.screen import DEFAULT_TOP
from rollwatch.paths import make_folder
from rollwatch.schemas import MEASURES, STOCK_DAY_KEY
from rollwatch.sinks.picks import PickStore
from rollwatch.sinks.tables import DayTable
from rollwatch.sources.landing import LandedDay, Landing, list_landed_days

STAGES = ("history", "picks", "bundle")

# Sentinel version for an open day whose history may not have been written yet.
_UNBUILT_VERSION = 0


class _VersionTracker:
    """Tracks which version of each day's source files a stored result was built from."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = DayTable(
            spark, path, {"trade_date": "date", "version": "bigint"}, key="version"
        )

    def read(self) -> dict[dt.date, int]:
        return dict(self._table.read().collect())

    def write(
        self, versions: Mapping[dt.date, int], covering: Collection[dt.date] = ()
    ) -> None:
        """Upsert ``versions`` and delete the entries for any other days in ``covering``."""
        columns = {
            "trade_date": pa.array([*versions], pa.date32()),
            "version": pa.array(versions.values(), pa.int64()),
        }
        self._table.replace_days(
            self._table.spark.createDataFrame(pa.table(columns)), covering
        )


class Warehouse:
    """The refresh job's output folder, containing the ``history`` and ``picks`` tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.history = history_table(spark, f"{path}/history")
        self.picks = PickStore(spark, f"{path}/picks")

    def take_in(
        self, landing_path: str, landed_days: Mapping[dt.date, LandedDay]
    ) -> DataFrame:
        """Return the quotes for ``landed_days``, ingesting only the days whose files have changed.

        ``_landed`` stores the typed quotes and each day's version. Versions are written after the quotes, so
        a failure between the two writes causes the day to be parsed again on the next run.
        """
        table = quotes_table(self.spark, f"{self.path}/_landed/quotes")
        tracker = self._ledger("versions")
        ingested_versions = tracker.read()
        if changed_versions := {
            day: version
            for day, (_, version) in landed_days.items()
            if ingested_versions.get(day) != version
        }:
            store_quotes(
                ingest_folder(
                    self.spark,
                    landing_path,
                    self.path,
                    skip_days=landed_days.keys() - changed_versions,
                ),
                table,
            )
            tracker.write(changed_versions)
        return table.read(landed_days)

    def complete_sliced_days(
        self, quotes: DataFrame, landed_days: Mapping[dt.date, LandedDay]
    ) -> None:
        """Build history for days delivered as slices, and rebuild it when new slices arrive.

        A sliced day stays open until a full report arrives. Days added to the history in any other way are
        never modified. A day is marked open before its history is written and its version is recorded
        afterwards, so the next run recovers from a failure at any point in between.
        """
        tracker = self._ledger("open_days")
        stored_days = set(self.history.days())
        built_versions = tracker.read()
        new_open_days = {
            day: _UNBUILT_VERSION
            for day in landed_days.keys() - stored_days - built_versions.keys()
            if landed_days[day].from_slices
        }
        if new_open_days:
            tracker.write(new_open_days)
        built_versions |= new_open_days
        if stale_days := [
            day
            for day in built_versions.keys() & landed_days.keys()
            if built_versions[day] != landed_days[day].version
        ]:
            self.history.replace_days(
                build_premium_history(quotes.filter(on_days(stale_days))), stale_days
            )
            tracker.write(
                {
                    day: landed_days[day].version
                    for day in stale_days
                    if landed_days[day].from_slices
                },
                covering=stale_days,
            )

    def overview(self) -> DataFrame:
        """Return the full outer join of history measures and pick ranks and scores, one row per stock and day."""
        pick_aggregations = [
            F.max(when(col("side") == side, col(column))).alias(f"{side}_{column}")
            for side in ("long", "short")
            for column in ("rank", "score")
        ]
        pivoted_picks = (
            self.picks.read().groupBy(*STOCK_DAY_KEY).agg(*pick_aggregations)
        )
        history = self.history.read().select(
            *STOCK_DAY_KEY, lit(True).alias("in_history"), *MEASURES
        )
        return history.join(pivoted_picks, STOCK_DAY_KEY, "full").fillna(
            {"in_history": False}
        )

    def daily_counts(self) -> DataFrame:
        """Count the stocks, long picks and short picks for each day in the history."""
        stock_counts = (
            self.history.read()
            .groupBy("trade_date")
            .agg(count("*").alias("history_rows"))
        )
        pick_counts = self.picks.read().groupBy("trade_date").agg(*side_counts())
        return stock_counts.join(pick_counts, "trade_date", "left").fillna(0)

    def _ledger(self, name: str) -> _VersionTracker:
        return _VersionTracker(self.spark, f"{self.path}/_landed/{name}")


def refresh_from_quotes(
    quotes: DataFrame,
    warehouse: Warehouse,
    top: int = DEFAULT_TOP,
    until: str = "bundle",
    reported: Collection[dt.date] = (),
) -> None:
    """Add missing days to the history, screen all days and publish the bundle, stopping after stage ``until``."""
    stages = STAGES[: STAGES.index(until) + 1]
    extend_history(quotes, warehouse.history)
    if "picks" in stages:
        screen_all_days(quotes, warehouse.picks, top, reported)
    if "bundle" in stages:
        warehouse.picks.publish_bundle()


def refresh_from_folder(
    landing_path: str, warehouse: Warehouse, top: int = DEFAULT_TOP
) -> None:
    """Refresh the warehouse from the full reports and unpacked slices in a landing folder."""
    landed_days = list_landed_days(warehouse.spark, landing_path)
    quotes = warehouse.take_in(landing_path, landed_days)
    warehouse.complete_sliced_days(quotes, landed_days)
    refresh_from_quotes(quotes, warehouse, top, reported=landed_days.keys())


def refresh_from_delivery(
    archives: DataFrame, landing_path: str, warehouse: Warehouse, top: int = DEFAULT_TOP
) -> None:
    """Unpack a delivery into the landing folder and refresh from all its files. Delivery order does not matter."""
    make_folder(warehouse.spark, landing_path)
    unpack_delivery(archives, landing_path)
    refresh_from_folder(landing_path, warehouse, top)


def refresh(
    landing: Landing,
    warehouse: Warehouse,
    top: int = DEFAULT_TOP,
    until: str = "bundle",
) -> None:
    """Validate the landed reports and refresh the warehouse from the accepted ones."""
    refresh_from_quotes(ingest_reports(landing, warehouse.path), warehouse, top, until)
