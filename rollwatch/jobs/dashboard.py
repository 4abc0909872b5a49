"""Publish the dashboard's data and read it back the same way the dashboard does."""

import json
import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, collect_set, lit, sort_array, when

from rollwatch.functions.dates import COMPACT_FORMAT, date_label
from rollwatch.jobs.history import export_sheet
from rollwatch.jobs.refresh import Warehouse
from rollwatch.operators.bundles import bundle_records, parse_bundles
from rollwatch.paths import existing, exists, read_first_line, literal
from rollwatch.schemas import (
    BUNDLE_SECTIONS,
    INPUT_TABLE_SCHEMAS,
    MEASURES,
    empty_table,
)
from rollwatch.sinks.picks import BUNDLE_NAME
from rollwatch.sinks.sheet import POINTER_NAME, VersionedSheetStore
from rollwatch.sources.files import read_documents, read_exported_sheet
from rollwatch.staging import broadcast_if_small, stage

log = logging.getLogger(__name__)


class SheetVersion(NamedTuple):
    """A published sheet's header and rows, with the picks from its accompanying bundle."""

    header_line: str
    stocks: DataFrame
    picks: DataFrame

    def rows(self) -> DataFrame:
        """Return the sheet rows joined with each stock's pick dates. Row 0 holds the header and all pick dates."""
        pick_dates = broadcast_if_small(
            self.picks.groupBy("symbol").agg(*_pick_dates())
        )
        coalesced_dates = {
            name: coalesce(name, array()) for name in pick_dates.drop("symbol").columns
        }
        stocks = self.stocks.join(pick_dates, "symbol", "left").withColumns(
            coalesced_dates
        )
        header = self.picks.agg(
            lit(0).alias("row_no"),
            lit(self.header_line).alias("header_line"),
            *_pick_dates(),
        )
        rows = stocks.unionByName(header, allowMissingColumns=True)
        return rows.select("row_no", "symbol", "cells", "header_line", *coalesced_dates)

    def summary(self) -> DataFrame:
        """Return one row with the stock, date and measure column counts, and the pick dates for each side."""
        num_columns = self.header_line.count(",")
        counts = {
            "stocks": self.stocks.count(),
            "dates": num_columns // len(MEASURES),
            "columns": num_columns,
        }
        return self.picks.agg(
            *[lit(count).cast("bigint").alias(name) for name, count in counts.items()],
            *_pick_dates(),
        )


class Dashboard:
    """A warehouse's ``sheet`` folder, whose ``current.json`` names the newest sheet's files and its bundle.

    Both are written into a new edition, and only then is the pointer replaced, by one rename. So a reader
    always finds a sheet and a bundle of the same run, and a run that fails leaves the earlier ones in place.
    """

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self._warehouse, self._editions = warehouse, VersionedSheetStore(
            self.spark, f"{warehouse.path}/sheet"
        )
        self._pointer = f"{self._editions.path}/{POINTER_NAME}"

    def has_edition(self) -> bool:
        """Return whether a version has been published."""
        return exists(self.spark, self._pointer)

    def publish(self) -> None:
        """Publish the stored history as the wide sheet, and the stored picks as its bundle."""
        _, days = export_sheet(self._warehouse.history.read(), self._editions)
        version_path = self._editions.current_edition()
        self._warehouse.picks.publish_bundle(version_path)
        self._editions.publish_pointer(bundle=f"{version_path}/{BUNDLE_NAME}")
        log.info(
            "%s now leads to %s, with %d dates", self._pointer, version_path, len(days)
        )

    def read(self) -> SheetVersion:
        """Read the version referenced by the pointer file, without reading anything else in the warehouse."""
        manifest = json.loads(
            read_first_line(self.spark, existing(self.spark, self._pointer))
        )
        sheet_dir = self._editions.path
        header_line, stocks = read_exported_sheet(
            self.spark, [f"{sheet_dir}/{name}" for name in manifest["files"]]
        )
        bundle = empty_table(self.spark, INPUT_TABLE_SCHEMAS["pick_bundles"])
        if "bundle" in manifest:
            bundle = read_documents(
                self.spark, literal(f"{sheet_dir}/{manifest['bundle']}"), "bundle_id"
            )
        picks = bundle_records(parse_bundles(bundle)).select(
            "symbol", "side", "trade_date"
        )
        return SheetVersion(header_line, stocks, stage(picks))


def _pick_dates() -> list[Column]:
    date_cols = {
        side: when(F.col("side") == side, date_label("trade_date", COMPACT_FORMAT))
        for side in BUNDLE_SECTIONS
    }
    return [
        sort_array(collect_set(col), asc=False).alias(f"{side}_dates")
        for side, col in date_cols.items()
    ]
