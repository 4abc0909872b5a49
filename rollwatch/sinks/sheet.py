"""Versioned CSV storage for the wide history sheet."""

import datetime as dt
import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollwatch.functions.text import CSV_WRITE_OPTIONS
from rollwatch.operators.history import cell_columns
from rollwatch.paths import exists, list_names
from rollwatch.schemas import INPUT_TABLE_SCHEMAS, SHEET_SYMBOL_HEADER, empty_table
from rollwatch.sinks.files import write_text_files
from rollwatch.sources.files import read_sheet

POINTER_NAME = "current.json"


class VersionedSheetStore:
    """A directory of sheet versions, named ``edition-000001``, ``edition-000002`` and so on.

    Adding a day changes every row, and the sheet may be the only copy of the history, so it is never
    overwritten in place. Each write creates a new version, and the latest committed version is the
    current one. Until a version is committed, CSV files in the root directory serve as the sheet.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def current_edition(self) -> str:
        """Return the directory of the latest committed version, or the root directory if there is none."""
        newest_first = reversed(self._editions().values())
        return next(
            (
                version
                for version in newest_first
                if exists(self.spark, f"{version}/_SUCCESS")
            ),
            self.path,
        )

    def current_files(self) -> list[str]:
        """List the current version's CSV files in row order. Each file includes the header."""
        version_dir = self.current_edition()
        return [
            f"{version_dir}/{name}"
            for name in list_names(self.spark, version_dir)
            if name.endswith(".csv")
        ]

    def read(self) -> DataFrame:
        """Read the current version's lines, or return an empty DataFrame if no sheet exists yet."""
        files = self.current_files()
        return (
            read_sheet(self.spark, files)
            if files
            else empty_table(self.spark, INPUT_TABLE_SCHEMAS["premium_sheet"])
        )

    def write(self, wide_df: DataFrame, days: Sequence[dt.date]) -> None:
        """Write the sorted output of ``history_to_wide`` as a new version, with nulls as empty cells."""
        sheet = wide_df.selectExpr(
            f"symbol AS {SHEET_SYMBOL_HEADER}", *cell_columns(days)
        )
        next_version = max(self._editions(), default=0) + 1
        sheet.write.options(**CSV_WRITE_OPTIONS).csv(
            f"{self.path}/edition-{next_version:06d}", header=True
        )

    def publish_pointer(self, bundle: str | None = None) -> None:
        """Name the current sheet's files, and its ``bundle`` if any, in ``current.json``, where a dashboard looks."""
        manifest = {
            "files": [
                file.removeprefix(f"{self.path}/") for file in self.current_files()
            ]
        }
        if bundle:
            manifest["bundle"] = bundle.removeprefix(f"{self.path}/")
        text = lit(json.dumps(manifest)).alias("text")
        write_text_files(
            self.spark.range(0, 1, 1, 1).select(lit(POINTER_NAME).alias("name"), text),
            self.path,
        )

    def _editions(self) -> dict[int, str]:
        matches = (
            re.fullmatch(r"edition-(\d+)", name)
            for name in list_names(self.spark, self.path)
        )
        return {int(match[1]): f"{self.path}/{match[0]}" for match in matches if match}
