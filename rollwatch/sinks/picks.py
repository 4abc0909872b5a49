"""Store and publish the picks produced by the stock screen."""

import datetime as dt
import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    explode,
    lit,
    sort_array,
    struct,
)

from rollwatch.functions.file_names import pick_list_name, pick_list_names
from rollwatch.functions.text import csv_record
from rollwatch.operators.bundles import nest_picks
from rollwatch.operators.pick_lists import side_counts
from rollwatch.operators.screen import format_picks_for_export
from rollwatch.paths import list_names
from rollwatch.schemas import PICK_HEADERS, PICKS_SCHEMA
from rollwatch.sinks.files import write_text_files
from rollwatch.sinks.tables import DayTable
from rollwatch.staging import stage

log = logging.getLogger(__name__)

BUNDLE_NAME = "bundle.json"
_HEADER_LINE = ",".join(PICK_HEADERS.values()) + "\n"


class PickStore:
    """A directory that stores picks in three formats.

    ``table`` is Parquet partitioned by date and should be used for queries. The dashboard reads ``lists``,
    which has one CSV file with a header per day and side, and ``bundle.json``, which has all days in one document.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.table = DayTable(
            spark, f"{path}/table", {**PICKS_SCHEMA, "reissued": "boolean"}, key="side"
        )
        self.lists_path = f"{path}/lists"

    def read(self, days: Collection[dt.date] | None = None) -> DataFrame:
        """Read the stored picks, optionally restricted to ``days``."""
        return self.table.read(days).select(*PICKS_SCHEMA)

    def replace_days(
        self, picks: DataFrame, target_days: Collection[dt.date], reissued: bool = False
    ) -> DataFrame:
        """Overwrite both sides for each day in ``picks``, and clear any ``target_days`` that have no picks.

        No CSV file is created for a side without picks. A file from an earlier run is truncated to its header.
        Returns the staged picks.
        """
        picks = stage(picks)
        self.table.replace_days(
            picks.withColumn("reissued", lit(reissued)), target_days
        )

        counts = {day: {"long": 0, "short": 0} for day in target_days}
        for day, long_count, short_count in (
            picks.groupBy("trade_date").agg(*side_counts()).collect()
        ):
            counts[day] = {"long": long_count, "short": short_count}
        empty_lists = {
            pick_list_name(day, side)
            for day in counts
            for side, count in counts[day].items()
            if not count
        }
        files = _render_pick_files(picks)
        if stale_lists := sorted(
            empty_lists.intersection(list_names(self.spark, self.lists_path))
        ):
            files = files.union(
                self.spark.range(1).select(explode(lit(stale_lists)), lit(_HEADER_LINE))
            )
        write_text_files(files, self.lists_path)

        for day in sorted(counts):
            log.info(
                "%s: %d long and %d short picks",
                day,
                counts[day]["long"],
                counts[day]["short"],
            )
        return picks

    def publish_bundle(self, output_dir: str | None = None) -> None:
        """Write or overwrite the JSON bundle of all stored picks in ``output_dir`` (default: the store's path)."""
        output_dir = output_dir or self.path
        bundle = nest_picks(
            format_picks_for_export(self.read()), owner=[], order="rank"
        )
        write_text_files(
            bundle.select(
                lit(BUNDLE_NAME).alias("name"), col("bundle_json").alias("text")
            ),
            output_dir,
        )
        log.info("published %s/%s", output_dir, BUNDLE_NAME)


def _render_pick_files(picks: DataFrame) -> DataFrame:
    """Return the file name and CSV text per day and side. Each list is top-N, so ``collect_list`` is bounded."""
    lines = format_picks_for_export(picks).select(
        pick_list_names(col("trade_date"), col("side")).alias("name"),
        struct("rank", csv_record(PICK_HEADERS).alias("text")).alias("line"),
    )
    records = array_join(sort_array(collect_list("line"))["text"], "\n")
    return lines.groupBy("name").agg(
        concat(lit(_HEADER_LINE), records, lit("\n")).alias("text")
    )
