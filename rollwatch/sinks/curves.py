"""The roll-premium report as CSV."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, desc_nulls_last, lit

from rollwatch.functions.text import CSV_WRITE_OPTIONS
from rollwatch.operators.calendar import day_table
from rollwatch.paths import list_names
from rollwatch.schemas import CURVE_HEADERS
from rollwatch.sinks.tables import partition_writer


def sort_curves(curves: DataFrame, whole_days: bool = False) -> DataFrame:
    """Sort by date, descending roll premium and symbol. With ``whole_days``, sort within partitions only."""
    sort_cols = ["trade_date", desc_nulls_last("next_current"), "symbol"]
    return (
        curves.sortWithinPartitions(*sort_cols)
        if whole_days
        else curves.orderBy(*sort_cols)
    )


def format_curves_for_export(curves: DataFrame) -> DataFrame:
    """Select ``trade_date`` followed by the nine report columns, aliased to their export headers."""
    return curves.select(
        "trade_date",
        *[col(name).alias(header) for name, header in CURVE_HEADERS.items()],
    )


def list_published_days(spark: SparkSession, output_dir: str) -> set[dt.date]:
    """Return the dates that have a report partition in ``output_dir``."""
    name_parts = (name.partition("=") for name in list_names(spark, output_dir))
    return {
        dt.date.fromisoformat(day)
        for column, _, day in name_parts
        if column == "trade_date"
    }


def write_curves(
    curves: DataFrame,
    output_dir: str,
    target_days: Collection[dt.date] = (),
    whole_days: bool = False,
) -> None:
    """Write or overwrite one partition of CSV files, with headers, per day.

    Set ``whole_days`` if no day spans multiple input partitions, to write one file per day without a shuffle.
    Otherwise a single range-partitioned sort splits a large day into several files, named in rank order.
    Days in ``target_days`` that have no curves are overwritten with a header-only report.
    """
    observation = Observation()
    report = format_curves_for_export(sort_curves(curves, whole_days))
    report = report.observe(observation, collect_set("trade_date").alias("days"))
    partition_writer(report, "trade_date").options(**CSV_WRITE_OPTIONS).csv(
        output_dir, header=True
    )
    if empty_days := set(target_days).difference(observation.get["days"]):
        headers = day_table(curves.sparkSession, empty_days).select(
            "trade_date", *map(lit, CURVE_HEADERS.values())
        )
        partition_writer(headers, "trade_date").csv(output_dir)
