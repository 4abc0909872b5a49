"""Named queries that build, view and analyze the premium history."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollwatch.jobs import history as jobs
from rollwatch.jobs.ingest import ingest_reports
from rollwatch.operators import (
    audits,
    clusters,
    estimates,
    history_views,
    outliers,
    premium_series,
    similarity,
)
from rollwatch.operators.calendar import on_days
from rollwatch.operators.history import sheet_columns
from rollwatch.schemas import MEASURES, SHEET_SYMBOL_HEADER
from rollwatch.sinks.sheet import VersionedSheetStore
from rollwatch.sinks.tables import DayTable
from rollwatch.sources.landing import read_landing_tables
from rollwatch.sources.tables import read_for_parsing, read_table
from rollwatch.staging import new_staging_path

_PREMIUM_COLUMNS = ("next_current", "far_next")


def premium_history_build(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Rebuild the full history, with the front-month price and two roll premiums per stock and day."""
    return jobs.rebuild_history(
        read_table(spark, tables, "daily_quotes"), _get_target_table(spark, output)
    )


def premium_history_update(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Seed a history table from ``premium_store`` and append missing dates, flagged ``added`` in the result."""
    table = _get_target_table(spark, output)
    table.add_days(_read_premium_store(spark, tables))
    added_days = jobs.extend_history(read_table(spark, tables, "daily_quotes"), table)
    return table.read().withColumn("added", on_days(added_days))


def archive_backfill_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Backfill the history directly from a bulk delivery of zipped reports."""
    return jobs.backfill_from_archives(
        read_for_parsing(spark, tables, "report_zips"), _get_target_table(spark, output)
    )


def history_import_wide(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Unpivot the wide sheet into the long-format history table, parsing dates from column names."""
    return jobs.import_sheet(
        read_for_parsing(spark, tables, "premium_sheet"),
        _get_target_table(spark, output),
    )


def history_export_wide(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the history as a wide sheet and return its rows, with the header as row 0."""
    wide_df, days = jobs.export_sheet(
        _read_premium_store(spark, tables),
        VersionedSheetStore(spark, output or new_staging_path(spark, "sheet")),
    )
    header_line = lit(",".join([SHEET_SYMBOL_HEADER, *sheet_columns(days)]))
    header_df = spark.range(0, 1, numPartitions=1).select(
        col("id").alias("row_no"), header_line.alias("header_line")
    )
    return wide_df.select("row_no", "symbol", "cells").unionByName(
        header_df, allowMissingColumns=True
    )


def premium_sheet_update(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Add newly landed reports to the wide sheet, publish it and return one row per symbol and day."""
    sheet_store = VersionedSheetStore(spark, output or new_staging_path(spark, "sheet"))
    landing = read_landing_tables(spark, tables)

    def ingest_new_quotes(stored_days: list[dt.date]) -> DataFrame:
        return ingest_reports(landing.without_days(stored_days), sheet_store.path)

    return jobs.extend_sheet(
        read_for_parsing(spark, tables, "premium_sheet"), ingest_new_quotes, sheet_store
    )


def history_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Find stored rows that do not match the source quotes, since incremental runs never correct them."""
    return audits.reconcile_history(
        _read_premium_store(spark, tables), read_table(spark, tables, "daily_quotes")
    )


def premium_grid(
    spark: SparkSession,
    tables: str,
    search: str = "",
    days: int = 10,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Return labels and premium bands for matching stocks over the latest ``days`` dates (0 means all)."""
    return history_views.premium_grid(
        _read_premium_store(spark, tables), search, days, measures
    )


def premium_grid_sorted(
    spark: SparkSession, tables: str, measure: str = "next_current"
) -> DataFrame:
    """Rank all stocks by ``measure`` on the latest date, in ascending and descending order."""
    return history_views.sort_grid(_read_premium_store(spark, tables), measure)


def history_search(
    spark: SparkSession,
    tables: str,
    texts: Sequence[str] = (" fin ", "&", "_", ""),
    days: int = 20,
    measures: Sequence[str] = _PREMIUM_COLUMNS,
) -> DataFrame:
    """Look up the recent history of the symbols that contain each search term."""
    return history_views.search_symbols(
        _read_premium_store(spark, tables), texts, days, measures
    )


def history_summary(
    spark: SparkSession,
    tables: str,
    search: str = "fin",
    days: int = 10,
    measures: Sequence[str] = _PREMIUM_COLUMNS,
) -> DataFrame:
    """Count the stocks, days and columns in the full history and in a filtered grid."""
    return history_views.history_summary(
        _read_premium_store(spark, tables), search, days, measures
    )


def history_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count stocks by premium band for each stored date, most recent first."""
    return history_views.history_daily_counts(_read_premium_store(spark, tables))


def rolling_premium_zscore(
    spark: SparkSession, tables: str, baseline: int = 20
) -> DataFrame:
    """Flag rich and cheap rolls using a rolling z-score against each stock's prior premiums."""
    return premium_series.rolling_zscore(_read_premium_store(spark, tables), baseline)


def smoothed_roll_premium(
    spark: SparkSession, tables: str, span: int = 10
) -> DataFrame:
    """Smooth each stock's roll premium with an exponentially weighted moving average."""
    return premium_series.smooth_premiums(_read_premium_store(spark, tables), span)


def premium_band_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Count premium band transitions between consecutive stored dates."""
    return premium_series.band_transitions(_read_premium_store(spark, tables))


def symbol_listing_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Infer listings, suspensions and delistings from gaps in each stock's history."""
    return premium_series.listing_spans(_read_premium_store(spark, tables))


def premium_mean_reversion(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the mean-reversion speed of each stock's roll premium and forecast its next value."""
    return premium_series.fit_mean_reversion(_read_premium_store(spark, tables))


def premium_outlier_clipping(spark: SparkSession, tables: str) -> DataFrame:
    """Detect roll premium outliers by iteratively clipping each day's cross-section until none remain."""
    return outliers.clip_outliers(_read_premium_store(spark, tables))


def approx_premium_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate roll premium quantiles per day, per month and overall."""
    return estimates.estimate_premium_quantiles(_read_premium_store(spark, tables))


def similar_premium_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Find each stock's nearest neighbors by roll premium movement, for paired spread trades."""
    return similarity.find_similar_paths(_read_premium_store(spark, tables))


def curve_shape_clusters(
    spark: SparkSession, tables: str, families: int = 4
) -> DataFrame:
    """Cluster stocks by their typical curve shape. ``families`` is the number of clusters."""
    return clusters.cluster_shapes(
        clusters.curve_shapes(_read_premium_store(spark, tables)), families
    )


def _read_premium_store(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "premium_store")


def _get_target_table(spark: SparkSession, output: str | None) -> DayTable:
    return jobs.history_table(spark, output or new_staging_path(spark, "history"))
