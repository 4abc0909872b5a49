"""Path-based entry points. Each public function is also a subcommand of ``python -m rollwatch``.

For commands that read quotes from ``source``, ``kind`` sets the source type: ``landing`` for a directory
of CSV reports (complete files or ``unpack`` output), ``archives`` for a directory of zip archives, or
``table`` for a quotes table written by ``load`` or ``load_archives``.
"""

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from rollwatch.functions.dates import Day, as_date
from rollwatch.jobs import history as history_jobs
from rollwatch.jobs import ingest, picks
from rollwatch.jobs.curves import publish_curves
from rollwatch.jobs.dashboard import Dashboard
from rollwatch.jobs.history import history_table
from rollwatch.jobs.refresh import (
    Warehouse,
    refresh_from_delivery,
    refresh_from_folder,
    refresh_from_quotes,
)
from rollwatch.operators import bundles, history_views, pick_lists, scanner
from rollwatch.operators import coverage as bookkeeping
from rollwatch.operators.calendar import distinct_days
from rollwatch.operators.screen import DEFAULT_TOP, format_picks_for_export
from rollwatch.paths import existing
from rollwatch.schemas import DAY_SIDE_KEY, MEASURES, QUOTES_SCHEMA, empty_table
from rollwatch.sinks.curves import sort_curves
from rollwatch.sinks.findings import read_findings, record_findings
from rollwatch.sinks.picks import PickStore
from rollwatch.sinks.sheet import VersionedSheetStore
from rollwatch.sources.archives import read_member_chunks
from rollwatch.sources.files import (
    list_files,
    read_archives,
    read_documents,
    read_feed_pages,
    read_pick_files,
)
from rollwatch.sources.landing import list_landed_days, read_landing
from rollwatch.streaming.landing import watch_landing


def refresh(
    spark: SparkSession,
    source: str,
    warehouse: str,
    kind: str = "landing",
    top: int = DEFAULT_TOP,
    sheet: bool = False,
) -> None:
    """Run the nightly job: add new days to the history, screen all days, publish the bundle and optionally the sheet."""
    target = Warehouse(spark, warehouse)
    if kind == "landing":
        refresh_from_folder(source, target, top)
    else:
        quotes, days = _load_quotes(spark, source, kind, warehouse)
        refresh_from_quotes(quotes, target, top, reported=days)
    if sheet:
        Dashboard(target).publish()


def unpack_and_refresh(
    spark: SparkSession,
    delivery: str,
    landing: str,
    warehouse: str,
    top: int = DEFAULT_TOP,
) -> None:
    """Extract zip archives into the landing directory and refresh, updating days that receive new report slices.

    Archives are identified by file name, so a redelivered archive replaces its previous version.
    """
    refresh_from_delivery(
        read_archives(spark, delivery), landing, Warehouse(spark, warehouse), top
    )


def publish(
    spark: SparkSession, landing: str, warehouse: str, top: int = DEFAULT_TOP
) -> DataFrame:
    """Refresh the warehouse, publish the dashboard's wide sheet and bundle, and summarize the published data."""
    refresh(spark, landing, warehouse, top=top, sheet=True)
    return published(spark, warehouse)


def published(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the stocks, dates and columns of the published sheet, and list its bundle's pick dates."""
    return Dashboard(Warehouse(spark, warehouse)).read().summary()


def watch(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    top: int = DEFAULT_TOP,
    poll: str | None = None,
) -> None:
    """Run a streaming refresh that reads only new reports, once or at an interval such as "5 minutes"."""
    watch_landing(landing, Warehouse(spark, warehouse), top, poll=poll)


def screen(
    spark: SparkSession,
    source: str,
    output: str,
    kind: str = "landing",
    day: Day | None = None,
    all_days: bool = False,
    top: int = DEFAULT_TOP,
) -> DataFrame:
    """Compute and store the long and short picks for one day (the latest by default) or for all days."""
    store = PickStore(spark, output)
    if all_days:
        quotes, days = _load_quotes(spark, source, kind, output)
        picks_df = picks.screen_all_days(quotes, store, top, days)
    else:
        day = day or (
            max(list_landed_days(spark, source), default=None)
            if kind == "landing"
            else None
        )
        picks_df = picks.screen_day(
            _load_quotes(spark, source, kind, output, day).quotes, store, day, top
        )
    return format_picks_for_export(picks_df).orderBy(*DAY_SIDE_KEY, "rank")


def bundle(spark: SparkSession, store: str) -> None:
    """Publish all picks in a ``screen`` output directory as a single JSON document."""
    PickStore(spark, existing(spark, store)).publish_bundle()


def desk_bundles(spark: SparkSession, lists: str, output: str) -> DataFrame:
    """Merge daily pick lists, from a flat directory or per-desk subdirectories, into one JSON document per desk."""
    bundles_df = picks.build_desk_bundles(read_pick_files(spark, lists), output)
    return bundles_df.select("desk_id", "long_dates", "short_dates")


def curves(
    spark: SparkSession,
    source: str,
    output: str,
    kind: str = "landing",
    day: Day | None = None,
) -> DataFrame:
    """Write the roll-premium report of one day, or of every day, as CSV."""
    quotes, days = _load_quotes(spark, source, kind, output, day)
    return sort_curves(publish_curves(quotes, output, day, days))


def history(
    spark: SparkSession,
    source: str,
    table: str,
    kind: str = "landing",
    rebuild: bool = False,
) -> None:
    """Add missing days to the history table. With ``rebuild``, also recompute existing days."""
    target = history_table(spark, table)
    if rebuild:
        quotes, days = _load_quotes(spark, source, kind, table)
        history_jobs.rebuild_history(quotes, target, days)
    else:
        history_jobs.extend_history(
            _load_quotes(spark, source, kind, table, skip_days=target.days()).quotes,
            target,
        )


def sheet(spark: SparkSession, landing: str, folder: str) -> None:
    """Add newly landed days to the wide history sheet in ``folder``."""
    sheet_store = VersionedSheetStore(spark, folder)

    def load_new_quotes(stored_days: list[dt.date]) -> DataFrame:
        return ingest.ingest_folder(
            spark, landing, folder, skip_days=stored_days
        ).quotes

    history_jobs.extend_sheet(sheet_store.read(), load_new_quotes, sheet_store)
    sheet_store.publish_pointer()


def import_sheet(spark: SparkSession, folder: str, table: str) -> None:
    """Import a wide sheet into a history table."""
    history_jobs.import_sheet(
        VersionedSheetStore(spark, existing(spark, folder)).read(),
        history_table(spark, table),
    )


def export_sheet(spark: SparkSession, table: str, folder: str) -> None:
    """Publish a history table as a wide sheet."""
    sheet_store = VersionedSheetStore(spark, folder)
    history_jobs.export_sheet(
        history_table(spark, existing(spark, table)).read(), sheet_store
    )
    sheet_store.publish_pointer()


def validate(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Check which landed reports can be loaded, and quarantine their malformed values."""
    return ingest.validate_reports(read_landing(spark, landing), output).orderBy(
        "file_name"
    )


def load(spark: SparkSession, landing: str, table: str, legacy: bool = True) -> None:
    """Load each day's last landed report, or its slices, into a quotes table; optionally backfill from legacy reports."""
    target = ingest.quotes_table(spark, table)
    loaded_days = distinct_days(
        ingest.store_quotes(ingest.ingest_folder(spark, landing, table), target)
    )
    if legacy:
        ingest.load_legacy(
            {landing: ingest.check_landed_legacy(spark, landing, loaded_days)}, target
        )
    else:
        record_findings(
            ingest.legacy_files(spark, landing, loaded_days),
            table,
            "skipped_legacy_files",
        )


def load_archives(
    spark: SparkSession, archives: str, table: str, legacy: bool = False
) -> None:
    """Load zipped reports into a quotes table; optionally backfill missing days from legacy reports."""
    archives_df = read_archives(spark, archives)
    target = ingest.quotes_table(spark, table)
    ingest.load_archives(archives_df, target)
    if legacy:
        ingest.load_legacy(
            {archives: ingest.check_legacy_members(read_member_chunks(archives_df))},
            target,
        )


def unpack(spark: SparkSession, archives: str, folder: str) -> DataFrame:
    """Extract a directory of zip archives and list each archive's members."""
    return ingest.unpack_delivery(read_archives(spark, archives), folder).orderBy(
        "archive_name", "member_no"
    )


def findings(
    spark: SparkSession, output: str, kind: str = "rejected_files"
) -> DataFrame:
    """Show the input data quality findings recorded in an output directory, latest run first."""
    return read_findings(spark, output, kind).orderBy("run", ascending=False)


def inventory(spark: SparkSession, landing: str) -> DataFrame:
    """List the files in the landing directory with their format, trading day and arrival delay."""
    return bookkeeping.landing_inventory(list_files(spark, landing)).orderBy(
        "file_name"
    )


def manifest(
    spark: SparkSession, landing: str, start: Day, end: Day, weekends: bool = False
) -> DataFrame:
    """List the days with no landed report and the archive paths to backfill them from."""
    missing = bookkeeping.backfill_manifest(
        list_files(spark, landing), as_date(start), as_date(end), weekends
    )
    return missing.orderBy("trade_date")


def coverage(
    spark: SparkSession,
    landing: str,
    table: str,
    as_of: Day | None = None,
    days: int = bookkeeping.DEFAULT_LOOKBACK_DAYS,
    summary: bool = False,
) -> DataFrame:
    """Reconcile the landing directory with a history table for each weekday up to ``as_of`` (today by default)."""
    stored_history = history_table(spark, table)
    pending_lines = read_landing(spark, landing, skip_days=stored_history.days()).lines
    sources = (
        list_files(spark, landing),
        empty_table(spark, QUOTES_SCHEMA),
        pending_lines,
        stored_history.read(),
    )
    audit = bookkeeping.coverage_audit(
        *sources, as_date(as_of or dt.date.today()), days
    )
    return (
        bookkeeping.coverage_summary(audit)
        if summary
        else audit.orderBy("trade_date", ascending=False)
    )


def grid(
    spark: SparkSession,
    table: str,
    search: str = "",
    days: int = 10,
    measures: Sequence[str] = MEASURES,
    sort_by: str = "symbol",
    sort_day: Day | None = None,
    descending: bool | None = None,
    bands: bool = False,
) -> DataFrame:
    """Show matching stocks from a history table for the most recent ``days`` (0 means all).

    Returns one row per stock. With ``bands``, returns one row per stock and day, including colour bands.
    """
    sort = history_views.GridSort(sort_by, sort_day and as_date(sort_day), descending)
    history_df = history_table(spark, existing(spark, table)).read()
    cells = history_views.premium_grid(history_df, search, days, measures, sort)
    return (
        cells.orderBy("row_pos", "date_pos")
        if bands
        else history_views.pivot_grid(cells).orderBy("row_pos")
    )


def summary(
    spark: SparkSession,
    table: str,
    search: str = "",
    days: int = 10,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Count a history table's stocks, days and columns, both overall and for the filtered view."""
    history_df = history_table(spark, existing(spark, table)).read()
    return history_views.history_summary(history_df, search, days, measures).orderBy(
        "scope"
    )


def pick_dates(spark: SparkSession, lists: str, side: str = "long") -> DataFrame:
    """List the dates that have a pick list for the given side (long or short), newest first."""
    return pick_lists.get_available_dates(read_pick_files(spark, lists), side).orderBy(
        "desk_id", "date_pos"
    )


def lookup(spark: SparkSession, lists: str, day: Day, side: str = "long") -> DataFrame:
    """Show one day's long or short picks from a directory of pick lists."""
    return pick_lists.lookup_picks(
        read_pick_files(spark, lists), as_date(day), side
    ).orderBy("desk_id", "pos")


def show_picks(
    spark: SparkSession, path: str, days: int = pick_lists.RECENT_DAYS
) -> DataFrame:
    """Show the first ``days`` dates listed in a bundle, or a directory of bundles, formatted for display."""
    board = bundles.picks_board(
        bundles.parse_bundles(read_documents(spark, path, "bundle_id")), days
    )
    return board.orderBy("bundle_id", board["trade_date"].desc(), "side", "pos")


def show_scanner(
    spark: SparkSession,
    path: str,
    day: Day | None = None,
    sort_by: str = "mcap",
    descending: bool | None = None,
) -> DataFrame:
    """Show one day of a scanner feed, or a directory of feeds, formatted for display."""
    board = scanner.build_paged_scanner_board(
        read_feed_pages(spark, path), day and as_date(day), sort_by, descending
    )
    return board.orderBy("feed_id", "row_pos")


def _load_quotes(
    spark: SparkSession,
    source: str,
    kind: str,
    output: str,
    day: Day | None = None,
    skip_days: Collection[dt.date] = (),
) -> ingest.ReportedQuotes:
    """Load quotes from a source. ``day`` and ``skip_days`` are only used to prune reads from a landing directory."""
    if kind == "landing":
        return ingest.ingest_folder(
            spark, source, output, day and as_date(day), skip_days
        )
    if kind == "archives":
        return ingest.ReportedQuotes(
            ingest.ingest_archives(read_archives(spark, source), output)
        )
    if kind == "table":
        table = ingest.quotes_table(spark, existing(spark, source))
        return ingest.ReportedQuotes(table.read(), table.written_days())
    raise ValueError(f"kind must be landing, archives or table, not {kind!r}")
