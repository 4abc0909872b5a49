"""Named queries on the futures curves in ``daily_quotes``."""

from pyspark.sql import DataFrame, SparkSession

from rollwatch.functions.dates import Day
from rollwatch.jobs.curves import publish_curves
from rollwatch.operators import audits, estimates, term_structure
from rollwatch.operators.futures import rank_expiries
from rollwatch.operators.screen import front_month_metrics
from rollwatch.operators.spread_trades import backtest_spread_trades
from rollwatch.sources.tables import read_table
from rollwatch.staging import new_staging_path


def roll_premium_snapshot(
    spark: SparkSession, tables: str, day: Day = "2026-01-23", output: str | None = None
) -> DataFrame:
    """Publish one day's report of each stock's three nearest futures and the roll premiums between them."""
    return publish_curves(
        _read_quotes(spark, tables), output or new_staging_path(spark, "curves"), day
    ).drop("trade_date")


def roll_premium_curves(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the roll-premium report for every day at once."""
    return publish_curves(
        _read_quotes(spark, tables), output or new_staging_path(spark, "curves")
    )


def expiry_ladder(spark: SparkSession, tables: str) -> DataFrame:
    """Rank futures by expiry within each stock and day."""
    return rank_expiries(_read_quotes(spark, tables))


def annualized_calendar_spreads(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the spread and annualized rate between adjacent expiries."""
    return term_structure.calendar_spreads(_read_quotes(spark, tables))


def expiry_rollover(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each stock's percentage of open interest beyond the front expiry with the market's."""
    return term_structure.expiry_rollover(_read_quotes(spark, tables))


def basis_convergence(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the front-month premium over spot by days to expiry."""
    return term_structure.basis_convergence(
        front_month_metrics(_read_quotes(spark, tables))
    )


def continuous_front_series(spark: SparkSession, tables: str) -> DataFrame:
    """Build a continuous, roll-adjusted front-month price series for each stock."""
    return term_structure.continuous_front_series(
        front_month_metrics(_read_quotes(spark, tables))
    )


def repeated_contract_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate contracts within a report, which shift curve legs and inflate open interest."""
    return audits.find_duplicate_contracts(_read_quotes(spark, tables))


def quote_continuity_check(spark: SparkSession, tables: str) -> DataFrame:
    """Find previous closes and open-interest changes that are inconsistent with the prior day's report."""
    return audits.find_continuity_breaks(_read_quotes(spark, tables))


def reissue_diff(spark: SparkSession, tables: str) -> DataFrame:
    """List the contracts that a reissued report adds, removes or changes."""
    return audits.reissue_diff(
        _read_quotes(spark, tables), read_table(spark, tables, "reissued_quotes")
    )


def approx_distinct_contracts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct contract and underlying counts per instrument type, by month and overall."""
    return estimates.estimate_distinct_contracts(_read_quotes(spark, tables))


def _read_quotes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "daily_quotes")
