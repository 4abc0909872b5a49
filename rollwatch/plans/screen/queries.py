"""Named queries that run and backtest the build-up screen."""

from pyspark.sql import DataFrame, SparkSession

from rollwatch.functions.dates import Day
from rollwatch.jobs import picks as jobs
from rollwatch.operators import backtest, estimates, models, screen
from rollwatch.operators.curves import build_premium_history
from rollwatch.sinks.picks import PickStore
from rollwatch.sources.tables import read_table
from rollwatch.staging import new_staging_path


def front_month_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Return each stock's daily front-month price change, premium over spot and change in open interest."""
    return _load_metrics(spark, tables).drop("reported_date")


def buildup_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score and rank all long and short candidates, including each score's three component percentiles."""
    return screen.rank_candidates(_load_metrics(spark, tables))


def approx_buildup_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate candidate scores using sketches, for days where exact ranking is too expensive."""
    return estimates.approximate_scores(_load_metrics(spark, tables))


def buildup_backfill(
    spark: SparkSession,
    tables: str,
    top: int = screen.DEFAULT_TOP,
    output: str | None = None,
) -> DataFrame:
    """Screen every day for its top long and short candidates and store the picks."""
    return jobs.screen_all_days(
        _read_quotes(spark, tables), _get_pick_store(spark, output), top
    )


def buildup_screen_latest(
    spark: SparkSession,
    tables: str,
    top: int = screen.DEFAULT_TOP,
    output: str | None = None,
) -> DataFrame:
    """Screen the latest day, store its picks and return them in export format."""
    return screen.format_picks_for_export(
        jobs.screen_day(
            _read_quotes(spark, tables), _get_pick_store(spark, output), top=top
        )
    )


def buildup_screen_for_date(
    spark: SparkSession,
    tables: str,
    day: Day = "20260324",
    top: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Screen the given day and store up to ``top`` picks per side."""
    return jobs.screen_day(
        _read_quotes(spark, tables), _get_pick_store(spark, output), day, top
    )


def picks_rerun_after_reissue(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Store picks from the original reports, then overwrite the dates that the exchange reissued."""
    store = _get_pick_store(spark, output)
    jobs.screen_all_days(_read_quotes(spark, tables), store)
    return jobs.apply_reissues(read_table(spark, tables, "reissued_quotes"), store)


def buildup_breadth(spark: SparkSession, tables: str) -> DataFrame:
    """Break down each day's stocks into long build-up, short build-up, short covering and long unwinding."""
    return screen.buildup_breadth(_load_metrics(spark, tables))


def picks_with_roll_premiums(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich each pick with its roll premiums and that day's market median."""
    quotes = _read_quotes(spark, tables)
    return backtest.picks_with_roll_premiums(
        screen.buildup_screen(quotes), build_premium_history(quotes)
    )


def pick_next_day_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each pick's return from its close to the same contract's next close."""
    quotes = _read_quotes(spark, tables)
    return backtest.pick_returns(screen.buildup_screen(quotes), quotes)


def score_band_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Compare all candidates' next-day returns by score band to test whether higher scores outperform."""
    return backtest.score_band_returns(
        backtest.candidate_returns(_read_quotes(spark, tables))
    )


def score_weight_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Compare picks and returns under the default and alternative score weights."""
    return backtest.weight_sweep(_read_quotes(spark, tables))


def score_weight_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the weights of the three component percentiles to next-day returns."""
    return models.fit_score_weights(
        backtest.candidate_returns(_read_quotes(spark, tables))
    )


def next_day_direction_model(
    spark: SparkSession, tables: str, train_before: Day = "2026-03-01"
) -> DataFrame:
    """Train on dates before ``train_before`` and predict the probability of a next-day front-month rise for all dates."""
    return models.predict_direction(
        backtest.candidate_returns(_read_quotes(spark, tables)), train_before
    )


def _read_quotes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "daily_quotes")


def _load_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return screen.front_month_metrics(_read_quotes(spark, tables))


def _get_pick_store(spark: SparkSession, output: str | None) -> PickStore:
    return PickStore(spark, output or new_staging_path(spark, "picks"))
