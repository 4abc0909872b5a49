"""Incrementally update tables from a stream of quote lines. A day's lines may span batches and arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from rollwatch.functions.numbers import CRORE, total
from rollwatch.operators.audits import contract_lines
from rollwatch.operators.calendar import distinct_days
from rollwatch.operators.curves import LEGS, curve_legs, build_history_revisions
from rollwatch.operators.futures import select_nearest_expiries
from rollwatch.operators.screen import (
    DEFAULT_TOP,
    merge_stock_totals,
    metrics_from_totals,
    aggregate_stock_totals,
    select_top_picks,
)
from rollwatch.schemas import HISTORY_SCHEMA, MEASURES, QUOTE_FIELDS, STOCK_DAY_KEY
from rollwatch.sinks.picks import PickStore
from rollwatch.staging import broadcast_if_within_limit, stage, stage_and_count
from rollwatch.streaming.batches import run_stream
from rollwatch.streaming.state import BatchLog

_LINE_CONTENT_FIELDS = {"trade_date": "date", **QUOTE_FIELDS}
_REVISIONS_SCHEMA = {**HISTORY_SCHEMA, "is_listed": "boolean", "revision": "bigint"}
_CONTRACTS_SCHEMA = {
    "contract": "string",
    "latest": "struct<symbol: string, instrument_type: string, expiry: date, close_px: double, oi: bigint>",
    "recency": "struct<trade_date: date, earliness: bigint>",
    "first_date": "date",
    "line_count": "bigint",
}
_FINGERPRINTS_SCHEMA = {"trade_date": "date", "high": "bigint", "low": "bigint"}
_ARRIVALS_SCHEMA = {
    "trade_date": "date",
    "instrument_type": "string",
    "line_count": "bigint",
    "distinct_lines": "bigint",
    "turnover_cr": "double",
    "late_lines": "bigint",
    "max_days_late": "int",
}


def maintain_history(
    quotes: DataFrame, output: str, poll: str | None = None
) -> DataFrame:
    """Maintain the premium history of all lines received so far in ``<output>/history``, and return it.

    A line outside a stock's three nearest expiries can never qualify later, so the only state is each
    batch's nearest three, stored in ``<output>/legs``. Only the stock-day keys present in a batch
    are recomputed and written.
    """
    spark = quotes.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_legs, row_count = stage_and_count(curve_legs(batch))
        state = BatchLog(
            spark, f"{output}/legs", dict(batch_legs.dtypes), _nearest_legs
        )
        state.append(batch_legs, batch_id)

        batch_keys = broadcast_if_within_limit(
            batch_legs.select(*STOCK_DAY_KEY), row_count
        )
        previous_legs = state.unmerged(distinct_days(batch_legs), before=batch_id).join(
            batch_keys, STOCK_DAY_KEY, "left_semi"
        )
        revisions = build_history_revisions(
            _nearest_legs(previous_legs.unionByName(batch_legs))
        )
        _history_log(spark, output).append(
            revisions.withColumn("revision", lit(batch_id).cast("bigint")), batch_id
        )

    run_stream(quotes, process_batch, output, poll)
    return read_streamed_history(spark, output)


def read_streamed_history(spark: SparkSession, output: str) -> DataFrame:
    """Read the current snapshot of the history that ``maintain_history`` writes under ``output``."""
    return (
        _history_log(spark, output).read().filter("is_listed").select(*HISTORY_SCHEMA)
    )


def maintain_picks(
    quotes: DataFrame, output: str, poll: str | None = None, top: int = DEFAULT_TOP
) -> DataFrame:
    """Maintain the screen results for all lines received so far in ``<output>/picks``, and return the picks.

    One late line can shift every percentile for its day, so each day in a batch is screened again,
    using the running totals per stock in ``<output>/totals`` rather than the raw lines.
    """
    spark = quotes.sparkSession
    store = PickStore(spark, f"{output}/picks")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_totals = stage(aggregate_stock_totals(batch))
        days = distinct_days(batch_totals)
        state = BatchLog(
            spark, f"{output}/totals", dict(batch_totals.dtypes), merge_stock_totals
        )
        state.append(batch_totals, batch_id)
        store.replace_days(
            select_top_picks(
                metrics_from_totals(state.read(days) if batch_id else batch_totals), top
            ),
            days,
        )

    run_stream(quotes, process_batch, output, poll)
    return store.read()


def maintain_latest_quotes(
    quotes: DataFrame, output: str, poll: str | None = None
) -> DataFrame:
    """Maintain the latest quote for each contract in ``<output>/contracts``, and return the quotes.

    The latest quote is the first line on the contract's most recent day, so late data for an older day only
    affects ``first_date`` and ``line_count``. Each batch writes one row per contract it contains.
    """
    contract_log = BatchLog(
        quotes.sparkSession, f"{output}/contracts", _CONTRACTS_SCHEMA, _merge_contracts
    )
    lines = contract_lines(quotes).select(
        "contract",
        struct("symbol", "instrument_type", "expiry", "close_px", "oi").alias("latest"),
        struct("trade_date", bitwise_not("line_id").alias("earliness")).alias(
            "recency"
        ),
        col("trade_date").alias("first_date"),
        lit(1).alias("line_count"),
    )
    run_stream(
        lines,
        lambda batch, batch_id: contract_log.append(_merge_contracts(batch), batch_id),
        output,
        poll,
    )
    return contract_log.read().select(
        "contract",
        "latest.symbol",
        "latest.instrument_type",
        "latest.expiry",
        "first_date",
        col("recency.trade_date").alias("last_date"),
        "latest.close_px",
        "latest.oi",
        "line_count",
    )


def monitor_arrivals(
    quotes: DataFrame, output: str, poll: str | None = None
) -> DataFrame:
    """Track line counts, duplicates, lateness and turnover per day and instrument type, and return the running totals.

    ``<output>/arrivals`` stores each batch's counts. A duplicate can arrive arbitrarily late, so
    ``<output>/seen`` stores a 128-bit fingerprint of every distinct line. Duplicates within a batch are
    combined map-side on that fingerprint, and a batch is only compared with state for the days it contains.
    """
    arrival_log = BatchLog(
        quotes.sparkSession, f"{output}/arrivals", _ARRIVALS_SCHEMA, _aggregate_arrivals
    )
    fingerprint_log = BatchLog(
        quotes.sparkSession, f"{output}/seen", _FINGERPRINTS_SCHEMA
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        lines, row_count = stage_and_count(_deduplicate_lines(batch))
        if batch_id:
            lines = stage(
                _flag_first_occurrences(
                    lines,
                    row_count,
                    fingerprint_log.unmerged(distinct_days(lines), before=batch_id),
                )
            )
        is_new = col("is_new")
        fingerprint_log.append(lines.filter(is_new), batch_id)

        metric_columns = {
            "instrument_type": coalesce("instrument_type", lit("")),
            "distinct_lines": is_new.cast("bigint"),
            "turnover_cr": when(is_new, col("turnover") / CRORE),
        }
        arrival_log.append(
            _aggregate_arrivals(lines.withColumns(metric_columns)), batch_id
        )

    run_stream(quotes.filter(isnotnull("trade_date")), process_batch, output, poll)
    return arrival_log.read()


def _nearest_legs(legs: DataFrame) -> DataFrame:
    return select_nearest_expiries(legs, len(LEGS))


def _history_log(spark: SparkSession, output: str) -> BatchLog:
    def select_latest_revisions(revisions: DataFrame) -> DataFrame:
        latest = F.max(struct("revision", "is_listed", *MEASURES))
        return (
            revisions.groupBy(*STOCK_DAY_KEY)
            .agg(latest.alias("last"))
            .select(*STOCK_DAY_KEY, "last.*")
        )

    return BatchLog(
        spark, f"{output}/history", _REVISIONS_SCHEMA, select_latest_revisions
    )


def _merge_contracts(contracts: DataFrame) -> DataFrame:
    return contracts.groupBy("contract").agg(
        max_by("latest", "recency").alias("latest"),
        F.max("recency").alias("recency"),
        F.min("first_date").alias("first_date"),
        F.sum("line_count").alias("line_count"),
    )


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Return one row per distinct line, shuffling only the fingerprint and the columns needed for the metrics."""
    days_late = greatest(datediff(col("loaded_at").cast("date"), "trade_date"), lit(0))
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        part for name in _LINE_CONTENT_FIELDS for part in (isnull(name), name)
    ]
    hashed_lines = lines.withColumns(
        {half: xxhash64(lit(half), *hash_inputs) for half in ("high", "low")}
    )
    return hashed_lines.groupBy(
        "trade_date", "instrument_type", "turnover", "high", "low"
    ).agg(
        count("*").alias("line_count"),
        count_if(days_late > 0).alias("late_lines"),
        F.max(days_late).alias("max_days_late"),
        lit(True).alias("is_new"),
    )


def _flag_first_occurrences(
    lines: DataFrame, row_count: int, seen_fingerprints: DataFrame
) -> DataFrame:
    """Flag unseen lines as ``is_new``. Small batches are broadcast to avoid shuffling ``seen_fingerprints``."""
    join_keys = list(_FINGERPRINTS_SCHEMA)
    duplicates = seen_fingerprints.join(
        broadcast_if_within_limit(lines.select(join_keys), row_count),
        join_keys,
        "left_semi",
    )
    duplicates = duplicates.withColumn("is_new", lit(False))
    return (
        lines.drop("is_new")
        .join(broadcast_if_within_limit(duplicates, row_count), join_keys, "left")
        .fillna({"is_new": True})
    )


def _aggregate_arrivals(counts: DataFrame) -> DataFrame:
    sums = [
        total(name).alias(name)
        for name in ("line_count", "distinct_lines", "turnover_cr", "late_lines")
    ]
    return counts.groupBy("trade_date", "instrument_type").agg(
        *sums, F.max("max_days_late").alias("max_days_late")
    )
