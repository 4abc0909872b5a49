"""Filter stock futures from a report and rank each symbol's contracts by expiry.

A symbol's first, second and third futures are row ranks within the report, not calendar months: rows
with the same expiry, including duplicates, each get their own rank.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    datediff,
    lit,
    min_by,
    struct,
)

from rollwatch.operators.ranking import top_n, with_row_number

STOCK_FUTURE = "STF"

# Symbol comes first because Spark's sorter compares a prefix of the first key before full rows, and
# symbol has much higher cardinality than trade date.
BY_STOCK_DAY = ["symbol", "trade_date"]


def is_stock_future() -> Column:
    """Return whether ``instrument_type`` exactly matches the stock futures code, or null if it is null."""
    return col("instrument_type") == STOCK_FUTURE


def filter_stock_futures(quotes: DataFrame) -> DataFrame:
    """Return the stock futures rows with a non-null trade date and symbol."""
    return quotes.filter(
        is_stock_future() & col("trade_date").isNotNull() & col("symbol").isNotNull()
    )


def filter_quotes_by_date(quotes: DataFrame, trade_date: dt.date | None) -> DataFrame:
    """Return the quotes for ``trade_date``, or no rows if it is None."""
    return quotes.filter(col("trade_date") == lit(trade_date))


def days_to_expiry(expiry_col: str = "expiry") -> Column:
    """Return the number of calendar days from the trade date to expiry."""
    return datediff(expiry_col, "trade_date").alias("days_to_expiry")


def rank_expiries(quotes: DataFrame) -> DataFrame:
    """Assign each stock future an ``expiry_rank``, ordering by expiry (nulls last), then by file order."""
    futures = filter_stock_futures(quotes).select(
        "line_id", "trade_date", "symbol", "expiry", "contract", "close_px", "oi"
    )
    ranked = with_row_number(futures, BY_STOCK_DAY, _expiry_order(), "expiry_rank")
    return ranked.select(
        "line_id",
        "trade_date",
        "symbol",
        "expiry_rank",
        "expiry",
        days_to_expiry(),
        "contract",
        "close_px",
        "oi",
    )


def select_nearest_expiries(
    futures: DataFrame, n: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the ``n`` nearest futures per symbol and trade date, with their ``expiry_rank``.

    ``within`` lists additional partition columns for the ranking, such as the source file.
    """
    return top_n(futures, [*BY_STOCK_DAY, *within], _expiry_order(), n, "expiry_rank")


def front_month(*columns: str) -> Column:
    """Aggregate a symbol's futures to its front month, as a struct with ``expiry`` and the given columns.

    The struct sorts in expiry order, so the minimum of several results is their overall front month.
    """
    return F.min(
        struct(col("expiry").isNull().alias("undated"), "expiry", "line_id", *columns)
    )


def get_expiry_closes(futures: DataFrame) -> DataFrame:
    """Return the first close in file order for each symbol, trade date and non-null expiry."""
    with_expiry = futures.filter(col("expiry").isNotNull())
    return with_expiry.groupBy(*BY_STOCK_DAY, "expiry").agg(
        min_by("close_px", "line_id").alias("close_px")
    )


def _expiry_order() -> list[Column]:
    return [asc_nulls_last("expiry"), asc("line_id")]
