"""Dashboard views of the premium history: search, grid, sorting and summary counts."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    struct,
    upper,
    when,
    zeroifnull,
)

from rollwatch.functions.dates import SHORT_LABEL_FORMAT, date_label
from rollwatch.functions.labels import fixed_label, premium_band, premium_state
from rollwatch.operators.calendar import (
    last_n_days,
    latest_day,
    on_days,
    trading_calendar,
    with_calendar,
)
from rollwatch.operators.history import align_days, cell_columns, collect_by_symbol
from rollwatch.operators.ranking import with_global_row_number
from rollwatch.schemas import MEASURES, STOCK_DAY_KEY

# Column prefix and number of decimal places for each measure in the grid.
_DISPLAY_FORMATS = {
    "current_px": ("px", 1),
    "next_current": ("next", 2),
    "far_next": ("far", 2),
}

# Maps each premium state to its column in the daily counts.
_STATE_COLUMNS = {
    "pos-strong": "pos_strong",
    "pos": "pos_weak",
    "flat": "flat",
    "neg": "neg_weak",
    "neg-strong": "neg_strong",
    "missing": "no_premium",
}


@dataclass(frozen=True)
class GridSort:
    """Sort order for grid rows: by symbol, or by a measure on a given date (the latest by default).

    By default, symbols sort ascending and measures descending.
    """

    by: str = "symbol"
    day: dt.date | None = None
    descending: bool | None = None

    def order(self) -> list[Column]:
        """Return the sort expressions. Null measures sort as 0, and ties are broken by symbol."""
        if self.by == "symbol":
            return [desc("symbol") if self.descending else asc("symbol")]
        sort_key = zeroifnull(self.by) + 0.0
        return [
            sort_key.asc() if self.descending is False else sort_key.desc(),
            asc("symbol"),
        ]


def select_measures(measures: Sequence[str]) -> list[str]:
    """Validate the selected measures and return them in ``MEASURES`` order. The selection may be empty."""
    if unknown := set(measures) - set(MEASURES):
        raise ValueError(
            f"unknown measures {sorted(unknown)}; choose from {list(MEASURES)}"
        )
    return [measure for measure in MEASURES if measure in measures]


def symbol_matches(text: str) -> Column:
    """Return whether the symbol contains the trimmed text (case-insensitive, no wildcards)."""
    return (
        upper("symbol").contains(upper(lit(text.strip())))
        if text.strip()
        else lit(True)
    )


def search_symbols(
    history: DataFrame, search_terms: Sequence[str], days: int, measures: Sequence[str]
) -> DataFrame:
    """Return the recent history of symbols matching each search term, evaluating all terms in one scan."""
    matched_terms = array(
        *[when(symbol_matches(term), term) for term in dict.fromkeys(search_terms)]
    ).cast("array<string>")
    recent = history.filter(on_days(last_n_days(history, days)))
    matches = recent.select(
        explode(matched_terms).alias("search_text"),
        *STOCK_DAY_KEY,
        *select_measures(measures),
    )
    return matches.filter(col("search_text").isNotNull())


def get_sort_values(
    history: DataFrame, measure: str, trade_date: dt.date | None
) -> DataFrame:
    """Return every symbol in the history with its ``measure`` on ``trade_date``, or null if missing."""
    (measure,) = select_measures([measure])
    value_on_date = when(col("trade_date") == lit(trade_date), col(measure))
    return history.groupBy("symbol").agg(F.max(value_on_date).alias(measure))


def sort_grid(
    history: DataFrame, measure: str = "next_current", trade_date: dt.date | None = None
) -> DataFrame:
    """Return each symbol's descending and ascending grid position when sorted by a measure on one date."""
    symbols = get_sort_values(history, measure, trade_date or latest_day(history))
    symbols = with_global_row_number(
        symbols, GridSort(measure, descending=True).order(), "pos_desc"
    )
    return with_global_row_number(
        symbols, GridSort(measure, descending=False).order(), "pos_asc"
    )


def premium_grid(
    history: DataFrame,
    search: str = "",
    days: int = 10,
    measures: Sequence[str] = MEASURES,
    sort: GridSort = GridSort(),
) -> DataFrame:
    """Build the formatted grid with one row per matching symbol and recent date, including empty cells.

    ``days`` selects the latest dates of the unfiltered history (0 for all). ``row_pos`` and ``date_pos``
    give each cell's coordinates. Premium measures include their colour band.
    """
    matches = history.filter(symbol_matches(search))
    if sort.by == "symbol":
        symbols = matches.select("symbol").distinct()
    else:
        symbols = get_sort_values(matches, sort.by, sort.day or latest_day(history))
    row_positions = with_global_row_number(symbols, sort.order(), "row_pos").select(
        "symbol", "row_pos"
    )

    labels, bands = [], []
    for measure in select_measures(measures):
        prefix, decimals = _DISPLAY_FORMATS[measure]
        labels.append(
            fixed_label(col(measure), decimals, missing="-").alias(f"{prefix}_label")
        )
        if measure != "current_px":
            bands.append(premium_band(col(measure)).alias(f"{prefix}_band"))
    cells = align_days(row_positions, matches, last_n_days(history, days))
    formatted_date = date_label("trade_date", SHORT_LABEL_FORMAT).alias("date_label")
    return cells.select(
        "symbol", "trade_date", "row_pos", "date_pos", formatted_date, *labels, *bands
    )


def pivot_grid(cells: DataFrame) -> DataFrame:
    """Pivot ``premium_grid`` output for display: one row per symbol, one column per date and measure."""
    visible_measures = [
        measure
        for measure in MEASURES
        if f"{_DISPLAY_FORMATS[measure][0]}_label" in cells.columns
    ]
    labels = array(
        *[f"{_DISPLAY_FORMATS[measure][0]}_label" for measure in visible_measures]
    )
    grouped = collect_by_symbol(
        cells, struct("date_pos", "row_pos", labels.alias("labels")), "days"
    )
    rows = grouped.select(
        get("days.row_pos", 0).alias("row_pos"),
        "symbol",
        flatten("days.labels").alias("cells"),
    )
    return rows.selectExpr(
        "row_pos", "symbol", *cell_columns(last_n_days(cells, 0), visible_measures)
    )


def history_summary(
    history: DataFrame, search: str, days: int, measures: Sequence[str]
) -> DataFrame:
    """Count symbols, dates and columns in the full history (scope ``all``) and filtered grid (scope ``view``)."""
    symbol_stats = (
        history.select("symbol")
        .distinct()
        .agg(
            count("*").alias("stocks"), count_if(symbol_matches(search)).alias("found")
        )
    )
    date_stats = (
        history.select("trade_date")
        .distinct()
        .agg(count("*").alias("dates"), F.max("trade_date").alias("latest"))
    )
    combined_stats = symbol_stats.unionByName(date_stats, allowMissingColumns=True)
    totals = combined_stats.agg(
        *[F.max(column).alias(column) for column in combined_stats.columns]
    )

    def build_summary(
        scope: str, symbol_count_col: str, date_count: Column, columns_per_day: int
    ) -> Column:
        return struct(
            lit(scope).alias("scope"),
            col(symbol_count_col).alias("symbol_count"),
            date_count.alias("date_count"),
            (date_count * columns_per_day).alias("column_count"),
        )

    visible_date_count = least("dates", lit(days)) if days else col("dates")
    full_summary = build_summary("all", "stocks", col("dates"), len(MEASURES))
    view_summary = build_summary(
        "view", "found", visible_date_count, len(select_measures(measures))
    )
    latest_label = coalesce(date_label("latest", SHORT_LABEL_FORMAT), lit("N/A"))
    return totals.select(
        inline(array(full_summary, view_summary)),
        col("latest").alias("latest_date"),
        latest_label.alias("latest_label"),
    )


def history_daily_counts(history: DataFrame) -> DataFrame:
    """Count symbols by premium band for each stored date, numbering the dates newest first."""
    state_counts = [
        count_if(col("state") == state).alias(column)
        for state, column in _STATE_COLUMNS.items()
    ]
    states = history.select(
        "trade_date", premium_state(col("next_current")).alias("state")
    )
    daily_counts = states.groupBy("trade_date").agg(
        count("*").alias("stocks"), *state_counts
    )
    numbered = with_calendar(daily_counts, trading_calendar(history), "date_pos")
    return numbered.select("trade_date", "date_pos", "stocks", *_STATE_COLUMNS.values())
