"""Tests for the continuity check on synthetic edge-case rows."""

import pytest

from rollwatch.operators.audits import find_continuity_breaks
from tests.support import day, make_df, collect_sorted_tuples

COLUMNS = (
    "line_id",
    "trade_date",
    "contract",
    "close_px",
    "prev_close_px",
    "oi",
    "oi_chg",
)
MON, TUE, WED, THU = (day(f"2026-04-0{day_of_month}") for day_of_month in (6, 7, 8, 9))

EDGE_CASE_LINES = [
    # Deduplication keeps the lowest line_id, regardless of input order or exact duplicates.
    (2, MON, "REPEATED", 50.0, None, 500, 0),
    (1, MON, "REPEATED", 10.0, None, 100, 0),
    (3, TUE, "REPEATED", 12.0, 11.0, 110, 5),
    (3, TUE, "REPEATED", 12.0, 11.0, 110, 5),
    (4, TUE, "REPEATED", 12.0, 10.0, 110, 10),
    # Nulls in the first row are not filled from later duplicates.
    (5, MON, "BLANK", None, None, 100, 0),
    (6, MON, "BLANK", 10.0, None, 100, 0),
    (7, TUE, "BLANK", 12.0, 11.0, 101, 0),
    # An empty contract name and a zero price are both valid values.
    (8, MON, "", 0.0, None, None, None),
    (9, TUE, "", 1.0, 2.0, 1, 1),
    # Rows with a null contract or date are not compared, but a null contract's date still counts as a trading day.
    (10, TUE, None, 1.0, 1.0, 1, 0),
    (11, WED, None, 2.0, 9.0, 9, 0),
    (12, THU, "REPEATED", 1.0, 99.0, 1, 0),
    (0, None, "REPEATED", 7.0, 7.0, 7, 0),
]


@pytest.mark.parametrize(
    ("others", "repeats"),
    [(0, 0), (4000, 0), (4000, 1000)],
    ids=["alone", "even", "hot"],
)
def test_edge_case_rows_produce_same_breaks_regardless_of_contract_skew(
    spark, any_size, others, repeats
):
    valid_rows = [
        (100 + n, (MON, TUE)[n % 2], f"C{n // 2}", 1.0, 1.0, 1, 0)
        for n in range(others)
    ]
    duplicate_rows = [
        (10_000 + n, (MON, TUE)[n % 2], "REPEATED", float(n), 0.0, n, 0)
        for n in range(repeats)
    ]
    quotes_df = make_df(
        spark,
        "daily_quotes",
        [
            dict(zip(COLUMNS, row))
            for row in [*duplicate_rows, *EDGE_CASE_LINES, *valid_rows]
        ],
    )
    assert collect_sorted_tuples(find_continuity_breaks(quotes_df.repartition(3))) == [
        (TUE, "", MON, 2.0, None),
        (TUE, "BLANK", MON, None, 1),
        (TUE, "REPEATED", MON, 1.0, 5),
    ]
