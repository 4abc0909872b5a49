"""Test queries against small synthetic datasets with hand-calculated expected results."""

import datetime as dt
import json

import pytest

from rollwatch.plans.catalog import get_named_queries
from rollwatch.schemas import PICK_HEADERS
from tests.support import assert_same_rows, write_tables

DAYS = [dt.date(2026, 4, 8) + dt.timedelta(n) for n in range(11)]
D1, D2, D3, D4, D5, D6, D7 = DAYS[:7]
APR = dt.date(2026, 4, 28)
MAY = dt.date(2026, 5, 26)
JUN = dt.date(2026, 6, 30)
ABSENT = object()


def make_futures_quotes(*records: tuple, **extra_columns) -> list[dict]:
    columns = (
        "trade_date",
        "symbol",
        "expiry",
        "close_px",
        "prev_close_px",
        "spot_px",
        "oi",
        "oi_chg",
        "turnover",
    )
    rows = [
        dict(zip(columns, r), line_id=n, instrument_type="STF", **extra_columns)
        for n, r in enumerate(records, 1)
    ]
    return [
        {**row, "contract": f"{row['symbol']}{row['expiry'].month}"} for row in rows
    ]


def premiums(**series: list) -> dict:
    rows = [
        (day, symbol, None, value, None)
        for symbol, values in series.items()
        for day, value in zip(DAYS, values)
    ]
    return {"premium_store": [row for row in rows if row[3] is not ABSENT]}


def feed(feed_id: int, scan_date: dt.date, **sectors: str | None) -> dict:
    hits = [{"symbol": symbol, "sector": sector} for symbol, sector in sectors.items()]
    return {
        "feed_id": feed_id,
        "json_text": json.dumps({"picks": {f"{scan_date:%Y%m%d}": hits}}),
    }


def make_pick_file(prefix: str, trade_date: dt.date, *csv_rows: str) -> tuple:
    return (
        1,
        f"{prefix}_PICKS_{trade_date:%Y%m%d}.csv",
        "\n".join([",".join(PICK_HEADERS.values()), *csv_rows]),
    )


# A rises on both days and has a duplicate contract row. B falls on both days and rolls from April to May.
LINES = [
    (D1, "A", APR, 100, 80, 80, 30, 10, 3e7),
    (D1, "A", MAY, 107, 100, 80, 10, 0, 1e7),
    (D1, "A", JUN, 0, 100, 80, None, None, None),
    (D1, "B", APR, 50, 100, 100, 60, -5, 1e7),
    (D2, "A", APR, 110, 100, 100, 20, -10, 1e7),
    (D2, "A", APR, 111, 100, 100, 20, -10, 1e7),
    (D2, "A", MAY, 110, 108, 100, 40, 25, 1e7),
    (D2, "B", MAY, 54, 60, 60, 20, 20, 2e7),
]
MARKET = {"daily_quotes": make_futures_quotes(*LINES)}
MARKET_WITH_B_EXIT = {
    "daily_quotes": make_futures_quotes(*LINES, (D2, "B", APR, 40, 0))
}

EXAMPLES = {
    "annualized_calendar_spreads": (
        MARKET,
        (D1, "A", APR, MAY, 28, 7.0, 7.0, 91.25),
        (D1, "A", MAY, JUN, 35, None, None, None),
        (D2, "A", APR, MAY, 28, 0.0, 0.0, 0.0),
    ),
    "expiry_rollover": (
        MARKET,
        (D1, "A", APR, 20, 40, 10, 25.0, 10.0),
        (D1, "B", APR, 20, 60, 0, 0.0, 10.0),
        (D2, "A", APR, 19, 80, 40, 50.0, 40.0),
        (D2, "B", MAY, 47, 20, 0, 0.0, 40.0),
    ),
    "basis_convergence": (
        MARKET,
        (19, 1, 10.0, 10.0, 10.0, 0.0),
        (20, 2, -12.5, -12.5, 37.5, 0.5),
        (47, 1, -10.0, -10.0, 10.0, 1.0),
    ),
    "continuous_front_series": (
        MARKET,
        (D1, "A", APR, 100.0, False, 100.0, 100.0),
        (D2, "A", APR, 110.0, False, 110.0, 110.0),
        (D1, "B", APR, 50.0, False, 100.0, 60.0),
        (D2, "B", MAY, 54.0, True, 90.0, 54.0),
    ),
    "repeated_contract_audit": (MARKET, (D2, "A4", 2, 2, 2, 5, 110.0, 111.0)),
    "quote_continuity_check": (MARKET, (D2, "A5", D1, 1.0, 5)),
    "reissue_diff": (
        {
            **MARKET,
            "reissued_quotes": make_futures_quotes((D1, "Z", APR, 1), file_name="a")
            + make_futures_quotes(
                LINES[0],
                (*LINES[1][:-1], None),
                LINES[2],
                (D1, "C", APR, 9),
                file_name="b",
            ),
        },
        (D1, "A5", "changed", 107.0, 107.0, 10, 10),
        (D1, "B4", "removed", 50.0, None, 60, None),
        (D1, "C4", "added", None, 9.0, None, None),
    ),
    "history_reconcile": (
        {
            **MARKET,
            "premium_store": [
                (D1, "A", 100, 7.5, None),
                (D1, "B", 50, None, None),
                (D2, "C", 1, 2, 3),
            ],
        },
        (D1, "A", "changed", 100.0, 7.5, None, 100.0, 7.0, None),
        (D2, "A", "only_rebuilt", None, None, None, 110.0, 0.91, -0.9),
        (D2, "B", "only_rebuilt", None, None, None, 54.0, None, None),
        (D2, "C", "only_stored", 1.0, 2.0, 3.0, None, None, None),
    ),
    "buildup_breadth": (
        MARKET,
        (D1, "long_buildup", 1, 0.5, 10, 3.0),
        (D1, "long_unwinding", 1, 0.5, -5, 1.0),
        (D2, "long_buildup", 1, 0.5, 5, 1.0),
        (D2, "short_buildup", 1, 0.5, 20, 2.0),
    ),
    "pick_next_day_returns": (
        MARKET_WITH_B_EXIT,
        (D1, "long", 1, "A", 100.0, APR, 100.0, D2, 110.0, 10.0),
        (D1, "long", 2, "B", 50.0, APR, 50.0, D2, 40.0, -20.0),
        (D1, "short", 1, "B", 100.0, APR, 50.0, D2, 40.0, 20.0),
        (D2, "long", 1, "A", 100.0, APR, 110.0, None, None, None),
    ),
    "score_band_returns": (
        MARKET,
        ("long", 50, 1, 0, None, None),
        ("long", 70, 1, 0, None, None),
        ("long", 80, 1, 0, None, None),
        ("long", 90, 1, 1, 10.0, 1.0),
        ("short", 90, 2, 0, None, None),
    ),
    # S0-S3 rank highest on every factor. X beats Y for fifth only if the price weight exceeds the others combined.
    "score_weight_sweep": (
        {
            "daily_quotes": make_futures_quotes(
                *[
                    (D1, f"S{n}", APR, 200 + n, 100, 100, 99, 10 + n, 10 + n)
                    for n in range(4)
                ],
                (D1, "X", APR, 100, 80, 100, 99, 1, 1),
                (D1, "Y", APR, 100, 90, 100, 99, 2, 2),
                (D2, "X", APR, 110),
                (D2, "Y", APR, 95),
            )
        },
        (40, 40, 20, "long", 5, 5, 1, -5.0),
        (40, 20, 40, "long", 5, 5, 1, -5.0),
        (20, 40, 40, "long", 5, 5, 1, -5.0),
        (60, 20, 20, "long", 5, 4, 1, 10.0),
        (20, 60, 20, "long", 5, 5, 1, -5.0),
        (20, 20, 60, "long", 5, 5, 1, -5.0),
    ),
    "scanner_hits_with_futures": (
        {
            **MARKET,
            "scanner_feeds": [
                feed(1, D1, A=None, Z=None),
                feed(2, D1, A=None),
                feed(3, D5, B=None),
            ],
        },
        (D1, "A", 2, D1, 0, 100.0, 25.0, 25.0, 33.33),
        (D1, "Z", 1, None, None, None, None, None, None),
        (D5, "B", 1, D2, 3, 54.0, -10.0, -10.0, None),
    ),
    "sector_premium_rollup": (
        {
            "daily_quotes": make_futures_quotes(
                *[(D1, symbol, APR, 100) for symbol in "ABCD"],
                *[
                    (D1, symbol, MAY, close)
                    for symbol, close in zip("ABC", (99, 103, 110))
                ],
            ),
            "scanner_feeds": [
                feed(2, D1, A="Oil", B="Gas"),
                feed(1, D2, A="Gas", B=""),
            ],
        },
        (D1, False, "Gas", 2, 1, 1.0, 1.0),
        (D1, False, "", 1, 0, 10.0, 10.0),
        (D1, True, "", 3, 1, 4.0, 3.0),
    ),
    "rolling_premium_zscore": (
        premiums(A=[1, 1, 3, 5, None, 5, 7]),
        (D1, "A", 1.0, 0, None, None),
        (D2, "A", 1.0, 1, 1.0, None),
        (D3, "A", 3.0, 2, 1.0, None),
        (D4, "A", 5.0, 3, 5 / 3, None),
        (D6, "A", 5.0, 4, 2.5, None),
        (D7, "A", 7.0, 5, 3.0, 2.0),
    ),
    "smoothed_roll_premium": (
        premiums(A=[None, 11, None, 0, ABSENT, 20]),
        (D1, "A", None, None),
        (D2, "A", 11.0, 11.0),
        (D3, "A", None, 11.0),
        (D4, "A", 0.0, 9.0),
        (D6, "A", 20.0, 11.0),
    ),
    "premium_band_transitions": (
        premiums(A=[1, 0.5, 0, None], B=[1, 1, ABSENT, -1], C=[-0.5, -1, -1, -1]),
        ("pos-strong", "pos", 1, 1, 0.5),
        ("pos-strong", "pos-strong", 1, 1, 0.5),
        ("pos", "flat", 1, 1, 1.0),
        ("flat", "missing", 1, 1, 1.0),
        ("neg", "neg-strong", 1, 1, 1.0),
        ("neg-strong", "neg-strong", 2, 1, 1.0),
    ),
    "symbol_listing_spans": (
        premiums(A=[1, 1, None, ABSENT, 1, 1], B=[ABSENT, 1, ABSENT, ABSENT, 1]),
        ("A", D1, D6, 5, "from_start", "active"),
        ("B", D2, D2, 1, "listed", "suspended"),
        ("B", D5, D5, 1, "resumed", "delisted"),
    ),
    # A reverts to 2 with a one-day half-life. B is one lag pair short of the minimum, and C has zero variance.
    "premium_mean_reversion": (
        premiums(A=[2 + 1024 / 2**n for n in range(11)], B=range(10), C=[1] * 11),
        ("A", 10, 1.0, 0.5, 2.0, 1.0, 2.5),
    ),
    "pick_streaks": (
        {
            "pick_files": [
                make_pick_file("BTST", D1, "1,B,90", "2,A,80", "3,A,85"),
                make_pick_file("BTST", D4, "4,A,70"),
                make_pick_file("STBT", D5, "1,A,99"),
                make_pick_file("BTST", D6, "1,A,99", ",B,"),
                make_pick_file("BTST", D7, ",B,"),
            ]
        },
        (1, "long", "A", D1, D4, 2, 2, 85.0),
        (1, "long", "B", D6, D7, 2, None, None),
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables, *expected_rows = EXAMPLES[name]
    result_df = get_named_queries()[name](spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        result_df,
        [dict(zip(result_df.columns, row, strict=True)) for row in expected_rows],
    )
