"""Tests for the scanner board and the momentum scan."""

import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from rollwatch import commands
from rollwatch.operators.momentum import build_feed_pages
from rollwatch.operators.scanner import parse_feeds, extract_scanner_hits
from rollwatch.plans.scanner import queries
from rollwatch.sinks.files import write_text_files
from rollwatch.sinks.findings import read_findings
from rollwatch.sources.files import read_documents
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    records,
    run_sql_definition,
    collect_sorted_tuples,
)


def format_indian_number(value: float | None) -> str | None:
    if value is None:
        return None
    integer_part, decimals = str(
        Decimal(repr(abs(value))).quantize(Decimal("0.001"), ROUND_HALF_UP)
    ).split(".")
    groups = [integer_part[-3:]]
    integer_part = integer_part[:-3]
    while integer_part:
        groups = [integer_part[-2:], *groups]
        integer_part = integer_part[:-2]
    return "-" * (value < 0) + ",".join(groups) + f".{decimals}".rstrip("0").rstrip(".")


def expected_board(tables: str, date_by_feed: dict, sort_key) -> list[dict]:
    hits_by_feed = defaultdict(list)
    for hit in sorted(
        run_sql_definition("scanner_feed_load", tables),
        key=lambda hit: (sort_key(hit), hit["pos"]),
    ):
        if f"{hit['trade_date']:%Y%m%d}" == date_by_feed[hit["feed_id"]]:
            hits_by_feed[hit["feed_id"]].append(hit)
    return [
        {
            **{name: hit[name] for name in ("feed_id", "trade_date", "symbol", "mcap")},
            "row_pos": row_pos,
            "mcap_label": format_indian_number(hit["mcap"]),
            "sector_label": hit["sector"] or "—",
        }
        for hits in hits_by_feed.values()
        for row_pos, hit in enumerate(hits, 1)
    ]


def test_board_shows_first_listed_date_per_feed_sorted_by_market_cap(spark, tables):
    feeds = {
        row["feed_id"]: json.loads(row["feed"] or "null")
        for row in run_sql_definition("readable_feeds", tables)
    }
    first_dates = {
        key: (feed.get("dates") or [None])[0]
        for key, feed in feeds.items()
        if isinstance(feed, dict)
    }
    expected = expected_board(tables, first_dates, lambda hit: -(hit["mcap"] or 0))
    assert expected
    assert_same_rows(queries.scanner_board(spark, tables), expected)


def test_lookup_shows_requested_date_sorted_by_sector(spark, tables):
    expected = expected_board(
        tables, defaultdict(lambda: "20260209"), lambda hit: hit["sector"] or ""
    )
    assert expected
    assert_same_rows(queries.scanner_lookup(spark, tables), expected)


def test_sort_preserves_feed_order_for_ties(spark, tmp_path):
    hits = [
        {"symbol": "CCC", "mcap": 4200, "sector": "Energy"},
        {"symbol": "AAA", "mcap": 123456, "sector": "Power"},
    ]
    feed = {
        "dates": ["20260410", "20260409"],
        "picks": {"20260410": [*hits, {"symbol": "BBB", "mcap": 4200}]},
    }
    (tmp_path / "feed.json").write_text(json.dumps(feed, indent=2))

    def get_symbols(**options) -> list[str]:
        return [
            row["symbol"]
            for row in commands.show_scanner(spark, str(tmp_path), **options).collect()
        ]

    assert get_symbols() == ["AAA", "CCC", "BBB"]
    assert get_symbols(descending=False) == ["CCC", "BBB", "AAA"]
    assert get_symbols(sort_by="sector") == ["BBB", "CCC", "AAA"]
    assert get_symbols(day="20260409") == []


def test_type_mismatch_does_not_affect_other_values(spark):
    # Synthetic feed with deliberate schema mismatches.
    text = '{"dates": 5, "picks": {"20260408": "none", "20260409": [7, null, {"symbol": "AAA", "mcap": NaN}]}}'
    hits_df = extract_scanner_hits(
        parse_feeds(
            make_df(spark, "scanner_feeds", [{"feed_id": 1, "json_text": text}])
        )
    )
    assert collect_sorted_tuples(hits_df, "pos", "symbol", "mcap") == [
        (1, None, None),
        (2, None, None),
        (3, "AAA", None),
    ]


def test_truncated_feed_or_trailing_content_yields_no_hits(spark):
    hits = [{"symbol": 'A"}', "mcap": 1.5}, {"symbol": "B", "mcap": "none"}]
    suffixes = [
        "}",
        "]",
        ",",
        "x",
        ',"x":1',
        ',"short_picks":{}',
        ',"complete":true} junk',
        ',{"seal":1}]',
        "][",
    ]
    for hit_count in (1, 2):
        text = json.dumps(
            {
                "picks": {"20260409": hits[:hit_count]},
                "dates": ["20260409"],
                "complete": True,
            }
        )
        malformed = [text[:end] for end in range(len(text))] + [
            text + suffix for suffix in (*suffixes, text, f",{text}")
        ]
        feeds = [
            {"feed_id": feed_id, "json_text": feed}
            for feed_id, feed in enumerate([f"\n {text}\r\n", *malformed])
        ]
        assert (
            collect_sorted_tuples(
                extract_scanner_hits(
                    parse_feeds(make_df(spark, "scanner_feeds", feeds))
                ),
                "feed_id",
            )
            == [(0,)] * hit_count
        )


def test_duplicate_json_keys_resolve_to_last_value(spark):
    texts = [
        '{"picks": {"20260409": [{"symbol": "A", "mcap": "n/a", "x": 1, "x": 2}]}}',
        '{"picks": {"20260409": [{"mcap": {"x": 1, "x": 2}, "symbol": "A"}]}, "seal": {}}',
        '{"picks": {"20260409": [{"symbol": "B"}], "20260409": [{"symbol": "C", "symbol": "A"}]}}',
    ]
    feeds_df = make_df(
        spark,
        "scanner_feeds",
        [{"feed_id": n, "json_text": text} for n, text in enumerate(texts)],
    )
    assert collect_sorted_tuples(
        extract_scanner_hits(parse_feeds(feeds_df)), "feed_id", "symbol", "mcap"
    ) == [(n, "A", None) for n in range(3)]


def test_140_mb_feed_with_one_invalid_value_keeps_all_hits(spark):
    hit = concat(
        lit('{"mcap": 1, "remark": "'),
        repeat(col("id").cast("string"), 1_000_000),
        lit('"},'),
    )
    text = concat(
        lit('{"picks": {"20260409": ['), repeat(hit, 140), lit('{"mcap": "n/a"}]}}')
    )
    feeds_df = spark.range(0, 1, 1, 1).select(
        col("id").alias("feed_id"), text.alias("json_text")
    )
    assert collect_sorted_tuples(
        extract_scanner_hits(parse_feeds(feeds_df)), "mcap"
    ) == [(1.0,)] * 140 + [(None,)]


def test_unreadable_feeds_are_recorded(spark, sample, tmp_path):
    queries.scanner_feed_load(spark, sample, str(tmp_path))
    unreadable = sorted(
        (row["feed_id"],)
        for row in run_sql_definition("readable_feeds", sample)
        if row["feed"] is None
    )
    assert (
        unreadable
        and collect_sorted_tuples(
            read_findings(spark, str(tmp_path), "unreadable_documents"), "feed_id"
        )
        == unreadable
    )


def test_momentum_scan_matches_reference_and_round_trips_as_feeds(
    spark, sample, tmp_path
):
    levels_by_symbol = defaultdict(list)
    hits_by_date = defaultdict(list)
    feed_hits = sorted(
        run_sql_definition("scanner_feed_load", sample),
        key=itemgetter("trade_date", "feed_id", "pos"),
    )
    for row in sorted(
        run_sql_definition("continuous_front_series", sample),
        key=lambda row: row["trade_date"],
    ):
        levels = levels_by_symbol[row["symbol"]]
        levels.append(row["index_level"])
        if len(levels) < 20:
            continue
        consolidation = levels[-5:]
        momentum_pct, range_pct = np.round(
            [
                (consolidation[0] / levels[-20] - 1) * 100,
                (max(consolidation) / min(consolidation) - 1) * 100,
            ],
            2,
        )
        if momentum_pct >= 5 and range_pct <= 3:
            symbol_hits = [hit for hit in feed_hits if hit["symbol"] == row["symbol"]]
            as_of_hits = [
                hit for hit in symbol_hits if hit["trade_date"] <= row["trade_date"]
            ]
            hit = {name: row[name] for name in ("trade_date", "symbol", "close_px")}
            hit["mcap"] = next(
                (
                    hit["mcap"]
                    for hit in reversed(as_of_hits)
                    if hit["mcap"] is not None
                ),
                None,
            )
            hit["sector"] = next(
                (hit["sector"] for hit in reversed(as_of_hits) if hit["sector"]), None
            )
            hits_by_date[row["trade_date"]].append(
                {**hit, "momentum_pct": momentum_pct, "range_pct": range_pct}
            )
    for hits in hits_by_date.values():
        hits.sort(
            key=lambda hit: (hit["mcap"] is None, -(hit["mcap"] or 0), hit["symbol"])
        )
    expected = [
        {**hit, "pos": pos}
        for hits in hits_by_date.values()
        for pos, hit in enumerate(hits, 1)
    ]

    scan_df = queries.momentum_consolidation_scan(spark, sample, str(tmp_path))

    assert any(hit["sector"] for hit in expected)
    assert_same_rows(scan_df, expected)
    published_df = extract_scanner_hits(
        parse_feeds(read_documents(spark, str(tmp_path), "feed_id"))
    ).drop("feed_id")
    assert_same_rows(published_df, scan_df.select(*published_df.columns))
    with pytest.raises(FileExistsError):
        queries.momentum_consolidation_scan(spark, sample, str(tmp_path))


def test_paginated_scan_reads_back_as_single_feed(spark, any_size, tmp_path):
    schema = {
        "trade_date": "date",
        "pos": "int",
        "symbol": "string",
        "mcap": "double",
        "sector": "string",
    }
    rows = [
        (day(f"2026-04-0{n}"), pos, f"S{9 - pos}", None, None)
        for n in (8, 9)
        for pos in range(1, n - 3)
    ]
    pages_df = build_feed_pages(make_df(spark, schema, rows), "scan", hits_per_page=2)
    assert write_text_files(pages_df, str(tmp_path)) == 5
    assert all(
        json.loads(page["text"])["dates"] == ["20260409", "20260408"]
        for page in records(pages_df)
    )

    for requested_date, expected in (None, rows[4:]), ("20260408", rows[:4]):
        board_df = commands.show_scanner(spark, str(tmp_path), requested_date)
        assert len(set(collect_sorted_tuples(board_df, "feed_id"))) == 1
        assert collect_sorted_tuples(board_df, "trade_date", "row_pos", "symbol") == [
            row[:3] for row in expected
        ]
