"""Tests for building bundles from pick lists and reading them back."""

import json
from collections import defaultdict

from rollwatch import commands
from rollwatch.plans.desks import queries
from rollwatch.schemas import PICK_HEADERS
from rollwatch.sinks.findings import read_findings
from tests.support import (
    read_data_files,
    records,
    run_sql_definition,
    collect_sorted_tuples,
)


def test_each_desk_bundle_contains_its_pick_lists_in_order(spark, tables, tmp_path):
    picks = run_sql_definition("pick_files_load", tables)
    picks.sort(
        key=lambda pick: (pick["side"], -pick["trade_date"].toordinal(), pick["pos"])
    )
    expected = defaultdict(
        lambda: {"picks": defaultdict(list), "short_picks": defaultdict(list)}
    )
    for pick in picks:
        section = expected[pick["desk_id"]][
            "picks" if pick["side"] == "long" else "short_picks"
        ]
        section[f"{pick['trade_date']:%Y%m%d}"].append(
            {header: pick[name] for name, header in PICK_HEADERS.items()}
        )

    bundles = records(queries.picks_bundle_build(spark, tables, str(tmp_path)))

    assert sorted(bundle["desk_id"] for bundle in bundles) == sorted(expected)
    assert read_data_files(tmp_path) == {
        f"desk_{row['desk_id']}.json": row["bundle_json"].encode() for row in bundles
    }
    for bundle in bundles:
        sections = expected[bundle["desk_id"]]
        dates = sorted({*sections["picks"], *sections["short_picks"]}, reverse=True)
        assert bundle == {
            "desk_id": bundle["desk_id"],
            "dates": dates,
            "long_dates": len(sections["picks"]),
            "short_dates": len(sections["short_picks"]),
            "symbols": [
                pick["symbol"] for pick in picks if pick["desk_id"] == bundle["desk_id"]
            ],
            "bundle_json": json.dumps(
                {"dates": dates, **sections}, separators=(",", ":"), ensure_ascii=False
            ),
        }


def test_desks_without_picks_are_recorded(spark, awkward, tmp_path):
    queries.picks_bundle_build(spark, awkward, str(tmp_path))
    assert collect_sorted_tuples(
        read_findings(spark, str(tmp_path), "desks_without_picks"), "desk_id"
    ) == [(8,), (9,)]


def test_unreadable_bundles_are_recorded_once(spark, awkward, tmp_path):
    queries.picks_bundle_load(spark, awkward, str(tmp_path))
    incomplete = [
        (bundle_id, "not a complete JSON object")
        for bundle_id in (13, 15, 16, 17, 18, 19, 20)
    ]
    findings_df = read_findings(spark, str(tmp_path), "unreadable_documents")
    assert collect_sorted_tuples(findings_df, "bundle_id", "reason") == [
        (12, "no text"),
        *incomplete,
    ]


def test_lookup_bundle_and_show_commands_on_partitioned_pick_lists(spark, tmp_path):
    lists_dir = tmp_path / "lists"
    bundles_dir = str(tmp_path / "bundles")
    for desk_id, symbol in ((3, "AAA"), (4, "STALE"), (4, "BBB")):
        (lists_dir / f"desk_id={desk_id}").mkdir(parents=True, exist_ok=True)
        csv_text = f"\N{BYTE ORDER MARK}rank,TckrSymb,score\n1,{symbol},80.25\n"
        (lists_dir / f"desk_id={desk_id}" / "STBT_PICKS_20260409.csv").write_text(
            csv_text, encoding="utf-8"
        )
        commands.desk_bundles(spark, str(lists_dir), bundles_dir)

    picks_df = commands.lookup(spark, str(lists_dir), "20260409", "short")
    assert collect_sorted_tuples(picks_df, "desk_id", "rank", "symbol") == [
        (3, 1, "AAA"),
        (4, 1, "BBB"),
    ]
    assert commands.lookup(spark, str(lists_dir), "20260409").isEmpty()
    display_rows = collect_sorted_tuples(
        commands.show_picks(spark, bundles_dir),
        "symbol",
        "score_label",
        "close_label",
        "change_label",
    )
    assert display_rows == [("AAA", "80.3", "NaN", "—"), ("BBB", "80.3", "NaN", "—")]
