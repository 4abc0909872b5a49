"""Tests for incremental refreshes across multiple ZIP deliveries."""

import json

import pytest

from rollwatch import commands
from rollwatch.jobs.ingest import ingest_folder
from rollwatch.jobs.refresh import Warehouse
from rollwatch.paths import arrow_can_open
from rollwatch.plans.refresh.queries import unpack_and_refresh
from rollwatch.sinks.tables import DayTable
from rollwatch.sources.landing import list_landed_days, read_slices
from tests import by_hand
from tests.awkward import report_name, build_zip_archive
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    records,
    read_table_rows,
    collect_sorted_tuples,
)
from tests.worked_day import HEADER, REPORT

NAME = report_name("20260409")


def slice_of(symbol: str) -> str:
    return "\r\n".join(
        [HEADER, *(line for line in REPORT.splitlines() if f",{symbol}," in line)]
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def deliver(spark, warehouse, tmp_path, tmp_path_factory):
    """Provide a function that ingests one archive and returns the symbols in the refreshed history."""

    def deliver_archive(archive_name: str, *members: tuple[str, str]) -> list[str]:
        delivery_dir = tmp_path_factory.mktemp("delivery")
        (delivery_dir / archive_name).write_bytes(build_zip_archive(*members))
        commands.unpack_and_refresh(
            spark, str(delivery_dir), str(tmp_path / "landing"), warehouse.path
        )
        return [
            symbol
            for (symbol,) in collect_sorted_tuples(warehouse.history.read(), "symbol")
        ]

    return deliver_archive


def test_incremental_deliveries_match_batch_result(spark, tables, tmp_path):
    rows = sorted(
        by_hand.parse_archived_quotes(tables),
        key=lambda row: (row["archive_id"], row["member_no"], row["line_no"]),
    )
    quotes = [{**row, "line_id": line_id} for line_id, row in enumerate(rows)]
    picks = by_hand.compute_buildup_picks(quotes)
    expected = by_hand.overview(
        read_table_rows(tables, "premium_store"),
        by_hand.compute_premium_history(quotes),
        picks,
    )
    assert_same_rows(unpack_and_refresh(spark, tables, output=str(tmp_path)), expected)

    bundle = json.loads((tmp_path / "picks/bundle.json").read_text())
    assert set(bundle["dates"]) == {f"{pick['trade_date']:%Y%m%d}" for pick in picks}
    assert not commands.findings(
        spark, str(tmp_path / "landing"), "corrupt_archives"
    ).isEmpty()


def test_sliced_day_recovers_from_failure_and_accepts_updates_until_full_report(
    deliver, tmp_path, monkeypatch
):
    original_replace_days = DayTable.replace_days

    def fail_after_history_write(table, *args):
        original_replace_days(table, *args)
        if table.path.endswith("history"):
            raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(DayTable, "replace_days", fail_after_history_write)
        deliver("1.zip", (NAME, slice_of("AAA")))
    assert deliver("2.zip", (NAME, slice_of("BBB"))) == ["AAA", "BBB"]

    for revision, symbol in enumerate(["CCC", "DDD"]):
        (tmp_path / "landing" / report_name("20260409", revision)).write_text(
            slice_of(symbol)
        )
        assert deliver("2.zip", (NAME, slice_of("BBB"))) == ["CCC"]


def test_slices_produce_picks_without_overwriting_history_from_other_sources(
    spark, deliver, warehouse
):
    warehouse.history.add_days(
        make_df(spark, "premium_store", [(day("2026-04-09"), "OLD", 1.0, None, None)])
    )
    members = [
        (NAME, slice_of("AAA")),
        (f"late/{NAME}", slice_of("BBB").replace("204", "2o4")),
    ]
    assert deliver("1.zip", *members) == ["OLD"]
    assert collect_sorted_tuples(warehouse.picks.read(), "symbol") == [("AAA",)]
    assert collect_sorted_tuples(
        commands.findings(spark, warehouse.path, "rejected_members"), "status"
    ) == [("malformed",)]


def test_loads_slices_with_special_characters_in_member_names(deliver):
    names = [
        NAME.replace("_2026", " 2026"),
        NAME.replace(".csv", " 10:30+é.csv"),
        "sent 10:30.txt",
    ]
    assert deliver("1.zip", *zip(names, map(slice_of, ["AAA", "BBB", "CCC"]))) == [
        "AAA",
        "BBB",
    ]


def write_files(folder, files: dict[str, str]) -> None:
    for path, text in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())


def test_task_count_does_not_scale_with_number_of_small_slices(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def count_read_tasks(num_slices: int) -> int:
        folder = tmp_path / str(num_slices)
        write_files(
            folder,
            {
                f"{archive_id}/1/{NAME}": "header\nline"
                for archive_id in range(num_slices)
            },
        )
        sc.setLocalProperty("spark.jobGroup.id", str(folder))
        try:
            assert (
                len(
                    read_slices(
                        spark, str(folder), list_landed_days(spark, str(folder))
                    ).collect()
                )
                == num_slices
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(str(folder))
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return sum(
            stage.numCompletedTasks
            for stage in map(tracker.getStageInfo, stage_ids)
            if stage
        )

    assert count_read_tasks(2_500) <= 2 * count_read_tasks(25)


def test_slices_match_with_and_without_arrow_filesystem_support(spark, tmp_path):
    # Synthetic edge-case files, plus unrelated files that should be ignored.
    long_lines = [f"{n},{'x' * 1_000}" for n in range(2_500)]
    files = {
        f"-7/1/{NAME}": "\N{BYTE ORDER MARK}h1\r\na\r\n\r\nb\rc\r\n",
        f"-7/2/{NAME.replace('.csv', ' 1+é%20.csv')}": "\n\r\nh2\né",
        f"8/1/{NAME}": "\n".join(["h3", *long_lines]),
        f"8/2/{NAME}": "only a header\n",
        f"8/3/{report_name('20260407')}": "",
        f"8/4/{report_name('20260408')}": "h\nanother day",
    }
    ignored_paths = [
        f"9 old/1/{NAME}",
        f"copy/1/{NAME}",
        f"8/{NAME}",
        f"8/5/6/{NAME}",
        "8/1/notes.txt",
        "2026.txt",
    ]
    folder = tmp_path / "a landing"
    write_files(folder, files | dict.fromkeys(ignored_paths, "h\nstray"))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.slices.link./mount", tmp_path.as_uri()
    )
    local_path = str(folder)
    viewfs_path = "viewfs://slices/mount/a landing"
    assert arrow_can_open(spark, local_path) and not arrow_can_open(spark, viewfs_path)

    landed_days = list_landed_days(spark, local_path)
    assert landed_days.keys() == {
        day("2026-04-08"),
        day("2026-04-09"),
    } and landed_days == list_landed_days(spark, viewfs_path)
    expected = [(-7, 1, "h1", 0, "a"), (-7, 1, "h1", 1, "b\rc"), (-7, 2, "h2", 0, "é")]
    expected += [(8, 1, "h3", *line) for line in enumerate(long_lines)]
    for path in (local_path, viewfs_path):
        assert expected == sorted(
            (chunk["archive_id"], chunk["member_no"], chunk["header_line"], *line)
            for chunk in records(read_slices(spark, path, [day("2026-04-09")]))
            for line in enumerate(chunk["lines"], chunk["lines_before"])
        )
