"""Simple, unoptimised pure-Python reference implementations of the readers that have no SQL definition."""

import csv
import datetime as dt
import hashlib
import io
import math
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal
from fnmatch import fnmatchcase

from rollwatch.plans.catalog import load_sql_definition
from rollwatch.schemas import MEASURES, QUOTE_FIELDS, REPORT_HEADERS
from tests.support import run_sql, read_table_rows


def fields(line: str) -> list[str]:
    return next(csv.reader([line]))


def parse_report_date(file_name: str) -> dt.date | None:
    try:
        return (
            dt.date.fromisoformat(re.search(r"\d{8}", file_name)[0])
            if fnmatchcase(file_name, "DayReport_FO_*.csv")
            else None
        )
    except (TypeError, ValueError):
        return None


def parse_value(text: str, data_type: str):
    """Parse ``text`` as ``data_type``, raising ``ValueError`` if it is malformed."""
    if data_type == "string":
        return text
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d" if data_type == "date" else r"[+-]?(\d+\.?\d*|\.\d+)", text
    ):
        raise ValueError(text)
    if data_type == "date":
        return dt.date.fromisoformat(text)
    if data_type == "double":
        return float(text)
    if Decimal(text) != int(Decimal(text)) or abs(Decimal(text)) >= 2**63:
        raise ValueError(text)
    return int(Decimal(text))


def parse_report(
    header: str | None, lines: list[str]
) -> tuple[str, list[dict], list[list[str]]]:
    """Return a report's status, its typed rows, and the malformed columns of each row."""
    csv_columns = fields(header or "")
    if not set(csv_columns) >= set(REPORT_HEADERS.values()):
        return "missing_column", [], []
    quotes, parse_errors = [], []
    for line in lines:
        raw_values = dict(zip(csv_columns, fields(line)))
        quotes.append(dict.fromkeys(QUOTE_FIELDS))
        parse_errors.append([])
        for column, csv_column in REPORT_HEADERS.items():
            try:
                if raw_values.get(csv_column, "") not in ("", "NaN"):
                    quotes[-1][column] = parse_value(
                        raw_values[csv_column], QUOTE_FIELDS[column]
                    )
            except ValueError:
                parse_errors[-1].append(csv_column)
    is_malformed = any(
        errors and quote["instrument_type"] == "STF"
        for quote, errors in zip(quotes, parse_errors)
    )
    return "malformed" if is_malformed else "ok", quotes, parse_errors


def parse_landed_reports(tables: str, latest_only: bool = True) -> list[dict]:
    """Return the status, quotes and parse errors of every file that has lines."""
    files_by_name = {
        file["file_name"]: file for file in read_table_rows(tables, "landed_files")
    }
    lines_by_file = defaultdict(dict)
    for line in read_table_rows(tables, "report_lines"):
        lines_by_file[line["file_name"]].update(
            {line["line_id"]: line["line_text"]} if line["line_text"] else {}
        )

    reports = []
    for name, lines_by_id in lines_by_file.items():
        day, quotes, parse_errors = parse_report_date(name), [], []
        if name not in files_by_name or not day:
            status = "ignored"
        elif latest_only and any(
            other > name and parse_report_date(other) == day for other in files_by_name
        ):
            status = "superseded"
        else:
            status, quotes, parse_errors = parse_report(
                files_by_name[name]["header_line"], list(lines_by_id.values())
            )
        quotes = [
            {"line_id": line_id, "trade_date": day, **quote}
            for line_id, quote in zip(lines_by_id, quotes)
        ]
        result = {
            "day": day,
            "status": status,
            "line_count": len(lines_by_id),
            "quotes": quotes,
            "faults": parse_errors,
        }
        reports.append({"file_name": name, **files_by_name.get(name, {}), **result})
    return reports


def parse_landed_quotes(tables: str) -> list[dict]:
    return [
        quote
        for report in parse_landed_reports(tables)
        if report["status"] == "ok"
        for quote in report["quotes"]
    ]


def unpacked(tables: str) -> Iterator[tuple[dict, bytes | None]]:
    """Yield each manifest row with its member's bytes, or ``None`` for a corrupt or empty archive."""
    for archive_id, archive in sorted(
        {
            row["archive_id"]: row for row in read_table_rows(tables, "report_zips")
        }.items()
    ):
        row = {
            "archive_id": archive_id,
            "archive_name": archive["archive_name"],
            "member_no": 0,
        }
        row.update(member_name=None, size_bytes=None, sha256=None)
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(archive["zip_bytes"]))
            members = [
                (entry.filename, zip_file.read(entry))
                for entry in zip_file.infolist()
                if not entry.is_dir()
            ]
        except zipfile.BadZipFile:
            yield {**row, "status": "corrupt"}, None
            continue
        if not members:
            yield {**row, "status": "empty"}, None
        for member_no, (name, data) in enumerate(members, 1):
            metadata = {
                "member_name": name,
                "size_bytes": len(data),
                "sha256": hashlib.sha256(data).hexdigest(),
            }
            yield {**row, "status": "ok", "member_no": member_no, **metadata}, data


def parse_archived_quotes(tables: str) -> list[dict]:
    rows = []
    for member, data in unpacked(tables):
        if data and (day := parse_report_date(member["member_name"].split("/")[-1])):
            header, *lines = re.split(r"\r?\n", data.decode())
            status, quotes, _ = parse_report(header, [line for line in lines if line])
            source = {
                "archive_id": member["archive_id"],
                "member_no": member["member_no"],
                "trade_date": day,
            }
            rows += [
                {**source, "line_no": line_no, **quote}
                for line_no, quote in enumerate(quotes, 1)
                if status == "ok"
            ]
    return rows


def parse_wide_sheet(tables: str) -> tuple[set[str], set[dt.date], list[dict]]:
    """Return the wide sheet's symbols, its dates and its rows unpivoted to long format."""

    def parse_finite_float(text: str) -> float | None:
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    symbols, all_days, rows = set(), set(), []
    for line in sorted(
        read_table_rows(tables, "premium_sheet"), key=lambda line: line["line_id"]
    ):
        columns = fields(line["header_line"])
        days = {
            parse_report_date(f"DayReport_FO_{name}.csv")
            for name in columns
            if name[9:] in MEASURES
        } - {None}
        all_days |= days
        cells = dict(zip(columns, fields(line["line_text"])))
        if (symbol := cells.get("TckrSymb")) and symbol not in symbols:
            symbols.add(symbol)
            for day in days:
                values = {
                    measure: parse_finite_float(
                        cells.get(f"{day:%Y%m%d}_{measure}", "")
                    )
                    for measure in MEASURES
                }
                rows.append({"trade_date": day, "symbol": symbol, **values})
    return symbols, all_days, rows


def compute_premium_history(quotes: list[dict]) -> list[dict]:
    return run_sql(
        load_sql_definition("premium_history_build"), daily_quotes=quotes
    ).to_pylist()


def compute_buildup_picks(quotes: list[dict]) -> list[dict]:
    return run_sql(
        load_sql_definition("buildup_backfill"), daily_quotes=quotes
    ).to_pylist()


def overview(
    existing_rows: list[dict], history: list[dict], picks: list[dict]
) -> list[dict]:
    """Return the warehouse overview: append new ``history`` dates to ``existing_rows``, then full outer join ``picks``."""
    pick_defaults = dict.fromkeys(
        ["long_rank", "long_score", "short_rank", "short_score"]
    )
    existing_days = {row["trade_date"] for row in existing_rows}
    merged_history = existing_rows + [
        row for row in history if row["trade_date"] not in existing_days
    ]
    rows = {
        (row["trade_date"], row["symbol"]): {**row, "in_history": True, **pick_defaults}
        for row in merged_history
    }
    for pick in picks:
        join_key = {"trade_date": pick["trade_date"], "symbol": pick["symbol"]}
        unmatched_row = {
            **join_key,
            "in_history": False,
            **dict.fromkeys(MEASURES),
            **pick_defaults,
        }
        row = rows.setdefault(tuple(join_key.values()), unmatched_row)
        row.update(
            {
                f"{pick['side']}_rank": pick["rank"],
                f"{pick['side']}_score": pick["score"],
            }
        )
    return list(rows.values())


def compute_streaming_overview(tables: str) -> list[dict]:
    """Return the overview after ingesting every landed report, one at a time."""
    valid_reports = [
        report
        for report in parse_landed_reports(tables, False)
        if report["status"] == "ok" and report["quotes"]
    ]
    history = {}
    for report in sorted(
        valid_reports, key=lambda report: (report["landed_at"], report["file_name"])
    ):
        history[report["day"]] = history.get(report["day"]) or compute_premium_history(
            report["quotes"]
        )
    latest_quotes = {
        report["day"]: report["quotes"]
        for report in sorted(valid_reports, key=lambda report: report["file_name"])
    }
    picks = compute_buildup_picks(sum(latest_quotes.values(), []))
    return overview(
        read_table_rows(tables, "premium_store"), sum(history.values(), []), picks
    )
