"""A small market dataset full of edge cases. All names, figures and corrupt files are synthetic test data."""

import csv
import datetime as dt
import io
import itertools
import json
import random
import zipfile

from rollwatch.schemas import MEASURES, PICK_HEADERS, REPORT_HEADERS

SYMBOLS = [
    "AAA",
    "aaa",
    "AAA ",
    "B&B",
    "C_FIN",
    "dfin",
    "É",
    "Z,Z",
    'Q"Q',
    "𝔘",
    "Ｗ",
    *(f"S{n}" for n in range(9)),
]
WEEKDAYS = [
    day
    for n in range(120)
    if (day := dt.date(2025, 12, 15) + dt.timedelta(n)).weekday() < 5
]
QUOTE_DAYS = [
    dt.date(2026, *day)
    for day in [(1, 22), (1, 23), (2, 12), (2, 13), (2, 26), (3, 2), (3, 24), (3, 25)]
]
EXPIRIES = [
    dt.date(2026, 2, 24),
    dt.date(2026, 3, 31),
    dt.date(2026, 4, 28),
    dt.date(2026, 5, 26),
]
PRICES = [100.0, 100.05, 100.25, 101.0, 101.5, 99.0, 98.125, 800.0, 799.0]
MARKET_VALUES = [4200, 4200, 12345678, 3646.3, 999.9995, 0, -1234.5]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    chance = random.Random(seed)
    line_ids = itertools.count(-50, 3)
    quotes = [
        quote
        for day in [*QUOTE_DAYS, None]
        for quote in _generate_daily_quotes(chance, day, line_ids)
    ]
    chance.shuffle(quotes)
    files, lines = _generate_landing_tables(chance, line_ids)
    return {
        "daily_quotes": quotes,
        "reissued_quotes": _generate_revised_quotes(chance, line_ids),
        "landed_files": files,
        "report_lines": lines,
        "report_zips": _generate_archives(chance),
        "premium_store": _history(chance),
        "premium_sheet": _generate_wide_sheet(chance),
        "pick_files": _generate_pick_files(chance),
        "pick_bundles": _generate_documents(
            chance, "bundle_id", ["picks", "short_picks"], _generate_bundle_record
        ),
        "scanner_feeds": _generate_documents(
            chance, "feed_id", ["picks"], _generate_scanner_hit
        ),
        "legacy_lines": [line for line in lines if line["file_name"].startswith("fo")],
    }


def report_name(date_str: str, revision: int = 0) -> str:
    return f"DayReport_FO_0_0_0_{date_str}_F_{revision:04d}.csv"


def csv_line(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def build_zip_archive(
    *members: tuple[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def _maybe_edge_case(chance, default, *edge_cases):
    return chance.choice(edge_cases) if chance.random() < 0.12 else default


def _generate_daily_quotes(chance, day, line_ids) -> list[dict]:
    quotes = []
    for symbol in [*SYMBOLS, None, "", *["S0"] * 10]:
        for expiry in EXPIRIES[: chance.randint(0, 4)]:
            quote = {
                "trade_date": day,
                "reported_date": _maybe_edge_case(
                    chance, str(day), None, "yesterday, late"
                ),
                "instrument_type": _maybe_edge_case(
                    chance, "STF", None, "", "stf", "STF ", "STO", "IDF"
                ),
                "symbol": symbol,
                "expiry": _maybe_edge_case(chance, expiry, None, EXPIRIES[0]),
                "contract": _maybe_edge_case(
                    chance, f"{symbol}{expiry:%y%b}", None, "SHARED"
                ),
                "close_px": _maybe_edge_case(
                    chance, chance.choice(PRICES), None, 0.0, -5.0
                ),
                "prev_close_px": _maybe_edge_case(
                    chance, chance.choice(PRICES), None, 0.0
                ),
                "spot_px": _maybe_edge_case(chance, chance.choice(PRICES), None, 0.0),
                "oi": _maybe_edge_case(
                    chance, chance.choice([0, 100, 200, 2**40]), None
                ),
                "oi_chg": _maybe_edge_case(
                    chance, chance.choice([0, 0, 100, -100]), None
                ),
                "turnover": _maybe_edge_case(
                    chance, chance.choice([0.0, 1.25e5, 3e8, 3e8, 7.5e9]), None
                ),
            }
            for _ in range(_maybe_edge_case(chance, 1, 2, 3)):
                end_of_day = dt.datetime.combine(
                    day or QUOTE_DAYS[0], dt.time(23, 59, 59)
                )
                loaded_at = end_of_day + dt.timedelta(
                    seconds=_maybe_edge_case(chance, 0, 1, -100_000, 900_000)
                )
                quotes.append(
                    {**quote, "line_id": next(line_ids), "loaded_at": loaded_at}
                )
    return quotes


def _generate_revised_quotes(chance, line_ids) -> list[dict]:
    overrides_by_revision = {
        (QUOTE_DAYS[0], 2): {},
        (QUOTE_DAYS[0], 1): {},
        (QUOTE_DAYS[1], 1): {"prev_close_px": 1.0},
        (QUOTE_DAYS[2], 1): {"instrument_type": "STO"},
        (dt.date(2026, 3, 5), 1): {},
    }
    return [
        {**quote, **overrides, "file_name": report_name(f"{day:%Y%m%d}", revision)}
        for (day, revision), overrides in overrides_by_revision.items()
        for quote in _generate_daily_quotes(chance, day, line_ids)
    ]


def _generate_report(
    chance, spoil: str | None = None, drop: str | None = None, kind: str | None = None
) -> list[str]:
    """Generate a CSV header and data lines. Stock futures get malformed values only if ``spoil`` names a column."""
    header = [name for name in [*REPORT_HEADERS.values(), "Rmks"] if name != drop]
    chance.shuffle(header)
    malformed = {
        "XpryDt": ["2026-02-30", "24-02-2026", "2026-2-4", "2026-02-24 "],
        "ClsPric": ["-", "1e3", "1,000.5", " 7", "inf"],
        "OpnIntrst": ["12.5", "9" * 25, "0x10"],
    }
    lines = [csv_line(header)]
    for quote in _generate_daily_quotes(chance, QUOTE_DAYS[0], itertools.count()):
        fields = {
            csv_column: quote[name] for name, csv_column in REPORT_HEADERS.items()
        }
        fields["FinInstrmTp"] = kind or fields["FinInstrmTp"]
        fields["Rmks"] = _maybe_edge_case(
            chance, "", 'see "note", below', '"', "x," * 3000
        )
        fields["ChngInOpnIntrst"] = _maybe_edge_case(
            chance, fields["ChngInOpnIntrst"], "NaN", "12.0", "-3.00"
        )
        if fields["FinInstrmTp"] != "STF" or spoil:
            column = spoil or chance.choice(list(malformed))
            fields[column] = chance.choice(malformed[column])
        values = [fields[name] for name in header]
        lines.append(
            _maybe_edge_case(
                chance,
                csv_line(values),
                "",
                csv_line(values[:5]),
                csv_line([*values, "surplus"]),
            )
        )
    return lines


def _generate_landing_tables(chance, line_ids) -> tuple[list[dict], list[dict]]:
    reports = {
        report_name("20260410", 1): _generate_report(chance),
        report_name("20260410", 0): _generate_report(chance),
        report_name("20260413", 0): _generate_report(chance, kind="IDO"),
        report_name("20260413", 1): _generate_report(chance),
        report_name("20260413", 2): _generate_report(chance, spoil="XpryDt"),
        report_name("20260414"): _generate_report(chance, drop="ClsPric"),
        report_name("20260415"): _generate_report(chance, spoil="OpnIntrst"),
        report_name("20260416"): [*_generate_report(chance)[:1], "", ""],
        report_name("20260417", 0): _generate_report(chance),
        report_name("20260417", 1): [],
        report_name("20251216"): _generate_report(chance),
        report_name("20250902"): _generate_report(chance),
        report_name("20260231"): _generate_report(chance),
        "DayReport_FO_latest.csv": _generate_report(chance),
        "DayReport_FO_202603061.csv": _generate_report(chance),
        report_name("20260309").lower(): _generate_report(chance),
        report_name("20260310") + ".zip": [],
        "fo04MAR2026report.csv": [
            "KIND,NAME,DUE,LAST,HELD",
            "F,AAA,31-Mar-2026,1.5,10",
        ],
        "fo10APR2026report.csv": ["KIND,NAME,DUE,LAST,HELD"],
        "fo31NOV2025report.csv": [],
        "fo05Mar2026report.csv": [],
        "fo05XYZ2026report.csv": [],
    }
    files = [
        {
            "file_name": name,
            "size_bytes": sum(map(len, lines)),
            "landed_at": dt.datetime(2026, 4, 17, 0, 30) + dt.timedelta(hours=index),
            "header_line": lines[0] if lines else None,
        }
        for index, (name, lines) in enumerate(reports.items())
    ]
    reports[report_name("20260409")] = _generate_report(chance)
    lines = [
        {"line_id": next(line_ids), "file_name": name, "line_text": text}
        for name, texts in reports.items()
        for text in texts[1:]
    ]
    return files, lines


def _generate_archives(chance) -> list[dict]:
    def build_csv(line_ending: str = "\n", **report_options) -> str:
        return line_ending.join(_generate_report(chance, **report_options))

    first_name = report_name("20250825")
    second_name = report_name("20250826")
    legacy_csv = "NAME,KIND,DUE,LAST,HELD\nAAA,F,30-Sep-2025,100,7\nAAA,F,28-Oct-2025,101,8\nAAA,O,soon,1,\n"
    uncompressed_zip = build_zip_archive(
        (first_name, build_csv()),
        ("readme.txt", "intact"),
        compression=zipfile.ZIP_STORED,
    )
    payloads = [
        build_zip_archive((first_name, build_csv())),
        build_zip_archive(
            ("export/", ""),
            ("notes.bin", bytes(range(256))),
            (f"export/{first_name}", build_csv("\r\n") + "\r\n"),
        ),
        build_zip_archive(
            (second_name, build_csv()),
            (f"again/{second_name}", build_csv()),
            (f"bad/{second_name}", build_csv(spoil="ClsPric")),
        ),
        build_zip_archive(
            (second_name, build_csv(drop="TradDt")),
            (f"../../{first_name}", ""),
            ("DayReport_FO_x.csv", build_csv()),
        ),
        build_zip_archive(
            ("fo27AUG2025report.csv", legacy_csv), ("fo25AUG2025report.csv", legacy_csv)
        ),
        build_zip_archive(),
        build_zip_archive(("only/a/folder/", "")),
        build_zip_archive((first_name, build_csv()))[:-30],
        uncompressed_zip.replace(b"intact", b"broken"),
        b"<html>Try again later.</html>",
        b"",
        None,
    ]
    archives = [
        {"archive_id": n, "archive_name": "delivery.zip", "zip_bytes": data}
        for n, data in enumerate(payloads)
    ]
    return [*archives, archives[0], archives[0], archives[-1]]


def _history(chance) -> list[dict]:
    market_premiums = {
        day: chance.gauss(0.3, 0.6) for day in WEEKDAYS[:34] if day.day != 25
    }
    rows = []
    for index, symbol in enumerate(SYMBOLS):
        for day in list(market_premiums)[index % 3 : 33 - index % 4]:
            correlated = round(market_premiums[day] + chance.gauss(0, 0.1), 2)
            independent = _maybe_edge_case(
                chance,
                round(chance.gauss(0.2, 0.5), 2),
                None,
                0.0,
                1.0,
                -1.0,
                0.125,
                -0.001,
                40.0,
            )
            premium = (
                0.1 if symbol == "S8" else correlated if index < 6 else independent
            )
            if chance.random() > 0.04:
                price = _maybe_edge_case(chance, chance.choice(PRICES), None)
                far_premium = _maybe_edge_case(chance, index % 5 / 4, None, -2.675)
                rows.append(
                    dict(
                        zip(
                            ["trade_date", "symbol", *MEASURES],
                            [day, symbol, price, premium, far_premium],
                        )
                    )
                )
    return [*rows, {"trade_date": WEEKDAYS[3], "symbol": "GONE"}]


def _generate_wide_sheet(chance) -> list[dict]:
    full_header = [
        "TckrSymb",
        *(
            f"{date_str}_{measure}"
            for date_str in ("20250903", "20250902")
            for measure in MEASURES
        ),
    ]
    headers = [
        full_header,
        [
            "20250901_far_next",
            "note",
            "20250931_far_next",
            "TckrSymb",
            "None_current_px",
        ],
        ["TckrSymb"],
    ]
    lines = []
    for symbol in [*SYMBOLS[3:], "", "ONLY", *SYMBOLS[3:8]]:
        header = _maybe_edge_case(chance, full_header, *headers)
        cells = [
            _maybe_edge_case(chance, 1.5, "", "inf", "NaN", "x", "2e-3")
            for _ in header[1:]
        ]
        cells.insert(header.index("TckrSymb"), symbol)
        lines.append(
            (
                csv_line(header),
                _maybe_edge_case(chance, csv_line(cells), "", csv_line(cells[:4])),
            )
        )
    lines += [
        (csv_line(headers[1]), "1.25,x,2,ODD,3"),
        (headers[2][0], "BARE"),
        ("TckrSymb,20250829_far_next", ""),
    ]
    return [
        {"line_id": n, "header_line": header, "line_text": text}
        for n, (header, text) in enumerate(lines)
    ]


def _generate_pick_files(chance) -> list[dict]:
    date_strs = "20251120 20251121 20251124 20251126 20251127 20251201 20251202 20251203 20251131".split()
    names = [
        f"{prefix}_PICKS_{date_str}.csv"
        for prefix in ("BTST", "STBT")
        for date_str in date_strs
    ]
    files = [
        {"desk_id": 8, "file_name": "notes.txt", "csv_text": "call back\n"},
        {"desk_id": 9, "file_name": names[0], "csv_text": ""},
    ]
    for desk_id, name in itertools.product(
        range(4), [*names, "BTST_PICKS_20251126 (1).csv", names[0].lower()]
    ):
        header = chance.sample(
            list(PICK_HEADERS.values()), _maybe_edge_case(chance, 12, 10)
        )
        lines = [csv_line(header)]
        for rank in range(_maybe_edge_case(chance, 6, 0, 25)):
            record = {
                column: _maybe_edge_case(
                    chance, chance.choice(PRICES), "", "inf", "nan", "1e2", "n/a"
                )
                for column in header
            }
            record["rank"] = _maybe_edge_case(chance, rank + 1, "2.0", "2.5", "", 2**40)
            record["combined_oi_change"] = _maybe_edge_case(
                chance, "200.0", "-7", "0.5", 2**60 + 1
            )
            record["TckrSymb"] = _maybe_edge_case(
                chance,
                chance.choice(SYMBOLS[4 * desk_id : 4 * desk_id + 5 - desk_id % 2]),
                "",
                "RARE",
            )
            lines.append(
                _maybe_edge_case(
                    chance, csv_line(record[column] for column in header), "", "1,2"
                )
            )
        if chance.random() > 0.1:
            files.append(
                {
                    "desk_id": desk_id,
                    "file_name": name,
                    "csv_text": _maybe_edge_case(chance, "\n", "\r\n").join(lines),
                }
            )
    return files


def _generate_scanner_hit(chance) -> dict:
    hit = {
        "symbol": _maybe_edge_case(
            chance, chance.choice(SYMBOLS), None, "", "NOFUTURE"
        ),
        "mcap": _maybe_edge_case(
            chance, chance.choice(MARKET_VALUES), None, "12", True, [1]
        ),
        "sector": _maybe_edge_case(
            chance, chance.choice(["Power", "power", "Métaux"]), None, ""
        ),
    }
    return _maybe_edge_case(
        chance, hit, {"symbol": hit["symbol"], "extra": {"mcap": 1}}
    )


def _generate_bundle_record(chance) -> dict:
    numeric_values = [*PRICES, 0.0, -0.001, -0.125, 2.675, 5]
    record = {
        column: _maybe_edge_case(
            chance, chance.choice(numeric_values), None, "1.5", False
        )
        for column in PICK_HEADERS.values()
    }
    record.update(
        rank=_maybe_edge_case(chance, 1, 2.0, "3", None),
        combined_oi_change=_maybe_edge_case(chance, -200, 200.0, 2**60 + 1),
    )
    record.update(
        TckrSymb=chance.choice(SYMBOLS),
        XpryDt=_maybe_edge_case(chance, "30-Sep-2025", None, ""),
        TradDt=" x ",
    )
    return _maybe_edge_case(chance, record, {"rank": 4, "unknown": []})


def _generate_documents(
    chance, id_column: str, sections: list[str], make_record
) -> list[dict]:
    date_strs = [f"{day:%Y%m%d}" for day in [*QUOTE_DAYS, *WEEKDAYS[20:70:10]]] + [
        "20260230",
        "latest",
    ]
    payloads = []
    for _ in range(12):
        document = {"dates": chance.choices(date_strs, k=chance.randint(0, 10))}
        for section in sections:
            days = chance.sample(date_strs, 8)
            document[section] = {
                day: [make_record(chance) for _ in range(chance.randint(0, 5))]
                for day in days
            }
        document.pop(_maybe_edge_case(chance, None, "dates", sections[-1]), None)
        payloads.append(
            json.dumps(
                document,
                ensure_ascii=chance.random() < 0.5,
                indent=_maybe_edge_case(chance, None, 1),
            )
        )
    payloads += [
        None,
        "",
        "{}",
        "null",
        "7",
        f"[{payloads[0]}]",
        payloads[1][:-1],
        payloads[2][:200],
        f"{payloads[3]} and more",
    ]
    rows = [
        {id_column: n, "published_at": dt.datetime(2026, 4, 1), "json_text": text}
        for n, text in enumerate(payloads)
    ]
    return [*rows, *rows[:3], rows[0], rows[12]]
