"""Table schemas and their column name mappings for external file formats.

A schema maps column names to Spark SQL types, in column order.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

STOCK_DAY_KEY = ["trade_date", "symbol"]
DAY_SIDE_KEY = ["trade_date", "side"]
SLICE_KEY = ["archive_id", "member_no"]

QUOTE_FIELDS = {
    "reported_date": "string",
    "instrument_type": "string",
    "symbol": "string",
    "expiry": "date",
    "contract": "string",
    "close_px": "double",
    "prev_close_px": "double",
    "spot_px": "double",
    "oi": "bigint",
    "oi_chg": "bigint",
    "turnover": "double",
}
QUOTES_SCHEMA = {"line_id": "bigint", "trade_date": "date", **QUOTE_FIELDS}
ARCHIVE_LINE_FIELDS = {"archive_id": "bigint", "member_no": "int", "line_no": "int"}
ARCHIVED_QUOTES_SCHEMA = {**ARCHIVE_LINE_FIELDS, "trade_date": "date", **QUOTE_FIELDS}

MEASURES = ("current_px", "next_current", "far_next")
HISTORY_SCHEMA = {
    "trade_date": "date",
    "symbol": "string",
    **dict.fromkeys(MEASURES, "double"),
}

PICK_FIELDS = {
    "rank": "int",
    "symbol": "string",
    "score": "double",
    "price_chg_pct": "double",
    "close_px": "double",
    "spot_px": "double",
    "futures_premium_pct": "double",
    "turnover_cr": "double",
    "combined_oi_change": "bigint",
    "oi_change_pct": "double",
}
PICKS_SCHEMA = {
    "trade_date": "date",
    "side": "string",
    **PICK_FIELDS,
    "expiry": "date",
    "reported_date": "string",
}
PICK_RECORD_SCHEMA = {
    **PICK_FIELDS,
    "expiry_label": "string",
    "reported_date": "string",
}
SCANNER_HIT_SCHEMA = {"symbol": "string", "mcap": "double", "sector": "string"}

INPUT_TABLE_SCHEMAS = {
    "daily_quotes": {**QUOTES_SCHEMA, "loaded_at": "timestamp_ntz"},
    "reissued_quotes": {
        **QUOTES_SCHEMA,
        "loaded_at": "timestamp_ntz",
        "file_name": "string",
    },
    "landed_files": {
        "file_name": "string",
        "size_bytes": "bigint",
        "landed_at": "timestamp_ntz",
        "header_line": "string",
    },
    "report_lines": {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    "report_zips": {
        "archive_id": "bigint",
        "archive_name": "string",
        "zip_bytes": "binary",
    },
    "premium_store": HISTORY_SCHEMA,
    "premium_sheet": {
        "line_id": "bigint",
        "header_line": "string",
        "line_text": "string",
    },
    "pick_files": {"desk_id": "bigint", "file_name": "string", "csv_text": "string"},
    "pick_bundles": {
        "bundle_id": "bigint",
        "published_at": "timestamp_ntz",
        "json_text": "string",
    },
    "scanner_feeds": {
        "feed_id": "bigint",
        "published_at": "timestamp_ntz",
        "json_text": "string",
    },
    "legacy_lines": {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    "legacy_zips": {
        "archive_id": "bigint",
        "archive_name": "string",
        "zip_bytes": "binary",
    },
}

# Header names in the exchange's daily report.
REPORT_HEADERS = {
    "reported_date": "TradDt",
    "instrument_type": "FinInstrmTp",
    "symbol": "TckrSymb",
    "expiry": "XpryDt",
    "contract": "FinInstrmNm",
    "close_px": "ClsPric",
    "prev_close_px": "PrvsClsgPric",
    "spot_px": "UndrlygPric",
    "oi": "OpnIntrst",
    "oi_chg": "ChngInOpnIntrst",
    "turnover": "TtlTrfVal",
}

# Header names in the exchange's legacy daily report.
LEGACY_HEADERS = {
    "instrument_type": "KIND",
    "symbol": "NAME",
    "expiry": "DUE",
    "close_px": "LAST",
    "oi": "HELD",
}

# Header names in the roll-premium report.
CURVE_HEADERS = {
    "symbol": "TckrSymb",
    "m1_contract": "M1_Contract",
    "m1_close": "M1_Close",
    "m2_contract": "M2_Contract",
    "m2_close": "M2_Close",
    "next_current": "M2_vs_M1_pct",
    "m3_contract": "M3_Contract",
    "m3_close": "M3_Close",
    "far_next": "M3_vs_M2_pct",
}

# Header names in a pick list, also used as the field names of bundle records.
PICK_HEADERS = {
    "rank": "rank",
    "symbol": "TckrSymb",
    "score": "score",
    "price_chg_pct": "price_chg_pct",
    "close_px": "ClsPric",
    "spot_px": "UndrlygPric",
    "futures_premium_pct": "futures_premium_pct",
    "turnover_cr": "turnover_cr",
    "combined_oi_change": "combined_oi_change",
    "oi_change_pct": "oi_change_pct",
    "expiry_label": "XpryDt",
    "reported_date": "TradDt",
}

# The wide history sheet's first column.
SHEET_SYMBOL_HEADER = "TckrSymb"

# Maps each side to the bundle section containing its pick lists.
BUNDLE_SECTIONS = {"long": "picks", "short": "short_picks"}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema, which the optimizer prunes from any plan that uses it."""
    return (
        spark.range(1)
        .limit(0)
        .selectExpr(
            *[f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()]
        )
    )
