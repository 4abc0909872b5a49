"""Test helpers for building small tables, running SQL definitions and comparing results."""

import datetime as dt
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rollwatch.plans.catalog import load_sql_definition
from rollwatch.schemas import INPUT_TABLE_SCHEMAS, Schema

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(iso_date: str) -> dt.date:
    return dt.date.fromisoformat(iso_date)


@contextmanager
def overriding(spark: SparkSession, conf: Mapping[str, str | int]) -> Iterator[None]:
    """Override Spark session configuration for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(schema: Schema | str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from rows, given a schema or an input table name. Mapping rows may omit columns."""
    schema = INPUT_TABLE_SCHEMAS[schema] if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        row_dicts,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(
    spark: SparkSession, schema: Schema | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write every input table as Parquet and return the directory. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(
    sql: str, data_dir: str | None = None, **inline_tables: Iterable[Mapping]
) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir`` or tables passed as rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLE_SCHEMAS if data_dir else ():
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, rows in inline_tables.items():
            connection.register(name, make_arrow_table(name, rows))
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(query_name: str, data_dir: str) -> list[dict]:
    return run_sql(load_sql_definition(query_name), data_dir).to_pylist()


def write_landing_files(
    tables: str, landing_dir: Path, file_names: Iterable[str] | None = None
) -> str:
    """Write the reports stored in ``tables`` as files in ``landing_dir``, optionally limited to ``file_names``."""
    landing_dir.mkdir(exist_ok=True)
    lines = sorted(
        read_table_rows(tables, "report_lines"), key=lambda line: line["line_id"]
    )
    listing = {
        file["file_name"]: file for file in read_table_rows(tables, "landed_files")
    }
    for name in listing if file_names is None else file_names:
        file_lines = [
            listing[name]["header_line"],
            *(line["line_text"] for line in lines if line["file_name"] == name),
        ]
        (landing_dir / name).write_text(
            "\n".join(file_lines) + "\n" if file_lines[0] else "", encoding="utf-8"
        )
        landed_at = listing[name]["landed_at"].replace(tzinfo=dt.UTC).timestamp()
        os.utime(landing_dir / name, (landed_at, landed_at))
    return str(landing_dir)


def read_data_files(data_dir: Path | str) -> dict[str, bytes]:
    """Return the contents of each data file keyed by relative path, skipping markers, checksums and findings."""
    paths = (
        path.relative_to(data_dir)
        for path in Path(data_dir).rglob("*")
        if path.is_file()
    )
    data_paths = (
        path
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    )
    return {str(path): Path(data_dir, path).read_bytes() for path in sorted(data_paths)}


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only ``columns``."""
    return sorted(
        (tuple(row.values()) for row in records(df.select(*columns or "*"))),
        key=_sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: DataFrame | Iterable[Mapping]
) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding error."""
    row_lists = [
        records(data) if isinstance(data, DataFrame) else list(data)
        for data in (actual, expected)
    ]
    left, right = (
        sorted(
            rows, key=lambda row: _sort_key([row[name] for name in sorted(row)], True)
        )
        for rows in row_lists
    )
    assert len(left) == len(right), f"{len(left)} rows, but expected {len(right)}"
    for actual_row, expected_row in zip(left, right):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} != {list(expected_row)}"
        assert all(
            _close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows."""
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _sort_key(values: Iterable, doubles_last: bool = False) -> tuple:
    values = list(values)
    if doubles_last:
        values = [
            None if isinstance(value, float) else value for value in values
        ] + values
    return tuple(
        (value is None, str(value) if isinstance(value, list) else value)
        for value in values
    )


def _close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
