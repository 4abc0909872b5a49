"""Readers for text files of any size with a header row, and for small files that are loaded whole."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    timestamp_millis,
    url_decode,
    xxhash64,
    zeroifnull,
)

from rollwatch.functions.text import CSV_WRITE_OPTIONS
from rollwatch.operators.lines import with_line_ids, with_block_sequence
from rollwatch.paths import list_file_entries, read_first_line, literal
from rollwatch.staging import broadcast_if_small, stage, stage_as_table

# Sheet headers are large: three column names per day, or about 15 KB per year.
_MAX_BROADCAST_HEADERS = 512

_FILE_ENTRY_SCHEMA = pa.schema(
    {"name": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)


def list_files(spark: SparkSession, input_dir: str, pattern: str = "*") -> DataFrame:
    """List the name, size and mtime of files matching ``pattern``, including empty files, which Spark scans skip."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            list_file_entries(spark, input_dir, pattern), _FILE_ENTRY_SCHEMA
        )
    ).select(
        col("name").alias("file_name"),
        col("size").alias("size_bytes"),
        timestamp_millis("modified").cast("timestamp_ntz").alias("landed_at"),
    )


def decoded_metadata_path(field: str) -> Column:
    """Decode the URI-encoded ``file_name`` or ``file_path`` metadata field, preserving literal plus signs."""
    return url_decode(replace(f"_metadata.{field}", lit("+"), lit("%2B")))


def with_file_metadata(
    text_df: DataFrame, file_name: Column | None = None
) -> DataFrame:
    """Add source file metadata and the block offset to each line of a batch or streaming text scan."""
    return text_df.select(
        _file_name() if file_name is None else file_name.alias("file_name"),
        col("_metadata.file_size").alias("size_bytes"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("landed_at"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def split_headers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``with_file_metadata`` into files, each with its ``header_line``, and data lines.

    ``line_id`` is the line number within the file, starting at 1 for the header. The text is staged, so
    later changes to the source files do not affect the result.
    """
    numbered_df = with_line_ids(stage_as_table(with_block_sequence(lines)))
    is_header = col("line_id") == 1
    files = numbered_df.filter(is_header).selectExpr(
        "file_name", "size_bytes", "landed_at", "line_text AS header_line"
    )
    return stage(files), numbered_df.filter(~is_header).select(
        "line_id", "file_name", "line_text"
    )


def read_sheet(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read a wide history CSV from one or more files, joining each line to its file's ``header_line``.

    ``line_id`` sorts by file name, then line number. An empty line is also emitted for each header, so a
    sheet with no data rows still retains its dates.
    """
    files, lines = split_headers(with_file_metadata(spark.read.text(paths)))
    placeholders = files.select(
        "file_name", lit(1).cast("bigint").alias("line_id"), lit("").alias("line_text")
    )
    headers = broadcast_if_small(
        files.select("file_name", "header_line"), _MAX_BROADCAST_HEADERS
    )
    joined_df = lines.unionByName(placeholders).join(headers, "file_name")
    return joined_df.select(
        struct("file_name", "line_id").alias("line_id"), "header_line", "line_text"
    )


def read_exported_sheet(spark: SparkSession, paths: list[str]) -> tuple[str, DataFrame]:
    """Return the header and the unmodified rows (``row_no``, ``symbol``, ``cells``) of a sheet this library exported.

    Symbols may contain line breaks, so each file is read by a single task, just as it was written.
    """
    header_line = read_first_line(spark, paths[0])
    cells = [f"cell_{index}" for index in range(header_line.count(","))]
    reader = spark.read.schema(
        ", ".join(["symbol string", *(f"{cell} double" for cell in cells)])
    )
    reader = reader.options(
        **CSV_WRITE_OPTIONS,
        header=True,
        multiLine=True,
        lineSep="\n",
        maxColumns=len(cells) + 1,
    )
    # Treat each file as a block of one logical sheet so row numbers are consecutive across files.
    sheet_df = reader.csv([*map(literal, paths)], mode="FAILFAST").selectExpr(
        "'sheet' AS file_name",
        "_metadata.file_name AS block",
        "coalesce(symbol, '') AS symbol",
        f"CAST(array({', '.join(cells)}) AS array<double>) AS cells",
    )
    numbered_df = with_line_ids(stage_as_table(with_block_sequence(sheet_df)))
    return header_line, numbered_df.selectExpr("line_id AS row_no", "symbol", "cells")


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the zip files in a directory. ``archive_id`` is a hash of the file name, so it is stable across runs."""
    file_name = _file_name()
    return _read_binary_files(spark, input_dir, "*.zip").select(
        xxhash64(file_name).alias("archive_id"),
        file_name.alias("archive_name"),
        col("content").alias("zip_bytes"),
    )


def read_documents(spark: SparkSession, path: str, id_col: str) -> DataFrame:
    """Read a JSON file or directory, one row per file. ``id_col`` is populated with a hash of the file name."""
    return _read_binary_files(spark, path, "*.json").select(
        xxhash64(_file_name()).alias(id_col),
        col("modificationTime").cast("timestamp_ntz").alias("published_at"),
        _decode_content().alias("json_text"),
    )


def read_feed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read a scanner feed file or directory. Files named ``<feed>.<day>.from-<position>.json`` are pages of a feed."""
    file_name = _file_name()
    suffix_pattern = r"\.\d{8}\.from-(\d{1,18})\.json\z"
    page_offset = zeroifnull(
        regexp_extract(file_name, suffix_pattern, 1).try_cast("bigint") - 1
    )
    feed_id = xxhash64(regexp_replace(file_name, suffix_pattern, ""))
    page = struct(file_name, feed_id.alias("feed_id"), page_offset.alias("hits_before"))
    return _read_binary_files(spark, path, "*.json").select(
        page.alias("page"), _decode_content().alias("json_text")
    )


def read_pick_files(spark: SparkSession, input_dir: str, desk_id: int = 0) -> DataFrame:
    """Read one row per pick list from ``desk_id=<n>`` partitions, using the given ``desk_id`` if unpartitioned."""
    files = _read_binary_files(spark, input_dir, "*.csv")
    desk_id_col = (col("desk_id") if "desk_id" in files.columns else lit(desk_id)).cast(
        "bigint"
    )
    return files.select(
        desk_id_col.alias("desk_id"), _file_name(), _decode_content().alias("csv_text")
    )


def _read_binary_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)


def _file_name() -> Column:
    return decoded_metadata_path("file_name").alias("file_name")


def _decode_content() -> Column:
    return ltrim(col("content").cast("string"), lit("\N{BYTE ORDER MARK}"))
