"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet`` in a common folder."""

from pyspark.sql import DataFrame, SparkSession

from rollwatch.paths import existing, size_in_bytes
from rollwatch.schemas import INPUT_TABLE_SCHEMAS, to_ddl

# A Parquet file of up to this size may be a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20

# Key columns of each raw table. Duplicate deliveries share a key, so they go to the same partition.
_RAW_TABLE_KEYS = {
    "report_lines": ["line_id"],
    "report_zips": ["archive_id"],
    "legacy_lines": ["line_id"],
    "legacy_zips": ["archive_id"],
    "premium_sheet": ["line_id"],
    "pick_files": ["desk_id", "file_name"],
    "pick_bundles": ["bundle_id"],
    "scanner_feeds": ["feed_id"],
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    return spark.read.schema(to_ddl(INPUT_TABLE_SCHEMAS[name])).parquet(
        f"{folder}/{name}.parquet"
    )


def read_for_parsing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of raw text or archives that will be parsed in full, repartitioning it if it is small."""
    return _repartition_if_small(read_table(spark, folder, name), folder, name)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table: its existing data first, then each new Parquet file."""
    existing(spark, f"{folder}/{name}.parquet")
    reader = spark.readStream.schema(to_ddl(INPUT_TABLE_SCHEMAS[name])).options(
        **stream_options(files_per_batch)
    )
    # A file stream requires a folder or a glob. Using a glob also supports single-file tables.
    stream = reader.parquet(f"{folder}/{{{name}.parquet}}")
    return (
        _repartition_if_small(stream, folder, name)
        if name in _RAW_TABLE_KEYS
        else stream
    )


def stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file stream options, overriding Spark's default of skipping files a week older than the newest seen."""
    options = {"maxFileAge": "36500d"}
    return (
        {**options, "maxFilesPerTrigger": str(files_per_batch)}
        if files_per_batch
        else options
    )


def _repartition_if_small(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Repartition a small raw table across all cores, since a few compressed megabytes can hold millions of fields.

    A large table already has enough input splits and is not shuffled.
    """
    spark = df.sparkSession
    if size_in_bytes(spark, f"{folder}/{name}.parquet") > _ROW_GROUP_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, *_RAW_TABLE_KEYS[name])
