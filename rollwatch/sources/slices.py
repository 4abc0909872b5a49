"""List and read extracted slices on the executors.

Each archive member is extracted to its own small file. Spark's file sources would expand the globs in a
single thread, then use one task to list each file and another to read every few files. Instead, this module
distributes the archive folders across tasks, which use the same file systems that wrote the files.
"""

import io
import posixpath
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, timestamp_millis
from pyspark.sql.pandas.types import from_arrow_schema

from rollwatch.paths import absolute_uri, resolve_arrow_path
from rollwatch.settings import report_prefix
from rollwatch.sources.archives import CHUNK_BYTES, read_text_chunks

_BATCH_ROWS = 10_000
_ARCHIVE_FOLDER_PATTERN = r"-?[0-9][^/]*"

_FOLDERS_SCHEMA = pa.schema({"name": pa.string()})
_FILES_SCHEMA = pa.schema(
    {"file_name": pa.string(), "size_bytes": pa.int64(), "modified": pa.int64()}
)


def list_slice_files(spark: SparkSession, folder: str) -> DataFrame:
    """List non-empty slices with their ``file_name`` (relative to ``folder``), ``size_bytes`` and ``modified`` time.

    One task lists ``folder`` itself because a single listing cannot be split. Subfolders are listed in parallel.
    """
    uri = absolute_uri(spark, folder)
    slice_regex = re.compile(
        rf"{_ARCHIVE_FOLDER_PATTERN}/[0-9][^/]*/{re.escape(report_prefix())}[^/]*\.csv"
    )

    def list_archive_folders(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_arrow_path(uri)
        entries = file_system.get_file_info(FileSelector(root))
        names = (
            entry.base_name for entry in entries if entry.type == FileType.Directory
        )
        return _to_record_batches(
            (
                {"name": name}
                for name in names
                if re.fullmatch(_ARCHIVE_FOLDER_PATTERN, name)
            ),
            _FOLDERS_SCHEMA,
        )

    def iter_slice_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        file_system, root = resolve_arrow_path(uri)
        for batch in batches:
            for archive in batch["name"].to_pylist():
                for entry in file_system.get_file_info(
                    FileSelector(posixpath.join(root, archive), recursive=True)
                ):
                    name = entry.path.removeprefix(root).lstrip("/")
                    if entry.is_file and entry.size and slice_regex.fullmatch(name):
                        yield {
                            "file_name": name,
                            "size_bytes": entry.size,
                            "modified": entry.mtime_ns // 1_000_000,
                        }

    folders = spark.range(1, numPartitions=1).mapInArrow(
        list_archive_folders, from_arrow_schema(_FOLDERS_SCHEMA)
    )
    files = _repartition_paths(folders, "name").mapInArrow(
        lambda batches: _to_record_batches(iter_slice_files(batches), _FILES_SCHEMA),
        from_arrow_schema(_FILES_SCHEMA),
    )
    return files.withColumn("modified", timestamp_millis("modified"))


def read_slice_chunks(members: DataFrame, folder: str) -> DataFrame:
    """Read each member's ``file_name`` under ``folder``, in the output format of ``archives.read_member_chunks``.

    The first non-empty line is the header. Files with no data lines produce no rows.
    """
    uri = absolute_uri(members.sparkSession, folder)

    def open_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, io.BufferedIOBase]]:
        file_system, root = resolve_arrow_path(uri)
        for batch in batches:
            for member in batch.to_pylist():
                path = posixpath.join(root, member["file_name"])
                with file_system.open_input_stream(
                    path, compression=None, buffer_size=CHUNK_BYTES
                ) as stream:
                    yield member, stream

    return read_text_chunks(
        _repartition_paths(members, "file_name"), open_files, skip_blank_start=True
    ).where(size("lines") > 0)


def _repartition_paths(paths: DataFrame, key: str) -> DataFrame:
    """Repartition paths across all cores. The rows are so small that Spark would otherwise use a single task."""
    return paths.repartition(paths.sparkSession.sparkContext.defaultParallelism, key)


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch, schema)
