"""Write files with explicit names from the executors.

Spark's writers generate their own file names, but the dashboard expects names like ``BTST_PICKS_20260409.csv``,
and extracted archive members must be preserved byte for byte. These files are written through Arrow's file
systems instead (shared disk, HDFS, S3, GCS, Azure). Each is written to a hidden temporary file and then
renamed, so readers never see a partial file and task retries are safe.
"""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from rollwatch.paths import absolute_uri, resolve_arrow_path
from rollwatch.sources.archives import CHUNK_BYTES, deduplicate_archives, open_members
from rollwatch.staging import stage

# File name length limit on common file systems.
_MAX_NAME_BYTES = 255

_MANIFEST_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "member_no": pa.int32(),
        "archive_name": pa.string(),
        "archive_status": pa.string(),
        "member_name": pa.string(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
        "path": pa.string(),
        "renamed": pa.bool_(),
    }
)


def write_text_files(files: DataFrame, output_dir: str) -> int:
    """Write each row's ``text`` to the file ``name`` under ``output_dir`` and return the number of files written."""
    output_uri = absolute_uri(files.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_arrow_path(output_uri)
        file_count = 0
        for batch in batches:
            for name, text in zip(batch["name"], batch["text"]):
                with _atomic_write(file_system, f"{root}/{name.as_py()}") as target:
                    target.write(text.as_buffer())
            file_count += len(batch)
        yield pa.record_batch({"files": [file_count]})

    partition_counts = (
        files.select("name", "text")
        .mapInArrow(write_partition, "files bigint")
        .collect()
    )
    return sum(row["files"] for row in partition_counts)


def unpack_archives(archives: DataFrame, output_dir: str) -> DataFrame:
    """Extract all archive members to ``output_dir`` and return a manifest covering every archive.

    A member's ``path`` is ``<archive_id>/<member_no>/<base name>``, which prevents both name collisions
    and path traversal through crafted member names. A base name is sanitized only if it is not a valid
    file name, in which case the member is flagged as ``renamed``.
    """
    output_uri = absolute_uri(archives.sparkSession, output_dir)

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_arrow_path(output_uri)
        for batch in batches:
            manifest_rows = []
            for member, stream in open_members([batch]):
                if stream:
                    base_name = re.split(r"[/\\]", member["member_name"])[-1]
                    path = f"{member['archive_id']}/{member['member_no']}/{_sanitize_file_name(base_name)}"
                    member["renamed"] = posixpath.basename(path) != base_name
                    digest = hashlib.sha256()
                    with _atomic_write(file_system, f"{root}/{path}") as target:
                        while chunk := stream.read(CHUNK_BYTES):
                            digest.update(chunk)
                            target.write(chunk)
                        member.update(
                            path=path,
                            size_bytes=target.tell(),
                            sha256=digest.hexdigest(),
                        )
                manifest_rows.append(member)
            yield pa.RecordBatch.from_pylist(manifest_rows, _MANIFEST_SCHEMA)

    manifest = deduplicate_archives(archives).mapInArrow(
        unpack_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    return stage(manifest.withColumnRenamed("archive_status", "status"))


def _sanitize_file_name(name: str) -> str:
    """Return a valid file name, truncating long names in the middle to preserve the prefix, date and extension.

    Colons are replaced because Hadoop paths cannot contain them; one such file makes the whole directory unreadable.
    """
    name = name.replace(":", "_")
    if len(encoded := name.encode()) > _MAX_NAME_BYTES:
        half_limit = _MAX_NAME_BYTES // 2
        return "~".join(
            part.decode(errors="ignore")
            for part in (encoded[:half_limit], encoded[-half_limit:])
        )
    return "unnamed" if name in ("", ".", "..") else name


@contextmanager
def _atomic_write(file_system: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.partial"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path, compression=None) as target:
        yield target
    file_system.move(temp_path, path)
