"""Read zip archives on the executors.

Python only handles decompression. Members are streamed in chunks, so they do not need to fit in memory,
and their text is returned to Spark for parsing.
"""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Approximate size of the chunks in which members are read and emitted.
CHUNK_BYTES = 1 << 20

_CHUNKS_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "archive_name": pa.string(),
        "archive_status": pa.string(),
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "header_line": pa.string(),
        "lines_before": pa.int32(),
        "lines": pa.list_(pa.string()),
    }
)


def deduplicate_archives(archives: DataFrame) -> DataFrame:
    """Deduplicate redelivered archives by ``archive_id``."""
    return archives.select("archive_id", "archive_name", "zip_bytes").dropDuplicates(
        ["archive_id"]
    )


def open_members(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, io.BufferedIOBase | None]]:
    """Yield the metadata and an open binary stream for each file in each archive.

    An ``empty`` or ``corrupt`` archive yields one entry with member number 0 and no stream. A single bad
    member marks the whole archive as corrupt, so all members are validated before any is yielded.
    """
    for batch in batches:
        for row, zip_bytes in zip(
            batch.drop_columns("zip_bytes").to_pylist(), batch["zip_bytes"]
        ):
            archive = _open_if_valid(zip_bytes.as_py())
            members = _file_members(archive) if archive else []
            if not members:
                yield {
                    **row,
                    "archive_status": "empty" if archive else "corrupt",
                    "member_no": 0,
                }, None
            for index, member in enumerate(members, start=1):
                with archive.open(member) as stream:
                    yield {
                        **row,
                        "archive_status": "ok",
                        "member_no": index,
                        "member_name": member.filename,
                    }, stream


def read_member_chunks(
    archives: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the non-empty lines after each member's ``header_line`` in chunks, with at least one row per member.

    The chunks are rebalanced across tasks, so even a single large archive is parsed in parallel.
    """
    return read_text_chunks(deduplicate_archives(archives), open_members, chunk_bytes)


def read_text_chunks(
    sources: DataFrame,
    member_opener: Callable[
        [Iterator[pa.RecordBatch]], Iterator[tuple[dict, io.BufferedIOBase | None]]
    ],
    chunk_bytes: int = CHUNK_BYTES,
    skip_blank_start: bool = False,
) -> DataFrame:
    """Read text chunks as in ``read_member_chunks``, using ``member_opener`` to open batches of ``sources``.

    If ``skip_blank_start`` is set, empty lines before the header are skipped.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_size = [], 0
        for member, stream in member_opener(batches):
            for chunk in (
                _iter_chunks(stream, chunk_bytes, skip_blank_start)
                if stream
                else [{"lines": []}]
            ):
                rows.append({**member, **chunk})
                buffered_size += 1 + sum(map(len, chunk["lines"]))
                if buffered_size >= chunk_bytes:
                    yield pa.RecordBatch.from_pylist(rows, _CHUNKS_SCHEMA)
                    rows, buffered_size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _CHUNKS_SCHEMA)

    chunks = sources.mapInArrow(read_partition, from_arrow_schema(_CHUNKS_SCHEMA))
    return chunks.hint("rebalance", "archive_id", "member_no", "lines_before")


def _file_members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [member for member in archive.infolist() if not member.is_dir()]


def _open_if_valid(zip_bytes: bytes | None) -> zipfile.ZipFile | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        for member in _file_members(archive):
            with archive.open(member) as stream:
                while stream.read(CHUNK_BYTES):
                    pass
    except MemoryError:
        raise
    except Exception:
        # Corrupt data can raise exceptions from zipfile, zlib, bz2, lzma, struct or the codecs.
        return None
    return archive


def _iter_chunks(
    stream: io.BufferedIOBase, chunk_bytes: int, skip_blank_start: bool
) -> Iterator[dict]:
    def strip_line_ending(line: str) -> str:
        return line.removesuffix("\n").removesuffix("\r")

    reader = io.TextIOWrapper(
        stream, encoding="utf-8-sig", errors="replace", newline="\n"
    )
    header = strip_line_ending(reader.readline())
    lines_before = 0
    if skip_blank_start and not header:
        header = next(filter(None, map(strip_line_ending, reader)), "")
    raw_lines = reader.readlines(chunk_bytes)
    while True:
        lines = list(filter(None, map(strip_line_ending, raw_lines)))
        yield {"header_line": header, "lines_before": lines_before, "lines": lines}
        lines_before += len(lines)
        if not (raw_lines := reader.readlines(chunk_bytes)):
            return
