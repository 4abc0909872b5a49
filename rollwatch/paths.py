"""Path utilities for any file system that Spark can read."""

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, for which PySpark has no public API."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def existing(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise if it is missing, since some readers treat a mistyped path as empty input."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    return path


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def literal(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers match it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names directly under ``directory``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def list_file_entries(
    spark: SparkSession, directory: str, pattern: str = "*"
) -> list[dict]:
    """List the name, size and modification time (epoch milliseconds) of each file directly under ``directory``.

    Each entry costs several JVM calls, unless the glob ``pattern`` filters it out on the JVM side.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, existing(spark, directory))
    return [
        {
            "name": entry.getPath().getName(),
            "size": entry.getLen(),
            "modified": entry.getModificationTime(),
        }
        for entry in file_system.listStatus(
            hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )
        if entry.isFile()
    ]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so that it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for an ``absolute_uri``. Unlike Hadoop's, these work inside a task."""
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def arrow_can_open(spark: SparkSession, directory: str) -> bool:
    """Return whether Arrow can access ``directory``.

    Arrow supports fewer file systems than Spark and needs its own credentials.
    """
    try:
        file_system, root = resolve_arrow_path(absolute_uri(spark, directory))
        return file_system.get_file_info(root).type == FileType.Directory
    except (ArrowException, OSError):
        return False


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob ``pattern``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of a UTF-8 text file, or ``None`` if the file is empty."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    io = spark._jvm.java.io
    with closing(
        io.BufferedReader(io.InputStreamReader(file_system.open(hadoop_path), "UTF-8"))
    ) as reader:
        line = reader.readLine()
    return line and line.removeprefix("\N{BYTE ORDER MARK}")
