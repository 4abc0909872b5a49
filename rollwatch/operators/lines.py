"""Assign line numbers to files read in parallel blocks, without shuffling the lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from rollwatch.staging import broadcast_if_small


def with_block_sequence(lines: DataFrame) -> DataFrame:
    """Add a ``serial`` that is consecutive within each file ``block``. Must be applied directly to the scan."""
    return lines.withColumn("serial", monotonically_increasing_id())


def with_line_ids(staged_lines: DataFrame) -> DataFrame:
    """Convert staged ``serial`` values to ``line_id``, the 1-based line number within each file.

    Each block is offset by the cumulative line count of the preceding blocks in its file.
    """
    block_stats = staged_lines.groupBy("file_name", "block").agg(
        count("*").alias("lines"), F.min("serial").alias("first")
    )
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("lines")
    offsets = block_stats.select(
        "file_name", "block", (preceding_line_count - col("first") + 1).alias("shift")
    )
    with_offsets = staged_lines.join(
        broadcast_if_small(offsets), ["file_name", "block"]
    )
    return with_offsets.withColumn("line_id", col("serial") + col("shift")).drop(
        "block", "serial", "shift"
    )
