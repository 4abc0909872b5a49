"""Join keys to all matching prefixes with a sort-merge range join, using only DataFrame functions.

The keys that start with a given prefix form an interval in sort order, and any two such intervals are
nested or disjoint. A sweep over the sorted keys and interval endpoints can therefore maintain a stack:
a start pushes, an end pops, and a key matches every interval on the stack.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    inline,
    last,
    lit,
    sequence,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
)

SAMPLES_PER_RANGE = 20
MAX_BOUNDARY_BYTES = 256

# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def prefix_join(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each ``point`` to every ``prefix`` whose ``key`` is a prefix of the point's ``key``.

    ``point`` and ``prefix`` are payload columns of any type. Points are range-partitioned evenly and each
    range is swept independently; an interval is replicated only to the ranges it overlaps. Equal keys
    fall in the same range, so aggregate them first to avoid skew. ``points`` is scanned twice.
    """
    points, prefixes = (
        df.withColumn("key", col("key").cast("binary")) for df in (points, prefixes)
    )
    boundaries = _cuts(points)
    end_key = concat("key", lit(_UPPER_BOUND_SENTINEL))
    intervals = _with_range_id(
        _with_range_id(prefixes, "first", col("key"), boundaries),
        "last",
        end_key,
        boundaries,
    )
    push = struct("key", lit(1).alias("step"))
    pop = struct(end_key.alias("key"), lit(-1).alias("step"))
    interval_events = intervals.withColumn("range", explode(sequence("first", "last")))
    interval_events = interval_events.select(
        "range", "prefix", inline(array(push, pop))
    )
    point_events = _with_range_id(points, "range", col("key"), boundaries).withColumn(
        "step", lit(0)
    )

    sweep_window = Window.orderBy("key", desc("step")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    events = point_events.unionByName(interval_events, allowMissingColumns=True)
    events = events.withColumn(
        "height", F.sum("step").over(sweep_window.partitionBy("range"))
    )

    # Forward-fill each stack level with the last interval pushed to it; a point matches every open level.
    is_point = col("step") == 0
    levels = sequence(when(is_point, 1).otherwise(col("height")), "height")
    return (
        events.filter((col("step") >= 0) & (col("height") > 0))
        .withColumn("level", explode(levels))
        .withColumn(
            "prefix",
            last("prefix", ignorenulls=True).over(
                sweep_window.partitionBy("range", "level")
            ),
        )
        .filter(is_point)
        .select("point", "prefix")
    )


def _cuts(points: DataFrame) -> list[bytes]:
    """Sample range boundaries for the shuffle partitions. They affect load balance but never the result."""
    num_ranges = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = points.select(substring("key", 1, MAX_BOUNDARY_BYTES).alias("key"))
    sample = sorted(
        bytes(row.key)
        for row in keys.orderBy(xxhash64("key")).take(SAMPLES_PER_RANGE * num_ranges)
    )
    return (
        sorted({sample[len(sample) * i // num_ranges] for i in range(1, num_ranges)})
        if sample
        else []
    )


def _with_range_id(
    df: DataFrame, col_name: str, key: Column, boundaries: list[bytes]
) -> DataFrame:
    """Add a column counting the ``boundaries`` <= ``key``, using binary search with one projection per step."""
    bounds_col = lit(boundaries).cast("array<binary>")
    df = df.withColumn(col_name, lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        mid = col(col_name) + (1 << bit)
        df = df.withColumn(
            col_name,
            when(try_element_at(bounds_col, mid) <= key, mid).otherwise(col(col_name)),
        )
    return df
