"""Exact ranks, percentiles and medians for groups of any size.

A window function sorts each group in a single task. That is fastest for small groups, but does not
scale to a single day with billions of rows, so these operators check group sizes first. Groups within
``spark.rollwatch.maxGroupRows`` use a plain window. Larger groups are range-partitioned on the sort keys,
and each partition's counts are offset by the total of the preceding partitions. Both strategies return
the same rows. Group columns must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    count,
    desc_nulls_last,
    explode,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from rollwatch.settings import max_broadcast_rows, max_group_rows
from rollwatch.staging import (
    broadcast_if_small,
    broadcast_if_within_limit,
    observe_row_count,
    stage,
    stage_and_count,
)

GroupKeys = Sequence[str]
SortKeys = Sequence[Column | str]
Transform = Callable[[DataFrame], DataFrame]


def with_global_row_number(
    df: DataFrame, order: SortKeys, output_col: str
) -> DataFrame:
    """Add a 1-based row number over the whole DataFrame. ``order`` must not produce ties."""
    return number_range_partitioned_rows(
        df.repartitionByRange(*order), order, output_col
    )


def number_range_partitioned_rows(
    df: DataFrame, order: SortKeys, output_col: str
) -> DataFrame:
    """Like ``with_global_row_number``, for a DataFrame that is already range-partitioned by ``order``.

    Rows are numbered within each sorted partition, then offset per partition to make the numbers consecutive.
    """
    sorted_df = df.sortWithinPartitions(*order)
    staged_df = stage(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        staged_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )

    offsets = [0] * (1 + max((row["_range"] for row in partition_stats), default=0))
    next_row_number = 1
    for partition_id, first_serial, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_serial
        next_row_number += row_count
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("_range")]
    return staged_df.withColumn(output_col, col("_serial") + offset).drop(
        "_range", "_serial"
    )


def with_row_number(
    df: DataFrame, group: GroupKeys, order: SortKeys, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order`` must not produce ties.

    Only oversized groups are range-partitioned. ``df`` is read more than once, so stage it if it is expensive.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))

    def number_by_range(oversized_df: DataFrame) -> DataFrame:
        counted_df = _running_counts_by_range(oversized_df, group, order, lit(1))
        return counted_df.select(
            *df.columns, (col("before") + 1).cast("int").alias(output_col)
        )

    return _dispatch_by_group_size(
        df,
        None,
        group,
        lambda small_df: small_df.withColumn(output_col, row_number),
        number_by_range,
    )


def top_n(
    df: DataFrame, group: GroupKeys, order: SortKeys, n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, with a 1-based row number.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit in every task before the shuffle, so
    group size does not matter. For a larger ``n``, all rows are numbered and then filtered.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered_df = df.withColumn(
            output_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        )
    else:
        numbered_df = with_row_number(stage(df), group, order, output_col)
    return numbered_df.filter(col(output_col) <= n)


def with_descending_rank(
    df: DataFrame,
    group: GroupKeys,
    value_col: str,
    output_col: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Add the descending rank of ``value_col`` within each group. Ties share a rank and nulls rank last.

    ``df`` is staged to check its group sizes, unless ``max_rows`` guarantees that every group fits in one task.
    In that case, each group is returned in a single partition.
    """
    rank = F.rank().over(Window.partitionBy(*group).orderBy(desc_nulls_last(value_col)))
    greater_count = col("total") - col("before") - col("ties")

    def rank_by_range(oversized_df: DataFrame) -> DataFrame:
        return _join_value_counts(
            oversized_df,
            value_counts(oversized_df, group, value_col),
            group,
            value_col,
            output_col,
            (greater_count + 1).cast("int"),
        )

    if max_rows is None or max_rows > max_group_rows():
        df, max_rows = stage_and_count(df)
    return _dispatch_by_group_size(
        df,
        max_rows,
        group,
        lambda small_df: small_df.withColumn(output_col, rank),
        rank_by_range,
    )


def with_percentiles(
    df: DataFrame,
    group: GroupKeys,
    value_cols: Mapping[str, str],
    max_rows: int | None = None,
) -> DataFrame:
    """Add percentile ranks within each group. ``value_cols`` maps output columns to the columns to rank.

    A percentile is the ascending rank (ties averaged) divided by the non-null count, times 100.
    Nulls stay null. ``df`` is staged, unless the caller has already staged it and bounds the group size with ``max_rows``.
    """

    def rank_by_window(small_df: DataFrame) -> DataFrame:
        return small_df.withColumns(
            {
                output_col: _window_percentile(group, value_col)
                for output_col, value_col in value_cols.items()
            }
        )

    def rank_by_range(oversized_df: DataFrame) -> DataFrame:
        percentile = _percentile(
            col("before") + 1, col("before") + col("ties"), col("total")
        )
        ranked_df = oversized_df
        for output_col, value_col in value_cols.items():
            counts = value_counts(
                oversized_df.filter(col(value_col).isNotNull()), group, value_col
            )
            ranked_df = _join_value_counts(
                ranked_df, counts, group, value_col, output_col, percentile
            )
        return ranked_df

    return _dispatch_by_group_size(
        *(stage_and_count(df) if max_rows is None else (df, max_rows)),
        group,
        rank_by_window,
        rank_by_range,
    )


def with_running_counts(
    df: DataFrame, group: GroupKeys, order: SortKeys, count_col: str
) -> DataFrame:
    """Add the sum of ``count_col`` over the group's preceding rows (``before``) and over the whole group (``total``)."""
    kwargs = {"group": group, "order": order, "weight": col(count_col)}
    transforms = partial(_running_counts, **kwargs), partial(
        _running_counts_by_range, **kwargs
    )
    return _dispatch_by_group_size(*stage_and_count(df), group, *transforms)


def value_counts(df: DataFrame, group: GroupKeys, value_col: str) -> DataFrame:
    """Return one row per group and distinct value, with three row counts.

    ``ties`` counts rows with that value, ``before`` rows with a smaller value, and ``total`` all rows in the group.
    """
    return with_running_counts(
        df.groupBy(*group, value_col).agg(count("*").alias("ties")),
        group,
        [value_col],
        "ties",
    )


def median_of(value_col: str) -> Column:
    """Aggregate ``value_counts`` output into the exact median, averaging the two middle values for an even count."""

    def value_at(position: Column) -> Column:
        return F.max(
            when(
                position.between(col("before") + 1, col("before") + col("ties")),
                col(value_col),
            )
        )

    return (value_at(expr("(total + 1) div 2")) + value_at(expr("total div 2 + 1"))) / 2


def mean_of(value: Column) -> Column:
    """Aggregate ``value_counts`` output into the frequency-weighted mean of an expression."""
    return F.sum(value * col("ties")) / F.sum("ties")


def count_of(condition: Column) -> Column:
    """Aggregate ``value_counts`` output into the number of source rows that match a condition."""
    return F.sum(when(condition, col("ties")).otherwise(0))


def _dispatch_by_group_size(
    df: DataFrame,
    max_rows: int | None,
    group: GroupKeys,
    window_fn: Transform,
    range_fn: Transform,
) -> DataFrame:
    """Apply ``range_fn`` to oversized groups and ``window_fn`` to the rest. Skip the size check if ``max_rows`` is within the limit."""
    if max_rows is not None and max_rows <= max_group_rows():
        return window_fn(df)
    group_sizes, observation = observe_row_count(df.groupBy(*group).count())
    oversized_keys, oversized_count = stage_and_count(
        group_sizes.filter(col("count") > max_group_rows()).drop("count")
    )
    if not oversized_count:
        return window_fn(df)
    if oversized_count == observation.get["rows"]:
        return range_fn(df)
    small_df, oversized_df = (
        df.join(
            broadcast_if_within_limit(oversized_keys, oversized_count), list(group), how
        )
        for how in ("left_anti", "left_semi")
    )
    return range_fn(oversized_df.select(*df.columns)).unionByName(window_fn(small_df))


def _percentile(
    first_rank: Column, last_rank: Column, non_null_count: Column
) -> Column:
    return (first_rank + last_rank) / 2 / non_null_count * 100


def _window_percentile(group: GroupKeys, value_col: str) -> Column:
    window = Window.partitionBy(*group).orderBy(asc_nulls_last(value_col))
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    percentile = _percentile(
        F.rank().over(window),
        count(value_col).over(window),
        count(value_col).over(unbounded_window),
    )
    return when(col(value_col).isNotNull(), percentile)


def _running_counts(
    df: DataFrame, group: GroupKeys, order: SortKeys, weight: Column
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order)
    running_total = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_total = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumns({"before": running_total - weight, "total": group_total})


def _running_counts_by_range(
    df: DataFrame, group: GroupKeys, order: SortKeys, weight: Column
) -> DataFrame:
    """Like ``_running_counts``, but range-partitioned so that large groups span multiple tasks."""
    # Range boundaries are sampled, so stage the result to ensure that retried tasks see the same partitions.
    staged_df = stage(
        df.repartitionByRange(*group, *order).withColumn("_range", spark_partition_id())
    )
    partition_keys = [*group, "_range"]
    partition_weights = staged_df.groupBy(*partition_keys).agg(
        F.sum(weight).alias("_weight")
    )
    offsets = _running_counts(partition_weights, group, ["_range"], col("_weight"))
    offsets = offsets.select(*partition_keys, col("before").alias("_offset"), "total")
    local_counts = _running_counts(staged_df, partition_keys, order, weight).drop(
        "total"
    )
    return local_counts.join(broadcast_if_small(offsets), partition_keys).select(
        *df.columns, (col("before") + col("_offset")).alias("before"), "total"
    )


def _join_value_counts(
    df: DataFrame,
    counts: DataFrame,
    group: GroupKeys,
    value_col: str,
    output_col: str,
    output_expr: Column,
) -> DataFrame:
    """Evaluate ``output_expr`` on ``value_counts`` output and join it to ``df`` by group and value.

    The lookup table is broadcast if it is small enough. Otherwise this is a shuffle join, and skewed keys
    that exceed the per-task row limit are salted across as many tasks as needed.
    """
    right_keys = {key: f"_their_{key}" for key in [*group, value_col]}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    lookup_df = counts.withColumns(
        {output_col: output_expr, "_salts": ceil(col("ties") / max_group_rows())}
    )
    lookup_df, distinct_count = stage_and_count(
        lookup_df.withColumnsRenamed(right_keys)
    )
    if distinct_count <= max_broadcast_rows():
        return df.join(broadcast(lookup_df), join_conditions, "left").select(
            *df.columns, output_col
        )

    salt_count = col("_salts")
    skewed_keys = broadcast_if_small(
        lookup_df.filter(salt_count > 1).select(*right_keys.values(), salt_count)
    )
    salt = zeroifnull(pmod(xxhash64(*df.columns), salt_count)).alias("_salt")
    salted_df = df.join(skewed_keys, join_conditions, "left").select(*df.columns, salt)
    salted_lookup_df = lookup_df.withColumn(
        "_their_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(
        salted_lookup_df, [*join_conditions, col("_salt") == col("_their_salt")], "left"
    ).select(*df.columns, output_col)
