"""Data quality checks for the inputs to curves and screens."""

from functools import reduce
from operator import and_
from statistics import median_low

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lag,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from rollwatch.operators.calendar import (
    broadcast_per_day,
    distinct_days,
    on_days,
    trading_calendar,
    with_calendar,
)
from rollwatch.operators.curves import build_premium_history
from rollwatch.operators.futures import is_stock_future
from rollwatch.schemas import MEASURES, STOCK_DAY_KEY
from rollwatch.staging import broadcast_if_small, stage

# Value columns of a report line, as opposed to the columns that identify the contract.
VALUE_COLUMNS = ("close_px", "prev_close_px", "spot_px", "oi", "oi_chg", "turnover")
PRICE_TOLERANCE = 0.005
MEASURE_TOLERANCE = 1e-9

_CONTRACT_DAY_KEYS = ["contract", "trade_date"]
# A shuffle partition is skewed if its row count would exceed this multiple of the median.
_SKEW_FACTOR = 1.25


def contract_lines(quotes: DataFrame) -> DataFrame:
    """Return rows of any instrument type with a non-null trade date and contract."""
    return quotes.filter(col("trade_date").isNotNull() & col("contract").isNotNull())


def find_duplicate_contracts(quotes: DataFrame) -> DataFrame:
    """Find contracts with multiple rows in a daily report. ``versions`` is 1 for exact duplicates.

    Duplicate keys are identified first to avoid shuffling the value columns of all other rows. Keys
    are hashed so that the broadcast size does not depend on the length of contract names.
    """
    lines = contract_lines(quotes).withColumn("hash", xxhash64(*_CONTRACT_DAY_KEYS))
    duplicate_hashes = broadcast_if_small(
        lines.groupBy("hash").count().filter(col("count") > 1).drop("count")
    )
    versions = (
        lines.join(duplicate_hashes, "hash", "left_semi")
        .groupBy(*_CONTRACT_DAY_KEYS, *VALUE_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            count_if(is_stock_future()).alias("stf_copies"),
            F.min("line_id").alias("first_line_id"),
        )
    )
    contracts = versions.groupBy("trade_date", "contract").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.sum("stf_copies").alias("stf_copies"),
        F.min("first_line_id").alias("first_line_id"),
        F.min("close_px").alias("min_close"),
        F.max("close_px").alias("max_close"),
    )
    return contracts.filter(col("copies") > 1)


def find_continuity_breaks(quotes: DataFrame) -> DataFrame:
    """Find rows whose previous close or open-interest change is inconsistent with the prior day's report.

    Rows are shuffled once, by contract. The scan that builds the calendar also counts the rows per
    shuffle partition, so skew from a heavily duplicated contract is detected in advance.
    """
    value_columns = ("close_px", "prev_close_px", "oi", "oi_chg")
    num_partitions = int(quotes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = pmod(F.hash("contract"), num_partitions)
    row_counts = stage(
        quotes.groupBy("trade_date", partition_id.alias("target")).agg(
            F.count("contract").alias("lines")
        )
    )
    partitioned = _repartition_by_contract(
        quotes,
        partition_id.isin(_find_skewed_partitions(row_counts, num_partitions)),
        *value_columns,
    )

    # Spark uses sort aggregation rather than hash aggregation for structs, and the window reuses that sort.
    lines = _deduplicate_contract_lines(
        partitioned.withColumn("line", struct(*value_columns)), "line"
    ).select(*_CONTRACT_DAY_KEYS, "line.*")
    contract_window = Window.partitionBy("contract").orderBy("trade_date")
    with_previous = lines.withColumn(
        "before", lag(struct("trade_date", "close_px", "oi")).over(contract_window)
    )
    gaps = (
        with_calendar(with_previous, trading_calendar(row_counts), "prev_date")
        .filter(col("before.trade_date") == col("prev_date"))
        .select(
            "trade_date",
            "contract",
            "prev_date",
            (col("prev_close_px") - col("before.close_px")).alias("price_gap"),
            (col("oi") - col("oi_chg") - col("before.oi")).alias("oi_gap"),
        )
    )
    return gaps.filter((F.abs("price_gap") > PRICE_TOLERANCE) | (col("oi_gap") != 0))


def latest_reissues(reissued: DataFrame) -> DataFrame:
    """Return the rows of each day's latest reissue, chosen by greatest file name rather than arrival time."""
    latest = reissued.groupBy("trade_date").agg(F.max("file_name").alias("file_name"))
    return reissued.join(
        broadcast_per_day(latest), ["trade_date", "file_name"], "left_semi"
    )


def reissue_diff(quotes: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return the contracts ``added``, ``removed`` or ``changed`` by each day's latest reissue."""

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return _deduplicate_contract_lines(df, *VALUE_COLUMNS).select(
            *_CONTRACT_DAY_KEYS, struct(*VALUE_COLUMNS).alias(alias)
        )

    old, new = col("old"), col("new")
    originals = quotes.filter(on_days(distinct_days(reissued)))
    joined = pack_values(originals, "old").join(
        pack_values(latest_reissues(reissued), "new"), _CONTRACT_DAY_KEYS, "full"
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        "trade_date",
        "contract",
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("status"),
        old["close_px"].alias("old_close"),
        new["close_px"].alias("new_close"),
        old["oi"].alias("old_oi"),
        new["oi"].alias("new_oi"),
    )


def reconcile_history(history: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return history rows that a rebuild from ``quotes`` would add, drop or change, for dates present in both."""
    rebuilt = stage(
        build_premium_history(quotes.filter(on_days(distinct_days(history))))
    )
    stored = history.filter(on_days(distinct_days(rebuilt)))

    def pack_measures(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*STOCK_DAY_KEY, struct(*MEASURES).alias(alias))

    def measure_matches(measure: str) -> Column:
        left = col(f"stored.{measure}")
        right = col(f"rebuilt.{measure}")
        return left.eqNullSafe(right) | (F.abs(left - right) <= MEASURE_TOLERANCE)

    status = (
        when(isnull("rebuilt"), "only_stored")
        .when(isnull("stored"), "only_rebuilt")
        .when(reduce(and_, map(measure_matches, MEASURES)), "same")
        .otherwise("changed")
    )
    measure_columns = [
        col(name)[measure].alias(f"{name}_{measure}")
        for name in ("stored", "rebuilt")
        for measure in MEASURES
    ]
    joined = pack_measures(stored, "stored").join(
        pack_measures(rebuilt, "rebuilt"), STOCK_DAY_KEY, "full"
    )
    return joined.select(
        *STOCK_DAY_KEY, status.alias("status"), *measure_columns
    ).filter(col("status") != "same")


def _deduplicate_contract_lines(quotes: DataFrame, *columns: str) -> DataFrame:
    first_values = [min_by(column, "line_id").alias(column) for column in columns]
    return contract_lines(quotes).groupBy(*_CONTRACT_DAY_KEYS).agg(*first_values)


def _find_skewed_partitions(row_counts: DataFrame, num_partitions: int) -> list[int]:
    partition_sizes = dict(row_counts.groupBy("target").sum("lines").collect())
    median_size = median_low(
        partition_sizes.get(partition_id, 0) for partition_id in range(num_partitions)
    )
    return [
        partition_id
        for partition_id, count in partition_sizes.items()
        if count > _SKEW_FACTOR * median_size
    ]


def _repartition_by_contract(
    quotes: DataFrame, is_skewed: Column, *columns: str
) -> DataFrame:
    """Repartition by contract, first deduplicating skewed partitions map-side to one row per contract and day."""
    lines = contract_lines(quotes).select(*_CONTRACT_DAY_KEYS, "line_id", *columns)
    combined = lines.filter(~is_skewed).unionByName(
        _deduplicate_contract_lines(lines.filter(is_skewed), "line_id", *columns)
    )
    # Sorting makes repeated contract names and closes adjacent, which improves shuffle compression.
    return combined.sortWithinPartitions(*_CONTRACT_DAY_KEYS).repartition("contract")
