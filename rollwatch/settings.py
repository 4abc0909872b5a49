"""Library settings, read from the Spark session config (``--conf spark.rollwatch.<name>=...``)."""

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.rollwatch.maxGroupRows"
MAX_BROADCAST_ROWS = "spark.rollwatch.maxBroadcastRows"
REPORT_PREFIX = "spark.rollwatch.reportPrefix"
LEGACY_SUFFIX = "spark.rollwatch.legacySuffix"


def _get_setting(key: str, default: str) -> str:
    return SparkSession.active().conf.get(key, default)


def max_group_rows() -> int:
    """Return the maximum number of rows per group that a single task may sort. Larger groups are split."""
    return int(_get_setting(MAX_GROUP_ROWS, "1000000"))


def max_broadcast_rows() -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return int(_get_setting(MAX_BROADCAST_ROWS, "500000"))


def report_prefix() -> str:
    """Return the file name prefix of daily reports in the exchange's current format."""
    return _get_setting(REPORT_PREFIX, "DayReport_FO_")


def legacy_suffix() -> str:
    """Return the suffix that follows the date in legacy daily report file names."""
    return _get_setting(LEGACY_SUFFIX, "report.csv")
