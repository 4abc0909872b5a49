"""Deterministic, size-bounded sampling for model fitting, independent of input partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_BUCKETS = 1 << 40


def bounded_sample(df: DataFrame, key: str, row_count: int, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest ``key`` hash, or all of ``df`` if ``row_count <= max_rows``."""
    if row_count <= max_rows:
        return df
    bucket = pmod(xxhash64(key), lit(_HASH_BUCKETS))
    # Pre-filter by hash so that each task does not contribute max_rows candidates to the final limit.
    return (
        df.filter(bucket < _HASH_BUCKETS * (2 * max_rows + 100) // row_count)
        .orderBy(bucket, key)
        .limit(max_rows)
    )
