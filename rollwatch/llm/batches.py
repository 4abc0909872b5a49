"""Utilities for processing Arrow data in Python in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_SIZE = 1 << 20


def use_small_batches(spark: SparkSession, megabytes: int = 4) -> None:
    """Limit the session's Arrow batch size to ``megabytes`` instead of the default 64 MB.

    Each batch is copied several times, off-heap in the JVM and again in the Python worker, and
    neither process releases that memory promptly.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", megabytes << 20)


def row_ranges(values: pa.Array, target_size: int = SLICE_SIZE) -> list[slice]:
    """Return contiguous row ranges of about ``target_size`` bytes or list elements. Values are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // target_size, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    ]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``column`` holds about ``target_size`` bytes or list elements."""
    for batch in batches:
        for row_range in row_ranges(batch[column], target_size):
            yield batch[row_range]


def with_computed_columns(
    df: DataFrame, source: Column, compute: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of ``source`` values.

    Only ``source`` is serialised to the Python worker. Existing columns with the same names are replaced.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    @arrow_udf(struct)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_range in row_ranges(values):
                columns = [
                    pa.array(column, field.type)
                    for column, field in zip(compute(values[row_range]), fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    result = compute_columns(source)
    return df.withColumns({name: result[name] for name in struct.names})


def list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *arrays])
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
