"""Streaming state, persisted between micro-batches in Parquet rather than in executor memory."""

import datetime as dt
from collections.abc import Callable, Collection, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollwatch.operators.calendar import distinct_days
from rollwatch.paths import list_names, literal
from rollwatch.schemas import Schema, to_ddl, empty_table
from rollwatch.sinks.tables import PartitionedTable

# Number of folders merged into one at each compaction level.
FAN_IN = 8

Days = Collection[dt.date] | None


class BatchLog:
    """A table partitioned by ``trade_date``, if its schema has that column, and then by ``batch_id``.

    Each batch appends only its own rows, and ``merge`` combines rows across batches on read.
    Compaction is tiered: every 8th folder also includes the previous 7, every 64th covers the last 64,
    and so on. Both the folders opened per read and the rewrites per row therefore grow logarithmically.
    Earlier folders are immutable, so a replayed batch is counted exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        partition_columns = (
            ["trade_date", "batch_id"] if "trade_date" in schema else ["batch_id"]
        )
        self._table = PartitionedTable(
            spark, path, {**schema, "batch_id": "bigint"}, partition_columns
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, evaluating ``df`` twice. A replay overwrites the same partitions."""
        days = distinct_days(df) if batch_id and "trade_date" in self._schema else []
        folders_to_compact = []
        for previous_folders in self._folders(days, batch_id):
            folders_to_compact += set(_iter_active_folders(previous_folders)) - set(
                _iter_active_folders([*previous_folders, None])
            )
        if folders_to_compact:
            df = self._merge(
                self._read(folders_to_compact).unionByName(df.select(*self._schema))
            )
        self._table.replace_partitions(df.withColumn("batch_id", lit(batch_id)))

    def read(self, days: Days = None) -> DataFrame:
        """Return the merged rows of all batches, optionally filtered to ``days``."""
        return self._merge(self.unmerged(days))

    def unmerged(self, days: Days = None, before: int | None = None) -> DataFrame:
        """Return the stored rows without merging, optionally filtered to ``days`` and batch IDs below ``before``."""
        return self._read(
            [
                folder
                for folders in self._folders(days, before)
                for folder in _iter_active_folders(folders)
            ]
        )

    def _folders(self, days: Days, before: int | None) -> Iterator[list[str]]:
        """Yield the batch folders of each day, or of the whole table, oldest first."""
        parents = [self._path]
        if "trade_date" in self._schema:
            parents = [
                f"{self._path}/trade_date={day}"
                for day in (self._table.partitions() if days is None else days)
            ]
        for parent in parents:
            name_parts = (
                name.partition("=") for name in list_names(self._spark, parent)
            )
            batch_ids = sorted(
                int(value) for column, _, value in name_parts if column == "batch_id"
            )
            yield [
                f"{parent}/batch_id={batch_id}"
                for batch_id in batch_ids
                if before is None or batch_id < before
            ]

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(to_ddl(self._table.schema)).option(
            "basePath", self._path
        )
        return reader.parquet(*map(literal, sorted(folders))).select(*self._schema)


def _iter_active_folders(folders: list) -> Iterator:
    """Yield the folders that have not been compacted into a later one. ``folders`` must be ordered oldest first."""
    remaining = len(folders)
    while remaining:
        yield folders[remaining - 1]
        span = 1
        while remaining % (span * FAN_IN) == 0:
            span *= FAN_IN
        remaining -= span
