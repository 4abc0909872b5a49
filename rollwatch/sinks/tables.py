"""Plain partitioned Parquet tables with partition-level updates.

Writes use Spark's dynamic partition overwrite. Files go to a staging directory and partitions are
committed only after the whole job succeeds, so an interrupted run leaves no partial partitions,
losing an executor only reruns its tasks, and partitions with no incoming rows are left unchanged.
"""

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import isnotnull

from rollwatch.operators.calendar import day_table, distinct_days, on_days
from rollwatch.paths import list_names
from rollwatch.schemas import Schema, to_ddl, empty_table
from rollwatch.staging import stage


def partition_writer(df: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``df``."""
    return (
        df.write.partitionBy(*partition_by)
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
    )


class PartitionedTable:
    """A Parquet table partitioned by one or more columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)

    def partitions(self) -> list[str]:
        """List the values of the first partition column, using only the directory listing."""
        prefix = f"{self.partition_by[0]}="
        return [
            name.removeprefix(prefix)
            for name in list_names(self.spark, self.path)
            if name.startswith(prefix)
        ]

    def read(self, partition_values: Collection | None = None) -> DataFrame:
        """Read the table, optionally restricted to ``partition_values``. A missing table is read as empty."""
        existing = set(self.partitions())
        selected = (
            existing
            if partition_values is None
            else existing.intersection(map(str, partition_values))
        )
        if not selected:
            return empty_table(self.spark, self.schema)
        partition_paths = [
            f"{self.path}/{self.partition_by[0]}={value}" for value in sorted(selected)
        ]
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return reader.parquet(
            *([self.path] if selected == existing else partition_paths)
        ).select(*self.schema)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``.

        Rebalancing writes a small partition as a single file and splits a large one across multiple tasks.
        """
        rebalanced_df = df.select(*self.schema).hint("rebalance", *self.partition_by)
        partition_writer(rebalanced_df, *self.partition_by).parquet(self.path)


class DayTable(PartitionedTable):
    """A table partitioned by ``trade_date``.

    Dynamic overwrite cannot clear a partition, so a day with no remaining rows is overwritten with a
    tombstone row that is null in every other column and filtered out by ``read``. ``key`` names a
    column that is never null in a data row. The ``_emptied`` subdirectory tracks every day that was ever
    tombstoned, so only those partitions need scanning to determine which days have data.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema, key: str):
        super().__init__(spark, path, schema, ["trade_date"])
        self.key = key
        emptied_schema = {"trade_date": "date", "date_pos": "int"}
        self._emptied = PartitionedTable(
            spark, f"{path}/_emptied", emptied_schema, ["trade_date"]
        )

    def written_days(self) -> list[dt.date]:
        """Return all partition dates in ascending order, including tombstoned ones."""
        return [dt.date.fromisoformat(day) for day in self.partitions()]

    def days(self) -> list[dt.date]:
        """Return the dates that have data, in ascending order."""
        days_to_check = set(map(dt.date.fromisoformat, self._emptied.partitions()))
        empty_days = days_to_check and days_to_check.difference(
            distinct_days(self.read(days_to_check))
        )
        return [day for day in self.written_days() if day not in empty_days]

    def revisited_days(
        self, quotes: DataFrame, reported_days: Collection[dt.date] = ()
    ) -> list[dt.date]:
        """Return the stored days that also appear in ``quotes`` or ``reported_days`` (which may have no quotes)."""
        stored_days = set(self.days())
        days_to_check = stored_days.difference(reported_days)
        days_with_quotes = (
            distinct_days(quotes.filter(on_days(days_to_check)))
            if days_to_check
            else []
        )
        return sorted(stored_days.intersection([*reported_days, *days_with_quotes]))

    def read(self, partition_values: Collection[dt.date] | None = None) -> DataFrame:
        """Read the table without tombstones, optionally restricted to the dates in ``partition_values``."""
        return super().read(partition_values).filter(isnotnull(self.key))

    def add_days(self, df: DataFrame) -> list[dt.date]:
        """Insert only the days in ``df`` that are not already stored, and return those days."""
        stored_days = self.days()
        self.replace_partitions(df.filter(~on_days(stored_days)))
        return sorted(set(self.days()).difference(stored_days))

    def replace_days(
        self, df: DataFrame, target_days: Collection[dt.date] = ()
    ) -> None:
        """Overwrite the days present in ``df``, and tombstone any stored ``target_days`` missing from it."""
        if stored_target_days := set(target_days) & set(self.days()):
            df = stage(df)
            if days_to_clear := stored_target_days.difference(distinct_days(df)):
                tombstones = day_table(self.spark, days_to_clear)
                self._emptied.replace_partitions(tombstones)
                df = df.unionByName(
                    tombstones.select("trade_date"), allowMissingColumns=True
                )
        self.replace_partitions(df)
