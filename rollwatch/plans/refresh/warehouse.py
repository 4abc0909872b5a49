"""Warehouse initialization shared by the batch and streaming refreshes."""

from pyspark.sql import SparkSession

from rollwatch.jobs.refresh import Warehouse
from rollwatch.sources.tables import read_table
from rollwatch.staging import new_staging_path


def get_seeded_warehouse(
    spark: SparkSession, tables: str, output: str | None
) -> Warehouse:
    """Return the warehouse at ``output``, or a new one, with its history seeded from ``premium_store``."""
    warehouse = Warehouse(spark, output or new_staging_path(spark, "warehouse"))
    warehouse.history.add_days(read_table(spark, tables, "premium_store"))
    return warehouse
