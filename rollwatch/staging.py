"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

from rollwatch.settings import max_broadcast_rows


def get_staging_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave the setting out and get a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="rollwatch-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the staging folder."""
    return f"{get_staging_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that all consumers see the same rows without recomputing them."""
    get_staging_folder(df.sparkSession)
    return df.checkpoint()


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a row count metric to ``df``, available as ``observation.get["rows"]`` after an action."""
    observation = Observation()
    return df.observe(observation, count("*").alias("rows")), observation


def stage_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Stage ``df`` and count its rows in the same pass."""
    observed, observation = observe_row_count(df)
    staged = stage(observed)
    return staged, observation.get["rows"]


def stage_as_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like ``stage``, but as Parquet, so that the optimizer sees its actual size.

    Iterative joins need this: a checkpoint inherits the size estimate of its plan, and the estimates
    multiply with every join.
    """
    folder = new_staging_path(df.sparkSession, "staged")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def broadcast_if_within_limit(
    df: DataFrame, row_count: int, max_rows: int | None = None
) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit; otherwise return ``df`` for a shuffle join."""
    return broadcast(df) if row_count <= (max_rows or max_broadcast_rows()) else df


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Stage and count a lookup table, and add a broadcast hint only if it is within the row limit."""
    return broadcast_if_within_limit(*stage_and_count(df), max_rows)
