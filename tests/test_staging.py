"""Tests for staging intermediate results and selecting broadcast joins."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from rollwatch.plans.catalog import get_named_queries
from rollwatch.settings import MAX_BROADCAST_ROWS
from rollwatch.staging import (
    broadcast_if_small,
    new_staging_path,
    get_staging_folder,
    stage_and_count,
)
from tests.support import assert_same_rows, overriding, run_sql_definition


def mock_session_without_folder(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock(conf={"spark.checkpoint.dir": checkpoint_dir})
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_staged_rows_and_default_outputs_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    staged_df, row_count = stage_and_count(spark.range(7))
    assert row_count == staged_df.count() == 7
    assert len(set(Path(checkpoint_dir).glob("*/rdd-*")) - before) == 1
    assert new_staging_path(spark, "picks").startswith(f"file:{checkpoint_dir}/")


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    session = mock_session_without_folder("yarn", "hdfs:///shared")
    get_staging_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_staging_folder(mock_session_without_folder("yarn", None))


@pytest.mark.parametrize(("rows", "is_broadcast"), [(5, True), (6, False)])
def test_broadcasts_only_tables_within_row_limit(spark, capsys, rows, is_broadcast):
    with overriding(
        spark, {MAX_BROADCAST_ROWS: 5, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        spark.range(100).join(broadcast_if_small(spark.range(rows)), "id").explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_overridden_settings_are_restored_after_error(spark):
    before = spark.conf.getAll
    with pytest.raises(KeyError), overriding(
        spark, {MAX_BROADCAST_ROWS: 1, "spark.sql.shuffle.partitions": 99}
    ):
        raise KeyError
    assert spark.conf.getAll == before


@pytest.mark.parametrize(
    "name", ["expiry_ladder", "roll_premium_curves", "premium_grid"]
)
def test_result_is_recomputable_after_executor_loss(spark, awkward, oversized, name):
    result_df = get_named_queries()[name](spark, awkward)
    result_df.collect()

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert_same_rows(
        [row.asDict() for row in result_df.collect()], run_sql_definition(name, awkward)
    )
