"""Data quality findings for a job's input, stored alongside its output.

There can be as many findings as input rows, so they are written as tables under
``<output>/_findings/<kind>/run=<id>`` and only the count is logged. Spark ignores the
``_findings`` directory when reading the output itself.
"""

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollwatch.paths import list_names
from rollwatch.schemas import empty_table
from rollwatch.sinks.tables import partition_writer
from rollwatch.staging import observe_row_count

log = logging.getLogger(__name__)


def record_findings(
    findings: DataFrame, output: str, kind: str, batch_id: int | None = None
) -> int:
    """Write a run's findings and return the count. A replayed micro-batch overwrites its own partition."""
    run_id = _new_run_id() if batch_id is None else f"batch-{batch_id}"
    observed_df, observation = observe_row_count(
        findings.withColumn("run", lit(run_id))
    )
    partition_writer(observed_df, "run").parquet(_findings_folder(output, kind))
    if count := observation.get["rows"]:
        log.warning(
            "%d %s; see %s/run=%s",
            count,
            kind.replace("_", " "),
            _findings_folder(output, kind),
            run_id,
        )
    return count


def read_findings(spark: SparkSession, output: str, kind: str) -> DataFrame:
    """Read findings of the given kind across all runs."""
    findings_dir = _findings_folder(output, kind)
    has_findings = any(
        name.startswith("run=") for name in list_names(spark, findings_dir)
    )
    return (
        spark.read.parquet(findings_dir)
        if has_findings
        else empty_table(spark, {"run": "string"})
    )


def _findings_folder(output: str, kind: str) -> str:
    return f"{output}/_findings/{kind}"


def _new_run_id() -> str:
    return f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
