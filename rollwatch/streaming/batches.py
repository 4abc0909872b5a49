"""Run a streaming query in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rollwatch.schemas import empty_table


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    poll: str | None = None,
) -> None:
    """Call ``process_batch`` on each available micro-batch, or run indefinitely at the ``poll`` interval.

    After a restart, the last batch may be replayed with the same rows and batch ID.
    """

    def process_in_caller_session(batch: DataFrame, batch_id: int) -> None:
        # A stream runs in a cloned session where adaptive query execution may be disabled, in which case
        # skewed joins and writes are not split. A union uses the session of its left side.
        process_batch(
            empty_table(stream.sparkSession, dict(batch.dtypes)).union(batch), batch_id
        )

    trigger = {"processingTime": poll} if poll else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/_checkpoint"
    )
    writer.foreachBatch(process_in_caller_session).trigger(
        **trigger
    ).start().awaitTermination()
