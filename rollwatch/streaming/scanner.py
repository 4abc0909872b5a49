"""Incrementally update a registry of scanned stocks as feeds are published."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count_distinct,
    flatten,
    isnotnull,
    size,
)

from rollwatch.operators.documents import unreadable_documents
from rollwatch.operators.scanner import (
    latest_non_null,
    sector_or_null,
    parse_feeds,
    extract_scanner_hits,
)
from rollwatch.sinks.findings import record_findings
from rollwatch.staging import stage
from rollwatch.streaming.batches import run_stream
from rollwatch.streaming.state import BatchLog

_OBSERVATION_TYPE_TEMPLATE = (
    "struct<trade_date: date, feed_id: bigint, pos: int, value: {}>"
)
_REGISTRY_SCHEMA = {
    "symbol": "string",
    "days": "array<date>",
    "feeds": "bigint",
    "last_mcap": _OBSERVATION_TYPE_TEMPLATE.format("double"),
    "last_sector": _OBSERVATION_TYPE_TEMPLATE.format("string"),
}


def update_symbol_registry(
    feeds: DataFrame, output: str, poll: str | None = None
) -> DataFrame:
    """Maintain each stock's scanner hits, market cap and sector in ``<output>/symbols``, and return the registry.

    ``<output>/seen`` stores the processed feed IDs, so duplicate deliveries are dropped however late they arrive.
    """
    spark = feeds.sparkSession
    registry = BatchLog(
        spark, f"{output}/symbols", _REGISTRY_SCHEMA, _merge_symbol_aggregates
    )
    processed_feeds = BatchLog(spark, f"{output}/seen", {"feed_id": "bigint"})

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = stage(
            parse_feeds(
                batch.join(
                    processed_feeds.unmerged(before=batch_id), "feed_id", "left_anti"
                )
            )
        )
        processed_feeds.append(parsed, batch_id)
        record_findings(
            unreadable_documents(parsed), output, "unreadable_documents", batch_id
        )
        registry.append(
            _aggregate_hits_by_symbol(extract_scanner_hits(parsed)), batch_id
        )

    run_stream(feeds, process_batch, output, poll)
    return registry.read().select(
        "symbol",
        array_min("days").alias("first_date"),
        array_max("days").alias("last_date"),
        size("days").cast("bigint").alias("hit_days"),
        "feeds",
        col("last_mcap.value").alias("mcap"),
        col("last_sector.value").alias("sector"),
    )


def _aggregate_hits_by_symbol(hits: DataFrame) -> DataFrame:
    """Return one partial aggregate per symbol. The ``days`` set is bounded by the number of calendar days."""
    return (
        hits.filter(isnotnull("symbol"))
        .groupBy("symbol")
        .agg(
            collect_set("trade_date").alias("days"),
            count_distinct("feed_id").alias("feeds"),
            latest_non_null(col("mcap")).alias("last_mcap"),
            latest_non_null(sector_or_null()).alias("last_sector"),
        )
    )


def _merge_symbol_aggregates(sightings: DataFrame) -> DataFrame:
    """Merge each symbol's partial aggregates across batches."""
    return sightings.groupBy("symbol").agg(
        array_distinct(flatten(collect_list("days"))).alias("days"),
        F.sum("feeds").alias("feeds"),
        F.max("last_mcap").alias("last_mcap"),
        F.max("last_sector").alias("last_sector"),
    )
