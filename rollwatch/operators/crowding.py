"""Group stocks that frequently co-occur on pick lists."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rollwatch.operators.components import connected_components, union_roots
from rollwatch.operators.pick_lists import PICK_LIST_KEY
from rollwatch.operators.ranking import with_global_row_number
from rollwatch.staging import (
    broadcast_if_within_limit,
    stage,
    stage_as_table,
    stage_and_count,
)

MIN_SHARED_LISTS = 7

# Stocks per block. A task counts co-occurrences between two blocks in a square matrix of this dimension.
BLOCK_STOCKS = 2048


def co_picked_groups(
    records: DataFrame,
    min_shared: int = MIN_SHARED_LISTS,
    block_stocks: int = BLOCK_STOCKS,
) -> DataFrame:
    """Return each picked stock's degree (``links``) and connected component in the co-occurrence graph.

    Stocks with identical list membership have the same links, so they collapse into one representative
    node. Duplicates of a list of any length therefore add no pairs among stocks found only on those lists.
    """
    valid_records = records.filter(isnotnull("symbol"))
    memberships = stage(
        valid_records.select("symbol", struct(*PICK_LIST_KEY).alias("list")).distinct()
    )
    stocks = stage(_with_list_fingerprints(memberships, min_shared))
    frequent = stocks.filter(isnotnull("list_set"))
    nodes, node_count = stage_and_count(
        frequent.groupBy("list_set").agg(
            F.min("symbol").alias("stand_in"), F.count("*").alias("twins")
        )
    )
    nodes = with_global_row_number(nodes, ["stand_in"], "node")
    representatives = broadcast_if_within_limit(
        nodes.selectExpr("stand_in AS symbol", "node", "twins"), node_count
    )
    links = stage_as_table(
        _link_summaries(
            memberships.join(representatives, "symbol"),
            min_shared,
            min(block_stocks, node_count + 1),
        )
    )

    grouped = frequent.join(
        broadcast_if_within_limit(_group_nodes(nodes, node_count, links), node_count),
        "list_set",
    )
    singleton_columns = {
        "group_symbol": col("symbol"),
        "group_size": lit(1),
        "links": lit(0),
    }
    infrequent = stocks.filter(isnull("list_set")).withColumns(singleton_columns)
    return grouped.select("symbol", *singleton_columns).union(
        infrequent.select("symbol", *singleton_columns)
    )


def _link_summaries(
    memberships: DataFrame, min_shared: int, block_stocks: int
) -> DataFrame:
    """Return each linked node's adjacent stock count (``reached``) and union-find ``root`` per block pair.

    Lists are split into segments by block, and a block pair is processed only if some list spans both.
    Stock pairs are never materialised as rows: each task counts them in memory, one list at a time.
    """
    block = expr(f"node div {block_stocks}").alias("block")
    segments = stage_as_table(
        memberships.groupBy("list", block).agg(
            collect_list(struct("node", "twins")).alias("part")
        )
    )
    # Each list comes from a single file, which bounds this window. Segments are repartitioned before the explode.
    with_blocks = segments.withColumn(
        "blocks", collect_list("block").over(Window.partitionBy("list"))
    )
    low_segments = with_blocks.repartition("list", "block").selectExpr(
        "list",
        "block AS low_block",
        "part AS low",
        "explode(filter(blocks, other -> other >= block)) AS high_block",
    )

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _summarise_tile(batches, min_shared, block_stocks)

    tiles = low_segments.join(
        segments.toDF("list", "high_block", "high"), ["list", "high_block"]
    ).drop("list")
    return tiles.groupBy("low_block", "high_block").applyInArrow(
        summarise, "node long, root long, reached long"
    )


def _summarise_tile(
    batches: Iterator[pa.RecordBatch], min_shared: int, size: int
) -> pa.RecordBatch:
    pair_counts = np.zeros((size, size), np.uint32)
    node_weights = np.zeros((2, size), np.int64)
    for batch in batches:
        offsets_by_side = []
        for side, segments in enumerate((batch["low"], batch["high"])):
            offsets = segments.flatten().field("node").to_numpy() % size
            node_weights[side, offsets] = segments.flatten().field("twins").to_numpy()
            offsets_by_side.append(
                np.split(offsets, segments.value_lengths().to_numpy().cumsum()[:-1])
            )
        for rows, columns in zip(*offsets_by_side):
            pair_counts[rows[:, None], columns] += 1

    low_start, high_start = (
        batch[name][0].as_py() * size for name in ("low_block", "high_block")
    )
    rows, columns = np.nonzero(
        np.triu(pair_counts >= min_shared, 1)
        if low_start == high_start
        else pair_counts >= min_shared
    )
    nodes = np.concatenate([low_start + np.arange(size), high_start + np.arange(size)])
    degrees = np.bincount(
        np.append(rows, size + columns),
        np.append(node_weights[1, columns], node_weights[0, rows]),
        2 * size,
    )
    roots = union_roots(np.arange(2 * size), rows, size + columns)
    summary = pa.record_batch(
        {"node": nodes, "root": nodes[roots], "reached": degrees.astype(np.int64)}
    )
    return summary.filter(degrees > 0)


def _with_list_fingerprints(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Compute a 128-bit fingerprint of each stock's lists, or null if it is on fewer than ``min_shared``."""
    hashes = [
        bit_xor(xxhash64(lit(salt), "list")).alias(salt) for salt in ("high", "low")
    ]
    return memberships.groupBy("symbol").agg(
        when(F.count("*") >= min_shared, struct(*hashes)).alias("list_set")
    )


def _group_nodes(nodes: DataFrame, count: int, links: DataFrame) -> DataFrame:
    """Add the connected component and per-stock link count to each of the ``count`` representative nodes."""
    degrees = links.groupBy("node").agg(F.sum("reached").alias("reached"))
    labelled_nodes = stage(
        nodes.join(degrees, "node", "left")
        .join(
            connected_components(links.selectExpr("node AS a", "root AS b")),
            "node",
            "left",
        )
        .withColumn("component", coalesce("component", "node"))
        .withColumn("links", zeroifnull("reached") + col("twins") - 1)
    )
    groups = labelled_nodes.groupBy("component")
    groups = groups.agg(
        F.min("stand_in").alias("group_symbol"), F.sum("twins").alias("group_size")
    )
    return labelled_nodes.join(broadcast_if_within_limit(groups, count), "component")
