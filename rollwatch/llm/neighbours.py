"""Approximate nearest neighbour search using multi-probe p-stable locality-sensitive hashing (LSH).

The corpus is hash-partitioned by id into task-sized shards, each with its own hash tables. This spreads
hot buckets across all shards and avoids replicating each vector once per table. Queries are split into
blocks that are searched against every shard, and each query's per-shard top results are merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from rollwatch.llm.stable_hashing import (
    HashFamily,
    HashTables,
    median_neighbour_distance,
)
from rollwatch.llm.vectors import to_matrix, stage_vectors, select_valid_vectors

NEIGHBOURS = 10

# Minimum probability of finding each true neighbour.
RECALL = 0.95

# Maximum number of vectors sampled to fit the hash bucket width.
SAMPLE_ROWS = 8192

# Approximate number of vector elements in each corpus shard and each query block.
ELEMENTS_PER_TASK = 1 << 22


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    count: int = NEIGHBOURS,
    recall: float = RECALL,
    task_numbers: int = ELEMENTS_PER_TASK,
) -> DataFrame:
    """Find the ``count`` approximate nearest neighbours in ``corpus`` for each query.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. Returns ``query_id``,
    a 1-based ``rank``, ``vec_id`` and the exact Euclidean distance as ``score``. Ties go to the smaller id.
    A query never matches its own id, and gets all other rows if there are fewer than ``count``.

    Rows are skipped if the id is null, or if the vector is null, zero, or has a null or non-finite
    component. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded.
    """
    if count < 1:
        raise ValueError("count must be at least 1.")
    query_vecs, corpus_vecs = (
        stage_vectors(select_valid_vectors(df)) for df in (queries, corpus)
    )
    family = HashFamily(
        max(query_vecs.dimensions, corpus_vecs.dimensions),
        median_neighbour_distance(corpus_vecs.sample(SAMPLE_ROWS), count),
    )

    rows_per_task = max(1, task_numbers // max(family.dimensions, 64))
    n_blocks = max(1, math.ceil(query_vecs.count / rows_per_task))
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(parallelism / n_blocks), math.ceil(corpus_vecs.count / rows_per_task)
    )

    def hash_partition(n_partitions: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")

    def replicate(n_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(n_partitions - 1)))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search(shard, block, family, count, recall)

    shards = corpus_vecs.table.withColumn("shard", hash_partition(n_shards)).withColumn(
        "block", replicate(n_blocks)
    )
    blocks = query_vecs.table.withColumn("shard", replicate(n_shards)).withColumn(
        "block", hash_partition(n_blocks)
    )
    group_keys = ["shard", "block"]
    grouped = [
        df.repartition(4 * n_shards * n_blocks, *group_keys).groupBy(group_keys)
        for df in (shards, blocks)
    ]
    candidates = (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= count
    )


def _search(
    shard: pa.Table, block: pa.Table, family: HashFamily, count: int, recall: float
) -> pa.Table:
    tables = HashTables(
        family,
        shard["vec_id"].to_numpy(),
        to_matrix(shard["embedding"], family.dimensions),
    )
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for query_id, query in zip(
        block["vec_id"].to_numpy(), to_matrix(block["embedding"], family.dimensions)
    ):
        ids, distances = tables.nearest(query_id, query, count, recall)
        results.append((np.full(len(ids), query_id), ids, distances))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        names=["query_id", "vec_id", "score"],
    )
