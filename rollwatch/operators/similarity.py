"""Approximate nearest-neighbour search over roll premium paths, using locality-sensitive hashing (LSH).

Each stock's path is normalised to a unit vector, and random hyperplanes (Charikar, STOC 2002) hash
similar vectors into the same bucket. Exact cosine similarity is computed only for stocks that share
a bucket, and each comparison keeps only the top k neighbours per stock.

Every hash table shuffles a copy of each path, and small buckets need many tables. Buckets are therefore
as large as a task can hold, and each task splits its bucket several times with additional hyperplanes,
which needs no extra shuffle. Buckets that are still oversized are compared in tiles across multiple tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from rollwatch.operators.calendar import trading_calendar, with_calendar
from rollwatch.operators.premium_series import select_non_null_premiums
from rollwatch.operators.ranking import top_n
from rollwatch.staging import (
    broadcast_if_small,
    broadcast_if_within_limit,
    stage,
    stage_and_count,
)

_HASHED_PATHS_SCHEMA = "symbol string, path array<double>, buckets array<bigint>"
_PAIRS_SCHEMA = "symbol string, neighbor string, similarity double"
_BUCKET_KEY = ["table_no", "bucket"]
_SEED = 11
_SPLIT_MISS_RATE = 0.1
_MAX_COSINES_PER_BATCH = 1 << 22

# Round so that identical paths get the same similarity, regardless of floating-point summation order.
_SIMILARITY_DECIMALS = 12


@dataclass(frozen=True)
class NeighbourSearchConfig:
    """Thresholds and tuning parameters for the nearest-neighbour search."""

    neighbours: int = 3
    min_similarity: float = 0.9
    min_days: int = 20
    miss_rate: float = 0.01
    """False-negative rate for pairs at ``min_similarity``; it is lower for more similar pairs."""
    bucket_stocks: int = 256
    """Average size of the sub-buckets that a task splits its bucket into."""
    tile_numbers: int = 1 << 22
    """Approximate number of vector elements on each side of one task's comparison."""

    def hash_shape(self, stock_count: int, day_count: int) -> "HashShape":
        """Return the LSH parameters that meet ``miss_rate`` for the given number and length of paths."""
        tile_stocks = max(2, self.tile_numbers // day_count)
        plane_count = max(
            1, math.ceil(math.log2(max(stock_count, 1) * 2 / tile_stocks))
        )
        split_plane_count = max(
            1,
            math.ceil(math.log2(max(stock_count, 1) / self.bucket_stocks))
            - plane_count,
        )
        collision_prob = min(1 - math.acos(self.min_similarity) / math.pi, 0.99)
        split_count = math.ceil(
            math.log(_SPLIT_MISS_RATE)
            / math.log1p(-(collision_prob**split_plane_count))
        )
        table_recall = collision_prob**plane_count * (
            1 - (1 - collision_prob**split_plane_count) ** split_count
        )
        table_count = math.ceil(math.log(self.miss_rate) / math.log1p(-table_recall))
        return HashShape(
            table_count, plane_count, split_count, split_plane_count, tile_stocks
        )


class HashShape(NamedTuple):
    """LSH parameters: ``tables`` hash tables of ``planes`` hyperplanes each, and ``splits`` per task of ``further_planes`` each."""

    tables: int
    planes: int
    splits: int
    further_planes: int
    tile_stocks: int


def find_similar_paths(
    history: DataFrame, config: NeighbourSearchConfig = NeighbourSearchConfig()
) -> DataFrame:
    """Find each stock's nearest neighbours by the cosine similarity of their mean-centred premium paths."""
    paths, stock_count = stage_and_count(build_premium_paths(history, config.min_days))
    shape = config.hash_shape(
        stock_count, paths.first()["day_count"] if stock_count else 1
    )
    paths, duplicate_pairs = _split_duplicate_paths(paths, config.neighbours)

    hashed_paths = stage(
        paths.mapInArrow(
            lambda batches: _hash_paths(batches, shape), _HASHED_PATHS_SCHEMA
        )
    )
    bucketed_paths = hashed_paths.select(
        "symbol", "path", posexplode("buckets").alias(*_BUCKET_KEY)
    )
    candidate_pairs = (
        _partition_into_tiles(bucketed_paths, shape.tile_stocks)
        .groupBy(*_BUCKET_KEY, "low_block", "high_block")
        .applyInArrow(
            lambda tile: _top_neighbours_in_tile(tile, config, shape), _PAIRS_SCHEMA
        )
    )
    unique_pairs = candidate_pairs.groupBy("symbol", "neighbor").agg(
        F.max("similarity").alias("similarity")
    )
    top_pairs = top_n(
        unique_pairs,
        ["symbol"],
        [desc("similarity"), "neighbor"],
        config.neighbours,
        "place",
    ).drop("place")
    return (
        top_pairs if duplicate_pairs is None else top_pairs.unionByName(duplicate_pairs)
    )


def build_premium_paths(history: DataFrame, min_days: int) -> DataFrame:
    """Collect each stock's premiums and day numbers, dropping paths that are constant or shorter than ``min_days``."""
    paths = (
        with_calendar(
            select_non_null_premiums(history),
            trading_calendar(history),
            "day_no",
            "day_count",
        )
        .repartition("symbol")
        .groupBy("symbol", "day_count")
        .agg(sort_array(collect_list(struct("day_no", "next_current"))).alias("days"))
        .withColumns(
            {"day_nos": col("days.day_no"), "premiums": col("days.next_current")}
        )
        .drop("days")
    )
    return paths.filter(
        (size("premiums") >= min_days) & (array_min("premiums") < array_max("premiums"))
    )


def _split_duplicate_paths(
    paths: DataFrame, k: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the paths to search, and the neighbour pairs of any duplicates that can skip the search.

    Ties are broken by symbol, so among stocks with an identical path only the first ``k + 1``
    can be selected as neighbours. The remaining stocks get the first ``k`` as their neighbours.
    """
    path_cols = ["day_nos", "premiums"]
    frequent_paths, row_count = stage_and_count(
        paths.groupBy(*path_cols).count().filter(col("count") > k + 1).drop("count")
    )
    if not row_count:
        return paths, None

    duplicates = paths.join(frequent_paths, path_cols, "left_semi")
    representatives, row_count = stage_and_count(
        top_n(duplicates, path_cols, ["symbol"], k + 1, "place")
    )
    excess_duplicates = duplicates.join(
        broadcast_if_within_limit(representatives.select("symbol"), row_count),
        "symbol",
        "left_anti",
    )
    neighbours = representatives.filter(col("place") <= k).select(
        *path_cols, col("symbol").alias("neighbor")
    )
    duplicate_pairs = excess_duplicates.join(neighbours, path_cols).select(
        "symbol", "neighbor", lit(1.0).alias("similarity")
    )
    return (
        paths.join(frequent_paths, path_cols, "left_anti").unionByName(
            representatives.drop("place")
        ),
        duplicate_pairs,
    )


def _partition_into_tiles(bucketed_paths: DataFrame, tile_stocks: int) -> DataFrame:
    """Hash-partition oversized buckets into blocks, and replicate each stock to every tile (block pair) containing its block."""
    block_counts = bucketed_paths.groupBy(*_BUCKET_KEY).agg(
        ceil(count("*") / tile_stocks).alias("blocks")
    )
    oversized_buckets = broadcast_if_small(block_counts.filter(col("blocks") > 1))
    replicated_paths = (
        bucketed_paths.join(oversized_buckets, _BUCKET_KEY, "left")
        .fillna({"blocks": 1})
        .withColumn("block", pmod(xxhash64("symbol"), col("blocks")))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
    )
    tile_key = [
        least("block", "other").alias("low_block"),
        greatest("block", "other").alias("high_block"),
    ]
    return replicated_paths.select(*_BUCKET_KEY, *tile_key, "block", "symbol", "path")


def _hash_paths(
    batches: Iterator[pa.RecordBatch], shape: HashShape
) -> Iterator[pa.RecordBatch]:
    """Convert paths to mean-centred unit vectors (0 on missing days) and compute their bucket in every hash table."""
    for batch in filter(len, batches):
        stock_count = len(batch)
        day_count = batch["day_count"][0].as_py()
        row_idx = np.repeat(
            np.arange(stock_count), batch["premiums"].value_lengths().to_numpy()
        )
        premiums = batch["premiums"].flatten().to_numpy()
        means = np.bincount(row_idx, premiums) / np.bincount(row_idx)
        vectors = np.zeros((stock_count, day_count))
        vectors[row_idx, batch["day_nos"].flatten().to_numpy() - 1] = (
            premiums - means[row_idx]
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

        buckets = _compute_lsh_buckets(vectors, shape.tables, shape.planes, _SEED)
        yield pa.record_batch(
            {
                "symbol": batch["symbol"],
                "path": _to_list_array(vectors),
                "buckets": _to_list_array(buckets),
            }
        )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )


def _compute_lsh_buckets(
    vectors: np.ndarray, table_count: int, plane_count: int, seed: int
) -> np.ndarray:
    hyperplanes = np.random.default_rng(seed).standard_normal(
        (table_count, vectors.shape[1], plane_count)
    )
    return np.stack(
        [
            (vectors @ normals > 0) @ (1 << np.arange(plane_count))
            for normals in hyperplanes
        ],
        axis=1,
    )


def _split_bucket(
    vectors: np.ndarray, shape: HashShape, table_no: int
) -> list[np.ndarray]:
    """Return the row indices of each sub-bucket, or of the whole bucket if splitting would not reduce comparisons."""
    sub_buckets = []
    for buckets in _compute_lsh_buckets(
        vectors, shape.splits, shape.further_planes, _SEED + 1 + table_no
    ).T:
        order = np.argsort(buckets, kind="stable")
        sub_buckets += np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1)
    return (
        sub_buckets
        if sum(len(sub_bucket) ** 2 for sub_bucket in sub_buckets) < len(vectors) ** 2
        else [np.arange(len(vectors))]
    )


def _top_neighbours_in_tile(
    tile: pa.Table, config: NeighbourSearchConfig, shape: HashShape
) -> pa.Table:
    """Return each stock's nearest neighbours in the tile's other block, or in its own block for a single-block tile."""
    tile = tile.sort_by("symbol")
    vectors = tile["path"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    blocks = tile["block"].to_numpy()
    table_no, low_block, high_block = (
        tile[name][0].as_py() for name in ("table_no", "low_block", "high_block")
    )

    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for sub_bucket in _split_bucket(vectors, shape, table_no):
        for query_block, candidate_block in {
            (low_block, high_block),
            (high_block, low_block),
        }:
            matches += _top_neighbours(
                vectors,
                sub_bucket[blocks[sub_bucket] == query_block],
                sub_bucket[blocks[sub_bucket] == candidate_block],
                config,
            )
    query_idx, candidate_idx, similarities = map(np.concatenate, zip(*matches))

    _, pair_idx = np.unique(query_idx * len(tile) + candidate_idx, return_index=True)
    pair_idx = pair_idx[np.lexsort((-similarities[pair_idx], query_idx[pair_idx]))]
    top_idx = pair_idx[
        np.arange(len(pair_idx))
        - np.searchsorted(query_idx[pair_idx], query_idx[pair_idx])
        < config.neighbours
    ]
    symbol, neighbor = (
        tile["symbol"].take(row_idx[top_idx]) for row_idx in (query_idx, candidate_idx)
    )
    return pa.table(
        {"symbol": symbol, "neighbor": neighbor, "similarity": similarities[top_idx]}
    )


def _top_neighbours(
    vectors: np.ndarray,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    config: NeighbourSearchConfig,
) -> Iterator[tuple]:
    for row_idx in (
        np.array_split(
            query_idx, 1 + len(query_idx) * len(candidate_idx) // _MAX_COSINES_PER_BATCH
        )
        if len(candidate_idx)
        else ()
    ):
        similarities = np.round(
            vectors[row_idx] @ vectors[candidate_idx].T, _SIMILARITY_DECIMALS
        )
        similarities[row_idx[:, None] == candidate_idx] = -np.inf
        for _ in range(config.neighbours):
            top_idx = np.arange(len(row_idx)), similarities.argmax(axis=1)
            meets_threshold = similarities[top_idx] >= config.min_similarity
            yield row_idx[meets_threshold], candidate_idx[top_idx[1]][
                meets_threshold
            ], similarities[top_idx][meets_threshold]
            similarities[top_idx] = -np.inf
