"""Cluster near-duplicate embeddings using an inverted index with product quantisation (IVF-PQ).

Every distinct vector is assigned to one inverted list and probes the nearby ones. Table lookups estimate
its distance to each member. By the triangle inequality, the estimate is off by at most the member's own
quantisation error, so pruning never discards a true match. The remaining candidates are verified by exact
cosine similarity. A match can only be missed if its list is not probed.

Long lists are split into tiles. Each tile emits link counts and a spanning forest rather than all pairs.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from rollwatch.llm.batches import list_array, with_computed_columns
from rollwatch.llm.quantiser import Quantiser, fit_quantiser, normalise_rows
from rollwatch.llm.vectors import (
    StagedVectors,
    to_matrix,
    stage_vectors,
    select_valid_vectors,
)
from rollwatch.operators.components import connected_components, union_roots
from rollwatch.staging import broadcast_if_within_limit, stage_as_table

MIN_COSINE = 0.95

# The index is fitted on at most this many vectors.
SAMPLE_ROWS = 32_768

# Target recall for pairs exactly at the similarity threshold. Recall is higher for closer pairs.
RECALL = 0.99

# A tile holds about this many list members, and four times as many query vectors.
TILE_MEMBERS = 4096

_QUERIES_PER_BATCH = 256
_ROUNDING_TOLERANCE = 1e-4


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    sample_rows: int = SAMPLE_ROWS,
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Return each row's ``vec_id``, its link count ``n_links``, its ``component_id``, and whether it is ``kept``.

    Two vectors are linked if the search finds their cosine similarity to be at least ``min_cosine``; exact
    duplicates always are. A component is identified by its smallest id, which is the one kept. Null or zero
    vectors, vectors with a null or non-finite element, and rows with a null id have no links. Rows that
    share an id count as one vector, their maximum. Shorter vectors are zero-padded.
    Other columns are ignored.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1.")
    digest = struct(
        *(xxhash64(lit(half), "embedding").alias(half) for half in ("high", "low"))
    )
    valid = stage_as_table(
        select_valid_vectors(embeddings).withColumn("digest", digest)
    )
    groups = stage_as_table(
        valid.groupBy("digest").agg(
            F.min("vec_id").alias("node"), count("*").alias("copies")
        )
    )
    distinct = stage_vectors(
        valid.drop("digest").join(
            groups.selectExpr("node AS vec_id", "copies"), "vec_id"
        )
    )

    sample = (
        normalise_rows(distinct.sample(sample_rows))
        if distinct.count
        else np.ones((1, 1))
    )
    n_lists = max(
        1, round(2 * math.sqrt(distinct.count)), 2 * distinct.count // tile_members
    )
    tile_results = _search(
        distinct,
        fit_quantiser(sample, n_lists, min_cosine, recall),
        min_cosine,
        tile_members,
    )

    link_counts = tile_results.groupBy("node").agg(F.sum("reached").alias("reached"))
    components = connected_components(tile_results.selectExpr("node AS a", "root AS b"))
    nodes = groups.join(link_counts, "node", "left").join(components, "node", "left")
    nodes = nodes.filter((col("copies") > 1) | isnotnull("reached"))
    linked = valid.select("vec_id", "digest").join(nodes, "digest")
    component_id = coalesce("component", "node", "vec_id")
    return (
        embeddings.select(col("vec_id").cast("long"))
        .join(linked, "vec_id", "left")
        .select(
            "vec_id",
            zeroifnull(zeroifnull("reached") + col("copies") - 1).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def _search(
    vectors: StagedVectors, quantiser: Quantiser, min_cosine: float, tile_members: int
) -> DataFrame:
    """Return a row per tile and linked ``node``, with its link count (``reached``) and spanning tree ``root``."""
    schema = "list long, codes binary, error double, probes array<long>"
    index = stage_as_table(
        with_computed_columns(
            vectors.table, col("embedding"), partial(_index, quantiser), schema
        )
    )
    members = index.drop("probes")
    queries = index.select(
        "vec_id", "embedding", "copies", explode("probes").alias("list")
    )

    def count_blocks(df: DataFrame, block_size: int, count_col: str) -> DataFrame:
        return df.groupBy("list").agg(ceil(count("*") / block_size).alias(count_col))

    def salt(count_col: str) -> Column:
        return pmod(xxhash64("vec_id"), col(count_col))

    def replicate(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    grids = count_blocks(members, tile_members, "rows").join(
        count_blocks(queries, 4 * tile_members, "columns"), "list"
    )
    grids = stage_as_table(grids)
    grids = broadcast_if_within_limit(grids, grids.count())
    members = (
        members.join(grids, "list")
        .withColumn("row", salt("rows"))
        .withColumn("column", replicate("columns"))
    )
    queries = (
        queries.join(grids, "list")
        .withColumn("row", replicate("rows"))
        .withColumn("column", salt("columns"))
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        codes = tile["codes"]
        return _link_tile(
            tile.filter(codes.is_valid()),
            tile.filter(codes.is_null()),
            quantiser,
            min_cosine,
        )

    tiles = members.unionByName(queries, allowMissingColumns=True).groupBy(
        "list", "row", "column"
    )
    return stage_as_table(
        tiles.applyInArrow(process_tile, "node long, root long, reached long")
    )


def _index(quantiser: Quantiser, embeddings: pa.Array) -> list:
    columns = [[], [], [], []]
    for start in range(0, len(embeddings), _QUERIES_PER_BATCH):
        vectors = normalise_rows(
            to_matrix(
                embeddings[start : start + _QUERIES_PER_BATCH], quantiser.dimensions
            )
        )
        list_ids, probes = quantiser.probes(vectors)
        codes, errors = quantiser.encode(vectors, list_ids)
        for column, values in zip(
            columns, (list_ids.tolist(), map(bytes, codes), errors, probes)
        ):
            column.extend(values)
    return [*columns[:3], list_array(columns[3], np.int64)]


def _link_tile(
    members: pa.Table, queries: pa.Table, quantiser: Quantiser, min_cosine: float
) -> pa.Table:
    member_ids = members["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    ids, node_idx = np.unique(
        np.concatenate([member_ids, query_ids]), return_inverse=True
    )
    copy_counts = np.zeros(len(ids), np.int64)
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    copy_counts[node_idx] = np.concatenate(
        [members["copies"].to_numpy(), queries["copies"].to_numpy()]
    )

    if len(members):
        dimensions = quantiser.dimensions
        member_vectors = normalise_rows(to_matrix(members["embedding"], dimensions))
        codes = np.frombuffer(b"".join(members["codes"].to_pylist()), np.uint8).reshape(
            len(members), -1
        )
        max_distances = (
            math.sqrt(2 - 2 * min_cosine)
            + members["error"].to_numpy()[:, None]
            + _ROUNDING_TOLERANCE
        )
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            vectors = normalise_rows(to_matrix(queries["embedding"][batch], dimensions))
            # Match each pair only from its smaller id, so that it is counted once.
            is_candidate = (
                quantiser.distances(vectors, members["list"][0].as_py(), codes)
                <= max_distances
            )
            is_candidate &= query_ids[batch] < member_ids[:, None]
            candidates = np.flatnonzero(is_candidate.any(axis=1))
            rows, cols = np.nonzero(
                is_candidate[candidates]
                & (member_vectors[candidates] @ vectors.T >= min_cosine)
            )

            left = node_idx[candidates[rows]]
            right = node_idx[len(members) + start + cols]
            np.add.at(link_counts, left, copy_counts[right])
            np.add.at(link_counts, right, copy_counts[left])
            roots = union_roots(roots, left, right)
    return pa.table({"node": ids, "root": ids[roots], "reached": link_counts}).filter(
        link_counts > 0
    )
