"""Near-duplicate document detection using an exact Jaccard similarity join on word shingles.

1. Compute segment subset statistics, which give the cost of each posting list and prune most documents.
2. Deduplicate the remaining documents by shingle set. Each representative indexes its subsets and their
   one-deletion neighbourhoods, then probes the posting lists chosen by the lowest-cost allocation.
3. Verify candidates against their full sets, and merge the resulting edges into connected components.

Candidate pairs are never materialised. Sets that resemble the same anchor form a probe group (the ``team``
column), so a candidate is found and shuffled once per group, and each task returns only a spanning forest
of its edges. An anchor bucket too large for one probe group is first compared with its most central set.
Sets similar to that centre are connected through it, and are not compared with each other again.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from rollwatch.llm.batches import (
    list_array,
    slice_batches,
    to_utf8_bytes,
    with_computed_columns,
)
from rollwatch.llm.segment_census import PostingListLengths, compute_subset_stats
from rollwatch.llm.segments import Similarity
from rollwatch.operators.components import connected_components, union_roots
from rollwatch.staging import broadcast_if_within_limit, stage_as_table

# Each task compares two blocks of about this many shingles. A set counts as its size plus a fixed overhead.
BLOCK_SHINGLES = 400_000
_SET_OVERHEAD = 100


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit
    fingerprint. A text that is null or has no words matches nothing. A row with a null ``doc_id`` also
    matches nothing, and has a null component. Rows with the same id share a component, which includes
    the matches of all their texts. Other columns are ignored.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    stats = compute_subset_stats(docs, similarity)

    unpruned = stage_as_table(
        stats.sets.filter(col("size") > 0).join(stats.contested, "doc_id")
    )
    first_doc = F.min(
        struct("doc_id", "anchor", (col("shared") / col("size")).alias("centrality"))
    )
    deduped = stage_as_table(
        unpruned.groupBy("digest")
        .agg(first_doc.alias("first"))
        .select("digest", "first.*")
    )
    duplicates = unpruned.selectExpr("digest", "doc_id AS a").join(
        deduped.selectExpr("digest", "doc_id AS b"), "digest"
    )

    sets = _shingle_sets(docs, deduped.drop("digest"), similarity)
    probe_groups = _assign_probe_groups(sets, similarity, block_shingles)
    candidates = _find_candidates(sets, probe_groups, similarity, stats.list_lengths)
    verified_edges = _verify_candidates(
        sets, probe_groups, candidates, similarity, block_shingles
    )

    edges = verified_edges.union(duplicates.select("a", "b")).union(
        probe_groups.select("doc_id", "centre_id")
    )
    components = connected_components(
        edges.filter(col("a") != col("b"))
    ).withColumnRenamed("node", "doc_id")
    return stats.sets.join(components, "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    groups = near_duplicate_groups(docs, similarity).filter(isnotnull("doc_id"))
    id_counts = groups.groupBy(
        "doc_id", (col("doc_id") == col("component_id")).alias("is_first")
    ).count()
    dup_ids = stage_as_table(id_counts.filter(~col("is_first") | (col("count") > 1)))
    deduped = docs.join(
        broadcast_if_within_limit(dup_ids.select("doc_id"), dup_ids.count()),
        "doc_id",
        "left_anti",
    )

    repeated_ids = dup_ids.filter("is_first").select("doc_id")
    if n_repeated := repeated_ids.count():
        repeated_docs = docs.join(
            broadcast_if_within_limit(repeated_ids, n_repeated), "doc_id", "left_semi"
        )
        deduped = deduped.unionByName(repeated_docs.dropDuplicates(["doc_id", "text"]))
    return deduped.to(docs.schema)


def _shingle_sets(
    docs: DataFrame, selected: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute and stage the ``shingles`` of the selected documents, each with a unique ``set`` id."""

    def compute_shingles(texts: pa.Array) -> list:
        sets = [
            similarity.shingles(text).view(np.int64) for text in to_utf8_bytes(texts)
        ]
        return [list_array(sets, np.int64), [*map(len, sets)]]

    texts = docs.join(
        broadcast_if_within_limit(
            selected.dropDuplicates(["doc_id"]), selected.count()
        ),
        "doc_id",
    )
    sets = with_computed_columns(
        texts, col("text"), compute_shingles, "shingles array<long>, size long"
    ).drop("text")
    return stage_as_table(sets.withColumn("set", monotonically_increasing_id())).filter(
        col("size") > 0
    )


def _assign_probe_groups(
    sets: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Assign each set to a probe group (``team``).

    Sets similar to the centre of an oversized anchor bucket get its ``centre_id`` and a negative group id.
    """
    centre = max_by("set", "centrality").alias("centre")
    hot_anchors = sets.groupBy("anchor").agg(
        _block_count(block_shingles).alias("blocks"), centre
    )
    hot_anchors = stage_as_table(hot_anchors.filter(col("blocks") > 1))
    hot_anchors = broadcast_if_within_limit(hot_anchors, hot_anchors.count())
    centres = sets.selectExpr(
        "set AS centre",
        "doc_id AS centre_id",
        "size AS centre_size",
        "shingles AS model",
    )
    centres = centres.join(hot_anchors, "centre", "left_semi")

    def group_id(*keys: Column) -> Column:
        return shiftrightunsigned(xxhash64("anchor", *keys), 1)

    overlap = size(array_intersect("shingles", "model")).cast("long")
    skewed = sets.join(hot_anchors, "anchor").join(centres.hint("merge"), "centre")
    is_close = similarity.holds(overlap, col("size"), col("centre_size"))
    skewed = skewed.withColumn("is_close", is_close).withColumns(
        {
            "team": when(col("is_close"), -1 - col("centre")).otherwise(
                group_id(_block_id("blocks"))
            ),
            "centre_id": when(col("is_close"), col("centre_id")),
        }
    )
    unskewed = sets.join(hot_anchors, "anchor", "left_anti").withColumns(
        {"team": group_id(), "centre_id": lit(None)}
    )
    columns = ["set", "doc_id", "size", "team", "centre_id"]
    return stage_as_table(skewed.select(columns).union(unskewed.select(columns)))


def _find_candidates(
    sets: DataFrame,
    groups: DataFrame,
    similarity: Similarity,
    list_lengths: PostingListLengths,
) -> DataFrame:
    """Pair each probe group (``team``) with every ``set`` in a posting list that one of its members probes."""
    groups = broadcast_if_within_limit(groups, groups.count())
    index = _explode_keys(sets, ["set"], similarity.index_keys)
    members = sets.join(groups.select("set", "team"), "set")
    probes = _explode_keys(
        members,
        ["set", "team"],
        partial(similarity.probe_keys, list_length=list_lengths),
    )
    only_prober = when(count("*") == 1, F.min("set")).otherwise(-1)
    probes = probes.groupBy("key", "team").agg(only_prober.alias("only_prober"))

    matches = (
        index.join(probes, "key")
        .filter(col("set") != col("only_prober"))
        .select("team", "set")
        .distinct()
    )
    matches = matches.join(
        groups.select("set", "size", col("team").alias("own_team")), "set"
    )
    return stage_as_table(
        matches.filter((col("team") >= 0) | (col("team") != col("own_team"))).drop(
            "own_team"
        )
    )


def _verify_candidates(
    sets: DataFrame,
    groups: DataFrame,
    candidates: DataFrame,
    similarity: Similarity,
    block_shingles: int,
) -> DataFrame:
    """Return edges (``a``, ``b``) that give the same connected components as all similar member-candidate pairs."""
    tagged_sets = groups.select("team", "set", "size", lit(True).alias("is_member"))
    tagged_sets = tagged_sets.unionByName(
        candidates.withColumn("is_member", lit(False))
    )
    is_member = col("is_member")
    grid_sizes = tagged_sets.groupBy("team").agg(
        _block_count(block_shingles, is_member).alias("rows"),
        _block_count(block_shingles, ~is_member).alias("columns"),
    )

    def block_ids(axis: str, is_hashed: Column) -> Column:
        return F.explode(
            when(is_hashed, array(_block_id(axis))).otherwise(
                sequence(lit(0), col(axis) - 1)
            )
        )

    grid_sizes = stage_as_table(grid_sizes.filter(col("columns") > 0))
    tiled = tagged_sets.join(
        broadcast_if_within_limit(grid_sizes, grid_sizes.count()), "team"
    )
    tiled = tiled.withColumn("row", block_ids("rows", is_member)).withColumn(
        "column", block_ids("columns", ~is_member)
    )
    tile_key = ["team", "row", "column"]
    tiled = stage_as_table(
        tiled.groupBy(*tile_key, "set").agg(
            F.max(is_member).alias("is_member"), F.max(~is_member).alias("is_candidate")
        )
    )
    tiles = sets.select("set", "doc_id", "shingles").join(
        broadcast_if_within_limit(tiled, tiled.count()), "set"
    )
    edges = tiles.groupBy(tile_key).applyInArrow(
        lambda tile: _verify_tile(tile, similarity), "a long, b long"
    )
    return stage_as_table(edges)


def _verify_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    unique_shingles, codes = np.unique(
        shingles.flatten().to_numpy(), return_inverse=True
    )
    is_candidate = tile["is_candidate"].to_numpy()
    candidates = np.flatnonzero(is_candidate)
    candidate_codes = codes[is_candidate.repeat(sizes)]
    ends = sizes.cumsum()
    candidate_starts = sizes[candidates].cumsum() - sizes[candidates]

    roots = np.arange(len(sizes))
    member_mask = np.zeros(len(unique_shingles), np.int64)
    for member in np.flatnonzero(tile["is_member"].to_numpy()):
        if (roots[candidates] == roots[member]).all():
            continue
        member_codes = codes[ends[member] - sizes[member] : ends[member]]
        member_mask[member_codes] = 1
        overlaps = np.add.reduceat(member_mask.take(candidate_codes), candidate_starts)
        member_mask[member_codes] = 0
        matches = candidates[
            similarity.holds(overlaps, sizes[member], sizes[candidates])
        ]
        roots = union_roots(roots, np.full_like(matches, member), matches)

    doc_ids = tile["doc_id"].to_numpy()
    has_parent = roots != np.arange(len(roots))
    return pa.table({"a": doc_ids[has_parent], "b": doc_ids[roots[has_parent]]})


def _explode_keys(
    sets: DataFrame, id_cols: list[str], key_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return one row per set and ``key``, passing through the integer columns in ``id_cols``."""

    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "shingles", 1 << 17):
            keys = [
                key_fn(shingles.values.to_numpy().view(np.uint64))
                for shingles in batch["shingles"]
            ]
            columns = {
                name: batch[name].to_numpy().repeat([*map(len, keys)])
                for name in id_cols
            }
            yield pa.record_batch(
                {"key": np.concatenate(keys).view(np.int64), **columns}
            )

    return sets.select(*id_cols, "shingles").mapInArrow(
        explode, ", ".join(f"{name} long" for name in ["key", *id_cols])
    )


def _block_count(block_shingles: int, condition: Column | bool = True) -> Column:
    return ceil(
        F.sum(when(lit(condition), col("size") + _SET_OVERHEAD)) / block_shingles
    )


def _block_id(block_count_col: str) -> Column:
    return pmod(xxhash64(lit(block_count_col), "set"), col(block_count_col))
