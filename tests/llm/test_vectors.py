"""Tests for near-duplicate detection and nearest-neighbour search against brute-force vector comparison."""

import math

import numpy as np
import pytest

from rollwatch.llm.neighbours import nearest_neighbours
from rollwatch.llm.quantiser import fit_quantiser, normalise_rows
from rollwatch.llm.stable_hashing import (
    HashFamily,
    HashTables,
    median_neighbour_distance,
)
from rollwatch.llm.vector_dedup import near_duplicate_vectors
from tests.llm.support import (
    embeddings,
    compute_component_ids,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def find_exact_neighbours(vectors: np.ndarray, query_index: int) -> list[int]:
    order = np.argsort(
        np.linalg.norm(vectors - vectors[query_index], axis=1), kind="stable"
    )
    return order[order != query_index][:10].tolist()


def test_finds_near_duplicates_close_to_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(500, 30))
    dense_cluster = originals[0] + 0.2 * rng.normal(size=(400, 30))
    vectors = np.vstack(
        [originals, originals + 0.32 * rng.normal(size=(500, 30)), dense_cluster]
    )
    vectors = np.vstack(
        [vectors * rng.uniform(0.1, 9, (1_400, 1)), np.tile(originals[1], (300, 1))]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_by_id = compute_component_ids(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )

    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    actual = collect_sorted_tuples(
        near_duplicate_vectors(vectors_df, sample_rows=800, tile_members=16)
    )
    ids, degrees, components, is_kept = map(np.array, zip(*actual))
    assert (
        ids.tolist() == list(component_by_id) and (is_kept == (ids == components)).all()
    )
    assert (degrees <= adjacency.sum(axis=1)).all() and all(
        component_by_id[a] == component_by_id[b] for a, b in zip(ids, components)
    )
    for subset in slice(2, 500), slice(1_000, 1_400), slice(1_400, None):
        assert degrees[subset].sum() >= 0.95 * adjacency[subset].sum() > 200


def test_quantiser_maintains_recall_with_more_lists_than_sample_rows():
    rng = np.random.default_rng(2)
    sample, vectors, noise = (
        normalise_rows(rng.normal(size=(2_000, 48))) for _ in range(3)
    )
    orthogonal = normalise_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    quantiser = fit_quantiser(sample, lists=10_000, min_cosine=0.95, recall=0.99)

    (_, probes), (neighbour_lists, _) = quantiser.probes(vectors), quantiser.probes(
        0.95 * vectors + 0.3122 * orthogonal
    )
    assert (
        len(set(neighbour_lists)) > 1_500
        and np.mean([*map(len, probes)]) < 0.02 * 10_000
    )
    assert (
        np.mean(
            [
                list_id in probed_lists
                for list_id, probed_lists in zip(neighbour_lists, probes)
            ]
        )
        > 0.95
    )


def test_invalid_vectors_are_isolated_and_transitive_matches_form_one_component(spark):
    chain = [
        (20 - step, [math.cos(0.3 * step), math.sin(0.3 * step)]) for step in range(3)
    ]
    rows = [
        *enumerate(INVALID_VECTORS * 2),
        *chain,
        (21, [1e300]),
        (30, [0.0, -1.0]),
        (30, [0.0, -1.0]),
        (None, [1.0, 0.0]),
    ]
    actual = collect_sorted_tuples(
        near_duplicate_vectors(
            with_conflicting_columns(embeddings(spark, rows), "kept", "node", "copies")
        )
    )
    connected_rows = [
        (18, 1, 18, True),
        (19, 3, 18, False),
        (20, 2, 18, False),
        (21, 2, 18, False),
    ]
    assert actual == [
        *((n, 0, n, True) for n in range(12)),
        *connected_rows,
        *[(30, 0, 30, True)] * 2,
        (None, 0, None, True),
    ]


@pytest.mark.parametrize("vector", [None, [2.0], [1.0, 2.0, 3.0]])
def test_handles_input_with_only_identical_vectors(spark, vector):
    vectors_df = embeddings(spark, [(0, vector), (1, vector)])
    expected = [(1, False), (1, True)] if vector else [(0, True)] * 2
    assert (
        collect_sorted_tuples(near_duplicate_vectors(vectors_df), "n_links", "kept")
        == expected
    )
    assert nearest_neighbours(vectors_df, vectors_df).count() == (2 if vector else 0)


@pytest.mark.parametrize("clusters", [1, 40])
def test_recall_and_exact_distances_across_shards_and_blocks(spark, clusters):
    rng = np.random.default_rng(clusters)
    centres = 50 + 5 * rng.normal(size=(clusters, 32))
    vectors = centres[rng.integers(clusters, size=1_500)] + rng.normal(size=(1_500, 32))
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    actual = collect_sorted_tuples(
        nearest_neighbours(
            vectors_df.filter("vec_id < 520"), vectors_df, task_numbers=64 * 500
        )
    )

    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(520) for rank in range(1, 11)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    distances = [
        math.dist(vectors[query_id], vectors[vec_id])
        for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(distances, rel=1e-12)
    expected = {
        (query_id, vec_id)
        for query_id in range(520)
        for vec_id in find_exact_neighbours(vectors, query_id)
    }
    assert len(expected & {(row[0], row[2]) for row in actual}) >= 0.93 * len(expected)


def test_small_input_returns_all_candidates_and_breaks_ties_by_smallest_id(spark):
    rows = [
        *enumerate(INVALID_VECTORS),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (14, [1.0]),
        (13, [1.0, 2.0]),
        (12, [3.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        embeddings(spark, [*rows, (11, [1e6 + 1, 0.0]), (None, [1.0, 0.0])]),
        "score",
        "shard",
    )
    actual = collect_sorted_tuples(
        nearest_neighbours(vectors_df.filter("vec_id <= 10"), vectors_df)
    )
    assert actual == [
        (10, 1, 14, 0.0),
        (10, 2, 12, 2.0),
        (10, 3, 13, 2.0),
        (10, 4, 11, 1e6),
    ]


def test_returns_smallest_ids_among_many_identical_vectors(spark):
    vectors_df = embeddings(spark, [(n, [1.0, 2.0]) for n in range(3_000)])
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id = 4"), vectors_df, count=5
    )
    assert collect_sorted_tuples(neighbours_df, "vec_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (5,),
    ]


def test_lsh_buckets_prune_most_comparisons_on_clustered_data(monkeypatch):
    rng = np.random.default_rng(3)
    vectors = np.repeat(4 * rng.normal(size=(100, 32)), 40, axis=0) + rng.normal(
        size=(4_000, 32)
    )
    tables = HashTables(
        HashFamily(32, median_neighbour_distance(vectors, 10)),
        np.arange(4_000),
        vectors,
    )
    comparison_counts, rerank = [], tables._rerank
    monkeypatch.setattr(
        tables,
        "_rerank",
        lambda *args: comparison_counts.append(args[1].sum()) or rerank(*args),
    )

    queries = range(0, 4_000, 40)
    hits = sum(
        len(
            set(tables.nearest(n, vectors[n], 10, 0.95)[0])
            & set(find_exact_neighbours(vectors, n))
        )
        for n in queries
    )
    assert hits >= 0.93 * 10 * len(queries)
    assert sum(comparison_counts) < 0.05 * len(vectors) * len(queries)
