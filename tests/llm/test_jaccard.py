"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from rollwatch.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from rollwatch.llm.segments import Similarity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    compute_component_ids,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_tuples


def expected_groups(
    rows: list[tuple], similarity: Similarity = Similarity()
) -> list[tuple]:
    shingle_sets = []
    for doc_id, text in rows:
        tokens, width = (text or "").encode().lower().split(), similarity.words
        shingle_sets.append(
            (
                doc_id,
                {
                    tuple(tokens[n : n + width])
                    for n in range(max(len(tokens) - width + 1, bool(tokens)))
                },
            )
        )
    pairs = itertools.combinations(
        [(doc_id, shingles) for doc_id, shingles in shingle_sets if shingles], 2
    )
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if 100 * len(x & y) >= similarity.percent * len(x | y)
    ]
    component_ids = compute_component_ids(dict(rows), edges)
    return sorted(
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(rng: random.Random, tokens: list[str], num_edits: int) -> str:
    tokens = list(tokens)
    for _ in range(num_edits):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


@pytest.mark.parametrize(
    "similarity",
    [Similarity(), Similarity(words=2, percent=45)],
    ids=["strict", "loose"],
)
def test_small_transitive_and_large_groups_match_brute_force(
    spark, oversized, similarity
):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "É", "é", "a b\tC"]
    for length in [*range(1, 14), 20, 34, 36, 38, 66, 70, 130, 135, 260, 1_030]:
        original = words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 25))
            for _ in range(6)
        ]
        texts += [
            " ".join(original[:end])
            for end in range(length * 2 // 3, length, 1 + length // 6)
        ]
    chain_tokens = words(rng, 400)
    large_group_tokens = words(rng, 90)
    shared_prefix = prose(rng, 60)
    texts += [
        " ".join(chain_tokens[start : start + 100]) for start in range(0, 300, 12)
    ]
    texts += [
        apply_random_edits(rng, large_group_tokens, rng.randint(0, 7))
        for _ in range(220)
    ]
    texts += [f"{shared_prefix} {prose(rng, rng.randint(2, 80))}" for _ in range(80)]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))

    expected = expected_groups(rows, similarity)
    assert 40 < len({component for *_, component in expected}) < len(rows) - 200
    assert (
        collect_sorted_tuples(
            near_duplicate_groups(
                documents(spark, rows), similarity, block_shingles=6_000
            )
        )
        == expected
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(2)
    tokens_a = words(rng, 40_004)
    tokens_b = words(rng, 40_004)
    rows = [
        (1, tokens_a),
        (2, tokens_a[:30_004]),
        (3, tokens_b),
        (4, tokens_b[:30_003]),
    ]
    groups_df = near_duplicate_groups(
        documents(spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in rows])
    )
    assert collect_sorted_tuples(groups_df) == [
        (1, 40_000, 1),
        (2, 30_000, 1),
        (3, 40_000, 3),
        (4, 29_999, 4),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(5, "ba den"), (3, "BA  den"), (3, "BA  den"), (6, None), (7, None)]
    rows += [(8, "fi"), (8, "lo"), (9, "lo"), (None, "fi")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "component_id", "count")
    )
    expected = [
        (3, "BA  den"),
        (6, None),
        (7, None),
        (8, "fi"),
        (8, "lo"),
        (None, "fi"),
    ]
    assert collect_sorted_tuples(deduplicated_df) == [
        (*row, "clash", "clash") for row in expected
    ]


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
def test_probe_keys_find_every_similar_smaller_set_regardless_of_costs(percent):
    rng = np.random.default_rng(percent)
    similarity = Similarity(percent=percent)
    for trial in range(1_500):
        union_size = int(rng.integers(1, 300))
        num_shared = -(-union_size * percent // 100)
        # Every other trial skews all shingles into the first segments.
        shingles = rng.integers(
            2**64 if trial % 2 else 2**60, size=union_size, dtype=np.uint64
        )
        num_smaller_only = int(rng.integers((union_size - num_shared) // 2 + 1))
        smaller, larger = np.sort(shingles[: num_smaller_only + num_shared]), np.sort(
            shingles[num_smaller_only:]
        )

        probes = similarity.probe_keys(
            larger, lambda keys: rng.integers(1, 10, len(keys)) ** 4.0
        )
        assert np.isin(probes, similarity.index_keys(smaller)).any()
        band = similarity.bands(len(smaller))[-1]
        (smaller_keys, smaller_min_matches), (larger_keys, larger_min_matches) = (
            similarity.subsets(side, band) for side in (smaller, larger)
        )
        assert np.isin(smaller_keys, larger_keys).sum() >= max(
            smaller_min_matches, larger_min_matches
        )
