"""Tests for co-picked groups against brute-force pair counting."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from rollwatch.operators import crowding
from rollwatch.operators.components import connected_components
from rollwatch.operators.crowding import co_picked_groups
from rollwatch.plans.desks import queries
from tests.support import day, make_df, run_sql_definition, collect_sorted_tuples

RECORD_SCHEMA = {
    "desk_id": "bigint",
    "trade_date": "date",
    "side": "string",
    "symbol": "string",
}


def expected_edges(pick_lists, min_shared: int) -> list[tuple]:
    pair_counts = Counter(
        pair
        for symbols in pick_lists
        for pair in itertools.combinations(sorted(set(symbols) - {None}), 2)
    )
    return sorted(pair for pair, count in pair_counts.items() if count >= min_shared)


def expected_components(nodes, edges) -> dict[str, frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def expected_groups(pick_lists, min_shared: int) -> list[tuple]:
    edges = expected_edges(pick_lists, min_shared)
    groups = expected_components(set(itertools.chain(*pick_lists)) - {None}, edges)
    degrees = Counter(itertools.chain(*edges))
    assert edges
    return sorted(
        (symbol, min(group), len(group), degrees[symbol])
        for symbol, group in groups.items()
    )


def make_records_df(spark, pick_lists):
    rows = [
        (desk_id, day("2026-04-09"), "long", symbol)
        for desk_id, symbols in enumerate(pick_lists)
        for symbol in symbols
    ]
    return make_df(spark, RECORD_SCHEMA, rows)


def test_groups_match_brute_force_pair_counting(spark, tables):
    pick_lists = defaultdict(list)
    for pick in run_sql_definition("pick_files_load", tables):
        pick_lists[pick["desk_id"], pick["trade_date"], pick["side"]].append(
            pick["symbol"]
        )
    assert collect_sorted_tuples(
        queries.co_picked_groups(spark, tables)
    ) == expected_groups(pick_lists.values(), 7)


def test_symbols_with_identical_membership_count_individually_and_respect_min_shared(
    spark, any_size
):
    rng = random.Random(9)
    cohorts = [
        [f"F{cohort}-{member}" for member in range(1 + cohort % 4)]
        for cohort in range(14)
    ]
    pick_lists = (
        [sum(rng.sample(cohorts, 3), []) for _ in range(30)]
        + [["X", "Y"]] * 3
        + [["RARE1", "RARE2"]] * 2
    )
    assert collect_sorted_tuples(
        co_picked_groups(make_records_df(spark, pick_lists), 3)
    ) == expected_groups(pick_lists, 3)


def test_many_identical_full_market_lists_avoid_pair_explosion(spark):
    symbols = [f"S{n}" for n in range(30_000)]
    groups_df = co_picked_groups(
        make_records_df(spark, [symbols] * 8 + [["S7", "OTHER"]] * 7)
    )
    counts = collect_sorted_tuples(
        groups_df.groupBy("group_symbol", "group_size", "links").count()
    )
    assert counts == [
        ("OTHER", 30_001, 1, 1),
        ("OTHER", 30_001, 29_999, 29_999),
        ("OTHER", 30_001, 30_000, 1),
    ]


@pytest.mark.parametrize("min_shared", [1, 3, 7])
def test_edge_counts_are_exact_with_long_lists_and_a_hub(spark, any_size, min_shared):
    rng = random.Random(min_shared)
    symbols = [f"S{n}" for n in range(60)]
    pick_lists = [
        [*rng.choices(symbols[:25], k=rng.randint(1, 8)), "HUB", None]
        for _ in range(70)
    ]
    pick_lists += [rng.sample(symbols, 50) for _ in range(8)]

    groups_df = co_picked_groups(
        make_records_df(spark, pick_lists), min_shared, block_stocks=8
    )
    assert collect_sorted_tuples(groups_df) == expected_groups(pick_lists, min_shared)


def test_full_market_lists_below_min_shared_avoid_pair_explosion(spark):
    symbols = [f"S{n}" for n in range(30_000)]
    groups_df = co_picked_groups(make_records_df(spark, [symbols] * 6 + [symbols[:3]]))
    assert collect_sorted_tuples(groups_df.filter("links > 0")) == [
        (symbol, "S0", 3, 2) for symbol in symbols[:3]
    ]


def test_staged_row_count_scales_with_symbols_not_edges(spark, monkeypatch):
    rng = random.Random(7)
    symbols = [f"S{n}" for n in range(2_000)]
    staged_dfs = []
    stage_as_table = crowding.stage_as_table
    monkeypatch.setattr(
        crowding,
        "stage_as_table",
        lambda df: staged_dfs.append(stage_as_table(df)) or staged_dfs[-1],
    )

    groups_df = co_picked_groups(
        make_records_df(spark, [rng.sample(symbols, 1_200) for _ in range(20)])
    )
    assert (
        sum(degree for (degree,) in collect_sorted_tuples(groups_df, "links"))
        > 2_000_000
    )
    assert sum(df.count() for df in staged_dfs) < 3 * len(symbols)


def test_connected_components_on_chain_star_and_random_edges(spark, any_size):
    rng = random.Random(6)
    edges = [(f"chain{n:03d}", f"chain{n + 1:03d}") for n in range(150)] + [
        ("hub", f"spoke{n}") for n in range(80)
    ]
    edges += [
        tuple(f"n{node_id}" for node_id in rng.sample(range(200), 2)) for _ in range(90)
    ]

    nodes_by_component = defaultdict(set)
    labels = collect_sorted_tuples(
        connected_components(make_df(spark, {"a": "string", "b": "string"}, edges))
    )
    for node, component in labels:
        nodes_by_component[component].add(node)

    expected = expected_components(set(itertools.chain(*edges)), edges)
    assert len(labels) == len(expected)
    assert set(map(frozenset, nodes_by_component.values())) == set(expected.values())
