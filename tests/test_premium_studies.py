"""Tests comparing outlier clipping, curve clustering and similarity search with brute-force references."""

import itertools

import numpy as np
import pandas as pd
import pytest

from rollwatch.operators.clusters import cluster_shapes
from rollwatch.operators.outliers import clip_outliers
from rollwatch.operators.similarity import NeighbourSearchConfig, find_similar_paths
from rollwatch.plans.history import queries
from tests.awkward import WEEKDAYS
from tests.support import (
    assert_same_rows,
    make_df,
    read_table_rows,
    collect_sorted_tuples,
)

CURVE_SHAPE_SCHEMA = {
    "symbol": "string",
    "median_next": "double",
    "median_far": "double",
}


def history_rows(premiums_by_symbol: dict[str, list[float]]) -> list[dict]:
    return [
        {"trade_date": trade_date, "symbol": symbol, "next_current": float(premium)}
        for symbol, premiums in premiums_by_symbol.items()
        for trade_date, premium in zip(WEEKDAYS, premiums)
    ]


def expected_clipped_rows(history: list[dict]) -> list[dict]:
    result = []
    for trade_date in {row["trade_date"] for row in history}:
        rows = [
            {
                "trade_date": trade_date,
                "symbol": row["symbol"],
                "next_current": premium,
                "dropped_round": None,
            }
            for row in history
            if row["trade_date"] == trade_date
            and (premium := row["next_current"]) is not None
        ]
        for iteration in itertools.count(1):
            inliers = [row for row in rows if not row["dropped_round"]]
            mean, stddev = (
                statistic([row["next_current"] for row in inliers])
                for statistic in (np.mean, np.std)
            )
            outliers = [
                row
                for row in inliers
                if abs(row["next_current"] - mean) > 3 * stddev + 1e-9
            ]
            if not outliers:
                break
            for row in outliers:
                row["dropped_round"] = iteration
        result += [{**row, "kept_mean": mean, "kept_stddev": stddev} for row in rows]
    return result


def test_clipping_matches_reference_implementation(spark, tables, any_size):
    expected = expected_clipped_rows(read_table_rows(tables, "premium_store"))
    assert_same_rows(queries.premium_outlier_clipping(spark, tables), expected)


def test_clipping_iterates_until_only_equal_values_remain(spark, any_size):
    premiums = [1000.1] * 30 + [1000.1 + 20.0**power for power in range(8)]
    history = history_rows({f"S{n}": [premium] for n, premium in enumerate(premiums)})
    expected = expected_clipped_rows(history)
    assert {row["dropped_round"] for row in expected} == {None, *range(1, 9)}
    assert_same_rows(clip_outliers(make_df(spark, "premium_store", history)), expected)


def compute_best_kmeans_cost(points: np.ndarray, num_clusters: int) -> float:
    """Return the lowest k-means cost across random restarts of Lloyd's algorithm."""
    rng = np.random.default_rng(0)
    distinct_points = np.unique(points, axis=0)
    costs = []
    for _ in range(300):
        centroids = rng.choice(distinct_points, num_clusters, replace=False)
        for _ in range(20):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum())
    return min(costs)


def assert_good_clustering(result: pd.DataFrame) -> None:
    points = result[["median_next", "median_far"]].to_numpy()
    assigned_centroids = result[["center_next", "center_far"]].to_numpy()
    num_clusters = min(4, len(np.unique(points, axis=0)))
    centroids = np.unique(assigned_centroids, axis=0)
    cluster_means = (
        result.groupby("cluster_id")[["median_next", "median_far"]]
        .transform("mean")
        .to_numpy()
    )
    costs = ((points - assigned_centroids) ** 2).sum(axis=1)

    assert (
        set(result["cluster_id"]) == set(range(num_clusters))
        and len(centroids) == num_clusters
    )
    assert np.linalg.norm(assigned_centroids - cluster_means, axis=1).max() < 0.002
    assert costs == pytest.approx(
        ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert costs.sum() <= 1.05 * compute_best_kmeans_cost(points, num_clusters) + 1e-12


def test_clustering_of_median_premiums_is_near_optimal(spark, tables):
    history = pd.DataFrame(read_table_rows(tables, "premium_store")).dropna(
        subset=["next_current", "far_next"]
    )
    by_symbol = history.groupby("symbol")[["next_current", "far_next"]]
    medians = (
        by_symbol.median()[by_symbol.size() >= 10]
        .reset_index()
        .set_axis(list(CURVE_SHAPE_SCHEMA), axis=1)
    )

    clusters = queries.curve_shape_clusters(spark, tables)
    assert_same_rows(clusters.select(*CURVE_SHAPE_SCHEMA), medians.to_dict("records"))
    assert_good_clustering(clusters.toPandas())


@pytest.mark.parametrize(
    "points",
    [
        [(0.1, 0.1)] * 5,
        [(0.1, 0.7)] * 7 + [(0.3, 0.7)] * 3,
        [(0.0, 0.0)] * 500 + [(0.0001, 0.0), (0.0002, 0.0), (90.0, 0.0)],
        [
            *np.random.default_rng(5).normal(size=(400, 2)).tolist(),
            (1e6, 0.0),
            (0.0, -1e4),
        ],
        (np.random.default_rng(6).normal(size=(1500, 2)) * 1e-3).tolist(),
    ],
    ids=[
        "one point",
        "two points",
        "a crowd with close neighbours",
        "far outliers",
        "a tiny cloud",
    ],
)
def test_clustering_handles_edge_case_distributions(spark, points):
    shapes = make_df(
        spark, CURVE_SHAPE_SCHEMA, [(f"S{n}", *point) for n, point in enumerate(points)]
    )
    assert_good_clustering(cluster_shapes(shapes).toPandas())


def expected_neighbours(history: list[dict]) -> tuple[set[tuple], pd.DataFrame]:
    paths = pd.DataFrame(history).pivot(
        index="symbol", columns="trade_date", values="next_current"
    )
    paths = paths[(paths.count(axis=1) >= 20) & (paths.nunique(axis=1) > 1)]
    centred = paths.sub(paths.mean(axis=1), axis=0).fillna(0)
    unit_vectors = centred.div(np.linalg.norm(centred, axis=1), axis=0)
    cosine_similarities = (unit_vectors @ unit_vectors.T).round(12)
    exact_pairs = set()
    for symbol, row in cosine_similarities.iterrows():
        neighbours = sorted(
            (-similarity, other)
            for other, similarity in row.items()
            if other != symbol and similarity >= 0.9
        )
        exact_pairs.update((symbol, other) for _, other in neighbours[:3])
    return exact_pairs, cosine_similarities


def compute_recall(neighbours_df, history: list[dict]) -> float:
    exact_pairs, cosine_similarities = expected_neighbours(history)
    rows = collect_sorted_tuples(neighbours_df)
    assert pd.Series([symbol for symbol, _, _ in rows]).value_counts().max() <= 3
    assert len({row[:2] for row in rows}) == len(rows)
    for symbol, neighbour, similarity in rows:
        assert symbol != neighbour and similarity >= 0.9
        assert similarity == pytest.approx(
            cosine_similarities.loc[symbol, neighbour], abs=1e-9
        )
    return len(exact_pairs & {row[:2] for row in rows}) / len(exact_pairs)


def test_neighbour_search_is_exact_for_small_input(spark, tables):
    assert (
        compute_recall(
            queries.similar_premium_paths(spark, tables),
            read_table_rows(tables, "premium_store"),
        )
        == 1
    )


def test_lsh_has_high_recall_near_similarity_threshold(spark):
    rng = np.random.default_rng(7)
    base_paths = rng.normal(size=(150, 40))
    history = history_rows(
        {f"S{n}": base_paths[n % 150] + rng.normal(0, 0.3, 40) for n in range(450)}
    )
    config = NeighbourSearchConfig(bucket_stocks=8, tile_numbers=40 * 250)
    shape = config.hash_shape(450, 40)
    assert (shape.planes, shape.further_planes) == (2, 4)
    assert (
        compute_recall(
            find_similar_paths(make_df(spark, "premium_store", history), config),
            history,
        )
        > 0.97
    )


def test_lsh_has_full_recall_with_many_near_and_exact_duplicates(spark, any_size):
    rng = np.random.default_rng(8)
    base_path = rng.normal(size=30)
    paths = {f"NEAR{n}": base_path + rng.normal(0, 0.05, 30) for n in range(120)}
    paths.update(
        {f"COPY{n}": base_path for n in range(60)},
        FLAT=[0.1] * 30,
        SHORT=base_path[:19],
        MIRROR=-base_path,
    )
    history = history_rows(paths)
    config = NeighbourSearchConfig(bucket_stocks=32, tile_numbers=30 * 25)
    assert (
        compute_recall(
            find_similar_paths(make_df(spark, "premium_store", history), config),
            history,
        )
        == 1
    )


def test_lsh_applies_at_all_input_sizes_with_bounded_table_count():
    shapes = [
        NeighbourSearchConfig().hash_shape(num_stocks, 60)
        for num_stocks in (10, 10**6, 10**8)
    ]
    assert all(shape.planes > 0 and shape.further_planes > 0 for shape in shapes)
    assert shapes[1].tables < 10 and shapes[2].tables < 32


def test_lsh_has_high_recall_with_common_market_factor(spark):
    rng = np.random.default_rng(9)
    market_factor = rng.normal(size=30)
    history = history_rows(
        {
            f"S{n}": market_factor + rng.normal(0, rng.uniform(0.3, 1), 30)
            for n in range(700)
        }
    )
    config = NeighbourSearchConfig(bucket_stocks=4, tile_numbers=30 * 200)
    assert (
        compute_recall(
            find_similar_paths(make_df(spark, "premium_store", history), config),
            history,
        )
        > 0.95
    )
