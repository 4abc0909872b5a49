"""Tests comparing the regression models with NumPy reference implementations."""

import numpy as np
import pytest

from rollwatch.operators import models
from rollwatch.operators.models import (
    COEFFICIENTS,
    predict_direction,
    fit_score_weights,
)
from rollwatch.plans.screen import queries
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    records,
    run_sql_definition,
    collect_sorted_tuples,
)

RANK_COLUMNS = ["price_rank", "turnover_rank", "oi_rank"]
CUTOFF = day("2026-03-01")


def build_design_matrix(rows: list[dict]) -> np.ndarray:
    return np.array([[1.0, *(row[name] for name in RANK_COLUMNS)] for row in rows])


def candidates(spark, ranks, returns, exit_dates=None):
    schema = {
        "trade_date": "date",
        "side": "string",
        "symbol": "string",
        "exit_date": "date",
        "return_pct": "double",
    }
    exit_dates = exit_dates or [day("2026-02-03")] * len(ranks)
    rows = [
        (
            day("2026-02-02"),
            "long",
            f"S{n}",
            exit_date,
            float(return_pct),
            *map(float, row_ranks),
        )
        for n, (row_ranks, return_pct, exit_date) in enumerate(
            zip(ranks, returns, exit_dates)
        )
    ]
    return make_df(spark, {**schema, **dict.fromkeys(RANK_COLUMNS, "double")}, rows)


def test_weights_match_least_squares_solution(spark, tables):
    labelled_rows = [
        row
        for row in run_sql_definition("candidate_returns", tables)
        if None not in (row["score"], row["return_pct"])
    ]
    expected = []
    for side in ("long", "short"):
        rows = [row for row in labelled_rows if row["side"] == side]
        weights, (residual_sum_squares,), *_ = np.linalg.lstsq(
            build_design_matrix(rows), [row["return_pct"] for row in rows]
        )
        fit = {
            **dict(zip(COEFFICIENTS, weights)),
            "rmse": np.sqrt(residual_sum_squares / len(rows)),
        }
        expected.append({"side": side, "observations": len(rows), **fit})
    assert_same_rows(queries.score_weight_fit(spark, tables), expected)


def test_perfect_fit_has_zero_rmse(spark):
    ranks = np.random.default_rng(1).uniform(0, 100, (4, 3))
    (fit,) = collect_sorted_tuples(
        fit_score_weights(candidates(spark, ranks, 3 + ranks @ [0.5, -0.25, 0]))
    )
    assert fit[2:] == pytest.approx((3, 0.5, -0.25, 0, 0), abs=1e-9)


@pytest.mark.parametrize(
    "flaw", ["too few rows", "constant column", "dependent column"]
)
def test_rank_deficient_design_matrix_returns_nulls(spark, flaw):
    rng = np.random.default_rng(2)
    ranks = rng.uniform(0, 100, (3 if flaw == "too few rows" else 60, 3))
    if flaw != "too few rows":
        ranks[:, 2] = (
            100 / 3 if flaw == "constant column" else ranks[:, :2].mean(axis=1)
        )
    candidates_df = candidates(spark, ranks, rng.normal(size=len(ranks)))

    assert collect_sorted_tuples(fit_score_weights(candidates_df)) == [
        ("long", len(ranks), None, None, None, None, None)
    ]
    assert set(
        collect_sorted_tuples(predict_direction(candidates_df, CUTOFF), "prob_up")
    ) == {(None,)}


def test_probabilities_match_maximum_likelihood_fit(spark, tables):
    rows = [
        row
        for row in run_sql_definition("candidate_returns", tables)
        if row["side"] == "long" and row["score"] is not None
    ]
    labels = [
        None if row["return_pct"] is None else row["return_pct"] > 0 for row in rows
    ]
    train_mask = np.array(
        [
            label is not None and row["exit_date"] < CUTOFF
            for row, label in zip(rows, labels)
        ]
    )
    features, train_labels, weights = (
        build_design_matrix(rows)[train_mask],
        np.array(labels)[train_mask].astype(float),
        np.zeros(4),
    )
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ weights))
        weights += np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features,
            features.T @ (train_labels - probs),
        )

    expected = [
        dict(
            trade_date=row["trade_date"],
            symbol=row["symbol"],
            is_training=is_training,
            went_up=label,
            prob_up=prob,
        )
        for row, is_training, label, prob in zip(
            rows,
            train_mask,
            labels,
            1 / (1 + np.exp(-build_design_matrix(rows) @ weights)),
        )
    ]
    assert_same_rows(queries.next_day_direction_model(spark, tables), expected)


def test_model_is_accurate_on_held_out_data(spark):
    rng = np.random.default_rng(3)
    ranks = rng.uniform(0, 100, (4000, 3))
    returns = (ranks[:, 0] - ranks[:, 2]) / 10 + rng.logistic(size=4000)
    predictions = predict_direction(
        candidates(spark, ranks, returns, [day("2026-02-27"), CUTOFF] * 2000), CUTOFF
    )

    held_out = records(predictions.filter("NOT is_training"))
    assert len(held_out) == 2000
    assert (
        np.mean([(row["prob_up"] > 0.5) == row["went_up"] for row in held_out]) > 0.85
    )


@pytest.mark.parametrize("rows_on_the_plane", [0, 30])
def test_complete_or_quasi_complete_separation_returns_null_probabilities(
    spark, rows_on_the_plane
):
    ranks = np.random.default_rng(4).uniform(0, 100, (60, 3))
    ranks[:rows_on_the_plane, 0] = 40
    returns = np.where(ranks[:, 0] == 40, np.arange(60) % 2, ranks[:, 0] - 40)
    assert set(
        collect_sorted_tuples(
            predict_direction(candidates(spark, ranks, returns), CUTOFF), "prob_up"
        )
    ) == {(None,)}


def test_fit_converges_after_more_than_100_iterations(spark, monkeypatch):
    rng = np.random.default_rng(5)
    candidates_df = candidates(
        spark, rng.uniform(0, 100, (40, 3)), rng.normal(size=40)
    ).coalesce(1)
    expected = collect_sorted_tuples(
        predict_direction(candidates_df, CUTOFF), "prob_up"
    )

    solve_calls, original_solve = [], models._solve
    monkeypatch.setattr(
        models,
        "_solve",
        lambda sums: solve_calls.append(1)
        or original_solve(sums) / max(1, 102 - len(solve_calls)),
    )
    assert (
        np.allclose(
            collect_sorted_tuples(predict_direction(candidates_df, CUTOFF), "prob_up"),
            expected,
        )
        and len(solve_calls) > 100
    )
