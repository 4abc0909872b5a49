"""Regression models of overnight returns on the screen's three percentile features.

Spark aggregates the rows, and only the resulting 4x4 linear systems are solved on the driver. The solvers
are implemented here instead of using MLlib because they must report when there is no unique optimum,
whereas a general-purpose solver would return an arbitrary or diverged solution.
"""

from collections.abc import Iterable
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    lit,
    log1p,
    sqrt,
    when,
)

from rollwatch.functions.dates import Day, as_date
from rollwatch.operators.screen import PERCENTILE_INPUTS
from rollwatch.schemas import STOCK_DAY_KEY
from rollwatch.staging import stage

COEFFICIENTS = ("intercept", "price_coef", "turnover_coef", "oi_coef")

# Percentiles are rescaled from [0, 100] to [-1, 1] for fitting, to keep the equations well conditioned.
_PERCENTILE_MIDPOINT = 50.0

# A system is treated as singular if the ratio of its smallest to largest eigenvalue is at most this value.
_SINGULARITY_TOLERANCE = 1e-12

# Newton's method converges quadratically, so only rounding error remains after a step this small.
_CONVERGENCE_TOLERANCE = 1e-6

# Minimum predicted relative loss reduction. In ill-conditioned systems, rounding alone keeps steps above the tolerance.
_MIN_GAIN = 1e-17


def fit_score_weights(candidates: DataFrame) -> DataFrame:
    """Fit ``return_pct`` on the percentiles by least squares per side, returning nulls if the fit is not unique."""
    observations = stage(
        candidates.filter(isnotnull("return_pct")).select(
            "side", *PERCENTILE_INPUTS, "return_pct"
        )
    )
    systems = (
        observations.groupBy("side")
        .agg(*_normal_equations(lit(1.0), col("return_pct")))
        .collect()
    )

    coefficients = lit(None).cast("array<double>")
    for system in systems:
        if (weights := _solve(system)) is not None:
            unscaled = [
                weights[0] - weights[1:].sum(),
                *weights[1:] / _PERCENTILE_MIDPOINT,
            ]
            coefficients = when(
                col("side") == system["side"], _vector(unscaled)
            ).otherwise(coefficients)

    residual = col("return_pct") - _dot(
        coefficients, [lit(1.0), *map(col, PERCENTILE_INPUTS)]
    )
    fits = observations.groupBy("side").agg(
        count("*").alias("observations"), sqrt(avg(residual * residual)).alias("rmse")
    )
    coefficient_cols = [
        coefficients[index].alias(name) for index, name in enumerate(COEFFICIENTS)
    ]
    return fits.select("side", "observations", *coefficient_cols, "rmse")


def predict_direction(candidates: DataFrame, train_before: Day) -> DataFrame:
    """Predict each long candidate's probability of rising overnight by logistic regression on the percentiles.

    The model is trained only on outcomes known before ``train_before``, then scores every row.
    """
    went_up = col("return_pct") > 0
    is_training = went_up.isNotNull() & (col("exit_date") < lit(as_date(train_before)))
    longs = candidates.filter(col("side") == "long").withColumns(
        {"is_training": is_training, "went_up": went_up}
    )
    samples = stage(
        longs.select(*STOCK_DAY_KEY, *PERCENTILE_INPUTS, "is_training", "went_up")
    )

    weights = fit_logistic(samples.filter("is_training"), col("went_up"))
    probability = (
        lit(None).cast("double")
        if weights is None
        else _sigmoid(_dot(_vector(weights), _features()))
    )
    return samples.select(
        *STOCK_DAY_KEY, "is_training", "went_up", probability.alias("prob_up")
    )


def fit_logistic(samples: DataFrame, label: Column) -> np.ndarray | None:
    """Fit maximum-likelihood weights by Newton's method, using one aggregation per iteration.

    Return None if the features are collinear or the classes are linearly separable. Complete separation
    is detected when all margins are positive, and quasi-complete separation when the Hessian becomes
    singular. Otherwise, iteration continues until convergence, with no iteration limit.
    """
    sign = when(label, 1.0).otherwise(-1.0)
    margin = col("margin")
    features = _features()
    agg_exprs = [
        *_normal_equations(col("curvature"), sign * col("miss")),
        F.sum(greatest(-margin, lit(0.0)) + log1p(exp(-F.abs(margin)))).alias("loss"),
        F.min(margin).alias("least_margin"),
    ]
    derivative_cols = {
        "miss": _sigmoid(-margin),
        "curvature": _sigmoid(-margin) * _sigmoid(margin),
    }

    weights = step = np.zeros(len(COEFFICIENTS))
    best_loss = np.inf
    while True:
        with_margin = samples.withColumn(
            "margin", sign * _dot(_vector(weights + step), features)
        )
        trial = with_margin.withColumns(derivative_cols).agg(*agg_exprs).first()
        if trial["loss"] is None or trial["least_margin"] > 0:
            return None
        if trial["loss"] > best_loss * (1 + _CONVERGENCE_TOLERANCE):
            step = step / 2
            continue
        weights = weights + step
        best_loss = trial["loss"]
        step = _solve(trial)
        if step is None:
            return None
        if (
            np.abs(step).max() < _CONVERGENCE_TOLERANCE
            or step @ trial["moments"] < _MIN_GAIN * best_loss
        ):
            return weights + step


def _features() -> list[Column]:
    return [
        lit(1.0),
        *[col(name) / _PERCENTILE_MIDPOINT - 1 for name in PERCENTILE_INPUTS],
    ]


def _vector(values: Iterable[float]) -> Column:
    return lit([float(value) for value in values])


def _dot(vector: Column, terms: list[Column]) -> Column:
    return sum(vector[index] * term for index, term in enumerate(terms))


def _sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def _normal_equations(weight: Column, target: Column) -> list[Column]:
    """Return aggregate expressions for the upper triangle of X'WX (``gram``) and for X't (``moments``)."""
    features = _features()
    gram = [
        F.sum(weight * left * right)
        for left, right in combinations_with_replacement(features, 2)
    ]
    moments = [F.sum(target * feature) for feature in features]
    return [array(*gram).alias("gram"), array(*moments).alias("moments")]


def _solve(system: Row) -> np.ndarray | None:
    gram = np.zeros((len(COEFFICIENTS),) * 2)
    upper_indices = np.triu_indices_from(gram)
    gram[upper_indices] = gram.T[upper_indices] = system["gram"]
    eigenvalues = np.linalg.eigvalsh(gram)
    return (
        np.linalg.solve(gram, system["moments"])
        if eigenvalues[0] > _SINGULARITY_TOLERANCE * eigenvalues[-1]
        else None
    )
