"""Calibrate classifier scores with Platt scaling (Platt, "Probabilistic Outputs for SVMs", 1999)."""

from typing import NamedTuple

import numpy as np

# Candidate scales, as fractions of the distance between the two class medians.
SCALES = (1, 1 / 4, 1 / 16, 1 / 64)

_CONVERGENCE_TOLERANCE = 1e-8


class Calibration(NamedTuple):
    """A logistic calibration curve.

    Scores further than ``scale`` from ``centre``, the negative class median, are compressed logarithmically.
    """

    centre: float
    scale: float
    slope: float
    intercept: float

    @classmethod
    def certain(cls, is_positive: bool) -> "Calibration":
        """Return a constant calibration: probability 1 if ``is_positive``, otherwise 0."""
        return cls(0.0, 1.0, 0.0, np.inf if is_positive else -np.inf)

    def probability(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class, or 0 where the score is NaN."""
        return np.nan_to_num(
            _sigmoid(
                self.slope * np.arcsinh((scores - self.centre) / self.scale)
                + self.intercept
            )
        )


def calibrate(
    is_positive: np.ndarray, scores: np.ndarray, sample_weight: np.ndarray
) -> Calibration:
    """Fit a calibration by weighted maximum likelihood. Label smoothing keeps it finite for separable classes."""
    weights_by_class = sample_weight * (1 - is_positive), sample_weight * is_positive
    negative_total, positive_total = (weights.sum() for weights in weights_by_class)
    if not negative_total or not positive_total:
        return Calibration.certain(positive_total > 0)
    target = np.where(
        is_positive,
        (positive_total + 1) / (positive_total + 2),
        1 / (negative_total + 2),
    )
    negative_median, positive_median = (
        np.quantile(scores, 0.5, weights=weights, method="inverted_cdf").item()
        for weights in weights_by_class
    )

    scales = [
        fraction * (abs(positive_median - negative_median) or 1) for fraction in SCALES
    ]
    fits = [
        (
            *_fit_curve(
                np.arcsinh((scores - negative_median) / scale), target, sample_weight
            ),
            scale,
        )
        for scale in scales
    ]
    _, coefficients, scale = min(fits)
    return Calibration(negative_median, scale, *coefficients)


def _fit_curve(
    values: np.ndarray, target: np.ndarray, sample_weight: np.ndarray
) -> tuple[float, list[float]]:
    """Fit a logistic regression by Newton's method and return ``(loss, [slope, intercept])``."""
    features = np.stack([values, np.ones(len(values))])

    def log_loss(coefficients: np.ndarray) -> float:
        return sample_weight @ (
            np.logaddexp(0, coefficients @ features)
            - target * (coefficients @ features)
        )

    coefficients, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > _CONVERGENCE_TOLERANCE:
        probabilities = _sigmoid(coefficients @ features)
        hessian = (
            features * sample_weight * probabilities * (1 - probabilities)
        ) @ features.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(
            hessian, features @ (sample_weight * (target - probabilities))
        )
        while (
            log_loss(coefficients + step) >= log_loss(coefficients)
            and np.abs(step).max() > _CONVERGENCE_TOLERANCE
        ):
            step /= 2
        coefficients += step
    return log_loss(coefficients), coefficients.tolist()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)
