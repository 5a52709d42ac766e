"""Logistic regression for small datasets, with a Gaussian prior centred on given coefficients."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Fit MAP coefficients, intercept first, to targets in [0, 1] weighted by ``counts``.

    ``pull`` is the precision of the prior, i.e. the L2 regularisation strength. Coefficients that
    the data does not constrain keep their prior values.
    """
    features = features.reshape(len(targets), len(prior) - 1)
    design = np.column_stack([np.ones(len(targets)), features])

    def loss(coefficients: np.ndarray) -> float:
        log_odds = design @ coefficients
        log_loss = counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return log_loss + pull / 2 * np.sum((coefficients - prior) ** 2)

    coefficients = prior.astype(float)
    for _ in range(100):
        probs = sigmoid(design @ coefficients)
        gradient = design.T @ (counts * (probs - targets)) + pull * (
            coefficients - prior
        )
        hessian = design.T * (counts * probs * (1 - probs)) @ design
        step = np.linalg.solve(hessian + pull * np.eye(len(prior)), gradient)
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients = coefficients - step
        if np.abs(step).max() < 1e-8:
            break
    return coefficients


def probability(features: Sequence[Column], coefficients: Sequence[float]) -> Column:
    intercept, *weights = map(float, coefficients)
    terms = (
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))
