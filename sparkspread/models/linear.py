"""Ordinary least squares regression, fitted with a single aggregation over the training rows."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.models import LABEL, PREDICTION
from sparkspread.models.metrics import with_null_predictions
from sparkspread.operators.statistics import varies

# Eigenvalues of the feature correlation matrix at or below this threshold are treated as rounding noise.
_COLLINEARITY_TOLERANCE = 1e-10


def _solve_min_norm(covariance: np.ndarray, label_covariance: np.ndarray) -> np.ndarray:
    """Solve the normal equations, returning the minimum-norm solution if the system is rank-deficient.

    Collinearity is detected on the correlation matrix because feature scales differ by many orders of magnitude.
    """
    stddevs = np.sqrt(np.diag(covariance))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    eigenvectors = eigenvectors / stddevs[:, None]
    nonzero = eigenvalues > _COLLINEARITY_TOLERANCE
    solution = eigenvectors[:, nonzero] @ (
        eigenvectors[:, nonzero].T @ label_covariance / eigenvalues[nonzero]
    )
    null_space, _ = np.linalg.qr(eigenvectors[:, ~nonzero])
    return solution - null_space @ (null_space.T @ solution)


def predict_linear(
    training: DataFrame, rows: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Fit an unregularized linear model with an intercept and score `rows`. Only summary statistics are collected."""
    columns = [F.col(name).cast("double") for name in (*features, LABEL)]
    means, is_varying, covariance = training.agg(
        F.array(*map(F.avg, columns)),
        F.array(*map(varies, columns[:-1])),
        F.array(
            *(F.array(*(F.covar_pop(a, b) for b in columns)) for a in columns[:-1])
        ),
    ).first()
    if means[-1] is None:
        return with_null_predictions(rows)
    varying_idx = np.flatnonzero(is_varying)
    covariance = np.array(covariance)
    coefficients = _solve_min_norm(
        covariance[np.ix_(varying_idx, varying_idx)], covariance[varying_idx, -1]
    )
    terms = (
        (columns[index] - means[index]) * float(weight)
        for index, weight in zip(varying_idx, coefficients)
    )
    return rows.withColumn(PREDICTION, sum(terms, F.lit(means[-1])))
