"""Distributed support-vector regression with an RBF kernel.

The exact problem needs the full kernel matrix. This module instead uses the Nystroem approximation with a
configurable number of landmark rows (Williams and Seeger, 2001), and minimises the epsilon-insensitive loss
over all rows by iteratively reweighted least squares. In each pass, tasks compute partial sums of a small
linear system, Spark aggregates them, and the driver solves the system to update the weights.
"""

import logging
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkspread.models import LABEL, PREDICTION
from sparkspread.models.metrics import with_null_predictions
from sparkspread.operators.sampling import stable_sample
from sparkspread.operators.scaling import measure_scales, standardise

# Serialise the basis by value in task closures, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANDMARKS = 128
MAX_PASSES = 50
RELATIVE_TOLERANCE = 1e-3

_MIN_EIGENVALUE = 1e-8
_MIN_GAP = 1e-3
# Any step under twice the distance to the quadratic bound's minimum still descends, and longer steps save passes.
_OVER_RELAXATION_FACTOR = 1.8

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Svr:
    """SVR hyperparameters: penalty, epsilon-tube half-width, number of landmarks and iteration limit.

    More `landmarks` approximate the exact kernel better, but the cost per row grows quadratically.
    """

    c: float = 0.1
    epsilon: float = 0.1
    landmarks: int = LANDMARKS
    max_passes: int = MAX_PASSES


class SvrFit(NamedTuple):
    """Predictions and convergence diagnostics."""

    predictions: DataFrame
    passes: int
    converged: bool


@dataclass(frozen=True)
class _RadialBasis:
    """Maps points to features whose dot products approximate the kernel, with an intercept column appended."""

    landmarks: np.ndarray
    whitening: np.ndarray

    @classmethod
    def around(cls, landmarks: np.ndarray) -> "_RadialBasis":
        eigenvalues, eigenvectors = np.linalg.eigh(_rbf_kernel(landmarks, landmarks))
        is_significant = eigenvalues > _MIN_EIGENVALUE
        return cls(
            landmarks,
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]),
        )

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [_rbf_kernel(points, self.landmarks) @ self.whitening, np.ones(len(points))]
        )


def _rbf_kernel(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute the pairwise kernel exp(-gamma * squared distance), with gamma = 1 / number of features."""
    sq_distances = (
        np.square(x).sum(axis=1)[:, None] - 2 * x @ y.T + np.square(y).sum(axis=1)
    )
    return np.exp(sq_distances / -x.shape[1])


def _build_reweighted_system(
    scaled_df: DataFrame, basis: _RadialBasis, weights: np.ndarray, epsilon: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the matrix and right-hand side of the loss's quadratic upper bound at `weights`, and the loss itself.

    The loss is half the sum of the distances to both edges of the epsilon tube, minus epsilon. Each distance
    is bounded above by the quadratic that is tangent to it at the current fit.
    """
    n_weights = len(weights)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_weights * n_weights + n_weights + 1)
        for batch in batches:
            *feature_cols, label = (column.to_numpy() for column in batch.columns)
            design = basis(np.column_stack(feature_cols))
            fitted = design @ weights
            tube_edges = np.stack([label - epsilon, label + epsilon])
            irls_weights = 0.5 / np.maximum(np.abs(tube_edges - fitted), _MIN_GAP)
            loss = np.maximum(np.abs(label - fitted) - epsilon, 0).sum()
            matrix = (design.T * irls_weights.sum(axis=0)) @ design
            sums += np.concatenate(
                [
                    matrix.ravel(),
                    design.T @ (irls_weights * tube_edges).sum(axis=0),
                    [loss],
                ]
            )
        yield pa.record_batch({"position": np.arange(len(sums)), "share": sums})

    partial_sums_df = scaled_df.mapInArrow(
        compute_partial_sums, "position bigint, share double"
    )
    totals = (
        partial_sums_df.groupBy("position")
        .agg(F.sum("share").alias("total"))
        .toArrow()
        .sort_by("position")
    )
    sums = totals["total"].to_numpy()
    return (
        sums[: n_weights * n_weights].reshape(n_weights, n_weights),
        sums[n_weights * n_weights : -1],
        sums[-1],
    )


def _fit_weights(
    scaled_df: DataFrame, basis: _RadialBasis, setting: Svr
) -> tuple[np.ndarray, int, bool]:
    """Return the fitted weights, the number of passes and whether the objective converged."""
    is_penalised = np.append(np.ones(basis.whitening.shape[1]), 0.0)
    weights = np.zeros_like(is_penalised)
    prev_objective = np.inf
    for n_passes in range(1, setting.max_passes + 1):
        matrix, rhs, loss = _build_reweighted_system(
            scaled_df, basis, weights, setting.epsilon
        )
        objective = 0.5 * is_penalised @ np.square(weights) + setting.c * loss
        minimiser = np.linalg.solve(
            np.diag(is_penalised) + setting.c * matrix, setting.c * rhs
        )
        weights = weights + _OVER_RELAXATION_FACTOR * (minimiser - weights)
        if prev_objective - objective <= RELATIVE_TOLERANCE * objective:
            return weights, n_passes, True
        prev_objective = objective
    _log.warning(
        "Support-vector regression has not converged within %d passes.",
        setting.max_passes,
    )
    return weights, setting.max_passes, False


def fit_svr(
    training: DataFrame, rows: DataFrame, features: Sequence[str], setting: Svr = Svr()
) -> SvrFit:
    """Fit an RBF-kernel SVR on `training` and score `rows`. `training` must have a `row_id` column.

    The features and the cost label are standardised first. With costs in the millions of euros, a penalty
    as small as `c` would otherwise produce a constant model.
    """
    scales = measure_scales(training, [*features, LABEL])
    scaled_df = standardise(training, scales)
    landmarks = stable_sample(scaled_df, setting.landmarks).select(*features).collect()
    if not landmarks:
        return SvrFit(with_null_predictions(rows), 0, False)
    basis = _RadialBasis.around(np.array(landmarks))
    weights, n_passes, converged = _fit_weights(
        scaled_df.select(*features, LABEL), basis, setting
    )

    @F.arrow_udf("double")
    def score(*feature_cols: pa.Array) -> pa.Array:
        return pa.array(basis(np.column_stack(feature_cols)) @ weights)

    scores = score(*(scales[name].standardise(F.col(name)) for name in features))
    return SvrFit(
        rows.withColumn(PREDICTION, scales[LABEL].restore(scores)), n_passes, converged
    )


def predict_svr(
    training: DataFrame, rows: DataFrame, features: Sequence[str], setting: Svr = Svr()
) -> DataFrame:
    """Run `fit_svr` and return only the predictions."""
    return fit_svr(training, rows, features, setting).predictions
