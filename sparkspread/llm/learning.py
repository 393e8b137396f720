"""Size-limited training samples and lightweight optimisers for model fitting."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.llm.words import sanitize_text

NEWTON_STEPS = 25

# Maximum fraction of a sample's byte budget that a single text may use.
_MAX_BUDGET_FRACTION = 1 / 100


def sample_labels(
    labels: DataFrame, id_column: str, label_column: str, rows_per_class: int
) -> DataFrame:
    """Return a deterministic stratified sample with columns `id`, `label` and `weight`, and a broadcast hint.

    The weights restore the original class proportions. Labels other than 0 and 1 are ignored, and an id with both
    labels is treated as 1.
    """
    valid_df = labels.filter(
        F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()
    )
    deduped_df = valid_df.groupBy(F.col(id_column).alias("id")).agg(
        F.max(label_column).cast("int").alias("label")
    )
    class_counts = dict(deduped_df.groupBy("label").count().collect())
    negatives_df, positives_df = (
        deduped_df.filter(F.col("label") == label)
        .orderBy(F.xxhash64("id"))
        .limit(rows_per_class)
        .withColumn(
            "weight", F.lit(max(class_counts.get(label, 0) / rows_per_class, 1.0))
        )
        for label in (0, 1)
    )
    return F.broadcast(negatives_df.union(positives_df))


def limit_by_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Limit a small `sample` to `max_bytes` of text, taking rows in a deterministic order without truncating them."""
    size = F.octet_length("text")
    valid_df = sample.withColumn("text", sanitize_text("text")).filter(
        size <= max_bytes * _MAX_BUDGET_FRACTION
    )
    window = Window.orderBy(F.xxhash64("id"), "text").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        valid_df.withColumn("spent", F.sum(size).over(window))
        .filter(F.col("spent") <= max_bytes)
        .drop("spent")
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class Logistic:
    """A fitted logistic regression model."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of class 1 for each row. Each result is independent of the other rows in the batch."""
        return (features * self.weights).sum(axis=1) + self.intercept


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 1.0
) -> Logistic:
    """Fit an L2-regularised logistic regression using Newton's method.

    The objective is the weighted log-loss plus `penalty` times half the sum of the squared coefficients.
    """
    design = np.column_stack((features, np.ones(len(labels))))
    weights = weights * len(weights) / max(weights.sum(), 1e-9)
    ridge = np.append(np.full(features.shape[1], penalty), 1e-2)
    params = np.zeros(design.shape[1])

    def loss(coefficients: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, (1 - 2 * labels) * (design @ coefficients))
            + ridge @ coefficients**2 / 2
        )

    for _ in range(NEWTON_STEPS):
        probs = sigmoid(design @ params)
        hessian = (design.T * (weights * probs * (1 - probs))) @ design + np.diag(ridge)
        step = np.linalg.solve(
            hessian, design.T @ (weights * (probs - labels)) + ridge * params
        )
        if np.abs(step).max() < 1e-4:
            break
        while loss(params - step) > loss(params):
            step /= 2
        params -= step
    return Logistic(params[:-1], float(params[-1]))


def descend(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial: np.ndarray,
    n_steps: int,
    lr: float,
) -> np.ndarray:
    """Minimise a function using Adam (Kingma and Ba, 2015).

    The learning rate `lr` decays linearly towards zero over the second half of the steps.
    """
    params = initial.copy()
    first_moment = np.zeros_like(initial)
    second_moment = np.zeros_like(initial)
    for step in range(1, n_steps + 1):
        grad = grad_fn(params)
        first_moment = 0.7 * first_moment + 0.3 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        direction = (
            first_moment
            / (1 - 0.7**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
        )
        params -= lr * min(1, 2 * (1 - (step - 1) / n_steps)) * direction
    return params
