"""Hyperparameters for regression trees, random forests and gradient-boosted trees."""

from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)

# Maximum number of bins used to discretize a continuous feature when searching for splits.
MAX_BINS = 64

# Costs contain rare spikes. A minimum leaf size keeps boosted trees from overfitting to these outliers.
BOOSTED_MIN_LEAF = 20


@dataclass(frozen=True)
class Tree:
    """Hyperparameters for a single squared-error regression tree."""

    max_depth: int = 10

    algorithm: ClassVar = DecisionTreeRegressor

    def parameters(self) -> dict[str, Any]:
        """Return the equivalent Spark ML estimator parameters."""
        return {"maxDepth": self.max_depth}


@dataclass(frozen=True)
class Forest:
    """Hyperparameters for a random forest that averages trees trained on bootstrap samples with all features."""

    n_trees: int = 500
    max_depth: int = 10
    min_leaf: int = 1

    algorithm: ClassVar = RandomForestRegressor

    def parameters(self) -> dict[str, Any]:
        """Return the equivalent Spark ML estimator parameters."""
        return {
            "numTrees": self.n_trees,
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf,
            "featureSubsetStrategy": "all",
        }


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for squared-error gradient boosting with per-tree row and column subsampling."""

    rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int = 6
    row_fraction: float = 0.7
    column_fraction: float = 1.0
    min_leaf: int = BOOSTED_MIN_LEAF

    algorithm: ClassVar = GBTRegressor

    def parameters(self) -> dict[str, Any]:
        """Return the equivalent Spark ML estimator parameters."""
        return {
            "maxIter": self.rounds,
            # Spark ML fits each tree to twice the residual, so halve the step size to match the learning rate.
            "stepSize": self.learning_rate / 2,
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf,
            "subsamplingRate": self.row_fraction,
            "featureSubsetStrategy": str(float(self.column_fraction)),
        }
