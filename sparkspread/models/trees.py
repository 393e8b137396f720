"""Regression trees, random forests and gradient-boosted trees that match Spark ML's.

Spark ML scans all rows for every level of every boosted tree. For large tables, `ensembles` grows the same trees
instead, using Spark ML's split thresholds and row samples. The results can differ only when splits tie exactly on
gain, where Spark ML's choice depends on floating-point rounding.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import Regressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.models import LABEL
from sparkspread.models.metrics import with_null_predictions
from sparkspread.models.search import TreeModel, fit_subsampled_boosting
from sparkspread.models.settings import MAX_BINS, Boosting, Forest, Tree
from sparkspread.runtime import run_concurrently, materialize
from sparkspread.sources.tables import path_exists
from sparkspread.study import SEED

# Minimum row count at which boosted models are trained from cell histograms instead of one scan per tree level.
HISTOGRAM_ROWS = 100_000

# Spark ML samples about 10,000 rows for its thresholds, missing a value of this frequency with probability 1e-13.
_MIN_VALUE_FREQUENCY = 0.003
_SAMPLE_ROWS = 1_000
_MAX_DEPTH_TREE = Tree(max_depth=30)

TreeParams = Tree | Forest | Boosting


@dataclass(frozen=True)
class PipelineTreeModel:
    """Adapts a Spark ML pipeline model to the `TreeModel` interface."""

    pipeline: PipelineModel

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a `prediction` column to `rows`, which must contain the feature columns."""
        return self.pipeline.transform(rows).drop("features")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder."""
        self.pipeline.save(folder)


def build_regressor(setting: TreeParams) -> Regressor:
    """Build the Spark ML estimator for `setting`. It reads the `features` vector column."""
    return setting.algorithm(
        labelCol=LABEL, maxBins=MAX_BINS, seed=SEED, **setting.parameters()
    )


def build_assembler(features: Sequence[str]) -> VectorAssembler:
    """Build an assembler that combines the given columns into the `features` vector column."""
    return VectorAssembler(inputCols=list(features), outputCol="features")


def repartition_deterministically(
    training: DataFrame, features: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition and sort by the keys and other non-double columns, since Spark ML samples by row position.

    A fit runs hundreds of short jobs, so small tables get few partitions: 5 for 25,000 rows, 1,000 for 1e9.
    """
    n_partitions = max(2, math.ceil(math.sqrt(n_rows / 1_000)))
    keys = [name for name, dtype in training.dtypes if dtype != "double"]
    return materialize(
        training.repartition(n_partitions, *keys)
        .sortWithinPartitions(*keys)
        .select(*features, LABEL)
    )


def _fit_pipeline(
    laid_out: DataFrame, features: Sequence[str], setting: TreeParams
) -> PipelineModel:
    return Pipeline(stages=[build_assembler(features), build_regressor(setting)]).fit(
        laid_out
    )


def _collect_low_cardinality_values(
    laid_out: DataFrame, candidates: Sequence[str], n_rows: int
) -> dict[str, list[float]]:
    """Return the sorted distinct values of each feature that has fewer than `MAX_BINS` values and no rare ones."""
    if not candidates:
        return {}
    grouped = laid_out.groupBy(
        *(F.col(name).cast("double").alias(name) for name in candidates)
    )
    unpivoted_df = grouped.agg(F.count("*").alias("_rows")).unpivot(
        "_rows", list(candidates), "feature", "value"
    )
    counts_df = unpivoted_df.groupBy("feature", "value").agg(
        F.sum("_rows").alias("count")
    )
    frequent_df = counts_df.filter(F.col("count") >= _MIN_VALUE_FREQUENCY * n_rows)
    summaries = (
        frequent_df.groupBy("feature")
        .agg(F.sort_array(F.collect_list("value")), F.sum("count"))
        .collect()
    )
    return {
        name: values
        for name, values, n_covered in summaries
        if n_covered == n_rows and len(values) < MAX_BINS
    }


def _extract_feature_thresholds(
    laid_out: DataFrame, feature: str, sample_values: Sequence[float]
) -> list[float]:
    """Extract a feature's split thresholds by fitting a tree to noise, which makes it use every one of them.

    Each level scans all rows. Adding the quantile rank within `sample_values` to the noise keeps the tree balanced
    instead of splitting near the ends of the range. This changes only the order in which thresholds are used.
    """
    quantiles = np.quantile(
        np.array(sample_values, float), np.arange(1, MAX_BINS) / MAX_BINS
    )
    label = sum(
        ((F.col(feature) > quantile).cast("int") for quantile in quantiles.tolist()),
        F.rand(SEED),
    )
    tree = _fit_pipeline(
        laid_out.select(feature, label.alias(LABEL)), [feature], _MAX_DEPTH_TREE
    ).stages[-1]
    return sorted(map(float, re.findall(r"<= (\S+)\)", tree.toDebugString)))


def _find_split_thresholds(
    laid_out: DataFrame, features: Sequence[str], n_rows: int
) -> dict[str, list[float]]:
    """Return the candidate split thresholds that Spark ML would use for each feature."""
    samples = dict(zip(features, zip(*laid_out.select(*features).head(_SAMPLE_ROWS))))
    low_cardinality = _collect_low_cardinality_values(
        laid_out,
        [name for name in features if len(set(samples[name])) < MAX_BINS],
        n_rows,
    )

    def get_thresholds(name: str) -> list[float]:
        if name in low_cardinality:
            return [(low + high) / 2 for low, high in pairwise(low_cardinality[name])]
        return _extract_feature_thresholds(laid_out, name, samples[name])

    return dict(
        zip(
            features,
            run_concurrently(
                laid_out.sparkSession,
                [partial(get_thresholds, name) for name in features],
            ),
        )
    )


def fit_trees(
    training: DataFrame, features: Sequence[str], setting: TreeParams
) -> PipelineTreeModel | TreeModel:
    """Fit a tree model that can be saved and can score any DataFrame with the feature columns."""
    n_rows = training.count()
    partitioned_df = repartition_deterministically(training, features, n_rows)
    # Spark ML subsamples columns per node and `ensembles` per tree, so their models differ under column subsampling.
    if (
        n_rows < HISTOGRAM_ROWS
        or not isinstance(setting, Boosting)
        or setting.column_fraction < 1
    ):
        return PipelineTreeModel(_fit_pipeline(partitioned_df, features, setting))
    # Spark ML samples rows for tree n (1-based) with the same random sequence as `rand(SEED + n)`.
    row_masks = [
        F.rand(SEED + tree_no) < setting.row_fraction
        for tree_no in range(1, setting.rounds + 1)
    ]
    return fit_subsampled_boosting(
        partitioned_df,
        n_rows,
        _find_split_thresholds(partitioned_df, features, n_rows),
        row_masks,
        setting,
    )


def load_trees(spark: SparkSession, folder: str) -> PipelineTreeModel | TreeModel:
    """Load a saved model produced by `fit_trees`."""
    if path_exists(spark, f"{folder}/trees"):
        return TreeModel.load(spark, folder)
    return PipelineTreeModel(PipelineModel.load(folder))


def predict_trees(
    training: DataFrame, rows: DataFrame, features: Sequence[str], setting: TreeParams
) -> DataFrame:
    """Fit the tree model configured by `setting` and score `rows`. Predictions are null if `training` is empty."""
    if training.isEmpty():
        return with_null_predictions(rows)
    return fit_trees(training, features, setting).predict(rows)
