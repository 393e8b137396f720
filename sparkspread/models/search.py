"""Cross-validated grid search over random forests or boosted trees, and the resulting fitted model.

Rows are binned and partitioned into shards once. All settings and folds are then trained together in the shared
passes of `ensembles`, and the best setting is refitted in the same way. Each task reads one shard at a time.
"""

import math
import pickle
import sys
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.models import LABEL, PREDICTION, ensembles, shallow_trees, tree_shapes
from sparkspread.models.ensembles import (
    FAN_IN,
    ROUNDS_PER_PASS,
    Ensemble,
    Shard,
    EnsembleTrainer,
    encode_cells,
)
from sparkspread.models.metrics import with_null_predictions
from sparkspread.models.settings import MAX_BINS, Boosting, Forest
from sparkspread.models.tree_shapes import Trees
from sparkspread.operators.sampling import FOLDS, ROW_ID
from sparkspread.runtime import collect_bounded, materialize, create_small_dataframe
from sparkspread.study import SEED

# Pickle the tree modules by value into task closures, so executors do not need this package installed.
for _module in (ensembles, shallow_trees, tree_shapes, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

MIN_SHARDS = 4
SHARD_ROWS = 16_384

# Limit on collected value counts, well above the number of log-scale buckets and calendar months combined.
MAX_COUNTED_VALUES = 1_000_000

_NO_FOLD = 0
_ERROR_POWERS = {"mae": 1, "mse": 2}
_STEPS_PER_DOUBLING = 64
_FIRST_STEP = 1e-6


@dataclass(frozen=True)
class TreeModel:
    """An additive tree ensemble over binned features. `intercept` is None if the training set was empty."""

    edges: dict[str, list[float]]
    intercept: float | None
    parts: list[tuple[Trees, np.ndarray]]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column to `df`, which must contain the feature columns."""
        if self.intercept is None:
            return with_null_predictions(df)
        edges = list(self.edges.values())
        intercept = self.intercept
        parts = self.parts

        @F.arrow_udf("double")
        def score(*features: pa.Array) -> pa.Array:
            bins = _bin_features(features, edges)
            return pa.array(
                intercept
                + sum(sum(values.take(trees.leaves(bins))) for trees, values in parts)
            )

        return df.withColumn(
            PREDICTION, score(*(F.col(name).cast("double") for name in self.edges))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as two Parquet tables in a new folder."""
        features = [
            (index, *feature, self.intercept)
            for index, feature in enumerate(self.edges.items())
        ]
        schema = "number int, name string, edges array<double>, intercept double"
        create_small_dataframe(spark, features, schema).write.parquet(
            f"{folder}/features"
        )
        trees = [
            (index, values, *structure)
            for index, (structure, values) in enumerate(self.parts)
        ]
        schema = "number int, node_values array<double>, " + ", ".join(
            f"`{name}` array<int>" for name in Trees._fields
        )
        create_small_dataframe(spark, trees, schema).write.parquet(f"{folder}/trees")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "TreeModel":
        """Load a model written by `save`."""
        features, trees = (
            spark.read.parquet(f"{folder}/{name}").toArrow().sort_by("number")
            for name in ("features", "trees")
        )
        arrays = (
            [field.values.to_numpy() for field in row]
            for row in zip(*trees.drop("number").columns)
        )
        edges = dict(zip(features["name"].to_pylist(), features["edges"].to_pylist()))
        return TreeModel(
            edges,
            features["intercept"][0].as_py(),
            [(Trees(*structure), values) for values, *structure in arrays],
        )


@dataclass(frozen=True)
class SearchResult:
    """The cross-validated error of each setting, the best setting, its refitted model and that model's predictions."""

    scores: dict[Ensemble, float | None]
    best: Ensemble
    model: TreeModel
    predictions: DataFrame


def search_trees(
    train_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[str],
    continuous: Sequence[str],
    settings: Sequence[Ensemble],
    metric: str,
    keys: Sequence[str] = ROW_ID,
    rounds_per_turn: int = ROUNDS_PER_PASS,
) -> SearchResult:
    """Cross-validate settings of one model type on the same folds, refit the best on all folds and score `test_df`.

    `train_df` must have a `fold_no` column and be unique on `keys`. Each feature is discretized into at most
    `MAX_BINS` bins. `metric` is `mae` or `mse`, and ties go to the earlier setting.
    """
    n_rows = train_df.count()
    if n_rows == 0:
        empty_model = TreeModel(dict.fromkeys(features, []), None, [])
        return SearchResult(
            dict.fromkeys(settings),
            settings[0],
            empty_model,
            empty_model.predict(test_df),
        )
    edges = compute_bin_edges(train_df, features, continuous)
    n_shards = shard_count(n_rows)
    shards = _shards(train_df, keys, edges, n_shards).cache()

    cv_trainer = EnsembleTrainer(shards, settings, range(1, FOLDS + 1))
    cv_trainer.run(rounds_per_turn, keep_trees=False)
    errors = np.nanmean(
        cv_trainer.held_out_errors(_ERROR_POWERS[metric]).reshape(-1, FOLDS), axis=1
    )
    cv_trainer.release()
    scores = dict(zip(settings, errors.tolist()))
    best = min(settings, key=scores.get)

    trainer = EnsembleTrainer(shards, [best], [_NO_FOLD])
    weight = 1 / best.n_trees if isinstance(best, Forest) else 1
    parts = [(trees, values * weight) for trees, values in trainer.run(rounds_per_turn)]
    trainer.release()
    shards.unpersist()
    model = TreeModel(edges, float(trainer.intercepts[0]), parts)
    return SearchResult(scores, best, model, model.predict(test_df))


def fit_subsampled_boosting(
    train_df: DataFrame,
    n_rows: int,
    edges: dict[str, list[float]],
    masks: Sequence[Column],
    setting: Boosting,
) -> TreeModel:
    """Fit Spark ML-style boosted trees on a materialized `train_df`. `masks` has one row sampling mask per tree."""
    indexed_df = train_df.withColumns(
        {"position": F.monotonically_increasing_id(), "fold_no": F.lit(1)}
    )
    shards = _shards(
        indexed_df, ["position"], edges, shard_count(n_rows), masks
    ).cache()
    trainer = EnsembleTrainer(shards, [setting], [_NO_FOLD], like_spark_ml=True)
    parts = trainer.run()
    trainer.release()
    shards.unpersist()
    return TreeModel(edges, float(trainer.intercepts[0]), parts)


def shard_count(n_rows: int) -> int:
    """Choose a shard count that balances parallelism against aggregation overhead: 4 for 2,500 rows, 8 for 25,000."""
    return max(
        MIN_SHARDS, math.ceil(math.sqrt(n_rows) / 20), math.ceil(n_rows / SHARD_ROWS)
    )


def compute_bin_edges(
    train_df: DataFrame, features: Sequence[str], continuous: Sequence[str]
) -> dict[str, list[float]]:
    """Compute the upper edges of each feature's bins, excluding the last bin.

    Edges come from exact counts rather than a sample, so they are deterministic. `continuous` features are counted
    in log-scale buckets with a relative width of about 1%, which leaves a few thousand counts to collect.
    """
    value = F.col("value")
    bucket = F.signum(value) * F.ceil(
        _STEPS_PER_DOUBLING * F.log2(1 + F.abs(value) / _FIRST_STEP)
    )
    long_df = train_df.unpivot(
        [],
        [F.col(name).cast("double").alias(name) for name in features],
        "feature",
        "value",
    )
    grouped = long_df.groupBy(
        "feature", F.when(F.col("feature").isin(*continuous), bucket).otherwise(value)
    )
    counts_df = grouped.agg(F.max(value).alias("top"), F.count("*").alias("n_rows"))
    counts = collect_bounded(
        counts_df,
        MAX_COUNTED_VALUES,
        "values in features that are not declared continuous",
    )
    return {
        name: _choose_weighted_edges(
            *np.array(
                sorted((row.top, row.n_rows) for row in counts if row.feature == name)
            ).T
        ).tolist()
        for name in features
    }


def _choose_weighted_edges(upper_bounds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Balance sqrt(count * width) across bins. Equal-frequency bins would be too coarse in the sparse, costly tail."""
    if len(upper_bounds) <= MAX_BINS:
        return upper_bounds[:-1]
    cum_weights = np.cumsum(np.sqrt(counts * np.abs(upper_bounds)))
    return np.unique(
        upper_bounds[
            np.searchsorted(
                cum_weights, cum_weights[-1] * np.arange(1, MAX_BINS) / MAX_BINS
            )
        ]
    )


def _bin_features(
    features: Iterable[Sequence[float]], edges: list[list[float]]
) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(bin_edges, values)
            for bin_edges, values in zip(edges, features)
        ],
        np.uint8,
    )


def _decode_cells(cells: pa.Array | pa.ChunkedArray, n_features: int) -> np.ndarray:
    """Decode a column of cell codes into per-feature bin indices."""
    return (
        np.frombuffer(b"".join(cells.to_numpy(zero_copy_only=False)), np.uint8)
        .reshape(-1, n_features)
        .T
    )


def _row_sort_keys(bins: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Build sort keys that order rows by cell, then by hashed key."""
    return encode_cells(
        np.vstack((bins, keys.astype(">u8").view(np.uint8).reshape(-1, 8).T))
    )


def _compute_shard_boundaries(
    keyed_df: DataFrame, n_features: int, n_shards: int
) -> np.ndarray:
    """Compute the shards' range boundaries. Hashed keys are uniform within a cell, so per-cell counts suffice."""
    cell_counts = keyed_df.groupBy("cell").count().toArrow().sort_by("cell")
    counts = cell_counts["count"].to_numpy()
    starts = counts.cumsum() - counts
    ranks = counts.sum() * np.arange(1, n_shards) // n_shards
    cells = np.searchsorted(starts, ranks, "right") - 1
    return _row_sort_keys(
        _decode_cells(cell_counts["cell"], n_features)[:, cells],
        (ranks - starts[cells]) / counts[cells] * 2.0**64,
    )


def _pack_flags(flags: Sequence[Column]) -> Column:
    """Pack flags into bytes, lowest bit first. Uses a UDF, as an expression over 100 flags exceeds codegen limits."""

    @F.arrow_udf("binary")
    def pack_bits(*columns: pa.Array) -> pa.Array:
        bits = np.packbits(
            [column.to_numpy(zero_copy_only=False) for column in columns],
            axis=0,
            bitorder="little",
        )
        return pa.array(encode_cells(bits).tolist(), pa.binary())

    return pack_bits(*flags) if flags else F.lit(b"")


def _shards(
    df: DataFrame,
    keys: Sequence[str],
    edges: dict[str, list[float]],
    n_shards: int,
    masks: Sequence[Column] = (),
) -> RDD:
    """Range-partition rows by cell into evenly sized shards, as an RDD so their arrays can be cached across passes.

    Few cells span multiple shards, so the per-shard histograms together are barely larger than the merged histogram.
    """
    bin_edges = list(edges.values())

    @F.arrow_udf("binary")
    def assign_cell(*features: pa.Array) -> pa.Array:
        return pa.array(
            encode_cells(_bin_features(features, bin_edges)).tolist(), pa.binary()
        )

    cell = assign_cell(*(F.col(name).cast("double") for name in edges)).alias("cell")
    bitmask = _pack_flags(masks).alias("draws")
    keyed_df = materialize(
        df.select(
            cell, F.xxhash64(F.lit(SEED), *keys).alias("key"), "fold_no", LABEL, bitmask
        )
    )
    boundaries = _compute_shard_boundaries(keyed_df, len(bin_edges), n_shards)

    @F.arrow_udf("int")
    def assign_shard(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                boundaries,
                _row_sort_keys(_decode_cells(cells, len(bin_edges)), hashes.to_numpy()),
            ),
            pa.int32(),
        )

    def serialize_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        codes, cells = np.unique(
            encode_cells(_decode_cells(table["cell"], len(bin_edges))),
            return_inverse=True,
        )
        hashes, folds, costs = (
            table[name].to_numpy() for name in ("key", "fold_no", LABEL)
        )
        arrays = (
            hashes.astype(np.uint64),
            folds.astype(np.uint8),
            costs.astype(float),
            codes,
            cells.astype(np.int32),
        )
        bits = np.frombuffer(b"".join(table["draws"].to_numpy()), np.uint8).reshape(
            len(table), -1
        )
        return pa.table(
            {"arrays": [pickle.dumps((table["shard"][0].as_py(), *arrays, bits))]}
        )

    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_shards, n_cores * math.ceil(n_shards / FAN_IN / n_cores))
    by_shard = (
        keyed_df.withColumn("shard", assign_shard("cell", "key"))
        .repartitionById(n_tasks, "shard")
        .groupBy("shard")
    )
    return materialize(by_shard.applyInArrow(serialize_shard, "arrays binary")).rdd.map(
        lambda row: Shard(*pickle.loads(row[0]))
    )
