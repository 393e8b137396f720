"""Train many random forests or boosted models at once, in shared passes over pre-partitioned rows.

Spark ML makes one pass per level of every tree of every model, so a grid of 84 settings, five folds and 500 rounds
would need over a million passes. However, rows with the same bin in every feature (a cell) follow the same path in
every tree, and their count and total cost are sufficient statistics. One pass thus serves several trees of all models:

1. Each shard holds a contiguous range of cells and aggregates the count and cost of its sampled rows per cell.
2. These histograms are shuffled to the tasks that hold the models, which sum them and grow their next trees.

Splits, minimum leaf sizes and leaf values are therefore based on all sampled rows, matching the standard algorithm
for any number of shards. Task memory scales with the number of non-empty cells, which is bounded by the feature bins.

Unless sampling masks are supplied, rows are sampled for each tree by hashing the row key, seed and tree number.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict
from functools import partial
from itertools import count, pairwise, product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle

from sparkspread.models.settings import Boosting, Forest
from sparkspread.models.shallow_trees import TreeBatch, Cuts
from sparkspread.models.tree_shapes import Trees, grow, summed

ROUNDS_PER_PASS = 20

# A pass runs fewer rounds if the histograms sent to one task would otherwise exceed this many cells.
CELLS_PER_PASS = 4_000_000

# Target for models times cells per task. Splitting stops once each sample has enough tasks to use all cores.
CELLS_PER_TASK = 500_000

# Target for trees times cells in each batch of boosted trees grown together.
CELLS_PER_BATCH = 1_000_000

TURNS_PER_CHECKPOINT = 8

# Approximate number of shard totals merged at each node of the tree aggregation.
FAN_IN = 16

# CDF of Poisson(1), the number of times a row appears in a bootstrap sample.
_POISSON_CDF = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))

# Costs are rounded to multiples of this step so that their sum does not depend on summation order.
_QUANTIZATION_STEP = 2.0**-10

Ensemble = Forest | Boosting


class Shard(NamedTuple):
    """A subset of the training rows. `codes` holds the sorted distinct cell codes, and `cells` indexes it per row.

    If non-empty, `draws` is a bitmask with one bit per row and tree, set when the row is sampled for that tree.
    """

    number: int
    keys: np.ndarray
    folds: np.ndarray
    costs: np.ndarray
    codes: np.ndarray
    cells: np.ndarray
    draws: np.ndarray


class ModelGroup(NamedTuple):
    """The models assigned to one task, their current per-cell predictions and, if retained, their merged trees."""

    models: np.ndarray
    predictions: np.ndarray
    added: list[tuple[Trees, np.ndarray]]


def draw_row_uniforms(keys: np.ndarray, tree_numbers: np.ndarray) -> np.ndarray:
    """Draw a uniform value in [0, 1) for each tree and row, using SplitMix64 seeded with the row key."""
    state = keys + (tree_numbers[:, None].astype(np.uint64) + np.uint64(1)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state = (state ^ state >> np.uint64(shift)) * np.uint64(multiplier)
    return (state >> np.uint64(11)) / 2.0**53


def _aggregation_depth(shards: RDD) -> int:
    return max(1, math.ceil(math.log(shards.getNumPartitions(), FAN_IN)))


def sum_shards(totals: RDD) -> np.ndarray:
    """Sum the per-shard arrays with a tree reduction whose depth is derived from `FAN_IN`."""
    return totals.treeReduce(np.add, _aggregation_depth(totals))


def _is_boosted(models: np.ndarray) -> bool:
    return "learning_rate" in models.dtype.names


def encode_cells(bins: np.ndarray) -> np.ndarray:
    """Encode each row's bins as a single sortable value."""
    return np.ascontiguousarray(bins.T).view(f"V{len(bins)}").ravel()


def _compute_sample_counts(
    shard: Shard, tree_no: int, fraction: float | None
) -> np.ndarray:
    if shard.draws.size:
        return shard.draws[:, tree_no // 8] >> tree_no % 8 & 1
    (uniforms,) = draw_row_uniforms(shard.keys, np.array([tree_no]))
    return (
        np.searchsorted(_POISSON_CDF, uniforms)
        if fraction is None
        else uniforms < fraction
    )


def _histograms(
    shard: Shard, samples: np.ndarray, tree_numbers: range
) -> Iterator[tuple[int, tuple]]:
    """Yield each sample's row counts and cost sums per tree and cell, excluding its held-out fold."""
    shape = (max(shard.folds.max(), samples["fold"].max()) + 1, len(shard.codes))
    flat_idx = np.ravel_multi_index((shard.folds, shard.cells), shape)
    costs = np.rint(shard.costs / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
    fractions = (
        samples["row_fraction"].tolist()
        if "row_fraction" in samples.dtype.names
        else [None] * len(samples)
    )
    for fraction in set(fractions):
        by_fold = np.empty((2, len(tree_numbers), *shape))
        for tree_idx, tree_no in enumerate(tree_numbers):
            sample_counts = 1.0 * _compute_sample_counts(shard, tree_no, fraction)
            for histogram, row_values in zip(
                by_fold[:, tree_idx], (sample_counts, sample_counts * costs)
            ):
                histogram[:] = np.bincount(
                    flat_idx, row_values, histogram.size
                ).reshape(shape)
        totals = by_fold.sum(axis=2)
        for sample_id, fold in enumerate(samples["fold"]):
            if fractions[sample_id] == fraction:
                weights, sums = totals - by_fold[:, :, fold]
                yield sample_id, (
                    shard.number,
                    weights.astype(np.min_scalar_type(int(weights.max()))),
                    sums,
                )


def _sum_histograms(
    histograms: Iterable[tuple], spans: dict[int, slice], n_trees: int, n_cells: int
) -> np.ndarray:
    """Merge one sample's shard histograms into total row counts and costs per tree and cell."""
    totals = np.zeros((n_trees, 2, n_cells))
    for shard_id, weights, costs in histograms:
        totals[:, 0, spans[shard_id]] += weights
        totals[:, 1, spans[shard_id]] += costs
    return totals


def _sample_feature_mask(
    models: np.ndarray, tree_no: int, n_features: int
) -> np.ndarray:
    order = np.random.default_rng(tree_no).permutation(n_features)
    return (
        order
        < np.maximum(1, (models["column_fraction"] * n_features).astype(int))[:, None]
    )


def _iter_model_batches(
    models: np.ndarray, tree_no: int, n_cells: int
) -> Iterator[np.ndarray]:
    """Yield the indices of unfinished models, in batches that share the same feature subset."""
    unfinished = models["n_trees"] > tree_no
    for fraction in np.unique(models["column_fraction"][unfinished]):
        indices = np.flatnonzero(unfinished & (models["column_fraction"] == fraction))
        yield from np.array_split(
            indices,
            min(len(indices), math.ceil(len(indices) * n_cells / CELLS_PER_BATCH)),
        )


def _add_boosting_tree(
    team: ModelGroup,
    cuts: Cuts,
    tree_no: int,
    weights: np.ndarray,
    means: np.ndarray,
    keep_trees: bool,
) -> None:
    """Add a tree to each unfinished model, fitted to its residuals against the per-cell mean costs."""
    like_spark_ml = team.models["like_spark_ml"].any()
    for batch in _iter_model_batches(team.models, tree_no, len(weights)):
        models = team.models[batch]
        residuals = np.empty((len(batch), len(weights)))
        for model_idx, model_residuals in zip(batch, residuals):
            np.subtract(means, team.predictions[model_idx], out=model_residuals)
        limits = (
            _sample_feature_mask(models, tree_no, len(cuts.bins)),
            models["max_depth"],
            models["min_leaf"],
        )
        trees, leaves, totals = cuts.grow(
            TreeBatch(
                weights, residuals, *limits, keep_trees, centred=not like_spark_ml
            )
        )
        learning_rates = np.where(
            like_spark_ml and tree_no == 0, 1, models["learning_rate"]
        )
        values = trees.values(totals, models["min_leaf"], learning_rates)
        for model_idx, model_leaves in zip(batch, leaves):
            team.predictions[model_idx] += values.take(model_leaves)
        if keep_trees:
            team.added.append((trees, values))


def _add_forest_tree(
    team: ModelGroup,
    cuts: Cuts,
    tree_no: int,
    weights: np.ndarray,
    means: np.ndarray,
    keep_trees: bool,
) -> None:
    """Add one shared tree to all unfinished forests, truncated to each forest's maximum depth."""
    unfinished = np.flatnonzero(team.models["n_trees"] > tree_no)
    models = team.models[unfinished]
    feature_mask = np.ones((1, len(cuts.bins)), bool)
    cell_stats = (weights[None], means[None] - models["intercept"][0])
    min_leaf = models["min_leaf"][:1]
    trees = grow(
        cuts.bins, *cell_stats, feature_mask, models["max_depth"][:1], min_leaf
    )
    values = trees.values(
        trees.totals(trees.leaves(cuts.bins), *cell_stats), min_leaf, np.ones(1)
    )
    for depth, nodes in enumerate(trees.descend(cuts.bins)):
        at_max_depth = unfinished[
            np.minimum(models["max_depth"], len(trees.growing)) == depth
        ]
        team.predictions[at_max_depth] += (
            values.take(nodes) / team.models["n_trees"][at_max_depth, None]
        )
    if keep_trees:
        team.added.append((trees, values))


def _train_group_pass(
    pair: tuple[ModelGroup, list[tuple]],
    cuts: Broadcast,
    spans: dict[int, slice],
    tree_numbers: range,
    keep_trees: bool,
) -> ModelGroup:
    """Grow a model group's trees for one pass from its sample's histograms, and update its predictions."""
    group, histograms = pair
    group = ModelGroup(group.models, group.predictions.copy(), list(group.added))
    local_cuts = cloudpickle.loads(cuts.value)
    totals = _sum_histograms(
        histograms, spans, len(tree_numbers), group.predictions.shape[1]
    )
    add_trees = partial(
        _add_boosting_tree if _is_boosted(group.models) else _add_forest_tree,
        group,
        local_cuts,
    )
    for tree_no, (weights, costs) in zip(
        range(tree_numbers.start, group.models["n_trees"].max(initial=0)), totals
    ):
        add_trees(tree_no, weights, costs / np.maximum(weights, 1), keep_trees)
    return group._replace(added=summed(group.added, local_cuts.bins.max(axis=1)))


def _assign_model_groups(
    models: pd.DataFrame, n_cells: int, n_cores: int
) -> list[np.ndarray]:
    """Assign models to groups, slowest first. Groups map to samples round-robin, and some may be empty.

    Forests are grouped by minimum leaf size and fold, and boosted models by the number of features they use.
    """
    sort_columns = [name for name in ("column_fraction", "max_depth") if name in models]
    ordered = models.sort_values(sort_columns, ascending=False, kind="stable")
    by_sample = ordered.groupby("sample")
    if "rounds" in models:
        max_models = by_sample.size().max()
        target_groups = max(
            min(n_cores, max_models * n_cells / CELLS_PER_TASK),
            n_cores / by_sample.ngroups,
        )
        buckets = (
            by_sample.cumcount()
            * min(max_models, math.ceil(target_groups))
            // max_models
        )
    else:
        buckets = ordered.groupby("min_leaf").ngroup()
    group_ids = (buckets * by_sample.ngroups + ordered["sample"]).to_numpy()
    records = ordered.to_records(index=False)
    return [
        np.asarray(records[group_ids == group_id])
        for group_id in range((buckets.max() + 1) * by_sample.ngroups)
    ]


class EnsembleTrainer:
    """Trains one model per setting and fold, in that order, each on the rows of all other folds.

    `shards` are contiguous ranges of the rows sorted by cell. Each model is initialized to its mean training cost.
    With `like_spark_ml`, boosting does not shrink the first tree and splits before empty bins, not at their midpoint.
    """

    def __init__(
        self,
        shards: RDD,
        settings: Sequence[Ensemble],
        folds: Sequence[int],
        like_spark_ml: bool = False,
    ):
        rows = (
            {"model": i, "fold": fold, **asdict(setting)}
            for i, (setting, fold) in enumerate(product(settings, folds))
        )
        self._models = models = pd.DataFrame(rows).assign(like_spark_ml=like_spark_ml)
        self._shards = shards
        held_out_folds = np.array(folds)[:, None]
        sc = shards.context

        def count_and_sum(shard: Shard) -> np.ndarray:
            return (shard.folds != held_out_folds) @ np.column_stack(
                (np.ones(len(shard.costs)), shard.costs)
            )

        n_rows, total = sum_shards(shards.map(count_and_sum)).T
        self.intercepts = models["intercept"] = np.tile(
            total / np.maximum(n_rows, 1), len(settings)
        )
        models["n_trees"] = models["rounds" if "rounds" in models else "n_trees"]
        sample_keys = [name for name in ("fold", "row_fraction") if name in models]
        models["sample"] = models.groupby(sample_keys, sort=False).ngroup()
        self._samples = models[sample_keys].drop_duplicates().to_records(index=False)

        shard_codes = shards.map(
            lambda shard: (shard.number, shard.codes)
        ).collectAsMap()
        codes = np.unique(np.concatenate(list(shard_codes.values())))
        starts = {
            shard_id: int(np.searchsorted(codes, cell_codes[0]))
            for shard_id, cell_codes in shard_codes.items()
        }
        self._spans = {
            shard_id: slice(start, start + len(shard_codes[shard_id]))
            for shard_id, start in starts.items()
        }
        self._n_cells = n_cells = len(codes)
        # A plain broadcast would pickle the class by reference, and executors may not have this package installed.
        self._cuts = sc.broadcast(
            cloudpickle.dumps(Cuts(codes.view(np.uint8).reshape(n_cells, -1).T.copy()))
        )
        assignments = _assign_model_groups(models, n_cells, sc.defaultParallelism)
        self._teams = sc.parallelize(assignments, len(assignments)).map(
            lambda group_models: ModelGroup(
                group_models, np.tile(group_models["intercept"][:, None], n_cells), []
            )
        )

    def run(
        self, rounds_per_turn: int = ROUNDS_PER_PASS, keep_trees: bool = True
    ) -> list[tuple[Trees, np.ndarray]]:
        """Train all models. With `keep_trees`, return trees and node values equivalent to the sum of the fitted trees.

        The result never has more nodes than one tree over all bin combinations, regardless of tree count and depth.
        """
        rounds = max(1, min(rounds_per_turn, CELLS_PER_PASS // self._n_cells))
        n_samples = len(self._samples)
        n_trees = int(self._models["n_trees"].max())
        train_pass = partial(
            _train_group_pass, cuts=self._cuts, spans=self._spans, keep_trees=keep_trees
        )
        for pass_no, bounds in zip(
            count(1), pairwise([*range(0, n_trees, rounds), n_trees])
        ):
            tree_numbers = range(*bounds)
            previous = self._teams
            histograms = self._shards.flatMap(
                partial(_histograms, samples=self._samples, tree_numbers=tree_numbers)
            )
            by_sample = histograms.partitionBy(n_samples, int).values().glom()
            # Each sample's histograms are written to the shuffle once and read by all of its model groups.
            by_group = previous.context.union(
                [by_sample] * (previous.getNumPartitions() // n_samples)
            )
            updated = previous.zip(by_group).map(
                partial(train_pass, tree_numbers=tree_numbers)
            )
            self._teams = updated.persist(StorageLevel.MEMORY_AND_DISK)
            if pass_no % TURNS_PER_CHECKPOINT == 0:
                self._teams.checkpoint()
            self._teams.count()
            previous.unpersist()
            by_sample.cleanShuffleDependencies(blocking=True)
        return self._teams.flatMap(lambda team: team.added).collect()

    def held_out_errors(self, power: int) -> np.ndarray:
        """Return each model's mean of `abs(error) ** power` on its held-out fold, or NaN if the fold is empty."""
        n_models, spans = len(self._models), self._spans

        def count_and_sum(
            shards: Iterable[Shard], groups: Iterable[ModelGroup]
        ) -> np.ndarray:
            (shard,), sums = shards, np.zeros((2, n_models))
            for models, predictions, _ in groups:
                held_out = np.isin(shard.folds, models["fold"][:1])
                costs = shard.costs[held_out]
                cells = shard.cells[held_out]
                for model_id, model_predictions in zip(models["model"], predictions):
                    sums[:, model_id] = (
                        len(costs),
                        (np.abs(costs - model_predictions.take(cells)) ** power).sum(),
                    )
            return sums

        def split_by_shard(team: ModelGroup) -> Iterator[tuple[int, ModelGroup]]:
            return (
                (shard_id, ModelGroup(team.models, team.predictions[:, span], []))
                for shard_id, span in spans.items()
            )

        keyed_shards = self._shards.keyBy(lambda shard: shard.number)
        cogrouped = keyed_shards.cogroup(
            self._teams.flatMap(split_by_shard), keyed_shards.getNumPartitions()
        ).values()
        n_rows, total = sum_shards(cogrouped.map(lambda pair: count_and_sum(*pair)))
        return total / np.where(n_rows > 0, n_rows, np.nan)

    def release(self) -> None:
        """Unpersist the cached model predictions to free executor memory."""
        self._teams.unpersist()
