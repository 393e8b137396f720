"""Test that grid search does not collect histograms to the driver."""

import numpy as np
import pytest

from sparkspread.models import search as searching
from sparkspread.models.search import search_trees
from sparkspread.models.tree_shapes import grow, summed
from sparkspread.models.trees import Boosting, Forest
from tests.traffic import recording_stages


def _measure_collected_bytes(spark, setting):
    """Return the bytes sent to the driver by a search over 4,096 cells, with 390 KB of histograms per tree."""
    columns = (
        "id AS row_id",
        "id % 64 AS a",
        "id div 64 AS b",
        "-(id % 997) AS cost",
        "int(id % 5 + 1) AS fold_no",
    )
    folds_df = spark.range(4_096).selectExpr(*columns)
    with recording_stages(spark) as stages:
        search_trees(folds_df, folds_df, ["a", "b"], [], [setting], "mae")
    return sum(stage.result_bytes for stage in stages)


def test_few_cells_are_duplicated_across_shards(spark):
    folds_df = spark.range(5_000).selectExpr(
        "id AS row_id", "id % 50 AS a", "-id AS cost", "int(id % 5 + 1) AS fold_no"
    )
    shards = searching._shards(
        folds_df, ["row_id"], {"a": list(range(49))}, 12
    ).collect()
    assert sum(len(shard.costs) for shard in shards) == 5_000
    assert sum(len(shard.codes) for shard in shards) < 50 + 12


def test_extra_boosting_rounds_collect_only_their_trees(spark):
    baseline_bytes, extended_bytes = (
        _measure_collected_bytes(spark, Boosting(rounds=rounds, max_depth=2))
        for rounds in (2, 12)
    )
    assert extended_bytes - baseline_bytes < 100_000


def test_boosting_histograms_are_not_collected(spark):
    assert _measure_collected_bytes(spark, Boosting(rounds=20, max_depth=2)) < 2_000_000


def test_forest_histograms_are_not_collected(spark):
    assert _measure_collected_bytes(spark, Forest(n_trees=20, max_depth=2)) < 2_000_000


@pytest.mark.parametrize("n_bins", [(24, 6, 13), (1, 256, 2), (1, 1, 1)])
def test_merged_tree_matches_ensemble_predictions_including_unseen_bins(n_bins):
    rng, n_trees = np.random.default_rng(7), 40
    bins = rng.integers(0, np.array(n_bins)[:, None], (3, 900)).astype(np.uint8)
    weights_and_targets = (
        1.0 * rng.poisson(1, (n_trees, 900)),
        rng.normal(size=(n_trees, 900)),
    )
    ones = np.ones(n_trees)
    trees = grow(
        bins,
        *weights_and_targets,
        np.ones((n_trees, 3), bool),
        np.full(n_trees, 19),
        ones,
    )
    values = trees.values(
        trees.totals(trees.leaves(bins), *weights_and_targets), ones, ones
    )
    ((merged_tree, merged_values),) = summed([(trees, values)], bins.max(axis=1))
    assert len(merged_values) < len(values) / 4
    for rows in (bins, rng.integers(0, 40, (3, 5_000), np.uint8)):
        assert merged_values.take(merged_tree.leaves(rows))[0] == pytest.approx(
            values.take(trees.leaves(rows)).sum(axis=0)
        )


def test_skewed_rows_are_sharded_evenly_without_collecting(spark):
    columns = (
        "id AS row_id",
        "greatest(id % 100 - 90, 0) AS a",
        "-id AS cost",
        "int(id % 5 + 1) AS fold_no",
    )
    folds_df = spark.range(100_000).selectExpr(*columns)
    collected_bytes = []
    for n_shards in (10, 100):
        with recording_stages(spark) as stages:
            shards = searching._shards(
                folds_df, ["row_id"], {"a": list(range(9))}, n_shards
            )
        collected_bytes.append(sum(stage.result_bytes for stage in stages))
        shard_sizes = shards.map(lambda shard: len(shard.costs)).collect()
        assert (
            sum(shard_sizes) == 100_000 and max(shard_sizes) < 1.2 * 100_000 / n_shards
        )
    assert collected_bytes[1] - collected_bytes[0] < 500_000
