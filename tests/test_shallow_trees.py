"""Test trees built with histogram subtraction against trees that scan every row at every level."""

import numpy as np
import pytest

from sparkspread.models import ensembles
from sparkspread.models.search import TreeModel, search_trees
from sparkspread.models.shallow_trees import TreeBatch, Cuts
from sparkspread.models.tree_shapes import grow
from sparkspread.models.trees import Boosting


def _generate_binned_plant_months(rng, n_rows):
    """Generate binned features: energy, year, month, month index, four one-hot technology flags, and a constant."""
    energy, month, technology = rng.integers(0, [[64], [24], [4]], (3, n_rows))
    one_hot_flags = [technology == code for code in range(4)]
    return np.array(
        [energy, month // 12, month % 12, month, *one_hot_flags, 0 * month], np.uint8
    )


@pytest.mark.parametrize("n_rows", [1, 70, 3_000])
@pytest.mark.parametrize("noise", [0, 500])
@pytest.mark.parametrize("for_new_rows", [True, False])
def test_histogram_subtraction_matches_full_scan_trees(n_rows, noise, for_new_rows):
    rng = np.random.default_rng(n_rows)
    bins = _generate_binned_plant_months(rng, n_rows)
    weights = rng.poisson(1, n_rows).astype(float)
    targets = (
        100.1 * (bins[0] // 8) * bins[4]
        + 900.7 * bins[1]
        + rng.normal(0, noise, (5, n_rows))
    )
    feature_mask = rng.random((5, len(bins))) < np.array([[1], [1], [0.6], [0.3], [0]])
    constraints = (feature_mask, np.array([9, 7, 7, 3, 3]), np.array([1, 20, 3, 1, 1]))
    tree_weights = np.tile(weights, (5, 1))
    expected = grow(bins, tree_weights, targets, *constraints)
    trees, leaves, node_totals = Cuts(bins).grow(
        TreeBatch(weights, targets, *constraints, for_new_rows)
    )
    assert np.array_equal(leaves, expected.leaves(bins))
    assert np.array_equal(node_totals, expected.totals(leaves, tree_weights, targets))
    eval_bins = _generate_binned_plant_months(rng, 5_000) if for_new_rows else bins
    assert np.array_equal(trees.leaves(eval_bins), expected.leaves(eval_bins))


def test_each_level_scans_at_most_half_of_rows_with_one_histogram_per_feature_bundle(
    monkeypatch,
):
    rng = np.random.default_rng(2)
    row_counts = []
    original_totals = Cuts._totals
    bins = _generate_binned_plant_months(rng, 4_000)

    def spy_totals(cuts, node, *args):
        row_counts.append(len(node))
        return original_totals(cuts, node, *args)

    monkeypatch.setattr(Cuts, "_totals", spy_totals)
    cuts = Cuts(bins)
    constraints = (np.ones((1, len(bins)), bool), np.array([6]), np.array([20]))
    cuts.grow(TreeBatch(np.ones(4_000), rng.normal(bins[:1]), *constraints))
    assert len(cuts._bundles) == 3 and 0 < max(row_counts) <= 2_000


@pytest.mark.parametrize(
    "features, n_combinations", [([1, 3], 24), ([2, 4, 5], 24 * 4), ([0, 6], 64 * 4)]
)
@pytest.mark.parametrize("noise", [0, 500])
def test_rows_with_identical_selected_features_are_preaggregated(
    monkeypatch, features, n_combinations, noise
):
    rng = np.random.default_rng(3)
    row_counts = []
    original_totals = Cuts._totals
    bins = _generate_binned_plant_months(rng, 20_000)
    weights = rng.poisson(1, (1, 20_000)).astype(float)
    targets = rng.normal(100.1 * (bins[:1] // 8) * bins[4] + 900.7 * bins[1], noise)
    constraints = (
        np.isin(np.arange(len(bins)), features)[None],
        np.array([9]),
        np.array([20]),
    )

    def spy_totals(cuts, node, *args):
        row_counts.append(len(node))
        return original_totals(cuts, node, *args)

    monkeypatch.setattr(Cuts, "_totals", spy_totals)
    trees, leaves, node_totals = Cuts(bins).grow(
        TreeBatch(weights[0], targets, *constraints)
    )
    expected = grow(bins, weights, targets, *constraints)
    assert 0 < max(row_counts) < n_combinations
    assert np.array_equal(trees.threshold, expected.threshold) and np.array_equal(
        leaves, expected.leaves(bins)
    )
    assert np.array_equal(node_totals, expected.totals(leaves, weights, targets))


def test_model_tuned_with_only_histogram_subtraction_predicts_unseen_rows_after_reload(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(ensembles, "grow", None)
    columns = (
        "id AS row_id",
        "id % 4 AS a",
        "if(id % 4 < 2, -10, -50) AS cost",
        "int(id % 5 + 1) AS fold_no",
    )
    folds_df = spark.range(200).selectExpr(*columns)
    unseen_df = spark.range(-5, 10, 14).toDF("a")
    search = search_trees(
        folds_df, folds_df, ["a"], [], [Boosting(rounds=2, learning_rate=1.0)], "mse"
    )
    search.model.save(spark, output_dir)
    assert dict(
        TreeModel.load(spark, output_dir).predict(unseen_df).collect()
    ) == pytest.approx({-5: -10, 9: -50})
