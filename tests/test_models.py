"""Test each model against a brute-force reference implementation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkspread.models import ensembles
from sparkspread.models import search as searching
from sparkspread.models.ensembles import draw_row_uniforms
from sparkspread.models.linear import predict_linear
from sparkspread.models.metrics import summarize_errors
from sparkspread.models.nearest import predict_nearest
from sparkspread.models.search import TreeModel, search_trees
from sparkspread.models.svr import Svr, fit_svr, predict_svr
from sparkspread.models.tree_shapes import grow
from sparkspread.models.trees import Boosting, Forest, predict_trees
from sparkspread.operators.sampling import assign_shuffled_folds
from sparkspread.runtime import create_small_dataframe
from tests.compare import assert_rows_equal

FEATURES = ["a", "b", "c"]


def _table(spark, points, costs):
    rows = [
        (row_id, *map(float, point), int(cost))
        for row_id, (point, cost) in enumerate(zip(points, costs))
    ]
    return create_small_dataframe(
        spark, rows, "row_id bigint, a double, b double, c double, cost bigint"
    )


def _predictions(df):
    return np.array([row.prediction for row in df.orderBy("row_id").collect()])


@pytest.fixture
def stepped():
    """Return continuous, categorical and binary features, and costs that are a noisy step function of all three."""
    rng = np.random.default_rng(5)
    points = np.column_stack(
        [rng.uniform(0, 100, 400), rng.integers(0, 4, 400), rng.integers(0, 2, 400)]
    )
    costs = (
        -1_000 * (points[:, 0] > 40) * (1 + points[:, 1] % 2)
        - 500 * points[:, 2]
        + rng.normal(0, 30, 400)
    )
    return points, costs.round()


@pytest.mark.parametrize(
    "shape", ["independent", "collinear", "constant", "two rows", "one row"]
)
def test_linear_model_matches_minimum_norm_least_squares(spark, shape):
    rng = np.random.default_rng(4)
    points, unseen = rng.integers(
        [201_701, 1, 0], [201_813, 9, 500_000], (2, 60, 3)
    ).astype(float)
    if shape == "collinear":
        points[:, 2] = 1_000 * points[:, 1]
    if shape == "constant":
        points[:, 0] = 201_801
    points = points[: {"two rows": 2, "one row": 1}.get(shape)]
    costs = rng.integers(-(10**7), 0, len(points))
    coefficients = np.linalg.lstsq(
        points - points.mean(axis=0), costs - costs.mean(), rcond=1e-12
    )[0]
    actual = predict_linear(
        _table(spark, points, costs), _table(spark, unseen, [0] * 60), FEATURES
    )
    assert _predictions(actual) == pytest.approx(
        costs.mean() + (unseen - points.mean(axis=0)) @ coefficients, rel=1e-7
    )


def test_equidistant_neighbours_tie_exactly(spark):
    training = _table(
        spark,
        [(0, 0, 100.3), (0, 0, 100.1), (0, 0, 0.3), (0, 0, 0.1)][::-1],
        [-1, -2, -3, -4],
    )
    result = predict_nearest(
        training, _table(spark, [(0, 0, 0.2), (0, 0, 100.2)], [0, 0]), FEATURES, k=1
    )
    assert_rows_equal(result.select("prediction", "reach"), [(-1.0, 0.1), (-3.0, 0.1)])


def _reference_svr(points, targets, c, epsilon):
    """Solve the SVR dual by coordinate descent and return in-sample predictions.

    The intercept is the Lagrange multiplier that constrains the weights to sum to 0.
    """
    kernel = np.exp(-np.square(points[:, None] - points[None]).mean(axis=2)) + 1
    weights, intercept = np.zeros(len(points)), 0.0
    for _ in range(500):
        for row in range(len(points)):
            partial_residual = (
                targets[row]
                - intercept
                - kernel[row] @ weights
                + kernel[row, row] * weights[row]
            )
            weights[row] = np.sign(partial_residual) * min(
                max(abs(partial_residual) - epsilon, 0) / kernel[row, row], c
            )
        intercept += weights.sum()
    return kernel @ weights + intercept


def test_svr_approximates_exact_solution(spark, stepped):
    points, costs = stepped
    df = _table(spark, points, costs)
    actual = (_predictions(predict_svr(df, df, FEATURES)) - costs.mean()) / costs.std()
    standardized = [
        (values - values.mean(axis=0)) / values.std(axis=0)
        for values in (points, costs)
    ]
    assert (
        np.abs(actual - _reference_svr(*standardized, c=0.1, epsilon=0.1)).mean() < 0.02
    )


def test_svr_reports_non_convergence_at_max_passes(spark, stepped):
    df = _table(spark, *stepped)
    assert fit_svr(df, df, FEATURES, Svr(landmarks=8, max_passes=2))[1:] == (2, False)


def test_higher_precision_distinguishes_close_neighbours(spark):
    training = _table(spark, [(0, 0, 0.001), (0, 0, 0.004)], [-1, -2])
    query = _table(spark, [(0, 0, 0.003)], [0])
    assert (
        predict_nearest(training, query, FEATURES, k=1, decimals=3).first().prediction
        == -2
    )


def _reference_tree_predictions(
    points, targets, weights, depth, min_leaf, split_weights=None
):
    """Return in-sample tree predictions, using an exhaustive split search on rows weighted by `split_weights`."""
    split_weights = weights if split_weights is None else split_weights

    def squared_error(mask):
        return split_weights[mask] @ np.square(
            targets[mask] - np.average(targets[mask], weights=split_weights[mask])
        )

    def get_thresholds(values):
        distinct = np.unique(values[split_weights > 0])
        return (distinct[:-1] + distinct[1:] - 1) // 2

    splits = (
        [
            values <= threshold
            for values in points.T
            for threshold in get_thresholds(values)
        ]
        if depth
        else []
    )
    splits = [
        left
        for left in splits
        if min(split_weights[left].sum(), split_weights[~left].sum()) >= min_leaf
    ]
    predictions = np.full(len(targets), np.average(targets, weights=weights))
    if splits:
        left = min(splits, key=lambda mask: squared_error(mask) + squared_error(~mask))
        for mask in (left, ~left):
            child_args = (
                points[mask],
                targets[mask],
                weights[mask],
                depth - 1,
                min_leaf,
                split_weights[mask],
            )
            predictions[mask] = _reference_tree_predictions(*child_args)
    return predictions


def test_batched_tree_training_matches_recursive_reference(stepped):
    points = stepped[0].round()
    targets = stepped[1] + np.random.default_rng(1).random(400)
    bins = points.T.astype(np.uint8)
    weights = np.random.default_rng(6).poisson(1, (3, 400)).astype(float)
    feature_masks = np.array([[1, 1, 1], [1, 0, 1], [0, 1, 0]], bool)
    depths = np.array([5, 4, 1])
    min_leaf = np.array([1, 25, 3])
    trees = grow(
        bins, weights, np.tile(targets, (3, 1)), feature_masks, depths, min_leaf
    )
    leaves = trees.leaves(bins)
    actual = trees.values(trees.totals(leaves, weights, targets), min_leaf, np.ones(3))[
        leaves
    ]
    for i, in_bag in enumerate(weights > 0):
        expected = _reference_tree_predictions(
            points[:, feature_masks[i]], targets, weights[i], depths[i], min_leaf[i]
        )
        assert actual[i, in_bag] == pytest.approx(expected[in_bag])


@pytest.fixture
def study(spark, stepped):
    """Return a DataFrame with binned features and CV folds, plus arrays of its points, costs, folds and hashed keys."""
    points = stepped[0] // [10, 1, 1]
    costs = stepped[1]
    cv_df = assign_shuffled_folds(_table(spark, points, costs))
    folds, keys = np.array(
        cv_df.orderBy("row_id")
        .select("fold_no", F.xxhash64(F.lit(42), "row_id"))
        .collect()
    ).T
    return cv_df, points, costs, folds, keys.copy()


def _reference_boosting_cv_error(study, setting):
    """Return the cross-validated MAE of a row-level reference implementation of gradient boosting."""
    _, points, costs, folds, keys = study
    errors = []
    for fold in range(1, 6):
        fitted = np.full(len(costs), costs[folds != fold].mean())
        for uniforms in draw_row_uniforms(
            keys.view(np.uint64), np.arange(setting.rounds)
        ):
            weights = 1.0 * ((uniforms < setting.row_fraction) & (folds != fold))
            update = _reference_tree_predictions(
                points, costs - fitted, weights, setting.max_depth, setting.min_leaf
            )
            fitted += setting.learning_rate * update
        errors.append(np.abs(costs - fitted)[folds == fold].mean())
    return np.mean(errors)


@pytest.mark.parametrize(
    "usable", [[False, True, False], [True, True, False], [False, False, False]]
)
def test_leaf_lookup_by_bin_matches_per_row_traversal(usable):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 64, (3, 500), np.uint8)
    targets = rng.normal(size=(2, 500))
    trees = grow(
        bins,
        np.ones((2, 500)),
        targets,
        np.array([usable] * 2),
        np.array([5, 2]),
        np.ones(2),
    )
    for rows in (bins, rng.integers(0, 256, (3, 2_000), np.uint8), bins[:, :0]):
        *_, expected_leaves = trees.descend(rows)
        assert np.array_equal(trees.leaves(rows), expected_leaves)


@pytest.mark.parametrize("n_shards", [1, 9])
def test_sum_shards_counts_each_shard_once_at_any_aggregation_depth(
    spark, monkeypatch, n_shards
):
    monkeypatch.setattr(ensembles, "FAN_IN", 2)
    totals = spark.sparkContext.parallelize(list(np.eye(n_shards)), n_shards)
    assert ensembles.sum_shards(totals).tolist() == [1] * n_shards


def test_sampling_is_independent_per_row_and_tree():
    sampled = draw_row_uniforms(np.arange(20_000, dtype=np.uint64), np.arange(2)) < 0.7
    assert [*sampled.mean(axis=1), sampled.all(axis=0).mean()] == pytest.approx(
        [0.7, 0.7, 0.49], abs=0.015
    )


@pytest.mark.parametrize("min_leaf", [1, 30])
def test_grid_search_matches_row_level_boosting(study, min_leaf):
    setting = Boosting(rounds=4, learning_rate=0.5, max_depth=2, min_leaf=min_leaf)
    search = search_trees(
        study[0], study[0], FEATURES, [], [setting], "mae", rounds_per_turn=1
    )
    assert search.scores[setting] == pytest.approx(
        _reference_boosting_cv_error(study, setting)
    )


def test_forests_match_full_data_reference_for_each_min_leaf(study):
    cv_df, points, costs, folds, keys = study
    bootstrap_weights = np.searchsorted(
        ensembles._POISSON_CDF, draw_row_uniforms(keys.view(np.uint64), np.arange(3))
    )

    def fit_predict(setting, fold):
        preds = [
            _reference_tree_predictions(
                points, costs, w * (folds != fold), 3, setting.min_leaf
            )
            for w in bootstrap_weights
        ]
        return np.mean(preds, axis=0)

    grid = [
        Forest(n_trees=3, max_depth=3, min_leaf=min_leaf) for min_leaf in (1, 3, 40)
    ]
    search = search_trees(cv_df, cv_df, FEATURES, [], grid, "mae")
    for setting in grid:
        errors = [
            np.abs(costs - fit_predict(setting, fold))[folds == fold].mean()
            for fold in range(1, 6)
        ]
        assert search.scores[setting] == pytest.approx(np.mean(errors))
    assert _predictions(search.predictions) == pytest.approx(
        fit_predict(search.best, 0)
    )


def test_grid_search_matches_reference_boosting_on_single_and_multiple_shards(
    study, monkeypatch
):
    grid = [
        Boosting(rounds=12, learning_rate=rate, max_depth=depth, min_leaf=1)
        for rate, depth in ((0.05, 2), (0.1, 3))
    ]
    expected = [_reference_boosting_cv_error(study, setting) for setting in grid]
    multi_shard = search_trees(study[0], study[0], FEATURES, [], grid, "mae")
    assert list(multi_shard.scores.values()) == pytest.approx(expected)
    monkeypatch.setattr(searching, "shard_count", lambda _: 1)
    single_shard = search_trees(
        study[0], study[0], FEATURES, [], grid, "mae", rounds_per_turn=5
    )
    assert list(single_shard.scores.values()) == pytest.approx(expected)


def test_truncated_large_forest_matches_standalone_small_forest(study):
    small = Forest(n_trees=12, max_depth=2)
    large = Forest(n_trees=32, max_depth=6)
    combined, standalone = (
        search_trees(study[0], study[0], FEATURES, [], grid, "mae")
        for grid in ([small, large], [small])
    )
    assert combined.scores[small] == pytest.approx(standalone.scores[small])


@pytest.mark.parametrize(
    "setting",
    [Forest(n_trees=20, max_depth=2), Boosting(rounds=3)],
    ids=["forest", "boosting"],
)
def test_predictions_stay_in_target_range_with_fewer_rows_than_shards(spark, setting):
    df = _table(spark, [(1, 0, 0), (2, 0, 0)], [-100, -110])
    search = search_trees(
        assign_shuffled_folds(df), df, FEATURES, ["a"], [setting], "mae"
    )
    assert all(-110 <= value <= -100 for value in _predictions(search.predictions))


def test_shard_count_bounds_rows_per_shard():
    for n_rows in (10, 2_500, 10**6, 10**10):
        assert n_rows / searching.shard_count(n_rows) <= min(
            n_rows / 4, searching.SHARD_ROWS
        )


@pytest.mark.parametrize(
    "grid",
    [
        [Forest(n_trees=10, max_depth=1), Forest(n_trees=10, max_depth=5)],
        [
            Boosting(rounds=9, learning_rate=0.5, max_depth=depth, min_leaf=5)
            for depth in (1, 5)
        ],
    ],
    ids=["forest", "boosting"],
)
def test_best_model_is_accurate_and_predicts_identically_after_reload(
    spark, stepped, grid, output_dir
):
    df = _table(spark, *stepped)
    cv_df = assign_shuffled_folds(df.filter("row_id >= 50"))
    test_df = df.filter("row_id < 50")
    search = search_trees(
        cv_df, test_df, FEATURES, ["a"], grid, "mse", rounds_per_turn=3
    )
    assert search.best == grid[1]
    assert search.predictions.columns == [*test_df.columns, "prediction"]
    assert summarize_errors(search.predictions).first().mae < 0.2 * stepped[1].std()
    search.model.save(spark, output_dir)
    reloaded = TreeModel.load(spark, output_dir).predict(test_df)
    assert _predictions(reloaded).tolist() == _predictions(search.predictions).tolist()


def test_tree_predictions_are_independent_of_partitioning(spark, stepped):
    df = _table(spark, *stepped)
    setting = Boosting(rounds=4, max_depth=3, column_fraction=0.6)
    coalesced = df.coalesce(1)
    repartitioned = df.repartition(5, "a")
    fitted = [
        predict_trees(train, df, FEATURES, setting)
        for train in (coalesced, repartitioned)
    ]
    searches = [
        search_trees(
            assign_shuffled_folds(train), df, FEATURES, ["a"], [setting], "mse"
        )
        for train in (coalesced, repartitioned)
    ]
    assert _predictions(fitted[0]).tolist() == _predictions(fitted[1]).tolist()
    assert (
        _predictions(searches[0].predictions).tolist()
        == _predictions(searches[1].predictions).tolist()
    )
