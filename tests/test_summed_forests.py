"""Tests that the size of the model returned by grid search is bounded by bin count, not tree count."""

import pytest

from sparkspread.models import ensembles
from sparkspread.models.search import TreeModel, search_trees
from sparkspread.models.trees import Forest
from tests.traffic import recording_stages


def _make_folds_df(spark):
    columns = (
        "id AS row_id",
        "id % 32 AS a",
        "id div 32 AS b",
        "-(id % 97) AS cost",
        "int(id % 5 + 1) AS fold_no",
    )
    return spark.range(1_024).selectExpr(*columns)


def test_forest_merged_in_batches_and_reloaded_matches_unmerged_predictions(
    spark, monkeypatch, output_dir
):
    folds_df = _make_folds_df(spark)
    grid = [Forest(n_trees=6, max_depth=19)]
    search_trees(
        folds_df, folds_df, ["a", "b"], [], grid, "mae", rounds_per_turn=3
    ).model.save(spark, output_dir)
    monkeypatch.setattr(ensembles, "summed", lambda parts, _: parts)
    models = (
        TreeModel.load(spark, output_dir),
        search_trees(folds_df, folds_df, ["a", "b"], [], grid, "mae").model,
    )
    assert [len(model.parts) for model in models] == [1, 6]
    actual, expected = (
        dict(model.predict(folds_df).select("row_id", "prediction").collect())
        for model in models
    )
    assert actual == pytest.approx(expected, rel=1e-12)


def test_driver_result_size_does_not_grow_with_number_of_deep_trees(spark):
    folds_df = _make_folds_df(spark)
    collected_bytes = []
    for n_trees in (4, 20):
        with recording_stages(spark) as stages:
            search_trees(
                folds_df,
                folds_df,
                ["a", "b"],
                [],
                [Forest(n_trees=n_trees, max_depth=19)],
                "mae",
            )
        collected_bytes.append(sum(stage.result_bytes for stage in stages))
    assert collected_bytes[1] - collected_bytes[0] < 50_000
