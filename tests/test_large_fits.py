"""Test that histogram-based boosting on large tables matches Spark ML without a pass per level of each tree."""

import pytest

from sparkspread.models import trees
from sparkspread.models.search import TreeModel
from sparkspread.models.settings import Boosting
from sparkspread.plans.forecasting import final_model
from tests.builders import plant_month
from tests.traffic import recording_stages


def _make_plants_df(spark, start, end):
    """Build a DataFrame with energy, month and sparse flag features, and a noisy cost that depends on all three."""
    columns = (
        "pow(pmod(hash(id), 9973), 2) AS a",
        "id % 12 - 5.5D AS b",
        "int(id % 5000 = 0) AS c",
    )
    df = spark.range(start, end).selectExpr("id AS row_id", *columns)
    return df.selectExpr(
        "*",
        "bigint(-a * (9 + b) - 1e9 * c - pmod(xxhash64(row_id), 100000000)) AS cost",
    )


@pytest.mark.parametrize("n_rows, rounds", [(2_000, 35), (30_000, 3)])
def test_histogram_model_matches_spark_ml_after_save_and_load(
    spark, monkeypatch, output_dir, n_rows, rounds
):
    params = Boosting(rounds=rounds, max_depth=2)
    predictions = {}
    for min_rows, model_cls in (
        (n_rows + 1, trees.PipelineTreeModel),
        (n_rows, TreeModel),
    ):
        monkeypatch.setattr(trees, "HISTOGRAM_ROWS", min_rows)
        trees.fit_trees(
            _make_plants_df(spark, 0, n_rows), ["a", "b", "c"], params
        ).save(spark, f"{output_dir}/{min_rows}")
        model = trees.load_trees(spark, f"{output_dir}/{min_rows}")
        assert isinstance(model, model_cls)
        predictions[model_cls] = dict(
            model.predict(_make_plants_df(spark, -500, 1))
            .select("row_id", "prediction")
            .collect()
        )
    assert predictions[TreeModel] == pytest.approx(
        predictions[trees.PipelineTreeModel], rel=1e-9
    )


@pytest.fixture
def run_as_if_large(spark, tables, monkeypatch):
    """Return a job runner that forces histogram-based training on 200 feature rows.

    The runner asserts that the job uses fewer stages than Spark ML needs for just the root nodes of its 200 trees.
    """
    monkeypatch.setattr(trees, "HISTOGRAM_ROWS", 0)
    rows = [
        plant_month(
            n, -1 - n % 7, n % 7, version_ym=201_801 + n % 11, id_upr=f"U{n // 11}"
        )
        for n in range(220)
    ]

    def run_job(job):
        with recording_stages(spark) as stages:
            result = job(spark, tables(plant_months=rows)).toPandas()
        assert len(stages) < 400
        return result

    return run_job


def test_large_refit_histograms_exclude_only_lowest_residual(run_as_if_large):
    bins = run_as_if_large(final_model.refit_residual_histograms)
    assert len(bins) == 100 and bins.groupby("series_name").n_rows.sum().to_dict() == {
        "original": 20,
        "trimmed": 19,
    }


def test_large_refit_drops_five_test_rows_and_both_fits_are_accurate(run_as_if_large):
    result = run_as_if_large(final_model.refit_without_worst_job)
    assert (
        len(result) == 200
        and result.first_prediction[result.dropped].count() == result.dropped.sum() == 5
    )
    for column in ("first_prediction", "second_prediction"):
        assert (
            result[column].count() == 20
            and (result.cost - result[column]).abs().mean() < 0.5
        )
