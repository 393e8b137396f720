"""Test holdout accuracy, output rows and reports of the modelling jobs with their full configurations."""

import hashlib
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pytest

from sparkspread.plans.exploration.sql import TOTALS, TRIMMED_COSTS
from sparkspread.plans.forecasting import (
    comparison,
    features,
    final_model,
    residuals,
    rivals,
)
from sparkspread.plans.forecasting.sql import PREVIOUS_COST_OF_PLANT
from sparkspread.runtime import run_concurrently
from sparkspread.sources.outputs import OutputFolder
from sparkspread.streaming.sql import RIVAL_ESTIMATES
from tests.awkward import generate_edge_case_tables
from tests.builders import cost_row, market_row, plant_month, write_tables
from tests.compare import assert_rows_equal, connect_duckdb
from tests.fleet import generate_fleet_tables

JOBS = [
    final_model.refit_without_worst_job,
    final_model.final_cost_model_job,
    final_model.boosted_cv_score,
    final_model.lag_feature_trial,
    final_model.raw_to_forecast_run,
    rivals.rival_cost_forecast,
    comparison.model_comparison_job,
    comparison.model_error_report,
    comparison.boosted_cost_model,
    comparison.rbf_svr_cost_model,
    comparison.grouped_model_job,
    comparison.forest_grid_search,
    comparison.boosted_grid_search,
    comparison.linear_cost_model,
    comparison.tree_cost_model,
]


class JobRun(NamedTuple):
    result: pd.DataFrame
    outputs: OutputFolder

    def report(self, name: str) -> pd.DataFrame:
        return self.outputs.read(name).toPandas()


@pytest.fixture(scope="module")
def study_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("fleet"), **generate_fleet_tables())


@pytest.fixture(scope="module")
def runs(spark, study_dir):
    """Run each job once. Jobs run concurrently because boosting mostly waits on many small stages."""

    def run_job(job):
        outputs = OutputFolder(spark)
        return JobRun(job(spark, study_dir, outputs.path).toPandas(), outputs)

    return dict(
        zip(JOBS, run_concurrently(spark, [partial(run_job, job) for job in JOBS]))
    )


def _split(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split into training and test sets, each sorted by the seeded MD5 hash of `row_id`."""
    shuffled = df.sort_values(
        "row_id",
        key=lambda ids: ids.map(lambda n: hashlib.md5(f"42:{n}".encode()).hexdigest()),
    )
    n_test = -(-len(df) // 10)
    return shuffled[n_test:], shuffled[:n_test]


@pytest.fixture(scope="module")
def plain_rows(study_dir):
    return connect_duckdb(study_dir).sql(TRIMMED_COSTS).df()


@pytest.fixture(scope="module")
def engineered_rows(study_dir):
    return (
        connect_duckdb(study_dir)
        .sql(f"SELECT row_id, t0 AS cost FROM ({PREVIOUS_COST_OF_PLANT})")
        .df()
    )


def _assert_halves_the_error(
    result: pd.DataFrame, column: str, input_df: pd.DataFrame
) -> None:
    """Assert that `column` covers exactly the test split, with under half the MAE of the training-mean baseline."""
    training, test = _split(input_df)
    predicted = result.dropna(subset=column)
    assert sorted(predicted.row_id) == sorted(test.row_id)
    assert (predicted.cost - predicted[column]).abs().mean() < 0.5 * (
        test.cost - training.cost.mean()
    ).abs().mean()


def test_linear_model_matches_least_squares(runs, plain_rows):
    training, test = (split.assign(one=1.0) for split in _split(plain_rows))
    columns = ["one", *comparison.BASE_FEATURES]
    expected = (
        test[columns] @ np.linalg.lstsq(training[columns], training.cost, rcond=0)[0]
    )
    run = runs[comparison.linear_cost_model]
    assert run.result.set_index("row_id").prediction[
        test.row_id
    ].tolist() == pytest.approx(expected.tolist())
    assert run.report("linear_cost_model_errors").mae[0] == pytest.approx(
        (test.cost - expected).abs().mean()
    )


@pytest.mark.parametrize(
    "job",
    [
        comparison.tree_cost_model,
        comparison.boosted_cost_model,
        comparison.rbf_svr_cost_model,
    ],
)
def test_standalone_model_is_accurate_and_reproducible(runs, plain_rows, job):
    result = runs[job].result
    _assert_halves_the_error(result, "prediction", plain_rows)
    rerun = runs[comparison.model_comparison_job].outputs.read("comparison_predictions")
    assert_rows_equal(
        rerun.where(rerun.model_name == job.__name__).drop("model_name"),
        result.itertuples(index=False),
    )


@pytest.mark.parametrize(
    "job, size",
    [(comparison.forest_grid_search, 51), (comparison.boosted_grid_search, 21)],
)
def test_grid_search_evaluates_only_best_params_on_test_set(
    runs, plain_rows, job, size
):
    scores = runs[job].result
    assert len(scores.drop_duplicates(list(scores.columns[:2]))) == len(scores) == size
    assert (
        list(scores.index[scores.is_best])
        == list(scores.test_mae.dropna().index)
        == [scores.cv_mae.idxmin()]
    )
    _assert_halves_the_error(
        runs[job].report(f"{job.__name__}_predictions"), "prediction", plain_rows
    )


def test_all_eight_models_share_split_and_boosting_outperforms_linear(runs, plain_rows):
    run = runs[comparison.model_comparison_job]
    errors = run.result.set_index("model_name")
    predictions = dict(list(run.report("comparison_predictions").groupby("model_name")))
    assert (
        len(errors) == 8
        and len({frozenset(df.row_id) for df in predictions.values()}) == 1
    )
    for name in set(predictions) - {
        "linear_cost_model",
        "knn_cost_model",
        "knn_grid_search",
    }:
        _assert_halves_the_error(predictions[name], "prediction", plain_rows)
    assert (
        errors.mae["boosted_cost_model"]
        < errors.mae["linear_cost_model"]
        < errors.baseline_mae.min()
    )
    assert errors.mae["forest_grid_search"] == pytest.approx(
        runs[comparison.forest_grid_search].result.test_mae.max()
    )
    assert (
        len(run.report("comparison_histograms")),
        len(run.report("comparison_settings")),
    ) == (8 * 50, 3)


def test_grouped_models(runs, plain_rows):
    run = runs[comparison.grouped_model_job]
    groups = plain_rows.groupby(["version_ym", "num_tech"]).cost.sum()
    result = run.result.set_index(["version_ym", "num_tech"])
    assert (
        len(result) == -(-len(groups) // 10)
        and result.cost.tolist() == groups[result.index].tolist()
    )
    assert result.forest_prediction.between(groups.min(), groups.max()).all()
    assert len(run.report("grouped_settings")) == 81
    assert sorted(run.report("grouped_errors").model_name) == ["forest", "linear"]


def test_final_model_uses_best_params_and_outperforms_untuned_model(
    runs, engineered_rows
):
    run = runs[final_model.final_cost_model_job]
    params = ["learning_rate", "max_depth", "column_fraction"]
    _assert_halves_the_error(run.result, "prediction", engineered_rows)
    scores = run.report("final_model_settings")
    assert len(scores) == 84 and (
        run.result[params] == scores.loc[scores.cv_mse.idxmin(), params]
    ).all(axis=None)
    untuned = runs[final_model.boosted_cv_score].report("fold_errors")
    assert scores.cv_mse.min() < untuned.mse[untuned.fold_no.isna()].item()


def test_saved_model_reproduces_test_predictions_on_copied_rows(
    spark, runs, study_dir, tables
):
    run = runs[final_model.final_cost_model_job]
    sql = f"SELECT * FROM ({PREVIOUS_COST_OF_PLANT}) JOIN (SELECT row_id, power_mwh FROM plant_months) USING (row_id)"
    test_df = connect_duckdb(study_dir).sql(sql).df().merge(run.result, on="row_id")
    costs = []
    energy = []
    for row in test_df.itertuples():
        plant = {"id_upr": f"copy {row.row_id}", "id_tecnologia": row.id_tecnologia}
        costs += [cost_row(str(row.t1), version_ym=str(row.previous_ym), **plant)]
        costs += [cost_row(str(row.t0), version_ym=str(row.version_ym), **plant)]
        energy += [
            market_row(
                str(row.power_mwh),
                version_ym=str(row.version_ym),
                id_unidad="MWH",
                **plant,
            )
        ]
    new_dir = tables(stage_costs=costs, stage_market=energy)
    scored = final_model.final_model_scoring_job(
        spark, new_dir, run.outputs.path, train=False
    )
    expected = [
        (f"copy {row.row_id}", row.t1, row.t0, row.prediction)
        for row in test_df.itertuples()
    ]
    assert_rows_equal(scored.select("id_upr", "t1", "cost", "prediction"), expected)


def test_errors_by_technology_reconcile_with_model_comparison(runs, plain_rows):
    report = runs[comparison.model_error_report].result
    summary = runs[comparison.model_comparison_job].result
    overall = report[report.scope == "all"].set_index("model_name")
    by_tech = report[report.scope != "all"]
    expected = pytest.approx(dict(zip(summary.model_name, summary.mae)))
    assert overall.mae.to_dict() == expected
    assert (
        (by_tech.mae * by_tech.n_test).groupby(by_tech.model_name).sum()
        / overall.n_test
    ).to_dict() == expected
    assert set(overall.n_rows) == {len(plain_rows)}
    assert (
        overall.mae_pct_all.tolist()
        == (100 * overall.mae / plain_rows.cost.mean()).round().tolist()
    )


def test_refit_histogram_excludes_only_lowest_residual(runs):
    run = runs[final_model.refit_without_worst_job]
    bins = (
        final_model.compute_refit_histograms(run.outputs.read("refit_predictions"))
        .orderBy("bin_no")
        .toPandas()
    )
    for series, column, n_skipped in (
        ("original", "first_prediction", 0),
        ("trimmed", "second_prediction", 1),
    ):
        counts, edges = np.histogram(
            np.sort((run.result.cost - run.result[column]).dropna())[n_skipped:], 50
        )
        assert bins.n_rows[bins.series_name == series].tolist() == counts.tolist()
        assert bins.bin_low[bins.series_name == series].tolist() == pytest.approx(
            edges[:-1]
        )


def test_reports_training_limits_and_convergence(runs):
    assert (
        runs[comparison.boosted_cost_model]
        .report("boosted_cost_model_setting")
        .min_leaf.item()
        == 20
    )
    fit = (
        runs[comparison.rbf_svr_cost_model].report("rbf_svr_cost_model_setting").iloc[0]
    )
    assert fit.landmarks == 128 and fit.converged and 1 < fit.passes < fit.max_passes


def test_competitor_forecasts_are_null_without_known_costs(spark, tables):
    production = [market_row("5", id_unidad="MWH", id_grupo_empresarial="EMPRESA2")]
    result = rivals.rival_cost_forecast(
        spark, tables(plant_months=[plant_month(1, 7, 10)], stage_market=production)
    )
    assert_rows_equal(result, [("201801", "U1", "NC", "EMPRESA2", 5.0, None)])


def test_cross_validation_predicts_every_training_row_once(runs, engineered_rows):
    training, _ = _split(engineered_rows)
    result = runs[final_model.boosted_cv_score].result
    folds = np.array_split(training.row_id.to_numpy(), 5)
    assert [sorted(fold_df.row_id) for _, fold_df in result.groupby("fold_no")] == list(
        map(sorted, folds)
    )
    assert (result.cost - result.prediction).abs().mean() < 0.5 * (
        result.cost - result.cost.mean()
    ).abs().mean()


@pytest.mark.parametrize("column", ["with_lag", "without_lag"])
def test_model_is_accurate_with_and_without_lag_feature(runs, engineered_rows, column):
    _assert_halves_the_error(
        runs[final_model.lag_feature_trial].result, column, engineered_rows
    )


def test_refit_drops_five_largest_residuals_and_resplits(runs, engineered_rows):
    run = runs[final_model.refit_without_worst_job]
    result = run.result
    assert set(result.index[result.dropped]) == set(
        (result.cost - result.first_prediction).abs().nlargest(5).index
    )
    _assert_halves_the_error(result, "first_prediction", engineered_rows)
    _assert_halves_the_error(result, "second_prediction", result[~result.dropped])
    assert len(run.report("refit_histograms")) == 2 * 50


def test_end_to_end_forecast_outperforms_mean_baseline(runs):
    run = runs[final_model.raw_to_forecast_run]
    result = run.result
    assert (result.cost - result.prediction).abs().mean() < (
        result.cost - result.cost.mean()
    ).abs().mean()
    assert all(
        map(
            run.outputs.has,
            ["waste", "ledger", "integrated_margin", "model_table", "forecast_errors"],
        )
    )


def test_competitor_forecasts_agree_with_per_technology_linear_estimates(
    runs, study_dir
):
    forecasts = runs[rivals.rival_cost_forecast].result
    estimates = connect_duckdb(study_dir).sql(RIVAL_ESTIMATES).df()
    joined = forecasts.merge(estimates, on=list(rivals.COMPETITOR_PLANT_MONTH))
    assert (
        len(joined)
        == len(forecasts)
        == estimates.version_ym.str.fullmatch(r"\d{6}").sum()
    )
    assert np.isfinite(forecasts.predicted_cost).all()
    assert joined.predicted_cost.corr(joined.estimated_cost) > 0.8
    assert joined.predicted_cost.sum() == pytest.approx(
        joined.estimated_cost.sum(), rel=0.25
    )


def test_approx_nearest_plant_months_match_exact_neighbours_on_scaled_features(
    spark, tables
):
    data_dir = tables(**generate_edge_case_tables())
    df = (
        connect_duckdb(data_dir)
        .sql(f"{TOTALS} FROM totals WHERE num_tech IS NOT NULL")
        .df()
    )
    training, test = (
        split.set_index("row_id")[list(comparison.BASE_FEATURES)].astype(float)
        for split in _split(df)
    )
    actual = comparison.approx_nearest_plant_months(spark, data_dir).toPandas()
    assert sorted(set(actual.row_id)) == sorted(test.index)
    for row_id, pairs in actual.groupby("row_id"):
        distances = (((training - test.loc[row_id]) / training.std(ddof=0)) ** 2).sum(
            axis=1
        ) ** 0.5
        assert pairs.neighbour_id.is_unique
        assert pairs.distance.tolist() == pytest.approx(
            distances[pairs.neighbour_id].tolist()
        )
        assert sorted(pairs.distance) == pytest.approx(sorted(distances)[:15])


def test_modelling_jobs_return_empty_results_without_eligible_rows(spark, tables):
    data_dir = tables(plant_months=[plant_month(1, -5, 10)])
    jobs = [comparison.model_comparison_job, comparison.grouped_model_job, *JOBS[:5]]
    jobs += [
        comparison.model_error_report,
        final_model.refit_residual_histograms,
        final_model.final_model_scoring_job,
    ]
    assert all(
        run_concurrently(
            spark, [lambda job=job: job(spark, data_dir).isEmpty() for job in jobs]
        )
    )


def test_saves_splits_scaler_stats_and_trimmed_tables(spark, tables, output_dir):
    rows = [
        plant_month(row_id, -(row_id**2), row_id % 2 * 6, version_ym=200_000 + row_id)
        for row_id in range(61)
    ]
    data_dir = tables(plant_months=rows)
    outputs = OutputFolder(spark, output_dir)
    split_df = features.train_test_split(spark, data_dir, output_dir)
    assert_rows_equal(
        outputs.read("test_set").select("row_id"),
        split_df.where("is_test").select("row_id").collect(),
    )
    assert outputs.read("training_set").count() == 54
    outliers = residuals.worst_residuals(spark, data_dir, output_dir).select("row_id")
    assert_rows_equal(
        outputs.read("plant_months_without_worst").select("row_id").union(outliers),
        zip(range(61)),
    )
    features.standard_scale_features(spark, data_dir, output_dir)
    assert_rows_equal(
        outputs.read("training_scales").where("feature_name = 'is_nc'"),
        [("is_nc", 1.0, 0.0)],
    )
