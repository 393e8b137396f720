"""Compare regression models for plant costs using three base features: month, technology code and energy."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.catalogue import job
from sparkspread.functions.numbers import cast_to_double, rounded_percent
from sparkspread.models import LABEL, PREDICTION
from sparkspread.models.ensembles import Ensemble
from sparkspread.models.linear import predict_linear
from sparkspread.models.metrics import MODEL, baseline_mae, mean_error
from sparkspread.models.nearest import cross_validate_nearest, predict_nearest
from sparkspread.models.search import SearchResult, search_trees
from sparkspread.models.settings import BOOSTED_MIN_LEAF, Boosting, Forest, Tree
from sparkspread.models.svr import LANDMARKS, MAX_PASSES, Svr, fit_svr, predict_svr
from sparkspread.models.trees import predict_trees
from sparkspread.operators.joins import broadcast_if_small
from sparkspread.operators.neighbours import nearest_neighbours
from sparkspread.operators.sampling import (
    ROW_ID,
    assign_contiguous_folds,
    mark_test_rows,
    assign_shuffled_folds,
    split_train_test,
)
from sparkspread.operators.scaling import measure_scales, standardise
from sparkspread.plans.exploration.frames import (
    TABLE_ORDER,
    read_plant_totals,
    aggregate_technology_months,
    trim_costs,
    with_technology_code,
)
from sparkspread.plans.forecasting.reporting import (
    ModelReport,
    report_model,
    report_models,
    report_hyperparameters,
    search_scores,
)
from sparkspread.runtime import run_concurrently, materialize, create_small_dataframe
from sparkspread.sources.outputs import OutputFolder

BASE_FEATURES = ("version_ym", "num_tech", "power")

NEIGHBOURS = 15

# Hyperparameter grids for each search.
NEIGHBOUR_GRID = range(3, 50)
FOREST_GRID = [
    Forest(n_trees=500, max_depth=depth, min_leaf=leaf)
    for leaf, depth in product((1, 2, 3), range(3, 20))
]
BOOSTING_GRID = [
    Boosting(learning_rate=rate, max_depth=depth, column_fraction=0.3)
    for rate, depth in product((0.01, 0.05, 0.1), range(3, 10))
]
GROUPED_FOREST_GRID = [
    Forest(n_trees=n_trees, max_depth=depth, min_leaf=leaf)
    for leaf, depth, n_trees in product(range(1, 10), (2, 3, 4), (100, 150, 200))
]

UNTUNED_MODELS: dict[str, Callable[..., DataFrame]] = {
    "linear_cost_model": predict_linear,
    "knn_cost_model": partial(predict_nearest, k=NEIGHBOURS),
    "rbf_svr_cost_model": predict_svr,
    "tree_cost_model": partial(predict_trees, setting=Tree(max_depth=10)),
    "boosted_cost_model": partial(predict_trees, setting=Boosting()),
}
TREE_GRIDS = {"forest_grid_search": FOREST_GRID, "boosted_grid_search": BOOSTING_GRID}


def _modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    totals_df = read_plant_totals(spark, data_dir).select(
        *TABLE_ORDER, F.col("power").cast("double"), LABEL
    )
    return trim_costs(materialize(totals_df))


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_train_test(mark_test_rows(df.select("row_id", LABEL, *BASE_FEATURES)))


def _evaluate_model(
    name: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    predictions_df = UNTUNED_MODELS[name](
        *_split(_modelling_rows(spark, data_dir)), BASE_FEATURES
    )
    return report_model(
        OutputFolder(spark, output_dir), name, predictions_df.drop(*BASE_FEATURES)
    ).predictions


@job
def linear_cost_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test set costs with linear regression and report error metrics."""
    return _evaluate_model("linear_cost_model", spark, data_dir, output_dir)


@job
def knn_cost_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test set costs with k-nearest neighbours (k = 15) and report error metrics."""
    return _evaluate_model("knn_cost_model", spark, data_dir, output_dir)


@job
def rbf_svr_cost_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landmarks: int = LANDMARKS,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Predict test set costs with RBF-kernel SVR (C = 0.1) and report error metrics and convergence."""
    outputs = OutputFolder(spark, output_dir)
    params = Svr(landmarks=landmarks, max_passes=max_passes)
    fit = fit_svr(*_split(_modelling_rows(spark, data_dir)), BASE_FEATURES, params)
    report_hyperparameters(
        outputs,
        "rbf_svr_cost_model",
        params,
        passes=fit.passes,
        converged=fit.converged,
    )
    return report_model(
        outputs, "rbf_svr_cost_model", fit.predictions.drop(*BASE_FEATURES)
    ).predictions


@job
def tree_cost_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test set costs with a regression tree of maximum depth 10 and report error metrics."""
    return _evaluate_model("tree_cost_model", spark, data_dir, output_dir)


@job
def boosted_cost_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_leaf: int = BOOSTED_MIN_LEAF,
) -> DataFrame:
    """Predict test set costs with untuned boosted trees and report hyperparameters and error metrics."""
    outputs = OutputFolder(spark, output_dir)
    params = Boosting(min_leaf=min_leaf)
    predictions_df = predict_trees(
        *_split(_modelling_rows(spark, data_dir)), BASE_FEATURES, params
    )
    report_hyperparameters(outputs, "boosted_cost_model", params)
    return report_model(
        outputs, "boosted_cost_model", predictions_df.drop(*BASE_FEATURES)
    ).predictions


def _search_neighbours(df: DataFrame) -> tuple[dict[int, float | None], int]:
    scores = cross_validate_nearest(
        assign_contiguous_folds(df, TABLE_ORDER), BASE_FEATURES, NEIGHBOUR_GRID
    )
    return scores, min(NEIGHBOUR_GRID, key=lambda k: scores[k] or 0.0)


@job
def knn_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate k-nearest neighbours for k = 3 to 49 on five contiguous folds of the full modelling dataset."""
    scores, best_k = _search_neighbours(_modelling_rows(spark, data_dir))
    rows = [(k, score, k == best_k) for k, score in scores.items()]
    return create_small_dataframe(spark, rows, "k int, cv_mae double, is_best boolean")


def _run_grid_search(
    train_df: DataFrame,
    test_df: DataFrame,
    grid: list[Ensemble],
    keys: tuple[str, ...] = ROW_ID,
) -> SearchResult:
    return search_trees(
        assign_shuffled_folds(train_df, keys),
        test_df,
        BASE_FEATURES,
        ["power"],
        grid,
        "mae",
        keys,
    )


def _evaluate_grid(
    name: str,
    grid: list[Ensemble],
    varied: list[str],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    train_df, test_df = _split(_modelling_rows(spark, data_dir))
    outputs = OutputFolder(spark, output_dir)
    search = _run_grid_search(train_df, test_df, grid)
    report_hyperparameters(outputs, name, search.best)
    metrics_df = report_model(outputs, name, search.predictions).errors
    return search_scores(search, "cv_mae").select(
        *varied,
        "cv_mae",
        "is_best",
        F.when(F.col("is_best"), metrics_df.first().mae)
        .cast("double")
        .alias("test_mae"),
        F.lit(baseline_mae(train_df, test_df)).cast("double").alias("baseline_mae"),
    )


@job
def forest_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid-search leaf size and depth for a 500-tree random forest and evaluate the best model on the test set."""
    return _evaluate_grid(
        "forest_grid_search",
        FOREST_GRID,
        ["min_leaf", "max_depth"],
        spark,
        data_dir,
        output_dir,
    )


@job
def boosted_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_leaf: int = BOOSTED_MIN_LEAF,
) -> DataFrame:
    """Grid-search learning rate and depth for boosted trees and evaluate the best model on the test set."""
    grid = [replace(params, min_leaf=min_leaf) for params in BOOSTING_GRID]
    return _evaluate_grid(
        "boosted_grid_search",
        grid,
        ["learning_rate", "max_depth"],
        spark,
        data_dir,
        output_dir,
    )


def _compare_models(
    df: DataFrame, train_df: DataFrame, test_df: DataFrame, outputs: OutputFolder
) -> ModelReport:
    """Train all eight models concurrently and write their predictions, error metrics and best hyperparameters."""
    spark = outputs.spark
    best_params = []

    def predict_tuned_trees(name: str) -> DataFrame:
        search = _run_grid_search(train_df, test_df, TREE_GRIDS[name])
        best_params.append((name, repr(search.best), search.scores[search.best]))
        return search.predictions

    def predict_tuned_knn() -> DataFrame:
        scores, k = _search_neighbours(df)
        best_params.append(("knn_grid_search", f"k={k}", scores[k]))
        return predict_nearest(train_df, test_df, BASE_FEATURES, k)

    fit_tasks = {
        **{
            name: partial(model, train_df, test_df, BASE_FEATURES)
            for name, model in UNTUNED_MODELS.items()
        },
        **{name: partial(predict_tuned_trees, name) for name in TREE_GRIDS},
        "knn_grid_search": predict_tuned_knn,
    }
    predictions_by_model = dict(
        zip(fit_tasks, run_concurrently(spark, fit_tasks.values()))
    )
    best_params_df = create_small_dataframe(
        spark, best_params, f"{MODEL} string, setting string, cv_mae double"
    )
    outputs.write("comparison_settings", best_params_df)
    return report_models(outputs, "comparison", predictions_by_model, "row_id")


@job
def model_comparison_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train all eight models concurrently on the same train/test split and compare their test errors."""
    df = _modelling_rows(spark, data_dir)
    train_df, test_df = _split(df)
    metrics_df = _compare_models(
        df, train_df, test_df, OutputFolder(spark, output_dir)
    ).errors
    baseline = (
        F.lit(baseline_mae(train_df, test_df)).cast("double").alias("baseline_mae")
    )
    return metrics_df.select(
        MODEL, "n_test", "mean_cost", baseline, "mae", "mse", "mae_pct", "nmse_pct"
    )


@job
def model_error_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each model's test MAE as a percentage of the full dataset's mean cost, overall and per technology."""
    df = _modelling_rows(spark, data_dir)
    predictions_df = _compare_models(
        df, *_split(df), OutputFolder(spark, output_dir)
    ).predictions
    scopes = F.explode(F.array(F.lit("all"), "id_tecnologia"))
    scoped_df = df.withColumn("scope", scopes)
    costs_df = scoped_df.groupBy("scope").agg(
        F.count("*").alias("n_rows"), F.avg(LABEL).alias("mean_cost_all")
    )
    # Force a sort-merge join: both sides grow with the table, so neither is safe to broadcast, whatever its file size.
    metrics_df = (
        predictions_df.join(
            df.select("row_id", "id_tecnologia").hint("merge"), "row_id"
        )
        .withColumn("scope", scopes)
        .groupBy(MODEL, "scope")
        .agg(F.count("*").alias("n_test"), mean_error("mae").alias("mae"))
    )
    mae_pct = rounded_percent(F.col("mae"), F.col("mean_cost_all")).alias("mae_pct_all")
    return metrics_df.join(costs_df, "scope").select(
        MODEL, "scope", "n_rows", "mean_cost_all", "n_test", "mae", mae_pct
    )


@job
def grouped_model_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear regression and a tuned random forest to totals aggregated by month and technology."""
    outputs = OutputFolder(spark, output_dir)
    keys = ("version_ym", "num_tech")
    totals_df = aggregate_technology_months(
        trim_costs(read_plant_totals(spark, data_dir))
    )
    grouped_df = materialize(
        totals_df.drop("n_rows").withColumns(cast_to_double("power"))
    )
    train_df, test_df = split_train_test(mark_test_rows(grouped_df, keys))
    linear_df = predict_linear(train_df, test_df, BASE_FEATURES)
    search = _run_grid_search(
        train_df,
        linear_df.withColumnRenamed(PREDICTION, "linear_prediction"),
        GROUPED_FOREST_GRID,
        keys,
    )
    outputs.write("grouped_settings", search_scores(search, "cv_mae"))
    report_models(
        outputs, "grouped", {"linear": linear_df, "forest": search.predictions}, *keys
    )
    return search.predictions.withColumnRenamed(PREDICTION, "forest_prediction")


@job
def approx_nearest_plant_months(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS
) -> DataFrame:
    """Find the `k` nearest training rows (15 by default) for each test row, using standardised features.

    Approximate results would be acceptable, but the exact join is used because it is no more expensive.
    """
    encoded_df = with_technology_code(read_plant_totals(spark, data_dir))
    train_df, test_df = split_train_test(
        mark_test_rows(encoded_df.select("row_id", *BASE_FEATURES))
    )
    scales = measure_scales(train_df, BASE_FEATURES)
    queries_df = standardise(test_df, scales)
    matches_df = nearest_neighbours(
        queries_df, standardise(train_df, scales), BASE_FEATURES, k
    )
    neighbours_df = matches_df.select(
        *BASE_FEATURES, F.col("neighbour.row_id").alias("neighbour_id"), "distance"
    )
    return queries_df.join(broadcast_if_small(neighbours_df), list(BASE_FEATURES)).drop(
        *BASE_FEATURES
    )
