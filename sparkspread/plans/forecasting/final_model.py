"""Tuning, evaluation and scoring of the final gradient-boosted tree model on the engineered features."""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.catalogue import job
from sparkspread.functions.dates import is_six_digits
from sparkspread.models import LABEL, PREDICTION
from sparkspread.models.metrics import (
    MODEL,
    mean_error,
    residual,
    residual_histograms,
    union_predictions,
    worst_predictions,
)
from sparkspread.models.search import TreeModel, search_trees
from sparkspread.models.settings import BOOSTED_MIN_LEAF, Boosting
from sparkspread.models.trees import predict_trees
from sparkspread.operators.sampling import (
    FOLDS,
    mark_test_rows,
    assign_shuffled_folds,
    split_train_test,
)
from sparkspread.operators.scaling import ScalingStats, measure_scales, standardise
from sparkspread.plans.exploration.frames import read_plant_totals
from sparkspread.plans.forecasting.features import (
    CONTINUOUS_FEATURES,
    ENGINEERED_FEATURES,
    build_features,
    collect_distinct_months,
    split_and_scale,
    drop_refunds,
)
from sparkspread.plans.forecasting.reporting import (
    ModelReport,
    report_models,
    report_hyperparameters,
    search_scores,
)
from sparkspread.plans.forecasting.residuals import N_WORST_ROWS
from sparkspread.plans.margin.runs import MarginRun
from sparkspread.plans.margin.stages import read_stages
from sparkspread.plans.margin.wide_table import (
    WIDE_OUTPUT,
    integral_costs,
    build_wide_margin,
)
from sparkspread.runtime import run_concurrently, materialize, create_small_dataframe
from sparkspread.sources.concept_rules import read_concept_rules
from sparkspread.sources.outputs import OutputFolder
from sparkspread.study import PLANT_MONTH_KEYS

MODEL_OUTPUT = "final_model"

# Hyperparameter grid for tuning the final model.
FINAL_GRID = [
    Boosting(rounds=500, learning_rate=rate, max_depth=depth, column_fraction=fraction)
    for rate, depth, fraction in product(
        (0.01, 0.05, 0.11), range(3, 10), (0.3, 0.6, 0.9, 1.0)
    )
]


@dataclass(frozen=True)
class FinalModel:
    """The tuned tree model and the preprocessing state needed to reproduce its features at inference time."""

    trees: TreeModel
    setting: Boosting
    scales: dict[str, ScalingStats]
    months: list[int]

    def forecast(self, totals_df: DataFrame) -> DataFrame:
        """Return a `prediction` for each plant-month that is not a refund and has a lagged cost `t1`."""
        features = build_features(totals_df, self.months).withColumn(
            "unscaled", F.struct("power", "t1")
        )
        predictions_df = self.trees.predict(standardise(features, self.scales))
        return predictions_df.select(*PLANT_MONTH_KEYS, "unscaled.*", LABEL, PREDICTION)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its metadata to a new directory."""
        self.trees.save(spark, path)
        metadata_json = json.dumps(
            {
                "setting": asdict(self.setting),
                "scales": self.scales,
                "months": self.months,
            }
        )
        create_small_dataframe(spark, [(metadata_json,)], "value string").write.text(
            f"{path}/description"
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FinalModel":
        """Load a model written by `save`."""
        metadata = json.loads(spark.read.text(f"{path}/description").first().value)
        scales = {
            name: ScalingStats(*stats) for name, stats in metadata["scales"].items()
        }
        return FinalModel(
            TreeModel.load(spark, path),
            Boosting(**metadata["setting"]),
            scales,
            metadata["months"],
        )


def _build_untuned_model(
    outputs: OutputFolder, name: str, min_leaf: int
) -> Callable[..., DataFrame]:
    """Return a boosted-tree fit-and-predict function with default hyperparameters, reporting them under `name`."""
    params = Boosting(min_leaf=min_leaf)
    report_hyperparameters(outputs, name, params)
    return partial(predict_trees, features=ENGINEERED_FEATURES, setting=params)


def _totals_from_wide(wide_df: DataFrame) -> DataFrame:
    valid_df = wide_df.filter(is_six_digits(F.col("version_ym")))
    return valid_df.select(
        *PLANT_MONTH_KEYS,
        F.coalesce("power_mwh", F.lit(0)).alias("power"),
        integral_costs().alias(LABEL),
    )


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_features(read_plant_totals(spark, data_dir))


def _pivot_predictions_by_model(
    report: ModelReport, model_names: list[str]
) -> DataFrame:
    agg_exprs = (
        F.max(F.when(F.col(MODEL) == name, F.col(PREDICTION))).alias(name)
        for name in model_names
    )
    return report.predictions.groupBy("row_id", LABEL).agg(*agg_exprs)


@job
def final_cost_model_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_leaf: int = BOOSTED_MIN_LEAF,
) -> DataFrame:
    """Tune boosted trees on five-fold cross-validated MSE, save the best model and predict the test set."""
    outputs = OutputFolder(spark, output_dir)
    totals_df = read_plant_totals(spark, data_dir)
    months = collect_distinct_months(drop_refunds(totals_df))
    splits = split_train_test(mark_test_rows(build_features(totals_df, months)))
    scales = measure_scales(splits[0], ENGINEERED_FEATURES)
    train_df, test_df = (standardise(split_df, scales) for split_df in splits)
    param_grid = [replace(params, min_leaf=min_leaf) for params in FINAL_GRID]
    search = search_trees(
        assign_shuffled_folds(train_df),
        test_df,
        ENGINEERED_FEATURES,
        CONTINUOUS_FEATURES,
        param_grid,
        "mse",
    )

    outputs.write("final_model_settings", search_scores(search, "cv_mse"))
    outputs.save(
        MODEL_OUTPUT,
        partial(FinalModel(search.model, search.best, scales, months).save, spark),
    )
    best_param_cols = {
        name: F.lit(getattr(search.best, name))
        for name in ("learning_rate", "max_depth", "column_fraction")
    }
    report = report_models(
        outputs, "final_model", {"tuned": search.predictions}, "row_id"
    )
    return report.predictions.drop(MODEL).withColumns(best_param_cols)


def forecast_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Forecast plant costs from the stage tables using the model `final_cost_model_job` saved in `output_dir`."""
    outputs = OutputFolder(spark, output_dir)
    model = FinalModel.load(spark, outputs.location(MODEL_OUTPUT))
    wide_df = build_wide_margin(
        read_stages(spark, data_dir), read_concept_rules(spark, data_dir)
    )
    return outputs.write("cost_forecasts", model.forecast(_totals_from_wide(wide_df)))


@job
def final_model_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train: bool = True,
) -> DataFrame:
    """Load the final model and forecast costs for unseen plants. If `train` is set, tune and save the model first."""
    output_path = OutputFolder(spark, output_dir).path
    if train:
        final_cost_model_job(spark, data_dir, output_path)
    return forecast_with_saved_model(spark, data_dir, output_path)


@job
def boosted_cv_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_leaf: int = BOOSTED_MIN_LEAF,
) -> DataFrame:
    """Cross-validate the untuned model on five folds as a tuning baseline and return its out-of-fold predictions.

    The error report contains the MSE of each fold, plus their average in a row with a null `fold_no`.
    """
    outputs = OutputFolder(spark, output_dir)
    train_df, _ = split_and_scale(_read_features(spark, data_dir))
    folds_df = assign_shuffled_folds(train_df)
    fold_no = F.col("fold_no")
    fit_predict = _build_untuned_model(outputs, "fold", min_leaf)
    fit_tasks = [
        partial(
            fit_predict,
            folds_df.filter(fold_no != fold),
            folds_df.filter(fold_no == fold),
        )
        for fold in range(1, FOLDS + 1)
    ]
    out_of_fold_df = reduce(DataFrame.unionByName, run_concurrently(spark, fit_tasks))
    saved_df = outputs.write(
        "fold_predictions",
        out_of_fold_df.select("row_id", "fold_no", LABEL, PREDICTION),
    )
    fold_errors_df = saved_df.groupBy("fold_no").agg(mean_error("mse").alias("mse"))
    outputs.write(
        "fold_errors", fold_errors_df.rollup("fold_no").agg(F.avg("mse").alias("mse"))
    )
    return saved_df


@job
def lag_feature_trial(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_leaf: int = BOOSTED_MIN_LEAF,
) -> DataFrame:
    """Run a feature ablation: predict the same test set with and without the plant's lagged cost."""
    train_df, test_df = split_and_scale(_read_features(spark, data_dir))
    feature_sets = {
        "with_lag": ENGINEERED_FEATURES,
        "without_lag": [name for name in ENGINEERED_FEATURES if name != "t1"],
    }
    outputs = OutputFolder(spark, output_dir)
    fit_predict = _build_untuned_model(outputs, "lag_trial", min_leaf)
    fit_tasks = [
        partial(fit_predict, train_df, test_df, features=features)
        for features in feature_sets.values()
    ]
    predictions_by_model = dict(zip(feature_sets, run_concurrently(spark, fit_tasks)))
    report = report_models(outputs, "lag_trial", predictions_by_model, "row_id")
    return _pivot_predictions_by_model(report, list(feature_sets))


def _fit_and_refit(
    features: DataFrame, outputs: OutputFolder, min_leaf: int
) -> tuple[ModelReport, DataFrame]:
    """Return the report for `first_prediction` and `second_prediction`, and the outliers dropped between the fits."""
    fit_predict = _build_untuned_model(outputs, "refit", min_leaf)
    initial_df = fit_predict(*split_and_scale(features))
    outliers_df = F.broadcast(
        materialize(
            worst_predictions(initial_df, N_WORST_ROWS).select("row_id", "rank_no")
        )
    )
    refit_df = fit_predict(
        *split_and_scale(features.join(outliers_df, "row_id", "left_anti"))
    )
    return (
        report_models(
            outputs,
            "refit",
            {"first_prediction": initial_df, "second_prediction": refit_df},
            "row_id",
        ),
        outliers_df,
    )


@job
def refit_without_worst_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_leaf: int = BOOSTED_MIN_LEAF,
) -> DataFrame:
    """Fit the model, drop the five test rows with the largest errors, then split, scale and fit again."""
    features = _read_features(spark, data_dir)
    report, outliers_df = _fit_and_refit(
        features, OutputFolder(spark, output_dir), min_leaf
    )
    predictions_df = _pivot_predictions_by_model(
        report, ["first_prediction", "second_prediction"]
    )
    return (
        features.join(predictions_df.drop(LABEL).hint("merge"), "row_id", "left")
        .join(outliers_df, "row_id", "left")
        .select(
            "row_id",
            LABEL,
            "first_prediction",
            F.isnotnull("rank_no").alias("dropped"),
            "second_prediction",
        )
    )


def compute_refit_histograms(predictions_df: DataFrame) -> DataFrame:
    """Bin the residuals of `refit_predictions`: `original` (initial fit) and `trimmed` (refit, minimum excluded)."""
    initial_df, refit_df = (
        predictions_df.filter(F.col(MODEL) == name)
        for name in ("first_prediction", "second_prediction")
    )
    excluded_ids = [
        row.row_id for row in refit_df.orderBy(residual(), "row_id").limit(1).collect()
    ]
    series_df = union_predictions(
        {
            "original": initial_df,
            "trimmed": refit_df.filter(~F.col("row_id").isin(excluded_ids)),
        }
    )
    return residual_histograms(series_df).withColumnRenamed(MODEL, "series_name")


@job
def refit_residual_histograms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_leaf: int = BOOSTED_MIN_LEAF,
) -> DataFrame:
    """Return test residual histograms for the boosted model and its refit, excluding the refit's lowest residual."""
    report, _ = _fit_and_refit(
        _read_features(spark, data_dir), OutputFolder(spark, output_dir), min_leaf
    )
    return compute_refit_histograms(report.predictions)


def forecast_from_margin_run(
    spark: SparkSession, output_dir: str, min_leaf: int = BOOSTED_MIN_LEAF
) -> DataFrame:
    """Train and evaluate the untuned model on a margin run's saved wide table, writing to the same directory."""
    outputs = OutputFolder(spark, output_dir)
    splits = split_and_scale(
        build_features(_totals_from_wide(outputs.read(WIDE_OUTPUT))), PLANT_MONTH_KEYS
    )
    predictions_df = _build_untuned_model(outputs, "forecast", min_leaf)(*splits)
    return report_models(
        outputs, "forecast", {"untuned": predictions_df}, *PLANT_MONTH_KEYS
    ).predictions.drop(MODEL)


@job
def raw_to_forecast_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_leaf: int = BOOSTED_MIN_LEAF,
) -> DataFrame:
    """Run end to end: build every margin stage from the raw tables, train a model and predict the test set."""
    margin_run = MarginRun(spark, data_dir, output_dir)
    margin_run.run()
    return forecast_from_margin_run(spark, margin_run.outputs.path, min_leaf)
