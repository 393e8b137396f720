"""Regression error metrics, computed for any number of models in a single aggregation."""

from collections.abc import Mapping
from functools import reduce
from itertools import groupby
from operator import itemgetter
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkspread.functions.numbers import rounded_percent
from sparkspread.models import LABEL, PREDICTION
from sparkspread.operators.ordering import top_k_with_rank
from sparkspread.operators.statistics import histogram

MODEL = "model_name"


def residual() -> Column:
    """Return the actual cost minus the prediction."""
    return F.col(LABEL) - F.col(PREDICTION)


def mean_error(metric: str) -> Column:
    """Return an aggregate expression for the mean absolute error (`mae`) or mean squared error (`mse`)."""
    return F.avg({"mae": F.abs(residual()), "mse": residual() * residual()}[metric])


def union_predictions(predictions: Mapping[str, DataFrame], *keys: str) -> DataFrame:
    """Union the predictions of several models into one DataFrame with a `model_name` column."""
    model_dfs = (
        df.select(F.lit(name).alias(MODEL), *keys, LABEL, PREDICTION)
        for name, df in predictions.items()
    )
    return reduce(DataFrame.unionByName, model_dfs)


def summarize_errors(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute `n_test`, `mean_cost`, `mae`, `mse` and both errors as percentages of the mean cost, per key.

    Costs are negative, so `mae_pct` is negated. `nmse_pct` is normalized by the squared mean cost.
    """
    mean_cost = F.avg(LABEL)
    mae = mean_error("mae")
    mse = mean_error("mse")
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("n_test"),
        mean_cost.alias("mean_cost"),
        mae.alias("mae"),
        mse.alias("mse"),
        rounded_percent(-mae, mean_cost).alias("mae_pct"),
        rounded_percent(mse, mean_cost * mean_cost).alias("nmse_pct"),
    )


def cross_validated_errors(
    held_out: DataFrame, setting: str, metric: str
) -> dict[int, float]:
    """Return the unweighted mean of the per-fold errors for each value of the `setting` column.

    One value per setting and fold is collected. The mean uses exact summation, so identical models tie exactly.
    """
    fold_errors = sorted(
        held_out.groupBy(setting, "fold_no").agg(mean_error(metric)).collect()
    )
    return {
        value: fmean(error for _, _, error in folds)
        for value, folds in groupby(fold_errors, itemgetter(0))
    }


def baseline_mae(training: DataFrame, test: DataFrame) -> float | None:
    """Return the test MAE of a baseline that always predicts the mean training cost."""
    mean_cost = training.agg(F.avg(LABEL)).first()[0]
    return (
        test.withColumn(PREDICTION, F.lit(mean_cost).cast("double"))
        .agg(mean_error("mae"))
        .first()[0]
    )


def residual_histograms(predictions: DataFrame) -> DataFrame:
    """Compute a 50-bin residual histogram for each model in the output of `union_predictions`."""
    return histogram(
        predictions.select(MODEL, residual().alias("residual")), MODEL, "residual"
    )


def worst_predictions(predictions: DataFrame, k: int) -> DataFrame:
    """Return the top `k` rows ranked by absolute `residual`."""
    return top_k_with_rank(
        predictions.withColumn("residual", residual()),
        [F.abs("residual").desc(), "row_id"],
        k,
    )


def with_null_predictions(df: DataFrame) -> DataFrame:
    """Add a null `prediction` column, the fallback for a model with no training rows."""
    return df.withColumn(PREDICTION, F.lit(None).cast("double"))
