"""Reports that modelling jobs write alongside their results."""

from collections.abc import Mapping
from dataclasses import asdict, astuple, fields
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from sparkspread.models.metrics import (
    MODEL,
    summarize_errors,
    residual_histograms,
    union_predictions,
)
from sparkspread.models.search import SearchResult
from sparkspread.runtime import create_small_dataframe
from sparkspread.sources.outputs import OutputFolder

_COLUMN_TYPES = {int: "int", float: "double", bool: "boolean"}


class ModelReport(NamedTuple):
    """Saved test predictions and error metrics."""

    predictions: DataFrame
    errors: DataFrame


def report_model(
    outputs: OutputFolder, name: str, predictions_df: DataFrame
) -> ModelReport:
    """Write `<name>_predictions` and `<name>_errors` for a single model."""
    saved_df = outputs.write(f"{name}_predictions", predictions_df)
    return ModelReport(
        saved_df, outputs.write(f"{name}_errors", summarize_errors(saved_df))
    )


def report_hyperparameters(
    outputs: OutputFolder, name: str, setting: Any, **fit_stats: float
) -> None:
    """Write `<name>_setting`: a single row with the model's hyperparameters and any `fit_stats`."""
    values = asdict(setting) | fit_stats
    schema = ", ".join(
        f"{column} {_COLUMN_TYPES[type(value)]}" for column, value in values.items()
    )
    outputs.write(
        f"{name}_setting",
        create_small_dataframe(outputs.spark, [tuple(values.values())], schema),
    )


def report_models(
    outputs: OutputFolder,
    name: str,
    predictions_by_model: Mapping[str, DataFrame],
    *keys: str,
) -> ModelReport:
    """Write `<name>_predictions`, `<name>_errors` and `<name>_histograms`, each with a `model_name` column."""
    saved_df = outputs.write(
        f"{name}_predictions", union_predictions(predictions_by_model, *keys)
    )
    summaries = {
        f"{name}_errors": summarize_errors(saved_df, MODEL),
        f"{name}_histograms": residual_histograms(saved_df),
    }
    errors_df, _ = outputs.write_all(**summaries)
    return ModelReport(saved_df, errors_df)


def search_scores(search: SearchResult, score_column: str) -> DataFrame:
    """Return one row per search candidate with its hyperparameters, cross-validation error and `is_best` flag."""
    param_schema = ", ".join(
        f"{field.name} {_COLUMN_TYPES[field.type]}" for field in fields(search.best)
    )
    rows = [
        (*astuple(setting), score, setting == search.best)
        for setting, score in search.scores.items()
    ]
    return create_small_dataframe(
        search.predictions.sparkSession,
        rows,
        f"{param_schema}, {score_column} double, is_best boolean",
    )
