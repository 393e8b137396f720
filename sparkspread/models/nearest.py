"""K-nearest-neighbour regression: predict a row's cost as the mean cost of its nearest neighbours."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkspread.models import LABEL, PREDICTION
from sparkspread.models.metrics import cross_validated_errors
from sparkspread.operators.neighbours import nearest_neighbours, neighbour_lists
from sparkspread.runtime import materialize

# Decimal places used to compare features. Quantizing to whole numbers keeps distance ties exact in floating point.
DECIMALS = 2


def _quantize_features(
    rows: DataFrame, features: Sequence[str], decimals: int
) -> tuple[DataFrame, list[str]]:
    quantized = {
        f"{name}_steps": F.rint(F.col(name).cast("double") * 10**decimals)
        for name in features
    }
    return rows.withColumns(quantized), list(quantized)


def predict_nearest(
    training: DataFrame,
    rows: DataFrame,
    features: Sequence[str],
    k: int,
    decimals: int = DECIMALS,
) -> DataFrame:
    """Predict from the `k` nearest training rows by unscaled distance. `reach` is the largest neighbour distance."""
    train_df, coordinates = _quantize_features(training, features, decimals)
    query_df, _ = _quantize_features(rows, features, decimals)
    predictions = (
        nearest_neighbours(
            query_df, train_df.select("row_id", LABEL, *coordinates), coordinates, k
        )
        .groupBy(*coordinates)
        .agg(
            F.avg(f"neighbour.{LABEL}").alias(PREDICTION),
            (F.max("distance") / 10**decimals).alias("reach"),
        )
    )
    # Use a sort-merge join: with nearly one prediction per row, a broadcast would collect the whole result.
    return query_df.join(
        materialize(predictions).hint("merge"), coordinates, "left"
    ).drop(*coordinates)


def _running_means(values: Column) -> Column:
    """Return the cumulative mean at each position of a numeric array column."""

    @F.arrow_udf("array<double>")
    def running_means(lists: pa.Array) -> pa.Array:
        lengths = lists.value_lengths().to_numpy()
        in_bounds = np.arange(lengths.max(initial=0)) < lengths[:, None]
        padded = np.zeros(in_bounds.shape)
        padded[in_bounds] = lists.flatten().to_numpy(zero_copy_only=False)
        sums = np.nancumsum(padded, axis=1)[in_bounds]
        counts = (~np.isnan(padded)).cumsum(axis=1)[in_bounds]
        means = pa.array(sums / np.maximum(counts, 1), mask=counts == 0)
        return pa.ListArray.from_arrays(
            pa.array(np.append(0, lengths.cumsum()), pa.int32()), means
        )

    return running_means(values)


def cross_validate_nearest(
    training: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    decimals: int = DECIMALS,
) -> dict[int, float | None]:
    """Return the MAE averaged across folds for each k. `training` must have a `fold_no` column.

    A single search with the largest k covers all values: each prediction is a running mean over ranked neighbours.
    """
    rows, coordinates = _quantize_features(training, features, decimals)
    rows = rows.select("row_id", LABEL, *coordinates, "fold_no")
    held_out = (
        neighbour_lists(rows, rows, coordinates, max(k_values), apart_by="fold_no")
        .select(
            "fold_no",
            LABEL,
            _running_means(F.col(f"neighbours.{LABEL}")).alias("means"),
        )
        .withColumn("k", F.explode(F.lit(list(k_values))))
        .withColumn(PREDICTION, F.element_at("means", F.least("k", F.size("means"))))
    )
    return dict.fromkeys(k_values) | cross_validated_errors(held_out, "k", "mae")
