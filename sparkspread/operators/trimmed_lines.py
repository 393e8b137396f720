"""Iteratively fit a least-squares line per group and drop the rows with the largest absolute residuals.

A naive implementation needs two table scans per fit. However, only rows with large residuals can be dropped, and
dropping a few barely changes the line. Spark therefore shortlists each group's largest residuals and aggregates the
other rows into sufficient statistics, from which a task refits exactly. Before each drop, the task verifies that no row
outside the shortlist can have a larger residual. If that check fails, the group resumes with a new shortlist.
"""

import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.operators.joins import broadcast_if_small
from sparkspread.operators.statistics import least_squares_line
from sparkspread.runtime import materialize

# Pickle the fitting code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this limit, Spark pushes a rank filter into each task before the shuffle (window group limit).
SHORTLIST_SIZE = 1_000

# A group's per-task shortlists are first merged in this many salt buckets, so no single task receives them all.
SALT_BUCKETS = 256

_FIT_COLUMNS = {
    "round_no": "int",
    "n_rows": "bigint",
    "slope": "double",
    "intercept": "double",
    "mse": "double",
    "dropped": "array<bigint>",
}


def fit_trimmed_lines(
    df: DataFrame,
    group_col: str,
    x: str,
    y: str,
    fits: int,
    k: int,
    shortlist: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Fit up to `fits` times while more than 2k rows remain, dropping `k` each time; ties go to the lower `row_id`.

    Returns one row per group and `round_no` with the fit's `n_rows`, `slope`, `intercept` and `mse`, and the ids
    `dropped` after that fit, largest absolute residual first.
    """
    remaining = materialize(
        df.selectExpr(
            "row_id", f"{group_col} AS key", f"double({x}) AS x", f"double({y}) AS y"
        )
    )
    remaining = remaining.withColumn("fits_done", F.lit(0))
    results = []
    column_types = {
        "key": dict(df.dtypes)[group_col],
        **_FIT_COLUMNS,
        "is_cut_short": "boolean",
    }
    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    while True:
        shortlists = _build_shortlists(remaining, max(shortlist, k)).groupBy("key")
        fits_df = materialize(
            shortlists.applyInPandas(
                lambda candidates: _refit_group(candidates, fits, k), schema
            )
        )
        results.append(fits_df.select(F.col("key").alias(group_col), *_FIT_COLUMNS))
        unfinished = fits_df.where("is_cut_short")
        if unfinished.isEmpty():
            return reduce(DataFrame.unionByName, results)
        progress = broadcast_if_small(
            unfinished.groupBy("key").agg(F.max("round_no").alias("fits_done"))
        )
        dropped_ids = broadcast_if_small(
            unfinished.select(F.explode("dropped").alias("row_id"))
        )
        remaining = materialize(
            remaining.drop("fits_done")
            .join(progress, "key")
            .join(dropped_ids, "row_id", "left_anti")
        )


def _top_by_residual(df: DataFrame, keys: list[str], size: int) -> DataFrame:
    rank_no = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("misfit"), "row_id")
    )
    return (
        df.withColumn("rank_no", rank_no)
        .where(F.col("rank_no") <= size)
        .drop("rank_no")
    )


def _build_shortlists(df: DataFrame, size: int) -> DataFrame:
    """Return each group's top rows by absolute residual, with its fitted line and a summary of any `others`."""
    lines = broadcast_if_small(
        df.groupBy("key").agg(*least_squares_line("x", "y", flat_if_constant=True))
    )
    fitted = df.join(lines, "key").withColumn(
        "misfit", F.expr("abs(y - (intercept + slope * x))")
    )
    salted = fitted.withColumn("salt", F.spark_partition_id() % SALT_BUCKETS)
    candidates = materialize(
        _top_by_residual(
            _top_by_residual(salted, ["key", "salt"], size), ["key"], size
        ).drop("salt")
    )
    summary = F.expr(
        """struct(count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y, min(x) AS min_x, max(x) AS max_x,
                  regr_sxx(y, x) AS xx, regr_sxy(y, x) AS xy, regr_syy(y, x) AS yy, max(misfit) AS max_misfit)"""
    )
    non_candidates = fitted.join(
        broadcast_if_small(candidates.select("row_id")), "row_id", "left_anti"
    )
    return candidates.join(
        non_candidates.groupBy("key").agg(summary.alias("others")), "key", "left"
    )


def _pooled_fit(
    points: np.ndarray, summary: dict | None
) -> tuple[int, float, float, float]:
    """Fit a line to (x, y) `points` plus the `summary` of the other rows. Return row count, slope, intercept, MSE."""
    weights = np.ones(len(points))
    scatter = np.zeros((2, 2))
    x_values = points[:, 0]
    if summary:
        x_values = np.append(x_values, [summary["min_x"], summary["max_x"]])
        points = np.vstack([points, [summary["mean_x"], summary["mean_y"]]])
        weights = np.append(weights, summary["n"])
        scatter = np.array(
            [[summary["xx"], summary["xy"]], [summary["xy"], summary["yy"]]]
        )
    mean = np.average(points, axis=0, weights=weights)
    (xx, xy), _ = scatter + (weights * (points - mean).T) @ (points - mean)
    slope = xy / xx if x_values.min() < x_values.max() else 0.0
    residual_coefs = np.array([-slope, 1.0])
    squared_error = weights @ np.square((points - mean) @ residual_coefs) + max(
        residual_coefs @ scatter @ residual_coefs, 0.0
    )
    return (
        int(weights.sum()),
        slope,
        mean @ residual_coefs,
        squared_error / weights.sum(),
    )


def _refit_group(candidates: pd.DataFrame, fits: int, k: int) -> pd.DataFrame:
    """Refit and trim one group while its shortlist is guaranteed to contain the largest residuals."""
    initial = candidates.iloc[0]
    summary = initial.others
    results = []
    stopped_early = False
    for round_no in range(initial.fits_done + 1, fits + 1):
        if len(candidates) + (summary["n"] if summary else 0) <= 2 * k:
            break
        n_rows, slope, intercept, mse = _pooled_fit(
            candidates[["x", "y"]].to_numpy(), summary
        )
        candidates = candidates.assign(
            misfit=(candidates.y - (intercept + slope * candidates.x)).abs()
        )
        outliers = candidates.sort_values(
            ["misfit", "row_id"], ascending=[False, True]
        ).head(k)
        if summary and results:
            # Two lines differ most at an endpoint of the x range, which bounds how much any residual can have grown.
            endpoints = np.array([summary["min_x"], summary["max_x"]])
            max_shift = np.abs(
                intercept - initial.intercept + (slope - initial.slope) * endpoints
            ).max()
            stopped_early = (
                len(outliers) < k
                or outliers.misfit.min() <= summary["max_misfit"] + max_shift
            )
            if stopped_early:
                break
        results.append(
            (
                initial.key,
                round_no,
                n_rows,
                slope,
                intercept,
                mse,
                outliers.row_id.tolist(),
            )
        )
        candidates = candidates.drop(outliers.index)
    return pd.DataFrame(results, columns=["key", *_FIT_COLUMNS]).assign(
        is_cut_short=stopped_early
    )
