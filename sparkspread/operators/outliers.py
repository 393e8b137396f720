"""Outlier detection and removal."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkspread.operators.ordering import Order
from sparkspread.operators.scaling import ScalingStats, measure_scales

DEFAULT_Z_THRESHOLD = 2.0


def _is_outlier(column_stats: dict[str, ScalingStats], z_threshold: float) -> Column:
    conditions = (
        F.abs(F.col(name) - stats.mean) >= z_threshold * stats.deviation
        for name, stats in column_stats.items()
    )
    return reduce(or_, conditions, F.lit(False))


def trim_outliers(
    df: DataFrame, columns: Sequence[str], z_threshold: float = DEFAULT_Z_THRESHOLD
) -> DataFrame:
    """Keep rows whose absolute z-score is below `z_threshold` in every column. A constant column drops all rows."""
    return df.filter(~_is_outlier(measure_scales(df, columns), z_threshold))


def mark_outliers_iteratively(
    df: DataFrame,
    columns: Sequence[str],
    max_passes: int,
    z_threshold: float = DEFAULT_Z_THRESHOLD,
) -> DataFrame:
    """Flag outliers by sigma clipping, recomputing the statistics on the remaining rows and ignoring constant columns.

    Adds `dropped_in`, the pass that flagged the row, or null. Each pass collects only summary statistics,
    so the table is scanned once per pass and never shuffled.
    """
    dropped_in = F.lit(None).cast("int")
    previous_stats = None
    for pass_no in range(1, max_passes + 1):
        column_stats = measure_scales(df.filter(dropped_in.isNull()), columns)
        if column_stats == previous_stats:
            break
        non_constant_stats = {
            name: stats for name, stats in column_stats.items() if stats.deviation > 0
        }
        dropped_in = F.coalesce(
            dropped_in, F.when(_is_outlier(non_constant_stats, z_threshold), pass_no)
        )
        previous_stats = column_stats
    return df.withColumn("dropped_in", dropped_in)


def drop_top_k(df: DataFrame, order: Order, k: int, key: str = "row_id") -> DataFrame:
    """Drop the top `k` rows by `order` with an anti join. Only those `k` keys are broadcast."""
    return df.join(
        F.broadcast(df.orderBy(*order).limit(k).select(key)), key, "left_anti"
    )
