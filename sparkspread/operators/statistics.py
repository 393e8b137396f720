"""Descriptive statistics built from aggregates that support map-side partial aggregation."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkspread.operators.joins import broadcast_if_small
from sparkspread.operators.ordering import with_running_count
from sparkspread.runtime import create_small_dataframe

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
BINS = 50


def varies(value: Column | str) -> Column:
    """Aggregate: whether a group is non-constant. Avoids variance, which rounding error can make non-zero."""
    return F.min(value) < F.max(value)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: the Pearson correlation of two non-null columns; null if either is constant."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        varies(x) & varies(y), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), coefficient))
    )


def slope(x: Column | str, y: Column | str) -> Column:
    """Aggregate: the slope of the least-squares line of `y` on `x`; null if `x` is constant."""
    return F.when(varies(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))


def least_squares_line(x: str, y: str, flat_if_constant: bool = False) -> list[Column]:
    """Aggregates: `slope` and `intercept`. Constant `x` gives nulls, or 0 and the mean of `y` if `flat_if_constant`."""
    line_slope = (
        F.coalesce(slope(x, y), F.lit(0.0)) if flat_if_constant else slope(x, y)
    )
    intercept = F.avg(F.col(y).cast("double")) - line_slope * F.avg(
        F.col(x).cast("double")
    )
    return [line_slope.alias("slope"), intercept.alias("intercept")]


def describe(df: DataFrame, group_col: str, value: str) -> DataFrame:
    """Compute `n_values`, `mean`, sample `std`, `min`, exact quartiles and `max` of each group's non-null values.

    Spark's exact `percentile` collects a whole group in one task. Instead, the distinct values are counted and
    sorted across tasks, and each quartile is linearly interpolated between the values at the two closest ranks.
    """
    counts = (
        df.dropna(subset=[group_col, value])
        .groupBy(group_col, value)
        .agg(F.count("*").alias("times"))
    )
    ranked = with_running_count(counts, [group_col, value], "times", "seen")
    x = F.col(value).cast("double")
    frequency = F.col("times")
    n = F.col("n_values")
    totals = ranked.groupBy(group_col).agg(
        F.sum(frequency).alias("n_values"),
        (F.sum(x * frequency) / F.sum(frequency)).alias("mean"),
        F.min(F.col("seen") - frequency).alias("in_earlier_groups"),
    )
    cumulative_count = F.col("seen") - F.col("in_earlier_groups")

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(cumulative_count > rank, x))

    def quantile(probability: float) -> Column:
        position = probability * (n - 1)
        lower = value_at_rank(F.floor(position))
        upper = value_at_rank(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    return (
        ranked.join(broadcast_if_small(totals), group_col)
        .groupBy(group_col, "n_values", "mean")
        .agg(
            F.sqrt(
                F.try_divide(F.sum(frequency * (x - F.col("mean")) ** 2), n - 1)
            ).alias("std"),
            F.min(x).alias("min"),
            *(
                quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max(x).alias("max"),
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n_pairs` and `pearson` for every ordered pair of columns, over the rows where both are non-null.

    Only non-null values are exploded, and only one triangle of the matrix is computed. This needs one small
    aggregation regardless of the column count, and each task shuffles one row per pair of columns.
    """
    values = ", ".join(f"double(`{name}`)" for name in columns)
    positions = ", ".join(
        f"if(`{name}` IS NULL, -1, {index})" for index, name in enumerate(columns)
    )
    upper_triangle = (
        df.selectExpr(
            f"array({values}) AS cells",
            f"array_remove(array({positions}), -1) AS known",
        )
        .withColumn("low", F.explode("known"))
        .withColumn("high", F.explode("known"))
        .filter("low <= high")
        .selectExpr("low", "high", "cells[low] AS x", "cells[high] AS y")
        .groupBy("low", "high")
        .agg(F.count("*").alias("n_pairs"), pearson("x", "y").alias("pearson"))
    )
    pairs = [
        (a, b, min(i, j), max(i, j))
        for (i, a), (j, b) in product(enumerate(columns), repeat=2)
    ]
    matrix = create_small_dataframe(
        df.sparkSession, pairs, "column_a string, column_b string, low int, high int"
    )
    return (
        matrix.join(upper_triangle, ["low", "high"], "left")
        .drop("low", "high")
        .fillna({"n_pairs": 0})
    )


def histogram(df: DataFrame, group_col: str, value: str, bins: int = BINS) -> DataFrame:
    """Count values in equal-width bins over each group's range, including empty bins. The last bin is right-inclusive.

    A group with a single distinct value uses the range [value - 0.5, value + 0.5].
    """
    x = F.col(value)
    low = F.col("low")
    high = F.col("high")
    bin_no = F.col("bin_no")
    non_null_df = df.dropna(subset=[group_col, value])
    padding = F.when(varies(value), 0.0).otherwise(0.5)
    ranges = broadcast_if_small(
        non_null_df.groupBy(group_col).agg(
            (F.min(x) - padding).alias("low"), (F.max(x) + padding).alias("high")
        )
    )

    def bin_edge(index: Column) -> Column:
        return F.when(index >= bins, high).otherwise(
            low + index * ((high - low) / bins)
        )

    # Rounding error can put the estimate off by one bin, so correct it against the reported bin edges.
    estimated_bin = F.floor((x - low) / (high - low) * bins).cast("int")
    corrected_bin = (
        estimated_bin
        - (x < bin_edge(estimated_bin)).cast("int")
        + (x >= bin_edge(estimated_bin + 1)).cast("int")
    )
    binned_df = non_null_df.join(ranges, group_col).select(
        group_col,
        low,
        high,
        F.least(corrected_bin, F.lit(bins - 1)).alias("bin_no"),
        F.lit(1).alias("n_rows"),
    )
    empty_bins = ranges.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))), F.lit(0)
    )
    return (
        binned_df.union(empty_bins)
        .groupBy(
            group_col,
            bin_no,
            bin_edge(bin_no).alias("bin_low"),
            bin_edge(bin_no + 1).alias("bin_high"),
        )
        .agg(F.sum("n_rows").alias("n_rows"))
    )
