"""Analyse the relationship between cost and production per technology, which all forecasts rely on."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.catalogue import job
from sparkspread.functions.dates import month_start
from sparkspread.functions.numbers import cast_to_double
from sparkspread.operators.statistics import BINS, least_squares_line, pearson
from sparkspread.operators.trimmed_lines import fit_trimmed_lines
from sparkspread.plans.exploration.frames import (
    read_plant_totals,
    aggregate_technology_months,
    trim_costs,
)


def cost_lines(totals_df: DataFrame) -> DataFrame:
    """Compute the least-squares fit of cost on energy, their correlation and the cost per MWh for each technology."""
    return totals_df.groupBy("id_tecnologia").agg(
        F.count("*").alias("n_rows"),
        *least_squares_line("power", "cost"),
        pearson("power", "cost").alias("pearson"),
        F.try_divide(F.sum("cost"), F.sum("power").cast("double")).alias("unit_cost"),
    )


def predict_cost_from_line(power_col: str) -> Column:
    """Predict cost from the energy in `power_col` using each row's `slope` and `intercept`."""
    return F.col("intercept") + F.col("slope") * F.col(power_col)


@job
def technology_cost_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of cost on energy for each technology, using all of its plant-months."""
    return cost_lines(read_plant_totals(spark, data_dir))


@job
def technology_month_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly energy, cost and cost per MWh for each technology, excluding outliers."""
    return aggregate_technology_months(
        trim_costs(read_plant_totals(spark, data_dir))
    ).select(
        "version_ym",
        "num_tech",
        month_start(F.col("version_ym")).alias("month_start"),
        F.col("power").cast("double"),
        "cost",
        "n_rows",
        (F.col("cost") / F.col("power").cast("double")).alias("unit_cost"),
    )


@job
def plant_cost_power_series(
    spark: SparkSession, data_dir: str, technology: str | None = None
) -> DataFrame:
    """Return energy, cost and cost per MWh by plant-month, excluding outliers, optionally for one technology."""
    plants_df = trim_costs(read_plant_totals(spark, data_dir)).withColumns(
        cast_to_double("power")
    )
    filtered_df = (
        plants_df.filter(F.col("id_tecnologia") == technology)
        if technology
        else plants_df
    )
    return filtered_df.select(
        "id_upr",
        "id_tecnologia",
        month_start(F.col("version_ym")).alias("month_start"),
        "power",
        "cost",
        F.try_divide("cost", "power").alias("unit_cost"),
    )


def _exact_bin(
    column: str, low: Decimal | int | None, high: Decimal | int | None, bins: int
) -> Column:
    """Compute the bin index with decimal arithmetic, so boundary values always fall in the upper bin."""
    if low == high:
        return F.lit(0)
    return F.expr(
        f"int(least(({bins} * (CAST({column} AS DECIMAL(24, 2)) - {low})) div {high - low}, {bins - 1}))"
    )


@job
def cost_power_density(
    spark: SparkSession, data_dir: str, bins: int = BINS
) -> DataFrame:
    """Build a 2D histogram of cost and energy per technology, small enough to plot at any table size."""
    totals_df = read_plant_totals(spark, data_dir)
    axes = ("cost", "power")
    ranges = totals_df.agg(
        *(F.array(F.min(axis), F.max(axis)) for axis in axes)
    ).first()
    bin_cols = [
        _exact_bin(axis, low, high, bins).alias(f"{axis}_bin")
        for axis, (low, high) in zip(axes, ranges)
    ]
    return totals_df.groupBy("id_tecnologia", *bin_cols).agg(
        F.count("*").alias("n_rows")
    )


@job
def iterated_residual_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each technology's regression ten times, dropping the five largest absolute residuals after each fit."""
    fits_df = fit_trimmed_lines(
        read_plant_totals(spark, data_dir),
        "id_tecnologia",
        "power",
        "cost",
        fits=10,
        k=5,
    )
    return fits_df.withColumn("worst_row_id", F.col("dropped")[0]).drop("dropped")
