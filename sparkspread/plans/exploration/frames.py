"""Narrow DataFrames derived from the wide table for exploration and modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.catalogue import job
from sparkspread.functions.numbers import cast_to_double
from sparkspread.operators.joins import broadcast_if_small
from sparkspread.operators.ordering import number_rows
from sparkspread.operators.outliers import trim_outliers
from sparkspread.plans.margin.wide_table import integral_costs, integral_margin
from sparkspread.sources.tables import read_table
from sparkspread.study import PLANT_MONTH_KEYS, PUMPED_STORAGE, TECHNOLOGIES

# Sort keys for the wide table. `row_id` breaks ties so the order is deterministic.
TABLE_ORDER = (*PLANT_MONTH_KEYS, "row_id")


def compute_plant_totals(wide_df: DataFrame) -> DataFrame:
    """Return each row's keys, `cost`, `integral_margin` and exact `power`, treating nulls as 0."""
    return wide_df.select(
        "row_id",
        *PLANT_MONTH_KEYS,
        integral_costs().alias("cost"),
        integral_margin().alias("integral_margin"),
        F.coalesce("power_mwh", F.lit(0)).alias("power"),
    )


def read_plant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide table from `data_dir` and apply `compute_plant_totals`."""
    return compute_plant_totals(read_table(spark, data_dir, "plant_months"))


def with_technology_code(df: DataFrame) -> DataFrame:
    """Filter to the studied technologies and add their numeric code as `num_tech`."""
    technology = F.col("id_tecnologia")
    code = F.array_position(F.lit(list(TECHNOLOGIES)), technology).cast("int")
    return df.filter(technology.isin(*TECHNOLOGIES)).withColumn("num_tech", code)


def trim_costs(totals_df: DataFrame) -> DataFrame:
    """Filter plant-months for cost modelling by removing outliers, idle months and pumped storage."""
    inliers_df = trim_outliers(
        with_technology_code(totals_df), ["version_ym", "power", "cost", "num_tech"]
    )
    return inliers_df.filter("power > 0 AND cost < 0").filter(
        ~F.col("id_tecnologia").isin(*PUMPED_STORAGE)
    )


def aggregate_technology_months(trimmed_df: DataFrame) -> DataFrame:
    """Sum `power` and `cost` and count rows by month and technology code."""
    return trimmed_df.groupBy("version_ym", "num_tech").agg(
        F.sum("power").alias("power"),
        F.sum("cost").alias("cost"),
        F.count("*").alias("n_rows"),
    )


@job
def trimmed_cost_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month, technology code, energy and cost for the plant-months used to compare the simple models."""
    trimmed_df = trim_costs(read_plant_totals(spark, data_dir))
    return trimmed_df.select(
        "row_id", "version_ym", "num_tech", "power", "cost"
    ).withColumns(cast_to_double("power"))


@job
def technology_codes_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each row's technology in order of first appearance, for any number of technologies."""
    wide_df = read_table(spark, data_dir, "plant_months")
    first_seen_df = wide_df.groupBy("id_tecnologia").agg(
        F.min(F.struct("version_ym", "id_upr")).alias("first_row")
    )
    numbered_df, _ = number_rows(first_seen_df, ["first_row", "id_tecnologia"])
    codes_df = numbered_df.select(
        "id_tecnologia", F.col("row_no").cast("int").alias("tech_no")
    )
    return wide_df.join(broadcast_if_small(codes_df), "id_tecnologia").select(
        "row_id", "id_tecnologia", "tech_no"
    )
