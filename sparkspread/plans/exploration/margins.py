"""Analyse the integral margin of plants: totals, extremes, trends and drivers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkspread.catalogue import job
from sparkspread.functions.numbers import cast_to_double
from sparkspread.operators.ordering import top_k_with_rank
from sparkspread.operators.outliers import (
    drop_top_k,
    mark_outliers_iteratively,
    trim_outliers,
)
from sparkspread.operators.statistics import correlation_matrix, pearson
from sparkspread.plans.exploration.frames import read_plant_totals, with_technology_code
from sparkspread.plans.margin.wide_table import integral_margin
from sparkspread.runtime import materialize
from sparkspread.sources.concept_rules import COST_SIDE, MARKET_SIDE
from sparkspread.sources.tables import read_table
from sparkspread.study import CONCEPT_COLUMNS, COST_COLUMNS, PLANT_MONTH_KEYS


@job
def integral_margin_and_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total costs, total margin, energy and cost per MWh for each plant-month."""
    totals_df = read_plant_totals(spark, data_dir).withColumns(cast_to_double("power"))
    return totals_df.withColumn(
        "unit_cost", F.try_divide("cost", "power")
    ).withColumnRenamed("cost", "integral_costs")


@job
def margin_extremes(
    spark: SparkSession, data_dir: str, highest: int = 5, lowest: int = 3
) -> DataFrame:
    """Return the plant-months with the highest and lowest margins."""
    totals_df = read_plant_totals(spark, data_dir).withColumns(cast_to_double("power"))
    top_df, bottom_df = (
        top_k_with_rank(totals_df, [direction("integral_margin"), "row_id"], k).select(
            F.lit(side).alias("side"),
            "rank_no",
            "row_id",
            *PLANT_MONTH_KEYS,
            "power",
            "integral_margin"
        )
        for side, direction, k in (
            ("highest", F.desc, highest),
            ("lowest", F.asc, lowest),
        )
    )
    return top_df.unionByName(bottom_df)


@job
def plant_margin_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's monthly margin, change from its previous available month and year-to-date total."""
    margin = F.col("integral_margin")
    # Aggregate first so each plant's window partition has one row per month.
    monthly_df = (
        read_plant_totals(spark, data_dir)
        .groupBy("id_upr", "version_ym")
        .agg(F.sum(margin).alias("integral_margin"))
    )
    plant_window = Window.partitionBy("id_upr").orderBy("version_ym")
    ytd_window = Window.partitionBy("id_upr", F.expr("version_ym div 100")).orderBy(
        "version_ym"
    )
    return monthly_df.withColumns(
        {
            "margin_change": margin - F.lag(margin).over(plant_window),
            "margin_ytd": F.sum(margin).over(ytd_window),
        }
    )


@job
def margin_exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margin and energy after removing two-sigma outliers and the row with the lowest remaining margin."""
    measures = ["num_tech", "power", "integral_margin"]
    encoded_df = with_technology_code(read_plant_totals(spark, data_dir)).withColumns(
        cast_to_double("power")
    )
    inliers_df = trim_outliers(
        materialize(encoded_df.select("row_id", *measures)), measures
    )
    return drop_top_k(inliers_df, ["integral_margin", "row_id"], k=1)


@job
def iterated_outlier_trim(
    spark: SparkSession, data_dir: str, max_passes: int = 5
) -> DataFrame:
    """Label each plant-month with the pass, if any, in which it is flagged as a margin or energy outlier."""
    measures = ["integral_margin", "power"]
    totals_df = read_plant_totals(spark, data_dir).withColumns(cast_to_double("power"))
    return mark_outliers_iteratively(
        materialize(totals_df.select("row_id", *measures)), measures, max_passes
    )


@job
def concept_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of month, concepts and energy, excluding nulls pairwise."""
    wide_df = read_table(spark, data_dir, "plant_months")
    return correlation_matrix(wide_df, ["version_ym", *CONCEPT_COLUMNS, "power_mwh"])


@job
def concept_margin_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each concept's total, share of all absolute amounts and correlation with the integral margin."""
    wide_df = read_table(spark, data_dir, "plant_months").withColumn(
        "margin", integral_margin()
    )
    long_df = wide_df.unpivot("margin", CONCEPT_COLUMNS, "concept", "euros").fillna(
        {"euros": 0}
    )
    concepts_df = materialize(
        long_df.groupBy("concept").agg(
            F.sum("euros").alias("total"),
            F.sum(F.abs("euros")).alias("moved"),
            pearson("euros", "margin").alias("pearson"),
        )
    )
    side = F.when(F.col("concept").isin(*COST_COLUMNS), COST_SIDE).otherwise(
        MARKET_SIDE
    )
    share = F.try_divide("moved", concepts_df.agg(F.sum("moved")).scalar())
    return concepts_df.select(
        "concept", side.alias("margin_side"), "total", share.alias("share"), "pearson"
    )
