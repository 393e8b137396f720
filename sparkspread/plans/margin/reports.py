"""Reconciliation and summary reports for the margin's input data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkspread.catalogue import job
from sparkspread.functions.numbers import cast_to_double, sum_or_zero, truncate_to_euros
from sparkspread.operators.statistics import describe
from sparkspread.plans.margin.stages import (
    is_company,
    is_energy,
    is_euros,
    read_stage,
    read_stages,
    revenue_and_energy,
)
from sparkspread.runtime import create_small_dataframe
from sparkspread.sources.concept_rules import COST_SIDE, read_concept_rules
from sparkspread.sources.outputs import OutputFolder
from sparkspread.study import PLANT_MONTH_KEYS

CONCEPT = "id_concepto_ctrl"


@job
def margin_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return euro control totals per source, broken down into wide-table rows, null-key rows and unlisted concepts."""
    has_wide_column = F.col(CONCEPT).isin(
        list(read_concept_rules(spark, data_dir).wide_columns)
    )
    has_null_key = F.expr(
        " OR ".join(f"{key} IS NULL" for key in (*PLANT_MONTH_KEYS, CONCEPT))
    )
    category = (
        F.when(has_null_key, "null_key")
        .when(has_wide_column, "wide")
        .otherwise("unlisted")
    )
    category_totals_df = (
        read_stages(spark, data_dir)
        .filter(is_euros() & is_company())
        .groupBy("origin", category.alias("fate"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("valor")).alias("n_unreadable"),
            sum_or_zero("valor").alias("exact"),
            F.sum(truncate_to_euros(F.col("valor"))).alias("whole"),
        )
    )
    return (
        category_totals_df.withColumn(
            "origin", F.explode(F.array("origin", F.lit("all")))
        )
        .groupBy("origin")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_unreadable").alias("n_unreadable"),
            F.sum("exact").cast("double").alias("exact_total"),
            F.sum("whole").alias("long_total"),
            *(
                sum_or_zero(F.when(F.col("fate") == name, F.col("whole"))).alias(
                    f"{name}_total"
                )
                for name in ("null_key", "unlisted", "wide")
            ),
        )
    )


@job
def concept_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each concept as present, missing from the source data, or unlisted in the margin's concept rules."""
    euros_df = (
        read_stages(spark, data_dir)
        .filter(is_euros() & is_company())
        .dropna(subset=CONCEPT)
    )
    actual_df = euros_df.groupBy(CONCEPT).agg(
        F.count("*").alias("n_rows"),
        F.sum(truncate_to_euros(F.col("valor"))).alias("total"),
    )
    margin_sides = read_concept_rules(spark, data_dir).sides
    expected_df = create_small_dataframe(
        spark, margin_sides.items(), f"{CONCEPT} string, margin_side string"
    )
    coverage = (
        F.when(F.isnull("margin_side"), "unlisted")
        .when(F.isnull("n_rows"), "missing")
        .otherwise("present")
    )
    concepts_df = actual_df.join(expected_df, CONCEPT, "full")
    return concepts_df.select(
        CONCEPT, coverage.alias("coverage"), "margin_side", "n_rows", "total"
    ).fillna(0)


@job
def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plants by availability of cost, revenue and energy data, per month and technology."""
    is_market = F.col("origin") == "market"
    flags = {
        "has_costs": ~is_market,
        "has_revenue": is_market & is_euros(),
        "has_energy": is_energy(),
    }
    return (
        read_stages(spark, data_dir)
        .filter(is_company() & (is_euros() | is_energy()))
        .dropna(subset=PLANT_MONTH_KEYS)
        .groupBy(*PLANT_MONTH_KEYS)
        .agg(*(F.bool_or(condition).alias(name) for name, condition in flags.items()))
        .groupBy("version_ym", "id_tecnologia", *flags)
        .agg(F.count("*").alias("n_plants"))
    )


@job
def power_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy summary statistics for all companies, the known company, and its plant-month totals."""
    energy_df = read_stage(spark, data_dir, "stage_market").filter(is_energy())
    steps = ["all_companies", "one_company", "plant_month"]

    def explode_steps(step_names: Column) -> list[Column]:
        return [F.explode(step_names).alias("step_name"), F.col("valor").cast("double")]

    row_level_df = energy_df.select(
        *explode_steps(
            F.when(is_company(), F.lit(steps[:2])).otherwise(F.lit(steps[:1]))
        )
    )
    plant_months_df = (
        energy_df.filter(is_company())
        .dropna(subset=PLANT_MONTH_KEYS)
        .groupBy(*PLANT_MONTH_KEYS)
        .agg(sum_or_zero("valor").alias("valor"))
        .select(*explode_steps(F.lit(steps[2:])))
    )
    stats_df = describe(row_level_df.unionByName(plant_months_df), "step_name", "valor")
    steps_df = create_small_dataframe(spark, zip(steps), "step_name string")
    return (
        steps_df.join(stats_df, "step_name", "left")
        .fillna({"n_values": 0})
        .withColumnsRenamed(
            {name: f"{name}_mwh" for name in ("mean", "std", "min", "max")}
        )
    )


@job
def cost_analysis_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cost rollup by technology, concept and month; `detail` is the number of grouping keys in each row."""
    group_keys = ["id_tecnologia", CONCEPT, "version_ym"]
    is_cost = F.col(CONCEPT).isin(
        read_concept_rules(spark, data_dir).on_side(COST_SIDE)
    )
    costs_df = (
        read_stage(spark, data_dir, "stage_costs")
        .filter(is_company() & is_cost)
        .dropna(subset=group_keys)
    )
    # Pre-aggregate to the finest grain, because rollup replicates its input once per grouping level.
    aggregated_df = costs_df.groupBy(*group_keys).agg(
        F.sum(truncate_to_euros(F.col("valor"))).alias("cost")
    )
    detail_level = len(group_keys) - F.bit_count(F.grouping_id())
    totals_df = aggregated_df.rollup(*group_keys).agg(
        detail_level.alias("detail"), F.sum("cost").alias("cost")
    )
    return OutputFolder(spark, output_dir).write(
        "cost_analysis", totals_df.select("detail", *group_keys, "cost")
    )


@job
def technology_captured_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each technology's monthly captured price (EUR/MWh) with the market-wide price."""
    market_df = read_stage(spark, data_dir, "stage_market")
    rules = read_concept_rules(spark, data_dir)
    totals_df = revenue_and_energy(market_df, rules, ["version_ym", "id_tecnologia"])
    month_window = Window.partitionBy("version_ym")

    def price_per_mwh(revenue: Column, energy: Column) -> Column:
        return F.when(energy > 0, F.try_divide(revenue.cast("double"), energy))

    price_cols = {
        "captured_price": price_per_mwh(F.col("revenue"), F.col("power_mwh")),
        "market_price": price_per_mwh(
            F.sum("revenue").over(month_window), F.sum("power_mwh").over(month_window)
        ),
    }
    return totals_df.withColumns(price_cols).withColumns(
        cast_to_double("revenue", "power_mwh")
    )
