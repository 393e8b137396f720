"""Extrapolate the known company's costs to its competitors, which run the same technologies at similar prices."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.catalogue import job
from sparkspread.functions.dates import is_six_digits
from sparkspread.functions.numbers import cast_to_double, sum_or_zero
from sparkspread.models import LABEL, PREDICTION
from sparkspread.models.metrics import mean_error, with_null_predictions
from sparkspread.models.settings import BOOSTED_MIN_LEAF, Boosting
from sparkspread.models.trees import fit_trees, load_trees
from sparkspread.operators.joins import broadcast_if_small
from sparkspread.plans.exploration.cost_lines import (
    predict_cost_from_line,
    technology_cost_lines,
)
from sparkspread.plans.exploration.frames import read_plant_totals
from sparkspread.plans.forecasting.features import (
    TECHNOLOGY_FLAGS,
    technology_flags,
    drop_refunds,
    year_and_month,
)
from sparkspread.plans.forecasting.reporting import report_hyperparameters
from sparkspread.plans.margin.stages import (
    energy_sum,
    is_company,
    is_energy,
    read_stage,
    read_stages,
    revenue_and_energy,
)
from sparkspread.runtime import materialize
from sparkspread.sources.concept_rules import COST_SIDE, read_concept_rules
from sparkspread.sources.outputs import OutputFolder
from sparkspread.study import KNOWN_COMPANY, PLANT_MONTH_KEYS, RIVAL_COMPANIES

COMPETITOR_PLANT_MONTH = (*PLANT_MONTH_KEYS, "id_grupo_empresarial")

# Features that are publicly available for competitor plants.
PUBLIC_FEATURES = ("power", "version_y", "version_m", *TECHNOLOGY_FLAGS)


def _is_competitor() -> Column:
    return F.col("id_grupo_empresarial").isin(*RIVAL_COMPANIES)


def _cost_and_margin(cost: Column) -> list[Column]:
    return [
        cost.alias("estimated_cost"),
        (F.col("revenue") + cost).alias("estimated_margin"),
    ]


def aggregate_competitor_production(market_df: DataFrame) -> DataFrame:
    """Aggregate the cleaned market stage to an exact `power_mwh` total per competitor plant and month."""
    energy_df = market_df.filter(is_energy() & _is_competitor()).dropna(
        subset=PLANT_MONTH_KEYS
    )
    return energy_df.groupBy(*COMPETITOR_PLANT_MONTH).agg(
        sum_or_zero("valor").alias("power_mwh")
    )


@job
def rival_margin_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate other companies' margins from the known company's cost per MWh for the same month and technology."""
    rules = read_concept_rules(spark, data_dir)
    concept = F.col("id_concepto_ctrl")
    group_keys = ["version_ym", "id_grupo_empresarial", "id_tecnologia"]
    join_keys = ["version_ym", "id_tecnologia"]
    totals_df = revenue_and_energy(
        read_stage(spark, data_dir, "stage_market"), rules, group_keys
    )
    companies_df = materialize(
        totals_df.withColumns(cast_to_double("revenue", "power_mwh"))
    )
    unit_costs_df = (
        read_stage(spark, data_dir, "stage_costs")
        .filter(is_company() & concept.isin(rules.on_side(COST_SIDE)))
        .groupBy(*join_keys)
        .agg(sum_or_zero("valor").alias("cost"))
        .join(companies_df.filter(is_company() & (F.col("power_mwh") > 0)), join_keys)
        .select(*join_keys, F.try_divide("cost", "power_mwh").alias("unit_cost"))
    )
    competitors_df = companies_df.filter(~is_company()).join(
        unit_costs_df, join_keys, "left"
    )
    return competitors_df.select(
        *companies_df.columns,
        "unit_cost",
        *_cost_and_margin(F.col("unit_cost") * F.col("power_mwh"))
    )


@job
def rival_plant_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each competitor plant's monthly margin from published revenue and its technology's cost regression."""
    market_df = read_stage(spark, data_dir, "stage_market").filter(_is_competitor())
    totals_df = revenue_and_energy(
        market_df, read_concept_rules(spark, data_dir), COMPETITOR_PLANT_MONTH
    )
    coefficients_df = broadcast_if_small(technology_cost_lines(spark, data_dir))
    plants_df = totals_df.withColumns(cast_to_double("revenue", "power_mwh")).join(
        coefficients_df, "id_tecnologia", "left"
    )
    return plants_df.select(
        *totals_df.columns, *_cost_and_margin(predict_cost_from_line("power_mwh"))
    )


@job
def rival_cost_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the known plants' cost regressions against available booked costs, per company and technology."""
    cost_concepts = read_concept_rules(spark, data_dir).on_side(COST_SIDE)
    is_cost = (F.col("origin") != "market") & F.col("id_concepto_ctrl").isin(
        cost_concepts
    )
    plant_months_df = (
        read_stages(spark, data_dir)
        .filter(
            F.col("id_grupo_empresarial").isin(KNOWN_COMPANY, *RIVAL_COMPANIES)
            & (is_cost | is_energy())
        )
        .groupBy(*COMPETITOR_PLANT_MONTH)
        .agg(
            F.sum(F.when(is_cost, F.coalesce("valor", F.lit(0)))).alias(LABEL),
            energy_sum().alias("power_mwh"),
        )
        .dropna()
    )
    coefficients_df = broadcast_if_small(
        technology_cost_lines(spark, data_dir).dropna(subset="slope")
    )
    predictions_df = plant_months_df.join(coefficients_df, "id_tecnologia").withColumn(
        PREDICTION, predict_cost_from_line("power_mwh")
    )
    return predictions_df.groupBy("id_grupo_empresarial", "id_tecnologia").agg(
        F.count("*").alias("n_scored"),
        F.sum(LABEL).cast("double").alias("booked_cost"),
        F.sum(PREDICTION).alias("estimated_cost"),
        mean_error("mae").alias("mae"),
        mean_error("mse").alias("mse"),
    )


@job
def rival_cost_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_leaf: int = BOOSTED_MIN_LEAF,
) -> DataFrame:
    """Train on the known plants, save the model, and forecast each competitor plant's monthly cost.

    If the training set is empty, no model is saved and the forecasts are null.
    """
    outputs = OutputFolder(spark, output_dir)
    params = Boosting(min_leaf=min_leaf)
    feature_cols = {**year_and_month(), **technology_flags()}
    train_df = materialize(
        drop_refunds(read_plant_totals(spark, data_dir))
    ).withColumns(feature_cols)
    production_df = aggregate_competitor_production(
        read_stage(spark, data_dir, "stage_market")
    ).withColumns(cast_to_double("power_mwh"))
    competitors_df = production_df.filter(
        is_six_digits(F.col("version_ym"))
    ).withColumns({"power": F.col("power_mwh"), **feature_cols})
    if train_df.isEmpty():
        predictions_df = with_null_predictions(competitors_df)
    else:
        outputs.save(
            "cost_model",
            partial(fit_trees(train_df, PUBLIC_FEATURES, params).save, spark),
        )
        report_hyperparameters(outputs, "cost_model", params)
        predictions_df = load_trees(spark, outputs.location("cost_model")).predict(
            competitors_df
        )
    forecasts_df = predictions_df.select(
        *COMPETITOR_PLANT_MONTH, "power_mwh", F.col(PREDICTION).alias("predicted_cost")
    )
    return outputs.write("rival_cost_forecasts", forecasts_df)
