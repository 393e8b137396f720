"""Streaming jobs over ledger balances and monthly stage tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sparkspread.catalogue import job
from sparkspread.functions.numbers import cast_to_double, sum_or_zero, truncate_to_euros
from sparkspread.operators.joins import broadcast_if_small
from sparkspread.plans.costs.ledger import (
    ACCOUNT,
    aggregate_account_balances,
    filter_ledger_entries,
    with_monthly_change,
)
from sparkspread.plans.exploration.cost_lines import (
    predict_cost_from_line,
    technology_cost_lines,
)
from sparkspread.plans.forecasting.rivals import (
    COMPETITOR_PLANT_MONTH,
    aggregate_competitor_production,
)
from sparkspread.plans.margin.stages import (
    clean_stage,
    energy_sum,
    is_company,
    is_euros,
    union_stages,
)
from sparkspread.plans.settlements.monthly import add_up
from sparkspread.runtime import run_concurrently
from sparkspread.sources.concept_rules import (
    COST_SIDE,
    MARKET_SIDE,
    ConceptRules,
    read_concept_rules,
)
from sparkspread.sources.incremental import (
    Delivery,
    IncrementalTable,
    month_partition,
    year_partition,
)
from sparkspread.sources.outputs import OutputFolder
from sparkspread.streaming.feeds import (
    run_available_now,
    build_batch_writer,
    replay_table,
)
from sparkspread.study import PLANT_MONTH_KEYS


def build_account_months_writer(
    ledger_df: DataFrame, rules: ConceptRules, table: IncrementalTable
) -> DataStreamWriter:
    """Build a writer that upserts each account's balances and monthly changes into a table partitioned by year.

    A late balance also affects the following month, so monthly changes are recomputed for each affected year.
    """

    def recompute_monthly_changes(df: DataFrame) -> DataFrame:
        # Each account has at most two rows per month here, so the sum and the window can share one shuffle by account.
        return with_monthly_change(aggregate_account_balances(df.repartition(*ACCOUNT)))

    def upsert_batch(delivery: Delivery, batch_df: DataFrame) -> None:
        balances_df = aggregate_account_balances(batch_df).withColumn(
            "monthly", F.col("balance")
        )
        table.merge(delivery, balances_df, recompute_monthly_changes)

    return build_batch_writer(
        table,
        filter_ledger_entries(ledger_df, rules).dropna(subset="version_ym"),
        upsert_batch,
    )


@job
def stream_ledger_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly ledger costs per account from year-to-date balances that may arrive out of order."""
    outputs = OutputFolder(spark, output_dir)
    accounts_table = IncrementalTable(outputs, "account_months", year_partition())
    ledger_df = replay_table(outputs, data_dir, "ledger_balances")
    run_available_now(
        build_account_months_writer(
            ledger_df, read_concept_rules(spark, data_dir), accounts_table
        )
    )
    return accounts_table.read().withColumns(cast_to_double("balance", "monthly"))


def build_plant_margins_writer(
    market_df: DataFrame,
    costs_df: DataFrame,
    rules: ConceptRules,
    table: IncrementalTable,
) -> DataStreamWriter:
    """Build a writer that upserts the known company's revenue, costs and energy per plant and month.

    The two streams are unioned rather than joined, so neither has to wait for the other.
    """

    def sum_euros(side: str) -> Column:
        is_included = is_euros() & F.col("id_concepto_ctrl").isin(rules.on_side(side))
        return sum_or_zero(F.when(is_included, truncate_to_euros(F.col("valor"))))

    revenue = sum_euros(MARKET_SIDE)
    cost = sum_euros(COST_SIDE)
    agg_exprs = {
        "revenue": revenue,
        "costs": cost,
        "integral_margin": revenue + cost,
        "power_mwh": energy_sum(),
    }

    def upsert_batch(delivery: Delivery, batch_df: DataFrame) -> None:
        updates_df = batch_df.groupBy(*PLANT_MONTH_KEYS).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        table.merge(delivery, updates_df, partial(add_up, keys=PLANT_MONTH_KEYS))

    stages_df = union_stages(clean_stage(market_df), clean_stage(costs_df))
    return build_batch_writer(
        table,
        stages_df.filter(is_company()).dropna(subset=PLANT_MONTH_KEYS),
        upsert_batch,
    )


@job
def stream_plant_margin(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each plant's monthly margin and energy from separate market and cost streams."""
    outputs = OutputFolder(spark, output_dir)
    margins_table = IncrementalTable(outputs, "plant_margins", month_partition())
    market_df, costs_df = run_concurrently(
        spark,
        [
            partial(replay_table, outputs, data_dir, name)
            for name in ("stage_market", "stage_costs")
        ],
    )
    run_available_now(
        build_plant_margins_writer(
            market_df, costs_df, read_concept_rules(spark, data_dir), margins_table
        )
    )
    return margins_table.read().withColumns(cast_to_double("power_mwh"))


def build_rival_estimates_writer(
    market_df: DataFrame, models_df: DataFrame, table: IncrementalTable
) -> DataStreamWriter:
    """Build a writer that upserts competitor plant production and costs estimated by per-technology linear models."""
    coefficients_df = broadcast_if_small(
        models_df.select("id_tecnologia", "slope", "intercept")
    )

    def rescore(df: DataFrame) -> DataFrame:
        production_df = add_up(df.drop("estimated_cost"), COMPETITOR_PLANT_MONTH)
        joined_df = production_df.join(coefficients_df, "id_tecnologia", "left")
        return joined_df.withColumn(
            "estimated_cost", predict_cost_from_line("power_mwh")
        )

    def upsert_batch(delivery: Delivery, batch_df: DataFrame) -> None:
        unscored_df = aggregate_competitor_production(batch_df).withColumn(
            "estimated_cost", F.lit(None).cast("double")
        )
        table.merge(delivery, unscored_df, rescore)

    return build_batch_writer(table, clean_stage(market_df), upsert_batch)


@job
def stream_rival_cost_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate competitor costs as production data arrives. Linear models are fitted once and reused on restart."""
    outputs = OutputFolder(spark, output_dir)
    if not outputs.has("cost_lines"):
        outputs.write("cost_lines", technology_cost_lines(spark, data_dir))
    estimates_table = IncrementalTable(outputs, "rival_estimates", month_partition())
    market_df = replay_table(outputs, data_dir, "stage_market")
    run_available_now(
        build_rival_estimates_writer(
            market_df, outputs.read("cost_lines"), estimates_table
        )
    )
    return estimates_table.read().withColumns(cast_to_double("power_mwh"))
