"""Aggregate daily trades into monthly net euros and net energy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.catalogue import job
from sparkspread.functions.dates import month_of_timestamp
from sparkspread.functions.numbers import cast_to_double, sum_or_zero
from sparkspread.functions.text import is_null_or_not_in
from sparkspread.operators.joins import anti_join_values
from sparkspread.runtime import run_concurrently, materialize
from sparkspread.sources.outputs import OutputFolder
from sparkspread.sources.schemas import TRADE_COLUMNS
from sparkspread.sources.tables import read_table
from sparkspread.study import DEFAULT_SCOPE, EUROS, MWH, Scope

MARKET = "id_mercado_electrico"
PLANT_MARKET_MONTH = (
    "version_ym",
    "id_upr",
    "id_grupo_empresarial",
    "id_tecnologia",
    MARKET,
)

EUROS_OUTPUT = "settlements_eur"
ENERGY_OUTPUT = "settlements_mwh"


def with_net_amounts(trades: DataFrame) -> DataFrame:
    """Add the month `version_ym` and the net amounts `euros` and `mwh`, each null if either operand is null."""
    return trades.withColumns(
        {
            "version_ym": month_of_timestamp(F.col("fc_periodo")),
            "euros": F.col("i_v_tot") + F.col("i_c_tot"),
            "mwh": F.col("q_v_tot") + F.col("q_c_tot"),
        }
    )


def is_plant_in_scope(scope: Scope = DEFAULT_SCOPE) -> Column:
    """Return a predicate matching rows whose technology and company are in scope."""
    return F.col("id_tecnologia").isin(*scope.technologies) & F.col(
        "id_grupo_empresarial"
    ).isin(*scope.companies)


def sum_nets(net_amounts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows and sum `euros` and `mwh` per key, treating null amounts as 0."""
    return net_amounts.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        sum_or_zero("euros").alias("euros"),
        sum_or_zero("mwh").alias("mwh"),
    )


def add_up(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial aggregates into one row per key by summing all non-key columns."""
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in totals.columns if name not in keys)
    )


def sum_nonzero_nets(net_amounts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `euros` and `mwh` per key in one aggregation. A measure with no nonzero values is null.

    A zero net amount does not count as a trade, but trades that cancel out over the month sum to zero.
    """
    nonzero_df = net_amounts.filter((F.col("euros") != 0) | (F.col("mwh") != 0))
    return nonzero_df.groupBy(*keys).agg(
        *(F.sum(F.nullif(name, F.lit(0))).alias(name) for name in ("euros", "mwh"))
    )


def unpivot_measures(net_amounts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot `euros` and `mwh` into `id_unidad` and `valor`, dropping null values."""
    measures = [F.col("euros").alias(EUROS), F.col("mwh").alias(MWH)]
    return net_amounts.unpivot(list(keys), measures, "id_unidad", "valor").filter(
        F.col("valor").isNotNull()
    )


def compute_in_scope_nets(trades: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return the net amounts of in-scope trades with their plant, market and month keys."""
    in_scope_trades = trades.filter(
        is_plant_in_scope(scope)
        & is_null_or_not_in(F.col(MARKET), scope.excluded_markets)
    )
    return with_net_amounts(in_scope_trades).select(*PLANT_MARKET_MONTH, "euros", "mwh")


def market_totals(net_amounts: DataFrame) -> DataFrame:
    """Sum `euros` and `mwh` per plant, market and month. Use `add_up` to merge totals from separate batches."""
    return sum_nonzero_nets(net_amounts, PLANT_MARKET_MONTH)


def paid_market_rows(totals: DataFrame) -> DataFrame:
    """Unpivot materialized `market_totals` to long format, excluding markets with energy but no euro amounts."""
    unpaid_markets = (
        totals.groupBy(MARKET)
        .agg(F.count("euros").alias("n_paid"))
        .filter("n_paid = 0")
        .select(MARKET)
    )
    paid_totals = anti_join_values(totals, MARKET, unpaid_markets)
    return unpivot_measures(paid_totals, PLANT_MARKET_MONTH).withColumnRenamed(
        MARKET, "id_concepto_ctrl"
    )


def compute_monthly_settlements(
    trades: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute net euros and net MWh per plant, market and month with one scan and one shuffle of the trades."""
    return paid_market_rows(
        materialize(market_totals(compute_in_scope_nets(trades, scope)))
    )


def publish_settlements(settlements: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Publish the euro and energy rows as separate outputs and return the union of the stored results."""
    euros, energy = run_concurrently(
        outputs.spark,
        [
            lambda: outputs.publish(
                EUROS_OUTPUT, settlements.filter(F.col("id_unidad") == EUROS)
            ),
            lambda: outputs.publish(
                ENERGY_OUTPUT, settlements.filter(F.col("id_unidad") == MWH)
            ),
        ],
    )
    return euros.unionByName(energy)


@job
def market_settlement_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each plant's monthly net euros and net energy in every market."""
    settlements = compute_monthly_settlements(
        read_table(spark, data_dir, "market_settlements")
    )
    return publish_settlements(
        settlements, OutputFolder(spark, output_dir)
    ).withColumns(cast_to_double("valor"))


@job
def settlement_contract_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net amounts at agent, turbine group and bilateral contract granularity for all markets."""
    keys = ["version_ym", *(name for name in TRADE_COLUMNS if name != "fc_periodo")]
    net_amounts = with_net_amounts(
        read_table(spark, data_dir, "market_settlements").filter(is_plant_in_scope())
    )
    return unpivot_measures(sum_nonzero_nets(net_amounts, keys), keys).withColumns(
        cast_to_double("valor")
    )
