"""Pseudonymisation of production units before trades are shared externally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.catalogue import job
from sparkspread.functions.numbers import cast_to_double
from sparkspread.operators.joins import broadcast_if_small
from sparkspread.plans.settlements.monthly import MARKET
from sparkspread.sources.outputs import OutputFolder
from sparkspread.sources.schemas import TRADE_AMOUNTS
from sparkspread.sources.tables import read_table

# Use an allow-list because turbine groups and contract names can also re-identify a unit.
SHARED_COLUMNS = (
    "fc_periodo",
    "alias_upr",
    "id_grupo_empresarial",
    "id_tecnologia",
    MARKET,
    *TRADE_AMOUNTS,
)


def pseudonymise(trades: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace each unit code with its minimum alias, or null if it has none, keeping one row per trade."""
    deduplicated_aliases = aliases.groupBy("id_upr").agg(
        F.min("alias_upr").alias("alias_upr")
    )
    return trades.join(
        broadcast_if_small(deduplicated_aliases), "id_upr", "left"
    ).select(*SHARED_COLUMNS)


@job
def pseudonymise_units(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the trades with aliases in place of unit codes, and report how many have no alias."""
    outputs = OutputFolder(spark, output_dir)
    trades = read_table(spark, data_dir, "market_settlements")
    shared = outputs.write(
        "shared_settlements",
        pseudonymise(trades, read_table(spark, data_dir, "unit_aliases")),
    )
    coverage = shared.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("alias_upr")).alias("n_without_alias"),
    )
    outputs.write("alias_coverage", coverage)
    return shared.withColumns(cast_to_double(*TRADE_AMOUNTS))
