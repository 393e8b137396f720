"""Read monthly stage tables from text exports, where each source has its own columns and encoding."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.functions.text import LATIN_1
from sparkspread.runtime import create_small_dataframe
from sparkspread.sources.delimited import read_delimited_text
from sparkspread.sources.listing import list_data_files, group_files_by_header
from sparkspread.sources.schemas import HEADER_ALIASES, SCHEMAS

# Sources in a stage export folder, as (source name, target stage table, encoding).
STAGE_SOURCES = (
    ("settlements_eur", "stage_market", LATIN_1),
    ("settlements_mwh", "stage_market", LATIN_1),
    ("ledger", "stage_costs", "UTF-8"),
    ("waste", "stage_costs", "UTF-8"),
)


def read_stage_source(
    spark: SparkSession, path: str, table: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read text files into a stage table's schema, matching columns by each file's header. Missing columns are null."""
    if not list_data_files(spark, path):
        raise FileNotFoundError(f"There is no stage text at {path}.")
    schema = SCHEMAS[table]
    dfs = [create_small_dataframe(spark, [], schema.toDDL())]
    for paths in group_files_by_header(spark, path, encoding).values():
        raw_df = read_delimited_text(spark, paths, encoding, line_breaks_in_values=True)
        dfs.append(
            raw_df.toDF(
                *(HEADER_ALIASES.get(name, name).lower() for name in raw_df.columns)
            )
        )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    ).select(*schema.names)


def read_stage_text(
    spark: SparkSession, paths: dict[str, str], encoding: str | None = None
) -> list[DataFrame]:
    """Read `STAGE_SOURCES` from `paths` into the market and cost stages. `encoding` overrides each source's default."""
    euros_df, energy_df, ledger_df, waste_df = (
        read_stage_source(spark, paths[name], table, encoding or default)
        for name, table, default in STAGE_SOURCES
    )
    ledger_df = ledger_df.withColumn("cost_source", F.lit("ledger"))
    waste_df = waste_df.withColumn("cost_source", F.lit("waste"))
    return [euros_df.union(energy_df), ledger_df.union(waste_df)]
