"""Read, clean and profile the monthly stage tables used to compute the margin."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.catalogue import job
from sparkspread.functions.numbers import (
    AMOUNT,
    comma_amount,
    is_decimal_number,
    sum_or_zero,
    truncate_to_euros,
    normalize_decimal_separator,
)
from sparkspread.functions.text import MISSING_MARKER, clean_text, repair_encoding
from sparkspread.runtime import create_small_dataframe
from sparkspread.sources.concept_rules import MARKET_SIDE, ConceptRules
from sparkspread.sources.outputs import OutputFolder
from sparkspread.sources.tables import read_table
from sparkspread.study import EUROS, KNOWN_COMPANY, MWH

STAGE_TABLES = ("stage_costs", "stage_market")
ACCENTED_COLUMNS = ("id_concepto_ctrl", "id_area_sistema")

# `decimal_comma_parse` reports amounts of this magnitude or greater as unparseable.
AMOUNT_LIMIT = 10**15


def clean_stage(stage: DataFrame) -> DataFrame:
    """Trim string columns, convert blanks and NA to null, and parse `valor` as an amount if it is a string."""
    return stage.withColumns(
        {
            name: (
                comma_amount(F.col(name))
                if name == "valor"
                else clean_text(F.col(name))
            )
            for name, dtype in stage.dtypes
            if dtype == "string"
        }
    )


def read_stage(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read and clean a stage table."""
    return clean_stage(read_table(spark, data_dir, table_name))


def union_stages(market: DataFrame, costs: DataFrame) -> DataFrame:
    """Union market and cost rows, tagging each with its `origin`. Missing columns are filled with null.

    All costs are in euros, so their unit is overwritten regardless of its original spelling.
    """
    is_waste = F.col("cost_source") == "waste"
    market_rows = market.withColumn("origin", F.lit("market"))
    cost_rows = costs.withColumns(
        {
            "id_unidad": F.lit(EUROS),
            "origin": F.when(is_waste, "waste").otherwise("ledger"),
        }
    )
    return market_rows.unionByName(
        cost_rows.drop("cost_source"), allowMissingColumns=True
    )


def read_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, clean and union both stage tables."""
    return union_stages(
        read_stage(spark, data_dir, "stage_market"),
        read_stage(spark, data_dir, "stage_costs"),
    )


def is_euros() -> Column:
    """Return a predicate matching stage rows measured in euros."""
    return F.col("id_unidad") == EUROS


def is_energy() -> Column:
    """Return a predicate matching stage rows measured in MWh."""
    return F.col("id_unidad") == MWH


def is_company(company: str = KNOWN_COMPANY) -> Column:
    """Return a predicate matching stage rows that belong to `company`."""
    return F.col("id_grupo_empresarial") == company


def energy_sum() -> Column:
    """Sum MWh per group, treating unparseable amounts as 0. Null if the group has no energy rows."""
    return F.sum(F.when(is_energy(), F.coalesce("valor", F.lit(0))))


def revenue_and_energy(
    market: DataFrame, rules: ConceptRules, keys: Sequence[str]
) -> DataFrame:
    """Sum exact market-side `revenue` and total `power_mwh` per non-null key; each is 0 if no rows match."""
    is_revenue = is_euros() & F.col("id_concepto_ctrl").isin(rules.on_side(MARKET_SIDE))
    return (
        market.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            sum_or_zero(F.when(is_revenue, F.col("valor"))).alias("revenue"),
            sum_or_zero(F.when(is_energy(), F.col("valor"))).alias("power_mwh"),
        )
    )


@job
def decimal_comma_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw, parsed and whole-euro value of each stage amount to identify parse failures."""
    text = normalize_decimal_separator(F.col("valor"))
    amount = F.when(
        is_decimal_number(text) & (F.abs(text.try_cast(AMOUNT)) < AMOUNT_LIMIT),
        text.try_cast(AMOUNT),
    )
    costs, market = (
        read_table(spark, data_dir, name).select(
            F.lit(name).alias("table_name"),
            "version_ym",
            "id_upr",
            "id_concepto_ctrl",
            "valor",
            amount.cast("double").alias("amount"),
            truncate_to_euros(amount).alias("whole_amount"),
        )
        for name in STAGE_TABLES
    )
    return costs.unionByName(market)


def _accented_columns(stage: DataFrame) -> list[str]:
    return [name for name in ACCENTED_COLUMNS if name in stage.columns]


def with_repaired_names(stage: DataFrame) -> DataFrame:
    """Repair misdecoded accented characters in a stage table's concept and area names."""
    return stage.withColumns(
        {
            name: repair_encoding(F.col(name))["text"]
            for name in _accented_columns(stage)
        }
    )


@job
def repair_misdecoded_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both stage tables with encoding errors repaired, and return each distinct raw and repaired name."""
    stages = {name: read_table(spark, data_dir, name) for name in STAGE_TABLES}
    OutputFolder(spark, output_dir).write_all(
        **{name: with_repaired_names(df) for name, df in stages.items()}
    )
    costs, market = (
        df.unpivot([], _accented_columns(df), "column_name", "text")
        for df in stages.values()
    )
    repairs = (
        costs.unionByName(market)
        .groupBy("column_name", clean_text(F.col("text")).alias("raw_text"))
        .agg(F.count("*").alias("n_rows"))
        .dropna(subset="raw_text")
        .withColumn("repair", repair_encoding(F.col("raw_text")))
    )
    return repairs.selectExpr(
        "column_name",
        "raw_text",
        "repair.text AS repaired_text",
        "repair.steps AS n_steps",
        "n_rows",
    )


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Count the null, blank, NA, padded and distinct non-missing values in each string column."""
    text, trimmed = F.col("text"), F.col("trimmed")
    value_counts = (
        df.unpivot([], df.columns, "column_name", "text")
        .groupBy("column_name", F.trim(text).alias("trimmed"))
        .agg(
            F.count("*").alias("times"),
            F.count_if(text != F.trim(text)).alias("times_padded"),
        )
    )
    # Ensure every column appears in the profile, even if the table is empty.
    column_names_df = create_small_dataframe(
        df.sparkSession, zip(df.columns), "column_name string"
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("times")))

    return (
        value_counts.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("times").alias("n_rows"),
            count_where(trimmed.isNull()).alias("n_null"),
            count_where(trimmed == "").alias("n_blank"),
            count_where(trimmed == MISSING_MARKER).alias("n_na"),
            F.count(clean_text(trimmed)).alias("n_distinct"),
            F.sum("times_padded").alias("n_padded"),
        )
        .fillna(0)
    )


@job
def stage_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts and missing values for every column of each raw stage table."""
    costs, market = (
        profile_missing_values(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in STAGE_TABLES
    )
    return costs.unionByName(market)
