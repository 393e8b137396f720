"""Derive monthly costs from the ledger's year-to-date balances."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkspread.catalogue import job
from sparkspread.functions.numbers import (
    cast_to_double,
    is_decimal_number,
    exceeds_amount_limit,
    point_amount,
    strict_sum,
    sum_or_zero,
)
from sparkspread.functions.text import is_null_or_not_in
from sparkspread.operators.ordering import max_group_size, with_previous_value
from sparkspread.plans.costs.workbooks import load_sheet
from sparkspread.runtime import materialize
from sparkspread.sources.concept_rules import ConceptRules, read_concept_rules
from sparkspread.sources.outputs import OutputFolder
from sparkspread.sources.schemas import COST_LAYOUT
from sparkspread.sources.tables import read_table
from sparkspread.study import PORTUGAL, SPAIN, TECHNOLOGIES

LEDGER_OUTPUT = "ledger"
LEDGER_SHEET = "ORIGIN_COSTS_E4E"

ACCOUNT = (
    "id_grupo_empresarial",
    "id_upr",
    "id_e4e_nodo",
    "id_concepto_ctrl",
    "id_tecnologia",
    "id_area_sistema",
    "id_unidad",
)
ACCOUNT_MONTH = ("version_ym", *ACCOUNT)

# The cost job treats balances with these keys as one series ("run" in column names), regardless of sub-account.
SERIES_KEYS = ("ledger_year", "id_upr", "id_concepto_ctrl")


def _year() -> Column:
    return F.col("version_ym").substr(1, 4)


def _is_booked() -> Column:
    return (F.col("id_upr") != "") & (F.col("valor") != "")


def filter_ledger_entries(
    ledger: DataFrame, rules: ConceptRules, technologies: Collection[str] = TECHNOLOGIES
) -> DataFrame:
    """Filter to plant cost entries and parse a numeric `balance`. Non-null areas other than Portugal map to Spain."""
    area = F.col("id_area_sistema")
    return (
        ledger.filter(_is_booked() & F.col("id_tecnologia").isin(*technologies))
        .filter(is_null_or_not_in(F.col("id_concepto_ctrl"), rules.removed_from_ledger))
        .withColumn("id_area_sistema", F.when(area != PORTUGAL, SPAIN).otherwise(area))
        .select(*ACCOUNT_MONTH, point_amount(F.col("valor")).alias("balance"))
    )


def aggregate_account_balances(entries: DataFrame) -> DataFrame:
    """Sum balances per account and month; null if any input is null. Also accepts partially aggregated balances."""
    return entries.groupBy(*ACCOUNT_MONTH).agg(strict_sum("balance").alias("balance"))


def _change_since(previous: Column) -> Column:
    """Subtract `previous` from the balance. Return the balance unchanged if `previous`, concept or month is null."""
    in_series = F.col("id_concepto_ctrl").isNotNull() & F.col("version_ym").isNotNull()
    return F.col("balance") - F.coalesce(F.when(in_series, previous), F.lit(0))


def compute_monthly_costs(entries: DataFrame) -> DataFrame:
    """Difference consecutive balances within each series, returning rows in the common cost schema.

    A series interleaves its accounts within each month, so sub-accounts are subtracted from each other.
    `with_monthly_change` differences each account separately, and `ledger_gap_report` lists the affected series.
    """
    balances = materialize(aggregate_account_balances(entries)).withColumn(
        "ledger_year", _year()
    )
    order = [
        F.asc_nulls_last(name) for name in ACCOUNT_MONTH if name not in SERIES_KEYS
    ]
    lagged = with_previous_value(
        balances,
        SERIES_KEYS,
        order,
        "balance",
        group_bound=max_group_size(balances, SERIES_KEYS),
    )
    return lagged.withColumn("valor", _change_since(F.col("previous"))).select(
        *COST_LAYOUT
    )


def with_monthly_change(balances: DataFrame) -> DataFrame:
    """Add `monthly`, the balance change within each account and year. A window partition has one row per month."""
    account_year_window = Window.partitionBy(*ACCOUNT, _year()).orderBy("version_ym")
    return balances.withColumn(
        "monthly", _change_since(F.lag("balance").over(account_year_window))
    )


def load_ledger_from_workbooks(
    workbooks: DataFrame, outputs: OutputFolder
) -> DataFrame:
    """Load the ledger rows from all readable workbooks."""
    return load_sheet(
        workbooks,
        LEDGER_SHEET,
        (*ACCOUNT_MONTH, "valor"),
        outputs,
        "ledger_unreadable_workbooks",
    )


@job
def ledger_cost_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly costs, differencing the balances per year, plant and concept."""
    entries = filter_ledger_entries(
        read_table(spark, data_dir, "ledger_balances"),
        read_concept_rules(spark, data_dir),
    )
    costs = OutputFolder(spark, output_dir).publish(
        LEDGER_OUTPUT, compute_monthly_costs(entries)
    )
    return costs.withColumns(cast_to_double("valor"))


@job
def ledger_workbooks_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly ledger costs directly from the source workbooks, and report unreadable workbooks."""
    outputs = OutputFolder(spark, output_dir)
    ledger = load_ledger_from_workbooks(
        read_table(spark, data_dir, "source_workbooks"), outputs
    )
    costs = compute_monthly_costs(
        filter_ledger_entries(ledger, read_concept_rules(spark, data_dir))
    )
    return outputs.publish(LEDGER_OUTPUT, costs).withColumns(cast_to_double("valor"))


@job
def ledger_monthly_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's balance and monthly change. A year's changes sum to its final balance."""
    entries = filter_ledger_entries(
        read_table(spark, data_dir, "ledger_balances"),
        read_concept_rules(spark, data_dir),
    )
    balances = aggregate_account_balances(entries.dropna(subset="version_ym"))
    return with_monthly_change(balances).withColumns(
        cast_to_double("balance", "monthly")
    )


@job
def ledger_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report series with unreliable monthly costs: missing months, multiple sub-accounts or unparseable balances."""
    ledger = read_table(spark, data_dir, "ledger_balances")
    dated_entries = ledger.filter(
        _is_booked() & F.col("version_ym").rlike(r"\A\d{4}(0[1-9]|1[0-2])\z")
    ).withColumns(
        {
            "ledger_year": _year().cast("int"),
            "month": F.col("version_ym").substr(5, 2).cast("int"),
        }
    )
    n_months = F.expr("bit_count(bit_or(shiftleft(1, month)))")
    series_stats = dated_entries.groupBy(*SERIES_KEYS).agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        (F.max("month") - F.min("month") + 1 - n_months).alias("n_missing"),
        # Wrap in a struct so that a null sub-account counts as a distinct value.
        F.count_distinct(F.struct("id_e4e_nodo")).alias("n_subaccounts"),
        F.count_if(
            ~is_decimal_number(F.col("valor")) | exceeds_amount_limit(F.col("valor"))
        ).alias("n_unreadable"),
    )
    return series_stats.filter("n_missing > 0 OR n_subaccounts > 1 OR n_unreadable > 0")


@job
def ledger_method_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report series whose yearly cost differs between the cost job and per-account differencing."""
    entries = filter_ledger_entries(
        read_table(spark, data_dir, "ledger_balances"),
        read_concept_rules(spark, data_dir),
    )
    balances = materialize(
        aggregate_account_balances(entries.dropna(subset="version_ym"))
    )
    combined_costs = compute_monthly_costs(balances).unionByName(
        with_monthly_change(balances), allowMissingColumns=True
    )
    series_total = sum_or_zero("valor")
    account_total = sum_or_zero("monthly")
    totals = {
        "by_run": series_total,
        "by_account": account_total,
        "drift": series_total - account_total,
    }
    return (
        combined_costs.withColumn("ledger_year", _year())
        .groupBy(*SERIES_KEYS)
        .agg(*(total.cast("double").alias(name) for name, total in totals.items()))
        .filter("drift != 0")
    )
