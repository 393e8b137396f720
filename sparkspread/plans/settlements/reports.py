"""Data quality checks and summary reports for daily trades."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkspread.catalogue import job
from sparkspread.functions.dates import month_start
from sparkspread.functions.numbers import cast_to_double, row_total
from sparkspread.functions.text import is_null_or_not_in
from sparkspread.operators.ordering import top_k_with_rank
from sparkspread.plans.settlements.monthly import (
    MARKET,
    is_plant_in_scope,
    unpivot_measures,
    sum_nets,
    with_net_amounts,
)
from sparkspread.sources.schemas import HOURLY_COLUMNS
from sparkspread.sources.tables import read_table
from sparkspread.study import DEFAULT_SCOPE, EUROS, MWH, Scope

CODE_COLUMNS = ("fc_periodo", "id_tecnologia", MARKET, "id_grupo_empresarial")

REPORT_YEAR = 2018
# Outlier threshold: a monthly market total this large is a data entry error and would distort chart scales.
EUROS_LIMIT = 1_000_000_000

# Bounds the relative rank error of the approximate quartiles at 0.1%.
QUARTILE_ACCURACY = 1_000
# Distinct counts are exact up to 2**14 values and have a standard error of 0.8% above that.
SKETCH_SIZE_LOG2 = 14


@job
def settlement_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per distinct value of the day, technology, market and company codes, to help define filters."""
    codes = read_table(spark, data_dir, "market_settlements").unpivot(
        [], CODE_COLUMNS, "column_name", "code_value"
    )
    return codes.groupBy("column_name", "code_value").agg(F.count("*").alias("n_rows"))


def _first_failed_rule(net_amount: Column, scope: Scope) -> Column:
    return (
        F.when(net_amount.isNull(), "null_net")
        .when(net_amount == 0, "zero_net")
        .when(
            is_null_or_not_in(F.col("id_tecnologia"), scope.technologies), "technology"
        )
        .when(
            is_null_or_not_in(F.col("id_grupo_empresarial"), scope.companies), "company"
        )
        .when(F.col(MARKET).isin(*scope.excluded_markets), "excluded_market")
    )


def audit_filters(trades: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Count rows and sum net amounts by measure and first failed filter rule (`kept` if all rules pass)."""
    classified = with_net_amounts(trades).withColumns(
        {
            f"{net_col}_rule": _first_failed_rule(F.col(net_col), scope)
            for net_col in ("euros", "mwh")
        }
    )
    # Pre-aggregate so the window sees only a few dozen rows per market, regardless of trade volume.
    by_market = sum_nets(classified, [MARKET, "euros_rule", "mwh_rule"])
    is_paid = F.bool_or(F.col("euros_rule").isNull()).over(Window.partitionBy(MARKET))
    with_market_outcome = by_market.withColumn(
        "last_rule", F.when(is_paid, "kept").otherwise("unpaid_market")
    )
    measures = [
        F.struct(
            F.lit(measure).alias("id_unidad"),
            F.coalesce(f"{net_col}_rule", "last_rule").alias("outcome"),
            F.col(net_col).alias("net"),
        )
        for measure, net_col in ((EUROS, "euros"), (MWH, "mwh"))
    ]
    return (
        with_market_outcome.select("n_rows", F.inline(F.array(*measures)))
        .groupBy("id_unidad", "outcome")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("net").cast("double").alias("net_total"),
        )
    )


@job
def settlement_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trades, euros and MWh removed by each filter rule of the monthly settlement job."""
    return audit_filters(read_table(spark, data_dir, "market_settlements"))


@job
def hourly_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades whose daily energy differs from their hourly sum. Other jobs ignore the hourly values."""
    compared = read_table(spark, data_dir, "market_settlements").select(
        "fc_periodo",
        "id_upr",
        MARKET,
        row_total(["q_v_tot", "q_c_tot"]).alias("daily_mwh"),
        row_total(HOURLY_COLUMNS).alias("hourly_mwh"),
        (F.col("daily_mwh") - F.col("hourly_mwh")).alias("gap_mwh"),
        F.expr(" + ".join(f"int({hour} IS NOT NULL)" for hour in HOURLY_COLUMNS)).alias(
            "n_hours"
        ),
    )
    return compared.filter("gap_mwh != 0").withColumns(
        cast_to_double("daily_mwh", "hourly_mwh", "gap_mwh")
    )


def filter_revenue_trades_for_year(
    trades: DataFrame, year: int, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return in-scope trades for `year` with non-zero net euros and a non-null plant and market."""
    # Filter on the raw date string first so predicate pushdown can skip row groups from other years.
    candidates = trades.filter(
        F.col("fc_periodo").contains(f"/{year} ") & is_plant_in_scope(scope)
    )
    return (
        with_net_amounts(candidates)
        .dropna(subset=["version_ym", "id_upr", MARKET])
        .filter(~F.col(MARKET).isin(*scope.excluded_markets) & (F.col("euros") != 0))
    )


@job
def technology_revenue_year(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank technologies by net market revenue for `year`."""
    revenue = filter_revenue_trades_for_year(
        read_table(spark, data_dir, "market_settlements"), year
    )
    totals = revenue.groupBy("id_tecnologia").agg(F.sum("euros").alias("valor"))
    ranked = top_k_with_rank(
        totals, [F.desc("valor"), "id_tecnologia"], len(DEFAULT_SCOPE.technologies)
    )
    return ranked.withColumns(cast_to_double("valor"))


@job
def concept_revenue_by_month(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return monthly net revenue per market for `year`, excluding implausibly large totals."""
    revenue = filter_revenue_trades_for_year(
        read_table(spark, data_dir, "market_settlements"), year
    ).filter(F.col(MARKET) != "")
    totals = revenue.groupBy("version_ym", MARKET).agg(F.sum("euros").alias("valor"))
    return totals.filter(F.abs("valor") < EUROS_LIMIT).select(
        month_start(F.col("version_ym")).alias("month_start"),
        F.col(MARKET).alias("id_concepto_ctrl"),
        F.col("valor").cast("double"),
    )


@job
def approx_settlement_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and approximate quartiles of daily net amounts per market, using mergeable sketches."""
    net_amounts = with_net_amounts(
        read_table(spark, data_dir, "market_settlements")
    ).withColumns(cast_to_double("euros", "mwh"))
    quartiles = F.percentile_approx("valor", [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
    return (
        unpivot_measures(net_amounts, [MARKET])
        .filter("valor != 0")
        .groupBy(MARKET, "id_unidad")
        .agg(
            F.count("*").alias("n_values"),
            F.min("valor").alias("min_net"),
            F.max("valor").alias("max_net"),
            *(
                quartiles[index].alias(name)
                for index, name in enumerate(("p25", "p50", "p75"))
            ),
        )
    )


@job
def approx_distinct_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct units and bilateral contracts per company and month."""

    def estimate_distinct_count(column: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_sketch_agg(F.nullif(column, F.lit("")), SKETCH_SIZE_LOG2)
        )

    trades = with_net_amounts(read_table(spark, data_dir, "market_settlements"))
    return trades.groupBy("version_ym", "id_grupo_empresarial").agg(
        F.count("*").alias("n_rows"),
        estimate_distinct_count("id_upr").alias("n_units"),
        estimate_distinct_count("id_contrato_bilateral").alias("n_contracts"),
    )
