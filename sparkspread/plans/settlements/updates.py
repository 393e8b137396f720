"""Incremental updates that apply new deliveries to settlement tables without rescanning history."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkspread.catalogue import job
from sparkspread.functions.dates import parse_timestamp
from sparkspread.functions.numbers import cast_to_double
from sparkspread.plans.settlements.deliveries import apply_backlog
from sparkspread.plans.settlements.monthly import (
    PLANT_MARKET_MONTH,
    add_up,
    is_plant_in_scope,
    sum_nets,
    with_net_amounts,
)
from sparkspread.runtime import materialize
from sparkspread.sources.incremental import (
    Delivery,
    IncrementalTable,
    month_partition,
    trading_day_partition,
)
from sparkspread.sources.listing import (
    files_added_since,
    list_data_files,
    snapshot_files,
)
from sparkspread.sources.outputs import OutputFolder
from sparkspread.sources.schemas import TRADE_COLUMNS
from sparkspread.sources.tables import read_table, table_path

UNIT_MONTH = ("version_ym", "id_upr")
_EXTRACTION_KEYS = (*TRADE_COLUMNS, "extracted_at")

# Target rows per task. Grouping keys are nearly unique, so task memory scales with row count.
TRADES_PER_TASK = 200_000

# This feed's note stores a snapshot of the source files already ingested into the table.
_HISTORY_FEED = "history"

_sum_by_unit_month = partial(add_up, keys=UNIT_MONTH)


def merge_monthly_totals(
    table: IncrementalTable, delivery: Delivery, trades: DataFrame
) -> None:
    """Merge a delivery into the totals per plant, market and month. Late trades count toward their trading month."""
    totals = sum_nets(
        with_net_amounts(trades.filter(is_plant_in_scope())), PLANT_MARKET_MONTH
    )
    table.merge(delivery, totals, partial(add_up, keys=PLANT_MARKET_MONTH))


@job
def settlement_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge trades into the stored monthly totals one delivery at a time, resuming from the last commit on restart."""
    table = IncrementalTable(
        OutputFolder(spark, output_dir), "monthly_totals", month_partition()
    )
    apply_backlog(
        table,
        read_table(spark, data_dir, "market_settlements"),
        3,
        merge_monthly_totals,
    )
    return (
        table.read()
        .select(*PLANT_MARKET_MONTH, "euros", "mwh", "n_rows")
        .withColumns(cast_to_double("euros", "mwh"))
    )


def _repartition_by_row_count(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, deriving the partition count from the row count instead of the session's shuffle setting."""
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / TRADES_PER_TASK),
    )
    return df.repartition(n_partitions, *keys)


def _get_latest_extractions(extractions: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy(*TRADE_COLUMNS).orderBy(
        F.desc_nulls_last("extracted_at")
    )
    # Repartition once so the window and the aggregation share a single shuffle.
    repartitioned = _repartition_by_row_count(extractions, *TRADE_COLUMNS)
    latest = (
        repartitioned.withColumn("age", F.rank().over(recency_window))
        .filter("age = 1")
        .drop("age")
    )
    return add_up(latest, _EXTRACTION_KEYS)


def upsert_restatements(
    table: IncrementalTable, delivery: Delivery, trades: DataFrame
) -> None:
    """Upsert the latest extraction of each trade, regardless of delivery order."""
    timestamped = with_net_amounts(trades).withColumn(
        "extracted_at", parse_timestamp(F.col("fc_extraccion"))
    )
    # Salt with the source partition ID and pre-aggregate, so a hot key's rows do not all go to one task.
    salted = timestamped.select(
        *_EXTRACTION_KEYS, "euros", "mwh", F.spark_partition_id().alias("lane")
    )
    keys = (*_EXTRACTION_KEYS, "lane")
    table.merge(
        delivery,
        sum_nets(_repartition_by_row_count(salted, *keys), keys).drop("lane"),
        _get_latest_extractions,
    )


@job
def settlement_restatement_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current values of each daily trade, with later extractions replacing earlier ones."""
    table = IncrementalTable(
        OutputFolder(spark, output_dir), "current_trades", trading_day_partition()
    )
    apply_backlog(
        table, read_table(spark, data_dir, "market_settlements"), 2, upsert_restatements
    )
    extracted_on = F.col("extracted_at").cast("date").alias("extracted_on")
    current = table.read().select(
        *TRADE_COLUMNS, extracted_on, "n_rows", "euros", "mwh"
    )
    return current.withColumns(cast_to_double("euros", "mwh"))


def _aggregate_unit_months(trades: DataFrame) -> DataFrame:
    return sum_nets(with_net_amounts(trades.filter(is_plant_in_scope())), UNIT_MONTH)


def split_latest_load(trades: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split trades into (earlier, latest) by the latest parseable load time, using a filter that supports pushdown."""
    load_times = trades.select("fc_carga").distinct()
    latest_load_time = load_times.agg(
        F.max_by("fc_carga", parse_timestamp(F.col("fc_carga")))
    ).first()[0]
    is_latest = F.col("fc_carga") == F.lit(latest_load_time)
    return trades.filter(~is_latest.eqNullSafe(True)), trades.filter(is_latest)


@job
def settlement_month_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite only the month partitions affected by the latest load, and report their euros before and after.

    The stored totals always match a full recompute. If the source has only gained files since the last refresh,
    only the new files are read. Otherwise all totals are recomputed and the months that differ are replaced.
    """
    table = IncrementalTable(
        OutputFolder(spark, output_dir), "unit_month_totals", month_partition()
    )
    files = list_data_files(spark, table_path(data_dir, "market_settlements"))
    trades = read_table(spark, data_dir, "market_settlements")
    earlier_totals, latest_totals = map(
        _aggregate_unit_months, split_latest_load(trades)
    )
    latest_totals = materialize(latest_totals)
    last_delivery_no = table.feeds().get(_HISTORY_FEED, 0)

    # The listing misses files in subdirectories and files that just arrived, so trust it only if the counts match.
    snapshot = snapshot_files(files) if len(files) == len(trades.inputFiles()) else None
    new_files = (
        files_added_since(table.notes().get(_HISTORY_FEED), files) if snapshot else None
    )
    if new_files is None and table.exists():
        table.replace(
            Delivery(_HISTORY_FEED, last_delivery_no + 1, snapshot),
            _aggregate_unit_months(trades),
        )
    elif new_files is None:
        table.merge(Delivery(_HISTORY_FEED, 1), earlier_totals, _sum_by_unit_month)
        table.merge(
            Delivery(_HISTORY_FEED, 2, snapshot), latest_totals, _sum_by_unit_month
        )
    elif new_files:
        incremental_totals = _aggregate_unit_months(
            spark.read.schema(trades.schema).parquet(*new_files)
        )
        table.merge(
            Delivery(_HISTORY_FEED, last_delivery_no + 1, snapshot),
            incremental_totals,
            _sum_by_unit_month,
        )

    # Derive `euros_before` by subtracting the latest load from the refreshed totals, so the report is idempotent.
    affected_totals = table.read(table.periods_of(latest_totals))
    after = affected_totals.selectExpr(
        *UNIT_MONTH, "euros AS euros_before", "euros AS euros_after", "0L AS n_new_rows"
    )
    reversals = latest_totals.selectExpr(
        *UNIT_MONTH,
        "-euros AS euros_before",
        "0 AS euros_after",
        "n_rows AS n_new_rows",
    )
    return add_up(after.unionByName(reversals), UNIT_MONTH).withColumns(
        cast_to_double("euros_before", "euros_after")
    )
