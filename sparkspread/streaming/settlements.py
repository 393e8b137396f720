"""Streaming jobs for daily trades and incoming settlement files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sparkspread.catalogue import job
from sparkspread.functions.dates import day_of_timestamp
from sparkspread.functions.numbers import cast_to_double
from sparkspread.operators.joins import broadcast_if_small
from sparkspread.plans.settlements.deliveries import row_fingerprint
from sparkspread.plans.settlements.monthly import (
    PLANT_MARKET_MONTH,
    add_up,
    market_totals,
    paid_market_rows,
    compute_in_scope_nets,
    sum_nets,
    with_net_amounts,
)
from sparkspread.plans.settlements.updates import UNIT_MONTH
from sparkspread.runtime import materialize
from sparkspread.sources.incremental import (
    UNDATED,
    Delivery,
    IncrementalTable,
    month_partition,
    trading_day_partition,
)
from sparkspread.sources.outputs import OutputFolder
from sparkspread.sources.schemas import HOURLY_COLUMNS
from sparkspread.sources.settlement_files import read_trades
from sparkspread.streaming.feeds import (
    run_available_now,
    build_batch_writer,
    replay_table,
)

_COMPANY_DAY_KEYS = ("version_ym", "trade_day", "id_grupo_empresarial")


def build_market_totals_writer(
    trades_df: DataFrame, totals_table: IncrementalTable
) -> DataStreamWriter:
    """Build a writer for running `market_totals`. Paid markets are filtered on read, as any batch may change that set."""

    def process_batch(delivery: Delivery, batch_df: DataFrame) -> None:
        totals_table.merge(
            delivery, market_totals(batch_df), partial(add_up, keys=PLANT_MARKET_MONTH)
        )

    return build_batch_writer(
        totals_table, compute_in_scope_nets(trades_df), process_batch
    )


@job
def stream_monthly_settlements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate trades into monthly net euros and net energy per plant and market."""
    outputs = OutputFolder(spark, output_dir)
    totals_table = IncrementalTable(outputs, "market_totals", month_partition())
    run_available_now(
        build_market_totals_writer(
            replay_table(
                outputs, data_dir, "market_settlements", without=HOURLY_COLUMNS
            ),
            totals_table,
        )
    )
    return paid_market_rows(totals_table.read()).withColumns(cast_to_double("valor"))


def build_distinct_trades_writer(
    trades_df: DataFrame, trades_table: IncrementalTable
) -> DataStreamWriter:
    """Build a writer that appends deduplicated trades, regardless of how late a duplicate arrives.

    Duplicates share a trading day, so each batch is checked only against the fingerprints in matching day partitions.
    Only fingerprints and row numbers are shuffled to identify the duplicates.
    """

    def process_batch(delivery: Delivery, batch_df: DataFrame) -> None:
        fingerprinted_df = batch_df.withColumns(
            {
                "fingerprint": row_fingerprint(),
                "row_no": F.monotonically_increasing_id(),
            }
        )
        incoming_df = materialize(with_net_amounts(fingerprinted_df))
        new_keys_df = incoming_df.groupBy("fingerprint").agg(
            F.min("row_no").alias("row_no")
        )
        if trades_table.exists():
            new_keys_df = new_keys_df.join(
                trades_table.read(trades_table.periods_of(incoming_df)),
                "fingerprint",
                "left_anti",
            )
        duplicates_df = broadcast_if_small(
            incoming_df.select("row_no").join(new_keys_df, "row_no", "left_anti")
        )
        trades_table.append(
            delivery,
            incoming_df.join(duplicates_df, "row_no", "left_anti").drop("row_no"),
        )

    return build_batch_writer(trades_table, trades_df, process_batch)


@job
def stream_distinct_settlements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered trades and sum their net amounts per unit and month."""
    outputs = OutputFolder(spark, output_dir)
    trades_table = IncrementalTable(outputs, "distinct_trades", trading_day_partition())
    run_available_now(
        build_distinct_trades_writer(
            replay_table(outputs, data_dir, "market_settlements"), trades_table
        )
    )
    return sum_nets(trades_table.read(), UNIT_MONTH).withColumns(
        cast_to_double("euros", "mwh")
    )


def build_company_days_writer(
    files_df: DataFrame,
    totals_table: IncrementalTable,
    processed_files_table: IncrementalTable,
) -> DataStreamWriter:
    """Build a writer for running totals per trading day and company, deduplicating files by name and content."""

    def process_batch(delivery: Delivery, batch_df: DataFrame) -> None:
        dedup_keys = ["file_name", "content"]
        hashed_df = batch_df.withColumn("content", F.sha2("file_bytes", 256))
        incoming_df = hashed_df.groupBy(*dedup_keys).agg(
            F.min("file_id").alias("file_id")
        )
        new_files_df = materialize(
            incoming_df.join(processed_files_table.read(), dedup_keys, "left_anti")
            if processed_files_table.exists()
            else incoming_df
        )
        trades_df = with_net_amounts(
            read_trades(
                batch_df.join(
                    broadcast_if_small(new_files_df.select("file_id")),
                    "file_id",
                    "left_semi",
                )
            )
        )
        daily_totals_df = sum_nets(
            trades_df.withColumn("trade_day", day_of_timestamp(F.col("fc_periodo"))),
            _COMPANY_DAY_KEYS,
        )
        # Mark files as processed last: after a failure between the writes, the retry still sees them as new
        # and the totals merge skips the already applied batch.
        totals_table.merge(
            delivery, daily_totals_df, partial(add_up, keys=_COMPANY_DAY_KEYS)
        )
        processed_files_table.append(delivery, new_files_df)

    return build_batch_writer(totals_table, files_df, process_batch)


def company_day_tables(
    outputs: OutputFolder,
) -> tuple[IncrementalTable, IncrementalTable]:
    """Return the totals table and the processed-files table used by `build_company_days_writer`."""
    totals_table = IncrementalTable(outputs, "company_days", month_partition())
    return totals_table, IncrementalTable(outputs, "counted_files", F.lit(UNDATED))


@job
def stream_settlement_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate settlement files into daily totals per company, skipping duplicate files."""
    outputs = OutputFolder(spark, output_dir)
    totals_table, processed_files_table = company_day_tables(outputs)
    run_available_now(
        build_company_days_writer(
            replay_table(outputs, data_dir, "settlement_files"),
            totals_table,
            processed_files_table,
        )
    )
    return (
        totals_table.read()
        .drop("version_ym")
        .withColumns(cast_to_double("euros", "mwh"))
    )
