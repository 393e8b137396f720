"""Deduplicate incoming trades against those already applied to an incremental table.

Each applied delivery writes a receipt containing one fingerprint per trade. The commit that updates the table also
references the receipt, keeping the two consistent. A redelivered trade keeps its original load time, so only receipts
with overlapping load time ranges are read, and usually there are none.
"""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkspread.functions.dates import parse_timestamp
from sparkspread.runtime import materialize
from sparkspread.sources.incremental import Delivery, IncrementalTable
from sparkspread.sources.settlement_files import DAILY_COLUMNS


class Loads(NamedTuple):
    """The load time range of a batch of trades, in epoch seconds, and whether any load time is unparseable."""

    earliest: int | None
    latest: int | None
    any_unreadable: bool

    def overlap(self, other: "Loads") -> bool:
        """Return whether the ranges overlap or both batches contain unparseable load times."""
        both_have_ranges = self.earliest is not None and other.earliest is not None
        ranges_overlap = (
            both_have_ranges
            and self.earliest <= other.latest
            and other.earliest <= self.latest
        )
        return ranges_overlap or (self.any_unreadable and other.any_unreadable)


def row_fingerprint() -> Column:
    """Return a 128-bit MD5 hash of all columns in a row."""
    return F.unhex(F.md5(F.to_json(F.struct("*"))))


def _load_epoch_seconds() -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return (parse_timestamp(F.col("fc_carga")) - epoch).cast("bigint")


def _split_by_load_time(
    trades: DataFrame, n_buckets: int
) -> list[tuple[Loads, DataFrame]]:
    """Split trades into equal-width load time buckets. Unparseable load times go in the first bucket."""
    load_times = materialize(
        trades.select("fc_carga")
        .distinct()
        .select(_load_epoch_seconds().alias("second"))
    )
    earliest, latest = (
        value or 0 for value in load_times.agg(F.min("second"), F.max("second")).first()
    )

    def assign_bucket(load_time: Column) -> Column:
        return F.coalesce(
            F.floor((load_time - earliest) * n_buckets / (latest - earliest + 1)),
            F.lit(0),
        )

    bucket_ranges = load_times.groupBy(assign_bucket(F.col("second"))).agg(
        F.min("second"), F.max("second"), F.bool_or(F.isnull("second"))
    )
    buckets = sorted(bucket_ranges.collect()) or [(0, None, None, False)]
    return [
        (
            Loads(*stats),
            trades.filter(assign_bucket(_load_epoch_seconds()) == bucket_id),
        )
        for bucket_id, *stats in buckets
    ]


def _filter_unapplied_trades(trades: DataFrame, receipt_paths: list[str]) -> DataFrame:
    """Subtract the trades recorded in the receipts, preserving any extra duplicates (like EXCEPT ALL)."""
    applied = (
        trades.sparkSession.read.parquet(*receipt_paths)
        .groupBy("fingerprint")
        .agg(F.count("*").alias("applied"))
    )
    delivered = (
        trades.withColumn("fingerprint", row_fingerprint())
        .groupBy(*trades.columns, "fingerprint")
        .count()
    )
    new_trades = (
        delivered.join(applied, "fingerprint", "left")
        .fillna({"applied": 0})
        .filter("count > applied")
    )
    return new_trades.withColumn(
        "copy_no", F.expr("explode(sequence(applied + 1, count))")
    ).select(*trades.columns)


def apply_backlog(
    table: IncrementalTable,
    backlog: DataFrame,
    max_deliveries: int,
    apply_delivery: Callable[[IncrementalTable, Delivery, DataFrame], None],
) -> None:
    """Pass trades not yet in `table` to `apply_delivery`, in up to `max_deliveries` batches split by load time.

    Duplicates within a backlog are kept. Trades redelivered in a later backlog are skipped, however it is split.
    """
    for load_range, trades in _split_by_load_time(
        backlog.select(*DAILY_COLUMNS), max_deliveries
    ):
        receipt_paths = [
            f"{table.path}/{name}"
            for name, note in table.notes().items()
            if load_range.overlap(Loads(*note))
        ]
        new_trades = materialize(
            _filter_unapplied_trades(trades, receipt_paths) if receipt_paths else trades
        )
        if receipt_paths and new_trades.isEmpty():
            continue
        receipt_name = f"_receipts/{uuid.uuid4().hex}"
        new_trades.select(row_fingerprint().alias("fingerprint")).write.parquet(
            f"{table.path}/{receipt_name}"
        )
        apply_delivery(table, Delivery(receipt_name, note=load_range), new_trades)
