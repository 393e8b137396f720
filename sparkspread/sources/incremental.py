"""An incremental Parquet table that applies one batch at a time and rewrites only the affected periods."""

from collections.abc import Callable, Iterable
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkspread.functions.dates import day_of_timestamp, is_six_digits
from sparkspread.runtime import materialize, create_small_dataframe
from sparkspread.sources.commits import CommitLog
from sparkspread.sources.outputs import OutputFolder

UNDATED = "undated"
MAX_FOLDERS_PER_PERIOD = 100

# Periods with the same prefix (the days of a month) share a partition folder. This avoids hundreds of small files
# in a small table. In a large table each day gets its own files, and Parquet statistics let reads skip the rest.
_PERIOD_PREFIX_LENGTH = len("yyyy-MM")


class Delivery(NamedTuple):
    """Identifies a batch of changes. Batch numbers increase within each feed.

    `note` is JSON-serializable metadata that is committed with the changes and replaces the feed's previous note.
    """

    feed: str
    number: int = 0
    note: Any = None


def month_partition() -> Column:
    """Partition by `version_ym`. Malformed months share one partition, which bounds the partition count."""
    month = F.col("version_ym")
    return F.when(is_six_digits(month), month).otherwise(UNDATED)


def trading_day_partition() -> Column:
    """Partition trade-level tables by the day of `fc_periodo`. Malformed days share one partition."""
    return F.coalesce(
        day_of_timestamp(F.col("fc_periodo")).cast("string"), F.lit(UNDATED)
    )


def year_partition() -> Column:
    """Partition by the year of `version_ym`, for metrics that depend on other months of the same year."""
    year = F.col("version_ym").substr(1, 4)
    return F.when(year.rlike(r"\A\d{4}\z"), year).otherwise(UNDATED)


class IncrementalTable:
    """A Parquet table partitioned by period, with one commit per delivery.

    Each commit records the current folders of every period and the deliveries applied so far. This makes writes
    idempotent and atomic: a repeated delivery takes effect exactly once, and a partial write is never visible.
    """

    def __init__(self, outputs: OutputFolder, name: str, period_expr: Column):
        self.path = f"{outputs.path}/{name}"
        self._spark = outputs.spark
        self._period = period_expr
        self._commits = CommitLog(self._spark, self.path)

    def exists(self) -> bool:
        """Return whether any delivery has been committed."""
        return self._commits.latest() is not None

    def feeds(self) -> dict[str, int]:
        """Return the latest delivery number for each feed."""
        return self._state()["deliveries"]

    def notes(self) -> dict[str, Any]:
        """Return the latest delivery's note for each feed."""
        return self._state().get("notes", {})

    def has_applied(self, delivery: Delivery) -> bool:
        """Return whether `delivery` has already been applied."""
        latest_number = self.feeds().get(delivery.feed)
        return latest_number is not None and delivery.number <= latest_number

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the distinct periods in `df`."""
        return df.agg(F.collect_set(self._period)).first()[0]

    def read(self, periods: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `periods`. Later deliveries do not change the result."""
        state = self._commits.latest()
        if state is None:
            raise FileNotFoundError(f"Nothing was delivered to {self.path} yet.")
        schema = StructType.fromJson(state["schema"])
        return self._load(
            state, state["folders"] if periods is None else periods, schema
        )

    def merge(
        self,
        delivery: Delivery,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert `updates_df`, which must have the table's columns.

        `merge_fn` receives the union of the updates and the existing rows of the affected periods. It returns
        the new contents of those periods and must not leave any of them empty.
        """
        if self.has_applied(delivery):
            return
        state = self._state()
        updates_df = materialize(updates_df)
        affected_periods = self.periods_of(updates_df)
        merged_df = merge_fn(
            self._load(state, affected_periods, updates_df.schema).unionByName(
                updates_df
            )
        )
        cast_df = merged_df.selectExpr(
            *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in updates_df.dtypes)
        )
        version = self._write(cast_df)
        state["folders"].update({period: [version] for period in affected_periods})
        self._commit(state, delivery, updates_df.schema)

    def replace(self, delivery: Delivery, df: DataFrame) -> None:
        """Overwrite the table with `df`, rewriting only the periods that changed."""
        if self.has_applied(delivery):
            return
        state, df = self._state(), materialize(df)
        existing_df = self._load(state, state["folders"], df.schema)
        changed = self.periods_of(
            df.exceptAll(existing_df).union(existing_df.exceptAll(df))
        )
        version = self._write(df.filter(self._period.isin(changed)))
        state["folders"] = {
            period: folders
            for period, folders in state["folders"].items()
            if period not in changed
        }
        state["folders"].update(
            {period: [version] for period in self._periods_in(version)}
        )
        self._commit(state, delivery, df.schema)

    def append(self, delivery: Delivery, df: DataFrame) -> None:
        """Append `df`. Existing rows are rewritten only to compact periods that span too many folders."""
        if self.has_applied(delivery):
            return
        state = self._state()
        fragmented = [
            period
            for period, folders in state["folders"].items()
            if len(folders) >= MAX_FOLDERS_PER_PERIOD
        ]
        version = self._write(df.unionByName(self._load(state, fragmented, df.schema)))
        state["folders"].update({period: [] for period in fragmented})
        for period in self._periods_in(version):
            state["folders"].setdefault(period, []).append(version)
        self._commit(state, delivery, df.schema)

    def _state(self) -> dict[str, Any]:
        return self._commits.latest() or {"folders": {}, "deliveries": {}}

    def _load(
        self, state: dict[str, Any], periods: Iterable[str], schema: StructType
    ) -> DataFrame:
        to_read = [
            (version, period)
            for period in periods
            for version in state["folders"].get(period, [])
        ]
        if not to_read:
            return create_small_dataframe(self._spark, [], schema.toDDL())
        paths = sorted(
            {
                f"{self.path}/{version}/shelf={period[:_PERIOD_PREFIX_LENGTH]}"
                for version, period in to_read
            }
        )
        df = self._spark.read.schema(f"{schema.toDDL()}, piece string").parquet(*paths)
        quoted_keys = ", ".join(f"'{version}/{period}'" for version, period in to_read)
        return df.filter(f"piece IN ({quoted_keys})").drop("piece")

    def _write(self, df: DataFrame) -> str:
        version = self._commits.next_version()
        layout_columns = {
            "shelf": self._period.substr(1, _PERIOD_PREFIX_LENGTH),
            "piece": F.concat(F.lit(f"{version}/"), self._period),
        }
        # Rebalancing coalesces small periods into shared files and splits large ones across tasks.
        rebalanced_df = (
            df.withColumns(layout_columns)
            .hint("rebalance", "piece")
            .sortWithinPartitions(*layout_columns)
        )
        rebalanced_df.write.partitionBy("shelf").parquet(f"{self.path}/{version}")
        return version

    def _periods_in(self, version: str) -> list[str]:
        keys_df = self._spark.read.schema("piece string").parquet(
            f"{self.path}/{version}"
        )
        return keys_df.agg(F.collect_set(F.substring_index("piece", "/", -1))).first()[
            0
        ]

    def _commit(
        self, state: dict[str, Any], delivery: Delivery, schema: StructType
    ) -> None:
        state["deliveries"][delivery.feed] = delivery.number
        state.setdefault("notes", {})[delivery.feed] = delivery.note
        self._commits.commit({**state, "schema": schema.jsonValue()})
