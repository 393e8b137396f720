"""Versioned output folder for a job's tables, reports and text exports."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.runtime import Result, run_concurrently, new_temp_path
from sparkspread.sources.commits import CommitLog
from sparkspread.sources.delimited import read_delimited, write_delimited

Verifier = Callable[[DataFrame], None]

_log = logging.getLogger(__name__)


class VerificationError(RuntimeError):
    """Written data failed one of its job's checks and was not published."""


def require_equal(label: str, expected: object, actual: object) -> None:
    """Raise `VerificationError` if `actual` differs from `expected`."""
    if expected != actual:
        raise VerificationError(f"{label}: expected {expected}, found {actual}")


class OutputFolder:
    """Named outputs under one path, or under a new folder in `spark.checkpoint.dir` if none is given.

    Every write goes to a new version folder `<path>/<name>/v<number>-<id>` and replaces the previous
    version only once it is complete and has passed its check. Readers never see half an output, and a
    failed rerun leaves the last good one in place.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_temp_path(spark)

    def write(
        self, name: str, df: DataFrame, verify: Verifier | None = None
    ) -> DataFrame:
        """Write `df` as the Parquet table `name` and return the written table."""

        def write_version(folder: str) -> DataFrame:
            df.write.parquet(folder)
            written_df = self.spark.read.schema(df.schema).parquet(folder)
            if verify:
                verify(written_df)
            return written_df

        return self.save(name, write_version)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write independent tables concurrently, using each keyword as the table name."""
        return run_concurrently(
            self.spark, [partial(self.write, name, df) for name, df in tables.items()]
        )

    def export(self, name: str, df: DataFrame, verify: Verifier | None = None) -> None:
        """Export `df` to `<name>_csv` as semicolon-delimited text. `verify` runs on the data read back."""

        def write_version(folder: str) -> None:
            write_delimited(df, folder)
            if verify:
                verify(read_delimited(self.spark, folder, df.schema))

        self.save(f"{name}_csv", write_version)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a monthly table as Parquet and as CSV sorted by month, and return the Parquet table."""
        written_df = self.write(name, df)
        # Use the row's position in the written files as a tiebreaker, so a large month is split across tasks.
        indexed_df = written_df.withColumn("position", F.monotonically_increasing_id())
        self.export(
            name,
            indexed_df.orderBy(F.asc_nulls_last("version_ym"), "position").drop(
                "position"
            ),
        )
        return written_df

    def save(self, name: str, write_version: Callable[[str], Result]) -> Result:
        """Call `write_version` with a new version folder and commit that version unless the call raises."""
        commit_log = self._commits(name)
        version = commit_log.next_version()
        result = write_version(f"{self.path}/{name}/{version}")
        commit_log.commit({"version": version})
        _log.info("Wrote %s/%s/%s", self.path, name, version)
        return result

    def has(self, name: str) -> bool:
        """Return whether an output has a committed version."""
        return self._commits(name).latest() is not None

    def location(self, name: str) -> str:
        """Return the path of an output's current version."""
        latest_commit = self._commits(name).latest()
        if latest_commit is None:
            raise FileNotFoundError(
                f"{self.path} holds no complete output named {name}."
            )
        return f"{self.path}/{name}/{latest_commit['version']}"

    def read(self, name: str) -> DataFrame:
        """Read the current version of a Parquet output."""
        return self.spark.read.parquet(self.location(name))

    def unused_folders(self, name: str) -> list[str]:
        """List an output's unused version folders, which are safe to delete while no job is running."""
        return [
            f"{self.path}/{name}/{version}"
            for version in self._commits(name).unused_versions()
        ]

    def _commits(self, name: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/{name}")
