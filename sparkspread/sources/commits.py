"""Commit log that tracks which of an output's data directories are complete and current."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class CommitLog:
    """Append-only log of numbered JSON records under `<base_dir>/_commits`, on any Hadoop file system.

    A writer first writes its data to a new directory, then commits a record that references it. A
    failure at any point therefore leaves the previous state intact, and nothing is ever overwritten or
    deleted. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._root = base_dir
        self._folder = f"{base_dir}/_commits"
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(base_dir).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def latest(self) -> dict[str, Any] | None:
        """Return the latest commit record, or None if the log is empty."""
        commit_number = self._latest_number()
        if commit_number == 0:
            return None
        stream = self._files.open(self._record_path(commit_number))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def next_version(self) -> str:
        """Return a unique directory name for the next commit's data, avoiding collisions with failed attempts."""
        return f"v{self._latest_number() + 1:06d}-{uuid.uuid4().hex[:8]}"

    def unused_versions(self) -> list[str]:
        """List the versions not referenced by the latest commit, either superseded or left by failed attempts."""
        record_json = json.dumps(self.latest())
        return [
            version for version in self._names("v*-*") if version not in record_json
        ]

    def commit(self, record: dict[str, Any]) -> None:
        """Atomically append `record` as the latest commit."""
        temp_path = self._path(f"{self._folder}/{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if not self._files.rename(
            temp_path, self._record_path(self._latest_number() + 1)
        ):
            raise OSError(
                f"Could not commit to {self._folder}; is another run writing there?"
            )

    def _names(self, pattern: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path(f"{self._root}/{pattern}"))
        ]

    def _record_path(self, commit_number: int) -> Any:
        return self._path(f"{self._folder}/{commit_number:010d}.json")

    def _latest_number(self) -> int:
        sorted_statuses = self._files.globStatus(self._path(f"{self._folder}/*.json"))
        if not sorted_statuses:
            return 0
        return int(sorted_statuses[-1].getPath().getName().removesuffix(".json"))
