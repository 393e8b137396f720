"""List and inspect files on any Hadoop file system without running a Spark job."""

import hashlib
from collections import defaultdict
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class StoredFile(NamedTuple):
    """Metadata for a data file; `modified` is the modification time in milliseconds."""

    path: str
    size: int
    modified: int


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_data_files(spark: SparkSession, path: str) -> list[StoredFile]:
    """List files that match a path or glob, or are in a matching folder, skipping those Spark treats as hidden."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = [
        status
        for match in fs.globStatus(hadoop_path) or []
        for status in fs.listStatus(match.getPath())
    ]
    return sorted(
        StoredFile(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in statuses
        if status.isFile() and not status.getPath().getName().startswith(("_", "."))
    )


def group_files_by_header(
    spark: SparkSession, path: str, encoding: str
) -> dict[str, list[str]]:
    """Group the text files at `path` by header line, skipping empty files."""
    paths_by_header = defaultdict(list)
    jvm = spark._jvm
    codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    for file in list_data_files(spark, path):
        fs, hadoop_path = _resolve_hadoop_path(spark, file.path)
        stream = fs.open(hadoop_path)
        codec = codec_factory.getCodec(hadoop_path)
        try:
            reader = jvm.java.io.InputStreamReader(
                codec.createInputStream(stream) if codec else stream, encoding
            )
            paths_by_header[jvm.java.io.BufferedReader(reader).readLine()].append(
                file.path
            )
        finally:
            stream.close()
    return {
        header: paths for header, paths in paths_by_header.items() if header is not None
    }


def snapshot_files(files: list[StoredFile]) -> dict[str, Any]:
    """Return a compact fingerprint of `files` that `files_added_since` uses to detect changes."""
    max_mtime = max((file.modified for file in files), default=0)
    return {
        "newest": max_mtime,
        "digest": hashlib.sha256(repr(list(map(tuple, files))).encode()).hexdigest(),
    }


def files_added_since(
    snapshot: dict[str, Any] | None, files: list[StoredFile]
) -> list[str] | None:
    """Return the paths added since `snapshot`, or None if there is no snapshot or anything else has changed."""
    if (
        snapshot is None
        or snapshot_files(
            [file for file in files if file.modified <= snapshot["newest"]]
        )
        != snapshot
    ):
        return None
    return [file.path for file in files if file.modified > snapshot["newest"]]
