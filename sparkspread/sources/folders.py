"""Readers that load directories of source files as DataFrames of `file_id`, `file_name` and `file_bytes`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _to_file_records(files: DataFrame) -> DataFrame:
    encoded_name = F.replace(
        F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B")
    )
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.coalesce(F.try_url_decode(encoded_name), encoded_name).alias("file_name"),
        F.col("content").alias("file_bytes"),
    )


def read_files(spark: SparkSession, source_dir: str, pattern: str = "*") -> DataFrame:
    """Recursively read the files in `source_dir` whose names match `pattern`. `file_id` is a hash of the path."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return _to_file_records(reader.load(source_dir))


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Build a file stream reader, overriding the default `maxFileAge` that skips files a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_files_stream(
    spark: SparkSession,
    source_dir: str,
    pattern: str = "*",
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Read files as they arrive. This is the streaming equivalent of `read_files`."""
    reader = (
        build_file_stream_reader(spark, files_per_batch)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return _to_file_records(
        reader.options(pathGlobFilter=pattern, recursiveFileLookup=True).load(
            source_dir
        )
    )
