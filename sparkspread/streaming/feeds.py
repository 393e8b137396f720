"""Streaming file sources and `foreachBatch` sinks for incremental tables."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from sparkspread.sources.folders import build_file_stream_reader
from sparkspread.sources.incremental import Delivery, IncrementalTable
from sparkspread.sources.listing import list_data_files, is_folder
from sparkspread.sources.outputs import OutputFolder
from sparkspread.sources.schemas import SCHEMAS
from sparkspread.sources.tables import read_table, table_path

REPLAY_BATCHES = 3


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files as they arrive in `folder`, using the declared schema of table `name`."""
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(folder)
    )


def replay_table(
    outputs: OutputFolder, data_dir: str, name: str, without: Sequence[str] = ()
) -> DataFrame:
    """Replay a stored table as several micro-batches for a backfill, dropping the columns in `without`.

    A folder is streamed in place, so later runs pick up new files. A single-file table cannot be streamed
    directly, so its rows are copied into several files in a feed folder. Each later run appends any rows
    missing from the feed, whether because the source file has grown or because the copy was interrupted.
    """
    spark = outputs.spark
    folder = table_path(data_dir, name)
    df = read_table(spark, data_dir, name).drop(*without)
    if not is_folder(spark, folder) or is_folder(spark, f"{outputs.path}/{name}_feed"):
        folder = f"{outputs.path}/{name}_feed"
        feed_files = list_data_files(spark, folder)
        new_df = (
            df.exceptAll(spark.read.schema(df.schema).parquet(folder))
            if feed_files
            else df
        )
        if (n_rows := new_df.count()) or not feed_files:
            new_df.write.option(
                "maxRecordsPerFile", math.ceil(n_rows / REPLAY_BATCHES)
            ).parquet(folder, mode="append")
    files_per_batch = max(
        1,
        len(spark.read.schema(df.schema).parquet(folder).inputFiles())
        // REPLAY_BATCHES,
    )
    return read_table_stream(spark, folder, name, files_per_batch).drop(*without)


def build_batch_writer(
    table: IncrementalTable,
    stream_df: DataFrame,
    process_batch: Callable[[Delivery, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to `process_batch` with a `Delivery` holding its batch ID.

    Only filters and projections on `stream_df` are pushed down to the file scan, not those in `process_batch`.
    The checkpoint is stored inside the table's folder because neither is valid without the other.
    """
    return stream_df.writeStream.option(
        "checkpointLocation", f"{table.path}/_stream"
    ).foreachBatch(
        lambda batch_df, batch_id: process_batch(Delivery("stream", batch_id), batch_df)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
