"""Read collections of spreadsheet workbooks into DataFrames.

The functions take a DataFrame of `file_id`, `file_name` and `file_bytes`. Zipped sheets are not splittable,
so a workbook is the unit of parallelism; the format limits a sheet to about a million rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkspread.sources import xlsx
from sparkspread.sources.schemas import HEADER_ALIASES

# Serialize the reader into the task closure, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

ROWS_PER_BATCH = 10_000


def _map_workbooks(
    files_df: DataFrame, extract: Callable[[xlsx.Workbook], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Return the rows `extract` yields for each workbook. If a read fails, that workbook's last row has `error` set."""
    extracted_schema = StructType.fromDDL(f"error string, {ddl}")
    schema = StructType(
        [files_df.schema["file_id"], files_df.schema["file_name"], *extracted_schema]
    )
    arrow_schema = to_arrow_schema(schema)
    null_padding = (None,) * (len(extracted_schema) - 1)

    def to_record_batch(rows: Sequence[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*rows)], schema=arrow_schema
        )

    def extract_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for file_id, file_name, content in zip(*batch.columns):
                file_metadata = (file_id.as_py(), file_name.as_py())
                try:
                    yield from (
                        (*file_metadata, None, *row)
                        for row in extract(xlsx.Workbook(content.as_py()))
                    )
                except xlsx.WORKBOOK_READ_ERRORS as error:
                    yield (*file_metadata, repr(error), *null_padding)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(to_record_batch, batched(extract_rows(batches), ROWS_PER_BATCH))

    return _repartition_across_cores(
        files_df.select("file_id", "file_name", "file_bytes")
    ).mapInArrow(process_partition, schema)


def _repartition_across_cores(files_df: DataFrame) -> DataFrame:
    """Repartition if cores outnumber input files. Unzipping costs far more than reading, which justifies a shuffle."""
    n_cores = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df
        if len(files_df.inputFiles()) >= n_cores
        else files_df.repartition(n_cores, "file_id")
    )


def read_sheet(
    files_df: DataFrame, sheet_name: str, columns: Sequence[str]
) -> DataFrame:
    """Read the sheet `sheet_name` from every workbook that contains it.

    The header row must contain `columns` in upper case, in any order. Values are returned as strings, or null
    if missing; `is_number_cell` identifies the numeric ones. A row with `error` set marks a workbook that lacks
    a column or could not be fully read; that workbook's other rows should not be trusted.
    """

    def extract(workbook: xlsx.Workbook) -> Iterator[tuple]:
        if sheet_name not in workbook.sheet_names:
            return
        rows = workbook.rows(sheet_name)
        header = {
            HEADER_ALIASES.get(name, name): position
            for position, name in reversed(next(rows, {}).items())
        }
        if missing := [name.upper() for name in columns if name.upper() not in header]:
            raise ValueError(
                f"The sheet {sheet_name} lacks the columns {', '.join(missing)}."
            )
        positions = [header[name.upper()] for name in columns]
        for row in rows:
            cells = [row.get(position) for position in positions]
            numeric_columns = [
                name for name, cell in zip(columns, cells) if isinstance(cell, float)
            ]
            yield (*map(xlsx.cell_text, cells), numeric_columns)

    columns_ddl = ", ".join(f"{name} string" for name in columns)
    return _map_workbooks(
        files_df, extract, f"{columns_ddl}, number_cells array<string>"
    )


def is_number_cell(name: str) -> Column:
    """Return whether a value from `read_sheet` was stored as a number."""
    return F.array_contains("number_cells", name)


def sheet_sizes(files_df: DataFrame) -> DataFrame:
    """Return each sheet's position, name and counts of non-empty rows, columns and cells."""

    def extract(workbook: xlsx.Workbook) -> Iterator[tuple]:
        for sheet_no, sheet_name in enumerate(workbook.sheet_names, start=1):
            n_rows, n_cells, used_columns = 0, 0, set()
            for row in workbook.rows(sheet_name):
                non_empty_columns = [
                    position for position, cell in row.items() if cell != ""
                ]
                n_rows += bool(non_empty_columns)
                n_cells += len(non_empty_columns)
                used_columns.update(non_empty_columns)
            yield sheet_no, sheet_name, n_rows, len(used_columns), n_cells

    columns_ddl = (
        "sheet_no int, sheet_name string, n_rows bigint, n_columns int, n_cells bigint"
    )
    return _map_workbooks(
        files_df, lambda workbook: list(extract(workbook)), columns_ddl
    )
