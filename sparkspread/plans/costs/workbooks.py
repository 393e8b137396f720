"""Inventory source workbooks and load a named sheet from each of them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.catalogue import job
from sparkspread.runtime import materialize
from sparkspread.sources.outputs import OutputFolder
from sparkspread.sources.tables import read_table
from sparkspread.sources.workbooks import read_sheet, sheet_sizes


def load_sheet(
    workbooks: DataFrame,
    sheet_name: str,
    columns: Sequence[str],
    outputs: OutputFolder,
    error_table: str,
) -> DataFrame:
    """Return the sheet's rows from all readable workbooks and write read failures to `error_table`."""
    sheet_df = materialize(read_sheet(workbooks, sheet_name, columns))
    failed_df = outputs.write(
        error_table,
        sheet_df.filter("error IS NOT NULL").select("file_id", "file_name", "error"),
    )
    return sheet_df.join(failed_df, "file_id", "left_anti")


@job
def workbook_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each workbook's sheets and their dimensions. Unreadable workbooks are reported with `sheet_no` 0."""
    return sheet_sizes(read_table(spark, data_dir, "source_workbooks")).select(
        "file_id",
        F.coalesce("sheet_no", F.lit(0)).alias("sheet_no"),
        "sheet_name",
        F.isnull("error").alias("readable"),
        "n_rows",
        "n_columns",
        "n_cells",
    )
