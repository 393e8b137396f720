"""Ingestion of source files into the input tables that jobs read."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from sparkspread.functions.numbers import comma_amount
from sparkspread.functions.text import repair_encoding
from sparkspread.operators.ordering import number_rows
from sparkspread.runtime import create_small_dataframe
from sparkspread.sources.delimited import read_delimited_text
from sparkspread.sources.folders import read_files
from sparkspread.sources.schemas import HEADER_ALIASES, SCHEMAS
from sparkspread.sources.settlement_files import read_trade_text
from sparkspread.sources.tables import SchemaError, table_path
from sparkspread.study import CONCEPT_COLUMNS, PLANT_MONTH_KEYS, column_name

# Columns that source files may omit; missing ones are filled with null.
OPTIONAL_COLUMNS = (*CONCEPT_COLUMNS, "cost_source")

_log = logging.getLogger(__name__)


def _normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalize headers such as `VERSION` or `M. Diario` into column names, repairing mis-encoded accents."""
    headers = create_small_dataframe(df.sparkSession, zip(df.columns), "header string")
    repaired_headers = dict(
        headers.select("header", repair_encoding(F.col("header"))["text"]).collect()
    )
    return df.toDF(
        *(
            column_name(HEADER_ALIASES.get(header, repaired_headers[header]))
            for header in df.columns
        )
    )


def _conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Cast string columns to the table's schema by name. A missing `row_id` is generated in plant-month key order."""
    schema = SCHEMAS[table_name]
    if missing_cols := set(schema.names) - {*df.columns, *OPTIONAL_COLUMNS, "row_id"}:
        raise SchemaError(f"{table_name}: the header lacks {sorted(missing_cols)}")
    if extra_cols := set(df.columns) - set(schema.names):
        _log.warning(
            "%s has no place for the columns %s", table_name, sorted(extra_cols)
        )
    if "row_id" in schema.names and "row_id" not in df.columns:
        df, _ = number_rows(df, PLANT_MONTH_KEYS, "row_id")

    def cast_field(field: StructField) -> Column:
        value = F.col(field.name) if field.name in df.columns else F.lit(None)
        if isinstance(field.dataType, NumericType):
            value = comma_amount(value.cast("string"))
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(cast_field, schema))


def _read_source_table(
    spark: SparkSession, table_name: str, source_path: str, encoding: str
) -> DataFrame:
    if "file_bytes" in SCHEMAS[table_name].names:
        return read_files(spark, source_path)
    if table_name == "market_settlements":
        return read_trade_text(spark, source_path).to(SCHEMAS[table_name])
    return _conform_to_schema(
        _normalize_column_names(read_delimited_text(spark, source_path, encoding)),
        table_name,
    )


def import_table(
    spark: SparkSession,
    table_name: str,
    source_path: str,
    data_dir: str,
    encoding: str = "UTF-8",
) -> None:
    """Create `table_name` in `data_dir` from a file or directory, failing if the table already exists.

    The two binary file tables store files unchanged, and `market_settlements` accepts settlement files
    of any size. Other tables expect semicolon-delimited CSV with a header, such as the margin jobs' exports.
    """
    _read_source_table(spark, table_name, source_path, encoding).write.parquet(
        table_path(data_dir, table_name)
    )
