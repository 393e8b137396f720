"""Readers and writers for semicolon-delimited CSV with decimal commas, as used by spreadsheets and dashboards."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    FractionalType,
    StringType,
    StructField,
    StructType,
)

from sparkspread.functions.numbers import format_decimal_comma

_CSV_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A null sentinel that never occurs in the data makes the reader parse an empty field as null and "" as an empty string.
_UNUSED_NULL_MARKER = "\x00"


def _quoted_column(name: str) -> Column:
    """Return a backtick-quoted column reference, since concept names can contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_decimal_commas(df: DataFrame) -> DataFrame:
    """Format every fractional column as a string with a decimal comma."""

    def format_field(field: StructField) -> Column:
        value = _quoted_column(field.name)
        if isinstance(field.dataType, DecimalType):
            return format_decimal_comma(value)
        return F.replace(value.cast("string"), F.lit("."), F.lit(","))

    fractional_fields = [
        field for field in df.schema if isinstance(field.dataType, FractionalType)
    ]
    return df.withColumns(
        {field.name: format_field(field) for field in fractional_fields}
    )


def to_delimited_lines(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols` and a `csv_line` column with each row formatted as `write_delimited` writes it."""
    return with_decimal_commas(df).select(
        *passthrough_cols, F.to_csv(F.struct("*"), _CSV_OPTIONS).alias("csv_line")
    )


def write_delimited(df: DataFrame, path: str, encoding: str = "UTF-8") -> None:
    """Write CSV files with headers to a new directory. Sort order is preserved across files in file name order."""
    with_decimal_commas(df).write.options(
        **_CSV_OPTIONS, header=True, encoding=encoding
    ).csv(path)


def _strict_reader(spark: SparkSession, encoding: str) -> DataFrameReader:
    """Build a CSV reader that fails on rows with the wrong field count and on files with mismatched headers."""
    strict_options = {"header": True, "enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.options(
        **_CSV_OPTIONS,
        **strict_options,
        encoding=encoding,
        nullValue=_UNUSED_NULL_MARKER
    )


def read_delimited_text(
    spark: SparkSession,
    path: str | list[str],
    encoding: str = "UTF-8",
    line_breaks_in_values: bool = False,
) -> DataFrame:
    """Read all columns as strings, named from the header. Spark cannot split large files in multiline mode."""
    return _strict_reader(spark, encoding).csv(path, multiLine=line_breaks_in_values)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8"
) -> DataFrame:
    """Read files written by `write_delimited`, failing if a header or value does not match `schema`."""
    fractional_types = {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, FractionalType)
    }
    csv_schema = StructType(
        [
            StructField(
                field.name,
                StringType() if field.name in fractional_types else field.dataType,
            )
            for field in schema
        ]
    )
    parsed_cols = {
        name: F.replace(_quoted_column(name), F.lit(","), F.lit(".")).cast(dtype)
        for name, dtype in fractional_types.items()
    }
    return (
        _strict_reader(spark, encoding)
        .csv(path, csv_schema, multiLine=True)
        .withColumns(parsed_cols)
    )
