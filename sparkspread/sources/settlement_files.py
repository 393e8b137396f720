"""Parse raw settlement files into lines and fields entirely within the JVM.

Each file is ISO-8859-1 text with a header followed by one trade per line. Fields are semicolon-delimited and
optionally double-quoted. `files_df` is a DataFrame with `file_id` and `file_bytes` columns.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkspread.functions.numbers import point_amount
from sparkspread.functions.text import LATIN_1, MISSING_MARKER
from sparkspread.runtime import create_small_dataframe
from sparkspread.sources.listing import list_data_files, group_files_by_header
from sparkspread.sources.schemas import (
    SCHEMAS,
    TRADE_AMOUNTS,
    TRADE_COLUMNS,
    TRADE_TIMES,
)
from sparkspread.sources.tables import SchemaError

FILE_COLUMNS = tuple(SCHEMAS["market_settlements"].names)
DAILY_COLUMNS = (*TRADE_COLUMNS, *TRADE_AMOUNTS, *TRADE_TIMES)

# Matches a quoted or unquoted field and its delimiter. Possessive quantifiers never backtrack, so a field of any
# length matches in linear time without growing the stack.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^;]*+);'
# Matches lines with no embedded delimiters or quotes. Nearly all lines qualify and need only a simple split.
_PLAIN_LINE_PATTERN = r'\A(?:"[^";]*+";|[^";]*+;)*+\z'


def _split_lines() -> Column:
    """Normalize CRLF and split on LF, which is several times faster than splitting on a regex for both endings."""
    return F.split(
        F.replace(F.decode("file_bytes", LATIN_1), F.lit("\r\n"), F.lit("\n")), "\n"
    )


def header_line() -> Column:
    """Extract a file's header line."""
    return F.regexp_replace(
        F.regexp_extract(F.decode("file_bytes", LATIN_1), r"\A[^\n]*\n?", 0),
        r"\r?\n",
        "",
    )


def data_line_count() -> Column:
    """Count the non-empty lines after a file's header."""
    return F.regexp_count(
        F.decode("file_bytes", LATIN_1), F.lit(r"\n(?!\r?\n|\z)")
    ).cast("bigint")


def prevent_inlining(expr: Column) -> Column:
    """Wrap `expr` so the optimizer cannot inline it into later filters or re-evaluate it for every exploded line."""
    return F.explode(F.array(expr))


def explode_lines(files_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `file_id`, `line_no`, `line` and `extra_columns` for each line. An empty file still yields line 1."""
    lines_df = files_df.select(
        "file_id", *extra_columns, F.posexplode(_split_lines()).alias("index", "line")
    )
    return lines_df.select(
        "file_id",
        (F.col("index") + 1).cast("bigint").alias("line_no"),
        "line",
        *extra_columns,
    )


def is_data_line() -> Column:
    """Return whether a line is neither the header nor empty."""
    return (F.col("line_no") > 1) & (F.col("line") != "")


def explode_data_lines(files_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode files into trade lines, skipping headers and empty lines."""
    return explode_lines(files_df, *extra_columns).filter(is_data_line())


def _unquote(piece: Column) -> Column:
    is_quoted = piece.startswith('"') & piece.endswith('"') & (piece != '"')
    unquoted = piece.substr(F.lit(2), F.length(piece) - 2)
    return F.when(is_quoted, F.replace(unquoted, F.lit('""'), F.lit('"'))).otherwise(
        piece
    )


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Split each `line` into a `fields` array, stripping enclosing quotes and unescaping doubled quotes."""
    terminated_line = F.concat("line", F.lit(";"))
    fields = F.when(
        terminated_line.rlike(_PLAIN_LINE_PATTERN),
        F.split(F.replace("line", F.lit('"')), ";"),
    ).otherwise(
        F.transform(
            F.regexp_extract_all(terminated_line, F.lit(FIELD_PATTERN), 1), _unquote
        )
    )
    return lines_df.withColumn("fields", prevent_inlining(fields))


def field_text(name: str, columns: Sequence[str] = FILE_COLUMNS) -> Column:
    """Return the field `name` as a string, or null if it is not in `columns` or the line is too short."""
    return F.get("fields", columns.index(name) if name in columns else -1)


def typed_field(name: str, columns: Sequence[str] = FILE_COLUMNS) -> Column:
    """Parse the field `name`. NA and invalid amounts become null; missing text fields become empty strings."""
    text = field_text(name, columns)
    if name in TRADE_COLUMNS or name in TRADE_TIMES:
        return F.nullif(F.coalesce(text, F.lit("")), F.lit(MISSING_MARKER)).alias(name)
    return point_amount(text).alias(name)


def parse_trades(fields_df: DataFrame) -> DataFrame:
    """Parse the output of `with_fields` into `file_id`, `line_no` and the fifteen daily columns."""
    return fields_df.select("file_id", "line_no", *map(typed_field, DAILY_COLUMNS))


def read_trades(files_df: DataFrame) -> DataFrame:
    """Return one typed row per data line in a single scan. Short lines are padded and extra fields are ignored."""
    return parse_trades(with_fields(explode_data_lines(files_df)))


def read_trade_text(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of the settlement files at `path`. Spark splits the files, so they can be of any size.

    Columns are matched by name against each file's header. Raises `SchemaError` if a file lacks a daily column.
    """
    if not list_data_files(spark, path):
        raise FileNotFoundError(f"There is no settlement file at {path}.")
    paths = group_files_by_header(spark, path, LATIN_1)
    headers_df = with_fields(create_small_dataframe(spark, zip(paths), "line string"))
    dfs = [headers_df.limit(0).select(*map(typed_field, FILE_COLUMNS))]
    for header, header_fields in headers_df.collect():
        columns = [field.lower() for field in header_fields]
        if missing := [name.upper() for name in DAILY_COLUMNS if name not in columns]:
            raise SchemaError(f"{paths[header][0]}: the header lacks {missing}")
        # The text source preserves the raw bytes, so they can still be decoded with a different encoding.
        lines_df = spark.read.text(paths[header]).select(
            F.decode(F.col("value").cast("binary"), LATIN_1).alias("line")
        )
        fields_df = with_fields(lines_df.filter(~F.col("line").isin("", header)))
        dfs.append(
            fields_df.select(*(typed_field(name, columns) for name in FILE_COLUMNS))
        )
    return reduce(DataFrame.union, dfs)
