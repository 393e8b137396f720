"""Helpers for joining a large table to a lookup table whose size is not known in advance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from sparkspread.runtime import materialize

BROADCAST_LIMIT_CONF_KEY = "spark.sparkspread.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

WORD_BYTES = 8


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size: one word per field and array element, plus string and binary lengths."""
    size_exprs = [f"{WORD_BYTES * (len(schema) + 1)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(
                f"coalesce({WORD_BYTES}L * array_size(`{field.name}`), 0)"
            )
    return F.expr(" + ".join(size_exprs))


def hint_by_size(lookup_df: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a broadcast hint if `size_in_bytes` is within the broadcast limit, or a sort-merge hint otherwise."""
    limit = int(
        lookup_df.sparkSession.conf.get(
            BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    return lookup_df.hint("broadcast" if size_in_bytes <= limit else "merge")


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup table, estimate its size and add the matching join hint.

    A small lookup is broadcast to avoid shuffling the large side. A large lookup uses a sort-merge join.
    Because it is materialized, both sides of that join are plain shuffles, which adaptive query
    execution requires in order to split a skewed partition across tasks.
    """
    # Re-alias the columns to avoid ambiguous references when joining to the table the lookup was derived from.
    lookup_df = materialize(lookup_df.toDF(*lookup_df.columns))
    return hint_by_size(
        lookup_df,
        lookup_df.agg(F.sum(_estimate_row_bytes(lookup_df.schema))).first()[0] or 0,
    )


def anti_join_values(df: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Return the rows whose `column` is not in the single-column `values_df`, using null-safe equality."""
    excluded_df = broadcast_if_small(values_df.toDF("unwanted_value"))
    return df.join(
        excluded_df, F.col(column).eqNullSafe(F.col("unwanted_value")), "left_anti"
    )
