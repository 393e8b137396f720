"""Salted joins for attaching group aggregates to their rows when the group key is skewed.

A window function would send a hot key to a single task. Instead, each group is aggregated along with a bitmask of
the salts its rows use, and the aggregate row is replicated once per used salt. Small groups need few replicas, large
groups are spread across all salts, and adaptive query execution may split those partitions further.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_SALTS = 63


def _salt_expr(salt_by: str) -> str:
    return f"pmod(hash({salt_by}), {N_SALTS})"


def salt_bitmask(salt_by: str) -> Column:
    """Return the `salts` aggregate: a bitmask of the salts used in the group, derived by hashing column `salt_by`."""
    return F.expr(f"bit_or(shiftleft(1L, {_salt_expr(salt_by)}))").alias("salts")


def join_salted(
    df: DataFrame,
    aggregates: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `aggregates`, which must have one row per `join_key` and the `salt_bitmask(salt_by)` column."""
    replicated = aggregates.withColumn(
        "salt", F.explode(F.lit(list(range(N_SALTS))))
    ).filter("getbit(salts, salt) = 1")
    return (
        df.withColumn("salt", F.expr(_salt_expr(salt_by)))
        .join(replicated.drop("salts"), [join_key, "salt"], how)
        .drop("salt")
    )
