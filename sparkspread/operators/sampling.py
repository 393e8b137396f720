"""Deterministic sampling, train/test splits and fold assignment.

Rows are selected by a hash of their key, so results do not depend on partitioning or task retries.
`keys` must uniquely identify a row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkspread.operators.ordering import Order, number_rows, top_k_with_rank
from sparkspread.study import SEED

FOLDS = 5
ROW_ID = ("row_id",)

_DIGEST_DIGITS = 32
_DIGITS_PER_PASS = 3
_SORTABLE_DIGESTS = 10_000


def row_digest(keys: Sequence[str] = ROW_ID, seed: int = SEED) -> Column:
    """Return the MD5 hex digest of the seed and keys, joined by colons."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *keys))


def stable_sample(
    df: DataFrame, size: int, keys: Sequence[str] = ROW_ID, seed: int = SEED
) -> DataFrame:
    """Return the `size` rows with the lowest digests, numbered by `pick_no`."""
    hashed_df = df.withColumn("digest", row_digest(keys, seed))
    return top_k_with_rank(hashed_df, ["digest", *keys], size, "pick_no").drop("digest")


def _count_by_digest_prefix(digests: DataFrame, prefix: str) -> list[tuple[str, int]]:
    """Count the digests under each extension of `prefix`. Returns at most 4,096 buckets, sorted by prefix."""
    extended_prefix = F.substring("digest", 1, len(prefix) + _DIGITS_PER_PASS)
    return sorted(
        digests.filter(F.col("digest").startswith(prefix))
        .groupBy(extended_prefix)
        .count()
        .collect()
    )


def _find_test_cutoff_digest(digests: DataFrame, test_divisor: int) -> str:
    """Find the digest at rank ceil(n / test_divisor) by radix selection, avoiding a global sort.

    Digests are uniformly distributed, so each pass narrows the search 4,096-fold and two passes cover 1e11 rows.
    """
    buckets = _count_by_digest_prefix(digests, "")
    if not buckets:
        return ""
    rank = (sum(size for _, size in buckets) + test_divisor - 1) // test_divisor
    while True:
        for prefix, size in buckets:
            if rank <= size:
                break
            rank -= size
        if len(prefix) == _DIGEST_DIGITS:
            return prefix
        if size <= _SORTABLE_DIGESTS:
            bucket = digests.filter(F.col("digest").startswith(prefix))
            return bucket.orderBy("digest").limit(rank).collect()[-1].digest
        buckets = _count_by_digest_prefix(digests, prefix)


def mark_test_rows(
    df: DataFrame,
    keys: Sequence[str] = ROW_ID,
    test_divisor: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Add `is_test`, true for exactly the ceil(n / test_divisor) rows with the lowest digests. No row is shuffled."""
    digest = row_digest(keys, seed)
    return df.withColumn(
        "is_test",
        digest
        <= _find_test_cutoff_digest(df.select(digest.alias("digest")), test_divisor),
    )


def split_train_test(marked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `mark_test_rows` into train and test DataFrames."""
    return marked_df.filter(~F.col("is_test")).drop("is_test"), marked_df.filter(
        "is_test"
    ).drop("is_test")


def assign_contiguous_folds(
    df: DataFrame, order: Order, n_folds: int = FOLDS
) -> DataFrame:
    """Add `row_no` and `fold_no`. Folds are contiguous in `order`; the first (n mod n_folds) get one extra row."""
    numbered, total = number_rows(df, order)
    fold_size, remainder = divmod(total, n_folds)
    fold_ends = [fold * fold_size + min(fold, remainder) for fold in range(1, n_folds)]
    return numbered.withColumn(
        "fold_no",
        sum(((F.col("row_no") > end).cast("int") for end in fold_ends), F.lit(1)),
    )


def assign_shuffled_folds(
    df: DataFrame, keys: Sequence[str] = ROW_ID, n_folds: int = FOLDS
) -> DataFrame:
    """Add `fold_no`, assigning rows to folds in digest order."""
    hashed_df = df.withColumn("digest", row_digest(keys))
    return assign_contiguous_folds(hashed_df, ["digest", *keys], n_folds).drop(
        "digest", "row_no"
    )
