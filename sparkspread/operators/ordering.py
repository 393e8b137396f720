"""Row numbers, running totals and lag over a global sort order.

An unpartitioned window would send every row to one task. These operators instead range-partition the
table, work within each partition and carry one offset or one row across each boundary. `order` must be
a total order: no two rows may tie.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkspread.runtime import materialize

Order = Sequence[Column | str]

# Maximum group size for a single window partition, and the block size used when groups exceed it.
WINDOW_ROWS = 100_000
BLOCK_ROWS = 1_000

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_INDEX_MASK = (1 << 33) - 1


def _range_partition_and_sort(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition, sort and materialize, since recomputing the sort may change the partition boundaries."""
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_index": F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK),
    }
    return materialize(df.orderBy(*order).withColumns(position_cols))


def _compute_partition_offsets(
    sorted_df: DataFrame, weight: Column
) -> tuple[Column, int]:
    """Sum `weight` over all preceding partitions and over the whole table. Collects one value per partition."""
    weights = dict(sorted_df.groupBy("_slice").agg(F.sum(weight)).collect())
    offsets = [
        0,
        *accumulate(
            weights.get(partition_id, 0)
            for partition_id in range(max(weights, default=0) + 1)
        ),
    ]
    offset_array = F.expr(
        "array(" + ", ".join(f"{offset}L" for offset in offsets) + ")"
    )
    return F.get(offset_array, "_slice"), offsets[-1]


def number_rows(
    df: DataFrame, order: Order, output_col: str = "row_no"
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number, and return the result with the total row count."""
    sorted_df = _range_partition_and_sort(df, order)
    offset, total = _compute_partition_offsets(sorted_df, F.lit(1))
    return (
        sorted_df.withColumn(output_col, offset + F.col("_index") + 1).drop(
            "_slice", "_index"
        ),
        total,
    )


def with_running_count(
    df: DataFrame, order: Order, count: str, output_col: str
) -> DataFrame:
    """Add the running total of the integer column `count`, including the current row."""
    sorted_df = _range_partition_and_sort(df, order)
    offset, _ = _compute_partition_offsets(sorted_df, F.col(count))
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.withColumn(
        output_col, offset + F.sum(count).over(running_window)
    ).drop("_slice", "_index")


def with_previous_row(
    df: DataFrame, order: Order, columns: Sequence[str], block_size: int = BLOCK_ROWS
) -> DataFrame:
    """Add a `previous` struct with `columns` from the preceding row; null for the first row."""
    numbered, _ = number_rows(df, order, "_position")
    current_block = F.expr(f"(_position - 1) div {block_size}")
    next_row_block = F.expr(f"_position div {block_size}")
    # Copy the last row of each block into the next block so that lag works across the boundary.
    blocks = numbered.withColumn(
        "_block", F.explode(F.sequence(current_block, next_row_block))
    )
    previous = F.lag(F.struct(*columns)).over(
        Window.partitionBy("_block").orderBy("_position")
    )
    return (
        blocks.withColumn("previous", previous)
        .filter(F.col("_block") == current_block)
        .drop("_block", "_position")
    )


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group when grouping by `keys`."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def with_previous_value(
    df: DataFrame, keys: Sequence[str], order: Order, value_col: str, group_bound: int
) -> DataFrame:
    """Add `previous`, the lag of `value_col` within each group of `keys`.

    `group_bound` is an upper bound on the group size. Groups that fit in a window partition cost one shuffle;
    larger ones are split across tasks with a global sort.
    """
    if group_bound <= WINDOW_ROWS:
        return df.withColumn(
            "previous", F.lag(value_col).over(Window.partitionBy(*keys).orderBy(*order))
        )
    lagged = with_previous_row(df, [*keys, *order], [*keys, value_col])
    same_group = F.expr(" AND ".join(f"previous.{key} <=> {key}" for key in keys))
    return lagged.withColumn(
        "previous", F.when(same_group, F.col("previous")[value_col])
    )


def top_k_with_rank(
    df: DataFrame, order: Order, k: int, output_col: str = "rank_no"
) -> DataFrame:
    """Return the top `k` rows with their rank. Each task keeps its local top `k`, so only those are ranked."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order)))
    )
