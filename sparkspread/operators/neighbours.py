"""An exact k-nearest-neighbour join for low-dimensional numeric coordinates.

Points and queries are sorted along a Z-order curve. Points are grouped into bounding boxes and queries into blocks.
Each block prunes the boxes that lie beyond an upper bound on the k-th neighbour distance of all its queries, and is
joined to the points of the remaining boxes. No neighbour is missed, and a point is shuffled once per nearby block
rather than once per query.
"""

import math
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sparkspread.operators import boxes
from sparkspread.operators.boxes import BoundingBoxes, find_nearest_points
from sparkspread.operators.joins import broadcast_if_small
from sparkspread.operators.ordering import number_rows
from sparkspread.runtime import get_shuffle_partitions

# Pickle the search code by value so executors do not need this package installed.
for _module in (boxes, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

# Box extents are broadcast to every task, so the box size grows if the count would exceed `MAX_BOXES`.
POINTS_PER_BOX = 256
MAX_BOXES = 65_536

# Each task regroups its candidate points into boxes of this size.
POINTS_PER_SMALL_BOX = 16

ROWS_PER_BLOCK = 4_096
BLOCKS_PER_TASK = 32

_CURVE_BITS = 62


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    coordinates: Sequence[str],
    k: int,
    apart_by: str | None = None,
) -> DataFrame:
    """Find the `k` nearest `points` for each distinct position in `queries`, breaking ties by lowest `row_id`.

    Returns the position columns, the query number `probe`, `rank_no`, the Euclidean `distance` and a
    `neighbour` struct with the point's other columns. `apart_by` names a low-cardinality column in both
    DataFrames, such as a fold number. It becomes part of the position, and a query is never matched to
    points with the same value.
    """
    position_cols = [*coordinates, apart_by] if apart_by else list(coordinates)
    lists_df = neighbour_lists(
        queries.select(*position_cols).distinct(), points, coordinates, k, apart_by
    )
    ranked = lists_df.select(
        "probe",
        *position_cols,
        F.posexplode(F.arrays_zip("distances", "neighbours")).alias("_no", "_at"),
    )
    match_cols = (
        F.col("_at.distances").alias("distance"),
        F.col("_at.neighbours").alias("neighbour"),
    )
    return ranked.select(
        "probe", *position_cols, (F.col("_no") + 1).alias("rank_no"), *match_cols
    )


def neighbour_lists(
    queries: DataFrame,
    points: DataFrame,
    coordinates: Sequence[str],
    k: int,
    apart_by: str | None = None,
) -> DataFrame:
    """Run the `nearest_neighbours` join, returning one row per query that has at least one neighbour.

    Returns the query's columns, its number `probe`, and the arrays `distances` and `neighbours`, nearest first.
    """
    position_cols = [*coordinates, apart_by] if apart_by else list(coordinates)
    queries, points = queries.dropna(subset=position_cols), points.dropna(
        subset=position_cols
    )
    axes = [f"x{axis}" for axis in range(len(coordinates))]
    axis_cols = [
        F.col(name).cast("double").alias(axis) for name, axis in zip(coordinates, axes)
    ]
    query_side, point_side = (
        (F.col(apart_by) if apart_by else F.lit(side)).alias("side") for side in (0, 1)
    )
    z_order = _z_order_key(points, coordinates)

    # Only the k lowest ids at any one position can be selected, so each task drops the rest early.
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*position_cols).orderBy("row_id")
    )
    eligible = points.withColumn("copy_no", duplicate_rank).where(F.col("copy_no") <= k)
    neighbour = F.struct(
        *(name for name in points.columns if name not in position_cols)
    ).alias("neighbour")
    keyed_points = eligible.select(point_side, *axis_cols, neighbour).withColumn(
        "curve", z_order
    )
    indexed_points, n_points = number_rows(
        keyed_points, ["side", "curve", *axes, "neighbour.row_id"], "slot"
    )
    box_size = max(POINTS_PER_BOX, math.ceil(n_points / MAX_BOXES))
    indexed_points = indexed_points.drop("curve").withColumn(
        "box", F.expr(f"slot div {box_size}")
    )

    keyed_queries = queries.select(
        query_side, *axis_cols, F.struct(*queries.columns).alias("query")
    ).withColumn("curve", z_order)
    probes, n_queries = number_rows(
        keyed_queries, ["curve", *axes, "side", F.xxhash64("query")], "probe"
    )
    # Sparse queries share few candidate points, so use smaller blocks for them.
    block_size = max(1, ROWS_PER_BLOCK * n_queries // max(n_queries, n_points, 1))
    probes = probes.drop("curve").withColumn("block", F.expr(f"probe div {block_size}"))
    n_blocks = n_queries // block_size + 1
    n_tasks = min(
        n_blocks,
        max(get_shuffle_partitions(queries.sparkSession), n_blocks // BLOCKS_PER_TASK),
    )

    extents = queries.sparkSession.sparkContext.broadcast(
        _compute_box_extents(indexed_points, axes)
    )
    block_box_schema = indexed_points.select(
        F.col("box").alias("block"), "side", "box"
    ).schema.toNullable()
    block_boxes = _group_by_block(probes.drop("query"), n_tasks).applyInArrow(
        lambda block: _find_candidate_boxes(block, extents, axes, k), block_box_schema
    )
    candidates = indexed_points.join(
        broadcast_if_small(block_boxes), ["side", "box"]
    ).drop("box")

    list_template = keyed_points.select(
        F.array(F.lit(0.0)).alias("distances"), F.array("neighbour").alias("neighbours")
    )
    schema = (
        probes.select("query", "probe").crossJoin(list_template).schema.toNullable()
    )
    cogrouped = _group_by_block(probes, n_tasks).cogroup(
        _group_by_block(candidates, n_tasks)
    )
    arrow_schema = to_arrow_schema(schema)
    ranked = cogrouped.applyInArrow(
        lambda block, block_candidates: _rank_block_candidates(
            block, block_candidates, axes, k
        ).cast(arrow_schema),
        schema,
    )
    return ranked.select("query.*", "probe", *list_template.columns)


def _group_by_block(df: DataFrame, n_tasks: int) -> GroupedData:
    return df.repartition(n_tasks, "block").groupBy("block")


def _z_order_key(points: DataFrame, coordinates: Sequence[str]) -> Column:
    """Quantise the coordinates on a common scale and interleave their bits, so nearby points tend to sort together."""
    ranges = points.agg(
        *(
            F.array(F.min(name), F.max(name)).cast("array<double>")
            for name in coordinates
        )
    ).first()
    ranges = [(low or 0.0, high or 0.0) for low, high in ranges]
    bits = min(_CURVE_BITS // len(coordinates), 31)
    step = (max(high - low for low, high in ranges) or 1.0) / (2**bits - 1)
    cells = [
        f"bigint((least(greatest(x{axis}, {low!r}D), {high!r}D) - {low!r}D) / {step!r}D)"
        for axis, (low, high) in enumerate(ranges)
    ]
    return F.expr(
        " | ".join(
            f"shiftleft(bigint(getbit({cell}, {bit})), {bit * len(cells) + axis})"
            for bit in range(bits)
            for axis, cell in enumerate(cells)
        )
    )


def _compute_box_extents(indexed_points: DataFrame, axes: Sequence[str]) -> pa.Table:
    """Collect the extent and point count of each bounding box."""
    lows = (F.min(axis).alias(f"low_{axis}") for axis in axes)
    highs = (F.max(axis).alias(f"high_{axis}") for axis in axes)
    return (
        indexed_points.groupBy("side", "box")
        .agg(F.count("*").alias("n_points"), *lows, *highs)
        .toArrow()
        .combine_chunks()
    )


def _to_coordinate_matrix(
    table: pa.Table, axes: Sequence[str], prefix: str = ""
) -> np.ndarray:
    return np.array([table[prefix + axis].to_numpy() for axis in axes])


def _find_candidate_boxes(
    block: pa.Table, extents: Broadcast, axes: Sequence[str], k: int
) -> pa.Table:
    """Return the boxes that may contain a nearest neighbour of any query in the block."""
    block = block.sort_by("probe")
    box_table = extents.value
    bounds = (
        _to_coordinate_matrix(box_table, axes, "low_"),
        _to_coordinate_matrix(box_table, axes, "high_"),
    )
    all_boxes = BoundingBoxes(
        *bounds, box_table["n_points"].to_numpy(), box_table["side"].to_numpy()
    )
    is_candidate = np.zeros(len(box_table), bool)
    for _, box_indices in all_boxes.runs(
        _to_coordinate_matrix(block, axes), block["side"].to_numpy(), k
    ):
        is_candidate[box_indices] = True
    candidate_boxes = box_table.select(["side", "box"]).filter(is_candidate)
    return candidate_boxes.add_column(
        0, "block", pa.repeat(block["block"][0], len(candidate_boxes))
    )


def _rank_block_candidates(
    block: pa.Table, candidates: pa.Table, axes: Sequence[str], k: int
) -> pa.Table:
    """Return the block's queries with their `k` nearest candidates, omitting unmatched queries."""
    block = block.sort_by("probe")
    candidates = candidates.sort_by("slot")
    points = _to_coordinate_matrix(candidates, axes)
    sides = candidates["side"].to_numpy()
    is_box_start = (
        np.diff(candidates["slot"].to_numpy() // POINTS_PER_SMALL_BOX, prepend=-1) != 0
    )
    is_box_start[1:] |= sides[1:] != sides[:-1]
    starts = np.flatnonzero(is_box_start)
    bounds = (
        ufunc.reduceat(points, starts, axis=1) for ufunc in (np.minimum, np.maximum)
    )
    small_boxes = BoundingBoxes(
        *bounds, np.diff(starts, append=len(sides)), sides[starts]
    )

    neighbours = candidates["neighbour"].combine_chunks()
    tie_break_ranks = (
        pc.array_sort_indices(neighbours.field("row_id"), null_placement="at_start")
        .to_numpy()
        .argsort()
    )
    indices, squared_distances = find_nearest_points(
        _to_coordinate_matrix(block, axes),
        block["side"].to_numpy(),
        points,
        tie_break_ranks,
        small_boxes,
        k,
    )
    is_found = indices >= 0
    offsets = pa.array(np.append(0, is_found.sum(axis=1).cumsum()), pa.int32())
    list_cols = {
        "distances": pa.ListArray.from_arrays(
            offsets, np.sqrt(squared_distances[is_found])
        ),
        "neighbours": pa.ListArray.from_arrays(
            offsets, neighbours.take(indices[is_found])
        ),
    }
    return pa.table(
        {"query": block["query"], "probe": block["probe"], **list_cols}
    ).filter(is_found.any(axis=1))
