"""Task-local search for the nearest-neighbour join: prune bounding boxes, then rank the points in those that remain.

Coordinate arrays have one row per axis. All distances are squared.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maximum number of consecutive queries on the space-filling curve that share one set of candidate points.
QUERIES_PER_RUN = 64


class BoundingBoxes(NamedTuple):
    """The bounds, point count and side label of each bounding box."""

    low: np.ndarray
    high: np.ndarray
    sizes: np.ndarray
    sides: np.ndarray

    def within_reach(
        self, box_ids: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the `box_ids` that may contain one of the `k` nearest neighbours of a query in any given range."""
        min_dist = max_dist = 0
        for box_low, box_high, query_low, query_high in zip(
            self.low[:, box_ids], self.high[:, box_ids], low, high
        ):
            query_low = query_low[:, None]
            query_high = query_high[:, None]
            min_dist += np.square(
                np.maximum(np.maximum(box_low - query_high, query_low - box_high), 0)
            )
            max_dist += np.square(
                np.maximum(query_high - box_low, box_high - query_low)
            )
        order = max_dist.argsort(axis=1)
        range_ids = np.arange(len(max_dist))
        cutoff_rank = (self.sizes[box_ids][order[:, :-1]].cumsum(axis=1) < k).sum(
            axis=1
        )
        return box_ids[
            (min_dist <= max_dist[range_ids, order[range_ids, cutoff_rank], None]).any(
                axis=0
            )
        ]

    def runs(
        self, queries: np.ndarray, sides: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Bisect each side's queries into small batches, and yield each with its candidate boxes from other sides."""
        stack = [
            (np.flatnonzero(sides == side), np.flatnonzero(self.sides != side))
            for side in np.unique(sides)
        ]
        while stack:
            batch, box_ids = stack.pop()
            coords = queries[:, batch]
            if len(box_ids) and len(batch) <= QUERIES_PER_RUN:
                yield batch, self.within_reach(box_ids, coords, coords, k)
            elif len(box_ids):
                box_ids = self.within_reach(
                    box_ids,
                    coords.min(1, keepdims=True),
                    coords.max(1, keepdims=True),
                    k,
                )
                stack += [(half, box_ids) for half in np.array_split(batch, 2)]


def find_nearest_points(
    queries: np.ndarray,
    sides: np.ndarray,
    points: np.ndarray,
    tie_breaker: np.ndarray,
    boxes: BoundingBoxes,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each query's `k` nearest points, padded with -1, and their squared distances.

    `points` must be ordered by box. Ties go to the point with the lower `tie_breaker` value.
    """
    indices = np.full((len(sides), k), -1)
    distances = np.zeros((len(sides), k))
    box_ends = boxes.sizes.cumsum()
    for batch, box_ids in boxes.runs(queries, sides, k):
        sizes = boxes.sizes[box_ids]
        candidates = np.arange(sizes.sum()) + (
            box_ends[box_ids] - sizes.cumsum()
        ).repeat(sizes)
        candidates, limit = candidates[tie_breaker[candidates].argsort()], min(
            k, len(candidates)
        )
        sq_dist = sum(
            np.square(q[batch, None] - p[candidates]) for q, p in zip(queries, points)
        )
        row, column = np.nonzero(
            sq_dist <= np.partition(sq_dist, limit - 1)[:, limit - 1, None]
        )
        row_starts = np.searchsorted(row, np.arange(len(batch)))
        top_k = column[np.lexsort((sq_dist[row, column], row))][
            row_starts[:, None] + np.arange(limit)
        ]
        indices[batch, :limit], distances[batch, :limit] = candidates[
            top_k
        ], np.take_along_axis(sq_dist, top_k, axis=1)
    return indices, distances
