"""The byte-pair encoding (BPE) merge loop: a priority queue of merge ranks over a doubly linked list of symbols.

All pieces in a batch share one list and one queue, so each step merges every occurrence of a pair. The queue uses
lazy deletion: entries invalidated by a merge stay in the queue and are skipped when their rank is popped.
"""

import heapq
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from sparkspread.llm.arrays import to_list_array

# Sentinel that separates pieces and replaces a symbol that was merged into its left neighbour.
_NO_SYMBOL = -1


def _pack_pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


@dataclass(frozen=True)
class Merges:
    """A BPE merge table. `rules[rank]` holds the left, right and merged ids; `keys` holds sorted pairs for lookup."""

    rules: np.ndarray
    keys: np.ndarray
    ranks: np.ndarray

    @staticmethod
    def of(rules: list[tuple[int, int, int]]) -> "Merges":
        """Build a merge table from rules in rank order.

        As in any trained vocabulary, a rule must not use a token produced by a later rule.
        """
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
        if any(
            rank_by_token.get(token, -1) >= rank
            for rank, rule in enumerate(rules)
            for token in rule[:2]
        ):
            raise ValueError("A merge uses a token that a later merge makes.")
        table = np.array(rules, np.int32)
        keys = _pack_pair_keys(table[:, 0], table[:, 1])
        return Merges(table, np.sort(keys), np.argsort(keys))


class _MergeQueue:
    """A min-heap of merge ranks that tracks the candidate positions for each rank."""

    def __init__(self, merges: Merges):
        self._merges = merges
        self._heap: list[int] = []
        self._positions: dict[int, list[np.ndarray]] = {}

    def __bool__(self) -> bool:
        return bool(self._heap)

    def offer(
        self, positions: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> None:
        """Enqueue the pairs that match a merge rule."""
        keys = _pack_pair_keys(left_ids, right_ids)
        key_indices = self._merges.keys.searchsorted(keys)
        has_rule = self._merges.keys.take(key_indices, mode="clip") == keys
        entries = np.sort(
            self._merges.ranks[key_indices[has_rule]] << 32 | positions[has_rule]
        )
        if not len(entries):
            return
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._heap, rank)
            self._positions[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions, including stale ones."""
        rank = heapq.heappop(self._heap)
        return rank, np.concatenate(self._positions.pop(rank), dtype=np.intp)


def _select_non_overlapping(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of identical symbols, starting with the first, since adjacent pairs overlap."""
    positions = np.unique(positions)
    indices = np.arange(len(positions))
    is_run_start = positions != np.roll(next_pos[positions], 1)
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


def merge_pieces(
    symbols: np.ndarray, offsets: np.ndarray, merges: Merges
) -> pa.ListArray:
    """Apply all possible merges, lowest rank first and then left to right, and return the tokens of each piece."""
    nodes = np.insert(symbols.astype(np.int32), offsets, _NO_SYMBOL)
    positions = np.arange(len(nodes), dtype=np.int32)
    prev_pos, next_pos = positions - 1, positions + 1
    queue = _MergeQueue(merges)
    queue.offer(positions[:-1], nodes[:-1], nodes[1:])
    while queue:
        rank, left_pos = queue.pop()
        left_id, right_id, merged_id = merges.rules[rank]
        left_pos = left_pos[
            (nodes[left_pos] == left_id) & (nodes[next_pos[left_pos]] == right_id)
        ]
        if not len(left_pos):
            continue
        if left_id == right_id:
            left_pos = _select_non_overlapping(left_pos, next_pos)
        right_pos = next_pos[left_pos]
        nodes[left_pos], nodes[right_pos] = merged_id, _NO_SYMBOL
        next_pos[left_pos] = successors = next_pos[right_pos]
        prev_pos[successors] = left_pos
        changed = np.concatenate((prev_pos[left_pos], left_pos))
        queue.offer(changed, nodes[changed], nodes[next_pos[changed]])
    remaining = np.flatnonzero(nodes != _NO_SYMBOL)
    return to_list_array(
        np.searchsorted(remaining, offsets + np.arange(len(offsets))), nodes[remaining]
    )
