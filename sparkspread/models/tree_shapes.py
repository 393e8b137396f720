"""Task-local tree routines: find the best splits for weighted rows and aggregate node statistics.

`bins` always has shape (n_features, n_rows). Operations are vectorised across trees.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

NO_SPLIT = 255
MIN_SPLIT_GAIN = 1e-12


class Trees(NamedTuple):
    """Tree nodes stored in level order; node t is the root of tree t. A leaf is its own left child.

    A row goes to the right child, `left + 1`, if its bin for `feature` exceeds `threshold`. Level d starts at node
    `level_starts[d]`, and only the first `growing[d]` trees are split at that level.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    level_starts: np.ndarray
    growing: np.ndarray

    def descend(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's node in each tree, at the roots and after each level. The array is updated in place."""
        rows = np.arange(bins.shape[1])
        flat_bins = bins.ravel()
        feature_offsets = self.feature.astype(np.intp) * len(rows)
        left = self.left.astype(np.intp)
        nodes = np.repeat(np.arange(self.level_starts[1])[:, None], len(rows), axis=1)
        yield nodes
        for n_active in self.growing:
            active_nodes = nodes[:n_active]
            nodes[:n_active] = left.take(active_nodes) + (
                flat_bins.take(feature_offsets.take(active_nodes) + rows)
                > self.threshold.take(active_nodes)
            )
            yield nodes

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf in each tree. If all splits use one feature, traverse once per bin instead."""
        split_features = self.feature[self.threshold != NO_SPLIT]
        if len(split_features) and (split_features == split_features[0]).all():
            feature_bins = bins[split_features[0]]
            *_, leaves_by_bin = self.descend(
                np.tile(np.arange(int(feature_bins.max(initial=0)) + 1), (len(bins), 1))
            )
            return leaves_by_bin.take(feature_bins, axis=1)
        *_, nodes = self.descend(bins)
        return nodes

    def totals(
        self, leaves: np.ndarray, weights: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Sum the weights and weighted targets in each node. The totals are additive across shards."""
        row_stats = (weights, weights * targets)
        leaf_totals = [
            np.bincount(leaves.ravel(), stat.ravel(), len(self.left))
            for stat in row_stats
        ]
        return self.added_upward(np.array(leaf_totals))

    def added_upward(self, totals: np.ndarray) -> np.ndarray:
        """Propagate leaf totals up to all internal nodes, in place."""
        for parents, children in reversed(self._splits()):
            totals[:, parents] = (
                totals[:, children][:, ::2] + totals[:, children][:, 1::2]
            )
        return totals

    def values(
        self, totals: np.ndarray, min_leaf: np.ndarray, scale: np.ndarray
    ) -> np.ndarray:
        """Return each node's mean target times its tree's `scale`. Nodes under `min_leaf` rows use their parent's."""
        tree = np.arange(len(min_leaf))
        values = totals[1] / np.maximum(totals[0], 1)
        values[tree] *= scale
        for (parents, children), level_start in zip(self._splits(), self.level_starts):
            tree = tree[parents - level_start].repeat(2)
            meets_min_leaf = totals[0, children] >= min_leaf[tree]
            values[children] = np.where(
                meets_min_leaf,
                values[children] * scale[tree],
                values[parents].repeat(2),
            )
        return values

    def _splits(self) -> list[tuple[np.ndarray, slice]]:
        levels = [slice(start, end) for start, end in pairwise(self.level_starts)]
        return [
            (level.start + np.flatnonzero(self.threshold[level] != NO_SPLIT), children)
            for level, children in pairwise(levels)
        ]


def find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    weights: np.ndarray,
    residuals: np.ndarray,
    usable: np.ndarray,
    min_leaf: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared-error reduction, feature and threshold of each node's best split that satisfies `min_leaf`."""
    nodes = np.arange(len(min_leaf))
    gain = np.zeros(len(nodes))
    feature = np.zeros(len(nodes), np.int16)
    threshold = np.zeros(len(nodes), np.uint8)
    for feature_idx in np.flatnonzero(usable.any(axis=0) & bins.any(axis=1)):
        cell, n_cells = bins[feature_idx] * np.intp(len(nodes)) + node, (
            int(bins[feature_idx].max()) + 1
        ) * len(nodes)
        n_left, left_sums = (
            np.bincount(cell, stat, n_cells).reshape(-1, len(nodes)).cumsum(0)
            for stat in (weights, residuals)
        )
        weight_product = n_left * (n_left[-1] - n_left)
        gains = (
            np.square(left_sums)
            * (weight_product >= min_leaf * (n_left[-1] - min_leaf))
            / np.maximum(weight_product, 1)
        )
        best = gains.argmax(axis=0)
        improved = np.flatnonzero(
            usable[:, feature_idx] & (gains[best, nodes] * n_left[-1] > gain)
        )
        # Centre the threshold in any empty bins that follow it, since unseen rows may fall there.
        n_empty_bins = (n_left[:, improved] == n_left[best[improved], improved]).sum(
            axis=0
        ) - 1
        gain[improved] = gains[best[improved], improved] * n_left[-1, improved]
        feature[improved], threshold[improved] = (
            feature_idx,
            best[improved] + n_empty_bins // 2,
        )
    return gain, feature, threshold


def grow(
    bins: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
    usable: np.ndarray,
    max_depths: np.ndarray,
    min_leaf: np.ndarray,
) -> Trees:
    """Grow squared-error trees, each with its own weights, targets, feature mask, depth limit and minimum leaf size."""
    node, row = np.nonzero(weights)
    weight = weights[node, row]
    target = targets[node, row]
    tree = np.arange(len(max_depths))
    levels, starts, growing = [], [0], []
    while len(tree):
        sizes = np.bincount(node, weight, len(tree))
        means = np.bincount(node, weight * target, len(tree)) / np.maximum(sizes, 1)
        has_multiple_rows = np.bincount(node, minlength=len(tree)) > 1
        can_split = (
            (max_depths[tree] > len(levels))
            & (sizes >= 2 * min_leaf[tree])
            & has_multiple_rows
        )
        feature = np.zeros(len(tree), np.int16)
        threshold = np.zeros(len(tree), np.uint8)
        if can_split.any():
            active = np.flatnonzero(can_split)
            active_rows = np.flatnonzero(can_split[node])
            node = node[active_rows]
            row = row[active_rows]
            weight = weight[active_rows]
            target = target[active_rows]
            args = (
                bins.take(row, axis=1),
                (np.cumsum(can_split) - 1)[node],
                weight,
                weight * (target - means[node]),
            )
            gain, feature[active], threshold[active] = find_best_splits(
                *args, usable[tree[active]], min_leaf[tree[active]]
            )
            can_split[active] = gain > MIN_SPLIT_GAIN * (1 + np.square(means[active]))

        first_child = 2 * (np.cumsum(can_split) - 1)
        left = starts[-1] + np.where(
            can_split, len(tree) + first_child, np.arange(len(tree))
        )
        levels.append(
            (
                feature,
                np.where(can_split, threshold, np.uint8(NO_SPLIT)),
                left.astype(np.int32),
            )
        )
        starts.append(starts[-1] + len(tree))
        split_rows = np.flatnonzero(can_split[node])
        node = node[split_rows]
        row = row[split_rows]
        weight = weight[split_rows]
        target = target[split_rows]
        node = first_child[node] + (bins[feature[node], row] > threshold[node])
        tree = tree[can_split].repeat(2)
        growing += list(tree[-1:] + 1)
    return Trees(
        *map(np.concatenate, zip(*levels)), np.array(starts), np.array(growing, int)
    )


def summed(
    ensemble: list[tuple[Trees, np.ndarray]], max_bin_ids: np.ndarray
) -> list[tuple[Trees, np.ndarray]]:
    """Merge trees and their node values into one tree with a leaf per bin combination, if that has fewer nodes."""
    widths = [2 ** int(max_bin_id).bit_length() for max_bin_id in max_bin_ids]
    n_leaves = math.prod(widths)
    if sum(len(values) for _, values in ensemble) < 2 * n_leaves:
        return ensemble
    nodes = np.arange(2 * n_leaves - 1, dtype=np.int32)
    feature = np.zeros(len(nodes), np.int16)
    threshold = np.full(len(nodes), NO_SPLIT, np.uint8)
    # Each level bisects the bin ranges of one feature, so the leaves end up in bin order.
    spans = [
        (idx, width >> depth)
        for idx, width in enumerate(widths)
        for depth in range(width.bit_length() - 1)
    ]
    starts = 2 ** np.arange(len(spans) + 2) - 1
    for (feature_idx, span), (start, end) in zip(spans, pairwise(starts)):
        feature[start:end] = feature_idx
        threshold[start:end] = (
            np.arange(end - start) * span % widths[feature_idx] + span // 2 - 1
        )
    left = np.where(threshold == NO_SPLIT, nodes, 2 * nodes + 1)
    grid = np.indices(widths, np.uint8).reshape(len(widths), -1)
    sums = np.zeros(len(nodes))
    for trees, values in ensemble:
        sums[-n_leaves:] += values.take(trees.leaves(grid)).sum(axis=0)
    return [(Trees(feature, threshold, left, starts, np.ones(len(spans), int)), sums)]
