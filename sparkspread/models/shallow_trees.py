"""An optimised version of `tree_shapes.grow` for trees with few nodes and many rows.

Dependent or mutually exclusive features are bundled into one histogram. Node membership is stored as a bitset, so a
split does not scan the node's rows. Histograms are built only for the smaller child; the sibling's are obtained by
subtraction from the parent. Rows that differ only in features which the trees may not use are pre-aggregated.
"""

import math
from copy import copy
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from sparkspread.models.tree_shapes import (
    NO_SPLIT,
    MIN_SPLIT_GAIN,
    Trees,
    find_best_splits,
)

# Histogram subtraction introduces rounding errors, so gains within this tolerance are recomputed from the rows.
_TIE_TOLERANCE = 1e-7


def _pack_bitsets(bitsets: list[np.ndarray]) -> np.ndarray:
    """Pad byte-packed bitsets and view them as 64-bit words."""
    return np.pad(bitsets, ((0, 0), (0, -len(bitsets[0]) % 8))).view(np.uint64)


def _bitsets_to_flat_indices(bitsets: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the index of every set bit in a flattened array of shape (number of bitsets, `n_rows`)."""
    return np.flatnonzero(
        np.unpackbits(bitsets.view(np.uint8), axis=-1, count=n_rows).view(bool)
    )


def _union_by_tree(
    bitsets: np.ndarray, tree_ids: np.ndarray, n_trees: int
) -> np.ndarray:
    """Return the union of each tree's bitsets. The input must be sorted by tree."""
    offsets = np.searchsorted(tree_ids, np.arange(n_trees + 1)).tolist()
    return np.array(
        [np.bitwise_or.reduce(bitsets[start:end]) for start, end in pairwise(offsets)]
    )


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum `values` by group like `np.bincount`, but without its extra pass to find the largest group ID."""
    sums = np.zeros(n_groups, values.dtype)
    np.add.at(sums, group_ids, values)
    return sums


class TreeBatch(NamedTuple):
    """Training inputs for a batch of trees that share integer-valued `weights`.

    Each tree has its own `targets`, `usable` feature mask, maximum depth (`depths`) and minimum leaf size (`least`).
    If `for_new_rows` is false, splits that partition the training rows identically are interchangeable.
    If `centred` is false, a threshold is placed before any empty bins that follow it rather than in their middle.
    """

    weights: np.ndarray
    targets: np.ndarray
    usable: np.ndarray
    depths: np.ndarray
    least: np.ndarray
    for_new_rows: bool = True
    centred: bool = True


class FeatureBundle(NamedTuple):
    """Features with few distinct bin combinations: each row's combination code, and the codes left of each split."""

    features: list[int]
    codes: np.ndarray
    at_or_below: np.ndarray
    cuts: slice


def _bundle_features(bins: np.ndarray) -> list[tuple[list[int], np.ndarray]]:
    """Bundle features that have no more combinations than bins, and return each bundle's features and row codes."""
    bundles = []
    for feature in np.argsort(bins.max(axis=1), kind="stable")[::-1]:
        values, feature_codes = np.unique(bins[feature], return_inverse=True)
        for features, codes in bundles:
            combinations, joint_codes = np.unique(
                codes * len(values) + feature_codes, return_inverse=True
            )
            if len(combinations) <= codes.max() + len(values):
                features.append(feature)
                codes[:] = joint_codes
                break
        else:
            bundles.append(([feature], feature_codes))
    return bundles


class Cuts:
    """All candidate (feature, threshold) splits for a set of binned rows. The last candidate sends every row left."""

    def __init__(self, bins: np.ndarray):
        self.bins, self._bundles, cuts = bins, [], []
        for features, codes in _bundle_features(bins):
            added = [
                (feature, bin_id)
                for feature in features
                for bin_id in range(int(bins[feature].max()) + 1)
            ]
            code_bins = bins[:, np.unique(codes, return_index=True)[1]]
            at_or_below = np.column_stack(
                [code_bins[feature] <= bin_id for feature, bin_id in added]
            ).astype(float)
            codes = codes.astype(np.min_scalar_type(codes.max()))
            self._bundles.append(
                FeatureBundle(
                    features,
                    codes,
                    at_or_below,
                    slice(len(cuts), len(cuts) + len(added)),
                )
            )
            cuts += added
        self._feature, self._threshold = np.array(cuts).T
        self._rows_below = self._sets_below(bins)
        self._merged_into = None
        self._mergers = {}

    def _sets_below(self, bins: np.ndarray) -> np.ndarray:
        cuts = zip(self._feature.tolist(), self._threshold.tolist())
        return _pack_bitsets(
            [np.packbits(bins[feature] <= threshold) for feature, threshold in cuts]
        )

    def grow(self, batch: TreeBatch) -> tuple[Trees, np.ndarray, np.ndarray]:
        """Grow a batch and return the trees, each row's leaf in each tree, and the node totals."""
        weighted_targets = batch.weights * batch.targets
        used = batch.usable.any(axis=0)
        merged = self._merged(
            [bundle for bundle in self._bundles if used[bundle.features].any()]
            or self._bundles
        )
        trees, leaves, sizes = merged._split(
            *merged._gather(batch.weights, weighted_targets), batch
        )
        if merged is not self:
            leaves = leaves.take(merged._merged_into, axis=1)
        leaf_totals = np.array(
            [sizes, _sum_by_group(leaves.ravel(), weighted_targets.ravel(), len(sizes))]
        )
        return trees, leaves, trees.added_upward(leaf_totals)

    def _merged(self, bundles: list[FeatureBundle]) -> "Cuts":
        """Return these cuts over one row per combination of `bundles`, if that is guaranteed to halve the row count."""
        key = tuple(bundle.cuts.start for bundle in bundles)
        shape = [len(bundle.at_or_below) for bundle in bundles]
        if self._merged_into is not None or 2 * math.prod(shape) > self.bins.shape[1]:
            return self
        if key not in self._mergers:
            codes, row_ids = np.ravel_multi_index(
                [b.codes for b in bundles], shape
            ), np.full(math.prod(shape), -1)
            row_ids[codes] = np.arange(len(codes))
            merged = self._mergers[key] = copy(self)
            merged._merged_into, row_ids = (np.cumsum(row_ids >= 0) - 1).take(
                codes
            ), row_ids[row_ids >= 0]
            merged._bundles = [
                bundle._replace(codes=bundle.codes.take(row_ids)) for bundle in bundles
            ]
            merged._rows_below, merged._mergers = (
                self._sets_below(self.bins.take(row_ids, axis=1)),
                {},
            )
        return self._mergers[key]

    def _gather(
        self, weights: np.ndarray, target_sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Aggregate the original rows' weights and per-tree weighted targets into the merged rows."""
        if self._merged_into is None:
            return weights, target_sums
        sums = np.array(
            [
                _sum_by_group(self._merged_into, x, len(self._bundles[0].codes))
                for x in (weights, *target_sums)
            ]
        )
        return sums[0], sums[1:]

    def _split(
        self, weights: np.ndarray, target_sums: np.ndarray, batch: TreeBatch
    ) -> tuple[Trees, np.ndarray, np.ndarray]:
        """Split nodes level by level and return the trees, each row's leaf in each tree, and the node weights."""
        (n_trees, n_rows), usable, max_depths, min_leaf = (
            target_sums.shape,
            batch.usable,
            batch.depths,
            batch.least,
        )
        # Pack each row's weight and weighted target into a complex number to gather and sum both in one operation.
        packed_stats = np.empty(target_sums.shape, complex)
        for tree_stats, tree_sums in zip(packed_stats, target_sums):
            tree_stats.real, tree_stats.imag = weights, tree_sums
        codes = [np.tile(bundle.codes, n_trees) for bundle in self._bundles]
        tree = np.arange(n_trees)
        members = self._rows_below[[-1] * n_trees]
        totals = self._root_totals(weights, target_sums, usable.any(axis=0))
        sizes, level_sizes = totals[0, :, -1], []
        # The larger child inherits its parent's label, so only the smaller child's rows need relabelling.
        label_dtype = np.min_scalar_type(
            n_trees * min(n_rows, 2 ** int(max_depths.max()))
        )
        label = tree
        label_to_node = tree.copy()
        row_labels = tree.astype(label_dtype).repeat(n_rows)
        levels, starts, growing = [], [0], []
        active = np.flatnonzero((max_depths > 0) & (sizes >= 2 * min_leaf))
        totals = totals[:, active]
        members = members[active]
        while True:
            cut = self._choose(totals, members, tree[active], batch)
            split = np.flatnonzero(cut >= 0)
            parents = active[split]
            cut = cut[split]
            pairs = np.arange(len(split))
            levels.append(self._level(starts[-1], len(tree), parents, cut))
            starts.append(starts[-1] + len(tree))
            level_sizes.append(sizes)
            if not len(split):
                break
            sizes = np.column_stack(
                (totals[0, split, cut], sizes[parents] - totals[0, split, cut])
            )
            smaller = self._rows_below[cut] & members[split]
            right_is_smaller = sizes[:, 1] < sizes[:, 0]
            smaller[right_is_smaller] ^= members[split[right_is_smaller]]
            flat_idx = _bitsets_to_flat_indices(
                _union_by_tree(smaller, tree[parents], tree[parents[-1]] + 1), n_rows
            )

            label_to_pair = np.zeros_like(label_to_node)
            n_labels = len(label_to_node)
            label_to_pair[label[parents]] = pairs
            row_pairs = label_to_pair.take(row_labels.take(flat_idx))
            row_labels[flat_idx] = row_pairs.astype(label_dtype) + n_labels
            tree = tree[parents].repeat(2)
            label = label[parents].repeat(2)
            sizes = sizes.ravel()
            label[2 * pairs + right_is_smaller] = n_labels + pairs
            label_to_node = np.append(label_to_node, pairs)
            label_to_node[label] = starts[-1] + np.arange(len(tree))
            growing.append(tree[-1] + 1)

            active = np.flatnonzero(
                (max_depths[tree] > len(levels)) & (sizes >= 2 * min_leaf[tree])
            )
            end = np.searchsorted(flat_idx, (tree[active].max(initial=-1) + 1) * n_rows)
            histogram_args = (
                row_pairs[:end],
                flat_idx[:end],
                packed_stats.take(flat_idx[:end]),
                codes,
            )
            smaller_totals = self._totals(
                *histogram_args, len(pairs), usable[tree[active]].any(axis=0)
            )
            larger = np.flatnonzero(label[active] < n_labels)
            parent_idx = split[active[larger] // 2]
            totals, parent_totals = smaller_totals.take(
                active // 2, axis=1
            ), totals.take(parent_idx, axis=1)
            totals[:, larger] = parent_totals - totals.take(larger, axis=1)
            members, parent_members = smaller[active // 2], members[parent_idx]
            members[larger] ^= parent_members

        trees = Trees(
            *map(np.concatenate, zip(*levels)), np.array(starts), np.array(growing, int)
        )
        return (
            trees,
            label_to_node.take(row_labels).reshape(target_sums.shape),
            np.concatenate(level_sizes),
        )

    def _level(
        self, start: int, n_nodes: int, parents: np.ndarray, cut: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Build the feature, threshold and left-child arrays for one level."""
        feature = np.zeros(n_nodes, np.int16)
        threshold = np.full(n_nodes, NO_SPLIT, np.uint8)
        left = np.arange(start, start + n_nodes, dtype=np.int32)
        feature[parents], threshold[parents] = self._feature[cut], self._threshold[cut]
        left[parents] = start + n_nodes + 2 * np.arange(len(parents))
        return feature, threshold, left

    def _root_totals(
        self, weights: np.ndarray, target_sums: np.ndarray, used: np.ndarray
    ) -> np.ndarray:
        """Build each root's cumulative weight and target histograms for the `used` features, two bundles per pass."""
        totals = np.zeros((2, len(target_sums), len(self._feature)))
        bundles = [
            bundle for bundle in self._bundles if used[bundle.features].any()
        ] or self._bundles
        n_passes = math.ceil(len(bundles) / 2)
        for pair in (bundles[offset::n_passes] for offset in range(n_passes)):
            merged, pair_weights, pair_sums = self._merged(pair), weights, target_sums
            if merged is not self:
                pair, (pair_weights, pair_sums) = merged._bundles, merged._gather(
                    weights, target_sums
                )
            for _, codes, at_or_below, cuts in pair:
                left_sums = (
                    np.array(
                        [
                            np.bincount(codes, stat)
                            for stat in (pair_weights, *pair_sums)
                        ]
                    )
                    @ at_or_below
                )
                totals[0, :, cuts], totals[1, :, cuts] = left_sums[0], left_sums[1:]
                totals[:, :, -1] = totals[:, :, cuts.stop - 1]
        return totals

    def _totals(
        self,
        node: np.ndarray,
        flat_idx: np.ndarray,
        stats: np.ndarray,
        codes: list,
        n_nodes: int,
        used: np.ndarray,
    ) -> np.ndarray:
        """Build each node's cumulative weight and target histograms for the `used` features."""
        totals = np.zeros((2, n_nodes, len(self._feature)))
        width = max(len(b.at_or_below) for b in self._bundles)
        offsets = node * width
        for (features, _, at_or_below, cuts), bundle_codes in zip(self._bundles, codes):
            if used[features].any():
                sums = _sum_by_group(
                    offsets + bundle_codes.take(flat_idx), stats, n_nodes * width
                )
                sums = sums.reshape(n_nodes, width)[:, : len(at_or_below)]
                totals[:, :, cuts] = np.array([sums.real, sums.imag]) @ at_or_below
                totals[:, :, -1] = totals[:, :, cuts.stop - 1]
        return totals

    def _choose(
        self,
        totals: np.ndarray,
        members: np.ndarray,
        tree: np.ndarray,
        batch: TreeBatch,
    ) -> np.ndarray:
        """Return the index of each node's best split, or -1 if none exceeds the minimum gain."""
        if not len(tree):
            return tree
        (left_weights, left_sums), nodes, min_leaf = (
            totals,
            np.arange(len(tree)),
            batch.least[tree, None],
        )
        sizes = left_weights[:, -1:]
        means = left_sums[:, -1:] / sizes
        weight_product = left_weights * (sizes - left_weights)
        allowed = batch.usable[:, self._feature][tree] & (
            weight_product >= min_leaf * (sizes - min_leaf)
        )
        gains = (
            np.square(left_sums - left_weights * means)
            * allowed
            / np.maximum(weight_product, 1)
        )
        best = gains.argmax(axis=1)
        # Centre the threshold in any empty bins that follow it, since unseen rows may fall there.
        equivalent = self._alike(left_weights, best)
        cut = (
            equivalent.argmax(axis=1) + (np.count_nonzero(equivalent, axis=1) - 1) // 2
        )
        gain = gains[nodes, best] * sizes[:, 0]
        min_gain = MIN_SPLIT_GAIN * (1 + np.square(means[:, 0]))
        is_low_gain = gain * _TIE_TOLERANCE < MIN_SPLIT_GAIN
        near_best = allowed & (
            gains >= (gains[nodes, best] * (1 - _TIE_TOLERANCE) * ~is_low_gain)[:, None]
        )
        for node in np.flatnonzero(
            (near_best & (~equivalent | is_low_gain[:, None])).any(axis=1)
        ):
            left_bitsets = self._rows_below[near_best[node]] & members[node]
            if (
                batch.for_new_rows
                or is_low_gain[node]
                or (left_bitsets != left_bitsets[0]).any()
            ):
                candidates = np.unique(self._feature[near_best[node]])
                gain[node], cut[node] = self._recount(
                    members[node], candidates, tree[node], batch
                )
        return np.where(
            gain > min_gain,
            cut if batch.centred else self._alike(left_weights, cut).argmax(axis=1),
            -1,
        )

    def _alike(self, n_left: np.ndarray, cut: np.ndarray) -> np.ndarray:
        """Return a per-node mask of the splits that are separated from its `cut` only by empty bins."""
        return (n_left == n_left[np.arange(len(cut)), cut, None]) & (
            self._feature == self._feature[cut, None]
        )

    def _recount(
        self, members: np.ndarray, candidates: np.ndarray, tree: int, batch: TreeBatch
    ) -> tuple[float, int]:
        """Recompute a node's best split among the candidate features from its rows; return the gain and split index."""
        is_member = np.unpackbits(members.view(np.uint8)).view(bool)
        rows = np.flatnonzero(
            is_member
            if self._merged_into is None
            else is_member.take(self._merged_into)
        )
        rows = rows[batch.weights.take(rows) > 0]
        node = np.zeros_like(rows)
        weight = batch.weights.take(rows)
        target = batch.targets[tree].take(rows)
        residuals = weight * (
            target - np.bincount(node, weight * target) / weight.sum()
        )
        bins = np.array([self.bins[idx].take(rows) for idx in candidates])
        usable = np.ones((1, len(candidates)), bool)
        (gain,), (feature,), (threshold,) = find_best_splits(
            bins, node, weight, residuals, usable, batch.least[[tree]]
        )
        return gain, (self._feature == candidates[feature]).argmax() + threshold
