"""Array-based decision trees: vectorized traversal and histogram-based training.

Trees are fitted by Newton's method on the log loss (Friedman, Hastie and Tibshirani, 2000). A histogram holds, for each
feature and bin, the summed gradients and Hessians of a node's rows. Each pair is packed into a complex number, with the
gradient as the real part and the Hessian as the imaginary part, so a single addition accumulates both.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillwatch.models.labels import SEED
from tillwatch.models.settings import Boosting

# Candidate splits per feature. The usual 32 bins are too coarse for the thin tail where fraud occurs.
BINS = 128
# Gradients and Hessians are quantized to this step, so sums are exact and independent of row order and partitioning.
RESOLUTION = 2.0**-20
# Up to this depth, comparing a whole binned column per split is faster than looking up each row's node.
SIFTED_DEPTH = 6
# Column-wise evaluation is faster at any depth for trees of at most this many nodes, whose IDs also fit in a uint8.
SIFTED_NODES = 256
# Comparing float64 columns is slower, so column-wise evaluation only pays off for them up to this depth.
COMPARED_DEPTH = 4


def pick(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather ``values`` at flat ``indices``, which must be valid. Bounds checks would cost more than the lookup."""
    return values.take(indices, mode="wrap")


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays with one entry per node, parents before children.

    A row goes to ``left``, or to ``left + 1`` if its ``input`` feature exceeds the ``threshold``; missing values go
    left. A leaf's ``left`` points to itself, and no value can exceed its threshold.
    """

    depth: np.ndarray
    input: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    n_rows: np.ndarray

    @property
    def is_leaf(self) -> np.ndarray:
        return self.left == np.arange(len(self.left))

    def descend(
        self, features: np.ndarray, nodes: np.ndarray | None = None, from_depth: int = 0
    ) -> np.ndarray:
        """Return each row's leaf ID for ``features`` of shape (n_features, n_rows), resuming at ``nodes`` if given."""
        n_rows = features.shape[1]
        rows = np.arange(n_rows)
        offsets = self.input * n_rows
        nodes = np.zeros(n_rows, np.int64) if nodes is None else nodes
        for _ in range(from_depth, self.depth[-1]):
            nodes = pick(self.left, nodes) + (
                pick(features, pick(offsets, nodes) + rows)
                > pick(self.threshold, nodes)
            )
        return nodes

    def sift(self, bins: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
        """Return each row's leaf ID, often as uint8. A faster equivalent of ``descend`` for single-byte features.

        If ``labels`` is given (one per node, each less than the node count), return each row's leaf label instead.
        """
        node_ids = np.arange(len(self.left))
        if len(node_ids) <= SIFTED_NODES:
            return self._sifted(bins, self.left, node_ids if labels is None else labels)
        start_nodes = self._sifted(
            bins, np.where(self.depth < SIFTED_DEPTH, self.left, node_ids), node_ids
        )
        nodes = self.descend(bins, start_nodes.astype(np.int64), SIFTED_DEPTH)
        return nodes if labels is None else pick(labels, nodes)

    def leaves_of(self, features: np.ndarray) -> np.ndarray:
        """Return the same leaf IDs as ``descend`` for features of any dtype, evaluating the top levels column-wise."""
        top = Tree(
            *(
                column[: np.searchsorted(self.depth, COMPARED_DEPTH, "right")]
                for column in self
            )
        )
        node_ids = np.arange(len(top.left))
        start_nodes = top._sifted(
            features, np.where(top.depth < COMPARED_DEPTH, top.left, node_ids), node_ids
        )
        return self.descend(features, start_nodes.astype(np.int64), COMPARED_DEPTH)

    def _sifted(
        self, bins: np.ndarray, left: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        nodes = list(
            zip(
                *(
                    column.tolist()
                    for column in (left, self.input, self.threshold, labels)
                )
            )
        )
        return np.full(bins.shape[1], _evaluate_subtree(bins, nodes, 0), np.uint8)


def _evaluate_subtree(
    bins: np.ndarray, nodes: Sequence[tuple[int, ...]], node: int
) -> np.ndarray | int:
    """Return each row's leaf label in the subtree rooted at ``node``, or a scalar if all its leaves share one label."""
    left, feature_idx, threshold, label = nodes[node]
    if left == node:
        return label
    left_labels = _evaluate_subtree(bins, nodes, left)
    right_labels = _evaluate_subtree(bins, nodes, left + 1)
    if isinstance(xor_mask := left_labels ^ right_labels, int) and not xor_mask:
        return left_labels
    row_labels = (bins[feature_idx] > threshold).view(np.uint8)
    row_labels *= xor_mask
    row_labels ^= left_labels
    return row_labels


class HistogramRequest(NamedTuple):
    """The features (``inputs``) and ``leaves`` whose histograms tree ``number`` needs to grow its next level."""

    number: int
    tree: Tree
    inputs: np.ndarray
    leaves: np.ndarray


class Sapling:
    """A level-wise tree builder for binned features that uses only histograms, never individual rows.

    Only one histogram is requested per sibling pair; the other is derived by subtracting it from the parent's.
    """

    def __init__(self, settings: Boosting, tree_idx: int, n_features: int):
        self.settings, self.number = settings, tree_idx
        n_sampled = max(1, round(settings.input_share * n_features))
        self.inputs = np.sort(
            np.random.default_rng([SEED, tree_idx]).permutation(n_features)[:n_sampled]
        )
        self._least_weight = max(settings.min_leaf_weight, RESOLUTION)
        self._penalty = settings.l2_penalty + RESOLUTION

        capacity = 2 ** (settings.max_depth + 1)
        depth, feature, n_rows = np.zeros((3, capacity), np.int64)
        value, gain, self._weights = np.zeros((3, capacity))
        self._nodes = Tree(
            depth,
            feature,
            np.full(capacity, BINS, np.uint8),
            np.arange(capacity),
            value,
            gain,
            n_rows,
        )
        self.tree = self._first(1)
        # The left node of each open sibling pair (initially the root), and their parents' cumulative histograms.
        self._open, self._parents = np.array([0]), None

    @property
    def is_growing(self) -> bool:
        return len(self._open) > 0

    def level(self, sizes: np.ndarray | None = None) -> HistogramRequest:
        """Request histograms for the smaller sibling of each pair, by node ``sizes`` if given, else by Hessian sum."""
        sizes = self._weights if sizes is None else sizes
        leaves = self._open
        if self._parents is not None:
            leaves = leaves + (sizes[leaves + 1] < sizes[leaves])
        return HistogramRequest(self.number, self.tree, self.inputs, leaves)

    def grow(self, request: HistogramRequest, histograms: np.ndarray) -> None:
        """Apply the highest-gain split to each eligible open leaf, given the histograms for ``request``."""
        leaves, cumulative = self._running_sums(request.leaves, histograms)
        leaf_idx, split_idx, gains = self._best_splits(cumulative)
        left_sums = cumulative[leaf_idx, :, split_idx]
        totals = cumulative[leaf_idx, :, -1]
        gradients, hessians = np.stack(
            [left_sums, totals - left_sums], axis=2
        ).swapaxes(0, 1)

        nodes = self._nodes
        parents = leaves[leaf_idx]
        depth = self.tree.depth[-1] + 1
        children = len(self.tree.left) + np.arange(hessians.size).reshape(-1, 2)
        nodes.input[parents], nodes.threshold[parents] = (
            self.inputs[split_idx // BINS],
            split_idx % BINS,
        )
        nodes.left[parents], nodes.gain[parents] = children[:, 0], gains
        nodes.depth[children], nodes.value[children] = depth, self._step(
            gradients, hessians
        )
        if self._parents is None:
            nodes.value[0] = self._step(*cumulative[0, :, -1])
        self._weights[children], self.tree = hessians, self._first(
            len(self.tree.left) + hessians.size
        )

        still_open = (hessians.max(axis=1) >= 2 * self._least_weight) & (
            depth < self.settings.max_depth
        )
        self._open, self._parents = (
            children[still_open, 0],
            cumulative[leaf_idx[still_open]],
        )

    def _first(self, n_nodes: int) -> Tree:
        return Tree(*(column[:n_nodes] for column in self._nodes))

    def _step(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return -self.settings.learning_rate * gradient / (hessian + self._penalty)

    def _running_sums(
        self, requested_leaves: np.ndarray, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all open leaves in order, with their cumulative gradient and Hessian sums over each feature's bins."""
        packed_sums = (
            histograms.reshape(len(self.inputs), -1, BINS).cumsum(axis=2).swapaxes(0, 1)
        )
        sums = np.stack([packed_sums.real, packed_sums.imag], axis=1).reshape(
            len(requested_leaves), 2, -1
        )
        if self._parents is None:
            return requested_leaves, sums
        cumulative = np.empty((len(requested_leaves), 2, *sums.shape[1:]))
        sides = requested_leaves - self._open
        for pair_sums, parent_sums, child_sums, side in zip(
            cumulative, self._parents, sums, sides
        ):
            pair_sums[side] = child_sums
            np.subtract(parent_sums, child_sums, out=pair_sums[1 - side])
        return (self._open[:, None] + (0, 1)).ravel(), cumulative.reshape(
            -1, *sums.shape[1:]
        )

    def _best_splits(self, below: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the index, best split (a flat feature/bin index) and gain of each leaf that qualifies for a split.

        ``below`` holds the cumulative histograms. Ties go to the first feature and bin. A leaf reduces the deviance by
        its squared gradient sum divided by its regularized Hessian sum.
        """
        leaf_idx = np.flatnonzero(below[:, 1, -1] >= 2 * self._least_weight)
        left_gradient = below[leaf_idx, 0]
        left_hessian = below[leaf_idx, 1]
        right_gradient = left_gradient[:, -1:] - left_gradient
        right_hessian = left_hessian[:, -1:] - left_hessian
        under_min_weight = np.minimum(left_hessian, right_hessian) < self._least_weight
        scores = self._worth(left_gradient, left_hessian)
        parent_scores = scores[:, -1].copy()
        scores += self._worth(right_gradient, right_hessian)
        scores[under_min_weight] = 0
        split_idx = scores.argmax(axis=1)
        gains = scores[np.arange(len(leaf_idx)), split_idx] - parent_scores
        should_split = gains > max(self.settings.min_gain, RESOLUTION)
        return leaf_idx[should_split], split_idx[should_split], gains[should_split]

    def _worth(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Compute the deviance reduction, overwriting both arguments to avoid allocations in the innermost loop."""
        gradient *= gradient
        hessian += self._penalty
        return np.divide(gradient, hessian, out=gradient)
