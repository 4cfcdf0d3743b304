"""Test the histograms for a single fit on one block of synthetic binned data against direct counts."""

import numpy as np
import pytest

from tillwatch.models import blocks
from tillwatch.models.blocks import Block, BlockFitState
from tillwatch.models.settings import Boosting, FitSpec
from tillwatch.models.trees import BINS, Sapling, Tree, pick


def random_block(n_inputs: int, n_rows: int) -> Block:
    rng = np.random.default_rng(0)
    bins = rng.integers(0, BINS, (n_inputs, n_rows), np.uint8)
    labels = rng.integers(0, 2, n_rows, np.int8)
    return Block(
        bins,
        labels,
        rng.integers(0, 5, n_rows, np.int16),
        rng.integers(0, 2**64, n_rows, np.uint64),
    )


def build_tree(block: Block, depth: int) -> Tree:
    config = Boosting(1, depth, 0.1, min_leaf_weight=20)
    builder = Sapling(config, 0, len(block.bins))
    while builder.is_growing:
        builder.grow(
            level := builder.level(),
            BlockFitState(block, FitSpec(config), 0.0).histograms(level),
        )
    return builder.tree


@pytest.mark.parametrize("n_inputs", [1, 20, 21])
def test_root_histograms_scan_rows_once_per_feature_pair(monkeypatch, n_inputs):
    block = random_block(n_inputs, 40_000)
    config = Boosting(1, 1, 0.1)
    pick_calls = []
    monkeypatch.setattr(
        blocks, "pick", lambda *args: pick_calls.append(args) or pick(*args)
    )
    histograms = BlockFitState(block, FitSpec(config, 2), 0.0).histograms(
        Sapling(config, 0, n_inputs).level()
    )
    train_mask = block.folds != 2
    for histogram, bins in zip(histograms, block.bins[:, train_mask], strict=True):
        assert (
            histogram.real.tolist()
            == np.bincount(bins, 0.5 - block.labels[train_mask]).tolist()
        )
        assert histogram.imag.tolist() == (np.bincount(bins) / 4).tolist()
    assert len(pick_calls) <= n_inputs / 2 + 4


@pytest.mark.parametrize("depth", [0, 3, 7, 9])
def test_sift_matches_descend_for_leaf_ids_and_values(depth):
    bins = random_block(5, 2_000).bins
    rng = np.random.default_rng(1)
    node_ids = np.arange(2 ** (depth + 1) - 1)
    depths = np.log2(node_ids + 1).astype(int)
    split_features = rng.integers(0, len(bins), len(node_ids))
    thresholds = np.where(depths < depth, rng.integers(0, BINS, len(node_ids)), BINS)
    tree = Tree(
        depths,
        split_features,
        thresholds,
        np.where(depths < depth, 2 * node_ids + 1, node_ids),
        *[node_ids] * 3,
    )
    node_values = node_ids * rng.integers(0, 2, len(node_ids))
    assert tree.sift(bins).tolist() == tree.descend(bins).tolist()
    assert (
        tree.sift(bins, node_values).tolist()
        == node_values[tree.descend(bins)].tolist()
    )
