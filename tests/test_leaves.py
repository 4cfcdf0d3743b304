"""Tests for leaf assignment during scoring, using synthetic trees and features."""

import numpy as np
import pytest

from tillwatch.models import trees
from tillwatch.models.trees import COMPARED_DEPTH, Tree, pick


@pytest.mark.parametrize("depth", [0, 2, 4, 7, 10])
def test_leaf_assignment_skips_lookups_in_top_levels_and_matches_traversal(
    monkeypatch, depth
):
    rng = np.random.default_rng(1)
    node_ids = np.arange(2 ** (depth + 1) - 1)
    lookups = []
    columns = rng.choice([np.nan, -np.inf, -1.5, 0, 0.1, 2, np.inf], (5, 3_000))
    depths = np.log2(node_ids + 1).astype(int)
    feature_indices = rng.integers(0, len(columns), len(node_ids))
    thresholds = np.where(
        depths < depth, rng.choice([-np.inf, -1.5, 0, 0.1, 2], len(node_ids)), np.inf
    )
    tree = Tree(
        depths,
        feature_indices,
        thresholds,
        np.where(depths < depth, 2 * node_ids + 1, node_ids),
        *[node_ids] * 3,
    )
    expected = tree.descend(columns)
    monkeypatch.setattr(
        trees, "pick", lambda *args: lookups.append(args) or pick(*args)
    )
    assert tree.leaves_of(columns).tolist() == expected.tolist()
    assert len(lookups) == 4 * max(0, depth - COMPARED_DEPTH)
