"""Tests for updating persisted margins, with and without a locally cached copy."""

import uuid
from types import SimpleNamespace

import pytest

from tests.test_histograms import build_tree, random_block
from tillwatch.models import passes
from tillwatch.models.blocks import BlockFitState
from tillwatch.models.local_copies import LocalCopies
from tillwatch.models.settings import Boosting, FitSpec


@pytest.mark.parametrize(("partition", "n_applied"), [(0, 1), (1, 3)])
def test_applies_only_trees_missing_from_local_cache(
    tmp_path, monkeypatch, partition, n_applied
):
    monkeypatch.setenv("SPARK_LOCAL_DIRS", str(tmp_path))
    block = random_block(3, 1_000)
    local_cache = LocalCopies(uuid.uuid4())
    applied_trees = []
    original_add = BlockFitState.add
    trees = [(index, build_tree(block, index + 1)) for index in range(3)]
    persisted_block = (block, [0.0])
    initial_reader, incremental_reader, full_reader = (
        passes._Reader([FitSpec(Boosting(3, 3, 0.1))], [subset])
        for subset in (trees[:2], trees[2:], trees)
    )
    local_cache.write(2, 0, [initial_reader.caught_up(persisted_block)])
    _, (expected,) = full_reader.caught_up(persisted_block)

    monkeypatch.setattr(
        BlockFitState,
        "add",
        lambda state, tree: applied_trees.append(tree) or original_add(state, tree),
    )
    ((_, (margins,)),) = passes._update_block_scores(
        local_cache,
        3,
        SimpleNamespace(value=(incremental_reader, full_reader)),
        partition,
        [persisted_block],
    )
    assert margins.tolist() == expected.tolist() and len(applied_trees) == n_applied
