"""Test learning curves and the selection of the tree count by cross-validated log loss."""

from dataclasses import replace

import pytest
from tillwatch.models.fitted import FraudModel
from tillwatch.models.settings import Boosting
from tillwatch.plans.training import compute_learning_curve

AGGRESSIVE_BOOSTING_CONFIG = Boosting(
    n_trees=11,
    max_depth=5,
    learning_rate=0.6,
    row_share=0.8,
    input_share=0.7,
    fraud_weight=2,
)


def test_saves_model_with_best_tree_count(spark, small_dir, tmp_path):
    curve = (
        compute_learning_curve(
            spark, small_dir, str(tmp_path), AGGRESSIVE_BOOSTING_CONFIG, step=5
        )
        .orderBy("n_trees")
        .collect()
    )
    (best,) = [row for row in curve if row.is_best]
    assert [row.n_trees for row in curve] == [5, 10, 11]
    assert best.log_loss_mean == min(row.log_loss_mean for row in curve)
    assert FraudModel.load(f"{tmp_path}/model").n_trees == best.n_trees
