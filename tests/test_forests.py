"""Test random forests trained from class counts against a reference that searches all splits on the raw rows."""

import numpy as np
import pytest

from tests.support import assert_same_rows, measured
from tillwatch.models import forests
from tillwatch.models.blocks import Block, bin_edges, pack_blocks
from tillwatch.models.fitted import ForestModel, FraudModel
from tillwatch.models.fitting import TrainingSet
from tillwatch.models.settings import MAX_DEPTH, ForestConfig
from tillwatch.operators import vector_sums
from tillwatch.session import ROWS_PER_TASK_KEY, setting
from tillwatch.sources import folders
from tillwatch.workspace import get_shared_root

INPUTS = list("abcd")


def make_training_data(spark, n_rows: int):
    """Generate synthetic training data whose fraud probability rises with `a` and when `b` is null."""
    random_exprs = {
        name: f"pmod(xxhash64(id, '{name}'), 1000) / 1000D"
        for name in [*INPUTS, "luck"]
    }
    random_exprs["b"] = f"if(id % 9 = 0, NULL, {random_exprs['b']})"
    df = spark.range(n_rows, numPartitions=2).selectExpr(
        "id AS transaction_id",
        "INT(id % 4) AS fold",
        *(f"{expr} AS {name}" for name, expr in random_exprs.items()),
    )
    return df.selectExpr(
        "* EXCEPT (luck)", "INT(luck < a * a / 2 + if(b IS NULL, 0.3, 0)) AS tx_fraud"
    )


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(forests, "LARGE_TABLE", 100)


def reference_leaf_values(
    bins, labels, sample_counts, weights, config: ForestConfig
) -> np.ndarray:
    """Return each row's leaf value from a tree built by exhaustive split search on weighted Gini impurity."""
    leaf_values = np.zeros(len(labels))

    def impurity(mask):
        fraud_rate = np.average(labels[mask], weights=(sample_counts * weights)[mask])
        return (sample_counts * weights)[mask].sum() * fraud_rate * (1 - fraud_rate)

    def grow_node(mask, depth):
        split_masks = [
            column > edge
            for column in bins
            for edge in range(config.bins)
            if depth < config.max_depth
        ]
        splits = [(mask & ~goes_right, mask & goes_right) for goes_right in split_masks]
        splits = [
            split
            for split in splits
            if min(sample_counts[child].sum() for child in split)
            >= config.min_leaf_rows
        ]
        best_split = min(
            splits, key=lambda split: sum(map(impurity, split)), default=None
        )
        if best_split is None or impurity(mask) - sum(map(impurity, best_split)) < 1e-9:
            leaf_values[mask] = np.average(
                labels[mask], weights=(sample_counts * weights)[mask]
            )
        else:
            for child in best_split:
                grow_node(child, depth + 1)

    grow_node(np.ones(len(labels), bool), 0)
    return leaf_values


@pytest.mark.parametrize("balanced", [True, False])
def test_scores_match_reference_forest(spark, as_if_large, monkeypatch, balanced):
    monkeypatch.setattr(forests, "MAX_CELLS", 0)
    df = make_training_data(spark, 2_000)
    features = INPUTS[:2]
    config = ForestConfig(3, 3, 40, balanced, bins=16)
    block = Block.of(
        pack_blocks(
            df, features, bin_edges(df, features, 2_000, config.bins)
        ).toArrow(),
        len(features),
    )
    weights = (1_000 / np.bincount(block.labels))[block.labels] if balanced else 1.0
    sample_counts = [
        forests.DRAWS[block.lots_for(tree_index) >> np.uint64(48)].astype(int)
        for tree_index in range(3)
    ]
    assert (
        np.mean(sample_counts),
        np.var(sample_counts),
        np.corrcoef(sample_counts)[0, 1],
    ) == pytest.approx((1, 1, 0), abs=0.08)
    expected = np.mean(
        [
            reference_leaf_values(block.bins, block.labels, counts, weights, config)
            for counts in sample_counts
        ],
        axis=0,
    )
    scored = (
        TrainingSet(df, features)
        .fit(config)
        .score(df)
        .toArrow()
        .sort_by("transaction_id")
    )
    np.testing.assert_allclose(scored["score"], expected, atol=1e-9)


def test_forest_is_independent_of_count_aggregation_strategy(
    spark, as_if_large, monkeypatch
):
    df = make_training_data(spark, 1_000)
    config = ForestConfig(3, 2)
    baseline_model = TrainingSet(df, INPUTS).fit(config, without_fold=1)
    assert [tree.n_rows[0] for tree in baseline_model.trees()] == pytest.approx(
        [750] * 3, rel=0.12
    )
    monkeypatch.setattr(forests, "COUNTS_PER_PASS", 1_024)
    monkeypatch.setattr(vector_sums, "MAX_COLLECTED_BYTES", 1_024)
    monkeypatch.setattr(vector_sums, "FAN_IN", 2)
    with setting(spark, ROWS_PER_TASK_KEY, 250):
        assert (
            TrainingSet(df.repartition(5, "a"), INPUTS)
            .fit(config, without_fold=1)
            .nodes
            == baseline_model.nodes
        )


def test_training_on_large_table_cleans_up_temporary_files(spark, tmp_path):
    def list_temp_entries() -> set[str]:
        roots = get_shared_root(spark), spark.sparkContext.getCheckpointDir()
        return {name for root in roots for name in folders.list_folder(spark, root)}

    df = make_training_data(spark, 270_000)
    entries_before = list_temp_entries()
    model = TrainingSet(df, INPUTS).fit(ForestConfig(8, 3, 7))
    assert list_temp_entries() <= entries_before
    assert [tree.n_rows[0] for tree in model.trees()] == pytest.approx(
        [270_000] * 8, rel=0.01
    )
    assert [row.feature for row in model.importances(spark).collect()][:2] == ["a", "b"]
    model.save(f"{tmp_path}/model")
    loaded_model = FraudModel.load(f"{tmp_path}/model")
    sample_df = make_training_data(spark, 50)
    assert isinstance(loaded_model, ForestModel)
    assert_same_rows(loaded_model.score(sample_df), model.score(sample_df))


def test_forest_on_preaggregated_cells_matches_reference(spark, as_if_large):
    df = make_training_data(spark, 5_000)
    features = INPUTS[:2]
    config = ForestConfig(3, MAX_DEPTH, 60, bins=8)
    block = Block.of(
        pack_blocks(
            df, features, bin_edges(df, features, 5_000, config.bins)
        ).toArrow(),
        len(features),
    )
    cells, cell_indices, counts = np.unique(
        [block.labels, *block.bins], axis=1, return_inverse=True, return_counts=True
    )
    weights = (2_500 / np.bincount(block.labels))[cells[0]]
    leaf_values = [
        reference_leaf_values(
            cells[1:], cells[0], forests.bootstrap_counts(n, counts), weights, config
        )
        for n in range(3)
    ]
    model = TrainingSet(df.repartition(3, "a"), features).fit(config)
    scored = model.score(df).toArrow().sort_by("transaction_id")
    np.testing.assert_allclose(
        scored["score"], np.mean(leaf_values, axis=0)[cell_indices.ravel()], atol=1e-9
    )


def test_deeper_trees_on_few_features_require_no_extra_jobs(spark):
    training_set = TrainingSet(make_training_data(spark, 270_000), INPUTS[:2])
    job_counts = []
    for depth in (1, MAX_DEPTH):
        with measured(spark) as metrics:
            model = training_set.fit(ForestConfig(2, depth))
        job_counts.append(metrics["jobs"])
    assert (
        job_counts[0] == job_counts[1]
        and min(tree.depth[-1] for tree in model.trees()) > 12
    )
