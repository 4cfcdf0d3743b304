"""Test gradient boosting against a reference implementation, under both execution plans, with batched and resumed fits."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_same_rows, measured
from tillwatch.models import boosting, journal
from tillwatch.models.blocks import bin_edges
from tillwatch.models.fitted import FraudModel
from tillwatch.models.fitting import TrainingSet
from tillwatch.models.settings import Boosting, FitSpec, ForestConfig
from tillwatch.models.trees import Sapling
from tillwatch.operators import vector_sums
from tillwatch.session import ROWS_PER_TASK_KEY, setting

INPUTS = ["tx_amount", "pace", "is_abroad"]
SMALL_BOOSTING_CONFIG = Boosting(
    n_trees=6,
    max_depth=2,
    learning_rate=0.3,
    row_share=0.8,
    input_share=0.7,
    fraud_weight=2,
)


@pytest.fixture(scope="module")
def table():
    """Return synthetic transactions whose fraud probability rises with tx_amount, is_abroad and a null pace."""
    rng, n = np.random.default_rng(1), 900
    amount = rng.gamma(2, 30, n).round(2)
    pace = rng.normal(size=n)
    is_abroad = rng.random(n) < 0.2
    null_mask = rng.random(n) < 0.1
    is_fraud = rng.random(n) < 1 / (
        1 + np.exp(3 - amount / 50 - 1.5 * is_abroad - 2 * null_mask)
    )
    columns = [
        np.arange(n),
        amount,
        pa.array(pace, mask=null_mask),
        is_abroad,
        is_fraud.astype(np.int32),
        np.arange(n) % 3,
    ]
    return pa.table(columns, ["transaction_id", *INPUTS, "tx_fraud", "fold"])


@pytest.fixture(scope="module")
def rows(spark, table):
    return spark.createDataFrame(table)


def reference_margins(columns, labels, edges, config: Boosting) -> np.ndarray:
    """Compute Newton boosting margins with an exhaustive split search over the raw rows."""
    weights = np.where(labels, config.fraud_weight, 1.0)
    odds = config.fraud_weight * (labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)
    margins = np.full(len(labels), math.log(odds))

    def node_score(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + config.l2_penalty)

    def grow_node(mask, depth):
        split_masks = [
            column > edge
            for column, column_edges in zip(columns, edges)
            for edge in column_edges
        ]
        splits = [
            (mask & ~goes_right, mask & goes_right)
            for goes_right in split_masks
            if depth < config.max_depth
        ]
        splits = [
            split
            for split in splits
            if min(hessian[child].sum() for child in split) >= config.min_leaf_weight
        ]
        best_split = max(
            splits, key=lambda split: sum(map(node_score, split)), default=None
        )
        if (
            best_split is None
            or sum(map(node_score, best_split)) - node_score(mask) <= config.min_gain
        ):
            step = gradient[mask].sum() / (hessian[mask].sum() + config.l2_penalty)
            margins[mask] -= config.learning_rate * step
        else:
            for child in best_split:
                grow_node(child, depth + 1)

    for _ in range(config.n_trees):
        probabilities = 1 / (1 + np.exp(-margins))
        gradient, hessian = weights * (
            probabilities - labels
        ), weights * probabilities * (1 - probabilities)
        grow_node(np.ones(len(labels), bool), 0)
    return margins


@pytest.mark.parametrize(
    "settings",
    [
        Boosting(4, 2, 0.5, min_leaf_weight=3),
        Boosting(5, 4, 0.3, 1, 1, 2.5, 6, min_gain=4, l2_penalty=3),
    ],
)
def test_scores_match_reference_boosting(rows, table, settings):
    columns = np.array([table[name].to_numpy() for name in INPUTS], float)
    margins = reference_margins(
        columns,
        table["tx_fraud"].to_numpy(),
        bin_edges(rows, INPUTS, len(table)),
        settings,
    )
    scored = (
        TrainingSet(rows, INPUTS)
        .fit(settings)
        .score(rows)
        .orderBy("transaction_id")
        .toArrow()
    )
    np.testing.assert_allclose(scored["score"], 1 / (1 + np.exp(-margins)), atol=1e-5)


def test_distributed_training_matches_single_block_training(spark, rows):
    specs = [
        FitSpec(SMALL_BOOSTING_CONFIG),
        FitSpec(SMALL_BOOSTING_CONFIG, 1),
        FitSpec(
            replace(
                SMALL_BOOSTING_CONFIG, n_trees=2, max_depth=3, min_gain=1, l2_penalty=2
            ),
            0,
        ),
    ]
    single_block_models = TrainingSet(rows, INPUTS).fit_all(specs)
    with setting(spark, ROWS_PER_TASK_KEY, 25):
        distributed_models = TrainingSet(
            rows.repartition(3, "tx_amount"), INPUTS
        ).fit_all(specs)
    assert [model.nodes for model in distributed_models] == [
        model.nodes for model in single_block_models
    ]
    assert single_block_models[0].nodes != single_block_models[1].nodes


@pytest.fixture
def planted(spark, monkeypatch):
    """Force the large-table training path and record the index of each tree that starts training."""
    tree_indices, sapling_cls = [], boosting.Sapling
    monkeypatch.setattr(
        boosting,
        "Sapling",
        lambda *args: tree_indices.append(args[1]) or sapling_cls(*args),
    )
    with setting(spark, ROWS_PER_TASK_KEY, 25):
        yield tree_indices


def test_interrupted_fits_resume_from_checkpoint(
    spark, rows, tmp_path, planted, monkeypatch
):
    specs = [
        FitSpec(SMALL_BOOSTING_CONFIG, 1),
        FitSpec(replace(SMALL_BOOSTING_CONFIG, n_trees=3, max_depth=1)),
    ]
    with setting(
        spark, ROWS_PER_TASK_KEY, 1_000
    ), monkeypatch.context() as no_spy_patch:
        no_spy_patch.setattr(boosting, "Sapling", Sapling)
        expected_nodes = [
            model.nodes for model in TrainingSet(rows, INPUTS).fit_all(specs)
        ]
    monkeypatch.setattr(journal, "TREES_PER_ENTRY", 4)
    original_record = journal.TreeCheckpoint.record

    def record_or_fail(self, trees_by_fit):
        if len(trees_by_fit[0]) == 5:
            raise OSError("simulated stop")
        original_record(self, trees_by_fit)

    with monkeypatch.context() as failure_patch, pytest.raises(
        OSError, match="simulated stop"
    ):
        failure_patch.setattr(journal.TreeCheckpoint, "record", record_or_fail)
        TrainingSet(rows.coalesce(1), INPUTS, str(tmp_path)).fit_all(specs)
    for remaining_trees in ([4, 5], []):
        planted.clear()
        resumed = TrainingSet(
            rows.repartition(3, "tx_amount"), INPUTS, str(tmp_path)
        ).fit_all(specs)
        assert [
            model.nodes for model in resumed
        ] == expected_nodes and planted == remaining_trees


def test_checkpoint_is_not_reused_when_data_or_config_changes(rows, tmp_path, planted):
    rows = rows.coalesce(1)
    stump = replace(SMALL_BOOSTING_CONFIG, n_trees=1, max_depth=1)
    relabelled_df = rows.selectExpr(
        "* EXCEPT (tx_fraud)",
        "if(transaction_id = 7, 1 - tx_fraud, tx_fraud) AS tx_fraud",
    )
    corrected_df = rows.selectExpr(
        "* EXCEPT (is_abroad)", "is_abroad != (transaction_id = 7) AS is_abroad"
    )
    for df, config in [
        (rows, stump),
        (relabelled_df, stump),
        (corrected_df, stump),
        (rows, replace(stump, min_gain=1)),
    ]:
        TrainingSet(df, INPUTS, str(tmp_path)).fit(config)
    assert planted == [0] * 4


def test_additional_fits_require_no_extra_passes(spark, rows):
    one_tree = replace(SMALL_BOOSTING_CONFIG, n_trees=1)
    run_metrics = []
    with setting(spark, ROWS_PER_TASK_KEY, 25):
        for specs in (
            [FitSpec(one_tree)],
            [
                FitSpec(replace(one_tree, fraud_weight=w), fold)
                for w in (1, 2, 3)
                for fold in range(3)
            ],
        ):
            with measured(spark) as metrics:
                TrainingSet(rows.coalesce(2), INPUTS).fit_all(specs)
            run_metrics.append(metrics)
    assert run_metrics[0] == run_metrics[1]


def test_held_out_fold_labels_do_not_affect_model(rows):
    flipped_df = rows.selectExpr(
        "* EXCEPT (tx_fraud)", "if(fold = 2, 1 - tx_fraud, tx_fraud) AS tx_fraud"
    )
    assert (
        TrainingSet(rows, INPUTS).fit(SMALL_BOOSTING_CONFIG, 2).nodes
        == TrainingSet(flipped_df, INPUTS).fit(SMALL_BOOSTING_CONFIG, 2).nodes
    )


def test_constant_or_null_features_predict_base_rate(spark, rows, table):
    constant_df = rows.selectExpr(
        "transaction_id", "tx_fraud", "7.0D AS tx_amount", "DOUBLE(NULL) AS pace"
    )
    model = TrainingSet(constant_df, INPUTS[:2]).fit(Boosting(20, 3, 0.5))
    assert model.score(constant_df).first().score == pytest.approx(
        table["tx_fraud"].to_numpy().mean(), abs=1e-4
    )
    assert {row.importance for row in model.importances(spark).collect()} == {0}


def test_save_overwrites_model_of_different_type(rows, tmp_path):
    for model in TrainingSet(rows, INPUTS).fit_all(
        [FitSpec(ForestConfig(2, 2)), FitSpec(SMALL_BOOSTING_CONFIG)]
    ):
        model.save(f"{tmp_path}/model")
        assert_same_rows(
            FraudModel.load(f"{tmp_path}/model").score(rows), model.score(rows)
        )


@pytest.mark.parametrize(
    "wrong", [{"n_trees": 0}, {"max_depth": 11}, {"row_share": 0}, {"l2_penalty": -1}]
)
def test_rejects_invalid_hyperparameters(wrong):
    with pytest.raises(ValueError):
        replace(SMALL_BOOSTING_CONFIG, **wrong)


def test_tree_sum_aggregates_vectors_by_key(spark, monkeypatch):
    def count_by_remainder(batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        return {7: np.bincount(ids % 3, minlength=3)} | (
            {8: np.ones(2)} if 0 in ids else {}
        )

    monkeypatch.setattr(vector_sums, "FAN_IN", 2)
    totals = vector_sums.tree_sum(
        spark.range(100, numPartitions=10), count_by_remainder, np.int64
    )
    assert {key: total.tolist() for key, total in totals.items()} == {
        7: [34, 33, 33],
        8: [1, 1],
    }
