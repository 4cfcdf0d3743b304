"""Distributed training of forests and boosted trees, with training data prepared once and reused across fits."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial
from threading import Lock
from typing import TypeVar

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.features.names import LABEL
from tillwatch.models.blocks import NO_FOLD
from tillwatch.models.boosting import BinnedTable
from tillwatch.models.fitted import (
    INPUT_PREFIX,
    BoostedModel,
    ForestModel,
    FraudModel,
    MllibModel,
)
from tillwatch.models.forests import grow_forest, uses_histogram_forest
from tillwatch.models.labels import filter_labelled
from tillwatch.models.settings import Boosting, FitSpec, ModelConfig
from tillwatch.session import run_concurrently
from tillwatch.sources.columns import numeric_or_boolean_columns, require_columns
from tillwatch.workspace import get_shared_root

# Forests require non-null features. Nulls are replaced with a value below all real ones, so a split can isolate them.
MISSING_SENTINEL = -1e12
# At PARTITION_SOFT_LIMIT partitions, partition size grows from the minimum to the maximum before more are added.
MIN_PARTITION_ROWS = 50_000
MAX_PARTITION_ROWS = 500_000
PARTITION_SOFT_LIMIT = 64

Form = TypeVar("Form")


class TrainingSet:
    """The labelled subset of ``rows``, with an optional ``fold`` column.

    Seeded fits are deterministic regardless of row order, cluster configuration and concurrent fits.
    If ``journal_dir`` is set, boosting on a large table checkpoints its trees and resumes from them on restart.
    """

    def __init__(
        self, rows: DataFrame, inputs: Sequence[str], journal_dir: str | None = None
    ):
        require_columns(inputs, numeric_or_boolean_columns(rows), "model inputs")
        if not inputs:
            raise ValueError("A model needs at least one input")
        self.rows = filter_labelled(rows)
        self.inputs = list(inputs)
        self.journal_dir = journal_dir
        fold = F.col("fold") if "fold" in rows.columns else F.lit(NO_FOLD).alias("fold")
        self.sizes = {
            (fold, label): size
            for fold, label, size in self.rows.groupBy(fold, LABEL).count().collect()
        }
        if not self.sizes:
            raise ValueError("There are no labelled rows to learn from")
        self._forms, self._preparing = {}, Lock()

    def fit(self, settings: ModelConfig, without_fold: int | None = None) -> FraudModel:
        return self.fit_all([FitSpec(settings, without_fold)])[0]

    def fit_all(self, fits: Sequence[FitSpec]) -> list[FraudModel]:
        """Train all models. Boosted fits share passes over the data while the forests train concurrently."""
        boosted_fits = [fit for fit in fits if isinstance(fit.settings, Boosting)]
        forest_fits = [fit for fit in fits if fit not in boosted_fits]

        def fit_boosted() -> list[FraudModel]:
            node_tables = (
                self._prepared(BinnedTable).fit(boosted_fits, self.journal_dir)
                if boosted_fits
                else []
            )
            return [BoostedModel(self.inputs, nodes) for nodes in node_tables]

        def fit_forests() -> list[FraudModel]:
            return run_concurrently(
                self.rows.sparkSession,
                [partial(self._plant, fit) for fit in forest_fits],
            )

        models = dict(
            zip(
                boosted_fits + forest_fits,
                sum(
                    run_concurrently(
                        self.rows.sparkSession, [fit_boosted, fit_forests]
                    ),
                    [],
                ),
            )
        )
        return [models[fit] for fit in fits]

    def _plant(self, fit: FitSpec) -> FraudModel:
        if not uses_histogram_forest(
            fit.settings, len(self.inputs), sum(self.sizes.values())
        ):
            return self._prepared(_CheckpointedVectors).fit(fit)
        nodes = grow_forest(
            _training_rows(self.rows, fit),
            self.inputs,
            fit.settings,
            _class_sizes(self.sizes),
        )
        return ForestModel(self.inputs, nodes)

    def _prepared(self, dataset_cls: type[Form]) -> Form:
        """Return the training data as a ``dataset_cls`` instance, built on first use and cached."""
        with self._preparing:
            if dataset_cls not in self._forms:
                self._forms[dataset_cls] = dataset_cls(
                    self.rows, self.inputs, self.sizes
                )
            return self._forms[dataset_cls]


class _CheckpointedVectors:
    """Labelled rows as checkpointed MLlib vectors. Partitioning and order depend only on row ids and row count."""

    def __init__(
        self,
        rows: DataFrame,
        inputs: Sequence[str],
        sizes: Mapping[tuple[int, int], int],
    ):
        self.class_sizes = _class_sizes(sizes)
        impute_sql = ", ".join(
            f"coalesce(DOUBLE({name}), {MISSING_SENTINEL}D) AS {INPUT_PREFIX}{name}"
            for name in inputs
        )
        self.encoders = [
            SQLTransformer(statement=f"SELECT *, {impute_sql} FROM __THIS__"),
            VectorAssembler(
                inputCols=[INPUT_PREFIX + name for name in inputs], outputCol="features"
            ),
        ]
        binary_label = F.col(LABEL).alias(
            LABEL, metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
        )
        partitioned_df = rows.repartition(
            _partition_count(sum(sizes.values())), "transaction_id"
        )
        vectors_df = PipelineModel(self.encoders).transform(
            partitioned_df.sortWithinPartitions("transaction_id")
        )
        get_shared_root(rows.sparkSession)
        self.rows = vectors_df.select(
            "features", binary_label, *{"fold"}.intersection(rows.columns)
        ).checkpoint()

    def fit(self, fit: FitSpec) -> FraudModel:
        train_df = _training_rows(self.rows, fit)
        forest = fit.settings.estimator().fit(
            train_df.withColumn("weight", fit.settings.weight(self.class_sizes))
        )
        return MllibModel(PipelineModel([*self.encoders, forest]))


def _training_rows(rows: DataFrame, fit: FitSpec) -> DataFrame:
    return (
        rows
        if fit.without_fold is None
        else rows.where(F.col("fold") != fit.without_fold)
    )


def _class_sizes(sizes: Mapping[tuple[int, int], int]) -> dict[int, int]:
    return sum(
        (Counter({label: size}) for (_, label), size in sizes.items()), Counter()
    )


def _partition_count(n_rows: int) -> int:
    """Choose the partition count, kept low for small tables as each tree level is a Spark job. Affects seeded fits."""
    return max(
        min(PARTITION_SOFT_LIMIT, math.ceil(n_rows / MIN_PARTITION_ROWS)),
        math.ceil(n_rows / MAX_PARTITION_ROWS),
    )


def fit_models(
    rows: DataFrame, inputs: Sequence[str], configs: Mapping[str, ModelConfig]
) -> dict[str, FraudModel]:
    """Fit several models together on the labelled subset of ``rows``."""
    return dict(
        zip(
            configs,
            TrainingSet(rows, inputs).fit_all(list(map(FitSpec, configs.values()))),
        )
    )


def score_with_each(
    models: Mapping[str, FraudModel], rows: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Score with all models in one scan, returning ``keep_cols`` and ``score`` for each ``model`` and input row."""
    score_cols = []
    for model_idx, (name, model) in enumerate(models.items()):
        rows = model.score(rows, f"_score_{model_idx}")
        score_cols.append(F.col(f"_score_{model_idx}").alias(name))
    return rows.unpivot(list(keep_cols), score_cols, "model", "score").select(
        "model", *keep_cols, "score"
    )
