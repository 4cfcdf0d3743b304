"""Hyperparameters and named presets for random forests and gradient-boosted trees."""

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column

from tillwatch.features.names import LABEL
from tillwatch.models.labels import SEED, balanced_weight, fixed_weight

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30
# Histogram size doubles with each level of a boosted tree.
MAX_BOOSTED_DEPTH = 10


@dataclass(frozen=True)
class ForestConfig:
    """Hyperparameters for a random forest with bootstrap sampling and sqrt(n_features) candidate features per split.

    The forest is fitted as a regressor on the 0/1 label. This selects the same splits as Gini impurity and predicts each
    leaf's fraud rate, whereas MLlib's classifier merges leaves with the same majority class, which coarsens the scores.
    """

    n_trees: int
    max_depth: int
    min_leaf_rows: int = 1
    balanced: bool = True
    bins: int = 64

    def weight(self, class_sizes: dict[int, int]) -> Column:
        return balanced_weight(class_sizes) if self.balanced else fixed_weight(1)

    def estimator(self) -> RandomForestRegressor:
        return RandomForestRegressor(
            labelCol=LABEL,
            weightCol="weight",
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            maxBins=self.bins,
            cacheNodeIds=True,
            seed=SEED,
        )


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees with log loss and a fixed fraud class weight.

    Rows and features are subsampled per tree. A leaf's weight is the sum of its rows' Hessians, so well-predicted rows
    contribute little. ``l2_penalty`` is added to that weight, which shrinks the values of low-weight leaves. A split
    must reduce the deviance (twice the loss, summed over rows) by more than ``min_gain``.
    """

    n_trees: int
    max_depth: int
    learning_rate: float
    row_share: float = 1.0
    input_share: float = 1.0
    fraud_weight: float = 1.0
    min_leaf_weight: int = 1
    min_gain: float = 0.0
    l2_penalty: float = 0.0

    def __post_init__(self) -> None:
        if self.n_trees < 1 or not 1 <= self.max_depth <= MAX_BOOSTED_DEPTH:
            raise ValueError(
                f"Boosting needs at least one tree, of depth 1 to {MAX_BOOSTED_DEPTH}"
            )
        if not (0 < self.row_share <= 1 and 0 < self.input_share <= 1):
            raise ValueError(
                "The shares of rows and inputs must be above 0 and at most 1"
            )
        if self.fraud_weight <= 0 or self.l2_penalty < 0:
            raise ValueError(
                "The fraud weight must be positive, and the penalty must not be negative"
            )


ModelConfig = ForestConfig | Boosting


class FitSpec(NamedTuple):
    """A model configuration to fit, with an optional held-out fold."""

    settings: ModelConfig
    without_fold: int | None = None


# Baseline models, trained on raw columns only.
BASELINE_MODELS: dict[str, ModelConfig] = {
    "forest_balanced": ForestConfig(n_trees=50, max_depth=10, min_leaf_rows=5),
    "forest_plain": ForestConfig(
        n_trees=50, max_depth=10, min_leaf_rows=5, balanced=False
    ),
    "forest_deep": ForestConfig(n_trees=100, max_depth=MAX_DEPTH),
    "boosted": Boosting(n_trees=100, max_depth=6, learning_rate=0.1, fraud_weight=4),
}

# Manually configured models, trained on engineered features.
_FOREST = ForestConfig(n_trees=200, max_depth=7, min_leaf_rows=7)
_BOOSTED = Boosting(
    n_trees=200,
    max_depth=4,
    learning_rate=0.05,
    row_share=0.7,
    input_share=0.8,
    l2_penalty=10,
)
FOREST_MODELS: dict[str, ModelConfig] = {
    "balanced": _FOREST,
    "plain": replace(_FOREST, balanced=False),
}
BOOSTED_MODELS: dict[str, ModelConfig] = {
    "boosted_a": replace(_BOOSTED, fraud_weight=3, min_leaf_weight=10, min_gain=5),
    "boosted_b": replace(_BOOSTED, fraud_weight=2, min_leaf_weight=5, min_gain=0.01),
}
CANDIDATE_MODELS: dict[str, ModelConfig] = {"forest": _FOREST} | BOOSTED_MODELS

# Tuned models. Argument order: n_trees, max_depth, learning_rate, row_share, input_share, fraud_weight,
# min_leaf_weight, min_gain, l2_penalty.
TUNED_MODELS: dict[str, ModelConfig] = {
    "boosted_a": Boosting(367, 8, 0.0481, 0.906, 0.733, 1.580, 1, 2.148, 6.456),
    "boosted_b": Boosting(372, 6, 0.0855, 0.942, 0.640, 1.334, 15, 0.057, 7.999),
}
PRODUCTION_MODEL = TUNED_MODELS["boosted_b"]
PRODUCTION_VERSION = "v3"
