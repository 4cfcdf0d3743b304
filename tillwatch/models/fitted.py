"""Scoring and persistence for fitted models, which are saved with their ordered feature names."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.models.blocks import input_array, input_columns
from tillwatch.models.trees import Tree, pick
from tillwatch.sources import folders
from tillwatch.sources.columns import numeric_or_boolean_columns, require_columns
from tillwatch.sources.sinks import store_parquet
from tillwatch.sources.tables import create_local_table

INPUT_PREFIX = "input_"


def probability(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


class FraudModel(ABC):
    """A model that stores its ordered feature names (``inputs``), so scoring requires only the saved files."""

    inputs: list[str]

    @staticmethod
    def load(path: str) -> "FraudModel":
        spark = SparkSession.active()
        if folders.exists(spark, f"{path}/stages"):
            return MllibModel(PipelineModel.load(path))
        model_table = spark.read.parquet(path).toArrow()
        nodes = {name: model_table[name][0].values for name in ("tree", *Tree._fields)}
        model_cls = (
            ForestModel if "is_forest" in model_table.column_names else BoostedModel
        )
        return model_cls(model_table["inputs"][0].as_py(), pa.table(nodes))

    @abstractmethod
    def save(self, path: str) -> None:
        """Save the model to the directory ``path``, overwriting any existing model."""

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the fraud probability to a batch or streaming DataFrame. Raise an error listing any missing features."""
        require_columns(self.inputs, numeric_or_boolean_columns(df), "model inputs")
        return self._with_score(df, output_col)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's fraction of the total split gain and its rank (``position``), highest first."""
        ranked = sorted(
            zip(self.inputs, self._gain_shares().tolist()),
            key=lambda item: (-item[1], item[0]),
        )
        rows = [(*item, position) for position, item in enumerate(ranked, start=1)]
        return create_local_table(
            spark,
            rows,
            {"feature": "string", "importance": "double", "position": "int"},
        ).coalesce(1)

    @abstractmethod
    def _with_score(self, df: DataFrame, output_col: str) -> DataFrame: ...

    @abstractmethod
    def _gain_shares(self) -> np.ndarray: ...


@dataclass(frozen=True)
class MllibModel(FraudModel):
    """An MLlib pipeline that imputes nulls, assembles the feature vector and applies a forest or boosted trees."""

    stages: PipelineModel

    @property
    def inputs(self) -> list[str]:
        return [
            name.removeprefix(INPUT_PREFIX)
            for name in self.stages.stages[1].getInputCols()
        ]

    def save(self, path: str) -> None:
        self.stages.write().overwrite().save(path)

    def _with_score(self, df: DataFrame, output_col: str) -> DataFrame:
        is_boosted = isinstance(self.stages.stages[-1], GBTClassificationModel)
        fraud_probability = (
            vector_to_array(F.col("probability"))[1]
            if is_boosted
            else F.col("prediction")
        )
        clipped = F.greatest(F.lit(0.0), F.least(F.lit(1.0), fraud_probability))
        return self.stages.transform(df).select(*df.columns, clipped.alias(output_col))

    def _gain_shares(self) -> np.ndarray:
        return self.stages.stages[-1].featureImportances.toArray()


@dataclass(frozen=True)
class TreeModel(FraudModel):
    """An array-backed tree ensemble. ``nodes`` holds the index and fields of each ``Tree``."""

    inputs: list[str]
    nodes: pa.Table

    @property
    def n_trees(self) -> int:
        return self.nodes["tree"][-1].as_py() + 1

    def trees(self) -> Iterator[Tree]:
        columns = [self.nodes[name].to_numpy() for name in Tree._fields]
        for start, stop in pairwise(
            [*np.flatnonzero(self.nodes["depth"].to_numpy() == 0), len(self.nodes)]
        ):
            yield Tree(*(column[start:stop] for column in columns))

    def save(self, path: str) -> None:
        store_parquet(
            SparkSession.active().createDataFrame(pa.table(self._as_row())), path
        )

    def _as_row(self) -> dict[str, list]:
        return {"inputs": [self.inputs]} | {
            name: [self.nodes[name].to_numpy()] for name in self.nodes.column_names
        }

    def _sum_of_leaves(self) -> Column:
        @F.arrow_udf("double")
        def sum_leaf_values(arrays: pa.Array) -> pa.Array:
            return pa.array(sum(self._steps(input_columns(arrays, len(self.inputs)))))

        return sum_leaf_values(input_array(self.inputs))

    def _gain_shares(self) -> np.ndarray:
        gains = np.bincount(
            self.nodes["input"].to_numpy(),
            self.nodes["gain"].to_numpy(),
            len(self.inputs),
        )
        return gains / (gains.sum() or 1)

    def _steps(self, features: np.ndarray) -> Iterator[np.ndarray]:
        return (pick(tree.value, tree.leaves_of(features)) for tree in self.trees())


class ForestModel(TreeModel):
    """A forest whose leaves hold fraud rates. The score is the mean across trees."""

    def _as_row(self) -> dict[str, list]:
        return super()._as_row() | {"is_forest": [True]}

    def _with_score(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, self._sum_of_leaves() / self.n_trees)


class BoostedModel(TreeModel):
    """Gradient-boosted trees whose leaf values sum to the log-odds of fraud."""

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row, given a (features, rows) matrix."""
        return sum(self._steps(features))

    def margins_after(
        self, tree_counts: Collection[int], features: np.ndarray
    ) -> np.ndarray:
        """Return each row's staged log-odds, with one column per tree count in ascending order."""
        staged_margins = enumerate(accumulate(self._steps(features)), start=1)
        return np.column_stack(
            [margins for n_trees, margins in staged_margins if n_trees in tree_counts]
        )

    def shortened(self, n_trees: int) -> "BoostedModel":
        """Return the model truncated to its first ``n_trees``, equivalent to stopping training at that point."""
        if not 1 <= n_trees <= self.n_trees:
            raise ValueError(
                f"A model of {self.n_trees} trees cannot be shortened to {n_trees}"
            )
        return BoostedModel(
            self.inputs, self.nodes.filter(self.nodes["tree"].to_numpy() < n_trees)
        )

    def _with_score(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, probability(self._sum_of_leaves()))
