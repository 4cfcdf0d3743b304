"""Build and save model-ready train and test tables from a labelled history."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwatch.features.derive import build_scoring_features, build_training_features
from tillwatch.features.encoding import PeriodShares
from tillwatch.features.filling import impute_from_own_statistics, with_prerequisites
from tillwatch.features.names import ALL_INPUTS, LABEL
from tillwatch.features.places import Profiles
from tillwatch.features.splitting import TimeSplit, union_splits
from tillwatch.session import run_concurrently
from tillwatch.sources.columns import require_columns
from tillwatch.sources.sinks import store_parquet
from tillwatch.workspace import materialize


@dataclass(frozen=True)
class ModelTables:
    """Train and test tables, each with ``transaction_id``, the imputed ``inputs`` and a nullable label."""

    train: DataFrame
    test: DataFrame
    inputs: tuple[str, ...]

    @classmethod
    def build(
        cls,
        history: DataFrame,
        inputs: Sequence[str],
        profiles: Profiles | None = None,
        train_features_path: str | None = None,
    ) -> "ModelTables":
        """Split by time and treat the test period as a new batch, so that test data cannot leak into training.

        Each split is imputed and encoded using its own statistics. If ``train_features_path`` is set, all training
        features are also written there before imputation, as history for later scoring.
        """
        require_columns(inputs, ALL_INPUTS, "model inputs")
        names = with_prerequisites([*inputs, "tx_period_day"])
        train_df, test_df = TimeSplit.fit(history).apply(history)

        def impute_and_encode(features: DataFrame) -> DataFrame:
            imputed_df = impute_from_own_statistics(features)
            if "tx_period_day_fe" in inputs:
                imputed_df = imputed_df.withColumn(
                    "tx_period_day_fe", PeriodShares.fit(features).encoded()
                )
            return imputed_df.select("transaction_id", *inputs, LABEL)

        def build_train_table() -> DataFrame:
            if train_features_path:
                return impute_and_encode(
                    store_parquet(
                        build_training_features(train_df, profiles), train_features_path
                    )
                )
            return impute_and_encode(
                materialize(build_training_features(train_df, profiles, names))
            )

        def build_test_table() -> DataFrame:
            return impute_and_encode(
                materialize(build_scoring_features(train_df, test_df, profiles, names))
            )

        return cls(
            *run_concurrently(
                history.sparkSession, [build_train_table, build_test_table]
            ),
            tuple(inputs),
        )

    def select(self, inputs: Sequence[str]) -> "ModelTables":
        require_columns(inputs, self.inputs, "model inputs")
        columns = ["transaction_id", *inputs, LABEL]
        return ModelTables(
            self.train.select(columns), self.test.select(columns), tuple(inputs)
        )

    def save(self, directory: str) -> "ModelTables":
        write_tasks = [
            lambda: store_parquet(self.train, f"{directory}/train.parquet"),
            lambda: store_parquet(self.test, f"{directory}/test.parquet"),
        ]
        return ModelTables(
            *run_concurrently(self.train.sparkSession, write_tasks), self.inputs
        )

    def stacked(self) -> DataFrame:
        return union_splits(self.train, self.test).select(
            "transaction_id", "split", *self.inputs, LABEL
        )
