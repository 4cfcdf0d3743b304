"""Tests for distributed boosting: cost per tree level and cleanup of temporary data."""

import os
from dataclasses import replace
from pathlib import Path

from tests.support import measured
from tests.test_forests import INPUTS, make_training_data
from tillwatch.models import passes
from tillwatch.models.fitting import TrainingSet
from tillwatch.models.settings import Boosting, FitSpec
from tillwatch.session import ROWS_PER_TASK_KEY, setting
from tillwatch.sources import folders

STUMP = Boosting(n_trees=1, max_depth=1, learning_rate=0.3, row_share=0.8)


def test_each_tree_level_runs_one_spark_job(spark):
    train_df = make_training_data(spark, 1_000).repartition(8)
    job_counts = []
    with setting(spark, ROWS_PER_TASK_KEY, 125):
        for n_trees in (1, 6):
            with measured(spark) as metrics:
                TrainingSet(train_df, INPUTS).fit(replace(STUMP, n_trees=n_trees))
            job_counts.append(metrics["jobs"])
    assert job_counts[1] - job_counts[0] == 5


def test_checkpoints_do_not_affect_trees_and_are_cleaned_up(spark, monkeypatch):
    def get_checkpoints_and_cached_rdds() -> set:
        sc = spark.sparkContext
        return {
            *folders.list_folder(spark, sc.getCheckpointDir()),
            *sc._jsc.getPersistentRDDs(),
        }

    train_df = make_training_data(spark, 1_000)
    fit_specs = [
        FitSpec(replace(STUMP, n_trees=6), 2),
        FitSpec(replace(STUMP, max_depth=8)),
    ]
    expected = [
        model.nodes for model in TrainingSet(train_df, INPUTS).fit_all(fit_specs)
    ]
    monkeypatch.setattr(passes, "TREES_PER_STORE", 1)
    monkeypatch.setattr(passes, "TREES_PER_CHECKPOINT", 2)
    persisted_before = get_checkpoints_and_cached_rdds()
    with setting(spark, ROWS_PER_TASK_KEY, 200):
        assert [
            model.nodes for model in TrainingSet(train_df, INPUTS).fit_all(fit_specs)
        ] == expected
    assert (
        get_checkpoints_and_cached_rdds() <= persisted_before
        and expected[1]["depth"][-1].as_py() == 8
    )


def test_subsequent_passes_do_not_resend_blocks(spark):
    n_rows, bytes_read = 100_000, []
    with setting(spark, ROWS_PER_TASK_KEY, 20_000):
        training_set = TrainingSet(make_training_data(spark, n_rows), INPUTS)
        for n_trees in (1, 1, 9):
            with measured(spark, tasks := []):
                training_set.fit(replace(STUMP, n_trees=n_trees))
            bytes_read.append(
                sum(task["Input Metrics"]["Bytes Read"] for task in tasks)
            )
    assert (bytes_read[2] - bytes_read[1]) / 8 < n_rows


def test_training_recovers_from_local_cache_loss_and_cleans_up(spark, monkeypatch):
    def list_cache_dirs() -> list[Path]:
        return [
            cache_dir
            for local_dir in local_dirs.split(",")
            for cache_dir in Path(local_dir).glob("tillwatch-blocks-*")
        ]

    def compute_histograms_with_cache_loss(self, grown, levels):
        cache_listings.append(cache_dirs := list_cache_dirs())
        if len(cache_listings) % 4 == 0:
            for margins_file in max(
                cache_dirs,
                key=lambda cache_dir: next(cache_dir.glob("*/blocks")).stat().st_size,
            ).glob("*/after*"):
                margins_file.unlink()
        return original_histograms(self, grown, levels)

    local_dirs = (
        spark.sparkContext.parallelize([0], 1)
        .map(lambda _: os.environ["SPARK_LOCAL_DIRS"])
        .collect()[0]
    )
    train_df = make_training_data(spark, 1_000)
    fit_specs = [FitSpec(replace(STUMP, n_trees=4, max_depth=3)), FitSpec(STUMP, 1)]
    expected = TrainingSet(train_df, INPUTS).fit_all(fit_specs)
    original_histograms = passes.Passes.histograms
    cache_listings = []
    monkeypatch.setattr(passes.Passes, "histograms", compute_histograms_with_cache_loss)
    with setting(spark, ROWS_PER_TASK_KEY, 200):
        assert TrainingSet(train_df, INPUTS).fit_all(fit_specs) == expected
    assert (
        len(cache_listings) == 12 and all(cache_listings[1:]) and not list_cache_dirs()
    )
