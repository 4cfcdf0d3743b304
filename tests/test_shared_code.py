"""Boosting pass code is shipped to executors once instead of being serialized with each of thousands of jobs."""

from pyspark import cloudpickle

from tests.test_forests import INPUTS, make_training_data
from tillwatch.models import passes
from tillwatch.models.fitting import TrainingSet
from tillwatch.models.settings import Boosting
from tillwatch.operators.vector_sums import held_sum
from tillwatch.session import ROWS_PER_TASK_KEY, setting


def test_pass_closure_serializes_trees_without_their_code(spark, monkeypatch):
    def record_closure_size_and_sum(held, summarize, size):
        closure_sizes.append(len(cloudpickle.dumps(summarize)))
        return held_sum(held, summarize, size)

    train_df = make_training_data(spark, 1_000)
    settings = Boosting(2, 2, 0.3)
    closure_sizes = []
    expected = TrainingSet(train_df, INPUTS).fit(settings)
    monkeypatch.setattr(passes, "held_sum", record_closure_size_and_sum)
    with setting(spark, ROWS_PER_TASK_KEY, 200):
        assert TrainingSet(train_df, INPUTS).fit(settings) == expected
    *level_closure_sizes, _final_count_closure_size = closure_sizes
    assert len(level_closure_sizes) == 4 and max(level_closure_sizes) < 6_000
