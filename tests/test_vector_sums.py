"""Tests that per-task histograms are summed exactly, with no shuffle while they stay under the size limit."""

import numpy as np
import pytest

from tests.support import measured
from tillwatch.operators import vector_sums
from tillwatch.operators.vector_sums import held_sum


def test_sparse_histograms_of_deep_tree_level_are_summed_without_shuffle(spark):
    size = 500_000

    def make_sparse_histogram(offsets):
        return {3: 1000 * np.isin(np.arange(size) % 100, list(offsets))}

    with measured(spark, tasks := []) as metrics:
        totals = held_sum(
            spark.sparkContext.parallelize(range(8), 8), make_sparse_histogram, size
        )
    assert totals[3].tolist() == ([1000] * 8 + [0] * 92) * (size // 100)
    assert (
        metrics["rows_shuffled"] == 0
        and max(task["Result Size"] for task in tasks) < size / 5
    )


@pytest.mark.parametrize("collected_bytes", [1, vector_sums.MAX_COLLECTED_BYTES])
def test_integer_packing_is_lossless(spark, monkeypatch, collected_bytes):
    monkeypatch.setattr(vector_sums, "MAX_COLLECTED_BYTES", collected_bytes)
    values = [
        0,
        *(
            sign * 2**bits + offset
            for bits in (7, 15, 31, 60)
            for sign in (1, -1)
            for offset in (-1, 0)
        ),
    ]
    vectors = {value: np.array([[0, value], [0, 0]]) for value in values}
    totals = held_sum(
        spark.sparkContext.parallelize(range(3), 3),
        lambda rows: list(rows) and vectors,
        4 * len(values),
    )
    assert {key: total.tolist() for key, total in totals.items()} == {
        value: [0, 3 * value, 0, 0] for value in values
    }
