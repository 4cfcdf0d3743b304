"""Test fraud case grouping and point-of-compromise scoring on synthetic transactions with hand-computed results."""

import pytest

from tests.support import column, make_transactions
from tillwatch.evaluation.investigation import score_compromise_points, group_into_cases
from tillwatch.operators.contraction import components
from tillwatch.sources.schemas import LABELLED_TRANSACTIONS

HOUR = 3_600


def history(spark, rows):
    records = [
        dict(zip(("customer_id", "terminal_id", "at", "tx_fraud"), row)) for row in rows
    ]
    return make_transactions(spark, records, LABELLED_TRANSACTIONS)


def test_cases_link_frauds_up_to_72_hours_apart_by_customer_or_non_null_terminal(spark):
    linked_rows = [(1, 1, 0, 1), (2, 1, 72 * HOUR, 1), (2, None, 144 * HOUR, 1)]
    unlinked_rows = [
        (2, 7, 216 * HOUR + 0.001, 1),
        (3, None, 144 * HOUR, 1),
        (2, 1, 200 * HOUR, 0),
    ]
    cases_df = group_into_cases(history(spark, linked_rows + unlinked_rows))
    assert column(cases_df, "case_id") == [1, 1, 1, 4, 5] and column(
        cases_df, "n_terminals"
    ) == [1, 1, 1, 1, 0]
    assert column(cases_df, "fraud_amount") == [30, 30, 30, 10, 10]
    assert group_into_cases(history(spark, unlinked_rows[-1:])).isEmpty()


def test_finds_connected_components_of_long_chains_and_star_graph(spark):
    edges_df = (
        spark.range(600)
        .selectExpr("id AS a", "if(id < 400, id + 2, 1000) AS b")
        .where("id NOT IN (398, 399)")
    )
    summary_df = (
        components(edges_df).groupBy("component").agg({"node": "min", "*": "count"})
    )
    assert sorted(
        (row["min(node)"], row["count(1)"]) for row in summary_df.collect()
    ) == [(0, 200), (1, 200), (400, 201)]


def test_attribution_shifts_to_terminal_shared_by_victims(spark):
    visits = [
        (1, 9, 0, 0),
        (1, 9, 1, None),
        (2, 9, 0, 0),
        (1, 8, 0, 0),
        (3, 8, 0, 0),
        (2, 7, -1, 0),
    ]
    frauds = [(1, None, HOUR, 1), (2, 5, 720 * HOUR, 1), (1, 6, 2 * HOUR, 1)]
    scores = (
        score_compromise_points(history(spark, visits + frauds), rounds=2)
        .orderBy("terminal_id")
        .collect()
    )
    assert [(row.terminal_id, row.n_customers, row.n_victims) for row in scores] == [
        (8, 2, 1),
        (9, 2, 2),
    ]
    assert [row.blame for row in scores] == pytest.approx([0.7 / 2.4, 1 + 1.7 / 2.4])
    assert scores[0].risk == pytest.approx((0.7 / 2.4 + 0.2) / 17.2)
