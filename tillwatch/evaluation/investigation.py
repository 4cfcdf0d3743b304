"""Fraud link analysis: group related frauds into cases and identify likely points of compromise."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.clock import HOUR, to_epoch_micros
from tillwatch.models.labels import is_fraud
from tillwatch.operators.contraction import components
from tillwatch.operators.skew import HotKeys, lookup_join, salted_join
from tillwatch.operators.trailing import CUSTOMER, MICROS
from tillwatch.workspace import Relay, materialize

LINK_HOURS = 72
LOOKBACK_HOURS = 720
BLAME_ITERATIONS = 20
# Prior pseudo-counts of blame and customers, used to smooth each terminal-week's risk.
PRIOR_BLAME, PRIOR_CUSTOMERS = 0.2, 15.2
TERMINAL_WEEK_KEYS = ("terminal_id", "week_start")


def group_into_cases(history: DataFrame, link_hours: int = LINK_HOURS) -> DataFrame:
    """Assign each fraud to a case: a connected component of linked frauds, keyed by its minimum transaction ID.

    Two frauds are linked if they share a customer or a non-null terminal and are at most ``link_hours`` apart. To avoid
    a pairwise join, frauds are sessionized per customer and per terminal, and each is an edge between its two sessions.
    """
    max_gap = link_hours * HOUR
    micros = to_epoch_micros(F.col("tx_datetime"))
    time_cols = {MICROS: micros, "_cell": micros - F.pmod(micros, F.lit(max_gap + 1))}
    frauds = materialize(history.where(is_fraud()).withColumns(time_cols))
    edges = frauds
    for key, session_col in ((CUSTOMER, "a"), ("terminal_id", "b")):
        edges = lookup_join(
            edges,
            _sessionize_frauds(frauds, key, max_gap, session_col),
            [key, "_cell"],
            keys_from=frauds,
        )
    edges = materialize(edges)

    with_components = lookup_join(
        edges, components(edges.select("a", "b")).withColumnRenamed("node", "a"), ["a"]
    )
    members = materialize(
        with_components.withColumn("component", F.coalesce("component", "a"))
    )
    cases = members.groupBy("component").agg(
        F.min("transaction_id").alias("case_id"),
        F.count("*").alias("n_fraud"),
        F.count_distinct(CUSTOMER).alias("n_customers"),
        F.count_distinct("terminal_id").alias("n_terminals"),
        F.min("tx_datetime").alias("first_fraud_at"),
        F.max("tx_datetime").alias("last_fraud_at"),
        F.sum(F.coalesce("tx_amount", F.lit(0.0))).alias("fraud_amount"),
    )
    return lookup_join(
        members.select("transaction_id", "component"), materialize(cases), ["component"]
    ).drop("component")


def _sessionize_frauds(
    frauds: DataFrame, key: str, max_gap: int, session_col: str
) -> DataFrame:
    """Map each key and time bucket to its session's minimum transaction ID.

    A bucket spans at most ``max_gap``, so all of a key's frauds within one bucket are linked.
    """
    buckets = frauds.dropna(subset=key).groupBy(key, "_cell")
    buckets = buckets.agg(
        F.min("transaction_id").alias(session_col),
        F.min(MICROS).alias("first"),
        F.max(MICROS).alias("last"),
    )
    time_window = Window.partitionBy(key).orderBy("_cell")
    with_breaks = buckets.withColumn(
        "is_break", F.col("first") - F.lag("last").over(time_window) > max_gap
    )
    sessions = with_breaks.withColumn("run", F.count_if("is_break").over(time_window))
    return sessions.select(
        key,
        "_cell",
        F.min(session_col).over(Window.partitionBy(key, "run")).alias(session_col),
    )


def score_compromise_points(
    history: DataFrame,
    lookback_hours: int = LOOKBACK_HOURS,
    rounds: int = BLAME_ITERATIONS,
) -> DataFrame:
    """Compute ``blame`` and ``risk`` for each candidate point of compromise (based on Araujo et al., 2017).

    Candidates are the terminal-weeks where a victim paid within ``lookback_hours`` before their first fraud. Each
    iteration splits one unit of blame per victim across their candidates in proportion to risk, then updates risk to
    the smoothed blame per customer. Blame thus concentrates on candidates shared by many victims rather than on those
    visited by coincidence.
    """
    if rounds < 1:
        raise ValueError("Blame needs at least one round")
    week_start = F.date_sub(F.to_date("tx_datetime"), F.weekday("tx_datetime"))
    visits = history.withColumns(
        {MICROS: to_epoch_micros(F.col("tx_datetime")), "week_start": week_start}
    )
    victims = materialize(
        visits.where(is_fraud())
        .groupBy(CUSTOMER)
        .agg(F.min(MICROS).alias("_defrauded"))
    )
    visits = visits.dropna(subset="terminal_id")
    in_lookback = (F.col("_defrauded") - F.col(MICROS)).between(
        1, lookback_hours * HOUR
    )
    visitors = (
        lookup_join(visits, victims, [CUSTOMER])
        .groupBy(*TERMINAL_WEEK_KEYS, CUSTOMER)
        .agg(F.max(in_lookback).alias("suspects"))
    )
    visitors = materialize(visitors)
    counts = visitors.groupBy(*TERMINAL_WEEK_KEYS).agg(
        F.count("*").alias("n_customers"), F.count_if("suspects").alias("n_victims")
    )

    victim_visits = materialize(visitors.where("suspects").drop("suspects"))
    hot_terminals = HotKeys.find(victim_visits, "terminal_id")
    hot_customers = HotKeys.find(victim_visits, CUSTOMER)
    checkpointer = Relay(history.sparkSession)
    candidates = checkpointer.store(
        counts.where("n_victims > 0").withColumns(
            {"blame": F.lit(0.0), "risk": F.lit(1.0)}
        )
    )
    blame = F.col("risk") * F.col("per_risk")
    updates = {
        "blame": blame,
        "risk": (blame + PRIOR_BLAME) / (F.col("n_customers") + PRIOR_CUSTOMERS),
    }
    for _ in range(rounds):
        with_risk = salted_join(
            victim_visits,
            candidates.select(*TERMINAL_WEEK_KEYS, "risk"),
            TERMINAL_WEEK_KEYS,
            hot_terminals,
            [CUSTOMER],
        )
        victim_weights = with_risk.groupBy(CUSTOMER).agg(
            (1 / F.sum("risk")).alias("per_risk")
        )
        with_weights = salted_join(
            victim_visits, victim_weights, [CUSTOMER], hot_customers, TERMINAL_WEEK_KEYS
        )
        weight_sums = with_weights.groupBy(*TERMINAL_WEEK_KEYS).agg(
            F.sum("per_risk").alias("per_risk")
        )
        candidates = checkpointer.store(
            candidates.join(weight_sums, list(TERMINAL_WEEK_KEYS))
            .withColumns(updates)
            .drop("per_risk")
        )
    return candidates
