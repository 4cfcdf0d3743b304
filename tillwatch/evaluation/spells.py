"""Fraud episodes affecting multiple customers at one terminal, which indicate that the terminal is compromised."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.features.formulas import feature
from tillwatch.features.names import LABEL
from tillwatch.functions.statistics import is_true, named, sum_if
from tillwatch.models.labels import is_fraud
from tillwatch.operators.skew import lookup_join
from tillwatch.workspace import materialize

# A longer gap between frauds ends an episode. Both durations must be at least a day, as frauds are aggregated by date.
MAX_FRAUD_GAP = timedelta(hours=72)
FOLLOW_UP_WINDOW = timedelta(hours=720)
EPISODE_KEYS = ("terminal_id", "first_fraud_at", "last_fraud_at")


def get_episode_visits(history: DataFrame) -> DataFrame:
    """Return one row per episode and customer who paid during it; ``hit_later`` flags fraud in the follow-up window."""
    transactions = history.select("*", feature("tx_date"))
    joined = lookup_join(
        transactions.dropna(subset="terminal_id"),
        materialize(_get_episode_days(transactions)),
        ["terminal_id", "tx_date"],
    )
    aggregates = {
        "transaction_id": F.min("transaction_id"),
        "n_tx": F.count("*"),
        "n_labelled": F.count(LABEL),
        "n_fraud": F.count_if(is_fraud()),
        "fraud_amount": sum_if(is_fraud(), F.col("tx_amount")),
    }
    episode_transactions = joined.where(
        "tx_datetime BETWEEN first_fraud_at AND last_fraud_at"
    )
    visits = materialize(
        episode_transactions.groupBy(*EPISODE_KEYS, "customer_id").agg(
            *named(aggregates)
        )
    )

    # The follow-up window is longer than a day, so checking each date's first and last fraud is sufficient.
    by_day = transactions.where(is_fraud()).groupBy("customer_id", "tx_date")
    daily_bounds = by_day.agg(
        F.array(F.min("tx_datetime"), F.max("tx_datetime")).alias("ends")
    )
    frauds = materialize(
        daily_bounds.groupBy("customer_id").agg(
            F.flatten(F.collect_list("ends")).alias("fraud_times")
        )
    )
    episode_end = F.col("last_fraud_at")
    has_later_fraud = is_true(
        F.exists(
            "fraud_times",
            lambda ts: (ts > episode_end) & (ts <= episode_end + FOLLOW_UP_WINDOW),
        )
    )
    return (
        lookup_join(visits, frauds, ["customer_id"])
        .withColumn("hit_later", has_later_fraud)
        .drop("fraud_times")
    )


def exposed_customers(visits: DataFrame) -> DataFrame:
    """Filter ``get_episode_visits`` output to customers with no fraud in the episode, whose cards may have been skimmed."""
    return visits.where("n_fraud = 0").select(
        *EPISODE_KEYS, "customer_id", "n_tx", "hit_later"
    )


def summarize_episodes(visits: DataFrame) -> DataFrame:
    """Aggregate ``get_episode_visits`` output to one row per episode."""
    is_victim = F.col("n_fraud") > 0
    aggregates = {
        "n_victims": F.count_if(is_victim),
        "n_tx": F.sum("n_tx"),
        "n_fraud": F.sum("n_fraud"),
        "fraud_rate": F.sum("n_fraud") / F.sum("n_labelled"),
        "fraud_amount": F.sum("fraud_amount"),
        "n_exposed": F.count_if(~is_victim),
        "n_hit_later": F.count_if(~is_victim & F.col("hit_later")),
    }
    return visits.groupBy(*EPISODE_KEYS).agg(*named(aggregates))


def _get_episode_days(transactions: DataFrame) -> DataFrame:
    """Return one row per date of each episode with multiple victims.

    Frauds are pre-aggregated, so the window sorts only one row per date even for high-volume terminals.
    """
    time_bounds = {"first": F.min("tx_datetime"), "last": F.max("tx_datetime")}
    victim_bounds = {
        "one_victim": F.min("customer_id"),
        "other_victim": F.max("customer_id"),
    }
    daily_frauds = (
        transactions.where(is_fraud())
        .groupBy("terminal_id", "tx_date")
        .agg(*named(time_bounds | victim_bounds))
    )
    date_window = Window.partitionBy("terminal_id").orderBy("tx_date")
    with_breaks = daily_frauds.withColumn(
        "after_pause", F.col("first") > F.lag("last").over(date_window) + MAX_FRAUD_GAP
    )
    sessionized = with_breaks.withColumn(
        "spell", F.count_if("after_pause").over(date_window)
    )
    episodes = sessionized.groupBy("terminal_id", "spell").agg(
        F.min("first").alias("first_fraud_at"),
        F.max("last").alias("last_fraud_at"),
        (F.min("one_victim") < F.max("other_victim")).alias("several_victims"),
        F.sequence(F.unix_date(F.min("tx_date")), F.unix_date(F.max("tx_date"))).alias(
            "days"
        ),
    )
    episode_days = episodes.where("several_victims").select(
        *EPISODE_KEYS, F.explode("days").alias("day")
    )
    return episode_days.select(
        *EPISODE_KEYS, F.date_from_unix_date("day").alias("tx_date")
    )
