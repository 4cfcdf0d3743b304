"""Top-k model performance for a manual review team with limited daily capacity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.statistics import named, sum_if
from tillwatch.models.labels import is_fraud
from tillwatch.workspace import materialize


def compute_review_yield(
    scored: DataFrame, group_cols: Sequence[str], capacity: int
) -> DataFrame:
    """Compute the victim count and fraud amount found by reviewing the top ``capacity`` customers in each group.

    Customers are ranked by their highest score, with ties broken by lowest ID. ``recall`` is null if there are no
    victims. Spark applies the limit in each task before the shuffle, so no single task sorts an entire group. For a
    capacity of 1,000 or more, raise ``spark.sql.optimizer.windowGroupLimitThreshold`` to keep this optimization.
    """
    if capacity < 1:
        raise ValueError("The capacity must be at least one customer")
    customer_aggregates = {
        "score": F.max("score"),
        "is_victim": F.max(is_fraud()),
        "stolen": sum_if(is_fraud(), F.col("tx_amount")),
    }
    customers = materialize(
        scored.groupBy(*group_cols, "customer_id").agg(*named(customer_aggregates))
    )
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("score"), "customer_id")
    )
    review_queue = customers.withColumn("place", rank).where(F.col("place") <= capacity)

    def compute_totals(df: DataFrame, *names: str) -> DataFrame:
        return (
            df.groupBy(*group_cols)
            .agg(F.count("*"), F.count_if("is_victim"), F.sum("stolen"))
            .toDF(*group_cols, *names)
        )

    group_totals = compute_totals(customers, "n_customers", "n_victims", "fraud_amount")
    report = group_totals.join(
        compute_totals(review_queue, "n_reviewed", "n_found", "found_amount"),
        list(group_cols),
    )
    return report.withColumns(
        {
            "precision": F.col("n_found") / F.col("n_reviewed"),
            "recall": F.try_divide("n_found", "n_victims"),
        }
    )
