"""Customer and terminal profile enrichment, and transaction location statistics."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.geo import great_circle_km
from tillwatch.operators.skew import lookup_join
from tillwatch.sources.tables import Tables


@dataclass(frozen=True)
class Profiles:
    """Customer and terminal profile tables. Exact duplicate rows are dropped before joining."""

    customers: DataFrame
    terminals: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> "Profiles":
        return cls(tables.customer_profiles, tables.terminal_profiles)

    def enrich(self, transactions: DataFrame) -> DataFrame:
        """Left join all profile columns without dropping or duplicating transactions. Unmatched keys get nulls."""
        profile_columns = {*self.customers.columns, *self.terminals.columns} - {
            "customer_id",
            "terminal_id",
        }
        conflicting_columns = sorted(profile_columns.intersection(transactions.columns))
        if conflicting_columns:
            raise ValueError(
                f"The transactions already have profile columns: {', '.join(conflicting_columns)}"
            )
        with_customer_df = lookup_join(
            transactions, self.customers.distinct(), ["customer_id"]
        )
        return lookup_join(
            with_customer_df,
            self.terminals.distinct(),
            ["terminal_id"],
            keys_from=transactions,
        )

    def locate(self, transactions: DataFrame) -> DataFrame:
        """Add only the four coordinate columns. The issuer's spending estimates would cause data leakage."""
        return replace(
            self, customers=self.customers.drop("mean_amount", "std_amount")
        ).enrich(transactions)


def compute_customer_centroids(
    transactions: DataFrame, profiles: Profiles
) -> DataFrame:
    """Compute the centroid of each customer's transaction locations and its distance from their home."""
    terminals = profiles.terminals.dropna(
        subset=["x_terminal_id", "y_terminal_id"]
    ).distinct()
    centroids_df = (
        lookup_join(transactions, terminals, ["terminal_id"])
        .groupBy("customer_id")
        .agg(
            F.count("x_terminal_id").alias("n_located"),
            F.avg("x_terminal_id").alias("mean_x"),
            F.avg("y_terminal_id").alias("mean_y"),
        )
    )
    distance = great_circle_km(
        *map(F.col, ("mean_x", "mean_y", "x_customer_id", "y_customer_id"))
    )
    with_customer_df = centroids_df.join(
        profiles.customers.distinct(), "customer_id", "left"
    )
    return with_customer_df.select(
        *centroids_df.columns, distance.alias("distance_from_customer")
    )
