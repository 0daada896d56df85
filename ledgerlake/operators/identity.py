"""Which customer keys belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.components import components, with_least
from ledgerlake.sources.store import staged


def customer_identity_groups(deliveries: DataFrame) -> DataFrame:
    """Groups of customer keys linked by a shared customer id or email, in any version.

    Ids and emails are compared in lower case without outer blanks; empty ones and
    emails without '@' link nothing. Returns one row per customer_key with group_key,
    the least key reached directly or through others, and group_size. A value shared
    by very many customers links each of them to the least one, never all pairs.
    """
    def values(column):
        clean = F.lower(F.trim(column))
        return deliveries.select(F.col("customer_key"), F.concat(F.lit(f"{column}:"), clean).alias("value")).where(
            F.length(clean) > 0)

    emails = values("email").where(F.contains("value", F.lit("@")))
    shared = staged(values("customer_id").union(emails).where("customer_key IS NOT NULL").distinct(), "identities")
    links = with_least(shared, "value", "customer_key", "least").select(
        F.col("customer_key").alias("a"), F.col("least").alias("b"))
    groups = staged(components(links), "identity_groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    customers = deliveries.select("customer_key").where("customer_key IS NOT NULL").distinct()
    return customers.join(groups.withColumnRenamed("node", "customer_key"), "customer_key", "left").join(
        sizes, "component", "left").select(
        "customer_key", F.coalesce("component", "customer_key").alias("group_key"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"))
