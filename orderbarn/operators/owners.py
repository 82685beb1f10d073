"""Backfill customers that were loaded without an owner and platform, which makes them visible to everyone."""

from pyspark.sql import DataFrame

from orderbarn.operators.frames import aggregate


def infer_owners(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return all customers, backfilling a missing owner or platform where their orders have a single distinct value.

    ``outcome`` is 'kept', 'assigned', 'conflict' or 'unknown'; ``owner_count`` is the number of distinct owners among
    a customer's orders, and ``is_repaired`` indicates whether a value was backfilled.
    """
    owner_stats = aggregate(
        orders.filter("customer_id IS NOT NULL"),
        ["customer_id AS id"],
        "count(DISTINCT user_id) AS owners",
        "IF(min(user_id) = max(user_id), min(user_id), NULL) AS only_owner",
        "IF(min(platform) = max(platform), min(platform), NULL) AS only_platform",
    )
    outcome = """CASE
        WHEN user_id IS NOT NULL THEN 'kept'
        WHEN owners = 1 THEN 'assigned'
        WHEN owners > 1 THEN 'conflict'
        ELSE 'unknown'
    END"""
    is_repaired = "(user_id IS NULL AND only_owner IS NOT NULL) OR (platform IS NULL AND only_platform IS NOT NULL)"
    return customers.join(owner_stats, "id", "left").selectExpr(
        "* EXCEPT (user_id, platform, owners, only_owner, only_platform)",
        "coalesce(user_id, only_owner) AS user_id",
        "coalesce(platform, only_platform) AS platform",
        "coalesce(owners, 0) AS owner_count",
        f"{outcome} AS outcome",
        f"{is_repaired} AS is_repaired",
    )
