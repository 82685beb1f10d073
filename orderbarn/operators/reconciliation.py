"""Reconcile stored orders against their own lines and against the platforms' order lists."""

from pyspark.sql import DataFrame

from orderbarn.functions.amounts import total
from orderbarn.operators.dashboard import (
    SHOP_KEYS,
    with_customer_name,
    with_line_metrics,
)
from orderbarn.operators.frames import aggregate, join_aggregate
from orderbarn.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, TOTAL
from orderbarn.sources.feeds import union_feeds


def find_mismatched_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the orders whose total differs from the sum of their lines, shipping and tax."""
    expected = f"CAST(coalesce(subtotal, 0) + coalesce(shipping_fee, 0) + coalesce(tax, 0) AS {TOTAL})"
    order_totals = with_line_metrics(
        orders, items, "sum(subtotal) AS subtotal"
    ).selectExpr(
        "id AS order_id",
        "user_id",
        "platform",
        "total_amount",
        "line_count",
        f"{expected} AS expected_total",
    )
    finding = """CASE
        WHEN line_count = 0 THEN 'no_lines'
        WHEN total_amount > expected_total THEN 'total_higher'
        ELSE 'total_lower'
    END"""
    return order_totals.filter("total_amount != expected_total").selectExpr(
        "*",
        f"CAST(total_amount - expected_total AS {TOTAL}) AS difference",
        f"{finding} AS finding",
    )


def compare_scraped(normalised: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare the latest scraped row of each listed order with the stored order."""
    scraped_rows = normalised.filter("order_id IS NOT NULL").select(
        "order_id", "captured_at", "row_id", "user_id", "total_amount"
    )
    latest = aggregate(
        scraped_rows.distinct(),
        ["order_id"],
        "count(*) AS sightings",
        "max(struct(captured_at, row_id, user_id, total_amount)) AS last",
    )
    finding = """CASE
        WHEN stored IS NULL THEN 'not_stored'
        WHEN stored.user_id != last.user_id THEN 'other_owner'
        WHEN last.total_amount IS NULL THEN 'no_total'
        WHEN last.total_amount != stored.total_amount THEN 'total_differs'
        ELSE 'agrees'
    END"""
    stored = orders.selectExpr(
        "id AS order_id", "struct(user_id, total_amount) AS stored"
    )
    return latest.join(stored, "order_id", "left").selectExpr(
        "order_id",
        "last.user_id",
        "sightings",
        "last.total_amount AS scraped_total",
        "stored.total_amount AS stored_total",
        f"{finding} AS finding",
    )


def compute_order_totals(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Join all three tables into one row per order, to check that they are consistent after a load."""
    return with_line_metrics(
        with_customer_name(orders, customers), items, "sum(subtotal) AS subtotal"
    ).selectExpr(
        "id AS order_id",
        "status",
        "total_amount",
        "customer_name",
        "line_count",
        f"CAST(coalesce(subtotal, 0) AS {TOTAL}) AS line_total",
    )


def compute_control_totals(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the row count, amount and last update per table and platform. Lines inherit their order's platform."""
    per_order = aggregate(
        items,
        ["order_id AS id"],
        "count(*) AS rows",
        "sum(subtotal) AS amount",
        "max(updated_at) AS updated_at",
    )
    dfs_by_table = {
        CUSTOMERS: customers.selectExpr("platform", "1L AS rows", "updated_at"),
        ORDERS: orders.selectExpr(
            "platform", "1L AS rows", "total_amount AS amount", "updated_at"
        ),
        ORDER_ITEMS: per_order.join(orders.select("id", "platform"), "id", "left"),
    }
    return aggregate(
        union_feeds(
            *(
                df.selectExpr("*", f"'{table.name}' AS table_name")
                for table, df in dfs_by_table.items()
            )
        ),
        ["table_name", "platform"],
        "sum(rows) AS row_count",
        f"IF(count(amount) = 0, NULL, {total('amount')}) AS amount",
        "max(updated_at) AS last_update",
    )


def with_new_orders(summary: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Add each shop's order count and sales from ``new_orders`` to a summary."""
    per_shop = aggregate(
        new_orders,
        SHOP_KEYS,
        "count(*) AS new_orders",
        f"{total('total_amount')} AS new_sales",
    )
    return join_aggregate(summary, per_shop, SHOP_KEYS).fillna(
        0, ["new_orders", "new_sales"]
    )
