"""Row-level security policies for reads and writes.

A user can access their own rows and, unless the policy is strict, ownerless rows. A line inherits the owner of its
order and is inaccessible if that order is missing.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbarn.operators.dashboard import (
    ORDER_LIST_COLUMNS,
    build_order_rows,
    with_line_metrics,
)
from orderbarn.operators.frames import aggregate
from orderbarn.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, STORED_TABLES, Table
from orderbarn.sources.feeds import union_feeds


def is_allowed(owner: str, caller: str = "caller_id") -> str:
    """Return a never-null SQL predicate for whether the caller can access a row. Anonymous callers own no rows."""
    return f"({owner} IS NULL OR {owner} <=> {caller})"


def filter_visible_rows(
    rows: DataFrame, viewer: str | None, strict: bool = False
) -> DataFrame:
    """Return the customers or orders visible to the viewer."""
    is_owner = F.col("user_id") == F.lit(viewer)
    return rows.filter(is_owner if strict else is_owner | F.isnull("user_id"))


def filter_visible_items(
    items: DataFrame, orders: DataFrame, viewer: str | None, strict: bool = False
) -> DataFrame:
    """Return the lines of orders visible to the viewer."""
    order_ids = filter_visible_rows(orders, viewer, strict).selectExpr("id AS order_id")
    return items.join(order_ids, "order_id", "left_semi").selectExpr(*items.columns)


def visible_orders(
    customers: DataFrame, orders: DataFrame, viewer: str | None, strict: bool = False
) -> DataFrame:
    """Return the orders visible to the viewer, with the customer's name and e-mail if that customer is also visible."""
    contacts = filter_visible_rows(customers, viewer, strict).selectExpr(
        "id AS customer_id", "name AS customer_name", "email AS customer_email"
    )
    orders_with_contacts = filter_visible_rows(orders, viewer, strict).join(
        contacts, "customer_id", "left"
    )
    return orders_with_contacts.selectExpr(
        "id",
        "user_id",
        "platform",
        "order_date",
        "status",
        "total_amount",
        "customer_id",
        "customer_name",
        "customer_email",
    )


def build_strict_order_lists(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Build every owner's order list under the strict policy in a single pass."""
    customer_names = customers.selectExpr(
        "id AS customer_id", "user_id", "name AS customer_name"
    )
    owned_orders = orders.filter("user_id IS NOT NULL")
    orders_with_names = owned_orders.join(
        customer_names, ["customer_id", "user_id"], "left"
    )
    return build_order_rows(
        orders_with_names, items, keep_lineless=owned_orders
    ).selectExpr(*ORDER_LIST_COLUMNS)


def count_visible_rows_by_user(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Count visible rows per user and table, both under the strict policy and with ownerless rows shared."""
    row_counts = union_feeds(
        customers.selectExpr("user_id", f"1 AS {CUSTOMERS.name}"),
        with_line_metrics(orders, items).selectExpr(
            "user_id", f"1 AS {ORDERS.name}", f"line_count AS {ORDER_ITEMS.name}"
        ),
    )
    table_names = [table.name for table in STORED_TABLES]
    per_user = aggregate(
        row_counts,
        ["user_id"],
        *(f"coalesce(sum({name}), 0) AS {name}" for name in table_names),
    )
    counts = per_user.unpivot("user_id", table_names, "table_name", "strict_rows")
    # One row per stored table, so it is small enough to broadcast.
    ownerless_counts = aggregate(
        counts,
        ["table_name"],
        "sum(IF(user_id IS NULL, strict_rows, 0)) AS ownerless_rows",
    )
    return (
        counts.join(F.broadcast(ownerless_counts), "table_name")
        .filter("user_id IS NOT NULL")
        .selectExpr(
            "user_id",
            "table_name",
            "strict_rows",
            "strict_rows + ownerless_rows AS shared_rows",
        )
    )


def _with_order_owner(
    rows: DataFrame, orders: DataFrame, join_key: str, output_column: str
) -> DataFrame:
    """Add struct ``output_column`` with the ``user_id`` of the order matching ``join_key``, or null if none matches."""
    return rows.join(
        orders.selectExpr(f"id AS {join_key}", f"struct(user_id) AS {output_column}"),
        join_key,
        "left",
    )


def authorise_inserts(
    writes: Mapping[Table, DataFrame], orders: DataFrame
) -> DataFrame:
    """Return the distinct inserts and upserts for each table, with their ``table_name`` and authorisation result.

    The ``verdict`` is 'accepted', 'foreign_owner' or, for a line whose order is missing, 'no_order'.
    """
    verdict_expr = f"""CASE
        WHEN sent IS NULL THEN 'no_order'
        WHEN {is_allowed('sent.user_id')} THEN 'accepted'
        ELSE 'foreign_owner'
    END"""
    verdicts = []
    for table, rows in writes.items():
        inserts = rows.filter("op IN ('insert', 'upsert')").distinct()
        if table is ORDER_ITEMS:
            inserts = _with_order_owner(inserts, orders, "order_id", "sent")
        else:
            inserts = inserts.selectExpr("*", "struct(user_id) AS sent")
        verdicts.append(
            inserts.selectExpr(
                f"'{table.name}' AS table_name",
                *rows.columns,
                f"{verdict_expr} AS verdict",
            )
        )
    return union_feeds(*verdicts)


def authorise_changes(
    writes: DataFrame, table: Table, stored: Mapping[Table, DataFrame]
) -> DataFrame:
    """Check each distinct update and delete to ``table`` independently against the stored rows.

    The ``verdict`` is 'not_found', 'hidden' (the row is not visible to the caller), 'moves_away' (it would not be
    visible to them after the update) or 'allowed'.
    """
    changes = writes.filter("op IN ('update', 'delete')").distinct()
    if table is ORDER_ITEMS:
        joined = changes.join(
            stored[table].selectExpr(
                "id", "true AS is_found", "order_id AS stored_order_id"
            ),
            "id",
            "left",
        )
        joined = _with_order_owner(joined, stored[ORDERS], "stored_order_id", "current")
        joined = _with_order_owner(joined, stored[ORDERS], "order_id", "sent")
        loses_access = f"order_id IS NOT NULL AND (sent IS NULL OR NOT {is_allowed('sent.user_id')})"
    else:
        joined = changes.join(
            stored[table].selectExpr(
                "id", "true AS is_found", "struct(user_id) AS current"
            ),
            "id",
            "left",
        )
        loses_access = f"NOT {is_allowed('user_id')}"
    verdict_expr = f"""CASE
        WHEN is_found IS NULL THEN 'not_found'
        WHEN current IS NULL OR NOT {is_allowed('current.user_id')} THEN 'hidden'
        WHEN op = 'update' AND {loses_access} THEN 'moves_away'
        ELSE 'allowed'
    END"""
    return joined.selectExpr(*writes.columns, f"{verdict_expr} AS verdict")


def authorise_all_changes(
    writes: Mapping[Table, DataFrame], stored: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return the authorisation verdict for every distinct update and delete to the given tables."""
    verdicts = []
    for table, rows in writes.items():
        policy_inputs = rows.select(
            "write_id",
            "id",
            "op",
            "caller_id",
            "order_id" if table is ORDER_ITEMS else "user_id",
        )
        checked = authorise_changes(policy_inputs, table, stored)
        verdicts.append(
            checked.selectExpr(
                f"'{table.name}' AS table_name", "write_id", "id", "op", "verdict"
            )
        )
    return union_feeds(*verdicts)
