"""Dashboard views: summary metrics, the weekly trend, the product breakdown and the order list.

A shop is an (owner, platform) pair. Both keys are matched exactly, and orders with a null owner form a separate
shop. Filter tables through ``operators.visibility`` first to restrict the views to what one user may see.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderbarn.functions.amounts import total
from orderbarn.functions.dates import day_of_week, timestamp_literal, utc_day
from orderbarn.functions.text import literals
from orderbarn.operators.frames import aggregate, join_aggregate
from orderbarn.sources.files import stage
from orderbarn.vocabulary import DAY_NAMES

SHOP_KEYS = ["user_id", "platform"]
TREND_DAYS = 7
ORDER_LIST_COLUMNS = (
    "order_id",
    "order_number",
    "order_date",
    "platform",
    "customer_name",
    "product_name",
    "quantity",
    "unit",
    "total_amount",
    "status",
    "user_id",
)


def with_line_metrics(
    orders: DataFrame, items: DataFrame, *agg_exprs: str
) -> DataFrame:
    """Add ``line_count`` and the given line item aggregates to each order.

    Line items are aggregated before the join, so an order with very many lines does not skew it.
    """
    line_metrics = aggregate(
        items, ["order_id AS id"], "count(*) AS line_count", *agg_exprs
    )
    return orders.join(line_metrics, "id", "left").fillna({"line_count": 0})


def with_customer_name(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return orders.join(
        customers.selectExpr("id AS customer_id", "name AS customer_name"),
        "customer_id",
        "left",
    )


def compute_summary_contributions(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each order's contribution to its shop's ``order_summary``."""
    return with_line_metrics(orders, items, "sum(quantity) AS quantity").selectExpr(
        *SHOP_KEYS,
        "customer_id",
        "total_amount * greatest(line_count, 1) AS sales",
        "quantity",
    )


def order_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate orders, sales, quantity and customers per shop, using the dashboard's definitions.

    Sales count an order's total once per line item, and quantity is summed across all units. See
    ``compute_exact_order_summary`` for metrics without these caveats.
    """
    return aggregate(
        compute_summary_contributions(orders, items),
        SHOP_KEYS,
        "count(*) AS total_orders",
        f"{total('sales')} AS total_sales",
        f"{total('quantity')} AS total_quantity_kg",
        "count(DISTINCT customer_id) AS total_customers",
    )


def compute_exact_order_summary(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the summary metrics, counting each order's total once and reporting kilograms separately."""
    quantity_exprs = (
        "sum(quantity) AS quantity",
        "sum(IF(lower(unit) = 'kg', quantity, NULL)) AS kilograms",
    )
    return aggregate(
        with_line_metrics(orders, items, *quantity_exprs),
        SHOP_KEYS,
        "count(*) AS total_orders",
        f"{total('total_amount')} AS total_sales",
        f"{total('quantity')} AS total_quantity",
        f"{total('kilograms')} AS quantity_in_kg",
        "count(DISTINCT customer_id) AS total_customers",
    )


def weekly_order_trend(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Count orders per shop and day of week, from seven days before ``as_of`` (default: today) with no upper bound."""
    start_date = (as_of or datetime.now(UTC).date()) - timedelta(days=TREND_DAYS)
    weekday_expr = f"{day_of_week(utc_day('order_date'))} AS day_of_week"
    order_counts = aggregate(
        orders.filter(f"order_date >= {timestamp_literal(start_date)}"),
        [*SHOP_KEYS, weekday_expr],
        "count(*) AS order_count",
    )
    day_name_expr = f"array({literals(DAY_NAMES)})[day_of_week] AS day_name"
    return order_counts.selectExpr(
        *SHOP_KEYS, "day_of_week", day_name_expr, "order_count"
    ).orderBy("day_of_week", *SHOP_KEYS)


def product_order_ratio(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each product's quantity, sales and percentage of its shop's orders (null if the owner is null)."""
    product_sales = aggregate(
        items.join(orders.selectExpr("id AS order_id", *SHOP_KEYS), "order_id"),
        [*SHOP_KEYS, "product_name"],
        "count(DISTINCT order_id) AS order_count",
        f"{total('quantity')} AS total_quantity",
        f"{total('subtotal')} AS total_amount",
    )
    shop_order_counts = aggregate(
        orders.filter("user_id IS NOT NULL"), SHOP_KEYS, "count(*) AS shop_orders"
    )
    percentage_expr = (
        "CAST(CAST(order_count AS decimal(19, 0)) * 100 / shop_orders AS decimal(5, 2))"
    )
    return join_aggregate(product_sales, shop_order_counts, SHOP_KEYS).selectExpr(
        "* EXCEPT (shop_orders)", f"{percentage_expr} AS percentage"
    )


def build_order_rows(
    enriched_orders: DataFrame, items: DataFrame, keep_lineless: DataFrame | None = None
) -> DataFrame:
    """Join line items to orders that already have ``customer_name``, returning one row per line item, unsorted.

    Orders in ``keep_lineless`` with no line items get a null placeholder line. An outer join would give the same
    result, but would prevent Spark from splitting a skewed order across several tasks.
    """
    lines = items.selectExpr(
        "order_id", "id AS line_id", "product_name", "quantity", "unit"
    )
    if keep_lineless is not None:
        ids_with_lines = items.select("order_id").distinct()
        ids_without_lines = keep_lineless.selectExpr("id AS order_id").join(
            ids_with_lines, "order_id", "left_anti"
        )
        lines = lines.unionByName(ids_without_lines, allowMissingColumns=True)
    return lines.join(enriched_orders.withColumnRenamed("id", "order_id"), "order_id")


def _sort_newest_first(df: DataFrame) -> DataFrame:
    # Including line_id in the sort key lets the range partitioner split an order with very many lines.
    return df.orderBy(F.desc("order_date"), "order_id", "line_id").selectExpr(
        *ORDER_LIST_COLUMNS
    )


def order_list(
    customers: DataFrame, orders: DataFrame, items: DataFrame, newest_first: bool = True
) -> DataFrame:
    """List all orders with their customer name: one row per line item, or a single row if an order has none."""
    order_rows = build_order_rows(
        with_customer_name(orders, customers), items, keep_lineless=orders
    )
    return (
        _sort_newest_first(order_rows)
        if newest_first
        else order_rows.selectExpr(*ORDER_LIST_COLUMNS)
    )


@dataclass(frozen=True)
class OrderFilter:
    """Search criteria for the order list. Fields left as None are ignored; strings are compared exactly."""

    user_id: str | None = None
    platforms: Sequence[str] | None = None
    ordered_from: datetime | date | None = None
    ordered_before: datetime | date | None = None
    statuses: Sequence[str] | None = None
    product_contains: str | None = None
    customer_id: str | None = None
    customer_email: str | None = None
    job_id: str | None = None


def search_orders(
    customers: DataFrame, orders: DataFrame, items: DataFrame, filters: OrderFilter
) -> DataFrame:
    """Return the ``order_list`` rows that match ``filters``. Each filter is pushed down to its own table's scan."""
    for column, value in {
        "user_id": filters.user_id,
        "customer_id": filters.customer_id,
        "job_id": filters.job_id,
    }.items():
        if value is not None:
            orders = orders.filter(F.col(column) == value)
    for column, allowed_values in {
        "platform": filters.platforms,
        "status": filters.statuses,
    }.items():
        if allowed_values is not None:
            orders = orders.filter(F.col(column).isin(list(allowed_values)))
    for comparison, bound in {
        ">=": filters.ordered_from,
        "<": filters.ordered_before,
    }.items():
        if bound is not None:
            orders = orders.filter(
                f"order_date {comparison} {timestamp_literal(bound)}"
            )
    if filters.customer_email is not None:
        customers = customers.filter(F.col("email") == filters.customer_email)
        orders = orders.join(
            customers.selectExpr("id AS customer_id"), "customer_id", "left_semi"
        )
    if filters == OrderFilter():
        return order_list(customers, orders, items)
    if filters.product_contains is None:
        # order_list reads the line items twice, so stage those of the matching orders to scan the source only once.
        lines = stage(
            _filter_items_by_orders(orders, items).select(
                "id", "order_id", "product_name", "quantity", "unit"
            )
        )
        return order_list(customers, orders, lines)
    matching_lines = items.filter(
        F.col("product_name").contains(filters.product_contains)
    )
    return _sort_newest_first(
        build_order_rows(with_customer_name(orders, customers), matching_lines)
    )


def _filter_items_by_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    return items.join(orders.selectExpr("id AS order_id"), "order_id", "left_semi")


def get_latest_orders(
    customers: DataFrame, orders: DataFrame, items: DataFrame, page_size: int = 20
) -> DataFrame:
    """Return each owner's latest ``page_size`` orders across all platforms, with customer name and line count."""
    recency_window = Window.partitionBy("user_id").orderBy(F.desc("order_date"), "id")
    # Spark applies the per-owner limit in each task before the shuffle, so owners with many orders cause no skew.
    page = orders.withColumn("position", F.row_number().over(recency_window)).filter(
        F.col("position") <= page_size
    )
    return with_line_metrics(
        with_customer_name(page, customers), _filter_items_by_orders(page, items)
    ).selectExpr(
        "user_id",
        "position",
        "id AS order_id",
        "order_date",
        "platform",
        "status",
        "total_amount",
        "customer_name",
        "line_count",
    )


def build_views(
    customers: DataFrame, orders: DataFrame, items: DataFrame, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Build the four dashboard views, keyed by name."""
    return {
        "order_summary": order_summary(orders, items),
        "weekly_order_trend": weekly_order_trend(orders, as_of),
        "product_order_ratio": product_order_ratio(orders, items),
        "order_list": order_list(customers, orders, items),
    }
