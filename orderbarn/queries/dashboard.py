"""The dashboard's views, sales reports, and the jobs that publish them."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderbarn.operators import dashboard, reports
from orderbarn.operators.dashboard import OrderFilter
from orderbarn.plans import live_summary, serving
from orderbarn.queries.dataset import AS_OF, RUN_TIME, VIEWER, Dataset
from orderbarn.schemas import ORDER_ITEMS, ORDER_WRITES, ORDERS, STORED_TABLES

SHIPPED_BY_WEIGHT = OrderFilter(
    user_id=VIEWER,
    platforms=("base", "shopify", "rakuten"),
    ordered_from=date(2025, 1, 1),
    ordered_before=date(2025, 7, 1),
    statuses=("対応済", "処理済"),
    product_contains="kg",
)


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary metrics per owner and platform: orders, sales, quantity and customers."""
    return dashboard.order_summary(*Dataset(spark, folder).tables(ORDERS, ORDER_ITEMS))


def order_summary_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary metrics, counting each order's total once and reporting kilogram quantities separately."""
    return dashboard.compute_exact_order_summary(
        *Dataset(spark, folder).tables(ORDERS, ORDER_ITEMS)
    )


def weekly_order_trend(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count recent orders per owner, platform and day of the week."""
    return dashboard.weekly_order_trend(Dataset(spark, folder).read(ORDERS), as_of)


def product_order_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's share of orders per owner and platform."""
    return dashboard.product_order_ratio(
        *Dataset(spark, folder).tables(ORDERS, ORDER_ITEMS)
    )


def order_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return every order with its customer and line items, newest first."""
    return dashboard.order_list(*Dataset(spark, folder).tables(*STORED_TABLES))


def filter_order_list(
    spark: SparkSession, folder: str, search: OrderFilter = SHIPPED_BY_WEIGHT
) -> DataFrame:
    """Filter the order list by any combination of owner, platform, date, status, product, customer, email and job."""
    return dashboard.search_orders(
        *Dataset(spark, folder).tables(*STORED_TABLES), search
    )


def latest_orders_per_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Return each owner's 20 latest orders, with customer name and line item count."""
    return dashboard.get_latest_orders(*Dataset(spark, folder).tables(*STORED_TABLES))


def refresh_dashboard(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish the four views as tables and return their control totals per owner."""
    dataset = Dataset(spark, folder)
    return serving.refresh_dashboard(dataset.store(), dataset.empty_store(), as_of)


def refresh_changed_summaries(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish the summary, apply the order upserts to it, and return the shops whose metrics changed."""
    dataset = Dataset(spark, folder)
    store = dataset.store()
    live_summary.publish_summary(store)
    return live_summary.upsert_orders(dataset.read(ORDER_WRITES), store, run_time)


def rolling_order_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily orders and sales per shop, with rolling seven-day totals."""
    return reports.compute_rolling_order_trend(Dataset(spark, folder).read(ORDERS))


def monthly_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by owner, month and platform, with subtotals and a grand total."""
    return reports.compute_monthly_sales_rollup(Dataset(spark, folder).read(ORDERS))


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unshipped quantity per owner and product."""
    return reports.compute_open_order_backlog(
        *Dataset(spark, folder).tables(ORDERS, ORDER_ITEMS)
    )


def approx_customer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customer counts per platform and month, with totals across them."""
    return reports.estimate_customer_counts(Dataset(spark, folder).read(ORDERS))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order value quantiles per shop."""
    return reports.estimate_order_value_quantiles(Dataset(spark, folder).read(ORDERS))
