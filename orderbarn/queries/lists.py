"""Queries that collect each platform's order lists and process previously scraped rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderbarn.operators import lists, reconciliation, scraped
from orderbarn.operators.dashboard import with_customer_name
from orderbarn.operators.frames import ensure_min_partitions
from orderbarn.operators.lists import REGULAR_ROW_LIMIT
from orderbarn.plans import listing, serving
from orderbarn.queries.dataset import AS_OF, RUN_TIME, Dataset
from orderbarn.schemas import (
    CUSTOMERS,
    LIST_PAGES,
    ORDERS,
    REDESIGNED_PAGES,
    SCRAPED_ROWS,
)
from orderbarn.sources.feeds import union_feeds
from orderbarn.vocabulary import PLATFORMS

TRIED_SELECTORS = (
    ".order-row",
    "tr.order-row",
    "[data-order-id]",
    "tr[data-order-id]",
    ".order-item",
    "aside .order-item",
    ".order-row.is-new",
    "tbody > tr",
    "tr.order-row td:nth-child(2)",
    'a[href*="/orders/order/"]',
)


def _collect_platform_lists(
    spark: SparkSession, folder: str, platform: str, row_limit: int | None
) -> DataFrame:
    dataset = Dataset(spark, folder)
    store = dataset.empty_store()
    listing.collect_platform_lists(dataset.read(LIST_PAGES), store, platform, row_limit)
    return store.read(listing.LIST_ORDERS).drop("platform")


def collect_base_lists(
    spark: SparkSession, folder: str, row_limit: int | None = REGULAR_ROW_LIMIT
) -> DataFrame:
    """Collect BASE order lists and return the appended rows."""
    return _collect_platform_lists(spark, folder, "base", row_limit)


def collect_shopify_lists(
    spark: SparkSession, folder: str, row_limit: int | None = REGULAR_ROW_LIMIT
) -> DataFrame:
    """Collect Shopify order lists and return the appended rows."""
    return _collect_platform_lists(spark, folder, "shopify", row_limit)


def collect_rakuten_lists(
    spark: SparkSession, folder: str, row_limit: int | None = REGULAR_ROW_LIMIT
) -> DataFrame:
    """Collect Rakuten order lists and return the appended rows."""
    return _collect_platform_lists(spark, folder, "rakuten", row_limit)


def collect_furusato_lists(
    spark: SparkSession, folder: str, row_limit: int | None = REGULAR_ROW_LIMIT
) -> DataFrame:
    """Collect Furusato order lists and return the appended rows."""
    return _collect_platform_lists(spark, folder, "furusato", row_limit)


def collect_tabechoku_lists(
    spark: SparkSession, folder: str, row_limit: int | None = REGULAR_ROW_LIMIT
) -> DataFrame:
    """Collect Tabechoku order lists and return the appended rows."""
    return _collect_platform_lists(spark, folder, "tabechoku", row_limit)


def collect_all_platform_lists(
    spark: SparkSession, folder: str, platforms: Sequence[str] = PLATFORMS
) -> DataFrame:
    """Collect the given platforms' order lists into one table and return a summary per page."""
    dataset = Dataset(spark, folder)
    profiles = lists.get_profiles(*platforms)
    return listing.collect_lists(
        dataset.read(LIST_PAGES), dataset.empty_store(), profiles, REGULAR_ROW_LIMIT
    )


def backfill_order_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for every listed order, including those beyond the regular row limit."""
    return lists.get_latest_listed_orders(
        ensure_min_partitions(Dataset(spark, folder).read(LIST_PAGES))
    )


def append_scraped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append the scraped rows to a flat order table in two batches and read it back."""
    dataset = Dataset(spark, folder)
    store = dataset.empty_store()
    for batch_df in dataset.batches(SCRAPED_ROWS, 2):
        listing.append_scraped_rows(batch_df, store)
    return store.read(listing.SCRAPED_ORDERS)


def normalise_scraped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse scraped display text into typed order fields and deduplicate the rows."""
    return (
        scraped.normalise(Dataset(spark, folder).read(SCRAPED_ROWS))
        .drop("job_id", "captured_at")
        .distinct()
    )


def migrate_scraped_orders(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Migrate scraped orders to the three-table model and return the inserted orders with customer names."""
    dataset = Dataset(spark, folder)
    store = dataset.store()
    new_ids_df = listing.migrate_scraped_orders(
        dataset.read(SCRAPED_ROWS), store, run_time
    )
    inserted_df = with_customer_name(
        store.read(ORDERS).join(new_ids_df, "id", "left_semi"), store.read(CUSTOMERS)
    )
    return inserted_df.selectExpr(
        "id",
        "platform",
        "user_id",
        "order_date",
        "status",
        "total_amount",
        "customer_id",
        "customer_name",
        "job_id",
    )


def lists_to_dashboard(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load new orders and customers from list pages and return the order summary with metrics for the new orders."""
    dataset = Dataset(spark, folder)
    store = dataset.store()
    new_ids_df = listing.load_lists(dataset.read(LIST_PAGES), store, run_time)
    serving.define_views(store, AS_OF)
    inserted_df = store.read(ORDERS).join(new_ids_df, "id", "left_semi")
    return reconciliation.with_new_orders(spark.table("order_summary"), inserted_df)


def reconcile_scraped_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each scraped order against the stored orders."""
    scraped_df, orders_df = Dataset(spark, folder).tables(SCRAPED_ROWS, ORDERS)
    return reconciliation.compare_scraped(scraped.normalise(scraped_df), orders_df)


def match_rows_without_id(spark: SparkSession, folder: str) -> DataFrame:
    """Match scraped rows without an order ID to stored orders by amount, time and customer, where possible."""
    dataset = Dataset(spark, folder)
    store = dataset.store()
    listing.match_rows_without_id(dataset.read(SCRAPED_ROWS), store)
    return store.read(listing.ROW_MATCHES)


def row_match_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Measure match precision by evidence type, using rows whose known order IDs are masked."""
    dataset = Dataset(spark, folder)
    return listing.match_rows_without_id(dataset.read(SCRAPED_ROWS), dataset.store())


def try_list_selectors(
    spark: SparkSession, folder: str, selectors: Sequence[str] = TRIED_SELECTORS
) -> DataFrame:
    """Count the pages and elements each CSS selector matches in the regular and redesigned order lists."""
    dataset = Dataset(spark, folder)
    tables = LIST_PAGES, REDESIGNED_PAGES
    feeds = (
        ensure_min_partitions(dataset.read(feed)).selectExpr(
            "*", f"'{feed.name}' AS source"
        )
        for feed in tables
    )
    return lists.evaluate_selectors(union_feeds(*feeds), selectors)
