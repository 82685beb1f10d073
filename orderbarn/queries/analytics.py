"""Analytics queries for customers, products and list page layouts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderbarn.analytics import (
    baskets,
    buyers,
    cancellations,
    forecast,
    identities,
    segments,
    selectors,
    spellings,
)
from orderbarn.operators.frames import ensure_min_partitions
from orderbarn.plans import listing, serving
from orderbarn.queries.dataset import Dataset
from orderbarn.schemas import (
    CUSTOMERS,
    LIST_PAGES,
    ORDER_ITEMS,
    ORDERS,
    REDESIGNED_PAGES,
)
from orderbarn.sources.files import stage

_MONTHS = [date(2024 + offset // 12, offset % 12 + 1, 1) for offset in range(18)]
# Calendar quarters and rolling 12-month windows from January 2024 to June 2025.
QUARTERS_AND_YEARS = (*zip(_MONTHS[::3], _MONTHS[2::3]), *zip(_MONTHS, _MONTHS[11:]))


def resolve_customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Map each customer record to a person using entity resolution."""
    return identities.resolve_identities(Dataset(spark, folder).read(CUSTOMERS))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets of products that are frequently ordered together, per owner."""
    return baskets.find_frequent_itemsets(
        *Dataset(spark, folder).tables(ORDERS, ORDER_ITEMS)
    )


def similar_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of an owner's product names that are likely spelling variants of the same product."""
    return spellings.find_similar_product_names(
        *Dataset(spark, folder).tables(ORDERS, ORDER_ITEMS)
    )


def forecast_daily_orders(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2025, 6, 16),
) -> DataFrame:
    """Return each shop's predicted and actual daily orders for the two weeks after the training period."""
    return forecast.forecast_daily_orders(
        Dataset(spark, folder).read(ORDERS), first_day, last_day
    )


def predict_cancellations(
    spark: SparkSession, folder: str, learn_before: date = date(2025, 4, 1)
) -> DataFrame:
    """Train on orders placed before ``learn_before`` and predict the cancellation risk of each newer order."""
    return cancellations.predict_cancellations(
        Dataset(spark, folder).read(ORDERS), learn_before
    )


def segment_customers(
    spark: SparkSession, folder: str, as_of: date = date(2025, 7, 1)
) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(Dataset(spark, folder).read(ORDERS), as_of)


def top_buyers_by_period(
    spark: SparkSession,
    folder: str,
    ranges: Sequence[buyers.MonthRange] = QUARTERS_AND_YEARS,
) -> DataFrame:
    """Return each platform's ten most frequent buyers per month range.

    Candidates are selected from monthly summaries, then their orders are counted.
    """
    return serving.top_buyers(Dataset(spark, folder).store(), ranges)


def repeat_buyer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly buyer retention per owner, with cohorts defined by first order month."""
    return buyers.build_retention_cohorts(Dataset(spark, folder).read(ORDERS))


def learn_list_selectors(spark: SparkSession, folder: str) -> DataFrame:
    """Infer row, id, buyer and total selectors for order list pages that match no known selector."""
    pages, customers, orders = Dataset(spark, folder).tables(
        LIST_PAGES, CUSTOMERS, ORDERS
    )
    return selectors.learn_selectors(
        stage(selectors.unreadable_pages(ensure_min_partitions(pages))),
        customers,
        orders,
    )


def recover_redesigned_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Extract order rows from unrecognized list pages using inferred selectors, quarantining pages that still fail."""
    dataset = Dataset(spark, folder)
    store = dataset.store()
    listing.collect_redesigned_lists(
        selectors.unreadable_pages(ensure_min_partitions(dataset.read(LIST_PAGES))),
        store,
    )
    return store.read(listing.LIST_ORDERS)


def collect_redesigned_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the layouts of redesigned list pages, parse each page with its matching layout, and report the results."""
    dataset = Dataset(spark, folder)
    return listing.collect_redesigned_lists(
        selectors.outlined_lists(ensure_min_partitions(dataset.read(REDESIGNED_PAGES))),
        dataset.store(),
    )
