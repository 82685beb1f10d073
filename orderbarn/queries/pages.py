"""Queries that extract and load order data from captured detail pages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderbarn.operators import extraction, scripts, second_search
from orderbarn.operators.frames import ensure_min_partitions
from orderbarn.plans import loading, serving
from orderbarn.queries.dataset import AS_OF, RUN_TIME, Dataset
from orderbarn.schemas import DETAIL_PAGES, LIST_PAGES, ORDER_DOCUMENTS
from orderbarn.sources.feeds import union_feeds

ORDER_API = "https://admin.market-a.example/shop_admin/api/orders/view/order/"


def _read_detail_pages(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_partitions(Dataset(spark, folder).read(DETAIL_PAGES))


def page_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's script elements in document order."""
    return scripts.explode_scripts(_read_detail_pages(spark, folder)).distinct()


def extract_generic_json(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the order JSON embedded in each page and report where it was found."""
    return extraction.find_embedded_json(_read_detail_pages(spark, folder))


def extract_base_json(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each BASE page's order JSON from its API response, falling back to its scripts."""
    return extraction.find_base_json(
        _read_detail_pages(spark, folder), Dataset(spark, folder).read(ORDER_DOCUMENTS)
    )


def order_keys_from_pages(
    spark: SparkSession, folder: str, api_prefix: str = ORDER_API
) -> DataFrame:
    """Extract the order key from each page's URL or first order link and build the API URL to fetch."""
    return extraction.order_keys(Dataset(spark, folder).read(DETAIL_PAGES), api_prefix)


def unwrap_page_props(spark: SparkSession, folder: str) -> DataFrame:
    """Extract orders nested in the web framework's page props."""
    return second_search.unwrap_page_props(_read_detail_pages(spark, folder))


def extract_order_header(spark: SparkSession, folder: str) -> DataFrame:
    """Extract flat order headers from script code using three patterns."""
    return second_search.search_header_patterns(_read_detail_pages(spark, folder))


def recover_order_header(spark: SparkSession, folder: str) -> DataFrame:
    """Extract complete nested order headers from script code."""
    return second_search.recover_headers(_read_detail_pages(spark, folder))


def classify_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Classify detail and list page URLs by whether the capture reached the admin area or stopped at login."""
    dataset = Dataset(spark, folder)
    return union_feeds(
        *(
            extraction.classify_urls(dataset.read(feed)).selectExpr(
                f"'{feed.name}' AS source", "*"
            )
            for feed in (DETAIL_PAGES, LIST_PAGES)
        )
    )


def quarantine_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the HTML of pages that yield no order JSON and return the quarantined pages."""
    dataset = Dataset(spark, folder)
    store = dataset.empty_store()
    loading.quarantine_pages(*dataset.tables(DETAIL_PAGES, ORDER_DOCUMENTS), store)
    return store.read(loading.QUARANTINED_PAGES).select(
        "page_id", "url", "job_id", "reason", "html"
    )


def extraction_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the extraction methods used and how many pages produce saved orders, by platform and week."""
    return extraction.compute_extraction_coverage(
        loading.parse_pages(
            *Dataset(spark, folder).tables(DETAIL_PAGES, ORDER_DOCUMENTS)
        )
    )


def collect_order_pages(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest captured pages into the three stored tables and return a load summary per page."""
    dataset = Dataset(spark, folder)
    return loading.collect_pages(
        *dataset.tables(DETAIL_PAGES, ORDER_DOCUMENTS), dataset.store(), run_time
    )


def rescue_unsaved_pages(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the regular load, then reprocess pages with no saved order to load wrapped orders and nested headers."""
    dataset = Dataset(spark, folder)
    store = dataset.empty_store()
    pages_df, responses_df = dataset.tables(DETAIL_PAGES, ORDER_DOCUMENTS)
    loading.collect_pages(pages_df, responses_df, store, run_time)
    return loading.reprocess_failed_pages(pages_df, store, run_time)


def pages_to_dashboard(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load captured pages into an empty store and return the initial summary view for a new user."""
    dataset = Dataset(spark, folder)
    store = dataset.empty_store()
    serving.create_tables(store)
    loading.collect_pages(
        *dataset.tables(DETAIL_PAGES, ORDER_DOCUMENTS), store, run_time
    )
    serving.define_views(store, AS_OF)
    return spark.table("order_summary")
