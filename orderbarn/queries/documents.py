"""Queries that parse, validate and load order API responses from each platform."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderbarn.operators import document_audits, documents, reconciliation, versions
from orderbarn.operators.frames import ensure_min_partitions
from orderbarn.plans import loading
from orderbarn.queries.dataset import RUN_TIME, Dataset
from orderbarn.schemas import CUSTOMERS, ORDER_DOCUMENTS, ORDER_ITEMS, ORDERS
from orderbarn.sources.store import Store


def _read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_partitions(Dataset(spark, folder).read(ORDER_DOCUMENTS))


def _read_parsed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return documents.parse_documents(_read_responses(spark, folder))


def read_order_json(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each response is valid JSON, including a preview of malformed responses."""
    return documents.inspect_json_bodies(_read_responses(spark, folder))


def land_raw_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the usable responses as JSON files and read them back."""
    dataset = Dataset(spark, folder)
    store = dataset.empty_store()
    loading.land_documents(dataset.read(ORDER_DOCUMENTS), store)
    return store.read(loading.RESPONSE_ARCHIVE.landed)


def screen_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's parse outcome and quarantine the raw text of invalid documents."""
    dataset = Dataset(spark, folder)
    return loading.validate_documents(
        dataset.read(ORDER_DOCUMENTS), dataset.empty_store()
    ).select("doc_id", "outcome", "line_count")


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each parsed order's validation result and quarantine rejected orders with a reason."""
    dataset = Dataset(spark, folder)
    validated_df = loading.validate_documents(
        dataset.read(ORDER_DOCUMENTS), dataset.empty_store()
    )
    return validated_df.filter("outcome = 'ok'").select(
        "doc_id", "order_id", "order_date", "verdict"
    )


def parse_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the customer fields and customer key from each document."""
    return documents.buyers(_read_parsed_documents(spark, folder))


def parse_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each document's order header, mapping status and payment codes to labels."""
    return documents.extract_order_headers(_read_parsed_documents(spark, folder))


def parse_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each document's line items, applying defaults and computing subtotals."""
    return documents.extract_order_lines(_read_parsed_documents(spark, folder))


def load_customers(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert customers from the documents and return the customers table."""
    dataset = Dataset(spark, folder)
    store = dataset.store()
    loading.load_customers(dataset.read(ORDER_DOCUMENTS), store, run_time)
    return store.read(CUSTOMERS)


def load_customers_with_owner(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert customers, tagging them with the run's owner and platform so that other users cannot see them."""
    dataset = Dataset(spark, folder)
    store = dataset.store()
    loading.load_customers(
        dataset.read(ORDER_DOCUMENTS), store, run_time, carry_owner=True
    )
    return store.read(CUSTOMERS)


def load_orders(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert valid orders from the documents and return the orders table."""
    dataset = Dataset(spark, folder)
    store = dataset.store()
    loading.load_orders(dataset.read(ORDER_DOCUMENTS), store, run_time)
    return store.read(ORDERS)


def load_order_items(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the line items of valid orders and return the order items table."""
    dataset = Dataset(spark, folder)
    store = dataset.store()
    loading.load_order_items(dataset.read(ORDER_DOCUMENTS), store, run_time)
    return store.read(ORDER_ITEMS)


def ingest_order_documents(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest the responses into the store and return a load summary per job."""
    dataset = Dataset(spark, folder)
    return loading.ingest_documents(
        dataset.read(ORDER_DOCUMENTS), dataset.store(), run_time
    )


def preview_document_load(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Dry-run the load and return every value it would add or change, without modifying the stored tables."""
    dataset = Dataset(spark, folder)
    return loading.preview_load(
        dataset.read(ORDER_DOCUMENTS), dataset.store(), run_time
    )


def resume_document_ingest(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Interrupt a two-batch load between the second batch's orders and items, resume it, and return order totals."""
    dataset = Dataset(spark, folder)
    store = dataset.store()
    batches = dict(zip(("earlier", "later"), dataset.batches(ORDER_DOCUMENTS, 2)))
    loading.ingest_in_batches(batches, store, run_time, stop_after=("later", ORDERS))
    reopened_store = Store(spark, store.root)
    loading.ingest_in_batches(batches, reopened_store, run_time)
    return reconciliation.compute_order_totals(*reopened_store.read_stored().values())


def document_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile header fields by platform, counting how often each is missing, null or empty."""
    return document_audits.profile_header_fields(_read_responses(spark, folder))


def unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find status and payment codes that have no mapping."""
    return document_audits.find_unmapped_codes(_read_parsed_documents(spark, folder))


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each order's status history with validity intervals."""
    return document_audits.build_status_history(_read_parsed_documents(spark, folder))


def order_line_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return line items added, removed or changed between consecutive fetched versions of an order."""
    return versions.diff_order_lines(_read_parsed_documents(spark, folder))


def order_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find order IDs used by multiple owners or platforms."""
    return document_audits.find_id_collisions(
        _read_parsed_documents(spark, folder), Dataset(spark, folder).read(ORDERS)
    )


def stale_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find stale line items that remain when orders are reloaded with fewer items."""
    stored_items_df = Dataset(spark, folder).store().read_for_rewrite(ORDER_ITEMS)
    return document_audits.find_stale_items_after_load(
        _read_parsed_documents(spark, folder), stored_items_df, RUN_TIME
    )


def purge_stale_order_items(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load line items from the documents, delete stale ones, and return the order items table."""
    dataset = Dataset(spark, folder)
    store = dataset.store()
    loading.load_order_items(dataset.read(ORDER_DOCUMENTS), store, run_time)
    loading.purge_stale_items(dataset.read(ORDER_DOCUMENTS), store, run_time)
    return store.read(ORDER_ITEMS)
