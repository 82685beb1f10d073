"""Queries for row-level security, data quality audits and collection job lineage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderbarn.operators import (
    audits,
    follow_up,
    lists,
    reconciliation,
    requests,
    visibility,
)
from orderbarn.operators.frames import ensure_min_partitions
from orderbarn.plans import dispatching, editing, loading, serving, watching
from orderbarn.queries.dataset import RUN_TIME, VIEWER, Dataset
from orderbarn.schemas import (
    COLLECT_JOBS,
    CUSTOMERS,
    DETAIL_PAGES,
    LIST_PAGES,
    ORDER_DOCUMENTS,
    ORDER_ITEMS,
    ORDERS,
    SCRAPED_ROWS,
    STORED_TABLES,
)


def visible_orders(
    spark: SparkSession, folder: str, viewer: str | None = VIEWER
) -> DataFrame:
    """Return the orders and customer details visible to ``viewer``."""
    return visibility.visible_orders(
        *Dataset(spark, folder).tables(CUSTOMERS, ORDERS), viewer
    )


def visible_order_items(
    spark: SparkSession, folder: str, viewer: str | None = VIEWER
) -> DataFrame:
    """Return the line items of orders visible to ``viewer``."""
    return visibility.filter_visible_items(
        *Dataset(spark, folder).tables(ORDER_ITEMS, ORDERS), viewer
    )


def strict_order_list(spark: SparkSession, folder: str) -> DataFrame:
    """Export each owner's order list, excluding unowned rows, and read the export back."""
    dataset = Dataset(spark, folder)
    export_store = dataset.empty_store()
    serving.export_owner_order_lists(dataset.store(), export_store)
    return export_store.read(serving.OWNER_ORDER_LISTS).drop("owner_bucket")


def visibility_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows visible to each user under the current and strict policies."""
    return visibility.count_visible_rows_by_user(
        *Dataset(spark, folder).tables(*STORED_TABLES)
    )


def check_insert_rights(spark: SparkSession, folder: str) -> DataFrame:
    """Check pending inserts against row-level security policies and return both accepted and rejected inserts."""
    dataset = Dataset(spark, folder)
    accepted_df, rejected_df = editing.validate_inserts(
        dataset.writes(), dataset.store()
    )
    return accepted_df.union(rejected_df).select(
        "table_name", "write_id", "id", "caller_id", "verdict"
    )


def scope_updates_and_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Check each pending update and delete against its caller's row-level access."""
    dataset = Dataset(spark, folder)
    return visibility.authorise_all_changes(dataset.writes(), dataset.stored())


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find constraint violations in the stored tables and pending inserts."""
    dataset = Dataset(spark, folder)
    return audits.find_constraint_violations(dataset.stored(), dataset.writes())


def findings_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Count constraint violations and rejected writes per stored table."""
    dataset = Dataset(spark, folder)
    stored_tables = dataset.stored()
    writes = dataset.writes()
    violations_df = audits.find_constraint_violations(stored_tables, writes)
    return audits.count_violations_by_table(
        violations_df, visibility.authorise_inserts(writes, stored_tables[ORDERS])
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data type, nullability, null count and distinct count of every stored column."""
    return audits.profile_columns(Dataset(spark, folder).stored())


def check_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Check that required columns exist and are complete, using the files' own schema to detect missing columns."""
    dataset = Dataset(spark, folder)
    return audits.check_required_fields(
        {table: spark.read.parquet(dataset.path(table)) for table in STORED_TABLES}
    )


def reconcile_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose total differs from the sum of their line items, shipping and tax."""
    return reconciliation.find_mismatched_totals(
        *Dataset(spark, folder).tables(ORDERS, ORDER_ITEMS)
    )


def dispatch_job_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the route or rejection reason for each collection request."""
    return requests.route_requests(Dataset(spark, folder).read(COLLECT_JOBS))


def run_requested_jobs(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the captured data for accepted requests into the store and return a response for every request."""
    dataset = Dataset(spark, folder)
    feeds = dataset.tables(COLLECT_JOBS, DETAIL_PAGES, LIST_PAGES, ORDER_DOCUMENTS)
    return dispatching.run_requests(*feeds, dataset.store(), run_time)


def job_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the stored and scraped orders collected by each job."""
    return requests.build_job_lineage(
        *Dataset(spark, folder).tables(COLLECT_JOBS, ORDERS, SCRAPED_ROWS)
    )


def collection_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods of failed captures per shop, logging attempts and recording prolonged outages for notification."""
    dataset = Dataset(spark, folder)
    return watching.log_outages(
        *dataset.tables(DETAIL_PAGES, ORDER_DOCUMENTS, LIST_PAGES),
        dataset.empty_store()
    )


def orders_during_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Load orders, then join each outage to the shop's orders placed during it, keeping outages with no orders."""
    dataset = Dataset(spark, folder)
    store, (detail_pages_df, responses_df, list_pages_df) = (
        dataset.store(),
        dataset.tables(DETAIL_PAGES, ORDER_DOCUMENTS, LIST_PAGES),
    )
    loading.load_orders(responses_df, store, RUN_TIME)
    return follow_up.find_orders_during_outages(
        watching.log_outages(detail_pages_df, responses_df, list_pages_df, store),
        store.read(ORDERS),
    )


def plan_order_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Load orders, then build each shop's fetch queue from open orders and orders seen only on list pages."""
    dataset = Dataset(spark, folder)
    store, (list_pages_df, responses_df) = dataset.store(), dataset.tables(
        LIST_PAGES, ORDER_DOCUMENTS
    )
    loading.load_orders(responses_df, store, RUN_TIME)
    return follow_up.build_fetch_queue(
        store.read(ORDERS),
        lists.explode_rows(lists.scrape_pages(ensure_min_partitions(list_pages_df))),
        responses_df,
    )
