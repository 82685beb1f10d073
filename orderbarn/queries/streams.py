"""Queries that run the streaming jobs to completion over archived feeds, stopping and resuming them mid-stream."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderbarn.operators import dashboard
from orderbarn.operators.lists import REGULAR_ROW_LIMIT
from orderbarn.plans import listing, live_summary, serving
from orderbarn.queries.dataset import RUN_TIME, Dataset
from orderbarn.schemas import (
    COLLECT_JOBS,
    DETAIL_PAGES,
    LIST_PAGES,
    ORDER_DOCUMENTS,
    ORDERS,
)
from orderbarn.sources.feeds import read_table
from orderbarn.sources.store import Store
from orderbarn.streaming import (
    alarms,
    ingest,
    live_pages,
    monitors,
    pairing,
    payments,
    repeats,
    sessions,
)


def stream_ingest_documents(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stream all documents into the store and return the orders table."""
    dataset = Dataset(spark, folder)
    root = dataset.store().root
    dataset.replay(
        [ORDER_DOCUMENTS],
        lambda documents: ingest.ingest_documents(documents, root, run_time),
    )
    return Store(spark, root).read(ORDERS)


def stream_order_summary(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the order summary metrics, updated with each micro-batch of documents."""
    dataset = Dataset(spark, folder)
    store = dataset.store()
    live_summary.publish_summary(store)
    dataset.replay(
        [ORDER_DOCUMENTS],
        lambda documents: ingest.ingest_documents(
            documents, store.root, run_time, keep_summary=True
        ),
    )
    return Store(spark, store.root).read(serving.ORDER_SUMMARY)


def stream_collect_pages(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stream all detail pages into an empty store and return the order list."""
    dataset = Dataset(spark, folder)
    root = dataset.empty_store().root
    responses = dataset.read(ORDER_DOCUMENTS)
    dataset.replay(
        [DETAIL_PAGES],
        lambda pages: ingest.collect_pages(pages, responses, root, run_time),
    )
    return dashboard.order_list(
        *Store(spark, root).read_stored().values(), newest_first=False
    )


def stream_collect_live_pages(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Stream detail pages and their API responses concurrently into an empty store and return the order list."""
    dataset = Dataset(spark, folder)
    root = dataset.empty_store().root
    for feeds, is_last in dataset.deliveries(DETAIL_PAGES, ORDER_DOCUMENTS):
        live_pages.collect_live_pages(
            *feeds, root, run_time, has_ended=is_last
        ).awaitTermination()
    return dashboard.order_list(
        *Store(spark, root).read_stored().values(), newest_first=False
    )


def stream_list_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all order list pages into an empty store and return the flat orders table."""
    dataset = Dataset(spark, folder)
    root = dataset.empty_store().root
    dataset.replay(
        [LIST_PAGES], lambda pages: ingest.collect_lists(pages, root, REGULAR_ROW_LIMIT)
    )
    return Store(spark, root).read(listing.LIST_ORDERS)


def stream_dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate documents by shop and response body."""
    dataset = Dataset(spark, folder)
    root = dataset.empty_store().root
    table = ingest.DISTINCT_DOCUMENTS
    cores = spark.sparkContext.defaultParallelism
    dataset.replay(
        [ORDER_DOCUMENTS],
        lambda documents: ingest.deduplicate_documents(
            documents, root, state_partitions=cores
        ),
    )
    return read_table(spark, f"{root}/{table.name}", table).select(
        "platform", "user_id", "content_hash", "raw_bytes", "doc_id"
    )


def stream_job_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each single-order job produced a capture on time, late or not at all."""
    dataset = Dataset(spark, folder)
    root = dataset.empty_store().root
    dataset.replay(
        [COLLECT_JOBS, DETAIL_PAGES, ORDER_DOCUMENTS],
        lambda *feeds: monitors.track_job_status(*feeds, root),
    )
    return Store(spark, root).read(monitors.JOB_STATUS).drop("created_at", "updated_at")


def stream_login_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Count login redirects in list page captures by platform and day."""
    dataset = Dataset(spark, folder)
    root = dataset.empty_store().root
    cores = spark.sparkContext.defaultParallelism
    dataset.replay(
        [LIST_PAGES],
        lambda pages: monitors.track_login_redirects(
            pages, root, state_partitions=cores
        ),
    )
    return (
        Store(spark, root)
        .read(monitors.DAILY_REDIRECTS)
        .select(*monitors.DAILY_COUNT_COLUMNS)
    )


def stream_pair_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each base page to the API responses captured by the same job within five minutes of it."""
    dataset = Dataset(spark, folder)
    root = dataset.empty_store().root
    cores = spark.sparkContext.defaultParallelism
    for feeds, is_last in dataset.deliveries(DETAIL_PAGES, ORDER_DOCUMENTS):
        pairing.pair_responses(*feeds, root, has_ended=is_last, state_partitions=cores)[
            -1
        ].awaitTermination()
    return pairing.read_pairs(Store(spark, root))


def stream_suppress_repeat_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each accepted request starts a new run or reuses an equivalent one from the last 15 minutes."""
    dataset = Dataset(spark, folder)
    root = dataset.empty_store().root
    for feeds, _ in dataset.deliveries(COLLECT_JOBS):
        repeats.suppress_duplicate_requests(*feeds, root).awaitTermination()
    return Store(spark, root).read(repeats.DECISIONS)


def stream_failure_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Return attempts, failures and alarm status per shop and one-day sliding window.

    Late-arriving attempts are counted separately.
    """
    dataset = Dataset(spark, folder)
    root = dataset.empty_store().root
    cores = spark.sparkContext.defaultParallelism
    for feeds, is_last in dataset.deliveries(DETAIL_PAGES, LIST_PAGES):
        alarms.monitor_failures(
            *feeds,
            dataset.read(ORDER_DOCUMENTS),
            root,
            has_ended=is_last,
            state_partitions=cores,
        )
    return alarms.read_windows(Store(spark, root))


def stream_collection_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each owner's captures, starting a new session after a gap of more than 30 minutes."""
    dataset = Dataset(spark, folder)
    root = dataset.empty_store().root
    cores = spark.sparkContext.defaultParallelism
    for feeds, _ in dataset.deliveries(DETAIL_PAGES, LIST_PAGES, ORDER_DOCUMENTS):
        sessions.track_sessions(*feeds, root, state_partitions=cores).awaitTermination()
    return sessions.read_sessions(Store(spark, root))


def stream_overdue_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals in which an order remained unpaid for more than three days."""
    dataset = Dataset(spark, folder)
    root = dataset.empty_store().root
    cores = spark.sparkContext.defaultParallelism
    for feeds, _ in dataset.deliveries(ORDER_DOCUMENTS):
        payments.monitor_payments(*feeds, root, state_partitions=cores)[
            -1
        ].awaitTermination()
    return payments.read_overdue(Store(spark, root))
