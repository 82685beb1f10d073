"""Streaming ingestion of documents, detail pages and order lists into the store.

Each micro-batch writes only its own changes, without reading the customers, orders or order items tables.
"""

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderbarn.operators import extraction, lists
from orderbarn.operators.frames import ensure_min_partitions
from orderbarn.plans import live_summary, loading
from orderbarn.plans.listing import LIST_ORDERS
from orderbarn.schemas import ORDER_DOCUMENTS, TEXT, Table
from orderbarn.sources.files import ScratchDir, stage
from orderbarn.sources.store import Store, Write
from orderbarn.streaming.sinks import (
    deduplicate_stream,
    write_stream_to_store,
    build_checkpointed_writer,
    state_partitioned,
)

DISTINCT_DOCUMENTS = Table(
    "distinct_documents",
    {**ORDER_DOCUMENTS.columns, "content_hash": TEXT, "raw_bytes": "bigint"},
)


def ingest_documents(
    documents: DataFrame,
    root: str,
    run_time: datetime | None = None,
    keep_summary: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert incoming documents into the store at ``root``, and quarantine each rejected document once.

    Rows are timestamped with ``run_time``, which defaults to the batch's processing time. If ``keep_summary`` is set,
    each commit also updates the store's ``ORDER_SUMMARY`` table.
    """

    def plan_writes(
        batch: DataFrame, store: Store, scratch: ScratchDir
    ) -> Iterator[Write]:
        if keep_summary:
            live_summary.publish_summary(store)
        parsed = scratch.stage(loading.parse_for_load(batch))
        yield loading.RESPONSE_ARCHIVE.quarantine(parsed)
        customers, orders, items = loading.build_upserts(
            parsed, run_time or datetime.now(UTC), "amend"
        )
        yield from (customers, orders, items)
        if keep_summary:
            yield from live_summary.SummaryUpdate(
                store, scratch, orders.rows, items.rows
            ).writes()

    return write_stream_to_store(
        build_checkpointed_writer(documents, root, "documents", interval),
        root,
        plan_writes,
    )


def collect_pages(
    pages: DataFrame,
    responses: DataFrame,
    root: str,
    run_time: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Process incoming detail pages as ``loading.collect_pages`` does; ``responses`` is a static lookup table."""
    lookup = stage(extraction.get_latest_responses(responses))

    def plan_writes(
        batch: DataFrame, _store: Store, scratch: ScratchDir
    ) -> list[Write]:
        parsed = scratch.stage(loading.parse_pages(batch, lookup))
        return loading.build_page_writes(parsed, run_time or datetime.now(UTC), "amend")

    return write_stream_to_store(
        build_checkpointed_writer(pages, root, "detail_pages", interval),
        root,
        plan_writes,
    )


def collect_lists(
    pages: DataFrame,
    root: str,
    row_limit: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Scrape incoming order lists from all supported platforms, and append each page's rows exactly once."""

    def plan_writes(
        batch: DataFrame, _store: Store, scratch: ScratchDir
    ) -> list[Write]:
        list_orders = lists.explode_rows_with_fallback_ids(
            lists.scrape_pages(ensure_min_partitions(batch), row_limit=row_limit)
        )
        return [Write("append", LIST_ORDERS, scratch.stage(list_orders))]

    return write_stream_to_store(
        build_checkpointed_writer(pages, root, "list_pages", interval),
        root,
        plan_writes,
    )


def deduplicate_documents(
    documents: DataFrame,
    root: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Deduplicate documents by shop and content hash, keeping the first occurrence.

    The output is a Parquet feed for downstream streams, in the ``DISTINCT_DOCUMENTS.name`` directory under ``root``.
    The state store holds only hashes, never document bodies.
    """
    hashed = documents.filter("raw IS NOT NULL").selectExpr(
        "*", "sha2(raw, 256) AS content_hash", "bigint(octet_length(raw)) AS raw_bytes"
    )
    writer = build_checkpointed_writer(
        deduplicate_stream(hashed, ["platform", "user_id", "content_hash"]),
        root,
        DISTINCT_DOCUMENTS.name,
        interval,
    )
    with state_partitioned(documents.sparkSession, state_partitions):
        return writer.start(f"{root}/{DISTINCT_DOCUMENTS.name}", "parquet")
