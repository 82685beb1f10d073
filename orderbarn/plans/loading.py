"""Jobs that load order documents, from API responses or from captured detail pages, into the store."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame

from orderbarn.functions.dates import utc_day
from orderbarn.operators import extraction, second_search
from orderbarn.operators.differences import diff_column_values
from orderbarn.operators.document_audits import find_excess_lines
from orderbarn.operators.documents import (
    CONTACT_FIELDS,
    accepted,
    build_customer_changes,
    build_item_changes,
    job_report,
    build_order_changes,
    parse_documents,
    get_rejected_documents,
    filter_usable_documents,
)
from orderbarn.operators.frames import deduplicate_by_key, ensure_min_partitions
from orderbarn.operators.merge import as_changes, merge_changes_by_aggregation
from orderbarn.operators.writes import exclude_ids
from orderbarn.schemas import (
    AUDIT_TIMES,
    COUNT,
    CUSTOMERS,
    ENVELOPE,
    INSTANT,
    ORDER_ITEMS,
    ORDERS,
    TEXT,
    Table,
    columns_of_type,
)
from orderbarn.sources.feeds import empty_table, union_feeds
from orderbarn.sources.files import ScratchDir, stage
from orderbarn.sources.store import Store, UpsertMode, Write


@dataclass(frozen=True)
class DocumentArchive:
    """Raw archive tables for one feed: usable documents as JSON, an index of their ids, and a quarantine table."""

    landed: Table
    landed_ids: Table
    refused: Table

    @classmethod
    def named(cls, feed_name: str) -> Self:
        base_columns = {"doc_id": "bigint", **ENVELOPE}
        key = ("doc_id",)
        sort_columns = ("captured_at",)
        landed_columns = {**base_columns, "capture_day": "date", "raw": TEXT}
        return cls(
            Table(
                f"landed_{feed_name}",
                landed_columns,
                key,
                (),
                "json",
                partitioned_by=("capture_day",),
                sorted_by=sort_columns,
            ),
            Table(
                f"landed_{feed_name}_index",
                {"doc_id": "bigint", "captured_at": INSTANT},
                key,
                sorted_by=sort_columns,
            ),
            Table(
                f"refused_{feed_name}",
                base_columns | columns_of_type(TEXT, "order_id", "reason", "raw"),
                key,
                sorted_by=sort_columns,
            ),
        )

    @property
    def tables(self) -> tuple[Table, ...]:
        return self.landed, self.landed_ids, self.refused

    def land(self, usable_documents: DataFrame) -> list[Write]:
        """Build idempotent appends for deduplicated usable documents, partitioned by capture day.

        The id index identifies new documents without scanning the JSON files.
        """
        with_capture_day = usable_documents.selectExpr(
            "*", f"{utc_day('captured_at')} AS capture_day"
        )
        return [
            Write("append", self.landed, with_capture_day, self.landed_ids),
            Write("append", self.landed_ids, usable_documents),
        ]

    def quarantine(self, parsed: DataFrame) -> Write:
        """Build an idempotent append of invalid documents and rejected orders, with their reason and raw text."""
        return Write(
            "append",
            self.refused,
            get_rejected_documents(parsed).selectExpr(*self.refused.columns).distinct(),
        )


RESPONSE_ARCHIVE = DocumentArchive.named("documents")
PAGE_DOCUMENT_ARCHIVE = DocumentArchive.named("page_documents")
RECOVERED_DOCUMENT_ARCHIVE = DocumentArchive.named("rescued_documents")
# Line item count of each order's latest version, across all documents passed to ``purge_stale_items``.
ORDER_VERSIONS = Table(
    "order_versions", {"id": TEXT, "current_lines": "int", **AUDIT_TIMES}, ("id",)
)
QUARANTINED_PAGES = Table(
    "quarantined_pages",
    {
        "page_id": "bigint",
        "url": TEXT,
        **ENVELOPE,
        **columns_of_type(TEXT, "reason", "html"),
    },
    ("page_id",),
)
# The report tables hold only the latest run.
_SAVED_COUNT_COLUMNS = columns_of_type(
    COUNT, "customers_saved", "orders_saved", "items_saved"
)
JOB_REPORT = Table(
    "job_report",
    {
        "job_id": TEXT,
        "documents": COUNT,
        **_SAVED_COUNT_COLUMNS,
        **columns_of_type(TEXT, "status", "message"),
    },
)
PAGE_REPORT = Table(
    "page_report",
    {
        "page_id": "bigint",
        **columns_of_type(TEXT, "job_id", "outcome"),
        "success": "boolean",
        **_SAVED_COUNT_COLUMNS,
    },
)


def build_upserts(
    parsed: DataFrame, run_time: datetime, mode: UpsertMode, carry_owner: bool = False
) -> list[Write]:
    """Build the customer, order and line item upserts for parsed documents, in that order."""
    return [
        Write(mode, CUSTOMERS, build_customer_changes(parsed, run_time, carry_owner)),
        Write(mode, ORDERS, build_order_changes(parsed, run_time)),
        Write(mode, ORDER_ITEMS, build_item_changes(parsed, run_time)),
    ]


def parse_for_load(documents: DataFrame) -> DataFrame:
    """Parse documents without deduplicating them, keeping the raw text only for rejected ones."""
    parsed = parse_documents(ensure_min_partitions(documents))
    return parsed.selectExpr(
        "* EXCEPT (raw)", "IF(verdict = 'accepted', NULL, raw) AS raw"
    )


def ingest_documents(
    documents: DataFrame,
    store: Store,
    run_time: datetime,
    carry_owner: bool = False,
    mode: UpsertMode = "amend",
) -> DataFrame:
    """Land, parse, quarantine and upsert API responses. Returns the saved record counts per job."""
    if documents.isEmpty():
        return empty_table(store.spark, JOB_REPORT)
    with ScratchDir(store.spark) as scratch:
        parsed = scratch.stage(
            parse_documents(
                ensure_min_partitions(
                    deduplicate_by_key(documents, "doc_id"), documents
                )
            )
        )
        store.commit(
            *build_upserts(parsed, run_time, mode, carry_owner),
            *RESPONSE_ARCHIVE.land(parsed.filter("outcome != 'no_json'")),
            RESPONSE_ARCHIVE.quarantine(parsed),
            Write("replace", JOB_REPORT, job_report(parsed)),
        )
    return store.read(JOB_REPORT)


def preview_load(
    documents: DataFrame, store: Store, run_time: datetime, carry_owner: bool = False
) -> DataFrame:
    """Return every value that ``ingest_documents`` would insert or update, without writing to the store.

    Only rows whose ids appear in the documents are merged and compared.
    """
    with ScratchDir(store.spark) as scratch:
        parsed = scratch.stage(parse_for_load(documents).drop("raw"))
        diffs = []
        for write in build_upserts(parsed, run_time, "merge", carry_owner):
            before, after = store.preview(write.table, write.rows)
            diffs.append(diff_column_values(scratch.stage(before), after, write.table))
        return stage(union_feeds(*diffs))


def ingest_in_batches(
    batches: Mapping[str, DataFrame],
    store: Store,
    run_time: datetime,
    stop_after: tuple[str, Table] | None = None,
) -> None:
    """Load named batches of documents table by table, so that a long backfill can resume from any point.

    Each table write is committed together with a progress marker. A restart skips completed batches without reading
    them and finishes the interrupted one. ``stop_after`` stops the load after the given batch and table are written.
    """
    for batch_name, documents in batches.items():
        progress_key = f"document batch {batch_name}"
        written_tables = store.progress(progress_key) or []
        if ORDER_ITEMS.name in written_tables:
            continue
        with ScratchDir(store.spark) as scratch:
            parsed = scratch.stage(parse_for_load(documents))
            for write in [
                RESPONSE_ARCHIVE.quarantine(parsed),
                *build_upserts(parsed, run_time, "amend"),
            ]:
                if write.table.name not in written_tables:
                    written_tables = [*written_tables, write.table.name]
                    store.commit(write, progress={progress_key: written_tables})
                if (batch_name, write.table) == stop_after:
                    return


def land_documents(documents: DataFrame, store: Store) -> bool:
    """Archive the usable documents as UTF-8 JSON files without loading them. Returns whether there were any."""
    with ScratchDir(store.spark) as scratch:
        return store.commit(
            *RESPONSE_ARCHIVE.land(
                scratch.stage(
                    filter_usable_documents(ensure_min_partitions(documents)).distinct()
                )
            )
        )


def validate_documents(documents: DataFrame, store: Store) -> DataFrame:
    """Validate each distinct document and quarantine the rejected ones, without loading any."""
    validated = parse_for_load(documents).selectExpr(
        "doc_id",
        *ENVELOPE,
        "outcome",
        "IF(outcome = 'ok', size(line_amounts), NULL) AS line_count",
        "order_id",
        "order_date",
        "verdict",
        "raw",
    )
    validated = stage(validated.distinct())
    store.commit(RESPONSE_ARCHIVE.quarantine(validated))
    return validated.drop("raw")


def load_customers(
    documents: DataFrame, store: Store, run_time: datetime, carry_owner: bool = False
) -> bool:
    """Upsert only the documents' customers. Those with neither an id nor an email address are skipped."""
    changes = build_customer_changes(parse_for_load(documents), run_time, carry_owner)
    with ScratchDir(store.spark) as scratch:
        return store.commit(Write("merge", CUSTOMERS, scratch.stage(changes)))


def load_orders(documents: DataFrame, store: Store, run_time: datetime) -> bool:
    """Upsert only the documents' orders, and quarantine the rejected ones with their reason."""
    with ScratchDir(store.spark) as scratch:
        parsed = scratch.stage(
            parse_for_load(documents).drop(
                "line_amounts", "line_labels", *CONTACT_FIELDS
            )
        )
        return store.commit(
            Write("merge", ORDERS, build_order_changes(parsed, run_time)),
            RESPONSE_ARCHIVE.quarantine(parsed),
        )


def load_order_items(documents: DataFrame, store: Store, run_time: datetime) -> bool:
    """Upsert only the line items of the documents' accepted orders."""
    changes = build_item_changes(parse_for_load(documents), run_time)
    with ScratchDir(store.spark) as scratch:
        return store.commit(Write("merge", ORDER_ITEMS, scratch.stage(changes)))


def purge_stale_items(documents: DataFrame, store: Store, run_time: datetime) -> bool:
    """Delete line items that are no longer in their order's current version. Run after loading the same documents.

    The current version is the latest seen by this or any earlier purge, so batches may arrive out of order. An item
    sent after that version is never deleted. Returns whether any item was stale.
    """
    items = store.read_for_rewrite(ORDER_ITEMS)
    versions = accepted(parse_for_load(documents))
    line_counts = versions.selectExpr(
        "*", "order_id AS id", "size(line_amounts) AS current_lines"
    )
    with ScratchDir(store.spark) as scratch:
        version_changes = scratch.stage(
            as_changes(line_counts, ORDER_VERSIONS, "captured_at", "doc_id", run_time)
        )
        stored_versions = store.read_versions(ORDER_VERSIONS).join(
            version_changes.select("id").distinct(), "id", "left_semi"
        )
        current_versions = merge_changes_by_aggregation(
            stored_versions, version_changes, ORDER_VERSIONS
        )
        excess_items = find_excess_lines(
            items,
            current_versions.selectExpr(
                "id AS order_id", "current_lines", "_sent AS decided"
            ),
        )
        stale_ids = scratch.stage(
            excess_items.filter("_sent IS NULL OR _sent < decided").select("id")
        )
        purge_writes = (
            []
            if stale_ids.isEmpty()
            else [Write("replace", ORDER_ITEMS, exclude_ids(items, stale_ids))]
        )
        store.commit(Write("amend", ORDER_VERSIONS, version_changes), *purge_writes)
    return bool(purge_writes)


def parse_pages(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Extract and parse the document of each distinct page. ``responses`` is used only as a lookup table."""
    return parse_documents(
        ensure_min_partitions(
            extraction.page_documents(ensure_min_partitions(pages), responses), pages
        )
    )


def build_page_writes(
    parsed: DataFrame, run_time: datetime, mode: UpsertMode, carry_owner: bool = False
) -> list[Write]:
    """Build the upserts and archive writes for the staged output of ``parse_pages``."""
    return [
        *build_upserts(parsed.filter("failure IS NULL"), run_time, mode, carry_owner),
        *build_page_archive_writes(parsed),
    ]


def build_page_archive_writes(parsed: DataFrame) -> list[Write]:
    """Build the writes that land extracted documents and quarantine rejected documents and pages with no document."""
    extracted = parsed.filter("failure IS NULL")
    return [
        *PAGE_DOCUMENT_ARCHIVE.land(extracted),
        PAGE_DOCUMENT_ARCHIVE.quarantine(extracted),
        Write("append", QUARANTINED_PAGES, extraction.find_pages_without_json(parsed)),
    ]


def collect_pages(
    pages: DataFrame,
    responses: DataFrame,
    store: Store,
    run_time: datetime,
    carry_owner: bool = False,
    mode: UpsertMode = "amend",
) -> DataFrame:
    """Ingest order detail pages: extract, land, parse, quarantine and upsert. Returns the outcome of each page."""
    if pages.isEmpty():
        return empty_table(store.spark, PAGE_REPORT)
    with ScratchDir(store.spark) as scratch:
        parsed = scratch.stage(parse_pages(pages, responses))
        report_write = Write(
            "replace", PAGE_REPORT, extraction.get_page_outcomes(parsed)
        )
        store.commit(
            *build_page_writes(parsed, run_time, mode, carry_owner), report_write
        )
    return store.read(PAGE_REPORT)


def reprocess_failed_pages(
    pages: DataFrame, store: Store, run_time: datetime
) -> DataFrame:
    """Run fallback extraction on the pages that saved no order in the latest ``collect_pages`` run.

    Returns the extraction method, order id and verdict for each page from which a document is recovered.
    """
    failed_pages = store.read(PAGE_REPORT).filter(
        "orders_saved = 0 AND outcome != 'bad_request'"
    )
    with ScratchDir(store.spark) as scratch:
        pages = scratch.stage(pages.join(failed_pages, "page_id", "left_semi"))
        parsed = stage(
            second_search.select_best_per_page(
                parse_documents(
                    second_search.rescued_documents(ensure_min_partitions(pages))
                )
            )
        )
    store.commit(
        *build_upserts(parsed, run_time, "amend"),
        *RECOVERED_DOCUMENT_ARCHIVE.land(parsed.filter("outcome != 'no_json'")),
        RECOVERED_DOCUMENT_ARCHIVE.quarantine(parsed),
    )
    return parsed.selectExpr(
        "doc_id AS page_id",
        "method",
        "IF(outcome = 'ok', order_id, NULL) AS order_id",
        "coalesce(verdict, outcome) AS verdict",
    )


def quarantine_pages(pages: DataFrame, responses: DataFrame, store: Store) -> bool:
    """Quarantine the HTML of pages that yield no document, without loading the other pages."""
    failed_pages = extraction.find_pages_without_json(
        extraction.page_documents(ensure_min_partitions(pages), responses)
    )
    with ScratchDir(store.spark) as scratch:
        return store.commit(
            Write("append", QUARANTINED_PAGES, scratch.stage(failed_pages))
        )
