"""Streaming load of detail pages whose API responses are still arriving.

A base page requests the order keys in its URL and its first order link, and matches usable responses from the same job.
Either side may arrive first. A response is loaded in the first batch in which both are available, and is never loaded
if no page requests it. A page that is still unmatched once both feeds have advanced ``patience`` past its capture time
falls back to its embedded JSON, or is quarantined. Pages without order keys do so immediately.

Late data is never dropped: a response that arrives after its page has fallen back is still loaded, and the most recently
captured value wins. Pages and responses are matched through one state row per key, never joined pairwise. Pending rows
are written once, to tables from which a batch reads only the hash buckets of its keys and the newly expired time range.
"""

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderbarn.functions.dates import micros
from orderbarn.operators import extraction
from orderbarn.operators.cells import (
    sort_by_hash_bucket,
    in_cells_of,
    define_bucketed_table,
)
from orderbarn.operators.documents import parse_documents, filter_usable_documents
from orderbarn.operators.frames import aggregate, join_aggregate, ensure_min_partitions
from orderbarn.plans import loading
from orderbarn.schemas import (
    DETAIL_PAGES,
    ENVELOPE,
    ORDER_DOCUMENTS,
    TEXT,
    Table,
    columns_of_type,
)
from orderbarn.sources.feeds import union_feeds
from orderbarn.sources.files import ScratchDir
from orderbarn.sources.store import Store, Write, sorted_replacement
from orderbarn.streaming.event_time import end_of_input_stream
from orderbarn.streaming.pairing import ALLOWED_LATENESS
from orderbarn.streaming.sinks import (
    Progress,
    write_stream_to_store,
    build_checkpointed_writer,
)

# Each row records that a job's order key was either requested by a page (``is_question``) or received a response.
LOOKUPS = define_bucketed_table(
    "order_lookups", {"lookup": TEXT, "is_question": "boolean"}
)
BUFFERED_RESPONSES = define_bucketed_table(
    "held_responses", {"lookup": TEXT, **ORDER_DOCUMENTS.columns}
)
PENDING_PAGES = Table(
    "waiting_pages",
    {
        "page_id": "bigint",
        **ENVELOPE,
        **columns_of_type(TEXT, "url", "method", "json_text", "failure", "html"),
        "lookups": "array<string>",
    },
    sorted_by=("captured_at",),
)

_STREAM_NAME = "live_pages"
_MIN_MICROS = -(2**60)


def collect_live_pages(
    pages: DataFrame,
    responses: DataFrame,
    root: str,
    run_time: datetime | None = None,
    interval: str | None = None,
    has_ended: bool = False,
    patience: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Upsert orders from incoming pages, preferring their matching responses, and archive the documents used.

    Unless a response is later than ``patience``, neither arrival order nor duplicate rows affect the result. If
    ``has_ended`` is set, no more input is expected, and from then on unmatched pages fall back immediately.
    """
    events = union_feeds(
        pages.selectExpr(*DETAIL_PAGES.columns, "'pages' AS feed"),
        responses.selectExpr(*ORDER_DOCUMENTS.columns, "'responses' AS feed"),
        end_of_input_stream(
            pages.sparkSession, root, _STREAM_NAME, has_ended
        ).selectExpr("*", "'end' AS feed"),
    )
    return write_stream_to_store(
        build_checkpointed_writer(events, root, _STREAM_NAME, interval),
        root,
        partial(_plan_batch_writes, patience, run_time),
    )


def waiting_pages(store: Store) -> DataFrame:
    """Return the distinct pages that have no matching response yet and have not expired."""
    *_, watermark = store.progress(_STREAM_NAME) or [_MIN_MICROS]
    pages = (
        store.read(PENDING_PAGES)
        .filter(f"captured_at > timestamp_micros({watermark})")
        .distinct()
    )
    return _get_unmatched_pages(pages, store.read(LOOKUPS).filter("NOT is_question"))


def held_responses(store: Store) -> DataFrame:
    """Return the distinct usable responses that no page has requested yet."""
    requested_keys = store.read(LOOKUPS).filter("is_question").select("lookup")
    return join_aggregate(
        store.read(BUFFERED_RESPONSES).distinct(),
        requested_keys,
        ["lookup"],
        "left_anti",
    )


def prune_resolved_state(store: Store) -> bool:
    """Remove resolved pages and responses from the stream's state tables, without affecting later results.

    Returns whether the store has any such tables. Raises ``ConcurrentCommitError`` if a batch commits concurrently.
    """
    retained = {
        LOOKUPS: store.read(LOOKUPS),
        PENDING_PAGES: waiting_pages(store),
        BUFFERED_RESPONSES: held_responses(store),
    }
    return store.commit(
        *(
            sorted_replacement(table, df)
            for table, df in retained.items()
            if store.has(table)
        )
    )


def _plan_batch_writes(
    patience: timedelta,
    run_time: datetime | None,
    batch: DataFrame,
    store: Store,
    scratch: ScratchDir,
) -> Iterator[Write | Progress]:
    *max_times, previous_watermark = store.progress(_STREAM_NAME) or [_MIN_MICROS] * 3
    max_times = list(map(max, max_times, _max_capture_times(batch)))
    watermark = max(previous_watermark, min(max_times) - micros(patience))
    yield Progress(_STREAM_NAME, [*max_times, watermark])

    is_expired = f"captured_at <= timestamp_micros({watermark})"
    expired_pages = store.read(PENDING_PAGES).filter(
        f"captured_at > timestamp_micros({previous_watermark}) AND {is_expired}"
    )
    captures = scratch.stage(
        union_feeds(*_parse_batch(ensure_min_partitions(batch)), expired_pages)
    )
    pages = captures.filter("page_id IS NOT NULL").select(*PENDING_PAGES.columns)
    responses = captures.filter("doc_id IS NOT NULL").select(
        "lookup", *ORDER_DOCUMENTS.columns
    )

    states = scratch.stage(
        _get_lookup_states(_explode_lookups(pages), responses, store.read(LOOKUPS))
    )
    first_seen_expr = "stack(2, true, is_asked > was_asked, false, is_answered > was_answered) AS (is_question, is_first)"
    yield Write(
        "add",
        LOOKUPS,
        sort_by_hash_bucket(
            states.selectExpr("lookup", first_seen_expr).filter("is_first"), "lookup"
        ),
    )

    def filter_by_lookup_state(df: DataFrame, condition: str) -> DataFrame:
        return join_aggregate(
            df, states.filter(condition).select("lookup"), ["lookup"], "left_semi"
        )

    unmatched_pages = _get_unmatched_pages(pages, states.filter("is_answered"))
    needs_fallback = f"size(lookups) = 0 OR {is_expired}"
    yield Write(
        "add",
        PENDING_PAGES,
        unmatched_pages.filter(f"NOT ({needs_fallback})").sortWithinPartitions(
            "captured_at"
        ),
    )
    yield Write(
        "add",
        BUFFERED_RESPONSES,
        sort_by_hash_bucket(
            filter_by_lookup_state(responses, "NOT is_asked"), "lookup"
        ),
    )

    is_newly_matched = "is_asked AND NOT was_asked AND was_answered"
    buffered_matches = filter_by_lookup_state(
        in_cells_of(
            store.read(BUFFERED_RESPONSES), states.filter(is_newly_matched), "lookup"
        ),
        is_newly_matched,
    )
    matched_responses = (
        filter_by_lookup_state(responses, "is_asked")
        .unionByName(buffered_matches)
        .select(*ORDER_DOCUMENTS.columns)
    )
    documents = union_feeds(
        extraction.to_page_documents(unmatched_pages.filter(needs_fallback)),
        matched_responses,
    )
    parsed = scratch.stage(parse_documents(documents.distinct()))
    from_pages = parsed.filter("method IS NOT NULL")
    from_responses = parsed.filter("method IS NULL")
    yield from loading.build_upserts(
        parsed.filter("failure IS NULL"), run_time or datetime.now(UTC), "amend"
    )
    yield from loading.build_page_archive_writes(from_pages)
    yield from (
        *loading.RESPONSE_ARCHIVE.land(from_responses),
        loading.RESPONSE_ARCHIVE.quarantine(from_responses),
    )


def _max_capture_times(batch: DataFrame) -> tuple[int, int]:
    """Return the batch's latest capture time for the page feed and the response feed, in epoch microseconds."""
    time_exprs = (
        f"unix_micros(IF(feed IN ('{feed}', 'end'), captured_at, NULL))"
        for feed in ("pages", "responses")
    )
    return batch.selectExpr(
        *(f"nvl(max({time_expr}), {_MIN_MICROS})" for time_expr in time_exprs)
    ).first()


def _parse_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch into parsed pages with their requested ``lookups`` and usable responses with their ``lookup`` key."""

    def build_lookup_key(order_key: str) -> str:
        """Build the composite key expression, null if either part is null. The length prefix prevents collisions."""
        return f"concat(length(job_id), ':', job_id, {order_key})"

    pages = extraction.search_pages(
        batch.filter("feed = 'pages'").select(*DETAIL_PAGES.columns)
    )
    lookups_expr = f"nvl(array_compact(transform(order_keys, named -> {build_lookup_key('named')})), array()) AS lookups"
    responses = batch.filter("feed = 'responses'").selectExpr(
        *ORDER_DOCUMENTS.columns, f"{build_lookup_key('order_key')} AS lookup"
    )
    return pages.selectExpr(
        "* EXCEPT (order_keys)", lookups_expr
    ), filter_usable_documents(responses.filter("lookup IS NOT NULL"))


def _explode_lookups(pages: DataFrame) -> DataFrame:
    return pages.selectExpr("page_id", "explode(lookups) AS lookup")


def _get_unmatched_pages(pages: DataFrame, response_keys: DataFrame) -> DataFrame:
    matched = join_aggregate(
        _explode_lookups(pages), response_keys.select("lookup"), ["lookup"], "left_semi"
    )
    return join_aggregate(
        pages, matched.select("page_id").distinct(), ["page_id"], "left_anti"
    )


def _get_lookup_states(
    requests: DataFrame, responses: DataFrame, lookup_log: DataFrame
) -> DataFrame:
    """For each lookup key in a batch, flag whether it has a request and a response, both before and after the batch."""
    incoming = requests.selectExpr("lookup", "true AS is_question").union(
        responses.selectExpr("lookup", "false")
    )
    existing = in_cells_of(lookup_log, incoming, "lookup").join(
        incoming.select("lookup").distinct(), "lookup", "left_semi"
    )
    return aggregate(
        incoming.selectExpr("*", "false AS is_earlier").unionByName(
            existing.selectExpr("*", "true AS is_earlier")
        ),
        ["lookup"],
        "bool_or(is_question AND is_earlier) AS was_asked",
        "bool_or(NOT is_question AND is_earlier) AS was_answered",
        "bool_or(is_question) AS is_asked",
        "bool_or(NOT is_question) AS is_answered",
    )
