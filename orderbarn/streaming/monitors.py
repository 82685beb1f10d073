"""Streaming jobs that monitor collection runs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderbarn.functions.dates import utc_day
from orderbarn.functions.urls import is_login_redirect
from orderbarn.operators.cells import (
    sort_by_hash_bucket,
    in_cells_of,
    define_bucketed_table,
)
from orderbarn.operators.frames import aggregate, join_aggregate
from orderbarn.operators.merge import as_changes
from orderbarn.operators.requests import job_status
from orderbarn.schemas import AUDIT_TIMES, COUNT, INSTANT, TEXT, Table, columns_of_type
from orderbarn.sources.feeds import union_feeds
from orderbarn.sources.files import ScratchDir
from orderbarn.sources.store import Store, Write
from orderbarn.streaming.sinks import (
    deduplicate_stream,
    write_stream_to_store,
    build_checkpointed_writer,
    state_partitioned,
)

# Each row is either a request (``feed`` is null) or a capture from the named feed.
JOB_EVENTS = define_bucketed_table(
    "job_events",
    {
        **columns_of_type(TEXT, "job_id", "feed"),
        "capture_id": "bigint",
        **columns_of_type(INSTANT, "requested_at", "captured_at"),
    },
)
JOB_STATUS = Table(
    "job_status",
    {
        "job_id": TEXT,
        "captures": COUNT,
        "first_capture": INSTANT,
        "status": TEXT,
        **AUDIT_TIMES,
    },
    ("job_id",),
)

DAILY_COUNT_COLUMNS = {
    "platform": TEXT,
    "capture_day": "date",
    **columns_of_type(COUNT, "pages", "redirects", "owners_affected"),
}
DAILY_REDIRECTS = Table(
    "daily_login_redirects", {"id": TEXT, **DAILY_COUNT_COLUMNS, **AUDIT_TIMES}, ("id",)
)


def track_job_status(
    requests: DataFrame,
    pages: DataFrame,
    documents: DataFrame,
    root: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``JOB_STATUS``, which tracks whether each single-order run's capture is on time, late or still missing.

    A capture may arrive long before or after its request, so both are logged in a narrow table. Each batch reads
    only the hash buckets of its job ids, and updates only those jobs.
    """
    events = union_feeds(
        requests.filter("run_kind = 'generic'").select("job_id", "requested_at"),
        pages.selectExpr(
            "page_id AS capture_id", "'pages' AS feed", "job_id", "captured_at"
        ),
        documents.selectExpr(
            "doc_id AS capture_id", "'documents' AS feed", "job_id", "captured_at"
        ),
    ).filter("job_id IS NOT NULL")

    def plan_writes(batch: DataFrame, store: Store, scratch: ScratchDir) -> list[Write]:
        event_log = in_cells_of(store.read(JOB_EVENTS), batch, "job_id").selectExpr(
            "*", "true AS is_logged"
        )
        existing = join_aggregate(
            event_log, batch.select("job_id").distinct(), ["job_id"], "left_semi"
        )
        job_events = scratch.stage(
            aggregate(
                union_feeds(batch, existing),
                batch.columns,
                "count(is_logged) = 0 AS is_new",
            )
        )
        request_events = job_events.filter("feed IS NULL")
        capture_events = job_events.filter("feed IS NOT NULL")
        status = job_status(
            request_events.select("job_id", "requested_at"),
            capture_events.select("job_id", "captured_at"),
        )
        # A job's capture count never decreases, so it serves as the sequence number for status updates.
        changes = as_changes(
            status, JOB_STATUS, "requested_at", "captures", datetime.now(UTC)
        )
        return [
            Write("amend", JOB_STATUS, scratch.stage(changes)),
            Write(
                "add",
                JOB_EVENTS,
                sort_by_hash_bucket(job_events.filter("is_new"), "job_id"),
            ),
        ]

    return write_stream_to_store(
        build_checkpointed_writer(events, root, JOB_STATUS.name, interval),
        root,
        plan_writes,
    )


def track_login_redirects(
    pages: DataFrame,
    root: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain ``DAILY_REDIRECTS``, which counts list captures redirected to a login page by an expired session.

    Each page produces one event, and an owner's first redirect of the day produces another. Both are counted in
    streaming state, so a batch reads no tables and writes only the days that it changes.
    """
    is_redirect = is_login_redirect("url")
    stacked = pages.selectExpr(
        "lower(platform) AS platform",
        f"{utc_day('captured_at')} AS capture_day",
        f"{is_redirect} AS is_redirect",
        "stack(2, page_id, NULL, NULL, user_id) AS (page_id, owner)",
    )
    events = stacked.filter("page_id IS NOT NULL OR (is_redirect AND owner != '')")
    running_counts = aggregate(
        deduplicate_stream(events, ["platform", "capture_day", "page_id", "owner"]),
        ["platform", "capture_day"],
        "count(page_id) AS pages",
        "count_if(is_redirect) - count(owner) AS redirects",
        "count(owner) AS owners_affected",
    )

    def plan_writes(
        batch: DataFrame, _store: Store, scratch: ScratchDir
    ) -> list[Write]:
        daily_counts = scratch.stage(
            batch.selectExpr("to_json(struct(capture_day, platform)) AS id", "*")
        )
        # A day's page count never decreases, so it serves as the sequence number for updates to that day's row.
        changes = as_changes(
            daily_counts,
            DAILY_REDIRECTS,
            "timestamp_micros(0)",
            "pages",
            datetime.now(UTC),
        )
        return [Write("amend", DAILY_REDIRECTS, changes)]

    with state_partitioned(pages.sparkSession, state_partitions):
        return write_stream_to_store(
            build_checkpointed_writer(
                running_counts, root, DAILY_REDIRECTS.name, interval
            ).outputMode("update"),
            root,
            plan_writes,
        )
