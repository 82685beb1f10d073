"""Following each owner's collection sessions live.

In a stream's own state, a session would show only once it has closed, and a capture behind the watermark would be lost.
So the written table is the state: each batch merges its captures with the sessions that they can reach, and writes only
the revisions. A late capture that joins two sessions takes both back.

The stream itself remembers when each job was first seen. That tells a batch how far back it has to read to count jobs
exactly, so an owner who never pauses does not make it read their whole history.
"""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderbarn.functions.dates import micros
from orderbarn.operators.differences import compute_row_deltas, materialise_deltas
from orderbarn.operators.frames import aggregate, join_aggregate
from orderbarn.operators.sessions import count_jobs, merge_sessions
from orderbarn.schemas import (
    COUNT,
    DETAIL_PAGES,
    INSTANT,
    LIST_PAGES,
    ORDER_DOCUMENTS,
    TEXT,
    Table,
    columns_of_type,
)
from orderbarn.sources.feeds import union_feeds
from orderbarn.sources.files import ScratchDir
from orderbarn.sources.store import Store, Write
from orderbarn.streaming.sinks import (
    write_stream_to_store,
    build_checkpointed_writer,
    state_partitioned,
)

LONGEST_PAUSE = timedelta(minutes=30)

CAPTURES = Table(
    "session_captures",
    {
        "capture_id": "bigint",
        **columns_of_type(TEXT, "feed", "user_id", "job_id"),
        "captured_at": INSTANT,
    },
    ("capture_id", "feed"),
    sorted_by=("captured_at",),
)
SESSIONS = Table(
    "collection_sessions",
    {
        "user_id": TEXT,
        **columns_of_type(INSTANT, "started_at", "ended_at"),
        **columns_of_type(COUNT, "captures", "jobs", "copies"),
    },
    sorted_by=("ended_at",),
)


def track_sessions(
    detail_pages: DataFrame,
    list_pages: DataFrame,
    responses: DataFrame,
    root: str,
    interval: str | None = None,
    pause: timedelta = LONGEST_PAUSE,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep ``SESSIONS`` current. A capture begins a session if it comes more than ``pause`` after the one before."""
    feeds = {
        DETAIL_PAGES: detail_pages,
        LIST_PAGES: list_pages,
        ORDER_DOCUMENTS: responses,
    }
    fields = "nullif(user_id, '') AS user_id", "job_id", "captured_at"
    captures = union_feeds(
        *(
            rows.selectExpr(f"{feed.key[0]} capture_id", f"'{feed.name}' feed", *fields)
            for feed, rows in feeds.items()
        )
    )
    first_seen = aggregate(
        captures.filter("job_id IS NOT NULL"),
        ["user_id", "job_id"],
        "min(captured_at) captured_at",
    )

    def plan(batch: DataFrame, store: Store, scratch: ScratchDir) -> Iterator[Write]:
        batch = scratch.stage(batch)
        if (
            new := store.unknown_rows(CAPTURES, batch.filter("feed IS NOT NULL"))
        ) is None:
            return
        new = scratch.stage(new.distinct())
        since, until = batch.selectExpr(
            "min(unix_micros(captured_at))", "max(unix_micros(captured_at))"
        ).first()
        first = f"timestamp_micros({since - micros(pause)})"
        last = f"timestamp_micros({until + micros(pause)})"
        in_reach = read_sessions(store).filter(
            f"ended_at >= {first} AND started_at <= {last}"
        )
        before = join_aggregate(
            in_reach, new.select("user_id").distinct(), ["user_id"], "left_semi"
        )
        merged = scratch.stage(merge_sessions(before, new, pause))
        (since,) = merged.selectExpr(
            f"least({since}, min(IF(parts > 1, unix_micros(started_at), NULL)))"
        ).first()
        after = count_jobs(
            merged,
            new,
            store.read(CAPTURES).filter(f"captured_at >= timestamp_micros({since})"),
        )
        yield Write("add", SESSIONS, compute_row_deltas(before, after))
        yield Write("add", CAPTURES, new)

    writer = build_checkpointed_writer(
        union_feeds(captures, first_seen), root, SESSIONS.name, interval
    ).outputMode("update")
    with state_partitioned(responses.sparkSession, state_partitions):
        return write_stream_to_store(writer, root, plan)


def read_sessions(store: Store) -> DataFrame:
    """Every session as it stands, open ones included."""
    return materialise_deltas(store.read(SESSIONS))
