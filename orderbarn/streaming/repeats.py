"""Suppress duplicate collection requests sent within minutes of each other, so they do not start a second run.

Spark's ``dropDuplicatesWithinWatermark`` is unsuitable: it does not report the rows it drops, and key eviction depends
on batch boundaries. Instead, each batch goes through ``operators.throttling``, and state is kept in the small
``RECENT_RUNS`` table, which is updated in the same commit as the decisions.
"""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderbarn.functions.dates import micros
from orderbarn.operators.frames import aggregate
from orderbarn.operators.requests import route_requests
from orderbarn.operators.throttling import throttle
from orderbarn.schemas import INSTANT, TEXT, Table
from orderbarn.sources.files import ScratchDir
from orderbarn.sources.store import Store, Write
from orderbarn.streaming.sinks import write_stream_to_store, build_checkpointed_writer

SUPPRESSION_WINDOW = timedelta(minutes=15)

DECISIONS = Table(
    "request_decisions",
    {
        "job_id": TEXT,
        "requested_at": INSTANT,
        "suppressed": "boolean",
        "run_job_id": TEXT,
    },
    ("job_id",),
    sorted_by=("requested_at",),
)
RECENT_RUNS = Table(
    "recent_runs", {"key": "binary", "leader": "struct<micros: bigint, job_id: string>"}
)


def suppress_duplicate_requests(
    requests: DataFrame,
    root: str,
    interval: str | None = None,
    window: timedelta = SUPPRESSION_WINDOW,
) -> StreamingQuery:
    """Write one row to ``DECISIONS`` per accepted request: whether it is ``suppressed`` and which run serves it.

    The deduplication key is the route, platform, owner and, except for list requests, the target. A request is
    suppressed if another with the same key started a run at most ``window`` earlier. Batches are expected in event-time
    order; an out-of-order request still gets a decision, but existing decisions are never revised.
    """
    dedup_key = "to_json(struct(route, platform, user_id, IF(route = 'list', NULL, target_url) AS target))"
    routed = route_requests(requests, "target_url", "requested_at").filter("accepted")
    keyed = routed.selectExpr(
        "job_id", "requested_at", f"unhex(sha2({dedup_key}, 256)) AS key"
    )

    def plan_writes(
        batch: DataFrame, store: Store, scratch: ScratchDir
    ) -> Iterator[Write]:
        if (new_requests := store.unknown_rows(DECISIONS, batch)) is None:
            return
        events = new_requests.distinct().selectExpr(
            "*", "struct(unix_micros(requested_at) AS micros, job_id) AS event"
        )
        recent_runs = store.read(RECENT_RUNS)
        events = scratch.stage(events.join(recent_runs, "key", "left"))
        has_recent_run = (
            f"nvl(event.micros - leader.micros BETWEEN 0 AND {micros(window)}, false)"
        )
        throttled = throttle(
            events.filter(f"NOT {has_recent_run}").drop("leader"), window, scratch
        )
        decisions = scratch.stage(events.filter(has_recent_run).unionByName(throttled))
        if (
            max_event_time := decisions.selectExpr("max(event.micros)").first()[0]
        ) is None:
            return
        yield Write(
            "add",
            DECISIONS,
            decisions.selectExpr(
                "*", "leader != event suppressed", "leader.job_id run_job_id"
            ),
        )
        runs = recent_runs.union(decisions.select("key", "leader")).filter(
            f"leader.micros >= {max_event_time - micros(window)}"
        )
        yield Write(
            "replace", RECENT_RUNS, aggregate(runs, ["key"], "max(leader) AS leader")
        )

    return write_stream_to_store(
        build_checkpointed_writer(keyed, root, DECISIONS.name, interval),
        root,
        plan_writes,
    )
