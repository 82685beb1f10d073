"""Group each owner's captures into collection sessions separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame

from orderbarn.functions.dates import micros, bucket_index
from orderbarn.operators.frames import aggregate
from orderbarn.operators.intervals import join_intervals
from orderbarn.sources.feeds import union_feeds

_SESSION_COLUMNS = ["user_id", "started_at", "ended_at", "captures"]


def merge_sessions(
    sessions: DataFrame, captures: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge new captures into existing sessions. ``parts`` counts the existing sessions in each merged session.

    Captures in the same time bucket of width ``gap`` always share a session, so they are pre-aggregated before the
    shuffle. The input to an owner's task is then bounded by the time span covered, regardless of capture volume.
    """
    partial_sessions = aggregate(
        captures,
        ["user_id", f"{bucket_index('unix_micros(captured_at)', micros(gap))} AS slot"],
        "min(captured_at) AS started_at",
        "max(captured_at) AS ended_at",
        "count(*) AS captures",
    )
    window_seconds = (
        f"(unix_micros(ended_at) - unix_micros(started_at) + {micros(gap)}) * 0.000001"
    )
    merged = aggregate(
        union_feeds(sessions, partial_sessions),
        [
            "user_id",
            f"session_window(started_at, make_interval(0, 0, 0, 0, 0, 0, {window_seconds}))",
        ],
        "min(started_at) AS started_at",
        "max(ended_at) AS ended_at",
        "sum(captures) AS captures",
        "count(jobs) AS parts",
        "nvl(sum(jobs), 0) AS jobs_of_parts",
    )
    return merged.drop("session_window")


def count_jobs(
    merged: DataFrame, new_captures: DataFrame, old_captures: DataFrame
) -> DataFrame:
    """Add the exact count of distinct ``jobs`` to the staged output of ``merge_sessions``.

    A session that was only extended is counted incrementally, so ``old_captures`` only needs the earlier captures of
    the jobs in ``new_captures``. A session that merges several existing ones is recounted and needs all its captures.
    """
    captures = new_captures.selectExpr("*", "true AS is_new").unionByName(
        old_captures.selectExpr("*", "false AS is_new")
    )
    captures = captures.filter("job_id IS NOT NULL").select(
        "user_id", "job_id", "captured_at", "is_new"
    )
    time_exprs = (
        "unix_micros(captured_at)",
        "unix_micros(started_at)",
        "unix_micros(ended_at) + 1",
    )
    session_captures = join_intervals(captures, merged, ["user_id"], *time_exprs)
    by_job = aggregate(
        session_captures,
        [*_SESSION_COLUMNS, "job_id"],
        "bigint(bool_and(is_new OR parts > 1)) AS jobs",
    )
    base_counts = merged.selectExpr(
        *_SESSION_COLUMNS, "IF(parts > 1, 0, jobs_of_parts) AS jobs"
    )
    return aggregate(
        union_feeds(base_counts, by_job), _SESSION_COLUMNS, "sum(jobs) AS jobs"
    )
