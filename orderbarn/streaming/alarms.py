"""Alarms for shops with a high collection failure rate over a sliding 24-hour window.

An attempt is *late* if one that arrived before it in the same feed was captured more than 72 hours after it. Spark's
watermark advances only between batches and silently drops such rows, so a first stream classifies each attempt and
stores the late ones separately. A second stream counts the on-time attempts in event-time windows, in append mode: each
window is emitted once, when both feeds have advanced 72 hours past its end, and is then evicted from state.

The second stream must not read a partial batch from the first, so they run sequentially. Run the job from a scheduler.
"""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from orderbarn.functions.dates import micros
from orderbarn.operators.frames import aggregate
from orderbarn.operators.sequences import with_running_aggregates
from orderbarn.plans import watching
from orderbarn.schemas import (
    COUNT,
    DETAIL_PAGES,
    INSTANT,
    LIST_PAGES,
    TEXT,
    Table,
    columns_of_type,
)
from orderbarn.sources.feeds import empty_table, read_stream, read_table, union_feeds
from orderbarn.sources.files import Folder, ScratchDir
from orderbarn.sources.store import Store, Write
from orderbarn.streaming.event_time import (
    end_of_input_stream,
    from_event_time,
    to_event_time,
)
from orderbarn.streaming.sinks import (
    Progress,
    write_stream_to_feed,
    write_stream_to_store,
    build_checkpointed_writer,
    state_partitioned,
)

ALLOWED_LATENESS = timedelta(hours=72)
WINDOW, SLIDE = "24 hours", "6 hours"
ALARM_CONDITION = "failures >= 2 AND 2 * failures >= attempts"

_SOURCES = (DETAIL_PAGES.name, LIST_PAGES.name)
_SHOP_WINDOW_COLUMNS = {
    **columns_of_type(TEXT, "user_id", "platform"),
    "window_start": INSTANT,
}
_ATTEMPT_KEY = watching.RUN_LOG.key
CLASSIFIED_ATTEMPTS = Table(
    "judged_attempts",
    {"page_id": "bigint", "source": TEXT, "captured_at": INSTANT},
    _ATTEMPT_KEY,
)
ON_TIME_ATTEMPTS = Table("timely_attempts", watching.RUN_LOG.columns)
LATE_ATTEMPTS = Table("late_attempts", watching.RUN_LOG.columns, _ATTEMPT_KEY)
CLOSED_WINDOWS = Table(
    "failure_windows",
    {
        **_SHOP_WINDOW_COLUMNS,
        **columns_of_type(COUNT, "attempts", "failures"),
        "alarm": "boolean",
    },
)


def monitor_failures(
    detail_pages: DataFrame,
    list_pages: DataFrame,
    responses: DataFrame,
    root: str,
    has_ended: bool = False,
    state_partitions: int | None = None,
) -> None:
    """Process all available pages from both streams; ``responses`` is a static lookup table.

    Closed windows are written to the ``CLOSED_WINDOWS.name`` feed under ``root``, which a notifier can consume. If
    ``has_ended`` is set, all windows are closed permanently.
    """
    spark = responses.sparkSession
    feeds = (
        pages.withColumn("source", F.lit(name))
        for name, pages in zip(_SOURCES, (detail_pages, list_pages))
    )
    writer = build_checkpointed_writer(
        union_feeds(*feeds), root, CLASSIFIED_ATTEMPTS.name, interval=None
    )
    write_stream_to_store(
        writer, root, partial(_classify_attempts, responses)
    ).awaitTermination()

    if not Folder(spark, root).has(ON_TIME_ATTEMPTS.name):
        return
    end_of_input = end_of_input_stream(spark, root, CLOSED_WINDOWS.name, has_ended)
    on_time = read_stream(spark, f"{root}/{ON_TIME_ATTEMPTS.name}", ON_TIME_ATTEMPTS)

    def build_watermarked_stream(source: str) -> DataFrame:
        """Watermark one source's attempts. The extra second keeps an attempt exactly 72 hours behind on time."""
        attempts = _with_event_time(
            union_feeds(on_time.filter(F.col("source") == source), end_of_input)
        )
        return attempts.withWatermark(
            "event_time", f"{ALLOWED_LATENESS.total_seconds() + 1:.0f} seconds"
        )

    # Deduplicate, because a classification batch that is replayed after a failure appends its attempts twice.
    attempts = union_feeds(
        *map(build_watermarked_stream, _SOURCES)
    ).dropDuplicatesWithinWatermark(list(_ATTEMPT_KEY))
    counts = _group_by_window(attempts).agg(
        F.expr("count(*) AS attempts"), F.expr("count_if(outcome != 'saved') failures")
    )
    closed = counts.selectExpr(
        "*",
        f"{from_event_time('window.start')} AS window_start",
        f"{ALARM_CONDITION} AS alarm",
    )
    with state_partitioned(spark, state_partitions):
        write_stream_to_feed(closed, root, CLOSED_WINDOWS, interval=None)


def read_windows(store: Store) -> DataFrame:
    """Read the windows that are closed or contain a late attempt, each with its ``late_attempts`` count."""
    closed = empty_table(store.spark, CLOSED_WINDOWS)
    if Folder(store.spark, store.root).has(CLOSED_WINDOWS.name):
        closed = read_table(
            store.spark, f"{store.root}/{CLOSED_WINDOWS.name}", CLOSED_WINDOWS
        )
    late_counts = _group_by_window(_with_event_time(store.read(LATE_ATTEMPTS))).agg(
        F.expr("count(*) AS late_attempts")
    )
    return aggregate(
        union_feeds(
            closed,
            late_counts.selectExpr(
                "*", f"{from_event_time('window.start')} AS window_start"
            ),
        ),
        list(_SHOP_WINDOW_COLUMNS),
        *(
            f"nvl(sum({column}), 0) AS {column}"
            for column in ("attempts", "failures", "late_attempts")
        ),
        "nvl(bool_or(alarm), false) AS alarm",
    )


def _classify_attempts(
    responses: DataFrame, batch: DataFrame, store: Store, scratch: ScratchDir
) -> Iterator[Write | Progress]:
    detail_pages, list_pages = (
        batch.filter(F.col("source") == source).drop("source") for source in _SOURCES
    )
    attempts = store.unknown_rows(
        CLASSIFIED_ATTEMPTS,
        scratch.stage(watching.attempts(detail_pages, responses, list_pages)),
    )
    if attempts is None:
        return
    max_times, time_expr = (
        store.progress(CLASSIFIED_ATTEMPTS.name) or {},
        "unix_micros(captured_at)",
    )
    previous_max_cases = " ".join(
        f"WHEN '{source}' THEN {max_times.get(source, 'NULL')}" for source in _SOURCES
    )
    lag = f"greatest(newest_before, CASE source {previous_max_cases} END) - {time_expr}"
    with_running_max = with_running_aggregates(
        attempts, "source", ["page_id"], scratch, newest_before=("max", time_expr)
    )
    is_late = f"nvl({lag}, 0) > {micros(ALLOWED_LATENESS)} AS is_late"
    classified = scratch.stage(
        with_running_max.selectExpr(*watching.RUN_LOG.columns, is_late)
    )

    classified.filter("NOT is_late").drop("is_late").write.mode("append").parquet(
        f"{store.root}/{ON_TIME_ATTEMPTS.name}"
    )
    for source, batch_max in aggregate(
        classified, ["source"], f"max({time_expr})"
    ).collect():
        max_times = {
            **max_times,
            source: max(batch_max, max_times.get(source, batch_max)),
        }
    yield Write("add", CLASSIFIED_ATTEMPTS, classified)
    yield Write("add", LATE_ATTEMPTS, classified.filter("is_late"))
    yield Progress(CLASSIFIED_ATTEMPTS.name, max_times)


def _with_event_time(attempts: DataFrame) -> DataFrame:
    return attempts.selectExpr("*", f"{to_event_time('captured_at')} AS event_time")


def _group_by_window(attempts: DataFrame) -> GroupedData:
    return attempts.groupBy(
        "user_id", "platform", F.window("event_time", WINDOW, SLIDE)
    )
