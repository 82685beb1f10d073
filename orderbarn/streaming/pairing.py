"""Match base pages to their API responses while collection runs are in progress.

A page matches a usable response if both have the same job and order key and were captured within five minutes of each
other. Either side may arrive first, and the other may be arbitrarily late.

One stream reads the pages and response bodies once and extracts ``PAIRING_KEYS``. A second self-joins those keys in a
stream-stream outer join, which evicts rows after the watermark delay (``patience``) and then emits unmatched pages.
Rows that arrive even later are matched against the persisted keys for their time range. The watermark delay therefore
bounds the state size without affecting the results.
"""

from collections.abc import Iterator
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderbarn.functions.dates import micros, bucket_index
from orderbarn.operators.documents import filter_usable_documents
from orderbarn.operators.extraction import extract_order_keys
from orderbarn.schemas import INSTANT, TEXT, Table, columns_of_type
from orderbarn.sources.feeds import read_stream, read_table, union_feeds
from orderbarn.sources.files import ScratchDir
from orderbarn.sources.store import Store, Write
from orderbarn.streaming.event_time import end_of_input_stream
from orderbarn.streaming.sinks import (
    Progress,
    write_stream_to_feed,
    write_stream_to_store,
    build_checkpointed_writer,
    state_partitioned,
    deduplicate_within_batches,
)

MAX_GAP = timedelta(minutes=5)
ALLOWED_LATENESS = timedelta(days=11)

_JOIN_KEY_COLUMNS = columns_of_type(TEXT, "job_id", "order_key")
_PAGE_COLUMNS = {"page_id": "bigint", **_JOIN_KEY_COLUMNS, "captured_at": INSTANT}
PAIRING_KEYS = Table(
    "pairing_keys",
    {
        "is_page": "boolean",
        "capture_id": "bigint",
        **_JOIN_KEY_COLUMNS,
        "captured_at": INSTANT,
    },
)
PAIRS = Table(
    "page_responses",
    {
        **columns_of_type("bigint", "page_id", "doc_id"),
        **_PAGE_COLUMNS,
        "response_at": INSTANT,
    },
    ("page_id", "doc_id"),
)
UNMATCHED_PAGES = Table("unanswered_pages", _PAGE_COLUMNS, ("page_id",))

_HAS_JOIN_KEYS = "job_id IS NOT NULL AND order_key IS NOT NULL"


def pair_responses(
    pages: DataFrame,
    responses: DataFrame,
    root: str,
    interval: str | None = None,
    has_ended: bool = False,
    patience: timedelta = ALLOWED_LATENESS,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Write each pair to ``PAIRS`` as soon as both sides arrive, and each timed-out page once to ``UNMATCHED_PAGES``.

    Set ``has_ended`` when no more input is expected, to flush pending pages. The watermark delay ``patience`` must not
    change between restarts.
    """
    spark = pages.sparkSession
    end_markers = end_of_input_stream(spark, root, PAIRS.name, has_ended)
    extracted_keys = union_feeds(
        extract_order_keys(pages).selectExpr(
            "*", "true AS is_page", "page_id AS capture_id"
        ),
        filter_usable_documents(responses.filter(_HAS_JOIN_KEYS)).selectExpr(
            "*", "false AS is_page", "doc_id AS capture_id"
        ),
        end_markers.selectExpr(
            "*",
            "'' AS job_id",
            "'' AS order_key",
            "explode(array(true, false)) AS is_page",
        ),
    )
    extracted_keys = deduplicate_within_batches(
        extracted_keys.select(*PAIRING_KEYS.columns), ["is_page", "capture_id"]
    )
    keys_query = write_stream_to_feed(extracted_keys, root, PAIRING_KEYS, interval)
    keys = read_stream(spark, f"{root}/{PAIRING_KEYS.name}", PAIRING_KEYS)
    events = union_feeds(
        _join_pages_to_responses(keys, keys, "left_outer", patience), keys
    )
    with state_partitioned(spark, state_partitions):
        return [
            keys_query,
            write_stream_to_store(
                build_checkpointed_writer(events, root, PAIRS.name, interval),
                root,
                partial(_plan_batch_writes, patience),
            ),
        ]


def read_pairs(store: Store) -> DataFrame:
    """Return all pairs, plus timed-out pages that are still unmatched, with null response columns."""
    pairs = store.read(PAIRS)
    return union_feeds(
        pairs, store.read(UNMATCHED_PAGES).join(pairs, "page_id", "left_anti")
    )


def _plan_batch_writes(
    patience: timedelta, batch: DataFrame, store: Store, scratch: ScratchDir
) -> Iterator[Write | Progress]:
    """Plan the writes for a micro-batch, which contains both the join output and the newly arrived keys."""
    batch = scratch.stage(batch)
    new_keys = batch.filter("is_page IS NOT NULL").select(*PAIRING_KEYS.columns)
    joined = batch.filter("page_id IS NOT NULL")
    previous_max_times = store.progress(PAIRS.name) or [0, 0]
    # Upper bound on the join's watermark. A row near it may match one that has already been evicted from state.
    watermark_bound = max(min(previous_max_times) - micros(patience), 0)
    is_late = f"captured_at <= timestamp_micros({watermark_bound + micros(MAX_GAP)})"
    event_time = "unix_micros(captured_at)"
    *batch_max_times, lookup_start, lookup_end = new_keys.selectExpr(
        *(
            f"nvl(max({event_time}) FILTER (WHERE {side}), 0)"
            for side in ("is_page", "NOT is_page")
        ),
        f"min({event_time}) FILTER (WHERE {is_late}) - {micros(MAX_GAP)}",
        f"max({event_time}) FILTER (WHERE {is_late}) + {micros(MAX_GAP)}",
    ).first()
    yield Progress(PAIRS.name, list(map(max, previous_max_times, batch_max_times)))

    pairs = joined.filter("doc_id IS NOT NULL").select(*PAIRS.columns)
    if lookup_start is not None:
        stored_keys = read_table(
            store.spark, f"{store.root}/{PAIRING_KEYS.name}", PAIRING_KEYS
        )
        late_keys = new_keys.filter(is_late)
        candidates = stored_keys.filter(
            f"captured_at >= timestamp_micros({lookup_start}) AND captured_at <= timestamp_micros({lookup_end})"
        )
        late_pairs = _join_pages_to_responses(late_keys, candidates, "inner").union(
            _join_pages_to_responses(candidates, late_keys, "inner")
        )
        pairs = scratch.stage(pairs.union(late_pairs.dropna()).distinct())
    yield Write("append", PAIRS, pairs)

    skipped_pages = new_keys.filter(
        f"is_page AND (NOT ({_HAS_JOIN_KEYS}) OR captured_at <= timestamp_micros({watermark_bound}))"
    )
    unmatched_candidates = union_feeds(
        joined.filter("doc_id IS NULL"),
        skipped_pages.withColumnRenamed("capture_id", "page_id"),
    )
    unmatched = store.unknown_rows(
        replace(PAIRS, key=UNMATCHED_PAGES.key),
        unmatched_candidates.filter("page_id IS NOT NULL").select(*_PAGE_COLUMNS),
    )
    if unmatched is not None:
        yield Write(
            "append",
            UNMATCHED_PAGES,
            scratch.stage(unmatched.distinct().join(pairs, "page_id", "left_anti")),
        )


def _join_pages_to_responses(
    pages: DataFrame, responses: DataFrame, how: str, patience: timedelta | None = None
) -> DataFrame:
    """Join the page rows of one ``PAIRING_KEYS`` DataFrame to the response rows of another.

    Pass ``patience`` as the watermark delay for streaming inputs. The join key includes a time bucket to avoid skew
    from keys that are fetched all day.
    """

    def prepare_join_side(
        keys: DataFrame, time_column: str, bucket_expr: str
    ) -> DataFrame:
        keys = keys.filter(_HAS_JOIN_KEYS).selectExpr(
            "capture_id", *_JOIN_KEY_COLUMNS, f"captured_at AS {time_column}"
        )
        if patience is not None:
            keys = keys.withWatermark(
                time_column, f"{micros(patience) // 1000} milliseconds"
            )
            keys = keys.dropDuplicatesWithinWatermark(["capture_id"])
        return keys.selectExpr("*", f"{bucket_expr} AS slot")

    def build_bucket_expr(time_column: str, shift: int = 0) -> str:
        return bucket_index(
            f"unix_micros({time_column}) + {shift * micros(MAX_GAP)}",
            2 * micros(MAX_GAP),
        )

    page_keys = prepare_join_side(
        pages.filter("is_page"), "captured_at", build_bucket_expr("captured_at")
    )
    response_buckets = f"explode(array({build_bucket_expr('response_at', -1)}, {build_bucket_expr('response_at', 1)}))"
    response_keys = prepare_join_side(
        responses.filter("NOT is_page"), "response_at", response_buckets
    )
    keys_match = " AND ".join(
        f"page.{column} = response.{column}" for column in (*_JOIN_KEY_COLUMNS, "slot")
    )
    gap = f"INTERVAL {MAX_GAP.seconds} SECONDS"
    join_condition = F.expr(
        f"{keys_match} AND response_at >= captured_at - {gap} AND response_at <= captured_at + {gap}"
    )
    return (
        page_keys.alias("page")
        .join(response_keys.alias("response"), join_condition, how)
        .select(
            "page.capture_id",
            "response.capture_id",
            "page.job_id",
            "page.order_key",
            "captured_at",
            "response_at",
        )
        .toDF(*PAIRS.columns)
    )
