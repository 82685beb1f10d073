"""Report orders with overdue payments, even when no further documents arrive for them.

One stream parses the documents once into the narrow ``ORDER_FETCHES`` feed. A second tracks the time of each order's
first unpaid fetch in a streaming aggregation and emits the order whenever it receives a document. Only these updated
orders are reprocessed, starting from that fetch, and their reports revised. An open unpaid period that is not yet due
is stored in ``PENDING_PAYMENTS`` and reported by the batch that advances past its ``due_at``.

The state holds no history, so documents may be arbitrarily late and an order may have any number of them. The current
event time is the latest capture time across all orders.
"""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderbarn.operators.differences import compute_row_deltas, materialise_deltas
from orderbarn.operators.documents import parse_documents
from orderbarn.operators.frames import aggregate
from orderbarn.operators.versions import (
    PAYMENT_TERM,
    extract_payment_snapshots,
    find_unpaid_periods,
)
from orderbarn.schemas import AMOUNT, COUNT, INSTANT, TEXT, Table, columns_of_type
from orderbarn.sources.feeds import read_stream, read_table
from orderbarn.sources.files import ScratchDir
from orderbarn.sources.store import Store, Write
from orderbarn.streaming.sinks import (
    Progress,
    write_stream_to_feed,
    write_stream_to_store,
    build_checkpointed_writer,
    state_partitioned,
)
from orderbarn.vocabulary import UNPAID

_ORDER_COLUMNS = {
    **columns_of_type(TEXT, "user_id", "platform"),
    "total_amount": AMOUNT,
}
ORDER_FETCHES = Table(
    "order_fetches",
    {
        "doc_id": "bigint",
        "captured_at": INSTANT,
        **columns_of_type(TEXT, "order_id", "status"),
        **_ORDER_COLUMNS,
    },
)
OVERDUE_PAYMENTS = Table(
    "overdue_payments",
    {
        "order_id": TEXT,
        **columns_of_type(INSTANT, "unpaid_since", "due_at"),
        **_ORDER_COLUMNS,
        "ended_at": INSTANT,
        "next_status": TEXT,
        "copies": COUNT,
    },
    sorted_by=("unpaid_since",),
)
# Deltas for unpaid periods that were open but not yet due. Rows are no longer read once their due time has passed.
PENDING_PAYMENTS = Table(
    "awaited_payments", OVERDUE_PAYMENTS.columns, sorted_by=("due_at",)
)


def monitor_payments(
    documents: DataFrame,
    root: str,
    interval: str | None = None,
    term: timedelta = PAYMENT_TERM,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Maintain ``OVERDUE_PAYMENTS``: all unpaid periods longer than ``term``, whether open or closed."""
    spark = documents.sparkSession
    parse_query = write_stream_to_feed(
        extract_payment_snapshots(parse_documents(documents)),
        root,
        ORDER_FETCHES,
        interval,
    )

    fetches = read_stream(spark, f"{root}/{ORDER_FETCHES.name}", ORDER_FETCHES).filter(
        "order_id IS NOT NULL"
    )
    updated_orders = aggregate(
        fetches,
        ["order_id"],
        f"min(IF(status = '{UNPAID}', captured_at, NULL)) AS first_unpaid",
    )
    writer = build_checkpointed_writer(
        updated_orders, root, PENDING_PAYMENTS.name, interval
    ).outputMode("update")
    with state_partitioned(spark, state_partitions):
        return [
            parse_query,
            write_stream_to_store(writer, root, partial(_plan_payment_updates, term)),
        ]


def read_overdue(store: Store) -> DataFrame:
    """Return the current overdue reports, excluding any retracted because of a late document."""
    return materialise_deltas(store.read(OVERDUE_PAYMENTS))


def _plan_payment_updates(
    term: timedelta, woken: DataFrame, store: Store, scratch: ScratchDir
) -> Iterator[Write | Progress]:
    woken = scratch.stage(woken.filter("first_unpaid IS NOT NULL"))
    fetches = read_table(
        store.spark, f"{store.root}/{ORDER_FETCHES.name}", ORDER_FETCHES
    )
    recent_fetches = fetches
    pending = materialise_deltas(store.read(PENDING_PAYMENTS))
    if (previous_max_time := store.progress(OVERDUE_PAYMENTS.name)) is not None:
        recent_fetches = fetches.filter(
            f"captured_at >= timestamp_micros({previous_max_time})"
        )
        pending = pending.filter(f"due_at >= timestamp_micros({previous_max_time})")
    if (
        max_event_time := recent_fetches.selectExpr(
            "max(unix_micros(captured_at))"
        ).first()[0]
    ) is None:
        return
    yield Progress(OVERDUE_PAYMENTS.name, max_event_time)
    is_overdue = f"nvl(ended_at, timestamp_micros({max_event_time})) > due_at"
    timed_out = pending.filter(is_overdue).join(woken, "order_id", "left_anti")
    if (
        earliest_unpaid := woken.selectExpr("min(unix_micros(first_unpaid))").first()[0]
    ) is None:
        if not timed_out.isEmpty():
            yield Write(
                "add", OVERDUE_PAYMENTS, timed_out.selectExpr("*", "1L AS copies")
            )
        return
    since = f"timestamp_micros({earliest_unpaid})"
    unpaid_periods = find_unpaid_periods(
        fetches.filter(f"captured_at >= {since}").join(woken, "order_id", "left_semi"),
        term,
        scratch,
    )
    unpaid_periods = scratch.stage(unpaid_periods)
    reported = (
        read_overdue(store)
        .filter(f"unpaid_since >= {since}")
        .join(woken, "order_id", "left_semi")
    )
    yield Write(
        "add",
        OVERDUE_PAYMENTS,
        compute_row_deltas(
            reported, unpaid_periods.filter(is_overdue).unionByName(timed_out)
        ),
    )
    not_yet_due = unpaid_periods.filter(f"ended_at IS NULL AND NOT ({is_overdue})")
    yield Write(
        "add",
        PENDING_PAYMENTS,
        compute_row_deltas(pending.join(woken, "order_id", "left_semi"), not_yet_due),
    )
