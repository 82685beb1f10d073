"""Jobs that incrementally maintain the ``ORDER_SUMMARY`` table as orders and line items change.

The summary is backed by three narrow, hash-bucketed state tables (see ``operators.cells``). An incremental update reads
only the buckets for the batch's ids and appends only deltas; it does not read the base tables.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from orderbarn.operators import summary_updates
from orderbarn.operators.cells import (
    sort_by_hash_bucket,
    in_cells_of,
    define_bucketed_table,
    with_hash_bucket,
)
from orderbarn.operators.dashboard import SHOP_KEYS, order_summary
from orderbarn.operators.deletions import TOMBSTONE_TABLES
from orderbarn.operators.merge import project_changes, project_table, with_history
from orderbarn.operators.writes import validate_upserts
from orderbarn.plans.editing import build_upsert_writes
from orderbarn.plans.serving import ORDER_SUMMARY
from orderbarn.schemas import (
    AUDIT_TIMES,
    COUNT,
    ORDER_ITEMS,
    ORDERS,
    TEXT,
    TOTAL,
    Table,
    columns_of_type,
)
from orderbarn.sources.feeds import empty_table, union_feeds
from orderbarn.sources.files import ScratchDir, stage
from orderbarn.sources.store import Store, Write, sorted_replacement

# The columns that the summary depends on.
_ORDERS = project_table(ORDERS, *SHOP_KEYS, "customer_id", "total_amount")
_ITEMS = project_table(ORDER_ITEMS, "order_id", "quantity")


def _version_columns(table: Table) -> Mapping[str, str]:
    return {
        name: dtype
        for name, dtype in with_history(table).columns.items()
        if name not in AUDIT_TIMES
    }


LINE_VERSIONS = define_bucketed_table("summary_lines", _version_columns(_ITEMS))
# Each row is either an order version or a delta to the order's line count and quantity.
ORDER_FIGURES = define_bucketed_table(
    "summary_orders", {**_version_columns(_ORDERS), "lines": COUNT, "quantity": TOTAL}
)
CUSTOMER_ORDERS = define_bucketed_table(
    "summary_customers",
    {**columns_of_type(TEXT, *SHOP_KEYS, "customer_id"), "orders": COUNT},
)


def publish_summary(store: Store) -> None:
    """Fully rebuild the summary if it is missing or another job has changed orders or lines since it was written."""
    last_change = max(
        map(store.written_in, (ORDERS, ORDER_ITEMS, *TOMBSTONE_TABLES.values()))
    )
    if (
        store.has(ORDER_FIGURES)
        and min(map(store.written_in, (ORDER_SUMMARY, ORDER_FIGURES))) >= last_change
    ):
        return
    orders = store.read_for_rewrite(_ORDERS)
    items = store.read_for_rewrite(_ITEMS)
    store.commit(
        Write("replace", ORDER_SUMMARY, order_summary(orders, items)),
        sorted_replacement(LINE_VERSIONS, with_hash_bucket(items, "id")),
        sorted_replacement(
            ORDER_FIGURES,
            with_hash_bucket(
                union_feeds(orders, summary_updates.compute_line_totals(items)), "id"
            ),
        ),
        sorted_replacement(
            CUSTOMER_ORDERS,
            with_hash_bucket(
                summary_updates.count_customer_orders(orders), "customer_id"
            ),
        ),
    )


class SummaryUpdate:
    """An incremental summary update computed from order and line item changes.

    The summary must already be up to date (see ``publish_summary``). ``shops`` holds the shops whose metrics change.
    """

    def __init__(
        self,
        store: Store,
        scratch: ScratchDir,
        order_changes: DataFrame,
        item_changes: DataFrame | None = None,
    ):
        self._summary = store.read(ORDER_SUMMARY)
        self._lines = empty_table(store.spark, with_history(_ITEMS))
        self._orders = store.after_deletes(
            _ORDERS, project_changes(order_changes, _ORDERS)
        )
        if item_changes is not None:
            self._lines = store.after_deletes(
                _ITEMS, project_changes(item_changes, _ITEMS)
            )
            prior_state = in_cells_of(store.read(LINE_VERSIONS), self._lines, "id")
            self._orders = union_feeds(
                self._orders,
                scratch.stage(
                    summary_updates.compute_line_deltas(prior_state, self._lines)
                ),
            )
        prior_state = in_cells_of(store.read(ORDER_FIGURES), self._orders, "id")
        self._customers = scratch.stage(
            summary_updates.compute_customer_deltas(prior_state, self._orders)
        )
        changed_customers = self._customers.filter(
            "orders != 0 AND customer_id IS NOT NULL"
        )
        prior_state = in_cells_of(
            store.read(CUSTOMER_ORDERS), changed_customers, "customer_id"
        )
        self.shops = summary_updates.compute_shop_changes(
            self._summary, self._customers, prior_state
        )

    def writes(self) -> list[Write]:
        """Return the summary and state table writes. Commit them together with the source changes."""
        return [
            Write(
                "replace",
                ORDER_SUMMARY,
                summary_updates.apply_changes(self._summary, self.shops),
            ),
            Write("add", LINE_VERSIONS, sort_by_hash_bucket(self._lines, "id")),
            Write("add", ORDER_FIGURES, sort_by_hash_bucket(self._orders, "id")),
            Write(
                "add",
                CUSTOMER_ORDERS,
                sort_by_hash_bucket(
                    self._customers.filter("orders != 0"), "customer_id"
                ),
            ),
        ]


def upsert_orders(writes: DataFrame, store: Store, run_time: datetime) -> DataFrame:
    """Apply order upserts and update the summary in the same commit. Returns the shops that changed."""
    publish_summary(store)
    with ScratchDir(store.spark) as scratch:
        validated = scratch.stage(validate_upserts(writes, ORDERS, store.read_stored()))
        upsert, rejects = build_upsert_writes(validated, ORDERS, run_time, "amend")
        update = SummaryUpdate(store, scratch, upsert.rows)
        update.shops = stage(update.shops)
        if not validated.isEmpty():
            store.commit(upsert, rejects, *update.writes())
    return update.shops
