"""Jobs that modify stored rows directly: upserts, deletes and backfills."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbarn.functions.dates import timestamp_literal
from orderbarn.operators import visibility, write_log
from orderbarn.operators.deletions import (
    TOMBSTONE_TABLES,
    drop_children,
    build_tombstones,
    unlink_children,
)
from orderbarn.operators.frames import aggregate
from orderbarn.operators.merge import as_changes, merge_changes
from orderbarn.operators.owners import infer_owners
from orderbarn.operators.writes import (
    validate_upserts,
    build_upsert_changes,
    with_validation_errors,
    exclude_ids,
)
from orderbarn.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PARENTS,
    STORED_TABLES,
    TEXT,
    WRITE_FEEDS,
    Table,
)
from orderbarn.sources.feeds import union_feeds
from orderbarn.sources.files import ScratchDir, stage
from orderbarn.sources.store import Store, UpsertMode, Write

# Maps each stored table to the table that holds its rejected writes.
REJECTED_WRITES = {
    table: Table(f"rejected_{feed.name}", {**feed.columns, "reason": TEXT}, feed.key)
    for table, feed in WRITE_FEEDS.items()
}
_WRITE_FEED_COLUMNS = {
    name: dtype for feed in WRITE_FEEDS.values() for name, dtype in feed.columns.items()
}
VALIDATED_INSERTS = Table(
    "screened_inserts",
    {"table_name": TEXT, **_WRITE_FEED_COLUMNS, "verdict": TEXT, "accepted": "boolean"},
    partitioned_by=("accepted",),
)


def build_upsert_writes(
    validated: DataFrame, table: Table, run_time: datetime, mode: UpsertMode
) -> tuple[Write, Write]:
    """Build one write that upserts the valid rows and another that records the rejected rows."""
    return (
        Write(mode, table, build_upsert_changes(validated, table, run_time)),
        Write("append", REJECTED_WRITES[table], validated.filter("reason IS NOT NULL")),
    )


def apply_upserts(
    writes: DataFrame,
    table: Table,
    store: Store,
    run_time: datetime,
    mode: UpsertMode = "amend",
) -> bool:
    """Merge the valid upserts in ``writes`` into a stored table, and record the rejected ones with their reason."""
    with ScratchDir(store.spark) as scratch:
        validated = scratch.stage(validate_upserts(writes, table, store.read_stored()))
        return store.commit(*build_upsert_writes(validated, table, run_time, mode))


def apply_deletes(
    writes: DataFrame,
    table: Table,
    store: Store,
    run_time: datetime,
    mode: UpsertMode = "amend",
) -> bool:
    """Apply the deletes in ``writes``. Returns False if none of them matches a stored row.

    Deleting an order cascades to its line items. Deleting a customer sets ``customer_id`` to null on their orders.
    Unknown ids have no effect, even on rows that reference them. ``amend`` only writes tombstones, which hide the rows
    from readers until ``compact`` removes them; ``merge`` also rewrites the tables immediately.
    """
    deletes = writes.filter("op = 'delete'").join(store.read(table), "id", "left_semi")
    with ScratchDir(store.spark) as scratch:
        tombstones = scratch.stage(
            _prepare_tombstones(
                deletes, table, store.read_for_rewrite(table), store, run_time
            )
        )
        rewrites = (
            _build_delete_rewrites(
                tombstones, table, store.read_for_rewrite(table), store
            )
            if mode == "merge"
            else []
        )
        return not tombstones.isEmpty() and store.commit(
            Write("add", TOMBSTONE_TABLES[table.name], tombstones), *rewrites
        )


def _prepare_tombstones(
    deletes: DataFrame, table: Table, rows: DataFrame, store: Store, run_time: datetime
) -> DataFrame:
    versions = rows.select("id", "_sent")
    for child, (foreign_key, parent) in PARENTS.items():
        if parent is table:
            versions = versions.union(
                store.read_versions(child).select(foreign_key, "_sent")
            )
    return build_tombstones(deletes, versions.filter("_sent IS NOT NULL"), run_time)


def _build_delete_rewrites(
    tombstones: DataFrame, table: Table, rows: DataFrame, store: Store
) -> list[Write]:
    """Build the writes that remove the deleted rows and propagate the deletes to the child table."""
    tables = {table: exclude_ids(rows, tombstones)}
    if table is CUSTOMERS:
        tables[ORDERS] = unlink_children(
            store.read_for_rewrite(ORDERS), tombstones, "customer_id"
        )
    if table is ORDERS:
        tables[ORDER_ITEMS] = drop_children(
            store.read_for_rewrite(ORDER_ITEMS), tombstones, "order_id"
        )
    return [Write("replace", *replacement) for replacement in tables.items()]


def apply_permitted_writes(
    writes: Mapping[Table, DataFrame], store: Store, run_time: datetime
) -> DataFrame:
    """Apply writes to all three tables in the order they were sent, subject to the row-level security policies.

    A single commit updates the tables and records every rejected write with its reason. Returns the number of
    distinct writes per table and outcome. See ``operators.write_log`` for the rules.
    """
    stored_tables = {table: store.read_for_rewrite(table) for table in STORED_TABLES}
    evaluated = write_log.evaluate_writes(writes, stored_tables)
    updated_tables = write_log.apply_writes(evaluated, stored_tables, run_time)
    pending_writes = []
    for table, log in evaluated.items():
        tombstones = build_tombstones(
            write_log.get_final_deletes(log),
            stored_tables[table].select("id", "_sent"),
            run_time,
        )
        pending_writes += [
            Write("replace", table, updated_tables[table]),
            Write("add", TOMBSTONE_TABLES[table.name], tombstones),
            Write("append", REJECTED_WRITES[table], write_log.get_rejected_writes(log)),
        ]
    logs = (
        log.selectExpr(f"'{table.name}' AS table_name", "outcome")
        for table, log in evaluated.items()
    )
    if not (outcomes := union_feeds(*logs)).isEmpty():
        store.commit(*pending_writes)
    return aggregate(outcomes, ["table_name", "outcome"], "count(*) AS writes")


def apply_permitted_changes(
    writes: DataFrame, table: Table, store: Store, run_time: datetime
) -> bool:
    """Apply the updates and deletes that row-level security allows, and record the rejected ones with their reason.

    Each write is evaluated against the store as it was before the batch. Updates set only the fields they provide,
    and a delete takes precedence over an update to the same row.
    """
    stored_tables = store.read_stored()
    evaluated = with_validation_errors(
        visibility.authorise_changes(writes, table, stored_tables), table, stored_tables
    )
    with ScratchDir(store.spark) as scratch:
        evaluated = scratch.stage(
            evaluated.selectExpr(
                "*", "coalesce(nullif(verdict, 'allowed'), fault) AS reason"
            )
        )
        updates = as_changes(
            evaluated.filter("reason IS NULL AND op = 'update'"),
            table,
            "sent_at",
            "write_id",
            run_time,
        )
        updated = merge_changes(store.read_for_rewrite(table), updates, table)
        deletes = evaluated.filter("reason IS NULL AND op = 'delete'")
        tombstones = scratch.stage(
            _prepare_tombstones(deletes, table, updated, store, run_time)
        )
        return not evaluated.isEmpty() and store.commit(
            *_build_delete_rewrites(tombstones, table, updated, store),
            Write("add", TOMBSTONE_TABLES[table.name], tombstones),
            Write(
                "append", REJECTED_WRITES[table], evaluated.filter("reason IS NOT NULL")
            ),
        )


def validate_inserts(
    writes: Mapping[Table, DataFrame], store: Store
) -> tuple[DataFrame, DataFrame]:
    """Split each table's inserts and upserts into accepted and rejected writes, based on the caller's permissions.

    The two outputs are written as separate partitions, retain every input field, and together cover the whole input.
    """
    evaluated = visibility.authorise_inserts(writes, store.read(ORDERS))
    store.commit(
        Write(
            "replace",
            VALIDATED_INSERTS,
            evaluated.selectExpr("*", "verdict = 'accepted' AS accepted"),
        )
    )
    validated = store.read(VALIDATED_INSERTS)
    return validated.filter("accepted").drop("accepted"), validated.filter(
        "NOT accepted"
    ).drop("accepted")


def backfill_customer_owners(store: Store, run_time: datetime) -> DataFrame:
    """Backfill each customer's owner and platform where their orders agree. Returns the outcome for each customer."""
    inferred = stage(
        infer_owners(store.read_for_rewrite(CUSTOMERS), store.read(ORDERS))
    )
    updated_at = F.expr(f"IF(is_repaired, {timestamp_literal(run_time)}, updated_at)")
    store.commit(
        Write("replace", CUSTOMERS, inferred.withColumn("updated_at", updated_at))
    )
    return inferred.select("id", "user_id", "platform", "owner_count", "outcome")
