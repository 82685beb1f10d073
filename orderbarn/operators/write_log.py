"""Replay writes to customers, orders and line items as one ordered log, enforcing row-level security policies.

Writes are ordered by timestamp, then parents before children, then by write id, and each sees the effects of earlier
writes. Child writes never affect a parent, so each table is replayed separately, per id, against the complete history
of its parent table. Cascades are applied once, at the end.

A write's outcome is 'inserted', 'updated' or 'deleted', or a rejection reason: 'invalid' (bad op or id), 'missing',
'duplicate', 'denied' (the caller cannot see the old or the new row), 'overflow', 'unknown_parent' or 'incomplete'.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbarn.functions.amounts import out_of_range
from orderbarn.functions.dates import timestamp_literal
from orderbarn.operators.frames import aggregate, join_aggregate
from orderbarn.operators.line_states import judge_line_events
from orderbarn.operators.merge import sequence_expr, column_sequence_expr, with_history
from orderbarn.operators.replay import (
    ABSENT,
    IS_VALID,
    OWNERLESS,
    present_state_expr,
    replay_writes,
)
from orderbarn.operators.sequences import with_running_aggregates
from orderbarn.operators.writes import UPSERT_RULES
from orderbarn.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PARENTS,
    STORED_TABLES,
    Table,
    value_columns,
)
from orderbarn.sources.feeds import union_feeds
from orderbarn.sources.files import stage
from orderbarn.vocabulary import DEFAULT_STATUS, STORE_UNIT

Tables = Mapping[Table, DataFrame]

_IS_APPLIED = "outcome IN ('inserted', 'updated', 'deleted')"
# Default values that replace nulls on insert.
_DEFAULTS = {
    "status": f"'{DEFAULT_STATUS}'",
    "unit": f"'{STORE_UNIT}'",
    "quantity": "1",
    **dict.fromkeys(ORDERS.amounts, "0"),
}


def evaluate_writes(writes: Tables, stored_tables: Tables) -> dict[Table, DataFrame]:
    """Return each table's deduplicated writes with their sequence key (``turn``) and ``outcome``."""
    prepared = {table: _prepare_writes(writes[table], table) for table in STORED_TABLES}
    customers = stage(replay_writes(prepared[CUSTOMERS], stored_tables[CUSTOMERS]))
    order_writes = _with_parent_state(
        prepared[ORDERS], "customer_id", customers, stored_tables[CUSTOMERS]
    )
    validation_error = F.expr(
        f"coalesce(fault, IF(parent = '{ABSENT}', 'unknown_parent', NULL))"
    )
    orders = stage(
        replay_writes(
            order_writes.withColumn("fault", validation_error), stored_tables[ORDERS]
        )
    )
    lines = stage(_replay_lines(prepared[ORDER_ITEMS], orders, stored_tables))
    return {CUSTOMERS: customers, ORDERS: orders, ORDER_ITEMS: lines}


def apply_writes(
    evaluated: Tables, stored_tables: Tables, run_time: datetime
) -> dict[Table, DataFrame]:
    """Apply the accepted writes and delete cascades, and return all three tables with their history columns."""
    tables = {
        table: _apply_table_writes(
            evaluated[table], stored_tables[table], table, run_time
        )
        for table in STORED_TABLES
    }
    for child, (column, parent) in PARENTS.items():
        deletes = aggregate(
            evaluated[parent].filter("outcome = 'deleted'"),
            [f"id AS {column}"],
            "max(turn) AS deleted",
        )
        is_orphaned = "coalesce(deleted > linked, deleted IS NOT NULL) AS is_cut_off"
        tables[child] = join_aggregate(tables[child], deletes, [column]).selectExpr(
            "*", is_orphaned
        )
    orphan_values = {"customer_id": "NULL", "updated_at": timestamp_literal(run_time)}
    updates = {
        name: F.expr(f"IF(is_cut_off, {value}, {name})")
        for name, value in orphan_values.items()
    }
    customers, orders, lines = tables.values()
    return {
        CUSTOMERS: customers,
        ORDERS: orders.withColumns(updates),
        ORDER_ITEMS: lines.filter("NOT is_cut_off"),
    }


def get_rejected_writes(evaluated: DataFrame) -> DataFrame:
    """Return the evaluated writes that were not applied, with their rejection ``reason``."""
    return evaluated.filter(f"NOT {_IS_APPLIED}").withColumnRenamed("outcome", "reason")


def get_final_deletes(evaluated: DataFrame) -> DataFrame:
    """Return the applied deletes whose id was not reinserted later."""
    latest = aggregate(
        evaluated.filter(_IS_APPLIED),
        ["id"],
        "max(struct(sent_at, write_id, outcome)) AS last",
    )
    return latest.filter("last.outcome = 'deleted'").select(
        "id", "last.sent_at", "last.write_id"
    )


def _prepare_writes(writes: DataFrame, table: Table) -> DataFrame:
    return writes.distinct().selectExpr(
        "*",
        f"struct(sent_at, {STORED_TABLES.index(table)} AS rank, write_id) AS turn",
        " AND ".join(f"{column} IS NOT NULL" for column in UPSERT_RULES[table].needed)
        + " AS is_complete",
        f"IF({out_of_range(*table.amounts)}, 'overflow', NULL) AS fault",
    )


def _get_parent_transitions(parent_log: DataFrame, column: str) -> DataFrame:
    """Return each parent insert, delete or owner change with the new state and, for deletes, the write id."""
    changes = parent_log.filter("state != state_after")
    deleted_by_expr = "IF(outcome = 'deleted', write_id, NULL) AS deleted_by"
    return changes.selectExpr(
        f"id AS {column}", "turn", "state_after AS parent", deleted_by_expr
    )


def _with_parent_state(
    rows: DataFrame, column: str, parent_log: DataFrame, stored_parents: DataFrame
) -> DataFrame:
    """Add the ``parent`` state and its latest delete's write id as of each row's ``turn``, joining on ``column``."""
    transitions = _get_parent_transitions(parent_log, column).selectExpr(
        column, "turn", "struct(turn, parent, deleted_by) AS news"
    )
    events = union_feeds(rows.filter(f"{column} IS NOT NULL"), transitions)
    delete_expr = "IF(news.deleted_by IS NULL, NULL, news)"
    history = with_running_aggregates(
        events, column, ["turn"], latest=("max", "news"), deletion=("max", delete_expr)
    )
    initial_states = stored_parents.selectExpr(
        f"id AS {column}", f"{present_state_expr('user_id')} AS initial"
    )
    parent_exprs = (
        f"coalesce(latest.parent, initial, '{ABSENT}') AS parent",
        "deletion.deleted_by",
    )
    enriched = (
        history.filter("news IS NULL")
        .join(initial_states, column, "left")
        .selectExpr(*rows.columns, *parent_exprs)
    )
    return union_feeds(enriched, rows.filter(f"{column} IS NULL"))


def _replay_lines(
    writes: DataFrame, orders: DataFrame, stored_tables: Tables
) -> DataFrame:
    """Replay line item writes against the history of every order that each line may belong to.

    An outcome depends on the line's parent order at the time of the write. For each candidate order, the line gets
    either all of the order's transitions or its state as of each line write, whichever produces fewer rows.
    """
    line_writes = stage(
        _with_parent_state(
            writes.filter(IS_VALID), "order_id", orders, stored_tables[ORDERS]
        )
    )
    stored_lines = stored_tables[ORDER_ITEMS].join(
        line_writes.select("id").distinct(), "id", "left_semi"
    )
    order_states = stored_tables[ORDERS].selectExpr(
        "id AS order_id", f"{present_state_expr('user_id')} AS state"
    )
    lines_with_state = stored_lines.join(order_states, "order_id", "left")
    initial_states = stage(
        lines_with_state.selectExpr(
            "id", "order_id", f"nvl(state, '{ABSENT}') AS parent", "true AS is_stored"
        )
    )

    transitions = _get_parent_transitions(orders, "order_id")
    candidate_pairs = (
        union_feeds(line_writes, initial_states).select("id", "order_id").distinct()
    )
    transition_counts = join_aggregate(
        candidate_pairs,
        aggregate(transitions, ["order_id"], "count(*) AS news"),
        ["order_id"],
        "inner",
    )
    event_counts = stage(
        join_aggregate(
            transition_counts,
            aggregate(line_writes, ["id"], "count(*) AS writes"),
            ["id"],
        )
    )
    transition_events = (
        event_counts.filter("news <= writes")
        .select("id", "order_id")
        .join(transitions, "order_id")
    )
    lookup_keys = (
        event_counts.filter("news > writes")
        .select("id", "order_id")
        .join(line_writes.select("id", "turn"), "id")
    )
    as_of_states = _with_parent_state(
        lookup_keys, "order_id", orders, stored_tables[ORDERS]
    )

    events = union_feeds(
        line_writes.withColumn("caller_state", F.expr(present_state_expr("caller_id"))),
        initial_states,
        transition_events,
        as_of_states,
    )
    invalid = writes.filter(f"NOT {IS_VALID}").selectExpr("*", "'invalid' AS outcome")
    return union_feeds(judge_line_events(events), invalid).select(
        *writes.columns, "outcome"
    )


def _apply_table_writes(
    evaluated: DataFrame, stored_rows: DataFrame, table: Table, run_time: datetime
) -> DataFrame:
    """Apply one table's accepted writes. ``linked`` is the sequence key at which a row's foreign key was last set."""
    columns = value_columns(table)
    applied = evaluated.filter(_IS_APPLIED)
    changes = applied.selectExpr(
        "id",
        "turn",
        "outcome",
        *(
            f"nvl({name}, IF(outcome = 'inserted', {_DEFAULTS.get(name, 'NULL')}, NULL)) AS {name}"
            for name in columns
        ),
        f"IF(outcome = 'inserted', {timestamp_literal(run_time)}, NULL) AS created_at",
        f"{sequence_expr('sent_at', 'write_id')} AS _sent",
    )
    affected_ids = applied.select("id").distinct()

    def latest_version_expr(name: str, sequence: str) -> str:
        """Pick a column's latest version. Inserts set even null fields; stored rows have no ``turn``, so sort first."""
        version = f"struct(turn, {name} AS value, {sequence} AS sent)"
        return f"max(IF({name} IS NOT NULL OR outcome = 'inserted', {version}, NULL)) AS {name}"

    latest = aggregate(
        union_feeds(changes, stored_rows.join(affected_ids, "id", "left_semi")),
        ["id"],
        *(latest_version_expr(name, column_sequence_expr(name)) for name in columns),
        *(latest_version_expr(name, "_sent") for name in ("created_at", "outcome")),
    )
    column_types = with_history(table).columns
    upserted = latest.filter("outcome.value != 'deleted'").selectExpr(
        "id",
        *(
            f"CAST({name}.value AS {column_types[name]}) AS {name}"
            for name in (*columns, "created_at")
        ),
        f"{timestamp_literal(run_time)} AS updated_at",
        "outcome.sent AS _sent",
        f"struct({', '.join(f'nullif({name}.sent, outcome.sent) AS {name}' for name in columns)}) AS _sent_earlier",
        *([f"{PARENTS[table][0]}.turn AS linked"] if table in PARENTS else []),
    )
    return union_feeds(stored_rows.join(affected_ids, "id", "left_anti"), upserted)
