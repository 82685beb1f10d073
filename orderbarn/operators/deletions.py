"""Tombstones for deleted ids, which prevent late or replayed batches from restoring deleted rows.

A tombstone supersedes everything sent up to its timestamp: the row itself, the line items of a deleted order, and
references to a deleted customer. A change sent after the tombstone recreates the row from scratch.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbarn.functions.dates import timestamp_literal
from orderbarn.operators.frames import aggregate, join_aggregate
from orderbarn.operators.merge import SEQUENCE_TYPE, sequence_expr, column_sequence_expr
from orderbarn.schemas import INSTANT, STORED_TABLES, TEXT, Table

# Keyed by stored table name.
TOMBSTONE_TABLES = {
    table.name: Table(
        f"deleted_{table.name}",
        {"id": TEXT, "sent": SEQUENCE_TYPE, "deleted_at": INSTANT},
        ("id",),
    )
    for table in STORED_TABLES
}


def build_tombstones(
    deletes: DataFrame, affected: DataFrame, run_time: datetime
) -> DataFrame:
    """Build one tombstone per deleted id, sequenced no earlier than that id's ``affected`` rows (``id``, ``_sent``)."""
    delete_sequences = deletes.selectExpr(
        "id", f"{sequence_expr('sent_at', 'write_id')} AS _sent"
    )
    all_sequences = delete_sequences.unionByName(
        affected.join(delete_sequences.select("id").distinct(), "id", "left_semi")
    )
    return aggregate(
        all_sequences,
        ["id"],
        "max(_sent) AS sent",
        f"{timestamp_literal(run_time)} AS deleted_at",
    )


def drop_deleted(rows: DataFrame, deletions: DataFrame) -> DataFrame:
    """Drop rows or changes sent at or before the latest tombstone for their id."""
    return (
        _with_tombstone(rows, deletions, "id")
        .filter("deletion IS NULL OR _sent > deletion.sent")
        .drop("deletion")
    )


def drop_children(rows: DataFrame, deletions: DataFrame, column: str) -> DataFrame:
    """Cascade deletes: drop rows whose foreign key ``column`` references a parent deleted since that value was sent."""
    return (
        _with_tombstone(rows, deletions, column)
        .filter(f"NOT {_is_superseded_by_delete(column)}")
        .drop("deletion")
    )


def unlink_children(rows: DataFrame, deletions: DataFrame, column: str) -> DataFrame:
    """Return all rows, setting the foreign key ``column`` to null in those that ``drop_children`` would drop."""
    new_values = {
        column: "NULL",
        "updated_at": "IF(_sent > deletion.sent, updated_at, deletion.deleted_at)",
    }
    updates = {
        name: F.expr(f"IF({_is_superseded_by_delete(column)}, {value}, {name})")
        for name, value in new_values.items()
    }
    return (
        _with_tombstone(rows, deletions, column).withColumns(updates).drop("deletion")
    )


def _with_tombstone(rows: DataFrame, deletions: DataFrame, column: str) -> DataFrame:
    latest_tombstones = aggregate(
        deletions, [f"id AS {column}"], "max(struct(sent, deleted_at)) AS deletion"
    )
    return join_aggregate(rows, latest_tombstones, [column])


def _is_superseded_by_delete(column: str) -> str:
    return f"coalesce({column_sequence_expr(column)} <= deletion.sent, false)"
