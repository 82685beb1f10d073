"""Keyed partial upserts whose result does not depend on the order in which changes arrive.

A change is a row with its table's schema, in which null means "not sent". Every stored value tracks when it was
sent, and conflicts are resolved per column by last-write-wins. Merging is therefore idempotent and commutative:
batches may be replayed, split arbitrarily and applied late.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from orderbarn.functions.dates import timestamp_literal
from orderbarn.operators.frames import aggregate
from orderbarn.schemas import AUDIT_TIMES, Table, value_columns
from orderbarn.sources.feeds import conform_to_schema

SEQUENCE_TYPE = "struct<micros: bigint, id: bigint>"
# Imported values have no send time, so any change overrides them.
_MIN_SEQUENCE = f"named_struct('micros', {-(2**63)}L, 'id', 0L)"


def with_history(table: Table) -> Table:
    """Return the table definition with the history columns that are stored on disk.

    ``_sent`` is when the row's latest change was sent. ``_sent_earlier`` holds the send time of each value that this
    change did not set; it is mostly null, so its overhead is negligible.
    """
    history_fields = ", ".join(
        f"{column}: {SEQUENCE_TYPE}" for column in value_columns(table)
    )
    return replace(
        table,
        columns={
            **table.columns,
            "_sent": SEQUENCE_TYPE,
            "_sent_earlier": f"struct<{history_fields}>",
        },
    )


def project_table(table: Table, *columns: str) -> Table:
    """Project a table onto the given value columns. Columns merge independently, so it can be merged on its own."""
    return replace(
        table,
        columns={
            name: table.columns[name] for name in (*table.key, *columns, *AUDIT_TIMES)
        },
    )


def project_changes(changes: DataFrame, projected_table: Table) -> DataFrame:
    """Project changes onto the schema of a table returned by ``project_table``."""
    return conform_to_schema(
        changes.drop("_sent_earlier"), with_history(projected_table)
    )


def as_changes(
    df: DataFrame, table: Table, sent_at: str, sent_id: str, run_time: datetime
) -> DataFrame:
    """Convert rows into changes to ``table``, sequenced by the ``sent_at`` and ``sent_id`` columns."""
    timestamped = df.selectExpr(
        "*",
        f"{timestamp_literal(run_time)} AS created_at",
        f"{timestamp_literal(run_time)} AS updated_at",
        f"{sequence_expr(sent_at, sent_id)} AS _sent",
    )
    return conform_to_schema(timestamped, with_history(table))


def merge_changes(stored: DataFrame, changes: DataFrame, table: Table) -> DataFrame:
    """Upsert changes into the stored rows. Both inputs must have the history columns.

    Only affected rows are aggregated, and partial aggregation combines a burst of changes to one id before the
    shuffle. As long as the changed ids are few enough for Spark to broadcast, the stored table is not shuffled.
    """
    (key,) = table.key
    changed_ids = changes.select(key).distinct()
    # Both joins have the same input, so they share one shuffle when there are too many ids to broadcast.
    stored = stored.filter(f"{key} IS NOT NULL")
    affected = stored.join(changed_ids, key, "left_semi")
    return stored.join(changed_ids, key, "left_anti").unionByName(
        merge_changes_by_aggregation(affected, changes, table)
    )


def merge_changes_by_aggregation(
    stored: DataFrame, changes: DataFrame, table: Table
) -> DataFrame:
    """Like ``merge_changes``, but aggregate all stored rows. Use when they are few or nearly all affected."""
    columns = value_columns(table)
    versions = stored.selectExpr("*", "true AS is_stored").unionByName(
        changes.selectExpr("*", "false AS is_stored")
    )
    latest = aggregate(
        versions,
        list(table.key),
        *(f"{latest_value_expr(column)} AS {column}" for column in columns),
        "IF(bool_or(is_stored), min(IF(is_stored, created_at, NULL)), min(created_at)) AS created_at",
        "coalesce(max(IF(is_stored, NULL, updated_at)), max(updated_at)) AS updated_at",
        "max(_sent) AS _sent",
    )
    history_fields = ", ".join(
        f"'{column}', IF({column}.sent = _sent, NULL, {column}.sent)"
        for column in columns
    )
    return latest.selectExpr(
        *table.key,
        *(f"{column}.value AS {column}" for column in columns),
        "created_at",
        "updated_at",
        "_sent",
        f"named_struct({history_fields}) AS _sent_earlier",
    )


def sequence_expr(sent_at: str, sent_id: str) -> str:
    return f"named_struct('micros', unix_micros({sent_at}), 'id', {sent_id})"


def column_sequence_expr(column: str) -> str:
    """Return SQL for the sequence (send time and id) of a column's value."""
    return f"coalesce(_sent_earlier.{column}, _sent, {_MIN_SEQUENCE})"


def latest_value_expr(column: str, condition: str = "true") -> str:
    """Return a SQL aggregate for the latest non-null ``value`` and its ``sent`` sequence where ``condition`` holds."""
    version = f"named_struct('sent', {column_sequence_expr(column)}, 'value', {column})"
    return f"max(IF({column} IS NOT NULL AND {condition}, {version}, NULL))"
