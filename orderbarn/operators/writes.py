"""Validation and default values for batches of direct upserts."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbarn.functions.amounts import out_of_range
from orderbarn.operators.frames import aggregate, join_aggregate
from orderbarn.operators.merge import as_changes
from orderbarn.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PARENTS, Table
from orderbarn.vocabulary import DEFAULT_STATUS, STORE_UNIT


@dataclass(frozen=True)
class UpsertRules:
    """A table's required columns and defaults for fields that an upsert omits."""

    # Required columns: a new row is rejected unless each is set by at least one of its writes.
    needed: tuple[str, ...]
    # SQL expressions that replace incoming fields. These defaults overwrite the stored value.
    defaults: Mapping[str, str] = field(default_factory=dict)
    # Defaults for a new row, used only if none of its writes sets the field.
    insert_defaults: Mapping[str, int] = field(default_factory=dict)


UPSERT_RULES = {
    CUSTOMERS: UpsertRules(needed=("name",)),
    ORDERS: UpsertRules(
        needed=("platform", "order_date"),
        defaults={
            "status": f"coalesce(nullif(status, ''), '{DEFAULT_STATUS}')",
            **{column: f"coalesce({column}, 0)" for column in ("shipping_fee", "tax")},
            **{
                column: f"nullif({column}, '')"
                for column in ("platform", "user_id", "job_id")
            },
        },
        insert_defaults={"total_amount": 0},
    ),
    ORDER_ITEMS: UpsertRules(
        needed=("order_id", "product_name", "price", "subtotal"),
        defaults={
            "quantity": "coalesce(nullif(quantity, 0), 1)",
            "unit": f"coalesce(nullif(unit, ''), '{STORE_UNIT}')",
        },
    ),
}


def with_validation_errors(
    writes: DataFrame, table: Table, stored_tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add each write's validation error as ``fault``: 'no_id', 'overflow', 'unknown_parent', or null if valid."""
    joined, is_orphan = writes, "false"
    if table in PARENTS:
        column, parent = PARENTS[table]
        joined = writes.join(
            stored_tables[parent].selectExpr(f"id AS {column}", "true AS has_parent"),
            column,
            "left",
        )
        is_orphan = f"{column} IS NOT NULL AND has_parent IS NULL"
    error_expr = f"""CASE
        WHEN coalesce(id, '') = '' THEN 'no_id'
        WHEN {out_of_range(*table.amounts)} THEN 'overflow'
        WHEN {is_orphan} THEN 'unknown_parent'
    END"""
    return joined.selectExpr(*writes.columns, f"{error_expr} AS fault")


def validate_upserts(
    writes: DataFrame, table: Table, stored_tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return the deduplicated upserts with their original values and a rejection ``reason`` (null if valid).

    Otherwise valid writes to a new id are all rejected as 'incomplete' if a required field is set by none of them.
    ``new_row`` flags the missing fields, and is null for writes to existing ids.
    """
    rules = UPSERT_RULES[table]
    validated = with_validation_errors(
        writes.filter("op = 'upsert'").distinct(), table, stored_tables
    )
    missing_flags = ", ".join(
        f"'lacks_{column}', count(IF(fault IS NULL, {rules.defaults.get(column, column)}, NULL)) = 0"
        for column in (*rules.needed, *rules.insert_defaults)
    )
    new_rows = aggregate(
        validated, ["id"], f"named_struct({missing_flags}) AS new_row"
    ).join(stored_tables[table].select("id"), "id", "left_anti")
    is_incomplete = " OR ".join(f"new_row.lacks_{column}" for column in rules.needed)
    return join_aggregate(validated, new_rows, ["id"]).selectExpr(
        *writes.columns,
        "new_row",
        f"coalesce(fault, IF({is_incomplete}, 'incomplete', NULL)) AS reason",
    )


def build_upsert_changes(
    validated: DataFrame, table: Table, run_time: datetime
) -> DataFrame:
    """Apply the table's defaults to the writes that passed ``validate_upserts`` and return them as changes to merge."""
    rules = UPSERT_RULES[table]
    default_exprs = {
        **rules.defaults,
        **{
            column: f"IF(new_row.lacks_{column}, {value}, {column})"
            for column, value in rules.insert_defaults.items()
        },
    }
    with_defaults = validated.filter("reason IS NULL").withColumns(
        {column: F.expr(expression) for column, expression in default_exprs.items()}
    )
    return as_changes(with_defaults, table, "sent_at", "write_id", run_time)


def exclude_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    return rows.join(ids.select("id"), "id", "left_anti")
