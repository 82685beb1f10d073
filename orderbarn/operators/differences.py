"""Diffs between two snapshots of a table. Rows are compared as multisets, using null-safe equality."""

from pyspark.sql import DataFrame

from orderbarn.operators.frames import aggregate
from orderbarn.schemas import INSTANT, Table


def compute_row_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, with the signed difference in ``copies`` (negative for removals).

    Deltas allow an append-only table to retract rows. Read such a table with ``materialise_deltas``.
    """
    return _sum_deltas(
        after.selectExpr("*", "1L AS copies").unionByName(
            before.selectExpr("*", "-1L AS copies")
        )
    )


def materialise_deltas(deltas: DataFrame) -> DataFrame:
    """Rebuild the current rows from ``compute_row_deltas`` output. Filters on the result are pushed down to the scan."""
    return (
        _sum_deltas(deltas)
        .selectExpr("*", "explode(sequence(1, copies)) AS copy")
        .drop("copies", "copy")
    )


def diff_column_values(before: DataFrame, after: DataFrame, table: Table) -> DataFrame:
    """Return the old and new values, as strings, for each ``id`` and ``column_name`` changed by upserts to a table.

    Old values of inserted rows are null. ``change`` is the row-level change type: 'added', 'touched' if only
    ``updated_at`` differs, or 'changed' otherwise. Unchanged rows are filtered out before unpivoting.
    """
    value_columns = [name for name in table.columns if name != "id"]
    before = before.select(*table.columns)
    after = after.select(*table.columns)
    new_rows = after.exceptAll(before).selectExpr("id", "struct(*) AS new")
    column_structs = ", ".join(
        f"struct('{name}' AS column_name, {_cast_to_string(f'old.{name}', table.columns[name])} AS old_value, "
        f"{_cast_to_string(f'new.{name}', table.columns[name])} AS new_value)"
        for name in value_columns
    )
    is_data_unchanged = " AND ".join(
        f"old.{name} <=> new.{name}" for name in value_columns if name != "updated_at"
    )
    change_type_expr = f"CASE WHEN old IS NULL THEN 'added' WHEN {is_data_unchanged} THEN 'touched' ELSE 'changed' END AS change"
    joined = new_rows.join(before.selectExpr("id", "struct(*) AS old"), "id", "left")
    diffs = joined.selectExpr(
        "id", change_type_expr, f"inline(array({column_structs}))"
    ).filter("NOT old_value <=> new_value")
    return diffs.selectExpr(
        f"'{table.name}' AS table_name",
        "id",
        "column_name",
        "change",
        "old_value",
        "new_value",
    )


def apply_column_diffs(df: DataFrame, diffs: DataFrame, table: Table) -> DataFrame:
    """Apply this table's diffs from ``diff_column_values``, for example a manually approved subset."""
    table_diffs = diffs.filter(f"table_name = '{table.name}'")
    patches = aggregate(
        table_diffs,
        ["id"],
        "map_from_entries(collect_set(struct(column_name, new_value))) AS patch",
    )

    def build_patch_expr(name: str, dtype: str) -> str:
        value_expr = (
            f"patch['{name}'] || 'Z'" if dtype == INSTANT else f"patch['{name}']"
        )
        return f"IF(map_contains_key(patch, '{name}'), CAST({value_expr} AS {dtype}), {name}) AS {name}"

    return df.join(patches, "id", "full").selectExpr(
        *(build_patch_expr(*column) for column in table.columns.items())
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return aggregate(
        deltas, deltas.drop("copies").columns, "sum(copies) AS copies"
    ).filter("copies != 0")


def _cast_to_string(expr: str, dtype: str) -> str:
    """Build a SQL cast to string. Timestamps are formatted in UTC regardless of the session time zone."""
    if dtype != INSTANT:
        return f"string({expr})"
    utc_expr = f"timestampadd(MICROSECOND, unix_micros({expr}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return f"date_format({utc_expr}, 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
