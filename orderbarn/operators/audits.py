"""Data quality audits of the stored tables: constraint checks, column profiling and required field checks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from orderbarn.functions.amounts import out_of_range
from orderbarn.operators.frames import aggregate, join_aggregate
from orderbarn.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PARENTS, Table
from orderbarn.sources.feeds import union_feeds

# Required columns that an insert may omit because they have a default value.
_DEFAULTED_COLUMNS = ("total_amount", "quantity")
# Nullable columns that must exist for row-level policies and the dashboard to work.
_REQUIRED_COLUMNS = {
    CUSTOMERS: ("user_id", "platform"),
    ORDERS: ("user_id",),
    ORDER_ITEMS: ("unit",),
}
# Maps each rule to its count column in the health report.
_RULE_COUNT_COLUMNS = {
    "duplicate_key": "duplicate_keys",
    "null_value": "null_values",
    "dangling_reference": "dangling_references",
    "out_of_range": "out_of_range",
    "refused_write": "refused_writes",
}


def find_constraint_violations(
    stored_tables: Mapping[Table, DataFrame], writes: Mapping[Table, DataFrame]
) -> DataFrame:
    """Find primary key, not-null, foreign key and range violations in the stored rows and pending inserts."""
    violations = _check_constraints(stored_tables, writes)
    return aggregate(
        violations,
        ["table_name", "rule", "column_name", "id"],
        "sum(row_count) AS row_count",
    )


def _check_constraints(
    stored_tables: Mapping[Table, DataFrame], writes: Mapping[Table, DataFrame]
) -> DataFrame:
    def get_pending_inserts(table: Table) -> DataFrame:
        checked_columns = {
            "write_id",
            *table.required,
            *table.amounts,
            *PARENTS.get(table, ())[:1],
        }
        return (
            writes[table]
            .filter("op = 'insert'")
            .selectExpr(*sorted(checked_columns))
            .distinct()
        )

    candidates = {
        table: union_feeds(df, get_pending_inserts(table))
        for table, df in stored_tables.items()
    }
    id_counts = {
        table: aggregate(df, ["id"], "count(*) AS copies")
        for table, df in candidates.items()
    }
    violations = []
    for table, df in candidates.items():
        checks = {
            ("null_value", column): f"{column} IS NULL"
            for column in table.required
            if column not in _DEFAULTED_COLUMNS
        }
        checks |= {
            ("out_of_range", column): out_of_range(column) for column in table.amounts
        }
        if table in PARENTS:
            column, parent = PARENTS[table]
            df = join_aggregate(
                df, id_counts[parent].withColumnRenamed("id", column), [column]
            )
            checks["dangling_reference", column] = (
                f"{column} IS NOT NULL AND copies IS NULL"
            )
        stack_args = ", ".join(
            f"'{rule}', '{column}', {predicate}"
            for (rule, column), predicate in checks.items()
        )
        check_results = df.selectExpr(
            "id",
            f"stack({len(checks)}, {stack_args}) AS (rule, column_name, is_broken)",
        )
        duplicate_ids = id_counts[table].filter("copies > 1 AND id IS NOT NULL")
        table_name_expr = f"'{table.name}' AS table_name"
        violations += [
            check_results.filter("is_broken").selectExpr(
                table_name_expr, "rule", "column_name", "id", "1L AS row_count"
            ),
            duplicate_ids.selectExpr(
                table_name_expr,
                "'duplicate_key' AS rule",
                "'id' AS column_name",
                "id",
                "copies AS row_count",
            ),
        ]
    return union_feeds(*violations)


def count_violations_by_table(
    violations: DataFrame, insert_results: DataFrame
) -> DataFrame:
    """Build the health report: counts of violations by rule and of rejected writes, one row per stored table."""
    table_values = ", ".join(f"('{table.name}')" for table in _REQUIRED_COLUMNS)
    findings = union_feeds(
        violations,
        insert_results.filter("verdict != 'accepted'").selectExpr(
            "table_name", "'refused_write' AS rule", "1L AS row_count"
        ),
        violations.sparkSession.sql(f"VALUES {table_values} AS tables(table_name)"),
    )
    rule_count_exprs = (
        f"sum(IF(rule = '{rule}', row_count, 0)) AS {column}"
        for rule, column in _RULE_COUNT_COLUMNS.items()
    )
    return aggregate(
        findings,
        ["table_name"],
        *rule_count_exprs,
        "coalesce(sum(row_count), 0) AS findings",
    ).orderBy("table_name")


def profile_columns(stored_tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Profile each column's type, declared nullability, and row, null and exact distinct counts in one scan per table."""
    unpivoted, column_metadata = [], []
    for table, df in stored_tables.items():
        # Compare timestamps as epoch microseconds, since their string form can repeat when DST ends.
        value_exprs = ", ".join(
            f"string({f'unix_micros({name})' if dtype == 'timestamp' else name})"
            for name, dtype in df.dtypes
        )
        unpivoted.append(
            df.selectExpr(
                f"{len(column_metadata)} AS first",
                f"posexplode(array({value_exprs})) AS (offset, value)",
            )
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1):
            column_metadata.append(
                f"({len(column_metadata)}, '{table.name}', '{name}', {position}, '{dtype}', {name not in table.required})"
            )
    value_counts = aggregate(
        union_feeds(*unpivoted),
        ["first + offset AS column_no", "value"],
        "count(*) AS copies",
    )
    column_stats = aggregate(
        value_counts,
        ["column_no"],
        "sum(copies) AS row_count",
        "sum(IF(value IS NULL, copies, 0)) AS null_count",
        "count(value) AS distinct_count",
    )
    metadata_df = column_stats.sparkSession.sql(
        f"VALUES {', '.join(column_metadata)} AS declared(column_no, table_name, column_name, position, data_type, is_nullable)"
    )
    return (
        metadata_df.join(column_stats, "column_no", "left").drop("column_no").fillna(0)
    )


def check_required_fields(stored_tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Report whether each required column exists in the input tables and whether not-null columns are free of nulls."""

    def build_check_expr(table: Table, column: str, dtype: str | None) -> str:
        null_count = f"count_if({column} IS NULL)" if dtype else "bigint(NULL)"
        blank_count = {None: "bigint(NULL)", "string": f"count_if({column} = '')"}.get(
            dtype, "0L"
        )
        complete = (
            f"IF({null_count} = 0, '✓', '✗')" if column in table.required else "'N/A'"
        )
        return f"""named_struct('table_name', '{table.name}', 'column_name', '{column}',
            'present', '{'✓' if dtype else '✗'}', 'complete', {complete},
            'null_rows', {null_count}, 'blank_rows', {blank_count})"""

    reports = []
    for table, df in stored_tables.items():
        dtypes = dict(df.dtypes)
        checks = ", ".join(
            build_check_expr(table, column, dtypes.get(column))
            for column in table.required + _REQUIRED_COLUMNS[table]
        )
        reports.append(
            aggregate(df, [], f"array({checks}) AS checks").selectExpr("inline(checks)")
        )
    return union_feeds(*reports)
