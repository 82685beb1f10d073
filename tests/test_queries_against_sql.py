"""Check that each query with reference SQL exactly matches the result of running that SQL in DuckDB."""

import random
from decimal import Decimal
from importlib import import_module
from pkgutil import iter_modules

import pytest

from orderbarn import queries, schemas
from orderbarn.queries.dataset import VIEWER
from tests.support import (
    TABLES,
    assert_same_rows,
    at,
    connect_duckdb,
    sql_rows,
    write_tables,
)


def queries_with_sql(*module_names: str):
    for module in iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith(
            tuple(f"{module_name}_sql" for module_name in module_names) or "_sql"
        ):
            functions = vars(import_module(module.name.removesuffix("_sql")))
            for name, sql in vars(import_module(module.name)).items():
                if name[0].isupper() and name.lower() in functions:
                    yield pytest.param(functions[name.lower()], sql, id=name.lower())


@pytest.fixture(scope="module")
def connection(folder):
    return connect_duckdb(folder)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, folder, connection, query, sql):
    result_df = query(spark, folder)
    expected = connection.sql(sql)
    assert result_df.columns == list(expected.columns)
    assert_same_rows(result_df, expected.fetchall())


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory) -> str:
    """Generate small tables from a few edge-case values so that nulls, blanks, ties and collisions are frequent."""
    rng = random.Random(5)
    ids = ["", " ", "a", "A", "～", "🍅", *map(str, range(30))]
    users = ["", "u", VIEWER]
    amounts = [Decimal(text) for text in ("0", "-1.5", "0.01", "7", "99999999.99")]
    value_pools = {
        **dict.fromkeys(("id", "customer_id", "order_id", "job_id"), ids),
        **dict.fromkeys(("user_id", "caller_id"), users),
        "platform": ["", "base", "BASE", "rakuten"],
        "status": ["", "対応済", "キャンセル", "入金待ち"],
        "op": ["upsert", "upsert", "insert", "update", "delete", "Upsert"],
        "run_kind": ["generic", "list", "simple", "other"],
        schemas.TEXT: ["", "kg", "KG"],
        schemas.AMOUNT: amounts,
        schemas.SENT_AMOUNT: [*amounts, *amounts, Decimal(-(10**8))],
        schemas.INSTANT: [
            at(seconds, days)
            for days in (0, -1, -8, -15, -30000)
            for seconds in (0, -0.000001)
        ],
    }
    non_null_columns = {"op", "run_kind", "sent_at", "captured_at", "requested_at"}

    def generate_row(table: schemas.Table, key: object) -> dict:
        row = {table.key[0]: key}
        for column, data_type in list(table.columns.items())[1:]:
            has_value = (
                column in non_null_columns
                or column in table.required
                or rng.random() < 0.7
            )
            row[column] = (
                rng.choice(value_pools.get(column) or value_pools[data_type])
                if has_value
                else None
            )
        return row

    rows_by_table = {}
    for table in TABLES:
        is_feed = table.columns[table.key[0]] == "bigint"
        distinct_rows = [
            generate_row(table, key)
            for key in (range(-5, 90) if is_feed else ids[:6] + rng.sample(ids[6:], 18))
        ]
        rows_by_table[table.name] = distinct_rows + distinct_rows[:20] * is_feed
    return write_tables(tmp_path_factory.mktemp("odd") / "tables", rows_by_table)


@pytest.mark.parametrize(
    ("query", "sql"),
    list(queries_with_sql("dashboard", "governance", "store", "lists")),
)
def test_query_matches_reference_sql_on_edge_cases(spark, odd_folder, query, sql):
    assert_same_rows(query(spark, odd_folder), sql_rows(odd_folder, sql))
