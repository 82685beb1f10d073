"""Helpers for building small tables and comparing results. All people, shops and orders in the tests are fictional."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from orderbarn import schemas

TABLES = [table for table in vars(schemas).values() if isinstance(table, schemas.Table)]
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
}


def at(seconds: float = 0, days: int = 0) -> datetime:
    """Return the timestamp at the given offset from 2025-07-01 00:00 UTC."""
    return datetime(2025, 7, 1, tzinfo=UTC) + timedelta(days, seconds)


def write_table(path: Path, table: schemas.Table, rows: list[dict]) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    folder.mkdir()
    for table in TABLES:
        write_table(
            folder / f"{table.name}.parquet", table, rows_by_table.pop(table.name, [])
        )
    assert not rows_by_table, f"unknown tables {list(rows_by_table)}"
    return str(folder)


def customer(key: str, **fields) -> dict:
    return {"id": key, "name": f"name of {key}", **fields}


def order(key: str, **fields) -> dict:
    return {
        "id": key,
        "platform": "base",
        "order_date": at(),
        "total_amount": Decimal(100),
        **fields,
    }


def line(order_id: str, line_number: int | str, **fields) -> dict:
    defaults = {
        "product_name": "rice",
        "quantity": Decimal(1),
        "price": Decimal(10),
        "subtotal": Decimal(10),
    }
    return {
        "id": f"{order_id}-{line_number}",
        "order_id": order_id,
        **defaults,
        **fields,
    }


def body(order_id: object = "A", **header) -> str:
    """Build an order JSON payload that is valid by default; ``header`` overrides can make it invalid."""
    return json.dumps(
        {"order_header": {"id": order_id, "order_date": "2025-06-01", **header}},
        ensure_ascii=False,
    )


def document(doc_id: int, raw: str | None, **fields) -> dict:
    return {
        "doc_id": doc_id,
        "raw": raw,
        "platform": "base",
        "captured_at": at(doc_id),
        **fields,
    }


def page(page_id: int, html: str | None, **fields) -> dict:
    url = "https://shop.example/admin"
    defaults = {
        "target_url": url,
        "url": url,
        "platform": "shopify",
        "captured_at": at(page_id),
    }
    return {"page_id": page_id, "html": html, **defaults, **fields}


def write(write_id: int, op: str, key: str | None, **fields) -> dict:
    return {
        "write_id": write_id,
        "op": op,
        "id": key,
        "sent_at": at(write_id),
        **fields,
    }


def table_rows(folder: str, table_name: str) -> list[dict]:
    """Read the distinct rows of an exported table."""
    return list(
        {
            repr(row): row
            for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
        }.values()
    )


def records(df) -> list[dict]:
    return df.toArrow().to_pylist()


def rows(df, *columns: str) -> list[tuple]:
    return [
        tuple(record.values())
        for record in records(df.selectExpr(*columns) if columns else df)
    ]


def collect_by_key(df, *columns: str) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique.

    Values are tuples of the remaining columns, or scalars if only one column remains.
    """
    collected_rows = rows(df, *columns)
    by_key = {
        key: values[0] if len(values) == 1 else tuple(values)
        for key, *values in collected_rows
    }
    assert len(by_key) == len(collected_rows)
    return by_key


def assert_same_rows(df, expected) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""

    def count_rows(input_rows) -> Counter:
        return Counter(
            tuple(tuple(value) if isinstance(value, list) else value for value in row)
            for row in input_rows
        )

    actual_counts = count_rows(rows(df))
    expected_counts = count_rows(expected)
    assert {
        "surplus": list(actual_counts - expected_counts)[:3],
        "missing": list(expected_counts - actual_counts)[:3],
    } == {"surplus": [], "missing": []}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection loaded with a copy of each exported table."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE TABLE {table.name} AS FROM '{folder}/{table.name}.parquet'"
        )
    return connection


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return connect_duckdb(folder).sql(sql).fetchall()


def list_files(root: str) -> set[Path]:
    return {
        path for path in Path(root.removeprefix("file:")).rglob("*") if path.is_file()
    }
