"""Tests for reports and audits against hand-computed results on a small dataset."""

from datetime import date
from decimal import Decimal

import pytest

from orderbarn.queries import dashboard, documents, governance, pages
from tests.support import (
    assert_same_rows,
    at,
    body,
    customer,
    document,
    line,
    order,
    page,
    write,
    write_tables,
)

JUNE, JULY = date(2025, 6, 1), date(2025, 7, 1)
TABLES = {
    "shop_customers": [customer("c", user_id="v"), customer("d")],
    "shop_orders": [
        order(
            "A",
            user_id="u",
            customer_id="c",
            order_date=at(days=-7),
            status="入金待ち",
            job_id="j",
        ),
        order(
            "B",
            user_id="u",
            customer_id="c",
            order_date=at(-1),
            tax=Decimal(95),
            job_id="j",
        ),
        order(
            "C", user_id="u", customer_id="gone", status="キャンセル", job_id="unlogged"
        ),
        order("D", platform="rakuten", status="対応済", shipping_fee=Decimal(90)),
    ],
    "shop_order_items": [
        line("A", 1, unit="KG"),
        line("A", 2),
        line("B", 1, unit="kg"),
        line("D", 1),
        line("X", 1),
    ],
    "collect_jobs": [
        {"job_id": key, "run_kind": "list", "requested_at": at()}
        for key in ("j", "idle")
    ],
    "scraped_rows": [{"row_id": 1, "job_id": "j", "captured_at": at()}] * 2,
    "customer_writes": [
        write(1, "insert", "c", user_id="u", caller_id="u"),
        write(2, "upsert", "e", user_id="u"),
    ],
    "order_writes": [
        write(1, "insert", "E", platform="", order_date=at(), tax=Decimal(-(10**8)))
    ]
    * 2,
    "item_writes": [
        write(1, "upsert", "n", order_id="A", caller_id="v"),
        write(2, "upsert", "n", order_id="D"),
        write(3, "upsert", "n", order_id="E"),
        write(4, "delete", "A-1"),
    ],
    "order_documents": [
        document(
            1,
            body("A", payment="cod", orders=[{"status": "held"}]),
            user_id="v",
            platform="BASE",
        ),
        document(2, body("", payment="cod")),
        document(
            3, body("D", payment="cvs", orders=[{"status": "unpaid"}]), user_id=""
        ),
        document(4, body("B"), user_id="u"),
    ],
    "detail_pages": [
        page(1, None, url="/LOGIN?next=/dashboard"),
        page(2, None, url="/login/two_factor"),
    ],
    "list_pages": [
        page(1, None, url=None),
        page(2, None, url="/relogin"),
        page(3, None, url="/Login"),
    ],
}
EXPECTED = {
    dashboard.monthly_sales_rollup: [
        ("platform", "u", JUNE, "base", 2, 200, 0, 1),
        ("platform", "u", JULY, "base", 1, 100, 100, 1),
        ("platform", None, JULY, "rakuten", 1, 100, 0, 0),
        ("month", "u", JUNE, None, 2, 200, 0, 1),
        ("month", "u", JULY, None, 1, 100, 100, 1),
        ("month", None, JULY, None, 1, 100, 0, 0),
        ("owner", "u", None, None, 3, 300, 100, 2),
        ("owner", None, None, None, 1, 100, 0, 0),
        ("all", None, None, None, 4, 400, 100, 2),
    ],
    dashboard.rolling_order_trend: [
        ("u", "base", date(2025, 6, 24), 1, 100, 1, 100, 0),
        ("u", "base", date(2025, 6, 30), 1, 100, 2, 200, 0),
        ("u", "base", JULY, 1, 100, 2, 200, 1),
        (None, "rakuten", JULY, 1, 100, 1, 100, 0),
    ],
    dashboard.open_order_backlog: [
        ("u", "rice", "kg", 2, 1, 20, 2, at(days=-7)),
        ("u", "rice", None, 1, 1, 10, 1, at(days=-7)),
    ],
    dashboard.latest_orders_per_owner: [
        ("u", 1, "C", at(), "base", "キャンセル", 100, None, 0),
        ("u", 2, "B", at(-1), "base", None, 100, "name of c", 1),
        ("u", 3, "A", at(days=-7), "base", "入金待ち", 100, "name of c", 2),
        (None, 1, "D", at(), "rakuten", "対応済", 100, None, 1),
    ],
    documents.unmapped_codes: [
        ("payment", "cod", 2, 1, at(1), at(2)),
        ("status", "held", 1, 1, at(1), at(1)),
    ],
    documents.order_id_collisions: [
        ("A", 2, 1, "u", "v", True),
        ("D", 0, 2, None, None, False),
    ],
    governance.job_lineage: [
        ("j", True, "list", at(), 2, 200, at(-1), 1),
        ("idle", True, "list", at(), 0, 0, None, 0),
        ("unlogged", False, None, None, 1, 100, at(), 0),
    ],
    governance.reconcile_order_totals: [
        ("A", "u", "base", 100, 2, 20, 80, "total_higher"),
        ("B", "u", "base", 100, 1, 105, -5, "total_lower"),
        ("C", "u", "base", 100, 0, 0, 100, "no_lines"),
    ],
    governance.constraint_violations: [
        ("shop_customers", "duplicate_key", "id", "c", 2),
        ("shop_customers", "null_value", "name", "c", 1),
        ("shop_orders", "dangling_reference", "customer_id", "C", 1),
        ("shop_orders", "out_of_range", "tax", "E", 1),
        ("shop_order_items", "dangling_reference", "order_id", "X-1", 1),
    ],
    governance.check_insert_rights: [
        ("shop_customers", 1, "c", "u", "accepted"),
        ("shop_customers", 2, "e", None, "foreign_owner"),
        ("shop_orders", 1, "E", None, "accepted"),
        ("shop_order_items", 1, "n", "v", "foreign_owner"),
        ("shop_order_items", 2, "n", None, "accepted"),
        ("shop_order_items", 3, "n", None, "no_order"),
    ],
    governance.visibility_by_user: [
        ("u", "shop_customers", 0, 1),
        ("u", "shop_orders", 3, 4),
        ("u", "shop_order_items", 3, 4),
        ("v", "shop_customers", 1, 2),
        ("v", "shop_orders", 0, 1),
        ("v", "shop_order_items", 0, 1),
    ],
    pages.classify_page_urls: [
        ("detail_pages", 1, "admin", True),
        ("detail_pages", 2, "two_factor", True),
        ("list_pages", 1, "other", False),
        ("list_pages", 2, "other", True),
        ("list_pages", 3, "login", True),
    ],
}


@pytest.fixture(scope="module")
def few_rows(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked") / "tables", dict(TABLES))


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, few_rows, query):
    assert_same_rows(query(spark, few_rows), EXPECTED[query])


def test_purge_retains_current_items_and_items_of_other_orders(spark, few_rows):
    assert_same_rows(
        documents.purge_stale_order_items(spark, few_rows).select("id"),
        [("A-1",), ("D-1",), ("X-1",)],
    )
