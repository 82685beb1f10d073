"""Tests for dashboard views, row-level security, audits and serving jobs."""

from datetime import UTC, date, datetime
from decimal import Decimal

import duckdb
import pytest

from orderbarn.operators import audits, dashboard, visibility
from orderbarn.operators.dashboard import OrderFilter
from orderbarn.plans import serving
from orderbarn.queries import dashboard as dashboard_queries
from orderbarn.queries import governance
from orderbarn.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, STORED_TABLES
from orderbarn.sources.store import Store
from tests.support import customer, list_files, collect_by_key, line, order, rows


@pytest.fixture
def data(export):
    def jan_timestamp(day: int, hour: int) -> datetime:
        return datetime(2024, 1, day, hour, tzinfo=UTC)

    return export(
        shop_customers=[
            customer("c1", email="c1@mail.example"),
            customer("c2", user_id="u2"),
        ],
        shop_orders=[
            order(
                "1",
                user_id="u1",
                customer_id="c1",
                order_date=jan_timestamp(7, 0),
                job_id="j",
                status="done",
            ),
            order(
                "2",
                user_id="u1",
                customer_id="c1",
                order_date=jan_timestamp(14, 23),
                total_amount=Decimal(50),
            ),
            order(
                "3",
                customer_id="c2",
                order_date=jan_timestamp(6, 23),
                total_amount=Decimal(10),
            ),
        ],
        shop_order_items=[
            line("1", 1, product_name="A", subtotal=Decimal(40)),
            line(
                "1",
                2,
                product_name="B",
                subtotal=Decimal(60),
                quantity=Decimal(2),
                unit="KG",
            ),
            line("3", 1, product_name="A", quantity=Decimal(5)),
            line("missing", 1),
        ],
    )


def test_summary_counts_order_total_per_line_and_exact_summary_per_order(data):
    tables = data.tables(ORDERS, ORDER_ITEMS)
    assert collect_by_key(dashboard.order_summary(*tables).drop("platform")) == {
        "u1": (2, 250, 3, 1),
        None: (1, 10, 5, 1),
    }
    assert collect_by_key(
        dashboard.compute_exact_order_summary(*tables).drop("platform")
    )["u1"] == (2, 150, 3, 2, 1)


def test_product_ratio_includes_orders_without_lines_and_is_null_without_owner(data):
    ratios = rows(
        dashboard.product_order_ratio(*data.tables(ORDERS, ORDER_ITEMS)),
        "user_id",
        "product_name",
        "percentage",
    )
    assert set(ratios) == {("u1", "A", 50), ("u1", "B", 50), (None, "A", None)}


def test_weekly_trend_groups_both_sundays_into_one_row(data):
    assert rows(dashboard.weekly_order_trend(data.read(ORDERS), date(2024, 1, 14))) == [
        ("u1", "base", 0, "日", 2)
    ]


def test_order_list_and_weekly_trend_are_sorted(spark, folder):
    sort_keys = rows(
        dashboard_queries.order_list(spark, folder),
        "-unix_micros(order_date)",
        "order_id",
    )
    days = rows(dashboard_queries.weekly_order_trend(spark, folder), "day_of_week")
    assert sort_keys == sorted(sort_keys) and days == sorted(days)


@pytest.mark.parametrize(
    ("search", "expected"),
    [
        (OrderFilter(), "2113"),
        (OrderFilter(user_id="u1", platforms=["base"]), "211"),
        (OrderFilter(platforms=[]), ""),
        (
            OrderFilter(
                ordered_from=date(2024, 1, 7), ordered_before=datetime(2024, 1, 14, 23)
            ),
            "11",
        ),
        (OrderFilter(statuses=["done"], job_id="j"), "11"),
        (OrderFilter(product_contains="A"), "13"),
        (OrderFilter(customer_id="c2"), "3"),
        (OrderFilter(customer_email="c1@mail.example"), "211"),
    ],
)
def test_search_orders_applies_filters(data, search, expected):
    result_df = dashboard.search_orders(*data.tables(*STORED_TABLES), search)
    assert "".join(order_id for (order_id,) in rows(result_df, "order_id")) == expected


@pytest.mark.parametrize(
    ("viewer", "strict", "expected"),
    [
        ("u1", False, {"1": "name of c1", "2": "name of c1", "3": None}),
        ("u1", True, {"1": None, "2": None}),
        ("u2", False, {"3": "name of c2"}),
        (None, False, {"3": None}),
        (None, True, {}),
    ],
)
def test_viewer_sees_owned_rows_plus_shared_rows_when_not_strict(
    data, viewer, strict, expected
):
    assert (
        dict(
            rows(
                serving.build_views_for_viewer(data.store(), viewer, strict)[
                    "order_list"
                ],
                "order_id",
                "customer_name",
            )
        )
        == expected
    )
    items_df = visibility.filter_visible_items(
        *data.tables(ORDER_ITEMS, ORDERS), viewer, strict
    )
    assert {
        order_id for (order_id,) in rows(items_df, "order_id")
    } == expected.keys() - {"2"}


def test_sql_views_filter_by_viewer_variable(data):
    serving.define_visible_tables(data.store())
    count_exprs = ", ".join(
        f"(SELECT count(*) FROM visible_{name}) AS {name}"
        for name in ("customers", "orders", "order_items")
    )
    for viewer, expected in {
        "NULL": (1, 1, 1),
        "'u1'": (1, 3, 3),
        "'u2'": (2, 1, 1),
    }.items():
        data.spark.sql(f"SET VARIABLE viewer = {viewer}")
        assert rows(data.spark.sql(f"SELECT {count_exprs}")) == [expected]


def test_audits_report_missing_columns_and_include_empty_tables(export):
    empty_data = export()
    checks_df = audits.check_required_fields(
        {CUSTOMERS: empty_data.read(CUSTOMERS).drop("name", "platform")}
    )
    assert collect_by_key(checks_df.drop("table_name")) == {
        "id": ("✓", "✓", 0, 0),
        "name": ("✗", "✗", None, None),
        "user_id": ("✓", "N/A", 0, 0),
        "platform": ("✗", "N/A", None, None),
    }
    assert (
        rows(
            audits.profile_columns(empty_data.stored()),
            "row_count",
            "null_count",
            "distinct_count",
        )
        == [(0, 0, 0)] * 35
    )
    violation_counts = rows(
        governance.findings_by_table(empty_data.spark, empty_data.folder)
    )
    assert violation_counts == [
        (name, *[0] * 6)
        for name in ("shop_customers", "shop_order_items", "shop_orders")
    ]


def test_store_setup_is_idempotent(data, export, store):
    serving.set_up_store(store, data.stored())
    files_before = list_files(store.root)
    serving.set_up_store(Store(store.spark, store.root), export().stored())
    assert list_files(store.root) == files_before
    assert rows(store.spark.sql("SELECT count(*) FROM order_list")) == [(4,)]


def test_refresh_fully_overwrites_published_data(data, export, store):
    serving.refresh_dashboard(data.store(), store, date(2024, 1, 14))
    totals_df = serving.refresh_dashboard(
        export(shop_orders=[order("A", user_id="u9")]).store(), store, date(2030, 1, 1)
    )
    assert sorted(rows(totals_df)) == [
        ("order_list", "u9", 1, 0),
        ("order_summary", "u9", 1, 100),
    ]


def test_owner_reads_only_own_exported_orders(data, store):
    serving.export_owner_order_lists(data.store(), store)
    owner_orders_df = serving.read_owner_order_list(store, "u1")
    assert sorted(rows(owner_orders_df, "order_id", "customer_name")) == [
        ("1", None),
        ("1", None),
        ("2", None),
    ]
    assert serving.read_owner_order_list(store, "u2").isEmpty()
