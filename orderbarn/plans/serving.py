"""Jobs that initialize the store and serve the dashboard from it."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderbarn.analytics import buyers
from orderbarn.functions.amounts import total
from orderbarn.operators import dashboard, summary_updates, visibility
from orderbarn.operators.deletions import TOMBSTONE_TABLES
from orderbarn.operators.frames import aggregate
from orderbarn.operators.reconciliation import compute_control_totals
from orderbarn.schemas import (
    AMOUNT,
    COUNT,
    INSTANT,
    ORDERS,
    STORED_TABLES,
    TEXT,
    TOTAL,
    Table,
    columns_of_type,
)
from orderbarn.sources.feeds import empty_table, union_feeds
from orderbarn.sources.store import Store, Write, sorted_replacement

_SHOP_COLUMNS = columns_of_type(TEXT, *dashboard.SHOP_KEYS)
_ORDER_ROW_COLUMNS = {
    **columns_of_type(TEXT, *dashboard.ORDER_LIST_COLUMNS),
    "order_date": INSTANT,
    **columns_of_type(AMOUNT, "quantity", "total_amount"),
}
ORDER_SUMMARY = Table("order_summary", {**_SHOP_COLUMNS, **summary_updates.METRICS})
WEEKLY_ORDER_TREND = Table(
    "weekly_order_trend",
    {**_SHOP_COLUMNS, "day_of_week": "int", "day_name": TEXT, "order_count": COUNT},
)
PRODUCT_ORDER_RATIO = Table(
    "product_order_ratio",
    {
        **_SHOP_COLUMNS,
        "product_name": TEXT,
        "order_count": COUNT,
        **columns_of_type(TOTAL, "total_quantity", "total_amount"),
        "percentage": "decimal(5,2)",
    },
)
ORDER_LIST = Table("order_list", _ORDER_ROW_COLUMNS)
# Maps each published view to the column summed for its control total.
PUBLISHED_TABLES = {
    ORDER_SUMMARY: "total_sales",
    WEEKLY_ORDER_TREND: "order_count",
    PRODUCT_ORDER_RATIO: "total_amount",
    ORDER_LIST: "quantity",
}

# Partitioning by owner would create too many small files, so owners are hashed into buckets.
OWNER_BUCKETS = 32
OWNER_ORDER_LISTS = Table(
    "owner_order_lists",
    {**_ORDER_ROW_COLUMNS, "owner_bucket": "int"},
    partitioned_by=("owner_bucket",),
)

BUYER_SUMMARIES = Table(
    "monthly_buyer_summaries",
    {
        "platform": TEXT,
        "month": "date",
        **columns_of_type(COUNT, "total", "error"),
        "counters": "array<struct<item: string, count: bigint>>",
    },
)


def create_tables(
    store: Store, exports: Mapping[Table, DataFrame] | None = None
) -> None:
    """Create any missing tables, seeded from their export if one is given and empty otherwise."""
    initial_data = {
        table: empty_table(store.spark, table) for table in STORED_TABLES
    } | dict(exports or {})
    store.commit(
        *(
            sorted_replacement(table, df)
            for table, df in initial_data.items()
            if not store.has(table)
        )
    )


def set_up_store(
    store: Store,
    exports: Mapping[Table, DataFrame] | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Create missing tables and register the views. Returns control totals read from the store for verification."""
    create_tables(store, exports)
    define_views(store, as_of)
    return compute_control_totals(*store.read_stored().values())


def define_views(store: Store, as_of: date | None = None) -> None:
    """Register the four dashboard views as temporary views over the store's current snapshot."""
    for name, view in dashboard.build_views(
        *store.read_stored().values(), as_of
    ).items():
        view.createOrReplaceTempView(name)


def define_visible_tables(store: Store, strict: bool = False) -> None:
    """Register the temporary views ``visible_customers``, ``visible_orders`` and ``visible_order_items``.

    They apply row-level security for the user in the session variable ``viewer``: ``SET VARIABLE viewer = '...'``.
    """
    customers_view, orders_view, items_view = (
        f"unfiltered_{table.name}" for table in STORED_TABLES
    )
    for name, df in zip(
        (customers_view, orders_view, items_view), store.read_stored().values()
    ):
        df.createOrReplaceTempView(name)
    is_visible = (
        "user_id = session.viewer"
        if strict
        else visibility.is_allowed("user_id", "session.viewer")
    )
    definitions = {
        "visible_customers": f"SELECT * FROM {customers_view} WHERE {is_visible}",
        "visible_orders": f"SELECT * FROM {orders_view} WHERE {is_visible}",
        "visible_order_items": f"SELECT * FROM {items_view} WHERE order_id IN (SELECT id FROM visible_orders)",
    }
    store.spark.sql("DECLARE OR REPLACE VARIABLE viewer STRING")
    for name, definition in definitions.items():
        store.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {definition}")


def build_views_for_viewer(
    store: Store, viewer: str | None, strict: bool = False, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Build the four dashboard views from only the rows visible to the viewer."""
    customers, orders, items = store.read_stored().values()
    # Every view joins line items through their orders, so filtering out an order also excludes its items.
    return dashboard.build_views(
        *(
            visibility.filter_visible_rows(df, viewer, strict)
            for df in (customers, orders)
        ),
        items,
        as_of,
    )


def refresh_dashboard(
    store: Store, serving_store: Store, as_of: date | None = None
) -> DataFrame:
    """Publish the four views from one snapshot of the store, replacing the previous versions in a single commit.

    Returns the row count and control total per view and owner, read from the published tables.
    """
    views = dashboard.build_views(*store.read_stored().values(), as_of)
    serving_store.commit(
        *(Write("replace", table, views[table.name]) for table in PUBLISHED_TABLES)
    )
    control_values = (
        serving_store.read(table).selectExpr(
            f"'{table.name}' AS view_name",
            "user_id",
            f"CAST({column} AS {TOTAL}) AS figure",
        )
        for table, column in PUBLISHED_TABLES.items()
    )
    return aggregate(
        union_feeds(*control_values),
        ["view_name", "user_id"],
        "count(*) AS row_count",
        f"{total('figure')} AS control_total",
    )


def publish_for_search(store: Store, serving_store: Store) -> None:
    """Publish sorted snapshots of the three tables with all pending changes and deletions applied.

    In the source store, a pending change may reassign any row to another owner, so a search needs a full scan. In the
    serving store, a search by owner or date range skips most files, regardless of later writes to the source store.
    """
    serving_store.commit(
        *(sorted_replacement(table, df) for table, df in store.read_stored().items())
    )


def search_orders(
    serving_store: Store, order_filter: dashboard.OrderFilter
) -> DataFrame:
    """Search the orders in the latest snapshot written by ``publish_for_search``."""
    return dashboard.search_orders(*serving_store.read_stored().values(), order_filter)


def top_buyers(
    store: Store, ranges: Iterable[buyers.MonthRange], places: int = 10
) -> DataFrame:
    """Return each platform's most frequent buyers per month range, rebuilding ``BUYER_SUMMARIES`` if orders changed."""
    orders = store.read(ORDERS)
    if store.written_in(BUYER_SUMMARIES) <= max(
        map(store.written_in, (ORDERS, *TOMBSTONE_TABLES.values()))
    ):
        store.commit(
            Write("replace", BUYER_SUMMARIES, buyers.build_monthly_summaries(orders))
        )
    return buyers.top_buyers(store.read(BUYER_SUMMARIES), orders, ranges, places)


def export_owner_order_lists(store: Store, serving_store: Store) -> None:
    """Publish each owner's order list under the strict visibility policy, partitioned for ``read_owner_order_list``."""
    order_lists = visibility.build_strict_order_lists(*store.read_stored().values())
    bucketed = order_lists.withColumn("owner_bucket", _bucket(F.col("user_id")))
    # The rebalance hint splits a bucket skewed by a large owner across multiple tasks.
    clustered = bucketed.hint("rebalance", "owner_bucket").sortWithinPartitions(
        "owner_bucket", "user_id"
    )
    serving_store.commit(Write("replace", OWNER_ORDER_LISTS, clustered))


def read_owner_order_list(serving_store: Store, user_id: str) -> DataFrame:
    """Read one owner's exported order list, scanning only the matching row groups of a single partition."""
    matches_owner = (F.col("owner_bucket") == _bucket(F.lit(user_id))) & (
        F.col("user_id") == user_id
    )
    return (
        serving_store.read(OWNER_ORDER_LISTS).filter(matches_owner).drop("owner_bucket")
    )


def _bucket(user_id: Column) -> Column:
    return F.pmod(F.hash(user_id), F.lit(OWNER_BUCKETS))
