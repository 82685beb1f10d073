"""Order list jobs: scrape captured list pages, and save or migrate previously scraped rows."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbarn.analytics import selectors
from orderbarn.operators import lists, matching, scraped
from orderbarn.operators.deletions import TOMBSTONE_TABLES
from orderbarn.operators.frames import ensure_min_partitions
from orderbarn.operators.lists import PROFILES, ListSelectorProfile
from orderbarn.operators.writes import exclude_ids
from orderbarn.schemas import (
    AMOUNT,
    COUNT,
    CUSTOMERS,
    ENVELOPE,
    INSTANT,
    ORDERS,
    SCRAPED_ROWS,
    TEXT,
    Table,
    columns_of_type,
)
from orderbarn.sources.files import ScratchDir, stage
from orderbarn.sources.store import Store, Write

_FLAT_ORDER_COLUMNS = columns_of_type(TEXT, "order_id", "customer_name", "total")
LIST_ORDERS = Table(
    "list_orders",
    {
        "page_id": "bigint",
        "row_no": "int",
        "platform": TEXT,
        **_FLAT_ORDER_COLUMNS,
        **columns_of_type(TEXT, "user_id", "job_id"),
    },
    key=("page_id", "row_no"),
)
SCRAPED_ORDERS = Table(
    "scraped_orders",
    {
        "row_id": "bigint",
        **columns_of_type(TEXT, "user_id", "platform"),
        **_FLAT_ORDER_COLUMNS,
        **columns_of_type(TEXT, "job_id", "order_date", "status"),
    },
    key=("row_id",),
)
_QUARANTINE_COLUMNS = {
    **columns_of_type(TEXT, "order_id", "customer_name", "status", "reason"),
    "total_amount": AMOUNT,
    "order_date": INSTANT,
    **ENVELOPE,
}
QUARANTINED_ROWS = Table(
    "quarantined_scraped_rows",
    {"row_id": "bigint", **_QUARANTINE_COLUMNS},
    key=("row_id",),
)
QUARANTINED_LIST_ROWS = Table(
    "quarantined_list_rows",
    {"page_id": "bigint", "row_no": "int", **_QUARANTINE_COLUMNS},
    key=("page_id", "row_no"),
)
UNREAD_PAGES = Table(
    "unread_list_pages", {"page_id": "bigint", **ENVELOPE}, key=("page_id",)
)
ROW_MATCHES = Table(
    "row_matches",
    {"row_id": "bigint", "order_id": TEXT, "gap": AMOUNT, "same_name": "boolean"},
)
MATCH_PRECISION = Table(
    "row_match_precision",
    {
        "evidence": TEXT,
        **columns_of_type(COUNT, "hidden_rows", "findable", "matched", "correct"),
        **columns_of_type("double", "precision", "recall"),
    },
)
# Scraped-row schema for list pages, with a composite ``row_id`` that sorts by page and then by row number.
_LIST_ROWS = Table(
    "list_rows",
    {**SCRAPED_ROWS.columns, "row_id": "struct<page_id: bigint, row_no: int>"},
)


def collect_lists(
    pages: DataFrame,
    store: Store,
    profiles: Mapping[str, ListSelectorProfile] = PROFILES,
    row_limit: int | None = None,
) -> DataFrame:
    """Scrape list pages for the platforms in ``profiles`` into ``LIST_ORDERS``. Returns the outcome for each page.

    Use ``lists.get_profiles`` to select platforms. Pages from other platforms and login redirects are only reported.
    """
    pages = stage(lists.scrape_pages(ensure_min_partitions(pages), profiles, row_limit))
    store.commit(
        Write("append", LIST_ORDERS, lists.explode_rows_with_fallback_ids(pages))
    )
    return lists.page_report(pages)


def collect_platform_lists(
    pages: DataFrame, store: Store, platform: str, row_limit: int | None = None
) -> DataFrame:
    """Run ``collect_lists`` on only the given platform's pages."""
    return collect_lists(
        pages.filter(F.lower("platform") == platform.lower()),
        store,
        lists.get_profiles(platform),
        row_limit,
    )


def append_scraped_rows(rows: DataFrame, store: Store) -> bool:
    """Append scraped rows to ``SCRAPED_ORDERS`` without duplicates or updates. Returns False for an empty batch."""
    return store.commit(Write("append", SCRAPED_ORDERS, scraped.to_flat_orders(rows)))


def migrate_scraped_orders(
    rows: DataFrame, store: Store, run_time: datetime
) -> DataFrame:
    """Insert scraped orders that are not yet stored, with their buyers as customers. Returns the new order ids."""
    return _migrate(scraped.normalise(rows), QUARANTINED_ROWS, store, run_time)


def load_lists(pages: DataFrame, store: Store, run_time: datetime) -> DataFrame:
    """Run the list pipeline end to end: scrape and migrate every row of the pages. Returns the new order ids.

    Existing rows are unchanged. Rows without a real order id go to ``QUARANTINED_LIST_ROWS``.
    """
    extracted = lists.explode_rows(lists.scrape_pages(ensure_min_partitions(pages)))
    rows = extracted.selectExpr(
        "*", "struct(page_id, row_no) AS row_id", "customer_name AS customer"
    )
    return _migrate(
        scraped.normalise(rows, _LIST_ROWS).select("*", "row_id.*"),
        QUARANTINED_LIST_ROWS,
        store,
        run_time,
    )


def collect_redesigned_lists(outlined_pages: DataFrame, store: Store) -> DataFrame:
    """Like ``collect_lists``, but scrape outlined pages in unknown layouts with selectors learned from stored orders.

    Pages that cannot be parsed, because too few rows in their layout match stored orders, go to ``UNREAD_PAGES``.
    """
    outlined_pages = stage(outlined_pages)
    learned_selectors = selectors.learn_selectors(
        outlined_pages, store.read(CUSTOMERS), store.read(ORDERS)
    )
    pages = stage(
        selectors.scrape_with_learned_selectors(outlined_pages, learned_selectors)
    )
    store.commit(
        Write("append", LIST_ORDERS, lists.explode_rows_with_fallback_ids(pages)),
        Write("append", UNREAD_PAGES, pages.filter("outcome = 'no_rows'")),
    )
    return lists.page_report(pages)


def match_rows_without_id(rows: DataFrame, store: Store) -> DataFrame:
    """Overwrite ``ROW_MATCHES`` with the best-matching stored order for each scraped row without an id.

    Returns ``MATCH_PRECISION``, which estimates match quality from the rows that do have an id.
    """
    orders = store.read(ORDERS)
    matched = matching.match_rows(
        scraped.normalise(ensure_min_partitions(rows)), store.read(CUSTOMERS), orders
    )
    store.commit(
        Write("replace", ROW_MATCHES, matched.filter("hidden_id IS NULL")),
        Write("replace", MATCH_PRECISION, matching.measure_precision(matched, orders)),
    )
    return store.read(MATCH_PRECISION)


def _migrate(
    normalised: DataFrame, quarantine_table: Table, store: Store, run_time: datetime
) -> DataFrame:
    """Insert new orders and buyers, skipping tombstoned ids so that old orders still listed do not restore them."""

    def exclude_deleted(rows: DataFrame, table: Table) -> DataFrame:
        return exclude_ids(rows, store.read(TOMBSTONE_TABLES[table.name]))

    with ScratchDir(store.spark) as scratch:
        normalised = scratch.stage(normalised)
        new_orders = stage(
            exclude_deleted(
                scraped.build_new_orders(normalised, store.read(ORDERS), run_time),
                ORDERS,
            )
        )
        store.commit(
            Write(
                "append",
                CUSTOMERS,
                exclude_deleted(scraped.buyers(new_orders), CUSTOMERS),
            ),
            Write("append", ORDERS, new_orders),
            Write("append", quarantine_table, scraped.get_rejected_rows(normalised)),
        )
    return new_orders.select("id")
