"""Schema definitions for the input feeds and the customers, orders and order items tables."""

from collections.abc import Mapping
from dataclasses import dataclass

TEXT = "string"
INSTANT = "timestamp"
COUNT = "bigint"
AMOUNT = "decimal(10,2)"
SENT_AMOUNT = "decimal(14,2)"
TOTAL = "decimal(20,2)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, ordered columns with their data types, constraints and storage layout."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    file_format: str = "parquet"
    partitioned_by: tuple[str, ...] = ()
    # Imports and compactions sort by these columns so that filters can skip most files without an index.
    sorted_by: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def amounts(self) -> list[str]:
        return [name for name, data_type in self.columns.items() if data_type == AMOUNT]

    @property
    def takes_upserts(self) -> bool:
        """Whether the table supports upserts. Such tables have a single key column and audit timestamps."""
        return "updated_at" in self.columns


def columns_of_type(kind: str, *names: str) -> dict[str, str]:
    """Map each column name to the data type ``kind``."""
    return dict.fromkeys(names, kind)


# Capture metadata: platform, owner, job and timestamp. Platform and owner are unnormalized caller input.
ENVELOPE = {
    **columns_of_type(TEXT, "platform", "user_id", "job_id"),
    "captured_at": INSTANT,
}
AUDIT_TIMES = columns_of_type(INSTANT, "created_at", "updated_at")

CUSTOMERS = Table(
    "shop_customers",
    {
        **columns_of_type(
            TEXT,
            "id",
            "name",
            "email",
            "phone",
            "postal_code",
            "address",
            "platform",
            "user_id",
        ),
        **AUDIT_TIMES,
    },
    key=("id",),
    required=("id", "name"),
    sorted_by=("user_id", "email"),
)
ORDERS = Table(
    "shop_orders",
    {
        **columns_of_type(TEXT, "id", "order_number", "platform", "customer_id"),
        "order_date": INSTANT,
        "status": TEXT,
        "total_amount": AMOUNT,
        "payment_method": TEXT,
        **columns_of_type(AMOUNT, "shipping_fee", "tax"),
        **columns_of_type(TEXT, "user_id", "job_id"),
        **AUDIT_TIMES,
    },
    key=("id",),
    required=("id", "platform", "order_date", "total_amount"),
    sorted_by=("user_id", "platform", "order_date"),
)
ORDER_ITEMS = Table(
    "shop_order_items",
    {
        **columns_of_type(TEXT, "id", "order_id", "product_id", "product_name"),
        "quantity": AMOUNT,
        "unit": TEXT,
        **columns_of_type(AMOUNT, "price", "subtotal"),
        "sku": TEXT,
        **AUDIT_TIMES,
    },
    key=("id",),
    required=("id", "order_id", "product_name", "quantity", "price", "subtotal"),
    sorted_by=("order_id",),
)
# Listed in dependency order: parent tables before child tables.
STORED_TABLES = (CUSTOMERS, ORDERS, ORDER_ITEMS)
# Maps each child table to its foreign key column and parent table.
PARENTS = {ORDERS: ("customer_id", CUSTOMERS), ORDER_ITEMS: ("order_id", ORDERS)}


def value_columns(table: Table) -> list[str]:
    """Return a stored table's writable columns, excluding key and audit columns."""
    return [
        name
        for name in table.columns
        if name not in table.key and name not in AUDIT_TIMES
    ]


# In every feed, rows with the same key are exact duplicates.
COLLECT_JOBS = Table(
    "collect_jobs",
    {
        **columns_of_type(
            TEXT, "job_id", "run_kind", "platform", "user_id", "login_url", "target_url"
        ),
        "requested_at": INSTANT,
    },
    key=("job_id",),
)
DETAIL_PAGES = Table(
    "detail_pages",
    {
        "page_id": "bigint",
        **columns_of_type(TEXT, "target_url", "url", "html"),
        **ENVELOPE,
    },
    key=("page_id",),
)
LIST_PAGES = Table(
    "list_pages",
    {"page_id": "bigint", **columns_of_type(TEXT, "url", "html"), **ENVELOPE},
    key=("page_id",),
)
REDESIGNED_PAGES = Table("redesigned_pages", LIST_PAGES.columns, key=("page_id",))
ORDER_DOCUMENTS = Table(
    "order_documents",
    {"doc_id": "bigint", **columns_of_type(TEXT, "order_key", "raw"), **ENVELOPE},
    key=("doc_id",),
)
SCRAPED_ROWS = Table(
    "scraped_rows",
    {
        "row_id": "bigint",
        **columns_of_type(
            TEXT, "order_id", "customer", "total", "order_date", "status"
        ),
        **ENVELOPE,
    },
    key=("row_id",),
)


def _change_feed_table(table: Table, name: str) -> Table:
    """Define the feed of unvalidated changes to ``table``. Its amounts may exceed the table's decimal precision."""
    fields = {
        column: SENT_AMOUNT if column in table.amounts else table.columns[column]
        for column in value_columns(table)
    }
    metadata_fields = {
        "write_id": "bigint",
        "sent_at": INSTANT,
        **columns_of_type(TEXT, "caller_id", "op", "id"),
    }
    return Table(name, {**metadata_fields, **fields}, key=("write_id",))


CUSTOMER_WRITES = _change_feed_table(CUSTOMERS, "customer_writes")
ORDER_WRITES = _change_feed_table(ORDERS, "order_writes")
ITEM_WRITES = _change_feed_table(ORDER_ITEMS, "item_writes")
WRITE_FEEDS = {
    CUSTOMERS: CUSTOMER_WRITES,
    ORDERS: ORDER_WRITES,
    ORDER_ITEMS: ITEM_WRITES,
}
