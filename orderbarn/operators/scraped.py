"""Normalise flat rows of display text scraped from order lists and map them to the three-table model."""

from datetime import datetime

from pyspark.sql import DataFrame

from orderbarn.functions.amounts import parse_displayed_amount
from orderbarn.functions.dates import timestamp_literal, parse_timestamp
from orderbarn.functions.text import nfkc
from orderbarn.operators.frames import aggregate, compute_once
from orderbarn.schemas import SCRAPED_ROWS, Table
from orderbarn.sources.feeds import conform_to_schema
from orderbarn.vocabulary import DEFAULT_STATUS, NOT_FOUND

_DISPLAY_COLUMNS = ("order_id", "customer", "total", "status", "platform")


def to_flat_orders(rows: DataFrame) -> DataFrame:
    """Return distinct, unparsed rows in the flat order table's schema. The date and status columns are optional."""
    return (
        conform_to_schema(rows, SCRAPED_ROWS)
        .selectExpr(
            "row_id",
            "user_id",
            "platform",
            "coalesce(order_id, '') AS order_id",
            "coalesce(customer, '') AS customer_name",
            "coalesce(total, '') AS total",
            "job_id",
            "order_date",
            "status",
        )
        .distinct()
    )


def normalise(rows: DataFrame, feed: Table = SCRAPED_ROWS) -> DataFrame:
    """Parse scraped rows into typed order fields, keeping duplicates. Unparseable dates default to the capture time."""
    prepared = compute_once(
        conform_to_schema(rows, feed),
        **{f"folded_{column}": f"trim({nfkc(column)})" for column in _DISPLAY_COLUMNS},
        stated_date=parse_timestamp("order_date"),
    )

    def null_if_missing(column: str) -> str:
        return f"IF(folded_{column} IN ('', '{NOT_FOUND}'), NULL, folded_{column})"

    return prepared.selectExpr(
        "row_id",
        f"{null_if_missing('order_id')} AS order_id",
        f"lower({null_if_missing('platform')}) AS platform",
        "nullif(user_id, '') AS user_id",
        f"{null_if_missing('customer')} AS customer_name",
        f"{parse_displayed_amount('folded_total')} AS total_amount",
        "coalesce(stated_date, captured_at) AS order_date",
        "stated_date IS NULL AS date_assumed",
        f"coalesce({null_if_missing('status')}, '{DEFAULT_STATUS}') AS status",
        "job_id",
        "captured_at",
    )


def get_rejected_rows(normalised: DataFrame) -> DataFrame:
    """Return the distinct rows missing an order id or platform, with the rejection ``reason``."""
    invalid_rows = normalised.filter("order_id IS NULL OR platform IS NULL")
    return invalid_rows.selectExpr(
        "*", "IF(order_id IS NULL, 'no_id', 'no_platform') AS reason"
    ).distinct()


def build_new_orders(
    normalised: DataFrame, orders: DataFrame, run_time: datetime
) -> DataFrame:
    """Build an order row, including ``customer_name``, from the latest scraped row of each order not yet stored.

    Order lists show only the customer's name, so the customer id is a hash of platform, owner and name. It is stable
    across runs and does not collide with platform ids or e-mail keys.
    """
    fields = (
        "platform, user_id, order_date, status, total_amount, customer_name, job_id"
    )
    valid_rows = normalised.filter("order_id IS NOT NULL AND platform IS NOT NULL")
    latest = aggregate(
        valid_rows,
        ["order_id AS id"],
        f"max_by(struct({fields}), struct(captured_at, row_id)) AS last",
    )
    new_orders = latest.join(orders.select("id"), "id", "left_anti").select(
        "id", "last.*"
    )
    customer_id_expr = "concat('scraped-', sha2(to_json(array(platform, user_id, customer_name)), 256))"
    return new_orders.selectExpr(
        "* EXCEPT (total_amount)",
        "id AS order_number",
        f"IF(customer_name IS NULL, NULL, {customer_id_expr}) AS customer_id",
        "coalesce(total_amount, 0) AS total_amount",
        "0 AS shipping_fee",
        "0 AS tax",
        f"{timestamp_literal(run_time)} AS created_at",
        f"{timestamp_literal(run_time)} AS updated_at",
    )


def buyers(new_orders: DataFrame) -> DataFrame:
    """Return one row per distinct customer in the output of ``build_new_orders``."""
    orders_with_customer = new_orders.filter("customer_id IS NOT NULL")
    return orders_with_customer.selectExpr(
        "customer_id AS id",
        "customer_name AS name",
        "platform",
        "user_id",
        "created_at",
        "updated_at",
    ).distinct()
