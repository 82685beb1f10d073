"""Follow-up for collection runs: detect capture outages and queue orders for refetching."""

from pyspark.sql import DataFrame

from orderbarn.operators.frames import aggregate
from orderbarn.operators.intervals import join_intervals
from orderbarn.operators.reports import IS_OPEN
from orderbarn.operators.sequences import with_running_aggregates
from orderbarn.sources.feeds import union_feeds
from orderbarn.sources.files import stage

# Shop keys with the platform lowercased and empty strings converted to null.
NORMALISED_SHOP_KEYS = (
    "nullif(user_id, '') AS user_id",
    "nullif(lower(platform), '') AS platform",
)


def detect_outages(attempts: DataFrame) -> DataFrame:
    """Find each run of consecutive failed attempts per source, owner and platform, in capture order.

    An attempt fails unless its ``outcome`` is 'saved'. ``recovered_at`` is the time of the attempt that ended the
    outage, or null if it is ongoing.
    """
    flagged = attempts.selectExpr(
        "struct(source, user_id, platform) AS series",
        "struct(captured_at, page_id, outcome) AS attempt",
        "outcome = 'saved' AS is_saved",
    )
    # Group attempts by their preceding success: each group holds any failures and the success that ends them.
    runs = aggregate(
        with_running_aggregates(
            flagged,
            "series",
            ["attempt"],
            last_success=("max", "IF(is_saved, attempt, NULL)"),
        ),
        ["series", "last_success"],
        "min(attempt) AS first",
        "max(IF(is_saved, NULL, attempt)) AS last",
        "count_if(NOT is_saved) AS failures",
        "max(IF(is_saved, attempt.captured_at, NULL)) AS recovered_at",
    )
    return runs.filter("failures > 0").selectExpr(
        "series.source",
        "first.page_id AS first_page_id",
        "series.user_id",
        "series.platform",
        "first.captured_at AS started_at",
        "last.captured_at AS last_failed_at",
        "last.outcome AS last_outcome",
        "failures",
        "recovered_at",
    )


def find_orders_during_outages(outages: DataFrame, orders: DataFrame) -> DataFrame:
    """Join the staged output of ``detect_outages`` to each shop's orders placed in ``[started_at, recovered_at)``.

    An ongoing outage is open-ended. An outage without orders yields one row with null order columns.
    """
    outage_keys = ["source", "first_page_id"]
    shop_keys = ["user_id", "platform"]
    bounds = ["started_at", "recovered_at"]
    order_cols = ["order_date", "status", "total_amount"]
    periods = outages.select(*outage_keys, *shop_keys, *bounds)
    shop_orders = orders.selectExpr(
        "id AS order_id", *NORMALISED_SHOP_KEYS, *order_cols
    )
    matched = stage(
        join_intervals(
            shop_orders,
            periods,
            shop_keys,
            *(f"unix_micros({col})" for col in ["order_date", *bounds]),
        )
    )
    unmatched = periods.join(
        matched.select(outage_keys).distinct(), outage_keys, "left_anti"
    )
    return union_feeds(matched, unmatched).select(
        *outage_keys, "order_id", *shop_keys, *bounds, *order_cols
    )


def build_fetch_queue(
    orders: DataFrame, list_rows: DataFrame, responses: DataFrame
) -> DataFrame:
    """Build each shop's fetch queue: orders seen only on list pages, then open orders, least recently fetched first.

    An order missing from the store is assigned to the shop that listed it most recently.
    """
    shop = "struct(nullif(user_id, '') AS user_id, lower(platform) AS platform)"
    listed_orders = list_rows.filter("order_id IS NOT NULL")
    last_seen = aggregate(
        listed_orders,
        ["order_id"],
        f"max_by({shop}, struct(captured_at, page_id)) AS shop",
    )
    missing_orders = last_seen.join(
        orders.selectExpr("id AS order_id"), "order_id", "left_anti"
    )
    open_orders = orders.filter(IS_OPEN).selectExpr(
        "id AS order_id", f"{shop} AS shop", "'open' AS reason"
    )
    fetch_stats = aggregate(
        responses,
        ["order_key AS order_id"],
        "count(DISTINCT doc_id) AS fetches",
        "max(captured_at) AS last_fetch",
    )
    pending = open_orders.union(missing_orders.selectExpr("*", "'not_stored'")).join(
        fetch_stats, "order_id", "left"
    )
    queued = with_running_aggregates(
        pending, "shop", ["reason", "last_fetch", "order_id"], ahead=("sum", "1")
    )
    return queued.selectExpr(
        "order_id",
        "shop.*",
        "reason",
        "nvl(fetches, 0) AS fetches",
        "last_fetch",
        "ahead + 1 AS queue_no",
    )
