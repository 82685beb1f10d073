"""Top buyers and cohort retention.

A buyer is any non-null ``customer_id``, with or without a stored customer record. Months are in UTC.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from orderbarn.functions.amounts import total
from orderbarn.functions.dates import timestamp_literal, utc_month
from orderbarn.operators import frequent_items
from orderbarn.operators.frames import aggregate, broadcast_if_small
from orderbarn.sources.files import stage
from orderbarn.vocabulary import CANCELLED

# Counters per summary. This keeps the error of every count below 0.05% of the summary's orders.
SUMMARY_CAPACITY = 2000
# Inclusive start and end months, each given as any date in that month.
MonthRange = tuple[date, date]


def build_monthly_summaries(
    orders: DataFrame, capacity: int = SUMMARY_CAPACITY
) -> DataFrame:
    """Build a frequent-buyer summary (see ``operators.frequent_items``) per ``platform`` and ``month``."""
    order_months = orders.selectExpr(
        "platform", f"{utc_month('order_date')} AS month", "customer_id"
    )
    return frequent_items.summarise_frequencies(
        order_months, ["platform", "month"], "customer_id", capacity
    )


def top_buyers(
    summaries: DataFrame,
    orders: DataFrame,
    ranges: Iterable[MonthRange],
    places: int = 10,
    capacity: int = SUMMARY_CAPACITY,
) -> DataFrame:
    """Return the most frequent buyers per platform and month range, with exact order counts and spend.

    Candidates come from merging the output of ``build_monthly_summaries``. A single scan then counts only their orders,
    for all ranges at once. An omitted buyer has at most ``group_orders / (capacity + 1)`` more orders than the
    lowest-ranked buyer returned.
    """
    month_ranges = sorted(
        {(start.replace(day=1), end.replace(day=1)) for start, end in ranges}
    )
    if (
        not month_ranges
        or any(start > end for start, end in month_ranges)
        or not 0 < places <= capacity
    ):
        raise ValueError(
            "Give at least one range, none of them backwards, and no more places than counters."
        )
    range_structs = ", ".join(
        f"struct(DATE '{start}' AS from_month, DATE '{end}' AS to_month)"
        for start, end in month_ranges
    )
    group_keys = ["platform", "from_month", "to_month"]
    in_range = "month >= from_month AND month <= to_month"
    range_summaries = summaries.selectExpr(
        "*", f"inline(array({range_structs}))"
    ).filter(in_range)
    merged = frequent_items.merge_summaries(range_summaries, group_keys, capacity)
    candidates = frequent_items.get_top_k_candidates(merged, places).selectExpr(
        *group_keys, "item AS customer_id", "total AS group_orders"
    )

    recent_orders = orders.filter(
        f"order_date >= {timestamp_literal(month_ranges[0][0])}"
    ).selectExpr("*", f"{utc_month('order_date')} month")
    candidate_orders = recent_orders.join(
        broadcast_if_small(stage(candidates)), ["platform", "customer_id"]
    ).filter(in_range)
    buyer_totals = aggregate(
        candidate_orders,
        candidates.columns,
        "count(*) AS order_count",
        f"{total('total_amount')} AS spend",
    )
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(group_keys)} ORDER BY order_count DESC, customer_id) AS buyer_rank"
    ranked = buyer_totals.selectExpr(
        *group_keys, rank_expr, "customer_id", "order_count", "spend", "group_orders"
    )
    return ranked.filter(f"buyer_rank <= {int(places)}")


def build_retention_cohorts(orders: DataFrame) -> DataFrame:
    """Compute active buyers, orders, sales and retention per owner, first-order month and months since then.

    Cancelled orders are excluded. Pre-aggregating per buyer and month limits window partitions to one row per month.
    """
    valid_orders = orders.filter(
        f"customer_id IS NOT NULL AND NOT status <=> '{CANCELLED}'"
    )
    group_keys = ["user_id", "customer_id", f"{utc_month('order_date')} AS month"]
    monthly_totals = aggregate(
        valid_orders, group_keys, "count(*) AS orders", "sum(total_amount) AS sales"
    )
    cohort_metrics = aggregate(
        monthly_totals.selectExpr(
            "*", "min(month) OVER (PARTITION BY user_id, customer_id) AS cohort_month"
        ),
        [
            "user_id",
            "cohort_month",
            "int(months_between(month, cohort_month)) AS months_since",
        ],
        "count(*) AS active_buyers",
        "sum(orders) AS order_count",
        f"{total('sales')} AS sales_amount",
    )
    # All buyers in a cohort are active in its first month, so the maximum is the cohort size.
    with_cohort_size = cohort_metrics.selectExpr(
        "*",
        "max(active_buyers) OVER (PARTITION BY user_id, cohort_month) AS cohort_size",
    )
    return with_cohort_size.selectExpr(
        "user_id",
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_buyers",
        "order_count",
        "sales_amount",
        "active_buyers / cohort_size AS retention",
    )
