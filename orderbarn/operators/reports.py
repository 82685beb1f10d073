"""Sales reports beyond the dashboard's four views. Days and months are in UTC."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbarn.functions.amounts import total
from orderbarn.functions.dates import utc_day, utc_month
from orderbarn.functions.text import literals
from orderbarn.operators.dashboard import SHOP_KEYS
from orderbarn.operators.frames import aggregate
from orderbarn.schemas import TOTAL
from orderbarn.vocabulary import CANCELLED, OPEN_STATUSES, UNPAID

IS_OPEN = f"status IS NULL OR status IN ({literals(OPEN_STATUSES)})"

# 2**14 registers give a standard error of about 0.8%, and exact counts for small groups.
_SKETCH_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1000


def compute_rolling_order_trend(orders: DataFrame) -> DataFrame:
    """Compute each shop's daily and trailing seven-day orders and sales, plus its orders in the prior seven days."""
    daily = aggregate(
        orders,
        [*SHOP_KEYS, f"{utc_day('order_date')} AS order_day"],
        "count(*) AS order_count",
        f"{total('total_amount')} AS sales_amount",
    )

    def window_expr(start_days_ago: int, end_days_ago: int) -> str:
        """Build an OVER clause. Rows are daily, so partition size is bounded by the date range, not by order volume."""
        frame = f"RANGE BETWEEN {start_days_ago} PRECEDING AND {end_days_ago} PRECEDING"
        return f"OVER (PARTITION BY user_id, platform ORDER BY order_day {frame})"

    return daily.selectExpr(
        "*",
        f"sum(order_count) {window_expr(6, 0)} AS orders_7d",
        f"CAST(sum(sales_amount) {window_expr(6, 0)} AS {TOTAL}) AS sales_7d",
        f"coalesce(sum(order_count) {window_expr(13, 7)}, 0) AS orders_prior_7d",
    )


def compute_monthly_sales_rollup(orders: DataFrame) -> DataFrame:
    """Roll up sales by owner, month and platform, with subtotals per month and owner, and a grand total."""
    dimensions = ["user_id", "order_month", "platform"]
    with_month = orders.withColumn("order_month", F.expr(utc_month("order_date")))
    metrics = (
        "CASE grouping_id() WHEN 0 THEN 'platform' WHEN 1 THEN 'month' WHEN 3 THEN 'owner' ELSE 'all' END AS level",
        "count(*) AS order_count",
        f"{total('total_amount')} AS sales_amount",
        f"{total(f'IF(status = {CANCELLED!r}, total_amount, NULL)')} AS cancelled_amount",
        "count(DISTINCT customer_id) AS customer_count",
    )
    return (
        with_month.rollup(*dimensions)
        .agg(*map(F.expr, metrics))
        .selectExpr("level", "* EXCEPT (level)")
    )


def compute_open_order_backlog(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the unshipped backlog per owner, product and unit, across platforms."""
    open_orders = orders.filter(IS_OPEN)
    return aggregate(
        items.join(
            open_orders.selectExpr("id AS order_id", "user_id", "status", "order_date"),
            "order_id",
        ),
        ["user_id", "product_name", "lower(unit) AS unit"],
        f"{total('quantity')} AS open_quantity",
        f"{total(f'IF(status = {UNPAID!r}, quantity, NULL)')} AS unpaid_quantity",
        f"{total('subtotal')} AS open_amount",
        "count(DISTINCT order_id) AS order_count",
        "min(order_date) AS oldest_order",
    )


def estimate_customer_counts(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers by platform and month, by each dimension alone, and overall.

    HyperLogLog sketches are built once per platform and month; the coarser groups are unions of those sketches.
    """
    sketches = aggregate(
        orders,
        ["platform", f"{utc_month('order_date')} AS order_month"],
        "count(*) AS orders",
        # Prefix the id because the sketch skips empty strings, which count as valid ids here.
        f"hll_sketch_agg(concat('#', customer_id), {_SKETCH_BITS}) AS buyers",
    )
    return sketches.cube("platform", "order_month").agg(
        F.expr("sum(orders) AS order_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS approx_customers"),
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each shop's order totals, using mergeable summaries."""
    quantiles = f"approx_percentile(total_amount, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS quantiles"
    return aggregate(
        orders, SHOP_KEYS, "count(*) AS order_count", quantiles
    ).selectExpr(
        *SHOP_KEYS,
        "order_count",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    )
