"""DuckDB reference SQL for the ``queries.dashboard`` results."""

from orderbarn.queries.store_sql import UPSERT_ORDERS

VIEWER = "'00000000-0000-4000-8000-000000000001'"


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def build_summary_sql(orders: str, items: str) -> str:
    """Build the summary metrics query. ``orders`` and ``items`` are table names or subqueries."""
    return f"""
SELECT user_id, platform, count(DISTINCT head.id) AS total_orders,
       sum(total_amount)::DECIMAL(20, 2) AS total_sales,
       sum(coalesce(quantity, 0))::DECIMAL(20, 2) AS total_quantity_kg,
       count(DISTINCT customer_id) AS total_customers
FROM {orders} head LEFT JOIN {items} line ON line.order_id = head.id
GROUP BY user_id, platform
"""


ORDER_SUMMARY = build_summary_sql("shop_orders", "shop_order_items")

ORDER_SUMMARY_EXACT = """
SELECT user_id, platform, count(*) AS total_orders, sum(total_amount)::DECIMAL(20, 2) AS total_sales,
       coalesce(sum(quantity), 0)::DECIMAL(20, 2) AS total_quantity,
       coalesce(sum(kilograms), 0)::DECIMAL(20, 2) AS quantity_in_kg,
       count(DISTINCT customer_id) AS total_customers
FROM shop_orders
LEFT JOIN (SELECT order_id, sum(quantity) AS quantity, sum(quantity) FILTER (lower(unit) = 'kg') AS kilograms
           FROM shop_order_items GROUP BY order_id) ON order_id = id
GROUP BY user_id, platform
"""

WEEKLY_ORDER_TREND = f"""
SELECT user_id, platform, day_of_week, '日月火水木金土'[day_of_week + 1] AS day_name, count(*) AS order_count
FROM (SELECT *, dayofweek({utc_day("order_date")})::INTEGER AS day_of_week FROM shop_orders)
WHERE {utc_day("order_date")} >= DATE '2025-06-23'
GROUP BY user_id, platform, day_of_week
ORDER BY day_of_week
"""

PRODUCT_ORDER_RATIO = """
WITH sized AS (SELECT id, user_id, platform, count(*) OVER (PARTITION BY user_id, platform) AS n FROM shop_orders)
SELECT user_id, platform, product_name, count(DISTINCT order_id) AS order_count,
       sum(quantity)::DECIMAL(20, 2) AS total_quantity, sum(subtotal)::DECIMAL(20, 2) AS total_amount,
       IF(user_id IS NULL, NULL, (20000 * order_count + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS percentage
FROM shop_order_items JOIN sized ON sized.id = order_id
GROUP BY user_id, platform, product_name, n
"""


def build_order_list_sql(customer_predicate: str = "true") -> str:
    return f"""
SELECT head.id AS order_id, order_number, order_date, head.platform, buyer.name AS customer_name,
       product_name, quantity, unit, total_amount, status, head.user_id
FROM shop_orders head
LEFT JOIN shop_order_items line ON line.order_id = head.id
LEFT JOIN shop_customers buyer ON buyer.id = head.customer_id AND {customer_predicate}
"""


ORDER_LIST = (
    f"SELECT * FROM ({build_order_list_sql()}) ORDER BY order_date DESC, order_id"
)

FILTER_ORDER_LIST = f"""
SELECT * FROM ({build_order_list_sql()})
WHERE user_id = {VIEWER} AND platform IN ('base', 'shopify', 'rakuten')
  AND {utc_day("order_date")} BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
  AND status IN ('対応済', '処理済') AND contains(product_name, 'kg')
ORDER BY order_date DESC, order_id
"""

LATEST_ORDERS_PER_OWNER = """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY order_date DESC, id)::INTEGER AS position,
       id AS order_id, order_date, platform, status, total_amount,
       (SELECT name FROM shop_customers c WHERE c.id = o.customer_id) AS customer_name,
       (SELECT count(*) FROM shop_order_items i WHERE i.order_id = o.id) AS line_count
FROM shop_orders o
QUALIFY position <= 20
"""

REFRESH_DASHBOARD = f"""
SELECT view_name, user_id, count(*) AS row_count, coalesce(sum(figure), 0)::DECIMAL(20, 2) AS control_total
FROM (SELECT 'order_summary' AS view_name, user_id, total_sales AS figure FROM ({ORDER_SUMMARY})
      UNION ALL SELECT 'weekly_order_trend', user_id, order_count FROM ({WEEKLY_ORDER_TREND})
      UNION ALL SELECT 'product_order_ratio', user_id, total_amount FROM ({PRODUCT_ORDER_RATIO})
      UNION ALL SELECT 'order_list', user_id, quantity FROM ({ORDER_LIST}))
GROUP BY view_name, user_id
"""

REFRESH_CHANGED_SUMMARIES = f"""
SELECT coalesce(b.user_id, a.user_id) AS user_id, coalesce(b.platform, a.platform) AS platform,
       CASE WHEN a.total_orders IS NULL THEN 'added' WHEN b.total_orders IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       b.total_orders, b.total_sales, b.total_quantity_kg, b.total_customers
FROM ({ORDER_SUMMARY}) a
FULL JOIN ({build_summary_sql(f"({UPSERT_ORDERS})", "shop_order_items")}) b
  ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.platform = b.platform
WHERE (a.total_orders, a.total_sales, a.total_quantity_kg, a.total_customers)
      IS DISTINCT FROM (b.total_orders, b.total_sales, b.total_quantity_kg, b.total_customers)
"""

ROLLING_ORDER_TREND = f"""
WITH dated AS (SELECT user_id, platform, {utc_day("order_date")} AS order_day, total_amount FROM shop_orders)
SELECT d.user_id, d.platform, d.order_day,
       count(*) FILTER (o.order_day = d.order_day) AS order_count,
       sum(total_amount) FILTER (o.order_day = d.order_day)::DECIMAL(20, 2) AS sales_amount,
       count(*) FILTER (d.order_day - o.order_day < 7) AS orders_7d,
       sum(total_amount) FILTER (d.order_day - o.order_day < 7)::DECIMAL(20, 2) AS sales_7d,
       count(*) FILTER (d.order_day - o.order_day >= 7) AS orders_prior_7d
FROM (SELECT DISTINCT user_id, platform, order_day FROM dated) d
JOIN dated o ON o.user_id IS NOT DISTINCT FROM d.user_id AND o.platform = d.platform
            AND o.order_day BETWEEN d.order_day - 13 AND d.order_day
GROUP BY d.user_id, d.platform, d.order_day
"""

MONTHLY_SALES_ROLLUP = f"""
WITH dated AS (SELECT *, date_trunc('month', {utc_day("order_date")})::DATE AS order_month FROM shop_orders)
SELECT CASE WHEN grouping(platform) = 0 THEN 'platform' WHEN grouping(order_month) = 0 THEN 'month'
            WHEN grouping(user_id) = 0 THEN 'owner' ELSE 'all' END AS level,
       user_id, order_month, platform, count(*) AS order_count, sum(total_amount)::DECIMAL(20, 2) AS sales_amount,
       coalesce(sum(total_amount) FILTER (status = 'キャンセル'), 0)::DECIMAL(20, 2) AS cancelled_amount,
       count(DISTINCT customer_id) AS customer_count
FROM dated
GROUP BY ROLLUP (user_id, order_month, platform)
HAVING count(*) > 0
"""

OPEN_ORDER_BACKLOG = """
SELECT user_id, product_name, lower(i.unit) AS unit, sum(quantity)::DECIMAL(20, 2) AS open_quantity,
       coalesce(sum(quantity) FILTER (status = '入金待ち'), 0)::DECIMAL(20, 2) AS unpaid_quantity,
       sum(subtotal)::DECIMAL(20, 2) AS open_amount, count(DISTINCT order_id) AS order_count,
       min(order_date) AS oldest_order
FROM shop_order_items i JOIN shop_orders o ON o.id = i.order_id
WHERE status IS NULL OR status IN ('入金待ち', '未対応', '対応中', '未処理', '処理中')
GROUP BY user_id, product_name, lower(i.unit)
"""
