"""DuckDB reference SQL for the ``queries.analytics`` results that are exact and expressible in SQL."""

from orderbarn.queries.dashboard_sql import utc_day

FREQUENT_PRODUCT_SETS = """
WITH RECURSIVE contents AS (
    SELECT DISTINCT user_id, owner_orders, order_id, product_name
    FROM shop_order_items i
    JOIN (SELECT id, user_id, count(*) OVER (PARTITION BY user_id) AS owner_orders FROM shop_orders) o
      ON o.id = i.order_id
    WHERE user_id IS NOT NULL AND product_name != '商品名不明'
), occurrences AS (
    SELECT user_id, owner_orders, order_id, [product_name] AS products FROM contents
    UNION ALL
    SELECT s.user_id, s.owner_orders, s.order_id, list_append(s.products, product_name)
    FROM occurrences s JOIN contents c ON c.order_id = s.order_id AND product_name > s.products[-1]
    WHERE len(s.products) < 4
    QUALIFY count(*) OVER (PARTITION BY s.user_id, s.products, product_name) * 100 >= greatest(300, s.owner_orders)
)
SELECT user_id, products, count(*) AS order_count, count(*) / owner_orders AS share
FROM occurrences WHERE len(products) > 1
GROUP BY user_id, products, owner_orders
"""

REPEAT_BUYER_COHORTS = f"""
WITH dated AS (
    SELECT user_id, customer_id, total_amount, date_trunc('month', {utc_day("order_date")})::DATE AS order_month,
           min(order_month) OVER (PARTITION BY user_id, customer_id) AS cohort_month
    FROM shop_orders WHERE customer_id IS NOT NULL AND status IS DISTINCT FROM 'キャンセル'
)
SELECT user_id, cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_buyers, count(*) AS order_count,
       sum(total_amount)::DECIMAL(20, 2) AS sales_amount, active_buyers / cohort_size AS retention
FROM (SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY user_id, cohort_month) AS cohort_size FROM dated)
GROUP BY user_id, cohort_month, order_month, cohort_size
"""
