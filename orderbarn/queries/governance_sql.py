"""DuckDB SQL equivalents of the queries in ``queries.governance``."""

from orderbarn.queries.dashboard_sql import VIEWER, build_order_list_sql
from orderbarn.schemas import STORED_TABLES

VISIBLE_ORDERS = f"""
SELECT o.id, o.user_id, o.platform, order_date, status, total_amount, customer_id,
       c.name AS customer_name, c.email AS customer_email
FROM shop_orders o
LEFT JOIN shop_customers c ON c.id = o.customer_id AND coalesce(c.user_id, {VIEWER}) = {VIEWER}
WHERE coalesce(o.user_id, {VIEWER}) = {VIEWER}
"""

VISIBLE_ORDER_ITEMS = f"SELECT * FROM shop_order_items WHERE order_id IN (SELECT id FROM ({VISIBLE_ORDERS}))"

STRICT_ORDER_LIST = f"{build_order_list_sql('buyer.user_id = head.user_id')} WHERE head.user_id IS NOT NULL"

VISIBILITY_BY_USER = """
WITH owned AS (
    SELECT 'shop_customers' AS table_name, user_id FROM shop_customers
    UNION ALL SELECT 'shop_orders', user_id FROM shop_orders
    UNION ALL SELECT 'shop_order_items', user_id FROM shop_order_items i JOIN shop_orders o ON o.id = i.order_id)
SELECT user_id, table_name,
       (SELECT count(*) FROM owned r WHERE r.table_name = u.table_name AND r.user_id = u.user_id) AS strict_rows,
       (SELECT count(*) FROM owned r
        WHERE r.table_name = u.table_name AND coalesce(r.user_id, u.user_id) = u.user_id) AS shared_rows
FROM (SELECT user_id, unnest(['shop_customers', 'shop_orders', 'shop_order_items']) AS table_name
      FROM (SELECT DISTINCT user_id FROM owned WHERE user_id IS NOT NULL)) u
"""

CHECK_INSERT_RIGHTS = """
SELECT DISTINCT table_name, write_id, id, caller_id,
       CASE WHEN is_orphan THEN 'no_order' WHEN user_id IS NULL OR user_id = caller_id THEN 'accepted'
            ELSE 'foreign_owner' END AS verdict
FROM (SELECT 'shop_customers' AS table_name, write_id, op, id, caller_id, user_id, false AS is_orphan
      FROM customer_writes
      UNION ALL
      SELECT 'shop_orders', write_id, op, id, caller_id, user_id, false FROM order_writes
      UNION ALL
      SELECT 'shop_order_items', write_id, op, w.id, caller_id, o.user_id, o.id IS NULL
      FROM item_writes w LEFT JOIN shop_orders o ON o.id = w.order_id)
WHERE op IN ('insert', 'upsert')
"""

SCOPE_UPDATES_AND_DELETES = """
SELECT DISTINCT table_name, write_id, id, op,
       CASE WHEN found IS NULL THEN 'not_found' WHEN sees_now IS NOT TRUE THEN 'hidden'
            WHEN op = 'update' AND sees_later IS NOT TRUE THEN 'moves_away' ELSE 'allowed' END AS verdict
FROM (SELECT 'shop_customers' AS table_name, write_id, w.id, op, s.id AS found,
             s.user_id IS NULL OR s.user_id = caller_id AS sees_now,
             w.user_id IS NULL OR w.user_id = caller_id AS sees_later
      FROM customer_writes w LEFT JOIN shop_customers s ON s.id = w.id
      UNION ALL
      SELECT 'shop_orders', write_id, w.id, op, s.id,
             s.user_id IS NULL OR s.user_id = caller_id, w.user_id IS NULL OR w.user_id = caller_id
      FROM order_writes w LEFT JOIN shop_orders s ON s.id = w.id
      UNION ALL
      SELECT 'shop_order_items', write_id, w.id, op, s.id,
             a.id IS NOT NULL AND (a.user_id IS NULL OR a.user_id = caller_id),
             w.order_id IS NULL OR (b.id IS NOT NULL AND (b.user_id IS NULL OR b.user_id = caller_id))
      FROM item_writes w
      LEFT JOIN shop_order_items s ON s.id = w.id
      LEFT JOIN shop_orders a ON a.id = s.order_id
      LEFT JOIN shop_orders b ON b.id = w.order_id)
WHERE op IN ('update', 'delete')
"""

_VIOLATION_PREDICATES = {
    "null_value": "{column} IS NULL",
    "out_of_range": "abs({column}) >= 100000000",
    "duplicate_key": "id IN (SELECT id FROM {table} GROUP BY id HAVING count(*) > 1)",
    "dangling_reference": "{column} IS NOT NULL AND NOT EXISTS (FROM {parent} p WHERE p.id = c.{column})",
}
_TABLE_CONSTRAINTS = (
    ("customers", None, {"null_value": "id name", "duplicate_key": "id"}),
    (
        "orders",
        "customers",
        {
            "null_value": "id platform order_date",
            "out_of_range": "total_amount shipping_fee tax",
            "duplicate_key": "id",
            "dangling_reference": "customer_id",
        },
    ),
    (
        "order_items",
        "orders",
        {
            "null_value": "id order_id product_name price subtotal",
            "out_of_range": "quantity price subtotal",
            "duplicate_key": "id",
            "dangling_reference": "order_id",
        },
    ),
)
CONSTRAINT_VIOLATIONS = """
WITH customers AS (FROM shop_customers UNION ALL BY NAME SELECT DISTINCT * FROM customer_writes WHERE op = 'insert'),
     orders AS (FROM shop_orders UNION ALL BY NAME SELECT DISTINCT * FROM order_writes WHERE op = 'insert'),
     order_items AS (FROM shop_order_items UNION ALL BY NAME SELECT DISTINCT * FROM item_writes WHERE op = 'insert')
""" + "\nUNION ALL\n".join(
    f"SELECT 'shop_{table}' AS table_name, '{rule}' AS rule, '{column}' AS column_name, id, count(*) AS row_count "
    f"FROM {table} c WHERE {_VIOLATION_PREDICATES[rule].format(table=table, parent=parent, column=column)} GROUP BY id"
    for table, parent, rules in _TABLE_CONSTRAINTS
    for rule, columns in rules.items()
    for column in columns.split()
)

FINDINGS_BY_TABLE = f"""
SELECT table_name,
       sum(IF(rule = 'duplicate_key', row_count, 0))::BIGINT AS duplicate_keys,
       sum(IF(rule = 'null_value', row_count, 0))::BIGINT AS null_values,
       sum(IF(rule = 'dangling_reference', row_count, 0))::BIGINT AS dangling_references,
       sum(IF(rule = 'out_of_range', row_count, 0))::BIGINT AS out_of_range,
       count(verdict) AS refused_writes,
       (coalesce(sum(row_count), 0) + count(verdict))::BIGINT AS findings
FROM (SELECT unnest(['shop_customers', 'shop_orders', 'shop_order_items']) AS table_name
      UNION ALL BY NAME FROM ({CONSTRAINT_VIOLATIONS})
      UNION ALL BY NAME FROM ({CHECK_INSERT_RIGHTS}) WHERE verdict != 'accepted')
GROUP BY table_name
ORDER BY table_name
"""

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{table.name}' AS table_name, '{column}' AS column_name, {position} AS position, '{data_type}' AS data_type, "
    f"{column not in table.required} AS is_nullable, count(*) AS row_count, count(*) - count({column}) AS null_count, "
    f"count(DISTINCT {column}) AS distinct_count FROM {table.name}"
    for table in STORED_TABLES
    for position, (column, data_type) in enumerate(table.columns.items(), start=1)
)

_COMPLETENESS_CHECK = "IF(count(*) = count({}), '✓', '✗')"
CHECK_REQUIRED_FIELDS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '✓' AS present, {check_template.format(column)} AS complete, "
    f"count(*) - count({column}) AS null_rows, count(*) FILTER ({column}::VARCHAR = '') AS blank_rows FROM {table}"
    for table, check_template, columns in (
        ("shop_customers", _COMPLETENESS_CHECK, "id name"),
        ("shop_customers", "'N/A'", "user_id platform"),
        ("shop_orders", _COMPLETENESS_CHECK, "id platform order_date total_amount"),
        ("shop_orders", "'N/A'", "user_id"),
        (
            "shop_order_items",
            _COMPLETENESS_CHECK,
            "id order_id product_name quantity price subtotal",
        ),
        ("shop_order_items", "'N/A'", "unit"),
    )
    for column in columns.split()
)

RECONCILE_ORDER_TOTALS = """
SELECT o.id AS order_id, user_id, platform, total_amount, count(i.id) AS line_count,
       (coalesce(sum(subtotal), 0) + coalesce(shipping_fee, 0) + coalesce(tax, 0))::DECIMAL(20, 2) AS expected_total,
       (total_amount - expected_total)::DECIMAL(20, 2) AS difference,
       CASE WHEN line_count = 0 THEN 'no_lines' WHEN difference > 0 THEN 'total_higher'
            ELSE 'total_lower' END AS finding
FROM shop_orders o LEFT JOIN shop_order_items i ON i.order_id = o.id
GROUP BY o.id, user_id, platform, total_amount, shipping_fee, tax
HAVING difference != 0
"""

DISPATCH_JOB_REQUESTS = """
WITH routed AS (
    SELECT *, CASE
        WHEN run_kind = 'simple' THEN 'list'
        WHEN run_kind = 'list' AND lower(platform) IN ('base', 'shopify', 'rakuten', 'furusato', 'tabechoku')
            THEN 'list'
        WHEN run_kind = 'generic' AND login_url != '' AND target_url != ''
            THEN IF(platform = 'base', 'base_document', 'embedded_json')
    END AS route
    FROM collect_jobs)
SELECT job_id, user_id,
       CASE run_kind WHEN 'simple' THEN 'base' WHEN 'list' THEN lower(platform) ELSE platform END AS platform,
       route IS NOT NULL AS accepted, route,
       CASE WHEN route IS NOT NULL THEN NULL WHEN run_kind = 'list' THEN 'unsupported_platform'
            WHEN run_kind = 'generic' THEN 'missing_url' ELSE 'unknown_kind' END AS reason
FROM routed
"""

JOB_LINEAGE = """
SELECT job_id, requested_at IS NOT NULL AS logged, run_kind, requested_at, coalesce(orders, 0) AS order_count,
       coalesce(amount, 0)::DECIMAL(20, 2) AS order_total, newest_order, coalesce(scraped, 0) AS scraped_count
FROM collect_jobs
FULL JOIN (SELECT job_id, count(*) AS orders, sum(total_amount) AS amount, max(order_date) AS newest_order
           FROM shop_orders GROUP BY job_id) USING (job_id)
FULL JOIN (SELECT job_id, count(DISTINCT row_id) AS scraped FROM scraped_rows GROUP BY job_id) USING (job_id)
WHERE job_id IS NOT NULL
"""
