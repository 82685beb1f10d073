"""DuckDB SQL equivalents of the ``queries.store`` queries."""

RUN_TIME = "TIMESTAMPTZ '2025-08-01 00:00:00+00'"

_FIELDS = {
    "shop_customers": "name email phone postal_code address platform user_id",
    "shop_orders": (
        "order_number platform customer_id order_date status total_amount payment_method "
        "shipping_fee tax user_id job_id"
    ),
    "shop_order_items": "order_id product_id product_name quantity unit price subtotal sku",
}


def build_merge_sql(table: str, changes_sql: str) -> str:
    """Build a query that returns ``table`` with the rows from ``changes_sql`` upserted.

    ``changes_sql`` must select ``id``, all value columns, ``sent_at`` and ``sent_id``.
    """
    fields = _FIELDS[table].split()
    latest = (
        f"last({field} ORDER BY sent_at, sent_id) FILTER ({field} IS NOT NULL) AS {field}"
        for field in fields
    )
    return f"""
SELECT coalesce(c.id, s.id) AS id,
       {", ".join(f"coalesce(c.{field}, s.{field}) AS {field}" for field in fields)},
       IF(s.id IS NULL, {RUN_TIME}, s.created_at) AS created_at,
       IF(c.id IS NULL, s.updated_at, {RUN_TIME}) AS updated_at
FROM {table} s FULL JOIN (SELECT id, {", ".join(latest)} FROM ({changes_sql}) GROUP BY id) c ON s.id = c.id
"""


_CUSTOMER_UPSERTS = "SELECT *, write_id AS sent_id FROM customer_writes WHERE op = 'upsert' AND id != ''"
UPSERT_CUSTOMERS = f"SELECT * FROM ({build_merge_sql('shop_customers', _CUSTOMER_UPSERTS)}) WHERE name IS NOT NULL"

_ORDER_UPSERTS = """
SELECT * REPLACE (
           coalesce(nullif(status, ''), '未処理') AS status,
           try_cast(total_amount AS DECIMAL(10, 2)) AS total_amount,
           try_cast(coalesce(shipping_fee, 0) AS DECIMAL(10, 2)) AS shipping_fee,
           try_cast(coalesce(tax, 0) AS DECIMAL(10, 2)) AS tax,
           nullif(platform, '') AS platform, nullif(user_id, '') AS user_id, nullif(job_id, '') AS job_id),
       write_id AS sent_id
FROM order_writes
WHERE op = 'upsert' AND id != '' AND greatest(abs(total_amount), abs(shipping_fee), abs(tax), 0) < 100000000
  AND (customer_id IS NULL OR customer_id IN (SELECT id FROM shop_customers))
"""
UPSERT_ORDERS = f"""
SELECT * REPLACE (coalesce(total_amount, 0)::DECIMAL(10, 2) AS total_amount)
FROM ({build_merge_sql("shop_orders", _ORDER_UPSERTS)})
WHERE platform IS NOT NULL AND order_date IS NOT NULL
"""

_ITEM_UPSERTS = """
SELECT * REPLACE (
           try_cast(coalesce(nullif(quantity, 0), 1) AS DECIMAL(10, 2)) AS quantity,
           coalesce(nullif(unit, ''), 'kg') AS unit,
           try_cast(price AS DECIMAL(10, 2)) AS price,
           try_cast(subtotal AS DECIMAL(10, 2)) AS subtotal),
       write_id AS sent_id
FROM item_writes
WHERE op = 'upsert' AND id != '' AND greatest(abs(quantity), abs(price), abs(subtotal), 0) < 100000000
  AND (order_id IS NULL OR order_id IN (SELECT id FROM shop_orders))
"""
UPSERT_ORDER_ITEMS = f"""
SELECT * FROM ({build_merge_sql("shop_order_items", _ITEM_UPSERTS)})
WHERE order_id IS NOT NULL AND product_name IS NOT NULL AND price IS NOT NULL AND subtotal IS NOT NULL
"""

SET_UP_STORE = """
SELECT table_name, platform, count(*) AS row_count, sum(amount)::DECIMAL(20, 2) AS amount,
       max(updated_at) AS last_update
FROM (SELECT 'shop_orders' AS table_name, platform, total_amount AS amount, updated_at FROM shop_orders
      UNION ALL
      SELECT 'shop_customers', platform, NULL, updated_at FROM shop_customers
      UNION ALL
      SELECT 'shop_order_items', o.platform, i.subtotal, i.updated_at
      FROM shop_order_items i LEFT JOIN shop_orders o ON o.id = i.order_id)
GROUP BY table_name, platform
"""

DELETE_ORDERS_CASCADE = """
WITH deleted AS (SELECT id FROM shop_orders SEMI JOIN (FROM order_writes WHERE op = 'delete') USING (id))
SELECT 'shop_orders' AS table_name, id, id AS order_id, total_amount AS amount
FROM shop_orders WHERE id NOT IN (FROM deleted)
UNION ALL
SELECT 'shop_order_items', id, order_id, subtotal FROM shop_order_items WHERE order_id NOT IN (FROM deleted)
"""

DELETE_CUSTOMERS_SET_NULL = f"""
WITH deleted AS (SELECT id FROM shop_customers SEMI JOIN (FROM customer_writes WHERE op = 'delete') USING (id))
SELECT o.* REPLACE (IF(d.id IS NULL, customer_id, NULL) AS customer_id,
                    IF(d.id IS NULL, updated_at, {RUN_TIME}) AS updated_at)
FROM shop_orders o LEFT JOIN deleted d ON d.id = o.customer_id
"""

_PERMITTED_ORDER_WRITES = """
SELECT w.* REPLACE (try_cast(w.total_amount AS DECIMAL(10, 2)) AS total_amount,
                    try_cast(w.shipping_fee AS DECIMAL(10, 2)) AS shipping_fee,
                    try_cast(w.tax AS DECIMAL(10, 2)) AS tax),
       write_id AS sent_id
FROM order_writes w JOIN shop_orders o USING (id)
WHERE (o.user_id IS NULL OR o.user_id = caller_id) AND (op = 'delete' OR w.user_id IS NULL OR w.user_id = caller_id)
  AND greatest(abs(w.total_amount), abs(w.shipping_fee), abs(w.tax), 0) < 100000000
  AND (w.customer_id IS NULL OR w.customer_id IN (SELECT id FROM shop_customers))
"""
APPLY_PERMITTED_ORDER_CHANGES = f"""
SELECT * FROM ({build_merge_sql("shop_orders", f"{_PERMITTED_ORDER_WRITES} AND op = 'update'")})
ANTI JOIN ({_PERMITTED_ORDER_WRITES} AND op = 'delete') USING (id)
"""

BACKFILL_CUSTOMER_OWNERS = """
SELECT c.id,
       coalesce(c.user_id, IF(count(DISTINCT o.user_id) = 1, max(o.user_id), NULL)) AS user_id,
       coalesce(c.platform, IF(count(DISTINCT o.platform) = 1, max(o.platform), NULL)) AS platform,
       count(DISTINCT o.user_id) AS owner_count,
       CASE WHEN c.user_id IS NOT NULL THEN 'kept' WHEN owner_count = 1 THEN 'assigned'
            WHEN owner_count > 1 THEN 'conflict' ELSE 'unknown' END AS outcome
FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.id
GROUP BY c.id, c.user_id, c.platform
"""
