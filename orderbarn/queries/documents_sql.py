"""DuckDB SQL equivalents of the queries in ``queries.documents``."""

from orderbarn.queries.dashboard_sql import utc_day
from orderbarn.queries.store_sql import build_merge_sql
from orderbarn.schemas import INSTANT, STORED_TABLES, Table

_EMPTY = """('null', 'false', '0', '-0', '0.0', '-0.0', '""', '[]', '{}')"""


def _json_member_sql(source: str, key: str) -> str:
    """Build SQL to extract a key's last occurrence, since DuckDB's built-in lookup returns the first duplicate."""
    position = f"list_position(list_reverse(json_keys({source})), '{key}')"
    return f"json_extract({source}, '$.*')[-{position}]"


def _first_non_empty_sql(paths: str) -> str:
    """Build SQL to select the first non-empty value from space-separated ``object.key`` paths."""
    values = ", ".join(_json_member_sql(*path.split(".")) for path in paths.split())
    return f"list_filter([{values}], lambda v: v::VARCHAR NOT IN {_EMPTY})[1]"


def _text_sql(paths: str, default: str = "") -> str:
    return f"coalesce(json_extract_string({_first_non_empty_sql(paths)}, '$'), '{default}')"


def _number_sql(paths: str, default: str) -> str:
    """Build SQL to parse the first non-empty value as a double, yielding NaN if it is non-numeric."""
    return rf"""coalesce(list_transform([{_first_non_empty_sql(paths)}], lambda v: CASE
        WHEN v IS NULL THEN NULL
        WHEN v::VARCHAR = 'true' THEN 1
        WHEN regexp_full_match(json_extract_string(v, '$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN trim(json_extract_string(v, '$'))::DOUBLE
        ELSE 'NaN'::DOUBLE END)[1], {default})"""


def _amount_sql(numeric_expr: str) -> str:
    return f"try_cast(({numeric_expr})::VARCHAR AS DECIMAL(10, 2))"


# DuckDB accepts NaN, Infinity and trailing commas, so reject them explicitly outside string literals.
_IS_STRICT = r"""coalesce(json_valid(raw) AND NOT regexp_matches(
    regexp_replace(raw, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'), false)"""
_HAS_DATE_FORM = r"""regexp_full_match(order_date_text,
    '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')"""
_ZONED_DATE = r"""CASE WHEN length(order_date_text) = 10 THEN order_date_text || ' 00:00:00Z'
    WHEN regexp_matches(order_date_text, '(Z|[+-]\d\d:\d\d)$') THEN order_date_text
    ELSE order_date_text || 'Z' END"""

_PARSED = f"""
WITH bodies AS (
    SELECT *, CASE WHEN {_IS_STRICT} THEN json(raw) END AS root FROM (SELECT DISTINCT * FROM order_documents)
), headers AS (
    SELECT *, IF(list_contains(json_keys(root), 'order_header'), {_json_member_sql("root", "order_header")}, root) AS h
    FROM bodies
), parts AS (
    SELECT *, {_json_member_sql("b", "address")} AS place, CASE WHEN json_type(listed) = 'ARRAY' THEN listed END AS main_lines
    FROM (SELECT *, {_json_member_sql("h", "crm_customer")} AS c, {_json_member_sql("h", "buyer")} AS b,
                 {_json_member_sql("h", "time_info")} AS times, {_json_member_sql("h", "price_info")} AS prices,
                 {_json_member_sql("h", "orders")} AS listed, {_json_member_sql("h", "items")} AS other_lines
          FROM headers)
), heads AS (
    SELECT *, {_text_sql("h.unique_key h.order_id h.id")} AS order_id,
           {_text_sql("times.ordered h.order_date")} AS order_date_text,
           {_text_sql("first_line.status", "未処理")} AS status_code,
           IF(list_contains(json_keys(h), 'payment'), json_extract_string({_json_member_sql("h", "payment")}, '$'), '')
               AS payment_code,
           {_number_sql("prices.total h.total_amount", "0")} AS total_amount,
           {_number_sql("prices.shipping_fee h.shipping_fee", "0")} AS shipping_fee,
           {_number_sql("prices.tax h.tax_amount", "0")} AS tax
    FROM (SELECT *, json_extract(main_lines, '$[0]') AS first_line,
                 coalesce(json_extract(coalesce(main_lines, other_lines), '$[*]'), []) AS entries
          FROM parts)
), all_lines AS (
    SELECT doc_id, line_no, json_type(l) IS DISTINCT FROM 'OBJECT' AS is_misshapen,
           {_text_sql("l.item_id l.id")} AS product_id, {_text_sql("l.name", "商品名不明")} AS product_name,
           {_number_sql("l.amount l.quantity", "1")} AS quantity, {_text_sql("l.unit", "個")} AS unit,
           {_number_sql("l.price l.unit_price", "0")} AS price,
           {_number_sql("l.subtotal l.price_total", "price * quantity")} AS subtotal,
           IF(is_main, {_text_sql("l.variation_id l.item_identifier l.barcode")},
                       {_text_sql("l.variation_id l.item_identifier")}) AS sku
    FROM (SELECT doc_id, main_lines IS NOT NULL AS is_main, unnest(entries) AS l,
                 generate_subscripts(entries, 1)::INTEGER AS line_no
          FROM heads)
), screened AS (
    SELECT *, CASE
        WHEN root IS NULL OR root::VARCHAR IN {_EMPTY} THEN 'no_json'
        WHEN json_type(h) IS DISTINCT FROM 'OBJECT'
          OR len(list_filter([c, b, place, times, prices], lambda v: json_type(v) != 'OBJECT')) > 0
          OR doc_id IN (SELECT doc_id FROM all_lines WHERE is_misshapen) THEN 'bad_shape'
        WHEN isnan(total_amount + shipping_fee + tax)
          OR doc_id IN (SELECT doc_id FROM all_lines WHERE isnan(quantity + price + subtotal)) THEN 'bad_number'
        ELSE 'ok' END AS outcome
    FROM heads
), buyers AS (
    SELECT doc_id, coalesce(nullif(customer_id, ''), nullif(email, '')) AS customer_key, * EXCLUDE (doc_id)
    FROM (SELECT doc_id,
                 IF(c IS NULL, {_text_sql("b.id b.buyer_id")}, {_text_sql("c.customer_id c.id")}) AS customer_id,
                 IF(c IS NULL, trim({_text_sql("b.last_name")} || ' ' || {_text_sql("b.first_name")}),
                               {_text_sql("c.name")}) AS name,
                 IF(c IS NULL, {_text_sql("b.mail_address b.email")},
                               {_text_sql("c.mail_address c.email b.mail_address")}) AS email,
                 IF(c IS NULL, {_text_sql("b.tel b.phone")}, {_text_sql("c.tel c.phone b.tel")}) AS phone,
                 {_text_sql("place.zip_code place.postal_code")} AS postal_code,
                 concat_ws(' ', nullif({_text_sql("place.prefecture")}, ''), nullif({_text_sql("place.address_1")}, ''),
                                nullif({_text_sql("place.address_2")}, '')) AS address
          FROM screened WHERE outcome = 'ok' AND (c IS NOT NULL OR b IS NOT NULL))
), judged AS (
    SELECT *,
           CASE status_code WHEN 'unpaid' THEN '入金待ち' WHEN 'pending' THEN '未対応' WHEN 'dealing' THEN '対応中'
                WHEN 'dispatched' THEN '対応済' WHEN 'cancelled' THEN 'キャンセル' ELSE status_code END AS status,
           CASE payment_code WHEN 'base_bt' THEN 'BASE銀行振込' WHEN 'creditcard' THEN 'クレジットカード'
                WHEN 'cvs' THEN 'コンビニ決済' WHEN 'bnpl' THEN 'BNPL' WHEN 'carrier' THEN 'キャリア決済'
                WHEN 'paypal' THEN 'PayPal' WHEN 'amazon_pay' THEN 'AmazonPay' ELSE payment_code END AS payment_method,
           IF({_HAS_DATE_FORM}, try_cast({_ZONED_DATE} AS TIMESTAMPTZ), NULL) AS order_date,
           CASE WHEN order_id = '' THEN 'no_id' WHEN coalesce(platform, '') = '' THEN 'no_platform'
                WHEN order_date IS NULL THEN 'bad_date'
                WHEN {_amount_sql("greatest(abs(total_amount), abs(shipping_fee), abs(tax))")} IS NULL THEN 'overflow'
                ELSE 'accepted' END AS verdict
    FROM screened WHERE outcome = 'ok'
), accepted AS (
    FROM judged WHERE verdict = 'accepted'
), saved_lines AS (
    SELECT order_id || '-' || line_no AS id, order_id, product_id, product_name,
           {_amount_sql("IF(l.quantity = 0, 1, l.quantity)")} AS quantity, unit, {_amount_sql("l.price")} AS price,
           {_amount_sql("l.subtotal")} AS subtotal, sku, captured_at AS sent_at, doc_id AS sent_id
    FROM all_lines l JOIN accepted USING (doc_id)
    QUALIFY bool_and({_amount_sql("greatest(abs(l.quantity), abs(l.price), abs(l.subtotal))")} IS NOT NULL)
            OVER (PARTITION BY doc_id)
)
"""

READ_ORDER_JSON = f"""{_PARSED}
SELECT doc_id, order_key, root IS NOT NULL AS parse_ok,
       CASE WHEN json_type(root) = 'VARCHAR' THEN 'string'
            WHEN json_type(root) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(root)) END AS root_kind,
       IF(root IS NULL, left(raw, 500), NULL) AS preview
FROM bodies
"""

LAND_RAW_DOCUMENTS = f"""{_PARSED}
SELECT doc_id, platform, user_id, job_id, captured_at, {utc_day("captured_at")} AS capture_day, raw
FROM bodies WHERE root::VARCHAR NOT IN {_EMPTY}
"""

SCREEN_DOCUMENTS = f"""{_PARSED}
SELECT doc_id, outcome, IF(outcome = 'ok', len(entries), NULL)::INTEGER AS line_count FROM screened
"""

VALIDATE_ORDERS = f"{_PARSED} SELECT doc_id, order_id, order_date, verdict FROM judged"

PARSE_CUSTOMERS = f"{_PARSED} SELECT * FROM buyers"

PARSE_ORDERS = f"""{_PARSED}
SELECT doc_id, order_id, order_date_text, status, total_amount, payment_method, shipping_fee, tax FROM judged
"""

PARSE_ORDER_ITEMS = f"{_PARSED} SELECT * EXCLUDE (is_misshapen) FROM all_lines SEMI JOIN judged USING (doc_id)"


def _customer_changes_sql(platform: str, user_id: str) -> str:
    return f"""{_PARSED}
SELECT customer_key AS id, name, email, phone, postal_code, address, {platform} AS platform, {user_id} AS user_id,
       captured_at AS sent_at, doc_id AS sent_id
FROM buyers JOIN bodies USING (doc_id) WHERE customer_key IS NOT NULL
"""


LOAD_CUSTOMERS = build_merge_sql(
    "shop_customers", _customer_changes_sql("NULL::VARCHAR", "NULL::VARCHAR")
)

LOAD_CUSTOMERS_WITH_OWNER = build_merge_sql(
    "shop_customers",
    _customer_changes_sql("nullif(platform, '')", "nullif(user_id, '')"),
)

_ORDER_CHANGES = f"""{_PARSED}
SELECT order_id AS id, order_id AS order_number, platform, customer_key AS customer_id, order_date, status,
       {_amount_sql("total_amount")} AS total_amount, payment_method, {_amount_sql("shipping_fee")} AS shipping_fee,
       {_amount_sql("tax")} AS tax, nullif(user_id, '') AS user_id, nullif(job_id, '') AS job_id,
       captured_at AS sent_at, doc_id AS sent_id
FROM accepted LEFT JOIN buyers USING (doc_id)
"""
LOAD_ORDERS = build_merge_sql("shop_orders", _ORDER_CHANGES)

LOAD_ORDER_ITEMS = build_merge_sql("shop_order_items", f"{_PARSED} FROM saved_lines")

INGEST_ORDER_DOCUMENTS = f"""{_PARSED}
SELECT *, IF(customers_saved + orders_saved + items_saved > 0, 'success', 'error') AS status,
       IF(status = 'success', printf('保存レコード: 顧客=%d, 注文=%d, 商品=%d', customers_saved, orders_saved, items_saved),
          'データが保存されませんでした') AS message
FROM (SELECT job_id, count(*) AS documents, count(customer_key) AS customers_saved, count(verdict) AS orders_saved,
             coalesce(sum(lines), 0)::BIGINT AS items_saved
      FROM bodies
      LEFT JOIN buyers USING (doc_id)
      LEFT JOIN (SELECT doc_id, verdict FROM accepted) USING (doc_id)
      LEFT JOIN (SELECT sent_id AS doc_id, count(*) AS lines FROM saved_lines GROUP BY sent_id) USING (doc_id)
      GROUP BY job_id)
"""

RESUME_DOCUMENT_INGEST = f"""
SELECT o.id AS order_id, status, total_amount, c.name AS customer_name, count(i.id) AS line_count,
       coalesce(sum(subtotal), 0)::DECIMAL(20, 2) AS line_total
FROM ({LOAD_ORDERS}) o
LEFT JOIN ({LOAD_CUSTOMERS}) c ON c.id = o.customer_id
LEFT JOIN ({LOAD_ORDER_ITEMS}) i ON i.order_id = o.id
GROUP BY o.id, status, total_amount, c.name
"""

DOCUMENT_FIELD_CENSUS = f"""{_PARSED}
SELECT platform, field_name, count(*) AS present_docs, max(documents) - count(*) AS absent_docs,
       count(*) FILTER (content = 'null') AS null_docs,
       count(*) FILTER (content != 'null' AND content IN {_EMPTY}) AS empty_docs, min(captured_at) AS first_seen
FROM (SELECT *, json_extract(h, '$.*')[-list_position(list_reverse(json_keys(h)), field_name)]::VARCHAR AS content
      FROM (SELECT *, unnest(list_distinct(json_keys(h))) AS field_name
            FROM (SELECT platform, captured_at, h, count(*) OVER (PARTITION BY platform) AS documents
                  FROM headers WHERE json_type(h) = 'OBJECT')))
GROUP BY platform, field_name
"""

UNMAPPED_CODES = f"""{_PARSED}
SELECT kind, code, count(*) AS documents, count(DISTINCT nullif(order_id, '')) AS order_count,
       min(captured_at) AS first_seen, max(captured_at) AS last_seen
FROM (SELECT 'status' AS kind, status AS code, order_id, captured_at FROM judged
      WHERE status NOT IN ('入金待ち', '未対応', '対応中', '対応済', 'キャンセル', '未処理')
      UNION ALL
      SELECT 'payment', payment_method, order_id, captured_at FROM judged
      WHERE payment_method NOT IN
            ('', 'BASE銀行振込', 'クレジットカード', 'コンビニ決済', 'BNPL', 'キャリア決済', 'PayPal', 'AmazonPay'))
GROUP BY kind, code
"""

ORDER_STATUS_HISTORY = f"""{_PARSED}
SELECT order_id, row_number() OVER runs::INTEGER AS version, status, min(captured_at) AS valid_from,
       lead(min(captured_at)) OVER runs AS valid_to, count(*) AS documents
FROM (SELECT order_id, status, captured_at,
             row_number() OVER (PARTITION BY order_id ORDER BY captured_at, doc_id) AS in_order,
             row_number() OVER (PARTITION BY order_id, status ORDER BY captured_at, doc_id) AS in_status
      FROM accepted)
GROUP BY order_id, status, in_order - in_status
WINDOW runs AS (PARTITION BY order_id ORDER BY min(in_order))
"""

ORDER_ID_COLLISIONS = f"""
SELECT order_id, owner_count, platform_count, s.user_id AS stored_user_id, f.user_id AS final_user_id,
       s.user_id IS NOT NULL AND s.user_id IS DISTINCT FROM f.user_id AS taken_over
FROM (SELECT order_id, count(DISTINCT nullif(user_id, '')) AS owner_count,
             count(DISTINCT lower(platform)) AS platform_count
      FROM ({_PARSED} SELECT order_id, user_id, platform FROM accepted
            UNION ALL SELECT id, user_id, platform FROM shop_orders)
      GROUP BY order_id)
LEFT JOIN shop_orders s ON s.id = order_id
JOIN ({LOAD_ORDERS}) f ON f.id = order_id
WHERE owner_count > 1 OR platform_count > 1
"""

STALE_ORDER_ITEMS = f"""
SELECT id, order_id, product_name, quantity, subtotal, current_lines
FROM ({LOAD_ORDER_ITEMS})
JOIN ({_PARSED} SELECT order_id, last(len(entries) ORDER BY captured_at, doc_id)::INTEGER AS current_lines
      FROM accepted GROUP BY order_id) USING (order_id)
WHERE NOT list_contains([order_id || '-' || n FOR n IN range(1, current_lines + 1)], id)
"""

PURGE_STALE_ORDER_ITEMS = (
    f"SELECT * FROM ({LOAD_ORDER_ITEMS}) ANTI JOIN ({STALE_ORDER_ITEMS}) USING (id)"
)


def _changed_values_sql(table: Table, loaded: str) -> str:
    def to_string_sql(alias: str, column: str) -> str:
        utc_expr = f"strftime(make_timestamp(epoch_us({alias}.{column})), '%Y-%m-%d %H:%M:%S.%f')"
        return (
            utc_expr
            if table.columns[column] == INSTANT
            else f"{alias}.{column}::VARCHAR"
        )

    column_structs = ", ".join(
        f"{{'column_name': '{name}', 'old_value': {to_string_sql('s', name)}, 'new_value': {to_string_sql('l', name)}}}"
        for name in list(table.columns)[1:]
    )
    return f"""
SELECT '{table.name}' AS table_name, id, column_name,
       CASE WHEN is_new THEN 'added'
            WHEN bool_and(column_name = 'updated_at') OVER (PARTITION BY id) THEN 'touched'
            ELSE 'changed' END AS change,
       old_value, new_value
FROM (SELECT l.id, s.id IS NULL AS is_new, unnest([{column_structs}], recursive := true)
      FROM ({loaded}) l LEFT JOIN {table.name} s ON s.id = l.id)
WHERE old_value IS DISTINCT FROM new_value
"""


PREVIEW_DOCUMENT_LOAD = " UNION ALL ".join(
    map(
        _changed_values_sql,
        STORED_TABLES,
        (LOAD_CUSTOMERS, LOAD_ORDERS, LOAD_ORDER_ITEMS),
    )
)
