"""Parse JSON order documents into customers, orders and line items.

Platforms name the same field differently, so most fields take the first populated value from a list of fallback
keys. Parsing is a projection in the JVM: it needs no shuffle or Python UDF, and a malformed body cannot fail a job.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from orderbarn.functions import json_values
from orderbarn.functions.amounts import out_of_range, to_amount
from orderbarn.functions.dates import parse_timestamp
from orderbarn.functions.json_values import (
    first_number,
    first_text,
    is_object_array,
    is_object,
    path_exists,
)
from orderbarn.functions.text import map_code_to_name, trim_white_space
from orderbarn.operators.frames import aggregate, compute_once
from orderbarn.operators.merge import as_changes
from orderbarn.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, TEXT, columns_of_type
from orderbarn.session import allow_duplicate_json_keys
from orderbarn.vocabulary import (
    DEFAULT_STATUS,
    DOCUMENT_UNIT,
    PAYMENT_NAMES,
    STATUS_NAMES,
    UNNAMED_PRODUCT,
)

PREVIEW_LENGTH = 500
CONTACT_FIELDS = ("name", "email", "phone", "postal_code", "address")
ORDER_FIELDS = (
    "order_id",
    "order_date_text",
    "status",
    "total_amount",
    "payment_method",
    "shipping_fee",
    "tax",
)

# Success and error messages for the job report.
SAVED_MESSAGE = "保存レコード: 顧客=%d, 注文=%d, 商品=%d"
NOTHING_SAVED_MESSAGE = "データが保存されませんでした"


def _fields_to_ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{key}: {data_type}" for key, data_type in fields.items())


def _struct_ddl(keys: str, **nested: str) -> str:
    """Build the struct DDL for a JSON object from its space-separated text ``keys`` and its ``nested`` types."""
    return f"struct<{_fields_to_ddl(columns_of_type(TEXT, *keys.split()) | nested)}>"


_LINE_SCHEMA = _struct_ddl(
    "item_id id name amount quantity price unit_price subtotal price_total unit "
    "variation_id item_identifier barcode status"
)
_HEADER_FIELDS = {
    **columns_of_type(
        TEXT,
        *"unique_key order_id id order_date payment total_amount shipping_fee tax_amount".split(),
    ),
    "time_info": _struct_ddl("ordered"),
    "price_info": _struct_ddl("total shipping_fee tax"),
    "crm_customer": _struct_ddl("customer_id id name mail_address email tel phone"),
    "buyer": _struct_ddl(
        "id buyer_id last_name first_name mail_address email tel phone",
        address=_struct_ddl("zip_code postal_code prefecture address_1 address_2"),
    ),
    **columns_of_type(f"array<{_LINE_SCHEMA}>", "orders", "items"),
}
# The header is the root's order_header if that key exists, and otherwise the root itself.
_ROOT_SCHEMA = _fields_to_ddl(
    {**_HEADER_FIELDS, "order_header": f"struct<{_fields_to_ddl(_HEADER_FIELDS)}>"}
)
_NESTED_OBJECTS = ("time_info", "price_info", "crm_customer", "buyer", "buyer.address")


def inspect_json_bodies(documents: DataFrame) -> DataFrame:
    """Check whether each response is strict JSON, returning its root type if so and a preview otherwise."""
    allow_duplicate_json_keys(documents.sparkSession)
    checked = compute_once(documents, parse_ok=json_values.is_json("raw"))
    return checked.selectExpr(
        "doc_id",
        "order_key",
        "parse_ok",
        f"IF(parse_ok, {json_values.root_kind('raw')}, NULL) AS root_kind",
        f"IF(parse_ok, NULL, left(raw, {PREVIEW_LENGTH})) AS preview",
    ).distinct()


def filter_usable_documents(documents: DataFrame) -> DataFrame:
    """Keep the responses whose body is strict, non-empty JSON."""
    allow_duplicate_json_keys(documents.sparkSession)
    return (
        compute_once(documents, usable=json_values.is_usable_body("raw"))
        .filter("usable")
        .drop("usable")
    )


def _json_shape_expr() -> str:
    """Build SQL for the structural details that the fields in ``_read`` do not expose; null for invalid JSON.

    The struct records whether every expected object is an object (``is_well_shaped``), which key holds the line
    items (``lines``), and whether a payment key exists even though no value was parsed (``has_payment``).
    """

    def build_header_shape(header: str) -> str:
        has_orders, has_items = (
            is_object_array("shape", f"{header}.{key}") for key in ("orders", "items")
        )
        paths = (f"{header}.{path}" for path in _NESTED_OBJECTS)
        nested_ok = " AND ".join(
            f"({is_object('shape', path)} OR NOT {path_exists('shape', path)})"
            for path in paths
        )
        return f"""named_struct(
            'is_well_shaped', {is_object('shape', header)} AND {nested_ok} AND coalesce({has_orders}, {has_items}, true),
            'lines', CASE WHEN {has_orders} THEN 'orders' WHEN {has_items} THEN 'items' ELSE 'none' END,
            'has_payment', {path_exists('shape', f'{header}.payment')})"""

    plain_shape = (
        "named_struct('is_well_shaped', true, 'lines', 'either', 'has_payment', false)"
    )
    return f"""IF(_read.is_plain, {plain_shape}, transform(array({json_values.parse_shape('raw')}), shape -> CASE
        WHEN {path_exists('shape', '.order_header')} THEN {build_header_shape('.order_header')}
        WHEN shape IS NOT NULL THEN {build_header_shape('')}
    END)[0])"""


def _with_header(documents: DataFrame) -> DataFrame:
    """Add each body's structural details (``_form``) and parsed header fields (``_header``)."""
    allow_duplicate_json_keys(documents.sparkSession)
    parsed = compute_once(documents, _read=json_values.read_fields("raw", _ROOT_SCHEMA))
    root_fields = ", ".join(f"'{key}', _read.fields.{key}" for key in _HEADER_FIELDS)
    return compute_once(
        parsed,
        _form=_json_shape_expr(),
        _header=f"coalesce(_read.fields.order_header, named_struct({root_fields}))",
    )


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse the ``raw`` body of each row in a document feed, adding the extracted fields and validation results.

    ``outcome`` is 'ok', or why the whole document is invalid: 'no_json', 'bad_shape' or 'bad_number'. ``verdict`` is
    null for an invalid document; otherwise 'accepted', or why the store rejects the order: 'no_id', 'no_platform',
    'bad_date' or 'overflow'. ``customer_key`` is null unless there is a customer to save. The other customer and
    order fields, ``line_amounts`` and ``line_labels`` are only meaningful when the outcome is 'ok'.
    """
    fields = {**_customer_fields(), **_order_fields(), **_line_fields()}
    extracted = _with_header(documents).selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in fields.items())
    )
    validated = compute_once(
        extracted,
        outcome=_outcome_expr(),
        order_date=parse_timestamp("order_date_text"),
    )
    return validated.selectExpr(
        *documents.columns,
        *fields,
        "outcome",
        "order_date",
        "IF(outcome = 'ok', coalesce(nullif(customer_id, ''), nullif(email, '')), NULL) AS customer_key",
        f"{_verdict_expr()} AS verdict",
    )


def _header_text(*paths: str) -> str:
    return first_text(*(f"_header.{path}" for path in paths))


def _header_amount(*paths: str) -> str:
    return first_number(*(f"_header.{path}" for path in paths), default=0)


def _customer_fields() -> dict[str, str]:
    """Build the customer field expressions, preferring ``crm_customer`` (even if empty) over ``buyer``."""
    from_account = {
        "customer_id": _header_text("crm_customer.customer_id", "crm_customer.id"),
        "name": _header_text("crm_customer.name"),
        "email": _header_text(
            "crm_customer.mail_address", "crm_customer.email", "buyer.mail_address"
        ),
        "phone": _header_text("crm_customer.tel", "crm_customer.phone", "buyer.tel"),
    }
    from_buyer = {
        "customer_id": _header_text("buyer.id", "buyer.buyer_id"),
        "name": trim_white_space(
            f"concat({_header_text('buyer.last_name')}, ' ', {_header_text('buyer.first_name')})"
        ),
        "email": _header_text("buyer.mail_address", "buyer.email"),
        "phone": _header_text("buyer.tel", "buyer.phone"),
    }
    address = ", ".join(
        _header_text(f"buyer.address.{part}")
        for part in ("prefecture", "address_1", "address_2")
    )
    return {
        "has_buyer": "_header.crm_customer IS NOT NULL OR _header.buyer IS NOT NULL",
        **{
            name: f"IF(_header.crm_customer IS NULL, {from_buyer[name]}, {from_account[name]})"
            for name in from_buyer
        },
        "postal_code": _header_text(
            "buyer.address.zip_code", "buyer.address.postal_code"
        ),
        "address": f"array_join(array_remove(array({address}), ''), ' ')",
    }


# Ignore a parsed array if a later duplicate key overrides it with a value of another type.
_ORDERS_EXPR = "IF(_form.lines IN ('orders', 'either'), _header.orders, NULL)"
_ITEMS_EXPR = "IF(_form.lines IN ('items', 'either'), _header.items, NULL)"


def _order_fields() -> dict[str, str]:
    payment = map_code_to_name(json_values.text("_header.payment"), PAYMENT_NAMES)
    status = first_text(f"get({_ORDERS_EXPR}, 0).status", default=DEFAULT_STATUS)
    return {
        "order_id": _header_text("unique_key", "order_id", "id"),
        "order_date_text": _header_text("time_info.ordered", "order_date"),
        "status": map_code_to_name(status, STATUS_NAMES),
        "total_amount": _header_amount("price_info.total", "total_amount"),
        "payment_method": f"coalesce({payment}, IF(_form.has_payment, NULL, ''))",
        "shipping_fee": _header_amount("price_info.shipping_fee", "shipping_fee"),
        "tax": _header_amount("price_info.tax", "tax_amount"),
    }


def _line_fields() -> dict[str, str]:
    """Build the line item expressions from ``orders``, falling back to ``items``.

    ``given_subtotal`` is null if the document provides none. Amounts and labels are separate arrays, so that
    validation-only jobs avoid computing the labels.
    """
    lines = f"coalesce({_ORDERS_EXPR}, {_ITEMS_EXPR}, array())"
    barcode = f"IF({_ORDERS_EXPR} IS NULL, NULL, line.barcode)"
    return {
        "line_amounts": f"""transform({lines}, line -> named_struct(
            'quantity', {first_number('line.amount', 'line.quantity', default=1)},
            'price', {first_number('line.price', 'line.unit_price', default=0)},
            'given_subtotal', {first_number('line.subtotal', 'line.price_total')}))""",
        "line_labels": f"""transform({lines}, line -> named_struct(
            'product_id', {first_text('line.item_id', 'line.id')},
            'product_name', {first_text('line.name', default=UNNAMED_PRODUCT)},
            'unit', {first_text('line.unit', default=DOCUMENT_UNIT)},
            'sku', {first_text('line.variation_id', 'line.item_identifier', barcode)}))""",
    }


_SUBTOTAL_EXPR = "coalesce(line.given_subtotal, line.price * line.quantity)"
# Combine a parsed document's amounts and labels into complete line items.
LINES_EXPR = f"""transform(line_amounts, (line, i) -> named_struct(
    'line_no', i + 1,
    'product_id', line_labels[i].product_id,
    'product_name', line_labels[i].product_name,
    'quantity', line.quantity,
    'unit', line_labels[i].unit,
    'price', line.price,
    'subtotal', {_SUBTOTAL_EXPR},
    'sku', line_labels[i].sku))"""


def _outcome_expr() -> str:
    return f"""CASE
        WHEN _form IS NULL OR {json_values.is_empty_body('raw')} THEN 'no_json'
        WHEN NOT _form.is_well_shaped THEN 'bad_shape'
        WHEN isnan(total_amount) OR isnan(shipping_fee) OR isnan(tax)
            OR exists(line_amounts, line -> isnan(line.quantity) OR isnan(line.price) OR isnan(line.given_subtotal))
            THEN 'bad_number'
        ELSE 'ok'
    END"""


def _verdict_expr() -> str:
    return f"""CASE
        WHEN outcome != 'ok' THEN NULL
        WHEN order_id = '' THEN 'no_id'
        WHEN coalesce(platform, '') = '' THEN 'no_platform'
        WHEN order_date IS NULL THEN 'bad_date'
        WHEN {out_of_range(*ORDERS.amounts)} THEN 'overflow'
        ELSE 'accepted'
    END"""


# Saving a document's line items is all-or-nothing, and requires an accepted order.
_LINES_ARE_SAVED = f"""verdict <=> 'accepted'
    AND NOT exists(line_amounts, line -> {out_of_range('line.quantity', 'line.price', _SUBTOTAL_EXPR)})"""
# Number of records written per parsed document.
SAVED_COUNTS = (
    "CAST(customer_key IS NOT NULL AS bigint) AS customers_saved",
    "CAST(verdict <=> 'accepted' AS bigint) AS orders_saved",
    f"CAST(IF({_LINES_ARE_SAVED}, size(line_amounts), 0) AS bigint) AS items_saved",
)


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed documents whose order passed validation."""
    return parsed.filter("verdict = 'accepted'")


def get_rejected_documents(parsed: DataFrame) -> DataFrame:
    """Return invalid documents and rejected orders, each with its ``reason``."""
    return parsed.selectExpr("*", "coalesce(verdict, outcome) AS reason").filter(
        "reason != 'accepted'"
    )


def buyers(parsed: DataFrame) -> DataFrame:
    """Return the customer fields of each successfully parsed document that has a buyer."""
    with_buyer = parsed.filter("outcome = 'ok' AND has_buyer")
    return with_buyer.selectExpr(
        "doc_id", "customer_key", "customer_id", *CONTACT_FIELDS
    ).distinct()


def extract_order_headers(parsed: DataFrame) -> DataFrame:
    """Return the order fields of each successfully parsed document, without rounding or validation."""
    return (
        parsed.filter("outcome = 'ok'").selectExpr("doc_id", *ORDER_FIELDS).distinct()
    )


def _explode_lines(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    return parsed.selectExpr(*passthrough_cols, f"inline({LINES_EXPR})")


def extract_order_lines(parsed: DataFrame) -> DataFrame:
    """Return the line items of each successfully parsed document, numbered from 1, without rounding or validation."""
    return _explode_lines(parsed.filter("outcome = 'ok'"), "doc_id").distinct()


def build_customer_changes(
    parsed: DataFrame, run_time: datetime, include_owner: bool = False
) -> DataFrame:
    """Build change records for the customer table, whether or not the documents' orders are accepted.

    Customers are saved without owner and platform, and so are visible to everyone, unless ``include_owner`` is set.
    """
    owner_cols = (
        ["nullif(platform, '') AS platform", "nullif(user_id, '') AS user_id"]
        if include_owner
        else []
    )
    customers = parsed.filter("customer_key IS NOT NULL").selectExpr(
        "customer_key AS id", *CONTACT_FIELDS, *owner_cols, "captured_at", "doc_id"
    )
    return as_changes(customers, CUSTOMERS, "captured_at", "doc_id", run_time)


def build_order_changes(parsed: DataFrame, run_time: datetime) -> DataFrame:
    """Build change records for the order table from the accepted documents."""
    orders = accepted(parsed).selectExpr(
        "order_id AS id",
        "order_id AS order_number",
        "customer_key AS customer_id",
        "order_date",
        "status",
        "payment_method",
        *(f"{to_amount(amount)} AS {amount}" for amount in ORDERS.amounts),
        *(
            f"nullif({column}, '') AS {column}"
            for column in ("platform", "user_id", "job_id")
        ),
        "captured_at",
        "doc_id",
    )
    return as_changes(orders, ORDERS, "captured_at", "doc_id", run_time)


def build_item_changes(parsed: DataFrame, run_time: datetime) -> DataFrame:
    """Build line item change records from the accepted documents, with ids of the form ``<order_id>-<line_no>``."""
    items = _explode_lines(
        parsed.filter(_LINES_ARE_SAVED), "order_id", "captured_at", "doc_id"
    ).selectExpr(
        "* EXCEPT (quantity, price, subtotal)",
        "concat(order_id, '-', line_no) AS id",
        f"{to_amount('IF(quantity = 0, 1, quantity)')} AS quantity",
        f"{to_amount('price')} AS price",
        f"{to_amount('subtotal')} AS subtotal",
    )
    return as_changes(items, ORDER_ITEMS, "captured_at", "doc_id", run_time)


def job_report(parsed: DataFrame) -> DataFrame:
    """Count documents and saved records per job. Expects deduplicated parsed documents."""
    totals = aggregate(
        parsed.selectExpr("job_id", *SAVED_COUNTS),
        ["job_id"],
        "count(*) AS documents",
        *(
            f"sum({column}) AS {column}"
            for column in ("customers_saved", "orders_saved", "items_saved")
        ),
    )
    anything_saved = "customers_saved + orders_saved + items_saved > 0"
    success_message = (
        f"format_string('{SAVED_MESSAGE}', customers_saved, orders_saved, items_saved)"
    )
    return totals.selectExpr(
        "*",
        f"IF({anything_saved}, 'success', 'error') AS status",
        f"IF({anything_saved}, {success_message}, '{NOTHING_SAVED_MESSAGE}') AS message",
    )
