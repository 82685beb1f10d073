"""Audits of order documents: schema drift, status history and side effects of loading."""

from datetime import datetime

from pyspark.sql import DataFrame

from orderbarn.functions import json_values
from orderbarn.functions.json_values import (
    classify_emptiness,
    is_object,
    path_exists,
    parse_shape,
)
from orderbarn.functions.text import first_group, literals
from orderbarn.operators.documents import accepted, build_item_changes
from orderbarn.operators.frames import aggregate, compute_once, join_aggregate
from orderbarn.operators.merge import merge_changes
from orderbarn.operators.sequences import find_value_runs
from orderbarn.schemas import ORDER_ITEMS
from orderbarn.session import allow_duplicate_json_keys
from orderbarn.sources.feeds import union_feeds
from orderbarn.sources.files import stage
from orderbarn.vocabulary import DEFAULT_STATUS, PAYMENT_NAMES, STATUS_NAMES


def profile_header_fields(documents: DataFrame) -> DataFrame:
    """Count, per platform and header key, the documents in which the key is present, absent, null or empty."""
    allow_duplicate_json_keys(documents.sparkSession)
    is_wrapped = path_exists("shape", ".order_header")
    header = f"""IF({is_wrapped},
        from_json(raw, 'order_header map<string, variant>').order_header, from_json(raw, 'map<string, variant>'))"""
    parsed = f"transform(map_entries({header}), entry -> struct(entry.key, {classify_emptiness('entry.value')} AS state))"
    members = json_values.members(
        f"IF({is_wrapped}, {json_values.extract_raw_member('raw', 'order_header')}, raw)"
    )
    state = f"IF(entry.value = 'null', 'null', IF({json_values.is_empty_body('entry.value')}, 'empty', 'filled'))"
    fallback = f"transform({members}, entry -> struct(entry.key, {state} AS state))"
    has_header = (
        f"IF({is_wrapped}, {is_object('shape', '.order_header')}, {is_object('shape')})"
    )
    with_shape = compute_once(documents, shape=parse_shape("raw")).filter(has_header)
    with_entries = compute_once(
        with_shape,
        entries=f"IF({json_values.may_exceed_limits('raw')}, {fallback}, {parsed})",
    )
    # For duplicate keys, keep the last occurrence.
    keys = "entries.key"
    deduped = f"filter(entries, (entry, i) -> NOT array_contains(slice({keys}, i + 2, size(entries)), entry.key))"
    fields_expr = f"IF(size(array_distinct({keys})) = size(entries), entries, {deduped}) AS fields"
    headers = with_entries.selectExpr(
        "doc_id", "platform", "captured_at", fields_expr
    ).distinct()
    # Append a null sentinel entry per document, so the same pass also counts each platform's documents.
    fields = headers.selectExpr(
        "platform", "captured_at", "explode(array_append(fields, NULL)) AS field"
    )
    counts = stage(
        aggregate(
            fields,
            ["platform", "field.key AS field_name"],
            "count(*) AS present_docs",
            "count_if(field.state = 'null') AS null_docs",
            "count_if(field.state = 'empty') AS empty_docs",
            "min(captured_at) AS first_seen",
        )
    )
    platform_totals = counts.filter("field_name IS NULL").selectExpr(
        "platform", "present_docs AS documents"
    )
    return join_aggregate(
        counts.filter("field_name IS NOT NULL"), platform_totals, ["platform"]
    ).selectExpr(
        "platform",
        "field_name",
        "present_docs",
        "documents - present_docs AS absent_docs",
        "null_docs",
        "empty_docs",
        "first_seen",
    )


def find_unmapped_codes(parsed: DataFrame) -> DataFrame:
    """Return unmapped status and payment codes with their counts and first and last seen times."""
    codes = parsed.filter("outcome = 'ok'").selectExpr(
        "doc_id",
        "order_id",
        "captured_at",
        f"""stack(2,
            'status', status, status IN ({literals([*STATUS_NAMES.values(), DEFAULT_STATUS])}),
            'payment', payment_method, payment_method IN ({literals([*PAYMENT_NAMES.values(), ''])})
        ) AS (kind, code, is_known)""",
    )
    return aggregate(
        codes.filter("NOT is_known").distinct(),
        ["kind", "code"],
        "count(*) AS documents",
        "count(DISTINCT nullif(order_id, '')) AS order_count",
        "min(captured_at) AS first_seen",
        "max(captured_at) AS last_seen",
    )


def build_status_history(parsed: DataFrame, slices: int | None = None) -> DataFrame:
    """Rebuild each order's status validity periods from its repeated fetches, which upserts overwrite."""
    fetches = (
        accepted(parsed)
        .select("order_id", "status", "captured_at", "doc_id")
        .distinct()
    )
    runs = find_value_runs(
        fetches, "order_id", "status", ["captured_at", "doc_id"], slices
    )
    return runs.toDF(
        "order_id", "version", "status", "valid_from", "valid_to", "documents"
    )


def find_id_collisions(parsed: DataFrame, orders: DataFrame) -> DataFrame:
    """Find order ids shared by multiple owners or platforms, and flag those whose stored owner changes on load."""
    ownership = union_feeds(
        orders.selectExpr(
            "id AS order_id", "user_id", "platform", "user_id AS stored_user_id"
        ),
        accepted(parsed).selectExpr(
            "order_id",
            "user_id",
            "platform",
            "IF(user_id != '', struct(captured_at, doc_id, user_id), NULL) AS sent",
        ),
    )
    per_order = aggregate(
        ownership,
        ["order_id"],
        "count(DISTINCT nullif(user_id, '')) AS owner_count",
        "count(DISTINCT lower(platform)) AS platform_count",
        "max(stored_user_id) AS stored_user_id",
        "coalesce(max(sent).user_id, max(stored_user_id)) AS final_user_id",
    )
    collisions = per_order.filter("owner_count > 1 OR platform_count > 1")
    return collisions.selectExpr(
        "*", "coalesce(stored_user_id != final_user_id, false) AS taken_over"
    )


def find_stale_items(parsed: DataFrame, items: DataFrame) -> DataFrame:
    """Return the line items that are absent from the latest accepted document of their order."""
    line_count = (
        "max_by(size(line_amounts), struct(captured_at, doc_id)) AS current_lines"
    )
    stale = find_excess_lines(
        items, aggregate(accepted(parsed), ["order_id"], line_count)
    )
    return stale.selectExpr(
        "id", "order_id", "product_name", "quantity", "subtotal", "current_lines"
    )


def find_excess_lines(items: DataFrame, versions: DataFrame) -> DataFrame:
    """Join line items to their order's version and keep those not numbered within its ``current_lines``."""
    line_no = first_group("substring(id, length(order_id) + 1)", r"\A-([1-9][0-9]*)\z")
    is_current = (
        f"startswith(id, order_id) AND try_cast({line_no} AS int) <= current_lines"
    )
    return join_aggregate(items, versions, ["order_id"], "inner").filter(
        f"({is_current}) IS NOT TRUE"
    )


def find_stale_items_after_load(
    parsed: DataFrame, stored_items: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the line items that would be stale after loading. ``stored_items`` must include its history columns."""
    versions = stage(
        accepted(parsed).select(
            "doc_id",
            "captured_at",
            "order_id",
            "verdict",
            "line_amounts",
            "line_labels",
        )
    )
    return find_stale_items(
        versions,
        merge_changes(
            stored_items, build_item_changes(versions, run_time), ORDER_ITEMS
        ),
    )
