"""Tests that values are preserved in very large or deeply nested bodies and pages. All inputs are synthetic."""

import json
from decimal import Decimal

from orderbarn.queries import documents, pages
from tests.support import body, document, collect_by_key, page, rows

DEEPLY_NESTED_JSON = "[" * 1100 + "]" * 1100


def next_data(json_text: str) -> str:
    return f'<script id="__NEXT_DATA__">{json_text}</script>'


def test_21_mb_body_round_trips_through_landing(export):
    raw = body(remark="x" * 21_000_000)
    data = export(order_documents=[document(1, raw)])
    (landed_row,) = rows(
        documents.land_raw_documents(data.spark, data.folder), "doc_id", "raw"
    )
    assert landed_row[0] == 1 and hash(landed_row[1]) == hash(raw)


def test_field_profiling_unwrapping_and_recovery_handle_deeply_nested_json(export):
    order_json = f'{{"id":"A","order_date":"2025-06-01","deep":{DEEPLY_NESTED_JSON}}}'
    html = next_data(f'{{"props":{{"pageProps":{{"order":{order_json}}}}}}}')
    data = export(
        order_documents=[document(1, order_json)], detail_pages=[page(1, html)]
    )
    assert (
        collect_by_key(
            documents.document_field_census(data.spark, data.folder),
            "field_name",
            "present_docs",
        )["deep"]
        == 1
    )
    assert rows(pages.unwrap_page_props(data.spark, data.folder)) == [
        (1, True, "order", f'{{"order":{order_json}}}')
    ]
    assert rows(pages.rescue_unsaved_pages(data.spark, data.folder)) == [
        (1, "page_props", "A", "accepted")
    ]


def test_unwrapping_preserves_numeric_precision(export):
    page_props = '{"order":{"fine":0.12345678901234567890123,"vast":1e400}}'
    data = export(
        detail_pages=[page(1, next_data(f'{{"props":{{"pageProps":{page_props}}}}}'))]
    )
    ((json_text,),) = rows(pages.unwrap_page_props(data.spark, data.folder), "document")
    assert json.loads(json_text, parse_float=Decimal) == json.loads(
        page_props, parse_float=Decimal
    )


def test_value_serialization_is_independent_of_body_size(export):
    order_ids = [{"k" * 30_000: 1}, {"重さ": 12345678.5}, "A﷐﷯B"]
    bodies = [
        body(order_id, remark="x" * padding)
        for padding in (0, 60_000)
        for order_id in order_ids
    ]
    data = export(
        order_documents=[document(*id_and_body) for id_and_body in enumerate(bodies)]
    )
    expected_ids = [
        *(
            json.dumps(order_id, ensure_ascii=False, separators=(",", ":"))
            for order_id in order_ids[:2]
        ),
        order_ids[2],
    ]
    assert collect_by_key(
        documents.parse_orders(data.spark, data.folder), "doc_id", "order_id"
    ) == dict(enumerate(expected_ids * 2))


def test_scripts_in_templates_are_skipped_at_any_depth(export):
    template_script = next_data('{"sample":1}')
    html = (
        "<template>" * 10
        + f"{template_script}</template>" * 10
        + "</template>"
        + next_data('{"real":1}')
    )
    data = export(detail_pages=[page(1, html)])
    assert rows(pages.extract_generic_json(data.spark, data.folder)) == [
        (1, "next_data", '{"real":1}')
    ]
