"""Tests for order document parsing. The malformed bodies are synthetic test data."""

import json
import random
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from orderbarn.operators import document_audits, documents
from orderbarn.queries import documents as document_queries
from orderbarn.queries import documents_sql
from orderbarn.schemas import ORDER_DOCUMENTS
from tests.support import (
    assert_same_rows,
    at,
    body,
    document,
    collect_by_key,
    rows,
    sql_rows,
)


@pytest.fixture
def feed(export):
    """Return a factory that builds a documents DataFrame from raw bodies, with doc_id starting at 0."""
    return lambda bodies: export(
        order_documents=[document(*pair) for pair in enumerate(bodies)]
    ).read(ORDER_DOCUMENTS)


@pytest.fixture
def check(feed):
    """Return a helper that asserts each body parses to the expected column values."""

    def assert_parsed_values(columns: str, expected: dict) -> None:
        assert (
            collect_by_key(
                documents.parse_documents(feed(expected)), "raw", *columns.split()
            )
            == expected
        )

    return assert_parsed_values


def test_json_validity_is_independent_of_size_and_nesting_depth(feed):
    def build_body(remark: str, tax: str) -> str:
        return f'{{"remark": {remark}, "id": "A", "order_date": "2025-06-01", "tax_amount": {tax}}}'

    nested_template = '[{"a":' * 600 + "%s" + "}]" * 600
    remarks = dict.fromkeys(
        [
            nested_template % "[1, {}]",
            f'"{"x" * 20_000_001}"',
            "9" * 2000,
            f'{{"{"k" * 60_000}": 1}}',
        ],
        True,
    )
    remarks |= {
        nested_template % malformed: False
        for malformed in (
            "[1 2]",
            "[1}",
            '{"a"}',
            "{1: 2}",
            "[1,]",
            "01",
            "",
            "1]",
            "NaN",
        )
    }
    documents_df = feed(
        build_body(remark, tax) for remark in remarks for tax in ("1", "null")
    )
    validity_by_doc = dict(
        enumerate(valid for valid in remarks.values() for _ in range(2))
    )
    assert (
        collect_by_key(
            documents.inspect_json_bodies(documents_df), "doc_id", "parse_ok"
        )
        == validity_by_doc
    )
    verdicts = collect_by_key(
        documents.parse_documents(documents_df), "doc_id", "coalesce(verdict, outcome)"
    )
    assert verdicts == {
        doc_id: "accepted" if valid else "no_json"
        for doc_id, valid in validity_by_doc.items()
    }


def test_decodes_escaped_keys_and_preserves_number_formatting(check):
    expected_ids = {
        '{"\\u0069d": "A"}': "A",
        '{"id": 12345678.5}': "12345678.5",
        '{"id": {"n": 1.50}}': '{"n":1.50}',
    }
    check(
        "order_id",
        expected_ids
        | {
            '{"id": 0.00}': "",
            '{"id": ": 1.5"}': ": 1.5",
            '{"id": "a\\": 1.5"}': 'a": 1.5',
        },
    )


def test_preserves_emoji_in_nested_json_and_literal_escapes_in_strings(check):
    nested_values = [
        '{"🍅":["a🍅𠮷",1.50,"[","0"]}',
        r'["🍅\"\\\n","\\uD83C\\uDF45","\\🍅"]',
    ]
    string_cases = {
        r'"[\\uD83C\\uDF45"': r"[\uD83C\uDF45",
        r'"{\"🍅\": \"{\"}"': '{"🍅": "{"}',
        '"[]"': "[]",
    }
    cases = (
        dict(zip(nested_values, nested_values))
        | string_cases
        | {r'["\uD83C\uDF45"]': '["🍅"]'}
    )
    check(
        "order_id",
        {f'{{"id": {raw_id}}}': expected_id for raw_id, expected_id in cases.items()},
    )


def test_body_must_be_exactly_one_strict_json_value(feed):
    valid = {
        ' {"a": 1, "a": 2}\n': "object",
        "[]": "array",
        '"NaN"': "string",
        "-1.5e3": "number",
        "1e999": "number",
        "true": "boolean",
        "\tnull": "null",
    }
    invalid = [
        None,
        "",
        " \n",
        "NaN",
        '{"a": Infinity}',
        "{} x",
        "{}{}",
        "1,2",
        "{}]",
        "{},0]",
        "[1,]",
        "{'a': 1}",
        "01",
    ]
    invalid += ['"a\nb"', "{} // note", "\N{BYTE ORDER MARK}{}", "[" * 5000, "🍅" * 600]
    result = collect_by_key(
        documents.inspect_json_bodies(feed([*valid, *invalid])).drop("order_key")
    )
    expected = [(True, json_type, None) for json_type in valid.values()] + [
        (False, None, raw and raw[:500]) for raw in invalid
    ]
    assert result == dict(enumerate(expected))


def test_single_invalid_field_rejects_entire_document(check):
    bodies_by_outcome = {
        "no_json": [
            None,
            "<html>",
            "null",
            "false",
            "0",
            "-0.0e3",
            '""',
            "[ ]",
            "{\n}",
        ],
        "bad_shape": [
            "[1]",
            '"text"',
            '{"order_header": null, "id": 1}',
            '{"order_header": []}',
            body(time_info=None),
            body(price_info=[]),
            body(crm_customer=None),
            body(buyer="Sato"),
            body(buyer={"address": None}),
            body(orders=[{}, None]),
            body(orders=None, items=["rice"]),
            body(orders=[{"price": "1,500"}, 3]),
            '{"id": 1, "buyer": {}, "buyer": null}',
            '{"id": 1, "buyer": {}, "buyer": [{"姓": 1, "名": 2}]}',
        ],
        "bad_number": [
            *(
                body(total_amount=value)
                for value in (
                    "1,500",
                    "１２",
                    "true",
                    "NaN",
                    "Infinity",
                    "1d",
                    "0x10",
                    " ",
                    [1],
                )
            ),
            body(orders=[{"amount": {"value": 2}}]),
            body(items=[{"subtotal": "about 5"}]),
        ],
        "ok": [
            '{"order_header": {}}',
            '{"error": "not found"}',
            '{"order_header": null, "order_header": {"id": 1}}',
            body(price_info={"total": 5}, total_amount="never picked"),
            body(orders=[], items=[None]),
            body(orders={"amount": "x"}),
        ],
    }
    check(
        "outcome",
        {
            raw: outcome
            for outcome, bodies in bodies_by_outcome.items()
            for raw in bodies
        },
    )


def test_amounts_use_first_truthy_value(check):
    check(
        "total_amount tax",
        {
            body(price_info={"total": 4200, "tax": 0}, tax_amount=311): (4200, 311),
            body(
                price_info={"total": "0", "tax": 0.0}, total_amount=9, tax_amount=[]
            ): (0, 0),
            body(total_amount=" +1.5e2 ", tax_amount=True): (150, 1),
            body(total_amount=".5", tax_amount="5."): (0.5, 5),
            body(total_amount=False, tax_amount=""): (0, 0),
        },
    )


def test_parses_order_id_status_and_payment_method(check):
    check(
        "order_id status payment_method",
        {
            body(
                9,
                unique_key=0,
                payment="cvs",
                orders=[{"status": "unpaid"}, {"status": "cancelled"}],
            ): (
                "9",
                "入金待ち",
                "コンビニ決済",
            ),
            body(unique_key="0", payment=None, items=[{"status": "unpaid"}]): (
                "0",
                "未処理",
                None,
            ),
            body([1, "a"], payment="CVS ", orders=[{"status": "on hold"}]): (
                '[1,"a"]',
                "on hold",
                "CVS ",
            ),
            body(True, payment=0, orders=[{"status": ""}]): ("true", "未処理", "0"),
            body({"z": "0", "あ": 1.0}): ('{"z":"0","あ":1.0}', "未処理", ""),
            body('ends in "0', payment="[]"): ('ends in "0', "未処理", "[]"),
            r'{"unique_key": 0e0, "order_id": "f\u0061lse", "id": 1}': (
                "false",
                "未処理",
                "",
            ),
            '{"orders": [{"status": "unpaid"}], "orders": "none", "id": 2}': (
                "2",
                "未処理",
                "",
            ),
            '{"items": [{}, "unused", {"id": 0}], "orders": [{"status": "unpaid"}], "id": 3}': (
                "3",
                "入金待ち",
                "",
            ),
            body("false"): ("false", "未処理", ""),
            body("a,b", unique_key={}): ("a,b", "未処理", ""),
            '{"order_id": 12345678901234567890123, "order_id": 7}': ("7", "未処理", ""),
        },
    )


def test_customer_uses_crm_account_with_fallback_to_buyer(check):
    address = {
        "postal_code": 9990001,
        "prefecture": "北県",
        "address_1": "",
        "address_2": "2F",
    }
    buyer = {
        "buyer_id": 5,
        "last_name": "　佐藤",
        "email": "b@mail.example",
        "phone": "1",
        "address": address,
    }
    check(
        "customer_key customer_id name email phone postal_code address",
        {
            body(buyer=buyer): (
                "5",
                "5",
                "佐藤",
                "b@mail.example",
                "1",
                "9990001",
                "北県 2F",
            ),
            body(buyer=buyer, crm_customer={}): (
                None,
                "",
                "",
                "",
                "",
                "9990001",
                "北県 2F",
            ),
            body(
                buyer={"mail_address": "m", "tel": "2"}, crm_customer={"name": " N "}
            ): ("m", "", " N ", "m", "2", "", ""),
            body(crm_customer={"customer_id": 0, "id": "c"}): (
                "c",
                "c",
                "",
                "",
                "",
                "",
                "",
            ),
            json.dumps({"order_header": {"id": 1}, "buyer": buyer}): (
                None,
                "",
                "",
                "",
                "",
                "",
                "",
            ),
        },
    )


def test_accepts_only_valid_dates_in_supported_formats(check):
    valid_dates = {
        "2024-02-29": datetime(2024, 2, 29, tzinfo=UTC),
        "2024-01-07 03:04:05": datetime(2024, 1, 7, 3, 4, 5, tzinfo=UTC),
        "2024-01-07T03:04:05.25Z": datetime(2024, 1, 7, 3, 4, 5, 250000, tzinfo=UTC),
        "2024-01-07T03:04:05+09:00": datetime(2024, 1, 6, 18, 4, 5, tzinfo=UTC),
        "1500-01-07": datetime(1500, 1, 7, tzinfo=UTC),
    }
    invalid_dates = [
        "",
        "2025-02-29",
        "2024-1-7",
        "2024-01-07T24:00:00",
        "2024-01-07T03:04",
        "2024-01-07\n",
        1704596645,
    ]
    invalid_dates += ["2024年1月7日", "2024-01-07Z", "0000-01-01"]
    expected = {
        body(order_date=text): (timestamp, "accepted")
        for text, timestamp in valid_dates.items()
    }
    check(
        "order_date verdict",
        expected
        | {body(order_date=text): (None, "bad_date") for text in invalid_dates},
    )


def test_validation_rules_apply_in_priority_order(export):
    input_rows = [
        document(1, body("", order_date="x"), platform=None),
        document(2, body(order_date="x"), platform=""),
        document(3, body(order_date="x", total_amount=1e9)),
        document(4, body(tax_amount=-99999999.995)),
        document(5, body(shipping_fee="1e999")),
        document(6, body(total_amount=99999999.994), platform="unheard of"),
    ]
    verdicts = collect_by_key(
        documents.parse_documents(
            export(order_documents=input_rows).read(ORDER_DOCUMENTS)
        ),
        "doc_id",
        "verdict",
    )
    assert verdicts == {
        1: "no_id",
        2: "no_platform",
        3: "bad_date",
        4: "overflow",
        5: "overflow",
        6: "accepted",
    }


def test_line_defaults(feed):
    lines = [
        {"amount": 0, "quantity": 0, "price": 100, "barcode": "49"},
        {"amount": "0", "price": 100},
        {},
        {},
    ]
    bodies = [
        body(orders=lines),
        body(
            items=[
                {
                    "id": 6,
                    "name": "米",
                    "quantity": 3,
                    "unit_price": "20",
                    "barcode": "49",
                }
            ]
        ),
    ]
    assert sorted(
        rows(documents.extract_order_lines(documents.parse_documents(feed(bodies))))
    ) == [
        (0, 1, "", "商品名不明", 1, "個", 100, 100, "49"),
        (0, 2, "", "商品名不明", 0, "個", 100, 0, ""),
        (0, 3, "", "商品名不明", 1, "個", 0, 0, ""),
        (0, 4, "", "商品名不明", 1, "個", 0, 0, ""),
        (1, 1, "6", "米", 3, "個", 20, 60, ""),
    ]


def test_item_changes_are_rounded_and_all_or_nothing_per_order(feed):
    bodies = [
        body(
            "A",
            orders=[
                {"amount": "0", "price": 2.675},
                {"amount": 0.004, "price": -1.005, "subtotal": 0.125},
            ],
        ),
        body("B", orders=[{"price": 1}, {"amount": 10000, "price": 10000}]),
        body("", orders=[{"price": 1}]),
    ]
    changes_df = documents.build_item_changes(
        documents.parse_documents(feed(bodies)), at()
    )
    assert collect_by_key(changes_df, "id", "quantity", "price", "subtotal") == {
        "A-1": (1, Decimal("2.68"), 0),
        "A-2": (0, Decimal("-1.01"), Decimal("0.13")),
    }


def test_field_profile_distinguishes_missing_null_and_empty(feed):
    bodies = [
        '{"a": null, "a": 0, "名": "0"}',
        '{"order_header": {"a": null}, "beside": 1}',
        "{}",
        "[1]",
        '{"order_header": 1}',
    ]
    profile_df = document_audits.profile_header_fields(feed(bodies))
    assert collect_by_key(profile_df.drop("platform", "first_seen")) == {
        "a": (2, 1, 1, 1),
        "名": (1, 2, 0, 0),
    }


def test_parsing_matches_reference_sql_on_fuzzed_documents(export):
    rng = random.Random(3)
    leaf_values = [
        "null",
        "0",
        "false",
        "true",
        '""',
        '"0"',
        '"true"',
        "7",
        "2.5",
        '" 12 "',
        '"米"',
        '"cvs"',
        "[]",
        "{}",
        "[1]",
    ]
    line_keys = "item_id id name amount quantity price unit_price subtotal unit variation_id barcode status"
    keys_by_object = {
        "time_info": "ordered",
        "price_info": "total shipping_fee tax",
        "crm_customer": "customer_id id name email tel",
        "buyer": "id last_name first_name mail_address email tel phone address",
        "address": "zip_code postal_code prefecture address_1",
        "order_header": "unique_key id payment tax_amount time_info price_info crm_customer buyer orders orders items",
    }

    def generate_object(keys: str) -> str:
        sampled_keys = rng.choices(keys.split(), k=rng.randrange(5))
        return (
            "{"
            + ", ".join(f'"{key}" : {generate_value(key)}' for key in sampled_keys)
            + "}"
        )

    def generate_value(key: str) -> str:
        if key in keys_by_object and rng.random() < 0.85:
            return generate_object(keys_by_object[key])
        if key in ("orders", "items") and rng.random() < 0.75:
            lines = (
                generate_object(line_keys) if rng.random() < 0.9 else generate_value("")
                for _ in range(rng.randrange(3))
            )
            return f"[{','.join(lines)}]"
        return rng.choice(leaf_values)

    def corrupt_json(raw: str) -> str:
        position = rng.randrange(len(raw) + 1)
        return (
            raw[:position]
            + rng.choice(["", "]", "}", ",", "NaN", ",1", "'"])
            + raw[position + rng.choice([0, 1, 999]) :]
        )

    bodies = [
        generate_object(rng.choice(["order_header", keys_by_object["order_header"]]))
        for _ in range(4000)
    ]
    bodies += map(corrupt_json, bodies[:1000])
    data = export(order_documents=[document(*pair) for pair in enumerate(bodies)])
    for name in (
        "screen_documents",
        "parse_customers",
        "parse_orders",
        "parse_order_items",
        "document_field_census",
    ):
        expected = sql_rows(data.folder, getattr(documents_sql, name.upper()))
        assert_same_rows(
            getattr(document_queries, name)(data.spark, data.folder), expected
        )
