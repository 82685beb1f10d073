"""Tests for extracting order data from detail pages. The malformed pages are synthetic."""

import json

import pytest

from orderbarn.operators import extraction, second_search
from orderbarn.operators.scripts import explode_scripts
from orderbarn.schemas import DETAIL_PAGES, ORDER_DOCUMENTS
from tests.support import at, document, collect_by_key, page, rows

NEXT_DATA_SCRIPT = '<script id="__NEXT_DATA__">{}</script>'.format
DATA_JSON_SCRIPT = "<script data-json>{}</script>".format
INLINE_SCRIPT = "<script>{}</script>".format
JSON_LD_SCRIPT = '<script type="application/ld+json">{}</script>'.format
STATE = 'window.__INITIAL_STATE__ = {"s":\n1};'
ORDER_DATA = 'var  orderData={"o":1};'


@pytest.fixture
def feed(export):
    """Return a factory that builds a detail pages DataFrame from HTML strings, with page IDs starting at 0."""
    return lambda pages: export(
        detail_pages=[page(*id_and_html) for id_and_html in enumerate(pages)]
    ).read(DETAIL_PAGES)


def test_script_extraction_matches_browser_parsing(feed):
    expected = {
        "<SCRIPT ID=a TYPE='x&amp;y'>one &amp;</Script\n><script></script><script data-json> </script>": [
            (1, "a", "x&y", False, "one &amp;"),
            (3, None, None, True, " "),
        ],
        "<!-- <script>no</script> --><!--><script>a</script><!-- <script>cut": [
            (1, None, None, False, "a")
        ],
        '<script data-id="n" title="id=x >" id = "&#x27;&apos;" id=second>a</script>': [
            (1, "''", None, False, "a")
        ],
        "<script id type=''>'<script>' <!-- </scripts></script>": [
            (1, "", "", False, "'<script>' <!-- </scripts>")
        ],
        "<p title='<script>'><title><script></title><textarea><script></textarea><scripts>x</scripts>": [],
        "<p class=it's>1 < 2<script/>🍅\r\ncut off</scr": [
            (1, None, None, False, "🍅\r\ncut off</scr")
        ],
        "<template><template></template><script>'</template>'</script></template><script>a": [
            (1, None, None, False, "a")
        ],
        "<svg><title/><script>a</script></svg><svg/><title/><script>in the title": [
            (1, None, None, False, "a")
        ],
        '<script id="&#34id&#x1F345;&lbrace;&colon;&amp;lt;&copy &copy=&copyx&no;&#0;&#128;&#99999999999;&">a': [
            (1, '"id🍅{:&lt;© &copy=&copyx&no;\ufffd€\ufffd&', None, False, "a")
        ],
        '<script type="cut off>x</script>': [],
        "<b>" * 200_000
        + "<script>"
        + "<" * 200_000: [(1, None, None, False, "<" * 200_000)],
        None: [],
    }
    actual = sorted(rows(explode_scripts(feed(expected))))
    assert actual == [
        (page_id, *script)
        for page_id, scripts in enumerate(expected.values())
        for script in scripts
    ]


def test_search_stops_at_first_valid_json_candidate(feed):
    expected = {
        JSON_LD_SCRIPT("[4]")
        + INLINE_SCRIPT(STATE)
        + DATA_JSON_SCRIPT("[2]")
        + NEXT_DATA_SCRIPT(" [1] "): ("next_data", " [1] "),
        NEXT_DATA_SCRIPT("")
        + NEXT_DATA_SCRIPT("[1]")
        + DATA_JSON_SCRIPT("")
        + '<script data-json="{&quot;a&quot;:1}"></script>': ("data_json", '{"a":1}'),
        DATA_JSON_SCRIPT("{broken")
        + DATA_JSON_SCRIPT("[2]")
        + INLINE_SCRIPT(ORDER_DATA)
        + INLINE_SCRIPT(STATE): ("order_data", '{"o":1}'),
        NEXT_DATA_SCRIPT('{"a": NaN}')
        + INLINE_SCRIPT(ORDER_DATA + STATE): ("initial_state", '{"s":\n1}'),
        INLINE_SCRIPT('window.__INITIAL_STATE__ = {"s":"};"};' + ORDER_DATA)
        + JSON_LD_SCRIPT("[1] x")
        + JSON_LD_SCRIPT("7"): ("json_ld", "7"),
        INLINE_SCRIPT(f'var orderData = {{"long": "{"a🍅" * 100_000}"}};'): (
            "order_data",
            f'{{"long": "{"a🍅" * 100_000}"}}',
        ),
        '<script data-json="&lbrace;&#34id&quot;&colon;1&rbrace;"></script>': (
            "data_json",
            '{"id":1}',
        ),
        f"<template>{NEXT_DATA_SCRIPT('[0]')}</template><svg><title/></svg>{NEXT_DATA_SCRIPT('[1]')}": (
            "next_data",
            "[1]",
        ),
        NEXT_DATA_SCRIPT("{ }") + JSON_LD_SCRIPT("[4]"): ("none", None),
        None: ("none", None),
    }
    assert collect_by_key(extraction.find_embedded_json(feed(expected))) == dict(
        enumerate(expected.values())
    )


def test_base_pages_prefer_latest_usable_response_from_same_job(export):
    def make_base_page(
        page_id, html, url="https://shop.example/orders/order/K1", job_id="j"
    ):
        return page(
            page_id, html, platform="base", target_url=None, url=url, job_id=job_id
        )

    index_url = "https://shop.example/orders/"
    data = export(
        detail_pages=[
            *[make_base_page(1, NEXT_DATA_SCRIPT("[0]"))] * 2,
            make_base_page(2, '<a href="/orders/order/K1">', url=index_url),
            make_base_page(3, NEXT_DATA_SCRIPT("[0]"), job_id=None),
            make_base_page(
                4,
                INLINE_SCRIPT(ORDER_DATA) + JSON_LD_SCRIPT("[4]"),
                url="https://shop.example/orders/order/k1",
            ),
            make_base_page(
                5,
                INLINE_SCRIPT('x = {"order_header": {"id": 1}};' + STATE),
                url=index_url,
            ),
            make_base_page(
                6,
                INLINE_SCRIPT('x = {"order_header": 1}; y = {order_header: {id: 1}}'),
                url=index_url,
            ),
            page(7, NEXT_DATA_SCRIPT("[0]"), platform="BASE"),
        ],
        order_documents=[
            document(10, "[10]", order_key="K1", job_id="j", captured_at=at(50)),
            document(11, "[11]", order_key="K1", job_id="j", captured_at=at(50)),
            document(12, "[12]", order_key="K1", job_id="j"),
            document(13, "{}", order_key="K1", job_id="j", captured_at=at(99)),
            document(14, "[14]", order_key="K1", job_id=None, captured_at=at(99)),
        ],
    )
    assert collect_by_key(
        extraction.find_base_json(*data.tables(DETAIL_PAGES, ORDER_DOCUMENTS))
    ) == {
        1: ("api_url", 11, "[11]"),
        2: ("api_link", 11, "[11]"),
        3: ("next_data", None, "[0]"),
        4: ("none", None, None),
        5: ("none", None, None),
        6: ("order_header", None, '{"order_header": 1}'),
    }


def test_extracts_order_keys_from_urls_and_links(export):
    ignored_links = '<link href="/orders/order/L"><!-- <a href="/orders/order/C"> -->'
    ignored_links += '<script>"<a href=/orders/order/S>"</script>'
    pages = [
        page(1, None, target_url="/ORDERS/Order/aB1-2", url="/orders/order/77x"),
        page(
            2,
            ignored_links
            + '<abbr href="/orders/order/B"><a href="/Orders/order/U"><A HREF=/orders/order/&#75;2>',
            url="/orders/",
        ),
        page(
            3,
            '<a href="/orders/order/-"><a href="/orders/order/later">',
            url="/orders/",
        ),
        page(4, '<a href="/orders/order/K">', target_url=None, url=None),
        page(5, '<a href="&sol;orders&sol;order&sol;K5">', url="/orders/"),
    ]
    assert collect_by_key(
        extraction.order_keys(export(detail_pages=pages).read(DETAIL_PAGES), "api/")
    ) == {
        1: ("aB1", "77", None, "api/aB1"),
        2: (None, None, "K2", "api/K2"),
        3: (None, None, None, None),
        4: (None, None, None, None),
        5: (None, None, "K5", "api/K5"),
    }


def test_page_props_are_unwrapped_only_if_they_contain_an_order(feed):
    payloads = [
        {"props": {"pageProps": page_props}, "é": 1, "Z": 2}
        for page_props in ({"order": None, "b": 1}, {"x": 1}, ["order"])
    ]
    actual = collect_by_key(
        second_search.unwrap_page_props(
            feed(
                [
                    *(NEXT_DATA_SCRIPT(json.dumps(payload)) for payload in payloads),
                    NEXT_DATA_SCRIPT("{}"),
                    NEXT_DATA_SCRIPT("[1]"),
                ]
            )
        )
    )
    assert {
        page_id: (*metadata, json.loads(text))
        for page_id, (*metadata, text) in actual.items()
    } == {
        0: (True, "b,order", {"order": None, "b": 1}),
        1: (False, "Z,props,é", payloads[1]),
        2: (False, "Z,props,é", payloads[2]),
        3: (False, "", {}),
    }


def test_patterns_find_flat_headers_and_recovery_finds_nested_headers(feed):
    flat_header = '{"id": 1}'
    nested_header = '{"a": {"b": "}\\"🍅"}, "n": ' + "9" * 5000 + "}"
    pages_df = feed(
        [
            INLINE_SCRIPT("")
            + INLINE_SCRIPT(f"boot({{'order_header' :\n{flat_header}, more: 1}})"),
            INLINE_SCRIPT(
                f'order_header: {{"a": NaN}}, order_header: [], order_header: {nested_header} + 1'
            ),
            INLINE_SCRIPT('order_header: {"cut": {"off": 1}'),
        ]
    )
    assert collect_by_key(second_search.search_header_patterns(pages_df)) == {
        0: (2, 3, flat_header)
    }
    assert collect_by_key(second_search.recover_headers(pages_df)) == {
        0: (2, flat_header),
        1: (1, nested_header),
    }


def test_deeply_nested_headers_are_recovered_only_if_valid(feed):
    def make_nested_header(inner_json: str) -> str:
        return '{"order_header": [' * 20_000 + inner_json + "] }" * 20_000

    valid_header = make_nested_header(
        '{"a": "}\\"🍅", "a": [], "b" : {}}, -1.5e3, null'
    )
    flat_header = '{"id": 1}'
    invalid_fragments = [
        "NaN",
        "1,",
        "1 2",
        "{1: 2}",
        '{"a" 1}',
        '{"a": 1,}',
        "[}",
        "[] []",
    ]
    scripts = [
        valid_header,
        *(
            f"{make_nested_header(fragment)}, order_header: {flat_header}"
            for fragment in invalid_fragments
        ),
        make_nested_header(f"order_header: {flat_header}"),
    ]
    pages_df = feed([INLINE_SCRIPT(f"order_header: {script};") for script in scripts])
    expected = dict(
        enumerate([valid_header, *[flat_header] * (len(invalid_fragments) + 1)])
    )
    assert (
        collect_by_key(second_search.recover_headers(pages_df), "page_id", "json_text")
        == expected
    )
    assert (
        collect_by_key(second_search.rescued_documents(pages_df), "doc_id", "raw")
        == expected
    )
