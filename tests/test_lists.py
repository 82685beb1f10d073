"""Tests for parsing and loading order lists. The malformed markup is synthetic."""

from decimal import Decimal

import pytest

from orderbarn.analytics.selectors import unreadable_pages
from orderbarn.functions.outline import extract_page_elements
from orderbarn.operators import lists, scraped
from orderbarn.plans import editing, listing
from orderbarn.queries import analytics
from orderbarn.queries.lists import (
    backfill_order_lists,
    collect_shopify_lists,
    lists_to_dashboard,
)
from orderbarn.schemas import CUSTOMERS, LIST_PAGES, ORDERS, SCRAPED_ROWS
from tests import models
from tests.support import (
    at,
    customer,
    list_files,
    collect_by_key,
    line,
    order,
    page,
    rows,
    table_rows,
    write,
)


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<ul><li class=x>a<li class=x>b<ul><li class=x>c</ul>d</ul>e",
            ["a", "bcd", "c"],
        ),
        (
            "<table><td class=x>a<td class=x><b>b<tr class=x><th>c</table>d",
            ["a", "b", "c"],
        ),
        ("<table><tr class=x><td>a<table><tr><td>b</table>c<tr><td>d", ["abc"]),
        ("<tr class=x><td class=x>cells outside a table do not exist", []),
        (
            "<table><tr class=x><td>a</td><div class=x>moved out</div></table>",
            ["moved out", "a"],
        ),
        ("<p class=x>a<div>b</div>", ["a"]),
        ("<div class=x><span>a</div>b</span>", ["a"]),
        ("<span><div class=x>a</span>b</div>", ["ab"]),
        ("<div class=x>a</i></li>b<img class=x>c<div/>d</div>e</div>f", ["abcde", ""]),
        (
            "<DIV CLASS='y\tx' class=z>\n a \n&nbsp;b&#x3000;c&yen;　</DIV>",
            ["a \xa0b　c¥"],
        ),
        ('<i class="X x-y" title="class=x">a</i>', []),
        (
            "<p class=x>1 < 2<!-- <b class=x> --><script>'<b class=x>'</script><template><b class=x>t</template>",
            ["1 < 2"],
        ),
        ('<p class=x>a<b class="x', ["a"]),
        (
            "<table><tr><td class=x>a</td><input type=HIDDEN class=x><input class=x></table>",
            ["", "a", ""],
        ),
        (
            "<p class=x><svg><title/><path class=x />a</svg><svg/>b<title/><p class=x>in the title",
            ["ab", ""],
        ),
        ("<a class=x><div>A5</a></div><span>Sato</span>", ["A5"]),
        ("<h3 class=x>A6<h4>Sato</h4>", ["A6"]),
        ("<div>" * 5000 + "<p class=x>deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_element_nesting_matches_browser_parsing(html, texts):
    assert [
        text for _, _, text, _ in extract_page_elements([html], frozenset([".x"]))[0]
    ] == texts


def test_field_extraction_uses_fallback_selectors(export):
    html = """<div class="order-item">loses to .order-row</div>
        <div class="order-row"><b class="order-id"> </b><b class="order-id">second</b><b class="order-number">N1</b>
            <b class="customer-name"></b><b class="buyer-name">Sato</b><b class="order-total"></b></div>
        <div class="order-row" data-order-id="on the row"><input data-order-id="A2"></div>"""
    table_html = '<table><tr class="order-row"><td>N3<td>Ito<td>May<td>¥3<tr class="order-row"><th>head<td>Abe</table>'
    pages = [
        page(1, html),
        page(2, html, platform="Base", captured_at=at(0.9)),
        page(3, table_html, platform="base"),
    ]
    exploded_df = lists.explode_rows_with_fallback_ids(
        lists.scrape_pages(export(list_pages=pages).read(LIST_PAGES))
    )
    assert sorted(
        rows(exploded_df, "page_id", "row_no", "order_id", "customer_name", "total")
    ) == [
        (1, 1, "N1", "Sato", ""),
        (1, 2, "A2", "取得不可", "取得不可"),
        (2, 1, "N1", "Sato", ""),
        (2, 2, "BASE-2-1751328000", "取得不可", "取得不可"),
        (3, 1, "N3", "Ito", "¥3"),
        (3, 2, "BASE-2-1751328003", "Abe", "Abe"),
    ]


def make_order_list_html(row_count: int) -> str:
    return "".join(
        f'<li class="order-row"><b class="order-id">N{number}</b>'
        for number in range(row_count)
    )


def test_list_collection_reports_every_page_and_appends_without_duplicates(
    export, store
):
    pages = [
        page(1, make_order_list_html(12)),
        page(1, make_order_list_html(12)),
        page(2, make_order_list_html(1), url="/LOGIN"),
        page(3, None, url=None),
    ]
    pages += [
        page(4, make_order_list_html(1), platform=None),
        page(5, make_order_list_html(1), platform="base "),
    ]
    pages_df = export(list_pages=pages).read(LIST_PAGES)
    assert collect_by_key(
        listing.collect_lists(pages_df, store, row_limit=10).drop("job_id", "platform")
    ) == {
        1: ("saved", ".order-row", 12, 10),
        2: ("login_redirect", None, 0, 0),
        3: ("no_rows", None, 0, 0),
        4: ("unsupported_platform", None, 0, 0),
        5: ("unsupported_platform", None, 0, 0),
    }
    listing.collect_platform_lists(pages_df, store, "Shopify")
    assert sorted(rows(store.read(listing.LIST_ORDERS), "row_no")) == [
        (row_no,) for row_no in range(1, 13)
    ]


def test_misnested_rows_keep_their_ids(export):
    name_html = '<span class="customer-name">Sato</span>'
    pages = [
        f'<table><tr class="order-row"><input type="hidden" data-order-id="A1"><td>{name_html}</table>',
        f'<li class="order-row"><svg><title/></svg><b class="order-id">A2</b>{name_html}',
        f'<li class="order-row"><a class="order-id"><div>A5</a></div>{name_html}',
        '<li class="order-row"><h3 class="order-id">A6<h4 class="customer-name">Sato</h4>',
    ]
    data = export(list_pages=[page(*id_and_html) for id_and_html in enumerate(pages)])
    actual = collect_by_key(
        collect_shopify_lists(data.spark, data.folder), "order_id", "customer_name"
    )
    assert actual == dict.fromkeys(("A1", "A2", "A5", "A6"), "Sato")


def test_extracts_all_rows_with_unclosed_tags(export):
    data = export(
        list_pages=[page(1, make_order_list_html(700).replace("<li", "<div"))]
    )
    assert set(rows(backfill_order_lists(data.spark, data.folder), "order_id")) == {
        (f"N{n}",) for n in range(700)
    }


def test_list_collection_without_rows_writes_nothing(export, store):
    listing.collect_lists(
        export(list_pages=[page(1, "<p>no orders yet")]).read(LIST_PAGES), store
    )
    assert not list_files(store.root)


def test_rejects_unsupported_platforms():
    with pytest.raises(ValueError, match="marche"):
        lists.get_profiles("base", "marche")


def scraped_row(row_id: int, order_id: str | None, **fields) -> dict:
    return {
        "row_id": row_id,
        "order_id": order_id,
        "platform": "base",
        "captured_at": at(row_id),
        **fields,
    }


def test_parses_formatted_totals(export):
    expected = {
        "¥1,200 (2点)": 1200,
        "１，２００円": 1200,
        "JPY -1,200.005": Decimal("-1200.01"),
        "12.": 12,
        "99,999,999.995": None,
        "9" * 60: None,
        "0." + "1" * 60: Decimal("0.11"),
        "—": None,
        "取得不可": None,
        None: None,
    }
    data = export(
        scraped_rows=[
            scraped_row(row_id, "A", total=text) for row_id, text in enumerate(expected)
        ]
    )
    assert collect_by_key(
        scraped.normalise(data.read(SCRAPED_ROWS)), "row_id", "total_amount"
    ) == dict(enumerate(expected.values()))


def test_append_allows_missing_optional_columns_and_deduplicates_rows(export, store):
    scraped_df = export(
        scraped_rows=[scraped_row(1, None), scraped_row(2, "A", status="new")]
    ).read(SCRAPED_ROWS)
    assert not listing.append_scraped_rows(scraped_df.limit(0), store)
    assert not list_files(store.root)
    assert listing.append_scraped_rows(
        scraped_df.filter("status IS NULL").drop("status", "order_date"), store
    )
    files_before = list_files(store.root)
    assert listing.append_scraped_rows(scraped_df.union(scraped_df), store)
    assert files_before < list_files(store.root)
    assert collect_by_key(
        store.read(listing.SCRAPED_ORDERS), "row_id", "order_id", "status"
    ) == {1: ("", None), 2: ("A", "new")}


def test_migration_preserves_existing_orders_and_is_idempotent(export):
    records = [
        scraped_row(1, "A", total="9"),
        scraped_row(2, " Ｂ ", customer="Sato"),
        scraped_row(3, "C", customer="Sato"),
    ]
    records += [scraped_row(4, "取得不可"), scraped_row(5, "C", platform=" ")]
    data = export(scraped_rows=records, shop_orders=[order("A")])
    store = data.store()
    assert sorted(
        rows(listing.migrate_scraped_orders(data.read(SCRAPED_ROWS), store, at()))
    ) == [("B",), ("C",)]
    assert listing.migrate_scraped_orders(
        data.read(SCRAPED_ROWS), store, at(days=1)
    ).isEmpty()
    assert collect_by_key(store.read(ORDERS), "id", "total_amount") == {
        "A": 100,
        "B": 0,
        "C": 0,
    }
    assert rows(store.read(CUSTOMERS), "name", "created_at") == [("Sato", at())]
    assert collect_by_key(store.read(listing.QUARANTINED_ROWS), "row_id", "reason") == {
        4: "no_id",
        5: "no_platform",
    }


def numbered_order(number: int) -> dict:
    return order(
        f"N{number}",
        platform="shopify",
        customer_id=f"c{number}",
        total_amount=Decimal(1000 + number),
    )


def test_selectors_learned_from_stored_orders_extract_held_out_orders(export):
    def render_row(number: int) -> str:
        return f"""<div class="ui entry">
            <div class="ui head"><a class="ui ref">N{number}</a><i class="ui">July</i></div>
            <span class="ui who">name　of c{number}</span><span class="ui fee">¥500</span>
            <span class="ui sum">¥{1000 + number:,}</span></div>"""

    stored_numbers = range(0, 12, 3)
    data = export(
        list_pages=[
            page(1, f'<div class="ui">{"".join(map(render_row, range(12)))}</div>'),
            page(2, make_order_list_html(3)),
        ],
        shop_orders=list(map(numbered_order, stored_numbers)),
        shop_customers=[customer(f"c{n}") for n in stored_numbers],
    )
    top_selectors_df = analytics.learn_list_selectors(data.spark, data.folder).filter(
        "rank = 1"
    )
    assert collect_by_key(top_selectors_df, "field", "selector") == {
        "rows": ".entry",
        "order_id": ".ref",
        "customer": ".who",
        "total": ".sum",
    }
    recovered = collect_by_key(
        analytics.recover_redesigned_lists(data.spark, data.folder),
        "order_id",
        "customer_name",
        "total",
    )
    assert recovered == {
        f"N{n}": (f"name　of c{n}", f"¥{1000 + n:,}") for n in range(12)
    }


def test_learns_every_platform_layout_and_retains_unparsed_pages(export):
    def render_row(layout: int, n: int) -> str:
        cells = {
            "id": f"N{n}",
            "to": f"name of c{n - n % 2}",
            "by": f"name of c{n}" * (n % 6 != 5),
            "sum": 1000 + n,
        }
        inner_html = "".join(
            f'<b class="ui {class_prefix}{layout}">{text}</b>'
            for class_prefix, text in cells.items()
        )
        return f'<p class="ui row{layout} {"is-new" * (n % 2)}">{inner_html}</p>'

    pages = [
        "".join(render_row(layout, n) for n in range(6 * layout, 6 * layout + 6))
        for layout in range(5)
    ]
    pages.append(
        "<table><tr><th>Sum"
        + "".join(f"<tr><td>{1000 + n}<td>N{n}<td>name of c{n}" for n in range(30, 35))
    )
    pages.append(render_row(9, 99))
    stored_numbers = [n for n in range(35) if n % 6 < 3]
    data = export(
        list_pages=[page(*id_and_html) for id_and_html in enumerate(pages)],
        shop_orders=list(map(numbered_order, stored_numbers)),
        shop_customers=[customer(f"c{n}") for n in stored_numbers],
    )
    store = data.store()
    listing.collect_redesigned_lists(unreadable_pages(data.read(LIST_PAGES)), store)
    recovered = collect_by_key(
        store.read(listing.LIST_ORDERS), "order_id", "customer_name", "total"
    )
    assert recovered == {
        f"N{n}": (f"name of c{n}" * (n % 6 != 5), str(1000 + n)) for n in range(35)
    }
    assert rows(store.read(listing.UNREAD_PAGES), "page_id") == [(6,)]


def test_list_load_populates_dashboard_and_is_idempotent(export):
    def render_list(*orders: tuple[str, str, str]) -> str:
        row_template = '<li class="order-row"><b class="order-id">{}</b><b class="customer-name">{}</b><b class="order-total">{}'
        return "".join(row_template.format(*fields) for fields in orders)

    first_page = page(
        1,
        render_list(
            ("A", "Abe", "¥9"),
            ("B", "Sato", "¥1"),
            ("", "Ito", "¥2"),
            ("取得不可", "", ""),
        ),
        user_id="u",
    )
    later_page = page(
        2,
        render_list(
            ("B", "Sato", "¥2"), ("Ｂ", "Sato", "１，２００円"), ("C", "Sato", "—")
        ),
        user_id="u",
    )
    data = export(
        list_pages=[
            first_page,
            first_page,
            later_page,
            page(3, make_order_list_html(12), user_id=""),
            page(4, make_order_list_html(20), url="/login"),
        ],
        shop_orders=[order("A", platform="shopify", user_id="u", customer_id="c")],
        shop_order_items=[line("A", 1), line("A", 2)],
    )
    assert collect_by_key(lists_to_dashboard(data.spark, data.folder)) == {
        "u": ("shopify", 3, 1400, 2, 2, 2, 1200),
        None: ("shopify", 12, 0, 0, 0, 12, 0),
    }
    store = data.store()
    tables = (CUSTOMERS, ORDERS, listing.QUARANTINED_LIST_ROWS)
    listing.load_lists(data.read(LIST_PAGES), store, at())
    snapshots = [sorted(rows(store.read(table)), key=str) for table in tables]
    assert listing.load_lists(data.read(LIST_PAGES), store, at(days=1)).isEmpty()
    assert [sorted(rows(store.read(table)), key=str) for table in tables] == snapshots
    assert [row[:2] for row in snapshots[2]] == [(1, 3), (1, 4)]
    editing.apply_deletes(
        export(order_writes=[write(0, "delete", "B")]).writes()[ORDERS],
        ORDERS,
        store,
        at(),
    )
    assert listing.load_lists(data.read(LIST_PAGES), store, at(days=2)).isEmpty()


def test_parses_over_95_percent_of_redesigned_pages(spark, folder):
    report = collect_by_key(
        analytics.collect_redesigned_pages(spark, folder),
        "page_id",
        "outcome",
        "rows_found",
    )
    stored_ids = {row["id"] for row in table_rows(folder, "shop_orders")}
    success_flags = []
    for captured_page in table_rows(folder, "redesigned_pages"):
        if models.list_rows({**captured_page, "html": None})[0] == "no_rows":
            outcome, rows_found = report.pop(captured_page["page_id"])
            if matched_ids := stored_ids.intersection(
                text.strip()
                for text in models.parse_html(captured_page["html"]).itertext()
            ):
                success_flags.append(
                    outcome == "saved" and rows_found >= len(matched_ids)
                )
    assert not report and sum(success_flags) > 0.95 * len(success_flags) > 0
