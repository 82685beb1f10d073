"""Check queries that have no reference SQL against row-by-row Python reference implementations."""

import json
import re
from collections import Counter, defaultdict
from datetime import timedelta
from hashlib import sha256
from itertools import groupby

import pytest

from orderbarn.queries import (
    analytics,
    dashboard_sql,
    documents_sql,
    governance,
    lists,
    pages,
    store,
    streams,
)
from orderbarn.vocabulary import PLATFORMS
from tests import models, stream_models
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_by_key,
    records,
    rows,
    sql_rows,
    table_rows,
    write_tables,
)


def sort_by_capture_time(feed: list[dict]) -> list[dict]:
    return sorted(feed, key=lambda row: (row["captured_at"], next(iter(row.values()))))


@pytest.fixture(scope="module")
def detail_pages(folder):
    return table_rows(folder, "detail_pages")


@pytest.fixture(scope="module")
def found(folder, detail_pages):
    return models.page_documents(detail_pages, table_rows(folder, "order_documents"))


@pytest.fixture(scope="module")
def found_as_feed(tmp_path_factory, detail_pages, found):
    """Write a dataset containing only the documents extracted from pages, each with its own job ID."""
    feed = [
        {
            **page,
            "doc_id": page["page_id"],
            "job_id": str(page["page_id"]),
            "raw": found[page["page_id"]][2],
        }
        for page in detail_pages
        if page["target_url"]
    ]
    return write_tables(
        tmp_path_factory.mktemp("pages") / "found", {"order_documents": feed}
    )


@pytest.fixture(scope="module")
def saved_counts(found_as_feed):
    report = sql_rows(found_as_feed, documents_sql.INGEST_ORDER_DOCUMENTS)
    return defaultdict(lambda: (0, 0, 0), {int(row[0]): row[2:5] for row in report})


@pytest.fixture(scope="module")
def store_of_pages(found_as_feed):
    connection = connect_duckdb(found_as_feed)
    connection.execute(f"INSERT INTO shop_customers {documents_sql.LOAD_CUSTOMERS}")
    connection.execute(f"INSERT INTO shop_orders {documents_sql.LOAD_ORDERS}")
    connection.execute(f"INSERT INTO shop_order_items {documents_sql.LOAD_ORDER_ITEMS}")
    return connection


@pytest.fixture(scope="module")
def script_rows(detail_pages):
    return [
        (
            page["page_id"],
            script_no,
            attrs.get("id"),
            attrs.get("type"),
            "data-json" in attrs,
            text,
        )
        for page in detail_pages
        for script_no, (attrs, text) in enumerate(models.scripts(page["html"]), start=1)
        if text
    ]


def test_page_scripts(spark, folder, script_rows):
    assert_same_rows(pages.page_scripts(spark, folder), script_rows)


def test_extract_generic_json(spark, folder, detail_pages):
    expected = [
        (page["page_id"], *models.embedded_json(page["html"])) for page in detail_pages
    ]
    assert_same_rows(pages.extract_generic_json(spark, folder), expected)


def test_extract_base_json(spark, folder, detail_pages, found):
    expected = [
        (page["page_id"], *found[page["page_id"]])
        for page in detail_pages
        if page["platform"] == "base"
    ]
    assert_same_rows(pages.extract_base_json(spark, folder), expected)


def test_order_keys_from_pages(spark, folder, detail_pages):
    expected = []
    for page in detail_pages:
        url_key, link_key = models.extract_page_keys(page)
        api_url = (url_key or link_key) and pages.ORDER_API + (url_key or link_key)
        expected.append(
            (
                page["page_id"],
                url_key,
                models.group("/orders/order/([0-9]+)", page["url"]),
                link_key,
                api_url,
            )
        )
    assert_same_rows(pages.order_keys_from_pages(spark, folder), expected)


def test_unwrap_page_props(spark, folder, detail_pages):
    expected = {}
    for page in detail_pages:
        texts = [
            text
            for attrs, text in models.scripts(page["html"])
            if attrs.get("id") == "__NEXT_DATA__"
        ]
        match models.read_json(texts[0] if texts else None):
            case {
                "props": {"pageProps": {"order": _} | {"order_header": _} as page_props}
            }:
                expected[page["page_id"]] = (
                    True,
                    ",".join(sorted(page_props)),
                    page_props,
                )
            case dict() as payload:
                expected[page["page_id"]] = (False, ",".join(sorted(payload)), payload)
    result = collect_by_key(pages.unwrap_page_props(spark, folder))
    assert {
        key: (unwrapped, keys, json.loads(text))
        for key, (unwrapped, keys, text) in result.items()
    } == expected


def test_extract_order_header(spark, folder, script_rows):
    expected = {}
    for page_id, script_no, *_, text in script_rows:
        for pattern_no, pattern in enumerate(models.HEADER_PATTERNS, start=1):
            if (
                "order_header" in text
                and models.read_json(header := models.group(pattern, text))
                is not models.INVALID
            ):
                expected.setdefault(page_id, (script_no, pattern_no, header))
    assert collect_by_key(pages.extract_order_header(spark, folder)) == expected


def test_recover_order_header(spark, folder, script_rows):
    expected = {}
    for page_id, script_no, *_, text in script_rows:
        suffixes = (
            text[key_match.end() :]
            for key_match in re.finditer(r"""order_header["']?\s*:\s*(?=\{)""", text)
        )
        spans = (
            suffix[: brace.end()]
            for suffix in suffixes
            for brace in re.finditer("}", suffix)
        )
        if header := next(
            (span for span in spans if models.read_json(span) is not models.INVALID),
            None,
        ):
            expected.setdefault(page_id, (script_no, header))
    assert collect_by_key(pages.recover_order_header(spark, folder)) == expected


def test_quarantine_pages(spark, folder, detail_pages, found, script_rows):
    page_ids_with_scripts = {row[0] for row in script_rows}
    expected = []
    for page in detail_pages:
        reasons = {
            "no_html": not page["html"],
            "login": models.group("(?i)login|two_factor", page["url"]),
            "no_script": page["page_id"] not in page_ids_with_scripts,
            "no_json": True,
        }
        if page["target_url"] and found[page["page_id"]][0] == "none":
            expected.append(
                (
                    page["page_id"],
                    page["url"],
                    page["job_id"],
                    next(filter(reasons.get, reasons)),
                    page["html"],
                )
            )
    assert_same_rows(pages.quarantine_pages(spark, folder), expected)


def test_collect_order_pages(spark, folder, detail_pages, found, saved_counts):
    expected = []
    for page in detail_pages:
        counts = saved_counts[page["page_id"]]
        outcomes = {
            "bad_request": not page["target_url"],
            "no_json": found[page["page_id"]][0] == "none",
            "saved": any(counts),
        }
        outcome = next(filter(outcomes.get, outcomes), "nothing_saved")
        expected.append(
            (page["page_id"], page["job_id"], outcome, outcome == "saved", *counts)
        )
    assert_same_rows(pages.collect_order_pages(spark, folder), expected)


def test_extraction_coverage(spark, folder, detail_pages, found, saved_counts):
    weeks = defaultdict(lambda: defaultdict(list))
    for page in detail_pages:
        if page["target_url"]:
            day = page["captured_at"].date()
            week = weeks[page["platform"], day - timedelta(day.weekday())]
            week[found[page["page_id"]][0]].append(saved_counts[page["page_id"]][1])
    expected = [
        (
            *week,
            method,
            len(order_counts),
            sum(order_counts),
            len(order_counts) / sum(map(len, methods.values())),
        )
        for week, methods in weeks.items()
        for method, order_counts in methods.items()
    ]
    assert_same_rows(pages.extraction_coverage(spark, folder), expected)


def test_pages_to_dashboard(spark, folder, store_of_pages):
    assert_same_rows(
        pages.pages_to_dashboard(spark, folder),
        store_of_pages.sql(dashboard_sql.ORDER_SUMMARY).fetchall(),
    )


def test_stream_collect_pages(spark, folder, store_of_pages):
    assert_same_rows(
        streams.stream_collect_pages(spark, folder),
        store_of_pages.sql(dashboard_sql.ORDER_LIST).fetchall(),
    )


@pytest.fixture(scope="module")
def flat_list_rows(folder):
    return models.flat_list_rows(table_rows(folder, "list_pages"))


@pytest.mark.parametrize("platform", PLATFORMS)
def test_collect_lists_per_platform(spark, folder, flat_list_rows, platform):
    expected = [row[:2] + row[3:] for row in flat_list_rows if row[2] == platform]
    assert_same_rows(
        getattr(lists, f"collect_{platform}_lists")(spark, folder), expected
    )


def test_stream_list_pages(spark, folder, flat_list_rows):
    assert_same_rows(streams.stream_list_pages(spark, folder), flat_list_rows)


def test_collect_all_platform_lists(spark, folder):
    expected = []
    for page in table_rows(folder, "list_pages"):
        outcome, selector, page_rows = models.list_rows(page)
        platform = page["platform"] and page["platform"].lower()
        expected.append(
            (
                page["page_id"],
                page["job_id"],
                platform,
                outcome,
                selector,
                len(page_rows),
                len(page_rows[:10]),
            )
        )
    assert_same_rows(lists.collect_all_platform_lists(spark, folder), expected)


def test_backfill_order_lists(spark, folder):
    history_by_order = defaultdict(list)
    for page in sort_by_capture_time(table_rows(folder, "list_pages")):
        for row_no, (order_id, *fields) in enumerate(
            models.list_rows(page)[2], start=1
        ):
            if order_id:
                history_by_order[
                    page["platform"].lower(), page["user_id"], order_id
                ].append((page["captured_at"], row_no, fields))
    expected = [
        (
            *key,
            *history[-1][2],
            len(history),
            history[0][0],
            history[-1][0],
            all(row_no > 10 for _, row_no, _ in history),
        )
        for key, history in history_by_order.items()
    ]
    assert_same_rows(lists.backfill_order_lists(spark, folder), expected)


@pytest.fixture(scope="module")
def attempts(folder, detail_pages, found, saved_counts):
    """Return (feed, page, outcome) for each capture attempt, ordered by feed and then capture time."""

    def get_outcome(page: dict) -> str:
        if not page["target_url"] or found[page["page_id"]][0] == "none":
            return "no_json" if page["target_url"] else "bad_request"
        return "saved" if sum(saved_counts[page["page_id"]]) else "nothing_saved"

    captures = [
        ("detail_pages", page, get_outcome(page))
        for page in sort_by_capture_time(detail_pages)
    ]
    captures += [
        ("list_pages", page, models.list_rows(page)[0])
        for page in sort_by_capture_time(table_rows(folder, "list_pages"))
    ]
    return [
        capture
        for capture in captures
        if capture[2] not in ("bad_request", "unsupported_platform")
    ]


@pytest.fixture(scope="module")
def outages(attempts):
    open_outages, expected = defaultdict(list), []

    def flush_outage(series_key: tuple, recovered_at) -> None:
        if failures := open_outages.pop(series_key, None):
            (first, _), (last, outcome) = failures[0], failures[-1]
            times = first["captured_at"], last["captured_at"]
            expected.append(
                (
                    series_key[0],
                    first["page_id"],
                    *series_key[1:],
                    *times,
                    outcome,
                    len(failures),
                    recovered_at,
                )
            )

    for source, page, outcome in attempts:
        series_key = (
            source,
            page["user_id"] or None,
            (page["platform"] or "").lower() or None,
        )
        if outcome == "saved":
            flush_outage(series_key, page["captured_at"])
        else:
            open_outages[series_key].append((page, outcome))
    for series_key in list(open_outages):
        flush_outage(series_key, None)
    return expected


def test_collection_outages(spark, folder, outages):
    assert_same_rows(governance.collection_outages(spark, folder), outages)


def test_orders_during_outages(spark, folder, outages):
    orders_sql = f"SELECT user_id, platform, id, order_date, status, total_amount FROM ({documents_sql.LOAD_ORDERS})"
    orders_by_shop, expected = defaultdict(list), []
    for user_id, platform, *fields in sql_rows(folder, orders_sql):
        orders_by_shop[user_id or None, platform.lower() or None].append(fields)
    for source, page_id, user_id, platform, start, *_, end in outages:
        outage_orders = [
            row
            for row in orders_by_shop[user_id, platform]
            if start <= row[1] and (end is None or row[1] < end)
        ]
        for order_id, *fields in outage_orders or [[None] * 4]:
            expected.append(
                (source, page_id, order_id, user_id, platform, start, end, *fields)
            )
    assert_same_rows(governance.orders_during_outages(spark, folder), expected)


def test_stream_failure_alarms(spark, folder, attempts):
    assert_same_rows(
        streams.stream_failure_alarms(spark, folder),
        stream_models.failure_windows(attempts),
    )


def test_plan_order_fetches(spark, folder):
    def make_shop_key(user_id: str | None, platform: str) -> tuple:
        return user_id or "", platform.lower()

    pending = {
        order_id: (make_shop_key(page["user_id"], page["platform"]), "not_stored")
        for page in sort_by_capture_time(table_rows(folder, "list_pages"))
        for order_id, _, _ in models.list_rows(page)[2]
        if order_id
    }
    loaded_orders = sql_rows(
        folder,
        f"SELECT id, status, user_id, platform FROM ({documents_sql.LOAD_ORDERS})",
    )
    for key, status, *owner in loaded_orders:
        pending.pop(key, None)
        if status in (None, "入金待ち", "未対応", "対応中", "未処理", "処理中"):
            pending[key] = (make_shop_key(*owner), "open")
    fetch_times = defaultdict(list)
    for row in sort_by_capture_time(table_rows(folder, "order_documents")):
        fetch_times[row["order_key"]].append(row["captured_at"])
    sorted_keys = sorted(
        pending, key=lambda key: (pending[key], fetch_times[key][-1:], key)
    )
    expected = [
        (
            key,
            owner or None,
            platform,
            pending[key][1],
            len(fetch_times[key]),
            max(fetch_times[key], default=None),
            rank,
        )
        for (owner, platform), keys in groupby(sorted_keys, lambda key: pending[key][0])
        for rank, key in enumerate(keys, start=1)
    ]
    assert_same_rows(governance.plan_order_fetches(spark, folder), expected)


def test_lists_to_dashboard(spark, folder):
    latest_rows = {}
    for page in sort_by_capture_time(table_rows(folder, "list_pages")):
        for values in models.list_rows(page)[2]:
            fields = dict(
                zip(("order_id", "customer", "total"), values),
                row_id=0,
                order_date=None,
                status=None,
            )
            row = models.normalise_row(page | fields)
            latest_rows[row["order_id"]] = row
    connection = connect_duckdb(folder)
    added_totals = defaultdict(list)
    for key in latest_rows.keys() - {
        None,
        *(row["id"] for row in table_rows(folder, "shop_orders")),
    }:
        owner, platform, name, total = map(
            latest_rows[key].get,
            ("user_id", "platform", "customer_name", "total_amount"),
        )
        insert_sql = "INSERT INTO shop_orders (id, user_id, platform, customer_id, total_amount) VALUES (?, ?, ?, ?, ?)"
        connection.execute(insert_sql, [key, owner, platform, name, total or 0])
        added_totals[owner, platform].append(total or 0)
    summary = connection.sql(dashboard_sql.ORDER_SUMMARY).fetchall()
    expected = [
        (*row, len(added_totals[row[:2]]), sum(added_totals[row[:2]]))
        for row in summary
    ]
    assert_same_rows(lists.lists_to_dashboard(spark, folder), expected)


@pytest.fixture(scope="module")
def scraped(folder):
    return [
        (models.normalise_row(row), row["job_id"])
        for row in sort_by_capture_time(table_rows(folder, "scraped_rows"))
    ]


def test_normalise_scraped_rows(spark, folder, scraped):
    assert_same_rows(
        lists.normalise_scraped_rows(spark, folder),
        [tuple(row.values()) for row, _ in scraped],
    )


def test_migrate_scraped_orders(spark, folder, scraped):
    stored_ids = {order["id"] for order in table_rows(folder, "shop_orders")}
    columns = ("order_id", "platform", "user_id", "order_date", "status")
    expected = {
        row["order_id"]: (
            *map(row.get, columns),
            row["total_amount"] or 0,
            row["customer_name"],
            job_id,
        )
        for row, job_id in scraped
        if row["order_id"] and row["platform"] and row["order_id"] not in stored_ids
    }
    result_df = lists.migrate_scraped_orders(spark, folder)
    assert_same_rows(result_df.drop("customer_id"), expected.values())

    buyers = set(
        rows(
            result_df.filter("customer_name IS NOT NULL"),
            "customer_id",
            "platform",
            "user_id",
            "customer_name",
        )
    )
    customer_ids = {buyer[0] for buyer in buyers}
    assert len(buyers) == len(customer_ids) == len({buyer[1:] for buyer in buyers})
    assert customer_ids.isdisjoint(
        customer["id"] for customer in table_rows(folder, "shop_customers")
    )
    assert result_df.filter(
        "(customer_id IS NULL) != (customer_name IS NULL)"
    ).isEmpty()


def test_reconcile_scraped_orders(spark, folder, scraped):
    stored_orders = {order["id"]: order for order in table_rows(folder, "shop_orders")}
    scrape_counts = Counter(row["order_id"] for row, _ in scraped)
    expected = []
    for order_id, row in {
        row["order_id"]: row for row, _ in scraped if row["order_id"]
    }.items():
        order = stored_orders.get(order_id, {})
        findings = {
            "not_stored": not order,
            "other_owner": len({row["user_id"], order.get("user_id")} - {None}) == 2,
            "no_total": row["total_amount"] is None,
            "total_differs": row["total_amount"] != order.get("total_amount"),
        }
        finding = next(filter(findings.get, findings), "agrees")
        expected.append(
            (
                order_id,
                row["user_id"],
                scrape_counts[order_id],
                row["total_amount"],
                order.get("total_amount"),
                finding,
            )
        )
    assert_same_rows(lists.reconcile_scraped_orders(spark, folder), expected)


def test_replay_order_writes(spark, folder):
    expected = models.replay_writes(
        table_rows(folder, "order_writes"), table_rows(folder, "shop_orders")
    )
    assert_same_rows(store.replay_order_writes(spark, folder), expected)


def test_stream_dedup_documents(spark, folder):
    dedup_keys = {
        row["doc_id"]: (
            row["platform"],
            row["user_id"],
            sha256(row["raw"].encode()).hexdigest(),
            len(row["raw"].encode()),
        )
        for row in table_rows(folder, "order_documents")
        if row["raw"] is not None
    }
    result_df = streams.stream_dedup_documents(spark, folder)
    assert_same_rows(result_df.drop("doc_id"), set(dedup_keys.values()))
    assert all(dedup_keys[row[-1]] == row[:-1] for row in rows(result_df))


def test_resolve_customer_identities(spark, folder):
    assert_same_rows(
        analytics.resolve_customer_identities(spark, folder),
        models.resolve_identities(table_rows(folder, "shop_customers")),
    )


def test_similar_product_names(spark, folder):
    expected = models.find_similar_names(
        table_rows(folder, "shop_orders"), table_rows(folder, "shop_order_items")
    )
    assert_same_rows(analytics.similar_product_names(spark, folder), expected)


def test_publish_store_to_database(spark, folder):
    expected = sql_rows(
        folder,
        """SELECT 'shop_customers', count(*), 0, 0 FROM shop_customers
        UNION ALL SELECT 'shop_orders', count(*), count(c.id), sum(total_amount)
            FROM shop_orders o LEFT JOIN shop_customers c ON c.id = o.customer_id
        UNION ALL SELECT 'shop_order_items', count(*), count(*), sum(subtotal)
            FROM shop_order_items WHERE order_id IN (SELECT id FROM shop_orders)""",
    )
    published = [
        tuple(
            row[column]
            for column in (
                "table_name",
                "published_rows",
                "published_parent_links",
                "published_amount",
            )
        )
        for row in records(store.publish_store_to_database(spark, folder))
    ]
    assert sorted(published) == sorted(expected)
