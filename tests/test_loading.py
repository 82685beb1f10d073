"""Tests for batch and streaming ingestion of documents and pages. Malformed inputs are synthetic."""

from pathlib import Path

import pytest

from orderbarn.operators import dashboard
from orderbarn.plans import dispatching, editing, listing, loading, serving, watching
from orderbarn.queries import documents, documents_sql
from orderbarn.queries.dataset import RUN_TIME
from orderbarn.schemas import (
    COLLECT_JOBS,
    CUSTOMERS,
    DETAIL_PAGES,
    LIST_PAGES,
    ORDER_DOCUMENTS,
    ORDER_ITEMS,
    ORDERS,
)
from orderbarn.sources.feeds import read_stream, read_table
from orderbarn.sources.store import Store, Write
from orderbarn.streaming import ingest, monitors, sinks
from tests.support import (
    assert_same_rows,
    at,
    body,
    customer,
    document,
    list_files,
    collect_by_key,
    line,
    order,
    page,
    rows,
    sql_rows,
    write,
)

# Listed in arrival order: the latest version of order A arrives first and has an empty user_id.
FEED = [
    document(
        5,
        body(
            "A",
            total_amount=5,
            payment=None,
            orders=[{"name": "🍅", "status": "dispatched"}],
        ),
        user_id="",
    ),
    document(
        4,
        body("B", buyer={"email": "new@mail.example"}, orders=[{}]),
        job_id="j",
        captured_at=at(0.000001),
    ),
    document(6, "<html>", job_id="fruitless"),
    document(
        2,
        body(
            "A", total_amount=2, payment="cvs", buyer={"id": "c"}, orders=[{}, {}, {}]
        ),
        user_id="u2",
    ),
    document(3, body("", buyer={"id": "d"})),
    document(6, "<html>", job_id="fruitless"),
    document(1, body("A", payment="bnpl"), user_id="u3", platform="rakuten"),
]
EXPECTED_SQL_BY_TABLE = {
    CUSTOMERS: documents_sql.LOAD_CUSTOMERS,
    ORDERS: documents_sql.LOAD_ORDERS,
    ORDER_ITEMS: documents_sql.LOAD_ORDER_ITEMS,
}


@pytest.fixture
def data(export):
    return export(
        order_documents=FEED,
        shop_customers=[customer("c", user_id="u1", phone="1")],
        shop_orders=[order("A", user_id="u1"), order("Z", user_id="u9")],
        shop_order_items=[
            line("A", 1),
            line("A", "01"),
            line("A", 4),
            line("Z", 1, id="B-1"),
        ],
    )


@pytest.fixture
def deliver(export, tmp_path):
    """Append rows to a feed's input directory as one file and return a stream reading one file per micro-batch."""

    def append_to_feed(feed, feed_rows):
        data = export(**{feed.name: feed_rows})
        input_dir = str(tmp_path / f"inbox-{feed.name}")
        data.read(feed).write.mode("append").parquet(input_dir)
        return read_stream(data.spark, input_dir, feed, max_files=1)

    return append_to_feed


def embed_in_script(raw_json: str) -> str:
    return f'<script id="__NEXT_DATA__">{raw_json}</script>'


def assert_loaded(data, root: str) -> None:
    store = Store(data.spark, root)
    for table, sql in EXPECTED_SQL_BY_TABLE.items():
        assert_same_rows(store.read(table), sql_rows(data.folder, sql))
    assert collect_by_key(
        store.read(loading.RESPONSE_ARCHIVE.refused), "doc_id", "reason", "raw"
    ) == {
        3: ("no_id", FEED[4]["raw"]),
        6: ("no_json", "<html>"),
    }


def test_ingest_reports_per_job_and_is_idempotent(data):
    store = data.store()
    for _ in range(2):
        report_df = loading.ingest_documents(
            data.read(ORDER_DOCUMENTS), store, RUN_TIME
        )
    assert_loaded(data, store.root)
    assert collect_by_key(
        store.read(ORDERS), "id", "total_amount", "payment_method", "user_id"
    )["A"] == (5, "コンビニ決済", "u2")
    assert collect_by_key(report_df, "job_id", "documents", "status", "message") == {
        None: (4, "success", "保存レコード: 顧客=2, 注文=3, 商品=4"),
        "j": (1, "success", "保存レコード: 顧客=1, 注文=1, 商品=1"),
        "fruitless": (1, "error", "データが保存されませんでした"),
    }
    landed_df = store.read(loading.RESPONSE_ARCHIVE.landed)
    expected = {
        row["doc_id"]: (row["raw"], row.get("user_id"), row["captured_at"])
        for row in FEED
        if row["doc_id"] != 6
    }
    assert (
        collect_by_key(landed_df, "doc_id", "raw", "user_id", "captured_at") == expected
    )
    assert any(
        "🍅" in Path(file.removeprefix("file:")).read_text("utf-8")
        for file in landed_df.inputFiles()
    )


def test_empty_batches_write_nothing(export, store):
    pages_df, responses_df = export().tables(DETAIL_PAGES, ORDER_DOCUMENTS)
    assert loading.ingest_documents(responses_df, store, RUN_TIME).isEmpty()
    assert loading.collect_pages(pages_df, responses_df, store, RUN_TIME).isEmpty()
    assert not loading.land_documents(responses_df, store)
    assert not loading.load_orders(responses_df, store, RUN_TIME)
    assert not list_files(store.root)


def test_interrupted_load_resumes_from_persisted_state(data, export):
    batches = {
        name: export(order_documents=batch_rows).read(ORDER_DOCUMENTS)
        for name, batch_rows in {"a": FEED[:3], "b": FEED[3:]}.items()
    }
    store = data.store()
    loading.ingest_in_batches(batches, store, RUN_TIME, stop_after=("a", ORDERS))
    assert ("B",) in rows(store.read(ORDERS), "id")
    assert_same_rows(store.read(ORDER_ITEMS), rows(data.read(ORDER_ITEMS)))

    loading.ingest_in_batches(batches, Store(data.spark, store.root), RUN_TIME)
    assert_loaded(data, store.root)
    files_after_load = list_files(store.root)
    loading.ingest_in_batches(batches, Store(data.spark, store.root), at(days=99))
    assert list_files(store.root) == files_after_load


def test_stale_items_include_stored_rows_and_earlier_versions(data):
    assert collect_by_key(
        documents.stale_order_items(data.spark, data.folder), "id", "current_lines"
    ) == dict.fromkeys(("A-01", "A-2", "A-3", "A-4"), 1)


@pytest.mark.parametrize("arrival", [(1, 2, 3), (3, 2, 1), (2, 3, 1)])
def test_item_load_and_purge_are_independent_of_batch_order(export, store, arrival):
    item_counts = {1: 4, 2: 1, 3: 3}
    for doc_id in arrival:
        doc = document(doc_id, body(orders=[{}] * item_counts[doc_id]))
        batch_df = export(order_documents=[doc]).read(ORDER_DOCUMENTS)
        loading.load_order_items(batch_df, store, RUN_TIME)
        loading.purge_stale_items(batch_df, store, RUN_TIME)
    assert sorted(rows(store.read(ORDER_ITEMS), "id")) == [("A-1",), ("A-2",), ("A-3",)]


def test_single_document_writes_only_affected_rows(data):
    store = data.store()
    loading.ingest_documents(
        data.read(ORDER_DOCUMENTS).filter("doc_id = 4"), store, RUN_TIME
    )
    assert [
        data.spark.read.parquet(f"{store.root}/{table.name}/*").count()
        for table in EXPECTED_SQL_BY_TABLE
    ] == [1, 1, 1]


@pytest.mark.parametrize("mode", ["amend", "merge"])
def test_deleted_rows_are_reinserted_only_by_newer_documents(export, store, mode):
    def ingest_and_read(*docs: dict) -> list[list[tuple]]:
        loading.ingest_documents(
            export(order_documents=list(docs)).read(ORDER_DOCUMENTS), store, RUN_TIME
        )
        columns_by_table = {
            CUSTOMERS: ["id"],
            ORDERS: ["id", "customer_id"],
            ORDER_ITEMS: ["id"],
        }
        return [
            sorted(rows(store.read(table), *columns))
            for table, columns in columns_by_table.items()
        ]

    older_docs = [
        document(doc_id, body(key, buyer={"id": "c"}, orders=[{}, {}]))
        for doc_id, key in enumerate("AB", 1)
    ]
    ingest_and_read(*older_docs)
    deletes = export(
        customer_writes=[write(5, "delete", "c")],
        order_writes=[write(0, "delete", "B")],
    ).writes()
    for table in (CUSTOMERS, ORDERS):
        editing.apply_deletes(deletes[table], table, store, RUN_TIME, mode)
    assert ingest_and_read(*older_docs) == [[], [("A", None)], [("A-1",), ("A-2",)]]
    store.compact(*EXPECTED_SQL_BY_TABLE)
    customer_files = [
        file
        for file in store.read(CUSTOMERS).inputFiles()
        if f"/{CUSTOMERS.name}/" in file
    ]
    assert store.spark.read.parquet(*customer_files).isEmpty()
    newer_doc = document(6, body("B", buyer={"id": "c"}, orders=[{}]))
    assert ingest_and_read(newer_doc, *older_docs) == [
        [("c",)],
        [("A", None), ("B", "c")],
        [("A-1",), ("A-2",), ("B-1",)],
    ]


def test_late_success_splits_outage_and_rerun_logs_no_duplicates(export, store):
    failed_pages = [
        page(1, None, user_id="u"),
        page(3, None, user_id="u", url="/login", platform="Shopify"),
    ]
    late_page = page(2, '<p class="order-row">', user_id="u")
    for batch, open_outage in (
        (failed_pages, (1, 2)),
        ([*failed_pages, late_page], (3, 1)),
    ):
        watching.log_outages(
            *export(list_pages=batch).tables(DETAIL_PAGES, ORDER_DOCUMENTS, LIST_PAGES),
            store,
        )
        assert rows(store.read(watching.OPEN_OUTAGES), "first_page_id", "failures") == [
            open_outage
        ]
    assert collect_by_key(store.read(watching.RUN_LOG), "page_id", "outcome") == {
        1: "no_rows",
        2: "saved",
        3: "login_redirect",
    }


def test_restarted_stream_with_late_documents_matches_batch_load(data, deliver):
    root = data.store().root
    deliver(ORDER_DOCUMENTS, FEED[:3])
    for batch in (FEED[3:5], FEED[5:] + FEED[:1]):
        ingest.ingest_documents(
            deliver(ORDER_DOCUMENTS, batch), root, RUN_TIME, keep_summary=True
        ).awaitTermination()
        store = Store(data.spark, root)
        recomputed_df = dashboard.order_summary(
            store.read(ORDERS), store.read(ORDER_ITEMS)
        )
        assert_same_rows(store.read(serving.ORDER_SUMMARY), rows(recomputed_df))
    assert_loaded(data, root)


def test_collect_pages_classifies_every_page_and_is_idempotent(export, store):
    pages = [page(1, embed_in_script(body(orders=[{}, {}])))] * 2 + [
        page(2, embed_in_script(body(""))),
        page(3, embed_in_script(body("B")), target_url=""),
    ]
    pages += [
        page(4, ""),
        page(5, "<p>", url="/TWO_FACTOR"),
        page(6, "<script></script>"),
        page(7, embed_in_script("{broken")),
    ]
    feeds = export(detail_pages=pages).tables(DETAIL_PAGES, ORDER_DOCUMENTS)
    for _ in range(2):
        report_df = loading.collect_pages(*feeds, store, RUN_TIME)
    assert collect_by_key(report_df, "page_id", "outcome", "items_saved") == {
        1: ("saved", 2),
        2: ("nothing_saved", 0),
        3: ("bad_request", 0),
        **dict.fromkeys((4, 5, 6, 7), ("no_json", 0)),
    }
    assert collect_by_key(
        store.read(loading.QUARANTINED_PAGES), "page_id", "reason", "html"
    ) == {
        4: ("no_html", ""),
        5: ("login", "<p>"),
        6: ("no_script", "<script></script>"),
        7: ("no_json", embed_in_script("{broken")),
    }
    assert collect_by_key(
        store.read(loading.PAGE_DOCUMENT_ARCHIVE.refused), "doc_id", "reason"
    ) == {2: "no_id"}
    assert sorted(rows(store.read(loading.PAGE_DOCUMENT_ARCHIVE.landed), "doc_id")) == [
        (1,),
        (2,),
    ]
    assert sorted(rows(store.read(ORDER_ITEMS), "id")) == [("A-1",), ("A-2",)]


def test_reprocessing_recovers_wrapped_orders_and_nested_headers(export, store):
    def wrap_in_page_props(props: str) -> str:
        return embed_in_script(f'{{"props": {{"pageProps": {props}}}}}')

    htmls = [
        embed_in_script(body("regular")),
        wrap_in_page_props(body("B")),
        wrap_in_page_props(f'{{"order": {body("C")}}}'),
    ]
    htmls += [
        f"<script>boot({body(key, buyer={'id': 'c'})})</script>" for key in ("D", "")
    ] + ["<p>nothing here"]
    htmls += [wrap_in_page_props('{"order": "desc", ' + body("E")[1:])]
    htmls += [wrap_in_page_props('{"order": null}') + f"<script>{body('F')}</script>"]
    data = export(detail_pages=[page(*pair) for pair in enumerate(htmls)] * 2)
    pages_df, responses_df = data.tables(DETAIL_PAGES, ORDER_DOCUMENTS)
    loading.collect_pages(pages_df, responses_df, store, RUN_TIME)
    assert collect_by_key(
        loading.reprocess_failed_pages(pages_df, store, RUN_TIME)
    ) == {
        1: ("page_props", "B", "accepted"),
        2: ("page_props", "C", "accepted"),
        3: ("recovered_header", "D", "accepted"),
        4: ("recovered_header", "", "no_id"),
        6: ("page_props", "E", "accepted"),
        7: ("recovered_header", "F", "accepted"),
    }
    assert collect_by_key(store.read(ORDERS), "id", "customer_id") == {
        **dict.fromkeys(["regular", *"BCEF"]),
        "D": "c",
    }
    assert store.read(loading.RECOVERED_DOCUMENT_ARCHIVE.landed).count() == 6
    assert collect_by_key(
        store.read(loading.RECOVERED_DOCUMENT_ARCHIVE.refused), "doc_id", "reason"
    ) == {4: "no_id"}


def test_rejected_request_is_skipped_without_failing_other_jobs(export, store):
    def make_request(
        job_id: str, run_kind: str, platform: str, login_url: str = "/login"
    ) -> dict:
        urls = {"login_url": login_url, "target_url": "/orders"}
        return {
            "job_id": job_id,
            "run_kind": run_kind,
            "platform": platform,
            "user_id": "u",
            **urls,
        }

    list_html = '<p class="order-row"><b class="order-id">N1</b>' * 12
    data = export(
        collect_jobs=[
            *(
                make_request(job_id, "generic", "marche")
                for job_id in ("single", "fruitless", "waiting")
            ),
            make_request("no url", "generic", "base", login_url=""),
            make_request("simple", "simple", "ignored"),
            make_request("unsupported", "list", "marche"),
        ],
        detail_pages=[
            page(1, embed_in_script(body("A", orders=[{}])), job_id="single"),
            page(2, embed_in_script(body("B")), job_id="no url"),
            page(3, "<p>", job_id="fruitless"),
        ],
        list_pages=[
            page(1, list_html, job_id="simple"),
            page(2, list_html, job_id="unsupported"),
            page(3, list_html),
        ],
    )
    report_df = dispatching.run_requests(
        *data.tables(COLLECT_JOBS, DETAIL_PAGES, LIST_PAGES, ORDER_DOCUMENTS),
        store,
        RUN_TIME,
    )
    assert collect_by_key(report_df, "job_id", "status", "pages", "records_saved") == {
        "single": ("success", 1, 2),
        "simple": ("success", 1, 12),
        "fruitless": ("error", 1, 0),
        "waiting": ("started", 0, 0),
        **dict.fromkeys(("no url", "unsupported"), ("refused", 0, 0)),
    }
    assert rows(store.read(ORDERS), "id", "platform", "user_id") == [
        ("A", "marche", "u")
    ]
    assert (
        rows(store.read(listing.LIST_ORDERS), "page_id", "platform")
        == [(1, "base")] * 12
    )


def test_batch_is_replanned_after_concurrent_commit(store, deliver):
    seen_versions = []

    def plan_writes(batch_df, batch_store, _scratch):
        seen_versions.append(batch_store.version)
        store.commit(progress={"other job": "done"})
        return [Write("append", ORDER_DOCUMENTS, batch_df)]

    writer = sinks.build_checkpointed_writer(
        deliver(ORDER_DOCUMENTS, FEED[:1]), store.root, "overtaken", None
    )
    sinks.write_stream_to_store(writer, store.root, plan_writes).awaitTermination()
    assert seen_versions == [0, 1]
    assert rows(Store(store.spark, store.root).read(ORDER_DOCUMENTS), "doc_id") == [
        (5,)
    ]


def test_pages_are_deduplicated_across_restarts(store, deliver):
    list_page = page(1, '<p class="order-row"><b class="order-id">N1</b>')
    redirect_page = page(2, None, url="/login", user_id="u", platform="Shopify")
    late_page = page(3, None, url="/login", user_id="", captured_at=at(days=-9))
    for batch in (
        [list_page, redirect_page],
        [list_page, redirect_page, late_page, {**redirect_page, "page_id": 4}],
    ):
        pages_df = deliver(LIST_PAGES, batch)
        ingest.collect_lists(pages_df, store.root).awaitTermination()
        monitors.track_login_redirects(pages_df, store.root).awaitTermination()
    store = Store(store.spark, store.root)
    assert rows(store.read(listing.LIST_ORDERS), "page_id", "order_id") == [(1, "N1")]
    daily_counts = collect_by_key(
        store.read(monitors.DAILY_REDIRECTS),
        "capture_day",
        "pages",
        "redirects",
        "owners_affected",
    )
    assert daily_counts == {at().date(): (3, 2, 1), at(days=-9).date(): (1, 1, 0)}


def test_document_deduplication_state_persists_across_restarts(store, deliver):
    second_batch = [
        document(2, "{}", captured_at=at(days=-400)),
        document(3, "{ }"),
        document(4, "{}", user_id=""),
        document(5, None),
    ]
    for batch in ([document(1, "{}")], second_batch):
        ingest.deduplicate_documents(
            deliver(ORDER_DOCUMENTS, batch), store.root
        ).awaitTermination()
    distinct_df = read_table(
        store.spark,
        f"{store.root}/{ingest.DISTINCT_DOCUMENTS.name}",
        ingest.DISTINCT_DOCUMENTS,
    )
    assert collect_by_key(distinct_df, "doc_id", "raw") == {1: "{}", 3: "{ }", 4: "{}"}


def test_captures_are_matched_to_requests_regardless_of_arrival_order(store, deliver):
    def make_request(job_id: str, run_kind: str = "generic") -> dict:
        return {"job_id": job_id, "run_kind": run_kind, "requested_at": at(100)}

    page_at_deadline = page(1, None, job_id="a", captured_at=at(400))
    batches = [
        (
            [make_request("b"), make_request("c"), make_request("d", "list")],
            [page_at_deadline],
            [document(99, None, job_id="c")],
        ),
        (
            [make_request("a")],
            [page_at_deadline],
            [
                document(1, None, job_id="a", captured_at=at(500)),
                document(401, None, job_id="b"),
            ],
        ),
    ]
    for batch in batches:
        streams = map(deliver, (COLLECT_JOBS, DETAIL_PAGES, ORDER_DOCUMENTS), batch)
        monitors.track_job_status(*streams, store.root).awaitTermination()
    status_df = Store(store.spark, store.root).read(monitors.JOB_STATUS)
    assert collect_by_key(status_df, "job_id", "captures", "status") == {
        "a": (2, "in_time"),
        "b": (1, "late"),
        "c": (0, "no_capture"),
    }
