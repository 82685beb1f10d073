"""Tests for loading pages while their API responses are still arriving. The stream restarts after every input batch."""

from datetime import timedelta

import pytest

from orderbarn import cli
from orderbarn.operators.dashboard import order_list
from orderbarn.plans import loading
from orderbarn.queries import streams
from orderbarn.queries.dataset import RUN_TIME
from orderbarn.schemas import DETAIL_PAGES, ORDER_DOCUMENTS, ORDERS
from orderbarn.sources.store import Store
from orderbarn.streaming.live_pages import (
    BUFFERED_RESPONSES,
    PENDING_PAGES,
    collect_live_pages,
    prune_resolved_state,
)
from tests import stream_models
from tests.support import (
    assert_same_rows,
    at,
    body,
    document,
    collect_by_key,
    page,
    rows,
    table_rows,
)


def make_order_page(
    page_id: int, order_key: str, total: int | None, days: int = 0, **overrides
) -> dict:
    """Build a detail page for the BASE platform, embedding the order JSON if ``total`` is truthy."""
    html = (
        f'<script id="__NEXT_DATA__">{body(order_key, total_amount=total)}</script>'
        if total
        else "<p>Loading</p>"
    )
    page_fields = {
        "platform": "base",
        "job_id": "j",
        "target_url": f"https://shop.example/orders/order/{order_key}",
        **overrides,
    }
    return page(page_id, html, captured_at=at(0, days), **page_fields)


def make_order_response(
    doc_id: int, order_key: str, total: int | None, days: int = 0, job_id: str = "j"
) -> dict:
    raw = body(order_key, total_amount=total) if total else "{"
    return document(
        doc_id, raw, order_key=order_key, job_id=job_id, captured_at=at(doc_id, days)
    )


def test_streaming_load_matches_batch_load_of_selected_sources(
    spark, folder, export, store
):
    feeds = table_rows(folder, "detail_pages"), table_rows(folder, "order_documents")
    unmatched_pages, matched_responses = stream_models.select_live_sources(*feeds)
    assert 0 < len(unmatched_pages) < len(feeds[0]) and 0 < len(
        matched_responses
    ) < len(feeds[1])
    pages_df, responses_df = export(
        detail_pages=unmatched_pages, order_documents=matched_responses
    ).tables(DETAIL_PAGES, ORDER_DOCUMENTS)
    loading.collect_pages(pages_df, responses_df.limit(0), store, RUN_TIME)
    loading.ingest_documents(responses_df, store, RUN_TIME)
    expected = rows(order_list(*store.read_stored().values()))
    assert_same_rows(streams.stream_collect_live_pages(spark, folder), expected)


@pytest.mark.parametrize("forgets", [False, True])
def test_matches_responses_in_either_order_and_falls_back_to_page_only_after_timeout(
    spark, deliver, store, forgets
):
    def run_stream(
        pages: list[dict], responses: list[dict], has_ended: bool = False
    ) -> dict:
        feeds = deliver(DETAIL_PAGES, *pages), deliver(ORDER_DOCUMENTS, *responses)
        collect_live_pages(
            *feeds, store.root, has_ended=has_ended, patience=timedelta(days=1)
        ).awaitTermination()
        assert not forgets or prune_resolved_state(Store(spark, store.root))
        return collect_by_key(
            Store(spark, store.root).read(ORDERS), "id", "total_amount"
        )

    def read_ids(table, column: str = "doc_id") -> list[int]:
        return sorted(
            key for key, in rows(Store(spark, store.root).read(table), column)
        )

    pages = [
        make_order_page(1, "A", 1),
        make_order_page(2, "B", 2),
        make_order_page(3, "C", 3),
        make_order_page(4, "D", None),
        make_order_page(5, "E", 5, job_id=None),
    ]
    responses = [
        make_order_response(1, "A", 10),
        make_order_response(2, "F", 60),
        make_order_response(3, "C", None),
        make_order_response(4, "C", 9, job_id="other"),
    ]
    assert run_stream(pages * 2, responses * 2) == {"A": 10, "E": 5}

    later_pages = [
        *pages,
        make_order_page(6, "F", 6, days=1),
        make_order_page(7, "G", 7, days=1),
    ]
    assert run_stream(
        later_pages, [*responses, make_order_response(5, "B", 20, days=1)]
    ) == {"A": 10, "B": 20, "C": 3, "E": 5, "F": 60}
    assert not forgets or (
        read_ids(PENDING_PAGES, "page_id"),
        read_ids(BUFFERED_RESPONSES),
    ) == ([7], [4])

    final_totals = run_stream(
        [],
        [make_order_response(6, "C", 30), make_order_response(7, "D", 40)],
        has_ended=True,
    )
    assert final_totals == {"A": 10, "B": 20, "C": 30, "D": 40, "E": 5, "F": 60, "G": 7}
    assert read_ids(loading.RESPONSE_ARCHIVE.landed) == [1, 2, 5, 6, 7]
    assert read_ids(loading.PAGE_DOCUMENT_ARCHIVE.landed) == [3, 5, 7] and read_ids(
        loading.QUARANTINED_PAGES, "page_id"
    ) == [4]


def test_empty_feeds_return_no_rows_and_pruning_is_noop_without_stream_state(
    export, store
):
    data = export()
    assert rows(
        streams.stream_collect_live_pages(data.spark, data.folder)
    ) == [] and not prune_resolved_state(store)


def test_cli_loads_hot_key_with_thousands_of_pages_and_responses(
    spark, deliver, store, tmp_path
):
    deliver(
        DETAIL_PAGES,
        *(make_order_page(i, "A", 1) for i in range(5000)),
        make_order_page(5000, "B", 2),
    )
    deliver(ORDER_DOCUMENTS, *(make_order_response(i, "A", i + 1) for i in range(5000)))
    input_args = [
        "--inbox",
        str(tmp_path / DETAIL_PAGES.name),
        "--responses",
        str(tmp_path / ORDER_DOCUMENTS.name),
    ]
    cli.main(
        ["stream-live-pages", "--store", store.root, *input_args, "--patience", "5"],
        spark,
    )
    reopened_store = Store(spark, store.root)
    assert collect_by_key(reopened_store.read(ORDERS), "id", "total_amount") == {
        "A": 5000
    }
    assert reopened_store.read(loading.RESPONSE_ARCHIVE.landed).count() == 5000
    cli.main(
        ["waiting-pages", "--store", store.root, "--output", str(tmp_path / "waiting")],
        spark,
    )
    assert rows(spark.read.parquet(str(tmp_path / "waiting")), "page_id") == [(5000,)]
