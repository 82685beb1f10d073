"""Tests for streaming joins, throttling, windows, sessions and timeouts. Each stream restarts after every input batch."""

import random
from datetime import timedelta
from decimal import Decimal

from orderbarn.operators.throttling import throttle
from orderbarn.queries import governance_sql, streams
from orderbarn.schemas import COLLECT_JOBS, DETAIL_PAGES, LIST_PAGES, ORDER_DOCUMENTS
from orderbarn.sources.feeds import empty_table
from orderbarn.sources.files import ScratchDir
from orderbarn.sources.store import Store
from orderbarn.streaming import alarms, pairing, payments, repeats, sessions
from tests import stream_models
from tests.support import (
    assert_same_rows,
    at,
    body,
    document,
    collect_by_key,
    page,
    rows,
    sql_rows,
    table_rows,
)

HOUR = 3600


def reopen_store(store: Store) -> Store:
    return Store(store.spark, store.root)


def test_response_pairing_matches_reference_model(spark, folder):
    expected = stream_models.pair_responses(
        table_rows(folder, "detail_pages"), table_rows(folder, "order_documents")
    )
    assert_same_rows(streams.stream_pair_responses(spark, folder), expected)


def test_join_pairs_records_in_either_order_and_after_state_eviction(deliver, store):
    def make_page(page_id: int, key: str, days: int = 0) -> dict:
        url = f"https://shop.example/orders/order/{key}"
        return page(
            page_id,
            "",
            platform="base",
            target_url=url,
            job_id="j",
            captured_at=at(0, days),
        )

    def make_response(doc_id: int, key: str, seconds: float, days: int = 0) -> dict:
        return document(
            doc_id, body(), order_key=key, job_id="j", captured_at=at(seconds, days)
        )

    def run_stream(
        pages: list[dict], responses: list[dict], has_ended: bool = False
    ) -> list[tuple]:
        feeds = deliver(DETAIL_PAGES, *pages), deliver(ORDER_DOCUMENTS, *responses)
        queries = pairing.pair_responses(
            *feeds, store.root, None, has_ended, timedelta(days=1), state_partitions=1
        )
        queries[-1].awaitTermination()
        return sorted(
            rows(pairing.read_pairs(reopen_store(store)), "page_id", "nvl(doc_id, 0)")
        )

    initial_responses = [
        make_response(1, "A", 300),
        make_response(2, "B", 300.000001),
        make_response(3, "C", -300, days=5),
    ]
    assert run_stream(
        [make_page(1, "A"), make_page(2, "B"), make_page(3, "D", days=5)],
        initial_responses,
    ) == [(1, 1), (2, 0)]
    late_responses = [make_response(4, "B", -300), initial_responses[0]]
    assert run_stream(
        [make_page(4, "C", days=5), make_page(1, "A")], late_responses, has_ended=True
    ) == [(1, 1), (2, 4), (3, 0), (4, 3)]


def test_request_suppression_matches_reference_model(spark, folder):
    accepted_sql = f"""SELECT requested_at, job_id, route, routed.platform, routed.user_id, target_url
        FROM ({governance_sql.DISPATCH_JOB_REQUESTS}) routed JOIN collect_jobs USING (job_id) WHERE accepted"""
    expected = stream_models.suppressed(sql_rows(folder, accepted_sql))
    assert_same_rows(streams.stream_suppress_repeat_requests(spark, folder), expected)


def test_suppressed_request_does_not_extend_throttle_window_and_expired_runs_are_evicted(
    deliver, store
):
    def run_stream(*requests: tuple[str, float, str]) -> int:
        jobs = [
            {
                "job_id": job_id,
                "requested_at": at(seconds),
                "user_id": user_id,
                "run_kind": "list",
                "platform": "base",
            }
            for job_id, seconds, user_id in requests
        ]
        repeats.suppress_duplicate_requests(
            deliver(COLLECT_JOBS, *jobs), store.root
        ).awaitTermination()
        return reopen_store(store).read(repeats.RECENT_RUNS).count()

    assert run_stream(("a", 0, "u"), ("b", 0, "u"), ("x", 1, "v"), ("y", 2, "w")) == 3
    assert run_stream(("c", 900, "u"), ("d", 903, "u"), ("a", 0, "u")) == 1
    run_job_ids = collect_by_key(
        reopen_store(store).read(repeats.DECISIONS), "job_id", "run_job_id"
    )
    assert run_job_ids == {"a": "a", "b": "a", "c": "a", "d": "d", "x": "x", "y": "y"}


def test_continuously_active_key_is_throttled_across_tasks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    events = sorted(
        (rng.choice("aab"), rng.randrange(-60, 60), event_id) for event_id in range(300)
    )
    leaders, expected = {}, {}
    for key, event_time, event_id in events:
        if key not in leaders or event_time - leaders[key][0] > 10:
            leaders[key] = event_time, event_id
        expected[event_id] = leaders[key][1]
    events_df = spark.createDataFrame(events, "key string, micros bigint, number int")
    with ScratchDir(spark) as scratch:
        staged_df = scratch.stage(
            events_df.selectExpr("key", "struct(micros, number) AS event")
        )
        throttled_df = throttle(staged_df, timedelta(microseconds=10), scratch)
        assert (
            collect_by_key(throttled_df, "event.number n", "leader.number") == expected
        )


def test_window_is_emitted_after_both_watermarks_pass_and_late_attempts_are_tracked_separately(
    spark, deliver, store
):
    def run_stream(
        detail_failures: dict[int, float],
        list_failures: dict[int, float],
        has_ended: bool = False,
    ) -> list[tuple]:
        feeds = (
            deliver(
                feed,
                *(
                    page(page_id, None, captured_at=at(hours * HOUR))
                    for page_id, hours in failures.items()
                ),
            )
            for feed, failures in (
                (DETAIL_PAGES, detail_failures),
                (LIST_PAGES, list_failures),
            )
        )
        alarms.monitor_failures(
            *feeds,
            empty_table(spark, ORDER_DOCUMENTS),
            store.root,
            has_ended,
            state_partitions=1,
        )
        return sorted(
            rows(
                alarms.read_windows(reopen_store(store)),
                "window_start",
                "attempts",
                "late_attempts",
                "alarm",
            )
        )

    closed_windows = [(at(hours * HOUR), 2, 0, True) for hours in (-18, -12, -6, 0)]
    assert run_stream({1: 0, 2: 240}, {1: 1, 2: 240}) == closed_windows
    windows = run_stream({1: 0, 3: 168, 4: 167.99, 5: 2}, {}, has_ended=True)
    assert windows[:4] == [(start, 2, 1, True) for start, *_ in closed_windows]
    assert [sum(window[column] for window in windows) for column in (1, 2)] == [
        4 * 5,
        4 * 2,
    ]
    assert sorted(rows(reopen_store(store).read(alarms.LATE_ATTEMPTS), "page_id")) == [
        (4,),
        (5,),
    ]


def test_late_capture_merges_two_sessions(deliver, store):
    def run_stream(*captures: tuple[int, float, str]) -> list[tuple]:
        pages = (
            page(page_id, None, captured_at=at(seconds), job_id=job_id, user_id="")
            for page_id, seconds, job_id in captures
        )
        feeds = (
            deliver(DETAIL_PAGES, *pages),
            deliver(LIST_PAGES),
            deliver(ORDER_DOCUMENTS),
        )
        sessions.track_sessions(
            *feeds, store.root, state_partitions=1
        ).awaitTermination()
        return sorted(rows(sessions.read_sessions(reopen_store(store))))

    separate_session = (None, at(5400.000001), at(5400.000001), 1, 1)
    initial_sessions = run_stream(
        (1, 0, "a"), (2, 0, "b"), (3, HOUR, "a"), (4, 5400.000001, "a")
    )
    assert initial_sessions == [
        (None, at(), at(), 2, 2),
        (None, at(HOUR), at(HOUR), 1, 1),
        separate_session,
    ]
    assert run_stream((5, 1800, "c"), (1, 0, "a")) == [
        (None, at(), at(HOUR), 4, 3),
        separate_session,
    ]


def test_sessionization_handles_out_of_order_captures_and_continuously_active_user(
    export,
):
    rng = random.Random(4)

    def random_capture_fields() -> dict:
        user_id = rng.choice(["busy"] * 8 + ["u", "", None])
        job_id = rng.choice([None, *"abcdefghijkl"])
        return {
            "user_id": user_id,
            "job_id": job_id,
            "captured_at": at(600 * rng.randrange(120)),
        }

    pages = [page(page_id, None, **random_capture_fields()) for page_id in range(200)]
    documents = [
        document(doc_id, None, **random_capture_fields()) for doc_id in range(200)
    ]
    data = export(
        detail_pages=pages + pages[:20],
        list_pages=pages[:50],
        order_documents=documents,
    )
    expected = stream_models.sessionise(pages + pages[:50] + documents)
    assert_same_rows(
        streams.stream_collection_sessions(data.spark, data.folder), expected
    )


def test_timeout_reports_overdue_order_and_late_document_retracts_report(
    deliver, store
):
    def make_document(doc_id: int, order_id: str, status: str, hours: float) -> dict:
        raw = body(order_id, total_amount=50, orders=[{"status": status}])
        return document(doc_id, raw, captured_at=at(hours * HOUR))

    def run_stream(*documents: dict) -> list[tuple]:
        documents_df = deliver(ORDER_DOCUMENTS, *documents)
        payments.monitor_payments(documents_df, store.root, state_partitions=1)[
            -1
        ].awaitTermination()
        return sorted(
            rows(
                payments.read_overdue(reopen_store(store)),
                "order_id",
                "due_at",
                "total_amount",
                "next_status",
            )
        )

    payment_due = at(72 * HOUR), Decimal(50)
    assert (
        run_stream(
            make_document(1, "A", "unpaid", 0),
            make_document(2, "B", "unpaid", 0),
            document(3, None, captured_at=payment_due[0]),
        )
        == []
    )
    assert run_stream(document(4, None, captured_at=at(72 * HOUR + 0.000001))) == [
        ("A", *payment_due, None),
        ("B", *payment_due, None),
    ]
    assert run_stream(
        make_document(5, "A", "dispatched", 72), make_document(6, "B", "dispatched", 80)
    ) == [("B", *payment_due, "対応済")]


def test_late_documents_shift_or_end_unpaid_period_without_python_udfs(
    deliver, store, capsys
):
    def run_stream(*events: tuple) -> list[tuple]:
        documents = [
            document(
                doc_id,
                body(order_id, orders=[{"status": status}]),
                captured_at=at(hours * HOUR),
            )
            for doc_id, order_id, status, hours in events
        ]
        query = payments.monitor_payments(
            deliver(ORDER_DOCUMENTS, *documents), store.root, state_partitions=1
        )[-1]
        query.awaitTermination()
        query.explain()
        plan = capsys.readouterr().out
        assert "StateStoreSave" in plan and not [
            operator for operator in ("Pandas", "Arrow", "Python") if operator in plan
        ]
        return sorted(
            rows(payments.read_overdue(reopen_store(store)), "order_id", "due_at")
        )

    assert (
        run_stream(
            *(
                (doc_id, order_id, "unpaid", 10)
                for doc_id, order_id in enumerate("ABCD")
            )
        )
        == []
    )
    backdated_row = "A", at(72 * HOUR)
    assert run_stream(
        (4, "A", "unpaid", 0), (5, "B", "dispatched", 20), (6, "E", "dispatched", 82)
    ) == [backdated_row]
    assert run_stream((7, "C", "unpaid", 90)) == [
        backdated_row,
        ("C", at(82 * HOUR)),
        ("D", at(82 * HOUR)),
    ]
