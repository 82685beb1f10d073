"""Reference implementations of the streaming jobs that process all distinct rows in a single batch."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import groupby

from tests import models


def pair_responses(pages: list[dict], responses: list[dict]) -> list[tuple]:
    responses_by_key = defaultdict(list)
    for response in responses:
        if models.is_non_empty_json(response["raw"]) and None not in (
            key := (response["job_id"], response["order_key"])
        ):
            responses_by_key[key].append((response["doc_id"], response["captured_at"]))
    pairs = []
    for page in pages:
        if page["platform"] == "base":
            key, page_time = (
                page["job_id"],
                next(filter(None, models.extract_page_keys(page)), None),
            ), page["captured_at"]
            matches = [
                candidate
                for candidate in responses_by_key[key]
                if abs(candidate[1] - page_time) <= timedelta(minutes=5)
            ]
            pairs += [
                (page["page_id"], doc_id, *key, page_time, response_time)
                for doc_id, response_time in matches or [(None, None)]
            ]
    return pairs


def select_live_sources(
    pages: list[dict], responses: list[dict]
) -> tuple[list[dict], list[dict]]:
    """Return the pages with no matching valid response, and the valid responses that match a page."""

    def get_join_keys(page: dict) -> set[tuple]:
        is_joinable = (
            page["platform"] == "base"
            and page["target_url"]
            and page["job_id"] is not None
        )
        return (
            {(page["job_id"], key) for key in models.extract_page_keys(page) if key}
            if is_joinable
            else set()
        )

    page_keys = set().union(*map(get_join_keys, pages))
    matched_responses = [
        row for row in responses if (row["job_id"], row["order_key"]) in page_keys
    ]
    matched_responses = [
        row for row in matched_responses if models.is_non_empty_json(row["raw"])
    ]
    matched_keys = {(row["job_id"], row["order_key"]) for row in matched_responses}
    return [
        page for page in pages if not get_join_keys(page) & matched_keys
    ], matched_responses


def suppressed(accepted_requests: list[tuple]) -> list[tuple]:
    """Flag duplicate requests within 15 minutes of a run, given (time, job id, route, platform, owner, target) tuples."""
    last_runs, decisions = {}, []
    for time, job_id, route, platform, owner, target in sorted(accepted_requests):
        key = route, platform, owner, target if route != "list" else None
        if key not in last_runs or time - last_runs[key][0] > timedelta(minutes=15):
            last_runs[key] = time, job_id
        decisions.append((job_id, time, last_runs[key][1] != job_id, last_runs[key][1]))
    return decisions


def failure_windows(attempts: list[tuple[str, dict, str]]) -> list[tuple]:
    """Aggregate (feed, page, outcome) attempts into failure metrics per shop and sliding window."""
    max_event_times = {}
    counts = defaultdict(Counter)
    slide = timedelta(hours=6)
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    for feed, page, outcome in sorted(
        attempts, key=lambda attempt: attempt[1]["page_id"]
    ):
        event_time = page["captured_at"]
        shop = (page["user_id"] or None, (page["platform"] or "").lower() or None)
        max_event_times[feed] = max(max_event_times.get(feed, event_time), event_time)
        status = (
            "late"
            if max_event_times[feed] - event_time > timedelta(hours=72)
            else "saved" if outcome == "saved" else "failed"
        )
        for window_offset in range(4):
            counts[
                *shop, event_time - (event_time - epoch) % slide - window_offset * slide
            ][status] += 1
    metrics = (
        (key, by_status["saved"], by_status["failed"], by_status["late"])
        for key, by_status in counts.items()
    )
    return [
        (*key, saved + failed, failed, late, failed >= max(2, saved))
        for key, saved, failed, late in metrics
    ]


def sessionise(captures: list[dict]) -> list[tuple]:
    results = []
    sorted_captures = sorted(
        captures, key=lambda row: (row["user_id"] or "", row["captured_at"])
    )
    for owner, owner_captures in groupby(
        sorted_captures, lambda row: row["user_id"] or None
    ):
        sessions = []
        for row in owner_captures:
            if not sessions or row["captured_at"] - sessions[-1][-1][
                "captured_at"
            ] > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(row)
        for session in sessions:
            job_ids = {row["job_id"] for row in session} - {None}
            results.append(
                (
                    owner,
                    session[0]["captured_at"],
                    session[-1]["captured_at"],
                    len(session),
                    len(job_ids),
                )
            )
    return results
