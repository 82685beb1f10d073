"""Monitoring job that logs the outcome of every capture and detects collection outages per shop."""

from pyspark.sql import DataFrame

from orderbarn.operators import extraction, follow_up, lists
from orderbarn.operators.frames import ensure_min_partitions
from orderbarn.plans.loading import parse_pages
from orderbarn.schemas import (
    COUNT,
    DETAIL_PAGES,
    ENVELOPE,
    INSTANT,
    LIST_PAGES,
    ORDERS,
    TEXT,
    Table,
    columns_of_type,
)
from orderbarn.sources.feeds import union_feeds
from orderbarn.sources.files import ScratchDir, stage
from orderbarn.sources.store import Store, Write

RUN_LOG = Table(
    "run_log",
    {"page_id": "bigint", "source": TEXT, **ENVELOPE, "outcome": TEXT},
    key=("page_id", "source"),
)
OPEN_OUTAGES = Table(
    "open_outages",
    {
        **columns_of_type(TEXT, "source", "user_id", "platform", "last_outcome"),
        **columns_of_type(INSTANT, "started_at", "last_failed_at"),
        **columns_of_type(COUNT, "first_page_id", "failures"),
    },
)


def attempts(
    detail_pages: DataFrame, responses: DataFrame, list_pages: DataFrame
) -> DataFrame:
    """Return one ``RUN_LOG`` row per distinct capture, with its outcome.

    Requests without a target and list pages from unsupported platforms are excluded as caller errors.
    """
    outcomes_by_feed = {
        DETAIL_PAGES: extraction.get_page_outcomes(
            parse_pages(detail_pages, responses)
        ),
        LIST_PAGES: lists.scrape_pages(
            ensure_min_partitions(list_pages),
            lists.strip_field_selectors(lists.PROFILES),
        ),
    }
    columns = "page_id", *follow_up.NORMALISED_SHOP_KEYS, "job_id", "captured_at"
    captures = (
        df.selectExpr(f"'{feed.name}' AS source", *columns, "outcome")
        for feed, df in outcomes_by_feed.items()
    )
    return union_feeds(*captures).filter(
        "outcome NOT IN ('bad_request', 'unsupported_platform')"
    )


def log_outages(
    detail_pages: DataFrame, responses: DataFrame, list_pages: DataFrame, store: Store
) -> DataFrame:
    """Append the ``attempts`` to ``RUN_LOG`` idempotently and return all outages detected in the log.

    Ongoing outages overwrite ``OPEN_OUTAGES``, which is used to notify owners.
    """
    with ScratchDir(store.spark) as scratch:
        store.commit(
            Write(
                "append",
                RUN_LOG,
                scratch.stage(attempts(detail_pages, responses, list_pages)),
            )
        )
    outages = stage(follow_up.detect_outages(store.read(RUN_LOG)))
    store.commit(Write("replace", OPEN_OUTAGES, outages.filter("recovered_at IS NULL")))
    return outages


def orders_during_outages(store: Store) -> DataFrame:
    """Find the stored orders placed during each outage in ``RUN_LOG``."""
    return follow_up.find_orders_during_outages(
        stage(follow_up.detect_outages(store.read(RUN_LOG))), store.read(ORDERS)
    )
