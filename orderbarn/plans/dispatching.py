"""Job that dispatches each accepted collection request to the matching collection run."""

from datetime import datetime

from pyspark.sql import DataFrame

from orderbarn.operators.requests import get_request_statuses, route_requests
from orderbarn.plans import listing, loading
from orderbarn.sources.files import ScratchDir
from orderbarn.sources.store import Store


def run_requests(
    requests: DataFrame,
    detail_pages: DataFrame,
    list_pages: DataFrame,
    responses: DataFrame,
    store: Store,
    run_time: datetime,
) -> DataFrame:
    """Process the pages captured for each accepted request, using the request's platform and owner.

    Pages of rejected or unknown requests are skipped. Returns the status of every request.
    """
    routed = route_requests(requests)

    def select_routed_pages(route_filter: str, pages: DataFrame) -> DataFrame:
        accepted = routed.filter(route_filter).select("job_id", "platform", "user_id")
        return pages.drop("platform", "user_id").join(accepted, "job_id")

    with ScratchDir(store.spark) as scratch:
        order_pages = scratch.stage(
            select_routed_pages("route != 'list'", detail_pages)
        )
        detail_report = loading.collect_pages(order_pages, responses, store, run_time)
        list_report = listing.collect_lists(
            scratch.stage(select_routed_pages("route = 'list'", list_pages)), store
        )
    saved_counts = detail_report.selectExpr(
        "job_id", "customers_saved + orders_saved + items_saved AS records"
    )
    return get_request_statuses(
        routed, saved_counts.union(list_report.select("job_id", "rows_saved"))
    )
