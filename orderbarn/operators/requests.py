"""Route collection requests to runs and track their status."""

from pyspark.sql import DataFrame

from orderbarn.functions.amounts import total
from orderbarn.functions.text import literals
from orderbarn.operators.frames import aggregate
from orderbarn.sources.feeds import union_feeds
from orderbarn.vocabulary import PLATFORMS

# How long the caller of a single-order run waits for its result.
CALLER_TIMEOUT_SECONDS = 300


def route_requests(requests: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Assign each request either the ``route`` of the run that it starts or a rejection ``reason``."""
    resolved = requests.selectExpr(
        "* EXCEPT (platform)",
        "CASE run_kind WHEN 'simple' THEN 'base' WHEN 'list' THEN lower(platform) ELSE platform END AS platform",
    )
    validated = resolved.selectExpr(
        "*",
        f"""CASE
            WHEN run_kind IN ('simple', 'list')
                THEN IF(platform IN ({literals(PLATFORMS)}), NULL, 'unsupported_platform')
            WHEN run_kind = 'generic' THEN IF(login_url != '' AND target_url != '', NULL, 'missing_url')
            ELSE 'unknown_kind'
        END AS reason""",
    )
    route = """CASE
        WHEN reason IS NOT NULL THEN NULL
        WHEN run_kind != 'generic' THEN 'list'
        WHEN platform = 'base' THEN 'base_document'
        ELSE 'embedded_json'
    END"""
    return validated.selectExpr(
        "job_id",
        "user_id",
        "platform",
        "reason IS NULL AS accepted",
        f"{route} AS route",
        "reason",
        *passthrough_columns,
    )


def get_request_statuses(routed: DataFrame, page_results: DataFrame) -> DataFrame:
    """Derive each routed request's ``status`` from the number of ``records`` saved for each of its pages.

    The status is 'refused', 'started' until a page arrives, 'success' if any records were saved, and otherwise 'error'.
    """
    per_job = aggregate(
        page_results, ["job_id"], "count(*) AS pages", "sum(records) AS records_saved"
    )
    status = """CASE
        WHEN NOT accepted THEN 'refused'
        WHEN pages = 0 THEN 'started'
        WHEN records_saved > 0 THEN 'success'
        ELSE 'error'
    END"""
    with_counts = routed.join(per_job, "job_id", "left").fillna(0)
    return with_counts.selectExpr(
        "job_id", "route", "reason", "pages", "records_saved", f"{status} AS status"
    )


def build_job_lineage(
    requests: DataFrame, orders: DataFrame, scraped_rows: DataFrame
) -> DataFrame:
    """Summarise each job's request, stored orders and scraped rows, including jobs with no output or no request."""
    job_records = union_feeds(
        requests.selectExpr("job_id", "true AS is_request", "run_kind", "requested_at"),
        orders.selectExpr("job_id", "true AS is_order", "total_amount", "order_date"),
        scraped_rows.select("job_id", "row_id").distinct(),
    )
    return aggregate(
        job_records.filter("job_id IS NOT NULL"),
        ["job_id"],
        "count(is_request) > 0 AS logged",
        "max(run_kind) AS run_kind",
        "max(requested_at) AS requested_at",
        "count(is_order) AS order_count",
        f"{total('total_amount')} AS order_total",
        "max(order_date) AS newest_order",
        "count(row_id) AS scraped_count",
    )


def job_status(
    requests: DataFrame,
    captures: DataFrame,
    timeout_seconds: int = CALLER_TIMEOUT_SECONDS,
) -> DataFrame:
    """Count each request's distinct captures so far and report whether the first arrived before the caller's timeout."""
    delivered = captures.join(requests, "job_id").filter("captured_at >= requested_at")
    per_job = aggregate(
        delivered,
        ["job_id"],
        "count(*) AS captures",
        "min(captured_at) AS first_capture",
    )
    status = f"""CASE
        WHEN first_capture IS NULL THEN 'no_capture'
        WHEN first_capture <= requested_at + INTERVAL {int(timeout_seconds)} SECONDS THEN 'in_time'
        ELSE 'late'
    END"""
    return requests.join(per_job, "job_id", "left").selectExpr(
        "job_id",
        "requested_at",
        "coalesce(captures, 0) AS captures",
        "first_capture",
        f"{status} AS status",
    )
