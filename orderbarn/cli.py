"""Run a job or a query from the command line. Paths may be on any file system that Spark reads."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderbarn import schemas
from orderbarn.analytics.selectors import outlined_lists
from orderbarn.operators.dashboard import OrderFilter
from orderbarn.operators.deletions import TOMBSTONE_TABLES
from orderbarn.operators.lists import get_profiles, evaluate_selectors
from orderbarn.plans import editing, listing, loading, publishing, serving, watching
from orderbarn.queries import (
    analytics,
    dashboard,
    documents,
    governance,
    lists,
    pages,
    store,
    streams,
)
from orderbarn.queries.dataset import Dataset
from orderbarn.session import build_session
from orderbarn.sources.database import Database
from orderbarn.sources.feeds import (
    read_captured_files,
    read_stream,
    read_table,
    union_feeds,
    with_job_metadata,
)
from orderbarn.sources.store import Store
from orderbarn.streaming import (
    alarms,
    ingest,
    live_pages,
    monitors,
    pairing,
    payments,
    repeats,
    sessions,
)
from orderbarn.vocabulary import PLATFORMS

Command = Callable[[SparkSession, Namespace], object]

_STORED_TABLES_BY_NAME = {table.name: table for table in schemas.STORED_TABLES}
# Tables that gain a directory with every micro-batch and are read by later batches.
_GROWING_TABLES = (
    *schemas.STORED_TABLES,
    *TOMBSTONE_TABLES.values(),
    *loading.RESPONSE_ARCHIVE.tables,
    *loading.PAGE_DOCUMENT_ARCHIVE.tables,
    loading.QUARANTINED_PAGES,
    loading.ORDER_VERSIONS,
    listing.LIST_ORDERS,
    monitors.JOB_EVENTS,
    monitors.JOB_STATUS,
    monitors.DAILY_REDIRECTS,
    watching.RUN_LOG,
    pairing.PAIRS,
    pairing.UNMATCHED_PAGES,
    repeats.DECISIONS,
    alarms.CLASSIFIED_ATTEMPTS,
    alarms.LATE_ATTEMPTS,
    sessions.CAPTURES,
    sessions.SESSIONS,
    payments.OVERDUE_PAYMENTS,
    payments.PENDING_PAYMENTS,
)
QUERIES = {
    name: function
    for module in (
        analytics,
        dashboard,
        documents,
        governance,
        lists,
        pages,
        store,
        streams,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _month_range(text: str) -> tuple[date, date]:
    start_month, end_month = (
        date.fromisoformat(f"{month}-01") for month in text.split(":")
    )
    return start_month, end_month


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


_OPTIONS = {
    "store": {"required": True, "help": "folder of the order store"},
    "input": {
        "required": True,
        "nargs": "+",
        "help": "Parquet files or folders of the batch",
    },
    "loose-files": {
        "action": "store_true",
        "help": "the input is one HTML or JSON file per capture",
    },
    "platform": {"help": "tag the input with this platform"},
    "user-id": {"help": "tag the input with this owner"},
    "job-id": {"help": "tag the input with this job"},
    "responses": {"required": True, "help": "Parquet files of API responses"},
    "run-time": {
        "type": datetime.fromisoformat,
        "help": "stamped on written rows (default: now)",
    },
    "carry-owner": {
        "action": "store_true",
        "help": "save customers with the run's owner and platform",
    },
    "mode": {
        "choices": ("merge", "amend"),
        "default": "amend",
        "help": "rewrite the tables, or write only the changes (the default) and leave the rest to compact",
    },
    "platforms": {
        "nargs": "+",
        "default": PLATFORMS,
        "type": str.lower,
        "choices": PLATFORMS,
    },
    "row-limit": {"type": int, "help": "rows per page (default: all)"},
    "table": {"required": True, "choices": _STORED_TABLES_BY_NAME},
    "tables": {"required": True, "help": "folder with one <name>.parquet per table"},
    "import-from": {
        "help": "folder with the three exported tables (default: start empty)"
    },
    "publish-to": {"required": True, "help": "folder of the published tables"},
    "as-of": {
        "type": date.fromisoformat,
        "help": "last day of the weekly chart (default: today)",
    },
    "url": {"required": True, "help": "JDBC address of the database"},
    "inbox": {
        "required": True,
        "help": "folder in which the feed's Parquet files arrive",
    },
    "pages": {"required": True, "help": "Parquet files of detail pages"},
    "lists": {"required": True, "help": "Parquet files of order lists"},
    "writes": {
        "required": True,
        "help": "folder with customer_writes, order_writes and item_writes as Parquet",
    },
    "interval": {
        "help": "keep running, with a batch every e.g. '1 minute' (default: stop when caught up)"
    },
    "max-files": {"type": int, "help": "files per batch"},
    "keep-summary": {
        "action": "store_true",
        "help": "keep the store's order_summary table current",
    },
    "ended": {
        "action": "store_true",
        "help": "no more input will come, so put out what is still waiting",
    },
    "patience": {
        "type": _minutes,
        "default": pairing.ALLOWED_LATENESS,
        "help": "minutes that a page waits (default: 11 days)",
    },
    "selectors": {"required": True, "nargs": "+", "help": "CSS selectors"},
    "months": {
        "required": True,
        "nargs": "+",
        "type": _month_range,
        "help": "ranges such as 2025-01:2025-03",
    },
    "owner": {"help": "only this owner's orders"},
    "product": {"help": "only lines whose product name contains this"},
    "name": {
        "required": True,
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}
_CAPTURE_OPTIONS = "input loose-files platform user-id job-id"
_STREAM_OPTIONS = "inbox store interval max-files"
_COMMANDS: dict[Command, list[str]] = {}


def _register_command(options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options.split()
        return handler

    return register


def _read_batch(spark: SparkSession, args: Namespace, feed: schemas.Table) -> DataFrame:
    return union_feeds(*(read_table(spark, path, feed) for path in args.input))


def _read_captures(
    spark: SparkSession, args: Namespace, feed: schemas.Table
) -> DataFrame:
    reader = read_captured_files if args.loose_files else read_table
    captures_df = union_feeds(*(reader(spark, path, feed) for path in args.input))
    return with_job_metadata(captures_df, args.platform, args.user_id, args.job_id)


def _read_inbox_stream(
    spark: SparkSession, args: Namespace, feed: schemas.Table
) -> DataFrame:
    return read_stream(spark, args.inbox, feed, args.max_files)


def _get_run_time(args: Namespace) -> datetime:
    return args.run_time or datetime.now(UTC)


def _run_write_job(
    job: Callable[..., bool], spark: SparkSession, args: Namespace
) -> bool:
    table = _STORED_TABLES_BY_NAME[args.table]
    return job(
        _read_batch(spark, args, schemas.WRITE_FEEDS[table]),
        table,
        Store(spark, args.store),
        _get_run_time(args),
    )


@_register_command("store import-from output")
def set_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create any missing store tables."""
    source_tables = _STORED_TABLES_BY_NAME.values() if args.import_from else ()
    exports = {
        table: read_table(spark, f"{args.import_from}/{table.name}.parquet", table)
        for table in source_tables
    }
    return serving.set_up_store(Store(spark, args.store), exports)


@_register_command(f"{_CAPTURE_OPTIONS} store run-time carry-owner mode output")
def ingest_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a batch of API responses."""
    batch_df = _read_captures(spark, args, schemas.ORDER_DOCUMENTS)
    return loading.ingest_documents(
        batch_df,
        Store(spark, args.store),
        _get_run_time(args),
        args.carry_owner,
        args.mode,
    )


@_register_command(f"{_CAPTURE_OPTIONS} store run-time carry-owner output")
def preview_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show every value that loading a batch of API responses would add or change."""
    batch_df = _read_captures(spark, args, schemas.ORDER_DOCUMENTS)
    return loading.preview_load(
        batch_df, Store(spark, args.store), _get_run_time(args), args.carry_owner
    )


@_register_command(
    f"{_CAPTURE_OPTIONS} responses store run-time carry-owner mode output"
)
def collect_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load orders from a batch of detail pages."""
    batch_df = _read_captures(spark, args, schemas.DETAIL_PAGES)
    responses_df = read_table(spark, args.responses, schemas.ORDER_DOCUMENTS)
    return loading.collect_pages(
        batch_df,
        responses_df,
        Store(spark, args.store),
        _get_run_time(args),
        args.carry_owner,
        args.mode,
    )


@_register_command(f"{_CAPTURE_OPTIONS} store platforms row-limit output")
def collect_lists(spark: SparkSession, args: Namespace) -> DataFrame:
    """Scrape a batch of order lists into the flat order table."""
    batch_df = _read_captures(spark, args, schemas.LIST_PAGES)
    return listing.collect_lists(
        batch_df,
        Store(spark, args.store),
        get_profiles(*args.platforms),
        args.row_limit,
    )


@_register_command(f"{_CAPTURE_OPTIONS} store run-time output")
def load_lists(spark: SparkSession, args: Namespace) -> DataFrame:
    """Insert new orders and buyers from a batch of order lists."""
    return listing.load_lists(
        _read_captures(spark, args, schemas.LIST_PAGES),
        Store(spark, args.store),
        _get_run_time(args),
    )


@_register_command(f"{_CAPTURE_OPTIONS} store output")
def collect_redesigned(spark: SparkSession, args: Namespace) -> DataFrame:
    """Scrape order lists in unknown layouts, with selectors learned from the stored orders."""
    outlines_df = outlined_lists(_read_captures(spark, args, schemas.LIST_PAGES))
    return listing.collect_redesigned_lists(outlines_df, Store(spark, args.store))


@_register_command(f"{_CAPTURE_OPTIONS} selectors output")
def check_selectors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count CSS selector matches in a batch of order lists."""
    batch_df = _read_captures(spark, args, schemas.LIST_PAGES)
    return evaluate_selectors(
        batch_df.selectExpr("*", "'input' AS source"), args.selectors
    ).drop("source")


@_register_command("input store output")
def match_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    """Match scraped rows without an id to stored orders, and report the precision."""
    return listing.match_rows_without_id(
        _read_batch(spark, args, schemas.SCRAPED_ROWS), Store(spark, args.store)
    )


@_register_command("input store")
def append_scraped(spark: SparkSession, args: Namespace) -> bool:
    """Append previously scraped rows unchanged."""
    return listing.append_scraped_rows(
        _read_batch(spark, args, schemas.SCRAPED_ROWS), Store(spark, args.store)
    )


@_register_command("input store run-time output")
def migrate_scraped(spark: SparkSession, args: Namespace) -> DataFrame:
    """Migrate scraped rows to the customer and order tables."""
    batch_df = _read_batch(spark, args, schemas.SCRAPED_ROWS)
    return listing.migrate_scraped_orders(
        batch_df, Store(spark, args.store), _get_run_time(args)
    )


@_register_command("table input store run-time mode")
def upsert(spark: SparkSession, args: Namespace) -> bool:
    """Apply the upserts in a batch of writes."""
    return _run_write_job(partial(editing.apply_upserts, mode=args.mode), spark, args)


@_register_command("table input store run-time mode")
def delete(spark: SparkSession, args: Namespace) -> bool:
    """Apply the deletes in a batch of writes, regardless of the requester."""
    return _run_write_job(partial(editing.apply_deletes, mode=args.mode), spark, args)


@_register_command("table input store run-time")
def apply_permitted(spark: SparkSession, args: Namespace) -> bool:
    """Apply the updates and deletes in a batch, subject to row-level policies."""
    return _run_write_job(editing.apply_permitted_changes, spark, args)


@_register_command("writes store run-time output")
def apply_writes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply all write operations to the three tables in sequence, subject to row-level policies."""
    writes = Dataset(spark, args.writes).writes()
    return editing.apply_permitted_writes(
        writes, Store(spark, args.store), _get_run_time(args)
    )


@_register_command("pages responses lists store output")
def log_outages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Log capture outcomes and list the shops with a collection outage."""
    feed_paths = {
        schemas.DETAIL_PAGES: args.pages,
        schemas.ORDER_DOCUMENTS: args.responses,
        schemas.LIST_PAGES: args.lists,
    }
    capture_dfs = (read_table(spark, path, feed) for feed, path in feed_paths.items())
    return watching.log_outages(*capture_dfs, Store(spark, args.store))


@_register_command("store output")
def outage_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the stored orders that were placed during the logged outages."""
    return watching.orders_during_outages(Store(spark, args.store))


@_register_command("store months output")
def top_buyers(spark: SparkSession, args: Namespace) -> DataFrame:
    """List each platform's ten most frequent buyers in the given month ranges."""
    return serving.top_buyers(Store(spark, args.store), args.months)


@_register_command("store run-time output")
def backfill_owners(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill missing customer owners from the customers' orders."""
    return editing.backfill_customer_owners(
        Store(spark, args.store), _get_run_time(args)
    )


@_register_command("store publish-to as-of output")
def refresh_dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the four dashboard views as tables."""
    return serving.refresh_dashboard(
        Store(spark, args.store), Store(spark, args.publish_to), args.as_of
    )


@_register_command("store publish-to")
def export_owners(spark: SparkSession, args: Namespace) -> None:
    """Publish every owner's order table under the strict policy."""
    serving.export_owner_order_lists(
        Store(spark, args.store), Store(spark, args.publish_to)
    )


@_register_command("store publish-to")
def refresh_search(spark: SparkSession, args: Namespace) -> None:
    """Publish sorted copies of the three tables for searching."""
    serving.publish_for_search(Store(spark, args.store), Store(spark, args.publish_to))


@_register_command("store owner product output")
def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search a store's order table, preferably the copy published by refresh-search."""
    return serving.search_orders(
        Store(spark, args.store), OrderFilter(args.owner, product_contains=args.product)
    )


@_register_command("store url output")
def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the store into the dashboard's database."""
    return publishing.publish_store(Store(spark, args.store), Database(spark, args.url))


@_register_command("store")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact incrementally written tables and print the superseded directories."""
    order_store = Store(spark, args.store)
    order_store.compact(*_GROWING_TABLES)
    live_pages.prune_resolved_state(order_store)
    print(*order_store.superseded_folders(), sep="\n")


@_register_command(f"{_STREAM_OPTIONS} keep-summary")
def stream_documents(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Load API responses as they arrive."""
    responses_df = _read_inbox_stream(spark, args, schemas.ORDER_DOCUMENTS)
    return ingest.ingest_documents(
        responses_df, args.store, keep_summary=args.keep_summary, interval=args.interval
    )


@_register_command(f"{_STREAM_OPTIONS} responses")
def stream_pages(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Load detail pages as they arrive."""
    responses_df = read_table(spark, args.responses, schemas.ORDER_DOCUMENTS)
    pages_df = _read_inbox_stream(spark, args, schemas.DETAIL_PAGES)
    return ingest.collect_pages(
        pages_df, responses_df, args.store, interval=args.interval
    )


@_register_command(f"{_STREAM_OPTIONS} responses patience ended")
def stream_live_pages(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Load detail pages as they arrive, using API responses that arrive before or after them."""
    responses_df = read_stream(
        spark, args.responses, schemas.ORDER_DOCUMENTS, args.max_files
    )
    pages_df = _read_inbox_stream(spark, args, schemas.DETAIL_PAGES)
    return live_pages.collect_live_pages(
        pages_df,
        responses_df,
        args.store,
        interval=args.interval,
        has_ended=args.ended,
        patience=args.patience,
    )


@_register_command("store output")
def waiting_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the pages of stream-live-pages that still wait for an API response."""
    return live_pages.waiting_pages(Store(spark, args.store)).select(
        "page_id", "url", *schemas.ENVELOPE
    )


@_register_command(f"{_STREAM_OPTIONS} row-limit")
def stream_lists(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Scrape order lists as they arrive."""
    return ingest.collect_lists(
        _read_inbox_stream(spark, args, schemas.LIST_PAGES),
        args.store,
        args.row_limit,
        args.interval,
    )


@_register_command(_STREAM_OPTIONS)
def stream_distinct_documents(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Deduplicate incoming response bodies per shop."""
    return ingest.deduplicate_documents(
        _read_inbox_stream(spark, args, schemas.ORDER_DOCUMENTS),
        args.store,
        args.interval,
    )


@_register_command(f"{_STREAM_OPTIONS} pages responses")
def watch_jobs(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Track the requests arriving in the inbox and report which have produced a capture."""
    capture_dfs = (
        read_stream(spark, args.pages, schemas.DETAIL_PAGES, args.max_files),
        read_stream(spark, args.responses, schemas.ORDER_DOCUMENTS, args.max_files),
    )
    return monitors.track_job_status(
        _read_inbox_stream(spark, args, schemas.COLLECT_JOBS),
        *capture_dfs,
        args.store,
        args.interval,
    )


@_register_command(_STREAM_OPTIONS)
def watch_logins(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Count incoming list captures that were redirected to a login page."""
    return monitors.track_login_redirects(
        _read_inbox_stream(spark, args, schemas.LIST_PAGES), args.store, args.interval
    )


@_register_command(f"{_STREAM_OPTIONS} responses ended")
def pair_responses(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Join the base pages arriving in the inbox with the stream of API responses."""
    responses_df = read_stream(
        spark, args.responses, schemas.ORDER_DOCUMENTS, args.max_files
    )
    pages_df = _read_inbox_stream(spark, args, schemas.DETAIL_PAGES)
    return pairing.pair_responses(
        pages_df, responses_df, args.store, args.interval, args.ended
    )


@_register_command(_STREAM_OPTIONS)
def suppress_repeats(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Flag incoming requests that duplicate one from the last 15 minutes."""
    return repeats.suppress_duplicate_requests(
        _read_inbox_stream(spark, args, schemas.COLLECT_JOBS), args.store, args.interval
    )


@_register_command("pages lists responses store max-files ended output")
def watch_failures(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process available pages and list the one-day sliding windows in which a shop's collection failures raised an alarm."""
    detail_pages_df = read_stream(
        spark, args.pages, schemas.DETAIL_PAGES, args.max_files
    )
    list_pages_df = read_stream(spark, args.lists, schemas.LIST_PAGES, args.max_files)
    responses_df = read_table(spark, args.responses, schemas.ORDER_DOCUMENTS)
    alarms.monitor_failures(
        detail_pages_df, list_pages_df, responses_df, args.store, args.ended
    )
    return alarms.read_windows(Store(spark, args.store)).filter("alarm")


@_register_command("pages lists responses store interval max-files")
def watch_sessions(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Track each owner's collection sessions."""
    feed_paths = {
        schemas.DETAIL_PAGES: args.pages,
        schemas.LIST_PAGES: args.lists,
        schemas.ORDER_DOCUMENTS: args.responses,
    }
    capture_dfs = (
        read_stream(spark, path, feed, args.max_files)
        for feed, path in feed_paths.items()
    )
    return sessions.track_sessions(*capture_dfs, args.store, args.interval)


@_register_command(_STREAM_OPTIONS)
def watch_payments(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Report orders that remain unpaid for more than three days, based on incoming API responses."""
    return payments.monitor_payments(
        _read_inbox_stream(spark, args, schemas.ORDER_DOCUMENTS),
        args.store,
        args.interval,
    )


@_register_command("name tables output")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a directory of exported tables."""
    return QUERIES[args.name](spark, args.tables)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(prog="orderbarn", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)

    match args.run(spark or build_session(), args):
        case DataFrame() as result_df if args.output:
            result_df.write.parquet(args.output)
        case DataFrame() as result_df:
            result_df.show(truncate=40)
        case StreamingQuery() as stream:
            stream.awaitTermination()
        case [*upstream_queries, StreamingQuery() as stream]:
            while not stream.awaitTermination(timeout=5):
                if error := next(
                    filter(None, (query.exception() for query in upstream_queries)),
                    None,
                ):
                    stream.stop()
                    raise error
        case False:
            print("Nothing to write.")
