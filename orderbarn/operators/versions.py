"""Compare successive versions of an order to find line changes and unpaid periods."""

from datetime import timedelta

from pyspark.sql import DataFrame

from orderbarn.functions.amounts import to_amount
from orderbarn.functions.dates import micros
from orderbarn.operators.alignment import align_lists
from orderbarn.operators.documents import LINES_EXPR, accepted
from orderbarn.operators.frames import aggregate, deduplicate_by_key
from orderbarn.operators.sequences import with_running_aggregates
from orderbarn.sources.files import ScratchDir, stage
from orderbarn.vocabulary import UNPAID

PAYMENT_TERM = timedelta(hours=72)


def diff_order_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines 'changed', 'removed' or 'added' between consecutive accepted versions of each order.

    Each version's predecessor is found in slices using only ids and digests, so an order can have any number of
    versions. Lines are joined and aligned only where the digests differ.
    """
    # Adding zero normalises -0.0 to 0.0, so equal values hash the same.
    numeric_fields = "line.quantity + 0, line.price + 0, line.subtotal + 0"
    fields = (
        f"line.product_id, line.product_name, line.unit, line.sku, {numeric_fields}"
    )
    line_expr = f"struct(sha2(to_json(struct({fields})), 256) AS digest, line.product_name, line.quantity)"
    hashed_lines_expr = f"transform({LINES_EXPR}, line -> {line_expr}) AS lines"
    versions = stage(
        accepted(parsed).selectExpr(
            "doc_id", "order_id", "captured_at", hashed_lines_expr
        )
    )
    version_expr = "struct(captured_at, doc_id, sha2(array_join(lines.digest, ''), 256) AS digest) AS version"
    version_digests = versions.selectExpr("order_id", version_expr).distinct()
    with_previous = with_running_aggregates(
        version_digests, "order_id", ["version"], previous=("max", "version")
    )
    pairs = with_previous.filter("version.digest != previous.digest")
    pairs = stage(
        pairs.selectExpr(
            "version.doc_id", "order_id", "previous.doc_id AS previous_doc_id"
        )
    )
    lines_by_doc = deduplicate_by_key(versions.select("doc_id", "lines"), "doc_id")
    for join_key, side in (("previous_doc_id", "old"), ("doc_id", "new")):
        pairs = pairs.join(lines_by_doc.toDF(join_key, side), join_key)
    return align_lists(pairs).selectExpr(
        "doc_id",
        "step_no AS change_no",
        "order_id",
        "previous_doc_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        "old_no AS old_line_no",
        "old.product_name AS old_product_name",
        "old.quantity AS old_quantity",
        "new_no AS new_line_no",
        "new.product_name AS new_product_name",
        "new.quantity AS new_quantity",
    )


def extract_payment_snapshots(parsed: DataFrame) -> DataFrame:
    """Extract the payment fields of each parsed document. ``order_id`` is null unless the document was accepted."""
    return parsed.selectExpr(
        "doc_id",
        "captured_at",
        "IF(verdict = 'accepted', order_id, NULL) AS order_id",
        "status",
        "nullif(user_id, '') AS user_id",
        "platform",
        f"{to_amount('total_amount')} AS total_amount",
    )


def find_unpaid_periods(
    snapshots: DataFrame,
    term: timedelta = PAYMENT_TERM,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Return one row per run of an order's consecutive unpaid snapshots (see ``extract_payment_snapshots``).

    Order details come from the run's first snapshot, and payment is due ``term`` after it. ``ended_at`` and
    ``next_status`` come from the snapshot following the run, and are null while the period is still open.
    """
    flagged = snapshots.filter("order_id IS NOT NULL").selectExpr(
        "order_id",
        "struct(captured_at, doc_id, status, user_id, platform, total_amount) AS seen",
        f"status = '{UNPAID}' AS is_unpaid",
    )
    boundary_expr = "IF(is_unpaid, NULL, seen)"
    periods = aggregate(
        with_running_aggregates(
            flagged.distinct(),
            "order_id",
            ["seen"],
            scratch,
            last_other=("max", boundary_expr),
        ),
        ["order_id", "last_other.doc_id"],
        "min(IF(is_unpaid, seen, NULL)) AS first",
        f"max({boundary_expr}) AS next",
    )
    return periods.filter("first IS NOT NULL").selectExpr(
        "order_id",
        "first.captured_at AS unpaid_since",
        f"timestamp_micros(unix_micros(first.captured_at) + {micros(term)}) AS due_at",
        "first.user_id",
        "first.platform",
        "first.total_amount",
        "next.captured_at AS ended_at",
        "next.status AS next_status",
    )
