"""Incrementally update a published ``order_summary`` from changed orders, without fully recomputing any shop."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderbarn.functions.amounts import total
from orderbarn.operators.dashboard import SHOP_KEYS
from orderbarn.operators.frames import aggregate, join_aggregate
from orderbarn.operators.merge import latest_value_expr
from orderbarn.schemas import COUNT, TOTAL
from orderbarn.sources.feeds import union_feeds

METRICS = {
    "total_orders": COUNT,
    "total_sales": TOTAL,
    "total_quantity_kg": TOTAL,
    "total_customers": COUNT,
}
_SHOP_CUSTOMER_KEYS = [*SHOP_KEYS, "customer_id"]


def compute_line_totals(items: DataFrame) -> DataFrame:
    """Return the number of ``lines`` and their total ``quantity`` per order ``id``."""
    return aggregate(
        items,
        ["order_id AS id"],
        "count(*) AS lines",
        f"{total('quantity')} AS quantity",
    )


def count_customer_orders(orders: DataFrame) -> DataFrame:
    """Count ``orders`` per shop and customer."""
    return aggregate(orders, _SHOP_CUSTOMER_KEYS, "count(*) AS orders")


def compute_line_deltas(stored_lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the deltas that line changes apply to ``compute_line_totals``. A line may move between orders."""
    images = _build_change_images(
        stored_lines, changes, latest=["order_id", "quantity"]
    )
    deltas = aggregate(
        images,
        ["order_id AS id"],
        "sum(sign) AS lines",
        f"{total('sign * quantity')} AS quantity",
    )
    return deltas.filter("id IS NOT NULL AND (lines != 0 OR quantity != 0)")


def compute_customer_deltas(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the ``orders``, ``sales`` and ``quantity`` deltas per shop and customer.

    ``stored`` holds order versions and the output of ``compute_line_totals``; ``changes`` holds order changes and the
    output of ``compute_line_deltas``.
    """
    images = _build_change_images(
        stored,
        changes,
        latest=[*_SHOP_CUSTOMER_KEYS, "total_amount"],
        summed=["lines", "quantity"],
    )
    deltas = aggregate(
        images.filter("platform IS NOT NULL"),
        _SHOP_CUSTOMER_KEYS,
        "sum(sign) AS orders",
        f"{total('sign * total_amount * greatest(lines, 1)')} AS sales",
        f"{total('sign * quantity')} AS quantity",
    )
    return deltas.filter("orders != 0 OR sales != 0 OR quantity != 0")


def _build_change_images(
    stored: DataFrame,
    changes: DataFrame,
    latest: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Return a before image (``sign`` -1) and an after image (1) per changed id. Unchanged ids are not aggregated."""
    affected_rows = stored.join(changes.select("id").distinct(), "id", "left_semi")
    versions = union_feeds(affected_rows.selectExpr("*", "true AS is_stored"), changes)

    def build_image(sign: int, condition: str) -> str:
        fields = [
            f"{latest_value_expr(name, condition)}.value AS {name}" for name in latest
        ]
        fields += [f"sum(IF({condition}, {name}, NULL)) AS {name}" for name in summed]
        return f"struct({sign} AS sign, {', '.join(fields)})"

    images = aggregate(
        versions,
        ["id"],
        f"array({build_image(-1, 'is_stored')}, {build_image(1, 'true')}) AS states",
    )
    return images.selectExpr("inline(states)")


def compute_shop_changes(
    summary: DataFrame, deltas: DataFrame, previous_counts: DataFrame
) -> DataFrame:
    """Return the shops whose metrics change, with the ``change`` type and the new metrics (null if 'removed').

    Distinct customer counts are not additive. A shop gains a customer with their first order and loses them when
    their last is removed, so ``count_customer_orders`` results are looked up for the affected customers.
    """
    affected_keys = deltas.filter("orders != 0 AND customer_id IS NOT NULL").select(
        *_SHOP_CUSTOMER_KEYS
    )
    affected_counts = join_aggregate(
        previous_counts, affected_keys, _SHOP_CUSTOMER_KEYS, "left_semi"
    ).withColumnRenamed("orders", "earlier")
    per_customer = aggregate(
        union_feeds(deltas, affected_counts),
        _SHOP_CUSTOMER_KEYS,
        *(
            f"nvl(sum({metric}), 0) AS {metric}"
            for metric in ("orders", "sales", "quantity", "earlier")
        ),
    )
    metric_deltas = per_customer.selectExpr(
        *SHOP_KEYS,
        "orders AS total_orders",
        "sales AS total_sales",
        "quantity AS total_quantity_kg",
        "IF(customer_id IS NULL, 0, int(earlier + orders > 0) - int(earlier > 0)) AS total_customers",
        "true AS is_step",
    )
    per_shop = aggregate(
        metric_deltas.unionByName(summary.selectExpr("*", "false AS is_step")),
        SHOP_KEYS,
        *(
            f"CAST(sum({metric}) AS {data_type}) AS {metric}"
            for metric, data_type in METRICS.items()
        ),
        " OR ".join(f"sum(IF(is_step, {metric}, 0)) != 0" for metric in METRICS)
        + " AS differs",
        "bool_and(is_step) AS is_new",
    )
    return per_shop.filter("differs").selectExpr(
        *SHOP_KEYS,
        "CASE WHEN is_new THEN 'added' WHEN total_orders = 0 THEN 'removed' ELSE 'changed' END AS change",
        *(f"IF(total_orders = 0, NULL, {metric}) AS {metric}" for metric in METRICS),
    )


def apply_changes(summary: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the output of ``compute_shop_changes`` into the summary and drop shops with no remaining orders."""
    metric_columns = ", ".join(METRICS)
    combined = summary.unionByName(changes, allowMissingColumns=True)
    current = aggregate(
        combined,
        SHOP_KEYS,
        f"max_by(struct({metric_columns}), change IS NOT NULL) AS figures",
    )
    return current.filter("figures.total_orders IS NOT NULL").select(
        *SHOP_KEYS, "figures.*"
    )
