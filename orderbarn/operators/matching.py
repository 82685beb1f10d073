"""Match scraped rows that have no order id to stored orders.

A list may show a total without shipping, so a row's candidates are the orders of its shop whose total exceeds its own
by a *gap* of up to the shipping fee, and which were placed in the 90 days before the capture. Customer names must match
where both are known. A *run* is the rows of one job and capture time; an order appears at most once per run.

Pairs are assigned greedily: equal names first, then smallest gap, newest order, and lowest row id and order id. The
search can therefore widen in three passes, each over only the rows that are still unmatched. The first two are plain
equi-joins, on the name and on the total, and only the remaining rows go through the range join.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from orderbarn.functions.dates import micros, bucket_index
from orderbarn.functions.text import WHITE_SPACE, literal, nfkc
from orderbarn.operators.assignment import assign_greedily
from orderbarn.operators.frames import aggregate, join_aggregate
from orderbarn.operators.intervals import join_intervals
from orderbarn.sources.feeds import union_feeds
from orderbarn.sources.files import ScratchDir, stage

MAX_AGE = timedelta(days=90)

_IS_MISSING_ID = (
    f"order_id IS NULL OR order_id RLIKE {literal(r'\A[A-Z]+-[0-9]+-[0-9]+\z')}"
)
_SHOP_KEYS = ["user_id", "platform"]


def match_rows(
    normalised: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    max_age: timedelta = MAX_AGE,
) -> DataFrame:
    """Return each distinct normalised row with its match's ``order_id``, ``gap`` and ``same_name``, or nulls if none.

    A row with a missing or fallback id cannot match an order that another row of its run references. A row with a real
    id is a holdout: it keeps the id as ``hidden_id``, and is matched among the other holdouts as if none had an id.
    """
    with ScratchDir(normalised.sparkSession) as scratch:
        rows = scratch.stage(_prepare_rows(normalised))
        stored = scratch.stage(_orders(customers, orders, micros(max_age)))
        excluded = rows.selectExpr(
            "run", "false AS is_trial", "named_id AS order_id"
        ).distinct()
        unmatched, matches = rows.filter("shown IS NOT NULL"), []
        for join_fn in (_join_on_name, _join_on_total, _join_within_shipping_fee):
            # A matching order falls in the row's period or the previous one.
            period = bucket_index("seen", micros(max_age))
            pairs = join_fn(
                unmatched.selectExpr(
                    "*", f"explode(array({period} - 1, {period})) AS period"
                ),
                stored,
            )
            candidates = _rank_candidates(pairs, micros(max_age)).join(
                excluded, excluded.columns, "left_anti"
            )
            matches.append(assign_greedily(candidates, "row_id", "order_id"))
            excluded = excluded.union(matches[-1].select(excluded.columns))
            unmatched = unmatched.join(matches[-1], "row_id", "left_anti")
        with_matches = rows.join(
            union_feeds(*matches).drop("is_trial"), "row_id", "left"
        )
        hidden_id = "IF(is_trial, named_id, NULL) AS hidden_id"
        return stage(
            with_matches.selectExpr("row_id", "order_id", "gap", "same_name", hidden_id)
        )


def measure_precision(matched: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute precision and recall on the holdout rows of ``match_rows``, per match ``evidence`` and overall ('all').

    ``findable`` counts the rows whose true order is in the store. ``precision`` is ``correct`` divided by ``matched``,
    and ``recall`` is ``correct`` divided by ``findable``; each is null when its denominator is zero.
    """
    stored = orders.selectExpr("id AS hidden_id", "true AS is_stored")
    evidence = """CASE
        WHEN same_name THEN 'same_name' WHEN gap = 0 THEN 'same_total' WHEN gap > 0 THEN 'within_shipping' ELSE 'none'
    END"""
    holdouts = matched.filter("hidden_id IS NOT NULL").join(stored, "hidden_id", "left")
    counts = aggregate(
        holdouts.selectExpr("*", f"explode(array('all', {evidence})) AS evidence"),
        ["evidence"],
        "count(*) AS hidden_rows",
        "count(is_stored) AS findable",
        "count(order_id) AS matched",
        "count_if(order_id = hidden_id) AS correct",
    )
    metrics = (
        "try_divide(correct, matched) AS precision",
        "try_divide(correct, findable) AS recall",
    )
    return counts.selectExpr("*", *metrics)


def _normalise_name(name: str) -> str:
    return f"nullif(translate({nfkc(name)}, {literal(WHITE_SPACE)}, ''), '')"


def _digest_expr(*columns: str) -> str:
    return f"unhex(sha2(to_json(struct({', '.join(columns)})), 256))"


def _prepare_rows(normalised: DataFrame) -> DataFrame:
    return normalised.selectExpr(
        "row_id",
        *_SHOP_KEYS,
        f"{_digest_expr('job_id', 'unix_micros(captured_at)')} AS run",
        "order_id AS named_id",
        f"NOT ({_IS_MISSING_ID}) AS is_trial",
        f"{_normalise_name('customer_name')} AS name",
        "total_amount AS shown",
        "unix_micros(captured_at) AS seen",
    ).distinct()


def _orders(customers: DataFrame, orders: DataFrame, max_age_micros: int) -> DataFrame:
    customer_names = customers.selectExpr(
        "id AS customer_id", f"{_normalise_name('name')} AS buyer"
    )
    return orders.join(customer_names, "customer_id", "left").selectExpr(
        "id AS order_id",
        "nullif(user_id, '') AS user_id",
        "lower(platform) AS platform",
        "buyer",
        "total_amount AS total",
        "greatest(shipping_fee, 0) AS shipping",
        "unix_micros(order_date) AS placed",
        f"{bucket_index('unix_micros(order_date)', max_age_micros)} AS period",
    )


def _join_on_name(rows: DataFrame, orders: DataFrame) -> DataFrame:
    orders_with_name = orders.filter("buyer IS NOT NULL").selectExpr(
        "*", "buyer AS name"
    )
    pairs = join_aggregate(
        rows.filter("name IS NOT NULL"),
        orders_with_name,
        [*_SHOP_KEYS, "period", "name"],
        "inner",
    )
    return pairs.selectExpr("*", "name AS shared")


def _join_on_total(rows: DataFrame, orders: DataFrame) -> DataFrame:
    rows, orders = _add_has_name_key(rows, orders.selectExpr("*", "total AS shown"))
    return join_aggregate(
        rows, orders, [*_SHOP_KEYS, "period", "has_name", "shown"], "inner"
    ).selectExpr("*", "shown shared")


def _join_within_shipping_fee(rows: DataFrame, orders: DataFrame) -> DataFrame:
    range_exprs = (
        f"bigint(100 * ({amount}))" for amount in ("shown", "total - shipping", "total")
    )
    pairs = join_intervals(
        *_add_has_name_key(rows, orders),
        [*_SHOP_KEYS, "period", "has_name"],
        *range_exprs,
    )
    return pairs.selectExpr("*", "'' AS shared")


def _add_has_name_key(
    rows: DataFrame, orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add the join key ``has_name``, so that a row with a customer name joins only to orders without one."""
    join_key_expr = (
        "explode(IF(buyer IS NULL, array(false, true), array(false))) AS has_name"
    )
    return rows.selectExpr("*", "name IS NOT NULL AS has_name"), orders.selectExpr(
        "*", join_key_expr
    )


def _rank_candidates(pairs: DataFrame, max_age_micros: int) -> DataFrame:
    """Filter and rank pairs. Rows compete for an order only within the same run, shop and ``shared`` join key."""
    eligible = pairs.filter(
        f"seen - placed BETWEEN 0 AND {max_age_micros} AND total - shown BETWEEN 0 AND shipping"
    )
    return eligible.selectExpr(
        "run",
        "is_trial",
        "row_id",
        "order_id",
        "CAST(total - shown AS decimal(10,2)) AS gap",
        "nvl(name = buyer, false) AS same_name",
        f"{_digest_expr('run', 'is_trial', *_SHOP_KEYS, 'shared')} AS contest",
        "struct(total - shown AS gap, seen - placed AS age, row_id, order_id) AS rank",
    )
