"""Frequent itemset mining: products that an owner's customers often order together.

Itemsets grow one product at a time over prefix-projected baskets (Pei et al., "PrefixSpan", 2001). Spark's FP-growth
supports neither a per-owner support threshold nor a size limit. Before each iteration, baskets are pruned to products
that are frequent together with their prefix, and identical suffixes are merged, so large baskets of rare products are
cheap to process.
"""

from pyspark.sql import DataFrame

from orderbarn.operators.frames import aggregate, join_aggregate
from orderbarn.sources.feeds import union_feeds
from orderbarn.sources.files import stage
from orderbarn.vocabulary import UNNAMED_PRODUCT

_OWNER_COLUMNS = ["user_id", "owner_orders"]


def find_frequent_itemsets(
    orders: DataFrame,
    items: DataFrame,
    max_size: int = 4,
    min_orders: int = 3,
    min_percent: float = 1,
) -> DataFrame:
    """Return each owner's frequent itemsets of 2 to ``max_size`` products.

    An itemset must appear in at least ``min_orders`` orders and at least ``min_percent`` percent of the owner's orders.
    """
    support_condition = f"order_count >= {int(min_orders)} AND order_count * 100 >= owner_orders * {float(min_percent)}"
    baskets = _build_baskets(orders, items, support_condition)
    itemsets_by_size = []
    for size in range(2, max_size + 1):
        projected = stage(_project_baskets(baskets))
        candidates = projected.selectExpr(
            *_OWNER_COLUMNS, "prefix", "explode(rest) AS product", "orders"
        )
        itemsets = aggregate(
            candidates,
            [*_OWNER_COLUMNS, "prefix", "product"],
            "sum(orders) AS order_count",
        ).filter(support_condition)
        itemsets_by_size.append(itemsets)
        if size < max_size:
            extensions = aggregate(
                itemsets, ["user_id", "prefix"], "collect_list(product) AS partners"
            )
            baskets = join_aggregate(
                projected, extensions, ["user_id", "prefix"], "inner"
            ).selectExpr(
                *_OWNER_COLUMNS,
                "prefix",
                "array_intersect(rest, partners) AS rest",
                "orders",
            )
    return union_feeds(*itemsets_by_size).selectExpr(
        "user_id",
        "array_append(prefix, product) AS products",
        "order_count",
        "order_count / owner_orders AS share",
    )


def _build_baskets(
    orders: DataFrame, items: DataFrame, support_condition: str
) -> DataFrame:
    """Build a sorted basket per order, keeping only individually frequent products to bound the basket size."""
    order_owners = orders.filter("user_id IS NOT NULL").selectExpr(
        "id AS order_id", "user_id"
    )
    named_items = items.filter(f"product_name != '{UNNAMED_PRODUCT}'").select(
        "order_id", "product_name"
    )
    order_products = named_items.join(order_owners, "order_id").distinct()
    owner_order_counts = aggregate(
        order_owners, ["user_id"], "count(*) AS owner_orders"
    )
    product_counts = join_aggregate(
        aggregate(
            order_products, ["user_id", "product_name"], "count(*) AS order_count"
        ),
        owner_order_counts,
        ["user_id"],
    )
    frequent_items = join_aggregate(
        order_products,
        product_counts.filter(support_condition),
        ["user_id", "product_name"],
        "inner",
    )
    baskets = aggregate(
        frequent_items,
        [*_OWNER_COLUMNS, "order_id"],
        "sort_array(collect_list(product_name)) AS rest",
    )
    return baskets.selectExpr(
        *_OWNER_COLUMNS,
        "CAST(array() AS array<string>) AS prefix",
        "rest",
        "1L AS orders",
    )


def _project_baskets(baskets: DataFrame) -> DataFrame:
    """Extend the prefix with each product, keep later products as the suffix, and merge identical projections."""
    exploded = baskets.selectExpr(
        "*", "posexplode(rest) AS (position, product)"
    ).filter("position + 1 < size(rest)")
    projected = exploded.selectExpr(
        *_OWNER_COLUMNS,
        "array_append(prefix, product) AS prefix",
        "slice(rest, position + 2, size(rest)) AS rest",
        "orders",
    )
    return aggregate(
        projected, [*_OWNER_COLUMNS, "prefix", "rest"], "sum(orders) AS orders"
    )
