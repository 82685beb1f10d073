"""Mergeable frequent-item summaries, based on Misra-Gries and Agarwal et al., "Mergeable Summaries".

A summary is one row: its keys, the ``total`` number of items, at most ``capacity`` ``counters`` (``item``, ``count``;
largest first), and an ``error``. An item's true count lies in ``[count, count + error]``, where ``count`` is 0 if it
has no counter. Regardless of merge order, the error is at most ``total / (capacity + 1)``.
"""

from pyspark.sql import DataFrame

from orderbarn.operators.frames import aggregate

# Each group's items are ranked within this many hash partitions, and only the top items of each are merged.
_NUM_PARTITIONS = 256


def summarise_frequencies(
    rows: DataFrame, keys: list[str], item_col: str, capacity: int
) -> DataFrame:
    """Build a frequency summary of the non-null values of ``item_col`` for each group."""
    non_null = rows.filter(f"{item_col} IS NOT NULL")
    weights = non_null.selectExpr(
        *keys, f"{item_col} AS item", "1 AS count", "1 AS total", "0 AS error"
    )
    return _prune_counters(weights, keys, capacity)


def merge_summaries(summaries: DataFrame, keys: list[str], capacity: int) -> DataFrame:
    """Merge summaries into one per group. Each input must have been built with at least this ``capacity``."""
    counters = summaries.selectExpr("*", "posexplode(counters) AS (place, counter)")
    first_row_metrics = (
        f"IF(place = 0, {metric}, 0) AS {metric}" for metric in ("total", "error")
    )
    return _prune_counters(
        counters.selectExpr(*keys, "counter.*", *first_row_metrics), keys, capacity
    )


def get_top_k_candidates(summaries: DataFrame, k: int) -> DataFrame:
    """Explode each summary into one row per tracked ``item`` that may be among the ``k`` most frequent."""
    threshold = f"nvl(get(counters, {k - 1}).count, 0)"
    items = f"explode(filter(counters, counter -> counter.count + error >= {threshold}).item) AS item"
    return summaries.selectExpr("* EXCEPT (counters)", items)


def _prune_counters(weights: DataFrame, keys: list[str], capacity: int) -> DataFrame:
    """Keep the top counters and subtract the largest evicted count from each. Those reaching 0 remain candidates."""
    sums = "sum(total) AS total", "sum(error) AS error"
    counts = aggregate(weights, [*keys, "item"], "sum(count) AS count", *sums)
    partition = ", ".join([*keys, f"pmod(xxhash64(item), {_NUM_PARTITIONS})"])
    ranked = counts.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition} ORDER BY count DESC, item) AS place",
    )
    top_items = f"sort_array(collect_list(IF(place <= {capacity + 1}, struct(-count AS lack, item), NULL))) AS leaders"
    merged = aggregate(ranked, keys, top_items, *sums).selectExpr(
        "*", f"-nvl(get(leaders, {capacity}).lack, 0) AS cut"
    )
    counters = f"transform(slice(leaders, 1, {capacity}), kept -> struct(kept.item, -kept.lack - cut AS count))"
    return merged.selectExpr(
        *keys, "total", "error + cut AS error", f"{counters} AS counters"
    )
