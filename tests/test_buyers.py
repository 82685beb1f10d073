"""Test that frequent-item summaries keep their error bound across merges and that top-buyer metrics are exact."""

import random
from collections import Counter, defaultdict
from datetime import date

import pytest

from orderbarn.operators.frequent_items import merge_summaries, summarise_frequencies
from orderbarn.plans import serving
from orderbarn.queries import analytics
from tests.support import at, order, records, rows, table_rows


def test_error_bound_holds_after_merging_twice(spark):
    rng, capacity = random.Random(1), 20
    sales = [
        (month // 4, month, str(int(rng.paretovariate(0.4)) + month * rng.randrange(2)))
        for month in rng.choices(range(12), k=20_000)
    ]
    sales_df = spark.createDataFrame(
        [*sales, (0, 0, None)], "season int, month int, buyer string"
    )
    seasonal_df = merge_summaries(
        summarise_frequencies(sales_df, ["season", "month"], "buyer", capacity),
        ["season"],
        capacity,
    )
    (year_summary,) = records(
        merge_summaries(seasonal_df.selectExpr("*", "1 AS year"), ["year"], capacity)
    )
    counters = {
        counter["item"]: counter["count"] for counter in year_summary["counters"]
    }
    assert len(counters) == capacity and year_summary["total"] == len(sales)
    assert 0 < year_summary["error"] <= len(sales) / (capacity + 1)
    for buyer, order_count in Counter(buyer for *_, buyer in sales).items():
        assert 0 <= order_count - counters.get(buyer, 0) <= year_summary["error"]


def test_top_buyers_on_full_tables(spark, folder):
    order_amounts = defaultdict(lambda: defaultdict(list))
    actual = defaultdict(list)
    for row in table_rows(folder, "shop_orders"):
        for start_month, end_month in analytics.QUARTERS_AND_YEARS:
            if (
                row["customer_id"] is not None
                and start_month <= row["order_date"].date().replace(day=1) <= end_month
            ):
                order_amounts[row["platform"], start_month, end_month][
                    row["customer_id"]
                ].append(row["total_amount"])
    for row in rows(analytics.top_buyers_by_period(spark, folder)):
        actual[row[:3]].append(row[3:])
    assert actual.keys() == order_amounts.keys()
    for group, buyers in order_amounts.items():
        total_orders = sum(map(len, buyers.values()))
        ranked_buyers = sorted(
            (row[1] for row in actual[group]),
            key=lambda buyer: (-len(buyers[buyer]), buyer),
        )
        expected = [
            (rank, buyer, len(buyers[buyer]), sum(buyers[buyer]), total_orders)
            for rank, buyer in enumerate(ranked_buyers, 1)
        ]
        assert sorted(actual[group]) == expected and len(set(ranked_buyers)) == min(
            10, len(buyers)
        )
        assert all(
            len(buyers[buyer]) <= expected[-1][2] + total_orders / 2000
            for buyer in buyers.keys() - ranked_buyers
        )


def test_summaries_are_written_once_and_reused_across_month_ranges(export):
    sales = [
        order(str(index), customer_id=buyer, order_date=at(-index))
        for index, buyer in enumerate("abb")
    ]
    store = export(shop_orders=sales).store()
    june = date(2025, 6, 1)
    july = date(2025, 7, 1)
    assert rows(
        serving.top_buyers(store, [(june, july)], places=1),
        "customer_id",
        "group_orders",
    ) == [("b", 3)]
    version = store.version
    assert rows(
        serving.top_buyers(store, [(july, july)]), "customer_id", "group_orders"
    ) == [("a", 1)]
    assert store.version == version
    with pytest.raises(ValueError):
        serving.top_buyers(store, [(july, june)])
