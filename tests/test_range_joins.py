"""Tests for point-in-interval joins, greedy assignment, and matching scraped rows to stored orders."""

import random
import re
import unicodedata
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from orderbarn.operators.assignment import assign_greedily
from orderbarn.operators.intervals import join_intervals
from orderbarn.plans import listing
from orderbarn.queries import lists
from orderbarn.queries.dataset import Dataset
from orderbarn.schemas import SCRAPED_ROWS
from tests import models
from tests.support import (
    assert_same_rows,
    at,
    customer,
    collect_by_key,
    order,
    rows,
    table_rows,
)


def test_range_join_handles_any_interval_length_as_equi_join(spark, capsys):
    rng = random.Random(1)
    keys = ["hot", "hot", "other", None]

    def generate_timestamp() -> int:
        return rng.choice([-1, 1]) * rng.randrange(10 ** rng.randrange(1, 16))

    points = [(rng.choice(keys), generate_timestamp()) for _ in range(400)] + [
        ("hot", None)
    ]
    intervals = [
        (
            rng.choice(keys),
            start := generate_timestamp(),
            start + abs(generate_timestamp()),
        )
        for _ in range(60)
    ]
    intervals += [("hot", 5, None), (None, None, 5), ("hot", 7, 3)]
    intervals += [(key, time, time + 1) for key, time in points[:9]]
    joined_df = join_intervals(
        spark.createDataFrame(points, "shop string, time bigint"),
        spark.createDataFrame(intervals, "shop string, since bigint, until bigint"),
        ["shop"],
        *("time", "since", "until"),
    )
    expected = [
        (key, time, start, end)
        for key, time in points
        for interval_key, start, end in intervals
        if key == interval_key
        and None not in (time, start)
        and start <= time
        and (end is None or time < end)
    ]
    assert_same_rows(joined_df, expected)
    joined_df.explain()
    assert not re.search("Cartesian|NestedLoop", capsys.readouterr().out)


@pytest.mark.parametrize(
    "pairs_per_task", [40, 10_000], ids=["across tasks", "in one pass"]
)
def test_greedy_assignment_selects_pairs_in_rank_order(spark, pairs_per_task):
    rng = random.Random(2)
    assigned = set()
    expected = []
    pairs = [
        (rng.choice("aaab"), rng.randrange(25), -rng.randrange(1, 25))
        for _ in range(400)
    ]
    ranked_pairs = [(*pair, rank) for rank, pair in enumerate(dict.fromkeys(pairs))]
    for group_key, left_id, right_id, rank in ranked_pairs:
        if assigned.isdisjoint(
            endpoints := {(group_key, left_id), (group_key, right_id)}
        ):
            assigned |= endpoints
            expected.append((group_key, left_id, right_id, rank))
    pairs_df = spark.createDataFrame(
        ranked_pairs, "contest string, one int, other int, rank int"
    )
    assert_same_rows(
        assign_greedily(pairs_df, "one", "other", pairs_per_task), expected
    )


def reference_matches(folder: str, hide_ids: bool = False) -> dict[int, tuple]:
    def normalise_name(name: str | None) -> str:
        return "".join(unicodedata.normalize("NFKC", name or "").split())

    customer_names = {
        row["id"]: normalise_name(row["name"])
        for row in table_rows(folder, "shop_customers")
    }
    orders_by_shop = defaultdict(list)
    candidates = []
    assigned = set()
    matches = {}
    for stored in table_rows(folder, "shop_orders"):
        orders_by_shop[stored["user_id"] or None, stored["platform"].lower()].append(
            stored
        )
    for scraped in table_rows(folder, "scraped_rows"):
        row, run_key = models.normalise_row(scraped), (
            scraped["job_id"],
            scraped["captured_at"],
        )
        if not hide_ids:
            assigned.add((run_key, row["order_id"]))
        if hide_ids == bool(
            re.fullmatch("[A-Z]+-[0-9]+-[0-9]+|", row["order_id"] or "")
        ):
            continue
        matches[row["row_id"]] = None, None, None
        for stored in (
            orders_by_shop[row["user_id"], row["platform"]]
            if row["total_amount"] is not None
            else ()
        ):
            amount_diff = stored["total_amount"] - row["total_amount"]
            age = scraped["captured_at"] - stored["order_date"]
            known_names = list(
                filter(
                    None,
                    [
                        normalise_name(row["customer_name"]),
                        customer_names.get(stored["customer_id"]),
                    ],
                )
            )
            if 0 <= amount_diff <= max(
                stored["shipping_fee"] or 0, 0
            ) and timedelta() <= age <= timedelta(days=90):
                if len(set(known_names)) < 2:
                    candidates.append(
                        (
                            len(known_names) < 2,
                            amount_diff,
                            age,
                            row["row_id"],
                            stored["id"],
                            run_key,
                        )
                    )
    for is_name_missing, amount_diff, _, row_id, order_id, run_key in sorted(
        candidates
    ):
        if matches[row_id][0] is None and (run_key, order_id) not in assigned:
            assigned.add((run_key, order_id))
            matches[row_id] = order_id, amount_diff, not is_name_missing
    return matches


def test_row_matches_equal_reference_on_full_dataset(spark, folder):
    assert collect_by_key(
        lists.match_rows_without_id(spark, folder)
    ) == reference_matches(folder)


def test_precision_on_hidden_ids(spark, folder):
    ground_truth = {
        row["row_id"]: models.normalise_row(row)["order_id"]
        for row in table_rows(folder, "scraped_rows")
    }
    predictions = reference_matches(folder, hide_ids=True)
    is_correct = [
        order_id == ground_truth[row_id]
        for row_id, (order_id, *_) in predictions.items()
        if order_id is not None
    ]
    report = collect_by_key(
        lists.row_match_precision(spark, folder),
        "evidence",
        "hidden_rows",
        "matched",
        "precision",
    )
    assert report["all"] == (
        len(predictions),
        len(is_correct),
        pytest.approx(sum(is_correct) / len(is_correct)),
    )
    assert report["same_name"][2] > 0.95


def test_row_matches_equal_reference_with_many_ties(export):
    rng = random.Random(3)
    user_ids = [None, "", "u"]
    shipping_fees = [None, *map(Decimal, (-1, 0, 1, 3))]
    data: Dataset = export(
        shop_customers=[
            customer("a", name="Ａ　b"),
            customer("b", name="C"),
            customer("c", name=" "),
        ],
        shop_orders=[
            order(
                str(i),
                user_id=rng.choice(user_ids),
                platform=rng.choice(["base", "BASE"]),
                customer_id=rng.choice([*"abcd", None]),
                order_date=at(rng.choice([0, -0.000001]), rng.choice([1, 0, -30, -90])),
                total_amount=Decimal(rng.randrange(12)),
                shipping_fee=rng.choice(shipping_fees),
            )
            for i in range(90)
        ],
        scraped_rows=2
        * [
            {
                "row_id": i,
                "order_id": rng.choice([None, "", "BASE-1-5", str(rng.randrange(90))]),
                "customer": rng.choice([None, "Ab", "C", "取得不可"]),
                "total": rng.choice([None, *(f"¥{amount}" for amount in range(12))]),
                "platform": "Base",
                "user_id": rng.choice(user_ids),
                "job_id": rng.choice([None, "j"]),
                "captured_at": at(),
            }
            for i in range(160)
        ],
    )
    report_df = listing.match_rows_without_id(
        data.read(SCRAPED_ROWS), store := data.store()
    )
    assert collect_by_key(store.read(listing.ROW_MATCHES)) == reference_matches(
        data.folder
    )
    assert rows(report_df.filter("evidence = 'all'"), "hidden_rows") == [
        (len(reference_matches(data.folder, hide_ids=True)),)
    ]
