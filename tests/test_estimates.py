"""Accuracy tests for approximate aggregates and models, using exact results and held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from orderbarn.analytics.cancellations import predict_cancellations
from orderbarn.analytics.forecast import forecast_daily_orders
from orderbarn.analytics.segments import segment_customers
from orderbarn.analytics.selectors import (
    learn_selectors,
    outlined_lists,
    scrape_with_learned_selectors,
    unreadable_pages,
)
from orderbarn.operators.dashboard import with_customer_name
from orderbarn.operators.lists import explode_rows
from orderbarn.queries import analytics, dashboard
from orderbarn.queries.dataset import Dataset
from orderbarn.schemas import CUSTOMERS, LIST_PAGES, ORDERS, REDESIGNED_PAGES
from orderbarn.sources.files import stage
from tests import models
from tests.support import (
    assert_same_rows,
    at,
    collect_by_key,
    order,
    records,
    rows,
    table_rows,
)

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2025, 6, 16)
CUT_OFF = date(2025, 4, 1)


@pytest.fixture(
    scope="module", params=["sf0.001", "sf0.1", None], ids=["small", "large", "usual"]
)
def sized(request, folder) -> str:
    return f"{folder}/../{request.param}" if request.param else folder


def test_approx_customer_counts_are_within_five_percent(spark, sized):
    customer_ids_by_group = defaultdict(list)
    for row in table_rows(sized, "shop_orders"):
        for platform in (row["platform"], None):
            for month in (row["order_date"].date().replace(day=1), None):
                customer_ids_by_group[platform, month].append(row["customer_id"])
    result = rows(dashboard.approx_customer_counts(spark, sized))
    assert len(result) == len(customer_ids_by_group)
    for platform, month, order_count, estimate in result:
        exact_count = len(set(customer_ids_by_group[platform, month]) - {None})
        assert order_count == len(customer_ids_by_group[platform, month])
        assert abs(estimate - exact_count) <= (
            max(2, 0.05 * exact_count) if exact_count else 0
        )


def test_approx_quantile_rank_error_is_within_one_percent(spark, sized):
    totals_by_shop = defaultdict(list)
    for row in table_rows(sized, "shop_orders"):
        totals_by_shop[row["user_id"], row["platform"]].append(row["total_amount"])
    result = rows(dashboard.approx_order_value_quantiles(spark, sized))
    assert len(result) == len(totals_by_shop)
    for user_id, platform, count, *estimates in result:
        values = sorted(totals_by_shop[user_id, platform])
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


def test_forecast_beats_daily_mean_baseline_on_held_out_days(spark, sized):
    orders = table_rows(sized, "shop_orders")
    daily_counts = Counter(
        (row["user_id"], row["platform"], row["order_date"].date()) for row in orders
    )
    train_counts = Counter(
        key[:2] for key in daily_counts.elements() if FIRST_DAY <= key[2] <= LAST_DAY
    )
    result_df = analytics.forecast_daily_orders(spark, sized)
    forecast_days = [date(2025, 6, day) for day in range(17, 31)]
    expected = [
        (*shop, day, daily_counts[*shop, day], count / 533)
        for shop, count in train_counts.items()
        for day in forecast_days
    ]
    assert_same_rows(result_df.drop("predicted_orders"), expected)

    actual, baseline, predicted = np.array(
        rows(result_df, "actual_orders", "baseline", "predicted_orders")
    ).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    max_error_ratio = 0.96 if actual.sum() >= 1000 else 1.1
    assert ((predicted - actual) ** 2).sum() <= max_error_ratio * (
        (baseline - actual) ** 2
    ).sum()


def test_forecast_has_no_leakage_from_future_orders(spark, folder):
    orders_df = Dataset(spark, folder).read(ORDERS)
    train_df = orders_df.where(
        "order_date < TIMESTAMP '2025-06-17T00:00:00Z'"
    ).repartition(5)
    forecasts = [
        forecast_daily_orders(df, FIRST_DAY, LAST_DAY).drop("actual_orders")
        for df in (orders_df, train_df)
    ]
    assert_same_rows(forecasts[0], rows(forecasts[1]))


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_cancellation_risk_auc_is_at_least_payment_method_baseline(spark, sized):
    orders_pdf = (
        pd.DataFrame(table_rows(sized, "shop_orders"))
        .set_index("id")
        .fillna({"payment_method": "(none)"})
    )
    orders_pdf["cancelled"] = orders_pdf.status == "キャンセル"
    is_training = orders_pdf.order_date.dt.date < CUT_OFF
    train_pdf = orders_pdf[is_training]
    test_pdf = orders_pdf[~is_training].sort_index()
    result_pdf = (
        pd.DataFrame(records(analytics.predict_cancellations(spark, sized)))
        .set_index("order_id")
        .sort_index()
    )
    assert result_pdf.cancelled.to_dict() == test_pdf.cancelled.to_dict()
    assert result_pdf.risk.between(0, 1).all()
    if min(test_pdf.cancelled.sum(), (~test_pdf.cancelled).sum()) >= 200:
        cancellation_rates = train_pdf.groupby("payment_method").cancelled.mean()
        baseline = test_pdf.payment_method.map(cancellation_rates).fillna(
            train_pdf.cancelled.mean()
        )
        assert area_under_curve(
            result_pdf.risk, result_pdf.cancelled
        ) >= area_under_curve(baseline, test_pdf.cancelled)


def test_cancellation_risk_has_no_label_leakage(spark, folder):
    orders_df = Dataset(spark, folder).read(ORDERS)
    masked_df = orders_df.selectExpr(
        "* EXCEPT (status, job_id, created_at, updated_at)",
        "IF(order_date < TIMESTAMP '2025-04-01T00:00:00Z', status, NULL) AS status",
    )
    risk_scores = [
        collect_by_key(predict_cancellations(df, CUT_OFF), "order_id", "risk")
        for df in (orders_df, masked_df.repartition(5))
    ]
    assert risk_scores[0] == risk_scores[1]


def test_cancellation_risk_uses_default_without_training_data(export):
    assert collect_by_key(
        predict_cancellations(export(shop_orders=[order("A")]).read(ORDERS), CUT_OFF)
    ) == {"A": (False, 0.5)}


def test_segments_are_compact_and_ordered_by_spend(spark, sized):
    orders_by_customer = defaultdict(list)
    for row in table_rows(sized, "shop_orders"):
        if row["customer_id"] is not None and row["order_date"] < at():
            orders_by_customer[row["customer_id"]].append(
                ((at().date() - row["order_date"].date()).days, row["total_amount"])
            )
    result_df = analytics.segment_customers(spark, sized)
    expected = [
        (customer_id, min(orders)[0], len(orders), sum(amount for _, amount in orders))
        for customer_id, orders in orders_by_customer.items()
    ]
    assert_same_rows(result_df.drop("segment"), expected)

    recency, frequency, spend, segment = np.array(
        rows(result_df.drop("customer_id")), dtype=float
    ).T
    features = np.column_stack([recency, np.log(frequency), np.log1p(spend.clip(0))])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == {1, 2, 3, 4, 5}
    segment_masks = [segment == segment_id for segment_id in range(1, 6)]
    assert (np.diff([spend[mask].mean() for mask in segment_masks]) >= 0).all()
    sq_distances = np.array(
        [
            ((features - features[mask].mean(axis=0)) ** 2).sum(axis=1)
            for mask in segment_masks
        ]
    )
    assigned_sq_distances = sq_distances[
        segment.astype(int) - 1, np.arange(len(features))
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=0)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.5 * (features**2).sum()


def test_segments_are_independent_of_input_partitioning(spark, folder):
    orders_df = Dataset(spark, folder).read(ORDERS)
    assert collect_by_key(segment_customers(orders_df, at().date())) == collect_by_key(
        segment_customers(orders_df.repartition(7), at().date())
    )


@pytest.mark.parametrize(
    ("spends", "expected"),
    [
        (
            ["1000.00", "1000.01", "1000.02", "1000.03", "1000.03", "5"],
            [2, 3, 4, 5, 5, 1],
        ),
        (["7", "7", "-3", "0"], [2, 2, 1, 1]),
        (["7"], [1]),
        ([], []),
    ],
)
def test_small_input_yields_one_segment_per_distinct_feature_vector(
    export, spends, expected
):
    orders = [
        order(
            str(i),
            customer_id=str(i),
            total_amount=Decimal(spend),
            order_date=at(days=-3),
        )
        for i, spend in enumerate(spends)
    ]
    result_df = segment_customers(export(shop_orders=orders).read(ORDERS), at().date())
    assert [
        segment for _, segment in sorted(rows(result_df, "customer_id", "segment"))
    ] == expected


@pytest.mark.parametrize(
    ("feed", "choose"),
    [(LIST_PAGES, unreadable_pages), (REDESIGNED_PAGES, outlined_lists)],
    ids=["one layout", "many"],
)
def test_learned_selectors_extract_held_out_orders(spark, folder, feed, choose):
    pages_df, customers_df, orders_df = Dataset(spark, folder).tables(
        feed, CUSTOMERS, ORDERS
    )
    outlines_df = stage(choose(pages_df))
    is_held_out = "crc32(id) % 3 = 0"
    scraped_df = scrape_with_learned_selectors(
        outlines_df,
        learn_selectors(
            outlines_df, customers_df, orders_df.where(f"NOT {is_held_out}")
        ),
    )
    held_out = collect_by_key(
        with_customer_name(orders_df.where(is_held_out), customers_df),
        "id",
        "customer_name",
        "total_amount",
    )
    expected_pairs = {
        pair
        for pair in rows(outlines_df, "page_id", "explode(elements.text)")
        if pair[1] in held_out
    }
    extracted_rows = [
        row for row in records(explode_rows(scraped_df)) if row["order_id"] in held_out
    ]
    assert (
        len({(row["page_id"], row["order_id"]) for row in extracted_rows})
        >= 0.95 * len(expected_pairs)
        > 0
    )

    name_matches, total_matches = [], []
    for row in extracted_rows:
        name, total = held_out[row["order_id"]]
        fields = models.normalise_row(
            dict(
                row,
                customer=row["customer_name"],
                row_id=0,
                order_date=None,
                status=None,
            )
        )
        name_matches += (
            [fields["customer_name"].split() == name.split()]
            if name and fields["customer_name"]
            else []
        )
        total_matches += (
            [fields["total_amount"] == total]
            if fields["total_amount"] is not None
            else []
        )
    assert (
        min(len(name_matches), len(total_matches)) > 0.8 * len(extracted_rows)
        and min(np.mean(name_matches), np.mean(total_matches)) > 0.95
    )
