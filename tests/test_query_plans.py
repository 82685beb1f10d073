"""Tests for physical plan properties that affect performance at scale."""

from decimal import Decimal

import pytest

from orderbarn.operators import extraction
from orderbarn.operators.dashboard import order_list
from orderbarn.operators.frames import aggregate, join_aggregate
from orderbarn.queries import dashboard, documents, governance, lists, pages
from orderbarn.sources.files import stage
from tests.support import line, order


@pytest.fixture
def plan_of(capsys, settings):
    settings(
        {
            "spark.sql.debug.maxToStringFields": "1000",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    ("query", "python_steps", "json_parses"),
    [
        (dashboard.order_summary, 0, 0),
        (dashboard.product_order_ratio, 0, 0),
        (governance.visibility_by_user, 0, 0),
        (documents.read_order_json, 0, 1),
        (documents.parse_customers, 0, 1),
        (documents.parse_order_items, 0, 1),
        (documents.order_id_collisions, 0, 1),
        (pages.extract_generic_json, 0, 1),
        (pages.unwrap_page_props, 0, 1),
        (pages.recover_order_header, 1, 0),
        (lists.normalise_scraped_rows, 0, 0),
        (lists.backfill_order_lists, 1, 0),
    ],
)
def test_no_repeated_udfs_or_json_parsing_and_only_equi_joins(
    spark, folder, plan_of, query, python_steps, json_parses
):
    plan = plan_of(query(spark, folder))
    assert (plan.count("EvalPython"), plan.count("parseJson")) == (
        python_steps,
        json_parses,
    )
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_search_filters_are_pushed_down(spark, folder, plan_of):
    plan = plan_of(dashboard.filter_order_list(spark, folder))
    for predicate in (
        "EqualTo(user_id",
        "In(platform",
        "LessThan(order_date",
        "In(status",
        "StringContains(product_name",
    ):
        assert predicate in plan


def test_url_classification_prunes_html_column(spark, folder, plan_of):
    assert "html" not in plan_of(pages.classify_page_urls(spark, folder))


def test_pages_are_scanned_once_and_responses_are_filtered_before_shuffle(
    spark, folder, settings, plan_of, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    staged_dfs = []
    monkeypatch.setattr(
        extraction, "stage", lambda df: staged_dfs.append(df) or stage(df)
    )
    result_df = pages.extract_base_json(spark, folder)
    assert [plan_of(df).count("html:string") for df in (*staged_dfs, result_df)] == [
        1,
        0,
    ]
    response_subplan = (
        plan_of(result_df).partition("raw:string")[0].rpartition("Exchange")[2]
    )
    assert "BroadcastHashJoin" in response_subplan and "LeftSemi" in response_subplan


def test_window_group_limit_is_applied_before_shuffle(spark, folder, plan_of):
    assert "row_number(), 20, Partial" in plan_of(
        dashboard.latest_orders_per_owner(spark, folder)
    )


def test_aqe_splits_skewed_join_partitions(export, settings, plan_of):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    join_keys = [str(i if i % 3 else 0) for i in range(6000)]
    data = export(
        shop_orders=[order(str(i), customer_id=key) for i, key in enumerate(join_keys)],
        shop_order_items=[
            line(key, i, quantity=Decimal(i)) for i, key in enumerate(join_keys)
        ],
    )
    customers_df, orders_df, items_df = (
        df.repartition(8) for df in data.stored().values()
    )
    with_counts_df = join_aggregate(
        orders_df,
        aggregate(orders_df, ["customer_id"], "count(*) AS orders"),
        ["customer_id"],
    )
    for joined_df in (
        with_counts_df,
        order_list(customers_df.limit(0), orders_df, items_df, newest_first=False),
    ):
        joined_df.collect()
        assert "skew=true" in plan_of(joined_df)
