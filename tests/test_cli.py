"""End-to-end CLI tests, from ingesting raw capture files to publishing the dashboard."""

import pytest

from orderbarn.cli import main
from orderbarn.plans.listing import LIST_ORDERS
from orderbarn.schemas import CUSTOMERS, LIST_PAGES, ORDERS
from orderbarn.sources.store import Store
from tests.support import at, body, collect_by_key, order, page, rows


@pytest.fixture
def run(spark):
    return lambda command: main(command.split(), spark)


def test_raw_files_are_ingested_and_published_to_dashboard(
    run, export, store, tmp_path
):
    export_folder = export(shop_orders=[order("old", user_id="u")]).folder
    (tmp_path / "K1.json").write_text(
        body("K1", total_amount=50, buyer={"id": "c"}), "utf-8"
    )
    (tmp_path / "orders.html").write_text(
        '<p class="order-row"><b class="order-id">注文1</b>', "utf-8"
    )
    common_args = (
        f"--store {store.root} --loose-files --platform base --user-id u --job-id j"
    )

    run(f"set-up --store {store.root} --import-from {export_folder}")
    run(
        f"ingest-documents --input {tmp_path}/K1.json {common_args} --carry-owner --run-time 2025-07-01T09:00+09:00"
    )
    run(f"collect-lists --input {tmp_path}/orders.html {common_args}")
    run(
        f"refresh-dashboard --store {store.root} --publish-to {tmp_path}/published --output {tmp_path}/totals"
    )

    store = Store(store.spark, store.root)
    assert collect_by_key(store.read(ORDERS), "id", "job_id", "created_at") == {
        "old": (None, None),
        "K1": ("j", at()),
    }
    assert rows(store.read(CUSTOMERS), "id", "user_id") == [("c", "u")]
    assert rows(store.read(LIST_ORDERS), "order_id", "platform", "user_id") == [
        ("注文1", "base", "u")
    ]
    assert ("order_summary", "u", 1, 150) in rows(
        store.spark.read.parquet(f"{tmp_path}/totals")
    )


def test_query_prints_results(run, export, capsys):
    run(
        f"query --name order_summary --tables {export(shop_orders=[order('A', user_id='the owner')]).folder}"
    )
    assert "the owner" in capsys.readouterr().out


def test_months_and_selectors_options_are_applied(run, export, spark, tmp_path):
    dataset = export(
        shop_orders=[order("A", customer_id="c")],
        list_pages=[page(1, "<li class=new>A<li>B")],
    )
    run(
        f"top-buyers --store {dataset.store().root} --months 2025-01:2025-06 2025-07:2025-07 --output {tmp_path}/buyers"
    )
    run(
        f"check-selectors --input {dataset.path(LIST_PAGES)} --selectors li li.new --output {tmp_path}/tried"
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/buyers"), "month(from_month)", "customer_id"
    ) == [(7, "c")]
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/tried"), "selector", "elements"
    ) == {"li": 2, "li.new": 1}


def test_unsupported_platform_raises_usage_error(run):
    with pytest.raises(SystemExit):
        run("collect-lists --input pages --store store --platforms marche")
