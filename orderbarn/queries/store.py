"""Queries that initialize, modify and publish the customers, orders and order items tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderbarn.operators import replay
from orderbarn.plans import editing, publishing, serving
from orderbarn.queries.dataset import AS_OF, RUN_TIME, Dataset
from orderbarn.schemas import (
    CUSTOMER_WRITES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_WRITES,
    ORDERS,
    WRITE_FEEDS,
    Table,
)
from orderbarn.sources.database import Database, throwaway_database
from orderbarn.sources.feeds import union_feeds
from orderbarn.sources.files import stage

DATABASE_URL_SETTING = "spark.orderbarn.database.url"


def set_up_store(spark: SparkSession, folder: str) -> DataFrame:
    """Import the exported tables into a new store and return its control totals."""
    dataset = Dataset(spark, folder)
    return serving.set_up_store(dataset.empty_store(), dataset.stored(), AS_OF)


def _upsert(
    spark: SparkSession, folder: str, table: Table, run_time: datetime
) -> DataFrame:
    dataset = Dataset(spark, folder)
    store = dataset.store()
    editing.apply_upserts(
        dataset.read(WRITE_FEEDS[table]), table, store, run_time, "merge"
    )
    return store.read(table)


def upsert_customers(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Apply pending upserts and return the customers table."""
    return _upsert(spark, folder, CUSTOMERS, run_time)


def upsert_orders(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Apply pending upserts and return the orders table."""
    return _upsert(spark, folder, ORDERS, run_time)


def upsert_order_items(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Apply pending upserts and return the order items table."""
    return _upsert(spark, folder, ORDER_ITEMS, run_time)


def delete_orders_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Apply pending order deletes and return the remaining orders and order items."""
    dataset = Dataset(spark, folder)
    store = dataset.store()
    editing.apply_deletes(dataset.read(ORDER_WRITES), ORDERS, store, RUN_TIME, "merge")
    orders = store.read(ORDERS).selectExpr(
        f"'{ORDERS.name}' AS table_name",
        "id",
        "id AS order_id",
        "total_amount AS amount",
    )
    return orders.union(
        store.read(ORDER_ITEMS).selectExpr(
            f"'{ORDER_ITEMS.name}'", "id", "order_id", "subtotal"
        )
    )


def delete_customers_set_null(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Apply pending customer deletes and return the orders table."""
    dataset = Dataset(spark, folder)
    store = dataset.store()
    editing.apply_deletes(
        dataset.read(CUSTOMER_WRITES), CUSTOMERS, store, run_time, "merge"
    )
    return store.read(ORDERS)


def apply_permitted_order_changes(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Apply the pending updates and deletes allowed by row-level security and return the orders table."""
    dataset = Dataset(spark, folder)
    store = dataset.store()
    editing.apply_permitted_changes(dataset.read(ORDER_WRITES), ORDERS, store, run_time)
    return store.read(ORDERS)


def apply_permitted_writes(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Apply the permitted pending writes sequentially and return the union of all three tables."""
    dataset = Dataset(spark, folder)
    store = dataset.store()
    editing.apply_permitted_writes(dataset.writes(), store, run_time)
    tagged_dfs = (
        df.selectExpr(f"'{table.name}' AS table_name", "*")
        for table, df in store.read_stored().items()
    )
    return union_feeds(*tagged_dfs).selectExpr(
        "* EXCEPT (created_at, updated_at)", "created_at", "updated_at"
    )


def replay_order_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Replay order writes sequentially under the ownership rules and return the outcome of each write."""
    return replay.replay_order_writes(
        *Dataset(spark, folder).tables(ORDER_WRITES, ORDERS)
    )


def backfill_customer_owners(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill missing customer owners from their orders and return the outcome for each customer."""
    return editing.backfill_customer_owners(Dataset(spark, folder).store(), run_time)


def publish_store_to_database(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the store into the dashboard database and reconcile the two using control totals.

    The JDBC URL is read from ``DATABASE_URL_SETTING`` in the session config. If it is unset, a local session falls
    back to an in-memory database visible only to its own process.
    """
    store = Dataset(spark, folder).store()
    if url := spark.conf.get(DATABASE_URL_SETTING, None):
        return publishing.publish_store(store, Database(spark, url))
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {DATABASE_URL_SETTING} to a database that all executors can reach."
        )
    with throwaway_database(spark) as database:
        return stage(publishing.publish_store(store, database))
