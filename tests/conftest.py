import os
from itertools import count

import pytest

from orderbarn.queries.dataset import Dataset
from orderbarn.schemas import Table
from orderbarn.session import build_session
from orderbarn.sources.feeds import read_stream
from orderbarn.sources.store import Store

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that whole queries run on",
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Avoid UTC and UTF-8 to expose results that depend on the time zone or the JVM's default charset.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }
    session = build_session("orderbarn-tests", "local[*]", **settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder(request) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture
def export(spark, tmp_path):
    """Write a dataset from lists of rows keyed by table name. Omitted tables are empty and omitted columns are null."""
    from tests.support import write_tables

    export_ids = count()

    def build_dataset(**rows_by_table) -> Dataset:
        return Dataset(
            spark, write_tables(tmp_path / f"export-{next(export_ids)}", rows_by_table)
        )

    return build_dataset


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to a feed's input directory and return a stream that reads it."""
    from tests.support import write_table

    file_ids = count()

    def append_rows(feed: Table, *rows: dict):
        (input_dir := tmp_path / feed.name).mkdir(exist_ok=True)
        if rows:
            write_table(input_dir / f"{next(file_ids)}.parquet", feed, list(rows))
        return read_stream(spark, str(input_dir), feed)

    return append_rows


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_values = {}

    def apply_overrides(overrides: dict) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_values.items():
        spark.conf.set(name, value)
