"""Access to a folder of exported tables, and the default query parameters."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderbarn.schemas import COLLECT_JOBS, STORED_TABLES, WRITE_FEEDS, Table
from orderbarn.sources.feeds import read_stream, read_table
from orderbarn.sources.files import Folder, ScratchDir
from orderbarn.sources.store import Store

# Fixed rather than read from the system clock, so that query results are reproducible.
RUN_TIME = datetime(2025, 8, 1, tzinfo=UTC)
AS_OF = date(2025, 6, 30)
VIEWER = "00000000-0000-4000-8000-000000000001"
# Spark splits Parquet files only at row group boundaries. Small row groups let a batch with few files use all cores.
_ROW_GROUP_BYTES = 4 << 20


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return read_table(self.spark, self.path(table), table)

    def tables(self, *tables: Table) -> list[DataFrame]:
        return [self.read(table) for table in tables]

    def stored(self) -> dict[Table, DataFrame]:
        return {table: self.read(table) for table in STORED_TABLES}

    def writes(self) -> dict[Table, DataFrame]:
        """Return the pending writes, keyed by target table."""
        return {table: self.read(feed) for table, feed in WRITE_FEEDS.items()}

    def empty_store(self) -> Store:
        return Store(self.spark, ScratchDir(self.spark).path)

    def store(self) -> Store:
        """Create a store seeded with the exported customers, orders and line items."""
        store = self.empty_store()
        store.link({table: self.path(table) for table in STORED_TABLES})
        return store

    def batches(self, feed: Table, count: int) -> list[DataFrame]:
        """Split the feed into ``count`` consecutive batches in arrival order."""
        df = self.read(feed)
        arrival_expr = (
            "unix_micros(requested_at)" if feed is COLLECT_JOBS else feed.key[0]
        )
        min_arrival, max_arrival = df.selectExpr(
            f"coalesce(min({arrival_expr}), 0)", f"coalesce(max({arrival_expr}), 0)"
        ).first()
        boundaries = [
            min_arrival + (max_arrival + 1 - min_arrival) * i // count
            for i in range(count + 1)
        ]
        return [
            df.filter(f"{arrival_expr} >= {start} AND {arrival_expr} < {end}")
            for start, end in pairwise(boundaries)
        ]

    def replay(
        self, feeds: list[Table], start_query: Callable[..., StreamingQuery]
    ) -> None:
        """Replay entire feeds through a streaming query. ``start_query`` is called with one stream per feed.

        The rows arrive as files in three batches. The query stops after the first, then resumes from its checkpoint.
        """
        batches = {feed: self.batches(feed, 3) for feed in feeds}
        with ScratchDir(self.spark) as scratch:
            for batch_slice in (slice(0, 1), slice(1, None)):
                start_query(
                    *(
                        self._deliver(batches[feed][batch_slice], feed, scratch)
                        for feed in feeds
                    )
                ).awaitTermination()

    def deliveries(
        self, *feeds: Table, count: int = 3
    ) -> Iterator[tuple[list[DataFrame], bool]]:
        """Replay feeds one batch at a time, for a streaming query that runs to completion and resumes for each batch.

        Yields one stream per feed and a flag marking the last batch. Unlike ``replay``, this preserves arrival order.
        """
        batches = {feed: self.batches(feed, count) for feed in feeds}
        with ScratchDir(self.spark) as scratch:
            for index in range(count):
                yield [
                    self._deliver([batches[feed][index]], feed, scratch)
                    for feed in feeds
                ], index == count - 1

    def _deliver(
        self, batches: list[DataFrame], feed: Table, scratch: ScratchDir
    ) -> DataFrame:
        """Append batches to the feed's input directory and return a stream that reads them in as many micro-batches."""
        input_dir = Folder(self.spark, f"{scratch.path}/{feed.name}")
        existing_files = set(input_dir.names())
        for batch in batches:
            batch.write.mode("append").option(
                "parquet.block.size", _ROW_GROUP_BYTES
            ).parquet(input_dir.path)
        new_files = [
            name
            for name in input_dir.names()
            if name.endswith(".parquet") and name not in existing_files
        ]
        return read_stream(
            self.spark,
            input_dir.path,
            feed,
            max_files=ceil(len(new_files) / len(batches)),
        )
