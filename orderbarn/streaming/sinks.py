"""Helpers for writing streams to a store."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderbarn.schemas import Table
from orderbarn.sources.feeds import conform_to_schema
from orderbarn.sources.files import ScratchDir
from orderbarn.sources.store import ConcurrentCommitError, Store, Write

_MAX_COMMIT_ATTEMPTS = 5


class Progress(NamedTuple):
    """State saved for the next batch, committed atomically with this batch's writes. Read it with ``Store.progress``."""

    name: str
    value: object


def build_checkpointed_writer(
    stream: DataFrame, root: str, name: str, interval: str | None
) -> DataStreamWriter:
    """Return a writer that checkpoints under ``root`` and resumes from the checkpoint on restart.

    With an ``interval`` such as '1 minute', the query keeps running. Otherwise it processes the available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option(
        "checkpointLocation", f"{root}/_streams/{name}"
    ).trigger(**trigger)


def write_stream_to_store(
    writer: DataStreamWriter,
    root: str,
    plan_writes: Callable[[DataFrame, Store, ScratchDir], Iterable[Write | Progress]],
) -> StreamingQuery:
    """Start the stream and atomically commit the writes that ``plan_writes`` produces for each batch.

    Other streams and jobs may write to the same store. On a commit conflict, the batch is replanned and retried.
    """

    def commit_batch(batch: DataFrame, _batch_id: int) -> None:
        for attempts_left in reversed(range(_MAX_COMMIT_ATTEMPTS)):
            store = Store(batch.sparkSession, root)
            try:
                with ScratchDir(store.spark) as scratch:
                    progress: dict[str, object] = {}
                    store.commit_as_planned(
                        _extract_writes(plan_writes(batch, store, scratch), progress),
                        progress,
                    )
                return
            except ConcurrentCommitError:
                if not attempts_left:
                    raise

    return writer.foreachBatch(commit_batch).start()


def _extract_writes(
    steps: Iterable[Write | Progress], progress: dict[str, object]
) -> Iterator[Write]:
    for step in steps:
        if isinstance(step, Write):
            yield step
        else:
            progress[step.name] = step.value


def write_stream_to_feed(
    stream: DataFrame, root: str, table: Table, interval: str | None
) -> StreamingQuery:
    """Start an exactly-once write to the ``table.name`` directory under ``root``, for downstream streams to read.

    Without an ``interval``, block until the query finishes so that a stream started afterwards sees all of its rows.
    """
    query = build_checkpointed_writer(
        conform_to_schema(stream, table), root, table.name, interval
    ).start(f"{root}/{table.name}", "parquet")
    if not interval:
        query.awaitTermination()
    return query


@contextmanager
def state_partitioned(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Set the partition count for stateful streams started in this block, defaulting to the session setting.

    The count is fixed when a stream first starts and is never adjusted, and each partition adds overhead to every
    batch. Aim for about one per core.
    """
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, partitions or original_value)
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Emit one row per key. The deduplication state never expires."""
    return deduplicate_within_batches(stream, keys).dropDuplicates(keys)


def deduplicate_within_batches(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch, without state or a shuffle.

    Streaming ``dropDuplicates`` has no map-side step, so without this all duplicates of a key are shuffled to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema)
