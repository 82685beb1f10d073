"""Hash bucketing for data skipping: read only the parts of a large table that contain a batch's keys.

Keys are hashed into a fixed number of buckets (the ``cell`` column), and the table is sorted by bucket. Regardless of
batch size, the bucket list is small enough to push down to the scan, where Parquet skips non-matching row groups and
pages.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from orderbarn.schemas import Table

_BUCKET_BITS = 16


def define_bucketed_table(name: str, columns: Mapping[str, str]) -> Table:
    return Table(name, {"cell": "int", **columns}, sorted_by=("cell",))


def with_hash_bucket(df: DataFrame, key: str) -> DataFrame:
    return df.selectExpr(
        "*", f"int(shiftrightunsigned(xxhash64({key}), {64 - _BUCKET_BITS})) AS cell"
    )


def sort_by_hash_bucket(df: DataFrame, key: str) -> DataFrame:
    """Prepare rows for appending to a bucketed table by sorting each partition by bucket, which needs no shuffle.

    Sorting enables Parquet page skipping. Without it, every later batch would scan a large batch in full.
    """
    return with_hash_bucket(df, key).sortWithinPartitions("cell")


def in_cells_of(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter the table to the batch's hash buckets. The result is a superset of the rows matching the batch's keys."""
    (bucket_ids,) = (
        with_hash_bucket(batch.select(key), key)
        .selectExpr("array_join(collect_set(cell), ',')")
        .first()
    )
    return table.filter(f"cell IN ({bucket_ids or 'NULL'})").drop("cell")
