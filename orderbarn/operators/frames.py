"""DataFrame helpers for controlling the physical plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate(rows: DataFrame, keys: list[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` with keys and aggregates given as SQL expressions."""
    return rows.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def compute_once(rows: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns so that they are evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it, which would reparse a body for
    each predicate. It does not inline through a generator, so the columns come from a one-row ``inline``.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in columns.items()
    )
    return rows.selectExpr("*", f"inline(array(named_struct({fields})))")


def ensure_min_partitions(rows: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Ensure at least one partition per core for rows that are expensive to parse.

    ``rows`` must be a plain scan or derived from ``scan``. It is repartitioned only if the scan has fewer partitions
    than cores, so large inputs are parsed without a shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (rows if scan is None else scan).rdd.getNumPartitions()
    return rows.repartition(num_cores) if num_partitions < num_cores else rows


def join_aggregate(
    rows: DataFrame, summary: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join rows to an aggregate that has one row per key. Null keys match each other, as they do in ``groupBy``.

    Adaptive execution splits a skewed key of ``rows`` only if both sides come straight from a shuffle, and a plain
    join would reuse the aggregate's partitioning instead. The null-safe condition forces a separate shuffle.
    """
    key_aliases = {key: f"summary_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(summary.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(rows: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Broadcast a narrow, staged table if it has at most ``max_rows`` rows. Larger tables use a shuffle join."""
    return F.broadcast(rows) if rows.count() <= max_rows else rows


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate wide rows, assuming rows with the same key are identical. Only duplicated rows are grouped."""
    dup_keys = (
        aggregate(rows, [key], "count(*) AS copies").filter("copies > 1").select(key)
    )
    return rows.join(dup_keys, key, "left_anti").union(
        rows.join(dup_keys, key, "left_semi").dropDuplicates([key])
    )
