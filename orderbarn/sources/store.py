"""The order store: plain Parquet directories, plus a versioned commit log that tracks which of them are current.

Plain Parquet supports neither MERGE nor transactions, so every write goes to a new directory, and all directories
written by a job become visible atomically when its commit record is published. A job that fails before committing
changes nothing, and a reader keeps seeing the snapshot that it opened.
"""

import json
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Literal
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderbarn.functions.json_values import UNLIMITED_PARSER_OPTIONS
from orderbarn.operators.deletions import (
    TOMBSTONE_TABLES,
    drop_children,
    drop_deleted,
    unlink_children,
)
from orderbarn.operators.merge import (
    merge_changes_by_aggregation,
    merge_changes,
    with_history,
)
from orderbarn.schemas import ORDER_ITEMS, ORDERS, PARENTS, STORED_TABLES, Table
from orderbarn.session import apply_tuning_defaults
from orderbarn.sources.feeds import conform_to_schema, empty_table, union_feeds
from orderbarn.sources.files import Folder

# Table name -> (foreign key column, parent table, ON DELETE action).
_ON_DELETE = {
    ORDERS.name: (*PARENTS[ORDERS], unlink_children),
    ORDER_ITEMS.name: (*PARENTS[ORDER_ITEMS], drop_children),
}
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    **UNLIMITED_PARSER_OPTIONS,
}
_FEED_TIMESTAMP_COLUMNS = ("captured_at", "requested_at")

UpsertMode = Literal["merge", "amend"]


@dataclass(frozen=True)
class Write:
    """A write to a single table within a commit.

    ``replace`` overwrites the table with ``rows``. ``add`` inserts all rows, and ``append`` only those with a new key.
    The other two modes upsert change rows (see ``operators.merge``): ``merge`` rewrites the table (copy-on-write), while
    ``amend`` writes only the changes, which are merged on read until ``compact`` or a ``merge`` rewrites the table.

    A replaced or merged table must reflect all deletions up to its own commit, since readers no longer apply those.
    ``append``, ``merge`` and ``amend`` evaluate ``rows`` first to skip empty writes, so stage expensive DataFrames.
    """

    mode: Literal["replace", "add", "append"] | UpsertMode
    table: Table
    rows: DataFrame
    # For ``append``: a table with the same keys that is cheaper to scan.
    key_index: Table | None = None


def sorted_replacement(table: Table, df: DataFrame) -> Write:
    """Build a ``replace`` write in the table's sort order (its key by default), so that filters can skip most files."""
    return Write(
        "replace", table, df.orderBy(*dict.fromkeys(table.sorted_by + table.key))
    )


class ConcurrentCommitError(RuntimeError):
    """Raised when another job committed after this one opened the store. Reopen the store and retry the job."""


class Store:
    """A snapshot of the tables under ``root``. It opens at the latest version and advances with its own commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_tuning_defaults(spark)
        self.root = root.rstrip("/")
        self._commits = Folder(spark, f"{self.root}/_commits")
        self.version = self._latest_version()
        self._state = {"tables": {}, "progress": {}}
        if self.version:
            self._state = json.loads(
                self._commits.read_text(_commit_file_name(self.version))
            )

    def has(self, table: Table) -> bool:
        return table.name in self._state["tables"]

    def written_in(self, table: Table) -> int:
        """Return the version that last modified the table, or 0 if it was never written."""
        return self._state["tables"].get(table.name, {}).get("version", 0)

    def progress(self, name: str) -> object:
        """Return the job progress last committed under ``name``, or None."""
        return self._state["progress"].get(name)

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows. A table that was never written is empty."""
        return self.read_for_rewrite(table).selectExpr(*table.columns)

    def read_stored(self) -> dict[Table, DataFrame]:
        """Read the customers, orders and order items tables, in that order."""
        return {table: self.read(table) for table in STORED_TABLES}

    def read_for_rewrite(self, table: Table) -> DataFrame:
        """Read the current rows with their history columns, which a job that replaces the table must preserve."""
        df = self._load(table, "rows")
        if self._folders(table, "changes"):
            return self._after_parent_deletes(
                merge_changes(df, self._load(table, "changes"), table), table
            )
        return self._after_parent_deletes(df, table, since=self._rewritten_in(table))

    def read_versions(self, table: Table) -> DataFrame:
        """Read the base rows and pending changes in one scan, unmerged, for jobs that need only some ids."""
        since = 0 if self._folders(table, "changes") else self._rewritten_in(table)
        return self._after_parent_deletes(
            self._load(table, "rows", "changes"), table, since
        )

    def after_deletes(self, table: Table, changes: DataFrame) -> DataFrame:
        """Apply the recorded deletions of the table and its parent to ``changes``."""
        return self._after_parent_deletes(self._without_deleted(changes, table), table)

    def preview(self, table: Table, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows whose keys appear in ``changes``, before and after a simulated upsert."""
        ids = changes.select(*table.key).distinct()
        base, pending = (
            self._load(table, kind).join(ids, ids.columns, "left_semi")
            for kind in ("rows", "changes")
        )
        deltas = pending, pending.unionByName(self._without_deleted(changes, table))
        before, after = (
            self._after_parent_deletes(
                merge_changes_by_aggregation(base, delta, table), table
            )
            for delta in deltas
        )
        return before, after

    def unknown_rows(self, table: Table, df: DataFrame) -> DataFrame | None:
        """Return the rows of ``df`` whose key is not in the table, or None if ``df`` is empty.

        Duplicates are identical in every column, so the scan is limited to the id and timestamp ranges of ``df``.
        """
        existing = self.read(table)
        columns = [
            name
            for name in (table.key[0], *_FEED_TIMESTAMP_COLUMNS)
            if name in existing.columns
        ]
        range_exprs = {
            name: f"unix_micros({name})" if name in _FEED_TIMESTAMP_COLUMNS else name
            for name in columns
        }
        ranges = df.selectExpr(
            *(f"array(min({expr}), max({expr}))" for expr in range_exprs.values())
        ).first()
        if ranges[0][0] is None:
            return None
        for name, min_max in zip(columns, ranges):
            bounds = [
                (
                    F.timestamp_micros(F.lit(bound))
                    if name in _FEED_TIMESTAMP_COLUMNS
                    else bound
                )
                for bound in min_max
            ]
            existing = existing.filter(F.col(name).between(*bounds))
        return df.join(existing, list(table.key), "left_anti")

    def link(self, exports: Mapping[Table, str]) -> None:
        """Initialize tables from existing Parquet exports without copying them. The exports are never modified."""
        tables = {
            table.name: {"rows": [Folder(self.spark, path).path], "changes": []}
            for table, path in exports.items()
            if not self.has(table)
        }
        self._record(tables, {})

    def commit(
        self, *writes: Write, progress: Mapping[str, object] | None = None
    ) -> bool:
        """Run the writes concurrently, then commit them atomically along with the job's ``progress``.

        Returns whether there was anything to commit.
        """
        return self.commit_as_planned(writes, progress or {})

    def commit_as_planned(
        self, writes: Iterable[Write], progress: Mapping[str, object]
    ) -> bool:
        """Commit writes from a generator. Each write runs while the next is planned, and ``progress`` is read last."""
        futures = {}
        with ThreadPoolExecutor() as pool:
            for write in writes:
                if write.table.name in futures:
                    raise ValueError("A commit takes one write per table.")
                futures[write.table.name] = pool.submit(
                    inheritable_thread_target(self.spark)(self._write), write
                )
        return self._record(
            {
                name: entry
                for name, future in futures.items()
                if (entry := future.result())
            },
            progress,
        )

    def compact(self, *tables: Table) -> None:
        """Rewrite any of the given tables that span multiple directories or may still contain deleted rows."""
        last_delete_version = max(map(self.written_in, TOMBSTONE_TABLES.values()))

        def needs_compaction(table: Table) -> bool:
            is_fragmented = len(self._folders(table, "rows")) > 1 or self._folders(
                table, "changes"
            )
            return bool(is_fragmented) or (
                table.name in TOMBSTONE_TABLES
                and 0 < self.written_in(table) < last_delete_version
            )

        self.commit(
            *(
                sorted_replacement(table, self.read_for_rewrite(table))
                for table in filter(needs_compaction, tables)
            )
        )

    def superseded_folders(self) -> list[str]:
        """List the directories this snapshot does not reference. They can be deleted once no job has the store open."""
        return [
            f"{self.root}/{name}/{folder}"
            for name, entry in self._state["tables"].items()
            for folder in Folder(self.spark, f"{self.root}/{name}").names()
            if folder not in entry["rows"] + entry["changes"]
        ]

    def _folders(self, table: Table, kind: str) -> list[str]:
        return self._state["tables"].get(table.name, {}).get(kind, [])

    def _location(self, table: Table, folder: str) -> str:
        """Resolve a directory's path. Linked exports are recorded by full path, managed directories by name."""
        return folder if "/" in folder else f"{self.root}/{table.name}/{folder}"

    def _load(self, table: Table, *kinds: str) -> DataFrame:
        storage_table = _storage_table(table)
        paths = [
            self._location(table, folder)
            for kind in kinds
            for folder in self._folders(table, kind)
        ]
        if not paths:
            return empty_table(self.spark, storage_table)
        # Spark's partition discovery supports only one root path at a time.
        roots = paths if table.partitioned_by else [paths]
        dfs = (
            self.spark.read.load(
                root, table.file_format, storage_table.schema, **_format_options(table)
            )
            for root in roots
        )
        return self._without_deleted(
            union_feeds(*dfs), table, since=self._rewritten_in(table)
        )

    def _rewritten_in(self, table: Table) -> int:
        """Return the version that wrote the table's oldest directory, or 0 for a linked export."""
        oldest = next(iter(self._folders(table, "rows")), "/")
        return 0 if "/" in oldest else int(oldest.partition("-")[0])

    def _without_deleted(
        self, df: DataFrame, table: Table, since: int = 0
    ) -> DataFrame:
        tombstones = TOMBSTONE_TABLES.get(table.name)
        return (
            drop_deleted(df, self.read(tombstones))
            if tombstones and self.written_in(tombstones) > since
            else df
        )

    def _after_parent_deletes(
        self, df: DataFrame, table: Table, since: int = 0
    ) -> DataFrame:
        if table.name not in _ON_DELETE:
            return df
        foreign_key, parent, on_delete = _ON_DELETE[table.name]
        tombstones = TOMBSTONE_TABLES[parent.name]
        return (
            on_delete(df, self.read(tombstones), foreign_key)
            if self.written_in(tombstones) > since
            else df
        )

    def _write(self, write: Write) -> dict[str, list[str]] | None:
        """Write a new directory and return the table's entry for the next commit record, or None for an empty batch."""
        table = write.table
        base_dirs = self._folders(write.table, "rows")
        change_dirs = self._folders(write.table, "changes")
        if write.mode == "replace":
            return {"rows": [self._save(table, write.rows)], "changes": []}
        if write.mode in ("add", "append"):
            df = self._new_rows(write) if write.mode == "append" else write.rows
            return (
                None
                if df is None
                else {
                    "rows": [*base_dirs, self._save(table, df)],
                    "changes": change_dirs,
                }
            )
        if write.rows.isEmpty():
            return None
        changes = self._without_deleted(write.rows, table)
        if write.mode == "amend":
            return {
                "rows": base_dirs,
                "changes": [*change_dirs, self._save(table, changes)],
            }
        merged = merge_changes(
            self._load(table, "rows"),
            self._load(table, "changes").unionByName(changes),
            table,
        )
        return {
            "rows": [self._save(table, self._after_parent_deletes(merged, table))],
            "changes": [],
        }

    def _new_rows(self, write: Write) -> DataFrame | None:
        new_rows = self.unknown_rows(write.key_index or write.table, write.rows)
        partition_columns = write.table.partitioned_by
        if new_rows is None:
            return None
        new_rows = self._after_parent_deletes(
            conform_to_schema(new_rows, _storage_table(write.table)), write.table
        )
        return (
            new_rows.hint("rebalance", *partition_columns)
            if partition_columns
            else new_rows
        )

    def _save(self, table: Table, df: DataFrame) -> str:
        folder = f"{self.version + 1:08d}-{uuid4().hex}"
        conform_to_schema(df, _storage_table(table)).write.save(
            self._location(table, folder),
            table.file_format,
            partitionBy=list(table.partitioned_by),
            **_format_options(table),
        )
        return folder

    def _record(
        self, entries: Mapping[str, dict], progress: Mapping[str, object]
    ) -> bool:
        tables = {
            name: {**entry, "version": self.version + 1}
            for name, entry in entries.items()
        }
        state = {
            "tables": {**self._state["tables"], **tables},
            "progress": {**self._state["progress"], **progress},
        }
        if state == self._state:
            return False
        try:
            self._commits.publish_text(
                _commit_file_name(self.version + 1), json.dumps(state, indent=1)
            )
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"{self.root} has moved past version {self.version}."
            ) from exc
        self.version, self._state = self.version + 1, state
        return True

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so the log need not be listed."""
        version, step = 0, 1
        while step:
            if self._commits.has(_commit_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _commit_file_name(version: int) -> str:
    return f"{version:08d}.json"


def _storage_table(table: Table) -> Table:
    return with_history(table) if table.takes_upserts else table


def _format_options(table: Table) -> dict[str, str]:
    return _JSON_OPTIONS if table.file_format == "json" else {}
