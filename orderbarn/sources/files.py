"""Hadoop file system utilities and scratch space in the cluster's shared checkpoint directory."""

import os
import tempfile
from contextlib import ExitStack, closing
from typing import Self
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """Reads and writes small files in a directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._file_system.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        if not self._file_system.exists(self._path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def size(self) -> int:
        return self._file_system.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically. If several writers use the same name, all but one get FileExistsError.

        On object stores, an exclusive create provides both guarantees. Other file systems would expose a partial
        write, so a temporary file is written first and then committed with an operation that never overwrites:
        a hard link or an HDFS rename.
        """
        scheme = self._file_system.getUri().getScheme()
        target_path = self._new_path(self._path, name)
        write_path = (
            self._new_path(self._path, f".{uuid4().hex}")
            if scheme in ("file", "hdfs", "viewfs")
            else target_path
        )
        try:
            with closing(self._file_system.create(write_path, False)) as stream:
                stream.write(text.encode())
        except Py4JJavaError as error:
            if self.has(name):
                raise FileExistsError(f"{self.path}/{name}") from error
            raise
        if scheme == "file":
            try:
                os.link(write_path.toUri().getPath(), target_path.toUri().getPath())
            finally:
                self._file_system.delete(write_path, False)
        elif write_path is not target_path and not self._file_system.rename(
            write_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as ``spark.checkpoint.dir`` names it."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="orderbarn-"))
    return context.getCheckpointDir()


class ScratchDir(Folder):
    """A uniquely named temporary directory for intermediate tables.

    It is deleted on exiting a ``with`` block, or otherwise at application shutdown. These are the only
    tables this library ever deletes.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{get_checkpoint_dir(spark)}/orderbarn-{uuid4().hex}")
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to Parquet and return a DataFrame that reads the result.

        The staged table survives executor loss, allows column pruning downstream, and gives Spark accurate
        size statistics for join planning.
        """
        path = f"{self.path}/{uuid4().hex}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with ``ScratchDir.stage``, keeping the files until shutdown for lazily evaluated results."""
    return ScratchDir(rows.sparkSession).stage(rows)


class RollingCheckpoint:
    """Stages successive versions of a table, deleting each version once the next is written."""

    def __init__(self) -> None:
        self._previous = ExitStack()

    def stage(self, rows: DataFrame) -> DataFrame:
        scratch = ScratchDir(rows.sparkSession)
        staged = scratch.stage(rows)
        self._previous.close()
        self._previous.enter_context(scratch)
        return staged
