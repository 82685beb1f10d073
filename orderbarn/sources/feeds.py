"""Readers for captured pages, API responses, write batches and exported tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderbarn.schemas import ORDER_DOCUMENTS, Table
from orderbarn.session import apply_tuning_defaults


def read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet files with the table's declared schema, filling missing columns with null."""
    return apply_tuning_defaults(spark).read.schema(table.schema).parquet(path)


def read_stream(
    spark: SparkSession, path: str, table: Table, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory, reading at most ``max_files`` per micro-batch."""
    reader = apply_tuning_defaults(spark).readStream.schema(table.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def read_captured_files(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read raw UTF-8 files, each containing one page or response, as rows of a page or document feed.

    The ID is a hash of the file's path and modification time. The path also provides the URL, the file name the
    order key, and the modification time the capture timestamp. Use ``with_job_metadata`` to add the remaining
    envelope columns.
    """
    files = (
        apply_tuning_defaults(spark)
        .read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
    )
    content_expr = "make_valid_utf8(CAST(content AS string))"
    if table is ORDER_DOCUMENTS:
        columns = [
            "regexp_extract(path, '([^/.]*)[^/]*$', 1) AS order_key",
            f"{content_expr} AS raw",
        ]
    else:
        columns = ["path AS target_url", "path AS url", f"{content_expr} AS html"]
    id_expr = f"xxhash64(path, modificationTime) AS {table.key[0]}"
    return conform_to_schema(
        files.selectExpr(id_expr, *columns, "modificationTime AS captured_at"), table
    )


def with_job_metadata(
    df: DataFrame,
    platform: str | None = None,
    user_id: str | None = None,
    job_id: str | None = None,
) -> DataFrame:
    """Add job metadata columns to captures. Non-empty arguments override existing column values."""
    metadata = {"platform": platform, "user_id": user_id, "job_id": job_id}
    return df.withColumns(
        {
            name: F.lit(value or None).cast("string")
            for name, value in metadata.items()
            if value or name not in df.columns
        }
    )


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Union feeds from multiple platforms or runs by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), feeds
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the columns of ``df`` to match the table's schema, filling missing columns with null."""
    input_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in input_cols else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in table.columns.items()
        )
    )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    return conform_to_schema(spark.sql("SELECT 1 LIMIT 0"), table)
