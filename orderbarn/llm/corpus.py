"""Helpers for reading corpus tables and preserving a document's input columns through an operator."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderbarn.functions.arrays import bind
from orderbarn.session import apply_tuning_defaults
from orderbarn.sources.files import Folder, stage

# Treat null text as empty and replace invalid UTF-8 with U+FFFD.
TEXT = "make_valid_utf8(coalesce(text, ''))"
PACKED_TEXT = "make_valid_utf8(coalesce(doc.text, ''))"
# Key for joining results back to documents. Unlike the id alone, it handles null ids and ids shared by several texts.
DOCUMENT_KEY = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text))"

_BYTES_PER_CORE = 8 << 20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return apply_tuning_defaults(spark).read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to give each core an input split."""
    docs = read_corpus_table(spark, folder, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    table_dir = Folder(spark, f"{folder}/documents.parquet")
    is_small = (
        len(docs.inputFiles()) < num_cores
        and table_dir.size() < num_cores * _BYTES_PER_CORE
    )
    return docs.repartition(num_cores) if is_small else docs


def ascii_lower(text: str) -> str:
    """Build SQL that lowercases only A-Z. ASCII text uses ``lower``, which is much faster than ``translate``."""
    translate_expr = f"translate(cased, '{ascii_uppercase}', '{ascii_lowercase}')"
    return bind(
        "cased",
        text,
        f"IF(octet_length(cased) = length(cased), lower(cased), {translate_expr})",
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once, even if downstream filters reference them."""
    fields = F.inline(F.array(struct_col))
    passthrough_cols = df.drop(*df.select(fields).columns).columns
    return df.select(*map(_quote_identifier, passthrough_cols), fields)


def pack(docs: DataFrame, *columns: str) -> DataFrame:
    """Nest the input columns in a ``doc`` struct to avoid name collisions with intermediate columns."""
    return docs.selectExpr("struct(*) AS doc", *columns)


def unpack(df: DataFrame, **columns: str) -> DataFrame:
    """Flatten the ``doc`` struct created by ``pack``, adding or replacing ``columns``."""
    doc = F.col("doc")
    for name, expression in columns.items():
        doc = doc.withField(name, F.expr(expression))
    return df.select(doc.alias("doc")).select("doc.*")


def deterministic_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the smallest hash of ``key``. The sample is stable across runs and partitioning."""
    hash_expr = f"shiftrightunsigned(xxhash64({key}), 1)"
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(f"{hash_expr} / {2**63} <= {fraction}")
        .orderBy(F.expr(hash_expr))
        .limit(size)
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Join up to ``max_examples`` sampled labels to ``docs`` and return distinct ``(doc_id, text, label)`` rows.

    ``labels`` has ``doc_id`` and ``label`` columns. Rows with a null id or a label other than 0 or 1 are ignored.
    """
    valid_labels = labels.selectExpr("doc_id", "int(label) AS label").filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    sample = F.broadcast(deterministic_sample(valid_labels, "doc_id", max_examples))
    return stage(
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .withColumn("text", F.expr(TEXT))
        .distinct()
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
