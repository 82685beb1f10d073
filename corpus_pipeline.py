"""Preprocessing pipeline that converts raw documents into training tokens.

The pipeline removes toxic documents, then near duplicates, then documents contaminated with benchmark text. It masks
personal data and secrets in the remaining documents and tokenises the result. Every stage takes
``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. All stages
except the last preserve their input columns, regardless of column names.

Every stage processes texts of any length without truncation, accepts nulls in any column, and returns an empty
DataFrame for empty input. Duplicate rows are processed identically and preserved, except by the deduplication stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderbarn.llm import (
    decontamination,
    personal_data,
    pieces,
    queries,
    secrets,
    simhash,
    toxicity,
)
from orderbarn.llm.corpus import read_corpus_table, read_documents
from orderbarn.session import build_session
from orderbarn.sources.files import RollingCheckpoint


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model trained on the ``labels`` table. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, queries.build_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group. All null and blank texts form one group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are benchmark text. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data, terms that disclose it, and secrets. Recompute ``n_chars`` if present; preserve nulls."""
    masked = personal_data.sanitise(docs, secret_rules=secrets.RULES)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece ``ids`` and ``n_tokens``, overwriting any columns with those names.

    Null and empty texts produce no token ids.
    """
    encoded = pieces.encode(docs, pieces.load_vocabulary())
    return encoded.drop("text").withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing the output between stages."""
    docs = read_documents(spark, sf_dir)
    checkpoint = RollingCheckpoint()
    *cleaning_stages, (_, final_stage_fn) = STAGES
    for _, stage_fn in cleaning_stages:
        docs = checkpoint.stage(stage_fn(spark, docs, sf_dir))
    return final_stage_fn(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn a folder's documents into training tokens."
    )
    parser.add_argument(
        "--tables", required=True, help="folder with one <name>.parquet per table"
    )
    parser.add_argument("--output", required=True, help="new folder for the tokens")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)
