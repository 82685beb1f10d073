"""Run one corpus operator over a folder of tables, and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderbarn.llm import queries
from orderbarn.session import build_session

JOBS = {
    "personal-data": queries.personal_data_spans,
    "neighbours": queries.nearest_embeddings,
    "languages": queries.document_languages,
    "urls": queries.url_verdicts,
    "quality": queries.quality_scores,
    "toxicity": queries.toxicity_scores,
    "near-duplicates": queries.near_duplicate_groups,
    "contamination": queries.benchmark_contamination,
    "pieces": queries.document_pieces,
    "secrets": queries.secret_spans,
    "whitening": queries.whitened_embeddings,
    "byte-pairs": queries.document_byte_pairs,
    "prefixes": queries.conversation_prefixes,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(prog="orderbarn.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--tables", required=True, help="folder with one <name>.parquet per table"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](spark or build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
