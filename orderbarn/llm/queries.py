"""Queries that run each corpus operator over a folder of tables and return results that are comparable across runs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderbarn.functions.text import literals
from orderbarn.llm import (
    byte_pairs,
    decontamination,
    languages,
    neighbours,
    personal_data,
    pieces,
    prefix_trie,
    quality,
    secrets,
    simhash,
    toxicity,
    url_filter,
    whitening,
)
from orderbarn.llm.corpus import read_corpus_table, read_documents
from orderbarn.llm.spans import format_spans

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
QUALITY_THRESHOLD = 0.3
# Holdout sets: these documents' languages and labels are excluded from training so they can be used to measure accuracy.
_IN_HOLDOUT_FIFTH = "crc32(string(doc_id)) % 5 = 0"
_IN_HOLDOUT_QUARTER = "crc32(string(doc_id)) % 4 = 2"


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count the email addresses, IP addresses, card numbers and phone numbers per document, and list all spans to mask."""
    return _build_span_report(
        personal_data.find_personal_data(_read_texts(spark, folder)),
        personal_data.PATTERNS,
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest cosine neighbours of each embedding whose id is divisible by 50, excluding itself."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 50 = 0"), k=5
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not ``held_out``."""
    docs = read_documents(spark, folder)
    model = languages.train_language_model(docs.filter(f"NOT {_IN_HOLDOUT_FIFTH}"))
    predictions = languages.identify_languages(docs, model)
    return predictions.selectExpr(
        "doc_id", f"{_IN_HOLDOUT_FIFTH} AS held_out", "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page. Pages that match no rule are allowed."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(
        pages, url_filter.create_rules_df(spark, URL_RULES)
    ).drop("url")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on the labels that are not ``held_out``."""
    docs = _read_texts(spark, folder)
    model = quality.train_quality_model(
        docs, _read_training_labels(spark, folder, "quality", _IN_HOLDOUT_FIFTH)
    )
    return _build_score_report(
        quality.score_quality(docs, model), _IN_HOLDOUT_FIFTH, QUALITY_THRESHOLD
    )


def build_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's documents and labels, excluding the 25% holdout set."""
    return toxicity.train_toxicity_model(
        _read_texts(spark, folder),
        _read_training_labels(spark, folder, "toxic", _IN_HOLDOUT_QUARTER),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on the labels that are not ``held_out``."""
    scored = toxicity.score_toxicity(
        _read_texts(spark, folder), build_toxicity_model(spark, folder)
    )
    return _build_score_report(scored, _IN_HOLDOUT_QUARTER, toxicity.THRESHOLD)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and the minimum id in its connected component.

    Two documents are linked if the Hamming distance between their fingerprints is at most 2.
    """
    groups = simhash.group_near_duplicates(_read_texts(spark, folder))
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, report the matched items, and flag overlap >= 5%."""
    overlap = decontamination.measure_contamination(
        _read_texts(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )
    item_exprs = (
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
    )
    return overlap.selectExpr("doc_id", "n_words", "n_hit", *item_exprs, "contaminated")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = pieces.encode_verified(
        _read_texts(spark, folder), pieces.load_vocabulary()
    )
    return encoded.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "round_trip"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count the secret assignments, access keys and long hex strings per document, and list the spans of all rules."""
    return _build_span_report(
        secrets.find_secrets(_read_texts(spark, folder)),
        [rule.kind for rule in secrets.GENERIC_RULES],
    )


def whitened_embeddings(
    spark: SparkSession, folder: str, components: int | None = None
) -> DataFrame:
    """Project each embedding onto the principal components of the full table, scaled to unit variance."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return whitening.whiten(
        vectors, whitening.fit_whitening(vectors, components)
    ).select("vec_id", "whitened")


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and of the decoded text."""
    ranks, ids = byte_pairs.load_ranks(), F.col("ids")
    return byte_pairs.encode(_read_texts(spark, folder), ranks).select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(ids, ranks), 256).alias("decoded_sha256"),
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every conversation prefix, with the number of conversations sharing it and the bytes that sharing saves."""
    return prefix_trie.describe_nodes(
        prefix_trie.build_trie(read_corpus_table(spark, folder, "conversations"))
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_documents(spark, folder).select("doc_id", "text")


def _read_training_labels(
    spark: SparkSession, folder: str, label_column: str, holdout_expr: str
) -> DataFrame:
    labels = read_corpus_table(spark, folder, "labels")
    return labels.filter(f"NOT {holdout_expr}").selectExpr(
        "doc_id", f"{label_column} AS label"
    )


def _build_score_report(
    scored: DataFrame, holdout_expr: str, threshold: float
) -> DataFrame:
    return scored.selectExpr(
        "doc_id",
        f"{holdout_expr} AS held_out",
        "score",
        f"int(score >= {threshold}) AS predicted",
    )


def _build_span_report(docs_with_spans: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Return counts and a digest for the spans of the given kinds, along with the list of all spans."""
    count_exprs = (
        f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in kinds
    )
    base_spans = format_spans(
        f"filter(spans, span -> span.kind IN ({literals(kinds)}))"
    )
    span_exprs = (
        f"sha2({base_spans}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )
    return docs_with_spans.selectExpr("doc_id", *count_exprs, *span_exprs)
