"""Detect and remove benchmark contamination in training documents, using only Spark SQL expressions.

The windows (word n-grams) of all benchmark items are hashed and broadcast. Document windows are matched with a
broadcast hash join and each hit is verified word for word, so no text is shuffled. If the benchmark windows exceed
the broadcast limit, they are split into buckets and the documents are scanned once per bucket.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbarn.functions.arrays import bind
from orderbarn.functions.text import literal
from orderbarn.llm.corpus import (
    DOCUMENT_KEY,
    PACKED_TEXT,
    TEXT,
    ascii_lower,
    pack,
    unpack,
)
from orderbarn.llm.spans import find_spans, replace_spans
from orderbarn.operators.frames import (
    aggregate,
    broadcast_if_small,
    compute_once,
    join_aggregate,
)
from orderbarn.sources.files import stage

# A word is a sequence of characters other than ASCII punctuation, whitespace and control characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORDS = f"regexp_extract_all({ascii_lower(TEXT)}, {literal(_WORD)}, 0)"
_WINDOW_ID = "unhex(left(sha2(array_join(phrase, ' '), 256), 32)) AS window_id"


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for detecting contamination by n-gram overlap.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter.
    A document is contaminated if matching windows cover at least ``1 / one_word_in`` of its words.
    ``broadcast_bytes`` is the approximate size limit for each broadcast of windows; it does not affect the result.
    """

    window_words: int = 13
    one_word_in: int = 20
    broadcast_bytes: int = 128 << 20


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, ``items`` and ``hits`` for each document.

    ``benchmark`` has ``item_id`` and ``text`` columns. ``items`` holds the matched item ids, sorted as strings; an item
    with a null id can match but is not listed. ``hits`` holds word index ranges. Null and empty texts in either input
    have no words, and an empty benchmark matches nothing. Texts are scanned in full regardless of length. Each input
    row produces one output row, even if rows or ids are duplicated or null. Other columns are ignored, and empty input
    produces empty output.
    """
    probes = stage(_probe_documents(docs, benchmark, rule))
    metrics = join_aggregate(
        probes.filter("is_first").select("key", "n_words"),
        _summarise_hits(probes, rule),
        ["key"],
    )
    matched_windows = (
        probes.filter("hit IS NOT NULL").select("key", "window_id").distinct()
    )
    item_windows = (
        _extract_item_windows(benchmark, rule.window_words)
        .selectExpr("item", _WINDOW_ID)
        .distinct()
    )
    matched_items = join_aggregate(
        matched_windows, item_windows, ["window_id"], "inner"
    )
    metrics = join_aggregate(
        metrics,
        aggregate(matched_items, ["key"], "sort_array(collect_set(item)) AS items"),
        ["key"],
    )
    defaults = {
        "n_hit": "0L",
        "contaminated": "false",
        "items": "array()",
        "hits": "array()",
    }
    metric_exprs = (
        f"nvl({name}, {value}) AS {name}" for name, value in defaults.items()
    )
    return metrics.selectExpr("key.doc_id", "n_words", *metric_exprs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` flags. The rest are unchanged, including null texts and duplicates."""
    flagged_keys = stage(
        _summarise_hits(_probe_documents(docs, benchmark, rule), rule)
        .filter("contaminated")
        .select("key")
    )
    return unpack(
        pack(docs, f"{DOCUMENT_KEY} AS key").join(
            broadcast_if_small(flagged_keys), "key", "left_anti"
        )
    )


def remove_passages(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Remove every benchmark window match from ``text``, keeping all rows. Texts without a hit are unchanged."""
    doc_hits = stage(
        _summarise_hits(_probe_documents(docs, benchmark, rule), rule).select(
            "key", "hits"
        )
    )
    joined = join_aggregate(pack(docs, f"{DOCUMENT_KEY} AS key"), doc_hits, ["key"])
    passage = (
        "named_struct('start', words[hit.start].start, 'end', words[hit.end - 1].end)"
    )
    passages = bind(
        "words", find_spans("body", _WORD, "word"), f"transform(hits, hit -> {passage})"
    )
    cleaned_text = bind("passages", passages, replace_spans("body", "passages", "''"))
    return unpack(
        joined,
        text=f"IF(hits IS NULL, doc.text, {bind('body', PACKED_TEXT, cleaned_text)})",
    )


def _probe_documents(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row per verified ``hit``. Each document has exactly one ``is_first`` row, whose hit may be null."""
    windows = stage(_build_distinct_windows(benchmark, rule.window_words))
    size_expr = (
        "aggregate(phrase, 96, (bytes, part) -> bytes + 16 + octet_length(part))"
    )
    bytes_by_length = dict(
        aggregate(windows, ["size(phrase)"], f"sum({size_expr})").collect()
    )
    lengths = sorted(bytes_by_length) or [rule.window_words]
    num_buckets = ceil(sum(bytes_by_length.values()) / rule.broadcast_bytes)
    if num_buckets <= 1:
        return _scan_for_hits(docs, windows, lengths)
    buckets = (
        windows.filter(f"pmod(digest, {num_buckets}) = {bucket_id}")
        for bucket_id in range(num_buckets)
    )
    first, *others = (
        stage(_scan_for_hits(docs, bucket, lengths)) for bucket in buckets
    )
    return reduce(
        DataFrame.union,
        (df.withColumn("is_first", F.lit(False)) for df in others),
        first,
    )


def _summarise_hits(probes: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Aggregate contamination metrics by ``key`` for documents with at least one hit."""
    doc_hits = aggregate(
        probes.filter("hit IS NOT NULL"),
        ["key", "n_words"],
        "sort_array(collect_set(hit)) AS hits",
    )
    hit_positions = "array_distinct(flatten(transform(hits, hit -> sequence(hit.start, hit.end - 1))))"
    hit_counts = doc_hits.selectExpr("*", f"bigint(size({hit_positions})) AS n_hit")
    return hit_counts.selectExpr(
        "key", "n_hit", "hits", f"{rule.one_word_in} * n_hit >= n_words AS contaminated"
    )


def _extract_item_windows(benchmark: DataFrame, length: int) -> DataFrame:
    items = benchmark.selectExpr(
        "string(item_id) AS item", f"{_WORDS} AS words"
    ).filter("size(words) > 0")
    phrases = f"transform(sequence(0, greatest(size(words) - {length}, 0)), start -> slice(words, start + 1, {length}))"
    return items.selectExpr("item", f"explode({phrases}) AS phrase")


def _build_distinct_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Return each distinct window's ``phrase``, ``digest`` and ``window_id``. Hits store this id instead of item ids."""
    windows = _extract_item_windows(benchmark, length).select("phrase").distinct()
    return windows.selectExpr(
        "phrase",
        _WINDOW_ID,
        "xxhash64(transform(phrase, word -> xxhash64(word))) AS digest",
    )


def _scan_for_hits(
    docs: DataFrame, windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return one row per verified hit, keeping each document's first window even if unmatched so no document is lost.

    Codegen fuses the two explodes and the join into one loop that references a document's arrays without copying them.
    """
    words = compute_once(
        docs.selectExpr(f"{DOCUMENT_KEY} AS key", "text"), words=_WORDS
    )
    hashed = words.selectExpr(
        "key", "words", "transform(words, word -> xxhash64(word)) AS hashes"
    )
    with_lengths = hashed.withColumn("length", F.explode(F.lit(lengths)))
    probes = with_lengths.selectExpr(
        "*", "explode(sequence(0, greatest(size(words) - length, 0))) AS start"
    )
    is_hit = "xxhash64(slice(hashes, start + 1, length)) = digest AND slice(words, start + 1, size(phrase)) = phrase"
    joined = probes.join(F.broadcast(windows), F.expr(is_hit), "left").filter(
        "start = 0 OR phrase IS NOT NULL"
    )
    hit = "IF(phrase IS NULL, NULL, named_struct('start', start, 'end', start + size(phrase)))"
    is_first = f"start = 0 AND length = {lengths[0]} AS is_first"
    return joined.selectExpr(
        "key", "bigint(size(words)) AS n_words", f"{hit} AS hit", "window_id", is_first
    )
