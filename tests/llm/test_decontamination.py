import random
import re
from collections import defaultdict
from hashlib import sha256

import duckdb
import pytest

from orderbarn.llm import queries, queries_sql
from orderbarn.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    measure_contamination,
    remove_passages,
)
from tests.llm.support import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    benchmark,
    documents,
    make_df,
    random_concatenations,
)
from tests.support import assert_same_rows, collect_by_key, rows, table_rows


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def reference_contamination(texts: dict, items: list[tuple], ngram_size: int) -> dict:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        for start in range(
            max(len(words := words_of(text)) - ngram_size, 0) + bool(words)
        ):
            ngram_index[words[start : start + ngram_size]].add(item_id)
    results = {}
    for doc_id, text in texts.items():
        words = words_of(text)
        hit_positions = set()
        matched_items = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_items |= item_ids - {None}
        results[doc_id] = (
            len(words),
            len(hit_positions),
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            sorted(map(str, matched_items)),
        )
    return results


@pytest.mark.parametrize(
    "broadcast_bytes", [100_000, 1500], ids=["one scan", "several scans"]
)
def test_contamination_matches_reference(spark, broadcast_bytes):
    rng = random.Random(3)
    parts = ["a ", "A_", "b.", "c\n", "É ", "é-", "7 ", "🍅"]
    texts = [*random_concatenations(rng, parts, 300, 60), *EDGE_CASE_TEXTS]
    items = [
        *enumerate(random_concatenations(rng, parts, 14, 9)),
        (None, "c c"),
        (3, "b b b"),
        (20, None),
        (21, "?!"),
        (22, "x"),
    ]
    rule = ContaminationRule(window_words=4, broadcast_bytes=broadcast_bytes)
    actual = measure_contamination(
        documents(spark, texts), benchmark(spark, items), rule
    )
    assert collect_by_key(actual.drop("hits")) == reference_contamination(
        dict(enumerate(texts)), items, 4
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [100_000, 120], ids=["one scan", "several scans"]
)
def test_measures_every_row_including_duplicates(spark, broadcast_bytes):
    docs = make_df(
        spark, DOCUMENTS, [(1, "a b c"), (None, "a b c"), (1, "d"), (2, None)] * 3
    )
    actual = measure_contamination(
        docs,
        benchmark(spark, [(7, "a b"), (8, "a")]),
        ContaminationRule(broadcast_bytes=broadcast_bytes),
    )
    contaminated = (3, 2, True, ["7", "8"])
    clean = (0, False, [])
    assert_same_rows(
        actual.drop("hits"),
        [(1, *contaminated), (None, *contaminated), (1, 1, *clean), (2, 0, *clean)] * 3,
    )


def test_drops_documents_at_five_percent_contamination(spark):
    docs = documents(
        spark,
        [
            "the answer " + "x " * 38,
            "the answer " + "x " * 39,
            None,
            "x " * 300_000 + "the answer",
        ],
    )
    assert sorted(
        rows(drop_contaminated(docs, benchmark(spark, [(1, "The answer?")])), "doc_id")
    ) == [(1,), (2,), (3,)]


def test_removes_contaminated_passages(spark):
    docs = documents(spark, ["🍅 One, two three FOUR! five", "one two", None])
    items = [(1, "one two three four")]
    cleaned = remove_passages(
        docs, benchmark(spark, items), ContaminationRule(window_words=3)
    )
    assert collect_by_key(cleaned, "doc_id", "text") == {
        0: "🍅 ! five",
        1: "one two",
        2: None,
    }


def test_empty_benchmark_produces_no_hits(spark):
    assert rows(
        measure_contamination(documents(spark, ["a b"]), benchmark(spark, []))
    ) == [(0, 2, 0, False, [], [])]


def test_report_matches_duckdb_sql(spark, folder):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    expected = connection.sql(queries_sql.BENCHMARK_CONTAMINATION).fetchall()
    assert_same_rows(queries.benchmark_contamination(spark, folder), expected)


def test_full_table_report_matches_reference(spark, folder):
    texts = {row["doc_id"]: row["text"] for row in table_rows(folder, "documents")}
    expected = reference_contamination(
        texts, [tuple(row.values()) for row in table_rows(folder, "benchmark")], 13
    )
    assert collect_by_key(queries.benchmark_contamination(spark, folder)) == {
        doc_id: (
            num_words,
            num_hit_words,
            len(items),
            sha256(",".join(items).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, (num_words, num_hit_words, contaminated, items) in expected.items()
    }
