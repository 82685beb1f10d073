"""Test byte-level BPE against tiktoken as the reference implementation."""

import random
import struct
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from orderbarn.llm import byte_pairs, queries
from orderbarn.llm.byte_pair_merges import Merges
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_df, random_concatenations
from tests.support import collect_by_key, rows, table_rows

BYTES = [bytes([byte]) for byte in range(256)]
# The pre-tokenisation regex published with the vocabulary.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.load_ranks()


def build_tiktoken_encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_matches_tiktoken(spark, texts, ranks, **options):
    encoded = byte_pairs.encode(documents(spark, texts), ranks, **options)
    actual = collect_by_key(
        encoded.select(
            "doc_id", "ids", byte_pairs.decode(F.col("ids"), ranks).alias("bytes")
        )
    )
    encode = build_tiktoken_encoding(ranks).encode_ordinary
    assert actual == {
        doc_id: (encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("dictionary_words", [0, 20, byte_pairs.MAX_DICTIONARY_WORDS])
def test_token_ids_are_independent_of_dictionary_size(
    spark, settings, ranks, dictionary_words
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    parts = [
        *"a'sé1٣ \n\t\r\x1c\x85\xa0　.-日🍅́",
        "'ll",
        "'S",
        "the",
        "  ",
        "<|endoftext|>",
    ]
    # A letter and a digit added after Unicode 13.
    parts += ["\U00031350", "\U00011f50"]
    texts = [*EDGE_CASE_TEXTS, *random_concatenations(random.Random(1), parts, 300, 30)]
    assert_matches_tiktoken(spark, texts, ranks, dictionary_words=dictionary_words)


def test_very_long_words_match_tiktoken(spark, ranks):
    rng = random.Random(2)
    words = [
        "".join(rng.choices(letters, k=20_000))
        for letters in ("etaoinshr", "ab", "日本語の", "0123456789")
    ]
    lengths = range(125, 275)
    texts = [
        *words,
        " " * 30_001 + "x",
        "=" * 9_999,
        *(words[0][:length] for length in lengths),
    ]
    assert_matches_tiktoken(spark, texts, ranks)


def test_merges_propagate_across_window_boundaries(spark):
    # Each adjacent pair has a lower rank than the one to its left, so the last letter determines how the first is merged.
    word = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    pairs = [
        word[offset : offset + 2].encode() for offset in reversed(range(len(word) - 1))
    ]
    chained_ranks = {token: rank for rank, token in enumerate(BYTES + pairs)}
    assert_matches_tiktoken(
        spark, [word[:length] for length in range(1, 53)], chained_ranks
    )


def test_supports_ranks_out_of_training_order(spark):
    rng = random.Random(3)
    tokens = [
        bytes(letters)
        for length in (2, 3, 4)
        for letters in product(b"abc", repeat=length)
    ]
    shuffled_ranks = {
        token: rank for rank, token in enumerate(BYTES + rng.sample(tokens, 70))
    }
    texts = [
        *(token.decode() for token in tokens),
        *random_concatenations(rng, [*"abc"], 200, 90),
    ]
    assert_matches_tiktoken(spark, texts, shuffled_ranks)


@pytest.mark.parametrize(
    "tokens", [{}, {b"ab": 300, b"abc": 70_000, b"cab": 511, b"xyz": 512}]
)
def test_supports_vocabulary_with_no_merges_or_with_rank_gaps_and_unreachable_token(
    spark, tokens
):
    vocabulary = {token: rank for rank, token in enumerate(reversed(BYTES))} | tokens
    assert_matches_tiktoken(
        spark, ["xyz", "xyzabcab", "a cab", "é"], vocabulary, dictionary_words=0
    )


def test_encodes_batch_of_empty_and_null_texts(spark):
    assert_matches_tiktoken(
        spark, ["", None, ""], {token: rank for rank, token in enumerate(BYTES)}
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_handles_empty_input_and_duplicate_rows_with_column_name_collisions(
    spark, copies
):
    columns = {
        "doc_id": pa.int64(),
        **dict.fromkeys(("text", "doc", "runs", "word", "ids"), pa.string()),
    }
    docs = make_df(spark, columns, [(None, "hi", "d", "r", "w", "old")] * copies)
    encoded = byte_pairs.encode(docs, {token: rank for rank, token in enumerate(BYTES)})
    assert encoded.columns == [*columns, "packed_ids"]
    expected = (None, "hi", "d", "r", "w", [*b"hi"], struct.pack("<2I", *b"hi"))
    assert rows(encoded.filter("size(ids) = 2")) == [expected] * copies


def test_rejects_ranks_above_limit():
    with pytest.raises(ValueError, match="Ranks must lie below"):
        Merges({token: 2**21 + rank for rank, token in enumerate(BYTES)})


def test_decode_handles_null_empty_and_invalid_ids(spark, ranks):
    input_rows = [
        (0, None),
        (1, []),
        (2, [ranks[b"a"], None, -1, 10**6]),
        (3, [ranks[b"\xff"]]),
    ]
    ids = make_df(spark, {"key": pa.int32(), "ids": pa.list_(pa.int32())}, input_rows)
    decoded = collect_by_key(
        ids.select("key", byte_pairs.decode(F.col("ids"), ranks).alias("bytes"))
    )
    assert decoded == {0: b"", 1: b"", 2: "a���".encode(), 3: b"\xff"}


def test_rejects_vocabulary_missing_byte_tokens(tmp_path):
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every single byte"):
        byte_pairs.load_ranks(str(tmp_path / "short.tiktoken"))


def test_full_table_matches_tiktoken(spark, folder, ranks):
    encode = build_tiktoken_encoding(ranks).encode_ordinary

    def build_expected_row(row: dict) -> tuple:
        text = row["text"] or ""
        ids = encode(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            row["doc_id"],
            len(ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = sorted(map(build_expected_row, table_rows(folder, "documents")))
    assert sorted(rows(queries.document_byte_pairs(spark, folder))) == expected
