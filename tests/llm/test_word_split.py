"""Test that batch word splitting produces the same words as the split regex."""

import random
from itertools import product

import pyarrow as pa
import pytest
import regex

from orderbarn.llm import byte_pairs
from orderbarn.llm.word_split import SPLIT_PATTERN, build_splitter
from tests.llm.support import documents
from tests.support import collect_by_key

TEXT_FRAGMENTS = [
    *"''''   \n\tstrevmldS1.\0\x1c\x85\xa0　​́é語²😀𝐀",
    "'ll",
    "'re",
    "'ve",
]


@pytest.fixture(scope="module")
def words_of(spark):
    return build_splitter(spark, "text").words_of


def random_texts(count: int) -> list[str]:
    rng = random.Random(12)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(count)
    ]


def test_splitter_matches_regex_on_short_and_random_texts(words_of):
    short_texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("' \nsl1.", repeat=length)
    ]
    texts = short_texts + random_texts(30_000)
    assert words_of(pa.array(texts)).to_pylist() == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


@pytest.mark.parametrize(
    "texts",
    [[], [""], ["", ""], ["a'", "s"], ["'l", "l"], ["  ", "a"], ["x" * 10**6, ""]],
)
def test_words_do_not_cross_row_boundaries_in_sliced_batch(words_of, texts):
    batch = pa.array(["before", *texts, "s after"])[1:-1]
    assert words_of(batch).to_pylist() == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


def test_spark_regex_fallback_gives_same_token_ids_for_equivalent_pattern(spark):
    docs_df = documents(spark, [None, *random_texts(2000)])
    ranks = byte_pairs.load_ranks()
    default_df, fallback_df = (
        byte_pairs.encode(docs_df, ranks, pattern)
        for pattern in (SPLIT_PATTERN, f"(?:{SPLIT_PATTERN})")
    )
    assert collect_by_key(default_df, "doc_id", "ids") == collect_by_key(
        fallback_df, "doc_id", "ids"
    )
