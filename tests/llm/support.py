"""Helpers for building small test corpora. All texts, people and addresses are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "!?",
    "\0",
    "\ufeffİstanbul ΟΔΟΣ 🍅 𝒳 日本語",
    "a" * 50_000,
]


def make_df(spark, schema: pa.Schema | dict, rows: Iterable[tuple]):
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    schema = pa.schema(schema)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(2)


def documents(spark, texts: Iterable[str | None]):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, DOCUMENTS, enumerate(texts))


def labels(spark, values: Iterable[int | None]):
    return make_df(
        spark, {"doc_id": pa.int64(), "label": pa.int32()}, enumerate(values)
    )


def benchmark(spark, items: Iterable[tuple[int | None, str | None]]):
    return make_df(spark, {"item_id": pa.int64(), "text": pa.string()}, items)


def random_prose(
    rng: random.Random,
    num_words: int,
    syllables: str = "ka ri mo ta ne su lo wi be da fu gi",
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def random_concatenations(
    rng: random.Random, parts: list[str], texts: int, max_parts: int
) -> list[str]:
    """Generate ``texts`` strings, each joining up to ``max_parts`` randomly chosen parts without a separator."""
    return [
        "".join(rng.choices(parts, k=rng.randint(1, max_parts))) for _ in range(texts)
    ]


def collect_spans(spans_by_doc: dict[int, list[dict]]) -> dict[int, list[tuple]]:
    """Return each document's spans as (kind, start, end) tuples."""
    return {
        doc_id: [(span["kind"], span["start"], span["end"]) for span in spans]
        for doc_id, spans in spans_by_doc.items()
    }
