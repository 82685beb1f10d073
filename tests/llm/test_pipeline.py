"""End-to-end tests for the corpus pipeline. The insults, email addresses and password are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderbarn.llm.pieces import decode, load_vocabulary
from orderbarn.operators.frames import broadcast_if_small
from tests.llm.support import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    benchmark,
    make_df,
    random_prose,
)
from tests.support import assert_same_rows, collect_by_key, rows


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_tables(
        doc_rows: list[tuple],
        benchmark_rows: list[tuple],
        toxicity_labels: dict[int, int] | None = None,
    ) -> str:
        tables = {
            "documents": make_df(spark, DOCUMENTS, doc_rows).selectExpr(
                "*", "'own' AS score", "'own' AS spans"
            ),
            "benchmark": benchmark(spark, benchmark_rows),
            "labels": make_df(
                spark,
                {"doc_id": pa.int64(), "toxic": pa.int32()},
                (toxicity_labels or {}).items(),
            ),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_tables


@pytest.fixture
def run(spark, folder_of):
    return lambda *tables: corpus_pipeline.run(spark, folder_of(*tables))


@pytest.fixture(params=["keys broadcast", "documents shuffled"])
def either_join(request, monkeypatch, settings):
    """Run with broadcast joins, then with the shuffle joins used when key tables are too large to broadcast."""
    if request.param == "documents shuffled":
        monkeypatch.setattr(broadcast_if_small, "__defaults__", (-1,))
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_each_stage_is_applied_to_previous_stage_output(run, either_join):
    rng = random.Random(13)
    long_text = random_prose(rng, 8000)
    question = random_prose(rng, 20)
    texts = [
        f"{long_text} you idiot",
        long_text,
        f"{long_text} too",
        f"Quiz: {question}",
        "write to me@farm.example",
        None,
        "",
    ]
    result = run(
        [
            *enumerate(texts),
            (7, "clean"),
            (7, "clean"),
            (8, "use password=hunter2hunter2"),
        ],
        [(1, question)],
    )
    expected_texts = {
        1: long_text,
        4: "write to [EMAIL]",
        5: None,
        7: "clean",
        8: "use [SECRET]",
    }
    assert collect_by_key(
        result.select(
            "doc_id",
            decode(F.col("ids"), load_vocabulary()),
            "n_chars",
            "score",
            "spans",
        )
    ) == {
        key: (text or "", text and len(text), "own", "own")
        for key, text in expected_texts.items()
    }


def test_empty_tables_give_an_empty_result(run):
    assert run([], []).select("doc_id", "ids", "n_tokens").isEmpty()


def test_toxicity_stage_learns_from_labels_and_drops_toxic_documents(spark, folder_of):
    rng = random.Random(14)
    texts = [
        f"{random_prose(rng, 15)} {'grobnak' * (key % 5 == 0)} {random_prose(rng, 5)}"
        for key in range(400)
    ]
    folder = folder_of(
        list(enumerate(texts)), [], {key: int(key % 5 == 0) for key in range(300)}
    )
    non_toxic_df = corpus_pipeline.drop_toxic(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    assert_same_rows(
        non_toxic_df.select("doc_id"), [(key,) for key in range(400) if key % 5]
    )


def test_masks_name_next_to_frequent_email_before_tokenisation(spark):
    rng = random.Random(15)
    texts = [
        f"{random_prose(rng, 12, 'ka ri mo ta')} {'Quibble q@farm.example' * (key < 120)}"
        for key in range(900)
    ]
    docs = make_df(spark, DOCUMENTS, enumerate([*texts, "Quibble alone"]))
    expected_texts = [
        *(
            text.replace("Quibble q@farm.example", "[REMOVED] [EMAIL]")
            for text in texts
        ),
        "[REMOVED] alone",
    ]
    result = corpus_pipeline.mask_personal_data(spark, docs, "").select(
        "doc_id", "text", "n_chars"
    )
    assert collect_by_key(result) == {
        key: (text, len(text)) for key, text in enumerate(expected_texts)
    }


def test_masks_names_sharing_a_language_wide_email_before_tokenisation(spark):
    rng = random.Random(16)
    signed_texts = [
        (random_prose(rng, 20, "su lo wi be da"), name)
        for name in ["Quibble"] * 110 + ["Zork"] * 10
    ]
    unsigned_texts = [random_prose(rng, 12, "ka ri mo ta") for _ in range(780)]
    texts = [
        *(f"{text} {name} q@farm.example" for text, name in signed_texts),
        *unsigned_texts,
        "Zork alone",
    ]
    expected_texts = [
        *(f"{text} [REMOVED] [EMAIL]" for text, _ in signed_texts),
        *unsigned_texts,
        "[REMOVED] alone",
    ]
    result = corpus_pipeline.mask_personal_data(
        spark, make_df(spark, DOCUMENTS, enumerate(texts)), ""
    )
    assert collect_by_key(result, "doc_id", "text") == dict(enumerate(expected_texts))


@pytest.mark.parametrize(
    ("name", "step"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows_column_collisions_and_empty_input(
    spark, folder_of, name, step
):
    doc_rows = [
        *enumerate([*EDGE_CASE_TEXTS[:-1], "z" * 50_000]),
        (None, "twice"),
        (None, "twice"),
    ]
    folder = folder_of([], [(1, "absent")])
    conflicting_columns = (
        f"'own' AS {column}"
        for column in ("doc", "key", "body", "names", "score", "spans")
    )
    docs = make_df(spark, DOCUMENTS, doc_rows).selectExpr(
        "doc_id", "text", *conflicting_columns
    )
    result = step(spark, docs, folder)
    empty_result = step(spark, docs.limit(0), folder)
    assert (empty_result.columns, rows(empty_result)) == (result.columns, [])
    if name == "sentencepiece":
        result = result.withColumn(
            "text", decode(F.col("ids"), load_vocabulary())
        ).select(docs.columns)
        doc_rows = [(key, text or "") for key, text in doc_rows]
    if name == "near_duplicates":
        doc_rows = [doc_rows[0], *doc_rows[3:-1]]
    assert result.columns == docs.columns
    assert_same_rows(result, [(*row, *["own"] * 6) for row in doc_rows])
