"""Tests for query plan properties that determine cost at scale, including the plans of staged tables."""

import pytest

from orderbarn.llm import decontamination, personal_data, secrets, simhash
from orderbarn.sources.files import ScratchDir, stage
from tests.llm.support import benchmark, documents


@pytest.fixture
def plans_of(capsys, monkeypatch, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_stage = ScratchDir.stage
    monkeypatch.setattr(
        ScratchDir,
        "stage",
        lambda scratch_dir, df: df.explain() or original_stage(scratch_dir, df),
    )

    def capture_plans(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out

    return capture_plans


@pytest.mark.parametrize("operator", [personal_data.sanitise, secrets.redact_secrets])
def test_plans_have_no_python_udfs_and_only_equi_joins(spark, plans_of, operator):
    plans = plans_of(operator(documents(spark, ["some text"])))
    assert not [
        node for node in ("Python", "Arrow", "Cartesian", "NestedLoop") if node in plans
    ]


def test_window_generation_and_join_share_one_codegen_stage(spark, settings, plans_of):
    # Disable AQE: the scan is staged, and an adaptive plan does not show codegen stages before execution.
    settings({"spark.sql.adaptive.enabled": "false"})
    plans = plans_of(
        decontamination.measure_contamination(
            documents(spark, ["a b"]), benchmark(spark, [(1, "b")])
        )
    )
    join_line, generate_line = (
        next(line for line in plans.splitlines() if node in line).strip(" :+-")
        for node in ("BroadcastHashJoin", "Generate explode(sequence")
    )
    assert (
        join_line.split()[0] == generate_line.split()[0]
        and join_line.startswith("*")
        and "Python" not in plans
    )


def test_uses_skew_join_when_a_third_of_documents_are_duplicates(
    spark, settings, plans_of
):
    settings(
        {
            "spark.sql.shuffle.partitions": "48",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        }
    )
    docs = stage(
        documents(
            spark,
            [f"text {number}" if number % 3 else "copy" for number in range(9000)],
        )
    )
    assert "skew=true" in plans_of(simhash.group_near_duplicates(docs))
