"""Greedy one-to-one matching: select pairs in rank order, skipping any pair with an already matched side."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from orderbarn.operators.frames import aggregate, join_aggregate
from orderbarn.sources.feeds import union_feeds
from orderbarn.sources.files import ScratchDir, stage

PAIRS_PER_TASK = 1_000_000


def assign_greedily(
    pairs: DataFrame,
    left_key: str,
    right_key: str,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Return the matched pairs, with all their columns, as a staged table.

    Pairs are grouped by ``contest`` and ordered by ``rank``, which must be unique within a group; lower is better.

    Each group is matched in one pass over its sorted pairs. A group too large for one task is first reduced in
    distributed rounds: a pair that ranks best for both its keys is matched regardless of the others. The rounds stop
    once they remove few pairs, since the remaining pairs then depend on each other sequentially.
    """
    with ScratchDir(pairs.sparkSession) as scratch:
        pairs, matches, previous_size = scratch.stage(pairs), [], float("inf")
        while (
            pairs_per_task < (max_size := _max_group_size(pairs)) < 0.9 * previous_size
        ):
            matches.append(
                scratch.stage(_find_mutual_best_pairs(pairs, left_key, right_key))
            )
            for key in (left_key, right_key):
                pairs = pairs.join(matches[-1], ["contest", key], "left_anti").select(
                    pairs.columns
                )
            pairs, previous_size = scratch.stage(pairs), max_size

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            current_group = None
            matched_left = set()
            matched_right = set()
            for batch in batches:
                is_selected = []
                for group, left_id, right_id in zip(
                    *(
                        batch[name].to_pylist()
                        for name in ("contest", left_key, right_key)
                    )
                ):
                    if group != current_group:
                        current_group = group
                        matched_left = set()
                        matched_right = set()
                    is_selected.append(
                        left_id not in matched_left and right_id not in matched_right
                    )
                    if is_selected[-1]:
                        matched_left.add(left_id)
                        matched_right.add(right_id)
                yield batch.filter(pa.array(is_selected, pa.bool_()))

        sorted_pairs = pairs.repartition("contest").sortWithinPartitions(
            "contest", "rank"
        )
        return stage(
            union_feeds(
                sorted_pairs.mapInArrow(match_partition, pairs.schema), *matches
            )
        )


def _max_group_size(pairs: DataFrame) -> int:
    return pairs.groupBy("contest").count().selectExpr("nvl(max(count), 0)").first()[0]


def _find_mutual_best_pairs(
    pairs: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    best_row_expr = f"min_by(struct({', '.join(pairs.columns)}), rank) AS best"
    best_per_left = aggregate(pairs, ["contest", left_key], best_row_expr).select(
        "best.*"
    )
    best_per_right = aggregate(
        pairs, ["contest", right_key], f"min_by({left_key}, rank) AS {left_key}"
    )
    return join_aggregate(
        best_per_left, best_per_right, ["contest", left_key, right_key], "left_semi"
    )
