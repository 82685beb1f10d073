"""Edit-distance alignment of two list versions, so an insertion is one edit rather than a shift of all later elements."""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of cost matrix cells held in memory at once. For longer lists, some rows are recomputed instead.
_CELLS = 1 << 22


def align_lists(pairs: DataFrame) -> DataFrame:
    """Return one row per edit from ``compute_edit_script`` for each pair, with its other columns. Needs no shuffle.

    ``old`` and ``new`` are arrays of structs, compared by ``digest``. Each edit has a 1-based ``step_no`` and, for each
    side, the element and its 1-based position (``old_no``, ``new_no``), or nulls if that side is absent.
    """
    passthrough_columns = [name for name in pairs.columns if name not in ("old", "new")]
    output_template = pairs.selectExpr(
        *passthrough_columns,
        "0 AS step_no",
        "0 AS old_no",
        "old[0] AS old",
        "0 AS new_no",
        "new[0] AS new",
    )

    @F.arrow_udtf(returnType=output_template.schema.toNullable())
    class EditScriptUDTF:
        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
            digests = (
                [
                    elements.values.field("digest").to_pylist()
                    for elements in batch[side]
                ]
                for side in ("old", "new")
            )
            scripts = (
                enumerate(compute_edit_script(old, new), start=1)
                for old, new in zip(*digests)
            )
            edits = [
                (row_index, step_no, *edit)
                for row_index, script in enumerate(scripts)
                for step_no, edit in script
            ]
            if not edits:
                return
            row_indices, step_numbers, *positions_by_side = np.array(edits, np.int32).T
            columns = {
                name: batch[name].take(row_indices) for name in passthrough_columns
            } | {"step_no": step_numbers}
            for side, positions in zip(("old", "new"), positions_by_side):
                value_indices = (
                    batch[side].offsets.to_numpy()[row_indices] + positions - 1
                )
                columns[f"{side}_no"] = pa.array(positions, mask=positions == 0)
                columns[side] = batch[side].values.take(
                    pa.array(value_indices, mask=positions == 0)
                )
            yield pa.table(columns)

    return EditScriptUDTF(pairs.asTable())


def compute_edit_script(old: list, new: list) -> Iterator[tuple[int, int]]:
    """Yield the edits that turn ``old`` into ``new``, as pairs of 1-based positions with 0 for an absent side.

    The script minimises the number of edits, then maximises the number of unchanged elements. Remaining ties are broken
    in the order match, substitution, deletion, insertion.
    """
    codes: dict[object, int] = {}
    source, target = (
        np.array([codes.setdefault(item, len(codes)) for item in side], int)
        for side in (old, new)
    )
    prefix_len = next(
        (
            i
            for i, (old_item, new_item) in enumerate(zip(old, new))
            if old_item != new_item
        ),
        min(len(old), len(new)),
    )
    source, target = source[prefix_len:], target[prefix_len:]
    # Among equal-length scripts, the fewest substitutions preserve the most elements, so they cost slightly more.
    gap_cost = len(source) + 1
    insertion_costs = gap_cost * np.arange(len(target) + 1)

    def compute_previous_row(next_row: np.ndarray, item: int) -> np.ndarray:
        """Compute the minimum cost from this item and each position in ``target`` to the end of both lists."""
        costs = next_row + gap_cost
        costs[:-1] = np.minimum(
            costs[:-1], next_row[1:] + (gap_cost + 1) * (target != item)
        )
        return (
            np.minimum.accumulate((costs + insertion_costs)[::-1])[::-1]
            - insertion_costs
        )

    def iter_cost_rows(items: np.ndarray, next_row: np.ndarray) -> Iterator[np.ndarray]:
        if len(items) < 2 or len(items) * len(next_row) <= _CELLS:
            yield from list(
                accumulate(items[::-1], compute_previous_row, initial=next_row)
            )[:0:-1]
        else:
            upper, lower = np.array_split(items, 2)
            yield from iter_cost_rows(
                upper, reduce(compute_previous_row, lower[::-1], next_row)
            )
            yield from iter_cost_rows(lower, next_row)

    j = 0
    for i, (costs, next_row) in enumerate(
        pairwise(
            chain(
                iter_cost_rows(source, insertion_costs[::-1]), [insertion_costs[::-1]]
            )
        )
    ):
        while True:
            is_mismatch = j < len(target) and source[i] != target[j]
            if (
                j < len(target)
                and costs[j] == next_row[j + 1] + (gap_cost + 1) * is_mismatch
            ):
                j += 1
                if is_mismatch:
                    yield prefix_len + i + 1, prefix_len + j
                break
            if costs[j] == next_row[j] + gap_cost:
                yield prefix_len + i + 1, 0
                break
            j += 1
            yield 0, prefix_len + j
    yield from ((0, prefix_len + k + 1) for k in range(j, len(target)))
