"""Tests for line diffs between order versions and for table diffs before and after a load."""

import random
from collections import defaultdict
from functools import cache
from itertools import pairwise

import pytest

from orderbarn.operators import alignment
from orderbarn.operators.differences import (
    apply_column_diffs,
    compute_row_deltas,
    materialise_deltas,
)
from orderbarn.plans import loading
from orderbarn.queries import documents, documents_sql
from orderbarn.queries.dataset import RUN_TIME
from orderbarn.schemas import ORDER_DOCUMENTS
from tests.support import (
    assert_same_rows,
    body,
    customer,
    document,
    connect_duckdb,
    list_files,
    line,
    order,
    rows,
)


def reference_edit_script(old: list, new: list) -> list[tuple[int, int]]:
    """Compute the optimal edit script, ranking suffix alignments by fewest edits, most matches, then edit type."""

    @cache
    def align_suffixes(old_idx: int, new_idx: int) -> tuple:
        def build_candidate(edit_type: int, old_offset: int, new_offset: int) -> tuple:
            edits, neg_matches, _, script = align_suffixes(
                old_idx + old_offset, new_idx + new_offset
            )
            step = ((old_idx + 1) * old_offset, (new_idx + 1) * new_offset)
            return (
                (edits + 1, neg_matches, edit_type, (step, *script))
                if edit_type
                else (edits, neg_matches - 1, edit_type, script)
            )

        has_old = old_idx < len(old)
        has_new = new_idx < len(new)
        candidates = (
            [build_candidate(int(old[old_idx] != new[new_idx]), 1, 1)]
            if has_old and has_new
            else []
        )
        candidates += [build_candidate(2, 1, 0)] if has_old else []
        candidates += [build_candidate(3, 0, 1)] if has_new else []
        return min(candidates, default=(0, 0, 0, ()))

    for old_idx in reversed(range(len(old) + 1)):
        for new_idx in reversed(range(len(new) + 1)):
            align_suffixes(old_idx, new_idx)
    return list(align_suffixes(0, 0)[3])


@pytest.mark.parametrize("cells", [1, 1000], ids=["rows computed again", "whole table"])
def test_edit_script_minimises_edits_then_maximises_matches(monkeypatch, cells):
    monkeypatch.setattr(alignment, "_CELLS", cells)
    rng = random.Random(1)
    for _ in range(1000):
        old, new = (rng.choices("abc", k=rng.randrange(8)) for _ in range(2))
        assert list(alignment.compute_edit_script(old, new)) == reference_edit_script(
            old, new
        )


def test_line_changes_match_reference_on_full_dataset(spark, folder):
    connection = connect_duckdb(folder)
    lines_by_doc = defaultdict(list)
    expected = []
    for doc_id, _, *fields in connection.sql(
        f"FROM ({documents_sql.PARSE_ORDER_ITEMS}) ORDER BY line_no"
    ).fetchall():
        lines_by_doc[doc_id].append(fields)
    versions_sql = f"""SELECT DISTINCT order_id, captured_at, doc_id FROM ({documents_sql.VALIDATE_ORDERS})
        JOIN order_documents USING (doc_id) WHERE verdict = 'accepted' ORDER BY ALL"""

    def get_line_fields(doc_id: int, line_no: int) -> tuple:
        return (
            (line_no, *lines_by_doc[doc_id][line_no - 1][1:3])
            if line_no
            else (None, None, None)
        )

    for (prev_order_id, _, old_doc_id), (order_id, _, new_doc_id) in pairwise(
        connection.sql(versions_sql).fetchall()
    ):
        if (
            prev_order_id == order_id
            and lines_by_doc[old_doc_id] != lines_by_doc[new_doc_id]
        ):
            for step, (old, new) in enumerate(
                reference_edit_script(
                    lines_by_doc[old_doc_id], lines_by_doc[new_doc_id]
                ),
                start=1,
            ):
                change = "changed" if old and new else "removed" if old else "added"
                expected.append(
                    (
                        new_doc_id,
                        step,
                        order_id,
                        old_doc_id,
                        change,
                        *get_line_fields(old_doc_id, old),
                        *get_line_fields(new_doc_id, new),
                    )
                )
    assert expected
    assert_same_rows(documents.order_line_changes(spark, folder), expected)


def test_line_inserted_into_large_order_yields_single_change(export):
    lines = [{"name": f"product {i}"} for i in range(3000)]
    versions = [
        body(orders=order_lines)
        for order_lines in (lines, lines, [{"name": "new"}, *lines], [])
    ]
    data = export(
        order_documents=2 * [document(*version) for version in enumerate(versions)]
    )
    changes_df = documents.order_line_changes(data.spark, data.folder)
    assert rows(changes_df.filter("doc_id < 3")) == [
        (2, 1, "A", 1, "added", None, None, None, 1, "new", 1)
    ]
    assert rows(
        changes_df.filter("doc_id = 3"), "count_if(change = 'removed')", "count(*)"
    ) == [(3001, 3001)]


def test_row_deltas_count_duplicates_and_nulls(spark):
    snapshots = [None, None, "", "a", "a"], [None, "a", "a", "b", "b"]
    before_df, after_df = (
        spark.createDataFrame(zip(values), "value string") for values in snapshots
    )
    deltas_df = compute_row_deltas(before_df, after_df)
    assert_same_rows(deltas_df, [(None, -1), ("", -1), ("b", 2)])
    assert_same_rows(
        materialise_deltas(
            compute_row_deltas(before_df.limit(0), before_df).union(deltas_df)
        ),
        rows(after_df),
    )


def test_load_preview_writes_nothing_and_matches_actual_load(export):
    bodies = [
        body(
            "A",
            total_amount=-1200.5,
            buyer={"id": "c", "last_name": "Sato"},
            orders=[{"name": "tea", "price": 2}],
        ),
        body("B", order_date="0001-02-03T04:05:06.789Z"),
    ]
    data = export(
        shop_customers=[customer("c", email="", phone="kept")],
        shop_orders=[order("A"), order("untouched")],
        shop_order_items=[line("A", 1), line("A", 2)],
        order_documents=2 * [document(*version) for version in enumerate(bodies)],
    )
    store = data.store()
    documents_df = data.read(ORDER_DOCUMENTS)
    tables_before = store.read_stored()
    files_before = list_files(store.root)
    preview_df = loading.preview_load(documents_df, store, RUN_TIME)
    assert list_files(store.root) == files_before
    assert (
        "shop_orders",
        "A",
        "total_amount",
        "changed",
        "100.00",
        "-1200.50",
    ) in rows(preview_df)
    loading.ingest_documents(documents_df, store, RUN_TIME)
    for table, loaded_df in store.read_stored().items():
        assert_same_rows(
            apply_column_diffs(tables_before[table], preview_df, table), rows(loaded_df)
        )
