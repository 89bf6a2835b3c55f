"""Test exact deduplication. The texts are synthetic."""

from __future__ import annotations

import hashlib
import re

from duologue.llm import queries
from duologue.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    flag_duplicate_candidates,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_df,
    explain_plan,
    run_sql,
    table_folder,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.plain import group


def _reference_exact_dedup(docs: list[dict]):
    for text, duplicates in group(
        docs, lambda doc: (doc["text"] or "").encode().lower()
    ).items():
        ids, digest = [doc["doc_id"] for doc in duplicates], hashlib.sha256(
            text
        ).hexdigest()
        group_fields = {
            "keep_id": max(ids),
            "group_size": len(ids),
            "text_sha256": digest,
        }
        yield from (
            group_fields | {"doc_id": doc_id, "kept": doc_id == max(ids)}
            for doc_id in ids
        )


def test_query_matches_sql_and_reference(spark, as_if_large):
    rows = collect_dicts(queries.exact_duplicates(spark, table_folder()))
    assert_same_rows(rows, run_sql(queries.EXACT_DUPLICATES_SQL, table_folder()))
    assert_same_rows(rows, list(_reference_exact_dedup(read_table_rows())))
    assert not all(row["kept"] for row in rows)


def test_each_stage_narrows_duplicate_candidates(spark):
    texts = [
        "alone in length",
        "abcd1",
        "wxyz1",
        "same start É",
        "same start é",
        "SAME START é",
    ]
    docs = make_df(spark, list(enumerate(texts)))
    candidates = flag_duplicate_candidates(docs, prefix_chars=4).where("survives")
    assert collect_sorted_tuples(candidates, "doc_id") == [(3,), (4,), (5,)]
    marked = mark_exact_duplicates(docs, prefix_chars=4)
    assert [
        keep_id for _, keep_id in collect_sorted_tuples(marked, "doc_id", "keep_id")
    ] == [0, 1, 2, 3, 5, 5]


def test_keeps_long_texts_that_differ_only_in_suffix(spark):
    docs = make_df(
        spark, [(1, LONG_TEXT + "a"), (2, LONG_TEXT + "b"), (3, LONG_TEXT + "A")]
    )
    assert collect_sorted_tuples(drop_exact_duplicates(docs), "doc_id") == [(2,), (3,)]


def test_marks_duplicates_in_edge_case_rows(spark):
    marked = mark_exact_duplicates(
        with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS)),
        keep=["doc_id", "kept"],
    )
    assert marked.columns == ["doc_id", "keep_id", "group_size", "kept"]
    assert collect_sorted_tuples(marked.where("group_size > 1"), "*") == [
        (None, 2, 3, False),
        (None, 5, 4, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (4, 5, 4, False),
        (4, 5, 4, False),
        (5, 5, 4, True),
    ]
    assert marked.where("group_size = 1 AND kept").count() == len(EDGE_CASE_ROWS) - 7


def test_keeps_one_row_per_text_and_preserves_columns(spark, configure):
    # A one-word filter passes every row; its false positives must not affect the result.
    configure({"spark.duologue.filterWords": 1})
    docs = with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS * 2))
    deduplicated = drop_exact_duplicates(docs)
    assert (
        deduplicated.columns == docs.columns and deduplicated.exceptAll(docs).isEmpty()
    )
    assert [doc_id for (doc_id,) in collect_sorted_tuples(deduplicated, "doc_id")] == [
        None,
        -6,
        2,
        3,
        5,
        5,
        2**63 - 1,
    ]


def test_prunes_duplicates_before_shuffle_without_python_udfs(spark, capsys):
    plan = explain_plan(
        drop_exact_duplicates(queries.read_table(spark, table_folder())), capsys
    )
    assert "row_number(), 1, Partial" in plan and not re.search(
        "Python|Arrow|Pandas", plan
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, [])
    assert (
        mark_exact_duplicates(docs).count() == drop_exact_duplicates(docs).count() == 0
    )
