"""Test line deduplication and the line index. The texts are synthetic."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from duologue.llm import queries
from duologue.llm.line_dedup import (
    LineIndex,
    drop_repeated_lines,
    hash_lines,
    strip_lines,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_df,
    explain_plan,
    run_sql,
    table_folder,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples

BANNER = "Subscribe to our newsletter for more 😀😀😀"


def _reference_line_dedup(docs: list[dict]):
    lines_by_doc = {
        doc["doc_id"]: (doc["text"] or "").encode().split(b"\n") for doc in docs
    }
    docs_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            docs_by_line[line.strip().lower()].add(doc_id)
    owners = {
        k: max(ids)
        for k, ids in docs_by_line.items()
        if len(k.decode()) >= 40 and len(ids) >= 5
    }
    for doc_id, lines in lines_by_doc.items():
        kept_lines = [
            line for line in lines if owners.get(line.strip().lower(), doc_id) == doc_id
        ]
        counts = {
            "doc_id": doc_id,
            "n_lines": len(lines),
            "n_dropped": len(lines) - len(kept_lines),
        }
        yield counts | {
            "kept_sha256": hashlib.sha256(b"\n".join(kept_lines)).hexdigest()
        }


def test_query_matches_sql_and_reference(spark, as_if_large, capsys):
    result = queries.boilerplate_line_stats(spark, table_folder())
    rows = collect_dicts(result)
    assert_same_rows(rows, run_sql(queries.REPEATED_LINES_SQL, table_folder()))
    assert_same_rows(rows, list(_reference_line_dedup(read_table_rows())))
    assert any(row["n_dropped"] for row in rows)
    assert not re.search("Python|Arrow|Pandas", explain_plan(result, capsys))


def test_line_normalization_thresholds_and_edge_cases(spark):
    assert len(BANNER) == 40
    short, rare = BANNER[1:], "x" * 40
    cases = [
        (None, f"a\n{BANNER}", "a", 1),
        (10, f"{BANNER}\n{short}\n{BANNER}\n", f"{short}\n", 2),
        (11, f" \v{BANNER.upper()}\r\n{short}\n{rare}", f"{short}\n{rare}", 1),
        *[(12, f"{rare}\n{rare}\n{short}\n{BANNER}", f"{rare}\n{rare}\n{short}", 1)]
        * 2,
        (12, f"{BANNER}\nthe same id", "the same id", 1),
        (13, f"\xa0{BANNER}\n{short}\n{rare}", None, 0),
        (14, f"{BANNER}\nkept\n" * 20_000, "kept\n" * 20_000, 20_000),
        (15, f"{BANNER}\n{BANNER}\n{short}\n{rare}", None, 0),
        *((doc_id, text, None, 0) for doc_id, text in EDGE_CASE_ROWS),
    ]
    cleaned = drop_repeated_lines(
        with_conflicting_columns(make_df(spark, cases)), batches=4
    )
    expected = [
        {
            "doc_id": doc_id,
            "text": cleaned_text or text,
            "row": "mine",
            "n_lines": (text or "").count("\n") + 1,
            "n_dropped": n_dropped,
        }
        for doc_id, text, cleaned_text, n_dropped in cases
    ]
    assert_same_rows(collect_dicts(cleaned.select(*expected[0])), expected)


def test_documents_are_counted_across_all_runs(spark):
    cleaned = drop_repeated_lines(
        make_df(spark, [(n, BANNER) for n in range(5)]), batches=5
    )
    assert collect_sorted_tuples(cleaned, "doc_id", "n_dropped") == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 0),
    ]


def test_index_adds_batches_incrementally_and_compacts_runs(spark, tmp_path, capsys):
    def make_batch(batch_id: int):
        return make_df(spark, [(batch_id, f"{BANNER}\n{str(batch_id) * 40}")])

    for batch_id, levels in enumerate([[0], [1], [0, 1], [2], [0, 2]]):
        index = LineIndex(spark, tmp_path, min_documents=2, buckets=2)
        index.add(hash_lines(make_batch(batch_id)), name=f"day {batch_id}")
        assert sorted(index.levels.values()) == levels
    runs = dict(index.levels)
    index.add(hash_lines(make_batch(4)), name="day 4")
    assert index.levels == runs and not spark.catalog.listTables(pattern="line_run_*")

    cleaned = strip_lines(make_batch(4), hash_lines(make_batch(4)), index.repeated())
    assert collect_sorted_tuples(cleaned, "text") == [("4" * 40,)]
    assert collect_sorted_tuples(index.repeated(), "owner") == [(0,)]
    assert "Exchange" not in explain_plan(index.repeated(), capsys)
    for run, level in runs.items():
        hashes_per_file = [
            pq.read_table(path)[0].to_pylist()
            for path in (tmp_path / run).glob("part-*")
        ]
        assert all(hashes == sorted(hashes) for hashes in hashes_per_file)
        assert sum(map(len, hashes_per_file)) == (5 if level else 1)
    with pytest.raises(ValueError, match="another min_documents"):
        LineIndex(spark, tmp_path, min_documents=3)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert drop_repeated_lines(make_df(spark, [])).count() == 0
    assert LineIndex(spark, tmp_path).repeated().count() == 0
