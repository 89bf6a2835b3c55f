"""Test each stage of the corpus pipeline. Documents added to the corpus are synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from duologue.common.workspace import materialize_as_table
from duologue.llm.queries import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    table_folder,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.test_simhash import reference_components, reference_fingerprint
from tests.support.compare import collect_dicts
from tests.support.plain import group


def _write_documents(folder, rows: list[dict]) -> str:
    schema = pq.read_schema(f"{table_folder()}/documents.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / "documents.parquet")
    return str(folder)


def _ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def _words(rows: list[dict]) -> int:
    return sum(len(row["text"].encode().split()) for row in rows)


def test_each_stage_processes_full_output_of_previous_stage(spark, tmp_path):
    corpus = read_table_rows(scale="sf0.001")
    longest = max(corpus, key=lambda row: len(row["text"]))
    near_duplicate = longest | {"doc_id": 1000, "text": longest["text"] + " more"}
    invalid_rows = [
        {"doc_id": 1001},
        {"doc_id": 1002, "text": "404 -- 500", "lang": "en"},
    ]
    docs = with_conflicting_columns(
        read_table(
            spark, _write_documents(tmp_path, [*corpus, near_duplicate, *invalid_rows])
        )
    )
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_as_table(stage(spark, docs, str(tmp_path)))
        results.append(collect_dicts(docs))
    identified, exact_deduped, near_deduped, mixed, encoded = results

    assert (
        len(identified) >= 0.99 * len(corpus)
        and max(_ids(identified)) == near_duplicate["doc_id"]
    )
    duplicate_groups = group(
        identified, lambda row: row["text"].encode().lower()
    ).values()
    assert _ids(exact_deduped) == Counter(max(_ids(rows)) for rows in duplicate_groups)
    components = reference_components(
        {r["doc_id"]: reference_fingerprint(r["text"]) for r in exact_deduped}
    )
    assert _ids(near_deduped) == Counter(set(components.values()))
    assert len(near_deduped) < len(exact_deduped) < len(identified)
    assert _ids(mixed) <= _ids(near_deduped * 2)
    assert _words(mixed) == pytest.approx(1.5 * _words(near_deduped), rel=0.03)
    assert _ids(encoded) == _ids(mixed) and all(row["round_trip"] for row in encoded)


def test_row_counts_per_stage_for_labelled_edge_cases(spark, tmp_path):
    labelled = [
        {"doc_id": k, "text": text, "lang": "en", "source": "web"}
        for k, text in EDGE_CASE_ROWS
    ]
    docs = read_table(spark, _write_documents(tmp_path, labelled))
    stage_ids = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_as_table(stage(spark, docs, str(tmp_path)))
        stage_ids.append(_ids(collect_dicts(docs)))
    deduped_ids = Counter([None, -6, 5, 5, 2**63 - 1])
    assert stage_ids[:3] == [
        deduped_ids + Counter([None, 4, 4]),
        deduped_ids,
        deduped_ids,
    ]
    assert (
        deduped_ids <= stage_ids[3] <= deduped_ids + deduped_ids
        and stage_ids[4] == stage_ids[3]
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, rows):
    folder = _write_documents(
        tmp_path, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    result = collect_dicts(corpus_pipeline.run(spark, folder))
    assert set(_ids(result)) == ({None, -6, 5, 2**63 - 1} if rows else set())
