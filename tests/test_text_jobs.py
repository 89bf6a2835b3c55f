"""Tests for jobs with CSV and JSON inputs, using a full corpus exported to those formats."""

from __future__ import annotations

import csv
import json

import pytest

from duologue.plans import ingest
from duologue.queries.inputs import read_entries
from duologue.sources.metadata import METADATA_FILES, read_metadata_csv, read_requests
from duologue.sources.tables import SCHEMAS, read_table
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.corpus import write_tree
from tests.support.plain import group


@pytest.fixture(scope="module")
def csv_folder(corpus, tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    for table, (filename, _) in METADATA_FILES.items():
        with (folder / filename).open("w", newline="", encoding="utf-8") as csv_file:
            columns = [column.split()[0] for column in SCHEMAS[table].split(", ")]
            writer = csv.DictWriter(csv_file, columns, lineterminator="\n")
            writer.writeheader()
            writer.writerows(corpus.rows(table))
    return folder


def test_session_ingest_from_key_lists_matches_brute_force(spark, corpus, tmp_path):
    def get_key_list_path(request: dict) -> str:
        return f"label={request['label'] or 'improvised'}/split={request['split'] or 'dev'}/k.json"

    requests_by_path = group(
        (r for r in corpus.rows("fetch_requests") if r["kind"] == "session"),
        get_key_list_path,
    )
    files = {
        path: json.dumps(
            [key for row in rows for key in row["key_list"] or []]
        ).encode()
        for path, rows in (requests_by_path or {"label=a/split=b/k.json": []}).items()
    }
    requests = read_requests(spark, write_tree(tmp_path / "lists", files), "session")
    entries = read_entries(spark, corpus.folder)
    remote_objects = read_table(spark, corpus.folder, "remote_objects")
    results = ingest.ingest_sessions(
        requests, entries, remote_objects, tmp_path / "tree", tmp_path / "out"
    )
    expected = list(brute_force.ingest_sessions(corpus))
    assert_same_rows(
        collect_dicts(results.select(*next(iter(expected), ["file_id"]))), expected
    )
