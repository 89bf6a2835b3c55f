"""Tests that operators return the same rows for table-backed and directory-backed stores."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from duologue.common.workspace import materialize
from duologue.operators import (
    audio,
    audits,
    catalog,
    documents,
    local_tree,
    media,
    shards,
    tensors,
)
from duologue.sources.stores import list_file_tree
from tests.support.awkward import edge_case_tables
from tests.support.builders import make_store_rows
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.corpus import make_dataframe, write_tree

TABLES = {"objects": "remote_objects", "tars": "shard_archives", "files": "local_files"}

OPERATORS = {
    "scan_audio": lambda inputs: audio.scan_audio(inputs.files),
    "speaker_bleed": lambda inputs: audio.speaker_bleed(inputs.files),
    "repair_plan": lambda inputs: local_tree.repair_plan(inputs.files, inputs.entries),
    "load_bundles": lambda inputs: media.load_bundles(
        inputs.entries, inputs.files, ["json", "npz"]
    ),
    "scan_segments": lambda inputs: documents.scan_segments(inputs.objects),
    "scan_annotations": lambda inputs: documents.scan_annotations(inputs.objects),
    "scan_tensors": lambda inputs: tensors.scan_tensors(inputs.objects),
    "version_drift": lambda inputs: tensors.version_drift(inputs.objects),
    "audit_flags": lambda inputs: audits.audit_flags(inputs.entries, inputs.objects),
    "member_checksums": lambda inputs: shards.member_checksums(inputs.tars),
    "scan_samples": lambda inputs: shards.scan_samples(inputs.tars, values=True),
}


@pytest.fixture(scope="module")
def sites(spark, tmp_path_factory):
    tables = edge_case_tables()
    entries_df = materialize(
        catalog.entries(make_dataframe(spark, "filelist", tables["filelist"]))
    )
    table_stores, directory_stores = {}, {}
    for name, table in TABLES.items():
        files = {row["path"]: row["content"] or b"" for row in tables[table]}
        table_stores[name] = make_dataframe(spark, table, make_store_rows(files))
        directory_stores[name] = list_file_tree(
            spark, write_tree(tmp_path_factory.mktemp(name), files)
        )
    return [
        SimpleNamespace(entries=entries_df, **stores)
        for stores in (table_stores, directory_stores)
    ]


@pytest.mark.parametrize("name", OPERATORS)
def test_table_and_directory_stores_return_same_rows(sites, name):
    table_rows, directory_rows = (
        collect_dicts(OPERATORS[name](inputs)) for inputs in sites
    )
    assert table_rows
    assert_same_rows(directory_rows, table_rows)
