"""Tests that retries produce the same results after a mid-task crash, such as executor loss."""

from __future__ import annotations

import os

import pytest
from pyspark import TaskContext

from duologue.common import tasks
from duologue.common.staging import Staging
from duologue.operators import bundles, catalog, shards
from duologue.plans import stereo
from duologue.sources import stores
from tests.support.awkward import edge_case_tables
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.corpus import make_dataframe, read_tree

JOBS = {
    "bundles": lambda load_table, target: bundles.write_bundles(
        bundles.select(catalog.entries(load_table("filelist"))),
        load_table("remote_objects"),
        target,
    ),
    "shards": lambda load_table, target: shards.extract_shards(
        load_table("shard_archives"), target
    ),
    "stereo": lambda load_table, target: stereo.preprocess_pairs(
        load_table("local_files"), target, f"{target}-reports"
    ),
}


def _make_failing_staging_class() -> type[Staging]:
    class FailingStaging(Staging):
        """Staging that exits without cleanup after the first rename of a task's first attempt."""

        def _move(self, staged_path: str, relative_path: str) -> None:
            super()._move(staged_path, relative_path)
            if TaskContext.get().attemptNumber() == 0:
                os._exit(1)

    return FailingStaging


@pytest.mark.parametrize("job", JOBS)
def test_retried_tasks_produce_same_rows_and_files(spark, tmp_path, monkeypatch, job):
    tables = edge_case_tables()

    def run_job(target: str) -> list[dict]:
        return collect_dicts(
            JOBS[job](
                lambda name: make_dataframe(spark, name, tables[name]),
                tmp_path / target,
            )
        )

    expected = run_job("calm")
    monkeypatch.setattr(tasks, "Staging", _make_failing_staging_class())
    assert_same_rows(run_job("killed"), expected)
    assert list((tmp_path / "killed").glob(".staging-*"))
    visible_df = stores.load_contents(
        stores.list_file_tree(spark, tmp_path / "killed"), "path"
    )
    assert dict(collect_sorted_tuples(visible_df, "path", "content")) == read_tree(
        tmp_path / "calm"
    )
