"""Tests for Spark jobs on HTTP servers and object stores, using fake hosts, tokens and recordings."""

from __future__ import annotations

import json
import os
import random
from collections import Counter
from itertools import groupby, pairwise

import pytest
from pyarrow import fs
from pyspark.sql.functions import explode, lit

from duologue.cli import main
from duologue.common import tasks
from duologue.common.bins import assign_bins
from duologue.common.filesystem import MANIFEST, STARTED
from duologue.common.staging import Staging
from duologue.operators import downloads, shards
from duologue.plans import repacking
from duologue.plans.shards import ingest_shards
from duologue.plans.stereo import shards_to_stereo
from duologue.sources import stores, web
from duologue.sources.tables import CATALOG_SCHEMA
from duologue.streaming.arrivals import ingest_arriving_shards
from tests.support import plain
from tests.support.builders import (
    make_noise,
    make_sidecar,
    make_store_rows,
    make_tar,
    wav,
)
from tests.support.compare import (
    assert_same_rows,
    read_report,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.corpus import make_dataframe, read_tree, write_tree
from tests.support.web import BASE_URL


def _make_bundle(interaction: int, participant: int) -> list[tuple[str, bytes]]:
    stem = f"V1_S1_I{interaction}_P{participant}"
    audio = wav(make_noise(200, seed=interaction + participant))
    return [
        (f"{stem}.wav", audio),
        (f"{stem}.mp4", bytes(500)),
        (f"{stem}.json", make_sidecar((0, 1))),
    ]


SHARDS = {
    "a/b/0000/0000.tar": make_tar(
        *_make_bundle(1, 1), *_make_bundle(2, 1), ("deep/notes.txt", b"stray")
    ),
    "a/b/0000/0001.tar": make_tar(
        *_make_bundle(2, 2), *_make_bundle(1, 2), ("old/V1_S1_I1_P1.wav", b"copy")
    ),
    "a/b/0001/0000.tar": make_tar(*_make_bundle(3, 1), *_make_bundle(3, 2)),
    "a/b/0001/0001.tar": make_tar(*_make_bundle(4, 1))[:-600],
}
EXTRACTED_FILES = {
    f"{path[:-4]}/{name}": data
    for path, content in SHARDS.items()
    for name, data in (plain.read_tar(content) or {}).items()
}


def _make_paths_df(spark, paths, column_name: str = "path"):
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(paths))).alias(column_name)
    )


def _read_visible_files(spark, directory) -> dict[str, bytes]:
    return dict(
        collect_sorted_tuples(
            stores.load_contents(stores.list_file_tree(spark, directory), "path"), "*"
        )
    )


def _make_object_store_class(stop_at: str = "never") -> type[Staging]:
    class ObjectStoreStaging(Staging):
        """Staging that rejects directory moves and kills the worker on a path ending in `stop_at`."""

        def _move(self, staged_path: str, relative_path: str) -> None:
            if self._info(staged_path).type == fs.FileType.Directory:
                raise OSError("folders cannot be moved")
            if relative_path.endswith(stop_at):
                os._exit(1)
            super()._move(staged_path, relative_path)

    return ObjectStoreStaging


def test_remote_scan_matches_local_scan_with_one_request_per_shard(spark, website):
    website.publish(SHARDS, ranges=False)
    remote_df = shards.scan_samples(
        stores.with_uri(_make_paths_df(spark, SHARDS), BASE_URL), values=True
    )
    local_df = shards.scan_samples(
        make_dataframe(spark, "shard_archives", make_store_rows(SHARDS)), values=True
    )
    assert_same_rows(rows := collect_dicts(remote_df), collect_dicts(local_df))
    assert [
        row["is_shard"] for row in rows if row["shard_path"] == "a/b/0001/0001.tar"
    ] == [True]
    assert sorted(request["target"][1:] for request in website.requests()) == list(
        SHARDS
    )


@pytest.mark.parametrize("has_ranges", [True, False])
def test_remote_and_local_shards_produce_same_stereo_corpus(
    spark, website, tmp_path, has_ranges
):
    def build_corpus(name: str, shards_df) -> dict[str, bytes]:
        shards_to_stereo(
            shards_df,
            *(tmp_path / name / subdir for subdir in ("out", "state", "reports")),
        )
        return read_tree(tmp_path / name / "out")

    website.publish(SHARDS, ranges=has_ranges)
    remote_output = build_corpus(
        "remote", stores.probe_paths(_make_paths_df(spark, SHARDS), BASE_URL)
    )
    assert remote_output == build_corpus(
        "local", make_dataframe(spark, "shard_archives", make_store_rows(SHARDS))
    )
    # The first interaction has three takes, so it is not a valid pair.
    wav_paths = {path for path in remote_output if path.endswith(".wav")}
    assert wav_paths == {"a/b/0000/wavs/V1_S1_I2.wav", "a/b/0001/wavs/V1_S1_I3.wav"}
    assert [path.name for path in (tmp_path / "remote/out").iterdir()] == ["a"]
    full_downloads = [
        request["target"][1:]
        for request in website.requests("GET")
        if "Range" not in request
    ]
    assert sorted(full_downloads) == list(SHARDS)
    assert (len(website.requests("GET")) > len(full_downloads)) == has_ranges


def test_tasks_reuse_connection_and_retry_when_rate_limited(spark, website, configure):
    configure({web.HEADERS_SETTING: "{}"})
    web.set_auth_headers(spark, BASE_URL, {"Authorization": "Bearer made-up"})
    files = {f"{n}.npy": bytes(n) for n in range(1, 12)}
    website.publish(files, busy=1, token="Bearer made-up")
    store_df = stores.probe_paths(
        _make_paths_df(spark, [*files, "absent.npy"]), BASE_URL
    )
    assert (
        dict(
            collect_sorted_tuples(
                stores.load_contents(store_df.filter("http_status = 200"), "path"), "*"
            )
        )
        == files
    )
    requests_by_task = plain.group(
        website.requests(), lambda request: request["task"]
    ).values()
    assert all(
        len({request["connection"] for request in task_requests}) == 1
        for task_requests in requests_by_task
    )
    assert Counter(request["status"] for request in website.requests())[429] == 12


def test_interrupted_shard_is_not_committed_on_object_store(
    spark, tmp_path, monkeypatch
):
    source = write_tree(tmp_path / "source", SHARDS)
    target = tmp_path / "tree"

    def ingest(*paths: str) -> list[str]:
        results_df = ingest_shards(
            _make_paths_df(spark, paths, "shard_path"), source, target, tmp_path / "r"
        )
        return [
            status
            for _, status in collect_sorted_tuples(results_df, "shard_path", "status")
        ]

    monkeypatch.setattr(tasks, "Staging", _make_object_store_class(stop_at="I2_P1.wav"))
    assert ingest("a/b/0000/0001.tar") == ["extracted"]
    with pytest.raises(Exception, match="Python worker"):
        ingest("a/b/0000/0000.tar")
    assert {STARTED, "V1_S1_I1_P1.wav"} <= read_tree(target / "a/b/0000/0000").keys()
    assert all(
        path.startswith("a/b/0000/0001/") for path in _read_visible_files(spark, target)
    )
    inventory_df = shards.occupied_shards(_make_paths_df(spark, read_tree(target)))
    assert {path for (path,) in inventory_df.collect()} & SHARDS.keys() == {
        "a/b/0000/0001.tar"
    }

    monkeypatch.setattr(tasks, "Staging", _make_object_store_class())
    assert ingest(*SHARDS) == ["extracted", "skipped", "extracted", "error"]
    assert _read_visible_files(spark, target) == EXTRACTED_FILES
    manifest = json.loads((target / "a/b/0001/0000" / MANIFEST).read_text())
    assert manifest == {
        name: len(data) for name, data in (*_make_bundle(3, 1), *_make_bundle(3, 2))
    }


def test_stream_commits_by_manifest_when_directory_rename_is_disabled(
    spark, tmp_path, configure
):
    configure({shards.RENAME_FOLDERS_CONF: "false"})
    stream_df = stores.stream_file_tree(
        spark, write_tree(tmp_path / "source", SHARDS), "*.tar"
    )
    locations = (tmp_path / name for name in ("tree", "log", "state"))
    ingest_arriving_shards(stream_df, *locations).awaitTermination()
    assert _read_visible_files(spark, tmp_path / "tree") == EXTRACTED_FILES
    assert len(list((tmp_path / "tree").rglob(MANIFEST))) == 3


def test_retry_downloads_only_missing_parts(spark, website, tmp_path):
    content = make_tar(("a.mp4", random.Random(0).randbytes(38_000)))
    files = {
        "large.tar": content,
        "small.tar": make_tar(),
        "junk.tar": bytes(range(250)) * 6,
    }
    remote_df = stores.with_uri(_make_paths_df(spark, [*files, "absent.tar"]), BASE_URL)

    def download(**server_options) -> tuple[list, list[int]]:
        website.publish(files, **server_options)
        results_df = downloads.copy_shards(remote_df, tmp_path, part_bytes=1024)
        range_requests = (r for r in website.requests("GET") if r["status"] == 206)
        offsets = [
            int(r["Range"][6:].split("-")[0])
            for r in range_requests
            if "large" in r["target"]
        ]
        return collect_sorted_tuples(
            results_df, "shard_path", "can_retry", "parts"
        ), sorted(offsets)

    other_results = ("junk.tar", False, 2), ("small.tar", None, 1)
    results, offsets = download(fail_from=30 * 1024, die_at=20 * 1024)
    assert results == [other_results[0], ("large.tar", True, 39), other_results[1]]
    assert (
        offsets == list(range(0, 30 * 1024, 1024))
        and not (tmp_path / "large.tar").exists()
    )

    existing_files = read_tree(tmp_path)
    results, offsets = download(fail_from=None, die_at=None)
    assert results == [other_results[0], ("large.tar", None, 39), other_results[1]]
    assert offsets == list(range(30 * 1024, len(content), 1024))
    assert read_tree(tmp_path) == existing_files | {"large.tar": content}

    files["large.tar"] = make_tar(("a.mp4", random.Random(1).randbytes(38_000)))
    assert (
        len(download()[1]) == 39
        and (tmp_path / "large.tar").read_bytes() == files["large.tar"]
    )


@pytest.mark.parametrize("largest", [2, 14])
def test_skewed_group_is_bin_packed_across_tasks(spark, as_if_large, largest):
    columns = (
        "IF(id < 3, 'few', 'hot') AS kind",
        "id",
        f"pmod(xxhash64(id), {largest}) AS size",
    )
    df = spark.range(90).selectExpr(*columns)
    binned_rows = collect_sorted_tuples(
        assign_bins(df, "kind", ["id"], "size", 10, "bin"), "*"
    )
    assert [row[:3] for row in binned_rows] == collect_sorted_tuples(df, "*")
    for group_rows in plain.group(binned_rows, lambda row: row[0]).values():
        bins = [
            (n, [row[2] for row in bin_rows])
            for n, bin_rows in groupby(group_rows, lambda row: row[3])
        ]
        assert [bin_id for bin_id, _ in bins] == list(range(len(bins)))
        assert all(sum(sizes) <= 10 or len(sizes) == 1 for _, sizes in bins)
        assert all(sum(a) + sum(b) > 10 for (_, a), (_, b) in pairwise(bins))


def test_remote_batches_are_repacked_with_one_request_per_shard(
    spark, website, tmp_path, monkeypatch, configure
):
    configure({web.HEADERS_SETTING: "{}"})
    header = ",".join(column.split()[0] for column in CATALOG_SCHEMA.split(", "))
    lines = (
        f"V1_S1_I1_P{n},{path[:-4].replace('/', ',')}" for n, path in enumerate(SHARDS)
    )
    input_files = {
        "catalog.csv": "\n".join([header, *lines]),
        "headers": "Authorization: Bearer made-up",
    }
    monkeypatch.chdir(
        write_tree(
            tmp_path, {name: text.encode() for name, text in input_files.items()}
        )
    )
    website.publish(SHARDS, ranges=False, token="Bearer made-up")
    command = (
        f"repack-shards --source {BASE_URL} --headers-file headers --listed-in catalog.csv "
        "--output new --state state --reports reports --shard-bytes 2500 --batch-paths a/b/0000"
    )
    assert main(command.split()) == 0
    assert (
        sorted(request["target"][1:] for request in website.requests("GET"))
        == list(SHARDS)[:2]
    )
    repacked = {
        path: plain.read_tar(data) for path, data in read_tree(tmp_path / "new").items()
    }
    assert {path: list(members.items()) for path, members in repacked.items()} == {
        f"a/b/0000/000{n - 1}.tar": sorted(_make_bundle(n, 1) + _make_bundle(n, 2))
        for n in (1, 2)
    }
    excluded_members = read_report(tmp_path / "reports/members_left_out")
    assert {row["name"]: row["reason"] for row in excluded_members} == {
        "deep/notes.txt": "no file of a recording",
        "old/V1_S1_I1_P1.wav": "repeated in the batch",
    }

    first_output = read_tree(tmp_path / "new")
    website.publish({}, answers={"a/b/0000/0001.tar": (503, {})})
    assert main(command.split()) == 0
    assert read_tree(tmp_path / "new") == first_output and not website.requests("GET")


def test_repack_resumes_after_crash_and_applies_new_size_limit(
    spark, tmp_path, monkeypatch
):
    shards_df = make_dataframe(spark, "shard_archives", make_store_rows(SHARDS))
    target = tmp_path / "new"

    def repack(*limits: int) -> set[tuple[str, int]]:
        outcome = repacking.repack_shards(
            shards_df, target, tmp_path / "state", tmp_path / "r", *limits
        )
        return set(collect_sorted_tuples(outcome.results, "batch_path", "archive_idx"))

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="Python worker"
    ):
        patch.setattr(
            tasks, "Staging", _make_object_store_class(stop_at="0001/0000.tar")
        )
        repack(100, 1)
    assert repack(100) == {("a/b/0001", 0)}
    assert sorted(_read_visible_files(spark, target)) == list(SHARDS)[:3]
    assert len(read_report(tmp_path / "r/members_left_out")) == 2
    assert len(read_report(tmp_path / "r/unsound_shards")) == 1

    assert repack(10**6) == {("a/b/0000", 0), ("a/b/0001", 0)}
    assert sorted(read_tree(target / "a/b")) == ["0000/0000.tar", "0001/0000.tar"]
