"""Tests that streaming and batch results match regardless of arrival order, restarts and replays."""

from __future__ import annotations

import random
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from duologue.operators.manifest import RECORDING_KEYS
from duologue.queries.equivalents import load_sql
from duologue.queries.streams import stream_pair_arrivals
from duologue.sinks.keyed_table import KeyedTable
from duologue.sources.stores import with_uri
from duologue.sources.tables import stream_table
from duologue.streaming import arrivals, progress
from tests.support import brute_force, plain
from tests.support.awkward import edge_case_tables
from tests.support.builders import make_store_rows, make_tar
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.corpus import (
    Corpus,
    append_parquet_file,
    read_tree,
    write_tables,
    write_tree,
)


def _stream_table_with_crash(spark, base_dir, table: str, start_query) -> Corpus:
    """Stream a table in two random halves, simulating a crash before the first is committed."""
    rows = edge_case_tables()[table]
    random.Random(0).shuffle(rows)
    data_dir = base_dir / "data"

    def run_stream(checkpoint: str) -> int:
        query = start_query(
            stream_table(spark, data_dir, table),
            base_dir / "output",
            base_dir / checkpoint,
        )
        query.awaitTermination()
        return sum(batch.numInputRows for batch in query.recentProgress)

    write_tables(data_dir, {table: rows[::2]})
    assert run_stream("first")
    shutil.copytree(
        base_dir / "first",
        base_dir / "crashed",
        ignore=shutil.ignore_patterns("commits"),
    )
    append_parquet_file(data_dir, table, rows[1::2])
    assert run_stream("crashed")
    files = read_tree(base_dir / "output")
    assert run_stream("crashed") == 0 and read_tree(base_dir / "output") == files
    return Corpus(data_dir)


@pytest.mark.parametrize(
    ("query", "table", "start", "keys"),
    [
        (
            "stream_recording_progress",
            "remote_objects",
            progress.track_recordings,
            RECORDING_KEYS,
        ),
        (
            "stream_rollout_daily",
            "remote_objects",
            progress.track_rollout,
            progress.DAY_AND_GROUP_KEYS,
        ),
        (
            "stream_speaker_totals",
            "vad_segments",
            progress.track_speakers,
            progress.SPEAKER_KEYS,
        ),
    ],
)
def test_running_totals(spark, tmp_path, query, table, start, keys):
    input_corpus = _stream_table_with_crash(spark, tmp_path, table, start)
    totals_df = KeyedTable(spark, tmp_path / "output", keys).read()
    assert_same_rows(collect_dicts(totals_df), input_corpus.sql(load_sql(query)))


def test_each_matched_pair_is_logged_once(spark, tmp_path):
    input_corpus = _stream_table_with_crash(
        spark, tmp_path, "local_files", arrivals.match_arriving_takes
    )
    log_df = KeyedTable(spark, tmp_path / "output", arrivals.MATCH_KEYS).read()
    assert_same_rows(
        collect_dicts(log_df), input_corpus.sql(load_sql("stream_pair_arrivals"))
    )
    expected_takes = plain.group_recordings_by_interaction(
        brute_force.files(input_corpus, "local_files")
    ).values()
    takes_df = KeyedTable(spark, tmp_path / "output/takes", ["path"]).read()
    assert collect_sorted_tuples(takes_df, "path") == sorted(
        (path,) for paths in expected_takes for path in paths
    )


def test_duplicate_takes_are_not_compared_with_each_other(spark, tmp_path):
    duplicates = {f"{n}/V1_S1_I1_P1.wav": b"" for n in range(30_000)}
    append_parquet_file(
        tmp_path, "local_files", make_store_rows(duplicates | {"V1_S1_I1_P2.wav": b""})
    )
    assert stream_pair_arrivals(spark, tmp_path).count() == len(duplicates)


def test_each_shard_is_stored_and_logged_once(spark, tmp_path):
    def start_query(stream_df, *locations):
        return arrivals.ingest_arriving_shards(stream_df, tmp_path / "tree", *locations)

    input_corpus = _stream_table_with_crash(
        spark, tmp_path, "shard_archives", start_query
    )
    log_df = spark.read.parquet(str(tmp_path / "output")).drop("problem")
    assert_same_rows(
        collect_dicts(log_df), list(brute_force.stream_shard_ingest(input_corpus))
    )
    sizes = {
        path: len(content) for path, content in read_tree(tmp_path / "tree").items()
    }
    assert sizes == {
        m["target_path"]: m["member_bytes"]
        for m in brute_force.shard_members(input_corpus)
    }


def test_unreadable_shard_is_retried_after_restart(spark, tmp_path):
    append_parquet_file(tmp_path, "shard_archives", make_store_rows({"a.tar": None}))
    stream_df = stream_table(spark, tmp_path, "shard_archives").drop("content")
    locations = [tmp_path / name for name in ("tree", "log", "checkpoint")]

    # Simulate a broken mount by creating a directory at the file's path.
    broken_dir = write_tree(tmp_path / "broken", {"a.tar/inside": b""})
    with pytest.raises(StreamingQueryException, match="Cannot read a.tar"):
        arrivals.ingest_arriving_shards(
            with_uri(stream_df, broken_dir), *locations
        ).awaitTermination()
    repaired_dir = write_tree(tmp_path / "mended", {"a.tar": make_tar(("x", b"1"))})
    arrivals.ingest_arriving_shards(
        with_uri(stream_df, repaired_dir), *locations
    ).awaitTermination()
    assert read_tree(tmp_path / "tree") == {"a/x": b"1"}


def test_ingest_completes_directories_with_stale_files_or_missing_members(
    spark, tmp_path
):
    members = {"x": b"1", "y": b"22", "deep/z": b"333"}
    append_parquet_file(
        tmp_path,
        "shard_archives",
        make_store_rows({f"{n}.tar": make_tar(*members.items()) for n in "abc"}),
    )
    existing_files = {
        "a/leftover.tmp": b"",
        "b/x": b"1",
        "b/y": b"222",
        "c/deep": b"in the way",
    }
    target = tmp_path / "tree"
    write_tree(target, existing_files)

    def ingest(run_name: str) -> dict:
        stream_df = stream_table(spark, tmp_path, "shard_archives")
        log_dir = tmp_path / run_name / "log"
        arrivals.ingest_arriving_shards(
            stream_df, target, log_dir, log_dir.with_name("state")
        ).awaitTermination()
        statuses = collect_sorted_tuples(
            spark.read.parquet(str(log_dir)), "shard_path", "status"
        )
        assert statuses == [
            ("a.tar", "ingested"),
            ("b.tar", "ingested"),
            ("c.tar", "rejected"),
        ]
        return {path: (target / path).stat().st_ino for path in read_tree(target)}

    original_inode = (target / "b/x").stat().st_ino
    inodes = ingest("first")
    assert read_tree(target) == existing_files | {
        f"{n}/{m}": members[m] for n in "ab" for m in members
    }
    assert inodes["b/x"] == original_inode and ingest("replay") == inodes


def test_matches_for_one_interaction_are_distributed_across_tasks(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        "local_files",
        make_store_rows({f"V1_S1_I1_P{n}.wav": b"" for n in range(900)}),
    )
    matches_df = stream_pair_arrivals(spark, tmp_path).withColumn(
        "part", input_file_name()
    )
    assert matches_df.count() == matches_df.distinct().count() == 900 * 899 // 2
    assert (
        matches_df.filter("second_path = 'V1_S1_I1_P99.wav'")
        .select("part")
        .distinct()
        .count()
        > 2
    )


def test_micro_batch_updates_state_only_for_its_own_keys(spark, tmp_path):
    def make_segments(file_ids: range) -> list[dict]:
        defaults = {"speaker": "hot", "pos": 0, "start_s": 0.0, "end_s": 1.0}
        return [defaults | {"file_id": str(n)} for n in file_ids]

    locations = tmp_path / "totals", tmp_path / "state"
    for file_ids in (range(5000), range(4999, 5001)):
        append_parquet_file(tmp_path, "vad_segments", make_segments(file_ids))
        query = progress.track_speakers(
            stream_table(spark, tmp_path, "vad_segments"), *locations
        )
        query.awaitTermination()
    assert {
        state.numRowsUpdated for state in query.recentProgress[0].stateOperators
    } == {1}
    assert not list(locations[1].rglob("*.parquet"))
    totals_df = KeyedTable(spark, locations[0], progress.SPEAKER_KEYS).read()
    assert collect_sorted_tuples(totals_df, "*") == [
        ("hot", 5001, 5001, 5001, 5_001_000)
    ]


def _track_speakers(spark, base_dir, segments: list[dict]):
    """Stream new VAD segments and return the sorted state row counts and running speaker totals."""
    append_parquet_file(
        base_dir,
        "vad_segments",
        [{"start_s": 0.0, "end_s": 1.0} | segment for segment in segments],
    )
    vad_df = stream_table(spark, base_dir, "vad_segments")
    query = progress.track_speakers(vad_df, base_dir / "totals", base_dir / "state")
    query.awaitTermination()
    state_row_counts = sorted(
        state.numRowsTotal for state in query.recentProgress[0].stateOperators
    )
    return state_row_counts, collect_sorted_tuples(
        KeyedTable(spark, base_dir / "totals", progress.SPEAKER_KEYS).read(), "*"
    )


def test_state_keys_are_salted_only_for_long_recordings(spark, tmp_path):
    short_recording_rows = [
        {"speaker": "a", "file_id": str(n // 50), "pos": n % 50} for n in range(500)
    ]
    state_row_counts, _ = _track_speakers(spark, tmp_path, short_recording_rows)
    assert state_row_counts == [1, 10, 10, 500]

    long_recording_rows = [
        {"speaker": "a", "file_id": "long", "pos": pos} for pos in range(20_000)
    ]
    state_row_counts, totals = _track_speakers(spark, tmp_path, long_recording_rows)
    assert state_row_counts == [1, 11, 10 + 8, 20_500]
    assert totals == [("a", 11, 20_500, 20_500, 20_500_000)]


def test_speaker_totals_count_edge_case_and_duplicate_segments_once(spark, tmp_path):
    segments = [
        *(
            {"speaker": "a", "file_id": "x", "pos": pos}
            for pos in (None, -(2**31), 0, 2**31 - 1)
        ),
        {"speaker": "a", "file_id": None, "pos": 0},
        {"speaker": "", "file_id": "", "pos": 0, "end_s": None},
        {"speaker": None, "file_id": "y", "pos": 0},
    ]
    for _ in range(2):
        _, totals = _track_speakers(spark, tmp_path, segments * 2)
        assert totals == [("", 1, 1, 0, 0), ("a", 2, 5, 5, 5000)]
