"""End-to-end tests of job outputs, using real directories and the CLI.

All recordings are synthetic, and some are deliberately corrupted.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pytest
from pyspark.sql.functions import expr

from duologue.cli import main
from duologue.operators import audio, cohorts, manifest, media, shards
from duologue.plans import decoding, frames, stereo
from duologue.plans.shards import read_samples
from duologue.sources import stores
from tests.support import plain
from tests.support.builders import (
    make_high_bit_depth_wav,
    make_jsonl,
    make_noise,
    make_npy,
    make_npz,
    segments,
    make_sidecar,
    make_store_rows,
    make_tar,
    wav,
)
from tests.support.compare import read_report, collect_sorted_tuples
from tests.support.corpus import make_dataframe, read_tree, write_tables, write_tree

INTERACTION_KEY = "V00_S0001_I07"
LEFT = f"{INTERACTION_KEY}_P1"
RIGHT = f"{INTERACTION_KEY}_P2A"
BROKEN = "V00_S0001_I08_P1"
SCOPE = "naturalistic/test"
FOLDERS = {
    RIGHT: f"{SCOPE}/0003/0000",
    LEFT: f"{SCOPE}/0003/0001",
    BROKEN: f"{SCOPE}/0004/0000",
}
AUDIO = {
    LEFT: wav(make_noise(900)),
    RIGHT: wav(make_noise(441, 2, seed=1), 44_100),
    BROKEN: wav(make_noise(9)),
}
POSE = np.arange(6).reshape(2, 3) / 7
VAD = segments((0.5, 0.25), (0, 1, False))


@pytest.fixture
def site(tmp_path, monkeypatch):
    """Set up a working directory with metadata files, an object store and shards."""
    score_columns = ",".join(f"{trait}_raw" for trait in cohorts.TRAITS)
    flag_columns = "has_annotation_1p,has_annotation_3p,has_imitator_movement"
    catalog_lines = [
        f"{file_id},{folder.replace('/', ',')},0,0,0"
        for file_id, folder in FOLDERS.items()
    ]
    csv_lines = {
        "filelist": [
            f"file_id,label,split,batch_idx,archive_idx,{flag_columns}",
            *catalog_lines,
        ],
        "interactions": ["prompt_hash,interaction_type", "07,ipc_conversation"],
        "relationships": [
            "vendor_id,session_id,relationship,relationship_detail",
            "V00,0001,a,b",
        ],
        "participants": [
            f"vendor_id,participant_id,{score_columns}",
            "00,1,1,1,1,1,1",
            "00,2A,2,2,2,2,2",
        ],
    }
    write_tree(
        tmp_path / "csv",
        {f"{name}.csv": "\n".join(lines).encode() for name, lines in csv_lines.items()},
    )
    objects = {
        f"audio/{file_id}.wav": content for file_id, content in AUDIO.items()
    } | {
        f"video/{LEFT}.mp4": b"moving pictures",
        f"smplh/body_pose/{LEFT}.npy": make_npy(POSE),
        f"movement_v4/is_valid/{LEFT}.npy": make_npy([True, False]),
        f"metadata/vad/{LEFT}.jsonl": make_jsonl(*VAD),
        f"annotations/3P-V/{LEFT}.json": b'{"annotations": ["nods"]}',
        f"metadata/vad/{BROKEN}.jsonl": b'{"start": ',
    }
    write_tree(tmp_path / "store" / SCOPE, objects)
    left_members = {
        "wav": AUDIO[LEFT],
        "json": make_sidecar((0.5, 0.25), (0, 1)),
        "npz": make_npz({"a:b": POSE}),
        "mp4": b"v",
    }
    write_tree(
        tmp_path / "tars",
        {
            f"{FOLDERS[LEFT]}.tar": make_tar(
                *((f"./{LEFT}.{ext}", data) for ext, data in left_members.items())
            ),
            f"{FOLDERS[RIGHT]}.tar": make_tar((f"{RIGHT}.wav", AUDIO[RIGHT])),
            f"{FOLDERS[BROKEN]}.tar": make_tar(
                (f"{BROKEN}.wav", AUDIO[BROKEN]), ("../outside", b"")
            ),
        },
    )
    monkeypatch.chdir(tmp_path)
    return tmp_path


@pytest.fixture
def run(spark, site):
    """Return a CLI runner that adds default paths to ingest and repair commands."""

    def run_command(command: str) -> int:
        if command.startswith(("ingest", "repair")):
            source = "tars" if "shards" in command else "store"
            command += f" --catalog csv/filelist.csv --source {source}"
            command += " --target tree --reports reports"
        return main(command.split())

    return run_command


def _get_modification_times(folder) -> dict:
    return {path: os.stat(folder / path).st_mtime_ns for path in read_tree(folder)}


def _check_stereo_corpus(folder) -> None:
    files = read_tree(folder)
    assert sorted(files) == [
        "channel_map.csv",
        f"vad/{INTERACTION_KEY}.json",
        f"wavs/{INTERACTION_KEY}.wav",
    ]
    assert files["channel_map.csv"].decode().splitlines() == [
        "interaction_key,channel_0_file_id,channel_0_participant,channel_1_file_id,"
        "channel_1_participant",
        f"{INTERACTION_KEY},{LEFT},P1,{RIGHT},P2",
    ]
    assert json.loads(files[f"vad/{INTERACTION_KEY}.json"]) == [
        [[0.5, 0.25], [0, 1]],
        [],
    ]
    mixed = plain.read_wav(files[f"wavs/{INTERACTION_KEY}.wav"])
    (pair,) = plain.pairs(
        {f"{file_id}.wav": AUDIO[file_id] for file_id in (LEFT, RIGHT)}
    )
    assert mixed.rate == 16_000 and mixed.integers.shape == (300, 2)
    np.testing.assert_array_equal(mixed.integers.T, np.rint(pair.stereo * 32768))


def test_ingest_recordings_writes_bundles_idempotently(run, site):
    command = f"ingest-recordings --keys {LEFT} {RIGHT} {BROKEN} V9_S9_I9_P9 nonsense"
    assert run(command) == 0
    files, left_stem, right_stem = read_tree(site / "tree"), *(
        f"{FOLDERS[file_id]}/{file_id}" for file_id in (LEFT, RIGHT)
    )
    expected_extensions = [(left_stem, "json mp4 npz wav"), (right_stem, "json wav")]
    assert set(files) == {
        f"{stem}.{ext}" for stem, exts in expected_extensions for ext in exts.split()
    }
    assert (files[f"{left_stem}.wav"], files[f"{left_stem}.mp4"]) == (
        AUDIO[LEFT],
        b"moving pictures",
    )
    assert json.loads(files[f"{right_stem}.json"]) == {"id": RIGHT}
    assert json.loads(files[f"{left_stem}.json"]) == {
        "id": LEFT,
        "metadata:vad": VAD,
        "annotations:3P-V": {"annotations": ["nods"]},
    }
    tensors = plain.read_npz(files[f"{left_stem}.npz"])
    assert list(tensors) == ["movement_v4:is_valid", "smplh:body_pose"]
    np.testing.assert_array_equal(
        tensors["smplh:body_pose"], POSE.astype("float32"), strict=True
    )

    rejected = {
        row["key_text"]: row["problem"]
        for row in read_report(site / "reports/rejected_keys")
    }
    assert rejected == {"V9_S9_I9_P9": "unknown", "nonsense": "malformed"}
    assert [
        row["file_id"] for row in read_report(site / "reports/recording_problems")
    ] == [BROKEN]

    write_tree(site / "tree", {f"{left_stem}.json": b"{", f"{left_stem}.npz": b""})
    assert run(command) == 0 and read_tree(site / "tree") == files


def test_ingest_fetches_only_selected_files_and_modalities(run, site):
    (site / "sessions.json").write_text('["V00_S0001"]')
    filter_args = "--files-per-session 2 --no-video --groups metadata --label naturalistic --split test"
    assert run(f"ingest-sessions --keys sessions.json {filter_args}") == 0
    filenames = {path.split("/")[-1] for path in read_tree(site / "tree")}
    assert filenames == {
        f"{file_id}.{ext}" for file_id in (LEFT, RIGHT) for ext in ("wav", "json")
    }


@pytest.mark.parametrize(
    "command", [f"ingest-pairs --keys {INTERACTION_KEY}", "ingest-sample --unit pairs"]
)
def test_dry_run_writes_manifest_without_fetching(run, site, command):
    assert run(f"{command} --label naturalistic --split test --dry-run") == 0
    assert (
        len(read_report(site / "reports/manifest")) == 100
        and not (site / "tree").exists()
    )


def test_commands_fail_on_empty_or_missing_input(run, capsys):
    assert run("ingest-sample --label unheard-of") == 1
    assert run("preprocess --input csv --output stereo --reports reports") == 1
    assert run("load-catalog --input absent.csv --output table --reports reports") == 1
    assert (
        run(
            "refresh-bundles --catalog csv/filelist.csv --source typo --target t --state s"
        )
        == 1
    )
    stderr = capsys.readouterr().err
    assert all(
        text in stderr
        for text in ("No recording", "No pair", "Cannot read", "nothing at")
    )


def test_restart_skips_completed_shards_and_retries_failures(run, site):
    source_files = read_tree(site / "tars")
    assert run("ingest-all-shards") == 1
    files = read_tree(site / "tree")
    assert len(files) == 5 and files[f"{FOLDERS[LEFT]}/{LEFT}.wav"] == AUDIO[LEFT]
    assert read_tree(site / "tars") == source_files
    (failed,) = read_report(site / "reports/failed_shards")
    assert (
        failed["shard_path"] == f"{FOLDERS[BROKEN]}.tar"
        and "leads out" in failed["problem"]
    )

    mtimes_before = _get_modification_times(site / "tree")
    write_tree(
        site / "tars",
        {failed["shard_path"]: make_tar((f"{BROKEN}.wav", AUDIO[BROKEN]))},
    )
    assert run("ingest-all-shards") == 0
    summary = read_report(site / "reports/run_summary")[0]
    assert [summary[column] for column in ("scope", "extracted", "skipped")] == [
        "all",
        "1",
        "2",
    ]
    assert mtimes_before.items() < _get_modification_times(site / "tree").items()


def test_keep_tars_copies_shards_without_extracting(run, site):
    filter_args = "--label naturalistic --split test --batches 3 --archives 1 9"
    assert run(f"ingest-shards {filter_args} --keep-tars") == 1
    path = f"{FOLDERS[LEFT]}.tar"
    assert read_tree(site / "tree") == {path: read_tree(site / "tars")[path]}
    assert [row["status"] for row in read_report(site / "reports/failed_shards")] == [
        "missing"
    ]


def test_long_recording_is_resampled_into_contiguous_chunks(spark, tmp_path):
    content = wav(make_noise(1_000_000))
    resampled_df = audio.resample(
        stores.list_file_tree(spark, write_tree(tmp_path, {"a.wav": content}))
    )
    offsets, chunks = zip(
        *collect_sorted_tuples(resampled_df, "first_sample", "samples")
    )
    assert offsets == (0, 160_000, 320_000)
    expected = plain.resample(plain.read_wav(content))
    np.testing.assert_allclose(np.concatenate(chunks), expected, atol=1e-7)


def test_failed_pair_leaves_no_output_and_does_not_block_others(run, site):
    run("ingest-all-shards")
    valid_wav = AUDIO[LEFT]
    invalid_pairs = {
        "V1_S1_I1_P1.wav": valid_wav,
        "V1_S1_I1_P2.wav": valid_wav[:-1],
        "V1_S1_I3_P1.wav": valid_wav,
    }
    invalid_pairs |= {
        "V1_S1_I2_P1.wav": valid_wav,
        "V1_S1_I2_P2.wav": valid_wav,
        "V1_S1_I2_P2.json": b"{",
    }
    write_tree(site / "tree", invalid_pairs)
    for _ in range(2):
        assert run("preprocess --input tree --output stereo --reports reports") == 0
        _check_stereo_corpus(site / "stereo")
    assert read_report(site / "reports/pair_counts") == [{"found": "3", "written": "1"}]
    assert len(read_report(site / "reports/failed_pairs")) == 2
    assert [
        row["takes"] for row in read_report(site / "reports/skipped_interactions")
    ] == ["1"]

    run(
        "preprocess --input tree --output by_path --reports reports --channel-order path"
    )
    assert (
        f"{INTERACTION_KEY},{RIGHT},P2,{LEFT},P1"
        in (site / "by_path/channel_map.csv").read_text()
    )


def test_shards_to_stereo_skips_completed_batches(spark, site):
    def mix_shards() -> list:
        shards_df = stores.list_file_tree(spark, "tars")
        results_df = stereo.shards_to_stereo(
            shards_df, "stereo", "state", "reports", wave_bytes=8000
        )
        return collect_sorted_tuples(results_df, "corpus", "interaction_key")

    assert mix_shards() == [(f"{SCOPE}/0003/", INTERACTION_KEY)]
    _check_stereo_corpus(site / "stereo" / SCOPE / "0003")
    assert len(read_report(site / "reports/unsound_shards")) == 1

    mtimes_before = _get_modification_times(site / "stereo" / SCOPE / "0003")
    repaired_tar = make_tar(*((f"{BROKEN[:-1]}{n}.wav", AUDIO[BROKEN]) for n in (1, 2)))
    write_tree(site / "tars", {f"{FOLDERS[BROKEN]}.tar": repaired_tar})
    assert mix_shards() == [(f"{SCOPE}/0004/", BROKEN[:-3])]
    assert _get_modification_times(site / "stereo" / SCOPE / "0003") == mtimes_before


def test_batch_with_failed_transfer_is_retried(spark, site):
    shards_df = make_dataframe(
        spark, "shard_archives", make_store_rows(read_tree(site / "tars"))
    )
    incomplete_df = shards_df.withColumn(
        "content", expr(f"IF(path = '{FOLDERS[LEFT]}.tar', NULL, content)")
    )
    pair_counts = [
        stereo.shards_to_stereo(df, "stereo", "state", "reports").count()
        for df in (incomplete_df, shards_df)
    ]
    assert pair_counts == [0, 1]


def test_cohort_to_stereo_runs_all_four_stages(run, site):
    assert run("cohort-to-stereo --metadata csv --source store --output all") == 0
    _check_stereo_corpus(site / "all/stereo")
    assert run("interaction-table --metadata csv --output apart/interactions") == 0
    assert run("cohort --input apart/interactions --output apart") == 0
    assert json.loads((site / "apart/sessions.json").read_text()) == ["V00_S0001"]
    assert read_tree(site / "apart").items() < read_tree(site / "all").items()


def test_stream_shards_extracts_each_tar_once(spark, run, site):
    command = "stream-shards --input tars --target tree --output log --state state"
    assert run(command) == 0
    mtimes_before = _get_modification_times(site / "tree")
    write_tree(site / "tars", {"à part/1 #.tar": make_tar(("x.wav", b"late"))})
    os.utime(site / "tars/à part/1 #.tar", (10**9, 10**9))
    assert run(command) == 0
    assert dict(
        collect_sorted_tuples(
            spark.read.parquet(str(site / "log")), "shard_path", "members"
        )
    ) == {
        **{
            f"{FOLDERS[file_id]}.tar": count
            for file_id, count in ((LEFT, 4), (RIGHT, 1), (BROKEN, 0))
        },
        "à part/1 #.tar": 1,
    }
    assert mtimes_before.items() < _get_modification_times(site / "tree").items()
    assert (site / "tree/à part/1 #/x.wav").read_bytes() == b"late"


def test_outage_fails_command_and_preserves_existing_bundles(run, site):
    assert run(f"ingest-recordings --keys {LEFT}") == 0
    files = read_tree(site / "tree")
    objects = make_store_rows(read_tree(site / "store"))
    outage_rows = [
        row | {"http_status": 200 if "is_valid" in row["path"] else 503}
        for row in objects
    ]
    write_tables(site / "data", {"remote_objects": outage_rows})
    path_args = (
        "--catalog csv/filelist.csv --source data/remote_objects.parquet --target tree"
    )
    assert (
        main(f"ingest-recordings --keys {LEFT} {path_args} --reports reports".split())
        == 1
    )
    assert read_tree(site / "tree") == files
    (problem,) = read_report(site / "reports/recording_problems")
    assert "kept the earlier npz file" in problem["problem"]


@pytest.mark.parametrize("ending", ["wav", "json"])
def test_previous_output_is_quarantined_when_pair_fails_on_rerun(run, site, ending):
    write_tree(
        site / "tree", {f"{file_id}.wav": AUDIO[file_id] for file_id in (LEFT, RIGHT)}
    )
    write_tree(site / "stereo", {"wavs/mine.wav": b"not from this job"})
    command = "preprocess --input tree --output stereo --reports reports"
    run(command)
    written = {
        path: data
        for path, data in read_tree(site / "stereo").items()
        if INTERACTION_KEY in path
    }
    write_tree(site / "tree", {f"{LEFT}.{ending}": b"damaged"})
    run(command)
    (quarantine_dir,) = (site / "stereo/withdrawn").iterdir()
    assert len(written) == 2 and read_tree(quarantine_dir) == written
    assert {*read_tree(site / "stereo/wavs"), *read_tree(site / "stereo/vad")} == {
        "mine.wav"
    }
    assert INTERACTION_KEY not in (site / "stereo/channel_map.csv").read_text()


def test_any_depth_flag_mixes_high_bit_depth_audio(run, site):
    left, right = (plain.read_wav(AUDIO[file_id]) for file_id in (LEFT, RIGHT))
    files = {
        f"{LEFT}.wav": make_high_bit_depth_wav(left.integers / 32768, "i3", left.rate),
        f"{LEFT}.json": make_sidecar((0.5, 0.25), (0, 1)),
        f"{RIGHT}.wav": make_high_bit_depth_wav(
            right.integers / 32768, "f4", right.rate
        ),
    }
    write_tree(site / "tree", files)
    assert (
        run("preprocess --input tree --output stereo --reports reports --any-depth")
        == 0
    )
    _check_stereo_corpus(site / "stereo")


def test_path_filters_are_pushed_down_and_reports_survive_interruption(
    spark, site, monkeypatch, capsys
):
    failing_tar = make_tar(
        ("V1_S1_I1_P1.wav", b""), ("V1_S1_I1_P2.wav", b""), ("V1_S1_I2_P1.wav", b"")
    )
    shard_rows = make_store_rows(
        read_tree(site / "tars") | {"a/0.tar": failing_tar, "a/1.tar": b"junk"}
    )
    write_tables(site / "data", {"shard_archives": shard_rows})
    shards_df = stores.open_store(spark, "data/shard_archives.parquet")
    original_mix_batches = stereo._mix_batches
    captured_dfs = []

    def interrupt_second_call(range_df, *args):
        captured_dfs.append(range_df)
        if len(captured_dfs) == 2:
            raise KeyboardInterrupt
        return original_mix_batches(range_df, *args)

    monkeypatch.setattr(stereo, "_mix_batches", interrupt_second_call)
    with pytest.raises(KeyboardInterrupt):
        stereo.shards_to_stereo(shards_df, "stereo", "state", "reports", wave_bytes=1)
    captured_dfs[0].explain("formatted")
    pushdown_pattern = r"PushedFilters: .*GreaterThanOrEqual\(path,a/0.tar\), LessThanOrEqual\(path,a/1.tar\)"
    assert re.search(pushdown_pattern, capsys.readouterr().out)
    for new_pairs in (1, 0):
        assert (
            stereo.shards_to_stereo(shards_df, "stereo", "state", "reports").count()
            == new_pairs
        )
        assert read_report(site / "reports/pair_counts") == [
            {"found": "2", "written": "1"}
        ]
        report_names = ("unsound_shards", "failed_pairs", "skipped_interactions")
        assert [len(read_report(site / "reports" / name)) for name in report_names] == [
            2,
            1,
            1,
        ]


def test_partially_extracted_shards_are_repaired_idempotently(run, site):
    left_stem = f"{FOLDERS[LEFT]}/{LEFT}"
    unrelated_files = {
        f"{FOLDERS[LEFT]}/notes.txt": b"mine",
        f"{FOLDERS[BROKEN]}/leftover.tmp": b"",
    }
    write_tree(
        site / "tree",
        {
            f"{left_stem}.wav": AUDIO[LEFT][:50],
            f"{left_stem}.mp4": b"v",
            **unrelated_files,
        },
    )
    mtimes_before = _get_modification_times(site / "tree")
    command = "repair-shards"
    assert run(command) == 1
    members = plain.read_tar(read_tree(site / "tars")[f"{FOLDERS[LEFT]}.tar"]).items()
    assert read_tree(site / "tree") == unrelated_files | {
        f"{FOLDERS[LEFT]}/{name}": data for name, data in members
    }
    mtimes_after = _get_modification_times(site / "tree")
    assert [
        path for path in mtimes_before if mtimes_before[path] != mtimes_after[path]
    ] == [f"{left_stem}.wav"]
    assert [row["status"] for row in read_report(site / "reports/failed_shards")] == [
        "error"
    ]
    assert run(command) == 1 and _get_modification_times(site / "tree") == mtimes_after


def test_selected_shards_are_decoded_into_table(spark, run, site):
    high_bit_depth_tar = make_tar(
        ("x.wav", make_high_bit_depth_wav([0.5, -0.25, 2**-23], "i3", rate=2)),
        ("x.npz", b"damaged"),
    )
    write_tree(site / "tars", {f"{SCOPE}/0003/0002.tar": high_bit_depth_tar})
    command = (
        "decode-shards --catalog csv/filelist.csv --source tars --output values --reports reports "
        "--label naturalistic --split test --batches 3 --archives"
    )
    assert run(f"{command} 1 2") == 0 and run(f"{command} 2 9") == 1
    decoded_df = decoding.read_decoded(spark, "values")
    assert collect_sorted_tuples(
        decoded_df, "sample_key", "item", "block_idx", "shape", "numbers"
    ) == [
        (LEFT, "json", 0, None, None),
        (LEFT, "npz:a:b", 0, [2, 3], POSE.ravel().tolist()),
        (LEFT, "wav", 0, [900, 1], plain.read_wav(AUDIO[LEFT]).mono.tolist()),
        ("x", "wav", 0, [2, 1], [0.5, -0.25]),
        ("x", "wav", 1, [1, 1], [2**-23]),
    ]
    assert [
        row["member"] for row in read_report(site / "reports/unreadable_members")
    ] == ["x.npz"]
    assert len(read_report(site / "reports/failed_shards")) == 1


def test_url_input_without_catalog_is_rejected(run, capsys):
    path_args = (
        "--input https://store.invalid --output stereo --state state --reports reports"
    )
    assert run(f"shards-to-stereo {path_args}") == 1
    assert "cannot be listed" in capsys.readouterr().err


def test_pairs_are_aligned_across_blocks_and_overwritten_on_rerun(spark, run, site):
    signal = make_noise(170_000).ravel() / 32768
    pose = np.arange(204.0).reshape(102, 2)
    tensors = make_npz(
        {"smplh:body_pose": pose, "smplh:is_valid": np.arange(101) != 100}
    )
    files = {
        f"{LEFT}.wav": make_high_bit_depth_wav(signal, "f4"),
        f"{LEFT}.npz": tensors,
        f"{RIGHT}.npz": b"cut",
    }
    write_tree(site / "tree", files | {f"{RIGHT}.wav": AUDIO[RIGHT]})
    for partner_wav in (AUDIO[BROKEN], b"damaged"):
        write_tree(
            site / "tree",
            {f"{BROKEN}.wav": AUDIO[BROKEN], f"{BROKEN}2.wav": partner_wav},
        )
        assert run("align-frames --input tree --output frames --reports reports") == 0
    assert sorted(
        path.startswith("withdrawn/") for path in read_tree(site / "frames")
    ) == [0, 1]
    frames_df = frames.read_frames(spark, "frames")
    left_df = frames_df.filter("channel = 0")
    frame_indices, poses, audio_chunks = zip(
        *collect_sorted_tuples(left_df, "frame_idx", "body_pose", "audio")
    )
    assert frame_indices == tuple(range(107)) and frames_df.count() == 2 * 107
    assert poses[99:103] == ([198, 199], None, [202, 203], None)
    np.testing.assert_array_equal(
        np.concatenate(audio_chunks), np.pad(signal, (0, 1200))
    )
    (unreadable,) = read_report(site / "reports/unreadable_tensors")
    assert unreadable["path"] == f"{RIGHT}.npz"
