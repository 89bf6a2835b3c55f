"""Validate each built-in query against its SQL, a brute-force reference, or its invariants."""

from __future__ import annotations

import hashlib
import json
import re
from bisect import bisect_left, bisect_right
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pytest

from duologue.queries.equivalents import SQL_FOLDER
from duologue.queries.lookup import all_queries
from tests.support import brute_force, plain
from tests.support.brute_force import term
from tests.support.compare import collect_dicts
from tests.support.plain import group

QUERIES = all_queries()
QUERIES_WITH_SQL = sorted(path.stem for path in SQL_FOLDER.glob("*.sql"))
QUERIES_WITH_BRUTE_FORCE = sorted(
    name for name in QUERIES if hasattr(brute_force, name)
)


@pytest.fixture(scope="module")
def run(request, spark, corpus):
    """Yield a function that returns a query's rows by name.

    The queries for all selected tests are submitted up front and run concurrently.
    """
    selected_names = [
        (
            item.callspec.params["name"]
            if hasattr(item, "callspec")
            else item.name[len("test_") :]
        )
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(
                lambda query: collect_dicts(query(spark, corpus.folder)), QUERIES[name]
            )
            for name in selected_names
            if name in QUERIES
        }
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in docs] == []


def _check_sample_sizes(
    corpus, rows: list[dict], key: str, size: int, files_per_key: int
) -> list[list[str]]:
    """Check the sample size per (label, split) and return each sampled key's first file IDs."""
    eligible = [
        entry for entry in term(corpus, "entries") if entry.vendor_id in ("00", "01")
    ]
    eligible.sort(key=lambda entry: entry.line_no)
    groups = group(
        eligible, lambda entry: (entry.label, entry.split, getattr(entry, key))
    )
    candidates = group(
        (k for k in groups if len(groups[k]) >= files_per_key), lambda k: k[:2]
    )
    samples = group(rows, lambda row: (row["label"], row["split"]))
    assert samples.keys() == candidates.keys()
    for scope, sample in samples.items():
        assert (
            sorted(row["draw"] for row in sample)
            == list(range(len(candidates[scope])))[:size]
        )
        assert {row["candidates"] for row in sample} == {len(candidates[scope])}
        assert len(
            {(*scope, row[key]) for row in sample} & set(candidates[scope])
        ) == len(sample)
    sampled_groups = (groups[row["label"], row["split"], row[key]] for row in rows)
    return [
        [entry.file_id for entry in entries[:files_per_key]]
        for entries in sampled_groups
    ]


def test_sample_recordings(run, corpus):
    _check_sample_sizes(corpus, run("sample_recordings"), "file_id", 100, 1)


def test_sample_pairs(run, corpus):
    rows = run("sample_pairs")
    expected_ids = _check_sample_sizes(corpus, rows, "interaction_key", 10, 2)
    assert [
        [row["first_file_id"], row["second_file_id"]] for row in rows
    ] == expected_ids


def test_sample_sessions(run, corpus):
    rows = run("sample_sessions")
    assert [row["file_ids"] for row in rows] == _check_sample_sizes(
        corpus, rows, "session_key", 10, 4
    )


def test_ingest_sample(run, corpus):
    scopes = {("improvised", "test", "00"), ("improvised", "test", "01")}
    candidate_ids = {
        e.file_id
        for e in term(corpus, "entries")
        if (e.label, e.split, e.vendor_id) in scopes
    }
    rows = run("ingest_sample")
    assert sorted(row["draw"] for row in rows) == list(
        range(min(10, len(candidate_ids)))
    )
    assert len({row["file_id"] for row in rows} & candidate_ids) == len(rows)
    for row in rows:
        assert row == row | brute_force.sampled_bundle(corpus, row["file_id"])
        assert row["candidates"] == len(candidate_ids)


def test_repack_shards_by_interaction(run, corpus):
    expected = {}
    for path, content in sorted(brute_force.files(corpus, "shard_archives").items()):
        for name, data in sorted((plain.read_tar(content) or {}).items()):
            batch = path.rpartition("/")[0]
            member = name.rpartition("/")[2]
            if plain.FILE_ID_PATTERN.match(member) and re.fullmatch(
                r"[^.]*\.(wav|mp4|json|npz)", member
            ):
                metadata = (
                    member.split("_P")[0],
                    path,
                    len(data),
                    hashlib.sha256(data).hexdigest(),
                )
                expected.setdefault((batch, member), metadata)
    rows = sorted(
        run("repack_shards_by_interaction"), key=lambda row: row["member_pos"]
    )
    columns = (
        "batch_path",
        "member",
        "interaction_key",
        "source_shard",
        "member_bytes",
        "sha256",
    )
    actual = [tuple(row[column] for column in columns) for row in rows]
    assert sorted(actual) == sorted(
        (*key, *metadata) for key, metadata in expected.items()
    )

    for members in group(rows, lambda row: row["batch_path"]).values():
        by_shard = group(members, lambda row: row["archive_idx"])
        shards = [by_shard[archive_idx] for archive_idx in range(len(by_shard))]
        sizes = [sum(row["member_bytes"] for row in shard) for shard in shards]
        assert all(a + b > 250_000 for a, b in pairwise(sizes))
        for key_fn in (
            lambda row: row["interaction_key"],
            lambda row: row["member"].split(".")[0],
        ):
            group_keys = [key for shard in shards for key, _ in groupby(shard, key_fn)]
            assert len(group_keys) == len(set(group_keys))
        for shard, size in zip(shards, sizes):
            assert [row["member_pos"] for row in shard] == list(range(len(shard)))
            assert (
                size <= 250_000 or len({row["interaction_key"] for row in shard}) == 1
            )


def test_remove_speaker_bleed(run, corpus):
    rows = sorted(run("remove_speaker_bleed"), key=lambda row: row["block_idx"])
    channels = group(rows, lambda r: (r["interaction_key"], r["channel"]))
    bleed_halved = []
    speech_preserved = []
    for pair in plain.pairs(brute_force.files(corpus, "local_files")):
        for channel, original in enumerate(pair.stereo if pair.is_writable else []):
            blocks, offsets = channels.pop((pair.key, channel), []), range(
                0, len(original), 16_000
            )
            assert [
                (row["block_idx"], row["file_id"], row["frames"]) for row in blocks
            ] == [
                (
                    offset // 16_000,
                    plain.stem(pair.paths[channel]),
                    len(original[offset : offset + 16_000]),
                )
                for offset in offsets
            ]
            cleaned = np.array([value for row in blocks for value in row["samples"]])
            assert cleaned.shape == original.shape and np.isfinite(cleaned).all()
            active = pair.activity(np.arange(len(original)) // 16)
            target_only = active[channel] & ~active[1 - channel]
            partner_only = active[1 - channel] & ~active[channel]
            if partner_only.any() and (speech_rms := plain.rms(original[target_only])):
                speech_preserved.append(
                    plain.rms((cleaned - original)[target_only]) <= 0.2 * speech_rms
                )
                if (bleed_rms := plain.rms(original[partner_only])) > 0.05 * speech_rms:
                    bleed_halved.append(
                        plain.rms(cleaned[partner_only]) <= bleed_rms / 2
                    )
    assert not channels and all(speech_preserved)
    assert len(bleed_halved) < 10 or np.mean(bleed_halved) >= 0.6


def test_approx_corpus_counts(run, corpus):
    objects = term(corpus, "served")
    groups = group(objects, lambda item: item.object_group) | group(
        objects, lambda _: "all"
    )
    rows = run("approx_corpus_counts")
    assert sorted(row["object_group"] for row in rows) == sorted(groups)
    for row in rows:
        id_matches = [
            plain.FILE_ID_PATTERN.match(item.file_id)
            for item in groups[row["object_group"]]
        ]
        assert row["objects"] == len(id_matches)
        distinct_values = {
            "recordings": {match.string for match in id_matches},
            "sessions": {match.group(1, 2) for match in id_matches},
            "persons": {match.group(1, 4) for match in id_matches},
        }
        for column, values in distinct_values.items():
            assert row[column] == pytest.approx(len(values), rel=0.05, abs=2)


def test_approx_segment_quantiles(run, corpus):
    segments = [s for s in term(corpus, "vad_lines") if s.has_valid_id and s.is_usable]
    segments = [segment for segment in segments if segment.is_speech is not False]
    segments_by_vendor = group(
        segments, lambda segment: plain.FILE_ID_PATTERN.match(segment.file_id)[1]
    )
    results = group(run("approx_segment_quantiles"), lambda row: row["vendor_id"])
    assert results.keys() == segments_by_vendor.keys()
    for vendor, rows in results.items():
        lengths = sorted(
            segment.end_ms - segment.start_ms for segment in segments_by_vendor[vendor]
        )
        rows.sort(key=lambda row: (row["length_ms"], row["percentile"]))
        assert [row["percentile"] for row in rows] == [5, 25, 50, 75, 95, 99]
        for row in rows:
            target_rank = len(lengths) * row["percentile"] / 100
            tolerance = len(lengths) / 200 + 1
            assert row["segments"] == len(lengths) and row["length_ms"] in lengths
            assert bisect_left(lengths, row["length_ms"]) + 1 <= target_rank + tolerance
            assert bisect_right(lengths, row["length_ms"]) >= target_rank - tolerance


def _check_probabilities(
    rows: list[dict], label_col: str, min_rows: int, min_auc: float
) -> None:
    assert all(0 <= row["probability"] <= 1 for row in rows)
    if len(rows) >= min_rows:
        positives, negatives = (
            np.sort([r["probability"] for r in rows if r[label_col] is label])
            for label in (True, False)
        )
        negatives_below = (
            negatives.searchsorted(positives, "left")
            + negatives.searchsorted(positives, "right")
        ) / 2
        assert negatives_below.mean() / len(negatives) >= min_auc


def _get_held_out_dyads(corpus) -> dict[str, list]:
    splits = {entry.file_id: entry.split for entry in term(corpus, "entries")}
    dyads = group(
        term(corpus, "dyad_stretches"), lambda segment: segment.interaction_key
    )
    return {
        key: segments
        for key, segments in dyads.items()
        if splits.get(min(segment.file_id for segment in segments), "train") != "train"
    }


def test_familiarity_classifier(run, corpus):
    labelled_rows = [
        r
        for r in corpus.rows("relationships")
        if r["relationship"] in ("stranger", "familiar")
    ]
    sessions = group(
        labelled_rows,
        lambda r: f"V{str(r['vendor_id']).removeprefix('V')}_S{r['session_id']}",
    )
    expected = []
    for key in _get_held_out_dyads(corpus):
        labels = {
            row["relationship"] for row in sessions.get(key.rpartition("_")[0], [])
        }
        if len(labels) == 1:
            expected.append((key, labels == {"familiar"}))
    rows = run("familiarity_classifier")
    assert sorted(
        (row["interaction_key"], row["is_familiar"]) for row in rows
    ) == sorted(expected)
    _check_probabilities(rows, "is_familiar", 100, 0.70)


def test_turn_shift_predictor(run, corpus):
    expected = []
    for segments in _get_held_out_dyads(corpus).values():
        floor_segments = sorted(
            (s for s in segments if not s.is_backchannel), key=lambda s: s.start_ms
        )
        expected += [
            (a.file_id, a.end_ms, a.file_id != b.file_id)
            for a, b in zip(floor_segments, floor_segments[1:])
        ]
    rows = run("turn_shift_predictor")
    assert sorted((r["file_id"], r["end_ms"], r["is_shift"]) for r in rows) == sorted(
        expected
    )
    _check_probabilities(rows, "is_shift", 1000, 0.68)


def test_extraversion_regression(run, corpus):
    score_rows = corpus.sql(
        r"""SELECT 'V' || vendor_id || '_P' || participant_id AS key,
                   avg(DISTINCT extraversion_raw::double) AS score
            FROM participants WHERE regexp_full_match(extraversion_raw, '\d+(\.\d+)?')
            GROUP BY ALL"""
    )
    speakers = {segment.person_key for segment in term(corpus, "dyad_stretches")}
    scores = {row["key"]: row["score"] for row in score_rows if row["key"] in speakers}
    held_out = {
        e.person_key for e in term(corpus, "entries") if e.split in ("dev", "test")
    }
    rows = run("extraversion_regression")
    assert sorted(row["person_key"] for row in rows) == sorted(held_out & scores.keys())
    targets, predictions = (
        np.array([row[column] for row in rows]) for column in ("score", "prediction")
    )
    assert targets == pytest.approx([scores[row["person_key"]] for row in rows])
    assert np.isfinite(predictions).all()
    if len(rows) >= 50:
        training_mean = np.mean(
            [score for key, score in scores.items() if key not in held_out]
        )
        assert plain.rms(predictions - targets) <= 0.95 * plain.rms(
            training_mean - targets
        )


def test_fau_codebook(run, corpus):
    valid_frame_keys = {
        (f.file_id, f.frame_idx)
        for f in term(corpus, "frames")
        if f.is_good and f.activity is not None
    }
    fau_values = {
        (r["file_id"], r["frame_idx"]): r["fau_values"]
        for r in corpus.rows("face_frames")
    }
    frames = np.array([fau_values[key] for key in valid_frame_keys]).reshape(-1, 24)
    rows = sorted(run("fau_codebook"), key=lambda row: row["token"])
    assert [row["token"] for row in rows] == list(
        range(min(16, len(np.unique(frames, axis=0))))
    )
    assert len({tuple(row["centre"]) for row in rows}) == len(rows)
    squared_errors = np.array(
        [((frames - row["centre"]) ** 2).sum(axis=1) for row in rows]
    )
    for row in rows:
        cluster_errors = squared_errors[
            row["token"], squared_errors.argmin(axis=0) == row["token"]
        ]
        assert (row["frames"], row["total_frames"]) == (
            len(cluster_errors),
            len(frames),
        )
        assert row["squared_error"] == pytest.approx(cluster_errors.sum())
    if rows:
        assert (
            squared_errors.min(axis=0).sum()
            <= 0.25 * ((frames - frames.mean(axis=0)) ** 2).sum()
        )


def test_pose_components(run, corpus):
    files = brute_force.served(corpus, ".npy")
    tensors = [
        plain.read_npy(content)
        for item, content in files
        if item.feature == "body_pose"
    ]
    poses = [
        tensor for tensor in tensors if tensor is not None and tensor.shape[1:] == (63,)
    ]
    frames = np.array(
        [f for pose in poses for f in pose if np.isfinite(f).all()], float
    )
    rows = sorted(run("pose_components"), key=lambda row: row["component"])
    assert [row["component"] for row in rows] == (
        [0, 1, 2, 3] if len(frames) > 1 else []
    )
    if rows:
        _, singular_values, directions = np.linalg.svd(
            frames - frames.mean(axis=0), full_matrices=False
        )
        variances = singular_values**2 / (len(frames) - 1)
        for row, variance, direction in zip(rows, variances, directions):
            assert row["frames"] == len(frames)
            assert row["variance"] == pytest.approx(variance)
            assert row["variance_share"] == pytest.approx(variance / variances.sum())
            assert abs(direction @ row["direction"]) == pytest.approx(1)
