"""Single-machine reference implementations of the queries that decode files."""

from __future__ import annotations

import hashlib
import json
import math
import re
import unicodedata
from datetime import datetime, timezone
from fractions import Fraction
from functools import cache
from itertools import groupby
from types import SimpleNamespace

import numpy as np

from duologue.queries.equivalents import load_sql
from tests.support import plain
from tests.support.plain import group

_READERS = {"npy": plain.read_npy, "json": plain.read_json, "jsonl": plain.read_jsonl}
_BUNDLE = ("wav", "mp4", "json", "npz")


@cache
def term(corpus, name: str) -> list[SimpleNamespace]:
    """Run a shared SQL term and return its rows."""
    return [SimpleNamespace(**row) for row in corpus.sql(load_sql(f"terms/{name}"))]


@cache
def files(corpus, table: str) -> dict[str, bytes | None]:
    return {row["path"]: row["content"] for row in corpus.rows(table)}


def served(corpus, suffix: str):
    contents = files(corpus, "remote_objects")
    return [
        (row, contents[row.path])
        for row in term(corpus, "served")
        if row.path.endswith(suffix)
    ]


@cache
def _manifests_by_file_id(corpus) -> dict[str, list]:
    return group(term(corpus, "manifest"), lambda row: row.file_id)


@cache
def _objects_by_path(corpus) -> dict[str, dict]:
    return {row["path"]: row for row in corpus.rows("remote_objects")}


def _entries(corpus) -> dict[str, SimpleNamespace]:
    return {entry.file_id: entry for entry in term(corpus, "entries")}


def _valid_shards(corpus) -> dict[str, dict[str, bytes]]:
    tars = {
        path: plain.read_tar(data)
        for path, data in files(corpus, "shard_archives").items()
    }
    return {path: members for path, members in tars.items() if members is not None}


def _sha256(content: bytes | None) -> str | None:
    return None if content is None else hashlib.sha256(content).hexdigest()


def _size(value) -> int | None:
    return None if value is None else len(value)


def _keys(mapping) -> list[str] | None:
    return None if mapping is None else sorted(mapping)


def _value_if_type(value, *types):
    return value if type(value) in types else None


def _json_type(value) -> str:
    return (
        "object"
        if type(value) is dict
        else "array" if type(value) is list else "scalar"
    )


def _build_bundle(
    corpus, file_id: str, predicate=lambda item: True, before=None
) -> SimpleNamespace:
    requested = [
        item for item in _manifests_by_file_id(corpus)[file_id] if predicate(item)
    ]
    bundle = SimpleNamespace(
        wanted=len(requested), served=0, missing=0, failed=0, ok=True
    )
    bundle.media, bundle.tensors, bundle.document = {}, {}, {"id": file_id}
    for item in requested:
        row = _objects_by_path(corpus).get(item.path)
        ext = item.path.split(".")[-1]
        if (
            not row
            or row["http_status"] in (403, 404)
            or before
            and row["published_at"] >= before
        ):
            bundle.missing += 1
        elif row["http_status"] != 200 or row["content"] is None:
            bundle.failed += 1
        else:
            bundle.served += 1
            value = _READERS.get(ext, bytes)(row["content"])
            if value is None:
                bundle.ok = False
            elif ext == "npy":
                bundle.tensors[f"{item.object_group}:{item.feature}"] = (
                    plain.downcast_float64(value)
                )
            elif ext in _READERS:
                bundle.document[f"{item.object_group}:{item.feature}"] = value.value
            else:
                bundle.media[ext] = value
    bundle.extensions = sorted(["json", *bundle.media, *["npz"][: len(bundle.tensors)]])
    if not bundle.ok:
        bundle.media, bundle.tensors, bundle.document, bundle.extensions = (
            {},
            {},
            {},
            [],
        )
    bundle.status = "ok" if bundle.ok else "error"
    return bundle


def _matches(corpus, kind: str) -> list[SimpleNamespace]:
    return [match for match in term(corpus, "key_matches") if match.kind == kind]


def _is_speech_object(item) -> bool:
    return item.object_group in ("audio", "metadata")


def _is_requested(item, request) -> bool:
    if item.object_group in ("audio", "video"):
        return item.object_group == "audio" or request.include_video is not False
    names = {
        item.object_group,
        "features" if item.path.endswith(".npy") else item.object_group,
    }
    return request.feature_groups is None or bool(names & set(request.feature_groups))


def sampled_bundle(corpus, file_id: str) -> dict:
    bundle = _build_bundle(corpus, file_id)
    return {
        "served": bundle.served,
        "status": bundle.status,
        "files": len(bundle.extensions),
    }


def ingest_sessions(corpus):
    entries = _entries(corpus)
    for file_id in {match.file_id for match in _matches(corpus, "session")}:
        bundle = _build_bundle(corpus, file_id, _is_speech_object)
        yield {
            "file_id": file_id,
            "folder": entries[file_id].folder,
            **{
                name: getattr(bundle, name)
                for name in ("status", "served", "missing", "failed")
            },
            "wav_sha256": _sha256(bundle.media.get("wav")),
            "vad_lines": _size(bundle.document.get("metadata:vad")),
            "transcript_lines": _size(bundle.document.get("metadata:transcript")),
        }


def ingest_recordings(corpus):
    entries = _entries(corpus)
    for file_id, requests in group(
        _matches(corpus, "file"), lambda match: match.file_id
    ).items():
        bundle = _build_bundle(
            corpus, file_id, lambda item: any(_is_requested(item, r) for r in requests)
        )
        yield {
            "file_id": file_id,
            "folder": entries[file_id].folder,
            **{
                name: getattr(bundle, name)
                for name in ("wanted", "served", "failed", "status")
            },
            "extensions": bundle.extensions or None,
            "json_keys": sorted(bundle.document) or None,
            "tensors": len(bundle.tensors) if bundle.ok else None,
            "wav_sha256": _sha256(bundle.media.get("wav")),
            "mp4_sha256": _sha256(bundle.media.get("mp4")),
        }


def ingest_pairs(corpus):
    interactions = group(
        _matches(corpus, "interaction"), lambda m: (m.label, m.split, m.key_text)
    )
    for (label, split, key), matches in interactions.items():
        ids = [
            file_id for _, file_id in sorted({(m.line_no, m.file_id) for m in matches})
        ][:2]
        if len(ids) == 2:
            bundles = [_build_bundle(corpus, file_id) for file_id in ids]
            yield {
                "label": label,
                "split": split,
                "interaction_key": key,
                "first_file_id": ids[0],
                "second_file_id": ids[1],
                "served": sum(bundle.served for bundle in bundles),
                "bundles": sum(bundle.ok for bundle in bundles),
                "files": sum(len(bundle.extensions) for bundle in bundles),
                "tensors": sum(len(bundle.tensors) for bundle in bundles),
            }


def json_bundles(corpus):
    for file_id in _entries(corpus):
        if _build_bundle(corpus, file_id).served:
            bundle = _build_bundle(
                corpus, file_id, lambda item: item.path.endswith(("json", "jsonl"))
            )
            for key, value in bundle.document.items():
                yield {
                    "file_id": file_id,
                    "bundle_key": key,
                    "json_type": _json_type(value),
                    "items": _size(_value_if_type(value, dict, list)),
                    "value_json": value,
                }


def tensor_bundles(corpus):
    for file_id in _entries(corpus):
        tensors = _build_bundle(
            corpus, file_id, lambda item: item.path.endswith(".npy")
        ).tensors
        for key, tensor in tensors.items():
            yield {
                "file_id": file_id,
                "feature_key": key,
                "key_pos": sorted(tensors).index(key),
                "dtype": tensor.dtype.name,
                "shape": list(tensor.shape),
                "data_sha256": _sha256(tensor.tobytes("C")),
            }


def bundle_refresh(corpus):
    for file_id in _entries(corpus):
        old = _build_bundle(
            corpus, file_id, before=datetime(2025, 4, 1, tzinfo=timezone.utc)
        )
        new = _build_bundle(corpus, file_id)
        stored = old if old.served and old.ok else None
        if new.served == old.served:
            action = "unchanged"
        elif new.ok:
            action = "updated" if stored else "inserted"
            stored = new
        else:
            action = "failed"
        sizes = (
            map(len, (stored.extensions, stored.document, stored.tensors))
            if stored
            else (0, 0, 0)
        )
        if new.served:
            yield dict(
                zip(("files", "json_keys", "tensors"), sizes),
                file_id=file_id,
                action=action,
            )


def _shard_outcome(
    corpus, path: str, is_done: bool, success: str = "extracted"
) -> dict:
    tars = files(corpus, "shard_archives")
    members = None if is_done else plain.read_tar(tars.get(path))
    status = "missing" if path not in tars else "error" if members is None else success
    return {
        "shard_path": path,
        "status": "skipped" if is_done else status,
        "members": len(members or {}),
        "member_bytes": sum(map(len, (members or {}).values())),
    }


def _extraction_outcome(corpus, path: str) -> dict:
    prefix = path.removesuffix(".tar") + "/"
    return _shard_outcome(
        corpus, path, any(p.startswith(prefix) for p in files(corpus, "local_files"))
    )


def ingest_shards(corpus):
    return [
        _extraction_outcome(corpus, row["shard_path"])
        for row in corpus.sql(load_sql("shard_plan"))
    ]


def shard_fetch(corpus):
    for path in (row["shard_path"] for row in corpus.sql(load_sql("shard_plan"))):
        yield _shard_outcome(
            corpus, path, path in files(corpus, "local_files"), "copied"
        )


def ingest_all_shards(corpus):
    outcomes = [
        _extraction_outcome(corpus, path)
        for path in {e.shard_path for e in term(corpus, "entries")}
    ]
    scopes = {"all": outcomes}
    for levels_up in (1, 2):
        scopes |= group(
            outcomes, lambda row: row["shard_path"].rsplit("/", levels_up)[0]
        )
    for scope, rows in scopes.items():
        statuses = [row["status"] for row in rows]
        failed = statuses.count("missing") + statuses.count("error")
        yield {
            "scope": scope,
            "shards": len(rows),
            "failed": failed,
            "success": not failed,
            **{status: statuses.count(status) for status in ("extracted", "skipped")},
            "members": sum(row["members"] for row in rows),
        }


def _member_file_ids(members) -> set[str]:
    return set(
        filter(
            plain.FILE_ID_PATTERN.match,
            (name.split("/")[-1].split(".")[0] for name in members),
        )
    )


def stream_shard_ingest(corpus):
    valid_shards = _valid_shards(corpus)
    for path in files(corpus, "shard_archives"):
        yield _shard_outcome(corpus, path, False) | {
            "status": "ingested" if path in valid_shards else "rejected",
            "recordings": len(_member_file_ids(valid_shards.get(path, {}))),
        }


def shard_members(corpus):
    for path, members in _valid_shards(corpus).items():
        for name, data in members.items():
            yield {
                "shard_path": path,
                "member": name,
                "target_path": f"{path[:-4]}/{name}",
                "member_bytes": len(data),
                "sha256": _sha256(data),
            }


def shard_samples(corpus):
    for path, members in _valid_shards(corpus).items():
        name_matches = filter(
            None, (re.fullmatch(r"((?:.*/)?[^/.]*)\.([^/]*)", name) for name in members)
        )
        for key, matches in group(name_matches, lambda match: match[1]).items():
            sample = {match[2]: members[match[0]] for match in matches}
            audio = plain.read_wav(sample.get("wav"))
            yield {
                "shard_path": path,
                "sample_key": key,
                "extensions": sorted(sample),
                "sample_rate": audio and audio.rate,
                "audio_frames": audio and len(audio.integers),
                "video_bytes": _size(sample.get("mp4")),
                "json_keys": _keys(plain.read_object(sample.get("json"))),
                "tensors": _size(plain.read_npz(sample.get("npz"))),
            }


def shard_catalog_reconcile(corpus):
    shard_by_file_id = {
        entry.file_id: entry.shard_path for entry in term(corpus, "entries")
    }
    for path, members in _valid_shards(corpus).items():
        member_ids = _member_file_ids(members)
        for file_id in member_ids | {
            file_id for file_id, shard in shard_by_file_id.items() if shard == path
        }:
            count = sum(f"{file_id}.{ext}" in members for ext in _BUNDLE)
            if shard_by_file_id.get(file_id) == path:
                status = (
                    "whole"
                    if count == 4
                    else "partial" if file_id in member_ids else "absent"
                )
            else:
                status = "misplaced" if file_id in shard_by_file_id else "unknown"
            yield {
                "shard_path": path,
                "file_id": file_id,
                "status": status,
                "bundle_files": count,
            }


def _written_pair_row(pair: plain.Pair) -> dict:
    row = {"interaction_key": pair.key, "frames": pair.stereo.shape[1]}
    for channel, (path, segments) in enumerate(zip(pair.paths, pair.segments)):
        row |= {
            f"channel_{channel}_file_id": plain.stem(path),
            f"segments_{channel}": len(segments),
        }
    return row


def preprocess_pairs(corpus):
    for pair in plain.pairs(files(corpus, "local_files")):
        if pair.is_writable:
            row = _written_pair_row(pair)
            for channel, signal in enumerate(pair.stereo):
                row[f"rms_{channel}"] = plain.rms(
                    np.round(signal * 32768).clip(-32768, 32767)
                )
                row[f"channel_{channel}_participant"] = (
                    plain.RECORDING_ID_PATTERN.search(plain.stem(pair.paths[channel]))[
                        2
                    ]
                )
            yield row


def shards_to_stereo_corpus(corpus):
    shards = _valid_shards(corpus)
    for batch, paths in group(shards, lambda path: path.rpartition("/")[0]).items():
        sources = {
            f"{path[:-4]}/{name}": (path, name)
            for path in paths
            for name in shards[path]
        }
        tree = {
            target_path: shards[path][name]
            for target_path, (path, name) in sources.items()
        }
        for pair in plain.pairs(tree):
            if pair.is_writable:
                same_shard = sources[pair.paths[0]][0] == sources[pair.paths[1]][0]
                yield _written_pair_row(pair) | {
                    "batch_path": batch,
                    "same_shard": same_shard,
                }


def cohort_to_stereo_corpus(corpus):
    sessions = {row["session_key"] for row in corpus.sql(load_sql("cohort_sessions"))}
    tree = {}
    for entry in term(corpus, "entries"):
        if entry.session_key in sessions and entry.label == "naturalistic":
            bundle = _build_bundle(corpus, entry.file_id, _is_speech_object)
            if bundle.media:
                tree[f"{entry.file_id}.wav"] = bundle.media["wav"]
                tree[f"{entry.file_id}.json"] = json.dumps(bundle.document).encode()
    return [_written_pair_row(pair) for pair in plain.pairs(tree) if pair.is_writable]


def merged_vad(corpus):
    for pair in plain.pairs(files(corpus, "local_files")):
        for channel, path in enumerate(pair.paths if None not in pair.segments else []):
            yield {
                "interaction_key": pair.key,
                "channel": channel,
                "file_id": plain.stem(path),
                "segments": [
                    [float(s["start"]), float(s["end"])] for s in pair.segments[channel]
                ],
            }


def stereo_levels(corpus):
    for pair in plain.pairs(files(corpus, "local_files")):
        stereo = pair.stereo if all(pair.audio) else np.zeros((2, 0))
        for offset in range(0, stereo.shape[1], 160):
            block = stereo[:, offset : offset + 160]
            levels = 10 * np.log10(np.mean(block**2, axis=1) + 1e-10)
            yield {
                "interaction_key": pair.key,
                "block_idx": offset // 160,
                "frames": block.shape[1],
                "level_0_db": levels[0],
                "level_1_db": levels[1],
            }


def speaker_bleed(corpus):
    for pair in plain.pairs(files(corpus, "local_files")):
        for channel, audio in enumerate(pair.audio if pair.is_writable else []):
            active = pair.activity(np.arange(len(audio.mono)) * 1000 // audio.rate)
            own = audio.mono[active[channel] & ~active[1 - channel]]
            partner = audio.mono[active[1 - channel] & ~active[channel]]
            yield {
                "interaction_key": pair.key,
                "channel": channel,
                "own_frames": len(own),
                "own_rms": plain.rms(own),
                "partner_frames": len(partner),
                "partner_rms": plain.rms(partner),
                "bleed_ratio": (
                    plain.rms(partner) / plain.rms(own)
                    if own.any() and len(partner)
                    else None
                ),
            }


def _read_local_audio(corpus) -> dict[str, plain.Audio | None]:
    local_files = files(corpus, "local_files")
    return {
        path: plain.read_wav(local_files[path])
        for path in local_files
        if path.endswith(".wav")
    }


def audio_scan(corpus):
    for path, audio in _read_local_audio(corpus).items():
        samples = audio.integers if audio else np.zeros(0)
        yield {
            "path": path,
            "readable": bool(audio),
            "sample_rate": audio and audio.rate,
            "channels": audio and samples.shape[1],
            "frames": audio and len(samples),
            "duration_s": audio and len(samples) / audio.rate,
            "peak": abs(samples).max() / 32768 if samples.size else None,
            "rms": plain.rms(samples / 32768),
            "clipped_samples": audio and int(np.isin(samples, (-32768, 32767)).sum()),
        }


def resample_audio(corpus):
    for path, audio in _read_local_audio(corpus).items():
        if audio:
            y = plain.resample(audio)
            yield {
                "path": path,
                "source_rate": audio.rate,
                "samples": len(y),
                "rms": plain.rms(y),
                "peak": abs(y).max() if len(y) else None,
                "energy_centre": (
                    np.average(np.arange(len(y)), weights=y**2) if y.any() else None
                ),
            }


def load_bundles(corpus):
    local_files = files(corpus, "local_files")
    readers = {"wav": plain.read_wav, "json": plain.read_object, "npz": plain.read_npz}
    for entry in term(corpus, "entries"):
        paths = {ext: f"{entry.folder}/{entry.file_id}.{ext}" for ext in _BUNDLE}
        contents = {
            ext: local_files[path] for ext, path in paths.items() if path in local_files
        }
        decoded = {ext: read(contents.get(ext)) for ext, read in readers.items()}
        audio = decoded["wav"]
        hand_pose = (decoded["npz"] or {}).get("smplh:right_hand_pose")
        if contents:
            yield {
                "file_id": entry.file_id,
                "video_bytes": _size(contents.get("mp4")),
                "audio_samples": audio
                and math.ceil(Fraction(len(audio.integers) * 48000, audio.rate)),
                "json_keys": _keys(decoded["json"]),
                "feature_keys": _keys(decoded["npz"]),
                "right_hand_shape": (
                    None if hand_pose is None else list(hand_pose.shape)
                ),
                "unreadable": sum(
                    decoded[ext] is None for ext in decoded if ext in contents
                ),
            }


def local_repair_plan(corpus):
    readers = {
        "wav": plain.read_wav,
        "json": plain.read_json,
        "npz": plain.read_npz,
        "mp4": bytes,
    }
    entries_by_filename = {
        f"{e.file_id}.{ext}": e for e in term(corpus, "entries") for ext in _BUNDLE
    }
    for path, content in files(corpus, "local_files").items():
        name = path.split("/")[-1]
        entry = entries_by_filename.get(name)
        expected = entry and f"{entry.folder}/{name}"
        row = {
            "path": path,
            "file_id": entry and entry.file_id,
            "expected_path": expected,
        }
        if path != expected:
            yield row | {"problem": "misplaced" if entry else "stray"}
        elif not content or readers[name.split(".")[-1]](content) is None:
            yield row | {"problem": "unreadable" if content else "empty"}


def modality_alignment(corpus):
    local_files = files(corpus, "local_files")
    for path in sum(plain.group_recordings_by_interaction(local_files).values(), []):
        if audio := plain.read_wav(local_files[path]):
            seconds = Fraction(len(audio.integers), audio.rate)
            audio_ms, expected_frames = math.ceil(seconds * 1000), math.floor(
                seconds * 30 + Fraction(1, 2)
            )
            lengths = list(
                map(
                    len,
                    (plain.read_npz(local_files.get(path[:-3] + "npz")) or {}).values(),
                )
            )
            spans = (
                plain.parse_span(s["start"], s["end"])
                for s in plain.segments(local_files, path) or []
            )
            ends = [end for _, end in filter(None, spans)]
            yield {
                "path": path,
                "audio_ms": audio_ms,
                "expected_frames": expected_frames,
                "min_frames": min(lengths, default=None),
                "max_frames": max(lengths, default=None),
                "vad_end_ms": max(ends, default=None),
                "aligned": all(abs(length - expected_frames) <= 1 for length in lengths)
                and all(end <= audio_ms + 10 for end in ends),
            }


def corpus_hours(corpus):
    audio = {
        row.path: plain.read_wav(content) for row, content in served(corpus, ".wav")
    }
    groups = group(term(corpus, "entries"), lambda e: (e.label, e.split, e.vendor_id))
    for key, entries in groups.items():
        recordings = (
            (e, audio.get(f"{e.label}/{e.split}/audio/{e.file_id}.wav"))
            for e in entries
        )
        durations = [
            (entry, len(wav.integers) / wav.rate / 3600)
            for entry, wav in recordings
            if wav
        ]
        interactions = group(durations, lambda item: item[0].interaction_key).values()
        yield dict(zip(("label", "split", "vendor_id"), key)) | {
            "recordings": len(entries),
            "with_audio": len(durations),
            "persons": len({entry.person_key for entry, _ in durations}),
            "recording_hours": math.fsum(hours for _, hours in durations),
            "interaction_hours": math.fsum(
                max(h for _, h in items) for items in interactions
            ),
        }


def vendor_quality(corpus):
    audio = _read_local_audio(corpus)
    checks = {
        ("vad_lines", "bad_span_share"): [
            (v.file_id, v.is_usable)
            for v in term(corpus, "vad_lines")
            if v.has_valid_id
        ],
        ("frames", "bad_frame_share"): [
            (f.file_id, f.is_good) for f in term(corpus, "frames")
        ],
        ("takes", "off_spec_share"): [
            (key, wav and (wav.rate, wav.integers.shape[1]) == (48_000, 1))
            for key, paths in plain.group_recordings_by_interaction(audio).items()
            for wav in map(audio.get, paths)
        ],
    }
    checks = {
        columns: group(rows, lambda r: r[0].split("_")[0][1:])
        for columns, rows in checks.items()
    }
    for vendor in set().union(*checks.values()):
        row = {"vendor_id": vendor}
        for (count_column, share_column), by_vendor in checks.items():
            failure_flags = [not passed for _, passed in by_vendor.get(vendor, [])]
            row |= {
                count_column: len(failure_flags),
                share_column: np.mean(failure_flags) if failure_flags else None,
            }
        yield row


def feature_scan(corpus):
    stat_columns = (
        "stored_dtype",
        "dtype",
        "shape",
        "non_finite",
        "abs_sum",
        "last_frame_abs_sum",
    )
    for item, content in served(corpus, ".npy"):
        stored = plain.read_npy(content)
        values = [None] * len(stat_columns)
        if stored is not None:
            tensor = plain.downcast_float64(stored)
            magnitudes = abs(np.where(np.isfinite(tensor), tensor.astype(float), 0))
            values = [stored.dtype.name, tensor.dtype.name, list(tensor.shape)]
            values += [
                int((~np.isfinite(tensor)).sum()),
                magnitudes.sum(),
                magnitudes[len(magnitudes) - 1 :].sum(),
            ]
        yield dict(zip(stat_columns, values)) | {
            "path": item.path,
            "feature_key": f"{item.object_group}:{item.feature}",
            "readable": stored is not None,
        }


def valence_frames(corpus):
    for item, content in served(corpus, ".npy"):
        tensor = (
            plain.read_npy(content)
            if "/movement/emotion_valence/" in item.path
            else None
        )
        for index, frame in enumerate(
            [] if tensor is None else plain.downcast_float64(tensor)
        ):
            value = float(np.ravel(frame)[0])
            yield {
                "path": item.path,
                "file_id": item.file_id,
                "frame_idx": index,
                "valence": value if math.isfinite(value) else None,
            }


def movement_version_drift(corpus):
    tensors = {
        item.path: plain.read_npy(content) for item, content in served(corpus, ".npy")
    }
    tensors = {
        path: tensor.astype(float)
        for path, tensor in tensors.items()
        if tensor is not None
    }
    v4_paths = {
        path: path.replace("/movement/", "/movement_v4/")
        for path in tensors
        if "/movement/" in path
    }
    matched = [path for path in v4_paths if v4_paths[path] in tensors]
    for feature, paths in group(matched, lambda path: path.split("/")[3]).items():
        same_shape_pairs = [
            (tensors[p], tensors[v4_paths[p]])
            for p in paths
            if tensors[p].shape == tensors[v4_paths[p]].shape
        ]
        values = (
            pair for old, new in same_shape_pairs for pair in zip(old.flat, new.flat)
        )
        abs_diffs = [
            abs(old - new)
            for old, new in values
            if math.isfinite(old) and math.isfinite(new)
        ]
        yield {
            "feature": feature,
            "matches": len(paths),
            "same_shape": len(same_shape_pairs),
            "compared_values": len(abs_diffs),
            "max_abs_diff": max(abs_diffs, default=None),
            "mean_abs_diff": np.mean(abs_diffs) if abs_diffs else None,
        }


def segment_scan(corpus):
    for item, content in served(corpus, ".jsonl"):
        for pos, line in enumerate(map(plain.read_object, plain.split_lines(content))):
            get = (line or {}).get
            yield {
                "path": item.path,
                "pos": pos,
                "file_id": item.file_id,
                "kind": item.feature,
                **{
                    f"{t}_s": float(get(t)) if plain.is_number(get(t)) else None
                    for t in ("start", "end")
                },
                "text": _value_if_type(get("text"), str),
                "is_speech": _value_if_type(get("is_speech"), bool),
                "is_object": line is not None,
            }


def _parse_annotations(content: bytes) -> list[dict] | None:
    items = _value_if_type((plain.read_object(content) or {}).get("annotations"), list)
    objects = ({"text": item} if type(item) is str else item for item in items or [])
    valid_items = [
        item for item in objects if type(item) is dict and type(item.get("text")) is str
    ]
    return None if items is None else valid_items


def annotation_scan(corpus):
    for item, content in served(corpus, ".json"):
        parsed, document = plain.read_json(content), plain.read_object(content) or {}
        annotations = _parse_annotations(content)
        yield {
            "path": item.path,
            "file_id": item.file_id,
            "kind": item.feature,
            "json_type": _json_type(parsed.value) if parsed else "unreadable",
            **{
                key: _value_if_type(document.get(key), str)
                for key in ("interaction_id", "participant_id")
            },
            "texts": annotations and [annotation["text"] for annotation in annotations],
        }


def annotation_stats(corpus):
    readable = [
        (item, content)
        for item, content in served(corpus, ".json")
        if plain.read_json(content)
    ]
    for kind, documents in group(
        readable, lambda document: document[0].feature
    ).items():
        items = [
            item
            for _, content in documents
            for item in _parse_annotations(content) or []
        ]
        spans = filter(
            None,
            (plain.parse_span(item.get("start"), item.get("end")) for item in items),
        )
        token_counts = [len(re.findall(r"[^ \t\r\n]+", item["text"])) for item in items]
        yield {
            "kind": kind,
            "documents": len(documents),
            "annotations": len(items),
            "hours": sum(end - start for start, end in spans) / 3_600_000,
            "mean_tokens": np.mean(token_counts) if token_counts else None,
        }


def talk_dominance_scores(corpus):
    comparisons = []
    for intervals in group(
        term(corpus, "dyad_stretches"), lambda s: s.interaction_key
    ).values():
        channels = group(intervals, lambda s: s.file_id).values()
        a, b = (channel[0].person_key for channel in channels)
        talk_ms_a, talk_ms_b = (
            sum(s.end_ms - s.start_ms for s in channel) for channel in channels
        )
        if a != b:
            comparisons.append((a, b, math.log(talk_ms_a / talk_ms_b)))
    person_index = {
        key: n
        for n, key in enumerate(
            {key for comparison in comparisons for key in comparison[:2]}
        )
    }
    design = np.zeros((len(comparisons), len(person_index)))
    for row, (a, b, _) in zip(design, comparisons):
        row[[person_index[a], person_index[b]]] = 1, -1
    log_ratios = np.array([log_ratio for *_, log_ratio in comparisons])
    ratings = np.linalg.solve(
        design.T @ design + np.eye(len(person_index)), design.T @ log_ratios
    )
    for key, n in person_index.items():
        dyads = int(np.count_nonzero(design[:, n]))
        yield {"person_key": key, "dyads": dyads, "dominance": math.exp(ratings[n])}


def repair_partial_shards(corpus):
    valid_shards = _valid_shards(corpus)
    local_files = files(corpus, "local_files")
    sizes = {row["path"]: row["size_bytes"] for row in corpus.rows("local_files")}
    entries = group(term(corpus, "entries"), lambda entry: entry.shard_path)
    pending = corpus.sql(load_sql("pending_shards"))
    for path in (row["shard_path"] for row in pending if row["state"] == "partial"):
        members = {
            f"{path[:-4]}/{name}": data
            for name, data in valid_shards.get(path, {}).items()
        }
        written = {
            name: len(data)
            for name, data in members.items()
            if local_files.get(name) != data
        }
        bundles = (
            [f"{e.folder}/{e.file_id}.{ext}" for ext in _BUNDLE] for e in entries[path]
        )
        is_listed = path in files(corpus, "shard_archives")
        yield {
            "shard_path": path,
            "status": (
                "restored"
                if path in valid_shards
                else "error" if is_listed else "missing"
            ),
            "added": len(written.keys() - local_files.keys()),
            "replaced": len(written.keys() & local_files.keys()),
            "kept": len(members) - len(written),
            "written_bytes": sum(written.values()),
            "pending_recordings": sum(
                any(written.get(n, sizes.get(n, 0)) <= 0 for n in names)
                for names in bundles
            ),
        }


def _iter_one_second_blocks(
    item: str, values: np.ndarray, rate: int, dtype: str | None
):
    for block_idx, block in enumerate(np.split(values, range(rate, len(values), rate))):
        flat_values = block.astype(float).ravel().tolist()
        yield dict(
            item=item, block_idx=block_idx, rate=rate, shape=list(block.shape)
        ) | {
            "dtype": dtype,
            "numbers": flat_values,
        }


def shards_to_decoded_tables(corpus):
    valid_shards = _valid_shards(corpus)
    null_fields = dict.fromkeys(("rate", "shape", "dtype", "numbers"))
    for path in (row["shard_path"] for row in corpus.sql(load_sql("shard_plan"))):
        for name, content in valid_shards.get(path, {}).items():
            key, ext = re.fullmatch(r"((?:.*/)?[^/.]*)\.?([^/]*)", name).groups()
            row = {"shard_path": path, "sample_key": key, "json_text": None}
            if ext == "json" and plain.read_json(content):
                yield row | null_fields | {
                    "item": "json",
                    "block_idx": 0,
                    "json_text": content.decode(),
                }
            if ext == "wav" and (audio := plain.read_deep_wav(content)):
                blocks = _iter_one_second_blocks(
                    "wav", audio.integers / 32768, audio.rate, None
                )
                yield from (row | block for block in blocks)
            for feature, tensor in (
                ext == "npz" and plain.read_npz(content) or {}
            ).items():
                blocks = _iter_one_second_blocks(
                    f"npz:{feature}", tensor, 30, tensor.dtype.name
                )
                yield from (row | block for block in blocks)


def _get_frame_values(tensors: dict, key: str, frame_idx: int) -> list[float] | None:
    flags = tensors.get(key.split(":")[0] + ":is_valid", [])
    if (
        frame_idx >= len(tensors.get(key, []))
        or frame_idx < len(flags)
        and not np.all(flags[frame_idx])
    ):
        return None
    return np.ravel(
        plain.downcast_float64(tensors[key][frame_idx : frame_idx + 1].astype(float))
    ).tolist()


def aligned_pair_frames(corpus):
    local_files = files(corpus, "local_files")
    columns = {
        name: f"smplh:{name}"
        for name in ("body_pose", "left_hand_pose", "right_hand_pose")
    }
    columns["fau_values"] = "movement:FAUValue"
    for pair in plain.pairs(local_files):
        recordings = [plain.read_deep_wav(local_files[path]) for path in pair.paths]
        if not all(recordings) or None in pair.segments:
            continue
        signals = [plain.resample(audio, 48_000) for audio in recordings]
        for channel, (path, signal, segments) in enumerate(
            zip(pair.paths, signals, pair.segments)
        ):
            tensors = plain.read_npz(local_files.get(path[:-3] + "npz")) or {}
            speech = (item for item in segments if item.get("is_speech") is not False)
            spans = list(
                filter(
                    None,
                    (plain.parse_span(item["start"], item["end"]) for item in speech),
                )
            )
            for frame_idx in range(math.ceil(max(map(len, signals)) / 1600)):
                power = (
                    np.square(signal[1600 * frame_idx : 1600 * frame_idx + 1600]).sum()
                    / 1600
                )
                yield {
                    "interaction_key": pair.key,
                    "channel": channel,
                    "frame_idx": frame_idx,
                    "file_id": plain.stem(path),
                    "level_db": 10 * math.log10(power + 1e-10),
                    "speaking": any(
                        start <= frame_idx * 1000 // 30 < end for start, end in spans
                    ),
                    **{
                        name: _get_frame_values(tensors, key, frame_idx)
                        for name, key in columns.items()
                    },
                }


def _extract_text_spans(items) -> list[tuple[int, int, int, str]]:
    return [
        (pos, *span, item["text"])
        for pos, item in enumerate(items if type(items) is list else [])
        if type(item) is dict and type(item.get("text")) is str
        if (span := plain.parse_span(item.get("start"), item.get("end")))
    ]


def _mean_affect(objects: dict, feature: str, start: int, end: int) -> float | None:
    flags, values = (
        plain.read_npy(objects.get(("movement", f))) for f in ("is_valid", feature)
    )
    if flags is None or values is None:
        return None
    frames = (
        f
        for frame_idx, f in enumerate(zip(flags, values))
        if start <= frame_idx * 1000 // 30 < end
    )
    valid_values = [
        float(n) for flag, frame in frames if np.all(flag) for n in np.ravel(frame)
    ]
    finite = list(filter(math.isfinite, valid_values))
    return sum(finite) / len(finite) if finite else None


def annotated_moments(corpus):
    entries = _entries(corpus)
    objects = {file_id: {} for file_id in entries}
    transcripts = {}
    for item, content in served(corpus, ""):
        entry = entries.get(item.file_id)
        if entry and item.path.startswith(f"{entry.label}/{entry.split}/"):
            objects[item.file_id][item.object_group, item.feature] = content
            if item.feature == "transcript" and (parsed := plain.read_jsonl(content)):
                transcripts[item.file_id] = _extract_text_spans(parsed.value)
    file_ids_by_interaction = group(
        sorted(entries), lambda file_id: entries[file_id].interaction_key
    )
    for file_id, file_objects in objects.items():
        for kind in (
            feature
            for object_group, feature in file_objects
            if object_group == "annotations"
        ):
            document = plain.read_object(file_objects["annotations", kind]) or {}
            for pos, start, end, text in _extract_text_spans(
                document.get("annotations")
            ):
                overlapping_lines = {
                    speaker: [
                        t
                        for _, a, b, t in transcripts.get(speaker, [])
                        if a < end and start < b
                    ]
                    for speaker in file_ids_by_interaction[
                        entries[file_id].interaction_key
                    ]
                }
                yield dict(
                    file_id=file_id, kind=kind, item_pos=pos, start_ms=start, end_ms=end
                ) | {
                    "annotation": text,
                    "own_lines": overlapping_lines.pop(file_id),
                    "partner_lines": sum(overlapping_lines.values(), []),
                    "valence": _mean_affect(
                        file_objects, "emotion_valence", start, end
                    ),
                    "arousal": _mean_affect(
                        file_objects, "emotion_arousal", start, end
                    ),
                }


def _word_set(texts) -> set[str]:
    text = unicodedata.normalize("NFC", " ".join(filter(None, texts)).lower())
    runs = groupby(
        text, lambda char: unicodedata.category(char).startswith(("L", "M", "Nd"))
    )
    return {"".join(run) for is_word, run in runs if is_word}


def prompt_transcript_audit(corpus):
    prompts = group(corpus.rows("prompts"), lambda row: row["prompt_hash"])
    prompts.pop(None, None)
    prompt_words = {
        key: _word_set(row["prompt_text"] for row in rows)
        for key, rows in prompts.items()
    }
    occurrences_by_word = group(
        (word for words in prompt_words.values() for word in words), str
    )
    idf_squared = {
        word: math.log(len(prompt_words) / len(occurrences)) ** 2
        for word, occurrences in occurrences_by_word.items()
    }
    sessions = group(term(corpus, "entries"), lambda entry: entry.session_key)

    def cosine_similarity(a: set[str], b: set[str]) -> float:
        dot_product, sq_norm_a, sq_norm_b = (
            sum(idf_squared.get(w, 0.0) for w in words) for words in (a & b, a, b)
        )
        return dot_product / math.sqrt(sq_norm_a * sq_norm_b) if dot_product else 0.0

    lines = (
        row
        for row in corpus.rows("transcript_lines")
        if plain.FILE_ID_PATTERN.match(row["file_id"])
    )
    for key, rows in group(
        lines, lambda row: "_".join(row["file_id"].split("_")[:3])
    ).items():
        transcript_words, (session, assigned_prompt) = _word_set(
            row["text"] for row in rows
        ), key.split("_I")
        candidates = [
            assigned_prompt,
            *sorted(entry.interaction_id for entry in sessions.get(session, [])),
        ]
        scores = {
            prompt: cosine_similarity(transcript_words, prompt_words.get(prompt, set()))
            for prompt in candidates
        }
        best_prompt = next(
            prompt for prompt in scores if max(scores.values()) - scores[prompt] <= 1e-9
        )
        yield {
            "interaction_key": key,
            "own_score": scores[assigned_prompt],
            "best_prompt": best_prompt,
            "best_score": scores[best_prompt],
            "suspect": best_prompt != assigned_prompt,
        }
