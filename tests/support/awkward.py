"""Synthetic edge-case test data. Many of the files are intentionally corrupted."""

from __future__ import annotations

import struct
from datetime import timedelta
from math import inf, nan

import numpy as np

from duologue.operators.cohorts import TRAITS
from tests.support.builders import (
    MARCH_TIMESTAMP,
    MAY_TIMESTAMP,
    make_catalog_rows,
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

SCOPE = {"label": "naturalistic", "split": "test"}
BASE = "naturalistic/test"
BATCH = f"{BASE}/12345"
FOLDER = f"{BATCH}/0000"
# Line numbers, update IDs and request IDs start above those of any input table to avoid collisions.
FIRST_NUMBER = 10**10


def name(prompt: int, participant: int | str, session: str = "0001") -> str:
    return f"V90_S{session}_I{prompt:03d}_P{participant}"


def edge_case_tables() -> dict[str, list[dict]]:
    return {
        "filelist": _filelist(),
        "filelist_updates": _updates(),
        "fetch_requests": _requests(),
        "remote_objects": _remote_objects(),
        "shard_archives": _shards(),
        "local_files": _local_files(),
        "vad_segments": _vad(),
        "transcript_lines": _transcripts(),
        "face_frames": _faces(),
        **_metadata(),
    }


def _filelist() -> list[dict]:
    return make_catalog_rows(
        {"file_id": name(1, 2), "batch_idx": -1},
        *(
            name(prompt, participant)
            for prompt in range(1, 7)
            for participant in (2, 1)
        ),
        *(name(7, participant) for participant in (3, "3A", 10, 1, "3_b")),
        *(name(8, participant) for participant in (3, 10, 11)),
        *(name(1, participant, "12345") for participant in (1, 2)),
        *(name(1, participant, "7") for participant in (1, 2)),
        name(9, 20),
        name(9, "20.wav"),
        name(10, '21 "é",\r\nx '),
        name(10, "22/x"),
        {"file_id": name(1, 1), "label": "improvised"},
        {"file_id": name(11, 1), "label": "N/A"},
        {"file_id": name(11, 2), "split": "a/b", "label": None},
        {"file_id": name(12, 1), "archive_idx": 1, "has_annotation_1p": 1},
        {"file_id": name(12, 2), "archive_idx": 2, "has_imitator_movement": 2},
        {"file_id": name(13, 1), "label": " odd: =%20", "split": "007"},
        {"file_id": name(13, 2), "archive_idx": 3},
        {"file_id": "V001_S1_I1_P1", "label": "improvised", "split": "dev"},
        *(
            None,
            "NULL",
            "",
            "V90_S1_I1_P",
            "V９0_S1_I1_P1",
            " " + name(1, 1),
            "\n" + name(1, 1),
        ),
        first_line=FIRST_NUMBER,
        batch_idx=12345,
        **SCOPE,
    )


def _updates() -> list[dict]:
    defaults = SCOPE | {
        "batch_idx": 12345,
        "archive_idx": 0,
        "released_at": MAY_TIMESTAMP,
    }
    overrides = [
        {"file_id": name(1, 1)},
        {"file_id": name(1, 2), "archive_idx": 5},
        {"file_id": name(1, 2), "archive_idx": 6},
        {"file_id": name(1, 2), "archive_idx": 7, "released_at": MARCH_TIMESTAMP},
        {"file_id": name(1, 2), "archive_idx": None},
        {"file_id": name(12, 1), "archive_idx": 1},
        {"file_id": name(99, 1), "label": "pilot"},
        {"file_id": name(2, 1), "split": "train"},
        {"file_id": None},
    ]
    rows = [
        defaults | row | {"update_id": n}
        for n, row in enumerate(overrides, FIRST_NUMBER)
    ]
    return rows + rows[:3]


def _metadata() -> dict[str, list[dict]]:
    def make_participant_row(vendor_id, participant_id, score):
        scores = {f"{trait}_raw": score for trait in TRAITS}
        return {"vendor_id": vendor_id, "participant_id": participant_id} | scores

    relationships = [
        ("V90", "0001", "familiar", 'twins, "identical"'),
        ("90", "0001", "familiar", "Undisclosed"),
        ("VV90", "0001", "stranger", "stranger"),
        ("90", "12345", " ", "n/a"),
        ("90", "12345", " ", None),
        ("90", "7", "stranger", "\U0001f600"),
        ("NA", "7", "stranger", "stranger"),
        ("V", "7", "stranger", "stranger"),
    ]
    columns = ("vendor_id", "session_id", "relationship", "relationship_detail")
    prompt_defaults = {
        "interaction_type": "ipc_conversation",
        "ipc_a": "ANCP",
        "ipc_b": "AMCM",
    }
    return {
        "relationships": [dict(zip(columns, row)) for row in relationships],
        "prompts": [
            *(
                prompt_defaults
                | {"prompt_hash": f"{n:03d}", "prompt_text": ' a,\r\n"b" \\'}
                for n in range(7)
            ),
            prompt_defaults
            | {"prompt_hash": "001", "ipc_a": "ANCP\n", "ipc_b": "APCP"},
            prompt_defaults | {"prompt_hash": "1"},
            prompt_defaults,
        ],
        "participants": [
            make_participant_row("90", "1", "3.50"),
            make_participant_row("90", "1", "3.5"),
            make_participant_row("90", "1", "2"),
            make_participant_row("90", "2", "4,5"),
            make_participant_row("90", "2", "4\n"),
            make_participant_row("90", "10", "Undisclosed"),
            make_participant_row("V90", "3", "1"),
            make_participant_row("90", None, "1"),
        ],
    }


def _requests() -> list[dict]:
    interactions = [name(n, 1).removesuffix("_P1") for n in (9, 3, 3, 10, 7, 1, 2)]
    sessions = [
        "V90_S0001",
        None,
        "V90_S000",
        "V90_S7",
        "V90_S0001_I001",
        "V90_S0001",
        "x",
    ]
    file_ids = [
        name(1, 1),
        name(1, 1),
        name(1, ""),
        None,
        name(9, "20.wav"),
        name(1, "1 "),
    ]
    rows = [
        {
            "kind": "file",
            "key_list": file_ids,
            "feature_groups": ["video", None],
            "label": "other",
        },
        {
            "kind": "file",
            "key_list": file_ids,
            "feature_groups": ["smplh"],
            "include_video": False,
        },
        {"kind": "file", "key_list": [name(n, p) for n in range(2, 7) for p in (1, 2)]},
        {
            "kind": "file",
            "key_list": [name(1, 2)],
            "feature_groups": [],
            "include_video": False,
        },
        {"kind": "file", "key_list": []},
        {"kind": "interaction", "key_list": interactions, "max_groups": 3},
        {
            "kind": "interaction",
            "key_list": [*interactions, name(1, 1)],
            "max_groups": -1,
        },
        {
            "kind": "session",
            "key_list": sessions,
            "files_per_session": 3,
            "max_groups": 2,
        },
        {
            "kind": "session",
            "key_list": sessions,
            "feature_groups": ["features", "movement"],
        },
        {"kind": "session", "key_list": sessions, "label": "", "split": None},
        {"kind": "session"},
        {
            "kind": "batch",
            "batch_list": [12345, None, -1],
            "archive_list": [*range(-1, 12), None],
        },
        {"kind": "batch", "batch_list": [12345, 12346]},
        {"kind": "batch", "batch_list": [], "archive_list": [0]},
        {"kind": "batch", "batch_list": [1], "archive_list": [2], "label": "deep/er"},
        {"kind": "batch", "archive_list": [4], "label": " odd: =%20", "split": "007"},
    ]
    return [SCOPE | row | {"request_id": n} for n, row in enumerate(rows, FIRST_NUMBER)]


def _remote_objects() -> list[dict]:
    def make_path(directory: str, prompt: int, participant: int | str) -> str:
        extensions = {
            "audio": "wav",
            "video": "mp4",
            "metadata": "jsonl",
            "annotations": "json",
        }
        extension = extensions.get(directory.split("/")[0], "npy")
        return f"{BASE}/{directory}/{name(prompt, participant)}.{extension}"

    pose = np.random.default_rng(1).normal(size=(9, 63))
    pose[2, 5] = nan
    malformed_lines = [
        b'{"start": 1, "start": 2, "end": "3", "text": 4, "is_speech": 1}',
        b' {"start": 1e2, "end": -0.5, "text": " \\u00e9\\n", "is_speech": false} \r',
        *(
            b'{"start": 1} x',
            b'{"start": NaN}',
            b"{'start': 1}",
            b'[{"start": 1}]',
            b"",
            b"null",
        ),
        *(
            b'{"text": "\xff"}',
            b'{"start": 1}, "end": {}',
            b'{}], "x": [{}',
            b'{"start": true}',
            b"",
        ),
    ]
    files = {
        **{
            make_path("audio", n, p): wav(make_noise(300 + n * p))
            for n in range(1, 6)
            for p in (1, 2)
        },
        make_path("audio", 2, 2): wav(make_noise(441, 2), 44_100),
        make_path("audio", 6, 1): b"<html>",
        make_path("audio", 6, 2): wav([]),
        make_path("audio", 9, "20.wav"): wav(make_noise(5)),
        make_path("video", 1, 1): b"",
        make_path("smplh/body_pose", 1, 1): make_npy(pose),
        make_path("smplh/body_pose", 1, 2): make_npy(pose[:, :62]),
        make_path("smplh/body_pose", 2, 1): make_npy(
            np.asfortranarray(pose[3:] * 2).astype(">f4")
        ),
        make_path("smplh/translation", 1, 1): make_npy(
            np.array([[1e300, -inf], [0.1, -2.0]], ">f8")
        ),
        make_path("smplh/is_valid", 1, 1): make_npy(np.zeros((0, 3), bool)),
        make_path("smplh/is_valid", 2, 1): make_npy(np.array([-128, 5], np.int8)),
        make_path("smplh/is_valid", 3, 1): make_npy(np.float32(1)),
        make_path("smplh/is_valid", 3, 2): make_npy(np.array([{}], object)),
        make_path("smplh/is_valid", 6, 1): make_npy(np.ones(3, complex)),
        make_path("smplh/is_valid", 6, 2): make_npy(np.ones(3))[:-1],
        make_path("movement/is_valid", 2, 1): make_npy([True, False]),
        make_path("movement_v4/is_valid", 2, 1): make_npy([False, False]),
        make_path("movement/FAUToken", 2, 1): make_npy(np.array([1, 200], np.uint8)),
        make_path("movement_v4/FAUToken", 2, 1): make_npy(np.array([3, 0], np.uint8)),
        make_path("movement/emotion_valence", 2, 1): make_npy([[0.1], [0.5]]),
        make_path("movement_v4/emotion_valence", 2, 1): make_npy([0.1, 0.5]),
        make_path("movement/FAUValue", 2, 1): make_npy([nan, 1.0]),
        make_path("movement_v4/FAUValue", 2, 1): make_npy([1.0, inf]),
        make_path("movement/expression", 12, 2): make_npy([1.0]),
        make_path("movement_v4/expression", 12, 2): b"",
        make_path("movement/is_occluded", 2, 1): make_npy([True]),
        make_path("metadata/vad", 1, 1): make_jsonl(
            *segments((0, 0.002), (0.001, 0.004, False))
        ),
        make_path("metadata/vad", 1, 2): b"",
        make_path("metadata/vad", 3, 1): make_jsonl({"start": "0", "end": 1}),
        make_path("metadata/vad", 4, 1): b"\n",
        make_path(
            "metadata/transcript", 2, 1
        ): b'1\r\n"two"\r\n{"big": 12345678901234567890123}',
        make_path("metadata/transcript", 5, 1): b"\n".join(malformed_lines),
        make_path("annotations/1P-IS", 2, 1): (
            b'{"interaction_id": 5, "participant_id": "a", "participant_id": "b", "annotations":'
            b' ["x  y\\tz", {"text": "a", "text": "b\\u00a0c", "start": 0.0005, "end": 2}, 7, null,'
            b' {"text": 1}, {"text": "", "start": true, "end": 3}, ["no"], "{\\"text\\": 1}"]}'
        ),
        make_path("annotations/1P-R", 2, 1): b" null ",
        make_path("annotations/3P-R", 2, 1): b'{"annotations": "none"}',
        make_path("annotations/3P-V", 2, 1): b'{"annotations": []}',
        make_path("annotations/3P-V", 4, 2): b"{} {}",
        make_path("annotations/3P-IS", 4, 2): b"\xef\xbb\xbf{}",
        f"other/place/audio/{name(1, 1)}.wav": wav(make_noise(5)),
        f"{BASE}/extra/audio/{name(1, 1)}.wav": b"",
        f"{BASE}/audio/{name(1, 1)}.mp4": b"",
        f"{name(1, 1)}.json": b"{}",
        f"top/{name(1, 1)}.npy": b"",
        "wav": b"",
    }
    return [
        *make_store_rows(files),
        *make_store_rows(
            {
                make_path("annotations/3P-V", 1, 1): b"[1]",
                make_path("annotations/3P-V", 1, 2): b"[",
            },
            MAY_TIMESTAMP,
        ),
        *make_store_rows(
            {make_path("video", 7, 3): b"late", make_path("video", 4, 1): b"late"},
            MAY_TIMESTAMP,
            size_bytes=None,
        ),
        *make_store_rows(
            {
                make_path("video", 2, 1): None,
                make_path("movement_v4/expression", 2, 1): None,
            }
        ),
        *make_store_rows({make_path("video", 2, 2): b"denied"}, http_status=403),
        *make_store_rows(
            {make_path("metadata/vad", 2, 2): b"slow", make_path("audio", 12, 1): b""},
            http_status=None,
        ),
    ]


def _shards() -> list[dict]:
    def make_bundle(
        prompt: int, participant: int, prefix: str = ""
    ) -> list[tuple[str, bytes]]:
        contents = (
            wav(make_noise(90 * participant)),
            b"v",
            make_sidecar((0, 1)),
            make_npz({"a": np.ones(2)}),
        )
        extensions = ("wav", "mp4", "json", "npz")
        return [
            (f"{prefix}{name(prompt, participant)}.{ext}", data)
            for ext, data in zip(extensions, contents)
        ]

    unexpected_members = [
        ("README", b""),
        ("a.b/c.d.e", b"1"),
        (".hidden", b""),
        ("é" * 90 + ".gz", b"x"),
    ]
    archives = [
        make_tar(
            *make_bundle(1, 1),
            *make_bundle(1, 2)[:2],
            *make_bundle(2, 1),
            *make_bundle(3, 1),
            *make_bundle(3, 2),
        ),
        make_tar(
            (".", None),
            *make_bundle(12, 1, "./"),
            *unexpected_members,
            (f"{name(12, 1)}.json", b"[]"),
        ),
        make_tar(
            *make_bundle(12, 2, "sub/"),
            *make_bundle(2, 2),
            *make_bundle(3, 2),
            *make_bundle(77, 1),
        ),
        make_tar(),
        make_tar(*make_bundle(4, 1))[:-512],
        make_tar(*make_bundle(4, 1))[:-1024],
        make_tar(*make_bundle(4, 1))[:700],
        make_tar(*make_bundle(4, 1), ("link", "/etc")),
        make_tar(("/absolute", b"")),
        make_tar(("a/../../up", None)),
        b"",
    ]
    files = {f"{BATCH}/{n:04d}.tar": archive for n, archive in enumerate(archives)}
    return make_store_rows(
        files | {f"{BASE}/12346/0000.tar": make_tar(*make_bundle(77, 2))}
    )


def _local_files() -> list[dict]:
    valid_wav = wav(make_noise(1000))
    odd_chunk_wav = (
        valid_wav[:36] + b"note" + struct.pack("<I", 3) + b"abc\0" + valid_wav[36:]
    )
    odd_chunk_wav = (
        odd_chunk_wav[:4]
        + struct.pack("<I", len(odd_chunk_wav) - 8)
        + odd_chunk_wav[8:]
    )
    spans = [
        (0.01, 0.02),
        (0, 0.0115),
        (0.03, 0.025),
        (0.02, 9, False),
        (-1, 0.5),
        (0, 1e30),
    ]
    pairs = [
        (
            odd_chunk_wav,
            make_sidecar(*spans),
            wav(make_noise(700, 2), 22_050),
            make_sidecar((0.015, 0.03, "yes")),
        ),
        (wav([32767, -32768] * 90, 8000), b'{"id": 1, "id": 2}', wav([], 16_000), None),
        (
            wav([]),
            make_sidecar(),
            wav([]),
            b' {"metadata:vad": [{"start": 1, "end": 2, "end": 3}]}',
        ),
        (
            wav(make_noise(161, 2), 16_000),
            None,
            wav(np.zeros(500)),
            make_sidecar((0, 0.005)),
        ),
        (valid_wav[:-1], make_sidecar(), valid_wav, make_sidecar()),
        (wav(np.zeros(8), width=1), make_sidecar(), None, make_sidecar()),
        (
            wav(make_noise(11_000), 1000),
            make_sidecar((1, 10.5)),
            wav(make_noise(500_000)),
            make_sidecar((0, 2)),
        ),
    ]
    invalid_sidecars = [
        *(b"[]", b"", b"{} x", b'{"metadata:vad": null}', b'{"metadata:vad": "[]"}'),
        *(b'{"metadata:vad": [null]}', b'{"metadata:vad": [[0, 1]]}', b'{"a": "\xff"}'),
        *(
            b'{"metadata:vad": {"start": 0, "end": 1}}',
            make_sidecar((0, 1), ("2", 3)),
            make_sidecar((0,)),
        ),
        *(b'{"metadata:vad": [{"start": 0, "end": 1}, 5]}', make_sidecar((True, 1))),
    ]
    pairs += [
        (valid_wav, make_sidecar(), valid_wav, sidecar) for sidecar in invalid_sidecars
    ]
    files = {}
    for prompt, (first_wav, first_json, second_wav, second_json) in enumerate(pairs, 1):
        for participant, audio, sidecar in (
            (1, first_wav, first_json),
            (2, second_wav, second_json),
        ):
            files[f"{FOLDER}/{name(prompt, participant)}.wav"] = audio
            if sidecar is not None:
                files[f"{FOLDER}/{name(prompt, participant)}.json"] = sidecar
    hand_pose_arrays = {"smplh:right_hand_pose": np.ones((1, 15, 3)), "z": np.ones(3)}
    files |= {
        f"{FOLDER}/{name(1, 1)}.npz": make_npz(hand_pose_arrays),
        f"{FOLDER}/{name(1, 1)}.mp4": b"video",
        f"{FOLDER}/{name(1, 1)}.npz.json.bak": b"",
        f"{FOLDER}/{name(1, 1)}.json.mp4": b"",
        f"{FOLDER}/{name(1, 2)}.npz": make_npz({}),
        f"{FOLDER}/{name(1, 2)}.mp4": None,
        f"{FOLDER}/{name(2, 1)}.npz": make_npz({"scalar": np.float32(1)}),
        f"{FOLDER}/{name(2, 2)}.npz": make_npz(hand_pose_arrays)[:-9],
        f"{FOLDER}/{name(7, 3)}.json": b"[]",
        f"{FOLDER}/{name(9, 20)}.json": None,
        f"z/copy {name(50, '2A')}.x.wav": valid_wav,
        f"{name(50, 3)}.wav": valid_wav,
        f"b/{name(51, 1)}.wav": valid_wav,
        f"a/{name(51, 1)}.wav": odd_chunk_wav,
        f"a/{name(51, 1)}.json": make_sidecar((0, 1)),
        f"{name(52, 1)}/noise.wav": valid_wav,
        "deep/er/test/0001/0002/x/y": b"",
    }
    offsets = [timedelta(0), timedelta(hours=24), timedelta(hours=24, microseconds=1)]
    offset_rows = (
        make_store_rows({f"{name(53, n)}.wav": b""}, MARCH_TIMESTAMP + offset)
        for n, offset in enumerate(offsets)
    )
    return sum(offset_rows, make_store_rows(files))


def _vad() -> list[dict]:
    spans_by_file = {
        name(1, 1): [
            (0, 2),
            (1, 3),
            (3, 4),
            (10, 11),
            (20, 21),
            (119, 120),
            (120, 121),
            (500, 1900),
        ],
        name(1, 2): [
            (0, 4),
            (3.5, 5),
            (10, 11),
            (20.5, 21),
            (21, 22),
            (1250, 1260),
            (1899, 1901),
        ],
        name(2, 1): [
            (0.0004, 0.0005),
            (5, 5),
            (7, 6),
            (nan, 1),
            (1, inf),
            (None, 2),
            (-1, 2),
        ],
        name(2, 2): [
            (100, 240),
            (240.001, 360),
            (5000, 5001),
            (999_999, 999_999.999),
            (0, 1e6),
        ],
        name(3, 1): [(0, 1)],
        name(3, 2): [(0, 1, False)],
        name(4, 1): [(0, 1), (2, 3)],
        name(4, "1 again"): [(0.5, 2.5)],
        name(5, 1): [(0, 9)],
        name(5, 2): [(1, 2, True)],
        **{
            name(7, participant): [(participant, participant + 2)]
            for participant in (1, 3, 10)
        },
        "junk": [(0, 1)],
    }
    rows = [
        dict(zip(("start_s", "end_s", "is_speech"), span))
        | {
            "file_id": file_id,
            "pos": pos * 300 - 1,
            "speaker": file_id[-2:] if pos else None,
        }
        for file_id, spans in spans_by_file.items()
        for pos, span in enumerate(spans)
    ]
    return rows + rows[::2]


def _transcripts() -> list[dict]:
    lines_by_file = {
        name(1, 1): [
            (0.3, 4.3, " a\t"),
            (10.3, 11.3, "b\n c"),
            (10.3, 10.4, " "),
            (119, 700, "d"),
        ],
        name(1, 2): [
            (10.3, 12, "e"),
            (5, 6, " \r\n"),
            (6, 7, None),
            (9, 8, "f"),
            (800, 801, "g"),
        ],
        name(1, 3): [(800, 802, "h")],
        name(2, 2): [(1, 2, "far from any speech")],
        name(4, 1): [(1.25, 1.75, "as close to one side as to the other")],
        "junk": [(0, 1, "i")],
    }
    rows = [
        {"file_id": file_id, "pos": pos, "start_s": start, "end_s": end, "text": text}
        for file_id, spans in lines_by_file.items()
        for pos, (start, end, text) in enumerate(spans)
    ]
    return rows + rows[::2]


def _faces() -> list[dict]:
    rng = np.random.default_rng(2)
    expressions = rng.uniform(0, 3, (3, 24)).tolist()
    rows = []
    for file_id in (name(1, 1), name(1, 2), name(5, 1), name(5, 2), name(3, 1), "junk"):
        for frame_idx in sorted(
            rng.choice(np.arange(-3, 170), 150, replace=False).tolist()
        ):
            valence = 0.1 if file_id == name(5, 2) else rng.uniform(-1, 1)
            scores = rng.integers(0, 3, 8).tolist()
            action_units = expressions[frame_idx % 3]
            rows.append(
                {
                    "file_id": file_id,
                    "frame_idx": frame_idx,
                    "is_valid": {0: None, 1: False}.get(frame_idx % 13, True),
                    "emotion_valence": {0: nan, 1: None, 2: inf}.get(
                        frame_idx % 29, valence
                    ),
                    "emotion_arousal": nan if file_id == name(5, 1) else valence / 2,
                    "emotion_scores": {0: scores[:7], 1: [nan] * 8}.get(
                        frame_idx % 11, scores
                    ),
                    "fau_values": {0: [*action_units[1:], None], 1: None}.get(
                        frame_idx % 17, action_units
                    ),
                }
            )
    rows.append({"file_id": name(3, 1), "frame_idx": 100_000, "is_valid": True})
    rows.append({"file_id": name(6, 1), "frame_idx": 4, "is_valid": False})
    rows.append({"file_id": name(6, 2), "frame_idx": -4, "is_valid": True})
    return rows + rows[::7]
