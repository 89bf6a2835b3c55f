"""Small test cases with hand-computed expected results. All data is synthetic."""

from __future__ import annotations

import json
from math import nan

import pytest

from duologue.operators import (
    catalog,
    documents,
    faces,
    manifest,
    moments,
    prompt_fit,
    takes,
    turns,
)
from tests.support.builders import (
    make_catalog_rows,
    make_jsonl,
    make_npy,
    make_store_rows,
)
from tests.support.compare import collect_sorted_tuples
from tests.support.corpus import make_dataframe

INTERACTION_KEY = "V1_S1_I1"
A = f"{INTERACTION_KEY}_P1"
B = f"{INTERACTION_KEY}_P2"


def _make_face_frames_df(spark, *frames: tuple):
    columns = ("file_id", "frame_idx", "emotion_valence")
    rows = [dict(zip(columns, row), is_valid=True) | dict(*row[3:]) for row in frames]
    return make_dataframe(spark, "face_frames", rows)


def _make_vad_df(spark, *spans: tuple):
    columns = ("file_id", "start_s", "end_s", "is_speech")
    return make_dataframe(
        spark,
        "vad_segments",
        [dict(zip(columns, s), pos=n) for n, s in enumerate(spans)],
    )


def test_valence_synchrony_peaks_at_two_frame_lag(spark):
    wave = [0.0, 0.5, 0.0, -0.5]
    leader = [(A, n, wave[n % 4]) for n in range(32)]
    follower = [(B, n + 2, wave[n % 4]) for n in range(32)]
    result = faces.valence_synchrony(
        _make_face_frames_df(spark, *leader, *follower, leader[0], (A, 32, nan))
    )
    stats_by_lag = {
        lag: (n, r)
        for lag, n, r in collect_sorted_tuples(
            result, "lag_frames", "frames", "pearson_r"
        )
    }
    assert {lag: n for lag, (n, _) in stats_by_lag.items()} == {
        0: 30,
        1: 31,
        2: 32,
        3: 31,
        4: 30,
    }
    assert [r for _, r in stats_by_lag.values()] == pytest.approx([-1, 0, 1, 0, -1])


def test_expression_is_aggregated_by_speech_state(spark):
    # Frames 0, 3, 6 and 9 lie exactly at 0, 100, 200 and 300 ms.
    vad_df = _make_vad_df(spark, (A, 0.0, 0.2), (B, 0.1, 0.3), (A, 0.3, 0.4, False))
    frames_df = _make_face_frames_df(
        spark,
        (A, 0, 0.25, {"fau_values": [0.5] * 24}),
        (A, 2, 0.75, {"fau_values": [9.0] * 23}),
        *[(A, 3, -0.5)] * 2,
        (A, 6, nan, {"emotion_arousal": 1.0}),
        (A, 7, 1.0, {"is_valid": False}),
        (A, 9, 0.0),
    )
    result = faces.expression_by_speech_state(frames_df, vad_df)
    columns = "state", "frames", "mean_valence", "mean_arousal", "mean_activity"
    assert collect_sorted_tuples(result, *columns) == [
        ("both", 1, -0.5, None, None),
        ("listening", 1, None, 1.0, None),
        ("silent", 1, 0.0, None, None),
        ("speaking", 2, 0.5, None, 12.0),
    ]


def test_emotion_summary_breaks_ties_by_lowest_emotion_index(spark):
    happy_scores = [0, 0, 0, 0, 1, 0, 0, 0]
    fear_sad_tie_scores = [0, 0, 0, 1, 0, 0, 1, 0]
    frames_df = _make_face_frames_df(
        spark,
        *[(A, 0, 1.0, {"emotion_scores": happy_scores})] * 2,
        (A, 1, 0.0, {"emotion_scores": fear_sad_tie_scores}),
        (A, 2, nan, {"emotion_scores": happy_scores[:7]}),
        (B, 0, None),
    )
    assert collect_sorted_tuples(faces.emotion_summary(frames_df), "*") == [
        (A, 3, 0.5, 0.5, None, "Fear", 0.5),
        (B, 1, None, None, None, None, None),
    ]


def test_turn_taking_metrics_for_30_second_interaction(spark):
    # The speaker changes after a gap of 500 ms, an overlap of 200 ms and gaps of 1000 and 0 ms.
    turn_spans = [
        (A, 0.0, 10.0),
        (B, 10.5, 15.0),
        (A, 14.8, 20.0),
        (B, 21.0, 25.0),
        (A, 25.0, 30.0),
    ]
    relationships = [
        (INTERACTION_KEY, "friends"),
        (INTERACTION_KEY, "friends"),
        (INTERACTION_KEY, None),
        ("V1_S2_I1", "siblings"),
    ]
    cohort_df = spark.createDataFrame(
        relationships, "interaction_key string, relationship_detail string"
    )
    result = turns.compare_relationships(
        _make_vad_df(spark, *turn_spans, (B, 3.0, 4.0)), cohort_df
    )
    assert collect_sorted_tuples(result, "*") == [("friends", 1, 4, 0, 0.25, 2.0)]


def test_dry_run_counts_each_requested_object_once(spark):
    entries = catalog.entries(
        make_dataframe(spark, "filelist", make_catalog_rows(A, B))
    )
    available_files = {
        f"audio/{A}.wav": b"1234",
        f"video/{A}.mp4": b"12",
        f"metadata/vad/{B}.jsonl": b"1",
    }
    object_rows = make_store_rows(
        {f"improvised/dev/{path}": content for path, content in available_files.items()}
    )
    object_rows += make_store_rows(
        {f"improvised/dev/audio/{B}.wav": b"error page"}, http_status=503
    )
    speech_options = {"include_video": False, "feature_groups": ["metadata"]}
    request_rows = [
        {
            "request_id": 1,
            "kind": "file",
            "key_list": [A, A, None, "x", "x"],
            "split": "test",
        },
        {"request_id": 2, "kind": "session", "key_list": ["V1_S1"], **speech_options},
        {
            "request_id": 3,
            "kind": "interaction",
            "key_list": [INTERACTION_KEY],
            "split": "test",
        },
        {"request_id": 4, "kind": "file"},
        {"request_id": 5, "kind": "batch"},
    ]
    requests_df = make_dataframe(spark, "fetch_requests", request_rows)
    store_df = make_dataframe(spark, "remote_objects", object_rows)
    count_columns = (
        "recordings",
        "unmatched_keys",
        "wanted_objects",
        "served_objects",
        "served_bytes",
    )
    assert collect_sorted_tuples(
        manifest.dry_run(requests_df, entries, store_df), "request_id", *count_columns
    ) == [
        (1, 1, 3, 50, 2, 6),
        (2, 2, 0, 6, 2, 5),
        (3, 0, 1, 0, 0, 0),
        (4, 0, 0, 0, 0, 0),
    ]


def test_moment_spanning_two_time_buckets_has_no_duplicate_lines(spark):
    def make_segment(start: float, end: float, text: str) -> dict:
        return {"start": start, "end": end, "text": text}

    # The moment covers frames 297 to 302. Frame 299 is invalid and frame 300 has NaN valence.
    objects = {
        f"annotations/3P-V/{A}.json": make_jsonl(
            {"annotations": ["untimed", make_segment(9.9, 10.1, "nods")]}
        ),
        f"metadata/transcript/{A}.jsonl": make_jsonl(
            make_segment(10, 11, "b"), 7, make_segment(0, 30, "a")
        ),
        f"metadata/transcript/{B}.jsonl": make_jsonl(
            make_segment(9, 9.9, "too early"), make_segment(9, 9.901, "")
        ),
        f"movement/is_valid/{A}.npy": make_npy([n != 299 for n in range(400)]),
        f"movement/emotion_valence/{A}.npy": make_npy(
            [nan if n == 300 else n for n in range(400)]
        ),
    }
    rows = make_store_rows(
        {f"improvised/dev/{path}": content for path, content in objects.items()}
    )
    entries = catalog.entries(
        make_dataframe(spark, "filelist", make_catalog_rows(A, B))
    )
    result = moments.annotated_moments(
        entries, make_dataframe(spark, "remote_objects", rows)
    )
    assert collect_sorted_tuples(result, "*") == [
        (A, "3P-V", 1, 9900, 10_100, "nods", ["b", "a"], [""], 299.5, None)
    ]


def test_audit_flags_transcript_matching_another_prompt(spark):
    prompt_texts = {
        "1": "Discuss dogs",
        "2": "Discuss CAFÉ",
        "3": "discuss cats",
        None: "café",
    }
    prompts = [
        {"prompt_hash": key, "prompt_text": text} for key, text in prompt_texts.items()
    ]
    transcripts = {
        A: "My café, my café!",
        "V1_S1_I2_P1": "dogs café",
        "V1_S1_I9_P1": None,
    }
    result = prompt_fit.audit_prompts(
        make_dataframe(
            spark,
            "transcript_lines",
            [{"file_id": k, "text": t} for k, t in transcripts.items()],
        ),
        make_dataframe(spark, "prompts", prompts),
        catalog.entries(
            make_dataframe(spark, "filelist", make_catalog_rows(*transcripts))
        ),
    )
    partial_similarity = pytest.approx(0.5**0.5)
    assert collect_sorted_tuples(result, "*") == [
        (INTERACTION_KEY, 0, "2", pytest.approx(1), True),
        ("V1_S1_I2", partial_similarity, "2", partial_similarity, False),
        ("V1_S1_I9", 0, "9", 0, False),
    ]


def test_json_exceeding_jvm_parser_limits_preserves_values(spark):
    time_fields = '"start": 1, "end": 2.5'
    oversized_fields = [
        f'"text": {json.dumps("x" * 21_000_000)}',
        f'"text": "deep", "more": {"[" * 1200}{"]" * 1200}',
        f'"text": "digits", "more": 0.{"1" * 1200}',
        f'"text": "broken", "more": {"[" * 1200}',
    ]
    content = "\n".join(
        f"{{{fields}, {time_fields}}}" for fields in oversized_fields
    ).encode()
    store_df = make_dataframe(
        spark,
        "remote_objects",
        make_store_rows({f"a/b/metadata/transcript/{A}.jsonl": content}),
    )
    segments_df = documents.scan_segments(store_df).selectExpr(
        "pos", "is_object", "end_s", "length(text)"
    )
    assert collect_sorted_tuples(segments_df, "*") == [
        (0, True, 2.5, 21_000_000),
        (1, True, 2.5, 4),
        (2, True, 2.5, 6),
        (3, False, None, None),
    ]
    texts = (
        f'{{{fields}, "metadata:vad": [{{{time_fields}}}]}}'
        for fields in oversized_fields
    )
    files = make_store_rows(
        {f"{n}/{A}.json": text.encode() for n, text in enumerate(texts)}
    )
    sidecars_df = takes.read_sidecars(make_dataframe(spark, "local_files", files))
    assert [segments for _, segments in collect_sorted_tuples(sidecars_df, "*")] == [
        [(1, 2.5, None)]
    ] * 3 + [None]
