"""Tests for data leakage and for model behaviour with insufficient training data."""

from __future__ import annotations

import numpy as np
import pytest

from duologue.common.workspace import materialize
from duologue.models import face_codebook, pose, speech_timing
from duologue.operators import catalog, speech, turns
from tests.support.builders import make_catalog_rows, make_npy, make_store_rows
from tests.support.compare import collect_sorted_tuples
from tests.support.corpus import make_dataframe

SESSIONS = range(12)


def _make_vad_rows() -> list[dict]:
    rng = np.random.default_rng(0)
    rows = []
    for session in SESSIONS:
        for person in (1, 2):
            spans = rng.integers(1, 4, 60).cumsum().reshape(-1, 2).tolist()
            file_id = f"V1_S{session}_I1_P{session}x{person}"
            rows += [
                {"file_id": file_id, "pos": pos, "start_s": start, "end_s": end}
                for pos, (start, end) in enumerate(spans)
            ]
    return rows


def _is_held_out(file_id: str) -> bool:
    return file_id.startswith(("V1_S0_", "V1_S1_"))


def _make_floor_timeline(spark, vad_rows):
    return materialize(
        turns.build_floor_timeline(
            speech.speech_blocks(make_dataframe(spark, "vad_segments", vad_rows))
        )
    )


def _entries(spark, training_split: str = "train"):
    file_ids = sorted({row["file_id"] for row in _make_vad_rows()})
    rows = (
        {
            "file_id": file_id,
            "split": "dev" if _is_held_out(file_id) else training_split,
        }
        for file_id in file_ids
    )
    return catalog.entries(make_dataframe(spark, "filelist", make_catalog_rows(*rows)))


def _make_labels(spark, flip: int = 0):
    """Build relationship and extraversion labels; ``flip`` inverts those of held-out sessions."""
    labels = {session: (session + flip * (session < 2)) % 2 for session in SESSIONS}
    relationships = [
        {
            "vendor_id": "V1",
            "session_id": str(session),
            "relationship": ("stranger", "familiar")[label],
        }
        for session, label in labels.items()
    ]
    participants = [
        {
            "vendor_id": "1",
            "participant_id": f"{session}x1",
            "extraversion_raw": str(1 + 3 * label),
        }
        for session, label in labels.items()
    ]
    return make_dataframe(spark, "relationships", relationships), make_dataframe(
        spark, "participants", participants
    )


@pytest.fixture(scope="module")
def timeline(spark):
    return _make_floor_timeline(spark, _make_vad_rows())


def test_held_out_labels_do_not_leak_into_training(spark, timeline):
    def predict(flip: int) -> dict:
        relationships_df, participants_df = _make_labels(spark, flip)
        familiarity_df = speech_timing.predict_familiarity(
            timeline, _entries(spark), relationships_df
        )
        personality_df = speech_timing.predict_personality(
            timeline, _entries(spark), participants_df
        )
        return {
            row[0]: row[2]
            for row in familiarity_df.collect() + personality_df.collect()
        }

    baseline = predict(0)
    assert len(set(baseline.values())) == 4 and predict(1) == pytest.approx(baseline)


def test_turn_prediction_has_no_lookahead_leakage(spark):
    def predict(timeline_df) -> dict:
        results = speech_timing.predict_turn_shifts(
            timeline_df, _entries(spark)
        ).collect()
        return {(row.file_id, row.end_ms): row.probability for row in results}

    # Vary only the partner's speech after the turn ends at 10 s, e.g. continuing versus stopping.
    def predict_with_partner(*partner_spans):
        spans = [("1", 0, 10), ("1", 30, 31), *(("2", *span) for span in partner_spans)]
        held_out_rows = [
            {
                "file_id": f"V1_S0_I1_P0x{person}",
                "pos": pos,
                "start_s": start,
                "end_s": end,
            }
            for pos, (person, start, end) in enumerate(spans)
        ]
        training_rows = [
            row for row in _make_vad_rows() if not _is_held_out(row["file_id"])
        ]
        return predict(_make_floor_timeline(spark, training_rows + held_out_rows))[
            "V1_S0_I1_P0x1", 10_000
        ]

    assert predict_with_partner((9, 20)) == pytest.approx(predict_with_partner((9, 10)))
    assert predict_with_partner((10, 20)) == pytest.approx(
        predict_with_partner((40, 50))
    )


def test_models_predict_neutral_defaults_without_training_data(spark, timeline):
    entries_df, (relationships_df, participants_df) = _entries(
        spark, "test"
    ), _make_labels(spark)
    cases = [
        (
            speech_timing.predict_familiarity(timeline, entries_df, relationships_df),
            0.5,
        ),
        (speech_timing.predict_turn_shifts(timeline, entries_df), 0.5),
        (speech_timing.predict_personality(timeline, entries_df, participants_df), 3.0),
    ]
    for predictions_df, expected in cases:
        assert {row[-1] for row in predictions_df.collect()} == {expected}


@pytest.mark.parametrize("distinct", [1, 16, 17])
def test_codebook_has_one_centroid_per_distinct_frame_up_to_limit(spark, distinct):
    values = [0] * 3000 + list(range(distinct))
    rows = [
        {
            "file_id": "V1_S1_I1_P1",
            "frame_idx": n,
            "is_valid": True,
            "fau_values": [value**4] * 24,
        }
        for n, value in enumerate(values)
    ]
    frames_df = materialize(
        face_codebook.select_expression_frames(
            make_dataframe(spark, "face_frames", rows)
        )
    )
    centroids = face_codebook.fit_codebook(frames_df)
    assert len(np.unique(centroids, axis=0)) == len(centroids) == min(distinct, 16)
    assert face_codebook.tokenize(frames_df, centroids).count() == len(values)


def test_pose_pca_returns_no_components_for_zero_variance(spark):
    files = {
        f"a/b/smplh/body_pose/V1_S1_I1_P{n}.npy": make_npy(np.full((n, 63), 0.1))
        for n in range(8)
    }
    assert (
        collect_sorted_tuples(
            pose.pose_components(
                make_dataframe(spark, "remote_objects", make_store_rows(files))
            ),
            "*",
        )
        == []
    )
