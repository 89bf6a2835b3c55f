"""Tests for very long recordings and speaker bleed removal. All signals are synthetic."""

from __future__ import annotations

import io
import struct

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from duologue.cli import main
from duologue.codecs import DecodeError
from duologue.codecs import wav as wav_format
from duologue.common.staging import Staging
from duologue.operators import audio, stereo
from duologue.plans import cleaning
from duologue.plans.stereo import preprocess_pairs
from duologue.sources import stores
from tests.support import plain
from tests.support.builders import make_noise, make_sidecar, wav
from tests.support.compare import (
    assert_same_rows,
    read_report,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.corpus import read_tree, write_tree

RECORDINGS = {
    "V1_S1_I1_P1.wav": wav(make_noise(1_500_000), 44_100),
    "V1_S1_I1_P2.wav": wav(make_noise(170_000, 2, seed=1), 8000),
    "V1_S1_I1_P2.json": make_sidecar((1, 2)),
    "V1_S1_I2_P1.wav": wav(make_noise(900)),
    "V1_S1_I2_P2.wav": wav([]) + bytes(1_300_000),
}


def test_parallel_resampling_matches_single_task_values(spark, tmp_path, configure):
    store = stores.list_file_tree(spark, write_tree(tmp_path, RECORDINGS))
    single_task = audio.resample(store).orderBy("path", "first_sample").toArrow()
    configure({audio.BYTES_PER_TASK_CONF: 600_000})
    parallel = audio.resample(store).withColumn("task", spark_partition_id())
    parallel = parallel.orderBy("path", "first_sample").toArrow()
    assert (
        parallel.drop_columns("task") == single_task
        and len(set(parallel["task"][:4].to_pylist())) > 1
    )


def test_parallel_mixing_matches_single_task_bytes(spark, tmp_path, configure, watch):
    store = stores.list_file_tree(spark, write_tree(tmp_path / "tree", RECORDINGS))
    single_task = collect_dicts(
        preprocess_pairs(store, tmp_path / "alone", tmp_path / "reports")
    )
    configure({audio.BYTES_PER_TASK_CONF: 600_000})
    captured_dfs = watch(stereo, "_mix_in_shares")
    parallel = collect_dicts(
        preprocess_pairs(store, tmp_path / "shared", tmp_path / "reports")
    )
    assert collect_sorted_tuples(*captured_dfs, "interaction_key", "shares") == [
        ("V1_S1_I1", 7)
    ]
    assert_same_rows(parallel, single_task)
    assert read_tree(tmp_path / "shared") == read_tree(tmp_path / "alone")


def test_pair_exceeding_riff_size_limit_is_written_as_rf64(tmp_path, monkeypatch):
    def mix_pair() -> bytes:
        pair = {"corpus": "", "interaction_key": "key", "paths": [0, 1], "vad": "[]"}
        rows = (
            pair | {"path": n, "body": wav(make_noise(900, seed=n))} for n in (0, 1)
        )
        with Staging(str(tmp_path)) as staging:
            (result,) = stereo._write_pair(
                rows, staging, any_depth=False, most_bytes=10**9
            )
        assert result["frames"] == 300
        return (tmp_path / "wavs/key.wav").read_bytes()

    riff_wav = plain.read_wav(mix_pair())
    monkeypatch.setattr(wav_format, "_LARGEST_RIFF", 1000)
    content = mix_pair()
    expected_header = (
        b"RF64",
        0xFFFFFFFF,
        b"WAVE",
        b"ds64",
        28,
        len(content) - 8,
        1200,
        300,
        0,
    )
    assert struct.unpack_from("<4sI4s4sIQQQI", content) == expected_header
    reader = wav_format.WavReader(io.BytesIO(content))
    np.testing.assert_array_equal(reader.samples(0, reader.frames), riff_wav.integers)
    with pytest.raises(DecodeError, match="cut short"):
        wav_format.WavReader(io.BytesIO(content[:-1]))


def test_reads_frame_count_of_5_gib_file():
    class SparseFile(io.BytesIO):
        def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
            return super().seek(
                offset + (80 + (5 << 30) if whence == io.SEEK_END else 0)
            )

    assert (
        wav_format.WavReader(
            SparseFile(wav_format.encode_header(16_000, 2, 5 << 28))
        ).frames
        == 5 << 28
    )


def _make_conversation_audio(gain: float) -> tuple[np.ndarray, np.ndarray]:
    """Return two clean voices that overlap from 1.2 s to 2.1 s, and their microphone signals.

    Each microphone also picks up two delayed copies of the other speaker.
    """
    voices = make_noise(50_005, 2, seed=3).T / 32768
    voices[0, 33_600:], voices[1, :19_200] = 0, 0
    impulse_response = np.zeros(91)
    impulse_response[[60, 90]] = gain, -gain / 3
    return voices, voices + [
        np.convolve(voice, impulse_response)[:50_005] for voice in voices[::-1]
    ]


def test_removes_delayed_bleed_including_during_overlapping_speech(spark, tmp_path):
    voices, recorded = _make_conversation_audio(0.2)
    files = {
        f"V1_S1_I1_P{n}.wav": wav(np.rint(recorded[n] * 32768), 16_000) for n in (0, 1)
    }
    files |= {
        "V1_S1_I1_P0.json": make_sidecar((0, 2.1)),
        "V1_S1_I1_P1.json": make_sidecar((1.2, 4)),
    }
    files |= {"V1_S1_I2_P0.wav": b"", "V1_S1_I2_P1.wav": b"", "V1_S1_I3_P0.wav": b""}
    path_args = (
        f"--input {write_tree(tmp_path / 'tree', files)} --reports {tmp_path}/reports"
    )
    assert main(f"remove-bleed {path_args} --output {tmp_path}/clean".split()) == 0
    ((path, content),) = read_tree(tmp_path / "clean").items()
    cleaned = plain.read_wav(content)
    assert (path, cleaned.rate) == ("wavs/V1_S1_I1.wav", 16_000)
    bleed = recorded - voices
    residual = cleaned.integers.T / 32768 - voices
    assert plain.rms(residual[0, 34_000:]) < 0.05 * plain.rms(bleed[0, 34_000:])
    assert plain.rms(residual[:, 19_200:33_600]) < 0.3 * plain.rms(
        bleed[:, 19_200:33_600]
    )
    report_names = ("failed_pairs", "skipped_interactions")
    assert [len(read_report(tmp_path / "reports" / name)) for name in report_names] == [
        1,
        1,
    ]


@pytest.mark.parametrize(("spans", "most"), [([[1200], [4000]], 0.15), ([[], []], 0)])
def test_target_speech_is_preserved_under_strong_bleed(spans, most):
    recorded = np.rint(_make_conversation_audio(0.9)[1] * 32768)
    readers = [
        wav_format.WavReader(io.BytesIO(wav(channel, 16_000))) for channel in recorded
    ]
    cleaned = (
        np.hstack(list(cleaning._iter_cleaned_blocks(readers, [[[0], [2100]], spans])))
        * 32768
    )
    assert plain.rms((cleaned - recorded)[0, :19_200]) <= most * plain.rms(
        recorded[0, :19_200]
    )
