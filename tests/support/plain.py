"""Reference file decoders and corpus helpers that use only the standard library and NumPy."""

from __future__ import annotations

import io
import json
import math
import re
import struct
import tarfile
import wave
from collections import defaultdict
from functools import wraps
from typing import NamedTuple

import numpy as np

FILE_ID_PATTERN = re.compile(r"V(\d+)_S(\d+)_I(\d+)_P(\w+)", re.ASCII)
RECORDING_ID_PATTERN = re.compile(r"(V\d+_S\d+_I\d+)_(P\d+)", re.ASCII)


class Parsed(NamedTuple):
    value: object


class Audio(NamedTuple):
    rate: int
    integers: np.ndarray

    @property
    def mono(self) -> np.ndarray:
        return self.integers.mean(axis=1) / 32768


def _none_on_error(decode):
    @wraps(decode)
    def wrapper(content):
        try:
            return None if content is None else decode(content)
        except Exception:
            return None

    return wrapper


@_none_on_error
def read_wav(content) -> Audio:
    with wave.open(io.BytesIO(content)) as reader:
        assert reader.getsampwidth() == 2
        samples = np.frombuffer(reader.readframes(reader.getnframes()), "<i2").astype(
            int
        )
        return Audio(
            reader.getframerate(),
            samples.reshape(reader.getnframes(), reader.getnchannels()),
        )


@_none_on_error
def read_deep_wav(content) -> Audio:
    """Decode a 16/24/32-bit PCM or floating-point WAV file, scaled to the 16-bit range."""
    fmt_pos = content.index(b"fmt ") + 8
    is_float = content[fmt_pos] == 3 or (
        content[fmt_pos],
        content[fmt_pos + 24 : fmt_pos + 25],
    ) == (0xFE, b"\3")
    with wave.open(
        io.BytesIO(content[:fmt_pos] + b"\1\0" + content[fmt_pos + 2 :])
    ) as reader:
        channels, width, rate, frames = reader.getparams()[:4]
        raw_samples = [
            raw for (raw,) in struct.iter_unpack(f"{width}s", reader.readframes(frames))
        ]
    assert width in ((4, 8) if is_float else (2, 3, 4))
    if is_float:
        values = (
            np.frombuffer(b"".join(raw_samples), f"<f{width}").astype(float) * 32768
        )
    else:
        values = np.array(
            [int.from_bytes(raw, "little", signed=True) for raw in raw_samples]
        )
        values = values / 256 ** (width - 2)
    return Audio(rate, values.reshape(frames, channels))


@_none_on_error
def read_npy(content) -> np.ndarray:
    tensor = np.load(io.BytesIO(content))
    assert tensor.ndim and tensor.dtype.kind in "iufb"
    return tensor


@_none_on_error
def read_npz(content) -> dict[str, np.ndarray]:
    tensors = dict(np.load(io.BytesIO(content)))
    assert all(
        tensor.ndim and tensor.dtype.kind in "iufb" for tensor in tensors.values()
    )
    return tensors


@_none_on_error
def read_json(content) -> Parsed:
    return Parsed(json.loads(content.decode(), parse_constant=int))


def split_lines(content: bytes) -> list[bytes]:
    return [line.removesuffix(b"\n") for line in io.BytesIO(content)]


@_none_on_error
def read_jsonl(content) -> Parsed:
    return Parsed([read_json(line).value for line in split_lines(content)])


@_none_on_error
def read_object(content) -> dict:
    return {**read_json(content).value}


@_none_on_error
def read_tar(content) -> dict[str, bytes]:
    with tarfile.open(fileobj=io.BytesIO(content), mode="r:") as archive:
        entries = list(archive)
        assert content[archive.offset :].startswith(bytes(1024))
        assert all(entry.isfile() or entry.isdir() for entry in entries)
        assert not any(re.search(r"^/|(^|/)\.\.(/|$)", entry.name) for entry in entries)
        files = (entry for entry in entries if entry.isfile())
        return {
            file.name.removeprefix("./"): archive.extractfile(file).read()
            for file in files
        }


def is_number(value) -> bool:
    return type(value) in (int, float)


def downcast_float64(tensor: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return tensor.astype(
            "float32" if tensor.dtype.name == "float64" else tensor.dtype.name
        )


def resample(audio: Audio, rate: int = 16_000) -> np.ndarray:
    """Resample the mono signal by direct convolution with a Kaiser-windowed sinc filter."""
    x = audio.mono
    if audio.rate == rate or not len(x):
        return x
    up, down = (n // math.gcd(rate, audio.rate) for n in (rate, audio.rate))
    half_len = 10 * max(up, down)
    h = np.sinc(np.arange(-half_len, half_len + 1) / max(up, down)) * np.kaiser(
        2 * half_len + 1, 5
    )
    h *= up / h.sum()
    k = np.arange(math.ceil(len(x) * up / down))
    y = np.zeros(len(k))
    for offset in range(-half_len // up - 1, half_len // up + 2):
        i = k * down // up + offset
        in_bounds = (i >= 0) & (i < len(x)) & (abs(k * down - i * up) <= half_len)
        y[in_bounds] += x[i[in_bounds]] * h[(k * down - i * up)[in_bounds] + half_len]
    return y


def rms(values: np.ndarray) -> float | None:
    return float(np.sqrt(np.mean(np.square(values)))) if values.size else None


def parse_span(start, end) -> tuple[int, int] | None:
    if not (is_number(start) and is_number(end) and math.isfinite(start + end)):
        return None
    start, end = (math.floor(seconds * 1000 + 0.5) for seconds in (start, end))
    return (start, end) if 0 <= start < end < 10**9 else None


def stem(path: str) -> str:
    return path.split("/")[-1].rpartition(".")[0]


def group(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def group_recordings_by_interaction(files: dict) -> dict[str, list[str]]:
    paths = [
        path
        for path in files
        if path.endswith(".wav") and RECORDING_ID_PATTERN.search(stem(path))
    ]
    paths.sort(key=lambda path: (stem(path), path))
    return group(paths, lambda path: RECORDING_ID_PATTERN.search(stem(path))[1])


def segments(files: dict, wav_path: str) -> list[dict] | None:
    sidecar = read_object(files.get(wav_path[:-3] + "json", b"{}"))
    items = None if sidecar is None else sidecar.get("metadata:vad", [])
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        return None
    all_numeric = all(
        is_number(item.get(field)) for item in items for field in ("start", "end")
    )
    return items if all_numeric else None


class Pair(NamedTuple):
    key: str
    paths: list[str]
    audio: list[Audio | None]
    segments: list[list[dict] | None]

    @property
    def is_writable(self) -> bool:
        return all(self.audio) and None not in self.segments

    def activity(self, times_ms: np.ndarray) -> np.ndarray:
        active = np.zeros((2, len(times_ms)), bool)
        for channel, items in enumerate(self.segments):
            spans = (
                parse_span(s["start"], s["end"])
                for s in items
                if s.get("is_speech") is not False
            )
            for start, end in filter(None, spans):
                active[channel] |= (start <= times_ms) & (times_ms < end)
        return active

    @property
    def stereo(self) -> np.ndarray:
        signals = [resample(audio) for audio in self.audio]
        frames = max(map(len, signals))
        return np.array(
            [np.pad(signal, (0, frames - len(signal))) for signal in signals]
        )


def pairs(files: dict) -> list[Pair]:
    return [
        Pair(
            key,
            paths,
            [read_wav(files[p]) for p in paths],
            [segments(files, p) for p in paths],
        )
        for key, paths in group_recordings_by_interaction(files).items()
        if len(paths) == 2
    ]
