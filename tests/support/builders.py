"""Builders for small test files and rows. All content is synthetic."""

from __future__ import annotations

import io
import json
import struct
import tarfile
import wave
from datetime import datetime, timezone

import numpy as np

MARCH_TIMESTAMP = datetime(2025, 3, 1, 23, 30, tzinfo=timezone.utc)
MAY_TIMESTAMP = datetime(2025, 5, 1, tzinfo=timezone.utc)


def make_noise(frames: int, channels: int = 1, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(-9000, 9000, (frames, channels))


def wav(samples, rate: int = 48_000, width: int = 2) -> bytes:
    samples = np.asarray(samples, f"<i{width}")
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as writer:
        writer.setparams(
            (samples.shape[1] if samples.ndim > 1 else 1, width, rate, 0, "NONE", "")
        )
        writer.writeframes(samples.tobytes())
    return buffer.getvalue()


def make_high_bit_depth_wav(values, sample_format: str, rate: int = 48_000) -> bytes:
    """Encode samples between -1 and 1 as an ``i3``/``i4`` PCM or ``f4``/``f8`` float WAV."""
    values = np.asarray(values).reshape(len(values), -1)
    width = int(sample_format[1])
    if sample_format[0] == "f":
        format_tag = 3
        data = values.astype(f"<{sample_format}").tobytes()
    else:
        pcm_samples = (values * 2 ** (8 * width - 1)).astype(int).ravel().tolist()
        format_tag = 1
        data = b"".join(n.to_bytes(width, "little", signed=True) for n in pcm_samples)
    channels = values.shape[1]
    block_align = width * values.shape[1]
    fmt_chunk = struct.pack(
        "<IHHIIHH",
        16,
        format_tag,
        channels,
        rate,
        rate * block_align,
        block_align,
        8 * width,
    )
    body = b"WAVEfmt " + fmt_chunk + b"data" + struct.pack("<I", len(data)) + data
    return b"RIFF" + struct.pack("<I", len(body)) + body


def make_npy(values) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values)
    return buffer.getvalue()


def make_npz(tensors: dict[str, np.ndarray]) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **tensors)
    return buffer.getvalue()


def make_jsonl(*values) -> bytes:
    return "".join(json.dumps(value) + "\n" for value in values).encode()


def segments(*spans) -> list[dict]:
    return [dict(zip(("start", "end", "is_speech"), span)) for span in spans]


def make_sidecar(*spans) -> bytes:
    return json.dumps({"id": "any", "metadata:vad": segments(*spans)}).encode()


def make_tar(*members: tuple[str, bytes | str | None]) -> bytes:
    """Build a tar archive with no padding after the end-of-archive marker.

    Member data of None creates a directory; a string creates a symlink to that target.
    """
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, data in members:
            entry = tarfile.TarInfo(name)
            if isinstance(data, bytes):
                entry.size = len(data)
                archive.addfile(entry, io.BytesIO(data))
            else:
                entry.type = tarfile.DIRTYPE if data is None else tarfile.SYMTYPE
                entry.linkname = data or ""
                archive.addfile(entry)
        end_offset = archive.offset + 1024
    return buffer.getvalue()[:end_offset]


def make_store_rows(
    files: dict[str, bytes | None], timestamp: datetime = MARCH_TIMESTAMP, **overrides
) -> list[dict]:
    """Build rows compatible with any of the three file store schemas."""
    timestamps = {"published_at": timestamp, "modified_at": timestamp}
    return [
        {
            "path": path,
            "content": content,
            "size_bytes": len(content or b""),
            "http_status": 200,
        }
        | timestamps
        | overrides
        for path, content in files.items()
    ]


def make_catalog_rows(
    *lines: str | dict | None, first_line: int = 1, **overrides
) -> list[dict]:
    """Build numbered catalog rows, each from a file ID or a dict of column overrides."""
    defaults = {
        "label": "improvised",
        "split": "dev",
        "batch_idx": 0,
        "archive_idx": 0,
    } | overrides
    return [
        defaults
        | {"line_no": line_no}
        | (line if isinstance(line, dict) else {"file_id": line})
        for line_no, line in enumerate(lines, first_line)
    ]
