"""WAV codec for 16-bit PCM, with optional decoding of higher bit depths and floating point.

Files over 4 GiB use RF64 (EBU Tech 3306), which stores the sizes in a separate ds64 chunk.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

from duologue.codecs import DecodeError

FULL_SCALE = 32768

_PCM, _FLOAT, _EXTENSIBLE = 1, 3, 0xFFFE
# Maps (encoding, bit depth) to (sample dtype, full-scale value).
_FORMATS = {
    (_PCM, 16): ("<i2", FULL_SCALE),
    (_PCM, 24): ("<i4", 2**23),
    (_PCM, 32): ("<i4", 2**31),
    (_FLOAT, 32): ("<f4", 1),
    (_FLOAT, 64): ("<f8", 1),
}
_BLOCK_SAMPLES = 1 << 20

# In RF64, this value in a 32-bit size field means the actual size is in the ds64 chunk.
_RF64_SIZE_SENTINEL = 0xFFFFFFFF
_LARGEST_RIFF = _RF64_SIZE_SENTINEL - 1


class WavReader:
    """WAV reader that validates the header up front and reads samples on demand."""

    def __init__(self, stream: BinaryIO, any_depth: bool = False):
        chunks = _find_chunks(stream)
        stream.seek(chunks[b"fmt "][0])
        fmt_chunk = stream.read(min(chunks[b"fmt "][1], 26)).ljust(26, b"\0")
        encoding, self.channels, self.rate, bit_depth, subformat = struct.unpack(
            "<HHi6xH8xH", fmt_chunk
        )
        sample_format = subformat if encoding == _EXTENSIBLE else encoding, bit_depth
        if sample_format not in (_FORMATS if any_depth else [(_PCM, 16)]):
            raise DecodeError(
                "not PCM or floating point" if any_depth else "not 16-bit PCM"
            )
        if self.channels < 1 or self.rate < 1:
            raise DecodeError("no channels or no rate")
        self._stream = stream
        self._sample_bytes = bit_depth // 8
        self._type, self.full_scale = _FORMATS[sample_format]
        self._offset, self.data_bytes = chunks[b"data"]
        self.frames = self.data_bytes // (self._sample_bytes * self.channels)

    def samples(self, first: int, stop: int) -> np.ndarray:
        """Read the raw samples for a range of frames, one column per channel."""
        frame_bytes = self._sample_bytes * self.channels
        self._stream.seek(self._offset + first * frame_bytes)
        raw_bytes = self._stream.read((stop - first) * frame_bytes)
        if self._sample_bytes == 3:
            padded = np.pad(
                np.frombuffer(raw_bytes, np.uint8).reshape(-1, 3), ((0, 0), (1, 0))
            )
            return (padded.view(self._type) >> 8).reshape(-1, self.channels)
        return np.frombuffer(raw_bytes, self._type).reshape(-1, self.channels)

    def mono(self, first: int, stop: int) -> np.ndarray:
        """Downmix a range of frames to mono by averaging channels. Out-of-range frames are zero."""
        signal = np.zeros(stop - first)
        read_start = max(first, 0)
        read_stop = min(stop, self.frames)
        if read_start < read_stop:
            for channel in self.samples(read_start, read_stop).T:
                signal[read_start - first : read_stop - first] += channel
        return signal / (self.full_scale * self.channels)

    def ranges(self) -> Iterator[tuple[int, int]]:
        """Yield frame ranges that cover the file, each small enough to fit in memory."""
        step = max(_BLOCK_SAMPLES // self.channels, 1)
        for first in range(0, self.frames, step):
            yield first, min(first + step, self.frames)


def encode_header(rate: int, channels: int, frames: int) -> bytes:
    """Encode a 16-bit PCM WAV header, using RF64 if the file exceeds the RIFF size limit."""
    frame_bytes = 2 * channels
    fmt_chunk = struct.pack(
        "<4sIHHIIHH",
        b"fmt ",
        16,
        _PCM,
        channels,
        rate,
        rate * frame_bytes,
        frame_bytes,
        16,
    )
    data_bytes = frames * frame_bytes
    if 36 + data_bytes <= _LARGEST_RIFF:
        return struct.pack(
            "<4sI4s24s4sI",
            b"RIFF",
            36 + data_bytes,
            b"WAVE",
            fmt_chunk,
            b"data",
            data_bytes,
        )
    ds64_chunk = struct.pack(
        "<4sIQQQI", b"ds64", 28, 72 + data_bytes, data_bytes, frames, 0
    )
    rf64_header = struct.pack("<4sI4s", b"RF64", _RF64_SIZE_SENTINEL, b"WAVE")
    return (
        rf64_header
        + ds64_chunk
        + fmt_chunk
        + struct.pack("<4sI", b"data", _RF64_SIZE_SENTINEL)
    )


def quantize(signal: np.ndarray) -> np.ndarray:
    """Quantize values in [-1, 1] to the nearest int16, clipping out-of-range values. NaN maps to 0."""
    scaled = np.clip(np.rint(signal * FULL_SCALE), -FULL_SCALE, FULL_SCALE - 1)
    return np.where(np.isnan(scaled), 0, scaled).astype("<i2")


def _find_chunks(stream: BinaryIO) -> dict[bytes, tuple[int, int]]:
    """Map chunk ids to ``(offset, length)``, stopping once the fmt and data chunks are found."""
    header = stream.read(12)
    if header[:4] not in (b"RIFF", b"RF64") or header[8:] != b"WAVE":
        raise DecodeError("not a WAV file")
    chunks = {}
    position = 12
    data_bytes = _RF64_SIZE_SENTINEL
    if header[:4] == b"RF64":
        ds64_chunk = stream.read(24)
        if ds64_chunk[:4] != b"ds64":
            raise DecodeError("an RF64 file without its sizes")
        data_bytes = int.from_bytes(ds64_chunk[16:], "little")
    while not {b"fmt ", b"data"} <= chunks.keys():
        stream.seek(position)
        header = stream.read(8)
        if len(header) < 8:
            raise DecodeError("no format or no data")
        chunk_id, length = struct.unpack("<4sI", header)
        if (chunk_id, length) == (b"data", _RF64_SIZE_SENTINEL):
            length = min(data_bytes, 1 << 62)
        chunks.setdefault(chunk_id, (position + 8, length))
        position += 8 + length + length % 2
    if sum(chunks[b"data"]) > stream.seek(0, io.SEEK_END):
        raise DecodeError("the data is cut short")
    return chunks
