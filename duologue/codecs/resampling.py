"""Band-limited resampling with a polyphase windowed-sinc filter (Crochiere and Rabiner, 1981)."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from duologue.codecs.wav import WavReader

ZERO_CROSSINGS = 10
KAISER_BETA = 5.0
BLOCK_SAMPLES = 160_000

# Within these limits, the full filter and the input frames for one output block are held in memory.
# Unusual or very high sample rates exceed them, so their taps are computed on the fly.
_MAX_TABLE_FACTOR = 50_000
_TABLE_FRAMES_PER_SAMPLE = 32
_FRAMES_PER_CHUNK = 1 << 16


class SignalPartition(NamedTuple):
    """One of N contiguous partitions of a signal, which separate tasks can process."""

    number: int = 0
    of: int = 1

    def block_starts(self, samples: int) -> range:
        """Return this partition's block start offsets for a signal of length ``samples``."""
        starts = range(0, samples, BLOCK_SAMPLES)
        start, stop = (
            len(starts) * n // self.of for n in (self.number, self.number + 1)
        )
        return starts[start:stop]


def resampled_length(wav: WavReader, rate: int) -> int:
    """Return the number of samples after resampling to ``rate``, rounded up."""
    return -(-wav.frames * rate // wav.rate)


def iter_resampled_blocks(
    wav: WavReader,
    rate: int,
    min_length: int = 0,
    share: SignalPartition = SignalPartition(),
) -> Iterator[np.ndarray]:
    """Yield mono blocks resampled to ``rate``, zero-padding the signal to ``min_length`` samples.

    Each block reads only the frames in its filter support, which slightly overlaps adjacent blocks.
    Memory use is thus independent of file size, and partitioning by ``share`` never changes a block.
    """
    length = resampled_length(wav, rate)
    padded_length = max(length, min_length)
    for start in share.block_starts(padded_length):
        block = np.zeros(min(BLOCK_SAMPLES, padded_length - start))
        if start < length:
            _resample_into(
                block[: length - start], wav, Fraction(rate, wav.rate), start
            )
        yield block


def _resample_into(
    output: np.ndarray, wav: WavReader, ratio: Fraction, start: int
) -> None:
    if ratio == 1:
        output[:] = wav.mono(start, start + len(output))
        return
    up, down = ratio.as_integer_ratio()
    if down > max(up, min(_MAX_TABLE_FACTOR, up * _TABLE_FRAMES_PER_SAMPLE)):
        _decimate_into(output, wav, up, down, start)
        return
    phases, half_length = _build_polyphase_filter(up, down)
    taps_per_phase = phases.shape[1]
    first_window_end = (start * down + half_length) // up
    last_window_end = ((start + len(output) - 1) * down + half_length) // up
    signal = wav.mono(first_window_end - taps_per_phase + 1, last_window_end + 1)
    windows = sliding_window_view(signal, taps_per_phase)
    # Outputs that are `up` apart share a phase, and their windows are `down` frames apart.
    for offset in range(min(up, len(output))):
        window_end, phase = divmod((start + offset) * down + half_length, up)
        phase_output = output[offset::up]
        inputs = windows[window_end - first_window_end :: down][: len(phase_output)]
        phase_output[:] = np.einsum("ij,j->i", inputs, phases[phase])


def _decimate_into(
    output: np.ndarray, wav: WavReader, up: int, down: int, start: int
) -> None:
    """Downsample by scatter-adding weighted input frames, so memory use is independent of the ratio."""
    stop = start + len(output)
    input_start = max((start - ZERO_CROSSINGS) * down // up, 0)
    input_stop = min((stop + ZERO_CROSSINGS) * down // up, wav.frames)
    scale = up / (down * _mean_gain(min(down, _MAX_TABLE_FACTOR)))
    for chunk_start in range(input_start, input_stop, _FRAMES_PER_CHUNK):
        frames = np.arange(
            chunk_start, min(chunk_start + _FRAMES_PER_CHUNK, input_stop)
        )
        signal = wav.mono(chunk_start, chunk_start + len(frames)) * scale
        for offset in range(1 - ZERO_CROSSINGS, ZERO_CROSSINGS + 1):
            samples = frames * up // down + offset
            in_block = (start <= samples) & (samples < stop)
            contributions = signal[in_block] * _kaiser_sinc(
                (samples * down - frames * up)[in_block] / down
            )
            output += np.bincount(samples[in_block] - start, contributions, len(output))


@lru_cache(maxsize=16)
def _build_polyphase_filter(up: int, down: int) -> tuple[np.ndarray, int]:
    """Return the low-pass filter (one row of taps per phase, oldest frame first) and its half-length."""
    taps = _filter_taps(max(up, down))
    padded = np.pad(taps * (up / taps.sum()), (0, -len(taps) % up))
    return np.ascontiguousarray(padded.reshape(-1, up).T[:, ::-1]), len(taps) // 2


@lru_cache(maxsize=16)
def _mean_gain(factor: int) -> float:
    """Return the tap sum divided by ``factor``. Varies by under 1e-12 beyond ``_MAX_TABLE_FACTOR``."""
    return _filter_taps(factor).sum() / factor


def _filter_taps(factor: int) -> np.ndarray:
    return _kaiser_sinc(
        np.arange(-ZERO_CROSSINGS * factor, ZERO_CROSSINGS * factor + 1) / factor
    )


def _kaiser_sinc(offsets: np.ndarray) -> np.ndarray:
    """Evaluate an unnormalized Kaiser-windowed sinc at offsets measured in zero crossings."""
    return np.sinc(offsets) * np.i0(
        KAISER_BETA * np.sqrt(1 - (offsets / ZERO_CROSSINGS) ** 2)
    )
