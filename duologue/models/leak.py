"""Model leakage (crosstalk) from one speaker into the other's microphone as a short FIR filter.

When only the partner is speaking, the microphone signal is entirely leakage. The filter is fitted
by least squares to predict those frames from the partner's channel. The predicted leakage is then
subtracted from all frames, including overlapping speech.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# At 16 kHz, the lookback covers 2.4 m of sound propagation. The lookahead allows for clock offset.
FRAMES_BEHIND, FRAMES_AHEAD = 111, 16
# The partner's channel also contains leakage from this speaker, so cancellation distorts the
# speaker's own voice. Cap that distortion at this fraction of the voice's RMS.
MAX_DISTORTION = 0.15

_TAPS = FRAMES_BEHIND + 1 + FRAMES_AHEAD
_RIDGE = 1e-3
_PENALTIES = (0, *(4.0**power for power in range(-2, 12)))


class LeakFit:
    """Accumulates the statistics needed to fit one channel's leakage filter, block by block."""

    def __init__(self) -> None:
        self._partner, self._own = np.zeros((2, _TAPS, _TAPS))
        self._heard = np.zeros(_TAPS)
        self._own_energy = 0.0

    def add(
        self, channel: np.ndarray, partner_channel: np.ndarray, is_speaking: np.ndarray
    ) -> None:
        """Accumulate one block of both channels, padded by ``add_margins``.

        ``is_speaking`` holds the voice activity masks for this speaker and the partner, in order.
        """
        windows = sliding_window_view(partner_channel, _TAPS)
        target = trim_margins(channel)
        is_own_only, is_partner_only = is_speaking & ~is_speaking[::-1]
        own_windows = windows[is_own_only]
        partner_windows = windows[is_partner_only]
        self._own += own_windows.T @ own_windows
        self._partner += partner_windows.T @ partner_windows
        self._heard += target[is_partner_only] @ partner_windows
        self._own_energy += target[is_own_only] @ target[is_own_only]

    def taps(self) -> np.ndarray:
        """Solve for the best filter coefficients within ``MAX_DISTORTION``.

        Return zeros if the partner never spoke alone.
        """
        if self._heard.any():
            for penalty in _PENALTIES:
                normal_matrix = self._partner + penalty * self._own
                normal_matrix += _RIDGE * normal_matrix.trace() / _TAPS * np.eye(_TAPS)
                taps = np.linalg.solve(normal_matrix, self._heard)
                if taps @ self._own @ taps <= MAX_DISTORTION**2 * self._own_energy:
                    return taps
        return np.zeros(_TAPS)


def subtract_leak(
    channel: np.ndarray, partner_channel: np.ndarray, taps: np.ndarray
) -> np.ndarray:
    """Trim a block's margins and subtract the leakage predicted from the partner's channel."""
    return trim_margins(channel) - np.correlate(partner_channel, taps, "valid")


def add_margins(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Pad each stereo block with the frames the filter needs from adjacent blocks."""
    lookback = np.zeros((2, FRAMES_BEHIND))
    for block, next_block in pairwise(chain(blocks, [np.zeros((2, 0))])):
        lookahead = np.pad(next_block[:, :FRAMES_AHEAD], ((0, 0), (0, FRAMES_AHEAD)))[
            :, :FRAMES_AHEAD
        ]
        padded_block = np.hstack([lookback, block, lookahead])
        yield padded_block
        lookback = padded_block[:, 1 - _TAPS : -FRAMES_AHEAD]


def trim_margins(padded_block: np.ndarray) -> np.ndarray:
    """Remove the padding added by ``add_margins``."""
    return padded_block[..., FRAMES_BEHIND:-FRAMES_AHEAD]
