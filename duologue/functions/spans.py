"""Helpers for half-open time spans ``[start, end)`` in integer milliseconds."""

from __future__ import annotations

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, struct, transform, when

from duologue.functions.cells import as_column

# Exclusive upper bound on a usable span's end. This caps the number of time blocks per recording.
TIME_LIMIT_MS = 10**9


def to_ms(seconds: Column | str) -> Column:
    """Convert seconds to milliseconds, rounding half up. Return null if NaN or far out of range."""
    seconds = as_column(seconds)
    return when(F.abs(seconds) < TIME_LIMIT_MS, floor(seconds * 1000 + 0.5))


def is_usable(
    start_ms: Column | str = "start_ms", end_ms: Column | str = "end_ms"
) -> Column:
    """Return true if a span is in range and non-empty, and false or null otherwise."""
    start_ms = as_column(start_ms)
    end_ms = as_column(end_ms)
    return (start_ms >= 0) & (start_ms < end_ms) & (end_ms < TIME_LIMIT_MS)


def span_columns() -> dict[str, Column]:
    """Return ``start_ms`` and ``end_ms`` columns derived from ``start_s`` and ``end_s``."""
    return {"start_ms": to_ms("start_s"), "end_ms": to_ms("end_s")}


def may_be_speech(is_speech: Column | str = "is_speech") -> Column:
    """Check whether a record counts as speech. Some sites omit the flag, so null counts as true."""
    return ~as_column(is_speech).eqNullSafe(False)


def usable_spans(segments: Column | str) -> Column:
    """Extract usable spans from an array of (``start_s``, ``end_s``, ``is_speech``) structs."""
    spans = transform(
        segments,
        lambda segment: struct(
            to_ms(segment.start_s).alias("start_ms"),
            to_ms(segment.end_s).alias("end_ms"),
            may_be_speech(segment.is_speech).alias("is_speech"),
        ),
    )
    return F.filter(spans, lambda span: is_usable(span.start_ms, span.end_ms))


def is_covered(timestamps: ArrayLike, starts: ArrayLike, ends: ArrayLike) -> np.ndarray:
    """Return a NumPy mask of the timestamps that fall within a span, for use inside a task.

    A timestamp is covered if more spans have started than ended by that time.
    """
    n_started, n_ended = (
        np.sort(bounds).searchsorted(timestamps, "right") for bounds in (starts, ends)
    )
    return n_started > n_ended
