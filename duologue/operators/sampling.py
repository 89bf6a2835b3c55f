"""Deterministic uniform sampling of recordings, speaker pairs and sessions, per label and split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from duologue.common.ordering import top_n_per_group
from duologue.functions.aggregates import ordered_list
from duologue.operators.catalog import (
    SCOPE_KEYS,
    filter_entries_by_files,
    get_first_files_per_group,
    explode_pairs,
    speaker_pairs,
)

DEFAULT_SEED = 42
SAMPLING_UNITS = ("recordings", "pairs", "sessions")

_SESSION_KEYS = [*SCOPE_KEYS, "session_key"]


def draw(
    candidates: DataFrame, key_col: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows from each scope, or all rows if there are fewer.

    Selects the rows with the lowest hashes of seed and key, so the result is independent of row
    order, partitioning and task retries, and a larger sample extends a smaller one.
    """
    hashed = candidates.withColumn(
        "_ticket", xxhash64(lit(seed).cast("bigint"), key_col)
    )
    sampled = top_n_per_group(hashed, SCOPE_KEYS, ["_ticket", key_col], size, "draw")
    counts = candidates.groupBy(*SCOPE_KEYS).agg(expr("count(*) AS candidates"))
    other_columns = [name for name in candidates.columns if name not in SCOPE_KEYS]
    return sampled.join(counts, list(SCOPE_KEYS)).select(
        *SCOPE_KEYS, "draw", "candidates", *other_columns
    )


def sample_recordings(
    entries: DataFrame, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample recordings from each scope."""
    return draw(entries.select(*SCOPE_KEYS, "file_id", "folder"), "file_id", size, seed)


def sample_pairs(entries: DataFrame, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample interactions that have both speakers."""
    return draw(speaker_pairs(entries), "interaction_key", size, seed)


def sample_sessions(
    entries: DataFrame,
    size: int,
    files_per_session: int | None = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample sessions with at least ``files_per_session`` recordings.

    Lists the first ``files_per_session`` recordings of each, or all of them if it is 0 or None.
    """
    if files_per_session:
        sessions = get_first_files_per_group(entries, "session_key", files_per_session)
        return draw(sessions, "session_key", size, seed)
    sampled = _sample_session_keys(entries, size, seed)
    return (
        entries.join(sampled, _SESSION_KEYS)
        .groupBy(sampled.columns)
        .agg(ordered_list("file_id", "line_no").alias("file_ids"))
    )


def sample_entries(
    entries: DataFrame,
    unit: str,
    size: int,
    seed: int = DEFAULT_SEED,
    files_per_session: int | None = None,
) -> DataFrame:
    """Return the entries to fetch for a sample of ``recordings``, ``pairs`` or ``sessions``."""
    if unit == "recordings":
        files = sample_recordings(entries, size, seed)
    elif unit == "pairs":
        files = explode_pairs(sample_pairs(entries, size, seed))
    elif unit == "sessions" and files_per_session:
        sessions = sample_sessions(entries, size, files_per_session, seed)
        files = sessions.selectExpr("explode(file_ids) AS file_id")
    elif unit == "sessions":
        files = entries.join(
            _sample_session_keys(entries, size, seed), _SESSION_KEYS, "left_semi"
        )
    else:
        raise ValueError(
            f"Unknown unit {unit!r}; choose from {', '.join(SAMPLING_UNITS)}"
        )
    return filter_entries_by_files(files, entries)


def _sample_session_keys(entries: DataFrame, size: int, seed: int) -> DataFrame:
    return draw(entries.select(_SESSION_KEYS).distinct(), "session_key", size, seed)
