"""Ingest selected recordings from the object store into bundles.

Each job continues past bad objects and recordings and reports them under ``report_dir``. Jobs are
idempotent: rerunning one, even after an interruption, produces the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr

from duologue.common.workspace import materialize
from duologue.functions import registry
from duologue.operators import bundles, catalog
from duologue.operators.manifest import RECORDING_KEYS
from duologue.operators.requests import (
    SELECTOR_KEYS,
    explode_request_keys,
    with_selector_keys,
)
from duologue.plans.selection import report_rejected
from duologue.sinks.exports import write_reports
from duologue.sources.stores import Source

# The stereo corpus needs only audio, transcripts and voice activity.
SPEECH_OBJECTS = registry.build_selection_mask(
    include_video=False, feature_groups=["metadata"]
)


def ingest_selection(
    selection: DataFrame, source: Source, target: str, report_dir: str
) -> DataFrame:
    """Write bundles for the selected recordings and return one outcome per recording."""
    outcomes = bundles.write_bundles(selection, source, target)
    problems = outcomes.filter("problem IS NOT NULL").select(
        "file_id", "status", "problem"
    )
    write_reports(report_dir, recording_problems=problems)
    return outcomes


def ingest_entries(
    entries: DataFrame,
    source: Source,
    target: str,
    report_dir: str,
    object_mask: int = registry.ALL_OBJECTS_MASK,
) -> DataFrame:
    """Ingest the objects in ``object_mask`` for a set of entries, such as a scope or a sample."""
    return ingest_selection(
        bundles.select(entries, object_mask), source, target, report_dir
    )


def ingest_recordings(
    requests: DataFrame,
    entries: DataFrame,
    source: Source,
    target: str,
    report_dir: str,
) -> DataFrame:
    """Ingest the recordings matching file requests, each with the union of its requested objects."""
    keys = explode_request_keys(
        requests.withColumn("wanted", registry.requested_objects_mask()), "file"
    )
    object_masks = keys.groupBy(SELECTOR_KEYS).agg(bit_or("wanted").alias("wanted"))
    matched = with_selector_keys(entries, "file").join(object_masks, SELECTOR_KEYS)
    matched = materialize(
        matched.select(*SELECTOR_KEYS, *RECORDING_KEYS, "folder", "wanted")
    )
    report_rejected(keys, matched, report_dir)
    return ingest_selection(matched, source, target, report_dir)


def ingest_sessions(
    requests: DataFrame,
    entries: DataFrame,
    source: Source,
    target: str,
    report_dir: str,
    object_mask: int = SPEECH_OBJECTS,
) -> DataFrame:
    """Ingest every recording in the requested sessions."""
    keys = explode_request_keys(requests, "session")
    matched = with_selector_keys(entries, "session").join(
        keys.select(SELECTOR_KEYS).distinct(), SELECTOR_KEYS
    )
    matched = materialize(matched.select(*SELECTOR_KEYS, *RECORDING_KEYS, "folder"))
    report_rejected(keys, matched, report_dir)
    return ingest_entries(matched, source, target, report_dir, object_mask)


def ingest_pairs(
    requests: DataFrame,
    entries: DataFrame,
    source: Source,
    target: str,
    report_dir: str,
    object_mask: int = registry.ALL_OBJECTS_MASK,
) -> DataFrame:
    """Ingest both speakers' recordings for each requested interaction; return one row per pair."""
    pair_columns = [
        *catalog.SCOPE_KEYS,
        "interaction_key",
        "first_file_id",
        "second_file_id",
    ]
    keys = explode_request_keys(requests, "interaction")
    pairs = with_selector_keys(catalog.speaker_pairs(entries), "interaction")
    matched = catalog.explode_pairs(
        pairs.join(keys.select(SELECTOR_KEYS).distinct(), SELECTOR_KEYS)
    )
    speakers = materialize(matched.join(entries.select("file_id", "folder"), "file_id"))
    report_rejected(keys, speakers, report_dir, "no pair")
    outcomes = ingest_entries(speakers, source, target, report_dir, object_mask)
    return (
        speakers.join(outcomes, "file_id")
        .groupBy(pair_columns)
        .agg(
            expr("int(sum(served)) AS served"),
            expr("int(count_if(status = 'ok')) AS bundles"),
            expr("int(zeroifnull(sum(array_size(extensions)))) AS files"),
            expr("int(zeroifnull(sum(tensors))) AS tensors"),
        )
    )
