"""Resolve requested keys against the catalog and report unmatched keys as ``rejected_keys``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duologue.common.workspace import materialize
from duologue.operators import catalog, requests
from duologue.sinks.exports import write_reports


def report_rejected(
    keys: DataFrame, matched: DataFrame, report_dir: str, reason: str = "unknown"
) -> None:
    """Report the ``keys`` missing from ``matched``, as ``malformed`` or otherwise as ``reason``."""
    write_reports(
        report_dir, rejected_keys=requests.unmatched_keys(keys, matched, reason)
    )


def resolve_keys(
    fetch_requests: DataFrame, entries: DataFrame, report_dir: str
) -> DataFrame:
    """Expand session and interaction keys to all their recordings, in request order."""
    keys = requests.explode_request_keys(fetch_requests, *requests.GROUP_KINDS)
    report_rejected(
        keys, requests.with_selector_keys(entries, *requests.GROUP_KINDS), report_dir
    )
    return requests.resolve_keys(fetch_requests, entries)


def select_entries(
    fetch_requests: DataFrame, entries: DataFrame, kind: str, report_dir: str
) -> DataFrame:
    """Return the distinct entries selected by requests of one ``kind``, applying their limits."""
    candidates, reason = entries, "unknown"
    if kind == "file":
        files = requests.look_up_files(fetch_requests, entries)
    elif kind == "session":
        files = requests.session_files(fetch_requests, entries)
    else:
        files = catalog.explode_pairs(requests.requested_pairs(fetch_requests, entries))
        candidates = catalog.speaker_pairs(entries)
        reason = "no pair"
    keys = requests.explode_request_keys(fetch_requests, kind)
    report_rejected(
        keys, requests.with_selector_keys(candidates, kind), report_dir, reason
    )
    return materialize(catalog.filter_entries_by_files(files, entries))
