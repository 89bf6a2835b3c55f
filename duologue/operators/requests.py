"""Resolve user requests to catalog entries.

A request has a ``kind``, a scope (label and split) and an ordered ``key_list``. Keys are matched
exactly, so a session key never selects a longer key with the same prefix. Long lists are ranked
page by page to avoid shuffling all their matches into one task. A list may also be split across
several rows, each with its starting offset in ``first_key_pos``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    regexp_substr,
    when,
)

from duologue.common.ordering import add_running_aggregates, add_row_numbers
from duologue.common.workspace import materialize
from duologue.functions.aggregates import ordered_list
from duologue.functions.keys import (
    FIELD_PREFIXES,
    KEY_COLUMNS,
    KEY_PATTERNS,
    extract_key_field,
)
from duologue.operators.catalog import (
    DEFAULT_LABEL,
    DEFAULT_SPLIT,
    SCOPE_KEYS,
    speaker_pairs,
)

GROUP_KINDS = ("session", "interaction")
# Join keys between requested keys and the catalog entries they select.
SELECTOR_KEYS = ["kind", "scope_label", "scope_split", "key_text"]

_FILES_PER_PAGE = 256
_PAGE_KEYS = 4096


def filter_by_kind(requests: DataFrame, *kinds: str) -> DataFrame:
    """Filter requests to the given kinds and fill in the default label and split."""
    return requests.filter(col("kind").isin(*kinds)).withColumns(
        {
            "label": expr(f"coalesce(nullif(label, ''), '{DEFAULT_LABEL}')"),
            "split": expr(f"coalesce(nullif(split, ''), '{DEFAULT_SPLIT}')"),
        }
    )


def explode_request_keys(requests: DataFrame, *kinds: str) -> DataFrame:
    """Explode ``key_list`` into ``key_pos`` and ``key_text``, with ``SELECTOR_KEYS`` columns."""
    exploded_keys = posexplode("key_list").alias("key_pos", "key_text")
    keys = (
        filter_by_kind(requests, *(kinds or KEY_COLUMNS))
        .select("*", exploded_keys)
        .drop("key_list")
    )
    if "first_key_pos" in keys.columns:
        keys = keys.withColumn("key_pos", expr("first_key_pos + key_pos")).drop(
            "first_key_pos"
        )
    return keys.withColumns(_selector_scope())


def with_selector_keys(entries: DataFrame, *kinds: str) -> DataFrame:
    """Return one row per entry and key kind, with the ``SELECTOR_KEYS`` columns to join on."""
    map_args_sql = ", ".join(
        f"'{kind}', {KEY_COLUMNS[kind]}" for kind in kinds or KEY_COLUMNS
    )
    keyed_entries = entries.selectExpr(
        "*", f"explode(map({map_args_sql})) AS (kind, key_text)"
    )
    return keyed_entries.withColumns(_selector_scope())


def validate_keys(requests: DataFrame) -> DataFrame:
    """Validate each requested key against the pattern for its kind and parse it into fields."""
    keys = explode_request_keys(requests).withColumn("canonical_key", _canonical_key())
    fields = [
        _value_by_kind(
            {kind: extract_key_field("key_text", field, kind) for kind in KEY_PATTERNS}
        ).alias(field)
        for field in FIELD_PREFIXES
    ]
    is_valid = expr("canonical_key IS NOT NULL AS is_valid")
    return keys.select(
        "request_id", "key_pos", "kind", "key_text", is_valid, *fields, "canonical_key"
    )


def unmatched_keys(
    keys: DataFrame, matched: DataFrame, problem: str = "unknown"
) -> DataFrame:
    """Return keys missing from ``matched``, flagged ``malformed`` if invalid, else ``problem``."""
    reason = when(_canonical_key().isNull(), "malformed").otherwise(problem)
    return keys.join(
        matched.select(SELECTOR_KEYS).distinct(), SELECTOR_KEYS, "left_anti"
    ).select(
        "request_id",
        "key_pos",
        "kind",
        *SCOPE_KEYS,
        "key_text",
        reason.alias("problem"),
    )


def look_up_files(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Look up each requested file ID in the full catalog, ignoring the request's scope."""
    location_columns = [*SCOPE_KEYS, "folder", "shard_path"]
    return (
        explode_request_keys(requests, "file")
        .selectExpr("request_id", "key_pos", "key_text AS file_id")
        .join(entries.select("file_id", *location_columns), "file_id", "left")
        .selectExpr(
            "request_id",
            "key_pos",
            "file_id",
            "folder IS NOT NULL AS found",
            *location_columns,
        )
    )


def resolve_keys(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Expand session and interaction keys to recordings, in list order and then catalog order."""
    matches = (
        explode_request_keys(requests, *GROUP_KINDS)
        .join(with_selector_keys(entries, *GROUP_KINDS), SELECTOR_KEYS)
        .select("request_id", "key_pos", "file_id", "line_no")
    )
    numbered = add_row_numbers(
        matches, ["request_id"], ["key_pos", "line_no"], "result_pos"
    )
    return numbered.drop("line_no")


def requested_pairs(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Return complete speaker pairs of requested interactions, up to ``max_groups`` per request."""
    keys = (
        explode_request_keys(requests, "interaction")
        .groupBy(
            "request_id",
            "max_groups",
            *SCOPE_KEYS,
            col("key_text").alias("interaction_key"),
        )
        .agg(F.min("key_pos").alias("key_pos"))
    )
    pairs = keys.join(speaker_pairs(entries), [*SCOPE_KEYS, "interaction_key"])
    return _limit_groups(pairs, "pair_pos").select(
        "request_id", "pair_pos", "interaction_key", "first_file_id", "second_file_id"
    )


def session_files(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the entries of each request's first ``max_groups`` non-empty sessions.

    ``files_per_session`` keeps each session's first files in catalog order, and may split a pair.
    """
    session_keys = [*SCOPE_KEYS, "session_key"]
    request_keys = explode_request_keys(requests, "session").withColumnRenamed(
        "key_text", "session_key"
    )
    requested_entries = entries.join(
        request_keys.select(session_keys).distinct(), session_keys, "left_semi"
    )
    files = requested_entries.select(*session_keys, "line_no", "file_id", "folder")
    files = add_row_numbers(files, session_keys, ["line_no"], "file_pos")
    file_counts = files.groupBy(session_keys).agg(expr("count(*) AS size"))
    # Joining by page avoids skew from large sessions, and a request joins only the pages it needs.
    file_limit_sql = "IF(files_per_session >= 1, least(files_per_session, size), size)"
    pages = expr(f"explode(sequence(0, ({file_limit_sql} - 1) DIV {_FILES_PER_PAGE}))")
    return (
        _limit_groups(request_keys.join(file_counts, session_keys), "group_pos")
        .withColumn("page", pages)
        .join(
            files.withColumn("page", expr(f"file_pos DIV {_FILES_PER_PAGE}")),
            [*session_keys, "page"],
        )
        .filter(_within_limit("file_pos", "files_per_session"))
        .select(
            "request_id", "group_pos", *session_keys, "file_pos", "file_id", "folder"
        )
    )


def session_groups(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Aggregate ``session_files`` into an ordered list of file IDs per requested session."""
    return (
        session_files(requests, entries)
        .groupBy("request_id", "group_pos", "session_key")
        .agg(ordered_list("file_id", "file_pos").alias("file_ids"))
    )


def _selector_scope() -> dict[str, Column]:
    """Build the scope join columns. File IDs match in any scope, other keys only in their own."""
    return {
        f"scope_{name}": expr(f"IF(kind = 'file', '', {name})") for name in SCOPE_KEYS
    }


def _value_by_kind(values: dict[str, Column]) -> Column:
    return coalesce(
        *(when(col("kind") == kind, value) for kind, value in values.items())
    )


def _canonical_key() -> Column:
    """Return the key without trailing text, or null if it is malformed."""
    return _value_by_kind(
        {
            kind: regexp_substr("key_text", lit(f"^{p}"))
            for kind, p in KEY_PATTERNS.items()
        }
    )


def _within_limit(position_col: str, limit: str) -> str:
    return f"{limit} IS NULL OR {limit} < 1 OR {position_col} < {limit}"


def _limit_groups(groups: DataFrame, position_col: str) -> DataFrame:
    """Number each request's groups from 0 in list order, and keep the first ``max_groups``."""
    paged = materialize(
        groups.withColumn("key_page", expr(f"key_pos DIV {_PAGE_KEYS}"))
    )
    return (
        add_running_aggregates(
            paged, ["request_id"], "key_page", ["key_pos"], {position_col: lit(1)}
        )
        .filter(_within_limit(position_col, "max_groups"))
        .withColumn(position_col, col(position_col).cast("int"))
        .drop("key_page")
    )
