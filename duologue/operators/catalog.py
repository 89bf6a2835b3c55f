"""Build and query the catalog of recordings and their locations in the archive layout.

Catalog files contain invalid and duplicate rows. A row is *complete* if it identifies a recording
and its folder, and a recording's *entry* is its first complete row. Nearly every other operator
takes entries as input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from duologue.common.ordering import top_n_per_group, add_row_numbers
from duologue.common.workspace import materialize
from duologue.functions.aggregates import ordered_list, total
from duologue.functions.cells import has_value
from duologue.functions.keys import (
    KEY_COLUMNS,
    KEY_PATTERNS,
    is_valid_key,
    with_id_fields,
)
from duologue.functions.layout import folder_path, folder_to_shard_path

SCOPE_KEYS = ("label", "split")
DEFAULT_LABEL = "improvised"
DEFAULT_SPLIT = "dev"
# The recording sites with the smallest files, which are convenient for exploring the corpus.
PREFERRED_VENDORS = ("00", "01")

FLAG_COLUMNS = ("has_annotation_1p", "has_annotation_3p", "has_imitator_movement")
VALUE_COLUMNS = (*SCOPE_KEYS, "batch_idx", "archive_idx", *FLAG_COLUMNS)


def is_complete() -> Column:
    """Return true for rows with a valid id and valid folder fields; false or null otherwise."""
    return (
        col("file_id").rlike(rf"^{KEY_PATTERNS['file']}[^/]*\z")
        & has_value("label")
        & has_value("split")
        & expr(
            "NOT contains(concat(label, split), '/') AND batch_idx >= 0 AND archive_idx >= 0"
        )
    )


def rejection_reason() -> Column:
    """Return ``bad_id`` or ``incomplete`` for rejected rows, and null for complete rows."""
    reason = when(is_valid_key("file_id"), "incomplete").otherwise("bad_id")
    return when(is_complete(), None).otherwise(reason)


def with_keys_and_paths(df: DataFrame) -> DataFrame:
    """Add the parsed id fields and keys, ``folder`` and ``shard_path`` to complete rows."""
    with_folder = with_id_fields(df).withColumn("folder", folder_path())
    return with_folder.withColumn("shard_path", folder_to_shard_path("folder"))


def entries(filelist: DataFrame) -> DataFrame:
    """Deduplicate to the first complete row per recording and add its keys and paths."""
    return with_keys_and_paths(
        top_n_per_group(filelist.filter(is_complete()), ["file_id"], ["line_no"])
    )


def classify_lines(filelist: DataFrame) -> DataFrame:
    """Assign each row a ``status``: ``bad_id``, ``incomplete``, ``repeat`` or ``entry``."""
    # Join back on the unique line number to avoid skew from heavily duplicated ids.
    first_lines = (
        filelist.filter(is_complete())
        .groupBy("file_id")
        .agg(F.min("line_no").alias("line_no"))
        .selectExpr("line_no", "'entry' AS status")
    )
    lines = filelist.join(first_lines, "line_no", "left").withColumns(
        {
            "file_id": when(has_value("file_id"), col("file_id")),
            "status": coalesce("status", rejection_reason(), lit("repeat")),
        }
    )
    folder = when(col("status").isin("entry", "repeat"), folder_path())
    with_folder = with_id_fields(lines).withColumn("folder", folder)
    return with_folder.withColumn("shard_path", folder_to_shard_path("folder"))


def filter_by_scope(
    entries: DataFrame,
    label: str | None = None,
    split: str | None = None,
    vendors: Sequence[str] | None = None,
) -> DataFrame:
    """Filter entries by label, split and vendors, skipping any filter that is None."""
    for column, value in (("label", label), ("split", split)):
        if value is not None:
            entries = entries.filter(col(column) == value)
    return (
        entries if vendors is None else entries.filter(col("vendor_id").isin(*vendors))
    )


def available_keys(
    entries: DataFrame,
    key_types: Sequence[str] = tuple(KEY_COLUMNS),
    limit: int | None = None,
) -> DataFrame:
    """List the keys in each label and split, with recording counts and lexicographic positions."""
    if unknown_types := [name for name in key_types if name not in KEY_COLUMNS]:
        raise ValueError(
            f"Unknown key type {unknown_types[0]!r}; choose from {', '.join(KEY_COLUMNS)}"
        )
    group_keys = [*SCOPE_KEYS, "key_type"]
    columns = [col(KEY_COLUMNS[name]).alias(name) for name in key_types]
    keys = (
        entries.unpivot(list(SCOPE_KEYS), columns, "key_type", "key_text")
        .groupBy(*group_keys, "key_text")
        .agg(expr("count(*) AS recordings"))
    )
    if limit:
        keys = top_n_per_group(keys, group_keys, ["key_text"], limit, "key_pos")
    else:
        keys = add_row_numbers(keys, group_keys, ["key_text"], "key_pos")
    return keys.selectExpr(
        *group_keys, "key_text", "bigint(key_pos) AS key_pos", "recordings"
    )


def describe_interactions(entries: DataFrame) -> DataFrame:
    """Return each interaction's keys, participants, files and first archive, by catalog order."""
    keys = [
        *SCOPE_KEYS,
        "interaction_key",
        "session_key",
        "vendor_id",
        "session_id",
        "interaction_id",
    ]
    members = struct("line_no", "file_id", "participant_id", "batch_idx", "archive_idx")
    return (
        entries.groupBy(*keys)
        .agg(sort_array(collect_list(members)).alias("members"))
        .selectExpr(
            *keys,
            "members.participant_id AS participants",
            "size(members) AS num_participants",
            "members.file_id AS file_ids",
            "members[0].batch_idx AS batch_idx",
            "members[0].archive_idx AS archive_idx",
        )
    )


def get_first_files_per_group(entries: DataFrame, key: str, count: int) -> DataFrame:
    """Collect the first ``count`` ``file_ids`` per scope and ``key``, dropping smaller groups."""
    return (
        top_n_per_group(entries, [*SCOPE_KEYS, key], ["line_no"], count)
        .groupBy(*SCOPE_KEYS, key)
        .agg(ordered_list("file_id", "line_no").alias("file_ids"))
        .filter(size("file_ids") == count)
    )


def speaker_pairs(entries: DataFrame) -> DataFrame:
    """Return the first two recordings of each interaction that has at least two in a scope."""
    return get_first_files_per_group(entries, "interaction_key", 2).selectExpr(
        *SCOPE_KEYS,
        "interaction_key",
        "file_ids[0] AS first_file_id",
        "file_ids[1] AS second_file_id",
    )


def explode_pairs(pairs: DataFrame) -> DataFrame:
    """Explode each speaker pair into two rows, one for each recording's ``file_id``."""
    return pairs.selectExpr(
        "*", "explode(array(first_file_id, second_file_id)) AS file_id"
    )


def filter_entries_by_files(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the entries whose ``file_id`` appears in ``files``."""
    return entries.join(files.select("file_id").distinct(), "file_id", "left_semi")


def list_batches(entries: DataFrame) -> DataFrame:
    """List the batches of each label and split with their archives, numbered by batch index."""
    batches = entries.groupBy(*SCOPE_KEYS, "batch_idx").agg(
        expr("sort_array(collect_set(archive_idx)) AS archives"),
        expr("count(*) AS recordings"),
    )
    numbered = add_row_numbers(batches, SCOPE_KEYS, ["batch_idx"], "batch_pos")
    return numbered.select(
        *SCOPE_KEYS, "batch_idx", "batch_pos", "archives", "recordings"
    )


def corpus_counts(entries: DataFrame) -> DataFrame:
    """Compute exact counts at the session, vendor and corpus levels.

    Each interaction belongs to one session and each participant to one vendor, so counts roll up
    from the level below. Participants can span sessions, so they need a separate distinct count
    per vendor.
    """
    vendor = "vendor_id"
    session = "session_key"
    prompt = "interaction_id"
    person = "participant_id"
    grouping_sets = [
        [vendor, session, prompt],
        [vendor, session, person],
        [vendor, person],
    ]
    # The row with a null session holds the vendor's distinct participant count.
    base_counts = materialize(
        entries.groupingSets(grouping_sets, vendor, session, prompt, person)
        .agg(expr("count(*) AS files"))
        .groupBy(vendor, session)
        .agg(
            expr(f"count({prompt}) AS interactions"),
            expr(f"count({person}) AS persons"),
            expr(f"sum(IF({prompt} IS NULL, 0, files)) AS recordings"),
        )
    )
    sessions = base_counts.dropna().selectExpr("*", "1L AS vendors", "1L AS sessions")
    vendors = base_counts.groupBy(vendor).agg(
        expr("1L AS vendors"),
        expr(f"count({session}) AS sessions"),
        expr("sum(interactions) AS interactions"),
        expr(f"sum(IF({session} IS NULL, persons, 0)) AS persons"),
        expr("sum(recordings) AS recordings"),
    )
    count_columns = ("vendors", "sessions", "interactions", "persons", "recordings")
    corpus = vendors.agg(*(total(name).alias(name) for name in count_columns))
    return (
        corpus.selectExpr("'all' AS scope", "'corpus' AS level", *count_columns)
        .union(vendors.selectExpr("concat('V', vendor_id)", "'vendor'", *count_columns))
        .union(sessions.selectExpr("session_key", "'session'", *count_columns))
    )
