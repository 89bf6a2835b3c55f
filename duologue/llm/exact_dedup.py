"""Exact deduplication by progressive refinement, using only DataFrame operations.

Texts are duplicates if they match after ASCII lowercasing; null is treated as empty. Rows are
grouped by length, then groups with multiple rows are split by a prefix hash. Only the remaining
duplicate candidates are fully normalized and grouped by SHA-256. In each duplicate group, the row
with the largest ``doc_id`` is kept, with a null id treated as the smallest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    octet_length,
    sha2,
    substring,
    when,
    xxhash64,
)

from duologue.common.joins import (
    flag_bloom_matches,
    join_skewed_groups,
    apply_bloom_filter,
)
from duologue.common.ordering import top_n_per_group
from duologue.common.workspace import materialize_as_table
from duologue.llm.columns import lower_ascii, pack, unpack, text_or_empty

PREFIX_CHARS = 128


def text_digest() -> Column:
    """Return the SHA-256 digest of the normalized text as lowercase hex."""
    return sha2(lower_ascii(text_or_empty()), 256)


def mark_exact_duplicates(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    prefix_chars: int = PREFIX_CHARS,
    digest_column: str | None = None,
) -> DataFrame:
    """Return every row with the ``keep`` columns plus ``keep_id``, ``group_size`` and ``kept``.

    Identical rows all count toward the group size, and are all marked as kept if their id is the
    largest. No text is shuffled. If a ``keep`` column already holds the ``text_digest``, pass its
    name as ``digest_column`` to avoid rehashing the duplicate candidates.
    """
    digest = col("row")[digest_column] if digest_column else text_digest()
    digests_df = materialize_as_table(
        flag_duplicate_candidates(docs, keep, prefix_chars).select(
            "row", "doc_id", when(col("survives"), digest).alias("digest")
        )
    )
    candidates_df = digests_df.filter("digest IS NOT NULL")
    groups_df = candidates_df.groupBy("digest").agg(
        expr("max(doc_id) AS keep_id"), expr("count(*) AS group_size")
    )
    unique_df = digests_df.filter("digest IS NULL").selectExpr(
        "*", "doc_id AS keep_id", "1L AS group_size"
    )
    marked_df = join_skewed_groups(
        candidates_df, groups_df, ["digest"], "group_size", "doc_id"
    ).unionByName(unique_df)
    marked_df = marked_df.withColumn("kept", expr("doc_id <=> keep_id"))
    return unpack(marked_df, "keep_id", "group_size", "kept")


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Keep exactly one row per distinct text, with all columns, even if entire rows are duplicated.

    Only duplicate candidates are shuffled, at most one row per text from each task.
    """
    flagged_df = flag_duplicate_candidates(docs, docs.columns, prefix_chars)
    candidates_df = flagged_df.filter("survives").select(
        "row", "doc_id", text_digest().alias("digest")
    )
    deduped_df = top_n_per_group(
        candidates_df, ["digest"], [desc_nulls_last("doc_id"), xxhash64("row.text")]
    )
    return unpack(
        deduped_df.select("row").union(flagged_df.filter("NOT survives").select("row"))
    )


def flag_duplicate_candidates(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Flag rows whose text may have the same length and prefix as another row's.

    The result includes the packed ``row``, ``doc_id``, ``text`` and the ``survives`` flag.
    """
    packed_df = docs.select(
        pack(keep),
        "doc_id",
        "text",
        octet_length(text_or_empty()).alias("length"),
        xxhash64(lower_ascii(substring(text_or_empty(), 1, prefix_chars))).alias(
            "prefix"
        ),
    )
    keys_df = materialize_as_table(packed_df.select("length", "prefix"))
    duplicate_lengths_df = keys_df.groupBy("length").count().filter("count > 1")
    same_length_df = apply_bloom_filter(keys_df, duplicate_lengths_df, ["length"])
    duplicate_keys_df = (
        same_length_df.groupBy("length", "prefix").count().filter("count > 1")
    )
    return flag_bloom_matches(
        packed_df, duplicate_keys_df, ["length", "prefix"], "survives"
    )
