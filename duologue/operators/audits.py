"""Data quality checks that reconcile the catalog with the metadata, object store and shards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, regexp_extract

from duologue.common.workspace import materialize, materialize_as_table
from duologue.functions import layout, registry
from duologue.functions.keys import (
    DIGITS_ONLY_ID_PATTERN,
    compose_key,
    is_valid_key,
    extract_vendor_id,
)
from duologue.functions.spans import is_usable, span_columns
from duologue.operators import media, takes
from duologue.operators.interactions import clean_metadata
from duologue.operators.manifest import RECORDING_KEYS, object_bitmask, registry_objects
from duologue.operators.series import build_row_bitmasks
from duologue.operators.shards import BATCH_KEYS, index_shards
from duologue.sources import stores
from duologue.sources.metadata import Metadata

# Maps each catalog flag to a bitmask of the objects whose presence it indicates.
FLAGGED_OBJECTS = {
    "has_annotation_1p": registry.build_object_mask("annotations", feature_prefix="1P"),
    "has_annotation_3p": registry.build_object_mask("annotations", feature_prefix="3P"),
    "has_imitator_movement": registry.build_object_mask("movement"),
}


def audit_flags(entries: DataFrame, store: DataFrame) -> DataFrame:
    """Find catalog flags that are inconsistent with the store, skipping entries absent from it."""
    availability = (
        registry_objects(store)
        .groupBy(RECORDING_KEYS)
        .agg(object_bitmask(stores.is_served(store)).alias("served"))
    )
    flag_structs = ", ".join(
        f"('{flag}' AS flag, {flag} AS flag_value, bit_count(served & {mask}L) AS served_objects)"
        for flag, mask in FLAGGED_OBJECTS.items()
    )
    problem_expr = "IF(served_objects = 0, 'promised_absent', 'unflagged_present')"
    return (
        entries.join(availability, RECORDING_KEYS)
        .selectExpr("file_id", f"inline(array({flag_structs}))")
        .filter("(flag_value <=> 1) != (served_objects > 0)")
        .withColumn("problem", expr(problem_expr))
    )


def reconcile_shards(shards: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare each valid shard's contents with the files the catalog assigns to it."""
    index = materialize_as_table(index_shards(shards).filter("problem IS NULL"))
    valid_shards = index.filter("is_shard").select("shard_path")
    actual_files = index.select(
        "shard_path", layout.file_stem("member").alias("file_id")
    )
    bundle_files = index.filter(
        layout.has_extension("member", *layout.BUNDLE_EXTENSIONS)
    ).select("shard_path", layout.strip_extension("member").alias("file_id"))
    expected_files = entries.select("shard_path", "file_id")
    tagged_files = (
        actual_files.filter(is_valid_key("file_id"))
        .selectExpr("*", "'held' AS fact")
        .union(bundle_files.selectExpr("*", "'file'"))
        .union(
            expected_files.join(valid_shards, "shard_path", "left_semi").selectExpr(
                "*", "'placed'"
            )
        )
    )
    status_expr = f"""CASE WHEN home IS NULL THEN 'unknown' WHEN home != shard_path THEN 'misplaced'
                      WHEN bundle_files = {len(layout.BUNDLE_EXTENSIONS)} THEN 'whole'
                      WHEN is_held THEN 'partial' ELSE 'absent' END"""
    return (
        tagged_files.groupBy("shard_path", "file_id")
        .agg(
            expr("any(fact = 'held') AS is_held"),
            expr("int(count_if(fact = 'file')) AS bundle_files"),
        )
        .join(expected_files.withColumnRenamed("shard_path", "home"), "file_id", "left")
        .filter("is_held OR home = shard_path")
        .selectExpr("shard_path", "file_id", f"{status_expr} AS status", "bundle_files")
    )


def audit_batches(entries: DataFrame) -> DataFrame:
    """Check whether each batch's interactions are complete and count pairs spanning two shards."""
    batch_interactions = materialize(
        entries.groupBy("interaction_key", *BATCH_KEYS).agg(
            expr("count(*) AS files"),
            expr("min(archive_idx) = max(archive_idx) AS one_shard"),
        )
    )
    interaction_totals = batch_interactions.groupBy("interaction_key").agg(
        expr("sum(files) AS all_files")
    )
    return (
        batch_interactions.join(interaction_totals, "interaction_key")
        .groupBy(BATCH_KEYS)
        .agg(
            expr("count(*) AS interactions"),
            expr("count_if(files < all_files) AS spread"),
            expr("count_if(all_files = 1) AS single"),
            expr("count_if(files = all_files AND files > 2) AS crowded"),
            expr(
                "count_if(files = 2 AND all_files = 2 AND one_shard) AS pairs_one_shard"
            ),
            expr(
                "count_if(files = 2 AND all_files = 2 AND NOT one_shard) AS pairs_two_shards"
            ),
        )
        .withColumn("self_contained", expr("spread = 0 AND single = 0"))
    )


def audit_metadata_keys(entries: DataFrame, metadata: Metadata) -> DataFrame:
    """Find join keys that are unused or would cause nulls or fan-out in the interaction table."""
    _, relationships, prompts, participants = clean_metadata(metadata)
    metadata_keys = (
        _keyed_cells("relationships", relationships, compose_key("session"))
        .union(_keyed_cells("prompts", prompts, col("prompt_hash")))
        .union(_keyed_cells("participants", participants, compose_key("person")))
        .filter("key_text IS NOT NULL")
        .groupBy("source", "key_text")
        .agg(
            expr("count(*) AS metadata_rows"), expr("count(DISTINCT cells) AS versions")
        )
    )
    key_map_args = "'relationships', session_key, 'prompts', interaction_id, 'participants', person_key"
    referenced_keys = (
        entries.selectExpr(
            "interaction_key", f"explode(map({key_map_args})) AS (source, key_text)"
        )
        .groupBy("source", "key_text")
        .agg(expr("count(DISTINCT interaction_key) AS interactions"))
    )
    problem_expr = """CASE WHEN metadata_rows = 0 THEN 'missing' WHEN interactions = 0 THEN 'unused'
                      WHEN versions > 1 THEN 'conflicting' WHEN metadata_rows > 1 THEN 'repeated'
                 END"""
    return (
        referenced_keys.join(metadata_keys, ["source", "key_text"], "full")
        .fillna(0)
        .selectExpr(
            "source",
            "key_text",
            f"{problem_expr} AS problem",
            "metadata_rows",
            "interactions",
        )
        .filter("problem IS NOT NULL")
    )


def vendor_quality(vad: DataFrame, faces: DataFrame, store: DataFrame) -> DataFrame:
    """Compute each vendor's rate of invalid timestamps, untracked frames and off-spec audio."""
    vad_masks = build_row_bitmasks(vad.withColumns(span_columns()), "pos", is_usable())
    frame_masks = build_row_bitmasks(faces, "frame_idx", col("is_valid"))
    audio_masks = media.describe_files(
        takes.find_take_files(store, "wav"), "wav"
    ).select(
        regexp_extract(layout.file_name("path"), DIGITS_ONLY_ID_PATTERN, 0).alias(
            "file_id"
        ),
        expr("1 AS present"),
        expr(f"int(channels <=> 1 AND sample_rate <=> {media.RECORDED_RATE}) AS good"),
    )
    vendor_metrics = [
        masks.groupBy(extract_vendor_id("file_id").alias("vendor_id")).agg(
            expr(f"sum(bit_count(present)) AS {count_col}"),
            expr(
                f"sum(bit_count(present & ~good)) / sum(bit_count(present)) AS {rate_col}"
            ),
        )
        for masks, count_col, rate_col in (
            (vad_masks, "vad_lines", "bad_span_share"),
            (frame_masks, "frames", "bad_frame_share"),
            (audio_masks, "takes", "off_spec_share"),
        )
    ]
    joined = reduce(
        lambda left, right: left.join(right, "vendor_id", "full"), vendor_metrics
    )
    return joined.fillna(0, ["vad_lines", "frames", "takes"])


def _keyed_cells(source: str, table: DataFrame, key: Column) -> DataFrame:
    return table.select(lit(source), key, array("*")).toDF(
        "source", "key_text", "cells"
    )
