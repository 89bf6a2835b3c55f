"""Incrementally refresh stored bundles as annotations and features are published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, expr, when, xxhash64

from duologue.common.workspace import materialize
from duologue.functions import registry
from duologue.operators import bundles
from duologue.operators.manifest import RECORDING_KEYS, object_bitmask, served_objects
from duologue.sinks.keyed_table import KeyedTable

# State per recording: fingerprints of the last attempted objects and the last stored media, plus
# the file, JSON key and tensor counts of the current bundle.
_STATE_SCHEMA = "file_id string, tried bigint, stored_media bigint, files int, json_keys int, tensors int"
_COUNT_COLUMNS = ("files", "json_keys", "tensors")


def refresh_bundles(
    entries: DataFrame, store: DataFrame, target: str, state_dir: str
) -> DataFrame:
    """Rebuild bundles whose source objects have changed and return one outcome per recording.

    ``action`` is ``inserted``, ``updated``, ``failed`` or ``unchanged``, and the counts describe
    the currently stored bundle. Audio and video make up most of the data and are recopied only if
    the media changed. ``state_dir`` is written last, so the next run recovers from an interruption.
    """
    state = KeyedTable(entries.sparkSession, state_dir, ["file_id"])
    recordings = materialize(
        _fingerprint_source_objects(entries, store)
        .join(state.read(_STATE_SCHEMA), "file_id", "left")
        .fillna(0, list(_COUNT_COLUMNS))
    )
    unchanged = recordings.filter("version = tried").selectExpr(
        "file_id", "'unchanged' AS action", *_COUNT_COLUMNS
    )
    stale = recordings.filter("NOT version <=> tried")
    if stale.isEmpty():
        return unchanged
    rebuilt = _rebuild_bundles(stale, store, target)
    state.upsert(rebuilt.drop("action"))
    return unchanged.union(rebuilt.select(unchanged.columns))


def _fingerprint_source_objects(entries: DataFrame, store: DataFrame) -> DataFrame:
    """Return each entry's available objects (``offered``) with overall and media fingerprints."""
    object_hash = xxhash64("path", "published_at", "size_bytes")
    is_media = col("object_group").isin(*registry.MEDIA_GROUPS)
    fingerprints = (
        served_objects(store)
        .groupBy(RECORDING_KEYS)
        .agg(
            object_bitmask().alias("offered"),
            bit_xor(object_hash).alias("objects"),
            bit_xor(when(is_media, object_hash)).alias("media"),
        )
    )
    return entries.join(fingerprints, RECORDING_KEYS).selectExpr(
        *RECORDING_KEYS,
        "folder",
        "offered",
        "xxhash64(folder, objects) AS version",
        "xxhash64(folder, media) AS media_version",
    )


def _rebuild_bundles(stale: DataFrame, store: DataFrame, target: str) -> DataFrame:
    """Write the bundles, and return each recording's ``action`` and new state."""
    media_mask = registry.build_object_mask(*registry.MEDIA_GROUPS)
    reused_mask = expr(f"IF(media_version = stored_media, offered & {media_mask}L, 0L)")
    stale = stale.withColumn("kept", reused_mask).withColumn(
        "wanted", expr("offered & ~kept")
    )
    outcomes = bundles.write_bundles(stale, store, target, require_all=True)
    action = """CASE WHEN new.status = 'error' THEN 'failed' WHEN files > 0 THEN 'updated'
                     ELSE 'inserted' END"""
    # Decode errors are permanent, but a failed fetch leaves ``tried`` null so the next run retries.
    attempted_version = "IF(new.served = new.wanted, version, NULL)"
    return stale.join(
        outcomes.selectExpr("file_id", "struct(*) AS new"), "file_id"
    ).selectExpr(
        "file_id",
        f"{action} AS action",
        f"{attempted_version} AS tried",
        "IF(new.status = 'ok', media_version, stored_media) AS stored_media",
        "coalesce(array_size(new.extensions) + bit_count(kept), files) AS files",
        "coalesce(array_size(new.json_keys), json_keys) AS json_keys",
        "coalesce(new.tensors, tensors) AS tensors",
    )
