"""Streaming aggregations of published objects and loaded data.

Late rows are always counted, so no watermarks are set. Each micro-batch looks up state only for
its own keys, so cost scales with new data rather than history. Distinct counts sum first-seen
rows, whose state key is granular enough to spread a hot day or speaker across all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from duologue.functions import registry
from duologue.functions.aggregates import total
from duologue.functions.spans import is_usable, may_be_speech, span_columns
from duologue.operators.manifest import RECORDING_KEYS, object_bitmask, served_objects
from duologue.streaming.outputs import upsert_aggregates

DAY_AND_GROUP_KEYS = ["published_day", "object_group"]
SPEAKER_KEYS = ["speaker"]

_SALT_BUCKETS = 8
_LINES_PER_SALT = 1024


def track_recordings(
    objects: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each recording's available objects and the time it first had both audio and VAD."""
    group_exprs = ", ".join(
        f"IF(present & {registry.build_object_mask(group)}L != 0, '{group}', NULL)"
        for group in sorted(registry.OBJECT_GROUPS)
    )
    progress = (
        served_objects(objects)
        .groupBy(RECORDING_KEYS)
        .agg(
            object_bitmask().alias("present"),
            expr("min(published_at) AS first_at"),
            expr("max(published_at) AS last_at"),
            expr("min(IF(feature = 'audio', published_at, NULL)) AS audio_at"),
            expr("min(IF(feature = 'vad', published_at, NULL)) AS vad_at"),
        )
        .selectExpr(
            *RECORDING_KEYS,
            "bit_count(present) AS objects",
            f"array_compact(array({group_exprs})) AS object_groups",
            "first_at",
            "last_at",
            "IF(audio_at IS NULL OR vad_at IS NULL, NULL, greatest(audio_at, vad_at)) AS ready_at",
        )
    )
    return upsert_aggregates(progress, RECORDING_KEYS, output, checkpoint, interval)


def track_rollout(
    objects: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert published object, byte and recording counts per UTC day and object group."""
    day = expr("date_from_unix_date(int(floor(unix_seconds(published_at) / 86400)))")
    published = served_objects(objects).withColumn("published_day", day)
    published = published.select(*DAY_AND_GROUP_KEYS, "file_id", "size_bytes")
    totals = _group_with_first_seen_rows(published, published, DAY_AND_GROUP_KEYS).agg(
        expr("count_if(is_sighting IS NULL) AS objects"),
        total("size_bytes").alias("total_bytes"),
        expr("count(is_sighting) AS recordings"),
    )
    return upsert_aggregates(totals, DAY_AND_GROUP_KEYS, output, checkpoint, interval)


def track_speakers(
    vad: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert recording counts, line counts and speech duration per speaker, deduplicating lines."""
    speech_ms = when(is_usable() & may_be_speech(), expr("end_ms - start_ms"))
    spans = vad.filter("speaker IS NOT NULL").withColumns(span_columns())
    lines = spans.select(*SPEAKER_KEYS, "file_id", "pos", speech_ms.alias("speech_ms"))
    # Streams deduplicate only after the shuffle, so a salted pass reduces skew from hot recordings.
    # Adjacent lines share a salt, so they compress well and most recordings reduce to a single row.
    salt = f"int(pos DIV {_LINES_PER_SALT} % {_SALT_BUCKETS}) AS salt"
    recordings = lines.selectExpr(*SPEAKER_KEYS, "file_id", salt).dropDuplicates()
    totals = _group_with_first_seen_rows(
        lines.dropDuplicates(["file_id", "pos"]), recordings, SPEAKER_KEYS
    ).agg(
        expr("count(is_sighting) AS recordings"),
        expr("count_if(is_sighting IS NULL) AS lines"),
        expr("count(speech_ms) AS speech_lines"),
        total("speech_ms").alias("speech_ms"),
    )
    return upsert_aggregates(totals, SPEAKER_KEYS, output, checkpoint, interval)


def _group_with_first_seen_rows(
    df: DataFrame, recordings: DataFrame, keys: list[str]
) -> GroupedData:
    """Union ``df`` with one ``is_sighting`` row per key and recording, then group by ``keys``."""
    first_seen = recordings.select(*keys, "file_id").dropDuplicates()
    return df.unionByName(
        first_seen.withColumn("is_sighting", lit(True)), True
    ).groupBy(keys)
