"""Find both speakers' audio files and voice activity metadata anywhere in a directory tree.

A *take* is a WAV file whose stem contains an id. A *pair* is an interaction with exactly two
takes. A take's *sidecar* is the JSON file beside it, whose ``metadata:vad`` lists its segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    expr,
    lit,
    regexp_extract,
    size,
    struct,
    substring_index,
    transform,
)

from duologue.common.joins import apply_bloom_filter
from duologue.functions import layout
from duologue.functions.aggregates import ordered_list, value_where
from duologue.functions.documents import parse_json, parse_json_objects
from duologue.functions.keys import DIGITS_ONLY_ID_PATTERN, extract_interaction_key
from duologue.functions.spans import usable_spans
from duologue.operators.documents import read_segment, typed_segment
from duologue.sources import stores

# Sort columns for channel assignment: the take that sorts first goes to channel 0.
CHANNEL_ORDERS = {"stem": ("file_id", "path"), "path": ("path", "file_id")}

_VAD_KEY = "metadata:vad"
_SEGMENTS_TYPE = "array<struct<start_s: double, end_s: double, is_speech: boolean>>"


def find_take_files(store: DataFrame, *extensions: str) -> DataFrame:
    """Find the files with the given extensions whose stem contains an id.

    Adds ``file_id``, ``interaction_key`` and ``participant``.
    """
    first_id = regexp_extract("file_id", DIGITS_ONLY_ID_PATTERN, 0)
    return (
        store.filter(layout.has_extension("path", *extensions))
        .withColumn("file_id", layout.strip_extension(layout.file_name("path")))
        .filter(col("file_id").rlike(DIGITS_ONLY_ID_PATTERN))
        .withColumns(
            {
                "interaction_key": extract_interaction_key(first_id),
                "participant": substring_index(first_id, "_", -1),
            }
        )
    )


def list_takes(store: DataFrame) -> DataFrame:
    """List each interaction's takes in channel order, and flag whether they form a pair."""
    return (
        find_take_files(store, "wav")
        .groupBy("interaction_key")
        .agg(
            expr("int(count(*)) AS takes"),
            ordered_list("path", "file_id").alias("paths"),
            size(collect_set(layout.directory("path"))).alias("folders"),
            expr("count(*) = 2 AS is_pair"),
        )
    )


def count_takes(
    store: DataFrame, group_keys: Sequence[str] = (), channel_order: str = "stem"
) -> DataFrame:
    """Count ``takes`` per interaction, keeping the first and last as ``take_0`` and ``take_1``.

    A pair only needs these two, so memory use stays constant however many duplicates exist.
    ``group_keys`` are additional columns to group by.
    """
    take = struct(*CHANNEL_ORDERS[channel_order], "participant")
    return (
        find_take_files(store, "wav")
        .groupBy(*group_keys, "interaction_key")
        .agg(
            expr("count(*) AS takes"),
            F.min(take).alias("take_0"),
            F.max(take).alias("take_1"),
        )
    )


def find_pairs(store: DataFrame, channel_order: str = "stem") -> DataFrame:
    """Return the rows of ``count_takes`` with exactly two takes."""
    return count_takes(store, channel_order=channel_order).filter("takes = 2")


def channels(pairs: DataFrame, *keys: str, **fields: str) -> DataFrame:
    """Explode each pair into two rows with ``keys``, ``channel`` and ``fields``.

    Each field is a SQL template in which ``{own}`` is replaced by the row's channel number and
    ``{other}`` by that of the opposite channel.
    """
    struct_fields = [
        ", ".join(
            [
                f"{channel} AS channel",
                *(f"{sql} AS {name}" for name, sql in fields.items()),
            ]
        ).format(own=channel, other=1 - channel)
        for channel in (0, 1)
    ]
    return pairs.selectExpr(
        *keys, f"inline(array(struct({struct_fields[0]}), struct({struct_fields[1]})))"
    )


def read_sidecars(store: DataFrame) -> DataFrame:
    """Return the ``path`` and parsed ``segments`` of every candidate JSON sidecar."""
    return parse_sidecars(stores.load_contents(find_take_files(store, "json"), "path"))


def filter_candidate_sidecars(store: DataFrame, pairs: DataFrame) -> DataFrame:
    """Filter a store to the sidecars of ``pairs`` before any file is opened.

    Uses a Bloom filter, so a few false positives may remain.
    """
    sidecar_paths = channels(pairs, path="take_{own}.path").select(
        sidecar_path("path", "json").alias("path")
    )
    return apply_bloom_filter(store, sidecar_paths, ["path"])


def parse_sidecars(files: DataFrame) -> DataFrame:
    """Replace ``content`` with its ``segments`` in stored order, or null if the sidecar is invalid.

    A valid sidecar is a JSON object in which ``metadata:vad`` is either absent or a list of
    objects with a numeric start and end.
    """
    schema = (
        f"`{_VAD_KEY}` array<struct<start: variant, end: variant, is_speech: variant>>"
    )
    items = transform(parse_json("text", schema)[_VAD_KEY], typed_segment)
    segments = expr(
        f"""CASE WHEN forall(items, item -> item.start_s IS NOT NULL AND item.end_s IS NOT NULL)
                 THEN items
                 WHEN NOT array_contains(json_object_keys(text), '{_VAD_KEY}') THEN array() END"""
    )
    texts = files.withColumn("text", col("content").cast("string")).withColumn(
        "items", items
    )
    parsed = parse_json_objects(texts, "text", "segments", segments, _parse_segments)
    return parsed.drop("content", "text", "items")


def sidecar_path(path: str, extension: str) -> Column:
    """Return the ``path`` column with its file extension replaced by ``extension``."""
    return concat(layout.strip_extension(path), lit(f".{extension}"))


def with_segments(pairs: DataFrame, sidecars: DataFrame) -> DataFrame:
    """Add ``segments_0`` and ``segments_1`` (empty without a sidecar) and ``has_bad_sidecar``."""
    sidecar_segments = sidecars.selectExpr("path AS sidecar", "segments").hint("merge")
    segments = f"IF(sidecar IS NULL, CAST(array() AS {_SEGMENTS_TYPE}), segments)"
    return (
        channels(pairs, "*", path="take_{own}.path")
        .join(sidecar_segments, sidecar_path("path", "json") == col("sidecar"), "left")
        .groupBy(pairs.columns)
        .agg(
            *(
                value_where(segments, f"channel = {n}").alias(f"segments_{n}")
                for n in (0, 1)
            )
        )
        .withColumn("has_bad_sidecar", expr("segments_0 IS NULL OR segments_1 IS NULL"))
    )


def with_speech_spans(pairs: DataFrame) -> DataFrame:
    """Add ``speech_0`` and ``speech_1``, the ``[starts, ends]`` of the usable speech spans."""
    for n in (0, 1):
        spans = F.filter(usable_spans(f"segments_{n}"), lambda span: span.is_speech)
        pairs = pairs.withColumn(f"speech_{n}", array(spans.start_ms, spans.end_ms))
    return pairs


def speech_and_id_columns() -> list[Column]:
    """Build ``speech`` and ``ids`` arrays, indexed by channel, for ``with_speech_spans`` output."""
    ids = array("take_0.file_id", "take_1.file_id")
    return [array("speech_0", "speech_1").alias("speech"), ids.alias("ids")]


def vad_json() -> Column:
    """Serialize both channels' segments as JSON with shape ``[channel][segment][start, end]``."""
    channel_exprs = (
        f"transform(segments_{n}, s -> array(s.start_s, s.end_s))" for n in (0, 1)
    )
    return expr(f"to_json(array({', '.join(channel_exprs)}))")


def _parse_segments(sidecar: dict) -> list[dict] | None:
    items = sidecar.get(_VAD_KEY, [])
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        return None
    segments = [read_segment(item) for item in items]
    return (
        None if any(None in (s["start_s"], s["end_s"]) for s in segments) else segments
    )
