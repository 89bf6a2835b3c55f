"""Read transcripts, voice activity and annotations from the object store."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    decode,
    encode,
    expr,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    split,
    struct,
    when,
)

from duologue.codecs import DecodeError
from duologue.codecs.documents import as_number, as_text, decode_json
from duologue.common.tasks import Record, flat_map_rows
from duologue.functions.aggregates import total
from duologue.functions.documents import (
    parse_json,
    parse_json_objects,
    strict_variant_cast,
)
from duologue.functions.spans import is_usable, span_columns
from duologue.operators.manifest import served_objects
from duologue.sources import stores, transport

_MS_PER_HOUR = 3_600_000


def scan_segments(store: DataFrame) -> DataFrame:
    """Parse each transcript and voice-activity line into a typed row, flagging malformed lines."""
    files = stores.load_contents(
        served_objects(store, "metadata"), "path", "file_id", "feature"
    )
    # Latin-1 preserves every byte through the split, so invalid UTF-8 affects only its own line.
    text = regexp_replace(decode("content", "ISO-8859-1"), r"\n\z", "")
    members = parse_json(
        "line", "start variant, end variant, text variant, is_speech variant"
    )
    lines = (
        files.filter("length(content) > 0")
        .select("*", posexplode(split(text, "\n")).alias("pos", "line"))
        .withColumn("line", encode("line", "ISO-8859-1").cast("string"))
        .withColumn("members", members)
    )
    segment = typed_segment(col("members")).withField(
        "text", strict_variant_cast(col("members.text"), "string")
    )
    return parse_json_objects(
        lines, "line", "segment", segment, read_segment
    ).selectExpr(
        "path",
        "pos",
        "file_id",
        "feature AS kind",
        "segment IS NOT NULL AS is_object",
        *(f"segment.{name}" for name in ("start_s", "end_s", "text", "is_speech")),
    )


def typed_segment(members: Column) -> Column:
    """Extract the times and speech flag from a struct of variants; type mismatches become null."""
    return struct(
        strict_variant_cast(members["start"], "double").alias("start_s"),
        strict_variant_cast(members["end"], "double").alias("end_s"),
        strict_variant_cast(members["is_speech"], "boolean").alias("is_speech"),
    )


def read_segment(members: dict) -> Record:
    """Extract the ``typed_segment`` fields and the text from a JSON object parsed in Python."""
    is_speech = members.get("is_speech")
    return {
        "start_s": as_number(members.get("start")),
        "end_s": as_number(members.get("end")),
        "is_speech": is_speech if isinstance(is_speech, bool) else None,
        "text": as_text(members.get("text")),
    }


def scan_annotations(store: DataFrame) -> DataFrame:
    """Parse each annotation document into its common fields and optional ``annotations`` list.

    These documents are parsed in Python because they are free-form: lists mix strings and objects,
    and objects may have duplicate keys, which Spark's variant type rejects.
    """
    kind = col("feature").alias("kind")
    files = stores.select_bodies(
        served_objects(store, "annotations"), "path", "file_id", kind
    )
    schema = (
        "path string, file_id string, kind string, json_type string, interaction_id string, "
        "participant_id string, document string, "
        "annotations array<struct<pos: int, text: string, start_s: double, end_s: double>>"
    )
    return flat_map_rows(files, _parse_annotations, schema)


def annotation_stats(documents: DataFrame) -> DataFrame:
    """Summarize readable documents by kind: counts, annotated hours and mean token count."""
    annotations = (
        documents.filter("json_type != 'unreadable'")
        .selectExpr("kind", "posexplode_outer(annotations) AS (nth, annotation)")
        .select("kind", "nth", "annotation.*")
        .withColumns(span_columns())
    )
    annotated_ms = total(when(is_usable(), expr("end_ms - start_ms")))
    return annotations.groupBy("kind").agg(
        expr("count_if(nth IS NULL OR nth = 0) AS documents"),
        expr("count(nth) AS annotations"),
        (annotated_ms / _MS_PER_HOUR).alias("hours"),
        avg(regexp_count("text", lit(r"[^ \t\r\n]+"))).alias("mean_tokens"),
    )


def _parse_annotations(row: Record) -> Iterator[Record]:
    try:
        with transport.open_if_exists(row.pop("body")) as stream:
            document = decode_json(stream.read() if stream else b"")
    except DecodeError:
        yield row | {"json_type": "unreadable"}
        return
    row |= {"json_type": document.json_type, "document": document.text}
    if isinstance(document.value, dict):
        row |= {
            name: as_text(document.value.get(name))
            for name in ("interaction_id", "participant_id")
        }
        items = document.value.get("annotations")
        if isinstance(items, list):
            objects = (
                item if isinstance(item, dict) else {"text": item} for item in items
            )
            row["annotations"] = [
                read_segment(item) | {"pos": pos}
                for pos, item in enumerate(objects)
                if isinstance(item.get("text"), str)
            ]
    yield row
