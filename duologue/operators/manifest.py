"""Reconcile the objects that the catalog expects with the contents of the object store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    substring_index,
    when,
)

from duologue.functions import layout, registry
from duologue.functions.aggregates import total
from duologue.functions.keys import (
    KEY_COLUMNS,
    is_valid_key,
    extract_person_key,
    extract_session_key,
)
from duologue.operators.catalog import SCOPE_KEYS
from duologue.operators.requests import (
    SELECTOR_KEYS,
    explode_request_keys,
    filter_by_kind,
    with_selector_keys,
)
from duologue.sources import stores

RECORDING_KEYS = [*SCOPE_KEYS, "file_id"]

_MODALITIES = {
    "wav": "audio",
    "mp4": "video",
    "npy": "tensor",
    "jsonl": "metadata",
    "json": "annotation",
}


def object_path() -> Column:
    """Build an object's path from the entry columns and the output of ``explode_objects``."""
    return expr(
        "concat(label, '/', split, '/', directory, '/', file_id, '.', extension) AS path"
    )


def object_manifest(
    entries: DataFrame, object_mask: int = registry.ALL_OBJECTS_MASK
) -> DataFrame:
    """Return one row per entry and requested object, whether or not the object exists."""
    objects = entries.select(*RECORDING_KEYS, registry.explode_objects(object_mask))
    return objects.select("file_id", "object_group", "feature", object_path())


def registry_objects(store: DataFrame, *groups: str) -> DataFrame:
    """Return the files matching the registry path pattern of the given groups (default: all).

    Adds ``label``, ``split``, ``file_id``, ``object_group``, ``feature`` and ``ordinal``.
    """
    groups = groups or tuple(registry.OBJECT_GROUPS)
    extensions = sorted({registry.OBJECT_GROUPS[group][0] for group in groups})
    return (
        store.filter(layout.has_extension("path", *extensions))
        .filter(col("path").rlike(registry.path_pattern(*groups)))
        .withColumns(
            {
                "label": layout.path_segment("path", 1),
                "split": layout.path_segment("path", 2),
                "file_id": layout.strip_extension(layout.file_name("path")),
                "object_group": layout.path_segment("path", 3),
                "feature": layout.path_segment("path", -2),
            }
        )
        .withColumn("ordinal", registry.object_ordinal())
    )


def served_objects(store: DataFrame, *groups: str) -> DataFrame:
    """Return the ``registry_objects`` that can be fetched."""
    return registry_objects(store, *groups).filter(stores.is_served(store))


def object_bitmask(condition: Column | None = None) -> Column:
    """Aggregate a recording's ``registry_objects`` into a bitmask, with an optional filter."""
    bit = expr("shiftleft(1L, ordinal)")
    return bit_or(bit if condition is None else when(condition, bit).otherwise(0))


def feature_availability(
    entries: DataFrame, source: stores.Source, group: str = "movement_v4"
) -> DataFrame:
    """Check whether the store returns status 200 for each entry and each feature in a group."""
    object_mask = registry.build_object_mask(group)
    if isinstance(source, str):
        source = stores.probe_paths(object_manifest(entries, object_mask), source)
    availability_masks = (
        registry_objects(source.filter(stores.status(source) == 200), group)
        .groupBy(RECORDING_KEYS)
        .agg(object_bitmask().alias("answering"))
    )
    return (
        entries.join(availability_masks, RECORDING_KEYS, "left")
        .select("file_id", "answering", registry.explode_objects(object_mask))
        .selectExpr(
            "file_id", "feature", "bit_get(answering, ordinal) <=> 1 AS available"
        )
    )


def classify_objects(store: DataFrame, entries: DataFrame) -> DataFrame:
    """Derive each file's modality, bundle key and manifest membership from its path."""
    modality_cases_sql = " ".join(
        f"WHEN endswith(path, '.{ext}') THEN '{modality}'"
        for ext, modality in _MODALITIES.items()
    )
    parent_sql, grandparent_sql = (
        f"try_element_at(split(path, '/'), {index})" for index in (-2, -3)
    )
    bundle_group_sql = (
        f"CASE modality WHEN 'tensor' THEN {grandparent_sql} WHEN 'metadata' THEN 'metadata' "
        "WHEN 'annotation' THEN 'annotations' END"
    )
    stem = layout.strip_extension(layout.file_name("path"))
    in_registry = col("path").rlike(registry.path_pattern(*registry.OBJECT_GROUPS))
    objects = store.selectExpr(
        "path", f"CASE {modality_cases_sql} ELSE 'other' END AS modality"
    ).withColumns(
        {
            "bundle_key": expr(f"concat({bundle_group_sql}, ':', {parent_sql})"),
            "file_id": when(expr("modality != 'other'") & is_valid_key(stem), stem),
            "filed_under": when(in_registry, substring_index("path", "/", 2)),
        }
    )
    expected_prefixes = entries.selectExpr(
        "file_id", "concat(label, '/', split) AS expected_under"
    )
    return objects.join(expected_prefixes, "file_id", "left").selectExpr(
        "path",
        "modality",
        "bundle_key",
        "file_id",
        "(filed_under = expected_under) IS TRUE AS in_manifest",
    )


def dry_run(requests: DataFrame, entries: DataFrame, store: DataFrame) -> DataFrame:
    """Summarize what each file, interaction or session request would fetch.

    Sizes are pre-aggregated per key before the join, so even a large, frequently requested session
    adds only one row per request. Distinct keys within a request never share a recording.
    """
    groups = list(registry.OBJECT_GROUPS)
    metrics = {
        f"objects_{group}": f"count_if(object_group = '{group}')" for group in groups
    }
    metrics |= {
        f"bytes_{group}": f"sum(size_bytes) FILTER (WHERE object_group = '{group}')"
        for group in groups
    }
    per_recording = (
        served_objects(store)
        .groupBy(RECORDING_KEYS)
        .agg(*(expr(f"{metric_sql} AS {name}") for name, metric_sql in metrics.items()))
    )
    per_key = (
        with_selector_keys(entries.join(per_recording, RECORDING_KEYS, "left"))
        .groupBy(SELECTOR_KEYS)
        .agg(
            expr("count(*) AS recordings"),
            *(expr(f"zeroifnull(sum({name})) AS {name}") for name in metrics),
        )
    )

    def sum_requested_groups(metric: str) -> Column:
        terms = (
            f"IF(wanted & {registry.build_object_mask(g)}L != 0, {metric}_{g}, 0)"
            for g in groups
        )
        return total(expr(" + ".join(terms)))

    requests = filter_by_kind(requests, *KEY_COLUMNS).withColumn(
        "wanted", registry.requested_objects_mask()
    )
    totals = (
        explode_request_keys(requests)
        .groupBy("request_id", "wanted", *SELECTOR_KEYS)
        .agg(expr("count(*) AS mentions"))
        .join(per_key, SELECTOR_KEYS, "left")
        .groupBy("request_id")
        .agg(
            expr("sum(recordings) AS recordings"),
            expr("sum(mentions) FILTER (WHERE recordings IS NULL) AS unmatched_keys"),
            expr("sum(recordings * bit_count(wanted)) AS wanted_objects"),
            sum_requested_groups("objects").alias("served_objects"),
            sum_requested_groups("bytes").alias("served_bytes"),
        )
    )
    return requests.select("request_id").join(totals, "request_id", "left").fillna(0)


def estimate_coverage(store: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Estimate distinct recording, session and person counts per object group and overall.

    Builds HyperLogLog sketches per group in a single pass and unions them for the total. The
    default precision has a standard error of about 0.6%.
    """
    keys = {
        "recordings": col("file_id"),
        "sessions": extract_session_key("file_id"),
        "persons": extract_person_key("file_id"),
    }
    sketches = (
        served_objects(store)
        .groupBy("object_group")
        .agg(
            expr("count(*) AS objects"),
            *(
                hll_sketch_agg(key, precision_bits).alias(name)
                for name, key in keys.items()
            ),
        )
    )
    return (
        sketches.rollup("object_group")
        .agg(
            expr("sum(objects) AS objects"),
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in keys),
        )
        .fillna({"object_group": "all"})
    )
