"""Read and compare frame-level feature tensors stored as NPY files in the object store."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from duologue.codecs import DecodeError, arrays
from duologue.common.tasks import Record, flat_map_rows, spread
from duologue.functions.aggregates import value_where
from duologue.functions.registry import TENSOR_GROUPS
from duologue.operators.manifest import RECORDING_KEYS, served_objects
from duologue.sources import stores, transport

_BLOCK_VALUES = 1 << 14


def load_tensor(body: transport.Body) -> np.ndarray | None:
    """Load a tensor with its stored dtype, or return None if the file is missing or invalid."""
    with transport.open_if_exists(body) as stream:
        try:
            return arrays.decode_npy(stream.read()) if stream else None
        except DecodeError:
            return None


def scan_tensors(store: DataFrame) -> DataFrame:
    """Decode every feature file, downcast double to single precision, and profile the result."""
    schema = (
        "path string, feature_key string, readable boolean, stored_dtype string, dtype string, "
        "shape array<int>, non_finite bigint, abs_sum double, last_frame_abs_sum double"
    )
    feature_key = expr("concat(object_group, ':', feature) AS feature_key")
    files = stores.select_bodies(
        served_objects(store, *TENSOR_GROUPS), "path", feature_key
    )
    return flat_map_rows(files, _describe_tensor, schema)


def explode_feature_frames(
    store: DataFrame, group: str, *features: str, narrow: bool = True
) -> DataFrame:
    """Explode ``features`` into one row per file and ``frame_idx``, with flattened ``values``.

    If ``narrow`` is set, values are downcast to single precision, as in a bundle. The Python
    worker emits blocks of frames, which are exploded into rows in the JVM.
    """
    files = served_objects(store, group).filter(col("feature").isin(*features))
    file_columns = ["path", "file_id", "feature"]
    schema = (
        "path string, file_id string, feature string, first int, frames int, width int, "
        "flat array<double>"
    )
    blocks = flat_map_rows(
        stores.select_bodies(files, *file_columns),
        partial(_split_blocks, narrow=narrow),
        schema,
    )
    return blocks.withColumn("n", expr("explode(sequence(0, frames - 1))")).selectExpr(
        *file_columns,
        "first + n AS frame_idx",
        "slice(flat, n * width + 1, width) AS values",
    )


def version_drift(
    store: DataFrame, old_group: str = "movement", new_group: str = "movement_v4"
) -> DataFrame:
    """Compute per-feature differences between two groups over the recordings present in both."""
    keys = [*RECORDING_KEYS, "feature"]
    files = served_objects(store, old_group, new_group).select(
        *keys, "object_group", stores.body(store)
    )
    version_columns = (
        value_where("body", f"object_group = '{group}'").alias(version)
        for version, group in (("old", old_group), ("new", new_group))
    )
    matches = spread(files, *keys).groupBy(keys).agg(*version_columns).dropna()
    schema = "feature string, same_shape boolean, compared bigint, total double, largest double"
    return (
        flat_map_rows(
            matches.select("feature", "old", "new"), _compare_versions, schema
        )
        .groupBy("feature")
        .agg(
            expr("count(*) AS matches"),
            expr("count_if(same_shape) AS same_shape"),
            expr("zeroifnull(sum(compared)) AS compared_values"),
            expr("try_divide(sum(total), sum(compared)) AS mean_abs_diff"),
            expr("max(largest) AS max_abs_diff"),
        )
    )


def _describe_tensor(row: Record) -> Iterator[Record]:
    raw_tensor = load_tensor(row.pop("body"))
    if raw_tensor is None:
        yield row | {"readable": False}
        return
    tensor = arrays.downcast_tensor(raw_tensor)
    magnitudes = np.abs(tensor, dtype=float)
    is_finite = np.isfinite(magnitudes)
    non_finite_count = tensor.size - np.count_nonzero(is_finite)
    if non_finite_count:
        magnitudes[~is_finite] = 0
    yield row | {
        "readable": True,
        "stored_dtype": arrays.type_name(raw_tensor.dtype),
        "dtype": arrays.type_name(tensor.dtype),
        "shape": tensor.shape,
        "non_finite": non_finite_count,
        "abs_sum": magnitudes.sum(),
        "last_frame_abs_sum": magnitudes[-1:].sum(),
    }


def _split_blocks(row: Record, narrow: bool) -> Iterator[Record]:
    raw_tensor = load_tensor(row.pop("body"))
    if raw_tensor is None:
        return
    tensor = arrays.downcast_tensor(raw_tensor) if narrow else raw_tensor
    width = math.prod(raw_tensor.shape[1:])
    frames_per_block = _BLOCK_VALUES // (width + 1) + 1
    for start in range(0, len(raw_tensor), frames_per_block):
        block = tensor[start : start + frames_per_block].astype(float)
        yield row | {
            "first": start,
            "frames": len(block),
            "width": width,
            "flat": block.ravel(),
        }


def _compare_versions(row: Record) -> Iterator[Record]:
    old = load_tensor(row["old"])
    new = load_tensor(row["new"])
    if old is None or new is None:
        return
    result = {"feature": row["feature"], "same_shape": old.shape == new.shape}
    if result["same_shape"]:
        finite_mask = np.isfinite(old) & np.isfinite(new)
        abs_diffs = np.abs(np.subtract(old[finite_mask], new[finite_mask], dtype=float))
        if abs_diffs.size:
            result |= {
                "compared": abs_diffs.size,
                "total": abs_diffs.sum(),
                "largest": abs_diffs.max(),
            }
    yield result
