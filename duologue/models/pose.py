"""Principal component analysis (PCA) of body pose in a single pass over the tensors."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duologue.common.tasks import Record, map_partitions
from duologue.operators.manifest import served_objects
from duologue.operators.tensors import load_tensor
from duologue.sources import stores

# Three angles for each of 21 joints.
POSE_VALUES = 63

_MOMENTS_SCHEMA = "frames bigint, mean array<double>, scatter array<double>"


def pose_components(store: DataFrame, num_components: int = 4) -> DataFrame:
    """The directions in which the finite frames of ``smplh:body_pose`` vary most.

    Each task reduces its frames to a count, a mean and a scatter matrix. These are merged in two
    levels, so what is collected does not grow with the corpus.
    """
    spark = store.sparkSession
    files = stores.select_bodies(
        served_objects(store, "smplh").filter("feature = 'body_pose'")
    )
    num_reducers = math.isqrt(spark.sparkContext.defaultParallelism)
    partial_moments = map_partitions(files, _task_moments, _MOMENTS_SCHEMA).repartition(
        num_reducers, col("frames")
    )
    merged_moments = map_partitions(
        partial_moments, _merge_moments, _MOMENTS_SCHEMA
    ).collect()

    num_frames, variances, directions = 0, np.zeros(0), np.zeros((0, POSE_VALUES))
    for moments in _merge_moments(row.asDict() for row in merged_moments):
        if moments["scatter"].any():
            num_frames = moments["frames"]
            covariance = moments["scatter"].reshape(POSE_VALUES, -1) / (num_frames - 1)
            eigenvalues, eigenvectors = np.linalg.eigh(covariance)
            variances, directions = (
                eigenvalues[::-1].clip(min=0),
                eigenvectors.T[::-1][:num_components],
            )
    # Eigenvector signs are arbitrary; make the largest-magnitude entry positive so runs agree.
    directions = [
        (row * np.sign(row[np.abs(row).argmax()])).tolist() for row in directions
    ]
    return spark.createDataFrame(
        pa.table(
            {
                "component": pa.array(range(len(directions)), pa.int32()),
                "frames": pa.array([num_frames] * len(directions), pa.int64()),
                "variance": variances[:num_components],
                "variance_share": variances[:num_components] / variances.sum(),
                "direction": pa.array(directions, pa.list_(pa.float64())),
            }
        )
    )


def _task_moments(files: Iterator[Record]) -> Iterator[Record]:
    return _merge_moments(filter(None, map(_file_moments, files)))


def _file_moments(file: Record) -> Record | None:
    tensor = load_tensor(file["body"])
    if tensor is None or tensor.shape[1:] != (POSE_VALUES,):
        return None
    frames = tensor[np.isfinite(tensor).all(axis=1)].astype(float)
    if not len(frames):
        return None
    # Shift by the first frame so that identical frames have a scatter of exactly 0.
    mean = frames[0] + (frames - frames[0]).mean(axis=0)
    centred = frames - mean
    return {
        "frames": len(frames),
        "mean": mean,
        "scatter": (centred.T @ centred).ravel(),
    }


def _merge_moments(parts: Iterable[Record]) -> Iterator[Record]:
    """Merge partial moments without catastrophic cancellation (Chan, Golub and LeVeque, 1979)."""
    num_frames = 0
    mean = np.zeros(POSE_VALUES)
    scatter = np.zeros(POSE_VALUES**2)
    for part in parts:
        delta = np.asarray(part["mean"]) - mean
        weight = part["frames"] / (num_frames + part["frames"])
        scatter += part["scatter"] + np.outer(delta, delta).ravel() * (
            num_frames * weight
        )
        mean += delta * weight
        num_frames += part["frames"]
    if num_frames:
        yield {"frames": num_frames, "mean": mean, "scatter": scatter}
