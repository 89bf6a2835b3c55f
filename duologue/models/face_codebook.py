"""K-means codebook that quantizes facial action unit vectors into expression tokens."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from duologue.functions.cells import finite_sum
from duologue.operators.faces import NUM_ACTION_UNITS, select_valid_frames

# K-means caches frames as objects, so each uses about as much memory as this many narrow rows.
_FRAME_WEIGHT = 3
_BUCKETS_PER_VECTOR = 16


def select_expression_frames(faces: DataFrame) -> DataFrame:
    """Return the valid, deduplicated frames that have a finite value for every action unit."""
    finite_frames = faces.filter(finite_sum("fau_values", NUM_ACTION_UNITS).isNotNull())
    return select_valid_frames(finite_frames, col("fau_values"), weight=_FRAME_WEIGHT)


def fit_codebook(frames: DataFrame, size: int = 16, seed: int = 42) -> np.ndarray:
    """Fit ``size`` distinct centroids by running k-means on materialized frames.

    Fewer centroids are returned only if there are fewer distinct vectors.
    """
    vectors = frames.select("fau_values")
    # Fetching size + 1 distinct vectors is enough to tell whether clustering is needed.
    sample_vectors = _distinct_vectors(vectors, size + 1)
    centroids = []
    if len(sample_vectors) > size:
        points = vectors.select(array_to_vector(col("fau_values")).alias("features"))
        model = KMeans(k=size, seed=seed, maxIter=15, tol=1e-2).fit(points)
        centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    # K-means initialization can yield too few centroids when a few vectors dominate the data.
    distinct_centroids = list(dict.fromkeys([*centroids, *sample_vectors]))[:size]
    return np.array(sorted(distinct_centroids)).reshape(-1, NUM_ACTION_UNITS)


def tokenize(frames: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return each frame's ``token`` (nearest centroid index) and ``squared_error``.

    Ties go to the lowest index.
    """
    assignments = frames.select(
        "file_id", "frame_idx", _nearest_centroid(centroids).alias("nearest")
    )
    return assignments.select("file_id", "frame_idx", "nearest.*")


def describe_codebook(tokens: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return each centroid with its frame count and sum of squared errors."""
    codebook = pa.table(
        {
            "token": pa.array(range(len(centroids)), pa.int32()),
            "centre": pa.array(centroids.tolist(), pa.list_(pa.float64())),
        }
    )
    token_stats = tokens.groupBy("token").agg(
        expr("count(*) AS frames"), expr("sum(squared_error) AS squared_error")
    )
    return (
        tokens.sparkSession.createDataFrame(codebook)
        .join(token_stats, "token", "left")
        .fillna(0)
        .withColumn("total_frames", tokens.selectExpr("count(*)").scalar())
    )


def _distinct_vectors(vectors: DataFrame, limit: int) -> list[tuple[float, ...]]:
    """Collect ``limit`` arbitrary distinct vectors, or all of them if there are fewer.

    One vector per hash bucket is almost always enough. Otherwise, the cardinality is low enough
    for a full ``distinct``.
    """
    bucket = expr(f"pmod(xxhash64(fau_values), {limit * _BUCKETS_PER_VECTOR})")
    rows = (
        vectors.groupBy(bucket).agg(expr("min(fau_values) AS fau_values")).take(limit)
    )
    if len(rows) < limit:
        rows = vectors.distinct().take(limit)
    return [tuple(row.fau_values) for row in rows]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    @arrow_udf("token int, squared_error double")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        values = (
            vectors.flatten().to_numpy().reshape(-1, NUM_ACTION_UNITS).astype(float)
        )
        errors = np.stack(
            [np.square(values - centroid).sum(axis=1) for centroid in centroids]
        )
        fields = [errors.argmin(axis=0).astype(np.int32), errors.min(axis=0)]
        return pa.StructArray.from_arrays(fields, ["token", "squared_error"])

    return find_nearest("fau_values")
