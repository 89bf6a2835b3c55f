"""SparkSession setup and default configuration for this library's jobs."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression makes plan construction much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only if neither the cluster nor the caller has set a value.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # A single prompt or participant can account for a third of the corpus, so splitting skewed
    # partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use small batches because each row of a packed store contains an entire file.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Late data is never dropped, so streaming state never expires and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Tuned for local mode, where inputs are small and overhead dominates query time.
LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m",
    "spark.buffer.pageSize": "1m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one on the configured master."""
    settings = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("duologue").config(map=settings).getOrCreate()
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def local_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local-mode session with the given number of cores (all by default)."""
    cores = cores or os.cpu_count()
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return get_session({**LOCAL_SETTINGS, **parallelism_settings, **(settings or {})})
