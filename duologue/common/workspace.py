"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``."""

from __future__ import annotations

import io
import os
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import duologue
from duologue.common.filesystem import get_path, resolve, get_scheme
from duologue.common.staging import write_file_atomic

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
_PACKAGE_DIR = Path(duologue.__file__).absolute().parent
_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()
_scoped_tables: ContextVar[list[str]] = ContextVar("scoped_tables")


def is_local(spark: SparkSession) -> bool:
    """Check whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def qualify_path(spark: SparkSession, location: str | os.PathLike) -> str:
    """Fully qualify a path so that Spark and Python tasks resolve it to the same location."""
    location = os.fspath(location).rstrip("/")
    if get_scheme(location):
        return location
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if get_scheme(default_fs) in (None, "file"):
        return os.path.abspath(location)
    if not location.startswith("/"):
        raise ValueError(f"Give an absolute path or a URI instead of {location!r}")
    return default_fs.rstrip("/") + location


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or get_path(configured_dir).rstrip("/") + "/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {_CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="duologue-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def create_scoped_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory, deleted when the current ``scratch_scope`` exits."""
    location = new_scratch_path(spark, prefix)
    filesystem, path = resolve(location)
    filesystem.create_dir(path)
    _scoped_tables.get([]).append(location)
    return location


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_partitioning(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and preserve its partitioning to avoid another shuffle on the same keys.

    A checkpoint only preserves partitioning if it was planned without adaptive query execution.
    Use this only when partitions are already sized and joins have no skewed keys to split.
    """
    conf = df.sparkSession.conf
    previous_aqe = conf.get(_ADAPTIVE_SETTING)
    conf.set(_ADAPTIVE_SETTING, "false")
    try:
        return materialize(df.select("*"))
    finally:
        conf.set(_ADAPTIVE_SETTING, previous_aqe)


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet so that Spark has accurate size statistics.

    A checkpoint keeps the plan's size estimate. A listing of millions of files expanded from one
    row would therefore be broadcast, and iterative self-joins square the estimate at every step
    until planning stalls.
    """
    location = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(location)
    _scoped_tables.get([]).append(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete what ``materialize_as_table`` and ``create_scoped_dir`` created in this scope.

    DataFrames that read those paths become invalid, so write results elsewhere before exiting.
    """
    token = _scoped_tables.set(created_paths := [])
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for filesystem, path in map(resolve, created_paths):
            filesystem.delete_dir(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, unless it was already shipped as an archive."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        if is_local(spark):
            paths = filter(
                None, [sc.environment.get("PYTHONPATH"), str(_PACKAGE_DIR.parent)]
            )
            sc.environment["PYTHONPATH"] = os.pathsep.join(paths)
        else:
            location = new_scratch_path(spark, _PACKAGE_DIR.name) + ".zip"
            write_file_atomic(location, build_package_archive())
            sc.addPyFile(location)
        _shipped_app_ids.add(sc.applicationId)


def build_package_archive() -> bytes:
    """Build an importable zip archive of this package's modules."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
