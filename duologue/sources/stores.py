"""Stores: DataFrames with one row per file.

Every store has a relative ``path`` and ``size_bytes``. A *packed* store holds each file's bytes
in ``content``, like a Parquet table of small files. An *addressed* store holds a ``uri`` instead,
which is opened by the task that needs the bytes, so media is never shuffled. A store may also
have ``http_status`` and a timestamp. All operators accept both kinds.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from functools import partial, reduce

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_replace, timestamp_micros

from duologue.common.filesystem import (
    MANIFEST,
    STAGING_PREFIX,
    STARTED,
    exists,
    is_uncommitted,
    is_http_url,
    get_path,
    resolve,
)
from duologue.common.tasks import Record, flat_map_rows, spread
from duologue.common.workspace import materialize_as_table, qualify_path
from duologue.sources import transport
from duologue.sources.tables import UNLIMITED_FILE_AGE

# Where objects are fetched from: a store, or the base location that their paths are relative to.
Source = DataFrame | str

_LISTING_SCHEMA = (
    "path string, is_folder boolean, size_bytes bigint, modified_us bigint"
)
_ENTRIES_PER_PASS = 2000


class ListingNotSupportedError(ValueError):
    """A job needs to list a store that only supports requests for known paths."""


def list_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list a directory as an addressed store, which is empty if it does not exist.

    Listing runs on the executors, and pending subdirectories are repartitioned after each pass.
    Unlike Spark's file index, this includes empty and hidden files, and no single node holds the
    full listing. Only uncommitted job output is excluded.
    """
    root = qualify_path(spark, root)
    dirs_df = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    file_dfs = []
    while True:
        listing_df = materialize_as_table(
            flat_map_rows(dirs_df, partial(_list_folder, root=root), _LISTING_SCHEMA)
        )
        file_dfs.append(listing_df.filter("NOT is_folder"))
        subdirs_df = listing_df.filter("is_folder").select("path")
        if subdirs_df.isEmpty():
            break
        dirs_df = spread(subdirs_df, "path")
    modified_at = timestamp_micros("modified_us")
    files_df = reduce(DataFrame.union, file_dfs).select(
        "path",
        "size_bytes",
        modified_at.alias("modified_at"),
        modified_at.alias("published_at"),
    )
    return with_uri(files_df, root)


def stream_file_tree(
    spark: SparkSession, root: str, pattern: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Stream a directory as an addressed store. Files must be moved into it atomically."""
    root = qualify_path(spark, root)
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .options(maxFilesPerTrigger=max_files_per_batch, maxFileAge=UNLIMITED_FILE_AGE)
        .load(root)
    )
    relative_path = regexp_replace(
        "path", f"^[^/]*(//[^/]*)?{re.escape(get_path(root))}/", ""
    )
    timestamp_cols = (
        col("modificationTime").alias(name) for name in ("modified_at", "published_at")
    )
    return with_uri(
        files_df.select(
            relative_path.alias("path"),
            col("length").alias("size_bytes"),
            *timestamp_cols,
        ),
        root,
    )


def with_uri(paths_df: DataFrame, base_uri: str) -> DataFrame:
    """Add a ``uri`` for each ``path`` under ``base_uri``, without checking that it exists."""
    return paths_df.withColumn(
        "uri", concat(lit(qualify_path(paths_df.sparkSession, base_uri) + "/"), "path")
    )


def probe_paths(paths_df: DataFrame, base_uri: str) -> DataFrame:
    """Ask ``base`` for each path's status and size: a store for servers that cannot be listed."""
    uris_df = with_uri(spread(paths_df.select("path").distinct(), "path"), base_uri)
    schema = "path string, http_status int, size_bytes bigint, published_at timestamp, uri string"
    return flat_map_rows(uris_df, _probe_file, schema)


def open_source(spark: SparkSession, location: str) -> Source:
    """Return a packed store if the location ends in ``.parquet``, otherwise a base location."""
    location = qualify_path(spark, location)
    # Fail fast: a mistyped source would look like a store in which every object is missing.
    if not is_http_url(location) and not exists(location):
        raise FileNotFoundError(f"There is nothing at {location}")
    return spark.read.parquet(location) if location.endswith(".parquet") else location


def open_store(
    spark: SparkSession, location: str, expected_df: DataFrame | None = None
) -> DataFrame:
    """Read a packed store, list a directory, or probe a web server for ``expected_df``'s paths."""
    source = open_source(spark, location)
    if not isinstance(source, str):
        return source
    if not is_http_url(source):
        return list_file_tree(spark, source)
    if expected_df is None:
        raise ListingNotSupportedError(
            f"{location} cannot be listed, so the paths to look for must be given"
        )
    return materialize_as_table(probe_paths(expected_df, source))


def is_packed(store: DataFrame) -> bool:
    """Return whether the store holds file contents inline."""
    return "content" in store.columns


def body(store: DataFrame) -> Column:
    """Return the column with each file's content or URI, aliased as ``body``."""
    return col("content" if is_packed(store) else "uri").alias("body")


def status(store: DataFrame) -> Column:
    """Return each file's HTTP status. Listed files are assumed to exist and get 200."""
    return col("http_status") if "http_status" in store.columns else lit(200)


def is_served(store: DataFrame) -> Column:
    """Return a predicate for files with status 200 and a non-null body."""
    return status(store).eqNullSafe(200) & body(store).isNotNull()


def select_bodies(store: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``columns`` and ``body`` for a Python stage. Packed stores are not shuffled."""
    df = store if is_packed(store) else spread(store, "uri")
    return df.select(*columns, body(store))


def load_contents(store: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and ``content``, loading it if needed. Intended for small text files."""
    if is_packed(store):
        return store.select(*columns, "content")
    schema = store.select(*columns).schema.toNullable().toDDL()
    return flat_map_rows(
        select_bodies(store, *columns), _load_content, f"{schema}, content binary"
    )


def compute_checksums(store: DataFrame) -> DataFrame:
    """Return each file's ``path`` and ``sha256``, which is null if the content is missing."""
    if is_packed(store):
        return store.selectExpr("path", "sha2(content, 256) AS sha256")
    return flat_map_rows(
        select_bodies(store, "path"), _hash_file, "path string, sha256 string"
    )


def _hash_file(row: Record) -> Iterator[Record]:
    with transport.open_if_exists(row["body"]) as stream:
        yield row | {
            "sha256": stream and hashlib.file_digest(stream, "sha256").hexdigest()
        }


def _list_folder(row: Record, root: str) -> Iterator[Record]:
    """List breadth-first until the entry limit, then yield pending directories for other tasks."""
    filesystem, base_path = resolve(root)
    pending_dirs = deque([row["path"]])
    entry_count = 0
    while pending_dirs and entry_count < _ENTRIES_PER_PASS:
        selector = fs.FileSelector(
            f"{base_path}/{pending_dirs.popleft()}".rstrip("/"), allow_not_found=True
        )
        entries = filesystem.get_file_info(selector)
        if is_uncommitted({entry.base_name for entry in entries}):
            continue
        for entry in entries:
            path, entry_count = entry.path[len(base_path) + 1 :], entry_count + 1
            is_committed = not entry.base_name.startswith(STAGING_PREFIX)
            if entry.is_file and entry.base_name not in (STARTED, MANIFEST):
                metadata = {
                    "size_bytes": entry.size,
                    "modified_us": entry.mtime_ns // 1000,
                }
                yield {"path": path, "is_folder": False, **metadata}
            elif entry.type == fs.FileType.Directory and is_committed:
                pending_dirs.append(path)
    yield from ({"path": path, "is_folder": True} for path in pending_dirs)


def _probe_file(row: Record) -> Iterator[Record]:
    http_status, size_bytes = transport.probe(row["uri"])
    yield {**row, "http_status": http_status, "size_bytes": size_bytes}


def _load_content(row: Record) -> Iterator[Record]:
    try:
        yield {**row, "content": transport.read_body(row.pop("body"))}
    except transport.ObjectMissing:
        yield row
