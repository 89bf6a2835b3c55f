"""Discover text files and give each a URI that supports byte-range reads from any task.

Compressed files, and files on web servers without range requests, are not splittable. One task
streams each such file into the shared directory once, so many tasks can parse the copy in parallel.
"""

from __future__ import annotations

import bz2
import gzip
import io
import lzma
import posixpath
import re
import zlib
from collections.abc import Iterator
from contextlib import nullcontext
from fnmatch import fnmatchcase
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from duologue.common.filesystem import exists, is_http_url, resolve
from duologue.common.staging import Staging
from duologue.common.tasks import Record, get_partition_count, write_rows
from duologue.common.workspace import create_scoped_dir
from duologue.sources import transport
from duologue.sources.ranges import MetadataError, TextFile

_DECOMPRESSORS = {
    ".gz": gzip.open,
    ".bz2": bz2.open,
    ".xz": lzma.open,
    ".zst": partial(pa.CompressedInputStream, compression="zstd"),
}
_READ_ERRORS = (transport.FetchError, OSError, EOFError, lzma.LZMAError, zlib.error)
_WILDCARD = re.compile(r"[*?[]")
_BLOCK_BYTES = 4 << 20


def find_text_files(
    spark: SparkSession, location: str, recursive: bool = False
) -> dict[str, TextFile]:
    """Resolve a file, directory or glob pattern to uncompressed text files, keyed by source URI.

    Names starting with ``.`` or ``_`` are skipped unless given explicitly. A location is treated as
    a glob only if the literal path does not exist. Raises ``MetadataError`` if the location is not
    found, or if a file that must be staged is corrupt or cannot be fetched.
    """
    try:
        sizes = (
            _fetch_http_size(location)
            if is_http_url(location)
            else _list_file_sizes(location, recursive)
        )
    except (OSError, transport.FetchError) as error:
        raise MetadataError(f"Cannot read {location}: {error}") from error
    unsplittable_uris = [
        uri
        for uri, size in sizes.items()
        if size is None or _compression_extension(uri)
    ]
    files = {uri: TextFile(uri, size) for uri, size in sizes.items()}
    return (
        files | _stage_decompressed_copies(spark, unsplittable_uris)
        if unsplittable_uris
        else files
    )


def strip_compression_extension(location: str) -> str:
    """Return the location without its compression extension, if any."""
    return location.removesuffix(_compression_extension(location))


def resolve_stored_location(location: str) -> str:
    """Return a file's location, or that of its compressed variant if only that exists."""
    candidates = (
        []
        if is_http_url(location)
        else [location + suffix for suffix in ("", *_DECOMPRESSORS)]
    )
    return next(filter(exists, candidates), location)


def _compression_extension(location: str) -> str:
    extension = posixpath.splitext(location)[1]
    return extension if extension in _DECOMPRESSORS else ""


def _fetch_http_size(url: str) -> dict[str, int | None]:
    with transport.open_body(url) as stream:
        return {
            url: stream.seek(0, io.SEEK_END) if transport.has_ranges(stream) else None
        }


def _list_file_sizes(location: str, recursive: bool) -> dict[str, int]:
    if not (matches := _expand_glob(location)):
        raise FileNotFoundError("no such file")
    sizes = {}
    for match in matches:
        filesystem, path = resolve(match)
        if (file_info := filesystem.get_file_info(path)).is_file:
            sizes[match] = file_info.size
            continue
        for entry in filesystem.get_file_info(
            fs.FileSelector(path, recursive=recursive)
        ):
            if entry.is_file and not re.search(
                "/[._]", subpath := entry.path[len(path) :]
            ):
                sizes[match + subpath] = entry.size
    return sizes


def _expand_glob(pattern: str) -> list[str]:
    """Expand a glob one path segment at a time, listing only matching parent directories."""
    if exists(pattern):
        return [pattern]
    if not _WILDCARD.search(pattern):
        return []
    parent, _, name_pattern = pattern.rpartition("/")
    matches = []
    for directory in _expand_glob(parent):
        filesystem, path = resolve(directory)
        if not filesystem.get_file_info(path).is_file:
            names = (
                entry.base_name
                for entry in filesystem.get_file_info(fs.FileSelector(path))
            )
            visible_names = (
                name for name in names if name == name_pattern or name[0] not in "._"
            )
            matches += [
                f"{directory}/{name}"
                for name in visible_names
                if fnmatchcase(name, name_pattern)
            ]
    return matches


def _stage_decompressed_copies(
    spark: SparkSession, uris: list[str]
) -> dict[str, TextFile]:
    files_df = spark.createDataFrame(
        pa.table({"uri": uris, "name": list(map(str, range(len(uris))))})
    )
    files_df = files_df.repartition(min(len(uris), get_partition_count(spark)))
    schema = "uri string, body string, size bigint, problem string"
    copies = write_rows(
        files_df, create_scoped_dir(spark, "texts"), _copy_decompressed, schema
    ).collect()
    if problems := [copy.problem for copy in copies if copy.problem]:
        raise MetadataError(min(problems))
    return {copy.uri: TextFile(copy.body, copy.size) for copy in copies}


def _copy_decompressed(file: Record, staging: Staging) -> Iterator[Record]:
    try:
        with staging.create(file["name"]) as output:
            size = sum(map(output.write, _read_decompressed_blocks(file["uri"])))
    except MetadataError as error:
        yield file | {"problem": str(error)}
    else:
        staging.publish()
        yield file | {"body": f"{staging.location}/{file['name']}", "size": size}


def _read_decompressed_blocks(uri: str) -> Iterator[bytes]:
    decompress = _DECOMPRESSORS.get(_compression_extension(uri), nullcontext)
    try:
        with transport.open_body(uri) as raw_stream, decompress(raw_stream) as stream:
            yield from iter(partial(stream.read, _BLOCK_BYTES), b"")
    except _READ_ERRORS as error:
        raise MetadataError(f"Cannot read {uri}: {error}") from error
