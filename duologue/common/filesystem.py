"""Helpers for accessing file systems shared by all executors."""

from __future__ import annotations

import os
import re
from collections.abc import Container
from functools import cache

from pyarrow import fs

# Directories with this prefix hold in-progress writes and are excluded from listings.
STAGING_PREFIX = ".staging-"
# Start and commit markers, written first and last when a directory cannot be committed by rename.
# Listings skip directories that have a start marker but no manifest.
STARTED = ".folder-started"
MANIFEST = ".folder-manifest.json"

_URI_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_HADOOP_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def is_uncommitted(file_names: Container[str]) -> bool:
    """Return whether a directory's file names indicate an in-progress or interrupted write."""
    return STARTED in file_names and MANIFEST not in file_names


def get_scheme(location: str) -> str | None:
    """Return the URI scheme of a location, or None for a plain path."""
    match = _URI_PATTERN.fullmatch(location)
    return match[1].lower() if match else None


def get_path(location: str) -> str:
    """Return the path component of a location, without its scheme and host."""
    match = _URI_PATTERN.fullmatch(location)
    return match[3] or "" if match else location


def is_http_url(location: str) -> bool:
    """Return whether a location is an HTTP(S) URL, which does not support file listing."""
    return get_scheme(location) in ("http", "https")


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to its file system and path. As in Hadoop, the path is not URL-encoded."""
    match = _URI_PATTERN.fullmatch(location)
    if match is None:
        return fs.LocalFileSystem(), os.path.abspath(location)
    scheme, authority, path = match.groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), os.path.abspath(path)
    filesystem, base_path = _connect(_HADOOP_SCHEMES.get(scheme, scheme), authority)
    return filesystem, base_path.rstrip("/") + path.rstrip("/")


def exists(location: str) -> bool:
    """Return whether a file or directory exists at a location."""
    filesystem, path = resolve(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


@cache
def _connect(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{authority}/")
