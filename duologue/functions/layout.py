"""Column expressions for building archive paths and parsing relative paths."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    left,
    length,
    lit,
    regexp_replace,
    substring_index,
)

from duologue.functions.cells import as_column

# Extensions of the files that make up one recording on local storage.
BUNDLE_EXTENSIONS = ("wav", "mp4", "json", "npz")


def batch_path() -> Column:
    """Build ``<label>/<split>/<batch>`` from a complete catalog row."""
    return expr("format_string('%s/%s/%04d', label, split, batch_idx)")


def folder_path() -> Column:
    """Build ``<label>/<split>/<batch>/<archive>`` from a complete catalog row."""
    return expr(
        "format_string('%s/%s/%04d/%04d', label, split, batch_idx, archive_idx)"
    )


def bundle_path() -> Column:
    """Build ``<folder>/<file_id>``, the prefix shared by an entry's files, aliased ``bundle``."""
    return concat_ws("/", "folder", "file_id").alias("bundle")


def folder_to_shard_path(folder: Column | str) -> Column:
    """Return the path of the tar shard that extracts to the given folder."""
    return concat(folder, lit(".tar"))


def shard_to_folder_path(shard: Column | str) -> Column:
    """Return the path of the folder that the given tar shard extracts to."""
    return regexp_replace(shard, r"\.tar\z", "")


def path_segment(path: Column | str, index: int) -> Column:
    """Return the path segment at a 1-based index (-1 is the last). The segment must exist."""
    return substring_index(
        substring_index(path, "/", index), "/", -1 if index > 0 else 1
    )


def file_name(path: Column | str) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def file_stem(path: Column | str) -> Column:
    """Return the file name up to its first dot."""
    return substring_index(file_name(path), ".", 1)


def directory(path: Column | str) -> Column:
    """Return the parent directory, or an empty string for a top-level path."""
    return _before_last(path, "/")


def extension(path: Column | str) -> Column:
    """Return the text after the last dot. The path must have an extension."""
    return substring_index(path, ".", -1)


def strip_extension(path: Column | str) -> Column:
    """Return the text before the last dot. The path must have an extension."""
    return _before_last(path, ".")


def has_extension(path: Column | str, *extensions: str) -> Column:
    """Check a path for any of the extensions (case-sensitive). Supports predicate pushdown."""
    return reduce(or_, (as_column(path).endswith(f".{ext}") for ext in extensions))


def _before_last(text: Column | str, separator: str) -> Column:
    # Several times faster than a regular expression, which matters on file listings.
    return left(text, length(text) - length(substring_index(text, separator, -1)) - 1)
