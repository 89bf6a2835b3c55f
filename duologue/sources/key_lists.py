"""Parallel reader for JSON files that each contain a single array of keys."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from os.path import commonprefix
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from duologue.codecs.documents import as_text
from duologue.common.tasks import Record, flat_map_rows
from duologue.common.workspace import qualify_path
from duologue.sources.ranges import (
    Dialect,
    MetadataError,
    read_range,
    split_record_ranges,
)
from duologue.sources.text_files import find_text_files

_STRING = re.compile(rb'"([^"\\]*+(?:\\.?[^"\\]*+)*+)("?)', re.DOTALL)
_DIALECT = Dialect(b",", _STRING, blank=b"[] \t\r\n")
_SCOPE_FOLDER = re.compile(r"/(label|split)=([^/]*)(?=/)")
_PAGE_KEYS = 4096


def read_key_lists(spark: SparkSession, location: str) -> DataFrame:
    """Read a file or directory into pages with ``list_file``, ``first_key_pos`` and ``key_list``.

    Each row holds at most ``_PAGE_KEYS`` keys. Hive-style partition directories such as
    ``label=naturalistic/split=test`` populate the ``label`` and ``split`` columns. Numbers and
    booleans are converted to strings, and nulls are preserved. A file that is not a single flat
    array fails the job. Glob patterns and compressed files are supported.
    """
    location = qualify_path(spark, location)
    ranges = split_record_ranges(
        spark, find_text_files(spark, location, recursive=True), _DIALECT
    )

    def read_pages(entry: Record) -> Iterator[Record]:
        base_path_end = commonprefix([f"{location}/", entry["uri"]]).rfind("/")
        keys = _parse_range(entry)
        partition_values = _SCOPE_FOLDER.findall(entry["uri"], base_path_end)
        for offset in range(0, len(keys), _PAGE_KEYS):
            yield {name: unquote(value) for name, value in partition_values} | {
                "list_file": entry["uri"],
                "first_key_pos": entry["first_record"] + offset,
                "key_list": keys[offset : offset + _PAGE_KEYS],
            }

    page_schema = "list_file string, first_key_pos bigint, key_list array<string>"
    return flat_map_rows(
        ranges, read_pages, f"{page_schema}, label string, split string"
    )


def _parse_range(entry: Record) -> list[str | None]:
    """Parse the array items in a byte range, adding any enclosing brackets that fall outside it."""
    text = ("[" if entry["start"] else "") + read_range(entry).decode()
    array_json = text if entry["is_last"] else text.removesuffix(",") + "]"
    try:
        items = json.loads(
            array_json, parse_int=str, parse_float=str, parse_constant=list
        )
    except (ValueError, RecursionError):
        items = None
    if not isinstance(items, list) or any(
        isinstance(item, (list, dict)) for item in items
    ):
        raise MetadataError(f"{entry['uri']} is not a JSON array of keys")
    string_items = (
        json.dumps(item) if isinstance(item, bool) else item for item in items
    )
    return [item and as_text(item) for item in string_items]
