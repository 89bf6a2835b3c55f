"""Parallel reader for hand-edited and tool-exported CSV files.

A record ends at an unquoted LF, and one preceding CR is dropped, so line endings may be mixed.
A quote starts a quoted value only at the start of a cell; elsewhere it is a literal character.
Quoted bytes are preserved, except that doubled quotes are unescaped. Empty lines are skipped.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from duologue.common.workspace import qualify_path
from duologue.sources import transport
from duologue.sources.ranges import (
    Dialect,
    MetadataError,
    read_range,
    split_record_ranges,
)
from duologue.sources.text_files import find_text_files

UNNAMED_PREFIX = "Unnamed: "

_DIALECT = Dialect(
    b"\n", re.compile(rb'"(?<![^,\n]")([^"]*+(?:""[^"]*+)*+)("?)'), blank=b"\r"
)

# Sentinel bytes that never occur in UTF-8, so they can mark the structure after unquoting.
_RECORD_END = b"\xff"
_CELL_END = b"\xfe"
_WAS_QUOTED = b"\xfd"
_DELIMITER_TRANSLATION = bytes.maketrans(b"\n,", _RECORD_END + _CELL_END)


class CsvScan(NamedTuple):
    """Parsed CSV: ``column_names`` and a row per record with 0-based ``record_pos`` and ``cells``."""

    column_names: list[str]
    records: DataFrame

    def table(self, *extra_cols: Column | str) -> DataFrame:
        """Select each CSV column as a string (null if empty or missing), then ``extra_cols``."""
        cells = (
            expr(f"nullif(get(cells, {idx}), '')")
            for idx in range(len(self.column_names))
        )
        aliased_cols = (
            cell.alias(name) for cell, name in zip(cells, self.column_names)
        )
        return self.records.select(*aliased_cols, *extra_cols)


def scan_csv(
    spark: SparkSession, location: str, required: Sequence[str] = ()
) -> CsvScan:
    """Read a UTF-8 CSV file with a header, or a directory of such part files in name order.

    The location may be a glob pattern, and files may be compressed; see ``find_text_files``.
    Raises ``MetadataError`` if a file is unreadable or has an unterminated quote, or if the header
    is missing or lacks a ``required`` column. A part file with a mismatched header, or a record
    with a non-empty value beyond the last header column, fails the job that reads the rows.
    """
    location = qualify_path(spark, location)
    files = find_text_files(spark, location)
    ranges = split_record_ranges(spark, files, _DIALECT)
    header = next(
        filter(None, (_read_header(files[uri].body) for uri in sorted(files))), []
    )
    names = deduplicate_column_names(header)
    if missing := [name for name in required if name not in names]:
        raise MetadataError(f"{location} lacks the columns {', '.join(missing)}")
    if not header:
        raise MetadataError(f"{location} is empty")
    schema = "record_pos bigint, cells array<string>"
    return CsvScan(
        names, ranges.mapInArrow(partial(_read_records, header=header), schema)
    )


def deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Replace empty names with ``Unnamed: <position>`` and suffix duplicates ``.1``, ``.2``, etc.

    Names are compared case-insensitively, because that is how Spark resolves columns.
    """
    base_names = [name or f"{UNNAMED_PREFIX}{idx}" for idx, name in enumerate(header)]
    reserved = {name.lower() for name in base_names}
    names = {}
    for name in base_names:
        if name.lower() in names:
            candidates = (f"{name}.{suffix}" for suffix in count(1))
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in {*reserved, *names}
            )
        names[name.lower()] = name
    return list(names.values())


def _split_records(text: bytes) -> list[bytes]:
    parts = _DIALECT.quoted.split(text + b"\n")
    del parts[2::3]
    parts[0::2] = [
        unquoted.replace(b"\r\n", b"\n").translate(_DELIMITER_TRANSLATION)
        for unquoted in parts[0::2]
    ]
    parts[1::2] = [_WAS_QUOTED + quoted.replace(b'""', b'"') for quoted in parts[1::2]]
    records = b"".join(parts).split(_RECORD_END)
    return [
        record.replace(_WAS_QUOTED, b"")
        for record in records
        if record.strip(_DIALECT.blank)
    ]


def _split_cells(records: list[bytes]) -> pa.ListArray:
    return pc.split_pattern(pa.array(records, pa.binary()), _CELL_END).cast(
        pa.list_(pa.string())
    )


def _read_header(uri: str) -> list[str] | None:
    """Return a file's first record, doubling the read buffer until the second record starts."""
    text, records = b"", []
    with transport.open_body(uri) as stream:
        while len(records) < 2 and (block := stream.read(max(len(text), 4096))):
            text += block
            records = _split_records(text.removeprefix(codecs.BOM_UTF8))
    return _split_cells(records[:1])[0].as_py() if records else None


def _read_records(
    batches: Iterator[pa.RecordBatch], header: list[str]
) -> Iterator[pa.RecordBatch]:
    for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
        cells = _split_cells(_split_records(read_range(byte_range)))
        pos_in_file = byte_range["first_record"]
        if len(cells) and not pos_in_file:
            if cells[0].as_py() != header:
                raise MetadataError(
                    f"{byte_range['uri']} has another header than the first part"
                )
            cells, pos_in_file = cells[1:], 1
        for idx in np.flatnonzero(cells.value_lengths().to_numpy() > len(header)):
            if any(cells[idx].as_py()[len(header) :]):
                error_location = (
                    f"Record {pos_in_file + idx + 1} of {byte_range['uri']}"
                )
                raise MetadataError(f"{error_location} has more cells than the header")
        start_pos = (
            byte_range["earlier_records"]
            - byte_range["earlier_files"]
            + pos_in_file
            - 1
        )
        yield pa.record_batch(
            {"record_pos": start_pos + np.arange(len(cells)), "cells": cells}
        )
