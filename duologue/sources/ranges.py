"""Split text files into record-aligned byte ranges, allowing for delimiters inside quotes.

A task that starts in the middle of a file cannot tell whether it is inside quotes. A first pass
therefore summarizes each range for both quote states: the offset of its first record, the number of
records starting in it, and whether it ends inside quotes. A prefix scan over these summaries then
resolves the actual state (Ge et al., SIGMOD 2019). The scan reads only a few numbers per task,
never the text itself.
"""

from __future__ import annotations

import codecs
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from duologue.common.tasks import Record, flat_map_rows, get_partition_count
from duologue.sources import transport

RANGE_SETTING = "spark.duologue.textRangeBytes"
DEFAULT_RANGE_BYTES = 16 << 20

_RANGES_PER_TASK = 8
_RANGE_SCHEMA = pa.schema(
    {"uri": pa.string(), "body": pa.string()}
    | {"start": pa.int64(), "end": pa.int64(), "is_last": pa.bool_()}
    | {
        "first_record": pa.int64(),
        "earlier_files": pa.int64(),
        "earlier_records": pa.int64(),
    }
)


class MetadataError(ValueError):
    """A metadata file is unreadable, malformed or lacks a column."""


class Dialect(NamedTuple):
    """Record syntax: ``delimiter`` ends a record, and records of only ``blank`` bytes are ignored.

    ``quoted`` matches a quoted string, capturing its content and its closing quote, if any.
    """

    delimiter: bytes
    quoted: re.Pattern[bytes]
    blank: bytes


class TextFile(NamedTuple):
    """The URI and size of a file's uncompressed text. The URI supports byte-range reads."""

    body: str
    size: int


def split_record_ranges(
    spark: SparkSession, files: Mapping[str, TextFile], dialect: Dialect
) -> DataFrame:
    """Return record-aligned byte ranges, partitioned across tasks.

    Each row has ``uri``, ``start``, ``end`` and ``is_last``. ``first_record`` counts the records
    before the range in its file. ``earlier_files`` counts the files that have records and whose
    URIs sort before this one, and ``earlier_records`` is their total record count.
    Raises ``MetadataError`` if a file cannot be read, is not UTF-8 or ends inside quotes.
    """
    range_bytes = int(spark.conf.get(RANGE_SETTING, str(DEFAULT_RANGE_BYTES)))
    unaligned_ranges = [
        {"uri": uri, "body": body, "start": start, "end": start + range_bytes}
        for uri, (body, size) in files.items()
        for start in range(0, max(size, 1), range_bytes)
    ]
    case_type = "struct<first: bigint, records: bigint, ends_inside: boolean>"
    schema = f"uri string, start bigint, end bigint, problem string, cases array<{case_type}>"
    summaries_df = flat_map_rows(
        _partition_ranges(spark, unaligned_ranges),
        partial(_summarize_range, dialect=dialect),
        schema,
    )
    sorted_summaries = sorted(
        summaries_df.toArrow().to_pylist(), key=itemgetter("uri", "start")
    )

    ranges = []
    running_totals = {"earlier_files": 0, "earlier_records": 0}
    for uri, file_summaries in groupby(sorted_summaries, itemgetter("uri")):
        file_ranges, record_count = _resolve_file_ranges(uri, file_summaries)
        ranges += [
            entry | running_totals | {"body": files[uri].body} for entry in file_ranges
        ]
        running_totals["earlier_files"] += record_count > 0
        running_totals["earlier_records"] += record_count
    return _partition_ranges(spark, ranges)


def read_range(entry: Record) -> bytes:
    """Read one range from ``split_record_ranges``, stripping any BOM at the start of the file."""
    size = entry["end"] - entry["start"]
    text = transport.read_body(
        transport.slice_body(entry["body"], entry["start"], size)
    )
    return text if entry["start"] else text.removeprefix(codecs.BOM_UTF8)


def _partition_ranges(spark: SparkSession, ranges: list[Record]) -> DataFrame:
    ranges_df = spark.createDataFrame(pa.Table.from_pylist(ranges, _RANGE_SCHEMA))
    # Spark already distributes this few rows across its cores, so skip the shuffle stage.
    if len(ranges) <= spark.sparkContext.defaultParallelism:
        return ranges_df
    num_partitions = max(get_partition_count(spark), len(ranges) // _RANGES_PER_TASK)
    return ranges_df.repartition(min(num_partitions, len(ranges)))


def _summarize_range(entry: Record, dialect: Dialect) -> Iterator[Record]:
    """Align both ends of a range to just after a delimiter and summarize it per quote state."""
    try:
        with transport.open_body(entry["body"]) as stream:
            start, end = (
                _find_next_boundary(stream, entry[key], dialect.delimiter)
                for key in ("start", "end")
            )
        text = read_range(entry | {"start": start, "end": end})
        text.decode()
    except transport.FetchError as error:
        yield entry | {"problem": f"Cannot read {entry['uri']}: {error}"}
    except UnicodeDecodeError as error:
        error_offset = end - len(text) + error.start
        yield entry | {"problem": f"{entry['uri']} is not UTF-8 at byte {error_offset}"}
    else:
        cases = [
            _summarize_for_quote_state(prefix + text, end, bool(prefix), dialect)
            for prefix in (b"", b'"')
        ]
        yield entry | {"end": end, "cases": cases}


def _find_next_boundary(stream: BinaryIO, offset: int, delimiter: bytes) -> int:
    """Return the first position >= ``offset`` that follows a delimiter or is a file boundary."""
    size = stream.seek(0, io.SEEK_END)
    if not 0 < offset < size:
        return min(offset, size)
    stream.seek(offset - 1)
    while block := stream.read(1 << 16):
        if (index := block.find(delimiter)) >= 0:
            return offset + index
        offset += len(block)
    return size


def _summarize_for_quote_state(
    text: bytes, end: int, starts_in_quotes: bool, dialect: Dialect
) -> Record:
    parts = dialect.quoted.split(text)
    ends_in_quotes = len(parts) > 1 and not parts[-2]
    parts[1::3] = [b'"' * (len(content) + 1) for content in parts[1::3]]
    masked_text = b"".join(parts)
    if starts_in_quotes:
        masked_text = masked_text.partition(dialect.delimiter)[2]
    record_count = sum(
        1
        for record in masked_text.split(dialect.delimiter)
        if record.strip(dialect.blank)
    )
    return {
        "first": end - len(masked_text),
        "records": record_count,
        "ends_inside": ends_in_quotes,
    }


def _resolve_file_ranges(
    uri: str, summaries: Iterable[Record]
) -> tuple[list[Record], int]:
    """Return a file's ranges and record count. Only the first range can have no records."""
    ranges = [{"uri": uri, "start": 0, "first_record": 0}]
    record_count = 0
    in_quotes = False
    for summary in summaries:
        if problem := summary.get("problem"):
            raise MetadataError(problem)
        case = summary["cases"][in_quotes]
        if record_count and case["records"]:
            ranges[-1] |= {"end": case["first"], "is_last": False}
            ranges.append(
                {"uri": uri, "start": case["first"], "first_record": record_count}
            )
        ranges[-1] |= {"end": summary["end"], "is_last": True}
        record_count = record_count + case["records"]
        in_quotes = case["ends_inside"]
    if in_quotes:
        raise MetadataError(
            f"{uri} ends inside quotes that were opened in record {record_count}"
        )
    return ranges, record_count
