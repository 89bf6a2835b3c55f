"""Read and write web pages as WARC 1.1 archives, compressed with a Zstandard dictionary.

An archive (``.warc.zst``) begins with a skippable frame that holds the dictionary, followed by one
frame per record. Records can be read independently, while shared markup is stored only once.

Pages have an integer ``page_id``, a ``url`` and ``html``; other columns are ignored. Null html
becomes an empty payload, a null url becomes ``about:blank``, and a null id stays null and sorts
first. Every row produces a record, including duplicates. Empty input produces no archives.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, substring, xxhash64

from duologue.common.filesystem import resolve
from duologue.common.joins import join_skewed_groups
from duologue.common.staging import Staging
from duologue.common.tasks import Record, flat_map_rows, map_partitions, spread
from duologue.common.workspace import materialize_as_table, qualify_path

MIN_REVISIT_BYTES = 1000
RECORD_COLUMNS = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
    "refers_to bigint, url string"
)

# Defined by the WARC 1.1 specification, its Zstandard extension and the Zstandard format.
_VERSION = b"WARC/1.1\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_FRAME = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")
_BLANK_LINE = b"\r\n\r\n"

_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_DICTIONARY_BYTES = 110 << 10
_SAMPLE_BYTES = 16 << 10
_READ_BYTES = 256 << 10


def write_archives(
    pages: DataFrame,
    target: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    dictionary_records: int = 2000,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per page under ``target``; return each archive's ``path`` and ``records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id``
    is stored as a response and the others as revisits of it. The dictionary is trained on the first
    16 KiB of at most ``dictionary_records`` records. An archive is closed once it reaches
    ``archive_bytes`` and published with a single rename. Use the returned manifest, not a directory
    listing, to identify the valid archives.
    """
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr("page_id", "url", "binary(coalesce(html, '')) AS payload")
    pages = pages.selectExpr("*", "length(payload) AS size", "sha1(payload) AS digest")
    write_partition = partial(
        _write_task,
        root=qualify_path(pages.sparkSession, target),
        prefix=uuid.uuid4().hex[:12],
        dictionary=_build_dictionary(pages, date, dictionary_records),
        date=date,
        limit=archive_bytes,
    )
    records = _mark_revisits(pages, min_revisit_bytes)
    return materialize_as_table(
        map_partitions(records, write_partition, "path string, records bigint")
    )


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Return one row per response or revisit record in the archives listed in ``path``.

    Size and SHA-1 describe the full payload. They are computed for a response and read from the
    headers for a revisit, whose ``payload`` is null. Archives are streamed one record at a time,
    and a corrupt archive raises an error.
    """

    def read_archive(archive: Record) -> Iterator[Record]:
        filesystem, path = resolve(archive["path"])
        with filesystem.open_input_file(path) as stream:
            for fields, block in read_records(stream):
                if fields["warc-type"] in ("response", "revisit"):
                    yield _describe_record(fields, block, payloads)

    schema = RECORD_COLUMNS + (", payload binary" if payloads else "")
    return flat_map_rows(spread(archives.select("path").dropna()), read_archive, schema)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (names lowercased) and content block of each record in an archive."""
    magic, size = _FRAME_HEADER.unpack(
        stream.read(_FRAME_HEADER.size).ljust(_FRAME_HEADER.size)
    )
    dictionary = b""
    if magic != _DICTIONARY_FRAME:
        stream.seek(0)
    elif (dictionary := stream.read(size)).startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    buffer = b""
    for content in _frames(stream, decompressor):
        buffer += content
        while (header_end := buffer.find(_BLANK_LINE)) >= 0:
            fields = _parse_fields(buffer[:header_end])
            start = header_end + len(_BLANK_LINE)
            end = start + int(fields["content-length"])
            if not buffer.startswith(_BLANK_LINE, end):
                break
            yield fields, buffer[start:end]
            buffer = buffer[end + len(_BLANK_LINE) :]
    if buffer:
        raise ValueError("A WARC record is cut or malformed")


def _frames(
    stream: BinaryIO, decompressor: zstandard.ZstdDecompressor
) -> Iterator[bytes]:
    """Yield each decompressed frame. Unlike a stream reader, detect a truncated final frame."""
    unused = b""
    while unused := unused or stream.read(_READ_BYTES):
        frame = decompressor.decompressobj()
        parts = [frame.decompress(unused)]
        while not frame.eof:
            if not (chunk := stream.read(_READ_BYTES)):
                raise ValueError("The archive is cut within a frame")
            parts.append(frame.decompress(chunk))
        unused = frame.unused_data
        yield b"".join(parts)


def _mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Replace each duplicate payload with a reference to its ``original`` page.

    Only pages that may be duplicates are shuffled.
    """
    # The WARC digest is SHA-1, which is open to collision attacks, so deduplicate on SHA-256.
    pages = pages.withColumn("content_key", expr("unhex(sha2(payload, 256))"))
    duplicates = (
        pages.filter(col("size") >= min_bytes)
        .groupBy("content_key")
        .agg(expr("max(struct(page_id, url)) AS original"), expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    joined = join_skewed_groups(
        pages, duplicates, ["content_key"], "copies", "page_id", sparse=True
    )
    is_revisit = "original IS NOT NULL AND NOT page_id <=> original.page_id"
    return joined.selectExpr(
        "page_id",
        "url",
        "size",
        "digest",
        f"if({is_revisit}, NULL, payload) AS payload",
        f"if({is_revisit}, original, NULL) AS original",
    )


def _build_dictionary(pages: DataFrame, date: str, records: int) -> bytes:
    sample_modulus = max(pages.count() // records, 1)
    sample = pages.filter(pmod(xxhash64("page_id"), lit(sample_modulus)) == 0)
    sample = sample.withColumn("payload", substring("payload", 1, _SAMPLE_BYTES))
    examples = [
        _page_record(page, date) for page in sample.limit(records).toArrow().to_pylist()
    ]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, examples, k=512, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few records to train on, so fall back to using them as a raw content dictionary.
        return b"".join(examples)[:_DICTIONARY_BYTES]


def _write_task(
    pages: Iterator[Record],
    root: str,
    prefix: str,
    dictionary: bytes,
    date: str,
    limit: int,
) -> Iterator[Record]:
    compress = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    ).compress
    compressed_dict = zstandard.compress(dictionary)
    with Staging(root) as staging:
        for file_index, first_page in enumerate(pages):
            name = f"{prefix}-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.zst"
            with staging.create(name) as stream:
                stream.write(
                    _FRAME_HEADER.pack(_DICTIONARY_FRAME, len(compressed_dict))
                    + compressed_dict
                )
                stream.write(compress(_info_record(name, date)))
                for record_count, page in enumerate(chain([first_page], pages), 1):
                    stream.write(compress(_page_record(page, date)))
                    if stream.tell() >= limit:
                        break
            staging.publish()
            yield {"path": f"{root}/{name}", "records": record_count}


def _info_record(name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: duologue\r\nformat: WARC File Format 1.1\r\n"
    )


def _page_record(page: Record, date: str) -> bytes:
    original = page.get("original")
    digest = page["digest"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    return _serialize_record(
        fields,
        b"HTTP/1.1 200 OK\r\n"
        + _serialize_header(http_headers)
        + (page["payload"] or b""),
    )


def _describe_record(
    fields: Mapping[str, str], block: bytes, with_payload: bool
) -> Record:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    if fields["warc-type"] == "response":
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    else:
        size = _get_int_field(_parse_fields(http_headers), "content-length")
        digest = base64.b32decode(
            fields["warc-payload-digest"].removeprefix("sha1:")
        ).hex()
        payload = None
    return {
        "page_id": _get_int_field(fields, "warc-page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": _get_int_field(fields, "warc-refers-to-page-id"),
        "url": fields.get("warc-target-uri"),
        "payload": payload if with_payload else None,
    }


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        _VERSION
        + _serialize_header({**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _serialize_header(fields: Mapping[str, object]) -> bytes:
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return "".join([*lines, "\r\n"]).encode()


def _parse_fields(header: bytes) -> dict[str, str]:
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in pairs}


def _get_int_field(fields: Mapping[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, _URL_PUNCTUATION) if url else "about:blank"
