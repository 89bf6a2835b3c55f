"""Test WARC archives using synthetic pages and URLs, including a deliberately truncated archive."""

from __future__ import annotations

import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark import TaskContext

from duologue.llm import queries, warc
from tests.llm.support import (
    LONG_TEXT,
    make_df,
    run_sql,
    table_folder,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.plain import group

PAGE_SCHEMA = "page_id bigint, url string, html string"


def _reference_records(pages: list[dict]):
    for payload, duplicates in group(
        pages, lambda page: (page["html"] or "").encode()
    ).items():
        max_page_id = max(page["page_id"] for page in duplicates)
        for page in duplicates:
            is_revisit = len(payload) >= 1000 and page["page_id"] != max_page_id
            yield {
                "page_id": page["page_id"],
                "payload_bytes": len(payload),
                "payload_digest": hashlib.sha1(payload).hexdigest(),
                "record_type": "revisit" if is_revisit else "response",
                "refers_to": max_page_id if is_revisit else None,
            }


def test_archived_pages_query_matches_sql_and_brute_force(spark):
    rows = collect_dicts(queries.archived_pages(spark, table_folder()))
    assert_same_rows(rows, run_sql(queries.ARCHIVED_PAGES_SQL, table_folder()))
    assert_same_rows(rows, list(_reference_records(read_table_rows("pages"))))


def test_edge_case_pages_and_revisits_round_trip(spark, tmp_path, as_if_large):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [
        (1, None, None, None),
        (2, "http://a.invalid/\r\nWARC-Type: revisit", "", None),
        (
            3,
            "http://a.invalid/é",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0",
            None,
        ),
        (4, "http://a.invalid/long", LONG_TEXT, None),
        *((page_id, "http://a.invalid/small", small_html, None) for page_id in (5, 6)),
        *(
            (page_id, "http://a.invalid/copy", large_html, 9)
            for page_id in (None, 7, 7)
        ),
        (9, "http://a.invalid/original", large_html, None),
    ]
    archives = warc.write_archives(
        with_conflicting_columns(make_df(spark, pages, PAGE_SCHEMA)), tmp_path
    )
    expected = [
        {
            "page_id": page_id,
            "payload_bytes": len(payload := (html or "").encode()),
            "payload_digest": hashlib.sha1(payload).hexdigest(),
            "record_type": "revisit" if original else "response",
            "refers_to": original,
            "payload": None if original else payload,
        }
        for page_id, _, html, original in pages
    ]
    assert_same_rows(collect_dicts(warc.read_archives(archives).drop("url")), expected)

    streams = (io.BytesIO(path.read_bytes()) for path in tmp_path.iterdir())
    headers = [fields for stream in streams for fields, _ in warc.read_records(stream)]
    (original,) = (fields for fields in headers if fields.get("warc-page-id") == "9")
    references = {
        fields["warc-refers-to"] for fields in headers if "warc-profile" in fields
    }
    assert references == {original["warc-record-id"]}


def test_each_record_is_independent_zstd_frame_using_embedded_dictionary(
    spark, tmp_path
):
    pages = queries.read_table(spark, table_folder(), "pages")
    timestamp = datetime(2025, 1, 2, 12, tzinfo=UTC)
    archives = warc.write_archives(
        pages, tmp_path, timestamp, archive_bytes=100_000
    ).collect()
    assert (
        len(archives) > 1
        and sum(archive.records for archive in archives) == pages.count()
    )

    content = (tmp_path / archives[0].path).read_bytes()
    magic, dict_size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + dict_size])
    )
    assert magic == 0x184D2A5D and dictionary.dict_id()
    remaining, records = content[8 + dict_size :], []
    while remaining:
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(records) == archives[0].records + 1 and b"warcinfo" in records[0]
    assert all(
        r.startswith(b"WARC/1.1\r\n") and b"2025-01-02T12:00:00Z" in r for r in records
    )
    assert len(content) - dict_size < 0.8 * sum(
        len(zstandard.compress(record)) for record in records
    )

    for missing_bytes in (1, 10, 200):
        with pytest.raises(ValueError, match="cut"):
            list(warc.read_records(io.BytesIO(content[:-missing_bytes])))


def test_task_retry_does_not_lose_or_duplicate_records(spark, tmp_path, monkeypatch):
    def fail_first_attempt(pages, **options):
        # This runs in a Python worker, where the warc module is not patched.
        for archive in warc._write_task(pages, **options):
            if TaskContext.get().attemptNumber() == 0 and archive["path"].endswith(
                "001.warc.zst"
            ):
                raise OSError("made-up loss of an executor")
            yield archive

    pages = make_df(
        spark, [(n, "http://a.invalid", str(n)) for n in range(12)], PAGE_SCHEMA
    )
    monkeypatch.setattr(warc, "_write_task", fail_first_attempt)
    archives = warc.write_archives(pages, tmp_path, archive_bytes=1)
    assert sorted(
        row.page_id for row in warc.read_archives(archives).collect()
    ) == list(range(12))
    assert len(list(tmp_path.glob("*.warc.zst"))) == 12


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives = warc.write_archives(make_df(spark, [], PAGE_SCHEMA), tmp_path)
    assert warc.read_archives(archives).count() == 0 and not list(tmp_path.iterdir())


def test_single_page_round_trips(spark, tmp_path):
    archives = warc.write_archives(
        make_df(spark, [(1, "", "<p>")], PAGE_SCHEMA), tmp_path
    )
    (record,) = warc.read_archives(archives).collect()
    assert (record.url, record.payload) == ("about:blank", b"<p>")
