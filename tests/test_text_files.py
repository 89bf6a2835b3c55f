"""Tests for reading CSV files and key lists, whole and split into byte ranges.

All inputs are synthetic, and some are deliberately malformed.
"""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import json
import lzma
import random
from functools import partial
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import size, spark_partition_id

from duologue.cli import main
from duologue.common.filesystem import get_path
from duologue.common.staging import write_file_atomic
from duologue.common.workspace import scratch_scope, get_checkpoint_dir
from duologue.operators.requests import explode_request_keys
from duologue.plans.imports import read_imported
from duologue.sources import csv_files, key_lists, metadata, ranges
from tests.support.compare import collect_sorted_tuples
from tests.support.corpus import write_tree
from tests.support.web import BASE_URL

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=400
)
CSV_TOKENS = st.sampled_from(["a", "é", " ", ",", ",", '"', '"', '""', "\n", "\r\n"])
COMPRESSORS = {
    "gz": gzip.compress,
    "bz2": bz2.compress,
    "xz": lzma.compress,
    "zst": partial(pa.compress, codec="zstd", asbytes=True),
}


def _compute_record_ranges(
    content: bytes, dialect: ranges.Dialect, step: int
) -> list[dict]:
    """Split content every `step` bytes and resolve the splits to record ranges, without Spark."""
    write_file_atomic(uri := "mock://bucket/text", content)
    file = {"uri": uri, "body": uri}
    splits = (
        file | {"start": offset, "end": offset + step}
        for offset in range(0, len(content) or 1, step)
    )
    summaries = [
        row for split in splits for row in ranges._summarize_range(split, dialect)
    ]
    record_ranges, _ = ranges._resolve_file_ranges(uri, summaries)
    return [
        entry | file | {"earlier_files": 0, "earlier_records": 0}
        for entry in record_ranges
    ]


@hypothesis_settings
@given(st.lists(CSV_TOKENS, max_size=40).map("".join), st.integers(1, 12))
def test_csv_records_match_stdlib_parser_for_any_split_size(text, step):
    header, text = [""] * 50, "," * 49 + "\n" + text
    *_, last_record = csv.reader(io.StringIO(f"{text}\nend", newline=""))
    if last_record != ["end"]:
        with pytest.raises(ranges.MetadataError, match="ends inside quotes"):
            _compute_record_ranges(text.encode(), csv_files._DIALECT, step)
        return
    record_ranges = _compute_record_ranges(
        text.encode("utf-8-sig"), csv_files._DIALECT, step
    )
    batches = csv_files._read_records(
        [pa.RecordBatch.from_pylist(record_ranges)], header
    )
    records = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    _, *expected = filter(None, csv.reader(io.StringIO(text, newline="")))
    assert records == list(enumerate(expected))


@hypothesis_settings
@given(
    st.lists(st.none() | st.text('a,[]"\\\né')),
    st.sampled_from([None, 1]),
    st.integers(1, 9),
)
def test_key_order_is_preserved_for_any_split_size(keys, indent, step):
    content = json.dumps(keys, indent=indent, ensure_ascii=False).encode()
    parsed_keys = []
    for entry in _compute_record_ranges(content, key_lists._DIALECT, step):
        assert entry["first_record"] == len(parsed_keys)
        parsed_keys += key_lists._parse_range(entry)
    assert parsed_keys == keys


@pytest.mark.parametrize("step", [1, 3, 100])
@pytest.mark.parametrize(
    "text",
    [
        "",
        '"a"',
        '["a",]',
        '["a",,"b"]',
        '[,"a"]',
        '["a","b"',
        '["a"],["b"]',
        '[["a","b"]]',
    ],
)
def test_malformed_key_list_is_rejected_for_any_split_size(text, step):
    with pytest.raises(ranges.MetadataError, match="not a JSON array"):
        list(
            map(
                key_lists._parse_range,
                _compute_record_ranges(text.encode(), key_lists._DIALECT, step),
            )
        )


@pytest.mark.parametrize("header", [",a,,b", "a,a,a", "a,a,a.1,b", "x,Unnamed: 2,,x"])
def test_column_name_deduplication_matches_pandas(header):
    expected = pd.read_csv(io.StringIO(header)).columns.tolist()
    assert csv_files.deduplicate_column_names(header.split(",")) == expected


def test_multiline_csv_is_read_in_parallel(spark, tmp_path, configure):
    rng = random.Random(0)
    notes = [
        "".join(rng.choices('a,"\n\ré', k=3000 if n == 70 else 9)) for n in range(400)
    ]
    quoted = ('"' + note.replace('"', '""') + '"' for note in notes)
    line_endings = "\n", "\r\n", "\n\n"
    lines = (
        f"{n:04d},{note}{rng.choice(line_endings)}" for n, note in enumerate(quoted)
    )
    files = {
        "a.csv": f"id,Id\r\n{''.join(lines)}".encode(),
        "b.csv": b"",
        "c.csv": b"id,Id\nlast,",
    }
    configure({ranges.RANGE_SETTING: 500})
    scan = csv_files.scan_csv(
        spark, write_tree(tmp_path, files | {"_SUCCESS": b"\xff"})
    )
    rows = (
        scan.table("record_pos", spark_partition_id()).orderBy("record_pos").collect()
    )
    expected = [
        *((f"{n:04d}", note, n) for n, note in enumerate(notes)),
        ("last", None, 400),
    ]
    assert [row[:3] for row in rows] == expected and len({row[3] for row in rows}) > 4
    assert scan.column_names == ["id", "Id.1"]


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (b"\n\r\n", "is empty"),
        (b'a\n"b\nc', "inside quotes .* record 2"),
        (b"a\n\xe9", "byte 2"),
    ],
)
def test_invalid_csv_is_rejected_before_any_table_is_written(
    spark, tmp_path, content, message
):
    write_tree(tmp_path, {"good.csv": b"a\n1", "bad.csv": content})
    with pytest.raises(ranges.MetadataError, match=message):
        csv_files.scan_csv(spark, tmp_path / "bad.csv")
    files = f"{tmp_path}/good.csv {tmp_path}/bad.csv"
    assert main(f"import-csv --files {files} --output {tmp_path}/tables".split()) == 1
    assert not (tmp_path / "tables").exists()


@pytest.mark.parametrize(
    ("second", "message"),
    [(b"b,a\n", "another header"), (b"a,b\n1,2,\n1,2,3", "Record 3 of")],
)
def test_header_mismatch_or_extra_value_raises(spark, tmp_path, second, message):
    folder = write_tree(tmp_path, {"1.csv": b"a,b\n1,2\n", "2.csv": second})
    with pytest.raises(PySparkException, match=message):
        metadata.read_text_csv(spark, folder).collect()


@pytest.mark.parametrize("has_ranges", [True, False])
def test_remote_csv_is_read_with_range_requests_when_supported(
    spark, website, configure, has_ranges
):
    website.publish({"a.csv": b"note\n" + b'"two\nlines"\r\n' * 20}, ranges=has_ranges)
    configure({ranges.RANGE_SETTING: 64})
    records = csv_files.scan_csv(spark, f"{BASE_URL}/a.csv").records
    assert collect_sorted_tuples(records, "*") == [
        (n, ["two\nlines"]) for n in range(20)
    ]
    task_request_count = sum(
        request["task"] is not None for request in website.requests()
    )
    assert task_request_count > 4 if has_ranges else task_request_count == 1


def test_compressed_files_are_split_and_temp_files_are_removed(
    spark, tmp_path, configure
):
    def make_csv_rows(codec: str) -> bytes:
        return "".join(f'{codec},"two\nlines {n}"\r\n' for n in range(30)).encode()

    # Each file has two concatenated streams, as produced by appending to a compressed file.
    files = {
        f"{k}.csv.{k}": compress(b"a,b\n") + compress(make_csv_rows(k))
        for k, compress in COMPRESSORS.items()
    }
    folder = write_tree(
        tmp_path, files | {"plain.csv": b"a,b\n" + make_csv_rows("plain")}
    )
    configure({ranges.RANGE_SETTING: 100})
    scratch_dir = Path(get_path(get_checkpoint_dir(spark)))
    initial_paths = set(scratch_dir.glob("texts-*"))
    with scratch_scope():
        table = csv_files.scan_csv(spark, folder).table(
            "record_pos", spark_partition_id()
        )
        rows = table.orderBy("record_pos").collect()
        assert set(scratch_dir.glob("texts-*")) > initial_paths
    codecs = sorted([*COMPRESSORS, "plain"])
    assert [row[:2] for row in rows] == [
        (k, f"two\nlines {n}") for k in codecs for n in range(30)
    ]
    assert len({row[3] for row in rows if row.a == "gz"}) > 1
    assert set(scratch_dir.glob("texts-*")) == initial_paths


@pytest.mark.parametrize("kind", COMPRESSORS)
def test_truncated_or_misnamed_compressed_file_raises_with_filename(
    spark, tmp_path, kind
):
    text = b"a\n" + b"1\n" * 500
    for name, content in {"cut": COMPRESSORS[kind](text)[:-3], "plain": text}.items():
        write_tree(tmp_path, {f"{name}.csv.{kind}": content})
        with pytest.raises(
            ranges.MetadataError, match=f"Cannot read .*{name}.csv.{kind}"
        ):
            csv_files.scan_csv(spark, tmp_path / f"{name}.csv.{kind}")


def test_glob_is_expanded_unless_literal_path_exists(spark, tmp_path):
    names = (
        "1/a.csv",
        "1/_b.csv",
        "1/c.txt",
        "2/d.csv",
        "2/deep/e.csv",
        "3",
        "[12]/f.csv",
    )
    write_tree(tmp_path, {name: f"name\n{name}".encode() for name in names})

    def read_matching_names(pattern: str) -> list[str]:
        table = metadata.read_text_csv(spark, tmp_path / pattern)
        return [name for (name,) in collect_sorted_tuples(table, "*")]

    assert read_matching_names("?/*.csv") == ["1/a.csv", "2/d.csv"]
    assert read_matching_names("*/deep") == ["2/deep/e.csv"]
    assert read_matching_names("[12]/*.csv") == ["[12]/f.csv"]
    with pytest.raises(ranges.MetadataError, match="no such file"):
        read_matching_names("*/*.tsv")


def test_compressed_key_lists_get_partition_values_from_path(spark, tmp_path):
    files = {
        "label=a/split=b/k.json.gz": gzip.compress(b'["V0_S1"]'),
        "label=a/notes.txt": b"?",
    }
    pages = key_lists.read_key_lists(
        spark, f"{write_tree(tmp_path, files)}/label=*/*/*.gz"
    )
    assert collect_sorted_tuples(pages, "label", "split", "key_list") == [
        ("a", "b", ["V0_S1"])
    ]


def test_import_preserves_values_and_order_and_overwrites_on_rerun(spark, tmp_path):
    for content in (b"old\n1", b',record_pos,`a.b`\r\n007, NA,NA\n\n"",z,"1\r\n2"\r\n'):
        write_tree(tmp_path, {"notes.csv": content})
        assert (
            main(f"import-csv --files {tmp_path}/notes.csv --output {tmp_path}".split())
            == 0
        )
    table = read_imported(spark, tmp_path, "notes")
    assert table.columns == ["Unnamed: 0", "record_pos", "`a.b`", "record_pos.1"]
    assert collect_sorted_tuples(table, "*") == [
        (None, "z", "1\r\n2", 1),
        ("007", " NA", None, 0),
    ]


def test_large_key_list_is_read_in_parallel_with_bounded_row_size(
    spark, tmp_path, configure
):
    keys = [None if n % 1000 == 7 else f'V0_S{n},"]' for n in range(30_000)]
    root = write_tree(tmp_path, {"keys.json": json.dumps([*keys, 7.50, True]).encode()})
    configure({ranges.RANGE_SETTING: 90_000})
    requests = metadata.read_requests(spark, root, "session")
    sizes, partition_ids = zip(
        *requests.select(size("key_list"), spark_partition_id()).collect()
    )
    assert max(sizes) == 4096 and len(set(partition_ids)) > 2
    expected = list(enumerate([*keys, "7.5", "true"]))
    assert (
        collect_sorted_tuples(explode_request_keys(requests), "key_pos", "key_text")
        == expected
    )
