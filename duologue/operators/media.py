"""Decode a bundle's WAV, MP4, JSON and NPZ files from any type of store."""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duologue.codecs import DecodeError, arrays, documents
from duologue.codecs.resampling import iter_resampled_blocks
from duologue.codecs.wav import WavReader
from duologue.common.joins import with_join_hint
from duologue.common.tasks import Record, flat_map_rows, spread
from duologue.common.workspace import materialize
from duologue.functions import layout
from duologue.sources import stores, transport

RECORDED_RATE = 48_000

# Schema of a decoded bundle. The audio, video, document and data fields hold the payloads;
# audio is mono at the recorded sample rate, and data is row-major and little-endian.
_TENSOR_TYPE = (
    "struct<feature_key: string, dtype: string, shape: array<int>, data: binary>"
)
DECODED_FIELDS = {
    "sample_rate": "int",
    "channels": "int",
    "frames": "bigint",
    "audio": "array<float>",
    "video_bytes": "bigint",
    "video": "binary",
    "json_keys": "array<string>",
    "document": "string",
    "tensors": f"array<{_TENSOR_TYPE}>",
}
DECODED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in DECODED_FIELDS.items()
)


def decode_body(
    extension: str, body: transport.Body, values: bool = False
) -> Record | None:
    """Return the ``DECODED_FIELDS`` of one file, or None if it is unreadable.

    If ``values`` is false, audio and video are not read past their headers.
    """
    with transport.open_if_exists(body) as stream:
        try:
            return _DECODERS[extension](stream, values) if stream else None
        except DecodeError:
            return None


def describe_files(store: DataFrame, *extensions: str) -> DataFrame:
    """Return ``path``, ``extension``, ``readable`` and non-payload ``DECODED_FIELDS`` per file."""
    files = stores.select_bodies(
        _with_extension(store, extensions), "path", "extension"
    )
    return flat_map_rows(
        files,
        _describe_file,
        f"path string, extension string, readable boolean, {DECODED_SCHEMA}",
    )


def describe_bundles(entries: DataFrame, store: DataFrame) -> DataFrame:
    """Return file metadata and an ``unreadable`` file count for each entry with local files."""
    is_corrupt_sql = """CASE extension WHEN 'mp4' THEN false WHEN 'json' THEN json_keys IS NULL
                                ELSE NOT readable END"""
    bundles = (
        describe_files(store, *layout.BUNDLE_EXTENSIONS)
        .groupBy(layout.strip_extension("path").alias("bundle"))
        .agg(
            *(expr(f"any_value({name}, true) AS {name}") for name in DECODED_FIELDS),
            expr(f"int(count_if({is_corrupt_sql})) AS unreadable"),
        )
    )
    # Spark cannot estimate the decoder's output size, so use a sort-merge join, not a broadcast.
    expected_bundles = entries.select("file_id", layout.bundle_path())
    return expected_bundles.join(bundles.hint("merge"), "bundle").drop("bundle")


def load_bundles(
    entries: DataFrame,
    store: DataFrame,
    extensions: Sequence[str] = layout.BUNDLE_EXTENSIONS,
) -> DataFrame:
    """Load all ``DECODED_FIELDS`` for each entry with local files, skipping only corrupt files.

    Files are grouped before decoding, so an address-based store shuffles addresses, not contents.
    """
    requested_bundles = with_join_hint(
        materialize(entries.select("file_id", layout.bundle_path()))
    )
    files = _with_extension(store, extensions).select(
        layout.strip_extension("path").alias("bundle"), "extension", stores.body(store)
    )
    bundles = (
        spread(files.join(requested_bundles, "bundle"), "file_id")
        .groupBy("file_id")
        .agg(expr("collect_list(struct(extension, body)) AS files"))
    )
    return flat_map_rows(bundles, _load_bundle, f"file_id string, {DECODED_SCHEMA}")


def _with_extension(store: DataFrame, extensions: Sequence[str]) -> DataFrame:
    files = store.filter(layout.has_extension("path", *extensions))
    return files.withColumn("extension", layout.extension("path"))


def _describe_file(file: Record) -> Iterator[Record]:
    fields = decode_body(file["extension"], file.pop("body"))
    yield {**file, **(fields or {}), "readable": fields is not None}


def _load_bundle(bundle: Record) -> Iterator[Record]:
    for file in bundle.pop("files"):
        bundle |= decode_body(file["extension"], file["body"], values=True) or {}
    yield bundle


def _decode_audio(stream: BinaryIO, values: bool) -> Record:
    wav = WavReader(stream)
    fields = {"sample_rate": wav.rate, "channels": wav.channels, "frames": wav.frames}
    if values:
        blocks = [
            block.astype(np.float32)
            for block in iter_resampled_blocks(wav, RECORDED_RATE)
        ]
        fields["audio"] = np.concatenate(blocks) if blocks else []
    return fields


def _decode_video(stream: BinaryIO, values: bool) -> Record:
    return {
        "video": stream.read() if values else None,
        "video_bytes": stream.seek(0, io.SEEK_END),
    }


def _decode_document(stream: BinaryIO, values: bool) -> Record:
    parsed, text = documents.decode_json(stream.read())
    keys = sorted(map(documents.as_text, parsed)) if isinstance(parsed, dict) else None
    return {"json_keys": keys, "document": text if values else None}


def _decode_tensors(stream: BinaryIO, values: bool) -> Record:
    tensors = []
    for key, raw_tensor in arrays.decode_npz(stream):
        tensor = arrays.downcast_tensor(raw_tensor)
        tensors.append(
            (
                key,
                arrays.type_name(tensor.dtype),
                tensor.shape,
                tensor.tobytes() if values else None,
            )
        )
    return {"tensors": tensors}


_DECODERS = {
    "wav": _decode_audio,
    "mp4": _decode_video,
    "json": _decode_document,
    "npz": _decode_tensors,
}
