"""Decode the audio, tensors and JSON in tar shards into a Parquet table.

Each row holds one second of a sample's ``item``: ``wav``, or ``npz:<key>`` for a tensor. ``numbers``
is the stored array of ``shape`` flattened in row-major order, with audio scaled to [-1, 1]. 24-bit,
32-bit and floating-point audio are also supported. A ``json`` item is one row with ``json_text``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duologue.codecs import DecodeError, arrays, documents, tar
from duologue.codecs.wav import WavReader
from duologue.common.filesystem import resolve
from duologue.common.staging import Staging
from duologue.common.tasks import Record, record_batches, write_rows
from duologue.common.workspace import materialize, qualify_path
from duologue.functions.registry import FRAMES_PER_SECOND
from duologue.operators.shards import select_shard_archives
from duologue.sinks.exports import write_reports
from duologue.sources import stores, transport
from duologue.sources.archives import scan_member_bodies

DECODED_SCHEMA = (
    "shard_path string, sample_key string, item string, block_idx int, rate int, "
    "shape array<int>, dtype string, numbers array<double>, json_text string"
)


def decode_shards(
    requested_shards: DataFrame, source: stores.Source, target: str, report_dir: str
) -> DataFrame:
    """Decode each ``shard_path`` directly from the source into ``target``; return the failures.

    Each shard is written to its own file by the task that reads it, so decoded values are never
    shuffled and a rerun replaces the shard's rows atomically. Failed or unrequested shards keep
    their existing rows. ``member`` identifies the failed member, and is null for shard-level errors.
    """
    filesystem, target_dir = resolve(
        qualify_path(requested_shards.sparkSession, target)
    )
    filesystem.create_dir(target_dir)
    requested_shards = materialize(requested_shards.select("shard_path").distinct())
    archives = stores.select_bodies(
        select_shard_archives(requested_shards.toDF("path"), source), "path"
    )
    write_shard = partial(
        _write_shard, schema=to_arrow_schema(StructType.fromDDL(DECODED_SCHEMA))
    )
    outcome_schema = "shard_path string, member string, problem string"
    outcomes = materialize(write_rows(archives, target, write_shard, outcome_schema))
    missing_shards = requested_shards.join(
        outcomes, "shard_path", "left_anti"
    ).selectExpr("*", "'absent' AS problem")
    failures = outcomes.where("problem IS NOT NULL").unionByName(
        missing_shards, allowMissingColumns=True
    )
    write_reports(
        report_dir,
        failed_shards=failures.where("member IS NULL").drop("member"),
        unreadable_members=failures.where("member IS NOT NULL"),
    )
    return failures


def read_decoded(spark: SparkSession, location: str) -> DataFrame:
    """Read the table written by ``decode_shards``."""
    return spark.read.schema(DECODED_SCHEMA).parquet(qualify_path(spark, location))


def _write_shard(row: Record, staging: Staging, schema: pa.Schema) -> Iterator[Record]:
    shard_key = {"shard_path": row["path"]}
    unreadable_members = []

    def iter_decoded_blocks(temp_staging: Staging) -> Iterator[Record]:
        members = scan_member_bodies(
            row["body"],
            lambda name: tar.split_member_name(name)[1] in _DECODERS,
            temp_staging,
        )
        for key, bodies in tar.group_samples(members).items():
            for extension in filter(_DECODERS.get, bodies):
                try:
                    with transport.open_body(bodies[extension]) as stream:
                        for block in _DECODERS[extension](stream):
                            yield shard_key | block | {"sample_key": key}
                except DecodeError as error:
                    unreadable_members.append(
                        {"member": f"{key}.{extension}", "problem": str(error)}
                    )

    file_name = f"shard-{hashlib.sha256(row['path'].encode()).hexdigest()[:32]}.parquet"
    try:
        with (
            Staging(staging.location) as temp_staging,
            staging.create(file_name) as file,
            pq.ParquetWriter(file, schema) as writer,
        ):
            for batch in record_batches(iter_decoded_blocks(temp_staging), schema):
                writer.write_batch(batch)
        staging.publish()
    except (transport.FetchError, DecodeError) as error:
        yield shard_key | {"problem": str(error)}
    else:
        yield shard_key
        yield from (shard_key | member for member in unreadable_members)


def _decode_audio_blocks(stream: BinaryIO) -> Iterator[Record]:
    wav = WavReader(stream, any_depth=True)
    for start in range(0, max(wav.frames, 1), wav.rate):
        samples = wav.samples(start, min(start + wav.rate, wav.frames))
        yield _block("wav", start, wav.rate, samples / wav.full_scale)


def _decode_tensor_blocks(stream: BinaryIO) -> Iterator[Record]:
    # Decode all tensors before yielding any, because one bad tensor invalidates the whole file.
    for key, tensor in list(arrays.decode_npz(stream)):
        for start in range(0, max(len(tensor), 1), FRAMES_PER_SECOND):
            values = tensor[start : start + FRAMES_PER_SECOND]
            block = _block(f"npz:{key}", start, FRAMES_PER_SECOND, values)
            yield block | {"dtype": arrays.type_name(tensor.dtype)}


def _decode_json_blocks(stream: BinaryIO) -> Iterator[Record]:
    content = stream.read()
    documents.decode_json(content)
    yield {"item": "json", "block_idx": 0, "json_text": content.decode()}


def _block(item: str, start: int, rate: int, values: np.ndarray) -> Record:
    return {
        "item": item,
        "block_idx": start // rate,
        "rate": rate,
        "shape": values.shape,
        "numbers": values.astype(float).ravel(),
    }


_DECODERS = {
    "wav": _decode_audio_blocks,
    "npz": _decode_tensor_blocks,
    "json": _decode_json_blocks,
}
