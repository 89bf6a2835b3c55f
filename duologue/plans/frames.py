"""Align both speakers' audio, voice activity, pose and facial action units to a 30 Hz timeline."""

from __future__ import annotations

import hashlib
import io
import math
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duologue.codecs import DecodeError, arrays
from duologue.codecs.resampling import iter_resampled_blocks, resampled_length
from duologue.codecs.wav import WavReader
from duologue.common.filesystem import resolve
from duologue.common.joins import apply_bloom_filter
from duologue.common.staging import Staging
from duologue.common.tasks import Record, flat_map_rows, write_rows
from duologue.common.workspace import materialize, qualify_path
from duologue.functions.registry import FRAMES_PER_SECOND
from duologue.functions.spans import is_covered
from duologue.operators import stereo, takes
from duologue.operators.audio import SILENCE_FLOOR
from duologue.operators.media import RECORDED_RATE
from duologue.sinks.exports import write_reports
from duologue.sources import stores, transport

FRAME_SAMPLES = RECORDED_RATE // FRAMES_PER_SECOND

# Maps each tensor-derived column to its source (group, feature).
TENSOR_COLUMNS = {
    "body_pose": ("smplh", "body_pose"),
    "left_hand_pose": ("smplh", "left_hand_pose"),
    "right_hand_pose": ("smplh", "right_hand_pose"),
    "fau_values": ("movement", "FAUValue"),
}
FRAME_SCHEMA = (
    "interaction_key string, channel int, frame_idx int, file_id string, level_db double, "
    f"speaking boolean, {' array<float>, '.join(TENSOR_COLUMNS)} array<float>, audio array<float>"
)

_USED_TENSORS = {
    f"{group}:{name}"
    for group, feature in TENSOR_COLUMNS.values()
    for name in (feature, "is_valid")
}
_PRUNED_NPZ_SCHEMA = (
    "corpus string, interaction_key string, path string, used binary, problem string"
)
_PAIR_FILE = r"^pair-[0-9a-f]{32}\.parquet\z"
_BLOCKS_PER_ROW_GROUP = 32


def align_pairs(store: DataFrame, target: str, report_dir: str) -> DataFrame:
    """Overwrite the Parquet table ``target`` with one row per pair, channel and frame; return it.

    Both takes are converted to 48 kHz mono and padded with silence to the same whole frame count.
    Each row holds 1600 ``audio`` samples, their ``level_db``, a ``speaking`` flag and the
    ``TENSOR_COLUMNS``, which are null where the data is missing or flagged as invalid. Pairs with
    an invalid sidecar or an unreadable take are skipped and reported.

    Each pair is written to one file. A rerun overwrites it, or deletes it if the pair is skipped.
    """
    spark = store.sparkSession
    store = store.withColumn("corpus", lit(""))
    filesystem, target_dir = resolve(qualify_path(spark, target))
    filesystem.create_dir(target_dir)
    take_counts = materialize(takes.count_takes(store, ["corpus"]))
    pairs = takes.with_segments(
        take_counts.where("takes = 2"), takes.read_sidecars(store)
    )
    pairs = materialize(takes.with_speech_spans(pairs))
    outcomes = materialize(write_frames(pairs, store, target))

    written_files = outcomes.where("problem IS NULL").select("path")
    existing_files = stores.list_file_tree(spark, target).where(
        col("path").rlike(_PAIR_FILE)
    )
    stale_files = existing_files.select("path").join(written_files, "path", "left_anti")
    materialize(write_rows(stale_files, target, _delete_stale_file, "path string"))
    write_reports(
        report_dir,
        skipped_interactions=take_counts.where("takes != 2").select(
            "interaction_key", "takes"
        ),
        failed_pairs=outcomes.where("problem IS NOT NULL").select(
            "interaction_key", "problem"
        ),
        unreadable_tensors=outcomes.selectExpr("inline(unreadable)"),
    )
    return read_frames(spark, target)


def read_frames(spark: SparkSession, location: str) -> DataFrame:
    """Read the table written by ``align_pairs``."""
    return spark.read.schema(FRAME_SCHEMA).parquet(qualify_path(spark, location))


def write_frames(pairs: DataFrame, store: DataFrame, target: str) -> DataFrame:
    """Return a lazy DataFrame that writes each pair's file, pruning unused tensors at scan time."""
    required_files = takes.channels(
        pairs.where("NOT has_bad_sidecar"), take="take_{own}.path"
    )
    required_files = required_files.select(
        takes.sidecar_path("take", "npz").alias("path")
    )
    archives = apply_bloom_filter(
        takes.find_take_files(store, "npz"), required_files, ["path"]
    )
    pruned = flat_map_rows(
        stores.select_bodies(archives, *stereo.PAIR_KEYS, "path"),
        _prune_npz,
        _PRUNED_NPZ_SCHEMA,
    )
    rows = stereo.with_takes(
        pairs, store, *takes.speech_and_id_columns(), others=pruned
    )
    write_pair = partial(
        _write_pair, schema=to_arrow_schema(StructType.fromDDL(FRAME_SCHEMA))
    )
    unreadable_field = "unreadable array<struct<path: string, problem: string>>"
    outcome_schema = (
        f"interaction_key string, path string, problem string, {unreadable_field}"
    )
    return write_rows(rows, target, write_pair, outcome_schema, stereo.PAIR_KEYS)


def _prune_npz(archive: Record) -> Iterator[Record]:
    """Re-encode the required tensors as an NPZ in ``used``. One bad tensor invalidates the file."""
    try:
        with transport.open_if_exists(archive.pop("body")) as stream:
            if stream is None:
                raise DecodeError("no content")
            tensors = arrays.decode_npz(stream)
            used_tensors = {
                key: np.ascontiguousarray(t)
                for key, t in tensors
                if key in _USED_TENSORS
            }
    except DecodeError as error:
        yield archive | {"problem": str(error)}
    else:
        yield archive | {"used": arrays.encode_npz(used_tensors)}


def _write_pair(
    rows: Iterator[Record], staging: Staging, schema: pa.Schema
) -> Iterator[Record]:
    rows_by_path = {row["path"]: row for row in rows}
    pair = stereo.assemble_pair(rows_by_path.values())
    key = pair["interaction_key"]
    archives = [
        rows_by_path.get(path.removesuffix("wav") + "npz", {}) for path in pair["paths"]
    ]
    outcome = {
        "interaction_key": key,
        "path": f"pair-{hashlib.sha256(key.encode()).hexdigest()[:32]}.parquet",
        "unreadable": [archive for archive in archives if archive.get("problem")],
    }
    npz_payloads = [archive.get("used") for archive in archives]
    try:
        with (
            stereo.open_takes(pair, any_depth=True) as wavs,
            staging.create(outcome["path"]) as file,
            pq.ParquetWriter(
                file, schema, use_dictionary=["interaction_key", "file_id"]
            ) as writer,
        ):
            batches = (
                b
                for n in (0, 1)
                for b in _iter_frame_batches(pair, wavs, n, npz_payloads[n], schema)
            )
            for row_group in batched(batches, _BLOCKS_PER_ROW_GROUP):
                writer.write_table(pa.Table.from_batches(row_group))
        staging.publish()
    except stereo.PAIR_ERRORS as error:
        outcome["problem"] = str(error)
    yield outcome


def _iter_frame_batches(
    pair: Record,
    wavs: list[WavReader],
    channel: int,
    npz_payload: bytes | None,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    tensors = dict(arrays.decode_npz(io.BytesIO(npz_payload))) if npz_payload else {}
    start = 0
    max_length = max(resampled_length(wav, RECORDED_RATE) for wav in wavs)
    padded_length = -(-max_length // FRAME_SAMPLES) * FRAME_SAMPLES
    for signal in iter_resampled_blocks(wavs[channel], RECORDED_RATE, padded_length):
        frames = signal.reshape(-1, FRAME_SAMPLES)
        frame_indices, start = start + np.arange(len(frames)), start + len(frames)
        columns = {
            "interaction_key": [pair["interaction_key"]] * len(frames),
            "channel": [channel] * len(frames),
            "frame_idx": frame_indices,
            "file_id": [pair["ids"][channel]] * len(frames),
            "level_db": 10 * np.log10(np.square(frames).mean(axis=1) + SILENCE_FLOOR),
            "speaking": is_covered(
                frame_indices * 1000 // FRAMES_PER_SECOND, *pair["speech"][channel]
            ),
            **{
                name: _slice_feature(tensors, *key, frame_indices)
                for name, key in TENSOR_COLUMNS.items()
            },
            "audio": _to_list_array(frames, np.ones(len(frames), bool)),
        }
        yield pa.record_batch(columns, schema=schema)


def _slice_feature(
    tensors: dict[str, np.ndarray], group: str, feature: str, frame_indices: np.ndarray
) -> pa.Array:
    values = tensors.get(f"{group}:{feature}", np.zeros(0))
    flags = tensors.get(f"{group}:is_valid", np.zeros(0))[
        frame_indices[0] : frame_indices[-1] + 1
    ]
    valid_mask = frame_indices < len(values)
    valid_mask[: len(flags)] &= flags.all(axis=tuple(range(1, flags.ndim)))
    return _to_list_array(values[frame_indices[valid_mask]], valid_mask)


def _to_list_array(values: np.ndarray, valid_mask: np.ndarray) -> pa.Array:
    """Flatten ``values`` into a float32 list array, with null rows where ``valid_mask`` is false."""
    with np.errstate(over="ignore"):
        flat_values = values.astype(np.float32).ravel()
    offsets = np.append(0, valid_mask.cumsum()) * math.prod(values.shape[1:])
    return pa.ListArray.from_arrays(offsets, flat_values, mask=pa.array(~valid_mask))


def _delete_stale_file(file: Record, staging: Staging) -> Iterator[Record]:
    staging.withdraw(file["path"])
    yield file
