"""Decode, resample and measure audio. Each file is processed in the task that reads it."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import every, expr, try_divide

from duologue.codecs import DecodeError
from duologue.codecs.resampling import (
    SignalPartition,
    iter_resampled_blocks,
    resampled_length,
)
from duologue.codecs.wav import FULL_SCALE, WavReader
from duologue.common.joins import apply_bloom_filter
from duologue.common.tasks import Record, flat_map_rows, spread
from duologue.common.workspace import materialize
from duologue.functions import layout, registry
from duologue.functions.aggregates import value_where
from duologue.functions.spans import is_covered
from duologue.operators import media, takes
from duologue.operators.catalog import SCOPE_KEYS
from duologue.operators.manifest import object_path, served_objects
from duologue.sources import stores, transport

TARGET_RATE = 16_000
# Voice activity detection runs on 10 ms blocks.
LEVEL_BLOCK_FRAMES = TARGET_RATE // 100
# Added to the mean square before taking the logarithm, so that silence maps to -100 dB.
SILENCE_FLOOR = 1e-10

# Bytes of URI-referenced audio to resample per task. Larger recordings are split across tasks.
BYTES_PER_TASK_CONF = "spark.duologue.audioBytesPerTask"
DEFAULT_BYTES_PER_TASK = 256 << 20

_AudioFunction = Callable[[WavReader, Record], Iterator[Record]]


def get_bytes_per_task(spark: SparkSession) -> int:
    """Read ``BYTES_PER_TASK_CONF`` from the session configuration."""
    return int(spark.conf.get(BYTES_PER_TASK_CONF, str(DEFAULT_BYTES_PER_TASK)))


def scan_audio(store: DataFrame) -> DataFrame:
    """Return the format, duration and level of each WAV file, flagging unreadable files."""
    files = store.filter(layout.has_extension("path", "wav"))
    schema = (
        "sample_rate int, channels int, frames bigint, duration_s double, peak double, "
        "rms double, clipped_samples bigint"
    )
    return _map_audio(
        stores.select_bodies(files, "path"), _measure_wav, "path string", schema
    )


def resample(store: DataFrame, rate: int = TARGET_RATE) -> DataFrame:
    """Resample each readable WAV file to mono at ``rate``, a few seconds of ``samples`` per row.

    ``first_sample`` is the chunk's offset in its file. A file with no frames yields one empty
    chunk. ``energy``, ``moment`` and ``peak`` are computed before downcasting to float32.
    Large files referenced by URI are split across tasks, which does not change the results.
    """
    files = store.filter(layout.has_extension("path", "wav"))
    if stores.is_packed(files) or "size_bytes" not in files.columns:
        files = stores.select_bodies(files, "path")
    else:
        num_splits_expr = f"greatest(ceil(size_bytes / {get_bytes_per_task(store.sparkSession)}), 1) AS of"
        file_splits = files.selectExpr("path", "uri", num_splits_expr).selectExpr(
            "*", "explode(sequence(0, of - 1)) AS number"
        )
        files = spread(file_splits, "uri", "number").selectExpr(
            "path", "uri AS body", "(number, of) AS share"
        )
    schema = (
        "source_rate int, first_sample bigint, sample_count int, energy double, moment double, "
        "peak double, samples array<float>"
    )
    chunks = _map_audio(files, partial(_resample, rate=rate), "path string", schema)
    return chunks.filter("readable").drop("readable")


def summarize_signals(chunks: DataFrame) -> DataFrame:
    """Aggregate ``resample`` output into each signal's length, level and energy centroid."""
    return chunks.groupBy("path", "source_rate").agg(
        expr("sum(sample_count) AS samples"),
        expr("sqrt(try_divide(sum(energy), sum(sample_count))) AS rms"),
        expr("max(peak) AS peak"),
        expr("try_divide(sum(moment), sum(energy)) AS energy_centre"),
    )


def stereo_levels(store: DataFrame) -> DataFrame:
    """Compute both channels' levels per 10 ms block for each pair of readable recordings.

    Each recording is reduced to per-block energies before pairing, so no raw audio is shuffled.
    """
    channels = takes.channels(
        takes.find_pairs(store), "interaction_key", path="take_{own}.path"
    )
    energy_schema = "frames bigint, energies array<double>"
    energies = _reduce_takes(channels, store, _block_energies, energy_schema)
    channel_aggs = (
        value_where("energies", f"channel = {n}").alias(f"e{n}") for n in (0, 1)
    )
    block_size = LEVEL_BLOCK_FRAMES
    return (
        energies.groupBy("interaction_key")
        .agg(
            expr("every(readable) AS readable"),
            expr("max(frames) AS length"),
            *channel_aggs,
        )
        .filter("readable")
        .selectExpr("*", "posexplode(arrays_zip(e0, e1)) AS (block_idx, block)")
        .withColumn(
            "frames",
            expr(f"int(least({block_size}, length - {block_size}L * block_idx))"),
        )
        .selectExpr(
            "interaction_key",
            "block_idx",
            "frames",
            *(
                f"10 * log10(zeroifnull(block.e{n}) / frames + {SILENCE_FLOOR}) AS level_{n}_db"
                for n in (0, 1)
            ),
        )
    )


def speaker_bleed(store: DataFrame) -> DataFrame:
    """Compare each microphone's RMS when only the partner speaks to when only its speaker does.

    Each recording is reduced to per-millisecond energies before it is joined to the speech spans.
    """
    pairs = takes.with_segments(takes.find_pairs(store), takes.read_sidecars(store))
    channels = takes.channels(
        takes.with_speech_spans(pairs.filter("NOT has_bad_sidecar")),
        "interaction_key",
        path="take_{own}.path",
        own="speech_{own}",
        partner="speech_{other}",
    )
    energy_schema = "ms array<bigint>, frames array<int>, energy array<double>"
    solo_schema = "own_frames bigint, partner_frames bigint, own_energy double, partner_energy double"
    partial_sums = flat_map_rows(
        _reduce_takes(channels, store, _millisecond_energies, energy_schema),
        _solo_energies,
        f"interaction_key string, channel int, readable boolean, {solo_schema}",
    )
    energies = partial_sums.groupBy(partial_sums.columns[:3]).agg(
        *(F.sum(name).alias(name) for name in partial_sums.columns[3:])
    )
    both_readable = every("readable").over(Window.partitionBy("interaction_key"))
    return (
        energies.withColumn("both_readable", both_readable)
        .filter("both_readable")
        .selectExpr(
            "interaction_key",
            "channel",
            "own_frames",
            "partner_frames",
            "sqrt(try_divide(own_energy, own_frames)) AS own_rms",
            "sqrt(try_divide(partner_energy, partner_frames)) AS partner_rms",
        )
        .withColumn("bleed_ratio", try_divide("partner_rms", "own_rms"))
    )


def corpus_hours(entries: DataFrame, store: DataFrame) -> DataFrame:
    """Sum the recording and interaction hours of readable audio per label, split and vendor."""
    durations = media.describe_files(served_objects(store, "audio"), "wav").selectExpr(
        "path", "frames / sample_rate / 3600 AS hours"
    )
    group_keys = [*SCOPE_KEYS, "vendor_id"]
    recordings = materialize(
        entries.select(
            "*", registry.explode_objects(registry.build_object_mask("audio"))
        )
        .select(*group_keys, "interaction_key", "person_key", object_path())
        .join(durations, "path", "left")
        .drop("path")
    )
    recording_totals = recordings.groupBy(group_keys).agg(
        expr("count(*) AS recordings"),
        expr("count(hours) AS with_audio"),
        expr("count(DISTINCT IF(hours IS NOT NULL, person_key, NULL)) AS persons"),
        expr("zeroifnull(sum(hours)) AS recording_hours"),
    )
    interaction_totals = (
        recordings.groupBy(*group_keys, "interaction_key")
        .agg(expr("max(hours) AS hours"))
        .groupBy(group_keys)
        .agg(expr("zeroifnull(sum(hours)) AS interaction_hours"))
    )
    return recording_totals.join(interaction_totals, group_keys)


def _reduce_takes(
    channels: DataFrame, store: DataFrame, function: _AudioFunction, result_schema: str
) -> DataFrame:
    """Apply ``function`` to each referenced WAV at scan time and join the results on ``path``."""
    channels = materialize(channels)
    files = apply_bloom_filter(
        store.filter(layout.has_extension("path", "wav")), channels, ["path"]
    )
    reduced = _map_audio(
        stores.select_bodies(files, "path"), function, "path string", result_schema
    )
    # Spark cannot estimate the decoder's output size, so it must not broadcast the result.
    return channels.join(reduced.hint("merge"), "path")


def _map_audio(
    files: DataFrame,
    function: _AudioFunction,
    passthrough_schema: str,
    result_schema: str,
) -> DataFrame:
    """Apply ``function`` to each file. An unreadable file yields one ``readable = false`` row."""
    schema = f"{passthrough_schema}, readable boolean, {result_schema}"
    return flat_map_rows(files, partial(_apply_to_wav, function=function), schema)


def _apply_to_wav(row: Record, function: _AudioFunction) -> Iterator[Record]:
    with transport.open_if_exists(row.pop("body")) as stream:
        try:
            if stream is None:
                raise DecodeError("no content")
            for result in function(WavReader(stream), row):
                yield row | result | {"readable": True}
        except DecodeError:
            yield row | {"readable": False}


def _measure_wav(wav: WavReader, _: Record) -> Iterator[Record]:
    peak = sum_squares = num_clipped = 0
    for start, stop in wav.ranges():
        samples = wav.samples(start, stop).ravel().astype(np.int64)
        peak = max(peak, int(np.abs(samples).max()))
        sum_squares += int(samples @ samples)
        num_clipped += np.count_nonzero(
            (samples == -FULL_SCALE) | (samples == FULL_SCALE - 1)
        )
    num_samples = wav.frames * wav.channels
    yield {
        "sample_rate": wav.rate,
        "channels": wav.channels,
        "frames": wav.frames,
        "duration_s": wav.frames / wav.rate,
        "peak": peak / FULL_SCALE if num_samples else None,
        "rms": (
            math.sqrt(sum_squares / num_samples) / FULL_SCALE if num_samples else None
        ),
        "clipped_samples": num_clipped,
    }


def _resample(wav: WavReader, row: Record, rate: int) -> Iterator[Record]:
    partition = SignalPartition(**row.get("share", {}))
    starts = partition.block_starts(max(resampled_length(wav, rate), 1))
    blocks = (
        iter_resampled_blocks(wav, rate, share=partition)
        if wav.frames
        else [np.zeros(0)]
    )
    for start, block in zip(starts, blocks):
        squares = np.square(block)
        yield {
            "source_rate": wav.rate,
            "first_sample": start,
            "sample_count": len(block),
            "energy": squares.sum(),
            "moment": (squares * np.arange(start, start + len(block))).sum(),
            "peak": np.abs(block).max() if len(block) else None,
            "samples": block.astype(np.float32),
        }


def _block_energies(wav: WavReader, _: Record) -> Iterator[Record]:
    energies = [
        np.add.reduceat(np.square(block), np.arange(0, len(block), LEVEL_BLOCK_FRAMES))
        for block in iter_resampled_blocks(wav, TARGET_RATE)
    ]
    yield {
        "frames": resampled_length(wav, TARGET_RATE),
        "energies": np.concatenate([[], *energies]),
    }


def _millisecond_energies(wav: WavReader, _: Record) -> Iterator[Record]:
    if not wav.frames:
        yield {"ms": [], "frames": [], "energy": []}
    for start, stop in wav.ranges():
        ms = np.arange(start, stop) * 1000 // wav.rate
        bin_starts = np.flatnonzero(np.diff(ms, prepend=-1))
        yield {
            "ms": ms[bin_starts],
            "frames": np.diff(bin_starts, append=len(ms)).astype(np.int32),
            "energy": np.add.reduceat(np.square(wav.mono(start, stop)), bin_starts),
        }


def _solo_energies(row: Record) -> Iterator[Record]:
    totals = {name: row[name] for name in ("interaction_key", "channel", "readable")}
    if row["readable"]:
        own_mask, partner_mask = (
            is_covered(row["ms"], *row[side]) for side in ("own", "partner")
        )
        for side, solo_mask in (
            ("own", own_mask & ~partner_mask),
            ("partner", partner_mask & ~own_mask),
        ):
            totals[f"{side}_frames"] = np.array(row["frames"], np.int64)[
                solo_mask
            ].sum()
            totals[f"{side}_energy"] = np.array(row["energy"])[solo_mask].sum()
    yield totals
