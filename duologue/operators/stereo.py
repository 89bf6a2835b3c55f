"""Mixing each pair of takes into one 16 kHz stereo file with per-channel voice activity.

Several corpora can be built at once: the column ``corpus`` holds the subfolder of the target that
a pair goes to, with its final slash, and takes of different corpora never pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import BinaryIO

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

from duologue.codecs import DecodeError
from duologue.codecs.resampling import (
    SignalPartition,
    iter_resampled_blocks,
    resampled_length,
)
from duologue.codecs.wav import WavReader, encode_header, quantize
from duologue.common.joins import apply_bloom_filter
from duologue.common.staging import Staging, UnsafePathError, create_unique
from duologue.common.tasks import Record, flat_map_rows, spread, write_rows
from duologue.common.workspace import materialize, qualify_path
from duologue.operators import takes
from duologue.operators.audio import TARGET_RATE, get_bytes_per_task
from duologue.sinks.exports import encode_csv_line
from duologue.sinks.files import write_sorted_files
from duologue.sources import stores, transport

PAIR_KEYS = ["corpus", "interaction_key"]
# The columns of channel_map.csv.
CHANNEL_MAP_COLUMNS = (
    "interaction_key",
    "channel_0_file_id",
    "channel_0_participant",
    "channel_1_file_id",
    "channel_1_participant",
)

# What fails one pair, and no other.
PAIR_ERRORS = (DecodeError, UnsafePathError, transport.FetchError)

_MIX_RESULT_SCHEMA = (
    f"corpus string, interaction_key string, {transport.PROBLEM_SCHEMA}, frames bigint, "
    "rms_0 double, rms_1 double"
)
_POSTPONED_FIELD = (
    "postponed struct<bodies: array<string>, vad: string, frames: bigint, shares: int>"
)
_SEGMENT_SCHEMA = (
    f"corpus string, interaction_key string, {transport.PROBLEM_SCHEMA}, frames bigint, vad string, "
    "share int, segment string, squares array<double>"
)


def write_pairs(
    pairs: DataFrame,
    audio: DataFrame,
    sidecars: DataFrame,
    target: str,
    any_depth: bool = False,
) -> DataFrame:
    """Write ``wavs/<key>.wav`` and ``vad/<key>.json`` now, and return one row per pair.

    ``audio`` is the store that holds the takes, and ``sidecars`` are already parsed. ``problem``
    is null for a written pair. A pair with an unreadable take or a bad sidecar has no files
    afterwards: any that an earlier run wrote for it are withdrawn. With ``any_depth``, takes of 24
    or 32 bits and of floating point are readable too. A very long addressed pair is mixed by
    several tasks, into the same bytes as by one.
    """
    pairs = materialize(takes.with_segments(pairs, sidecars))
    mixed = materialize(mix_pairs(pairs, audio, target, any_depth))
    long = mixed.filter("postponed IS NOT NULL").select(*PAIR_KEYS, "postponed.*")
    if not stores.is_packed(audio) and long.count():
        finished = _mix_in_shares(long, target, any_depth)
        mixed = mixed.filter("postponed IS NULL").unionByName(
            finished, allowMissingColumns=True
        )

    per_channel = [
        sql.format(n=n)
        for n in (0, 1)
        for sql in (
            "take_{n}.file_id AS channel_{n}_file_id",
            "take_{n}.participant AS channel_{n}_participant",
            "take_{n}.path AS path_{n}",
            "rms_{n}",
            "size(segments_{n}) AS segments_{n}",
        )
    ]
    return pairs.join(mixed, PAIR_KEYS).selectExpr(
        *PAIR_KEYS, "problem", "can_retry", "frames", *per_channel
    )


def mix_pairs(
    pairs: DataFrame, audio: DataFrame, target: str, any_depth: bool = False
) -> DataFrame:
    """The lazy step that writes pairs that have their segments, or leaves them ``postponed``."""
    rows = with_takes(pairs, audio, takes.vad_json().alias("vad"))
    most_bytes = (
        math.inf if stores.is_packed(audio) else get_bytes_per_task(pairs.sparkSession)
    )
    write = partial(_write_pair, any_depth=any_depth, most_bytes=most_bytes)
    return write_rows(
        rows, target, write, f"{_MIX_RESULT_SCHEMA}, {_POSTPONED_FIELD}", PAIR_KEYS
    )


def with_takes(
    pairs: DataFrame,
    audio: DataFrame,
    *details: Column,
    others: DataFrame | None = None,
) -> DataFrame:
    """Rows for ``gather_pair``: each materialized pair with its ``details``, once for each take.

    A take's path tells its pair, so audio is filtered at the scan and shuffled just once.
    ``others`` are more files with the columns ``PAIR``, which come along in that shuffle.
    """
    wanted = takes.channels(pairs.filter("NOT has_bad_sidecar"), path="take_{own}.path")
    files = apply_bloom_filter(takes.find_take_files(audio, "wav"), wanted, ["path"])
    files = files.select(*PAIR_KEYS, "path", stores.body(audio))
    files = spread(
        files if others is None else files.unionByName(others, True), *PAIR_KEYS
    )
    paths = array("take_0.path", "take_1.path").alias("paths")
    plans = pairs.select(*PAIR_KEYS, "has_bad_sidecar", paths, *details)
    return spread(plans, *PAIR_KEYS).join(files.hint("merge"), PAIR_KEYS, "left")


def assemble_pair(rows: Iterable[Record]) -> Record:
    """Within a task: one pair with the ``bodies`` of those of its takes that are still there."""
    rows = list(rows)
    bodies = {row["path"]: row["body"] for row in rows}
    return rows[0] | {
        "bodies": [bodies[path] for path in rows[0]["paths"] if path in bodies]
    }


@contextmanager
def open_takes(pair: Record, any_depth: bool = False) -> Iterator[list[WavReader]]:
    """Both takes of a gathered pair, in channel order; raises one of ``PAIR_PROBLEMS``."""
    if pair.get("has_bad_sidecar"):
        raise DecodeError("bad sidecar")
    if len(pair["bodies"]) < 2:
        raise DecodeError("a take has gone")
    with ExitStack() as stack:
        streams = (
            stack.enter_context(transport.open_body(body)) for body in pair["bodies"]
        )
        yield [WavReader(stream, any_depth) for stream in streams]


def wav_path(pair: Record) -> str:
    """Where a pair's stereo file lies in the target."""
    return f"{pair['corpus']}wavs/{pair['interaction_key']}.wav"


def mixed_length(wavs: list[WavReader]) -> int:
    """The frames of the stereo signal."""
    return max(resampled_length(wav, TARGET_RATE) for wav in wavs)


def mixed_blocks(
    wavs: list[WavReader], share: SignalPartition = SignalPartition()
) -> Iterator[np.ndarray]:
    """Blocks with a row per channel, in which silence pads the end of the shorter take."""
    channels = (
        iter_resampled_blocks(wav, TARGET_RATE, mixed_length(wavs), share)
        for wav in wavs
    )
    return map(np.stack, zip(*channels))


def write_channel_maps(outcomes: DataFrame, corpora: DataFrame, target: str) -> None:
    """Write one whole ``channel_map.csv`` per ``corpus``, also for one without a written pair."""
    path = "concat(corpus, 'channel_map.csv') AS path"
    write_sorted_files(
        outcomes.filter("problem IS NULL").selectExpr(path, *CHANNEL_MAP_COLUMNS),
        corpora.selectExpr(path),
        ["interaction_key"],
        lambda row: encode_csv_line(row[name] for name in CHANNEL_MAP_COLUMNS),
        target,
        opening=encode_csv_line(CHANNEL_MAP_COLUMNS),
    )


def _mix_in_shares(long: DataFrame, target: str, any_depth: bool) -> DataFrame:
    """Let any tasks mix segments of long pairs; one task per pair only strings them together."""
    root = qualify_path(long.sparkSession, target)
    shares = long.selectExpr("*", "explode(sequence(0, shares - 1)) AS share")
    shares = spread(
        shares.withColumn("vad", expr("IF(share = 0, vad, NULL)")), *PAIR_KEYS, "share"
    )
    with Staging(root) as staging:
        mix = partial(
            _mix_segment, prefix=f"{root}/{staging.reserve()}", any_depth=any_depth
        )
        segments = flat_map_rows(shares, mix, _SEGMENT_SCHEMA)
        return materialize(
            write_rows(
                segments,
                root,
                _merge_segments,
                _MIX_RESULT_SCHEMA,
                PAIR_KEYS,
                ["share"],
            )
        )


def _write_pair(
    rows: Iterator[Record], staging: Staging, any_depth: bool, most_bytes: float
) -> Iterator[Record]:
    pair = assemble_pair(rows)
    try:
        with open_takes(pair, any_depth) as wavs:
            pair["frames"] = mixed_length(wavs)
            if (
                shares := math.ceil(sum(wav.data_bytes for wav in wavs) / most_bytes)
            ) > 1:
                outcome = {"postponed": pair | {"shares": shares}}
            else:
                outcome = _publish(pair, partial(_write_samples, wavs), staging)
    except PAIR_ERRORS as problem:
        outcome = _handle_failure(pair, transport.describe_problem(problem), staging)
    yield {name: pair[name] for name in PAIR_KEYS} | outcome


def _mix_segment(pair: Record, prefix: str, any_depth: bool) -> Iterator[Record]:
    try:
        with open_takes(pair, any_depth) as wavs, create_unique(prefix) as (
            segment,
            output,
        ):
            if mixed_length(wavs) != pair["frames"]:
                raise transport.TransferFailed(
                    "a take has changed since it was measured"
                )
            squares = _write_samples(
                wavs, output, SignalPartition(pair["share"], pair["shares"])
            )
    except PAIR_ERRORS as problem:
        yield pair | transport.describe_problem(problem)
    else:
        yield pair | {"segment": segment, "squares": squares}


def _merge_segments(segments: Iterator[Record], staging: Staging) -> Iterator[Record]:
    pair, *_ = segments = list(segments)

    def copy_samples(output: BinaryIO) -> np.ndarray:
        for segment in segments:
            with transport.open_body(segment["segment"]) as stream:
                output.writelines(transport.read_blocks(stream))
        return np.sum([segment["squares"] for segment in segments], axis=0)

    failure = next((segment for segment in segments if segment["problem"]), None)
    try:
        outcome = failure or _publish(pair, copy_samples, staging)
    except UnsafePathError as problem:
        failure = transport.describe_problem(problem)
    yield pair | (_handle_failure(pair, failure, staging) if failure else outcome)


def _write_samples(
    wavs: list[WavReader], output: BinaryIO, share: SignalPartition = SignalPartition()
) -> np.ndarray:
    """Interleave the takes block by block, and give each channel's sum of squared samples."""
    squares = np.zeros(len(wavs))
    for samples in map(quantize, mixed_blocks(wavs, share)):
        squares += np.square(samples, dtype=float).sum(axis=1)
        output.write(samples.tobytes("F"))
    return squares


def _publish(
    pair: Record, write: Callable[[BinaryIO], np.ndarray], staging: Staging
) -> Record:
    frames = pair["frames"]
    with staging.create(wav_path(pair)) as output:
        output.write(encode_header(TARGET_RATE, 2, frames))
        squares = write(output)
    staging.write(_vad_path(pair), pair["vad"].encode())
    staging.publish()
    levels = {
        f"rms_{n}": math.sqrt(total / frames)
        for n, total in enumerate(squares)
        if frames
    }
    return {"frames": frames, **levels}


def _handle_failure(pair: Record, failure: Record, staging: Staging) -> Record:
    staging.discard()
    staging.withdraw(wav_path(pair), _vad_path(pair))
    return failure | {"frames": None}


def _vad_path(pair: Record) -> str:
    return f"{pair['corpus']}vad/{pair['interaction_key']}.json"
