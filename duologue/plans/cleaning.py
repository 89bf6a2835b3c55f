"""Remove microphone bleed (the partner's voice) from each pair of recordings."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from duologue.codecs.wav import WavReader, encode_header, quantize
from duologue.common.staging import Staging
from duologue.common.tasks import Record, write_rows
from duologue.common.workspace import materialize, materialize_as_table
from duologue.functions.spans import is_covered
from duologue.models import leak
from duologue.operators import stereo, takes
from duologue.operators.audio import TARGET_RATE
from duologue.plans.stereo import report_pairs
from duologue.sources import transport

BLOCK_SCHEMA = (
    "channel int, block_idx int, file_id string, frames int, samples array<float>"
)


def remove_bleed(
    store: DataFrame, target: str, report_dir: str, samples: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write each pair as cleaned 16 kHz stereo to ``wavs/<interaction_key>.wav``.

    Returns two DataFrames: one outcome per pair, with a null ``problem`` on success, and one row
    per written channel and second, including the unclipped values if ``samples`` is true. A channel
    is left unchanged if the partner never speaks alone. A pair with an unreadable take or an
    invalid sidecar is reported, and its output from any earlier run is deleted.

    A task makes two passes over a pair in ten-second chunks: to fit the bleed, then to subtract it.
    """
    store = store.withColumn("corpus", lit(""))
    take_counts = materialize(takes.count_takes(store, ["corpus"]))
    pairs = takes.with_segments(
        take_counts.filter("takes = 2"), takes.read_sidecars(store)
    )
    rows = stereo.with_takes(
        materialize(takes.with_speech_spans(pairs)),
        store,
        *takes.speech_and_id_columns(),
    )
    schema = f"corpus string, interaction_key string, {transport.PROBLEM_SCHEMA}, {BLOCK_SCHEMA}"
    clean_pair = partial(_clean_pair, samples=samples)
    results = materialize_as_table(
        write_rows(rows, target, clean_pair, schema, stereo.PAIR_KEYS)
    )

    outcomes = results.filter("channel IS NULL").select(
        *stereo.PAIR_KEYS, "problem", "can_retry"
    )
    report_pairs(take_counts, outcomes, report_dir)
    # Drop partial output: a transfer can fail after some of the pair's blocks have been emitted.
    failed_pairs = materialize_as_table(outcomes.filter("problem IS NOT NULL"))
    blocks = results.filter("channel IS NOT NULL").join(
        failed_pairs, "interaction_key", "left_anti"
    )
    return outcomes, blocks.drop("corpus", "problem", "can_retry")


def _clean_pair(
    rows: Iterator[Record], staging: Staging, samples: bool
) -> Iterator[Record]:
    pair = stereo.assemble_pair(rows)
    pair_key = {key: pair[key] for key in stereo.PAIR_KEYS}
    path = stereo.wav_path(pair)
    try:
        with stereo.open_takes(pair) as wavs, staging.create(path) as output:
            output.write(
                encode_header(TARGET_RATE, len(wavs), stereo.mixed_length(wavs))
            )
            for block_idx, block in enumerate(
                _iter_cleaned_blocks(wavs, pair["speech"])
            ):
                output.write(quantize(block).tobytes("F"))
                for channel, signal in enumerate(block.astype(np.float32)):
                    yield pair_key | {
                        "channel": channel,
                        "block_idx": block_idx,
                        "file_id": pair["ids"][channel],
                        "frames": len(signal),
                        "samples": signal if samples else None,
                    }
    except stereo.PAIR_ERRORS as error:
        staging.withdraw(path)
        yield pair_key | transport.describe_problem(error)
    else:
        staging.publish()
        yield pair_key


def _iter_cleaned_blocks(
    wavs: list[WavReader], speech_spans: list[list[list[int]]]
) -> Iterator[np.ndarray]:
    """Yield one-second blocks of both channels with the bleed removed."""
    fits = leak.LeakFit(), leak.LeakFit()
    for block_idx, block in enumerate(_iter_one_second_blocks(wavs)):
        frame_indices = block_idx * TARGET_RATE + np.arange(
            leak.trim_margins(block).shape[1]
        )
        is_speaking = np.array(
            [
                is_covered(frame_indices * 1000 // TARGET_RATE, *spans)
                for spans in speech_spans
            ]
        )
        fits[0].add(*block, is_speaking)
        fits[1].add(*block[::-1], is_speaking[::-1])
    taps = [fit.taps() for fit in fits]
    for block in _iter_one_second_blocks(wavs):
        yield np.array(
            [leak.subtract_leak(block[n], block[1 - n], taps[n]) for n in (0, 1)]
        )


def _iter_one_second_blocks(wavs: list[WavReader]) -> Iterator[np.ndarray]:
    return leak.add_margins(
        block[:, start : start + TARGET_RATE]
        for block in stereo.mixed_blocks(wavs)
        for start in range(0, block.shape[1], TARGET_RATE)
    )
