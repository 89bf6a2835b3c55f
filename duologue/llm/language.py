"""Language identification with a convolutional network over fixed-length byte windows.

The network is trained on a bounded sample. Inference covers every byte of every text, depends
only on the text, and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, when

from duologue.common.joins import apply_bloom_filter
from duologue.common.ordering import top_n_per_group
from duologue.common.workspace import materialize_as_table
from duologue.llm.byte_network import PAD_ID, ByteNetwork
from duologue.llm.columns import map_column, pack, unpack

UNDETERMINED = "und"

_WINDOW_BYTES = 128
_WINDOWS_PER_DOCUMENT = 4
_PROBABILITIES_PER_CHUNK = 1 << 20

# Bytes that may be part of a letter. Windows of digits or symbols carry little language signal.
_LETTER_BYTES = np.array(
    [chr(code).isalpha() or code > 127 for code in range(PAD_ID)] + [False]
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier, with ``languages`` ordered by the network's class index."""

    languages: Sequence[str]
    network: ByteNetwork

    def predict(self, texts: Sequence[bytes | None]) -> tuple[list[str], np.ndarray]:
        """Return each UTF-8 text's top language and its weighted mean probability over windows."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        # Overlap the windows so that every kernel-width byte span fits entirely within one.
        stride = _WINDOW_BYTES - max(map(len, self.network.kernels)) + 1
        windows, text_indices = _split_into_windows(
            [text or b"" for text in texts], stride
        )
        weights = _LETTER_BYTES[windows].sum(axis=1, keepdims=True)
        votes = np.zeros((len(texts), len(self.languages)))
        chunk_size = _PROBABILITIES_PER_CHUNK // len(self.languages) + 1
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(windows), chunk_size)
        ):
            np.add.at(
                votes,
                text_indices[chunk],
                self.network.predict(windows[chunk]) * weights[chunk],
            )
        scores = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-9)
        predictions = zip(votes.argmax(axis=1), scores)
        return [
            self.languages[label] if score else UNDETERMINED
            for label, score in predictions
        ], scores


def train_language_model(
    docs: DataFrame,
    documents_per_language: int = 1000,
    steps: int = 500,
    widths: Sequence[int] = (2, 3, 4),
    filters: int = 16,
    seed: int = 0,
    max_documents: int = 50_000,
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Samples four windows from each of the ``documents_per_language`` distinct texts with the lowest
    hashes per language, so the model does not depend on partitioning. If the total exceeds
    ``max_documents``, all languages are downsampled proportionally. With no eligible rows, the
    model has no languages. Increase ``filters`` and ``steps`` to train on dozens of languages.
    """
    sample = sample_windows(docs, documents_per_language, max_documents, seed)
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    network = ByteNetwork(len(languages), widths, filters, seed)
    if sample:
        windows, _ = _split_into_windows(
            [window for row in sample for window in row.windows], _WINDOW_BYTES
        )
        network.fit(windows, labels.repeat(_WINDOWS_PER_DOCUMENT), steps)
    return LanguageModel(languages.tolist(), network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns with each row's ``lang_pred`` and a ``score`` from 0 to 1.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model
    has no languages. Ties go to the first language in code point order.
    """

    def predict_batch(texts: pa.Array) -> list[pa.Array]:
        languages, scores = model.predict(texts.to_pylist())
        return [pa.array(languages, pa.string()), pa.array(scores)]

    text_bytes = when(_has_letter(), col("text").cast("binary"))
    return map_column(
        docs, text_bytes, predict_batch, "lang_pred string, score double", keep
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

    If the model has no languages, only texts without letters are filtered out.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    is_allowed = col("lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    predictions = identify_languages(
        docs.select(pack(docs.columns), "text"), model, keep=["row"]
    )
    return unpack(predictions.filter(is_allowed & (col("score") >= min_score)))


def sample_windows(
    docs: DataFrame, per_language: int, in_all: int, seed: int = 0
) -> list[Row]:
    """Collect the training sample as rows of ``lang``, ``draw`` (the text hash) and ``windows``.

    Texts are selected by hash alone, then read again to extract their windows.
    """
    eligible = docs.filter(col("lang").isNotNull() & _has_letter())
    eligible = eligible.selectExpr(
        "lang", f"xxhash64({seed}L, text) AS draw", "binary(text) AS bytes"
    )
    lowest_hashes = _lowest_hashes_per_language(
        eligible.drop("bytes").distinct(), per_language
    )
    sampled_hashes = materialize_as_table(
        lowest_hashes.withColumn("texts", count("*").over(Window.partitionBy("lang")))
        .orderBy(expr("(place + 1) / texts"), desc("texts"), "draw", "lang")
        .limit(in_all)
    )
    start_sql = f"int(pmod(xxhash64(draw, n), greatest(length(bytes) - {_WINDOW_BYTES} + 1, 1)))"
    window_sql = f"substring(bytes, 1 + {start_sql}, {_WINDOW_BYTES})"
    windows_sql = (
        f"transform(sequence(1, {_WINDOWS_PER_DOCUMENT}), n -> {window_sql}) AS windows"
    )
    examples = eligible.join(broadcast(sampled_hashes), ["lang", "draw"], "left_semi")
    return sorted(examples.selectExpr("lang", "draw", windows_sql).distinct().collect())


def _lowest_hashes_per_language(hashes: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` lowest hashes per language, with their rank in ``place``.

    A log-scale histogram gives each language's exact cutoff bucket. Prefiltering on it means a
    task ranks only slightly more than ``limit`` rows per language.
    """
    bucket = expr("floor(4 * log2(draw + pow(2, 63) + 1))")
    hashes = materialize_as_table(hashes.withColumn("level", bucket))
    count_below = F.sum("count").over(
        Window.partitionBy("lang").orderBy("level")
    ) - col("count")
    histogram = hashes.groupBy("lang", "level").count().withColumn("below", count_below)
    candidates = apply_bloom_filter(
        hashes, histogram.filter(col("below") < limit), ["lang", "level"]
    )
    return top_n_per_group(candidates, ["lang"], ["draw"], limit, "place")


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _split_into_windows(
    texts: Sequence[bytes], stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return padded windows covering all texts, and the index of each window's source text."""
    lengths = np.array([len(text) for text in texts], np.int64)
    counts = -(-lengths // stride)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    offsets = (
        np.arange(len(text_indices)) - (counts.cumsum() - counts)[text_indices]
    ) * stride
    buffer = np.frombuffer(b"".join([*texts, bytes(_WINDOW_BYTES)]), np.uint8)
    windows = sliding_window_view(buffer, _WINDOW_BYTES)[
        (lengths.cumsum() - lengths)[text_indices] + offsets
    ]
    in_bounds = np.arange(_WINDOW_BYTES) < (lengths[text_indices] - offsets)[:, None]
    return np.where(in_bounds, windows, np.uint16(PAD_ID)), text_indices
