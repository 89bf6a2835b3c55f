"""Test language identification. The two toy languages are synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from duologue.llm import language, queries
from duologue.llm.byte_network import ByteNetwork
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_df,
    table_folder,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_dicts, collect_sorted_tuples

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "ka": ["ka", "ki", "ku", "to ", "na "],
    "zo": ["жо", "ля", "ми", "ра ", "ты "],
}


def _generate_language_text(lang: str, n_syllables: int, seed: int = 0) -> str:
    return "".join(random.Random(seed).choices(SYLLABLES[lang], k=n_syllables))


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, _generate_language_text(lang, 90, n), lang)
        for lang in SYLLABLES
        for n in range(20)
    ]
    rows += [(None, None, "nothing"), (0, "1234", "digits"), (0, "unlabelled", None)]
    return with_conflicting_columns(make_df(spark, rows, LABELLED_SCHEMA))


@pytest.fixture(scope="module")
def model(training):
    return language.train_language_model(training, documents_per_language=10, steps=60)


def test_identifies_language_of_held_out_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_table_rows()}
    rows = collect_dicts(queries.document_languages(spark, table_folder()))
    assert len(rows) == len(labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert all(
        r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows
    )
    assert (
        np.mean([r["lang_pred"] == labels[r["doc_id"]] for r in rows if r["held_out"]])
        >= 0.98
    )


def test_gradients_match_finite_differences():
    network = ByteNetwork(classes=3, widths=(1, 3), filters=4)
    network.kernels = [kernel.astype(float) for kernel in network.kernels]
    windows = np.random.default_rng(0).integers(257, size=(6, 12))
    labels = np.arange(6) % 3
    gradients = network.gradients(windows, labels)
    for weights, gradient in zip(
        [*network.kernels, network.dense, network.bias], gradients
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for delta in (1e-3, -2e-3, 1e-3):
            weights[index] += delta
            losses.append(
                -np.log(network.predict(windows)[range(6), labels], dtype=float).mean()
            )
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            gradient[index], rel=0.02
        )


def test_forward_pass_matches_reference():
    network = ByteNetwork(classes=3, widths=(1, 3), filters=2)
    window = np.random.default_rng(0).integers(257, size=9)
    features = [
        max(
            0,
            *(
                sum(kernel[n, window[pos + n], f] for n in range(len(kernel)))
                for pos in positions
            ),
        )
        for kernel, positions in zip(network.kernels, (range(9), range(7)))
        for f in range(2)
    ]
    exp_logits = np.exp(np.dot(features, network.dense) + network.bias)
    np.testing.assert_allclose(
        network.predict(window[None])[0], exp_logits / exp_logits.sum(), rtol=1e-5
    )


def test_ties_resolve_to_first_language():
    network = ByteNetwork(classes=2, widths=(1,), filters=1)
    network.dense[:] = 0
    assert language.LanguageModel(["a", "b"], network).predict([b"text"]) == (
        ["a"],
        [0.5],
    )


def test_sampling_ignores_duplicates_and_texts_without_letters(spark, training):
    noise = spark.range(2_000_000).selectExpr(
        "IF(id % 2 = 0, '404', 'жо') AS text", "'zo' AS lang"
    )
    docs = training.select("text", "lang").union(noise)
    hashed = collect_sorted_tuples(
        docs.distinct(), "lang", expr("xxhash64(0L, text)"), "text"
    )
    valid_rows = [row[:2] for row in hashed if any(map(str.isalpha, row[2] or ""))]
    expected = [
        row
        for lang in SYLLABLES
        for row in [r for r in valid_rows if r[0] == lang][:15]
    ]
    assert [row[:2] for row in language.sample_windows(docs, 15, 1000)] == expected


def test_noisy_labels_do_not_break_training_or_displace_real_languages(spark, training):
    mislabelled = spark.range(600).selectExpr(
        "'some text ' || id AS text", "'label ' || id AS lang"
    )
    docs = training.select("text", "lang").union(mislabelled)
    assert len(language.train_language_model(docs, steps=1).languages) == 602
    sample = language.sample_windows(docs, 1000, in_all=30)
    assert [row.lang for row in sample] == ["ka"] * 15 + ["zo"] * 15


def test_model_is_independent_of_partitioning(training, model):
    retrained = language.train_language_model(training.repartition(7), 10, steps=60)
    assert retrained.languages == model.languages == ["ka", "zo"]
    np.testing.assert_array_equal(retrained.network.dense, model.network.dense)


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    mixed = (
        _generate_language_text("ka", 40_000) + _generate_language_text("zo", 80_000)
    ).encode()
    langs, scores = model.predict(
        [_generate_language_text("ka", 9).encode(), None, mixed]
    )
    assert langs == ["ka", "und", "zo"] and scores[2] == pytest.approx(0.8, abs=0.05)
    assert model.predict([mixed])[1][0] == scores[2]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_ROWS, (7, "12 + 34 = 46 😀 ½"), (8, "中")]
    result = language.identify_languages(
        with_conflicting_columns(make_df(spark, rows)), model, ["text", "score"]
    )
    assert result.count() == len(rows)
    for text, lang, score in result.collect():
        assert (
            (lang == "und") == (score == 0) == (not any(map(str.isalpha, text or "")))
        )


def test_filter_keeps_high_confidence_documents_and_preserves_columns(spark, model):
    texts = [
        _generate_language_text("ka", 200),
        _generate_language_text("zo", 200),
        _generate_language_text("ka", 400) + _generate_language_text("zo", 200),
        "1",
        None,
    ]
    docs = with_conflicting_columns(make_df(spark, list(enumerate(texts))))
    filtered = language.filter_by_language(docs, model, min_score=0.8)
    assert filtered.columns == docs.columns
    assert collect_sorted_tuples(filtered, "doc_id", "score") == [
        (0, "mine"),
        (1, "mine"),
    ]
    assert collect_sorted_tuples(
        language.filter_by_language(docs, model, 0.8, ["zo"]), "doc_id"
    ) == [(1,)]


def test_untrained_model_predicts_undetermined_and_keeps_nonempty_text(spark, model):
    untrained = language.train_language_model(make_df(spark, [], LABELLED_SCHEMA))
    docs = make_df(spark, [(1, "words"), (2, "")])
    assert (
        collect_sorted_tuples(language.identify_languages(docs, untrained), "lang_pred")
        == [("und",)] * 2
    )
    assert collect_sorted_tuples(
        language.filter_by_language(docs, untrained), "doc_id"
    ) == [(1,)]
    assert language.identify_languages(make_df(spark, []), model).count() == 0
