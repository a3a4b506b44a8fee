"""Tests for the GRU byte tagger and the language identifier built on it."""

import random

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm.quality.gru import PAD, ByteTagger
from reelmart.llm.quality.language import (
    identify_languages,
    filter_by_language,
    detect_language_spans,
    train_language_model,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    langs = ["south"] * 200 + ["north"] * 30 + ["east"] * 5
    rows = [
        (n, generate_text(rng, 60, lang), lang, None) for n, lang in enumerate(langs)
    ]
    rows += [
        (900, None, "void", None),
        (901, "12 34", "digits", None),
        (902, "no tag", None, None),
    ]
    return train_language_model(
        table(spark, rows, DOCUMENTS_SCHEMA), max_examples=90, steps=100
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteTagger.random(hidden=3, classes=3, dtype=np.float64)
    symbols = rng.integers(4, size=(6, 5))
    labels = rng.integers(3, size=(6, 5))
    symbols[4:, 0] = PAD

    def compute_loss():
        label_probs = np.take_along_axis(
            network.probabilities(symbols), labels[None], axis=0
        )[0]
        return -np.log(label_probs[symbols != PAD]).mean()

    for param, gradient in zip(network.parameters, network.gradients(symbols, labels)):
        delta = 1e-6 * rng.normal(size=param.shape)
        param += delta
        loss_plus = compute_loss()
        param -= 2 * delta
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )
        param += delta


def test_padding_does_not_affect_preceding_predictions():
    network = ByteTagger.random(hidden=4, classes=2)
    symbols = np.array([[5], [6], [7]])
    padded_probs = network.probabilities(np.vstack([symbols, [[PAD]] * 3]))
    assert padded_probs[:, :3] == pytest.approx(
        network.probabilities(symbols), abs=1e-6
    )
    assert not padded_probs[:, 3:].any()


def test_identifies_unseen_texts_including_rare_languages(spark, model):
    rng = random.Random(3)
    langs = list(SYLLABLES) * 40
    docs = documents(
        spark, [generate_text(rng, rng.randint(4, 200), lang) for lang in langs]
    )
    assert model.languages == ("east", "north", "south")
    assert collect_sorted_rows(
        identify_languages(docs, model), "doc_id", "lang_pred"
    ) == list(enumerate(langs))
    assert filter_by_language(docs, model, {"east"}).count() == 40


def test_training_covers_all_parts_of_long_texts(spark):
    # Each synthetic text switches to a new letter every 5,000 characters.
    alphabets = {"north": "abcd", "south": "wxyz"}
    rows = [
        (None, "".join(c * 5000 for c in letters), lang, None)
        for lang, letters in alphabets.items()
    ]
    model = train_language_model(table(spark, rows * 2, DOCUMENTS_SCHEMA), steps=100)
    pooled = model.pooled(pa.array([c.encode() * 64 for c in "abcdwxyz"]))
    assert min(pooled[:4, 0].min(), pooled[4:, 1].min()) > 0.9


def test_detects_dominant_language_and_spans_in_mixed_text(spark, model):
    rng = random.Random(4)
    prefix = generate_text(rng, 10_000, "north")
    suffix = generate_text(rng, 40_000, "south")
    docs = documents(spark, [None, prefix + suffix, ""])
    n_bytes = len((prefix + suffix).encode())
    _, lang, score = collect_sorted_rows(identify_languages(docs, model))[1]
    assert (lang, score) == (
        "south",
        pytest.approx(len(suffix.encode()) / n_bytes, abs=0.05),
    )
    spans = collect_sorted_rows(detect_language_spans(docs, model))
    labels = np.repeat([span[3] for span in spans], [span[2] for span in spans])
    assert (
        np.mean((labels == "north") == (np.arange(n_bytes) < len(prefix.encode())))
        > 0.98
    )


def test_handles_edge_case_rows(odd_docs, model):
    predictions = {
        row.doc_id: row for row in identify_languages(odd_docs, model).collect()
    }
    for doc_id, text, *_ in make_edge_case_rows():
        if any(map(str.isalpha, text or "")):
            expected_score = model.pooled(pa.array([text.encode()])).max()
            assert predictions[doc_id].score == pytest.approx(expected_score, abs=1e-4)
        else:
            assert predictions[doc_id][1:] == ("und", 0.0)
    filtered_df = filter_by_language(odd_docs, model, min_score=0)
    assert (filtered_df.schema, filtered_df.count()) == (
        odd_docs.schema,
        len(make_edge_case_rows()) - 4,
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark, no_docs):
    model = train_language_model(no_docs)
    assert identify_languages(no_docs, model).collect() == []
    assert (
        identify_languages(documents(spark, ["words"]), model).first().lang_pred
        == "und"
    )
