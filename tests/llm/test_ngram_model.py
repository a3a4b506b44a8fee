"""Tests for the Bloom filter and the n-gram language model that reads counts from it."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from reelmart.llm.quality import bloom, ngram_scores
from reelmart.llm.quality.ngram_counts import train_ngram_model
from reelmart.llm.quality.ngram_scores import HEAPS_EXPONENT, HEAPS_FACTOR, score_texts
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import documents, make_edge_case_rows


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def ngrams(text, length):
    padded = [None, *tokens(text)]
    ends = range(max(length, 2), len(padded) + 1)
    return [tuple(padded[end - length : end]) for end in ends]


@pytest.fixture(scope="module")
def model(odd_docs):
    return train_ngram_model(odd_docs.where("doc_id % 2 = 0"), order=3)


@pytest.fixture(scope="module")
def counts():
    texts = [
        text
        for doc_id, text, *_ in make_edge_case_rows()
        if doc_id is not None and doc_id % 2 == 0
    ]
    return Counter(
        ngram for text in texts for n in (1, 2, 3) for ngram in ngrams(text, n)
    )


@pytest.fixture(scope="module")
def scores(odd_docs, model):
    return collect_sorted_rows(score_texts(odd_docs, model))


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**62, size=40_000)
    counts = np.concatenate([rng.zipf(1.7, 19_999), [2**50], np.zeros(20_000, int)])
    cells = bloom.build_filter(keys[counts > 0], counts[counts > 0])
    levels = bloom.read_levels(
        cells, keys, np.zeros_like(keys), np.full_like(keys, len(cells))
    )
    errors = levels - np.array([count.bit_length() for count in counts.tolist()])
    assert errors.min() == 0
    assert np.mean(errors > 0) < 0.02


def test_base_scores_match_reference_unigram_model(model, counts, scores):
    unigram_counts = {
        ngram[0]: count for ngram, count in counts.items() if len(ngram) == 1
    }
    assert (model.train_tokens, model.vocabulary) == (
        sum(unigram_counts.values()),
        len(unigram_counts),
    )
    texts = {doc_id: text for doc_id, text, *_ in make_edge_case_rows()}
    assert len(scores) == len(make_edge_case_rows())
    for doc_id, n_tokens, n_known, base_score, _ in scores:
        token_counts = [unigram_counts.get(token, 0) for token in tokens(texts[doc_id])]
        assert (n_tokens, n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        denominator = model.train_tokens + model.vocabulary + 1
        assert base_score == pytest.approx(
            sum(math.log10((c + 1) / denominator) for c in token_counts)
        )


def test_scores_approximate_exact_count_scores(model, counts, scores):
    def compute_exact_score(text):
        padded, log_prob = [None, *tokens(text)], 0
        for end in range(2, len(padded) + 1):
            prob = (counts[padded[end - 1],] + 1) / (
                model.train_tokens + model.vocabulary + 1
            )
            for ngram in (tuple(padded[end - n : end]) for n in (2, 3) if n <= end):
                context_count = counts[ngram[:-1]]
                weight = HEAPS_FACTOR * max(context_count, 1) ** HEAPS_EXPONENT
                prob = (counts[ngram] + weight * prob) / (context_count + weight)
            log_prob += math.log10(prob)
        return log_prob

    texts = {doc_id: text for doc_id, text, *_ in make_edge_case_rows()}
    for doc_id, n_tokens, *_, score in scores:
        assert score < 0
        assert score == pytest.approx(
            compute_exact_score(texts[doc_id]), abs=1 + 0.04 * n_tokens
        )


def test_sharded_lookup_matches_broadcast_scores(odd_docs, model, scores, monkeypatch):
    monkeypatch.setattr(ngram_scores, "BUNDLE_BYTES", 50_000)
    assert (
        collect_sorted_rows(score_texts(odd_docs, model, max_broadcast_bytes=0))
        == scores
    )


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark):
    rng = random.Random(5)

    def generate_random_walk():
        positions = np.cumsum(rng.choices([1, 2, 3], k=200))
        return [f"w{position % 97}" for position in positions]

    model = train_ngram_model(
        documents(spark, [" ".join(generate_random_walk()) for _ in range(100)])
    )
    words = generate_random_walk()
    texts = [" ".join(words), " ".join(rng.sample(words, len(words)))]
    (*_, base_score, ordered_score), (*_, shuffled_score) = collect_sorted_rows(
        score_texts(documents(spark, texts), model)
    )
    assert ordered_score > base_score + 100 and base_score > shuffled_score


def test_model_trained_on_empty_input_scores_zero(spark, no_docs):
    model = train_ngram_model(no_docs)
    assert collect_sorted_rows(score_texts(documents(spark, ["a b"]), model)) == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert score_texts(no_docs, model).collect() == []
