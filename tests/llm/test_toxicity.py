"""Tests for toxicity text normalization, lexicon matching and training. Insults are synthetic."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelmart.llm.quality.folding import tokenize_and_fold
from reelmart.llm.quality.lexicon import Lexicon
from reelmart.llm.quality.toxicity import drop_toxic, learn_lexicon, score_toxicity
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, table

LEXICON = Lexicon({"idiot": 6, "loser*": 6, "trash": 6, "shut up": 3, "ass": 6})
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT",
        "1d10t",
        "іdіоt",
        "ｉｄｉｏｔ",
        "id​iot",
        "ídïôt",
        "id!ot",
        "1o$3rs",
        "𝐭𝐫𝐚𝐬𝐡",
        "tr@sh!",
    ],
)
def test_detects_obfuscated_insults(disguise):
    assert LEXICON.assess(f"you are a {disguise}, really")[0] > 0.5


@pytest.mark.parametrize(
    "text",
    [
        "a classic passage",
        "Put it in the TRASH can.",
        "tr4sh bags",
        "page 455",
        "idiotic",
    ],
)
def test_ignores_substrings_numbers_and_exception_phrases(text):
    assert LEXICON.assess(text) == LEXICON.assess("")


def test_exception_phrase_suppresses_only_matches_within_its_span():
    assert LEXICON.assess("trash trash can trash, shut  up")[1] == {
        "trash": 2,
        "shut up": 1,
    }


def test_matches_at_end_of_long_text_are_detected_but_downweighted():
    filler = "word " * 50_000
    assert LEXICON.assess("")[0] < LEXICON.assess(filler + "idiot")[0] < 0.5
    assert LEXICON.assess(filler + "idiot " * 100)[0] > 0.5


@given(st.lists(st.sampled_from(["a", "ab", "abc", "b", "c"]), max_size=12))
def test_term_counts_match_brute_force_scan(words):
    lexicon = Lexicon(
        dict.fromkeys(["a", "ab*", "a b", "b"], 1), exceptions=["b c", "c a b"]
    )

    def find_spans(phrase):
        parts = phrase.split()
        starts = (i for i in range(len(words)) if words[i : i + len(parts)] == parts)
        return [(i, i + len(parts)) for i in starts]

    matches = [(term, span) for term in ("a", "a b", "b") for span in find_spans(term)]
    matches += [("ab*", span) for span in find_spans("ab") + find_spans("abc")]
    exception_spans = find_spans("b c") + find_spans("c a b")
    expected_terms = (
        t
        for t, (i, j) in matches
        if not any(a <= i and j <= b for a, b in exception_spans)
    )
    assert lexicon.matches(words) == Counter(expected_terms)


@given(st.text())
def test_normalizes_and_scores_arbitrary_text(text):
    assert all(word.split() == [word] for word in tokenize_and_fold(text))
    assert 0 <= LEXICON.assess(text)[0] <= 1


def test_learned_lexicon_classifies_held_out_documents(spark):
    rng = random.Random(1)
    insults = ["grobnik", "snarfle", "vexpot", "blurgh", "blurghed", "blurghing"]
    labels = [doc_id % 7 == 0 for doc_id in range(700)]
    texts = []
    for doc_id, is_toxic in enumerate(labels):
        words = generate_text(rng, rng.randint(5, 300)).split()
        for _ in range(is_toxic * (2 + len(words) // 60)):
            insult = rng.choice(insults)
            words.insert(
                rng.randrange(len(words)), insult.replace("o", "0o"[doc_id < 500])
            )
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    train_labels = [(n, int(labels[n])) for n in range(500)] + [
        (0, 0),
        (3, None),
        (None, 1),
        (9999, 1),
    ]
    lexicon = learn_lexicon(
        docs, table(spark, train_labels, LABELS_SCHEMA), max_examples=400
    )
    assert "blurgh*" in lexicon.weights
    scores = score_toxicity(docs.where("doc_id >= 500"), lexicon).collect()
    assert [
        row.doc_id for row in scores if (row.score >= 0.5) != labels[row.doc_id]
    ] == []


def test_scores_and_filters_edge_case_rows_preserving_schema(odd_docs):
    lexicon = Lexicon({"three words": 1, "ecole": 9})
    expected = Counter(
        (i, lexicon.assess(text or "")[0]) for i, text, *_ in make_edge_case_rows()
    )
    assert (
        Counter(row[:2] for row in score_toxicity(odd_docs, lexicon).collect())
        == expected
    )
    filtered_df = drop_toxic(odd_docs, lexicon)
    assert filtered_df.schema == odd_docs.schema
    assert filtered_df.count() == len(make_edge_case_rows()) - 2


def test_lexicon_trained_on_empty_input_predicts_non_toxic(spark, no_docs):
    lexicon = learn_lexicon(no_docs, table(spark, [], LABELS_SCHEMA))
    assert lexicon.assess("any text")[0] < 0.5
    assert score_toxicity(no_docs, lexicon).collect() == []
