"""Tests for the WordPiece automaton, checked against greedy matching and the tokenizers library."""

from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from reelmart.llm.tokens.encoder import tokenizer_path
from reelmart.llm.tokens.wordpiece import (
    PIECES_FILE,
    WORD,
    PieceAutomaton,
    count_tokens,
    read_pieces,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import make_edge_case_rows

VOCAB_STRATEGY = st.sets(st.text("abc", min_size=1, max_size=5), max_size=25)


def count_greedy_tokens(word, initial, continuing):
    count, pieces = 0, initial
    while word:
        longest = max(
            (piece for piece in pieces if word.startswith(piece)), key=len, default=""
        )
        if not longest:
            return 0
        word, count, pieces = word[len(longest) :], count + 1, continuing
    return count


@given(
    VOCAB_STRATEGY,
    VOCAB_STRATEGY,
    st.sets(st.sampled_from("abc")),
    st.lists(st.text("abc", min_size=1)),
)
def test_counts_match_greedy_reference(initial, continuing, letters, words):
    initial = initial | letters
    continuing = continuing | letters
    automaton = PieceAutomaton(initial, continuing)
    for word in words:
        assert automaton.count(word) == count_greedy_tokens(word, initial, continuing)


def test_long_partial_match_does_not_backtrack():
    automaton = PieceAutomaton(["a"], ["a", "a" * 5000 + "b"])
    assert automaton.count("a" * 500_000) == 500_000


def test_parses_continuation_prefix_in_vocab_file(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##aff\n##able\n##a\n")
    automaton = PieceAutomaton.from_file(str(tmp_path / "vocab.txt"))
    assert [automaton.count(word) for word in ("unaffable", "able", "unx")] == [3, 0, 0]


def test_edge_case_counts_match_tokenizers_library(odd_docs, no_docs):
    initial, continuing = read_pieces(tokenizer_path(PIECES_FILE))
    pieces = dict.fromkeys(["[UNK]", *initial, *(" " + piece for piece in continuing)])
    reference = WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)},
        continuing_subword_prefix=" ",
        max_input_chars_per_word=100,
    )
    expected = Counter()
    for doc_id, text, *_ in make_edge_case_rows():
        words = WORD.findall(text or "")
        short_word_tokens = [
            token.id
            for word in words
            if len(word) <= 100
            for token in reference.tokenize(word)
        ]
        x_only_vocabs = [
            [piece for piece in vocab if set(piece) == {"x"}]
            for vocab in (initial, continuing)
        ]
        n_long_word_tokens = sum(
            count_greedy_tokens(word, *x_only_vocabs)
            for word in words
            if len(word) > 100
        )
        expected[
            doc_id,
            len(words),
            len(short_word_tokens) + n_long_word_tokens,
            short_word_tokens.count(0),
        ] += 1
    automaton = PieceAutomaton(initial, continuing)
    assert Counter(collect_sorted_rows(count_tokens(odd_docs, automaton))) == expected
    assert count_tokens(no_docs, automaton).collect() == []
