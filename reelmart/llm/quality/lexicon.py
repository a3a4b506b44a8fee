"""A weighted list of offensive terms, matched in one pass by an Aho-Corasick automaton."""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import ahocorasick

from reelmart.llm.quality.folding import tokenize_and_fold, generate_spelling_variants

# Harmless English phrases that contain a word often used as an insult.
EXCEPTIONS = (
    "chicken breast*",
    "clown fish",
    "dumb waiter*",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash can",
    "trash cans",
)

# Matches keep roughly their full weight in texts of up to this many words. In longer texts, weights
# decay with the square root of the length, so a single match does not flag a long document and
# padding cannot easily hide heavily toxic content.
SHORT_TEXT_WORDS = 50


def length_scale(num_words: int) -> float:
    return 1 / math.sqrt(1 + num_words / SHORT_TEXT_WORDS)


@dataclass(frozen=True)
class Lexicon:
    """Terms with log-odds weights, plus `bias`, the log-odds of a text with no matches.

    A term is a word or phrase and matches whole words; a trailing `*` matches any suffix.
    Matches contained in one of the `exceptions` are ignored.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = EXCEPTIONS

    def assess(self, text: str) -> tuple[float, Counter[str]]:
        """Return the probability that a text is toxic and the match count for each term."""
        words = tokenize_and_fold(text)
        matches = self.matches(words)
        weight = sum(self.weights[term] * count for term, count in matches.items())
        return (
            0.5 + 0.5 * math.tanh((self.bias + weight * length_scale(len(words))) / 2),
            matches,
        )

    def matches(self, words: Sequence[str]) -> Counter[str]:
        """Count each term's occurrences in folded words, excluding those within exception phrases."""
        if not len(self._automaton):
            return Counter()
        hits, exception_spans = [], []
        for end, (length, is_whole_word, terms) in self._automaton.iter(
            f" {' '.join(words)} "
        ):
            span = (end - length, end - is_whole_word)
            if terms:
                hits += [(span, term) for term in terms]
            else:
                exception_spans.append(span)
        exception_spans.sort()
        starts = [start for start, _ in exception_spans]
        max_ends = list(
            accumulate((end for _, end in exception_spans), max, initial=-1)
        )
        return Counter(
            t for (start, end), t in hits if max_ends[bisect_right(starts, start)] < end
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        patterns: dict[str, list[str]] = {}
        for term in self.weights:
            for pattern in _build_term_patterns(term):
                patterns.setdefault(pattern, []).append(term)
        patterns |= {
            pattern: []
            for phrase in self.exceptions
            for pattern in _build_term_patterns(phrase)
        }
        automaton = ahocorasick.Automaton()
        for pattern, terms in patterns.items():
            if pattern.strip():
                automaton.add_word(
                    pattern, (len(pattern), pattern.endswith(" "), terms)
                )
        automaton.make_automaton()
        return automaton


def _build_term_patterns(term: str) -> list[str]:
    return generate_spelling_variants(
        " " + " ".join(tokenize_and_fold(term)) + ("" if term.endswith("*") else " ")
    )
