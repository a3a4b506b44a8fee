"""Count WordPiece tokens in linear time without materializing them (Song et al., 2021).

Greedy longest-match-first normally rescans the rest of a word after every piece. Here the
vocabulary is a trie in which each node stores the precomputed result of a mismatch: the number of
pieces to emit (`pops`) and a link to the node for the remaining suffix (`failure`). Each character
is therefore read only once.
"""

import re
from collections import deque
from collections.abc import Iterable
from pathlib import Path
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from reelmart.llm.common.tasks import Columns, apply_text_udf

PIECES_FILE = "piece_bpe_32k.model"

MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_CHARS = 32

# A word is a run of letters, digits and underscores, or any other single non-whitespace character.
WORD = re.compile(r"\w+|\S")

_WORD_START, _WORD_REST, _NOWHERE = 0, 1, -1


class PieceAutomaton:
    """Matches `initial` pieces at the start of a word, and `continuation` pieces after them."""

    def __init__(self, initial: Iterable[str], continuation: Iterable[str]) -> None:
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(_WORD_START, piece) for piece in initial if piece
        }
        terminal_nodes |= {
            self._insert(_WORD_REST, piece) for piece in continuation if piece
        }
        self.failure = [_NOWHERE] * len(self.children)
        self.pops = [0] * len(self.children)
        # Failure links point to shorter strings, so breadth-first traversal sets their links first.
        queue = deque([_WORD_START, _WORD_REST])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.pops[node] = _WORD_REST, 1
                else:
                    self._link(node, parent, character)

    @classmethod
    def from_file(cls, path: str) -> Self:
        return cls(*read_pieces(path))

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching fails."""
        children = self.children
        failure = self.failure
        pops = self.pops
        node, num_pieces = _WORD_START, 0
        for character in word:
            while character not in children[node]:
                num_pieces += pops[node]
                if (node := failure[node]) == _NOWHERE:
                    return 0
            node = children[node][character]
        while node != _WORD_REST:
            num_pieces += pops[node]
            if (node := failure[node]) == _NOWHERE:
                return 0
        return num_pieces

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self.children[node].setdefault(character, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _link(self, node: int, parent: int, character: str) -> None:
        fallback = self.failure[parent]
        num_pops = self.pops[parent]
        while fallback != _NOWHERE and character not in self.children[fallback]:
            fallback, num_pops = self.failure[fallback], num_pops + self.pops[fallback]
        if fallback != _NOWHERE:
            self.failure[node], self.pops[node] = (
                self.children[fallback][character],
                num_pops,
            )


class _TokenCountCache(dict):
    """A bounded cache of `PieceAutomaton.count` results, keyed by word."""

    def __init__(self, automaton: PieceAutomaton) -> None:
        self.automaton = automaton

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        num_pieces = self.automaton.count(word)
        if len(word) <= MAX_CACHED_WORD_CHARS:
            self[word] = num_pieces
        return num_pieces


def read_pieces(path: str) -> tuple[list[str], list[str]]:
    """Read the word-initial and continuation pieces from a vocabulary file.

    In a SentencePiece `.model`, "▁" marks initial pieces. Words can also start with a bare
    "▁", so every single-character piece is initial too. Any other file lists one piece per
    line, with continuation pieces prefixed by "##".
    """
    if not path.endswith(".model"):
        pieces = Path(path).read_text(encoding="utf-8").split("\n")
        return [p for p in pieces if p[:2] != "##"], [
            p[2:] for p in pieces if p[:2] == "##"
        ]
    model = SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(model.vocab_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    continuation = [piece for piece in pieces if piece[0] != "▁"]
    initial = [piece[1:] for piece in pieces if piece[0] == "▁"]
    return initial + [piece for piece in continuation if len(piece) == 1], continuation


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for each row.

    A word that fails greedy matching counts as one unknown token. Word length is unlimited. Null
    and empty texts have zero counts. Duplicate rows and rows with null ids are counted normally,
    and empty input produces no rows. No shuffle is required.
    """
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        _TokenCountCache(automaton)
    )

    def count_text(text: bytes) -> tuple[int, int, int]:
        piece_counts = list(
            map(broadcast_cache.value.__getitem__, WORD.findall(text.decode()))
        )
        n_unknown = piece_counts.count(0)
        return len(piece_counts), sum(piece_counts) + n_unknown, n_unknown

    def count_batch(texts: pa.Array) -> Columns:
        return list(zip(*map(count_text, texts.to_pylist())))

    counts = apply_text_udf(
        docs.sparkSession, count_batch, "n_words long, n_tokens long, n_unknown long"
    )
    return docs.select("doc_id", counts.alias("it")).select("doc_id", "it.*")
