"""Character folding that normalizes obfuscated spellings of a word to the same form."""

import re
import unicodedata
from itertools import product

# Maps each Latin letter to its lookalikes: digits, symbols, and Cyrillic, Greek and other letters.
HOMOGLYPHS = {
    "a": "4@аАαΑɑ",
    "b": "8ВвΒβьЬ",
    "c": "сСϲϹ",
    "d": "ԁđ",
    "e": "3еЕεΕє",
    "g": "9ɡ",
    "h": "НнһΗ",
    "i": "1іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏł",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "0оОοΟø",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "5$ѕЅ",
    "t": "7тТτΤ",
    "u": "υս",
    "v": "ν",
    "w": "ωԝ",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}

MAX_AMBIGUOUS_LETTERS = 4

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_STANDALONE_NUMBER_PATTERN = re.compile(r"[0-9](?<![\w@$][0-9])[0-9]*+(?![\w@$])")
_STROKE_IN_WORD_PATTERN = re.compile(r"[!|](?<=\w.)(?=[a-z0-9])")


class _FoldingTable(dict):
    """A translation table that computes and caches each character's mapping on first use."""

    def __missing__(self, codepoint: int) -> str:
        decomposed = unicodedata.normalize(
            "NFKD", _HOMOGLYPH_TO_LATIN.get(chr(codepoint), chr(codepoint))
        )
        casefolded = "".join(
            _HOMOGLYPH_TO_LATIN.get(char, char) for char in decomposed
        ).casefold()
        visible = (
            char
            for char in casefolded
            if unicodedata.category(char) not in ("Mn", "Me", "Cf")
        )
        letters = (_HOMOGLYPH_TO_LATIN.get(char, char) for char in visible)
        self[codepoint] = "".join(
            c if unicodedata.category(c)[0] in "LMN" else " " for c in letters
        )
        return self[codepoint]


_FOLDING_TABLE = _FoldingTable()


def tokenize_and_fold(text: str) -> list[str]:
    """Split into words, normalizing case, accents, invisible characters, homoglyphs and leetspeak.

    Standalone numbers are dropped, since they are not obfuscated words.
    """
    return (
        _STANDALONE_NUMBER_PATTERN.sub(" ", _STROKE_IN_WORD_PATTERN.sub("i", text))
        .translate(_FOLDING_TABLE)
        .split()
    )


def generate_spelling_variants(folded: str) -> list[str]:
    """Return the variants of a folded phrase where "1", "!" or "|" (folded to "i") replace "l".

    If "l" occurs more than `MAX_AMBIGUOUS_LETTERS` times, either all or none are replaced.
    """
    if folded.count("l") > MAX_AMBIGUOUS_LETTERS:
        return [folded, folded.replace("l", "i")]
    return list(
        map("".join, product(*("li" if letter == "l" else letter for letter in folded)))
    )
