"""Encode text as token ids using a byte-level BPE file from the `tokenizers` library."""

import json
import os
import re
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, decoders, pre_tokenizers

from reelmart.llm.common.arrays import (
    to_binary_column,
    unpack_binary_column,
    lengths_to_offsets,
    concat_ranges,
)

# The dtype used to pack token ids into binary columns for transfer between tasks.
ID = np.dtype("<u4")

END_ID = 0
BYTE_BPE_FILE = "byte_bpe_50k.json"

MAX_CACHED_WORDS = 800_000
MAX_CACHED_WORD_BYTES = 48
WORDS_PER_CALL = 2000
WORDS_PER_RUN = 32

# A space followed by UTF-8 Latin or Cyrillic letters. The pre-tokenizer never splits such a word,
# and no token spans two of them, so runs of these words can go directly to the BPE merge step.
_PLAIN_WORD = re.compile(rb" (?:[A-Za-z]++|\xc3[^\x97\xb7]|[\xc4\xc5\xd0\xd1].)++")

# Matches vocabulary entries with a space (encoded as "Ġ") after a non-whitespace character.
_INNER_SPACE = re.compile("[^ĠĊĉč]Ġ")


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_SPACES, _STOPS = b" \n", b".,;:!?"
_IS_SPACE = _byte_mask(_SPACES)
_MAY_START_WORD = _byte_mask(_SPACES + _STOPS)
_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])

# The second-to-last UTF-8 bytes of non-ASCII whitespace characters.
_MAY_BE_WIDE_SPACE = _byte_mask(b"\x80\x81\x9a\xa0\xc2")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return str(Path(folder, name))


class Encoder:
    """Encodes texts to the same ids as the `tokenizers` library, appending `end_id` to each.

    Byte-level BPE pre-tokenizes text into words and never merges across word boundaries. This class
    splits at a subset of those boundaries, so each distinct word only needs to be encoded once. The
    tokenizer file is read on the driver and its contents are serialized with the encoder.
    """

    def __init__(self, path: str, end_id: int = END_ID) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end = np.array([end_id], ID).tobytes()
        self._known: dict[bytes, bytes] = {}
        if not _splits_at_word_boundaries(json.loads(self._definition)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, returning the concatenated token ids and each text's offset."""
        data, text_offsets = unpack_binary_column(texts, np.uint8)
        starts = _word_start_mask(data)
        starts[text_offsets[:-1][np.diff(text_offsets) > 0]] = True
        starts = np.flatnonzero(starts)
        # Insert an empty word after each text as a placeholder for the end id.
        words_before = np.searchsorted(starts, text_offsets)
        word_offsets = np.append(
            np.insert(starts, words_before[1:], text_offsets[1:]), len(data)
        )
        words = to_binary_column(data, word_offsets).dictionary_encode()
        packed_ids = self._word_ids(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, offsets = unpack_binary_column(pa.array(packed_ids, pa.large_binary()), ID)
        indices = words.indices.to_numpy().astype(np.intp)
        lengths = np.diff(offsets).take(indices)
        first_words = words_before + np.arange(len(text_offsets))
        return (
            ids.take(concat_ranges(offsets.take(indices), lengths)),
            lengths_to_offsets(lengths)[first_words],
        )

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        cache = self._known
        cache[b""] = self._end
        packed_ids = list(map(cache.get, words))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        miss_groups = {False: [], True: []}
        for i in cache_misses:
            miss_groups[_PLAIN_WORD.fullmatch(words[i]) is not None].append(i)
        for is_plain, group in miss_groups.items():
            for indices in batched(group, WORDS_PER_CALL):
                batch = [words[i] for i in indices]
                for i, word, ids in zip(
                    indices, batch, self._encode_words(batch, is_plain)
                ):
                    packed_ids[i] = ids
                    if len(word) <= MAX_CACHED_WORD_BYTES:
                        cache[word] = ids
        if len(cache) > MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            for _ in range(len(cache) - MAX_CACHED_WORDS * 3 // 4):
                cache.popitem()
        return packed_ids

    def _encode_words(self, words: list[bytes], is_plain: bool) -> np.ndarray:
        runs = map(b"".join, batched(words, WORDS_PER_RUN)) if is_plain else words
        (encoding,) = (
            self._run_tokenizer if is_plain else self._tokenizer
        ).encode_batch_fast(
            [[run.decode() for run in runs]],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, ID)
        word_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return to_binary_column(ids, offsets).to_numpy(zero_copy_only=False)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _run_tokenizer(self) -> Tokenizer:
        """The tokenizer for runs of plain words, with regex splitting disabled when safe."""
        decoder = decoders.ByteLevel()
        space_tokens = filter(_INNER_SPACE.search, self._tokenizer.get_vocab())
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if any(decoder.decode([token]).strip() for token in space_tokens) or any(
            map(str.isalpha, added_tokens)
        ):
            return self._tokenizer
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. Each vocabulary character is one byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return sizes


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Flag whitespace that follows a visible character, and punctuation that follows a letter."""
    mask = _MAY_START_WORD.take(data)
    positions = np.flatnonzero(mask)
    prev_byte, prev2_byte = (data.take(positions - lag, mode="clip") for lag in (1, 2))
    follows_visible = np.where(
        prev_byte < 0x80, prev_byte > 0x20, ~_MAY_BE_WIDE_SPACE.take(prev2_byte)
    )
    mask[positions] = np.where(
        _IS_SPACE.take(data.take(positions)),
        follows_visible,
        _IS_LETTER.take(prev_byte),
    )
    return mask


def _splits_at_word_boundaries(definition: dict) -> bool:
    """Return whether the tokenizer always splits at the positions flagged by `_word_start_mask`."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens_are_safe = all(
        token["content"].isascii()
        and not _MAY_START_WORD[list(token["content"].encode())].any()
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition["added_tokens"]
    )
    return (
        added_tokens_are_safe
        and definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
