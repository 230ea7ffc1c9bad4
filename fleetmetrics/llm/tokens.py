"""Encode text to token IDs with a ``tokenizers`` file and a per-worker word cache."""

import operator
import os
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetmetrics.llm.texts import to_binary_array, flatten_bytes

# Larger chunks have fewer distinct words per byte.
CHUNK_BYTES = 2**21

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 32
# Code point limit for the Latin, Greek and Cyrillic letters, which never combine with neighbours.
_END_OF_PLAIN_LETTERS = 0x530
_PROBE_TEXT = (
    "It's  a probe, of\tcuts.\n\n Ünï code!? 12,5: ΟΔΟΣ e\u0301; 漢字\u00a0 the\nend. "
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """Encodes texts exactly as the tokenizer does without special tokens, and appends ``end_id``.

    The tokenizer file is read at construction. Broadcast the encoder so each Python worker reuses
    its word cache across tasks. If a probe text shows that the tokenizer merges across word
    boundaries, the encoder falls back to encoding whole texts.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._tokenizer: Tokenizer | None = None
        self._known: dict[bytes, bytes] = {}
        self.end_id = end_id
        self.vocabulary_size = max(self._loaded().get_vocab_size(), end_id + 1)
        self.dtype = np.dtype("<u2" if self.vocabulary_size <= 2**16 else "<u4")
        self._by_word, self._spelling = True, _spelling(self._loaded())
        expected_ids = self._loaded().encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT]))[0][:-1].tolist() != expected_ids:
            self._by_word, self._spelling = False, {}

    def __getstate__(self) -> dict:
        return {**vars(self), "_tokenizer": None, "_known": {}}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token IDs and per-text offsets."""
        data, offsets = flatten_bytes(texts)
        is_boundary = (
            _word_boundary_mask(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        ids = ids.view(self.dtype)
        text_offsets = word_offsets[np.searchsorted(boundaries, offsets)]
        text_offsets //= self.dtype.itemsize
        return np.insert(ids, text_offsets[1:], self.end_id), text_offsets + np.arange(
            len(offsets)
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token IDs as one binary value, tokenizing only cache misses."""
        words = distinct_words.to_numpy(zero_copy_only=False)
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known = {
                word: self._known[word] for word in words if word in self._known
            }
        cached_ids = pa.array(list(map(self._known.get, words)), pa.binary())
        is_cache_miss = cached_ids.is_null()
        uncached_words = distinct_words.filter(is_cache_miss).cast(pa.string())
        ids = self._tokenize(uncached_words)
        is_cacheable = (
            pc.binary_length(uncached_words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        new_entries = words[is_cache_miss.to_numpy(False)], ids.to_numpy(False)
        self._known.update(zip(*(column[is_cacheable] for column in new_entries)))
        return pc.replace_with_mask(cached_ids, is_cache_miss, ids)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        tokenizer = self._loaded()
        char_map = self._spelling
        letters = "".join(map(chr, char_map)).strip()
        is_plain = pc.match_substring_regex(
            words, f"^ ?[{letters}]+$" if letters else "^$"
        )
        # Translating all words as one string is much cheaper than one call per word.
        mapped = (
            "\n".join(words.filter(is_plain).to_numpy(False))
            .translate(char_map)
            .split("\n")
        )
        plain_tokens = map(tokenizer.model.tokenize, mapped)
        fallback_words = iter(words.filter(pc.invert(is_plain)).to_numpy(False))
        ids, offsets = [], [0]
        for use_fast_path in is_plain.to_numpy(False).tolist():
            if use_fast_path:
                ids += [token.id for token in next(plain_tokens)]
            else:
                ids += tokenizer.encode(
                    next(fallback_words), add_special_tokens=False
                ).ids
            offsets.append(len(ids))
        return to_binary_array(np.array(ids, self.dtype), np.array(offsets))

    def _loaded(self) -> Tokenizer:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each plain letter, and a leading space, to its normalized, pre-tokenized form.

    This lets words made of these letters go directly to the model, at a third of the cost.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added = [
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if (
        not tokenizer.pre_tokenizer
        or any(map(str.isalpha, added))
        or len(pre_tokenize(" a")) != 1
    ):
        return {}
    char_map = {ord(" "): pre_tokenize(" a")[0].removesuffix("a")}
    for letter in filter(str.isalpha, map(chr, range(_END_OF_PLAIN_LETTERS))):
        if len(pieces := pre_tokenize(f"a{letter}a")) == 1:
            char_map[ord(letter)] = pieces[0][1:-1]
    return char_map


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a word-based tokenizer always splits.

    Boundaries fall between a visible character and whitespace, between a single newline and a
    letter, and between a letter and one of ``.,!?;:``. Visible characters are printable ASCII and
    U+00C0 to U+07FF, a range with no whitespace.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # Mark both bytes of each letter in U+00C0 to U+00FF, a range with only two non-letters.
    is_accented = (data[:-1] == 0xC3) & ~_isin(data[1:], "×÷".encode()[1::2])
    is_letter[:-1] |= is_accented
    is_letter[1:] |= is_accented
    is_boundary[1:-1] = is_visible[:-1] & _isin(data[1:], b" \t\n\r")
    is_boundary[1:-1] |= is_boundary[:-2] & _isin(data[:-1], b"\n") & is_letter[1:]
    is_boundary[1:-1] |= is_letter[:-1] & _isin(data[1:], b".,!?;:")
    return is_boundary


def _isin(data: np.ndarray, values: bytes) -> np.ndarray:
    return reduce(operator.ior, (data == value for value in values))
