"""Token ids of whole texts, with each distinct word encoded only once per worker."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from reelrate.llm.batches import TextBuffer, to_list_array

_CACHE_BYTES = 24 << 20
_ENCODED_AT_ONCE, _JOINED_AT_ONCE = 2048, 256
# Letters that normalizing only lower-cases, and between which the split rule never cuts.
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_BYTE_LEVEL_SPACE = "\N{LATIN CAPITAL LETTER G WITH DOT ABOVE}"

# The normalizers and the split rule of tokenizers that drop white space and part letters from punctuation.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


class WordCache:
    """Remembers the ids that ``encode_new`` gave for words, up to a fixed number of bytes."""

    def __init__(self, encode_new: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode_new = encode_new
        # Flat arrays take a fraction of the memory of a dictionary. A word's row is found by its hash.
        self._words = pa.array([""], pa.large_string())
        self._ids = pa.array([[]], pa.list_(pa.uint32()))
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)

    def encode(
        self, texts: TextBuffer, cuts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words between ``cuts``, which include the edges of the texts, and each text's offset."""
        words = TextBuffer(texts.bytes, cuts).strings().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(cuts, texts.offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        spelled = TextBuffer.of(words)
        hashes = spelled.hashes(spelled.offsets[:-1], spelled.offsets[1:])
        ascending = np.argsort(hashes)
        places = np.empty(len(hashes), np.int64)
        places[ascending] = self._hashes.searchsorted(hashes[ascending])
        rows = self._rows[places]
        missing = np.flatnonzero(
            pc.not_equal(self._words.take(rows), words).to_numpy(zero_copy_only=False)
        )
        missing = missing[np.argsort(hashes[missing])]
        rows[missing] = len(self._words) + np.arange(len(missing))
        ids = pa.concat_arrays([self._ids, self._encode_new(words.take(missing))])
        if self._words.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, words.take(missing)]),
                ids,
            )
            self._hashes = np.insert(self._hashes, places[missing], hashes[missing])
            self._rows = np.insert(self._rows, places[missing], rows[missing])
        return ids.take(rows)


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` for a tokenizer's JSON definition.

    Where the definition shows that a word's ids don't depend on its neighbours, they are looked up in a
    bounded cache, which is several times faster. Any other tokenizer gets the texts as they are.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.wordwise = _is_word_level(json.loads(definition))
        self._plain = _PlainWordEncoder(self._tokenizer) if self.wordwise else None
        self._cache = WordCache(self._encode_new)

    def encode(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, as unsigned 32-bit numbers, and each text's offset."""
        if not self.wordwise:
            ids = self._encode_each(values.fill_null(""))
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        texts = TextBuffer.of(values)
        return self._cache.encode(texts, _word_boundaries(texts))

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        plain = pc.match_substring_regex(
            words, f"^[ \n]?[{_LATIN_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        ids = pa.concat_arrays(
            [
                self._encode_each(words.filter(~plain)),
                self._plain.encode(words.filter(plain)),
            ]
        )
        return ids.take(np.argsort(np.argsort(plain, kind="stable")))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        parts = (
            texts.slice(start, _ENCODED_AT_ONCE).to_pylist()
            for start in range(0, len(texts), _ENCODED_AT_ONCE)
        )
        encoded = (
            self._tokenizer.encode_batch_fast(part, add_special_tokens=False)
            for part in parts
        )
        return pa.array(
            [encoding.ids for part in encoded for encoding in part],
            pa.list_(pa.uint32()),
        )


class _PlainWordEncoder:
    """Hands words of plain letters straight to a tokenizer's model, many in one text. Its word ends part the ids."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._bare = Tokenizer(tokenizer.model)
        self._bare.normalizer = normalizers.ByteLevel()
        self._bare.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(_BYTE_LEVEL_SPACE)
        vocabulary = self._bare.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [number for token, number in vocabulary.items() if token.endswith(suffix)]
        ] = True

    def encode(self, words: pa.Array) -> pa.ListArray:
        lowered = pc.utf8_lower(pc.ascii_ltrim_whitespace(words)).cast(pa.string())
        texts = pc.binary_join(
            to_list_array(
                [*range(0, len(words), _JOINED_AT_ONCE), len(words)], lowered
            ),
            " ",
        )
        parts = (
            np.array(self._bare.encode_batch_fast([text])[0].ids, np.uint32)
            for text in texts.to_pylist()
        )
        ids = np.concatenate([np.empty(0, np.uint32), *parts])
        return to_list_array(
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1), ids
        )


def _is_word_level(definition: dict) -> bool:
    splitters = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    added = [token["content"] for token in definition["added_tokens"]]
    model = definition["model"]
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and splitters[:1] == [_WORD_LEVEL_SPLIT]
        and [(step["type"], step.get("add_prefix_space")) for step in splitters[1:]]
        == [("ByteLevel", False)]
        and not any(token.isalpha() or set(token) & set(" \n.,") for token in added)
        and bool(suffix := model.get("end_of_word_suffix"))
        and all(
            byte + end in model["vocab"]
            for byte in pre_tokenizers.ByteLevel.alphabet()
            for end in ("", suffix)
        )
    )


def _word_boundaries(texts: TextBuffer) -> np.ndarray:
    """The edges of the texts, and the places before a space, a line feed, or a stop or comma after a letter."""
    data = texts.bytes
    cut = np.append((data == ord(" ")) | (data == ord("\n")), True)
    after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    cut[1:-1] |= after_letter & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    cut[texts.offsets] = True
    return np.flatnonzero(cut)
