"""Tokenizers whose tokens spell out a text byte by byte, so that each token has an exact byte range."""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelrate.llm.batches import (
    TextBuffer,
    to_list_array,
    counts_to_offsets,
    find_run_offsets,
)
from reelrate.llm.tokens import WordCache

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_WORDS_PER_CHUNK = 64
_ENCODE_BATCH_BYTES = 1 << 16
# The last byte but one in the UTF-8 forms of the white space beyond ASCII, and of the space mark.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x96, 0x9A, 0xA0, 0xC2])


class ByteTokenizer(ABC):
    """Encodes texts that begin with a space. Special tokens are neither added nor recognized in a text.

    ``spellings`` has the bytes of every id. A tokenizer is ``wordwise`` if no token and no split rule reaches
    across the start of a run of spaces. Its texts are then cut there, and a word is encoded once per worker.
    """

    def __init__(self, spellings: Sequence[bytes], wordwise: bool) -> None:
        self.spellings = pa.array(spellings, pa.large_binary())
        self.lengths = pc.binary_length(self.spellings).to_numpy()
        self.wordwise = wordwise
        self._cache = WordCache(self._encode_words)

    @abstractmethod
    def encode_plainly(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, straight from the tokenizer's library."""

    def encode(self, texts: TextBuffer) -> pa.ListArray:
        """The ids of each text; an empty text has none."""
        if not self.wordwise:
            return self._encode_each(texts)
        cut = np.append(
            (texts.bytes == ord(" ")) & _follows_non_whitespace(texts.bytes)[:-1], True
        )
        # A text's last byte stays with its word, as a lone space can't be encoded by a tokenizer that adds one.
        cut[texts.offsets[1:] - 1] = False
        cut[texts.offsets] = True
        ids, offsets = self._cache.encode(texts, np.flatnonzero(cut))
        return to_list_array(offsets, ids)

    def spells(self, ids: pa.ListArray, texts: TextBuffer) -> np.ndarray:
        """Whether the joined bytes of each list of ids are those of its text."""
        tokens = TextBuffer.of(self.spellings.take(ids.values))
        joined = TextBuffer(tokens.bytes, tokens.offsets[ids.offsets.to_numpy()])
        return pc.equal(joined.strings(), texts.strings()).to_numpy(
            zero_copy_only=False
        )

    def _encode_each(self, texts: TextBuffer) -> pa.ListArray:
        strings = texts.strings()
        parts = (
            strings[start:end]
            for start, end in pairwise(
                find_run_offsets(texts.offsets[:-1] // _ENCODE_BATCH_BYTES)
            )
        )
        encoded = [
            pa.array(self.encode_plainly(part.to_pylist()), pa.list_(pa.uint32()))
            for part in parts
        ]
        return pa.concat_arrays([pa.array([], pa.list_(pa.uint32())), *encoded])

    def _encode_words(self, values: pa.Array) -> pa.ListArray:
        """Encode many words as one text, which is far cheaper, and tell their ids apart by the bytes they spell."""
        words = TextBuffer.of(values)
        parted = ~_follows_non_whitespace(words.bytes)[words.offsets]
        parted[::_WORDS_PER_CHUNK] = parted[-1] = True
        runs = TextBuffer(words.bytes, words.offsets[parted])
        encoded = self._encode_each(runs)
        if not self.spells(encoded, runs).all():
            return self._encode_each(words)
        ids = encoded.values.to_numpy()
        return to_list_array(
            counts_to_offsets(self.lengths[ids]).searchsorted(words.offsets), ids
        )


class ByteLevelBpe(ByteTokenizer):
    """A byte-level tokenizer in the JSON format of the ``tokenizers`` library."""

    def __init__(self, content: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        definition = json.loads(content)
        vocabulary = self._tokenizer.get_vocab()
        byte_of = byte_level_alphabet()
        spellings = [b""] * (max(vocabulary.values()) + 1)
        for entry, number in vocabulary.items():
            spellings[number] = (
                bytes(map(byte_of.get, entry))
                if byte_of.keys() >= set(entry)
                else entry.encode()
            )
        splitter = definition["pre_tokenizer"] or {}
        wordwise = (
            definition["normalizer"] is None
            and [
                splitter.get(name) for name in ("type", "add_prefix_space", "use_regex")
            ]
            == ["ByteLevel", False, True]
            and all(token["special"] for token in definition["added_tokens"])
        )
        super().__init__(spellings, wordwise)

    def encode_plainly(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class SentencePieceTokenizer(ByteTokenizer):
    """A SentencePiece model, which supplies the leading space itself."""

    def __init__(self, content: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=content)
        spellings = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(number)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for number, piece in enumerate(
                map(model.id_to_piece, range(model.get_piece_size()))
            )
        ]
        keeps_spaces = (
            b"".join(spellings[number] for number in model.encode(" a  b "))
            == b"  a  b "
        )
        super().__init__(
            spellings,
            keeps_spaces and not any(b" " in piece.lstrip(b" ") for piece in spellings),
        )

    def encode_plainly(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode([text[1:] for text in texts], num_threads=1)


def read_tokenizer(path: str) -> tuple[bool, bytes]:
    """What :func:`load_tokenizer` needs to know of a file, for tasks that can't open it."""
    return path.endswith(".json"), Path(path).read_bytes()


def load_tokenizer(is_json: bool, content: bytes) -> ByteTokenizer:
    """The tokenizer of a ``.json`` definition or of a SentencePiece model."""
    return ByteLevelBpe(content) if is_json else SentencePieceTokenizer(content)


def byte_level_alphabet() -> dict[str, int]:
    """Printable Latin-1 bytes are written as themselves, and the others as the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(0x100)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + place): byte for place, byte in enumerate(others)
    }


def _follows_non_whitespace(data: np.ndarray) -> np.ndarray:
    """For every position and the end, whether what ends there is surely no white space."""
    printed = np.append(False, (data > 0x20) & (data != 0x7F))
    printed[2:] &= (data[1:] < 0x80) | ~_IS_MULTIBYTE_SPACE_BYTE[data[:-1]]
    return printed
