"""Word tokenization for the classifiers. A word is a lowercased run of letters and digits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrate.llm.batches import TextBuffer, counts_to_offsets

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# Maps the UTF-8 prefixes of Latin-1 symbols, general punctuation and CJK punctuation to the character's byte length.
_PUNCTUATION = {b"\xc2": 2, b"\xe2\x80": 3, b"\xe3\x80": 3}


class Words:
    """The words in a batch of texts. The words of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = TextBuffer.of(pc.utf8_lower(texts))
        is_word_byte = _IS_WORD_BYTE[self.texts.bytes]
        for prefix, length in _PUNCTUATION.items():
            positions = np.flatnonzero(self.texts.bytes == prefix[0])
            positions = positions[
                self.texts.bytes[positions + len(prefix) - 1] == prefix[-1]
            ]
            is_word_byte[positions[:, None] + np.arange(length)] = False
        self.starts, self.ends = self.texts.runs(is_word_byte)
        self.counts = self.texts.counts(self.starts)
        self.offsets = counts_to_offsets(self.counts)
        self.owners = self.texts.owners(self.starts)
        self.hashes = self.texts.hashes(self.starts, self.ends)

    def opens_text(self) -> np.ndarray:
        """Return a boolean mask marking the first word of each text."""
        return np.diff(self.owners, prepend=-1) > 0

    def in_characters(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in the buffer to character offsets within their texts."""
        continuation_positions = np.flatnonzero(self.texts.bytes & 0xC0 == 0x80)
        text_starts = self.texts.offsets[text_indices]
        return (
            positions
            - text_starts
            - (
                continuation_positions.searchsorted(positions)
                - continuation_positions.searchsorted(text_starts)
            )
        )
