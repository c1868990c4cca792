"""Vectorized word tokenization of text batches, without creating a Python object per token."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faunaflow.llm.batches import (
    strings_to_buffers,
    mix64,
    counts_to_offsets,
    concat_ranges,
    buffers_to_strings,
)
from faunaflow.session import register_module_by_value

register_module_by_value(__name__)

# Separator sets. All are ASCII, so splitting on bytes never breaks a multi-byte character.
WHITESPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_ALPHABETIC = bytes(code for code in range(128) if not chr(code).isalpha())

LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """The tokens of all ``texts`` in order, with A-Z lowercased. Null texts have no tokens.

    Text ``i`` has ``counts[i]`` tokens, starting at token index ``bounds[i]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes):
        terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        self._original, self._text_starts = strings_to_buffers(terminated)
        translation = bytes.maketrans(separators, b" " * len(separators)).lower()
        self._data = np.frombuffer(
            self._original.tobytes().translate(translation), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self._data != ord(" "), prepend=False))
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def encoded(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode the tokens, returning token IDs and the vocabulary they index."""
        token_bytes = np.frombuffer(
            self._data.tobytes().translate(None, b" "), np.uint8
        )
        encoded = buffers_to_strings(
            token_bytes, counts_to_offsets(self._ends - self._starts)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Hash each token in 8-byte blocks to a 64-bit value that is stable across batches."""
        padded = np.concatenate([self._data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self._data), "<u8", padded, strides=1)
        blocks = (self._ends - self._starts + 7) // 8
        starts = np.repeat(self._starts, blocks) + 8 * concat_ranges(
            np.zeros_like(blocks), blocks
        )
        remaining = np.repeat(self._ends, blocks) - starts
        block_values = uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        block_hashes = mix64(mix64(block_values) + remaining.view(np.uint64))
        return np.add.reduceat(block_hashes, counts_to_offsets(blocks)[:-1])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sliding window counts per text, and each window's first token index and width.

        A text with at least one token but fewer than ``width`` produces a single shorter window.
        """
        widths = np.minimum(self.counts, width)
        counts = np.where(widths, self.counts - widths + 1, 0)
        return (
            counts,
            concat_ranges(self.bounds[:-1], counts),
            np.repeat(widths, counts),
        )

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, token_indices, "right") - 1

    def characters(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the [start, end) character offsets of each token span within its text."""
        continuation_offsets = np.flatnonzero(self._original & 0xC0 == 0x80)
        text_start, start, end = (
            offset - np.searchsorted(continuation_offsets, offset)
            for offset in (
                self._text_starts[self.text_of(first)],
                self._starts[first],
                self._ends[last],
            )
        )
        return start - text_start, end - text_start
