"""Vectorized word tokenization and shingling of text batches, using NumPy on UTF-8 bytes.

All separators are ASCII and never occur inside a multibyte sequence, so no decoding is needed.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardcast.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, concat_ranges, mix64

WHITESPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, stored as byte ranges in a shared buffer.

    Text ``i`` contains the words from index ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    buffer: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
    ) -> TokenizedTexts:
        """Split texts on runs of separator bytes, lowercasing ASCII letters if ``lower`` is set."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        table = bytes.maketrans(separators, b" " * len(separators))
        # The padding lets ``hashes`` read eight bytes at any position inside a word.
        joined = b" ".join([b"", *encoded, b" " * 8]).translate(
            table.lower() if lower else table
        )
        buffer = np.frombuffer(joined, np.uint8)
        in_word = buffer != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = sizes_to_offsets(np.array([len(text) + 1 for text in encoded]))
        return cls(buffer, starts, ends, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spellings(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        offsets = sizes_to_offsets(self.ends - self.starts).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.buffer[self.buffer != _SPACE]),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.starts), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        n_chunks = (self.ends - self.starts + 7) >> 3
        chunk_starts = concat_ranges(self.starts, n_chunks, step=8)
        remaining = np.repeat(self.ends, n_chunks) - chunk_starts
        uint64_view = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=1)
        chunks = uint64_view[chunk_starts] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        chunks += remaining.view(np.uint64) * GOLDEN_GAMMA
        return np.diff(
            np.cumsum(mix64(chunks))[np.cumsum(n_chunks) - 1], prepend=np.uint64(0)
        )

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes, and the per-text offsets.

        A text with fewer than ``width`` words yields one shingle, or none if it has no words.
        """
        counts = self.counts
        # Zero-pad each text so that a short one still fills a whole shingle.
        text_starts = self.bounds[:-1] + np.arange(len(counts)) * width
        padded = np.zeros(len(self.starts) + len(counts) * width, np.uint64)
        padded[concat_ranges(text_starts, counts)] = self.hashes()
        sizes = np.maximum(counts - width + 1, counts > 0)
        shingles = shingle_hashes(padded, width)[concat_ranges(text_starts, sizes)]
        offsets = sizes_to_offsets(sizes)
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:stop].sort()
        is_new = np.ones(len(shingles), bool)
        is_new[1:] = shingles[1:] != shingles[:-1]
        is_new[offsets[:-1][sizes > 0]] = True
        return shingles[is_new], sizes_to_offsets(is_new)[offsets]


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` words."""
    count = max(len(word_hashes) - width + 1, 0)
    combined = np.full(count, width, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_GAMMA
        combined += word_hashes[offset : offset + count]
    return mix64(combined)
