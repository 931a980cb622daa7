"""Tokenization of text batches into flat arrays, and fingerprinting by winnowing."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from bidtally.llm.arrays import counts_to_offsets, concat_ranges

# Token patterns: runs between ASCII whitespace, and runs of letters, digits and non-ASCII in lower-cased text.
WHITESPACE_SEPARATED_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch of texts. The words of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the texts as one sequence of word ids starting at 1, with a 0 terminating each text."""
        return np.insert(
            self.values.dictionary_encode().indices.to_numpy() + 1, self.offsets[1:], 0
        )

    def gram_hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of the k-gram of ``length`` words at each position, ignoring text boundaries."""
        encoded = self.values.dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh64_intdigest, unique_words), np.uint64)[
            encoded.indices.to_numpy()
        ]
        hashes = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
        for shift in range(length):
            hashes = (
                hashes * _HASH_MULTIPLIER + word_hashes[shift : shift + len(hashes)]
            )
        return hashes

    def joined(self, positions: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Split the words at ``positions`` into consecutive groups of sizes ``counts``, and join each with spaces."""
        word_lists = pa.ListArray.from_arrays(
            counts_to_offsets(counts), self.values.take(positions)
        )
        return pc.binary_join(word_lists, pa.scalar(b" ")).view(pa.string())

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the words in each ``[start, end)`` range, joined with spaces."""
        return self.joined(concat_ranges(starts, ends - starts), ends - starts)


class WinnowedWindows(NamedTuple):
    """The start of each window of words, with the position and hash of the k-gram selected as its fingerprint."""

    starts: np.ndarray
    anchors: np.ndarray
    fingerprints: np.ndarray


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    return _tokenize(texts, WHITESPACE_SEPARATED_PATTERN, bytes(range(256)))


def split_alphanumeric_words(texts: pa.Array) -> TokenizedTexts:
    """Lower-case A to Z and split on non-alphanumeric ASCII characters. Null texts produce no words."""
    return _tokenize(texts, ALPHANUMERIC_PATTERN, bytes(range(256)).lower())


def winnow(words: TokenizedTexts, window: int, gram: int) -> WinnowedWindows:
    """Select the minimum-hash k-gram, leftmost on ties, in each sliding window of ``window`` words within a text.

    The selection depends only on the window's words, so identical windows get the same fingerprint at any position. See
    Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
    """
    hashes = words.gram_hashes(gram)
    minima = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    width, target_width = 1, window - gram + 1
    while step := min(width, target_width - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    starts = concat_ranges(words.offsets[:-1], np.maximum(words.counts - window + 1, 0))
    anchors = (minima[starts] & _LOW_32_BITS_MASK).astype(np.int64)
    return WinnowedWindows(starts, anchors, hashes[anchors].view(np.int64))


def _tokenize(texts: pa.Array, pattern: str, case_map: bytes) -> TokenizedTexts:
    translation_table = bytes(
        byte if re.match(pattern, chr(byte)) else ord(" ") for byte in case_map
    )
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    data = b" ".join(binary_texts.to_numpy(zero_copy_only=False)).translate(
        translation_table
    )
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False, append=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(ends - starts).astype(np.int32)),
        pa.py_buffer(data.translate(None, b" ")),
    ]
    text_starts = counts_to_offsets(pc.binary_length(binary_texts).to_numpy() + 1)
    return TokenizedTexts(
        pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        np.searchsorted(starts, text_starts),
    )
