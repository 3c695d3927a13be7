"""Vectorized tokenization and shingling of texts, using NumPy arrays over Arrow buffers."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Approximate bytes of text a task processes at a time, sized so its arrays fit in the CPU cache.
CHUNK_BYTES = 2**18

WHITESPACE = string.whitespace.encode()
WHITESPACE_AND_PUNCTUATION = WHITESPACE + string.punctuation.encode()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


class TokenizedTexts(NamedTuple):
    """The ordered words of a text batch. `letters` holds their UTF-8 bytes without separators."""

    n_texts: int
    text_of: np.ndarray
    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.text_of, minlength=self.n_texts)

    def hashes(self) -> np.ndarray:
        """Hash each word to 64 bits by summing its bytes with a pseudorandom weight per position."""
        positions = np.arange(len(self.letters)) - np.repeat(self.starts, self.lengths)
        factors = splitmix64(np.arange(self.lengths.max(initial=0)))
        sums = np.add.reduceat(factors.take(positions) * self.letters, self.starts)
        return splitmix64(sums + self.lengths.astype(np.uint64))

    def grams(
        self, hashes: np.ndarray, offsets: tuple[int, ...]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every n-gram with the given relative word `offsets`.

        `(0, 1, 2)` gives trigrams and `(0, 2)` skip-grams. N-grams never cross text boundaries.
        """
        n_ngrams = max(len(hashes) - offsets[-1], 0)
        ngram_hashes = hashes[:n_ngrams]
        for offset in offsets[1:]:
            ngram_hashes = splitmix64(ngram_hashes) + hashes[offset : offset + n_ngrams]
        text_indices = self.text_of[:n_ngrams]
        in_same_text = (
            text_indices == self.text_of[offsets[-1] : offsets[-1] + n_ngrams]
        )
        return text_indices[in_same_text], ngram_hashes[in_same_text]


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Split texts at runs of ASCII `separators`. A null text has no words."""
    data, offsets = _get_bytes_and_offsets(texts)
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    in_word = is_word_byte.take(data)

    follows_boundary = np.append(True, ~in_word)
    follows_boundary[offsets] = True
    is_word_start = in_word & follows_boundary[:-1]
    counts = np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))
    word_bytes = data[in_word]
    starts = np.flatnonzero(is_word_start[in_word])
    text_indices = np.repeat(np.arange(len(texts)), counts)
    return TokenizedTexts(
        len(texts),
        text_indices,
        word_bytes,
        starts,
        np.diff(starts, append=len(word_bytes)),
    )


def hash_char_ngrams(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return character n-gram hashes and their count per text. Short texts are padded to `size`."""
    padded = [text.ljust(size, "\n") for text in texts.to_pylist()]
    lengths = np.fromiter(map(len, padded), np.int64)
    hashes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(np.uint64)
    window_size = 1
    while step := min(window_size, size - window_size):
        hashes = (
            hashes[:-step] * (splitmix64(np.array([window_size])) | np.uint64(1))
        ) + hashes[step:]
        window_size += step
    in_same_text = np.ones(len(hashes), bool)
    in_same_text[np.cumsum(lengths)[:-1, None] - np.arange(1, size)] = False
    hashes = hashes[in_same_text] * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(32)), lengths - size + 1


def compute_minhashes(
    hashes: np.ndarray, counts: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute a MinHash signature for each consecutive set in `hashes`, with sizes in `counts`.

    Multiplying by an odd number permutes 32-bit hashes. Each minimum is then rehashed with its
    position in the signature, so any subset of its bits, or a sum of several, is also a hash.
    """
    values = hashes.astype(np.uint32)
    starts = (np.cumsum(counts) - counts)[counts > 0]
    positions = np.arange(n_hashes, dtype=np.uint64)
    factors = splitmix64(positions).astype(np.uint32) | np.uint32(1)
    minima = np.zeros((len(counts), n_hashes), np.uint32)
    minima[counts > 0] = np.transpose(
        [np.minimum.reduceat(values * f, starts) for f in factors]
    )
    return splitmix64(minima + (positions << np.uint64(32)))


def iter_chunks(texts: pa.Array, max_texts: int = 256) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `CHUNK_BYTES` each, without splitting any text."""
    _, offsets = _get_bytes_and_offsets(texts)
    start = 0
    while start < len(texts):
        n_within_limit = (
            np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, side="right")
            - 1
            - start
        )
        chunk_size = int(np.clip(n_within_limit, 1, max_texts))
        yield texts.slice(start, chunk_size)
        start += chunk_size
