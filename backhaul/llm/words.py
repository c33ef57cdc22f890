"""Vectorized word tokenization and hashing for batches of texts. Words are split on ASCII whitespace."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from backhaul.llm.batches import flatten_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. Text ``t`` starts at byte
    ``offsets[t]`` and contains ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = flatten_bytes(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[self._in_word])]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            encoded.indices.to_numpy()
        ]

    def window_starts(self, ngram_size: int) -> np.ndarray:
        """Return a mask of the words that start a complete n-gram within their text."""
        return (
            np.arange(ngram_size, len(self) + ngram_size)
            <= self.bounds[1:][self.owners]
        )

    def sequence_hashes(self, ngram_size: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram starting at each word. N-grams are truncated at the end of their text."""
        positions = np.arange(len(self)) + self.owners * ngram_size
        length = len(self) + len(self.counts) * ngram_size
        padded = np.zeros(length + ngram_size, np.uint64)
        padded[positions] = self.hashes
        state = np.zeros(length, np.uint64)
        for step in range(ngram_size):
            state += padded[step : step + length]
            state *= _HASH_MULTIPLIER
            state ^= state >> np.uint64(29)
        return state[positions]

    def covered(self, ngram_starts: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return a mask of the words covered by the n-grams at ``ngram_starts``, which must be distinct."""
        deltas = np.zeros(len(self) + 1, np.int32)
        deltas[ngram_starts] += 1
        deltas[ngram_starts + ngram_size] -= 1
        return np.cumsum(deltas[:-1]) > 0

    def count_per_text(self, selected: np.ndarray) -> np.ndarray:
        """Count the ``selected`` words in each text."""
        return np.bincount(self.owners[selected], minlength=len(self.counts))
