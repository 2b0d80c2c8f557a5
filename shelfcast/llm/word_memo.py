"""A cache for expensive per-word results, effective because a few words dominate most texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from shelfcast.llm.batches import hash_words


class RaggedArray(NamedTuple):
    """Variable-length sequences stored as a flat array of values and the length of each sequence."""

    values: np.ndarray
    counts: np.ndarray


class WordCache:
    """Memoize `compute`, which returns a sequence of values per word, in a direct-mapped cache.

    Words are keyed by their 64-bit hashes. Each maps to one of `2 ** slot_bits` slots and is evicted
    on collision. To bound memory, the cache is cleared once it exceeds four 32-bit values per slot.
    When broadcast, the cache outlives its task and is reused by the worker's next task.
    """

    def __init__(
        self, compute: Callable[[list[str]], RaggedArray], slot_bits: int = 22
    ) -> None:
        self.compute, self.slot_bits = compute, slot_bits
        self.hashes = self.spans = self.pool = None

    def __call__(self, texts: Sequence[bytes]) -> RaggedArray:
        """Return the concatenated values of each text's whitespace-separated words."""
        if self.pool is None or len(self.pool) > 16 << self.slot_bits:
            self.hashes = np.zeros(1 << self.slot_bits, np.uint64)
            self.spans, self.pool = (
                np.zeros((1 << self.slot_bits, 2), np.int32),
                bytearray(),
            )
        words = hash_words(texts, lower=False)
        slots = (words.hashes >> (64 - self.slot_bits)).view(np.int64)
        spans = self.spans.take(slots, axis=0)

        misses = np.flatnonzero(self.hashes[slots] != words.hashes)
        _, first_indices, inverse = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        values, counts = self.compute(words.spelled(unique_misses))
        starts = len(self.pool) // values.itemsize + np.cumsum(counts) - counts
        spans[misses] = np.column_stack([starts, counts])[inverse]
        self.pool += values.tobytes()
        self.hashes[slots[unique_misses]] = words.hashes[unique_misses]
        inserted = unique_misses[
            self.hashes[slots[unique_misses]] == words.hashes[unique_misses]
        ]
        self.spans[slots[inserted]] = spans[inserted]

        starts, counts = spans.T
        offsets = np.concatenate([[0], np.cumsum(counts)])
        pool_indices = np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
        counts_per_text = np.diff(offsets[np.cumsum(words.counts)], prepend=0)
        return RaggedArray(
            np.frombuffer(self.pool, values.dtype)[pool_indices], counts_per_text
        )
