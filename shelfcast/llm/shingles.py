"""Hashed word shingle sets, their bitmap signatures and the Jaccard similarity threshold check."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from shelfcast.llm.batches import HASH_MULTIPLIER, hash_words, mix64

# With fewer bits, hash collisions would cancel too many bit flips for short texts.
_MIN_SIGNATURE_BITS = 256


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose `width`-word shingle sets have at least `percent`% Jaccard similarity."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and a similarity of 1 to 100"
            )

    def links(self, overlap, size, other_size):
        """Return whether the overlap and set sizes meet the threshold. Accepts scalars or arrays."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def prefix_length(self, size: int) -> int:
        """Return the prefix length within which matching sets share a shingle, in any fixed order."""
        return size * (100 - self.percent) // 100 + 1

    def shingle_sets(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct shingle hashes.

        A non-empty text with fewer than `width` words produces a single shingle.
        """
        words = hash_words(texts)
        shingles = _hash_ngrams(words.hashes, self.width)
        for end, n_words in zip(
            np.cumsum(words.counts).tolist(), words.counts.tolist()
        ):
            if n_words < self.width:
                yield _hash_ngrams(words.hashes[end - n_words : end], max(n_words, 1))
            else:
                sorted_shingles = np.sort(
                    shingles[end - n_words : end - self.width + 1]
                )
                yield sorted_shingles[
                    np.concatenate(
                        ([True], sorted_shingles[1:] != sorted_shingles[:-1])
                    )
                ]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return a bitmap signature in which each shingle flips one bit.

        The Hamming distance between two signatures is a lower bound on the size of their sets'
        symmetric difference. To prune a pair, it only needs to exceed the largest difference the
        threshold allows, so the bitmap uses four to eight bits per shingle of that difference.
        """
        max_difference = (
            len(shingles) * min(100 - self.percent, self.percent) // self.percent
        )
        n_bits = max(_MIN_SIGNATURE_BITS, 4 << max_difference.bit_length())
        flip_counts = np.bincount(
            shingles.view(np.int64) & (n_bits - 1), minlength=n_bits
        )
        return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def stack_signatures(signatures: Sequence[bytes]) -> np.ndarray:
    """Stack signatures into a uint64 matrix, XOR-folding wider ones to the narrowest width."""
    n_bytes = min(map(len, signatures))

    def xor_fold(bitmap: bytes) -> bytes:
        return np.bitwise_xor.reduce(
            np.frombuffer(bitmap, np.uint8).reshape(-1, n_bytes)
        ).tobytes()

    buffer = b"".join(
        bitmap if len(bitmap) == n_bytes else xor_fold(bitmap) for bitmap in signatures
    )
    return np.frombuffer(buffer, np.uint64).reshape(len(signatures), -1)


def overlap_upper_bounds(
    bitmaps: np.ndarray,
    sizes: np.ndarray,
    query_idx: int,
    candidate_indices: np.ndarray,
):
    """Upper-bound the query set's overlap with each candidate using signature Hamming distance."""
    min_difference = np.bitwise_count(
        bitmaps[candidate_indices] ^ bitmaps[query_idx]
    ).sum(axis=1, dtype=np.int64)
    candidate_sizes = sizes[candidate_indices]
    min_difference = np.maximum(
        min_difference, np.abs(candidate_sizes - sizes[query_idx])
    )
    return (sizes[query_idx] + candidate_sizes - min_difference) // 2


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted, non-empty sets."""
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )


def intersection_sizes(
    query: np.ndarray, candidates: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the `intersection_size` of `query` with each of one or more sets, in a single search."""
    concatenated = np.concatenate(candidates)
    is_shared = (
        query.take(np.searchsorted(query, concatenated), mode="clip") == concatenated
    )
    return np.add.reduceat(
        is_shared, np.cumsum([0, *map(len, candidates[:-1])]), dtype=np.int64
    )


def _hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    n_ngrams = max(len(hashes) - width + 1, 0)
    combined = np.ones(n_ngrams, np.uint64)
    for shift in range(width):
        combined *= HASH_MULTIPLIER
        combined += hashes[shift : shift + n_ngrams]
    return mix64(combined)
