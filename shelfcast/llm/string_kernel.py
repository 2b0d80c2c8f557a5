"""A word-level SVM using a gap-weighted subsequence kernel with the Nyström approximation.

The kernel measures similarity by the character subsequences two words share, each down-weighted by
the number of characters it skips (Lodhi et al., "Text classification using string kernels", 2002).
A word with inserted or deleted characters therefore stays similar to the original.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

from shelfcast.llm.batches import HASH_MULTIPLIER, segment_ids, places

BUCKET_BITS = 21
_WORD_BATCH_SIZE = 512


@dataclass(frozen=True)
class SubsequenceKernel:
    """A kernel over subsequences of `shortest` to `longest` characters with up to `max_gaps` skips.

    A word's start and end markers count as characters. Each skipped character multiplies the
    subsequence's weight by `decay`.
    """

    shortest: int = 3
    longest: int = 5
    max_gaps: int = 2
    decay: float = 0.6

    def occurrences(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield (word indices, hash buckets, gap count) for the subsequences of each gap pattern."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
        encoded = ("\x02" + "\x03\x02".join(words) + "\x03").encode("utf-32-le")
        padding = bytes(4 * (self.longest + self.max_gaps))
        codepoints = np.frombuffer(encoded + padding, "<u4").astype(np.uint64)
        word_ids = segment_ids(lengths)
        remaining_chars = lengths[word_ids] - places(lengths)

        @cache
        def find_valid_starts(span: int) -> tuple[np.ndarray, np.ndarray]:
            starts = np.flatnonzero(remaining_chars >= span)
            return starts, word_ids.take(starts)

        stack = [(np.uint64(1), 1, 0)]
        while stack:
            hashes, length, gaps = stack.pop()
            hashes = hashes + codepoints[length + gaps - 1 :][: len(word_ids)]
            hashes *= HASH_MULTIPLIER
            if length >= self.shortest:
                starts, word_idx = find_valid_starts(length + gaps)
                yield word_idx, (hashes.take(starts) >> (64 - BUCKET_BITS)).view(
                    np.int64
                ), gaps
            if length < self.longest:
                stack += [
                    (hashes, length + 1, next_gaps)
                    for next_gaps in range(self.max_gaps, gaps - 1, -1)
                ]

    def features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised sparse feature vectors as (word index, bucket, value) arrays.

        Words too short to contain a subsequence have no entries.
        """
        packed = [
            (word_idx << BUCKET_BITS | bucket) << 8 | gaps
            for word_idx, bucket, gaps in self.occurrences(words)
        ]
        packed = np.concatenate(packed)
        packed.sort()
        keys = packed >> 8
        is_first = np.ones(len(packed), bool)
        np.not_equal(keys[1:], keys[:-1], out=is_first[1:])
        weights = (self.decay ** np.arange(self.max_gaps + 1)).take(packed & 255)
        keys = keys[is_first]
        value = np.add.reduceat(weights, np.flatnonzero(is_first))
        word_idx = keys >> BUCKET_BITS
        bucket = keys & ((1 << BUCKET_BITS) - 1)
        return (
            word_idx,
            bucket,
            value / np.sqrt(np.bincount(word_idx, value * value))[word_idx],
        )

    def matrix(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between `words` and `landmarks`."""
        landmark_idx, landmark_bucket, landmark_value = self.features(landmarks)
        bucket_order = np.argsort(landmark_bucket)
        bucket_sizes = np.bincount(landmark_bucket, minlength=1 << BUCKET_BITS)
        bucket_offsets = np.cumsum(bucket_sizes) - bucket_sizes

        kernel_matrix = np.zeros((len(words), len(landmarks)))
        for start in range(0, len(words), 64):
            block = kernel_matrix[start : start + 64]
            word_idx, bucket, value = self.features(words[start : start + 64])
            word_entries = segment_ids(bucket_sizes[bucket])
            landmark_entries = bucket_order[
                bucket_offsets[bucket][word_entries] + places(bucket_sizes[bucket])
            ]
            flat_idx = (
                word_idx[word_entries] * len(landmarks) + landmark_idx[landmark_entries]
            )
            block.flat = np.bincount(
                flat_idx,
                value[word_entries] * landmark_value[landmark_entries],
                block.size,
            )
        return kernel_matrix


@dataclass(frozen=True)
class KernelMachine:
    """A kernel SVM whose margin is `bias` plus a weighted sum of kernel values with the landmarks.

    `table` holds the precomputed weighted sum of the landmark vectors, so scoring cost does not
    depend on the number of landmarks.
    """

    kernel: SubsequenceKernel
    table: np.ndarray
    bias: float

    @cached_property
    def rounded_up(self) -> tuple[np.ndarray, float]:
        """The table quantised to int8 (rounding up) so it fits the CPU cache, and its scale."""
        scale = float(np.abs(self.table).max()) / 126 or 1.0
        return np.ceil(self.table.astype(float) / scale).astype(np.int8), scale

    def margins(self, words: Sequence[str]) -> np.ndarray:
        margins = np.full(len(words), self.bias, np.float32)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            block = margins[start : start + _WORD_BATCH_SIZE]
            word_idx, bucket, value = self.kernel.features(
                words[start : start + _WORD_BATCH_SIZE]
            )
            block += np.bincount(word_idx, value * self.table.take(bucket), len(block))
        return margins


def fit_kernel_machine(
    kernel: SubsequenceKernel,
    landmarks: Sequence[str],
    words: Sequence[str],
    signs: np.ndarray,
    costs: np.ndarray,
) -> KernelMachine:
    """Fit an SVM in the landmark subspace, with +1/-1 labels `signs` and sample weights `costs`."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
    is_nonzero = eigenvalues > 1e-6
    whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    features = np.column_stack(
        [kernel.matrix(words, landmarks) @ whitening, np.ones(len(words))]
    )
    weights = _fit_squared_hinge_svm(features, signs, costs)

    landmark_idx, bucket, value = kernel.features(landmarks)
    table = np.bincount(
        bucket, (whitening @ weights[:-1])[landmark_idx] * value, 1 << BUCKET_BITS
    )
    return KernelMachine(kernel, table.astype(np.float32), float(weights[-1]))


def _fit_squared_hinge_svm(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise |w|^2 + sum(cost * max(0, 1 - sign * w.x)^2) using Newton's method in the primal."""

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(0, 1 - signs * (features @ weights)) ** 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        is_support = signs * (features @ weights) < 1
        weighted_features = features[is_support].T * costs[is_support]
        hessian = weighted_features @ features[is_support] + np.eye(len(weights))
        step = np.linalg.solve(hessian, weighted_features @ signs[is_support]) - weights
        next_weights = min((weights + step / 2**n for n in range(6)), key=objective)
        if objective(next_weights) > (1 - 1e-4) * objective(weights):
            return weights
        weights = next_weights
