"""Find the phrase (adjacent words, concatenated) with the highest SVM margin in each text.

Phrases rarely repeat, so caching their margins does not help. However, subsequence weights can be
prefix-summed over the text, and a phrase's feature vector has its smallest norm when no subsequence
repeats. This gives an upper bound on every margin, so the full kernel is evaluated only for phrases
whose bound exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from shelfcast.llm.batches import HASH_MULTIPLIER
from shelfcast.llm.string_kernel import BUCKET_BITS, KernelMachine

_ROUNDING_TOLERANCE = 1e-3


def find_max_margin_phrases(
    model: KernelMachine, texts: Sequence[str], thresholds: np.ndarray, max_length: int
) -> dict[int, tuple[float, str]]:
    """Map each text index to its highest (margin, phrase), if the margin exceeds its threshold.

    Texts must contain only letters and whitespace. A phrase is two or more adjacent words with at
    most `max_length` letters in total.
    """
    codepoints = np.frombuffer(" ".join(["", *texts]).encode("utf-32-le"), "<u4")
    is_letter = codepoints > 0x20
    word_starts = np.flatnonzero(is_letter[1:] & ~is_letter[:-1])
    text_ids = np.searchsorted(
        np.cumsum([len(text) + 1 for text in texts]), word_starts, "right"
    )
    codepoints = codepoints[is_letter]
    word_offsets = np.append(np.cumsum(is_letter)[word_starts], len(codepoints))
    letters = codepoints.tobytes().decode("utf-32-le")
    upper_bound = _make_upper_bound_fn(model, codepoints, word_offsets)
    min_norms = np.zeros(max_length + 1)
    for length, _, gaps in model.kernel.occurrences(
        ["x" * n for n in range(max_length + 1)]
    ):
        min_norms += np.bincount(
            length, minlength=max_length + 1
        ) * model.kernel.decay ** (2 * gaps)
    min_norms = np.sqrt(min_norms.clip(1))

    starts = np.arange(len(text_ids))
    phrase_text_ids = []
    phrases = []
    for n_words in range(2, max_length + 1):
        starts = starts[starts + n_words <= len(text_ids)]
        lengths = word_offsets[starts + n_words] - word_offsets[starts]
        is_valid = (lengths <= max_length) & (
            text_ids[starts] == text_ids[starts + n_words - 1]
        )
        starts = starts[is_valid]
        lengths = lengths[is_valid]
        candidates = starts[
            upper_bound(starts, starts + n_words, min_norms[lengths])
            > thresholds[text_ids[starts]]
        ]
        spans = zip(
            word_offsets[candidates].tolist(),
            word_offsets[candidates + n_words].tolist(),
        )
        phrases += [letters[start:end] for start, end in spans]
        phrase_text_ids += text_ids[candidates].tolist()

    unique_phrases = list(set(phrases))
    max_by_text = {}
    margins = dict(zip(unique_phrases, model.margins(unique_phrases).tolist()))
    for text_id, phrase in zip(phrase_text_ids, phrases):
        if (margin := margins[phrase]) > thresholds[text_id]:
            max_by_text[text_id] = max(max_by_text.get(text_id, ()), (margin, phrase))
    return max_by_text


def _make_upper_bound_fn(
    model: KernelMachine, codepoints: np.ndarray, word_offsets: np.ndarray
) -> Callable:
    """Return a function that upper-bounds the margins of word ranges, given their minimum norms."""
    max_span = model.kernel.longest + model.kernel.max_gaps
    n_chars = len(codepoints)
    padded = np.pad(codepoints, (0, max_span)).astype(np.uint64)
    start_weights, end_weights = np.zeros((2, n_chars + max_span + 1), np.float32)
    for start in range(0, n_chars, 1 << 14):
        end = min(start + (1 << 14), n_chars)
        columns = [padded[start + n : end + n] for n in range(max_span)]
        for last_col, weights in enumerate(
            _compute_subsequence_weights(model, columns)
        ):
            start_weights[start + 1 : end + 1] += weights
            end_weights[start + last_col + 1 : end + last_col + 1] += weights

    # Subsequences can also include the phrase's start and end markers.
    start_marker, end_marker = (
        np.full(len(word_offsets), marker, np.uint64) for marker in (2, 3)
    )
    next_chars = [padded[word_offsets + n] for n in range(max_span - 1)]
    prev_chars = [padded[word_offsets - n] for n in range(max_span - 1, 0, -1)]
    start_terms = (
        _compute_subsequence_weights(model, [start_marker, *next_chars]).sum(0)
        - start_weights.cumsum(dtype=float)[word_offsets]
    )
    end_terms = end_weights.cumsum(dtype=float)[word_offsets]
    for n in range(max_span):
        end_terms += _compute_subsequence_weights(
            model, [*prev_chars[max_span - 1 - n :], end_marker], earliest=n
        )[n]

    def upper_bound(
        start: np.ndarray, end: np.ndarray, min_norms: np.ndarray
    ) -> np.ndarray:
        bound = (
            model.bias
            + (start_terms[start] + end_terms[end]).clip(0) / min_norms
            + _ROUNDING_TOLERANCE
        )
        # The prefix sums are invalid when a single subsequence can span the whole phrase.
        return np.where(
            word_offsets[end] - word_offsets[start] < max_span - 1, np.inf, bound
        )

    return upper_bound


def _compute_subsequence_weights(
    model: KernelMachine, columns: list[np.ndarray], earliest: int = 0
) -> np.ndarray:
    """Sum the rounded-up weights of subsequences from column 0 to each column >= `earliest`."""
    kernel, (table, scale) = model.kernel, model.rounded_up
    quantized_sums = np.zeros(
        (len(columns), kernel.max_gaps + 1, len(columns[0])), np.int32
    )
    stack, populated = [(np.uint64(1), 1, 0)], set()
    while stack:
        hashes, length, gaps = stack.pop()
        last_col = length + gaps - 1
        hashes = hashes + columns[last_col]
        hashes *= HASH_MULTIPLIER
        if length >= kernel.shortest and last_col >= earliest:
            quantized_sums[last_col, gaps] += table.take(
                (hashes >> (64 - BUCKET_BITS)).view(np.int64)
            )
            populated.add((last_col, gaps))
        if length < kernel.longest:
            max_gaps = min(kernel.max_gaps, len(columns) - length - 1)
            stack += [
                (hashes, length + 1, next_gaps)
                for next_gaps in range(gaps, max_gaps + 1)
            ]
    weights = np.zeros((len(columns), len(columns[0])), np.float32)
    for last_col, gaps in populated:
        weights[last_col] += quantized_sums[last_col, gaps].astype(np.float32) * (
            scale * kernel.decay**gaps
        )
    return weights
