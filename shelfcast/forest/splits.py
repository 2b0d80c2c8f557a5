"""Randomized node splitting, vectorized over many nodes.

One candidate threshold is sampled per feature, uniformly over the feature's range within the node,
and the candidate that reduces the squared error most is chosen. Samples are hashes of seed, tree,
node and feature, so a tree does not depend on how its training is distributed across tasks.

A node's range is only known after a pass over its rows. To evaluate thresholds in that same pass,
they are first sampled from the parent's range and resampled only if they fall outside the node's
own. In both cases they are uniform over the node's range.

Nodes are records in a NumPy structured array; the root is node 1 and the children of n are 2n and
2n + 1. Matrices have one row per table column, with the target last. Training rows are
rank-encoded and grouped by node into contiguous segments of length `sizes`.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from shelfcast.forest.codes import RankEncoding
from shelfcast.settings import ForestSettings

LEAF = -1

# Gains within this tolerance are ties, so that summation order cannot affect the chosen split.
_TIE_TOLERANCE = 1e-9


class NodeRanges(NamedTuple):
    """Minimum and maximum value per column and node."""

    low: np.ndarray
    high: np.ndarray


class SplitSums(NamedTuple):
    """Row count and target sum at or below the threshold, per feature and node; node totals last."""

    rows: np.ndarray
    target: np.ndarray


def create_root_nodes(
    tree_ids: Sequence[int], n_rows: int, bounds: NodeRanges, seed: int
) -> np.ndarray:
    """Create a root node per tree, with thresholds sampled from the feature ranges in `bounds`."""
    fields = [
        ("tree", "i4"),
        ("node", "i4"),
        ("feature", "i4"),
        ("threshold", "f8"),
        ("n_rows", "i8"),
        ("value", "f8"),
        ("draws", "f8", (len(bounds.low),)),
    ]
    roots = np.zeros(len(tree_ids), np.dtype(fields, align=True))
    roots["tree"], roots["node"], roots["feature"], roots["n_rows"] = (
        tree_ids,
        1,
        LEAF,
        n_rows,
    )
    roots["draws"] = _sample_thresholds(roots, bounds, seed, attempt=0).T
    return roots


def compute_ranges(
    rows: np.ndarray, sizes: np.ndarray, encoding: RankEncoding
) -> NodeRanges:
    starts = np.cumsum(sizes) - sizes
    return NodeRanges(
        encoding.decode(np.minimum.reduceat(rows, starts, axis=1)),
        encoding.decode(np.maximum.reduceat(rows, starts, axis=1)),
    )


def resample_invalid_thresholds(
    nodes: np.ndarray, ranges: NodeRanges, seed: int
) -> np.ndarray:
    """Resample thresholds that would leave one side empty; return a mask of the affected nodes."""
    bounds = NodeRanges(ranges.low[:-1], ranges.high[:-1])
    thresholds = nodes["draws"].T
    is_invalid = (bounds.low < bounds.high) & (
        (thresholds < bounds.low) | (thresholds >= bounds.high)
    )
    np.copyto(
        thresholds, _sample_thresholds(nodes, bounds, seed, attempt=1), where=is_invalid
    )
    return is_invalid.any(axis=0)


def compute_split_sums(
    rows: np.ndarray, sizes: np.ndarray, thresholds: np.ndarray, encoding: RankEncoding
) -> SplitSums:
    """Compute the sums needed to evaluate each node's rank-encoded candidate `thresholds`."""
    row_thresholds = thresholds if len(sizes) == 1 else thresholds.repeat(sizes, axis=1)
    goes_left = (rows[:-1] <= row_thresholds).view(np.uint8)
    target = encoding.target(rows)
    if len(sizes) << len(thresholds) <= 2 * len(target):
        return _sum_by_pattern(goes_left, target, sizes)
    starts = np.cumsum(sizes) - sizes
    counts = np.add.reduceat(goes_left, starts, axis=1, dtype=np.uint32)
    target_sums = [np.add.reduceat(mask * target, starts) for mask in (*goes_left, 1)]
    return SplitSums(np.vstack([counts, sizes], dtype=float), np.array(target_sums))


def split_nodes(
    nodes: np.ndarray, ranges: NodeRanges, sums: SplitSums, settings: ForestSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Finalize each node in place as either a leaf or a split.

    Returns the children, all left children first, and a mask of those that the depth and size
    limits allow to be split further.
    """
    low, high = ranges
    nodes["value"] = np.clip(sums.target[-1] / sums.rows[-1], low[-1], high[-1])
    varies = low < high
    has_min_samples = nodes["n_rows"] >= settings.min_samples_split
    split_idx = np.flatnonzero(has_min_samples & varies[-1] & varies[:-1].any(axis=0))
    best_feature = _select_best_feature(sums, spread=high[-1] - low[-1])[split_idx]
    nodes["feature"][split_idx], nodes["threshold"][split_idx] = (
        best_feature,
        nodes["draws"][split_idx, best_feature],
    )

    parent = np.tile(split_idx, 2)
    side = np.repeat([0, 1], len(split_idx))
    n_rows, target_sum = (
        np.concatenate(
            [s[best_feature, split_idx], s[-1, split_idx] - s[best_feature, split_idx]]
        )
        for s in sums
    )
    children = np.zeros(len(parent), nodes.dtype)
    children["tree"], children["node"] = (
        nodes["tree"][parent],
        2 * nodes["node"][parent] + side,
    )
    children["feature"], children["n_rows"] = LEAF, n_rows
    children["value"] = np.clip(target_sum / n_rows, low[-1, parent], high[-1, parent])
    is_splittable = (children["node"] < 1 << settings.max_depth) & (
        n_rows >= settings.min_samples_split
    )

    parent = parent[is_splittable]
    side = side[is_splittable]
    bounds = np.stack([low[:-1], high[:-1]]).take(parent, axis=2)
    bounds[1 - side, nodes["feature"][parent], np.arange(len(parent))] = nodes[
        "threshold"
    ][parent]
    thresholds = _sample_thresholds(
        children.compress(is_splittable), NodeRanges(*bounds), settings.seed, attempt=0
    )
    children["draws"][is_splittable] = thresholds.T
    return children, is_splittable


def _sum_by_pattern(
    goes_left: np.ndarray, target: np.ndarray, sizes: np.ndarray
) -> SplitSums:
    """Aggregate rows by their left/right bit pattern over all thresholds, then roll up by feature.

    This is faster than one sum per feature as long as nodes have about as many rows as patterns.
    """
    feature_bits, pattern_masks = _build_pattern_masks(len(goes_left))
    n_patterns = pattern_masks.shape[1]
    bin_idx = np.einsum("f,fr->r", feature_bits, goes_left).astype(np.intp)
    if len(sizes) > 1:
        bin_idx += np.repeat(n_patterns * np.arange(len(sizes)), sizes)
    histograms = (
        np.bincount(bin_idx, weights, n_patterns * len(sizes))
        for weights in (None, target)
    )
    return SplitSums(
        *(pattern_masks @ sums.reshape(-1, n_patterns).T for sums in histograms)
    )


def _build_pattern_masks(n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's bit and a mask of the patterns that set it; the last mask selects all."""
    bits = 1 << np.arange(n_features + 1, dtype=np.min_scalar_type(1 << n_features))
    patterns = np.arange(1 << n_features, 2 << n_features, dtype=bits.dtype)
    return bits[:-1], (patterns & bits[:, None] > 0).astype(float)


def _select_best_feature(sums: SplitSums, spread: np.ndarray) -> np.ndarray:
    """Return the feature whose threshold reduces squared error most; ties go to the lowest index."""
    n_left, n_rows = sums.rows[:-1], sums.rows[-1]
    balance = n_left * (n_rows - n_left) / n_rows
    left_residual = sums.target[:-1] - n_left * (sums.target[-1] / n_rows)
    gain = np.divide(
        left_residual**2, balance, out=np.full_like(balance, -np.inf), where=balance > 0
    )
    max_gain = np.maximum(gain.max(axis=0), 0)
    return np.argmax(
        gain >= max_gain * (1 - _TIE_TOLERANCE) - (_TIE_TOLERANCE * spread) ** 2, axis=0
    )


def _sample_thresholds(
    nodes: np.ndarray, bounds: NodeRanges, seed: int, attempt: int
) -> np.ndarray:
    """Sample one threshold per feature and node, uniformly from [`bounds.low`, `bounds.high`)."""
    node_keys = (nodes["tree"].astype(np.uint64) << 32) | nodes["node"].astype(
        np.uint64
    )
    node_seeds = _splitmix64(_splitmix64(node_keys) + np.uint64(seed % 2**64))
    counters = 2 * np.arange(len(bounds.low), dtype=np.uint64)[:, None] + attempt
    uniform = (_splitmix64(node_seeds + _splitmix64(counters)) >> 11) * 2.0**-53
    thresholds = bounds.low + uniform * (bounds.high - bounds.low)
    return np.where(thresholds < bounds.high, thresholds, bounds.low)


def _splitmix64(state: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator, using its published constants."""
    state = state + 0x9E3779B97F4A7C15
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return state ^ (state >> 31)
