"""Local subtree training, for nodes whose rows are all held by a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np

from shelfcast.forest.codes import RankEncoding
from shelfcast.forest.splits import (
    LEAF,
    NodeRanges,
    SplitSums,
    compute_ranges,
    resample_invalid_thresholds,
    split_nodes,
    compute_split_sums,
)
from shelfcast.settings import ForestSettings

# Nodes with at least this many rows are large enough to justify the overhead of per-node NumPy calls.
_LARGE_NODE_ROWS = 1 << 13


def grow_subtrees(
    nodes: np.ndarray,
    node_rows: Sequence[np.ndarray],
    encoding: RankEncoding,
    settings: ForestSettings,
) -> np.ndarray:
    """Grow the subtrees rooted at `nodes` and return all their nodes, including the roots.

    `node_rows` holds one matrix of rows per node and is reordered in place. Large nodes are
    partitioned in place, which moves few rows because random splits are usually unbalanced. The
    many small nodes are deferred and then grown in one batch.
    """
    finished = []
    small_nodes = []
    small_node_rows = []
    while True:
        is_large = nodes["n_rows"] >= _LARGE_NODE_ROWS
        small_nodes.append(nodes[~is_large])
        small_node_rows += compress(node_rows, ~is_large)
        nodes = nodes[is_large]
        node_rows = list(compress(node_rows, is_large))
        if not node_rows:
            break
        children, is_splittable, child_rows = _split_large_nodes(
            nodes, node_rows, encoding, settings
        )
        finished += [nodes, children[~is_splittable]]
        nodes = children[is_splittable]
        node_rows = list(compress(child_rows, is_splittable))
    if small_node_rows:
        rows = np.hstack(small_node_rows)
        finished += _grow_level_wise(
            np.concatenate(small_nodes), rows, encoding, settings
        )
    return np.concatenate(finished)


def _split_large_nodes(
    nodes: np.ndarray,
    node_rows: Sequence[np.ndarray],
    encoding: RankEncoding,
    settings: ForestSettings,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Split the nodes and return the result of `split_nodes` along with each child's rows."""
    min_max = np.array([(rows.min(axis=1), rows.max(axis=1)) for rows in node_rows])
    ranges = NodeRanges(
        encoding.decode(min_max[:, 0].T), encoding.decode(min_max[:, 1].T)
    )
    resample_invalid_thresholds(nodes, ranges, settings.seed)
    thresholds = encoding.encode(nodes["draws"].T)
    sizes = nodes["n_rows"]
    node_sums = [
        compute_split_sums(rows, sizes[[i]], thresholds[:, [i]], encoding)
        for i, rows in enumerate(node_rows)
    ]
    children, is_splittable = split_nodes(
        nodes, ranges, SplitSums(*np.dstack(node_sums)), settings
    )
    child_pairs = [
        _partition_in_place(rows, rows[feature] <= node_thresholds[feature])
        for rows, feature, node_thresholds in zip(
            node_rows, nodes["feature"], thresholds.T
        )
        if feature != LEAF
    ]
    return (
        children,
        is_splittable,
        [child_rows for side in zip(*child_pairs) for child_rows in side],
    )


def _partition_in_place(
    rows: np.ndarray, goes_left: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Swap misplaced rows pairwise (both sides have equally many); return left and right views."""
    n_left = np.count_nonzero(goes_left)
    misplaced_idx = np.flatnonzero(
        np.concatenate([~goes_left[:n_left], goes_left[n_left:]])
    )
    swap_idx = misplaced_idx[::-1].copy()
    for column in rows:
        column[misplaced_idx] = column.take(swap_idx)
    return rows[:, :n_left], rows[:, n_left:]


def _grow_level_wise(
    nodes: np.ndarray,
    rows: np.ndarray,
    encoding: RankEncoding,
    settings: ForestSettings,
) -> Iterator[np.ndarray]:
    """Grow subtrees breadth-first from a single matrix of rows, yielding the finished nodes."""
    while len(nodes):
        sizes = nodes["n_rows"].copy()
        ranges = compute_ranges(rows, sizes, encoding)
        resample_invalid_thresholds(nodes, ranges, settings.seed)
        thresholds = encoding.encode(nodes["draws"].T)
        sums = compute_split_sums(rows, sizes, thresholds, encoding)
        children, is_splittable = split_nodes(nodes, ranges, sums, settings)
        yield from (nodes, children.compress(~is_splittable))

        # Regroup the rows by child, dropping those that have reached a leaf.
        is_split_feature = nodes["feature"] == np.arange(len(thresholds))[:, None]
        goes_left = (
            is_split_feature.repeat(sizes, 1)
            & (rows[:-1] <= thresholds.repeat(sizes, 1))
        ).any(axis=0)
        is_active_child = np.zeros((2, len(nodes)), bool)
        is_active_child[:, nodes["feature"] != LEAF] = is_splittable.reshape(2, -1)
        row_masks = is_active_child.repeat(sizes, 1) & [goes_left, ~goes_left]
        rows = rows.take(
            np.concatenate([np.flatnonzero(mask) for mask in row_masks]), axis=1
        )
        nodes = children.compress(is_splittable)
