"""Order training rows for locality, so adjacent rows tend to follow the same path through a tree.

Rows are ordered along a Z-order curve over feature ranks, with the highest resolution on the
features that trees split on most. Each range of the curve is then recursively bisected into compact
groups that are routed through the trees together. The ordering affects only data layout, and
therefore training speed, never the resulting trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfcast.forest.codes import RankEncoding
from shelfcast.forest.splits import LEAF, NodeRanges, create_root_nodes
from shelfcast.forest.subtrees import grow_subtrees
from shelfcast.settings import ForestSettings

GROUP_ROWS = 512

_RANK_BITS, _PLACE_BITS = 10, 62
_PILOT_FOREST_SETTINGS = ForestSettings(n_trees=6)


class SpaceFillingCurve(NamedTuple):
    """A Z-order curve over the quantile ranks of the features.

    For each feature, `borders` holds the quantile boundaries, `bits` maps each rank to its
    interleaved bits in the Z-value, and `use` measures how heavily trees split on the feature.
    """

    borders: np.ndarray
    bits: np.ndarray
    use: np.ndarray

    def places(
        self, rows: np.ndarray, encoding: RankEncoding = RankEncoding()
    ) -> np.ndarray:
        """Return the Z-value of each row. The input matrix has shape (columns, rows)."""
        return sum(map(np.take, self.bits, self._ranks(rows, encoding)))

    def grouped(
        self, rows: np.ndarray, encoding: RankEncoding = RankEncoding()
    ) -> np.ndarray:
        """Return a permutation that clusters rows into groups of `GROUP_ROWS` that rarely split.

        Each group is sorted by target, so adjacent target values differ in only a few bits.
        """
        weighted_ranks = np.array(list(self._ranks(rows, encoding))) * self.use[:, None]
        order = np.arange(rows.shape[1])
        stack = [order]
        while stack:
            indices = stack.pop()
            if (n_groups := math.ceil(len(indices) / GROUP_ROWS)) > 1:
                split_feature = (
                    weighted_ranks.take(indices[::n_groups], axis=1)
                    .var(axis=1)
                    .argmax()
                )
                indices[:] = indices.take(
                    np.argsort(
                        weighted_ranks[split_feature].take(indices), kind="stable"
                    )
                )
                stack += np.split(indices, [n_groups // 2 * GROUP_ROWS])
            else:
                indices[:] = indices.take(
                    np.argsort(rows[-1].take(indices), kind="stable")
                )
        return order

    def _ranks(self, rows: np.ndarray, encoding: RankEncoding) -> Iterator[np.ndarray]:
        """Yield quantile ranks per feature. For encoded rows, only distinct values are searched."""
        if not encoding.distinct:
            return map(np.searchsorted, self.borders, rows)
        return map(np.take, map(np.searchsorted, self.borders, encoding.distinct), rows)


def fit_space_filling_curve(sample: np.ndarray) -> SpaceFillingCurve:
    """Fit a Z-order curve to a sample of rows whose last column is the target."""
    ranks = np.arange(1 << _RANK_BITS)
    usage = _estimate_feature_usage(sample) + 1
    bits = np.zeros((len(usage), len(ranks)), np.int64)
    bit_weights = usage[:, None] / 2.0 ** np.arange(_RANK_BITS)
    for position, flat_idx in enumerate(
        np.argsort(-bit_weights, axis=None, kind="stable")[:_PLACE_BITS]
    ):
        feature, bit = divmod(flat_idx, _RANK_BITS)
        bits[feature] |= (ranks >> (_RANK_BITS - 1 - bit) & 1) << (
            _PLACE_BITS - 1 - position
        )
    return SpaceFillingCurve(
        np.quantile(sample[:-1], ranks[1:] / len(ranks), axis=1).T.copy(), bits, usage
    )


def _estimate_feature_usage(sample: np.ndarray) -> np.ndarray:
    """Grow a small pilot forest and count the rows split on each feature."""
    root_ranges = NodeRanges(
        sample[:-1].min(axis=1, keepdims=True), sample[:-1].max(axis=1, keepdims=True)
    )
    roots = create_root_nodes(
        range(_PILOT_FOREST_SETTINGS.n_trees),
        sample.shape[1],
        root_ranges,
        _PILOT_FOREST_SETTINGS.seed,
    )
    nodes = grow_subtrees(
        roots, [sample.copy() for _ in roots], RankEncoding(), _PILOT_FOREST_SETTINGS
    )
    splits = nodes[nodes["feature"] != LEAF]
    return np.bincount(splits["feature"], splits["n_rows"], len(sample) - 1)
