"""Compact, lossless encoding that replaces each training value with its rank within its column.

Trees only compare values, and sales data has low cardinality. Ranks use a quarter of the memory of
doubles, and memory bandwidth is the bottleneck when growing a tree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class RankEncoding:
    """Encode values as ranks in `distinct`, the sorted distinct values of each column.

    If `distinct` is empty, values pass through unchanged. All matrices have shape (columns, rows).
    """

    def __init__(self, distinct: Sequence[np.ndarray] = ()) -> None:
        self.distinct = distinct
        self.dtype = (
            np.min_scalar_type(max(map(len, distinct))) if distinct else np.dtype(float)
        )

    def encode(self, values: np.ndarray) -> np.ndarray:
        """Map each value to the rank of the largest known value <= it, which preserves splits."""
        if not self.distinct:
            return values
        ranks = [
            uniques[1:].searchsorted(col, "right")
            for uniques, col in zip(self.distinct, values)
        ]
        return np.array(ranks).astype(self.dtype)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        if not self.distinct:
            return codes
        return np.array(
            [uniques.take(col) for uniques, col in zip(self.distinct, codes)]
        )

    def target(self, codes: np.ndarray) -> np.ndarray:
        """Decode the target, which is the last column."""
        return self.distinct[-1].take(codes[-1]) if self.distinct else codes[-1]
