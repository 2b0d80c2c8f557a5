"""Vectorized tree traversal: route batches of rows through flat arrays, one level at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

from shelfcast.forest.splits import LEAF

Routes = dict[str, np.ndarray]

# Traversals (rows times trees) per batch: large enough to amortize NumPy call overhead, and
# small enough to fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 1 << 14
# Number of adjacent rows in a packet, one per bit of a 64-bit mask.
_PACKET_ROWS = 64
# Routing one sub-packet through a tree costs as much as routing this many individual rows.
_ROWS_PER_PART = 5


class _RowPackets(NamedTuple):
    """The row ranks (a strip) and their min and max, per packet and feature."""

    strips: np.ndarray
    low: np.ndarray
    high: np.ndarray


def node_key(nodes: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return an integer sort key that orders nodes by tree, then by node."""
    return (nodes["tree"].astype(np.int64) << 32) | nodes["node"]


def build_routes(nodes: Mapping[str, np.ndarray]) -> Routes:
    """Build the split and left-child arrays from complete trees with nodes sorted by `node_key`.

    In that order, siblings are adjacent and follow the order of their parents. A leaf points to
    itself, so rows can safely take more steps than their path length.
    """
    is_split = nodes["feature"] != LEAF
    left = np.arange(len(is_split), dtype=np.int32)
    left[is_split] = np.flatnonzero(nodes["node"] % 2 == 0)
    roots = np.flatnonzero(nodes["node"] == 1)
    return {
        "roots": roots,
        "numbers": nodes["tree"][roots],
        "depth": np.array(int(nodes["node"].max()).bit_length() - 1),
        "feature": np.where(is_split, nodes["feature"], 0).astype(np.int16),
        "threshold": np.where(is_split, nodes["threshold"], np.inf),
        "left": left,
    }


def lay_out(nodes: Mapping[str, np.ndarray]) -> Routes:
    """Bit-pack the output of `build_routes` into one integer per node for fast traversal.

    `borders` concatenates each feature's sorted thresholds, and a value's rank is the number of its
    feature's thresholds below it. From high to low bits, an entry of `steps` holds the left child,
    a field that overflows when a rank above the node's threshold is added to it, and the feature.
    """
    routes = build_routes(nodes)
    feature, threshold, left = map(routes.pop, ("feature", "threshold", "left"))
    borders, rank = [], np.full(len(left), -1)
    for feature_idx in range(feature.max() + 1):
        node_idx = np.flatnonzero(nodes["feature"] == feature_idx)
        feature_borders, rank[node_idx] = np.unique(
            threshold[node_idx], return_inverse=True
        )
        borders.append(feature_borders)
    feature_bits = len(borders).bit_length()
    rank_bits = max(map(len, borders)).bit_length()
    rank_complement = ~rank & ((1 << rank_bits) - 1)
    return routes | {
        "steps": (left.astype(np.int64) << rank_bits | rank_complement) << feature_bits
        | feature,
        "bits": np.array([feature_bits, rank_bits]),
        "borders": np.concatenate(borders),
        "border_starts": np.cumsum([0, *map(len, borders[:-1])]),
    }


def rank_rows(routes: Routes, matrix: np.ndarray) -> np.ndarray:
    """Encode a feature matrix as the ranks that `descend` expects. NaN always goes left."""
    borders = np.split(routes["borders"], routes["border_starts"][1:])
    ranks = np.empty((len(matrix), len(borders)), np.int64)
    for rank, feature_borders, values in zip(ranks.T, borders, matrix.T):
        distinct, inverse = np.unique(np.fmax(values, -np.inf), return_inverse=True)
        rank[:] = (feature_borders.searchsorted(distinct) << routes["bits"][0]).take(
            inverse
        )
    return ranks


def descend(
    routes: Routes, start: np.ndarray, ranks: np.ndarray, steps: int
) -> np.ndarray:
    """Return each row's node index after `steps` levels, with shape (trees, rows).

    `ranks` comes from `rank_rows`. `start` has one row per tree, holding either a single node
    index or one per input row.
    """
    flat_ranks = ranks.ravel()
    row_offsets = np.arange(len(ranks)) * ranks.shape[1]
    feature_bits, rank_bits = routes["bits"].tolist()
    current = np.broadcast_to(start, (len(start), len(ranks))).astype(
        np.intp, order="C"
    )
    for _ in range(steps):
        current = routes["steps"].take(current, mode="wrap")
        flat_idx = current & ((1 << feature_bits) - 1)
        flat_idx += row_offsets
        current += flat_ranks.take(flat_idx, mode="wrap")
        current >>= feature_bits + rank_bits
    return current


def iter_leaf_indices(routes: Routes, matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the leaf index of every row in the matrix, one tree at a time.

    Adjacent rows are routed in packets, falling back to per-row traversal if they diverge too much.
    """
    ranks = rank_rows(routes, matrix)
    roots = routes["roots"]
    packets = _build_packets(routes, ranks)
    batch_size = 1
    # Measured in single-row traversals. Start with a few trees' worth, as one tree may be atypical.
    cost_budget = 3 * len(matrix) if len(matrix) >= _PACKET_ROWS else 0
    while len(roots) and cost_budget > 0:
        leaves, n_subpackets = _descend_packets(routes, roots[:batch_size], packets)
        yield from leaves[:, : len(matrix)]
        cost_budget += leaves.size - n_subpackets * _ROWS_PER_PART
        roots = roots[batch_size:]
        batch_size = max(
            1,
            batch_size
            * _TRAVERSAL_BATCH_SIZE
            // max(n_subpackets, _TRAVERSAL_BATCH_SIZE // 2),
        )
    batch_size = max(1, _TRAVERSAL_BATCH_SIZE // max(1, len(matrix)))
    for offset in range(0, len(roots), batch_size):
        yield from descend(
            routes, roots[offset : offset + batch_size, None], ranks, routes["depth"]
        )


def _build_packets(routes: Routes, ranks: np.ndarray) -> _RowPackets:
    """Group the output of `rank_rows` into packets, padding the last by repeating its final row."""
    downcast = ranks.astype(np.min_scalar_type(1 << int(routes["bits"].sum())))
    padded = np.pad(downcast, [(0, -len(ranks) % _PACKET_ROWS), (0, 0)], "edge")
    strips = padded.reshape(-1, _PACKET_ROWS, ranks.shape[1]).swapaxes(1, 2).copy()
    low = strips.min(axis=2).astype(np.int64)
    high = strips.max(axis=2).astype(np.int64)
    return _RowPackets(strips.reshape(-1, _PACKET_ROWS), low, high)


def _descend_packets(
    routes: Routes, roots: np.ndarray, packets: _RowPackets
) -> tuple[np.ndarray, int]:
    """Return each row's leaf index per root, and the number of sub-packets after all splits.

    A sub-packet's rows are read only when its packet's min and max ranks straddle the threshold.
    """
    feature_bits, rank_bits = routes["bits"].tolist()
    shift, (n_packets, n_features) = feature_bits + rank_bits, packets.low.shape
    current = roots.repeat(n_packets)
    output_idx, mask = np.arange(len(current)), np.full(
        len(current), 2**_PACKET_ROWS - 1, "<u8"
    )
    strip_offset = output_idx % n_packets * n_features
    for _ in range(routes["depth"]):
        packed_node = routes["steps"].take(current)
        strip_idx = (packed_node & ((1 << feature_bits) - 1)) + strip_offset
        current = (packed_node + packets.low.take(strip_idx)) >> shift
        straddling = np.flatnonzero(
            (packed_node + packets.high.take(strip_idx)) >> shift != current
        )
        thresholds = (~packed_node.take(straddling) & ((1 << shift) - 1)).astype(
            packets.strips.dtype
        )
        goes_right = (
            packets.strips.take(strip_idx.take(straddling), axis=0)
            > thresholds[:, None]
        )
        left = mask.take(straddling)
        right = left & np.packbits(goes_right, bitorder="little").view(mask.dtype)
        left ^= right
        current[straddling] += left == 0
        both_sides = np.flatnonzero(np.logical_and(left, right))
        split_idx = straddling.take(both_sides)
        mask[split_idx] = left.take(both_sides)
        current = np.append(current, current.take(split_idx) + 1)
        mask = np.append(mask, right.take(both_sides))
        output_idx, strip_offset = (
            np.append(field, field.take(split_idx))
            for field in (output_idx, strip_offset)
        )
    # Fill each packet with its first sub-packet's leaf, then overwrite the rows that split off.
    n_outputs = len(roots) * n_packets
    leaves = current[:n_outputs].repeat(_PACKET_ROWS)
    appended_masks = mask[n_outputs:].view(np.uint8)
    nonzero_idx = np.flatnonzero(appended_masks != 0)
    subpacket_idx = n_outputs + (nonzero_idx >> 3)
    row_offsets = output_idx.take(subpacket_idx) * _PACKET_ROWS + 8 * (nonzero_idx & 7)
    bit_idx = np.flatnonzero(
        np.unpackbits(appended_masks.take(nonzero_idx), bitorder="little").view(bool)
    )
    byte_idx = bit_idx >> 3
    leaves[row_offsets.take(byte_idx) + (bit_idx & 7)] = current.take(
        subpacket_idx
    ).take(byte_idx)
    return leaves.reshape(len(roots), -1), len(current)


def route_block(
    routes: Routes, tree_ranges: Iterable[range], features: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each row's tree-relative leaf index, per tree. Trees are index ranges in `routes`."""
    batches = np.split(
        features.T,
        range(_TRAVERSAL_BATCH_SIZE, features.shape[1], _TRAVERSAL_BATCH_SIZE),
    )
    batches = [rank_rows(routes, batch) for batch in batches]
    for tree_range in tree_ranges:
        leaves = [
            descend(routes, np.array([[tree_range.start]]), batch, routes["depth"])
            for batch in batches
        ]
        yield np.hstack(leaves)[0] - tree_range.start


def find_batch_boundaries(sizes: np.ndarray, max_size: int) -> np.ndarray:
    """Return offsets that cap batches at `max_size`. An oversized item gets its own batch."""
    cumulative_sizes = np.cumsum(sizes)
    boundaries = [0]
    while (start := boundaries[-1]) < len(sizes):
        stop = np.searchsorted(
            cumulative_sizes,
            cumulative_sizes[start] - sizes[start] + max_size,
            side="right",
        )
        boundaries.append(max(start + 1, stop))
    return np.array(boundaries)
