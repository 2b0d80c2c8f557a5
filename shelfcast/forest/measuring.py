"""Compute partial split statistics for the frontier nodes from one block of rows.

Adjacent rows in a block are similar, so they are routed in groups that most splits leave intact.
The rows of a group that reach a node are stored as a bitmask (a node mask). Whole groups are
aggregated from one histogram per feature. For the rest, targets are summed by bit plane, 64 rows at
a time, or by table lookup, eight rows at a time. All trees share the histograms, planes and tables.

Totals are complex numbers: the real part is the target sum and the imaginary part is the row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from shelfcast.forest.codes import RankEncoding
from shelfcast.forest.likeness import GROUP_ROWS
from shelfcast.forest.routing import Routes

# Number of node masks routed or aggregated per batch. This bounds a task's memory use.
_MOST_SHARES = 1 << 15
# Number of masks per batch, small enough for their row values to fit in the CPU cache.
_MASK_BATCH_SIZE = 256
# Building a group's histogram costs as much as this many masked sums.
_MASKS_PER_TALLY = 10
# Node masks with at most this many rows are sparse: cheaper to aggregate row by row.
_THIN_ROWS = 64
# Maximum digit width, in bits, for the radix comparison of rows against many thresholds.
_MAX_BIT_PLANES = 5
# Maps each byte value of a mask to its eight row bits.
_BYTE_BITS_LOOKUP = np.arange(256)[:, None] >> np.arange(8) & 1


class Frontier(NamedTuple):
    """A set of nodes awaiting a split and the routes to them. A slot is an index into `nodes`.

    For each entry in the routes, `slot_of` holds its slot or -1, and `leads_on` flags whether its
    subtree contains a frontier node. `fences` holds the lower and upper bounds that the ancestor
    splits impose on the encoded values, per column and slot.
    """

    nodes: np.ndarray
    routes: Routes
    slot_of: np.ndarray
    leads_on: np.ndarray
    fences: np.ndarray


class _NodeMasks(NamedTuple):
    """Non-empty row bitmasks per (node, group). `is_whole` flags those covering the whole group."""

    node: np.ndarray
    group: np.ndarray
    mask: np.ndarray
    is_whole: np.ndarray

    def take(self, indices: np.ndarray) -> _NodeMasks:
        return _NodeMasks(*(field.take(indices, axis=0) for field in self))


class _RowGroups:
    """A block split into fixed-size row groups. The last is padded with rows that are masked out.

    A strip is the column chunk of one group; its index is `column * count + group`.
    """

    def __init__(self, block: np.ndarray) -> None:
        self.n_rows = n_rows = block.shape[1]
        self.columns = np.pad(block, [(0, 0), (0, -n_rows % GROUP_ROWS)], "edge")
        self.strips = self.columns.reshape(-1, GROUP_ROWS)
        self.masks = _pack_masks(np.arange(self.columns.shape[1]) < n_rows)
        self.count = len(self.masks)
        self.low = self.strips.min(axis=1).reshape(-1, self.count)
        self.high = self.strips.max(axis=1).reshape(-1, self.count)

    def passing(self, strip_idx: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return, for each given strip, the mask of rows at or below its threshold."""
        masks = np.empty((len(strip_idx), self.masks.shape[1]), self.masks.dtype)
        for batch in _iter_slices(0, len(strip_idx), _MASK_BATCH_SIZE):
            values = self.strips.take(strip_idx[batch], axis=0)
            masks[batch] = _pack_masks(values <= thresholds[batch, None])
        return masks

    def at_most(
        self,
        column: int,
        groups: np.ndarray,
        thresholds: np.ndarray,
        threshold_idx: np.ndarray,
    ) -> np.ndarray:
        """Return the `passing` masks of one column for `thresholds[threshold_idx]`.

        `thresholds` must be sorted ascending. When many masks are requested, each row is ranked by
        the number of thresholds below it and the rank is compared with `threshold_idx` digit by
        digit, so rows are scanned once per digit value instead of once per threshold.
        """
        n_digits = max(1, -(-len(thresholds).bit_length() // _MAX_BIT_PLANES))
        digit_bits = -(-len(thresholds).bit_length() // n_digits)
        values = self.columns[column]
        if min(len(thresholds), 2 * n_digits << digit_bits) * self.count >= 2 * len(
            groups
        ):
            return self.passing(
                column * self.count + groups, thresholds.take(threshold_idx)
            )
        if len(thresholds) <= 2 * n_digits << digit_bits:
            return _build_threshold_masks(values, thresholds).take(
                threshold_idx * self.count + groups, axis=0
            )
        ranks = _bucketize(thresholds, values)
        max_digit = (1 << digit_bits) - 1
        masks = None
        for shift in range(0, n_digits * digit_bits, digit_bits):
            table = _build_threshold_masks(
                (ranks >> shift & max_digit).astype(np.int8), range(-1, max_digit + 1)
            )
            table_idx = (threshold_idx >> shift & max_digit) * self.count + groups
            if masks is None:
                masks = table[self.count :].take(table_idx, axis=0)
            else:
                masks &= table[self.count :].take(table_idx, axis=0)
                masks |= table.take(table_idx, axis=0)
        return masks

    def tally(
        self, column: int, thresholds: np.ndarray, row_totals: np.ndarray
    ) -> np.ndarray:
        """Return the cumulative histogram of row totals per ascending threshold and group."""
        max_code = int(max(thresholds[-1], self.high[column].max()))
        bin_widths = np.diff(thresholds.astype(np.intp), prepend=-1, append=max_code)
        bin_offsets = self.count * np.arange(len(bin_widths), dtype=np.int32)
        flat_idx = (
            bin_offsets.repeat(bin_widths)
            .take(self.columns[column])
            .reshape(self.count, -1)
        )
        flat_idx += np.arange(self.count, dtype=np.int32)[:, None]
        totals = np.zeros((len(bin_widths), self.count), complex)
        np.add.at(totals.ravel(), flat_idx.ravel().astype(np.intp), row_totals)
        return totals.cumsum(axis=0)


def init_ranges(frontier: Frontier) -> np.ndarray:
    """Return the initial min and max codes per slot and column, before any rows are scanned."""
    return frontier.fences[::-1].swapaxes(1, 2).copy()


def compute_block_stats(
    block: np.ndarray,
    frontier: Frontier,
    thresholds: np.ndarray,
    encoding: RankEncoding,
    running_ranges: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of distinct slots with partial statistics that together cover the block.

    `thresholds` holds each slot's encoded candidate thresholds. The statistics are the two fields
    of `NodeRanges` and the two of `SplitSums`, each shaped (slots, table columns).

    `running_ranges` starts as `init_ranges` and is updated in place. Reusing it across blocks
    makes the ranges cover the earlier blocks too, so far fewer rows need to be scanned.
    """
    running_ranges = init_ranges(frontier) if running_ranges is None else running_ranges
    groups = _RowGroups(block)
    for node_masks in _route_to_frontier(groups, frontier):
        starts = _find_run_starts(node_masks.node)
        slots = frontier.slot_of.take(node_masks.node.take(starts))
        # From here on, nodes are identified by their index in `slots`.
        sizes = np.diff(starts, append=len(node_masks.node))
        node_masks = node_masks._replace(node=np.arange(len(slots)).repeat(sizes))
        ranges = running_ranges.take(slots, axis=1).swapaxes(1, 2).copy()
        slot_thresholds = thresholds[slots].T.copy()
        totals = np.zeros(ranges.shape[1:], complex)
        is_sparse = _count_bits(node_masks.mask) <= _THIN_ROWS
        sparse, dense = (
            node_masks.take(np.flatnonzero(flags)) for flags in (is_sparse, ~is_sparse)
        )
        for batch in _iter_slices(0, len(sparse.node), 4 * _MASK_BATCH_SIZE):
            _accumulate_by_row(
                ranges,
                totals,
                groups,
                _NodeMasks(*(f[batch] for f in sparse)),
                slot_thresholds,
                encoding,
            )
        if len(dense.node):
            _update_ranges(ranges, groups, dense, frontier.fences.take(slots, axis=2))
            _accumulate_by_mask(totals, groups, dense, slot_thresholds, encoding)
        running_ranges[:, slots] = ranges.swapaxes(1, 2)
        stats = *map(encoding.decode, ranges), totals.imag, totals.real
        yield slots, np.array(stats).swapaxes(1, 2)


def iter_rows_by_node(
    block: np.ndarray, frontier: Frontier
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (distinct slots, row counts, rows) for all rows that reach the frontier."""
    groups = _RowGroups(block)
    for node_masks in _route_to_frontier(groups, frontier):
        for batch in _iter_slices(0, len(node_masks.node), 8 * _MASK_BATCH_SIZE):
            mask_idx, bit_idx = _find_set_bits(node_masks.mask[batch])
            nodes, starts = np.unique(node_masks.node[batch], return_index=True)
            sizes = np.add.reduceat(_count_bits(node_masks.mask[batch]), starts)
            row_idx = node_masks.group[batch].take(mask_idx) * GROUP_ROWS + bit_idx
            yield frontier.slot_of.take(nodes).astype(np.int64), sizes, block.take(
                row_idx, axis=1
            )


def _route_to_frontier(groups: _RowGroups, frontier: Frontier) -> Iterator[_NodeMasks]:
    """Yield the node masks of the frontier nodes in batches, each sorted by node."""
    routes = frontier.routes
    roots = routes["roots"][frontier.leads_on.take(routes["roots"])]
    group_idx = np.arange(groups.count).repeat(len(roots))
    masks = groups.masks.take(group_idx, axis=0)
    is_whole = np.ones(len(group_idx), bool)
    stack = [_NodeMasks(np.tile(roots, groups.count), group_idx, masks, is_whole)]
    buffer, n_buffered = [], 0
    while stack:
        node_masks = stack.pop()
        if len(node_masks.node) <= _MOST_SHARES:
            node_masks = _descend_masks(groups, frontier, node_masks)
        is_frontier = frontier.slot_of.take(node_masks.node) >= 0
        buffer.append(node_masks.take(np.flatnonzero(is_frontier)))
        n_buffered += len(buffer[-1].node)
        active = np.flatnonzero(frontier.leads_on.take(node_masks.node) & ~is_frontier)
        stack += [
            node_masks.take(active[batch])
            for batch in _iter_slices(0, len(active), _MOST_SHARES)
        ]
        if n_buffered >= _MOST_SHARES or (n_buffered and not stack):
            merged = _concat_node_masks(*buffer)
            buffer = []
            n_buffered = 0
            yield merged.take(_packed_argsort(merged.node))


def _descend_masks(
    groups: _RowGroups, frontier: Frontier, node_masks: _NodeMasks
) -> _NodeMasks:
    """Route node masks toward the frontier as far as the buffer capacity allows.

    Rows are read only for groups that straddle a threshold. When a mask is split, the left part
    keeps its index and the right part is appended.
    """
    routes, n_masks, capacity = frontier.routes, len(node_masks.node), 2 * _MOST_SHARES
    fields = [
        np.empty((capacity, *field.shape[1:]), field.dtype) for field in node_masks
    ]
    for field, source in zip(fields, node_masks):
        field[:n_masks] = source
    (node, group, mask, is_whole), active, current = (
        fields,
        np.arange(n_masks),
        node_masks.node,
    )
    while True:
        remaining = np.flatnonzero(
            frontier.leads_on.take(current) & (frontier.slot_of.take(current) < 0)
        )
        if not 0 < len(remaining) <= capacity - n_masks:
            return _NodeMasks(*(field[:n_masks] for field in fields))
        if len(remaining) < len(current):
            active = active.take(remaining)
            current = current.take(remaining)
        strip_idx = routes["feature"].take(current) * np.intp(
            groups.count
        ) + group.take(active)
        thresholds = routes["threshold"].take(current).astype(groups.strips.dtype)
        all_right = groups.low.take(strip_idx) > thresholds
        straddling = np.flatnonzero(
            ~all_right & (groups.high.take(strip_idx) > thresholds)
        )
        right = mask.take(mask_idx := active.take(straddling), axis=0)
        left = right & groups.passing(
            strip_idx.take(straddling), thresholds.take(straddling)
        )
        right ^= left
        all_right[straddling] = left_empty = _is_empty(left)
        both_sides = np.flatnonzero(~(left_empty | _is_empty(right)))

        node[active] = current = (
            routes["left"].take(current).astype(np.intp) + all_right
        )
        split_idx, appended = mask_idx.take(both_sides), slice(
            n_masks, n_masks := n_masks + len(both_sides)
        )
        node[appended], group[appended] = node.take(split_idx) + 1, group.take(
            split_idx
        )
        mask[split_idx], mask[appended] = left.take(both_sides, axis=0), right.take(
            both_sides, axis=0
        )
        is_whole[split_idx] = is_whole[appended] = False
        active = np.append(active, np.arange(appended.start, appended.stop))
        current = np.append(current, node[appended])


def _accumulate_by_row(
    ranges: np.ndarray,
    totals: np.ndarray,
    groups: _RowGroups,
    node_masks: _NodeMasks,
    thresholds: np.ndarray,
    encoding: RankEncoding,
) -> None:
    """Row-wise equivalent of `_update_ranges` and `_accumulate_by_mask`, cheaper for few rows."""
    mask_idx, bit_idx = _find_set_bits(node_masks.mask)
    rows = groups.columns.take(
        node_masks.group.take(mask_idx) * GROUP_ROWS + bit_idx, axis=1
    )
    starts = mask_idx.searchsorted(mask_starts := _find_run_starts(node_masks.node))
    nodes = node_masks.node.take(mask_starts)
    sizes = np.diff(starts, append=len(mask_idx))
    for extrema, reducer in zip(ranges, (np.minimum, np.maximum)):
        extrema[:, nodes] = reducer(
            extrema[:, nodes], reducer.reduceat(rows, starts, axis=1)
        )
    row_totals = encoding.target(rows) + 1j
    totals[-1, nodes] += np.add.reduceat(row_totals, starts)
    for total, codes, threshold in zip(totals, rows, thresholds[:, nodes]):
        total[nodes] += np.add.reduceat(
            row_totals * (codes <= threshold.repeat(sizes)), starts
        )


def _update_ranges(
    ranges: np.ndarray, groups: _RowGroups, node_masks: _NodeMasks, bounds: np.ndarray
) -> None:
    """Update the min and max codes per column and node with the rows in `node_masks`.

    Whole groups use their precomputed min and max. A partial mask is scanned only if both its
    group's range and its node's bounds exceed the current range, and it contains none of the rows
    at the group's extremum.
    """
    partial = node_masks.take(np.flatnonzero(~node_masks.is_whole))
    whole_node = node_masks.node[node_masks.is_whole]
    whole_group = node_masks.group[node_masks.is_whole]
    starts = _find_run_starts(whole_node)
    nodes = whole_node.take(starts)
    code_range = np.array([groups.low.min(), groups.high.max()])
    for extrema, group_extrema, bound, exceeds, reducer, clamp in (
        (ranges[0], groups.low, bounds[0], np.less, np.minimum, np.maximum),
        (ranges[1], groups.high, bounds[1], np.greater, np.maximum, np.minimum),
    ):
        whole_extrema = reducer.reduceat(
            group_extrema.take(whole_group, axis=1), starts, axis=1
        )
        extrema[:, nodes] = reducer(extrema.take(nodes, axis=1), whole_extrema)
        mask_bounds = clamp(
            group_extrema.take(partial.group, axis=1), bound.take(partial.node, axis=1)
        )
        candidates = np.flatnonzero(
            exceeds(mask_bounds, extrema.take(partial.node, axis=1))
        )
        columns = candidates // max(len(partial.node), 1)
        mask_idx = candidates - columns * len(partial.node)
        mask_bounds = mask_bounds.take(candidates)
        strip_idx = columns * groups.count + partial.group.take(mask_idx)
        flat_idx = columns * extrema.shape[1] + partial.node.take(mask_idx)
        if len(flat_idx) > len(groups.strips):
            extremum_masks = _pack_masks(groups.strips == group_extrema.reshape(-1, 1))
            for batch in _iter_slices(0, len(flat_idx), 16 * _MASK_BATCH_SIZE):
                overlap = extremum_masks.take(strip_idx[batch], axis=0)
                overlap &= partial.mask.take(mask_idx[batch], axis=0)
                idx = batch.start + np.flatnonzero(~_is_empty(overlap))
                _update_extrema(
                    extrema, reducer, flat_idx.take(idx), mask_bounds.take(idx)
                )
        # Per mask byte, the clamp values that replace unselected rows with a neutral value.
        clamp_table = np.where(
            _BYTE_BITS_LOOKUP, reducer.reduce(code_range), clamp.reduce(code_range)
        )
        # Scan a strided sample first, which usually prunes most of the remaining candidates.
        pending = np.flatnonzero(exceeds(mask_bounds, extrema.take(flat_idx)))
        for stride in (8, 3, 1):
            sample = pending[::stride]
            pending = np.delete(pending, np.s_[::stride])
            for batch in _iter_slices(0, len(sample), _MASK_BATCH_SIZE):
                idx = sample[batch]
                codes = groups.strips.take(strip_idx.take(idx), axis=0)
                clamp_values = clamp_table.take(
                    partial.mask.take(mask_idx.take(idx), axis=0).view(np.uint8), axis=0
                )
                clamp(codes, clamp_values.reshape(codes.shape), out=codes)
                _update_extrema(
                    extrema, reducer, flat_idx.take(idx), reducer.reduce(codes, axis=1)
                )
            pending = pending[
                exceeds(mask_bounds.take(pending), extrema.take(flat_idx.take(pending)))
            ]


def _update_extrema(
    extrema: np.ndarray, reducer: np.ufunc, flat_idx: np.ndarray, codes: np.ndarray
) -> None:
    """Reduce `codes` into `extrema` at `flat_idx`, which is sorted and may contain duplicates."""
    starts = _find_run_starts(flat_idx)
    flat_idx = flat_idx.take(starts)
    extrema.put(
        flat_idx, reducer(extrema.take(flat_idx), reducer.reduceat(codes, starts))
    )


def _accumulate_by_mask(
    totals: np.ndarray,
    groups: _RowGroups,
    node_masks: _NodeMasks,
    thresholds: np.ndarray,
    encoding: RankEncoding,
) -> None:
    """Add the masked rows at or below the threshold to the totals, per feature and node.

    The last row of `totals` accumulates all masked rows, regardless of threshold.
    """
    node_masks = node_masks.take(_argsort_by_group(node_masks.group))
    target = encoding.target(groups.columns)
    mask_thresholds = thresholds.take(node_masks.node, axis=1)
    all_left = groups.high[:-1].take(node_masks.group, axis=1) <= mask_thresholds
    is_straddling = ~all_left & (
        groups.low[:-1].take(node_masks.group, axis=1) <= mask_thresholds
    )
    row_totals = target + 1j
    row_totals[groups.n_rows :] = 0
    mask_totals = np.zeros((len(totals), len(node_masks.node)), complex)
    mask_totals[-1] = (
        row_totals.reshape(groups.count, -1).sum(axis=1).take(node_masks.group)
    )

    partial = np.flatnonzero(~node_masks.is_whole)
    flat_idx = [is_straddling.size + partial]
    mask_groups = [node_masks.group.take(partial)]
    masks = np.empty(
        (len(partial) + np.count_nonzero(is_straddling), GROUP_ROWS // 64), np.uint64
    )
    masks[: (n_masks := len(partial))] = node_masks.mask.take(partial, axis=0)
    for feature in np.flatnonzero(is_straddling.any(axis=1)):
        straddling = np.flatnonzero(is_straddling[feature])
        distinct, threshold_idx = _factorize_at(
            thresholds[feature], node_masks.node.take(straddling)
        )
        group, is_whole = node_masks.group.take(straddling), node_masks.is_whole.take(
            straddling
        )
        if (
            encoding.distinct
            and np.count_nonzero(is_whole) > _MASKS_PER_TALLY * groups.count
        ):
            histogram = groups.tally(feature, distinct, row_totals)
            mask_totals[feature][straddling] = histogram.take(
                threshold_idx * groups.count + group
            )
            straddling, group, threshold_idx = (
                field.compress(~is_whole)
                for field in (straddling, group, threshold_idx)
            )
        flat_idx.append(feature * len(node_masks.node) + straddling)
        mask_groups.append(group)
        left = groups.at_most(feature, group, distinct, threshold_idx)
        np.bitwise_and(
            left,
            node_masks.mask.take(straddling, axis=0),
            out=masks[n_masks:][: len(straddling)],
        )
        n_masks += len(straddling)
    flat_idx = np.concatenate(flat_idx)
    masks = masks[:n_masks]
    mask_totals.ravel().real[flat_idx] = _sum_targets(
        np.concatenate(mask_groups), masks, target
    )
    mask_totals.ravel().imag[flat_idx] = _count_bits(masks)
    np.copyto(mask_totals[:-1], mask_totals[-1], where=all_left)
    for total, mask_total in zip(totals, mask_totals):
        np.add.at(total, node_masks.node, mask_total)


def _sum_targets(
    groups: np.ndarray, masks: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Sum the targets selected by each mask. `groups` holds each mask's group index."""
    n_masks = np.bincount(groups)
    order = _argsort_by_group(groups)
    sums = np.empty(len(groups))
    if len(used_groups := np.flatnonzero(n_masks)):
        offsets = [0, *np.cumsum(n_masks[used_groups]).tolist()]
        targets = target.reshape(-1, GROUP_ROWS)[used_groups]
        masks = masks.take(order, axis=0)
        if bit_planes := _build_bit_planes(targets):
            sums[order] = _sum_bit_planes(masks, offsets, *bit_planes)
        else:
            sums[order] = _sum_by_tables(masks, offsets, targets)
    return sums


def _build_bit_planes(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Decompose targets into bit planes and their weights, indexed by group, plane and mask word.

    The first plane includes every row and is weighted by the word's minimum target. Return None
    unless every target is exact in 24-bit fixed point, as whole, half and quarter units are.
    """
    exponent = np.frexp(max(targets.max(), -targets.min(), 1))[1] - 24
    scaled = (targets * np.ldexp(1.0, -exponent)).reshape(len(targets), -1, 64)
    quantized = scaled.astype(np.int32)
    if exponent > 0 or (quantized != scaled).any():
        return None
    word_min = quantized.min(axis=2)
    quantized -= word_min[..., None]
    used_bits = int(np.bitwise_or.reduce(quantized, axis=None))
    bits = [
        1 << shift for shift in range(used_bits.bit_length()) if used_bits >> shift & 1
    ]
    planes = [
        _pack_masks(quantized >= 0),
        *(_pack_masks(quantized & bit != 0) for bit in bits),
    ]
    weights = np.stack(
        [word_min, *(np.full_like(word_min, bit) for bit in bits)], axis=1
    )
    return np.stack(planes, axis=1), weights * np.ldexp(1.0, exponent)


def _sum_bit_planes(
    masks: np.ndarray, offsets: list[int], planes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum targets as weighted popcounts of the planes. `offsets` delimits each group's masks."""
    terms = np.flatnonzero(planes)
    term_offsets = terms.searchsorted(planes[0].size * np.arange(len(offsets))).tolist()
    word_idx = terms % planes.shape[2]
    planes = planes.take(terms)[:, None]
    weights = weights.take(terms)
    sums = np.empty(len(masks))
    for group_terms, start, stop in zip(
        map(slice, term_offsets, term_offsets[1:]), offsets, offsets[1:]
    ):
        for batch in _iter_slices(start, stop, 4 * _MASK_BATCH_SIZE):
            overlap = masks[batch].T.take(word_idx[group_terms], axis=0)
            overlap &= planes[group_terms]
            np.dot(
                weights[group_terms],
                np.bitwise_count(overlap).astype(float),
                out=sums[batch],
            )
    return sums


def _sum_by_tables(
    masks: np.ndarray, offsets: list[int], targets: np.ndarray
) -> np.ndarray:
    """Sum targets with one table lookup per mask byte. `offsets` delimits each group's masks."""
    n_bytes = GROUP_ROWS // 8
    n_groups = len(targets)
    targets_by_bit = targets.reshape(-1, 8).T.copy()
    # The tables hold the sum of the selected targets by mask byte value, group and byte position.
    # Group and position form the low byte of the flat index, so a mask only writes the second byte.
    tables = np.zeros((256, 256))
    groups_per_batch = 256 // n_bytes
    table_idx = (
        np.arange(256, dtype="<i8")
        .reshape(groups_per_batch, 1, -1)
        .repeat(_MASK_BATCH_SIZE, axis=1)
    )
    index_bytes = table_idx.view(np.uint8)[..., 1::8]
    sums = np.empty(len(masks))
    ones = np.ones(n_bytes)
    masks = masks.view(np.uint8)
    for group_batch in _iter_slices(0, n_groups, groups_per_batch):
        batch_tables = tables[:, : (group_batch.stop - group_batch.start) * n_bytes]
        for bit, values in enumerate(
            targets_by_bit[:, group_batch.start * n_bytes : group_batch.stop * n_bytes]
        ):
            np.add(
                batch_tables[: 1 << bit], values, out=batch_tables[1 << bit : 2 << bit]
            )
        for i, group in enumerate(range(group_batch.start, group_batch.stop)):
            for batch in _iter_slices(
                offsets[group], offsets[group + 1], _MASK_BATCH_SIZE
            ):
                index_bytes[i, : (size := batch.stop - batch.start)] = masks[batch]
                sums[batch] = tables.take(table_idx[i, :size], mode="wrap") @ ones
    return sums


def _factorize_at(
    values: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of `values[indices]` and the inverse indices."""
    is_used = np.zeros(len(values), bool)
    is_used[indices] = True
    used_values = np.sort(values[is_used])
    distinct = used_values.take(_find_run_starts(used_values))
    return distinct, distinct.searchsorted(values).take(indices)


def _bucketize(thresholds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the number of thresholds below each value. `thresholds` must be sorted ascending."""
    if values.dtype.kind == "f" or thresholds[-1] >= len(values):
        return thresholds.searchsorted(values)
    bin_widths = np.diff(
        thresholds.astype(np.intp), prepend=-1, append=int(thresholds[-1]) + 1
    )
    return (
        np.arange(len(bin_widths), dtype=np.int32)
        .repeat(bin_widths)
        .take(values, mode="clip")
    )


def _build_threshold_masks(values: np.ndarray, thresholds: Iterable) -> np.ndarray:
    """Return, per threshold and group, the mask of rows at or below that threshold."""
    return np.concatenate(
        [_pack_masks(values <= threshold) for threshold in thresholds]
    )


def _argsort_by_group(groups: np.ndarray) -> np.ndarray:
    return np.argsort(
        groups.astype(np.min_scalar_type(groups.max(initial=0))), kind="stable"
    )


def _packed_argsort(numbers: np.ndarray) -> np.ndarray:
    """Argsort 31-bit integers. Packing each index into its value allows a faster plain sort."""
    return np.sort(numbers << 32 | np.arange(len(numbers))) & 0xFFFFFFFF


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return np.flatnonzero(is_first)


def _concat_node_masks(*batches: _NodeMasks) -> _NodeMasks:
    return (
        _NodeMasks(*map(np.concatenate, zip(*batches)))
        if len(batches) > 1
        else batches[0]
    )


def _iter_slices(start: int, stop: int, batch_size: int) -> Iterator[slice]:
    return (
        slice(offset, min(offset + batch_size, stop))
        for offset in range(start, stop, batch_size)
    )


def _pack_masks(flags: np.ndarray) -> np.ndarray:
    return (
        np.packbits(flags, bitorder="little").view("<u8").reshape(-1, GROUP_ROWS // 64)
    )


def _is_empty(masks: np.ndarray) -> np.ndarray:
    # A mask's eight words become eight one-byte flags, which are tested as a single uint64.
    return masks.astype(bool).view(np.uint64).ravel() == 0


def _count_bits(masks: np.ndarray) -> np.ndarray:
    return sum(np.bitwise_count(masks).T, np.int32(0))


def _find_set_bits(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mask index and bit position of every set bit, in order."""
    byte_idx = np.flatnonzero(masks.view(np.uint8) != 0)
    nonzero_bytes = masks.view(np.uint8).take(byte_idx)
    bit_idx = np.flatnonzero(np.unpackbits(nonzero_bytes, bitorder="little").view(bool))
    bit_idx = byte_idx.take(bit_idx >> 3) << 3 | bit_idx & 7
    return bit_idx // GROUP_ROWS, bit_idx & (GROUP_ROWS - 1)
