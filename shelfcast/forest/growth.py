"""Grow trees on training data that stays distributed across the cluster.

Large nodes are split level by level: each partition computes partial statistics, Spark aggregates
them, and only the per-node totals are collected. Once a node is small, its rows are shuffled to a
single task that finishes its subtree. This follows Panda et al., "PLANET", VLDB 2009. No task ever
holds the full training set, and the data collected to the driver is bounded by tree depth. A row is
shuffled at most once per tree, and only when that is cheaper than aggregating statistics for the
rest of its subtree, which applies to fewer and fewer rows as the training set grows.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.forest.blocks import (
    PackedBlocks,
    iter_packed_blocks,
    choose_num_partitions,
    unpack_blocks,
)
from shelfcast.forest.codes import RankEncoding
from shelfcast.forest.measuring import (
    Frontier,
    init_ranges,
    compute_block_stats,
    iter_rows_by_node,
)
from shelfcast.forest.routing import find_batch_boundaries, build_routes, node_key
from shelfcast.forest.splits import (
    LEAF,
    NodeRanges,
    SplitSums,
    resample_invalid_thresholds,
    create_root_nodes,
    split_nodes,
)
from shelfcast.forest.subtrees import grow_subtrees
from shelfcast.settings import ForestSettings

log = logging.getLogger(__name__)

_NODE_FIELDS = ("tree", "node", "feature", "threshold", "n_rows", "value")
_NODE_SCHEMA = (
    "tree int, node int, feature int, threshold double, n_rows bigint, value double"
)
_NODES_PER_FILE = 50_000
# One extra open node costs as much as shuffling this many rows and finishing them locally.
_ROWS_PER_NODE = 256
# Maximum passes for the widest level of a batch. Trees are rarely full, so one is usually enough.
_PASSES_PER_LEVEL = 5


@dataclass(frozen=True)
class ResourceBudget:
    """Resource limits for training. They affect performance only, never the resulting trees.

    `task_rows` caps the rows in the nodes that one task finishes. `open_nodes` caps the nodes
    evaluated per pass, `batch_trees` the trees grown and saved per batch, and `coded_values` the
    distinct values broadcast for rank encoding.
    """

    task_rows: int = 1 << 20
    open_nodes: int = 1 << 18
    batch_trees: int = 38
    coded_values: int = 1 << 22

    def bundle_rows(self, n_rows: int) -> int:
        """Return the maximum rows a task processes at once, capped at half the training set."""
        return max(1, min(self.task_rows, n_rows // 2))

    def small_nodes(self, n_rows: int, n_partitions: int, max_depth: int) -> np.ndarray:
        """Return, per depth, the largest node size that is cheaper to shuffle than to aggregate.

        Datasets of up to `task_rows` rows are shuffled early, since extra passes would cost more.
        """
        if n_rows <= self.task_rows:
            return np.full(max_depth + 1, self.bundle_rows(n_rows))
        # Splits are unbalanced, so a small node has far fewer below it than a full subtree would.
        splits_below = np.arange(max_depth, -1, -1) ** 2
        return np.clip(
            (_ROWS_PER_NODE + n_partitions) * splits_below, 1, self.bundle_rows(n_rows)
        )

    def is_worth_a_pass(self, node_sizes: np.ndarray, n_rows: int) -> bool:
        """Return whether the open nodes are too large to shuffle and need another full scan."""
        return node_sizes.sum() > n_rows // 4 or node_sizes.max(
            initial=0
        ) > self.bundle_rows(n_rows)

    def trees_at_once(
        self, n_rows: int, n_partitions: int, settings: ForestSettings
    ) -> int:
        """Return the batch size, capped at half the trees so an interruption can't lose all."""
        small_node_limits = self.small_nodes(n_rows, n_partitions, settings.max_depth)[
            :-1
        ]
        widest_level = np.minimum(
            1 << np.arange(settings.max_depth), n_rows // small_node_limits
        ).max()
        max_trees = _PASSES_PER_LEVEL * self.open_nodes // int(widest_level)
        return max(1, min(self.batch_trees, max_trees, math.ceil(settings.n_trees / 2)))


# For training runs that will not be resumed: twice as many trees share each pass over the data.
SINGLE_RUN_BUDGET = ResourceBudget(batch_trees=2 * ResourceBudget.batch_trees)


def grow_trees(
    blocks: PackedBlocks,
    trees: Sequence[int],
    settings: ForestSettings,
    budget: ResourceBudget,
) -> DataFrame:
    """Grow the trees with the given ids and return their nodes. `feature` is a column index."""
    n_rows = blocks.profile.n_rows
    top_nodes, small_nodes = _grow_top_levels(blocks, trees, settings, budget)
    nodes_df = blocks.packed.sparkSession.createDataFrame(
        _to_node_table(top_nodes), _NODE_SCHEMA
    )
    nodes_df = nodes_df.coalesce(math.ceil(len(top_nodes) / _NODES_PER_FILE))
    if len(small_nodes):
        subtrees_df = _finish_subtrees(
            blocks, top_nodes, small_nodes, settings, budget.bundle_rows(n_rows)
        )
        nodes_df = subtrees_df.union(nodes_df)
    return nodes_df


def _grow_top_levels(
    blocks: PackedBlocks,
    trees: Sequence[int],
    settings: ForestSettings,
    budget: ResourceBudget,
) -> tuple[np.ndarray, np.ndarray]:
    """Split until no large nodes remain, then return the finalized nodes and the small open nodes.

    A node with an invalid candidate threshold is retried first in the next pass, which evaluates
    only its resampled thresholds.
    """
    profile = blocks.profile
    max_open_nodes = budget.open_nodes
    small_node_limits = budget.small_nodes(
        profile.n_rows, blocks.n_partitions, settings.max_depth
    )
    root_ranges = NodeRanges(*np.array([profile.low, profile.high])[:, :-1, None])
    large_nodes = create_root_nodes(trees, profile.n_rows, root_ranges, settings.seed)
    top_nodes = small_nodes = large_nodes[:0]
    cached_idx, cached_sums = ([], []), SplitSums([], [])
    while len(large_nodes):
        large_nodes, deferred_nodes = (
            large_nodes[:max_open_nodes],
            large_nodes[max_open_nodes:],
        )
        log.debug(
            "measuring %d nodes with %d rows",
            len(large_nodes),
            large_nodes["n_rows"].sum(),
        )
        query_nodes = large_nodes.copy()
        prev_thresholds = large_nodes["draws"].copy()
        # Skip cached thresholds: an infinite threshold splits no row group, so it costs nothing.
        query_nodes["draws"].T[cached_idx] = np.inf
        ranges, sums = _measure(
            blocks, [top_nodes, small_nodes, deferred_nodes], query_nodes
        )
        sums.rows[cached_idx], sums.target[cached_idx] = cached_sums
        needs_retry = resample_invalid_thresholds(large_nodes, ranges, settings.seed)
        cached_idx = np.nonzero(
            (large_nodes["draws"] == prev_thresholds)[needs_retry].T
        )
        cached_sums = SplitSums(
            *(values[:, needs_retry][cached_idx] for values in sums)
        )
        ready_nodes = large_nodes[~needs_retry]
        children, is_open = split_nodes(
            ready_nodes,
            NodeRanges(*(values[:, ~needs_retry] for values in ranges)),
            SplitSums(*(values[:, ~needs_retry] for values in sums)),
            settings,
        )
        is_small = (
            children["n_rows"]
            <= small_node_limits[np.log2(children["node"]).astype(int)]
        )
        top_nodes = np.concatenate([top_nodes, ready_nodes, children[~is_open]])
        small_nodes = np.concatenate([small_nodes, children[is_open & is_small]])
        large_nodes = np.concatenate(
            [large_nodes[needs_retry], deferred_nodes, children[is_open & ~is_small]]
        )
        if not budget.is_worth_a_pass(large_nodes["n_rows"], profile.n_rows):
            small_nodes = np.concatenate([small_nodes, large_nodes])
            large_nodes = large_nodes[:0]
    return top_nodes, small_nodes[np.argsort(node_key(small_nodes))]


def _measure(
    blocks: PackedBlocks, others: Sequence[np.ndarray], wanted: np.ndarray
) -> tuple[NodeRanges, SplitSums]:
    """Compute value ranges and candidate split sums for the `wanted` nodes in one full scan."""
    frontier_bc = _broadcast_frontier(blocks, others, wanted)
    distinct_bc = blocks.distinct
    agg_funcs = ("min", "max", "sum", "sum")
    n_columns = len(blocks.profile.low)
    shape = len(wanted), len(agg_funcs), n_columns

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frontier = Frontier(*frontier_bc.value)
        encoding = RankEncoding(distinct_bc.value)
        thresholds = encoding.encode(frontier.nodes["draws"].T).T.copy()
        stats = np.zeros(shape)
        running_ranges = init_ranges(frontier)
        for block in iter_packed_blocks(batches, encoding, n_columns):
            for slots, block_stats in compute_block_stats(
                block, frontier, thresholds, encoding, running_ranges
            ):
                block_stats[2:] += stats[slots, 2:].swapaxes(0, 1)
                stats[slots] = block_stats.swapaxes(0, 1)
        slots = np.flatnonzero(stats[:, 2, -1])
        offsets = np.arange(len(slots) + 1) * len(agg_funcs) * n_columns
        stats_array = pa.ListArray.from_arrays(offsets, stats[slots].ravel())
        yield pa.record_batch({"slot": slots, "figures": stats_array})

    agg_sql = ", ".join(
        f"{func}(figures[{i}])"
        for i, func in enumerate(np.repeat(agg_funcs, n_columns))
    )
    stats_table = (
        blocks.packed.mapInArrow(
            compute_partition_stats, "slot bigint, figures array<double>"
        )
        .groupBy("slot")
        .agg(F.expr(f"array({agg_sql}) AS figures"))
        .toArrow()
        .sort_by("slot")
    )
    frontier_bc.destroy()
    stats = stats_table["figures"].combine_chunks().flatten().to_numpy().copy()
    low, high, row_counts, target_sums = stats.reshape(shape).transpose(1, 2, 0)
    return NodeRanges(low, high), SplitSums(row_counts, target_sums)


def _finish_subtrees(
    blocks: PackedBlocks,
    top_nodes: np.ndarray,
    small_nodes: np.ndarray,
    settings: ForestSettings,
    bundle_rows: int,
) -> DataFrame:
    """Shuffle the small nodes' rows into bundles and grow each bundle's subtrees in one task."""
    frontier_bc = _broadcast_frontier(blocks, [top_nodes], small_nodes)
    distinct_bc = blocks.distinct
    bundle_starts = find_batch_boundaries(small_nodes["n_rows"], bundle_rows)
    n_columns = len(blocks.profile.low)

    def assign_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frontier = Frontier(*frontier_bc.value)
        encoding = RankEncoding(distinct_bc.value)
        for block in iter_packed_blocks(batches, encoding, n_columns):
            for slots, sizes, rows in iter_rows_by_node(block, frontier):
                chunks = [
                    chunk.tobytes() for chunk in np.hsplit(rows, np.cumsum(sizes[:-1]))
                ]
                bundle_ids = bundle_starts.searchsorted(slots, "right").astype(np.int32)
                yield pa.record_batch(
                    {"bundle": bundle_ids, "slot": slots, "packed": chunks}
                )

    def grow_bundle(chunks: pa.Table) -> pa.Table:
        frontier = Frontier(*frontier_bc.value)
        encoding = RankEncoding(distinct_bc.value)
        chunks_by_slot = defaultdict(list)
        for slot, rows in zip(
            chunks["slot"].to_numpy(),
            unpack_blocks(chunks["packed"], encoding, n_columns),
        ):
            chunks_by_slot[slot].append(rows)
        nodes = frontier.nodes[list(chunks_by_slot)]
        node_rows = list(map(np.hstack, chunks_by_slot.values()))
        return _to_node_table(grow_subtrees(nodes, node_rows, encoding, settings))

    chunks_df = blocks.packed.mapInArrow(
        assign_bundles, "bundle int, slot bigint, packed binary"
    )
    # Bundles are similar in cost, so round-robin assignment has less skew than hash partitioning.
    n_tasks = choose_num_partitions(
        chunks_df.sparkSession, int(small_nodes["n_rows"].sum())
    )
    partitioned_df = chunks_df.repartitionById(n_tasks, "bundle")
    return partitioned_df.groupBy("bundle").applyInArrow(grow_bundle, _NODE_SCHEMA)


def _broadcast_frontier(
    blocks: PackedBlocks, others: Sequence[np.ndarray], wanted: np.ndarray
) -> Broadcast[tuple]:
    """Broadcast the fields of a `Frontier`, with thresholds in the same encoding as the rows.

    `ResourceBudget.trees_at_once` bounds the size, as it holds only large nodes and their children.
    """
    node_arrays = [wanted, *others]
    fields = ("tree", "node", "feature", "threshold")
    nodes = {
        name: np.concatenate([array[name] for array in node_arrays]) for name in fields
    }
    order = np.argsort(node_key(nodes))
    nodes = {name: column.take(order) for name, column in nodes.items()}
    for feature, uniques in enumerate(blocks.distinct.value[:-1]):
        node_idx = np.flatnonzero(nodes["feature"] == feature)
        nodes["threshold"][node_idx] = RankEncoding([uniques]).encode(
            nodes["threshold"][None, node_idx]
        )[0]

    routes = build_routes(nodes)
    node_slots = np.where(order < len(wanted), order, -1).astype(np.int32)
    reaches_frontier = node_slots >= 0
    split_idx = np.flatnonzero(nodes["feature"] != LEAF)
    left_idx = routes["left"][split_idx].astype(np.intp)
    for _ in range(routes["depth"]):
        reaches_frontier[split_idx] = reaches_frontier.take(
            left_idx
        ) | reaches_frontier[1:].take(left_idx)
    node_bounds = _compute_node_bounds(
        wanted, nodes, RankEncoding(blocks.distinct.value)
    )
    frontier = wanted, routes, node_slots, reaches_frontier, node_bounds
    return blocks.packed.sparkSession.sparkContext.broadcast(frontier)


def _compute_node_bounds(
    wanted: np.ndarray, nodes: Mapping[str, np.ndarray], encoding: RankEncoding
) -> np.ndarray:
    """Compute `Frontier.fences`, the bounds that ancestor splits impose on each `wanted` node.

    `nodes` must contain all nodes, sorted by `node_key` and with encoded thresholds.
    """
    low, high = np.full(
        (2, wanted["draws"].shape[1] + 1, len(wanted)), [[[-np.inf]], [[np.inf]]]
    )
    low = encoding.encode(low)
    high = encoding.encode(high)
    keys = node_key(nodes)
    slots = np.arange(len(wanted))
    node_ids = wanted["node"]
    while (has_parent := node_ids > 1).any():
        slots, (node_ids, is_right) = slots[has_parent], np.divmod(
            node_ids[has_parent], 2
        )
        parent_idx = keys.searchsorted(
            node_key({"tree": wanted["tree"][slots], "node": node_ids})
        )
        bound_idx = (nodes["feature"][parent_idx], slots)
        threshold = nodes["threshold"][parent_idx]
        right_low = threshold + 1 if encoding.distinct else threshold
        low[bound_idx] = np.where(
            is_right, np.maximum(low[bound_idx], right_low), low[bound_idx]
        )
        high[bound_idx] = np.where(
            is_right, high[bound_idx], np.minimum(high[bound_idx], threshold)
        )
    return np.array([low, high])


def _to_node_table(nodes: np.ndarray) -> pa.Table:
    return pa.table({name: np.ascontiguousarray(nodes[name]) for name in _NODE_FIELDS})
