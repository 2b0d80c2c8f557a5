"""Compare the shingle sets of a group in bounded-size tiles, without materializing their pairs.

A group consists of the sets that share a label and a size band. Each tile returns a spanning
forest of its similarity graph and skips pairs that are already in the same connected component.

A group too large for one tile is processed in two passes. First, each block is clustered together
with the group's pivot. Sets connected to the pivot are marked `settled` and need not be compared
with each other, so a large cluster of near-duplicates takes linear time. Then each block of the
remaining sets is compared with every other block, so that no edge is missed.

Counting neighbors cannot use this optimization: every pair of blocks is compared, and each tile
returns a partial sum per set.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.shingles import (
    JaccardSimilarity,
    intersection_size,
    overlap_upper_bounds,
    intersection_sizes,
    stack_signatures,
)
from shelfcast.sources.scratch import materialize

GROUP_KEYS = ["label", "band"]
_TILE_KEYS = [*GROUP_KEYS, "block", "other_block"]
_MAX_BLOCK_SHINGLES = 1 << 20


def size_band(size: Column) -> Column:
    """Return the band of a set size, defined as its bit length."""
    return F.length(F.bin(size))


def explode_candidate_bands(similarity: JaccardSimilarity) -> Column:
    """Generate one row per `band` in which a set of the given `size` may have a match.

    A pair is compared in the band of its smaller set.
    """
    min_match_size = F.expr(f"(size * {similarity.percent} + 99) DIV 100")
    bands = F.sequence(size_band(min_match_size), size_band(F.col("size")))
    return F.explode(bands).alias("band")


def cluster_within_groups(
    members_df: DataFrame,
    sets_df: DataFrame,
    similarity: JaccardSimilarity,
    max_sets_per_block: int,
) -> DataFrame:
    """Return rows `label, band, key, root` such that any two similar sets in a group share a root.

    A root is implicitly its own root; no row is emitted for that. `members_df` has columns `label,
    band, key`, and `sets_df` has `key, size, signature`. If `sets_df` also has `shingles`,
    candidate pairs are verified exactly. Otherwise, every pair that the signatures cannot rule out
    is treated as similar.
    """
    block_size = _block_size(max_sets_per_block)
    members_df = members_df.distinct()
    groups_df = members_df.groupBy(*GROUP_KEYS).agg(
        F.count("*").alias("n_sets"), F.min("key").alias("pivot")
    )
    candidates_df = materialize(
        members_df.join(groups_df.filter("n_sets > 1"), GROUP_KEYS)
    )
    roots_df = materialize(
        _cluster_tiles(
            _assign_pivot_tiles(candidates_df.join(sets_df, "key"), block_size),
            similarity,
        )
    )

    oversized_df = candidates_df.filter(F.col("n_sets") > block_size)
    if oversized_df.isEmpty():
        return roots_df
    is_settled = F.coalesce("root", "key") == F.col("pivot")
    oversized_df = oversized_df.join(roots_df, [*GROUP_KEYS, "key"], "left").withColumn(
        "settled", is_settled
    )
    oversized_df = materialize(oversized_df.drop("root"))
    unsettled_df = oversized_df.filter(~F.col("settled"))
    if unsettled_df.isEmpty():
        return roots_df
    oversized_df = oversized_df.join(
        unsettled_df.groupBy(*GROUP_KEYS).agg(F.count("*").alias("n_open")), GROUP_KEYS
    )
    return roots_df.union(
        _cluster_tiles(
            _assign_pairwise_tiles(oversized_df.join(sets_df, "key"), block_size),
            similarity,
        )
    )


def count_neighbors(
    members_df: DataFrame,
    sets_df: DataFrame,
    similarity: JaccardSimilarity,
    max_sets_per_block: int,
) -> DataFrame:
    """Return rows `key, n_partners` with the total `weight` of each set's neighbors.

    Sets without neighbors are omitted. `members_df` has columns `label, band, key, weight`, with
    one label per set, and `sets_df` has `key, size, signature, shingles`.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _iter_complete_tiles(batches):
            weight_sums = np.zeros(len(batch), np.int64)
            for start, end in pairwise(offsets):
                weight_sums[start:end] = _sum_neighbor_weights(
                    batch[start:end], similarity
                )
            yield batch.select(["key"]).append_column(
                "n_partners", pa.array(weight_sums)
            ).filter(weight_sums > 0)

    groups_df = materialize(
        members_df.groupBy(*GROUP_KEYS).agg(F.count("*").alias("n_sets"))
    )
    candidates_df = materialize(
        members_df.join(groups_df.filter("n_sets > 1"), GROUP_KEYS)
    ).join(sets_df, "key")
    n_blocks = F.ceil(F.col("n_sets") / _block_size(max_sets_per_block))
    block_id = _hash_block_id(n_blocks)
    sorted_df = (
        candidates_df.withColumn("met", F.explode(_all_block_ids(n_blocks)))
        .withColumns(
            {
                "block": F.least(block_id, "met"),
                "other_block": F.greatest(block_id, "met"),
            }
        )
        .withColumn("is_guest", block_id > F.col("met"))
        .select(
            *_TILE_KEYS, "is_guest", "key", "weight", "size", "signature", "shingles"
        )
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "is_guest")
    )
    partial_sums_df = sorted_df.mapInArrow(
        count_partition, members_df.selectExpr("key", "weight AS n_partners").schema
    )
    return partial_sums_df.groupBy("key").agg(F.sum("n_partners").alias("n_partners"))


def _block_size(max_sets_per_block: int) -> Column:
    """Return the number of sets per block, reduced for long texts to bound memory per tile."""
    memory_cap = F.floor(_MAX_BLOCK_SHINGLES / F.pow(F.lit(2), "band"))
    return F.greatest(F.lit(2), F.least(F.lit(max_sets_per_block), memory_cap))


def _hash_block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("key"), n_blocks)


def _all_block_ids(n_blocks: Column) -> Column:
    return F.sequence(F.lit(0), n_blocks - 1)


def _assign_pivot_tiles(df: DataFrame, block_size: Column) -> DataFrame:
    n_blocks = F.ceil(F.col("n_sets") / block_size)
    block_ids = F.when(F.col("settled"), _all_block_ids(n_blocks)).otherwise(
        F.array(_hash_block_id(n_blocks))
    )
    return (
        df.withColumn("settled", F.col("key") == F.col("pivot"))
        .withColumn("block", F.explode(block_ids))
        .withColumn("other_block", F.col("block"))
    )


def _assign_pairwise_tiles(df: DataFrame, block_size: Column) -> DataFrame:
    is_settled = F.col("settled")
    n_unsettled_blocks = F.ceil(F.col("n_open") / block_size)
    n_settled_blocks = F.ceil((F.col("n_sets") - F.col("n_open")) / block_size)
    block_id = F.when(
        is_settled, n_unsettled_blocks + _hash_block_id(n_settled_blocks)
    ).otherwise(_hash_block_id(n_unsettled_blocks))
    other_block_ids = F.array_remove(
        _all_block_ids(
            F.when(is_settled, n_unsettled_blocks).otherwise(
                n_unsettled_blocks + n_settled_blocks
            )
        ),
        block_id,
    )
    return df.withColumn("met", F.explode(other_block_ids)).withColumns(
        {"block": F.least(block_id, "met"), "other_block": F.greatest(block_id, "met")}
    )


def _cluster_tiles(tiled_df: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def cluster_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _iter_complete_tiles(batches):
            yield _build_spanning_forest(batch, offsets, similarity)

    payload_columns = [
        name for name in ("size", "signature", "shingles") if name in tiled_df.columns
    ]
    sorted_df = (
        tiled_df.select(*_TILE_KEYS, "key", "pivot", "settled", *payload_columns)
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, F.desc("settled"), "key")
    )
    return sorted_df.mapInArrow(
        cluster_partition,
        tiled_df.selectExpr(*GROUP_KEYS, "key", "pivot AS root").schema,
    )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rechunk sorted batches so that no tile is split, and yield each with its tile offsets."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = np.array([combined[name].to_numpy() for name in _TILE_KEYS])
        offsets = [
            0,
            *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(),
        ]
        yield combined[: offsets[-1]], offsets
        pending = [combined[offsets[-1] :]]
    for combined in pending:
        yield combined, [0, len(combined)]


def _build_spanning_forest(
    batch: pa.RecordBatch, offsets: list[int], similarity: JaccardSimilarity
) -> pa.RecordBatch:
    sizes = batch["size"].to_numpy()
    is_settled = batch["settled"].to_numpy(zero_copy_only=False)
    signatures = batch["signature"].to_pylist()
    roots = np.arange(len(batch))
    for start, end in pairwise(offsets):
        tile = slice(start, end)
        shingles = batch["shingles"][tile] if "shingles" in batch.schema.names else None
        bitmaps = stack_signatures(signatures[tile])
        roots[tile] = start + _find_component_roots(
            sizes[tile], bitmaps, shingles, is_settled[tile], similarity
        )

    child_indices = np.flatnonzero(~is_settled & (roots != np.arange(len(batch))))
    representative_keys = pc.if_else(batch["settled"], batch["pivot"], batch["key"])
    forest = batch.select([*GROUP_KEYS, "key"]).take(child_indices)
    return forest.append_column("root", representative_keys.take(roots[child_indices]))


def _find_component_roots(
    sizes: np.ndarray,
    bitmaps: np.ndarray,
    shingles: pa.Array | None,
    is_settled: np.ndarray,
    similarity: JaccardSimilarity,
) -> np.ndarray:
    """Return the lowest index in each set's connected component within a tile.

    Settled sets must be sorted first.
    """

    def is_similar(i: int, j: int) -> bool:
        left, right = (
            np.frombuffer(shingles[idx].as_py(), np.uint64) for idx in (i, j)
        )
        return similarity.links(intersection_size(left, right), len(left), len(right))

    roots = np.where(is_settled, 0, np.arange(len(sizes)))
    for i in range(max(1, np.count_nonzero(is_settled)), len(sizes)):
        preceding = np.arange(i)
        upper_bounds = overlap_upper_bounds(bitmaps, sizes, i, preceding)
        candidates = preceding[similarity.links(upper_bounds, sizes[i], sizes[:i])]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            if shingles is None or is_similar(i, j):
                min_root, max_root = sorted((roots[i], roots[j]))
                roots[roots == max_root] = min_root
                candidates = candidates[roots[candidates] != min_root]
    return roots


def _sum_neighbor_weights(
    tile: pa.RecordBatch, similarity: JaccardSimilarity
) -> np.ndarray:
    """Return the total weight of each set's neighbors within a tile.

    Rows flagged `is_guest` belong to the tile's second block. They are sorted last and compared
    only with the first block.
    """
    sizes = tile["size"].to_numpy()
    weights = tile["weight"].to_numpy()
    bitmaps = stack_signatures(tile["signature"].to_pylist())
    shingles = [
        np.frombuffer(buffer, np.uint64) for buffer in tile["shingles"].to_pylist()
    ]
    in_band = sizes >> tile["band"][0].as_py() == 0
    first_block_size = tile["is_guest"].false_count
    start = 1 if tile["block"][0] == tile["other_block"][0] else first_block_size

    weight_sums = np.zeros(len(tile), np.int64)
    for i in range(start, len(tile)):
        candidates = np.flatnonzero(in_band[: min(i, first_block_size)] | in_band[i])
        upper_bounds = overlap_upper_bounds(bitmaps, sizes, i, candidates)
        candidates = candidates[
            similarity.links(upper_bounds, sizes[i], sizes[candidates])
        ]
        if len(candidates):
            overlaps = intersection_sizes(
                shingles[i], [shingles[j] for j in candidates]
            )
            neighbors = candidates[
                similarity.links(overlaps, sizes[i], sizes[candidates])
            ]
            weight_sums[i] += weights[neighbors].sum()
            weight_sums[neighbors] += weights[i]
    return weight_sums
