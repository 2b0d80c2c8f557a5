"""Distributed forest scoring. Only the features are sent to Python workers, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import ModelError
from shelfcast.forest.model import Forest
from shelfcast.forest.routing import (
    Routes,
    find_batch_boundaries,
    lay_out,
    node_key,
    iter_leaf_indices,
)
from shelfcast.forest.splits import LEAF
from shelfcast.functions.numeric import all_not_null
from shelfcast.session import repartition_evenly, get_parallelism
from shelfcast.sources.scratch import materialize

# Maximum number of nodes per broadcast, at about 20 bytes each. A forest with the default
# settings always fits, regardless of the training set size.
MAX_BROADCAST_NODES = 10_000_000

# Updates a batch's accumulators in place (one array per accumulator) from a group of trees.
UpdateFn = Callable[[np.ndarray, Routes, np.ndarray], None]


class ForestScorer:
    """A reusable scorer that broadcasts a forest to the executors.

    A forest with more than `most_nodes` nodes is split into groups of trees. Each group is
    broadcast separately, applied in its own pass and then unpersisted; predictions are unaffected.
    `carry` lists the node table columns to include in the broadcast.
    """

    def __init__(
        self,
        forest: Forest,
        carry: Sequence[str] = ("value",),
        most_nodes: int = MAX_BROADCAST_NODES,
    ) -> None:
        self.features = forest.features
        self.n_trees = forest.settings.n_trees
        self.groups = [
            _broadcast_trees(forest, trees, carry)
            for trees in _iter_tree_groups(forest, most_nodes)
        ]

    def predict(
        self,
        df: DataFrame,
        output_col: str,
        stddev_col: str | None = None,
        likeness: Column | None = None,
    ) -> DataFrame:
        """Add each row's mean leaf value and, if `stddev_col` is set, the standard deviation.

        Both are null for rows with a null feature. See `fold` for `likeness`.
        """
        scored_df = self.fold(df, [output_col, "_squares"], average_leaves, likeness)
        if stddev_col:
            scored_df = scored_df.withColumn(
                stddev_col, F.sqrt(F.col("_squares") / self.n_trees)
            )
        return scored_df.drop("_squares")

    def fold(
        self,
        df: DataFrame,
        output_cols: Sequence[str],
        update_fn: UpdateFn,
        likeness: Column | None = None,
    ) -> DataFrame:
        """Add accumulator columns that start at 0 and are updated by each tree group in turn.

        `likeness` is an optional high-cardinality numeric sort key. Sorting does not affect the
        results, but speeds up scoring when adjacent rows follow similar paths through the trees.
        """
        # Tree traversal costs far more than shuffling a row, so balance the partitions first.
        df = (
            repartition_evenly(df)
            if likeness is None
            else _range_partition_and_sort(df, likeness)
        )
        df = df.withColumns(dict.fromkeys(output_cols, F.lit(0.0)))
        for trees in self.groups:
            df = df.withColumn(
                "_new", _apply_update_udf(trees, update_fn, output_cols, self.features)
            )
            df = df.withColumns(
                {name: F.col("_new")[name] for name in output_cols}
            ).drop("_new")
            if len(self.groups) > 1:
                df = materialize(df)
                trees.unpersist()
        has_all_features = all_not_null(self.features)
        return df.withColumns(
            {name: F.when(has_all_features, F.col(name)) for name in output_cols}
        )


def average_leaves(figures: np.ndarray, trees: Routes, matrix: np.ndarray) -> None:
    """Update the running mean and sum of squared deviations of leaf values (Welford's algorithm).

    The mean stays within the range of the leaf values and does not depend on how rows are batched.
    """
    mean, sum_sq_dev = figures
    for tree_index, leaf_indices in zip(
        trees["numbers"], iter_leaf_indices(trees, matrix)
    ):
        values = trees["value"].take(leaf_indices)
        delta = values - mean
        mean += delta / (tree_index + 1)
        sum_sq_dev += delta * (values - mean)


def to_feature_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert Arrow columns to a float64 matrix of shape (rows, columns); nulls become NaN."""
    return np.stack(
        [c.to_numpy(zero_copy_only=False) for c in columns], axis=1, dtype=float
    )


def _range_partition_and_sort(df: DataFrame, sort_key: Column) -> DataFrame:
    n_partitions = get_parallelism(df.sparkSession)
    partitioned_df = df.withColumn("_place", sort_key).repartitionByRange(
        n_partitions, "_place"
    )
    return partitioned_df.sortWithinPartitions("_place").drop("_place")


def _apply_update_udf(
    trees: Broadcast,
    update_fn: UpdateFn,
    output_cols: Sequence[str],
    feature_cols: Sequence[str],
) -> Column:
    def update_batch(*columns: pa.Array) -> pa.Array:
        accumulators = to_feature_matrix(columns[: len(output_cols)]).T.copy()
        update_fn(
            accumulators, trees.value, to_feature_matrix(columns[len(output_cols) :])
        )
        return pa.StructArray.from_arrays(list(accumulators), output_cols)

    schema = ", ".join(f"{name} double" for name in output_cols)
    # Mark the UDF nondeterministic, or Spark drops the preceding sort when a join or count follows.
    return F.arrow_udf(update_batch, f"struct<{schema}>").asNondeterministic()(
        *output_cols, *feature_cols
    )


def _iter_tree_groups(forest: Forest, most_nodes: int) -> Iterator[range]:
    """Iterate over ranges of trees, each with at most `most_nodes` nodes or just a single tree."""
    settings = forest.settings
    if settings.n_trees << (settings.max_depth + 1) <= most_nodes:
        return iter([range(settings.n_trees)])
    node_counts = (
        forest.nodes.groupBy("tree")
        .count()
        .toArrow()
        .sort_by("tree")["count"]
        .to_numpy()
    )
    boundaries = find_batch_boundaries(node_counts, most_nodes).tolist()
    return map(range, boundaries, boundaries[1:])


def _broadcast_trees(forest: Forest, trees: range, carry: Sequence[str]) -> Broadcast:
    feature_position = F.array_position(
        F.lit(list(forest.features)), F.coalesce("feature", F.lit(""))
    )
    table = (
        forest.nodes.filter(F.col("tree").between(trees[0], trees[-1]))
        .withColumn("feature", (feature_position - 1).cast("short"))
        .select(*dict.fromkeys(["tree", "node", "feature", "threshold", *carry]))
        .toArrow()
    )
    nodes = _sort_nodes({name: table[name].to_numpy() for name in table.column_names})
    if table.num_rows != len(trees) + 2 * np.count_nonzero(nodes["feature"] != LEAF):
        raise ModelError(
            f"the model is incomplete: trees {trees[0]} to {trees[-1]} lack nodes"
        )
    routes = lay_out(nodes) | {name: nodes[name] for name in carry}
    return forest.nodes.sparkSession.sparkContext.broadcast(routes)


def _sort_nodes(nodes: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
    order = np.argsort(node_key(nodes))
    return {name: column.take(order) for name, column in nodes.items()}
