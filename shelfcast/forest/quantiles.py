"""Estimate conditional quantiles of the target from the leaves of a forest.

Each leaf stores the exact quantiles of its training rows, and a prediction averages them across
trees. This is a variant of Meinshausen, "Quantile regression forests", JMLR 7, 2006, in which the
model size does not grow with the training set.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.forest.blocks import iter_column_blocks
from shelfcast.forest.model import Forest, fit_extra_trees
from shelfcast.forest.routing import Routes, iter_leaf_indices, route_block
from shelfcast.forest.scoring import ForestScorer
from shelfcast.operators.ordering import add_running_totals
from shelfcast.operators.quantiles import discrete_quantile
from shelfcast.settings import ForestSettings
from shelfcast.sources.scratch import materialize

# Tail quantiles require large leaves, and large leaves need fewer trees to converge.
QUANTILE_FOREST_SETTINGS = ForestSettings(n_trees=16, min_samples_split=200)

# Number of rows to pre-aggregate before emitting partial counts to Spark.
_COUNT_BATCH_ROWS = 1 << 19


def fit_quantile_forest(
    train: DataFrame,
    levels: Mapping[str, float],
    settings: ForestSettings = QUANTILE_FOREST_SETTINGS,
    target: str = "sales",
) -> Forest:
    """Fit a forest whose leaves have an additional column for each named quantile level."""
    forest = fit_extra_trees(train, settings, target=target)
    numeric_df = train.select(
        [F.col(name).cast("double") for name in [*forest.features, target]]
    )
    tree_groups = ForestScorer(forest, carry=("tree", "node")).groups
    partial_counts_df = reduce(
        DataFrame.union,
        (_count_leaf_targets(numeric_df, trees) for trees in tree_groups),
    )
    quantile_exprs = [
        discrete_quantile("target", level).alias(name) for name, level in levels.items()
    ]
    counts_df = partial_counts_df.groupBy("tree", "node", "target").agg(
        F.sum("n").alias("n")
    )
    cumulative_df = add_running_totals(
        counts_df, ["tree", "node"], ["target"], {"n": F.col("n")}
    )
    quantiles_df = cumulative_df.groupBy("tree", "node").agg(*quantile_exprs)
    return replace(
        forest,
        nodes=materialize(forest.nodes.join(quantiles_df, ["tree", "node"], "left")),
    )


def predict_quantiles(
    df: DataFrame, forest: Forest, quantile_cols: list[str]
) -> DataFrame:
    """Add a prediction column for each named quantile. The predicted quantiles never cross."""

    def accumulate_leaf_quantiles(
        totals: np.ndarray, trees: Routes, matrix: np.ndarray
    ) -> None:
        for leaves in iter_leaf_indices(trees, matrix):
            for total, name in zip(totals, quantile_cols):
                total += trees[name].take(leaves)

    sums_df = ForestScorer(forest, carry=quantile_cols).fold(
        df, quantile_cols, accumulate_leaf_quantiles
    )
    return sums_df.withColumns(
        {name: F.col(name) / forest.settings.n_trees for name in quantile_cols}
    )


def _count_leaf_targets(df: DataFrame, trees: Broadcast) -> DataFrame:
    """Return partial counts `n` of each target value in each leaf."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        routes = trees.value
        tree_ranges = list(
            map(range, routes["roots"], [*routes["roots"][1:], len(routes["steps"])])
        )
        for block in iter_column_blocks(batches, _COUNT_BATCH_ROWS):
            targets, target_idx = np.unique(block[-1], return_inverse=True)
            for tree_range, leaf_idx in zip(
                tree_ranges, route_block(routes, tree_ranges, block[:-1])
            ):
                composite_keys, n = np.unique(
                    leaf_idx * np.int64(len(targets)) + target_idx, return_counts=True
                )
                leaves, ranks = np.divmod(composite_keys, len(targets))
                leaf_keys = {
                    name: routes[name].take(tree_range.start + leaves)
                    for name in ("tree", "node")
                }
                yield pa.record_batch(
                    {**leaf_keys, "target": targets.take(ranks), "n": n}
                )

    return df.mapInArrow(count_partition, "tree int, node int, target double, n bigint")
